"""Build fill-in-the-middle samples (Bavarian et al., 2022) using a secondary sort.

Each document is split into pieces of bounded length, keyed by document and output position. A
single shuffle repartitions the pieces by document. They are then sorted within partitions and
streamed through an incremental digest. To restore a document, that stream is split on the
sentinels, and the sections are rekeyed and sorted again without another shuffle.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cellweave.bounds import task_count
from cellweave.llm.row_streams import map_rows
from cellweave.llm.tasks import select_id_and_text

PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX, MIDDLE, SUFFIX = range(3)

_SECTION_ORDER = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE)}
_PLAN_COLUMNS = ("n", "form", "prefix_chars", "middle_chars")
# Each document starts with a header row that holds its metadata (`facts`) and no data.
_METADATA_POSITION = -1
# When restoring a document, a position stores the section index above this many bits.
_SECTION_SHIFT = 40
_BYTES_PER_TASK = (1 << 20, 32 << 20)
_ROW_OVERHEAD_BYTES = 512
# `monotonically_increasing_id` stores the input partition ID above this many bits.
_PARTITION_SHIFT = 33

Piece = tuple[int, bytes]


@dataclass(frozen=True)
class InfillConfig:
    """Fill-in-the-middle settings. Split and form sampling depend only on `seed` and the ID.

    `percent` of the documents are rearranged, and `spm_percent` of those put the suffix first.
    `sentinels` mark the prefix, middle and suffix. A piece has at most `chunk_chars` code points.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    chunk_chars: int = 1 << 14

    def __post_init__(self) -> None:
        for (i, sentinel), (j, other) in product(enumerate(self.sentinels), repeat=2):
            overlap = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlap or (i != j and sentinel in other):
                raise ValueError("sentinels that overlap could not be found again")


def plan_splits(docs: DataFrame, how: InfillConfig = InfillConfig()) -> DataFrame:
    """Return `doc_id`, `text`, its length `n`, `form`, `prefix_chars` and `middle_chars`.

    The four pseudorandom draws are the first four 32-bit words of the SHA-256 of `<seed>:<doc_id>`.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    digest = sha2(concat(lit(f"{how.seed}:"), col("doc_id").cast("string")), 256)
    df = select_id_and_text(docs).select(
        "doc_id", text.alias("text"), digest.alias("digest")
    )
    df = df.withColumn("n", length("text").cast("long"))
    draws = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_plain = (
        (col("n") == 0) | col("doc_id").isNull() | (draws[2] % 100 >= how.percent)
    )
    for sentinel in how.sentinels:
        is_plain |= col("text").contains(sentinel)
    form = (
        when(is_plain, PLAIN).when(draws[3] % 100 < how.spm_percent, SPM).otherwise(PSM)
    )
    split_a, split_b = (
        when(col("form") != PLAIN, draw % (col("n") + 1)) for draw in draws[:2]
    )
    lengths = {
        "prefix_chars": least(split_a, split_b),
        "middle_chars": F.abs(split_a - split_b),
    }
    return df.withColumn("form", form).withColumns(lengths).drop("digest")


def _chunk_sections(sections: Iterable[str], chunk_chars: int) -> Iterator[Piece]:
    position = 0
    for section in sections:
        for start in range(0, len(section), chunk_chars):
            yield position + start, section[start : start + chunk_chars].encode()
        position += len(section)


def _rearrange_pieces(how: InfillConfig, text: str, facts: dict) -> Iterator[Piece]:
    """Yield the pieces of `text` in their original order, keyed by output position."""
    if facts["form"] == PLAIN:
        yield from _chunk_sections([text], how.chunk_chars)
        return
    bounds = (
        0,
        facts["prefix_chars"],
        facts["prefix_chars"] + facts["middle_chars"],
        len(text),
    )
    order = _SECTION_ORDER[facts["form"]]
    for section, sentinel in enumerate(how.sentinels):
        preceding = order[: order.index(section)]
        offset = sum(
            len(how.sentinels[i]) + bounds[i + 1] - bounds[i] for i in preceding
        )
        marked_section = sentinel, text[bounds[section] : bounds[section + 1]]
        yield from (
            (offset + pos, data)
            for pos, data in _chunk_sections(marked_section, how.chunk_chars)
        )


def _restore_pieces(
    how: InfillConfig, form: str | None, output: Iterable[bytes]
) -> Iterator[Piece]:
    """Split `output` on its sentinels and yield pieces keyed to sort in original document order."""
    if form not in _SECTION_ORDER:
        yield from enumerate(output)
        return
    sentinels = [sentinel.encode() for sentinel in how.sentinels]
    sentinel_pattern = re.compile(b"(%b)" % b"|".join(map(re.escape, sentinels)))
    section, count, buffer = PREFIX, 0, b""
    for data in output:
        *parts, buffer = sentinel_pattern.split(buffer + data)
        for content, sentinel in zip(parts[::2], parts[1::2], strict=True):
            yield (section << _SECTION_SHIFT) + (count := count + 1), content
            section = sentinels.index(sentinel)
        # Keep the trailing bytes buffered, as they may be the start of a sentinel.
        if (flush_bytes := len(buffer) - max(map(len, sentinels))) >= how.chunk_chars:
            yield (section << _SECTION_SHIFT) + (count := count + 1), buffer[
                :flush_bytes
            ]
            buffer = buffer[flush_bytes:]
    yield (section << _SECTION_SHIFT) + count + 1, buffer


def _piece_rows(
    header: dict, pieces: Iterable[Piece], compress: Callable
) -> Iterator[dict]:
    key = {"doc_id": header["doc_id"], "row": header["row"]}
    yield from (
        key | {"position": pos, "data": compress(data)} for pos, data in pieces if data
    )
    yield key | {"position": _METADATA_POSITION, "facts": header["facts"]}


def _iter_documents(
    rows: Iterator[dict], digest_name: str
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each document's header and data stream. Exhausting it stores the digest in `facts`."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decompress_and_hash(facts: dict, pieces: Iterator[dict]) -> Iterator[bytes]:
        digest = hashlib.sha256()
        for piece in pieces:
            digest.update(data := decompress(piece["data"]))
            yield data
        facts[digest_name] = digest.hexdigest()

    for _, pieces in groupby(rows, key=lambda piece: piece["row"]):
        header = next(pieces)
        yield header, decompress_and_hash(header["facts"], pieces)


def _split_and_sort_pieces(
    docs: DataFrame,
    texts: DataFrame,
    split_text: Callable[[str, dict], Iterable[Piece]],
) -> DataFrame:
    """Split `texts` (derived from `docs`) with `split_text`, and sort by document and position.

    `row` distinguishes rows with the same ID. Its low bits depend on input order, so they are
    excluded from the partition key; its high bits salt frequent IDs to reduce skew.
    """
    size = F.sum(zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES)
    n_bytes = select_id_and_text(docs).agg(size).first()[0] or 0
    digests = [lit("").alias(name) for name in ("output_sha256", "restored_sha256")]
    facts = struct(*texts.drop("doc_id", "text").columns, *digests).alias("facts")
    keyed = texts.select(
        "doc_id", monotonically_increasing_id().alias("row"), facts, "text"
    )
    schema = StructType.fromDDL("doc_id long, row long, position long, data binary")

    def emit_pieces(rows: Iterator[dict]) -> Iterator[dict]:
        compress = zstandard.ZstdCompressor(1).compress
        for row in rows:
            yield from _piece_rows(row, split_text(row["text"], row["facts"]), compress)

    pieces = map_rows(
        keyed, emit_pieces, schema.add("facts", keyed.schema["facts"].dataType)
    )
    n_tasks = task_count(docs.sparkSession, n_bytes, *_BYTES_PER_TASK)
    partitioned = pieces.repartition(
        n_tasks, "doc_id", shiftright("row", _PARTITION_SHIFT)
    )
    return partitioned.sortWithinPartitions("row", "position")


def _restore_document_order(pieces: DataFrame, how: InfillConfig) -> DataFrame:
    """Hash each sample in `pieces`, then sort the pieces back into original document order."""

    def rekey(rows: Iterator[dict]) -> Iterator[dict]:
        compress = zstandard.ZstdCompressor(1).compress
        for header, output in _iter_documents(rows, "output_sha256"):
            yield from _piece_rows(
                header, _restore_pieces(how, header["facts"]["form"], output), compress
            )

    return map_rows(pieces, rekey, pieces.schema).sortWithinPartitions(
        "row", "position"
    )


def _assemble_documents(
    pieces: DataFrame, digest_name: str, with_text: bool
) -> DataFrame:
    """Return one row per document with its ID, metadata, digest and, optionally, its text."""

    def assemble(rows: Iterator[dict]) -> Iterator[dict]:
        for header, stream in _iter_documents(rows, digest_name):
            yield header | {"text": b"".join(data for data in stream if with_text)}

    schema = StructType(pieces.select("doc_id", "facts").schema.fields).add(
        "text", "string"
    )
    return map_rows(pieces, assemble, schema).select("doc_id", "facts.*", "text")


def _output_pieces(docs: DataFrame, how: InfillConfig) -> DataFrame:
    return _split_and_sort_pieces(
        docs, plan_splits(docs, how), partial(_rearrange_pieces, how)
    )


def fill_in_middle(docs: DataFrame, how: InfillConfig = InfillConfig()) -> DataFrame:
    """Return the `plan_splits` columns with the training sample as `text`, plus `output_sha256`.

    The 'psm' form emits prefix, suffix and middle, each after its sentinel; 'spm' swaps the first
    two. A text stays 'plain', with null split lengths, if it is not sampled, contains a sentinel,
    is empty or null (treated as empty), or has a null ID. Equal split points give an empty middle.
    Invalid UTF-8 bytes become U+FFFD. Long texts simply produce more pieces. Each input row yields
    one output row, including duplicate rows and IDs; empty input returns no rows. Other columns
    are ignored.
    """
    return _assemble_documents(_output_pieces(docs, how), "output_sha256", True).drop(
        "restored_sha256"
    )


def restore(samples: DataFrame, how: InfillConfig = InfillConfig()) -> DataFrame:
    """Restore the original documents using only each sample's `text` and `form`.

    Returns `doc_id`, `restored_sha256` and `text`. Null text is treated as empty, and samples with
    a null or unknown form pass through unchanged.
    """

    def split_sample(text: str, facts: dict) -> Iterator[Piece]:
        output = (data for _, data in _chunk_sections([text], how.chunk_chars))
        return _restore_pieces(how, facts["form"], output)

    pieces = _split_and_sort_pieces(
        samples, select_id_and_text(samples, "form").fillna({"text": ""}), split_sample
    )
    return _assemble_documents(pieces, "restored_sha256", True).drop(
        "form", "output_sha256"
    )


def round_trip(docs: DataFrame, how: InfillConfig = InfillConfig()) -> DataFrame:
    """Return the `fill_in_middle` rows with `restored_sha256` from `restore` instead of `text`.

    Uses a single shuffle, and no task holds a full text after the split.
    """
    restored = _assemble_documents(
        _restore_document_order(_output_pieces(docs, how), how),
        "restored_sha256",
        False,
    )
    return restored.select("doc_id", *_PLAN_COLUMNS, "output_sha256", "restored_sha256")
