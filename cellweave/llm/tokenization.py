"""SentencePiece encoding and decoding, with large documents chunked across the cluster."""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
)

from cellweave.llm.lattice import (
    Chunk,
    best_paths,
    best_states,
    margin_bytes,
    split,
    compute_transfer_matrices,
)
from cellweave.llm.pieces import Vocabulary
from cellweave.llm.ragged import lengths_to_offsets
from cellweave.llm.tasks import select_id_and_text, broadcast_model, make_text_udf
from cellweave.llm.texts import SPACE, Texts
from cellweave.workspace import as_table

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_BYTES = 32 << 10

# Texts are encoded in sub-batches of this size. A repeated word is encoded once per sub-batch.
_SUB_BATCH_BYTES = 4 << 20
_DOCUMENT_KEY_COLUMNS = ("document", "doc_id")
_ENCODED_TYPE = "struct<token_ids array<int>, round_trip boolean>"
_TRANSFER_TYPE = (
    "struct<matrix array<double>, entry_starts array<int>, exit_starts array<int>>"
)


@lru_cache(maxsize=2)
def _parse_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a local SentencePiece model, defaulting to `MODEL_FILE` in `$TOKENIZER_DIR`."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder of {MODEL_FILE}"
        )
    return _parse_vocabulary(
        Path(model_path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()
    )


def _tokenize_normalized(vocabulary: Vocabulary, normalized: pa.Array) -> pa.ListArray:
    token_ids, offsets = best_paths(vocabulary, Texts.from_arrow(normalized))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_ids)


def _decode_token_ids(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < vocabulary.none), flat_ids, vocabulary.unknown
    )
    surfaces = vocabulary.surfaces.take(flat_ids)
    offsets = surfaces.offsets[
        lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ]
    prefix_offsets = offsets[:-1][(np.diff(offsets) > 0) & vocabulary.leading_space]
    prefix_offsets = prefix_offsets[surfaces.data[prefix_offsets] == SPACE]
    texts = Texts(
        np.delete(surfaces.data, prefix_offsets),
        offsets - np.searchsorted(prefix_offsets, offsets),
    )
    try:
        decoded = texts.to_arrow().cast(pa.string())
    except pa.ArrowInvalid:
        decoded = pa.array(
            [texts[row].decode(errors="replace") for row in range(len(texts))]
        )
    return pc.if_else(token_ids.is_valid(), decoded, None)


def _encode_column(vocabulary: Vocabulary, column: pa.Array) -> pa.StructArray:
    texts = Texts.from_arrow(column)
    normalized = Texts.of(vocabulary.normalize(texts[row]) for row in range(len(texts)))
    token_ids = _tokenize_normalized(vocabulary, normalized.to_arrow())
    round_trip = pc.equal(_decode_token_ids(vocabulary, token_ids), column)
    return pa.StructArray.from_arrays(
        [token_ids, round_trip], ["token_ids", "round_trip"]
    )


def _document_key(text: Column | str) -> Column:
    return concat_ws(":", "doc_id", sha2(text, 256))


def _compute_transfer_matrices(
    vocabulary: Vocabulary, *columns: pa.Array
) -> pa.StructArray:
    chunks = [
        Chunk(*row)
        for row in zip(*(column.to_pylist() for column in columns), strict=True)
    ]
    unique_chunks = list(dict.fromkeys(chunks))
    transfer_by_chunk = dict(
        zip(
            unique_chunks,
            compute_transfer_matrices(vocabulary, unique_chunks),
            strict=True,
        )
    )
    fields = zip(*(transfer_by_chunk[chunk] for chunk in chunks), strict=True)
    arrays = [pa.array([values.ravel() for values in field]) for field in fields]
    return pa.StructArray.from_arrays(arrays, ["matrix", "entry_starts", "exit_starts"])


def _resolve_piece_boundaries(chains: pa.ListArray) -> pa.ListArray:
    """Return the byte span of each chunk's pieces, given each document's ordered transfers."""
    boundaries = []
    for chain in chains:
        matrices, entries, exits = (
            field.to_numpy(zero_copy_only=False) for field in chain.values.flatten()
        )
        states = best_states(
            [
                matrix.reshape(len(starts), -1)
                for matrix, starts in zip(matrices, entries, strict=True)
            ]
        )
        boundaries.append(
            [
                [entries[i][states[i]], exits[i][states[i + 1]]]
                for i in range(len(exits))
            ]
        )
    return pa.array(boundaries, pa.list_(pa.list_(pa.int32())))


def _split_into_chunks(
    large_docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return one row per chunk of each distinct document, with its occurrence count in `copies`."""
    get_vocabulary = broadcast_model(large_docs.sparkSession, vocabulary, "vocabulary")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = get_vocabulary()
        for batch in batches:
            texts = Texts.from_arrow(batch["text"])
            keys = batch.select(list(_DOCUMENT_KEY_COLUMNS))
            for row in range(len(batch)):
                chunks = list(split(model, model.normalize(texts[row]), chunk_bytes))
                columns = [
                    *keys.take([row] * len(chunks)).columns,
                    np.arange(len(chunks)),
                ]
                columns += zip(*chunks, strict=True)
                yield pa.record_batch(
                    columns, [*_DOCUMENT_KEY_COLUMNS, "chunk", *Chunk._fields]
                )

    keyed_docs = large_docs.withColumn("document", _document_key("text"))
    schema = (
        "document string, doc_id long, chunk long, data binary, entry long, exit long"
    )
    chunks = keyed_docs.mapInArrow(split_batches, schema)
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def _collect_in_chunk_order(column_name: str) -> Column:
    return sort_array(collect_list(struct("chunk", column_name)))[column_name]


def _encode_in_chunks(
    large_docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    spark = large_docs.sparkSession
    transfer_udf = make_text_udf(
        spark,
        partial(_compute_transfer_matrices, vocabulary),
        _TRANSFER_TYPE,
        _SUB_BATCH_BYTES,
    )
    boundaries_udf = make_text_udf(
        spark, _resolve_piece_boundaries, "array<array<int>>"
    )
    tokenize_udf = make_text_udf(
        spark, partial(_tokenize_normalized, vocabulary), "array<int>", _SUB_BATCH_BYTES
    )

    chunks = _split_into_chunks(large_docs, vocabulary, chunk_bytes)
    chunks = as_table(chunks.withColumn("transfer", transfer_udf(*Chunk._fields)))
    chains = chunks.groupBy("document").agg(
        _collect_in_chunk_order("transfer").alias("chain")
    )
    boundaries = chains.select("document", boundaries_udf("chain").alias("borders"))
    spans = boundaries.select("document", posexplode("borders").alias("chunk", "span"))
    span_data = expr("substring(data, span[0] + 1, span[1] - span[0])")
    tokenized_chunks = chunks.join(spans, ["document", "chunk"]).withColumn(
        "pieces", tokenize_udf(span_data)
    )
    tokenized_docs = tokenized_chunks.groupBy(*_DOCUMENT_KEY_COLUMNS, "copies").agg(
        flatten(_collect_in_chunk_order("pieces")).alias("token_ids")
    )
    with_duplicates = tokenized_docs.withColumn(
        "copy", explode(sequence(lit(1).cast("long"), "copies"))
    )
    round_trip = _document_key(decode(spark, "token_ids", vocabulary)) == col(
        "document"
    )
    return with_duplicates.select("doc_id", "token_ids", round_trip.alias("round_trip"))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Encode each full text to the same token ids as SentencePiece, regardless of `chunk_bytes`.

    Texts that fit in one chunk are tokenized without a shuffle. Longer texts are split into chunks
    whose transfer matrices, and later tokens, can be computed in any task. Between those two
    stages, only the small matrices are grouped by document.

    Returns one row per row of `docs` with `doc_id`, `n_tokens`, `token_ids` and `round_trip`
    (whether decoding reproduces the text). Null text is treated as empty and has no tokens. Ids may
    be null or duplicated, and empty input returns no rows. Merges with equal scores are applied
    left to right, as in SentencePiece. Other columns are ignored.
    """
    if chunk_bytes < 2 * margin_bytes(vocabulary):
        raise ValueError(f"a chunk needs at least {2 * margin_bytes(vocabulary)} bytes")
    texts = select_id_and_text(docs).fillna("", ["text"])
    is_large = octet_length("text") > chunk_bytes
    encode_batch = partial(_encode_column, vocabulary)
    encoded_col = make_text_udf(
        docs.sparkSession, encode_batch, _ENCODED_TYPE, _SUB_BATCH_BYTES
    )("text")
    encoded_small_docs = (
        texts.filter(~is_large)
        .withColumn("whole", encoded_col)
        .select("doc_id", "whole.*")
    )
    encoded = encoded_small_docs.union(
        _encode_in_chunks(texts.filter(is_large), vocabulary, chunk_bytes)
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def decode(
    spark: SparkSession, token_ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode a column of token ids to text.

    Null arrays stay null and control tokens are dropped. Null or out-of-vocabulary ids decode to
    the unknown piece, and invalid UTF-8 bytes to U+FFFD. As in SentencePiece, an encoded U+2581
    decodes to a space.
    """
    return make_text_udf(spark, partial(_decode_token_ids, vocabulary), "string")(
        token_ids
    )
