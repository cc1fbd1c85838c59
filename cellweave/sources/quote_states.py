"""Find the CSV splits that start inside a quoted field, using a prefix scan over split summaries.

A line with an even number of quotes preserves the quote state, and one with an odd number (an "odd
line") toggles it. A multiline record is therefore a span, or "link", from one odd line to the next.
A span is valid if its quotes enclose only whole fields and its field count matches the header's.
Spans are matched greedily from the start of the file; an unmatched odd line is malformed and does
not toggle the state. The only context a split needs from the preceding text is therefore whether
its first odd line is already matched.

Field and comma counts are NaN where quotes are misplaced, and the NaN propagates through sums.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum text a task buffers to validate a span. Longer spans are validated by the prefix scan.
LOOKAHEAD_BYTES = 1 << 20

_SUMMARY_SCHEMA = (
    "path string, start long, first_id long, first_fields double, n_lines long, n_odd long, "
    "head_lines long, head_commas double, tail_at long, tail_fields double, "
    "chain_fields double, chain_length long, long_links array<struct<at long, n_fields double>>"
)
_STATE_SCHEMA = (
    "path string, start long, first_id long, first_line long, width double, has_links boolean, "
    "head_lines long, head_owner long, tail_at long, dead_ends array<long>"
)


@dataclass
class _SplitSummary:
    """Line statistics for one split in isolation. Line indices are relative to the split.

    The head ends at the first odd line and the tail starts at the last. The chain is the trailing
    run of spans with the same field count; its length determines if the last odd line is matched.
    """

    path: str
    start: int
    first_id: int
    first_fields: float
    n_lines: int = 0
    n_odd: int = 0
    head_lines: int = 0
    head_commas: float = 0.0
    tail_at: int = -1
    tail_fields: float = 0.0
    tail_bytes: int = 0
    chain_fields: float = math.nan
    chain_length: int = 0
    long_links: list[dict] = field(default_factory=list)

    def add(self, lines: pa.RecordBatch) -> None:
        """Update the summary with the next batch of lines."""
        odd_indices = np.flatnonzero(lines["odd"])
        comma_counts, byte_counts = (
            np.add.reduceat(
                np.append(lines[name], 0), np.append(0, odd_indices + 1)
            ).tolist()
            for name in ("later_commas", "n_bytes")
        )
        line_indices = (odd_indices + self.n_lines).tolist()
        field_counts = lines["n_fields"].take(odd_indices).to_pylist()
        for line_index, n_fields, n_commas, n_bytes in zip(
            line_indices, field_counts, comma_counts, byte_counts, strict=False
        ):
            self._close(
                line_index, self.tail_fields + n_commas, self.tail_bytes + n_bytes
            )
            self.tail_at, self.tail_fields, self.tail_bytes = line_index, n_fields, 0
        self.n_lines += len(lines)
        self.tail_fields += comma_counts[-1]
        self.tail_bytes += byte_counts[-1]
        if not self.n_odd:
            self.head_lines, self.head_commas = self.n_lines, self.tail_fields

    def _close(self, line_index: int, n_fields: float, n_bytes: int) -> None:
        self.n_odd += 1
        if self.n_odd == 1:
            self.head_lines, self.head_commas = line_index + 1, n_fields
            return
        if self.tail_at == 0:
            self.first_fields = n_fields
        self.chain_length = (
            self.chain_length + 1 if n_fields == self.chain_fields else 1
        )
        self.chain_fields = n_fields
        if n_bytes > LOOKAHEAD_BYTES:
            self.long_links.append({"at": self.tail_at, "n_fields": n_fields})

    def leaves_tail_free(self, width: float, head_matched: bool) -> bool:
        """Return whether the last odd line can start a record (one step of the prefix scan)."""
        n_chained = 1 + (self.chain_length if self.chain_fields == width else 0)
        return (n_chained - (head_matched and n_chained == self.n_odd)) % 2 == 1


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> list[_SplitSummary]:
    splits = []
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch["path"].dictionary_encode().indices, batch["start"]]
        )
        starts = np.flatnonzero(np.append(True, np.diff(keys, axis=0).any(axis=1)))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            [line] = batch.slice(start, 1).to_pylist()
            if not splits or (splits[-1].path, splits[-1].start) != (
                line["path"],
                line["start"],
            ):
                splits.append(
                    _SplitSummary(
                        line["path"], line["start"], line["id"], line["n_fields"]
                    )
                )
            splits[-1].add(batch[start:end])
    return splits


def _header_width(
    first_split: _SplitSummary, *remaining_splits: _SplitSummary
) -> float:
    if first_split.tail_at != 0:
        return first_split.first_fields
    n_fields = first_split.tail_fields
    for split in remaining_splits:
        n_fields += split.head_commas
        if split.n_odd:
            return n_fields
    return math.nan


def _resolve_file_states(splits: list[_SplitSummary]) -> list[dict]:
    """Return the `compute_split_states` rows for the ordered `splits` of one file."""
    width = _header_width(*splits)
    states = []
    first_line = 0
    opening_index, n_fields = 0, math.nan
    for split_index, split in enumerate(splits):
        invalid_starts = [
            span["at"] for span in split.long_links if span["n_fields"] != width
        ]
        states.append(
            {"path": split.path, "start": split.start, "first_id": split.first_id}
            | {"first_line": first_line, "width": width, "has_links": split.n_odd > 1}
            | {"dead_ends": [*invalid_starts, split.tail_at]}
        )
        first_line = first_line + split.n_lines
        n_fields = n_fields + split.head_commas
        if not split.n_odd:
            continue
        if head_matched := n_fields == width:
            states[opening_index]["tail_at"] = splits[opening_index].tail_at
            record_start = (
                states[opening_index]["first_line"] + splits[opening_index].tail_at
            )
            for i in range(opening_index + 1, split_index + 1):
                states[i] |= {
                    "head_lines": splits[i].head_lines,
                    "head_owner": record_start,
                }
        tail_unmatched = split.leaves_tail_free(width, head_matched)
        opening_index = split_index
        n_fields = split.tail_fields if tail_unmatched else math.nan
    return states


def compute_split_states(lines: DataFrame) -> DataFrame:
    """Return the state needed to parse each split independently, keyed by `path` and `start`.

    `lines` must be in file order, with a consecutive `id`, `odd`, `n_bytes`, `n_fields` (assuming
    the line starts a record) and `later_commas` (assuming it starts inside quotes). The line text
    is not read.

    Each row has the ID and line number of the split's first line and the header's `width`. The
    first `head_lines` lines continue the record starting at line `head_owner`, and `tail_at` marks
    the start of a record that ends in a later split; each is null if there is no such record.
    Apart from that record, lines listed in `dead_ends` do not start a multiline record.
    """
    summary_schema = StructType.fromDDL(_SUMMARY_SCHEMA)
    state_schema = StructType.fromDDL(_STATE_SCHEMA)
    summary_arrow_schema = to_arrow_schema(summary_schema)
    state_arrow_schema = to_arrow_schema(state_schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            list(map(vars, _summarize_splits(batches))), summary_arrow_schema
        )

    def scan_summaries(file_summaries: pa.Table) -> pa.Table:
        splits = [
            _SplitSummary(**row) for row in file_summaries.sort_by("start").to_pylist()
        ]
        return pa.Table.from_pylist(_resolve_file_states(splits), state_arrow_schema)

    line_stats = lines.select(
        "path", "start", "id", "odd", "n_bytes", "n_fields", "later_commas"
    )
    return (
        line_stats.mapInArrow(summarize_partition, summary_schema)
        .groupBy("path")
        .applyInArrow(scan_summaries, state_schema)
    )
