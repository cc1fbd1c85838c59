"""Detect and collapse periodic runs (consecutively repeated word sequences) in documents.

At each power-of-two scale, texts are split into blocks and `block_matching` finds each block's
repeats in the window that follows it. A run is long enough to contain a full block at its scale and
that block's next copy, so its period is among the match distances. Each seed match is then extended
word by word in both directions until the first mismatch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellweave.llm.block_matching import MAX_BLOCK, occurrences
from cellweave.llm.ragged import (
    as_lists,
    merge_spans,
    row_indices_at,
    element_row_indices,
    concat_ranges,
    run_offsets,
)
from cellweave.llm.tasks import select_id_and_text, make_text_udf
from cellweave.llm.texts import Texts, Words

_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum run length: at least `min_words` words and at least `min_repeats` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run must hold its period at least twice")

    def windows(self, n_words: int) -> Iterator[tuple[int, int]]:
        """Yield (block size, minimum distance) pairs covering every period in a text of `n_words`.

        If m words of a run repeat one period later, they contain an aligned block of any size up to
        (m + 1) / 2.
        """
        min_distance = 0
        while max(min_distance, 1) * self.min_repeats <= n_words:
            min_length = max(self.min_words, max(min_distance, 1) * self.min_repeats)
            n_repeated = min_length - min_length // self.min_repeats
            size = min(
                1 << ((min(n_repeated, n_words) + 1) // 2).bit_length() - 1, MAX_BLOCK
            )
            yield size, min_distance
            min_distance += size


def _agreeing(
    codes: np.ndarray,
    first: np.ndarray,
    distances: np.ndarray,
    limits: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive words from `first` that repeat `distances` later, capped at `limits`."""
    counts = np.zeros(len(first), np.int64)
    active = np.flatnonzero(limits > 0)
    width = 2
    while len(active):
        steps = counts[active, None] + np.arange(width)
        in_bounds = steps < limits[active, None]
        positions = np.where(in_bounds, first[active, None] + direction * steps, 0)
        is_match = in_bounds & (
            codes[positions] == codes[positions + distances[active, None]]
        )
        all_match = is_match.all(axis=1)
        counts[active] += np.where(all_match, width, is_match.argmin(axis=1))
        active, width = active[all_match], 2 * width
    return counts


def _known_match_bounds(
    runs: np.ndarray, blocks: np.ndarray, distances: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the span around each block that is already known to match its copy.

    Only a periodic block has many copies in a window. The block and its copies lie in `runs` found
    at finer scales and match until either run ends. Skipping that span keeps extension linear.
    """
    starts, ends, _ = runs[
        (2 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)
    ].T
    starts = np.append(-1, starts)
    ends = np.append(-1, ends)
    block_run = row_indices_at(starts, blocks)
    copy_run = row_indices_at(starts, blocks + distances)
    left = np.maximum(starts[block_run], starts[copy_run] - distances)
    right = np.minimum(ends[block_run], ends[copy_run] - distances)
    in_run = right >= blocks + size
    return np.where(in_run, left, blocks), np.where(in_run, right, blocks + size)


def _extend_seed_matches(
    codes: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    window: tuple,
    runs: np.ndarray,
) -> np.ndarray:
    """Extend matches of the blocks at `starts` into maximal `(start, end, period)` spans."""
    size, min_distance = window
    block_indices, distances = occurrences(codes, starts, size, min_distance)
    blocks = starts[block_indices]
    rows = row_indices_at(offsets, blocks)
    seeds = np.flatnonzero(blocks + distances + size <= offsets[rows + 1])
    seeds = seeds[np.argsort(distances[seeds], kind="stable")]
    # Chain adjacent blocks with the same distance so that only the chain's ends need extending.
    chain_offsets = run_offsets(
        distances[seeds], rows[seeds], blocks[seeds] - size * np.arange(len(seeds))
    )
    first_seeds = seeds[chain_offsets[:-1]]
    last_seeds = seeds[chain_offsets[1:] - 1]
    rows = rows[first_seeds]
    periods = distances[first_seeds]
    left, _ = _known_match_bounds(runs, blocks[first_seeds], periods, size)
    _, right = _known_match_bounds(runs, blocks[last_seeds], periods, size)
    left -= _agreeing(codes, left - 1, periods, left - offsets[rows], -1)
    right += _agreeing(codes, right, periods, offsets[rows + 1] - periods - right, 1)
    return np.column_stack([left, right + periods, periods])


def find_runs_in_codes(
    codes: np.ndarray, offsets: np.ndarray, rule: RunThresholds = RunThresholds()
) -> np.ndarray:
    """Return `(start, end, period)` for all runs in the word `codes`, sorted by start and period."""
    counts = np.diff(offsets)
    runs = np.empty((0, 3), np.int64)
    for size, min_distance in rule.windows(int(counts.max(initial=0))):
        long_enough = counts >= max(rule.min_words, rule.min_repeats * min_distance)
        n_blocks = np.where(long_enough, (counts - min_distance) // size, 0)
        starts = offsets[element_row_indices(n_blocks)] + size * concat_ranges(
            0, n_blocks
        )
        candidates = _extend_seed_matches(
            codes, offsets, starts, (size, min_distance), runs
        )
        min_lengths = np.maximum(rule.min_words, rule.min_repeats * candidates[:, 2])
        runs = np.concatenate(
            [runs, candidates[candidates[:, 1] - candidates[:, 0] >= min_lengths]]
        )
        # Multiples of a period yield the same span, so deduplicate and keep the smallest period.
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[run_offsets(runs[:, 0], runs[:, 1])[:-1]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _find_and_collapse_runs(rule: RunThresholds, texts: pa.Array) -> pa.StructArray:
    words = Words.split(Texts.from_arrow(texts), _WHITESPACE_TABLE).single_spaced()
    tokens = Texts(words.data, np.append(words.starts, len(words.data))).to_arrow()
    starts, ends, periods = find_runs_in_codes(
        tokens.dictionary_encode().indices.to_numpy(), words.offsets, rule
    ).T
    rows = row_indices_at(words.offsets, starts)
    fields = [
        pa.array(field)
        for field in (starts - words.offsets[rows], ends - starts, periods)
    ]
    runs = as_lists(rows, pa.StructArray.from_arrays(fields, _RUN_FIELDS), len(texts))

    keep_mask = np.ones(len(tokens), bool)
    drop_starts, drop_ends = merge_spans(starts + periods, ends)
    keep_mask[concat_ranges(drop_starts, drop_ends - drop_starts)] = False
    filtered = Texts.from_arrow(tokens.filter(keep_mask))
    joined = Texts(
        filtered.data,
        filtered.offsets[np.searchsorted(np.flatnonzero(keep_mask), words.offsets)],
    )
    collapsed = pc.ascii_rtrim(joined.to_arrow().view(pa.large_string()), " ")
    columns = [pa.array(words.counts), runs, collapsed]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` and `collapsed` text per document, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    periodic span that meets the thresholds in `rule`, reported with its smallest `period`. Runs may
    overlap and are sorted by `start`, then `period`. `collapsed` drops the words after the first
    period of each run and joins the rest with single spaces.

    A null or empty text has no words, no runs and an empty `collapsed`. Long texts are searched in
    full, in O(n log^2 n) time however repetitive they are. Returns one row per input row, including
    duplicates and null IDs; empty input returns no rows. Other columns are ignored.
    """
    runs_udf = make_text_udf(
        docs.sparkSession, partial(_find_and_collapse_runs, rule), _RESULT_SCHEMA
    )
    result_df = select_id_and_text(docs).select(
        "doc_id", runs_udf("text").alias("found")
    )
    return result_df.select("doc_id", "found.*")
