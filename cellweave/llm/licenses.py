"""Detect license texts and notices in documents, including reflowed or edited copies.

Each template is winnowed to word trigram fingerprints (Schleimer, Wilkerson and Aiken, 2003), and
an inverted index maps those to their positions. When a document contains enough of a template's
fingerprints at roughly the same relative offsets, a banded alignment verifies the match. Licenses
in one family share most of their words, so the template's name and version must also match exactly.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, get

from cellweave.llm.alignment import Alignment, align_in_band
from cellweave.llm.license_templates import Template, standard_templates
from cellweave.llm.ragged import (
    as_lists,
    row_indices_at,
    element_row_indices,
    concat_ranges,
    run_offsets,
)
from cellweave.llm.tasks import select_id_and_text, make_text_udf
from cellweave.llm.texts import (
    ASCII_NON_ALPHANUMERICS,
    Texts,
    Words,
    build_case_fold_table,
    mix64,
)

MIN_COVERAGE = 0.7
GRAM_WORDS = 3
WINNOW_WINDOW = 2

_NORMALIZATION_TABLE = build_case_fold_table(ASCII_NON_ALPHANUMERICS)
# Placeholder for a dot between digits. This byte never occurs in valid UTF-8.
_VERSION_DOT_MARKER = 0xFF
# Maximum drift from the alignment diagonal: a fixed word count plus a fraction of the template.
_DRIFT_WORDS, _DRIFT_SHARE = 4, 0.15
_MATCHES_TYPE = (
    "array<struct<license string, coverage double, n_words int, start int, end int>>"
)


def tokenize(texts: Texts) -> Words:
    """Split into alphanumeric tokens. A version like 2.1 is one token, so it does not match 2."""
    data = texts.data.copy()
    dots = np.setdiff1d(
        np.flatnonzero(data == ord(".")), [texts.offsets, texts.offsets - 1]
    )
    between_digits = (data[dots - 1] - ord("0") < 10) & (data[dots + 1] - ord("0") < 10)
    data[dots[between_digits]] = _VERSION_DOT_MARKER
    return Words.split(Texts(data, texts.offsets), _NORMALIZATION_TABLE)


def gram_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Hash every n-gram of `GRAM_WORDS` words."""
    hashes = word_hashes
    for shift in range(1, GRAM_WORDS):
        hashes = mix64(hashes[:-1]) + word_hashes[shift:]
    return hashes


def winnow(hashes: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class _Scanner:
    """Matches texts against tokenized templates using an inverted index of fingerprints."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        words = tokenize(Texts.of(template.text for template in templates))
        if not templates or words.counts.min() < GRAM_WORDS:
            raise ValueError(
                f"there must be templates, each of at least {GRAM_WORDS} words"
            )
        self.licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        self.exact = np.array([template.exact for template in templates])
        self.key_phrases = [
            [
                tokenize(Texts.of([phrase])).hashes().tobytes()
                for phrase in template.key_phrases
            ]
            for template in templates
        ]
        self.words = np.split(words.hashes(), words.offsets[1:-1])
        self.sizes = words.counts
        ngrams = [gram_hashes(hashes) for hashes in self.words]
        selected = [winnow(hashes) for hashes in ngrams]
        n_selected = np.array([len(positions) for positions in selected])
        keys = np.concatenate(
            [hashes[idx] for hashes, idx in zip(ngrams, selected, strict=True)]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.templates = element_row_indices(n_selected)[order]
        self.places = np.concatenate(selected)[order]
        self.words_needed = np.where(
            self.exact, self.sizes, np.ceil(min_coverage * self.sizes)
        )
        # Require half of the fingerprints expected to match if missing words were spread uniformly.
        hit_rate = (self.words_needed / self.sizes) ** GRAM_WORDS
        self.votes_needed = np.where(
            self.exact, n_selected, np.ceil(n_selected * hit_rate / 2)
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (row, template id, sorted diagonals) for each pair with enough votes."""
        ngrams = gram_hashes(hashes)
        starts = np.searchsorted(self.keys, ngrams)
        hits = np.flatnonzero(self.keys.take(starts, mode="clip") == ngrams)
        n_postings = (
            np.searchsorted(self.keys, ngrams[hits], side="right") - starts[hits]
        )
        postings = concat_ranges(starts[hits], n_postings)
        hits = np.repeat(hits, n_postings)
        rows = row_indices_at(offsets, hits)
        votes = np.stack(
            [
                hits - offsets[rows] - self.places[postings],
                self.templates[postings],
                rows,
            ]
        )
        diagonals, template_ids, rows = votes[:, np.lexsort(votes)]
        runs = run_offsets(rows, template_ids)
        for run in np.flatnonzero(
            np.diff(runs) >= self.votes_needed[template_ids[runs[:-1]]]
        ):
            yield rows[runs[run]], template_ids[runs[run]], diagonals[
                runs[run] : runs[run + 1]
            ]

    def _accepts(self, template_id: int, passage: np.ndarray, n_matched: int) -> bool:
        if n_matched < self.words_needed[template_id]:
            return False
        if self.exact[template_id]:
            return len(passage) == n_matched
        return all(
            phrase in passage.tobytes() for phrase in self.key_phrases[template_id]
        )

    def _align(
        self, template_id: int, text: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[Alignment]:
        """Yield the template's accepted alignments in one text, from left to right."""
        words = self.words[template_id]
        cursor = 0
        seed = 0
        drift = (
            0
            if self.exact[template_id]
            else _DRIFT_WORDS + math.ceil(_DRIFT_SHARE * len(words))
        )
        while seed < len(diagonals):
            max_diagonal = diagonals[seed] + min(2 * drift, len(words) - 1)
            end = np.searchsorted(diagonals, max_diagonal, side="right")
            if end - seed < self.votes_needed[template_id]:
                seed += 1
                continue
            low = int(diagonals[seed]) - drift
            high = int(diagonals[end - 1]) + drift
            match = align_in_band(words, text[cursor:], low - cursor, high - cursor)
            if self._accepts(
                template_id, text[cursor:][match.start : match.end], match.n_matched
            ):
                yield match._replace(start=match.start + cursor, end=match.end + cursor)
                cursor += match.end
            seed = end

    def _matches(self, texts: Texts, words: Words) -> np.ndarray:
        """Return the start, end, template id and matched word count of each passage's best match."""
        hashes, offsets = words.hashes(), words.offsets

        def has_hyphenated_suffix(row: int, end: int) -> bool:
            """Check whether a hyphen joins word `end` to the previous word, as in MIT-0."""
            separator_pos = words.ends[end - 1]
            is_adjacent = (
                end < offsets[row + 1] and words.starts[end] == separator_pos + 1
            )
            return is_adjacent and texts.data[separator_pos - row - 1] == ord("-")

        matches = [
            (
                -match.score,
                offsets[row] + match.start,
                offsets[row] + match.end,
                template_id,
                match.n_matched,
            )
            for row, template_id, diagonals in self._candidates(hashes, offsets)
            for match in self._align(
                template_id, hashes[offsets[row] : offsets[row + 1]], diagonals
            )
            if not (
                self.exact[template_id]
                and has_hyphenated_suffix(row, offsets[row] + match.end)
            )
        ]
        covered = np.zeros(len(hashes), bool)
        best_matches = []
        for _, start, end, template_id, n_matched in sorted(matches):
            if covered[start:end].mean() < 0.5:
                covered[start:end] = True
                best_matches.append((start, end, template_id, n_matched))
        return np.array(sorted(best_matches), np.int64).reshape(-1, 4).T

    def __call__(self, column: pa.Array) -> pa.ListArray:
        texts = Texts.from_arrow(column)
        words = tokenize(texts)
        starts, ends, template_ids, n_matched = self._matches(texts, words)
        rows = row_indices_at(words.offsets, starts)
        continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            span = np.stack([texts.offsets[rows], byte_offsets - rows - 1])
            return np.diff(span - np.searchsorted(continuation_bytes, span), axis=0)[0]

        fields = {
            "license": self.licenses.take(template_ids),
            "coverage": n_matched / self.sizes[template_ids],
            "n_words": n_matched,
            "start": to_char_offsets(words.starts[starts]),
            "end": to_char_offsets(words.ends[ends - 1]),
        }
        return as_lists(rows, pa.record_batch(fields).to_struct_array(), len(texts))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template | tuple[str, str]] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan every document for license `templates`, which default to the built-in set.

    A non-`exact` template requires at least `min_coverage` of its words and all its key phrases.

    Returns one row per input row: `doc_id`, the `license` and `coverage` of the match with the most
    words (the first on ties), and all `matches` in text order. Each match contains `license`,
    `coverage` (the fraction of template words found in order), `n_words` and the half-open
    character span `start`, `end`. Matching ignores case, punctuation and line breaks. If several
    templates match the same passage, the best alignment is kept, with ties broken by template order.

    Null, empty or unmatched texts get empty `matches` and a null `license` and `coverage`. Long
    texts are not truncated, and empty input returns no rows. IDs may be null or duplicated. Other
    columns are ignored.
    """
    templates = standard_templates() if templates is None else templates
    scanner = _Scanner([Template(*template) for template in templates], min_coverage)
    scan_udf = make_text_udf(docs.sparkSession, scanner, _MATCHES_TYPE)
    matches_df = select_id_and_text(docs).select(
        "doc_id", scan_udf(col("text")).alias("matches")
    )
    word_counts = col("matches.n_words")
    best_match = get(
        "matches", array_position(word_counts, array_max(word_counts)).cast("int") - 1
    )
    fields = [best_match[name].alias(name) for name in ("license", "coverage")]
    return matches_df.select("doc_id", *fields, "matches")
