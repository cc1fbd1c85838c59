"""Banded local alignment of a template against a text (Chao et al., 1992)."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment in which `n_matched` template symbols appear in order in `text[start:end]`."""

    score: int
    n_matched: int
    start: int
    end: int


def align_in_band(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Find the best local alignment pairing `template[i]` only with `text[i + low : i + high + 1]`.

    Ties are broken by the earliest end position in the template, then in the text.
    """
    if not (len(template) and len(text)):
        return Alignment(0, 0, low, low)
    diagonals = np.arange(high - low + 1, dtype=np.int32)
    positions = np.arange(low, high + len(template))
    is_match = (
        sliding_window_view(text.take(positions, mode="clip"), len(diagonals))
        == template[:, None]
    )
    is_match &= sliding_window_view(
        (positions >= 0) & (positions < len(text)), len(diagonals)
    )
    pair_scores = np.where(is_match, np.int8(MATCH), np.int8(MISMATCH))
    # Row i + 1 corresponds to template[i]. The last column stays 0 as the band boundary.
    scores = np.zeros((len(template) + 1, len(diagonals) + 1), np.int32)
    for prev_row, row, row_pair_scores in zip(
        scores, scores[1:], pair_scores, strict=False
    ):
        candidates = np.maximum(
            np.maximum(prev_row[:-1] + row_pair_scores, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(candidates - GAP * diagonals) + GAP * diagonals

    row, diagonal = divmod(int(scores.argmax()), scores.shape[1])
    best_score = int(scores[row, diagonal])
    end = row + low + diagonal
    n_matched = 0
    while score := scores[row, diagonal]:
        if score == scores[row - 1, diagonal] + pair_scores[row - 1, diagonal]:
            row, n_matched = row - 1, n_matched + int(is_match[row - 1, diagonal])
        elif score == scores[row - 1, diagonal + 1] + GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return Alignment(best_score, n_matched, row + low + diagonal, end)
