"""Array representation of a SentencePiece model: pieces, weights and allowed transitions.

Both model types reduce to a best-path problem. A unigram model weights each piece by its score. A
BPE model uses uniform weights, but allows one piece to follow another only if BPE-encoding their
concatenation yields the same two pieces. Exactly one path through a text satisfies this constraint,
and it is the text's BPE encoding (Berglund and van der Merwe, 2023).
"""

from functools import cached_property

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from cellweave.llm.ragged import concat_ranges
from cellweave.llm.texts import Texts, mix64

SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_CACHE_BITS = 20


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class _MergeRules:
    """The BPE merge sequence of each piece, used to determine which pieces may be adjacent."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        shape = (len(scores) + 1, max(map(len, ids)))
        # After j merges inside a piece: its first and last symbol, and the next merge's priority.
        self.firsts, self.lasts = np.full((2, *shape), len(scores), np.int32)
        self.priorities = np.full(shape, -np.inf, np.float32)
        self.reachable = np.zeros(len(scores), bool)
        for piece in ids:
            self._replay(piece, ids, scores)
        merges = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: scores[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs = pd.Index(list(merges), np.int64)
        self.pair_priorities = np.array([*merges.values(), -np.inf], np.float32)

    def _replay(self, piece: str, ids: dict[str, int], scores: list[float]) -> None:
        piece_id, symbols = ids[piece], list(piece)
        for step in range(len(piece)):
            self.firsts[piece_id, step], self.lasts[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            bigrams = enumerate(map(str.__add__, symbols, symbols[1:]))
            if not (
                merges := [
                    (-scores[ids[text]], pos) for pos, text in bigrams if text in ids
                ]
            ):
                break
            cost, pos = min(merges)
            self.priorities[piece_id, step] = -cost
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self.reachable[piece_id] = len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority and check that no merge crosses their boundary."""
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        i, j = np.zeros((2, len(left)), np.int64)
        while len(active):
            boundary_pair = (
                self.lasts[left, i].astype(np.int64) << 32 | self.firsts[right, j]
            )
            boundary_priority = self.pair_priorities[
                self.pairs.get_indexer(boundary_pair)
            ]
            left_priority = self.priorities[left, i]
            right_priority = self.priorities[right, j]
            # Break priority ties in favor of the leftmost merge.
            crosses = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_separate[active[crosses]] = False
            pending = ~crosses & np.isfinite(np.maximum(left_priority, right_priority))
            i = (i + (left_priority >= right_priority))[pending]
            j = (j + (left_priority < right_priority))[pending]
            left = left[pending]
            right = right[pending]
            active = active[pending]
        return is_separate

    @cached_property
    def _answers(self) -> np.ndarray:
        return np.full(1 << _CACHE_BITS, -1, np.int64)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece in `right` may follow the corresponding piece in `left`."""
        pairs = left.astype(np.int64) << 32 | right
        slots = (mix64(pairs.view(np.uint64)) >> (64 - _CACHE_BITS)).view(np.int64)
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, uncached = pd.factorize(pairs[misses])
            entries[misses] = (
                uncached << 1 | self._stay_apart(uncached >> 32, uncached & 0xFFFFFFFF)
            )[codes]
            self._answers[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)


class Vocabulary:
    """Vocabulary of a serialized model with byte fallback. Texts use spaces, not `SPACE_MARK`."""

    def __init__(self, model: bytes):
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        all_ids = range(sp.vocab_size())
        self.byte_ids = np.array(
            sp.piece_to_id([f"<0x{b:02X}>" for b in range(256)]), np.int32
        )
        special_ids = {*self.byte_ids, sp.unk_id(), *filter(sp.is_control, all_ids)}
        ids = {
            sp.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in all_ids
            if i not in special_ids
        }
        if sp.unk_id() in self.byte_ids or not set("".join(ids)) <= ids.keys():
            raise ValueError(
                "the model needs byte fallback and a piece for each of its characters"
            )
        # An extra sentinel ID means "no piece", used before the start and after the end of a text.
        self.none = len(all_ids)
        self.unknown = sp.unk_id()
        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        surfaces[self.unknown] = _UNKNOWN_SURFACE.encode()
        self.surfaces = Texts.of(surfaces.get(i, b"") for i in range(self.none + 1))
        self.sizes = self.surfaces.lengths
        self.is_character = np.isin(
            all_ids, [i for piece, i in ids.items() if len(piece) == 1]
        )
        self.leading_space = sp.normalize("a").startswith(SPACE_MARK)

        scores = sp.get_score(list(all_ids))
        self.rules = None if _is_unigram(sp) else _MergeRules(ids, scores)
        self.weights = (
            np.zeros(self.none + 1) if self.rules else np.array([*scores, 0.0])
        )
        self._index(
            {
                i: surfaces[i]
                for i in ids.values()
                if not self.rules or self.rules.reachable[i]
            }
        )

    def _index(self, surfaces: dict[int, bytes]) -> None:
        """Build a trie (edge b leads to node b + 1) and a table of the byte pairs within pieces."""
        edges, terminals = {}, {}
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for piece_id, surface in surfaces.items():
            node = 0
            for byte in surface:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminals[node] = piece_id
            self.joinable[list(surface[:-1]), list(surface[1:])] = True
        self.branches = pd.Index(list(edges), np.int64)
        self.piece_at = np.array(
            [terminals.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's normalization and replace `SPACE_MARK` with a space."""
        return (
            self.processor.normalize(text).replace(SPACE_MARK.encode(), b" ")
            if text
            else b""
        )

    def sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions, from 0 through `len(data)`, that no piece can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def occurrences(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and ID of every piece match. Unknown characters use byte fallback."""
        positions = np.arange(len(texts.data))
        limits = np.repeat(texts.offsets[1:], texts.lengths)
        nodes = np.zeros(len(positions), np.int64)
        matches = [(positions[:0], self.byte_ids[:0])]
        depth = 0
        while len(positions):
            nodes = (
                self.branches.get_indexer(nodes << 8 | texts.data[positions + depth])
                + 1
            )
            pieces, depth = self.piece_at[nodes], depth + 1
            complete = np.flatnonzero(pieces >= 0)
            matches.append((positions[complete], pieces[complete]))
            active = np.flatnonzero((nodes > 0) & (positions + depth < limits))
            positions = positions[active]
            limits = limits[active]
            nodes = nodes[active]
        positions, pieces = map(np.concatenate, zip(*matches, strict=True))
        is_unknown = np.ones(len(texts.data), bool)
        char_matches = np.flatnonzero(self.is_character[pieces])
        is_unknown[
            concat_ranges(positions[char_matches], self.sizes[pieces[char_matches]])
        ] = False
        fallback_pos = np.flatnonzero(is_unknown)
        return (
            np.r_[fallback_pos, positions],
            np.r_[self.byte_ids[texts.data[fallback_pos]], pieces],
        )

    def step_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return transition weights from `prev_pieces` to `pieces`, or -inf where disallowed."""
        if self.rules is None:
            return self.weights[pieces]
        return np.where(self.rules.allow(prev_pieces, pieces), 0.0, -np.inf)
