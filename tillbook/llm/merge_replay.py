"""Vectorized byte pair encoding (BPE) that applies a vocabulary's merges to a batch of words in rank order.

The tokens of all words are stored in one doubly linked list. An inverted index maps each mergeable token pair to
the positions where it occurs. Each merge is applied at all of those positions at once, and only the adjacent pairs
are reindexed.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import lengths_to_offsets, run_starts

# Sentinel token for word boundaries and positions removed by a merge, and sentinel rank for unmergeable pairs.
_NONE = -1
_POSITIONS_PER_BATCH = 1 << 19


class Merges(NamedTuple):
    """BPE merge lookup table. As in tiktoken, two tokens can merge if their concatenated bytes form a token."""

    ranks: dict[bytes, int]
    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Merges":
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, merged = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()
        return cls(
            dict(ranks),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs,
            merged,
        )

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NONE)


def encode_words(words: Sequence[bytes], merges: Merges) -> pa.ListArray:
    """Return the token ids of each word. A word that is already in the vocabulary is encoded as that single token."""
    word_tokens = np.array([merges.ranks.get(word, _NONE) for word in words], np.int32)
    words = [
        word if token == _NONE else b"?"
        for word, token in zip(words, word_tokens.tolist())
    ]
    boundaries = lengths_to_offsets([len(word) + 1 for word in words])
    tokens = merges.byte_tokens[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)]
    tokens[boundaries] = _NONE
    tokens[boundaries[:-1][word_tokens != _NONE] + 1] = word_tokens[
        word_tokens != _NONE
    ]
    _MergeReplay(tokens, boundaries, merges).run()
    remaining = np.flatnonzero(tokens != _NONE)
    return pa.ListArray.from_arrays(
        np.searchsorted(remaining, boundaries).astype(np.int32), tokens[remaining]
    )


class _MergeReplay:
    """Applies BPE merges to `tokens` in place. Pairs are indexed by the rank of their merged token."""

    def __init__(self, tokens: np.ndarray, boundaries: np.ndarray, merges: Merges):
        self._tokens = tokens
        self._gaps = boundaries
        self._merges = merges
        positions = np.arange(len(tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_ranks = np.full(len(tokens), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, len(tokens) - 1, _POSITIONS_PER_BATCH):
            self._index_pairs(positions[:-1][start : start + _POSITIONS_PER_BATCH])

    def run(self) -> None:
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._pair_ranks[positions] == rank])
            if len(positions):
                self._merge(
                    self._first_in_line(positions[run_starts(positions)], rank), rank
                )

    def _first_in_line(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions that can be merged in one batch with the same result as merging left to right."""
        first_per_word = run_starts(np.searchsorted(self._gaps, positions))
        if len(first_per_word) == len(positions):
            return positions
        non_final = np.delete(positions, first_per_word - 1)
        merged = np.full(len(non_final), rank)
        left_tokens = np.concatenate(
            [self._tokens[self._before[non_final]], merged, [rank]]
        )
        right_tokens = np.concatenate(
            [merged, self._tokens[self._after[self._after[non_final]]], [rank]]
        )
        next_ranks = self._merges.of(left_tokens, right_tokens)
        if ((next_ranks != _NONE) & (next_ranks < rank)).any():
            # The new token enables a lower-rank merge that takes priority, so requeue each word's later pairs.
            self._index_pairs(np.delete(positions, first_per_word))
            return positions[first_per_word]
        # In a run of overlapping pairs, such as "aaaa", merge every other pair.
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        removed = self._after[positions]
        self._tokens[positions] = rank
        self._tokens[removed] = self._pair_ranks[removed] = _NONE
        self._after[positions] = self._after[removed]
        self._before[self._after[positions]] = positions
        self._index_pairs(np.concatenate([self._before[positions], positions]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Stale entries are left in place and skipped when popped."""
        self._pair_ranks[positions] = ranks = self._merges.of(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        starts = run_starts(ranks)
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(positions)])
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._due, rank)
            self._index[rank].append(positions[start:stop])
