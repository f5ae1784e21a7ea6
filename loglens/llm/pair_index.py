"""Vectorised byte-pair encoding (BPE) merges, using an index of pair occurrences.

The symbols of all words are stored in one doubly linked list. The index maps the rank of each
mergeable pair to all positions where it occurs. Merges are applied in ascending rank order, each to
all of its positions in one step, and only the pairs adjacent to a merge are reindexed.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from loglens.llm.ragged import Ragged, run_starts

_NONE = -1


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules, where `rules[rank]` is (left id, right id, merged id)."""

    rules: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "MergeTable":
        """Index rules given in rank order. No rule may use a token produced by a later rule."""
        last_rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if (
                max(
                    last_rank_by_token.get(left, _NONE),
                    last_rank_by_token.get(right, _NONE),
                )
                >= rank
            ):
                raise ValueError(f"Merge {rank} uses a token that a later merge makes")
        table = np.array(rules, np.int32).reshape(-1, 3)
        keys = _pair_keys(table[:, 0], table[:, 1])
        order = np.argsort(keys)
        # Append a sentinel key so that `searchsorted` always returns a valid index.
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        return cls(table, keys, np.append(order, _NONE))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NONE
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _PairIndex:
    """Index of pairs by the position of their left symbol. Stale entries are dropped on read."""

    _STEP = 1 << 18

    def __init__(self, words: Ragged, merges: MergeTable):
        self.merges = merges
        self.symbols = words.values.astype(np.int32)
        n_symbols = len(self.symbols)
        self.after = np.arange(1, n_symbols + 1, dtype=np.int32)
        self.before = np.arange(-1, n_symbols - 1, dtype=np.int32)
        self.after[words.offsets[1:] - 1] = _NONE
        self.before[words.starts] = _NONE
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, n_symbols, self._STEP):
            self._add(
                start + np.flatnonzero(self.after[start : start + self._STEP] != _NONE)
            )

    def _add(self, positions: np.ndarray) -> None:
        ranks = self.merges.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        entries = (ranks << 32 | positions)[ranks != _NONE]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.ones(len(positions), bool)
        is_run_start[1:] = self.after[positions[:-1]] != positions[1:]
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def apply_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self.merges.rules[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank), dtype=np.int64)
        positions = positions[self.symbols[positions] == left]
        positions = positions[self.symbols[self.after[positions]] == right]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self.after[positions]
        following = self.after[right_positions]
        self.symbols[right_positions] = _NONE
        self.symbols[positions] = merged
        self.after[positions] = following
        has_next = following != _NONE
        self.before[following[has_next]] = positions[has_next]
        preceding = self.before[positions]
        # Skip neighbours merged in this step, since they are already in `positions`.
        preceding = preceding[
            (preceding != _NONE) & (self.symbols[preceding] != merged)
        ]
        self._add(np.concatenate([preceding, positions[has_next]]))


def apply_merges(words: Ragged, merges: MergeTable) -> Ragged:
    """Apply BPE merges to non-empty words, given as single-symbol ids, and return token ids."""
    index = _PairIndex(words, merges)
    while index.active_ranks:
        index.apply_lowest_rank()
    remaining = np.flatnonzero(index.symbols != _NONE)
    return Ragged(index.symbols[remaining], np.searchsorted(remaining, words.offsets))
