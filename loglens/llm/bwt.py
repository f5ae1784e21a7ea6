"""Detection of long repeated substrings in a byte block using the Burrows-Wheeler transform (BWT).

The LCP array is computed as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), but capped at a threshold.
The block is treated as a cyclic string, so it needs no separators and may contain any byte.
"""

import numpy as np

from loglens.llm.ragged import Ragged, lengths_to_offsets, ranges, run_starts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BLOCK_BYTES = 1 << 21


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array by prefix doubling, sorted on at least the first `depth` bytes."""
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(f"Can't index a block of {len(data)} bytes")
    position_bits = max(len(data) - 1, 1).bit_length()
    positions = np.arange(len(data), dtype=np.uint32)
    ranks = data.astype(np.uint32)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for slot in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -slot * prefix_length)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & (1 << position_bits) - 1).view(np.int64)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        keys >>= position_bits
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)
        rank_bits = position_bits


class RunLengthBwt:
    """A run-length encoded BWT. The rows of a run stay contiguous under the LF mapping."""

    def __init__(self, bwt: np.ndarray):
        starts = run_starts(bwt)
        lengths = np.diff(starts, append=len(bwt))
        runs_by_byte = np.argsort(bwt[starts], kind="stable")
        self.run_of_row = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
        self.starts, self.ends = starts, starts + lengths
        self.shifts = np.empty(len(starts), np.int64)
        self.shifts[runs_by_byte] = (
            lengths_to_offsets(lengths[runs_by_byte])[:-1] - starts[runs_by_byte]
        )

        same_byte_indices = np.flatnonzero(np.diff(bwt[starts[runs_by_byte]]) == 0)
        self.previous_end = np.zeros(len(starts), np.int64)
        self.previous_end[runs_by_byte[same_byte_indices + 1]] = self.ends[
            runs_by_byte[same_byte_indices]
        ]
        self.next_start = np.full(len(starts), len(bwt))
        self.next_start[runs_by_byte[same_byte_indices]] = starts[
            runs_by_byte[same_byte_indices + 1]
        ]

    def extend_backward(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint row intervals of strings `w` to the intervals of all strings `cw` that occur."""
        first_runs = self.run_of_row.take(lows).astype(np.int64)
        shifts = self.shifts.take(first_runs)
        multi_run = np.flatnonzero(self.ends.take(first_runs) < highs)
        new_lows = lows + shifts
        new_highs = highs + shifts
        if not len(multi_run):
            return new_lows, new_highs

        # The first and last run of each byte within an interval give the bounds of one new interval.
        n_runs = self.run_of_row[highs[multi_run] - 1] - first_runs[multi_run] + 1
        runs = ranges(first_runs[multi_run], n_runs)
        low = np.repeat(lows[multi_run], n_runs)
        high = np.repeat(highs[multi_run], n_runs)
        shifts = self.shifts[runs]
        split_lows = (np.maximum(self.starts[runs], low) + shifts)[
            self.previous_end[runs] <= low
        ]
        split_highs = (np.minimum(self.ends[runs], high) + shifts)[
            self.next_start[runs] >= high
        ]
        split_lows.sort()
        split_highs.sort()
        new_lows[multi_run], new_highs[multi_run] = (
            split_lows[: len(multi_run)],
            split_highs[: len(multi_run)],
        )
        return (
            np.concatenate([new_lows, split_lows[len(multi_run) :]]),
            np.concatenate([new_highs, split_highs[len(multi_run) :]]),
        )


def bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each row's longest common prefix length with the previous row, capped at `threshold`.

    Level `n` of a breadth-first search extends intervals of `n`-byte strings backward by one byte.
    If a new interval ends at a row whose LCP is unset, that LCP is `n`, and only those intervals
    advance to the next level. Values are therefore assigned in increasing order, each exactly once.
    """
    index = RunLengthBwt(bwt)
    lcp = np.full(len(bwt) + 1, threshold, np.min_scalar_type(threshold))
    lcp[[0, -1]] = 0
    lows, highs = np.array([0]), np.array([len(bwt)])
    for level in range(threshold):
        lows, highs = index.extend_backward(lows, highs)
        unvisited = np.flatnonzero(lcp.take(highs) == threshold)
        if not len(unvisited):
            break
        lows = lows.take(unvisited)
        highs = highs.take(unvisited)
        lcp[highs] = level
    return lcp[:-1]


def find_repeated_windows(
    segments: Ragged, segment_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start positions of all `width`-byte windows that occur at least twice.

    Windows do not cross segment boundaries. `segment_counts` gives how often each segment occurs.
    """
    data = segments.values
    windows = segments.windows(width)
    if not len(windows.values):
        return windows.values
    weights = np.zeros(len(data), np.uint8)
    weights[windows.values] = np.repeat(
        np.minimum(segment_counts, 2).astype(np.uint8), windows.lengths
    )

    order = suffix_array(data, width)
    group_ids = np.cumsum(bounded_lcp(data[order - 1], width) < width, dtype=np.int32)
    window_rows = np.flatnonzero(weights[order])
    group_ids = group_ids[window_rows]
    positions = order[window_rows]
    occurrences = np.bincount(group_ids, weights[positions])
    return np.sort(positions[occurrences[group_ids] >= 2])
