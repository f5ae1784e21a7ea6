"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020), and Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of
probability distributions" (2018). If no shingle repeats, this equals ordinary Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglens.llm.hashing import (
    GOLDEN_GAMMA,
    Words,
    ngram_hashes,
    is_non_whitespace,
    mix64,
    pad_rows,
)
from loglens.llm.ragged import (
    Ragged,
    block_slices,
    byte_lengths,
    lengths_to_offsets,
    run_starts,
)

# Floating-point error can put a similarity that exactly meets the threshold this far below it.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, and their weights.

    A shingle that occurs `n` times has weight `1 + ln n`. With raw counts, a phrase repeated a few
    hundred times would dominate the similarity and make otherwise unrelated texts match.
    """

    hashes: Ragged
    weights: Ragged

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Build shingles from lowercased words, split on ASCII whitespace.

        A text with fewer than `n_words` words, even an empty one, becomes a single shingle.
        """
        text_bytes = Ragged.of_bytes(pc.utf8_lower(texts))
        words = Words.of(text_bytes, is_non_whitespace(text_bytes.values)).hashes
        padded = np.insert(words.values, words.starts[words.lengths == 0], 0)
        words = Ragged(padded, lengths_to_offsets(np.maximum(words.lengths, 1)))
        ngrams = ngram_hashes(pad_rows(words, n_words), n_words)
        for row in range(len(ngrams)):
            ngrams[row].sort()
        unique_indices = run_starts(ngrams.values, ngrams.owners())
        offsets = np.searchsorted(unique_indices, ngrams.offsets)
        weights = 1 + np.log(np.diff(unique_indices, append=len(ngrams.values)))
        return cls(
            Ragged(ngrams.values[unique_indices], offsets), Ragged(weights, offsets)
        )


def shingle_pairs(
    left_texts: pa.Array, right_texts: pa.Array, n_words: int
) -> Iterator[tuple[slice, Shingles, list[list[int]]]]:
    """Shingle text pairs block by block.

    Yields each block's slice, the shingles of its distinct texts, and each pair's two row indices
    into those shingles.
    """
    for block in block_slices(byte_lengths(left_texts) + byte_lengths(right_texts)):
        encoded = pa.concat_arrays(
            [left_texts[block], right_texts[block]]
        ).dictionary_encode()
        pairs = encoded.indices.to_numpy().reshape(2, -1).T.tolist()
        yield block, Shingles.of(encoded.dictionary, n_words), pairs


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of `size` registers for each text.

    Two signatures match in each register with probability equal to the texts' probability Jaccard.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
    random register, which stores the shingle with the earliest arrival. A process stops once its
    time passes the maximum over its text's registers, so most shingles of a long text need only
    one draw.
    """
    n_texts = len(shingles.hashes)
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    seeds, rates, text_ids = (
        shingles.hashes.values,
        shingles.weights.values,
        shingles.hashes.owners(),
    )
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # Short texts need many arrivals per shingle, so the number of draws per pass grows.
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        n_drawn += len(draws)
        random_bits = mix64(seeds + (draws[:, None] + 1) * GOLDEN_GAMMA)
        uniform = ((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        registers = (
            text_ids * size + ((random_bits & 0xFFFFFFFF) * size >> 32).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, registers, times.ravel())
        min_indices = np.flatnonzero(min_times[registers] == times.ravel())
        signatures[registers[min_indices]] = seeds[min_indices % len(seeds)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_ids]
        )
        seeds, rates, text_ids, last_times = (
            arr[active] for arr in (seeds, rates, text_ids, times[-1])
        )
    return signatures.reshape(n_texts, size)


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of consecutive registers, seeding by band index to keep bands distinct."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    hashes = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        hashes = mix64(hashes * GOLDEN_GAMMA + bands[:, :, row])
    return hashes


def parity_bits(signatures: np.ndarray) -> np.ndarray:
    """Pack the lowest bit of each register into 64-bit words.

    Unequal registers differ in this bit with probability 1/2.
    """
    bits = np.pad(signatures & 1, ((0, 0), (0, -signatures.shape[1] % 64))).astype(bool)
    return np.packbits(bits, axis=1).view(np.uint64)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Compute the exact probability Jaccard similarity of rows `left` and `right`.

    This is the sum of `1 / sum_j max(x_j / x_i, y_j / y_i)` over the shared shingles `i`. With
    shingles sorted by `x / y`, the maximum is the `y` term for `j < i` and the `x` term otherwise.
    """
    left_hashes = shingles.hashes[left]
    right_hashes = shingles.hashes[right]
    indices = np.minimum(right_hashes.searchsorted(left_hashes), len(right_hashes) - 1)
    is_shared = right_hashes[indices] == left_hashes
    all_x = shingles.weights[left]
    all_y = shingles.weights[right]
    x, y = all_x[is_shared], all_y[indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = all_x.sum() - (x.cumsum() - x)
    y_prefix_sum = all_y.sum() - y.sum() + (y.cumsum() - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
