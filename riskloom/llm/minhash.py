"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from riskloom.llm.arrays import (
    Ragged,
    hash_windows,
    mix_hashes,
    lengths_to_offsets,
    iter_batch_slices,
    mark_run_starts,
    sum_segments,
)
from riskloom.llm.words import Words

# Number of shingles permuted per batch, sized to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 15


def shingle_sets(texts: Sequence[bytes], width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after lowercasing A-Z.

    A text with fewer than `width` words yields a single shingle of all its words, and a text without words yields none.
    """
    words = Words([text.lower() for text in texts])
    _, hashes = words.windows(width)
    shingle_counts = np.maximum(words.counts - width + 1, 0)
    short_text_ids = np.flatnonzero((shingle_counts == 0) & (words.counts > 0))
    word_hashes = Ragged(words.hashes, words.offsets)
    short_text_hashes = [
        hash_windows(word_hashes.row(text_id), words.counts[text_id])[0]
        for text_id in short_text_ids
    ]
    hashes = np.insert(
        hashes,
        lengths_to_offsets(shingle_counts)[short_text_ids],
        np.array(short_text_hashes, np.uint64),
    )
    shingle_counts[short_text_ids] = 1

    shingles = Ragged(hashes, lengths_to_offsets(shingle_counts))
    for text_id in range(len(texts)):
        shingles.row(text_id).sort()
    is_first_occurrence = mark_run_starts(hashes)
    is_first_occurrence[shingles.offsets[:-1][shingle_counts > 0]] = True
    return Ragged(
        hashes[is_first_occurrence],
        lengths_to_offsets(sum_segments(is_first_occurrence, shingles.offsets)),
    )


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing over `n_chunks` chunks, each of `chunk_symbols` MinHash values truncated to `bits` bits.

    If two signatures differ in at most `radius` symbols, then by the pigeonhole principle some chunk differs in at
    most `chunk_errors` (Norouzi et al., 2012). Each chunk therefore gets one join key per combination of that many
    omitted symbols, and any two signatures within the radius are guaranteed to share a key.

    The defaults target a similarity of 0.8: such a pair differs in 25 of 125 symbols on average, and the radius is 49.
    """

    n_chunks: int = 25
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if not (0 <= self.chunk_errors < self.chunk_symbols and 1 <= self.bits <= 16):
            raise ValueError(
                "A chunk needs more symbols than errors, and a symbol from 1 to 16 bits."
            )

    @property
    def n_symbols(self) -> int:
        """The length of a signature."""
        return self.n_chunks * self.chunk_symbols

    @property
    def n_keys(self) -> int:
        """The number of join keys per signature."""
        return self.n_chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures outside the radius."""
        n = self.n_symbols
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Return one MinHash signature row per shingle set; an empty set gets all zeros."""
        multipliers = (
            mix_hashes(np.arange(1, self.n_symbols + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        hashes = shingles.values.astype(np.uint32) | 1
        non_empty_rows = np.flatnonzero(np.diff(shingles.offsets))
        min_hashes = np.zeros((self.n_symbols, len(shingles.offsets) - 1), np.uint32)
        for batch_slice in iter_batch_slices(
            np.diff(shingles.offsets)[non_empty_rows], _CACHED_SHINGLES
        ):
            rows = non_empty_rows[batch_slice]
            batch_hashes = hashes[
                shingles.offsets[rows[0]] : shingles.offsets[rows[-1] + 1]
            ]
            starts = shingles.offsets[rows] - shingles.offsets[rows[0]]
            min_hashes[:, rows] = [
                np.minimum.reduceat(batch_hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        return np.ascontiguousarray(
            mix_hashes(min_hashes.T.astype(np.uint64)) >> 64 - self.bits, "<u2"
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit join keys for each signature."""
        symbol_hashes = mix_hashes(
            signatures + (np.arange(1, self.n_symbols + 1, dtype=np.uint64) << 16)
        )
        chunks = symbol_hashes.reshape(
            len(signatures), self.n_chunks, self.chunk_symbols
        )
        chunk_sums = chunks.sum(axis=2)
        error_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        return np.hstack(
            [
                chunk_sums - chunks[:, :, list(omitted)].sum(axis=2)
                for omitted in error_positions
            ]
        )
