"""Three ever dearer tests of whether two shingle sets are similar. The first two rule out no pair that should pass."""

import math
import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

from riskloom.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    iter_batch_slices,
    ranges,
    sum_segments,
)

N_PLANES = 4
PARITY_BITS_PER_SHINGLE = 2
_CACHED_WORDS = 1 << 16


def meets_jaccard_threshold(
    n_common: np.ndarray, n_together: np.ndarray, min_percent: int
) -> np.ndarray:
    """Tell whether two sets whose sizes add up to `n_together` have a Jaccard similarity of at least `min_percent`."""
    return 100 * n_common >= min_percent * (n_together - n_common)


class BitPlanes:
    """The lowest `N_PLANES` bits of every symbol of some signatures, with one word for each bit of 64 symbols.

    Symbols that differ in these bits differ as a whole, so a distance here is never above the signatures' own.
    """

    def __init__(self, rows: Ragged):
        words = rows.values.view(np.uint64).reshape(len(rows.offsets) - 1, -1, N_PLANES)
        self._planes = np.ascontiguousarray(words.transpose(1, 2, 0))

    @staticmethod
    def pack(signatures: np.ndarray) -> Ragged:
        """Return one row of words for each signature."""
        n_rows = len(signatures)
        n_words = math.ceil(signatures.shape[1] / 64)
        symbols = np.zeros((n_rows, 64 * n_words), np.uint8)
        symbols[:, : signatures.shape[1]] = signatures % (1 << N_PLANES)
        bits = (
            symbols.reshape(n_rows, n_words, 1, 64)
            >> np.arange(N_PLANES, dtype=np.uint8)[:, None]
            & 1
        )
        return Ragged(
            np.packbits(bits).view("<i8"), np.arange(n_rows + 1) * n_words * N_PLANES
        )

    @staticmethod
    def distance(one: Column, other: Column, n_symbols: int) -> Column:
        """Return `distances` for two columns of packed rows."""
        changes = [
            one[word].bitwiseXOR(other[word])
            for word in range(math.ceil(n_symbols / 64) * N_PLANES)
        ]
        groups = (
            changes[first : first + N_PLANES]
            for first in range(0, len(changes), N_PLANES)
        )
        return sum(
            bit_count(reduce(lambda some, more: some.bitwiseOR(more), group))
            for group in groups
        )

    def distances(self, ones: np.ndarray | int, others: np.ndarray) -> np.ndarray:
        """Count for each pair of rows the symbols that differ."""
        distances = np.zeros(len(others), np.int32)
        for planes in self._planes:
            distances += np.bitwise_count(
                reduce(operator.or_, (plane[ones] ^ plane[others] for plane in planes))
            )
        return distances


class ParitySketches:
    """Odd sketches of some sets (Mitzenmacher et al., 2014): each shingle flips one of a power of two of bits.

    Common shingles cancel out, so two sketches differ in at most as many bits as their sets in shingles. At two to
    four bits a shingle, a sixteenth of the text, they rule out nearly all pairs that miss 0.8 by more than 0.03.
    """

    def __init__(self, rows: Ragged):
        self._widths = np.diff(rows.offsets)
        halves = self._widths // 2
        lower = ranges(rows.offsets[:-1], halves)
        # A sketch that is folded in half is the sketch of its set at the next smaller width.
        folded = rows.values[lower] ^ rows.values[lower + np.repeat(halves, halves)]
        words = np.concatenate([rows.values, folded]).view(np.uint64)
        self._whole_then_folded = Ragged(
            words, lengths_to_offsets(np.concatenate([self._widths, halves]))
        )

    @staticmethod
    def pack(sets: Ragged) -> Ragged:
        """Return one row of words for each set."""
        sizes = np.diff(sets.offsets)
        n_bits = 1 << np.frexp(np.maximum(PARITY_BITS_PER_SHINGLE * sizes, 64) - 1)[
            1
        ].astype(np.int64)
        offsets = lengths_to_offsets(n_bits)
        flipped = np.repeat(offsets[:-1], sizes) + (
            sets.values.view(np.int64) & np.repeat(n_bits - 1, sizes)
        )
        bits = np.bincount(flipped, minlength=offsets[-1]).astype(np.uint8) & 1
        return Ragged(np.packbits(bits).view("<i8"), offsets // 64)

    def least_differences(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return for each pair a lower bound on the shingles that only one has; 0 if their widths are far apart."""
        own = self._widths[ones]
        theirs = self._widths[others]
        ones, others = ones + len(self._widths) * (own > theirs), others + len(
            self._widths
        ) * (theirs > own)
        comparable = np.flatnonzero((own <= 2 * theirs) & (theirs <= 2 * own))
        differences = np.zeros(len(ones), np.int64)
        for part in iter_batch_slices(own[comparable], _CACHED_WORDS):
            one, other = (
                self._whole_then_folded.take(rows[comparable[part]])
                for rows in (ones, others)
            )
            differences[comparable[part]] = sum_segments(
                np.bitwise_count(one.values ^ other.values), one.offsets
            )
        return differences


class ExactShingleSets:
    """Whole shingle sets, for exact comparisons."""

    def __init__(self, sets: Ragged):
        _, numbers, n_holders = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = n_holders[numbers] > 1
        self._sizes = np.diff(sets.offsets)
        self._n_shared = sum_segments(is_shared, sets.offsets)
        self._shared = Ragged(numbers[is_shared], lengths_to_offsets(self._n_shared))
        self._marks = np.zeros(len(n_holders), bool)

    def similar(self, doc: int, others: np.ndarray, min_percent: int) -> np.ndarray:
        """Return those of `others` that are similar to `doc`. Shingles that nobody else has rule most out early."""

        def reaching(others: np.ndarray, n_common: np.ndarray) -> np.ndarray:
            return others[
                meets_jaccard_threshold(
                    n_common, self._sizes[doc] + self._sizes[others], min_percent
                )
            ]

        others = reaching(
            others, np.minimum(self._n_shared[others], self._n_shared[doc])
        )
        theirs = self._shared.take(others)
        self._marks[self._shared.row(doc)] = True
        n_common = sum_segments(self._marks[theirs.values], theirs.offsets)
        self._marks[self._shared.row(doc)] = False
        return reaching(others, n_common)
