"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries."""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    KeyIndex,
    Ragged,
    distinct,
    offsets_to_segment_ids,
    ranges,
    mark_run_starts,
)

K1, B = 1.2, 0.75
# Upper bounds are floating-point sums, so allow this much rounding error before pruning.
_SCORE_TOLERANCE = 1e-9
_LOW_32_BIT_MASK = 2**32 - 1


class Collection(NamedTuple):
    """BM25 corpus statistics: entry count, total token count and the document frequency of each term."""

    n_entries: int
    n_places: int
    terms: np.ndarray
    n_holders: np.ndarray

    @classmethod
    def of(cls, entries: Ragged) -> "Collection":
        """Compute corpus statistics from `entries`."""
        terms, term_ids = np.unique(entries.values, return_inverse=True)
        doc_freqs = np.bincount(
            distinct(term_ids << 32 | offsets_to_segment_ids(entries.offsets)) >> 32
        )
        return cls(len(entries.offsets) - 1, len(entries.values), terms, doc_freqs)


class Bm25Index:
    """An inverted index of non-empty entries, each a row of 64-bit terms.

    Scores are normalized so that an entry scores 1 for a query containing all of its terms. The same threshold then
    works for short and long entries. Each posting list is split into blocks, one for each range of `block_size`
    entries, and each block stores its maximum score.

    With `min_places`, each entry's scores are instead divided by a lower bound on the score of a query that matches
    that many of its token positions. A threshold of 1 then finds all such queries, and prunes each entry by its own
    bound. If the entries are a subset of a larger `collection`, they are scored with that collection's statistics.

    Attributes:
        units: The normalized score that is rescaled to 1 for each entry.
    """

    def __init__(
        self,
        entries: Ragged,
        block_size: int = 16,
        min_places: np.ndarray | None = None,
        collection: Collection | None = None,
    ):
        self._block_size = block_size
        self._terms = KeyIndex()
        lengths = np.diff(entries.offsets)
        term_ids, _ = self._terms.intern(entries.values)
        postings, term_freqs = np.unique(
            term_ids << 32 | offsets_to_segment_ids(entries.offsets), return_counts=True
        )
        term_ids = postings >> 32
        entry_ids = postings & _LOW_32_BIT_MASK
        collection = collection or Collection.of(entries)
        doc_freqs = collection.n_holders[
            KeyIndex(collection.terms).find(self._terms.keys)
        ][term_ids]
        idf = np.log1p((collection.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = (
            lengths[entry_ids] * collection.n_entries / max(collection.n_places, 1)
        )
        scores = (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * relative_length))
        )
        self._scores = scores / np.bincount(entry_ids, scores)[entry_ids]
        self._slots = entry_ids % block_size
        self.units = np.ones(len(lengths))
        if min_places is not None:
            np.minimum.at(
                self.units, entry_ids, min_places[entry_ids] * self._scores / term_freqs
            )
            self._scores /= self.units[entry_ids]

        # Blocks are looked up by (term, range) but numbered by (range, term), so sorting cursors sorts them by range.
        self._block_keys, starts, sizes = np.unique(
            term_ids << 32 | entry_ids // block_size,
            return_index=True,
            return_counts=True,
        )
        order = np.argsort(self._block_keys & _LOW_32_BIT_MASK, kind="stable")
        self._block_numbers = np.argsort(order)
        self._term, self._range = (
            self._block_keys[order] >> 32,
            self._block_keys[order] & _LOW_32_BIT_MASK,
        )
        self._first = starts[order]
        self._size = sizes[order]
        self._block_max = np.maximum.reduceat(self._scores, starts)[order]
        self._term_max = np.maximum.reduceat(
            self._scores, np.flatnonzero(mark_run_starts(term_ids))
        )[self._term]
        self._next = self._seek(self._term, self._range + 1)
        self._head = self._seek(np.arange(len(self._terms)), 0)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id, or -1 if the term is not indexed."""
        return self._terms.find(terms)

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, entry id and score of every pair that reaches a positive `threshold`.

        `queries` and `term_ids` are parallel arrays pairing query ids with indexed terms; duplicate pairs count once.
        Each query has one cursor per posting list. Each iteration uses the term upper bounds to find the pivot, the
        first range that could reach the threshold, and advances the cursors to it. Its postings are scored only if
        the sum of the block maxima also reaches the threshold.
        """
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        n_queries = queries.max(initial=-1) + 1
        cursors = distinct(queries << 32 | self._head[term_ids])
        while len(cursors):
            queries, blocks, pivots = self._to_pivots(
                cursors >> 32, cursors & _LOW_32_BIT_MASK, threshold
            )
            at_pivot = np.flatnonzero((blocks >= 0) & (self._range[blocks] == pivots))
            pivot_queries = queries[at_pivot]
            pivot_blocks = blocks[at_pivot]
            may_match = (
                np.bincount(pivot_queries, self._block_max[pivot_blocks], n_queries)
                >= threshold - _SCORE_TOLERANCE
            )
            should_score = may_match[pivot_queries]
            results.append(
                self._score(
                    pivot_queries[should_score], pivot_blocks[should_score], threshold
                )
            )
            blocks[at_pivot] = self._next[pivot_blocks]
            cursors = np.sort((queries << 32 | blocks)[blocks >= 0], kind="stable")
        return tuple(map(np.concatenate, zip(*results)))

    def _to_pivots(
        self, queries: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Advance sorted cursors to their query's pivot range, and drop queries without a pivot."""
        starts = np.flatnonzero(mark_run_starts(queries))
        sizes = np.diff(starts, append=len(queries))
        cumulative_bounds = np.cumsum(self._term_max[blocks])
        bound_offsets = cumulative_bounds[starts] - self._term_max[blocks[starts]]
        pivot_cursors = np.searchsorted(
            cumulative_bounds, bound_offsets + threshold - _SCORE_TOLERANCE
        )
        has_pivot = pivot_cursors < starts + sizes
        pivots = np.repeat(
            self._range[blocks[pivot_cursors[has_pivot]]], sizes[has_pivot]
        )
        is_active = np.repeat(has_pivot, sizes)
        queries = queries[is_active]
        blocks = blocks[is_active]
        before_pivot = np.flatnonzero(self._range[blocks] < pivots)
        blocks[before_pivot] = self._seek(
            self._term[blocks[before_pivot]], pivots[before_pivot]
        )
        return queries, blocks, pivots

    def _seek(self, term_ids: np.ndarray, min_ranges: np.ndarray | int) -> np.ndarray:
        """Return each term's first block at or after the given range, or -1 if there is none."""
        positions = np.searchsorted(self._block_keys, term_ids << 32 | min_ranges)
        blocks = self._block_numbers.take(positions, mode="clip")
        return np.where(
            (positions < len(self._block_keys)) & (self._term[blocks] == term_ids),
            blocks,
            -1,
        )

    def _score(
        self, queries: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        is_first = mark_run_starts(queries)
        sizes = self._size[blocks]
        postings = ranges(self._first[blocks], sizes)
        score_indices = (
            np.repeat((np.cumsum(is_first) - 1) * self._block_size, sizes)
            + self._slots[postings]
        )
        scores = np.bincount(score_indices, self._scores[postings])
        matches = np.flatnonzero(scores >= threshold - _SCORE_TOLERANCE)
        rows, slots = np.divmod(matches, self._block_size)
        return (
            queries[is_first][rows],
            self._range[blocks[is_first][rows]] * self._block_size + slots,
            scores[matches],
        )
