"""Detect and collapse periodic runs: spans in which a text repeats the same word sequence consecutively.

A run is a maximal repetition: extending it by a word in either direction would break its smallest period. Every run
has a period that is the longest Lyndon word starting at its position, under either the word order or its reverse
(Bannai et al., 2017), which gives two candidates per word. Each is extended in constant time, to the right using the
suffix tree of the text and to the left using that of the reversed text. Period length is unbounded, and words are
compared exactly rather than by hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from riskloom.llm.arrays import (
    Ragged,
    offsets_to_segment_ids,
    iter_batch_slices,
    mark_run_starts,
)
from riskloom.llm.batches import TEXT, annotate, apply_batch_udf
from riskloom.llm.suffix_trees import SuffixTrees
from riskloom.llm.words import Words
from riskloom.runtime import ship_package

# Bytes of text whose suffix trees are traversed in one batch, sized to keep their arrays in the CPU cache.
_SUFFIX_TREE_BATCH_BYTES = 1 << 16
_RESULT_FIELDS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for reporting a run: it must span at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run holds its period at least twice.")


def find_runs(docs: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Add the `n_words`, `runs` and `collapsed_text` columns without a shuffle.

    Each run has a zero-based `start`, a `length` and a `period`, all measured in words. Runs may overlap and are
    sorted by start and period. The collapsed text omits every word that a run covers after its first period, along
    with the whitespace before that word. A null or empty text has no runs and collapses to an empty string.
    """
    return annotate(docs, partial(_describe, criteria), _RESULT_FIELDS)


def collapse_runs(docs: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Replace each text with the `collapsed_text` from `find_runs`. Nulls are preserved and no columns are added."""
    ship_package(docs.sparkSession)
    collapsed = apply_batch_udf(partial(_describe, criteria), _RESULT_FIELDS)[
        "collapsed_text"
    ]
    return docs.withColumn(TEXT, when(col(TEXT).isNotNull(), collapsed))


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_sequence_runs(
    sequences: Sequence[list[int]], criteria: RunCriteria
) -> list[np.ndarray]:
    """Return the sorted runs in each sequence of non-negative symbols, as rows of (start, length, period)."""
    trees = SuffixTrees(sequences)
    offsets = trees.offsets
    sequence_ids = offsets_to_segment_ids(trees.offsets)
    root_starts = np.tile(np.arange(len(sequence_ids)), 2)
    root_ends = np.concatenate(
        [_next_smaller(trees.visits), _next_smaller(-trees.visits)]
    )
    sequence_ends = offsets[sequence_ids[root_starts] + 1] - 1
    root_starts = root_starts[root_ends < sequence_ends]
    root_ends = root_ends[root_ends < sequence_ends]
    sequence_ids = sequence_ids[root_starts]
    periods = root_ends - root_starts
    right_extensions = trees.common_extensions(root_starts, root_ends)

    trees = SuffixTrees([sequence[::-1] for sequence in sequences])
    reverse_offsets = (offsets[:-1] + offsets[1:] - 1)[sequence_ids]
    left_extensions = trees.common_extensions(
        reverse_offsets - root_starts, reverse_offsets - root_ends
    )

    lengths = left_extensions + periods + right_extensions
    meets_criteria = lengths >= np.maximum(
        criteria.min_words, criteria.min_repeats * periods
    )
    # A run is detected once per repetition, so deduplicate by keeping only the first.
    selected = np.flatnonzero(meets_criteria & (left_extensions < periods))
    selected = selected[
        np.lexsort(
            [periods[selected], root_starts[selected] - left_extensions[selected]]
        )
    ]
    starts = root_starts[selected] - left_extensions[selected]
    runs = np.stack(
        [
            starts - offsets[sequence_ids[selected]],
            lengths[selected],
            periods[selected],
        ],
        axis=1,
    )
    return np.split(runs, np.searchsorted(starts, offsets[1:-1]))


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller rank for each position, or `len(ranks)` if there is none.

    This is the exclusive end of the longest Lyndon word starting at that position.
    """
    size = len(ranks)
    values = [*ranks.tolist(), int(ranks.min()) - 1]
    next_positions = [size] * size
    for pos in reversed(range(size)):
        next_pos, value = pos + 1, values[pos]
        while values[next_pos] > value:
            next_pos = next_positions[next_pos]
        next_positions[pos] = next_pos
    return np.fromiter(next_positions, np.int64, size)


def _describe(
    criteria: RunCriteria, texts: list[bytes]
) -> tuple[list[int], pa.ListArray, list[bytes]]:
    n_words, runs = [], []
    for batch in iter_batch_slices(list(map(len, texts)), _SUFFIX_TREE_BATCH_BYTES):
        # Encode each word as the index of its first occurrence in the text.
        sequences = [
            list(map({}.setdefault, text.split(), count())) for text in texts[batch]
        ]
        n_words += map(len, sequences)
        runs += find_sequence_runs(sequences, criteria)
    structs = pa.StructArray.from_arrays(
        list(np.concatenate(runs).T), ["start", "length", "period"]
    )
    return (
        n_words,
        Ragged(structs, np.cumsum([0, *map(len, runs)])).to_arrow(),
        list(map(_collapse_text, texts, runs)),
    )


def _collapse_text(text: bytes, runs: np.ndarray) -> bytes:
    if len(runs) == 0:
        return text
    words, (starts, lengths, periods) = Words([text]), runs.T
    start_counts, end_counts = (
        np.bincount(starts + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    # The first word is always kept, so the boundaries alternate between the start and end of a removed span.
    boundaries = np.flatnonzero(
        mark_run_starts(np.cumsum(start_counts - end_counts) > 0)
    )[1:]
    byte_offsets = [
        0,
        *(words.ends[boundaries - 1] - words.text_starts[0]).tolist(),
        len(text),
    ]
    return b"".join(
        text[start:end]
        for start, end in zip(byte_offsets[0::2], byte_offsets[1::2], strict=True)
    )
