"""Feature binning. The bin edges are the candidate split thresholds for trees."""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    size,
    spark_partition_id,
    when,
)

from riskloom.models.passes import Blocks, Sums, as_matrix, deserialize_payloads
from riskloom.runtime import materialize
from riskloom.schema import VECTOR

N_BINS = 32
# Up to this row count, a single task ranks all values of a feature, which takes fewer jobs. Does not affect the bins.
ONE_TASK_ROWS = 20_000
# Approximate number of buckets per feature used to pre-aggregate larger inputs. Does not affect the bins.
N_BUCKETS = 2048

_QUANTILE_PROBABILITIES = [i / N_BINS for i in range(N_BINS + 1)]

_FeatureSummaries = list[tuple[int, list[float], list[float] | None]]


@dataclass(frozen=True)
class Binning:
    """The bins of all features. A value equal to a bin edge falls in the lower bin.

    Attributes:
        borders: Bin edges per feature. With at most `N_BINS` distinct values, every value but the maximum is an edge,
            regardless of frequency. Otherwise, the edges are the distinct exact quantiles below the maximum.
        usual: For each feature, the bin that contains the most quantiles.
    """

    borders: list[np.ndarray]
    usual: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, n_rows: int) -> "Binning":
        """Fit the bins on all `n_rows` rows. The `features` column must be an array."""
        summaries = (
            _summarize_features(rows)
            if n_rows <= ONE_TASK_ROWS
            else _summarize_by_bucket(rows, n_rows)
        )
        edges, modal_bins = [], []
        for _, quantiles, distinct_values in sorted(summaries):
            edges.append(np.unique(distinct_values or quantiles)[:-1])
            modal_bins.append(
                np.bincount(np.searchsorted(edges[-1], quantiles)).argmax()
            )
        return cls(edges, np.array(modal_bins, np.uint8))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The global index of each feature's first bin, followed by the total bin count."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.borders)])

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Map a (rows, features) matrix of values to bin indices, stored in column-major order."""
        columns = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.borders, values.T, strict=True)
        ]
        return np.array(columns, np.uint8).T

    def upper_borders(self, features: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the inclusive upper edge of each given bin."""
        return np.concatenate([np.append(edges, np.inf) for edges in self.borders])[
            self.offsets[features] + bins
        ]


class _ValueCounts(NamedTuple):
    """The sorted distinct values of a feature in one block, with their row counts."""

    values: np.ndarray
    counts: np.ndarray


class _Buckets(NamedTuple):
    """Contiguous value ranges of a feature: each one's lower bound, and whether its exact values are needed."""

    starts: np.ndarray
    is_searched: np.ndarray


def _summarize_features(rows: DataFrame) -> _FeatureSummaries:
    """Return each feature's index and quantiles, plus its distinct values if there are at most `N_BINS`."""
    values_df = rows.select(posexplode(VECTOR).alias("feature", "value"))
    distinct_values = collect_set(col("value") + 0)
    discrete_values = when(size(distinct_values) <= N_BINS, distinct_values)
    return (
        values_df.groupBy("feature")
        .agg(percentile("value", _QUANTILE_PROBABILITIES), discrete_values)
        .collect()
    )


def _summarize_by_bucket(rows: DataFrame, n_rows: int) -> _FeatureSummaries:
    """Like `_summarize_features`, but no task holds an entire feature and only values near a quantile are shuffled.

    Row counts per bucket identify exactly which buckets contain a quantile. Only the size of the other buckets
    matters, so each is collapsed to a single value.
    """
    with closing(Blocks.of(rows.select(VECTOR), _count_values)) as blocks:
        starts = _compute_bucket_starts(blocks, n_rows)
        buckets = blocks.concluding(partial(_select_search_buckets, starts)).total(
            partial(_count_rows_per_bucket, starts)
        )
        merged_df = blocks.table.mapInArrow(
            partial(_merge_value_counts, buckets),
            "feature int, value double, count long",
        )
        counts_df = merged_df.groupBy("feature", "value").agg(
            F.sum("count").alias("count")
        )
        return _summarize_by_range(
            counts_df,
            n_rows,
            {feature for feature, b in enumerate(buckets) if b.is_searched.all()},
        )


def _count_values(rows: pa.RecordBatch) -> list[_ValueCounts]:
    # Adding 0 normalizes -0.0 to 0.0.
    return [
        _ValueCounts(*np.unique(column + 0.0, return_counts=True))
        for column in as_matrix(rows[VECTOR]).T
    ]


def _compute_bucket_starts(blocks: Blocks, n_rows: int) -> list[np.ndarray]:
    """Return each feature's bucket lower bounds: -inf, then values sampled at evenly spaced ranks in every block."""
    step = math.ceil(n_rows / N_BUCKETS)

    def sample_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, value_counts in zip(
                batch["seed"].to_pylist(), deserialize_payloads([batch]), strict=True
            ):
                # Use a random offset: blocks have similar distributions, so equal ranks would give near-identical values.
                ranks = np.arange(
                    np.random.default_rng(seed).integers(step),
                    value_counts[0].counts.sum(),
                    step,
                )
                samples = [
                    values[np.searchsorted(counts.cumsum(), ranks, "right")]
                    for values, counts in value_counts
                ]
                yield pa.record_batch(
                    {"feature": np.arange(len(samples)), "picked": samples}
                )

    seeded_df = blocks.table.withColumn("seed", monotonically_increasing_id())
    by_feature = seeded_df.mapInArrow(
        sample_values, "feature long, picked array<double>"
    ).groupBy("feature")
    sample_table = by_feature.agg(
        array_distinct(flatten(collect_list("picked"))).alias("picked")
    ).toArrow()
    return [
        np.union1d(-np.inf, sample.values.to_numpy())
        for sample in sample_table.sort_by("feature")["picked"]
    ]


def _count_rows_per_bucket(
    starts: Sequence[np.ndarray], tallies: Sequence[_ValueCounts]
) -> Sums:
    return tuple(
        np.bincount(
            np.searchsorted(bucket_starts, values, "right") - 1,
            counts,
            len(bucket_starts),
        )
        for bucket_starts, (values, counts) in zip(starts, tallies, strict=True)
    )


def _select_search_buckets(
    starts: Sequence[np.ndarray], feature: int, sizes: np.ndarray
) -> _Buckets:
    """Flag buckets containing a quantile (all, if cardinality may be low) and merge adjacent ones with the same flag."""
    is_searched = np.full(len(sizes), np.count_nonzero(sizes) <= N_BINS)
    is_searched[
        np.searchsorted(sizes.cumsum(), _quantile_ranks(int(sizes.sum())), "right")
    ] = True
    is_run_start = np.append(True, is_searched[1:] != is_searched[:-1])
    return _Buckets(starts[feature][is_run_start], is_searched[is_run_start])


def _merge_value_counts(
    spans: Sequence[_Buckets], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's value counts, collapsing every bucket not flagged for search to its lower bound."""
    for value_counts in deserialize_payloads(batches):
        parts = []
        for feature, ((starts, is_searched), (values, counts)) in enumerate(
            zip(spans, value_counts, strict=True)
        ):
            bucket_ids = np.searchsorted(starts, values, "right") - 1
            merged, offsets = np.unique(
                np.where(is_searched[bucket_ids], values, starts[bucket_ids]),
                return_index=True,
            )
            parts.append(
                (
                    np.full(len(merged), feature, np.int32),
                    merged,
                    np.add.reduceat(counts, offsets),
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*parts))), ["feature", "value", "count"]
        )


def _summarize_by_range(
    tallies: DataFrame, n_rows: int, unmerged_features: Collection[int]
) -> _FeatureSummaries:
    """Summarize features from the `count` per `feature` and `value`. Only `unmerged_features` can be low-cardinality.

    The counts are range-partitioned, and each partition's running total is offset by the total of earlier partitions.
    """
    ranges_df = materialize(
        tallies.repartitionByRange("feature", "value").withColumn(
            "range", spark_partition_id()
        )
    )
    n_distinct = dict(ranges_df.groupBy("feature").count().collect())
    discrete = [
        feature for feature in unmerged_features if n_distinct[feature] <= N_BINS
    ]
    levels = dict(
        ranges_df.filter(col("feature").isin(discrete))
        .groupBy("feature")
        .agg(collect_list("value"))
        .collect()
    )

    sizes = dict(ranges_df.groupBy("range").sum("count").collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes))), initial=0
    )
    window = (
        Window.partitionBy("range")
        .orderBy("feature", "value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_rank = (
        lit(list(offsets))[col("range")]
        + F.sum("count").over(window)
        - col("feature").cast("long") * n_rows
    )
    positions = _quantile_positions(n_rows)
    ranks = _quantile_ranks(n_rows)
    matched_ranks = F.filter(
        lit(ranks),
        lambda rank: (col("end") - col("count") <= rank) & (rank < col("end")),
    )
    candidates_df = ranges_df.withColumn("end", end_rank).filter(
        _is_near_quantile(n_rows)
    )
    matches = candidates_df.select("feature", explode(matched_ranks), "value").collect()
    value_by_rank = {(feature, rank): value for feature, rank, value in matches}

    def interpolate(feature: int, pos: float) -> float:
        low = value_by_rank[feature, math.floor(pos)]
        high = value_by_rank[feature, math.ceil(pos)]
        return low if low == high else (1 - pos % 1) * low + pos % 1 * high

    features = {feature for feature, _ in value_by_rank}
    return [
        (feature, [interpolate(feature, pos) for pos in positions], levels.get(feature))
        for feature in features
    ]


def _quantile_positions(n_rows: int) -> list[float]:
    return [probability * (n_rows - 1) for probability in _QUANTILE_PROBABILITIES]


def _quantile_ranks(n_rows: int) -> list[int]:
    return sorted(
        {
            round_fn(pos)
            for pos in _quantile_positions(n_rows)
            for round_fn in (math.floor, math.ceil)
        }
    )


def _is_near_quantile(n_rows: int) -> Column:
    """Build a cheap, selective pre-filter: the `count` ranks before `end` must come within two of a quantile position."""
    spacing = max(n_rows - 1, 1) / N_BINS
    return floor((col("end") + 1) / spacing) > floor(
        (col("end") - col("count") - 2) / spacing
    )
