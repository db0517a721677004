"""ROC AUC: the fraction of (positive, negative) pairs where the positive scores higher, with ties counted as 0.5."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    isnan,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from riskloom.evaluation.score_arrays import packed_range_totals
from riskloom.operators.cohorts import union_all
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.operators.reshape import COLUMN_NAME, NUM_VALUE, melt, stack
from riskloom.runtime import materialize
from riskloom.schema import FOLD, OUTCOME, PROB

# At 128 or more sketch groups per task, Spark falls back from hash-based to sort-based aggregation.
_SKETCH_BATCH = 120


def roc_auc(
    scored_df: DataFrame,
    score: str = PROB,
    by: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Compute the exact `auc`, `n_positive` and `n_negative` for each `by` group.

    Rows with a missing score or an outcome other than 0 or 1 are ignored; `auc` is null if either class is then
    empty. Pairs are never materialized and no task processes a whole group: rows are counted per distinct score,
    and the counts are range-partitioned, aggregated within each partition, then merged across partitions.

    If `position` is set, `score` must contain equal-length arrays. One `auc` is computed per array index, and the
    1-based index is returned in the column named by `position`.
    """
    if position:
        return _with_auc(
            _merge_partial_counts(
                packed_range_totals(scored_df, score, by, position),
                [*by, position],
                "_range",
            )
        )
    valid_score = when(col(OUTCOME).isin(0, 1) & ~isnan(score), col(score))
    score_counts = scored_df.groupBy(*by, valid_score.alias("_score")).agg(
        count_if(valid_score.isNotNull() & (col(OUTCOME) == 1)).alias("n_positive"),
        count_if(valid_score.isNotNull() & (col(OUTCOME) == 0)).alias("n_negative"),
    )
    partitioned_counts = score_counts.repartitionByRange(*by, "_score").withColumn(
        "_range", spark_partition_id()
    )
    range_totals = _merge_partial_counts(
        _with_tied_wins(partitioned_counts), [*by, "_range"], "_score"
    )
    return _with_auc(_merge_partial_counts(range_totals, by, "_range"))


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Filter to rows with outcome 0 or 1 before they are exploded into one row per score.

    An all-null placeholder row is appended so every score appears in the report even if no rows pass the filter.
    """
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias(OUTCOME)
    )
    return union_all([df.filter(col(OUTCOME).isin(0, 1)), placeholder_df])


def roc_auc_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `roc_auc` using each given numeric column as the score, keyed by `column_name`."""
    return roc_auc(
        melt(filter_labelled_rows(df), numbers=columns, keep=[OUTCOME]),
        NUM_VALUE,
        by=[COLUMN_NAME],
    )


def approx_roc_auc_by_column(
    df: DataFrame, columns: Sequence[str], max_error: float = 0.004
) -> DataFrame:
    """Estimate AUC per numeric column in one scan, returning `column_name`, exact class counts and `approx_auc`.

    A mergeable sketch summarizes each class as k evenly spaced quantiles, and AUC is computed on those instead of
    the rows. Discretization and sketch error each shift a class's CDF by at most 1/(2k), so the total error is at
    most 2/k, regardless of ties or skew.
    """
    k = math.ceil(2 / max_error)
    batches = [
        columns[start : start + _SKETCH_BATCH]
        for start in range(0, len(columns), _SKETCH_BATCH)
    ]
    quantiles = union_all(
        _class_quantiles(filter_labelled_rows(df), batch, k) for batch in batches
    )
    points = quantiles.withColumn("point", explode_outer("quantiles"))
    # Weighting each quantile by its class count leaves the AUC unchanged and makes the totals k times that count.
    weighted_counts = points.groupBy(COLUMN_NAME, "point").agg(
        F.sum(col(OUTCOME) * col("n_rows")).alias("n_positive"),
        F.sum((1 - col(OUTCOME)) * col("n_rows")).alias("n_negative"),
    )
    return _with_auc(
        _merge_partial_counts(_with_tied_wins(weighted_counts), [COLUMN_NAME], "point")
    ).selectExpr(
        COLUMN_NAME,
        f"n_positive DIV {k} AS n_positive",
        f"n_negative DIV {k} AS n_negative",
        "auc AS approx_auc",
    )


def roc_auc_by_fold(scored_df: DataFrame) -> DataFrame:
    """Return class counts and `fold_auc` per fold, plus `mean_auc`, the mean of the non-null fold AUCs."""
    fold_metrics = materialize(
        roc_auc(scored_df, by=[FOLD]).withColumnRenamed("auc", "fold_auc")
    )
    mean_auc = fold_metrics.agg(avg("fold_auc")).first()[0]
    return fold_metrics.withColumn("mean_auc", lit(mean_auc).cast("double"))


def with_fold_auc(scored_df: DataFrame) -> DataFrame:
    """Add `fold_auc` and `mean_auc` to every scored row."""
    fold_metrics = roc_auc_by_fold(scored_df).select(FOLD, "fold_auc", "mean_auc")
    joined_df = join_lookups(scored_df, [Lookup.measured(fold_metrics, FOLD)])
    return joined_df.select(*scored_df.columns, "fold_auc", "mean_auc")


def _class_quantiles(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return `n_rows` and k `quantiles` of the non-null values for each column and class."""
    percentages = f"array({', '.join(f'{(index + 0.5) / k}D' for index in range(k))})"
    agg_exprs = [
        expr(f"{aggregate} FILTER (WHERE {OUTCOME} = {outcome}) AS {name}_{outcome}")
        for outcome in (0, 1)
        for name, aggregate in (
            ("n_rows", f"count({NUM_VALUE})"),
            ("quantiles", f"percentile_approx({NUM_VALUE}, {percentages}, {2 * k})"),
        )
    ]
    aggregated_df = (
        melt(df, numbers=columns, keep=[OUTCOME]).groupBy(COLUMN_NAME).agg(*agg_exprs)
    )
    unpivot_spec = {
        OUTCOME: ("INT", ["0", "1"]),
        "n_rows": ("BIGINT", ["n_rows_0", "n_rows_1"]),
        "quantiles": ("ARRAY<DOUBLE>", ["quantiles_0", "quantiles_1"]),
    }
    return stack(aggregated_df, [COLUMN_NAME], unpivot_spec)


def _with_tied_wins(score_counts: DataFrame) -> DataFrame:
    """Add `wins`, counting each tied pair as 0.5. It is a double because pair counts can overflow a long."""
    return score_counts.withColumn("wins", 0.5 * col("n_positive") * col("n_negative"))


def _merge_partial_counts(
    partial_counts: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Sum partial counts per group, adding to `wins` the pairs of each row's positives with preceding negatives."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = coalesce(
        F.sum("n_negative").over(preceding_window), lit(0)
    ).cast("double")
    return (
        partial_counts.withColumn(
            "wins", col("wins") + col("n_positive") * preceding_negatives
        )
        .groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins"))
        )
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    return totals.withColumn("auc", try_divide("wins", n_pairs)).drop("wins")
