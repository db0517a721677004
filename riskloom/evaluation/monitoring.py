"""Reports for choosing a score cutoff and detecting feature drift between populations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide, when

from riskloom.evaluation.auc import roc_auc_by_column
from riskloom.functions.columns import NUMERIC, STRING, feature_columns
from riskloom.operators.cohorts import union_all
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.operators.ordering import with_ntile
from riskloom.operators.reshape import COLUMN_NAME, TEXT_VALUE, melt
from riskloom.runtime import materialize
from riskloom.schema import KEY, OUTCOME, PROB


def gains_table(scored_df: DataFrame, n_bands: int = 10) -> DataFrame:
    """Split scored, labelled rows into equal-sized bands, highest risk first, and summarize each `band`.

    `bad_declined` and `good_declined` are the cumulative fractions of all bad and all good outcomes that would be
    rejected by declining this band and every riskier band.
    """
    labelled_df = (
        scored_df.select(KEY, PROB, OUTCOME).dropna().filter(col(OUTCOME).isin(0, 1))
    )
    bands_df = (
        with_ntile(labelled_df, "band", n_bands, desc(PROB), KEY)
        .groupBy("band")
        .agg(
            F.min(PROB).alias("min_score"),
            F.max(PROB).alias("max_score"),
            F.count("*").alias("n_persons"),
            F.sum(OUTCOME).alias("n_bad"),
        )
    )

    def cumulative_share(count: Column) -> Column:
        return try_divide(
            F.sum(count).over(Window.orderBy("band")),
            F.sum(count).over(Window.partitionBy()),
        )

    return bands_df.withColumns(
        {
            "bad_rate": col("n_bad") / col("n_persons"),
            "bad_declined": cumulative_share(col("n_bad")),
            "good_declined": cumulative_share(col("n_persons") - col("n_bad")),
        }
    )


def column_drift(df: DataFrame, is_new: Column) -> DataFrame:
    """Measure drift in every feature column between the baseline population and the rows where `is_new` is true.

    Returns each population's non-null rate, and a `distance` from 0 (no drift) to 1 (fully separated) between their
    non-null values: the total variation distance for string columns, and for numeric columns the absolute Gini
    coefficient of the column as a predictor of the population.
    """
    labelled_df = df.withColumn(OUTCOME, is_new.cast("int"))
    n_old, n_new = labelled_df.agg(
        count_if(col(OUTCOME) == 0), count_if(col(OUTCOME) == 1)
    ).first()
    numeric_drift_df = roc_auc_by_column(
        labelled_df, feature_columns(df, *NUMERIC)
    ).selectExpr(
        COLUMN_NAME,
        "n_negative AS filled_old",
        "n_positive AS filled_new",
        "abs(2 * auc - 1) AS distance",
    )
    return union_all([numeric_drift_df, _variation_distances(labelled_df)]).select(
        COLUMN_NAME,
        try_divide("filled_old", lit(n_old)).alias("filled_share_old"),
        try_divide("filled_new", lit(n_new)).alias("filled_share_new"),
        "distance",
    )


def _variation_distances(labelled_df: DataFrame) -> DataFrame:
    melted_df = melt(
        labelled_df, texts=feature_columns(labelled_df, STRING), keep=[OUTCOME]
    )
    counts_df = materialize(
        melted_df.groupBy(COLUMN_NAME, TEXT_VALUE).agg(
            F.count(when(col(OUTCOME) == 0, col(TEXT_VALUE))).alias("old"),
            F.count(when(col(OUTCOME) == 1, col(TEXT_VALUE))).alias("new"),
        )
    )
    totals_df = counts_df.groupBy(COLUMN_NAME).agg(
        F.sum("old").alias("filled_old"), F.sum("new").alias("filled_new")
    )
    abs_diff = F.abs(try_divide("old", "filled_old") - try_divide("new", "filled_new"))
    return (
        join_lookups(counts_df, [Lookup.measured(totals_df, COLUMN_NAME)])
        .groupBy(COLUMN_NAME, "filled_old", "filled_new")
        .agg((F.sum(abs_diff) / 2).alias("distance"))
    )
