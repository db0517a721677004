"""Grid search for the best weights to blend model scores."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from riskloom.evaluation.auc import filter_labelled_rows, roc_auc
from riskloom.functions.sql import literal, quote
from riskloom.schema import OUTCOME


def rank_blend_weights(
    scored_df: DataFrame, score_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the exact AUC for every combination of blend weights in steps of 0.1, in a single scan.

    `score_cols` maps each model to its score column. Only rows with outcome 0 or 1 and all scores in [0, 1] are used.
    Scores are quantized to integer millionths so that equal blends tie exactly. Returns `tenths_{model}`, the class
    counts, `auc`, and `auc_rank` (1 is best). `auc` and `auc_rank` are null if either class is missing.
    """
    weight_grid = [
        list(tenths)
        for tenths in product(range(11), repeat=len(score_cols))
        if sum(tenths) == 10
    ]
    valid_df = filter_labelled_rows(
        scored_df.filter(
            " AND ".join(
                f"{quote(column)} BETWEEN 0 AND 1" for column in score_cols.values()
            )
        )
    )
    weight_exprs = [
        f"{literal(list(tenths))}[choice]" for tenths in zip(*weight_grid, strict=True)
    ]
    quantized_scores = [
        f"floor(1000000 * {quote(column)} + 0.5D)" for column in score_cols.values()
    ]
    blend_expr = " + ".join(map("{} * {}".format, weight_exprs, quantized_scores))
    exploded_df = valid_df.selectExpr(
        "*", f"explode(sequence(0, {len(weight_grid) - 1})) AS choice"
    )
    auc_df = roc_auc(
        exploded_df.selectExpr("choice", OUTCOME, f"{blend_expr} AS blend"),
        "blend",
        by=["choice"],
    )
    # This unpartitioned window has only one row per weight combination.
    rank = when(col("auc").isNotNull(), F.rank().over(Window.orderBy(desc("auc"))))
    weight_cols = [
        expr(weight).alias(f"tenths_{model}")
        for weight, model in zip(weight_exprs, score_cols, strict=True)
    ]
    return auc_df.select(
        *weight_cols, "n_positive", "n_negative", "auc", rank.alias("auc_rank")
    )
