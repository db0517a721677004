"""Score explanations: each feature's contribution to a person's predicted risk."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode_outer

from riskloom.encoders.columns import MISSING_SUFFIX, DenseVectors
from riskloom.functions.columns import feature_columns
from riskloom.functions.sql import literal, quote
from riskloom.models.boosting import BoostedTrees
from riskloom.models.explanation import TreeExplainer
from riskloom.models.training import (
    get_learner_model,
    filter_labelled,
    with_true_labels,
)
from riskloom.operators.cohorts import of_cohorts
from riskloom.operators.reshape import NUM_VALUE
from riskloom.plans.rfm import rfm_feature_table
from riskloom.plans.scoring import fit_rfm_model
from riskloom.plans.settings import DEFAULTS, Settings
from riskloom.runtime import materialize
from riskloom.schema import KEY, PROB, TEST_A
from riskloom.sources.tables import Tables


def explain_rfm_scores(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the RFM model and `explain` its score for each `test_A` person."""
    features_df = materialize(rfm_feature_table(tables, settings.as_of))
    return explain(
        fit_rfm_model(features_df, settings),
        filter_labelled(with_true_labels(features_df)),
        of_cohorts(features_df, TEST_A),
    )


def explain(model: PipelineModel, train_df: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one contribution row per person and numeric feature, for boosted trees fitted on `train_df`.

    `baseline` is the mean log-odds over `train_df`. Adding a person's `contribution` values to it gives the log-odds
    of their `prob`. A column and its missing-value indicator count as one `feature`. `reason_rank` is 1 for the
    feature that increases risk the most, with ties broken by ascending name. No shuffle is required.
    """
    trees = get_learner_model(model)
    if not isinstance(trees, BoostedTrees):
        raise ValueError(
            "Only the models of a PipelinedBooster can be explained; set trees_per_pass."
        )
    (assembler,) = (stage for stage in model.stages if isinstance(stage, DenseVectors))
    names = sorted(feature_columns(train_df))
    feature_groups = [
        names.index(name if name in names else name.removesuffix(MISSING_SUFFIX))
        for name in assembler.columns
    ]
    explainer = TreeExplainer.of(trees, model.transform(train_df), feature_groups)

    feature_values = expr(
        f"array({', '.join(f'double({quote(name)})' for name in names)})"
    )
    scored = model.transform(persons.withColumn("_values", feature_values))
    reasons = scored.select(
        KEY,
        PROB,
        "_values",
        posexplode_outer(explainer.reasons()).alias("place", "reason"),
    )
    return reasons.selectExpr(
        KEY,
        f"{literal(names)}[place] AS feature",
        f"_values[place] AS {NUM_VALUE}",
        "reason.*",
        f"{literal(explainer.baseline)} AS baseline",
        PROB,
    )
