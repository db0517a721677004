"""Models that are fitted once, saved, and used to score new persons."""

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.encoders.base import Stage
from riskloom.encoders.columns import ColumnPruner, DenseVectors
from riskloom.models.boosting import BoostedTrees
from riskloom.models.preparation import label_encoding_stages
from riskloom.models.training import (
    fit_model,
    get_learner_model,
    filter_labelled,
    with_true_labels,
)
from riskloom.operators.joins import join_labels, with_merge_hint
from riskloom.operators.pruning import is_uninformative
from riskloom.operators.reshape import display_names
from riskloom.plans.feature_tables import (
    build_features_for_schema,
    full_features,
    get_outcomes,
)
from riskloom.plans.settings import ANCHOR_DATE, DEFAULTS, Settings
from riskloom.runtime import materialize
from riskloom.schema import KEY, PROB, TRAIN_A
from riskloom.sources.tables import Tables


@dataclass(eq=False)
class FeatureLayout(Stage):
    """Pass-through stage that stores the training schema with a model, so that the same features can be rebuilt."""

    schema_json: dict[str, Any]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset


def fit_profile_model(tables: Tables, settings: Settings = DEFAULTS) -> PipelineModel:
    """Fit the main classifier on profile features only. The model takes raw profiles, so it can score a stream."""
    pruner = ColumnPruner(is_uninformative()).fit(tables.profiles)
    train_df = filter_labelled(
        with_true_labels(
            join_labels(tables.profiles, with_merge_hint(get_outcomes(tables)), "inner")
        )
    )
    return fit_model(
        materialize(pruner.transform(train_df)),
        settings.main.learner(),
        [pruner, *label_encoding_stages()],
    )


def fit_full_model(tables: Tables, settings: Settings = DEFAULTS) -> PipelineModel:
    """Fit the main classifier on profile and log features. Every step is fitted on `train_A` only."""
    features_df = full_features(tables.of_cohorts(TRAIN_A), settings.as_of)
    preprocessing = [
        FeatureLayout(features_df.schema.jsonValue()),
        *label_encoding_stages(),
    ]
    return fit_model(
        with_true_labels(features_df), settings.main.learner(), preprocessing
    )


def apply_full_model(
    model: PipelineModel, tables: Tables, as_of: date = ANCHOR_DATE
) -> DataFrame:
    """Score every profile with a model from `fit_full_model`. Each score is independent of the rest of the batch."""
    return model.transform(
        build_features_for_schema(tables, _get_feature_schema(model), as_of)
    ).select(KEY, PROB)


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each `feature` and its `importance` (share of total split gain) for a model from `fit_full_model`."""
    (assembler,) = (stage for stage in model.stages if isinstance(stage, DenseVectors))
    names = display_names(_get_feature_schema(model), assembler.columns)
    trees = get_learner_model(model)
    importances = (
        trees.importances(len(names))
        if isinstance(trees, BoostedTrees)
        else trees.featureImportances.toArray()
    )
    return spark.createDataFrame(
        zip(names, importances.tolist(), strict=True),
        "feature string, importance double",
    )


def _get_feature_schema(model: PipelineModel) -> StructType:
    if not isinstance(model.stages[0], FeatureLayout):
        raise ValueError(
            "This model uses no log features; call its transform on the profiles instead."
        )
    return StructType.fromJson(model.stages[0].schema_json)
