"""Fit any `pyspark.ml` estimator on hard or soft labels, producing a model that adds a `prob` column."""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from riskloom.encoders.base import Stage
from riskloom.models.passes import WEIGHTS, JointLearner, task_count
from riskloom.models.preparation import PreprocessingStages
from riskloom.runtime import RollingCheckpoint, materialize, with_shuffle_cleanup
from riskloom.schema import COHORT, KEY, LABEL, OUTCOME, PROB, TRAIN_A, VECTOR, WEIGHT

# An extra task slows a pass about as much as adding this many rows to every task.
TASK_OVERHEAD_ROWS = 400
MAX_ROWS_PER_TASK = 500_000


@dataclass(eq=False)
class ScoreColumn(Stage):
    """Replaces a learner's output columns with `prob`: the positive-class probability, or a regressor's prediction."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_classifier = "probability" in dataset.columns
        score = (
            vector_to_array(col("probability"))[1]
            if is_classifier
            else col("prediction")
        )
        return dataset.withColumn(PROB, score).drop(
            "rawPrediction", "probability", "prediction"
        )


def with_true_labels(df: DataFrame) -> DataFrame:
    """Add `train_label`: the outcome for scene A's training cohort if it is 0 or 1, and null otherwise."""
    is_labelled = (col(COHORT) == TRAIN_A) & col(OUTCOME).isin(0, 1)
    return df.withColumn(LABEL, when(is_labelled, col(OUTCOME).cast("double")))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null `train_label`."""
    return df.filter(col(LABEL).isNotNull())


def fit_model(
    df: DataFrame, learner: Estimator, preprocessing: PreprocessingStages = ()
) -> PipelineModel:
    """Fit `preprocessing` and then `learner` on the rows of `df` that have a `train_label`.

    Without preprocessing, `df` must already contain the `features` vector. Rows are weighted by `weight` if
    that column exists. The model can be saved, and scores any DataFrame with the same feature columns.
    """
    labelled_df = filter_labelled(df)
    n_rows = labelled_df.count()
    if n_rows == 0:
        raise ValueError("There are no labelled rows to learn from.")
    preprocessor = Pipeline(stages=list(preprocessing)).fit(labelled_df)
    examples = _to_training_examples(
        preprocessor.transform(labelled_df),
        needs_classes=isinstance(learner, Classifier),
    )
    column_params = {"featuresCol": VECTOR, "labelCol": LABEL, "weightCol": WEIGHT}
    param_map = {
        learner.getParam(name): column
        for name, column in column_params.items()
        if learner.hasParam(name)
    }
    with _partition_examples(examples, n_rows, learner) as train_df:
        model = learner.fit(train_df, param_map)
    return PipelineModel([*preprocessor.stages, model, ScoreColumn()])


def fit_models_jointly(
    vectors_df: DataFrame, learner: JointLearner, conditions: Sequence[Column]
) -> list[PipelineModel]:
    """Fit one model per filter condition, as `fit_model` would, sharing each scan of `vectors_df` across all models."""
    labelled_df = filter_labelled(vectors_df)
    weights = array(
        *(
            when(condition, _weight_column(labelled_df)).otherwise(0.0)
            for condition in conditions
        )
    ).alias(WEIGHTS)
    with _partition_examples(
        labelled_df.select(KEY, VECTOR, LABEL, weights), labelled_df.count(), learner
    ) as examples:
        return [
            PipelineModel([model, ScoreColumn()])
            for model in learner.fit_jointly(examples, len(conditions))
        ]


def get_learner_model(model: PipelineModel) -> Model:
    """Return the fitted learner stage of a pipeline returned by `fit_model`."""
    return model.stages[-2]


def _weight_column(df: DataFrame) -> Column:
    return col(WEIGHT) if WEIGHT in df.columns else lit(1.0)


def _to_training_examples(df: DataFrame, needs_classes: bool) -> DataFrame:
    """Select the key, features, label and weight columns for training.

    Classifiers accept only labels 0 and 1, so a soft label p is expanded into a positive example with weight p and a
    negative example with weight 1 - p, which gives the same log loss.
    """
    weight = _weight_column(df)
    if not needs_classes:
        return df.select(KEY, VECTOR, LABEL, weight.alias(WEIGHT))
    class_probs = {1.0: col(LABEL), 0.0: 1 - col(LABEL)}
    weighted_labels = [
        struct(lit(label).alias(LABEL), (weight * prob).alias(WEIGHT))
        for label, prob in class_probs.items()
    ]
    return df.select(KEY, VECTOR, inline(array(*weighted_labels))).filter(
        col(WEIGHT) > 0
    )


@contextmanager
def _partition_examples(
    examples: DataFrame, n_rows: int, learner: Estimator
) -> Iterator[DataFrame]:
    """Materialize examples in evenly sized partitions, in an order that depends only on their keys.

    Learners scan the examples many times and may sample by position. The partition count depends only on the row
    count, so a fit is exactly reproducible on any cluster, regardless of input partitioning. A `JointLearner` is
    reproducible under any partitioning, so its partitions are sized for the cluster. Its models never reference the
    training data, so its checkpoint is released after the fit, and its shuffle files as soon as they have been read.
    """
    if isinstance(learner, JointLearner):
        with with_shuffle_cleanup(examples) as scoped_df, closing(
            RollingCheckpoint()
        ) as checkpoint:
            yield checkpoint.store(
                scoped_df.repartition(task_count(scoped_df.sparkSession, n_rows), KEY)
            )
    else:
        n_partitions = math.ceil(
            max(2, math.sqrt(n_rows / TASK_OVERHEAD_ROWS), n_rows / MAX_ROWS_PER_TASK)
        )
        yield materialize(
            examples.repartition(n_partitions, KEY).sortWithinPartitions(KEY, LABEL)
        )
