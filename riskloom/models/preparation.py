"""Lists of preprocessing stages that convert a feature table into the `features` vector."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame

from riskloom.encoders.columns import (
    DenseVectorizer,
    MissingFiller,
    MissingFlagger,
    RangeScaler,
    SumRounder,
)
from riskloom.encoders.label import LabelEncoder
from riskloom.encoders.ordered import OrderedTargetEncoder
from riskloom.encoders.sparse import SparseVectorizer
from riskloom.encoders.target import OutOfFoldTargetEncoder
from riskloom.functions.columns import feature_columns

PreprocessingStages = Sequence[Estimator | Transformer]

LOW_SENTINEL = -1e30


def label_encoding_stages() -> PreprocessingStages:
    """Return stages that label-encode strings and fill missing numeric values with -1."""
    return [SumRounder(), LabelEncoder(), DenseVectorizer()]


def min_max_scaling_stages() -> PreprocessingStages:
    """Return stages that encode like `label_encoding_stages`, then min-max scale each feature by its fitted range."""
    return [
        SumRounder(),
        LabelEncoder(),
        MissingFiller(),
        RangeScaler(),
        DenseVectorizer(),
    ]


def missing_indicator_stages() -> PreprocessingStages:
    """Return stages that flag missing values and fill them with a sentinel that sorts below all other values.

    Intended for all-numeric tables in which -1 is a valid value.
    """
    return [SumRounder(), MissingFlagger(), DenseVectorizer(missing=LOW_SENTINEL)]


def target_encoding_stages(
    categorical_cols: Sequence[str], out_of_fold: bool = False
) -> PreprocessingStages:
    """Return stages that apply ordered or out-of-fold target encoding and fill missing numeric values with -1."""
    encoder = (
        OutOfFoldTargetEncoder(categorical_cols)
        if out_of_fold
        else OrderedTargetEncoder(categorical_cols)
    )
    return [SumRounder(), encoder, DenseVectorizer()]


def sparse_one_hot_stages() -> PreprocessingStages:
    """Return stages that min-max scale numbers and one-hot encode strings. Missing values get no vector entry."""
    return [SumRounder(), RangeScaler(), SparseVectorizer()]


def vectorize(df: DataFrame, preprocessing: PreprocessingStages) -> DataFrame:
    """Replace the feature columns of `df` with a feature vector, for jobs that fit many models on subsets of it.

    The stages are fitted on all rows, so they must not use labels, which would cause target leakage.
    """
    return (
        Pipeline(stages=list(preprocessing))
        .fit(df)
        .transform(df)
        .drop(*feature_columns(df))
    )
