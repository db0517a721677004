"""Six numeric encodings of the profile table."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from riskloom.encoders.columns import MissingFiller, RangeScaler
from riskloom.encoders.frequency import FrequencyEncoder
from riskloom.encoders.indicators import LowCardinalityEncoder
from riskloom.encoders.label import LabelEncoder
from riskloom.encoders.ordered import DRAW
from riskloom.encoders.sparse import SparseVectorizer
from riskloom.functions.sql import literal, quote
from riskloom.operators.cohorts import of_cohorts
from riskloom.operators.missing import MISSING_TEXT
from riskloom.operators.reshape import COLUMN_NAME, TEXT_VALUE, features_to_long, stack
from riskloom.plans.rfm import UNKNOWN_CATEGORY
from riskloom.plans.scoring import transfer_codes
from riskloom.schema import KEY, PROFILE_CATEGORIES, TRAIN_A
from riskloom.sources.tables import PROFILES, read_table, read_tables


def frequency_encode_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the categorical profile columns, fitting on the training cohort."""
    return _encode_with_training_fit(
        spark, data_dir, FrequencyEncoder(PROFILE_CATEGORIES, UNKNOWN_CATEGORY)
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical profile columns, fitting on the training cohort."""
    return _encode_with_training_fit(
        spark, data_dir, LabelEncoder(PROFILE_CATEGORIES, suffix="_code")
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode, impute and min-max scale the profile features to [0, 1]."""
    profiles = read_table(spark, data_dir, PROFILES)
    pipeline_model = Pipeline(
        stages=[LabelEncoder(), MissingFiller(), RangeScaler()]
    ).fit(profiles)
    return features_to_long(pipeline_model.transform(profiles)).drop(TEXT_VALUE)


def one_hot_low_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode profile columns with fewer than ten distinct values and return each person's active indices."""
    profiles = read_table(spark, data_dir, PROFILES)
    model = LowCardinalityEncoder(threshold=10).fit(profiles)
    names = [quote(category.name) for category in model.categories]
    indices_expr = f"transform(CAST(array({', '.join(names)}) AS ARRAY<INT>), (hit, index) -> IF(hit = 1, index, -1))"
    encoded = model.transform(profiles)
    return encoded.selectExpr(
        KEY, f"{len(names)} AS width", f"array_remove({indices_expr}, -1) AS positions"
    )


def sparse_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each profile as a sparse vector, passing numeric columns through and one-hot encoding strings."""
    profiles = read_table(spark, data_dir, PROFILES)
    return (
        SparseVectorizer()
        .fit(profiles)
        .with_parts(profiles)
        .select(KEY, "width", "positions", "entries")
    )


def ordered_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode categories twice: from preceding rows in a random permutation, and from all labelled rows."""
    wide = transfer_codes(read_tables(spark, data_dir))
    columns = [name for name in wide.columns if f"{name}_encoded" in wide.columns]
    unpivot_spec = {
        COLUMN_NAME: ("STRING", [literal(name) for name in columns]),
        "category": (
            "STRING",
            [
                f"coalesce(string({quote(name)}), {literal(MISSING_TEXT)})"
                for name in columns
            ],
        ),
        "encoded": ("DOUBLE", [quote(f"{name}_encoded") for name in columns]),
        "encoded_all": ("DOUBLE", [quote(f"{name}_encoded_all") for name in columns]),
    }
    return stack(wide, [KEY, DRAW], unpivot_spec).select(
        KEY, COLUMN_NAME, "category", DRAW, "encoded", "encoded_all"
    )


def _encode_with_training_fit(
    spark: SparkSession, data_dir: str, encoder: FrequencyEncoder | LabelEncoder
) -> DataFrame:
    profiles = read_table(spark, data_dir, PROFILES)
    model = encoder.fit(of_cohorts(profiles, TRAIN_A))
    return model.transform(profiles.select(KEY, *PROFILE_CATEGORIES)).drop(
        *PROFILE_CATEGORIES
    )
