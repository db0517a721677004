"""Column names and schemas shared by all tables.

Persons come from two populations, called scenes. Scene A has labels and credit inquiries; scene B has neither.
Each scene is split into train and test sets, giving four cohorts.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY = "person_id"
COHORT = "cohort"
OUTCOME = "outcome"
FOLD = "fold"
SIDE = "side"
HELD_OUT = "held_out"
ACCEPTED_PASS = "accepted_pass"
LABEL = "train_label"
WEIGHT = "weight"
VECTOR = "features"
PROB = "prob"

# Identifier, split and label columns. They are never pruned, encoded or used as model features.
NON_FEATURE_COLUMNS = frozenset(
    {
        KEY,
        COHORT,
        OUTCOME,
        FOLD,
        SIDE,
        HELD_OUT,
        ACCEPTED_PASS,
        LABEL,
        WEIGHT,
        VECTOR,
        PROB,
    }
)

SCENES = ("A", "B")
TRAIN_A = "train_A"
TEST_A = "test_A"
TRAIN_B = "train_B"
TEST_B = "test_B"
COHORTS = (TRAIN_A, TEST_A, TRAIN_B, TEST_B)
SCENE_A = (TRAIN_A, TEST_A)

PROFILE_WIDTH = 120
PROFILE_MEASURES = ("var1", "var2", "var7", "var8", "var9")
PROFILE_INTEGERS = ("var10", "var19")
PROFILE_CATEGORIES = tuple(f"var{number}" for number in (*range(3, 7), *range(11, 19)))
# Positions of the anonymous numeric profile columns: from `var20` onward, excluding the final cohort column.
PROFILE_TAIL = slice(20, -1)
TAIL_VALUES = "tail_values"

TRANSACTION_MEASURES = ("v_4", "v_5", "v_6", "v_9", "v_10", "v_12", "v_13")
TRANSACTION_CATEGORIES = ("v_1", "v_2", "v_3", "v_8", "v_14")
CHANNEL = "v_1"
PAYMENT = "v_5"
AMOUNT = "v_6"
TRANSACTION_TIME = "v_7"
RECORDING_TIME = "v_11"
UNIT_PRICE = "v_12"
QUANTITY = "v_13"

INQUIRY_CATEGORIES = ("var_01", "var_02", "var_03", "var_04", "var_05")
INQUIRER_KIND = "var_01"
INQUIRY_DATE = "var_06"


def _build_keyed_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [
            StructField(name, dtype)
            for name, dtype in {KEY: LongType(), **column_types}.items()
        ]
    )


PROFILE_SCHEMA = _build_keyed_schema(
    {f"var{number}": DoubleType() for number in range(1, PROFILE_WIDTH + 1)}
    | dict.fromkeys(PROFILE_INTEGERS, IntegerType())
    | dict.fromkeys(PROFILE_CATEGORIES, StringType())
)
TRANSACTION_SCHEMA = _build_keyed_schema(
    {f"v_{number}": StringType() for number in range(1, 15)}
    | dict.fromkeys(TRANSACTION_MEASURES, DoubleType())
)
INQUIRY_SCHEMA = _build_keyed_schema(
    dict.fromkeys((*INQUIRY_CATEGORIES, INQUIRY_DATE), StringType())
)
TARGET_SCHEMA = _build_keyed_schema({OUTCOME: IntegerType()})
PREDICTION_SCHEMA = _build_keyed_schema({PROB: DoubleType()})
