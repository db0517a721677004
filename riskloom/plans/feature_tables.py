"""Wide feature tables with one row per person, built from pruned profiles and event log counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.functions.columns import select_features
from riskloom.operators.categories import categories_from_schema
from riskloom.operators.joins import join_feature_blocks, join_labels, with_merge_hint
from riskloom.operators.pruning import prune_columns, is_uninformative
from riskloom.plans.feature_store import FeatureStore
from riskloom.plans.inquiries import (
    build_inquiry_block,
    build_inquiry_block_for_categories,
)
from riskloom.plans.settings import ANCHOR_DATE
from riskloom.plans.transactions import (
    build_transaction_block,
    build_transaction_block_for_categories,
)
from riskloom.runtime import materialize, run_concurrently
from riskloom.schema import (
    NON_FEATURE_COLUMNS,
    COHORT,
    KEY,
    OUTCOME,
    TEST_A,
    TEST_B,
    TRAIN_A,
)
from riskloom.sources.tables import Tables

# The cohorts that are trained on or scored without pseudo-labels. Their features are pruned together.
SCORING_POOL = (TRAIN_A, TEST_A, TEST_B)


def build_profile_block(profiles: DataFrame) -> DataFrame:
    """Drop constant, sparse, single-valued and year-like columns from the profiles."""
    return prune_columns(profiles, is_uninformative()).table


def build_feature_blocks(tables: Tables, as_of: date = ANCHOR_DATE) -> list[DataFrame]:
    """Build the profile, transaction and inquiry blocks, in that order."""
    return run_concurrently(
        tables.spark,
        [
            lambda: build_profile_block(tables.profiles),
            lambda: build_transaction_block(tables.transactions),
            lambda: build_inquiry_block(tables.inquiries, tables.profiles, as_of),
        ],
    )


def build_shared_features(tables: Tables) -> DataFrame:
    """Return each profile's outcome with the profile and transaction features, which both scenes share."""
    blocks = run_concurrently(
        tables.spark,
        [
            lambda: build_profile_block(tables.profiles),
            lambda: build_transaction_block(tables.transactions),
        ],
    )
    return materialize(_join_blocks_and_labels(tables, *blocks))


def full_features(tables: Tables, as_of: date = ANCHOR_DATE) -> DataFrame:
    """Return each profile's outcome and its profile, transaction and inquiry features."""
    return materialize(
        _join_blocks_and_labels(tables, *build_feature_blocks(tables, as_of))
    )


def build_base_feature_table(tables: Tables, as_of: date = ANCHOR_DATE) -> DataFrame:
    """Return the `full_features` of the scoring pool, plus a row of nulls for each label without a profile.

    The feature blocks are stored bucketed by person, so reads need no shuffle. Use `split_cohorts` to separate the
    train and test rows.
    """
    return FeatureStore(tables, [SCORING_POOL], as_of).full_features(
        SCORING_POOL, "full"
    )


def build_features_for_schema(
    tables: Tables, layout: StructType, as_of: date = ANCHOR_DATE
) -> DataFrame:
    """Build features for new persons to match `layout`, the schema of an existing feature table.

    Nothing is fitted on `tables`, so a model trained on the existing table can score the result.
    """
    categories = categories_from_schema(layout)
    feature_names = [name for name in layout.names if name not in NON_FEATURE_COLUMNS]
    blocks = [
        build_transaction_block_for_categories(tables.transactions, categories),
        build_inquiry_block_for_categories(
            tables.inquiries, tables.profiles, categories, as_of
        ),
    ]
    required_blocks = [
        block for block in blocks if not set(block.columns).isdisjoint(feature_names)
    ]
    joined_df = _join_blocks_and_labels(tables, tables.profiles, *required_blocks)
    return select_features(joined_df, feature_names, keep=(KEY, COHORT, OUTCOME))


def get_outcomes(tables: Tables) -> DataFrame:
    """Return the key and outcome of each label row, dropping any source metadata columns."""
    return tables.targets.select(KEY, OUTCOME)


def _join_blocks_and_labels(
    tables: Tables, spine: DataFrame, *blocks: DataFrame
) -> DataFrame:
    return join_labels(
        join_feature_blocks(spine, *map(with_merge_hint, blocks)),
        with_merge_hint(get_outcomes(tables)),
    )
