"""Data quality checks for input rows that feature pipelines would silently drop, double-count or misattribute."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from riskloom.operators.cohorts import union_all
from riskloom.operators.dedup import flag_possible_duplicates, flag_duplicates
from riskloom.operators.event_time import EVENT_DATE, with_event_time
from riskloom.operators.joins import (
    Lookup,
    join_labels,
    flag_possible_members,
    join_lookups,
)
from riskloom.operators.reshape import stack
from riskloom.plans.settings import ANCHOR_DATE
from riskloom.runtime import materialize, run_concurrently
from riskloom.schema import (
    COHORT,
    INQUIRY_DATE,
    KEY,
    OUTCOME,
    RECORDING_TIME,
    TRAIN_A,
    TRANSACTION_TIME,
)
from riskloom.sources.tables import INQUIRIES, PROFILES, TARGETS, TRANSACTIONS, Tables

FAULTS = "faults"

_PROFILE_COHORT = "_profile_cohort"


def audit_delivery(
    tables: Tables, output_folder: str, as_of: date = ANCHOR_DATE
) -> DataFrame:
    """Write each table's invalid rows, with their `faults`, to `{output_folder}/{table}.parquet` and count them.

    | Fault | Condition |
    | --- | --- |
    | `no_profile` | A log or label row has no matching profile |
    | `wrong_cohort` | The row's cohort differs from its profile's; labels belong to `train_A` |
    | `undated`, `future` | A log row has no parseable timestamp, or is dated on or after `as_of` |
    | `repeat` | A log row is a duplicate beyond the first occurrence, ignoring recording time |
    | `bad_outcome` | A label is neither 0 nor 1 |
    | `no_label` | A `train_A` profile has no label row |

    Returns one row per `source` and applicable `fault`, with the total row count (`n_rows`), invalid row count
    (`n_faulty`) and number of affected persons (`n_persons`). Checks are independent, so a row can fail several.
    """
    cohort_lookup = Lookup.measured(
        tables.profiles.select(KEY, col(COHORT).alias(_PROFILE_COHORT))
    )

    def audit_log(source: str, df: DataFrame, time_column: str) -> DataFrame:
        cohort_checks = _cohort_checks(col(COHORT))
        date_checks = {
            "undated": col(EVENT_DATE).isNull(),
            "future": col(EVENT_DATE) >= as_of,
        }
        checks = cohort_checks | date_checks
        is_candidate = reduce(or_, date_checks.values(), col("_may_repeat"))
        is_mismatched = reduce(or_, cohort_checks.values())
        persons = (
            df.select(KEY, COHORT).distinct().join(cohort_lookup.table, KEY, "left")
        )
        mismatched_keys = materialize(
            persons.filter(is_mismatched).select(KEY).distinct()
        )
        preflagged = flag_possible_duplicates(df, "_may_repeat", [RECORDING_TIME])
        preflagged = flag_possible_members(preflagged, mismatched_keys, "_may_stray")
        # Filter out valid rows first: the full profile join needs a shuffle, and flagging duplicates materializes rows.
        prefiltered = with_event_time(preflagged, time_column).filter(
            is_candidate | col("_may_stray") | col(KEY).isNull()
        )
        candidates = join_lookups(prefiltered, [cohort_lookup]).filter(
            is_candidate | is_mismatched
        )
        flagged = flag_duplicates(candidates, "_repeat", [RECORDING_TIME])
        return _write_and_count_faults(
            source, df, flagged, checks | {"repeat": col("_repeat")}, output_folder
        )

    def audit_labels() -> DataFrame:
        is_invalid = col(OUTCOME).isNull() | ~col(OUTCOME).isin(0, 1)
        checks = _cohort_checks(lit(TRAIN_A)) | {"bad_outcome": is_invalid}
        return _write_and_count_faults(
            TARGETS,
            tables.targets,
            join_lookups(tables.targets, [cohort_lookup]),
            checks,
            output_folder,
        )

    def audit_profiles() -> DataFrame:
        flagged = join_labels(
            tables.profiles,
            tables.targets.select(KEY, lit(True).alias("_has_label")).distinct(),
        )
        checks = {"no_label": (col(COHORT) == TRAIN_A) & col("_has_label").isNull()}
        return _write_and_count_faults(
            PROFILES, tables.profiles, flagged, checks, output_folder
        )

    audits = [
        lambda: audit_log(TRANSACTIONS, tables.transactions, TRANSACTION_TIME),
        lambda: audit_log(INQUIRIES, tables.inquiries, INQUIRY_DATE),
        audit_labels,
        audit_profiles,
    ]
    return union_all(run_concurrently(tables.spark, audits))


def _cohort_checks(cohort: Column) -> dict[str, Column]:
    return {
        "no_profile": col(_PROFILE_COHORT).isNull(),
        "wrong_cohort": col(_PROFILE_COHORT) != cohort,
    }


def _write_and_count_faults(
    source: str,
    df: DataFrame,
    flagged: DataFrame,
    checks: Mapping[str, Column],
    folder: str,
) -> DataFrame:
    """Write the invalid rows and count them from the output. `flagged` is `df` plus the columns that `checks` use."""
    path = f"{folder}/{source}.parquet"
    fault_labels = [when(condition, fault) for fault, condition in checks.items()]
    invalid_df = flagged.filter(coalesce(*fault_labels).isNotNull()).withColumn(
        FAULTS, array_compact(array(*fault_labels))
    )
    invalid_df.drop(*set(flagged.columns).difference(df.columns)).write.parquet(path)

    counts = [count_if(array_contains(FAULTS, fault)).alias(fault) for fault in checks]
    per_person = df.sparkSession.read.parquet(path).groupBy(KEY).agg(*counts)
    stack_columns = {
        "source": ("STRING", [f"'{source}'"] * len(checks)),
        "fault": ("STRING", [f"'{fault}'" for fault in checks]),
        "n_rows": ("BIGINT", [str(df.count())] * len(checks)),
        "n_faulty": ("BIGINT", [f"coalesce(sum({fault}), 0)" for fault in checks]),
        "n_persons": ("BIGINT", [f"count_if({fault} > 0)" for fault in checks]),
    }
    return stack(per_person, [], stack_columns)
