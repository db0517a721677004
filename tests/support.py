"""Test helpers for comparing results and inspecting Spark execution."""

import io
import math
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schema import INQUIRY_SCHEMA, TARGET_SCHEMA, TRANSACTION_SCHEMA

TABLE_NAMES = (
    "person_profiles",
    "shop_transactions",
    "credit_inquiries",
    "person_targets",
    "fold_members",
)


def write_tables(
    output_dir: Path, profile_schema: StructType, *tables: list[dict]
) -> None:
    """Write the five input tables as Parquet. `tables` must follow the order of `TABLE_NAMES`."""
    cohort_field = pa.field("cohort", pa.string())
    schemas = [
        to_arrow_schema(spark_schema).append(cohort_field)
        for spark_schema in (profile_schema, TRANSACTION_SCHEMA, INQUIRY_SCHEMA)
    ]
    schemas.append(to_arrow_schema(TARGET_SCHEMA))
    schemas.append(
        pa.schema({"person_id": pa.int64(), "fold": pa.int32(), "side": pa.string()})
    )
    for name, rows, schema in zip(TABLE_NAMES, tables, schemas, strict=True):
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the schema and rows of the SQL result, in any row order and within float tolerance."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def collect_by_key(df: DataFrame, *columns: str, key: str = "person_id") -> dict:
    """Collect a DataFrame as `{key: value}`, or `{key: (values...)}` for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as `explain("formatted")` prints it."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def track_job_count(spark: SparkSession, counts: list[int]) -> Iterator[None]:
    """Append the number of Spark jobs started inside the `with` block to `counts`."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "")
    yield
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)))


@contextmanager
def capture_write_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each batch file write in the `with` block."""
    plans, start_ms = [], time.time() * 1000
    yield plans
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    for execution in map(executions.apply, range(executions.size())):
        if (
            execution.submissionTime() >= start_ms
            and "WriteFiles" in execution.physicalPlanDescription()
        ):
            plans.append(execution.physicalPlanDescription())


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented `df` and an accumulator that counts the rows read across all of its scans."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def pairwise_auc(
    scores_and_outcomes: list[tuple[float | None, int | None]],
) -> float | None:
    """Compute the AUC by brute force, comparing every positive-negative pair."""
    scored_rows = [
        row
        for row in scores_and_outcomes
        if row[0] is not None and not math.isnan(row[0])
    ]
    positives = np.array([score for score, outcome in scored_rows if outcome == 1])[
        :, None
    ]
    negatives = np.array([score for score, outcome in scored_rows if outcome == 0])
    if positives.size == 0 or negatives.size == 0:
        return None
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {data_type.value_type}"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows that have a key."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, column_name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {column_name}"
    if pa.types.is_nested(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), column_name
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), column_name
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=column_name,
        )
    else:
        assert actual.equals(
            expected.cast(actual.type)
        ), f"values differ in {column_name}"
