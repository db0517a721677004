"""Parallel reads of large CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field, so each line's end state is computed for
both possible start states: outside and inside quotes. These transitions are composed across the lines of each split,
and then across the splits of each file, to assign every line to its record. Everything runs in Spark SQL, and no
task holds more than one split, or one row per split of a file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    from_csv,
    inline,
    lag,
    last,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskloom.operators.joins import Lookup, join_lookups
from riskloom.runtime import materialize
from riskloom.sources.filesystem import glob_paths, total_bytes

WHOLE_FILE_SETTING = "spark.riskloom.wholeCsvLimitBytes"
DEFAULT_WHOLE_FILE_LIMIT = 256 * 1024 * 1024
METADATA = "_metadata"

OUTSIDE, INSIDE = STATES = range(2)

# File extensions of non-splittable compression codecs.
_UNSPLITTABLE = r"\.(?:deflate|gz|gzip|lz4|snappy|zst|zstd)$"
# A quote only opens a quoted field at the start of the field. Text after the closing quote is literal up to the next comma.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)
# A line-by-line read would split a record at a bare carriage return and skip whitespace-only records.
_UNSAFE_LINE_PATTERN = r"\r(?!\z)|\A(?!\r\z)[\x00-\x20]+\z"


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    options: Mapping[str, str | bool],
) -> DataFrame:
    """Read CSV files that have a header, quotes escaped by doubling, and consistent LF or CRLF line endings.

    Every read strategy returns the same rows. Small files are read unsplit. If any file is large, an initial scan
    checks for records that are unsafe to read line by line. If there are none, the files are read line by line with
    no shuffle. Otherwise the records are reassembled, which shuffles and materializes the text once.

    The result exposes `_metadata.file_path`. Drop `_metadata` after use, since it may be a regular column.
    """
    reader, paths = spark.read.options(**options), list(paths)
    if not any(_has_large_file(spark, path) for path in paths):
        return reader.csv(paths, schema, multiLine=True)
    lines = spark.read.text(paths, lineSep="\n")
    line = col("value")
    if lines.filter(
        (_quote_state_after(line, OUTSIDE) == INSIDE) | line.rlike(_UNSAFE_LINE_PATTERN)
    ).isEmpty():
        return reader.csv(paths, schema, multiLine=False)
    return _parse_records(
        _assemble_records(_compute_line_states(lines)), schema, options
    )


def _has_large_file(spark: SparkSession, pattern: str) -> bool:
    limit = int(spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_LIMIT)))
    if all(total_bytes(spark, path) <= limit for path in glob_paths(spark, pattern)):
        return False
    files = spark.read.format("binaryFile").load(pattern).select("path", "length")
    return not files.filter(
        (col("length") > limit) & ~col("path").rlike(_UNSPLITTABLE)
    ).isEmpty()


def _quote_state_after(line: Column, state: int) -> Column:
    prefixed_line = concat(lit('"'), line) if state == INSIDE else line
    return when(
        line.contains('"'), prefixed_line.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
    ).otherwise(state)


def _compose_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make `ends`, each row's end state per start state, cumulative from the first row of the window.

    A transition preserves, swaps or resets the state, so only the last reset and the swaps after it matter.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside, if_inside = (col("ends")[state] for state in STATES)
    df = df.withColumn("n_swaps", count_if(if_outside > if_inside).over(running_window))
    last_reset = last(
        when(if_outside == if_inside, if_outside + col("n_swaps")), ignorenulls=True
    ).over(running_window)
    end_states = (
        (coalesce(last_reset, lit(state)) + col("n_swaps")) % 2 for state in STATES
    )
    return df.withColumn("ends", array(*end_states).cast("array<int>")).drop("n_swaps")


def _compute_line_states(lines: DataFrame) -> DataFrame:
    """Materialize each line with its quote states (`begins`, `ends`) and running count of completed records (`n_closed`).

    Each is computed from the start of the line's `split`, for both possible start states. Materializing pins the
    split boundaries, which Spark may choose differently in a later scan.
    """
    line = col("line")
    split_window = Window.partitionBy("split").orderBy("number")
    split = struct(f"{METADATA}.file_path", f"{METADATA}.file_block_start")
    lines = lines.select(split, monotonically_increasing_id(), "value").toDF(
        "split", "number", "line"
    )
    lines = _compose_transitions(
        lines.withColumn(
            "ends", array(*(_quote_state_after(line, state) for state in STATES))
        ),
        split_window,
    )
    record_end_flags = (
        (col("ends")[state] == OUTSIDE) & ~line.isin("", "\r") for state in STATES
    )
    n_closed = (
        count_if(flag).over(split_window.rowsBetween(Window.unboundedPreceding, 0))
        for flag in record_end_flags
    )
    start_states = coalesce(lag("ends").over(split_window), lit(list(STATES)))
    return materialize(
        lines.withColumns({"begins": start_states, "n_closed": array(*n_closed)})
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each `split` with its start `state`, preceding record count `n_earlier`, and its file's `has_crlf` flag."""
    splits = lines.groupBy("split").agg(
        max_by("ends", "number").alias("ends"),
        max_by("n_closed", "number").alias("n_closed"),
        min_by(col("line").endswith("\r"), "number").alias("has_crlf"),
    )
    file_window = Window.partitionBy("split.file_path").orderBy(
        "split.file_block_start"
    )
    splits = _compose_transitions(splits, file_window).withColumn(
        "state", lag(col("ends")[OUTSIDE], 1, OUTSIDE).over(file_window)
    )
    n_records = col("n_closed")[col("state")]
    record_offset = F.sum(n_records).over(file_window) - n_records
    has_crlf = first("has_crlf").over(file_window)
    return materialize(
        splits.select(
            "split",
            "state",
            record_offset.alias("n_earlier"),
            has_crlf.alias("has_crlf"),
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return each record's `file_path`, `has_crlf`, zero-based index within the file (`place`) and `text`."""
    indexed_lines = join_lookups(
        lines, [Lookup.measured(_compute_split_start_states(lines), "split")], "inner"
    ).selectExpr(
        "split.*",
        "number",
        "has_crlf",
        "line AS text",
        f"n_earlier + n_closed[state] - int(ends[state] = {OUTSIDE}) AS place",
        f"begins[state] = {OUTSIDE} AND ends[state] = {OUTSIDE} AS is_whole",
    )
    sorted_lines = sort_array(
        collect_list(struct("file_block_start", "number", "text"))
    )
    record_keys = "file_path", "has_crlf", "place"
    multiline_records = (
        indexed_lines.filter("NOT is_whole")
        .groupBy(*record_keys)
        .agg(array_join(sorted_lines["text"], "\n"))
    )
    records = (
        indexed_lines.filter("is_whole AND text NOT IN ('', '\\r')")
        .select(*record_keys, "text")
        .union(multiline_records)
    )
    without_trailing_cr = expr(
        "IF(has_crlf AND endswith(text, '\\r'), left(text, length(text) - 1), text)"
    )
    return records.withColumn("text", without_trailing_cr)


def _parse_records(
    records: DataFrame, schema: StructType, options: Mapping[str, str | bool]
) -> DataFrame:
    """Validate each file's header and parse its data records. In CRLF files, quoted line breaks are normalized to LF."""
    corrupt_record_col = options.get("columnNameOfCorruptRecord")
    expected_header = ",".join(
        name for name in schema.names if name != corrupt_record_col
    )
    header_matches = lower(
        replace("text", lit('"'))
    ) == expected_header.lower().replace('"', "")
    error_message = concat(
        lit("The CSV header of "),
        "file_path",
        lit(f" does not conform to the schema {expected_header}."),
    )
    is_data = (
        when(col("place") > 0, True)
        .when(header_matches, False)
        .otherwise(raise_error(error_message))
    )
    text = expr("IF(has_crlf, replace(text, '\\r\\n', '\\n'), text)")
    row = from_csv(
        text,
        schema.toDDL(),
        {name: str(value) for name, value in options.items() if name != "header"},
    )
    parsed_df = records.filter(is_data).select(
        inline(array(row)), struct("file_path", "text").alias(METADATA)
    )
    if corrupt_record_col:
        return parsed_df.withColumn(
            corrupt_record_col,
            when(col(corrupt_record_col).isNotNull(), col(METADATA)["text"]),
        )
    return parsed_df
