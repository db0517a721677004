"""Subqueries and SQL builders shared by the DuckDB queries."""

from collections.abc import Iterable

HORIZONS = (1, 3, 6, 12, 24, 36)
STATISTICS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}

PROFILE_COLUMNS = [f"var{number}" for number in range(1, 121)]
HEAD_COLUMNS = PROFILE_COLUMNS[:19]
TAIL_COLUMNS = PROFILE_COLUMNS[19:]
TEXT_COLUMNS = [*PROFILE_COLUMNS[2:6], *PROFILE_COLUMNS[10:18]]
INTEGER_COLUMNS = ["var10", "var19"]
FLOAT_COLUMNS = [
    name for name in PROFILE_COLUMNS if name not in TEXT_COLUMNS + INTEGER_COLUMNS
]
MEASURES = ["v_4", "v_5", "v_6", "v_9", "v_10", "v_12", "v_13"]


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(queries)


def nan_to_null(table: str, columns: Iterable[str]) -> str:
    """Replace NaN with null in `columns`, matching as strings because `isnan` misses some NaNs in Parquet files."""
    replacements = (
        f"if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {column}"
        for column in columns
    )
    return f"(SELECT * REPLACE ({comma_join(replacements)}) FROM {table})"


def of_cohorts(table: str, *cohorts: str) -> str:
    """Filter `table` to the given cohorts."""
    return f"(FROM {table} WHERE cohort IN {list(cohorts)})"


def with_event_age(table: str, column: str) -> str:
    """Parse `column` as the event time and add the event date and age in months and days as of 2017-06-01."""
    return f"""(
        SELECT *, event_time::DATE AS event_date,
               ((2017 - year(event_time)) * 12 + 6 - month(event_time))::INT AS month_from_now,
               (DATE '2017-06-01' - event_time::DATE)::INT AS day_from_now
        FROM (
            SELECT *, CASE
                WHEN regexp_full_match(spelled, '\\d{{4}}-\\d\\d?-\\d\\d?( \\d\\d?:\\d\\d?(:\\d\\d?)?)?')
                THEN try_strptime(spelled, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
            END AS event_time
            FROM (SELECT *, replace(trim({column}, ' '), '/', '-') AS spelled FROM {table})))"""


def cells(
    table: str,
    id_columns: str,
    numeric_columns: Iterable[str],
    text_columns: Iterable[str] = (),
) -> str:
    """Unpivot the given columns to long format: `id_columns`, `column_name`, `num_value` and `text_value`."""
    rows = [(name, f"{name}::DOUBLE", "NULL::VARCHAR") for name in numeric_columns]
    rows += [(name, "NULL::DOUBLE", name) for name in text_columns]
    structs = (
        f"{{column_name: '{name}', num_value: {num}, text_value: {text}}}"
        for name, num, text in rows
    )
    return f"(SELECT {id_columns}, unnest([{comma_join(structs)}], recursive := true) FROM {table})"


def profile_cells(profiles: str) -> str:
    """Unpivot all profile columns, keeping person and cohort as identifiers."""
    return cells(
        profiles, "person_id, cohort", FLOAT_COLUMNS + INTEGER_COLUMNS, TEXT_COLUMNS
    )


def aggregate_per_profile(events: str, aggregates: str) -> str:
    """Aggregate `events` per profile. A person with no events is aggregated over one null row from the left join."""
    return f"""
        SELECT person_id, {aggregates}
        FROM (SELECT person_id FROM person_profiles) LEFT JOIN {events} USING (person_id) GROUP BY person_id"""


def zero_filled_counts(events: str, columns: Iterable[str], persons: str) -> str:
    """Count events for each of `persons` and every non-null value of `columns`, with 0 for missing combinations."""
    return f"""
        WITH counts AS (
            SELECT person_id, column_name, text_value AS category, count(*) AS n_rows
            FROM {cells(events, "person_id", [], columns)} WHERE text_value IS NOT NULL GROUP BY ALL),
        vocabulary AS (SELECT list(DISTINCT (column_name, category)) AS pairs FROM counts),
        grid AS (SELECT person_id, unnest((SELECT pairs FROM vocabulary)) AS pair FROM {persons})
        SELECT person_id, column_name, category, coalesce(n_rows, 0) AS n_rows
        FROM (SELECT person_id, pair[1] AS column_name, pair[2] AS category FROM grid)
        LEFT JOIN counts USING (person_id, column_name, category)"""


def with_frequencies(events: str, columns: Iterable[str]) -> str:
    """Frequency-encode each column as `{column}_float`, the fraction of rows with the same value."""
    frequencies = (
        f"count({c}) OVER (PARTITION BY {c}) / count(*) OVER () AS {c}_float"
        for c in columns
    )
    return f"(SELECT *, {comma_join(frequencies)} FROM {events})"


def mean_frequencies(prefix: str, columns: Iterable[str]) -> str:
    """Build aggregate expressions for the mean of each `{column}_float`."""
    return comma_join(
        f"coalesce(avg({c}_float), 0) AS {prefix}_{c}_float_mean" for c in columns
    )


def recency_aggregates(prefix: str) -> str:
    """Build aggregate expressions for summary statistics of event age in days and months."""
    return comma_join(
        f"coalesce({function}({age_column}), 9999) AS {prefix}_{stat}_{age_column}"
        for age_column in ("day_from_now", "month_from_now")
        for stat, function in STATISTICS.items()
    )


def per_horizon(prefix: str, aggregate: str) -> str:
    """Build one `aggregate` expression per trailing window in `HORIZONS`."""
    return comma_join(
        f"coalesce({aggregate} FILTER (month_from_now <= {m}), 0) AS {prefix}_last_{m}_month"
        for m in HORIZONS
    )


def monthly_means(measure: str) -> str:
    """Build expressions for the monthly mean of `measure` in each trailing window."""
    return comma_join(
        f"total_{measure}_last_{m}_month / {m} AS mean_{measure}_last_{m}_month"
        for m in HORIZONS
    )


def momentum(measure: str) -> str:
    """Build expressions for the ratios of short-window to longer-window monthly means of `measure`."""
    prefix = f"mean_{measure}_last"
    return comma_join(
        f"{prefix}_{s}_month / nullif(0.001 + {prefix}_{m}_month, 0) AS {prefix}_{s}divide_{m}_month"
        for s in (1, 3)
        for m in HORIZONS
        if m > s
    )


PROFILES = nan_to_null("person_profiles", FLOAT_COLUMNS)
PROFILE_CELLS = profile_cells(PROFILES)
TRANSACTIONS = nan_to_null("shop_transactions", MEASURES)
DISTINCT_TRANSACTIONS = f"(SELECT DISTINCT * EXCLUDE (v_11) FROM {TRANSACTIONS})"
AGED_TRANSACTIONS = with_event_age(TRANSACTIONS, "v_7")
INQUIRIES = "credit_inquiries"
AGED_INQUIRIES = with_event_age(INQUIRIES, "var_06")
