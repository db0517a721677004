"""DuckDB SQL equivalents of the queries in `inquiries`."""

from riskloom.queries.sql_parts import (
    AGED_INQUIRIES,
    INQUIRIES,
    with_event_age,
    cells,
    comma_join,
    mean_frequencies,
    momentum,
    monthly_means,
    per_horizon,
    aggregate_per_profile,
    recency_aggregates,
    with_frequencies,
    zero_filled_counts,
)

_COUNT_COLUMNS = ("var_01", "var_02", "var_03", "var_04", "var_05")
CATEGORIES = _COUNT_COLUMNS[1:]
_MONTH_WINDOWS = {
    f"month{k}": f"year(event_date) = 2017 AND month(event_date) IN ({k}, {k + 1})"
    for k in range(1, 6)
}

CONDITIONAL_COUNTS = """
    count(*) FILTER (var_01 = 'C2') AS query_var1_c2_count,
    count(*) FILTER (var_01 = 'C3') AS query_var1_c3_count,
    count(*) FILTER (var_02 = 'T1') AS query_var2_t1_count"""
TRAILING_VELOCITY = comma_join(
    [
        per_horizon("total_query_times", "count(var_01)"),
        monthly_means("query_times"),
        momentum("query_times"),
    ]
)


def _sliding_counts_sql(inquiries: str) -> str:
    counts = comma_join(
        f"count(*) FILTER ({condition}) AS {name}"
        for name, condition in _MONTH_WINDOWS.items()
    )
    return f"SELECT person_id, {counts} FROM {with_event_age(inquiries, 'var_06')} GROUP BY person_id"


def build_inquiry_features_sql(inquiries: str, profiles: str) -> str:
    """Build SQL for each profile's pruned inquiry counts and two-month sliding window counts."""
    return f"""
        WITH persons AS (SELECT person_id FROM {profiles}),
        prunable AS (
            SELECT person_id, column_name || '__' || category AS feature, n_rows AS num_value
            FROM ({zero_filled_counts(inquiries, _COUNT_COLUMNS, "persons")})
            UNION ALL
            SELECT person_id, 'query_times', count(cohort)
            FROM persons LEFT JOIN {inquiries} USING (person_id) GROUP BY person_id),
        spans AS (FROM persons LEFT JOIN ({_sliding_counts_sql(inquiries)}) USING (person_id))
        FROM prunable
        QUALIFY 100 * count(nullif(num_value, 0)) OVER (PARTITION BY feature)
            >= count(*) OVER (PARTITION BY feature)
        UNION ALL
        SELECT person_id, column_name, num_value::BIGINT FROM {cells("spans", "person_id", _MONTH_WINDOWS)}"""


PARSE_INQUIRY_DATE_SQL = f"""
    SELECT person_id, var_06, event_date, year(event_date)::INT AS event_year,
           month(event_date)::INT AS event_month, month_from_now, day_from_now
    FROM {AGED_INQUIRIES}
"""

INQUIRY_COUNT_SQL = aggregate_per_profile(INQUIRIES, "count(cohort) AS query_times")
INQUIRY_CONDITIONAL_COUNTS_SQL = aggregate_per_profile(INQUIRIES, CONDITIONAL_COUNTS)
INQUIRY_RECENCY_STATS_SQL = aggregate_per_profile(
    AGED_INQUIRIES, recency_aggregates("query")
)
TRAILING_INQUIRY_VELOCITY_SQL = aggregate_per_profile(AGED_INQUIRIES, TRAILING_VELOCITY)
SLIDING_MONTH_COUNTS_SQL = _sliding_counts_sql(INQUIRIES)
INQUIRY_CATEGORY_COUNTS_SQL = zero_filled_counts(
    INQUIRIES, _COUNT_COLUMNS, "person_profiles"
)
INQUIRY_FEATURES_SQL = build_inquiry_features_sql(INQUIRIES, "person_profiles")

FREQUENCY_ENCODE_INQUIRIES_SQL = f"""
    SELECT person_id, {comma_join(CATEGORIES)}, COLUMNS('_float$') FROM {with_frequencies(INQUIRIES, CATEGORIES)}
"""

INQUIRY_MEAN_FREQUENCY_SQL = aggregate_per_profile(
    with_frequencies(INQUIRIES, CATEGORIES), mean_frequencies("query", CATEGORIES)
)
