"""DuckDB SQL equivalents of the queries in `transactions`."""

from riskloom.queries.sql_parts import (
    AGED_TRANSACTIONS,
    DISTINCT_TRANSACTIONS,
    HORIZONS,
    MEASURES,
    STATISTICS,
    TRANSACTIONS,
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

CATEGORIES = ("v_1", "v_2", "v_3", "v_8", "v_14")
_COUNT_COLUMNS = ("v_1", "v_2", "v_8", "v_14")

MEASURE_STATS = comma_join(
    f"{f}({c}) AS cons_{stat}_{c}" for stat, f in STATISTICS.items() for c in MEASURES
)
NAMED_COUNTS = """
    count(*) FILTER (v_2 = 'C60') AS trade_var2_c60_count,
    count(*) FILTER (v_2 = 'C31') AS trade_var2_c31_count,
    count(*) FILTER (v_3 = 'a4') AS trade_var3_a4_count,
    count(*) FILTER (v_3 = 'R0') AS trade_var3_r0_count,
    count(*) FILTER (v_8 = 'PL1') AS trade_var8_pl1_count"""

_TOTALS = comma_join(
    [per_horizon("total_pay", "sum(v_6)"), per_horizon("total_pay_times", "count(v_6)")]
)
_RATES = comma_join(
    [
        monthly_means("pay"),
        monthly_means("pay_times"),
        momentum("pay_times"),
        momentum("pay"),
    ]
)
_EXTREMES = comma_join(
    [per_horizon("max_pay", "max(v_6)"), per_horizon("min_pay", "min(v_6)")]
)
TRAILING_SPEND_TOTALS = comma_join([_TOTALS, _EXTREMES])
TRAILING_SPEND = comma_join([_TOTALS, _RATES, _EXTREMES])


def build_transaction_features_sql(transactions: str) -> str:
    """Build SQL for the cost features and category counts of `transactions`, excluding mostly-zero features."""
    return f"""
        WITH purchases AS {with_event_age(f"(SELECT DISTINCT * EXCLUDE (v_11) FROM {transactions})", "v_7")},
        costs AS (
            SELECT person_id, coalesce(sum(v_12 * v_13), 0) AS cost, count(v_1) AS cost_times,
                   coalesce(sum(v_12 * v_13) FILTER (event_time IS NOT NULL), 0)
                       / count(DISTINCT event_time) AS cost_each_time
            FROM purchases GROUP BY person_id HAVING count(event_time) > 0),
        features AS (
            SELECT person_id, column_name AS feature, num_value
            FROM {cells("costs", "person_id", ["cost", "cost_times", "cost_each_time"])}
            UNION ALL
            SELECT person_id, column_name || '__' || category, n_rows
            FROM ({zero_filled_counts("purchases", _COUNT_COLUMNS, "costs")}))
        FROM features
        QUALIFY 5 * count(nullif(num_value, 0)) OVER (PARTITION BY feature)
            >= count(*) OVER (PARTITION BY feature)"""


def _select_trailing_features(pattern: str) -> str:
    return f"SELECT person_id, COLUMNS('^{pattern}_month$') FROM ({TRAILING_SPEND_FEATURES_SQL})"


def _per_horizon_as_of(prefix: str, aggregate: str) -> str:
    return comma_join(
        f"coalesce({aggregate} FILTER (event_date < as_of AND event_date >= as_of - INTERVAL {m} MONTH), 0)"
        f" AS {prefix}_last_{m}_month"
        for m in HORIZONS
    )


DEDUP_IGNORING_COLUMNS_SQL = f"FROM {DISTINCT_TRANSACTIONS}"

PARSE_EVENT_TIME_SQL = f"""
    SELECT person_id, v_7, event_time, event_date, year(event_time)::INT AS event_year,
           month(event_time)::INT AS event_month, hour(event_time)::INT AS event_hour,
           strftime(event_time, '%H:%M:%S') AS event_clock, month_from_now, day_from_now
    FROM {AGED_TRANSACTIONS}
"""

MONTHS_BEFORE_ANCHOR_SQL = (
    f"SELECT person_id, v_7, month_from_now FROM {AGED_TRANSACTIONS}"
)

DAYS_BEFORE_ANCHOR_SQL = f"SELECT person_id, v_7, day_from_now FROM {AGED_TRANSACTIONS}"

BAD_VALUE_COUNT_SQL = """
    SELECT person_id, count(*) AS v_11_bad_count, count(v_11) AS v_11_zero_count
    FROM shop_transactions WHERE v_11 IS NULL OR v_11 = '0000-00-00 00:00:00' GROUP BY person_id
"""

COST_TOTALS_SQL = f"""
    SELECT person_id, coalesce(sum(v_12 * v_13), 0) AS cost, count(v_1) AS cost_times
    FROM {DISTINCT_TRANSACTIONS} GROUP BY person_id
"""

COST_PER_OCCASION_SQL = f"""
    SELECT person_id, count(*) AS n_occasions, avg(cost) AS cost_each_time
    FROM (
        SELECT person_id, coalesce(sum(v_12 * v_13), 0) AS cost
        FROM {with_event_age(DISTINCT_TRANSACTIONS, "v_7")} WHERE event_time IS NOT NULL GROUP BY person_id, event_time)
    GROUP BY person_id
"""

PAYMENT_RANGE_SQL = f"""
    SELECT person_id, max(v_5) AS max_pay, min(v_5) AS min_pay, max_pay - min_pay AS difference
    FROM {TRANSACTIONS} GROUP BY person_id
"""

TRANSACTION_CATEGORY_COUNTS_SQL = zero_filled_counts(
    DISTINCT_TRANSACTIONS,
    _COUNT_COLUMNS,
    "(SELECT DISTINCT person_id FROM shop_transactions)",
)

TRANSACTION_FEATURES_SQL = build_transaction_features_sql(TRANSACTIONS)

FREQUENCY_ENCODE_LOG_SQL = f"""
    SELECT person_id, {comma_join(CATEGORIES)}, COLUMNS('_float$') FROM {with_frequencies(TRANSACTIONS, CATEGORIES)}
"""

TRANSACTION_MEAN_FREQUENCY_SQL = aggregate_per_profile(
    with_frequencies(TRANSACTIONS, CATEGORIES), mean_frequencies("trade", CATEGORIES)
)

NUMERIC_STATS_SQL = aggregate_per_profile(TRANSACTIONS, MEASURE_STATS)
TRANSACTION_RECENCY_STATS_SQL = aggregate_per_profile(
    AGED_TRANSACTIONS, recency_aggregates("trade")
)
TRANSACTION_CONDITIONAL_COUNTS_SQL = aggregate_per_profile(TRANSACTIONS, NAMED_COUNTS)

TRAILING_SPEND_FEATURES_SQL = aggregate_per_profile(AGED_TRANSACTIONS, TRAILING_SPEND)
TRAILING_SUM_SQL = _select_trailing_features(r"total_pay_last_\d+")
TRAILING_COUNT_SQL = _select_trailing_features(r"total_pay_times_last_\d+")
TRAILING_MONTHLY_MEAN_SQL = _select_trailing_features(r"mean_.*_last_\d+")
TRAILING_MOMENTUM_SQL = _select_trailing_features(r".*divide_\d+")
TRAILING_EXTREMA_SQL = _select_trailing_features(r"(max|min)_pay_last_\d+")

TRAILING_SPEND_BACKTEST_SQL = f"""
    SELECT person_id, as_of, {_per_horizon_as_of("total_pay", "sum(v_6)")},
           {_per_horizon_as_of("total_pay_times", "count(v_6)")}
    FROM (
        SELECT person_id, unnest(range(DATE '2016-07-01', DATE '2017-07-01', INTERVAL 1 MONTH))::DATE AS as_of
        FROM person_profiles)
    LEFT JOIN {AGED_TRANSACTIONS} USING (person_id) GROUP BY person_id, as_of
"""
