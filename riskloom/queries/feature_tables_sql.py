"""DuckDB reference SQL for the queries in `feature_tables`."""

from riskloom.queries import inquiries_sql, transactions_sql
from riskloom.queries.encodings_sql import fitted_frequency_encode_sql
from riskloom.queries.profiles_sql import build_clean_profile_sql
from riskloom.queries.sql_parts import (
    INQUIRIES,
    PROFILES,
    TAIL_COLUMNS,
    TRANSACTIONS,
    with_event_age,
    comma_join,
    mean_frequencies,
    of_cohorts,
    aggregate_per_profile,
    recency_aggregates,
    with_frequencies,
)

_SCORING_COHORTS = ("train_A", "test_A", "test_B")

_SPEND_FEATURES = aggregate_per_profile(
    with_event_age(of_cohorts(TRANSACTIONS, *_SCORING_COHORTS), "v_7"),
    comma_join(
        [
            recency_aggregates("trade"),
            transactions_sql.MEASURE_STATS,
            transactions_sql.TRAILING_SPEND,
            transactions_sql.NAMED_COUNTS,
        ]
    ),
)
_TRANSACTION_CATEGORY_FEATURES = aggregate_per_profile(
    with_frequencies(
        of_cohorts(TRANSACTIONS, *_SCORING_COHORTS), transactions_sql.CATEGORIES
    ),
    mean_frequencies("trade", transactions_sql.CATEGORIES),
)
_INQUIRY_FEATURES = aggregate_per_profile(
    with_frequencies(
        with_event_age(of_cohorts(INQUIRIES, "train_A", "test_A"), "var_06"),
        inquiries_sql.CATEGORIES,
    ),
    comma_join(
        [
            mean_frequencies("query", inquiries_sql.CATEGORIES),
            inquiries_sql.CONDITIONAL_COUNTS,
            recency_aggregates("query"),
            inquiries_sql.TRAILING_VELOCITY,
        ]
    ),
)


def _rfm_table(scored_cohort: str, *log_blocks: str) -> str:
    blocks = [fitted_frequency_encode_sql("persons"), *log_blocks]
    return f"""
        WITH persons AS (
            SELECT p.*, outcome FROM {PROFILES} p LEFT JOIN person_targets t ON p.person_id = t.person_id
            WHERE cohort = '{scored_cohort}' OR (cohort = 'train_A' AND t.person_id IS NOT NULL)),
        wide AS (
            FROM (
                SELECT person_id, cohort, outcome, var1, var2, var7, var8, var9,
                       {comma_join(f"coalesce({c}, 0) AS {c}" for c in TAIL_COLUMNS)}
                FROM persons)
            {" ".join(f"JOIN ({block}) USING (person_id)" for block in blocks)})
        FROM wide
        UNPIVOT INCLUDE NULLS (num_value FOR feature IN (COLUMNS(* EXCLUDE (person_id, cohort, outcome))))"""


BASE_FEATURE_TABLE_SQL = f"""
    WITH pool AS {of_cohorts(PROFILES, *_SCORING_COHORTS)},
    blocks AS (
        FROM ({build_clean_profile_sql("pool")})
        UNION ALL BY NAME FROM ({transactions_sql.build_transaction_features_sql(of_cohorts(TRANSACTIONS, *_SCORING_COHORTS))})
        UNION ALL BY NAME FROM ({inquiries_sql.build_inquiry_features_sql(of_cohorts(INQUIRIES, *_SCORING_COHORTS), "pool")})),
    everyone AS (
        SELECT person_id, cohort, outcome, unnest((SELECT list(DISTINCT feature) FROM blocks)) AS feature
        FROM pool FULL JOIN person_targets USING (person_id))
    FROM everyone LEFT JOIN (FROM blocks SEMI JOIN pool USING (person_id)) USING (person_id, feature)
"""

RFM_FEATURE_TABLE_SQL = _rfm_table(
    "test_A", _SPEND_FEATURES, _TRANSACTION_CATEGORY_FEATURES, _INQUIRY_FEATURES
)

RFM_TRANSFER_FEATURE_TABLE_SQL = _rfm_table("test_B", _SPEND_FEATURES)

# Expected output of `export_category_counts`, excluding the exported column names.
CATEGORY_COUNT_SUMMARY_SQL = f"""
    SELECT source, column_name, category, count(*) AS n_persons, count(*) FILTER (n_rows > 0) AS n_nonzero,
           sum(n_rows)::BIGINT AS total_count, max(n_rows) AS max_count,
           first(person_id ORDER BY n_rows DESC, person_id) FILTER (n_rows > 0) AS top_person_id
    FROM (SELECT 'shop_transactions' AS source, * FROM ({transactions_sql.TRANSACTION_CATEGORY_COUNTS_SQL})
          UNION ALL SELECT 'credit_inquiries', * FROM ({inquiries_sql.INQUIRY_CATEGORY_COUNTS_SQL}))
    GROUP BY source, column_name, category
"""
