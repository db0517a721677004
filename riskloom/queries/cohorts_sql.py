"""DuckDB reference SQL for the queries in `cohorts`."""

from riskloom.queries.profiles_sql import CLEAN_PROFILE_SQL
from riskloom.queries.sql_parts import (
    HEAD_COLUMNS,
    PROFILES,
    TAIL_COLUMNS,
    TRANSACTIONS,
    comma_join,
)
from riskloom.queries.transactions_sql import TRANSACTION_FEATURES_SQL

DISTINCT_ENTITIES_SQL = """
    SELECT person_id, person_id IN (SELECT person_id FROM shop_transactions) AS in_transactions,
           person_id IN (SELECT person_id FROM credit_inquiries) AS in_inquiries
    FROM (SELECT person_id FROM shop_transactions UNION SELECT person_id FROM credit_inquiries)
"""

JOIN_INNER_SQL = f"""
    SELECT person_id, {comma_join(HEAD_COLUMNS)}, [{comma_join(TAIL_COLUMNS)}] AS tail_values, outcome
    FROM {PROFILES} JOIN person_targets USING (person_id)
"""

JOIN_FEATURES_LEFT_SQL = f"""
    SELECT person_id, cohort, n_transactions, max_pay, query_times
    FROM person_profiles
    LEFT JOIN (
        SELECT person_id, count(*) AS n_transactions, max(v_5) AS max_pay FROM {TRANSACTIONS} GROUP BY ALL
    ) USING (person_id)
    LEFT JOIN (SELECT person_id, count(*) AS query_times FROM credit_inquiries GROUP BY ALL) USING (person_id)
"""

JOIN_LABELS_OUTER_SQL = """
    SELECT person_id, cohort, outcome, p.person_id IS NOT NULL AS has_profile,
           t.person_id IS NOT NULL AS has_label
    FROM person_profiles p FULL JOIN person_targets t USING (person_id)
"""

LOOKUP_WITH_DEFAULT_SQL = f"""
    SELECT person_id, v_6, coalesce(var1, -1) AS buyer_age
    FROM {TRANSACTIONS} LEFT JOIN {PROFILES} USING (person_id)
"""

COHORT_SEMI_JOIN_SQL = f"""
    FROM {TRANSACTIONS} WHERE person_id IN (SELECT person_id FROM person_profiles WHERE cohort = 'train_A')
"""

COHORT_WEIGHTS_SQL = """
    SELECT person_id, cohort, if(cohort = 'train_B', 0.5, 1)::DOUBLE AS weight,
           if(cohort = 'train_B', 0, person_id) AS masked_id
    FROM person_profiles
"""

MASK_COHORT_IDS_SQL = f"SELECT person_id, cohort, masked_id FROM ({COHORT_WEIGHTS_SQL})"

SPLIT_COHORTS_SQL = f"""
    SELECT cohort, count(person_id) AS n_persons, count(outcome) AS n_labelled,
           ((SELECT count(DISTINCT feature) FROM ({CLEAN_PROFILE_SQL}))
               + (SELECT count(DISTINCT feature) FROM ({TRANSACTION_FEATURES_SQL})))::INT AS n_features
    FROM (SELECT unnest(['train_A', 'test_A', 'train_B', 'test_B']) AS cohort)
    LEFT JOIN person_profiles USING (cohort) LEFT JOIN person_targets USING (person_id) GROUP BY cohort
"""
