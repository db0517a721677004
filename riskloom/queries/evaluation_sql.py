"""DuckDB reference SQL for the queries in `evaluation` that do not fit a model."""

from riskloom.queries.sql_parts import (
    AGED_INQUIRIES,
    AGED_TRANSACTIONS,
    PROFILE_CELLS,
    PROFILES,
    cells,
    union_all,
)


def _rank_sum_auc(relation: str, group_col: str, alias: str) -> str:
    """Build SQL that computes each group's AUC from the mid-ranks of its positives (Mann-Whitney formula)."""
    return f"""
        SELECT {group_col}, count(score) FILTER (outcome = 1) AS n_positive,
               count(score) FILTER (outcome = 0) AS n_negative,
               (sum(mid_rank) FILTER (outcome = 1 AND score IS NOT NULL) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS {alias}
        FROM (
            SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
            FROM (SELECT * REPLACE (if(outcome IN (0, 1), score, NULL) AS score) FROM {relation})
            WINDOW ranked AS (PARTITION BY {group_col} ORDER BY score NULLS LAST))
        GROUP BY {group_col}"""


ROC_AUC_SQL = f"""
    WITH scored AS (
        SELECT column_name AS score_column, num_value AS score, outcome
        FROM {cells(PROFILES, "person_id", ["var7", "var8", "var9"])}
        LEFT JOIN person_targets USING (person_id))
    {_rank_sum_auc("scored", "score_column", "auc")}
"""

ROC_AUC_BY_FOLD_SQL = f"""
    WITH scored AS (
        SELECT fold, if(side = 'test', var9, NULL) AS score, outcome
        FROM fold_members LEFT JOIN {PROFILES} USING (person_id) LEFT JOIN person_targets USING (person_id))
    SELECT *, avg(fold_auc) OVER () AS mean_auc FROM ({_rank_sum_auc("scored", "fold", "fold_auc")})
"""

SCORE_GAINS_SQL = f"""
    SELECT band, min(var9) AS min_score, max(var9) AS max_score, count(*) AS n_persons,
           sum(outcome)::BIGINT AS n_bad, n_bad / n_persons AS bad_rate,
           sum(n_bad) OVER (ORDER BY band) / nullif(sum(n_bad) OVER (), 0) AS bad_declined,
           sum(n_persons - n_bad) OVER (ORDER BY band) / nullif(sum(n_persons - n_bad) OVER (), 0) AS good_declined
    FROM (
        SELECT var9, outcome, ntile(10) OVER (ORDER BY var9 DESC, person_id)::INT AS band
        FROM {PROFILES} JOIN person_targets USING (person_id) WHERE var9 IS NOT NULL AND outcome IN (0, 1))
    GROUP BY band
"""

SCENE_DRIFT_SQL = f"""
    WITH scored AS (
        SELECT column_name, num_value AS score, text_value, (cohort NOT IN ('train_A', 'test_A'))::INT AS outcome,
               (num_value IS NOT NULL OR text_value IS NOT NULL)::INT AS filled
        FROM {PROFILE_CELLS}),
    shares AS (
        SELECT column_name,
               sum(outcome) / nullif(sum(sum(outcome)) OVER (PARTITION BY column_name), 0)
                   - sum(1 - outcome) / nullif(sum(sum(1 - outcome)) OVER (PARTITION BY column_name), 0) AS gap
        FROM scored WHERE text_value IS NOT NULL GROUP BY column_name, text_value)
    SELECT column_name, filled_share_old, filled_share_new, coalesce(variation, abs(2 * auc - 1)) AS distance
    FROM (
        SELECT column_name, avg(filled) FILTER (outcome = 0) AS filled_share_old,
               avg(filled) FILTER (outcome = 1) AS filled_share_new
        FROM scored GROUP BY column_name)
    JOIN ({_rank_sum_auc("scored", "column_name", "auc")}) USING (column_name)
    LEFT JOIN (SELECT column_name, sum(abs(gap)) / 2 AS variation FROM shares GROUP BY ALL) USING (column_name)
"""

KFOLD_ASSIGN_SQL = "SELECT person_id, ntile(5) OVER (ORDER BY person_id)::INT AS fold FROM person_targets"

_BLEND_SCORES = f"""(
    SELECT [a, b, 10 - a - b]::INT[] AS tenths, outcome,
           if(least(var7, var8, var9) >= 0 AND greatest(var7, var8, var9) <= 1, a * floor(1000000 * var7 + 0.5)
              + b * floor(1000000 * var8 + 0.5) + (10 - a - b) * floor(1000000 * var9 + 0.5), NULL) AS score
    FROM {PROFILES} LEFT JOIN person_targets USING (person_id), range(11) AS x(a), range(11) AS y(b)
    WHERE a + b <= 10)"""

TUNE_BLEND_WEIGHTS_SQL = f"""
    SELECT tenths[1] AS tenths_base, tenths[2] AS tenths_augmented, tenths[3] AS tenths_rfm,
           n_positive, n_negative, auc,
           if(auc IS NULL, NULL, rank() OVER (ORDER BY auc DESC))::INT AS auc_rank
    FROM ({_rank_sum_auc(_BLEND_SCORES, "tenths", "auc")})
"""


def _violation_counts(source: str, relation: str, **violations: str) -> str:
    """Build SQL that counts a source's rows matching each violation condition, which may reference `profile_cohort`."""
    return union_all(
        f"""SELECT '{source}' AS source, '{violation}' AS fault, count(*) AS n_rows,
                   count(*) FILTER ({condition}) AS n_faulty,
                   count(DISTINCT person_id) FILTER ({condition}) AS n_persons
            FROM {relation} LEFT JOIN (SELECT person_id, cohort AS profile_cohort FROM person_profiles) USING (person_id)"""
        for violation, condition in violations.items()
    )


def _log_violation_counts(source: str, relation: str) -> str:
    return _violation_counts(
        source,
        f"""(SELECT *, unnest(range(n_copies)) AS copy
             FROM (SELECT *, count(*) AS n_copies FROM {relation} GROUP BY ALL))""",
        no_profile="profile_cohort IS NULL",
        wrong_cohort="profile_cohort != cohort",
        undated="event_date IS NULL",
        future="day_from_now <= 0",
        repeat="copy > 0",
    )


AUDIT_DELIVERY_SQL = union_all(
    [
        _log_violation_counts(
            "shop_transactions", f"(SELECT * EXCLUDE (v_11) FROM {AGED_TRANSACTIONS})"
        ),
        _log_violation_counts("credit_inquiries", AGED_INQUIRIES),
        _violation_counts(
            "person_targets",
            "person_targets",
            no_profile="profile_cohort IS NULL",
            wrong_cohort="profile_cohort != 'train_A'",
            bad_outcome="outcome IS NULL OR outcome NOT IN (0, 1)",
        ),
        _violation_counts(
            "person_profiles",
            "(SELECT *, person_id IN (SELECT person_id FROM person_targets) AS has_label FROM person_profiles)",
            no_label="cohort = 'train_A' AND NOT has_label",
        ),
    ]
)
