"""DuckDB SQL equivalents of the queries in `profiles`."""

from riskloom.queries.sql_parts import (
    HEAD_COLUMNS,
    INTEGER_COLUMNS,
    PROFILE_CELLS,
    PROFILES,
    TAIL_COLUMNS,
    TEXT_COLUMNS,
    comma_join,
    profile_cells,
)


def _column_counts(long_table: str) -> str:
    return f"""(
        SELECT column_name, count(*) AS n_rows, count(num_value) + count(text_value) AS n_filled,
               n_rows - n_filled AS n_null,
               count(DISTINCT num_value) + count(DISTINCT text_value) AS n_distinct,
               count(*) FILTER (num_value > 2000) AS n_above,
               count(*) FILTER (num_value IS DISTINCT FROM 0) AS n_nonzero
        FROM {long_table} GROUP BY column_name)"""


def build_clean_profile_sql(profiles: str) -> str:
    """Build SQL that unpivots `profiles` to long format and drops uninformative columns."""
    return f"""
        WITH all_cells AS {profile_cells(profiles)}
        SELECT person_id, column_name AS feature, num_value, text_value
        FROM all_cells JOIN {_column_counts("all_cells")} USING (column_name)
        WHERE n_distinct >= 2 AND 5 * n_filled >= n_rows AND 10 * n_above <= 9 * n_filled"""


_COUNTS = _column_counts(PROFILE_CELLS)

CLEAN_PROFILE_SQL = build_clean_profile_sql(PROFILES)

DROP_CONSTANT_COLUMNS_SQL = f"""
    SELECT column_name, n_rows, n_filled, n_distinct + (n_null > 0)::INT = 1 AS dropped FROM {_COUNTS}
"""

DROP_SPARSE_COLUMNS_SQL = f"""
    SELECT column_name, n_filled, n_filled / n_rows AS filled_share, 5 * n_filled < n_rows AS dropped
    FROM {_COUNTS}
"""

DROP_VALUE_OR_NULL_COLUMNS_SQL = f"""
    SELECT column_name, n_null, n_filled, n_null > 0 AND n_distinct = 1 AS dropped FROM {_COUNTS}
"""

DROP_YEAR_LIKE_COLUMNS_SQL = f"""
    SELECT column_name, n_filled, n_above, 10 * n_above > 9 * n_filled AS dropped FROM {_COUNTS}
"""

DROP_MOSTLY_ZERO_COLUMNS_SQL = f"""
    SELECT column_name, n_nonzero, n_nonzero / n_rows AS nonzero_share, 5 * n_nonzero < n_rows AS dropped
    FROM {_COUNTS}
"""

INFER_COLUMN_ROLES_SQL = f"""
    SELECT column_name,
           CASE WHEN column_name IN {TEXT_COLUMNS} THEN 'string'
                WHEN column_name IN {INTEGER_COLUMNS} THEN 'integer' ELSE 'float' END AS kind,
           n_null, kind = 'string' AS encoded, encoded OR (kind = 'integer' AND n_null = 0) AS categorical
    FROM {_COUNTS}
"""

SELECT_FEATURES_SQL = f"""
    SELECT person_id, var1, var2, var7, var8, var9, {comma_join(TEXT_COLUMNS + INTEGER_COLUMNS + TAIL_COLUMNS)}
    FROM {PROFILES}
"""

FILL_COLUMN_RANGE_SQL = f"""
    SELECT person_id, [{comma_join(f"coalesce({c}, 0)" for c in TAIL_COLUMNS)}] AS tail_values FROM {PROFILES}
"""

FILL_MISSING_SQL = f"""
    SELECT person_id, {comma_join(f"coalesce({c}, '-1') AS {c}" for c in HEAD_COLUMNS)},
           [{comma_join(f"coalesce({c}, -1)" for c in TAIL_COLUMNS)}] AS tail_values
    FROM {PROFILES}
"""
