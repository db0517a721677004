"""DuckDB reference SQL for the queries in `encodings`."""

from riskloom.queries.sql_parts import PROFILE_CELLS, TEXT_COLUMNS, cells, comma_join


def _text_cells(profiles: str) -> str:
    return cells(profiles, "person_id, cohort", [], TEXT_COLUMNS)


def _pivot_text_columns(value_expr: str, suffix: str) -> str:
    return comma_join(
        f"max({value_expr}) FILTER (column_name = '{c}') AS {c}{suffix}"
        for c in TEXT_COLUMNS
    )


def fitted_frequency_encode_sql(profiles: str) -> str:
    """Build SQL that frequency-encodes the categorical columns of `profiles`, fitting on its `train_A` rows."""
    return f"""
        WITH texts AS {_text_cells(profiles)},
        shares AS (
            SELECT column_name, text_value AS value,
                   count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
            FROM texts WHERE cohort = 'train_A' GROUP BY column_name, text_value)
        SELECT person_id, {_pivot_text_columns("coalesce(share, 0)", "_float")}
        FROM (SELECT *, coalesce(text_value, 'na') AS value FROM texts)
        LEFT JOIN shares USING (column_name, value) GROUP BY person_id"""


FREQUENCY_ENCODE_FITTED_SQL = fitted_frequency_encode_sql("person_profiles")

LABEL_ENCODE_SQL = f"""
    WITH texts AS (SELECT *, coalesce(text_value, '-1') AS value FROM {_text_cells("person_profiles")}),
    codes AS (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
        FROM (SELECT DISTINCT column_name, value FROM texts WHERE cohort = 'train_A')),
    sizes AS (SELECT column_name, count(*) AS n_values FROM codes GROUP BY column_name)
    SELECT person_id, {_pivot_text_columns("coalesce(code, n_values, 0)::INT", "_code")}
    FROM texts LEFT JOIN codes USING (column_name, value) LEFT JOIN sizes USING (column_name)
    GROUP BY person_id
"""

MIN_MAX_SCALE_SQL = f"""
    SELECT person_id, column_name AS feature,
           coalesce((x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0), 0) AS num_value
    FROM (
        SELECT person_id, column_name, if(
            column_name IN {TEXT_COLUMNS},
            dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(text_value, '-1')) - 1,
            coalesce(num_value, -1)) AS x
        FROM {PROFILE_CELLS})
    WINDOW own AS (PARTITION BY column_name)
"""

ONE_HOT_LOW_CARDINALITY_SQL = f"""
    WITH all_cells AS {PROFILE_CELLS},
    encoded AS (
        SELECT column_name FROM (SELECT DISTINCT column_name, num_value, text_value FROM all_cells)
        GROUP BY column_name HAVING count(*) < 10),
    hits AS (
        SELECT person_id, dense_rank() OVER (
            ORDER BY column_name[4:]::INT, num_value NULLS FIRST, text_value NULLS FIRST)::INT - 1 AS place
        FROM all_cells SEMI JOIN encoded USING (column_name))
    SELECT person_id, (SELECT max(place) + 1 FROM hits) AS width, list(place ORDER BY place) AS positions
    FROM hits GROUP BY person_id
"""

SPARSE_VECTORIZE_SQL = f"""
    WITH named AS (
        SELECT person_id, column_name || coalesce('=' || text_value, '') AS dimension,
               if(text_value IS NULL, num_value, 1) AS entry
        FROM {PROFILE_CELLS} WHERE text_value IS NOT NULL OR column_name NOT IN {TEXT_COLUMNS}),
    placed AS (SELECT *, dense_rank() OVER (ORDER BY dimension)::INT - 1 AS place FROM named)
    SELECT person_id, (SELECT max(place) + 1 FROM placed) AS width,
           coalesce(list(place ORDER BY place) FILTER (entry != 0), []) AS positions,
           coalesce(list(entry ORDER BY place) FILTER (entry != 0), []) AS entries
    FROM placed GROUP BY person_id
"""
