"""DuckDB SQL equivalents of the queries in `scoring` that do not train a model."""

from riskloom.queries.sql_parts import PROFILES

CONFIDENCE_FILTER_SQL = f"""
    SELECT person_id, coalesce(var7 >= 0.7 OR var7 <= 0.1, false) AS accepted,
           if(accepted, var7, NULL) AS soft_label
    FROM {PROFILES}
"""

PREDICTION_SINK_SQL = f"""
    SELECT right(cohort, 1) AS scene, person_id, var9 AS prob
    FROM {PROFILES} WHERE cohort IN ('test_A', 'test_B')
"""
