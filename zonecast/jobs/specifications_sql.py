"""DuckDB reference queries for the specification jobs under the default settings."""

from zonecast.jobs.numbers_sql import round_half_even_sql, nan_to_null_sql
from zonecast.jobs.ownership_sql import INPUT_COLUMNS, RESIDENT_SCORES, SCORE_HOUSEHOLDS

_BOUND_TERMS = f"""
WITH placed AS (
    SELECT *, term_no = min(term_no) OVER spec AS leads, count(input_column) OVER spec > 0 AS mapped
    FROM model_specs WINDOW spec AS (PARTITION BY spec_name)
), checked AS (
    SELECT *, CASE WHEN leads THEN NULL WHEN mapped THEN input_column ELSE term END AS bound_column,
           CASE WHEN coefficient IS NULL OR NOT isfinite(coefficient) THEN 'no_coefficient'
                WHEN leads THEN 'intercept'
                WHEN bound_column IS NULL THEN 'unmapped'
                WHEN NOT list_contains({INPUT_COLUMNS}, bound_column) THEN 'no_column'
                ELSE 'ok' END AS status
    FROM placed
)
SELECT *, bool_and(status IN ('intercept', 'ok')) OVER (PARTITION BY spec_name) AS usable
FROM checked
"""

SPECIFICATION_CHECK = f"""
SELECT spec_name, term_no, term, bound_column, status, usable FROM ({_BOUND_TERMS})
"""


def _build_rescore_query(scores_sql: str) -> str:
    return f"""
    WITH input AS (
        SELECT row_no, hid, taz, vehicles AS default_vehicles,
               unnest({["", *INPUT_COLUMNS]}) AS input_name,
               unnest([1, {", ".join(INPUT_COLUMNS)}]::DOUBLE[]) AS input_value
        FROM (SELECT *, row_number() OVER () AS row_no FROM ({scores_sql}))
    ), predicted AS (
        SELECT row_no, spec_name, hid, taz, default_vehicles,
               {nan_to_null_sql("sum(coefficient * input_value ORDER BY term_no)")} AS log_veh
        FROM input JOIN ({_BOUND_TERMS}) ON usable AND input_name = coalesce(bound_column, '')
        GROUP BY ALL
    )
    SELECT *, try_cast({round_half_even_sql("exp(least(log_veh, 50))")} AS BIGINT) AS vehicles FROM predicted
    """


CUSTOM_SPECIFICATION = f"""
SELECT spec_name, hid, taz, log_veh, vehicles FROM ({_build_rescore_query(SCORE_HOUSEHOLDS)})
"""

SPECIFICATION_COMPARISON = f"""
SELECT *, households / sum(households) OVER (PARTITION BY spec_name) AS share
FROM (
    SELECT spec_name, least(default_vehicles, 3)::INTEGER AS default_class,
           least(vehicles, 3)::INTEGER AS spec_class, count(*) AS households
    FROM ({_build_rescore_query(RESIDENT_SCORES)}) WHERE vehicles IS NOT NULL GROUP BY ALL
)
"""
