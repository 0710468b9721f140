"""DuckDB reference queries for the ownership jobs under the default settings."""

from zonecast.jobs.accessibility_sql import EMPLOYMENT_ACCESSIBILITY
from zonecast.jobs.households_sql import HOUSEHOLD_RECORDS, HOUSEHOLD_UPDATES_MERGE
from zonecast.jobs.landuse_sql import (
    INTERSECTION_DENSITY,
    ZONE_SHARES,
    activity_density_sql,
)
from zonecast.jobs.numbers_sql import round_half_even_sql, nan_to_null_sql
from zonecast.specification import DEFAULT_SPECIFICATION

FLAG_CONDITIONS = {
    **{f"hhsize_cat{size}": f"persons = {size}" for size in range(1, 5)},
    "hhsize_cat5": "persons >= 5",
    **{f"employed_cat{count}": f"workers = {count}" for count in range(3)},
    "employed_cat3": "workers >= 3",
    "dum_income": "hh_inc < 35000",
    "hhinc_cat1": "hh_inc >= 0 AND hh_inc < 35000",
    "hhinc_cat2": "hh_inc >= 35000 AND hh_inc < 75000",
    "hhinc_cat3": "hh_inc >= 75000 AND hh_inc < 125000",
    "hhinc_cat4": "hh_inc >= 125000 AND hh_inc < 9999999",
}
RECORD_COLUMNS = [
    "hid",
    "blockgroup_id",
    "block_id",
    "persons",
    "workers",
    "hh_inc",
    "taz",
]
MEASURE_COLUMNS = [
    "intden",
    "pct4way",
    "pctemp10a",
    "pctemp30a",
    "pctemp30t",
    "actden",
    "jobpop",
]
INPUT_COLUMNS = [*RECORD_COLUMNS, *FLAG_CONDITIONS, *MEASURE_COLUMNS]
VEHICLE_CLASSES = ["hh_veh0", "hh_veh1", "hh_veh2", "hh_veh3p"]
COUNT_COLUMNS = [
    name for name in (*FLAG_CONDITIONS, *VEHICLE_CLASSES) if name != "dum_income"
]


def features_sql(
    households_query: str, accessibility_query: str = EMPLOYMENT_ACCESSIBILITY
) -> str:
    """Return SQL for the model inputs, passing through any extra `accessibility_query` columns."""
    flag_exprs = ", ".join(
        f"CASE WHEN {condition} THEN 1 WHEN hid IS NOT NULL THEN 0 END AS {name}"
        for name, condition in FLAG_CONDITIONS.items()
    )
    return f"""
    SELECT {", ".join(RECORD_COLUMNS)}, {flag_exprs}, intden, pct4way, a.* EXCLUDE (taz), actden, jobpop
    FROM ({households_query})
    LEFT JOIN block_lookup USING (block_id)
    LEFT JOIN ({INTERSECTION_DENSITY}) USING (blockgroup_id)
    RIGHT JOIN ({accessibility_query}) a USING (taz)
    LEFT JOIN ({activity_density_sql(households_query)}) USING (taz)
    """


def zero_fill_sql(features_query: str) -> str:
    """Return SQL that replaces nulls in the model input columns with 0."""
    fill_exprs = ", ".join(f"coalesce({name}, 0) AS {name}" for name in INPUT_COLUMNS)
    return f"SELECT * REPLACE ({fill_exprs}) FROM ({features_query})"


def scores_sql(features_query: str) -> str:
    """Return SQL that scores the model inputs with the default specification."""
    model = DEFAULT_SPECIFICATION
    terms = " + ".join(
        f"'{term.coefficient}'::DOUBLE * {term.column}" for term in model.terms
    )
    return f"""
    SELECT *, (vehicles = 0)::INTEGER AS hh_veh0, (vehicles = 1)::INTEGER AS hh_veh1,
           (vehicles = 2)::INTEGER AS hh_veh2, (vehicles >= 3)::INTEGER AS hh_veh3p
    FROM (
        SELECT *, ({round_half_even_sql("exp(log_veh)")})::BIGINT AS vehicles
        FROM (
            SELECT *, '{model.intercept}'::DOUBLE + {terms} AS log_veh
            FROM ({zero_fill_sql(features_query)})
        )
    )
    """


def fragments_sql(scores_query: str, zone: str = "s.taz") -> str:
    """Return SQL that splits scored rows across block fragments, weighting counts by area."""
    weighted_exprs = ", ".join(f"{name} * factor AS {name}" for name in COUNT_COLUMNS)
    return f"""
    SELECT s.* REPLACE ({zone} AS taz, {weighted_exprs}), factor AS area_fct
    FROM ({scores_query}) s
    JOIN (SELECT block_id, taz, {nan_to_null_sql("area_fct")} AS factor FROM block_crosswalk) piece
      ON piece.block_id = s.block_id
    """


def unrounded_totals_sql(fragments_query: str, key: str = "taz") -> str:
    """Return SQL that sums fragment counts by `key` without rounding."""
    sum_exprs = ", ".join(
        f"coalesce(sum({nan_to_null_sql(name)}), 0) AS {name}" for name in COUNT_COLUMNS
    )
    return f"SELECT {key}, {sum_exprs} FROM ({fragments_query}) WHERE {key} IS NOT NULL GROUP BY {key}"


def rounded_totals_sql(fragments_query: str, key: str = "taz") -> str:
    """Return SQL that sums fragment counts by `key` and rounds the totals half to even."""
    rounded_exprs = ", ".join(
        f"{round_half_even_sql(name)} AS {name}" for name in COUNT_COLUMNS
    )
    return f"SELECT {key}, {rounded_exprs} FROM ({unrounded_totals_sql(fragments_query, key)})"


HOUSEHOLD_FEATURES = features_sql(HOUSEHOLD_RECORDS)

SCORE_HOUSEHOLDS = scores_sql(HOUSEHOLD_FEATURES)

RESIDENT_FEATURES = f"FROM ({HOUSEHOLD_FEATURES}) WHERE hid IS NOT NULL"

RESIDENT_SCORES = scores_sql(RESIDENT_FEATURES)

SPLIT_HOUSEHOLDS = fragments_sql(SCORE_HOUSEHOLDS)

ZONE_TOTALS = rounded_totals_sql(SPLIT_HOUSEHOLDS)

BLOCKGROUP_TOTALS = rounded_totals_sql(SPLIT_HOUSEHOLDS, "blockgroup_id")

_REALLOCATED_FRAGMENTS = fragments_sql(SCORE_HOUSEHOLDS, zone="piece.taz")

ZONE_TOTALS_REALLOCATED = rounded_totals_sql(_REALLOCATED_FRAGMENTS)

ZONE_TOTALS_REFRESH = rounded_totals_sql(
    fragments_sql(scores_sql(features_sql(HOUSEHOLD_UPDATES_MERGE)))
)

PROBABILITY_SCORES = f"""
SELECT * REPLACE (p0 AS hh_veh0, p1 AS hh_veh1, p2 AS hh_veh2, 1 - p0 - p1 - p2 AS hh_veh3p)
FROM (
    SELECT *, exp(log_veh) AS m, exp(-m) AS p0, m * exp(-m) AS p1, m * m * exp(-m) / 2 AS p2
    FROM ({SCORE_HOUSEHOLDS})
)
"""

CUSTOM_MODEL_TOTALS = rounded_totals_sql(fragments_sql(PROBABILITY_SCORES))

CONTROLLED_ROUNDING = f"""
WITH cell AS (
    SELECT taz, unnest({COUNT_COLUMNS}) AS flag_name, unnest([{", ".join(COUNT_COLUMNS)}]) AS unrounded
    FROM ({unrounded_totals_sql(_REALLOCATED_FRAGMENTS)})
), queue AS (
    SELECT *, sum(unrounded) OVER kind AS target, sum(floor(unrounded)) OVER kind AS given,
           row_number() OVER (kind ORDER BY unrounded - floor(unrounded) DESC, flag_name) AS turn
    FROM cell WINDOW kind AS (PARTITION BY taz, left(flag_name, 5))
)
SELECT taz, flag_name, unrounded,
       floor(unrounded)::BIGINT + (turn <= {round_half_even_sql("target")} - given)::BIGINT AS households
FROM queue
"""

WHOLE_HOUSEHOLD_ALLOCATION = f"""
WITH home AS (
    SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY hid) AS i,
           count(*) OVER (PARTITION BY block_id) AS n
    FROM (SELECT DISTINCT hid, block_id FROM ({HOUSEHOLD_RECORDS}))
), piece AS (
    SELECT *, sum(area_share) OVER (PARTITION BY block_id ORDER BY taz) AS so_far,
           sum(area_share) OVER (PARTITION BY block_id) AS in_all
    FROM ({ZONE_SHARES})
)
SELECT hid, block_id, min(piece.taz) AS taz FROM home JOIN piece USING (block_id)
WHERE (i - 0.5) * in_all <= n * so_far GROUP BY hid, block_id
"""
