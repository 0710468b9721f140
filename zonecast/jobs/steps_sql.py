"""DuckDB reference queries for the intermediate tables under the default settings."""

from zonecast.jobs import (
    accessibility_sql,
    households_sql,
    landuse_sql,
    ownership_sql,
    skims_sql,
)
from zonecast.jobs.numbers_sql import round_half_even_sql, nan_to_null_sql

REGION_ZONES = skims_sql.REGION_ZONES

SCENARIO_CELLS = """
FROM (
    SELECT origin, destination, scenario, peak, congtime FROM road_skims
    UNION ALL BY NAME
    SELECT origin, destination, scenario, peak, total_ivtt, total_ovtt FROM transit_skims
) WHERE scenario = 'base'
"""

REGION_CELLS = f"FROM ({SCENARIO_CELLS}) WHERE {skims_sql.IN_REGION}"

EXPORT_TRAVEL_TIMES = f"""
SELECT origin, destination, am_congtime, pm_congtime, am_ivtt, am_ovtt, pm_ivtt, pm_ovtt,
       congtime, totaltime
FROM ({skims_sql.COMBINED_AVERAGES}) WHERE scenario = 'base'
"""

PEAK_TIMES = f"SELECT * EXCLUDE (congtime, totaltime) FROM ({EXPORT_TRAVEL_TIMES})"

AVERAGE_ROAD_TIMES = f"""
SELECT origin, destination, congtime FROM ({skims_sql.ROAD_AVERAGES}) WHERE scenario = 'base'
"""

AVERAGE_TRANSIT_TIMES = f"""
SELECT origin, destination, totaltime FROM ({skims_sql.TRANSIT_AVERAGES}) WHERE scenario = 'base'
"""

DELIVERED_JOBS = "SELECT id AS taz, tot_emp AS emp FROM employment"

ZONE_JOBS = accessibility_sql.ZONE_JOBS

REGIONAL_JOBS = (
    f"SELECT coalesce(sum(emp), 0)::BIGINT AS regional_jobs FROM ({ZONE_JOBS})"
)

CELLS_WITHIN_REACH = f"""
SELECT origin, destination,
       CASE WHEN congtime <> 0 AND congtime <= 10 THEN 1 ELSE 0 END AS pctemp10a,
       CASE WHEN congtime <> 0 AND congtime <= 30 THEN 1 ELSE 0 END AS pctemp30a,
       CASE WHEN totaltime <> 0 AND totaltime <= 30 THEN 1 ELSE 0 END AS pctemp30t
FROM ({skims_sql.COMBINED_SKIM_COMPOSITE})
"""

ROAD_CELL_JOBS = f"""
SELECT origin, destination, congtime, emp, destination AS taz
FROM ({skims_sql.ROAD_SKIM_COMPOSITE}) JOIN ({ZONE_JOBS}) j ON j.taz = origin
"""

REACHABLE_JOBS = accessibility_sql.reachable_jobs_sql(skims_sql.COMBINED_SKIM_COMPOSITE)

JOB_SHARES = f"""
SELECT *, ({REGIONAL_JOBS}) AS regional_jobs FROM ({accessibility_sql.EMPLOYMENT_ACCESSIBILITY})
"""

ZONE_MEASURES = f"""
FROM ({accessibility_sql.EMPLOYMENT_ACCESSIBILITY})
LEFT JOIN ({landuse_sql.ACTIVITY_DENSITY}) USING (taz)
"""

HOUSEHOLD_RECORDS = households_sql.HOUSEHOLD_RECORDS

EXPORT_HOUSEHOLDS = HOUSEHOLD_RECORDS

FORECAST_PERSONS = households_sql.FORECAST_PERSONS

POPULATION_PIECES = f"""
SELECT block_id, taz, area_fct, {nan_to_null_sql("n * area_fct")} AS households,
       {nan_to_null_sql("people * area_fct")} AS hh_pop, {nan_to_null_sql("working * area_fct")} AS hh_workers
FROM block_crosswalk JOIN (
    SELECT block_id, count(*) AS n, sum(coalesce(persons, 0)) AS people,
           sum(coalesce(workers, 0)) AS working
    FROM ({HOUSEHOLD_RECORDS}) GROUP BY block_id
) USING (block_id) WHERE taz IS NOT NULL
"""

_ZONE_ACTIVITY = f"""
({landuse_sql.ZONE_POPULATION})
JOIN ({landuse_sql.ZONE_ATTRIBUTES}) USING (taz) JOIN ({landuse_sql.ACTIVITY_DENSITY}) USING (taz)
"""

DENSITY_TERMS = (
    f"SELECT taz, hh_pop, gq_pop, emp, land_area, actden FROM {_ZONE_ACTIVITY}"
)

BALANCE_TERMS = f"SELECT taz, hh_pop, gq_pop, emp, jobpop FROM {_ZONE_ACTIVITY}"

STATE_BLOCK_GROUPS = """
SELECT geoid10, sfips, d3bao, d3bmm3, d3bmm4, d3bpo3, d3bpo4 FROM block_groups WHERE sfips = 25
"""

_BLOCK_GROUP_STREET_METRICS = (
    f"block_groups JOIN ({landuse_sql.INTERSECTION_DENSITY}) ON blockgroup_id = geoid10"
)

INTERSECTION_TERMS = f"""
SELECT geoid10, d3bao, d3bmm3, d3bmm4, d3bpo3, d3bpo4, intden FROM {_BLOCK_GROUP_STREET_METRICS}
"""

FOUR_WAY_TERMS = (
    f"SELECT geoid10, d3bmm4, d3bpo4, pct4way FROM {_BLOCK_GROUP_STREET_METRICS}"
)


def _flags(source: str, prefix: str) -> str:
    flag_exprs = ", ".join(
        f"CASE WHEN {condition} THEN 1 ELSE 0 END AS {name}"
        for name, condition in ownership_sql.FLAG_CONDITIONS.items()
        if name.startswith(prefix)
    )
    return f"SELECT hid, {source}, {flag_exprs} FROM ({HOUSEHOLD_RECORDS})"


SIZE_FLAGS = _flags("persons", "hhsize")

WORKER_FLAGS = _flags("workers", "employed")

LOW_INCOME_FLAG = _flags("hh_inc", "dum_income")

INCOME_BAND_FLAGS = _flags("hh_inc", "hhinc")

HOUSEHOLD_ZONES = f"""
SELECT hid, block_id, taz FROM ({HOUSEHOLD_RECORDS}) LEFT JOIN block_lookup USING (block_id)
"""

HOUSEHOLD_STREETS = f"""
SELECT hid, blockgroup_id, intden, pct4way
FROM ({HOUSEHOLD_RECORDS}) LEFT JOIN ({landuse_sql.INTERSECTION_DENSITY}) USING (blockgroup_id)
"""

HOUSEHOLD_ACCESSIBILITY = f"""
SELECT hid, block_id, taz, pctemp10a, pctemp30a, pctemp30t FROM ({ownership_sql.HOUSEHOLD_FEATURES})
"""

HOUSEHOLD_DENSITY = f"""
SELECT hid, block_id, taz, actden, jobpop FROM ({ownership_sql.RESIDENT_FEATURES})
"""

FILLED_INPUTS = ownership_sql.zero_fill_sql(ownership_sql.HOUSEHOLD_FEATURES)

_SCORES = ownership_sql.SCORE_HOUSEHOLDS
_CLASSES = ", ".join(ownership_sql.VEHICLE_CLASSES)
_COUNT_COLUMNS = ", ".join(ownership_sql.COUNT_COLUMNS)

LOG_MEANS = f"SELECT hid, taz, log_veh FROM ({_SCORES})"

VEHICLE_COUNTS = f"SELECT hid, taz, vehicles FROM ({_SCORES})"

VEHICLE_FLAGS = f"SELECT hid, taz, {_CLASSES} FROM ({_SCORES})"

CLASS_PROBABILITIES = (
    f"SELECT hid, taz, {_CLASSES} FROM ({ownership_sql.PROBABILITY_SCORES})"
)

HOUSEHOLD_FRAGMENTS = f"""
SELECT hid, block_id, taz, vehicles, area_fct FROM ({ownership_sql.SPLIT_HOUSEHOLDS})
"""

FRAGMENT_COUNTS = (
    f"SELECT hid, taz, {_COUNT_COLUMNS} FROM ({ownership_sql.SPLIT_HOUSEHOLDS})"
)

UNROUNDED_TOTALS = ownership_sql.unrounded_totals_sql(ownership_sql.SPLIT_HOUSEHOLDS)

ROUNDING_EFFECTS = f"""
SELECT *, {round_half_even_sql("unrounded")} AS rounded
FROM (
    SELECT taz, unnest({ownership_sql.COUNT_COLUMNS}) AS flag_name, unnest([{_COUNT_COLUMNS}]) AS unrounded
    FROM ({UNROUNDED_TOTALS})
)
"""

VEHICLE_TOTALS = (
    f"SELECT taz, {_CLASSES} FROM ({ownership_sql.ZONE_TOTALS}) ORDER BY taz"
)
