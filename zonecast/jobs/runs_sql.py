"""DuckDB reference queries for the pipeline runs under the default settings."""

from zonecast.jobs.accessibility_sql import EMPLOYMENT_ACCESSIBILITY, SCENARIO_SHARES
from zonecast.jobs.households_sql import (
    FORECAST_PERSONS,
    HOUSEHOLD_RECORDS,
    merge_updates_sql,
)
from zonecast.jobs.landuse_sql import (
    ACTIVITY_DENSITY,
    INTERSECTION_DENSITY,
    ZONE_POPULATION,
)
from zonecast.jobs.numbers_sql import round_half_even_sql, nan_to_null_sql
from zonecast.jobs.ownership_sql import (
    HOUSEHOLD_FEATURES,
    SPLIT_HOUSEHOLDS,
    VEHICLE_CLASSES,
    ZONE_TOTALS,
    features_sql,
    fragments_sql,
    scores_sql,
    rounded_totals_sql,
)
from zonecast.jobs.skims_sql import COMBINED_AVERAGES

OWNERSHIP_RUN = ZONE_TOTALS

PREPROCESS_RUN = f"""
SELECT taz, pctemp10a, pctemp30a, pctemp30t, actden, jobpop, count(hid) AS households,
       avg(intden) AS mean_intden, avg(pct4way) AS mean_pct4way
FROM ({HOUSEHOLD_FEATURES}) GROUP BY ALL
"""

MODEL_RUN = f"""
SELECT r.*, {", ".join(VEHICLE_CLASSES)}
FROM (
    SELECT taz, count(*) AS result_rows, count(DISTINCT hid) AS households,
           coalesce(sum(vehicles * area_fct), 0) AS fleet
    FROM ({SPLIT_HOUSEHOLDS}) GROUP BY taz
) r JOIN ({ZONE_TOTALS}) USING (taz)
"""


def _receipt_row_sql(
    output_table: str, key_columns: str, source: str, dropped_condition: str
) -> str:
    """Return SQL for one output's row counts (in, dropped, out), null count and control total."""
    return f"""
    SELECT '{output_table}' AS output_name,
           (SELECT count(*) FROM {source}) AS rows_in,
           (SELECT count(*) FROM {source} s WHERE {dropped_condition}) AS rows_lost,
           count(*) AS rows_out, coalesce(sum(gaps), 0)::BIGINT AS empty_fields,
           coalesce(sum(measures), 0) AS control_total
    FROM (
        SELECT len(fields) - list_count(fields) AS gaps,
               list_sum([x FOR x IN numbers IF isfinite(x)]) AS measures
        FROM (
            SELECT list_value(*COLUMNS(*)) AS fields,
                   list_value(*COLUMNS(* EXCLUDE ({key_columns}))) AS numbers
            FROM {output_table}
        )
    )"""


def _not_exists_sql(table: str, join_condition: str) -> str:
    return f"NOT EXISTS (FROM {table} o WHERE {join_condition})"


_ID_COLUMNS = "hid, blockgroup_id, block_id, taz"
_RECEIPT_ROWS = (
    ("employment_accessibility", "taz", "zones", "rpa IS DISTINCT FROM 'METRO'"),
    (
        "activity_density",
        "taz",
        "population",
        _not_exists_sql("activity_density", "o.taz = s.taz"),
    ),
    (
        "intersection_density",
        "blockgroup_id",
        "block_groups",
        "sfips IS DISTINCT FROM 25",
    ),
    (
        "household_features",
        _ID_COLUMNS,
        "records",
        _not_exists_sql("household_features", "o.hid = s.hid"),
    ),
    (
        "split_households",
        _ID_COLUMNS,
        "scores",
        _not_exists_sql("block_crosswalk", "o.block_id = s.block_id"),
    ),
    ("zone_totals", "taz", "split_households", "area_fct IS NULL"),
)

PUBLISHED_RUN = f"""
WITH employment_accessibility AS MATERIALIZED ({EMPLOYMENT_ACCESSIBILITY}),
     population AS MATERIALIZED ({ZONE_POPULATION}),
     activity_density AS MATERIALIZED ({ACTIVITY_DENSITY}),
     intersection_density AS MATERIALIZED ({INTERSECTION_DENSITY}),
     records AS MATERIALIZED ({HOUSEHOLD_RECORDS}),
     household_features AS MATERIALIZED ({HOUSEHOLD_FEATURES}),
     scores AS MATERIALIZED ({scores_sql("FROM household_features")}),
     split_households AS MATERIALIZED ({fragments_sql("FROM scores")}),
     zone_totals AS MATERIALIZED ({rounded_totals_sql("FROM split_households")})
{" UNION ALL ".join(_receipt_row_sql(*row) for row in _RECEIPT_ROWS)}
"""


def _forecast_year_sql(year: str, update_filter: str) -> str:
    return f"""(
    WITH inputs AS MATERIALIZED ({features_sql(merge_updates_sql(update_filter))}),
         results AS MATERIALIZED ({fragments_sql(scores_sql("FROM inputs"))})
    SELECT '{year}' AS forecast, taz, actden, households, fleet, {", ".join(VEHICLE_CLASSES)}
    FROM ({rounded_totals_sql("FROM results")})
    JOIN (SELECT taz, actden, count(hid) AS households FROM inputs GROUP BY ALL) USING (taz)
    JOIN (SELECT taz, coalesce(sum(vehicles * area_fct), 0) AS fleet FROM results GROUP BY taz)
    USING (taz)
    )"""


FORECAST_YEARS_RUN = " UNION ALL ".join(
    [
        _forecast_year_sql("start", "false"),
        _forecast_year_sql(
            "middle", "epoch(changed_at) < epoch(TIMESTAMP '2024-03-15')"
        ),
        _forecast_year_sql("end", "true"),
    ]
)

_FORECAST_HOUSEHOLDS = f"""
SELECT * REPLACE ({nan_to_null_sql("hh_inc")} AS hh_inc) FROM ({FORECAST_PERSONS}) WHERE person_num = 1
"""

_CHANGE_COLUMNS = ", ".join(
    f"grown.{name} - coalesce(base.{name}, 0) AS {name.replace('hh', 'change')}"
    for name in VEHICLE_CLASSES
)

GROWTH_FORECAST_RUN = f"""
SELECT taz, {", ".join(f"grown.{name}" for name in VEHICLE_CLASSES)}, {_CHANGE_COLUMNS}
FROM ({rounded_totals_sql(fragments_sql(scores_sql(features_sql(_FORECAST_HOUSEHOLDS))))}) grown
LEFT JOIN ({ZONE_TOTALS}) base USING (taz)
"""

_ACCESSIBILITY_BY_SCENARIO = f"""
SELECT scenario, taz, max(share) FILTER (metric = 'pctemp10a') AS pctemp10a,
       max(share) FILTER (metric = 'pctemp30a') AS pctemp30a,
       max(share) FILTER (metric = 'pctemp30t') AS pctemp30t
FROM ({SCENARIO_SHARES}) GROUP BY ALL
"""

_CLASS_TOTALS = ", ".join(
    round_half_even_sql(f"coalesce(sum({nan_to_null_sql(name)}), 0)") + f" AS {name}"
    for name in VEHICLE_CLASSES
)

SCENARIO_BATCH_RUN = f"""
SELECT scenario, taz, {_CLASS_TOTALS},
       coalesce(sum({nan_to_null_sql("exp(log_veh) * area_fct")}), 0) AS expected_vehicles
FROM ({fragments_sql(scores_sql(features_sql(HOUSEHOLD_RECORDS, _ACCESSIBILITY_BY_SCENARIO)))})
GROUP BY scenario, taz
"""

_ACCESSIBILITY_BY_REGION = f"""
WITH market AS (
    SELECT id AS taz, rpa, tot_emp, nullif(sum(tot_emp) OVER (PARTITION BY rpa), 0)::DOUBLE AS jobs
    FROM zones LEFT JOIN employment USING (id) WHERE rpa IS NOT NULL
)
SELECT z.taz, z.rpa,
       coalesce(sum(j.tot_emp) FILTER (congtime <> 0 AND congtime <= 10), 0) / z.jobs AS pctemp10a,
       coalesce(sum(j.tot_emp) FILTER (congtime <> 0 AND congtime <= 30), 0) / z.jobs AS pctemp30a,
       coalesce(sum(j.tot_emp) FILTER (totaltime <> 0 AND totaltime <= 30), 0) / z.jobs AS pctemp30t
FROM market z
LEFT JOIN ({COMBINED_AVERAGES}) ON destination = z.taz AND scenario = 'base'
LEFT JOIN market j ON j.taz = origin AND j.rpa = z.rpa
GROUP BY z.taz, z.rpa, z.jobs
"""

_STATEWIDE_SCORES = scores_sql(
    features_sql(HOUSEHOLD_RECORDS, _ACCESSIBILITY_BY_REGION)
)

ALL_REGIONS_RUN = f"""
SELECT a.*, {", ".join(VEHICLE_CLASSES)}
FROM ({_ACCESSIBILITY_BY_REGION}) a
LEFT JOIN ({rounded_totals_sql(fragments_sql(_STATEWIDE_SCORES))}) USING (taz)
"""
