"""DuckDB reference queries for the report jobs under the default settings."""

from zonecast.jobs.accessibility_sql import EMPLOYMENT_ACCESSIBILITY
from zonecast.jobs.households_sql import merge_updates_sql
from zonecast.jobs.numbers_sql import nan_to_null_sql
from zonecast.jobs.ownership_sql import (
    MEASURE_COLUMNS,
    RESIDENT_FEATURES,
    RESIDENT_SCORES,
    SCORE_HOUSEHOLDS,
    SPLIT_HOUSEHOLDS,
    VEHICLE_CLASSES,
    features_sql,
    scores_sql,
)
from zonecast.specification import DEFAULT_SPECIFICATION

FLEET_ROLLUP = f"""
WITH counted AS (
    SELECT unnest(['zone', 'town', 'region']) AS geo_level,
           unnest([taz::VARCHAR, coalesce(town, ''), 'METRO']) AS geo_name,
           coalesce(area_fct, 0) AS w, persons, vehicles
    FROM ({SPLIT_HOUSEHOLDS}) JOIN zones ON id = taz
)
SELECT geo_level, geo_name, sum(w) AS households, sum(w * persons) AS people,
       sum(w * vehicles) AS fleet, coalesce(sum(w) FILTER (vehicles = 0), 0) AS carless,
       fleet / nullif(households, 0) AS vehicles_per_household,
       fleet / nullif(people, 0) AS vehicles_per_person
FROM counted GROUP BY geo_level, geo_name
"""

MARKET_SEGMENTS = f"""
SELECT s.taz,
       CASE WHEN persons >= 1 THEN least(persons, 5) ELSE -1 END AS size_class,
       CASE 1 WHEN employed_cat0 THEN 0 WHEN employed_cat1 THEN 1 WHEN employed_cat2 THEN 2
              WHEN employed_cat3 THEN 3 ELSE -1 END AS worker_class,
       CASE 1 WHEN hhinc_cat1 THEN 1 WHEN hhinc_cat2 THEN 2 WHEN hhinc_cat3 THEN 3
              WHEN hhinc_cat4 THEN 4 ELSE -1 END AS income_class,
       least(vehicles, 3)::INTEGER AS vehicle_class,
       coalesce(sum({nan_to_null_sql("area_fct")}), 0) AS households
FROM ({SCORE_HOUSEHOLDS}) s JOIN block_crosswalk USING (block_id) GROUP BY ALL
"""

VEHICLE_SUFFICIENCY = f"""
SELECT taz, coalesce(sum(area_fct) FILTER (vehicles = 0), 0) AS no_vehicle,
       coalesce(sum(area_fct) FILTER (vehicles >= 1 AND vehicles < workers), 0) AS too_few,
       coalesce(sum(area_fct) FILTER (vehicles >= 1 AND vehicles >= workers), 0) AS enough,
       coalesce(sum(area_fct * (workers - vehicles)) FILTER (workers > vehicles), 0)
           AS workers_without
FROM ({SPLIT_HOUSEHOLDS}) GROUP BY taz
"""

PERSON_RESULTS = f"""
SELECT taz,
       CASE WHEN age BETWEEN 0 AND 17 THEN 'child' WHEN age BETWEEN 18 AND 64 THEN 'adult'
            WHEN age >= 65 THEN 'senior' ELSE 'unknown' END AS age_group,
       count(*) AS residents, count(*) FILTER (vehicles = 0) AS carless,
       count(*) FILTER (vehicles = 0 AND is_worker) AS carless_workers,
       carless / residents AS carless_share
FROM (SELECT DISTINCT hid, person_num, age, is_worker FROM person_records)
JOIN (SELECT DISTINCT hid, taz, vehicles FROM ({RESIDENT_SCORES})) USING (hid)
GROUP BY 1, 2
"""


def _scored_households_sql(households_query: str) -> str:
    scores_query = scores_sql(
        f"FROM ({features_sql(households_query)}) WHERE hid IS NOT NULL"
    )
    return f"""
    SELECT hid, taz, row(blockgroup_id, block_id, persons, workers, hh_inc) AS record, vehicles
    FROM ({households_query})
    LEFT JOIN block_lookup USING (block_id)
    LEFT JOIN (SELECT hid, vehicles FROM ({scores_query})) USING (hid)
    """


FLEET_CHANGE_CAUSES = f"""
WITH compared AS MATERIALIZED (
    SELECT CASE WHEN b.hid IS NULL THEN 'added' WHEN a.hid IS NULL THEN 'removed'
                WHEN b.taz IS DISTINCT FROM a.taz THEN 'moved'
                WHEN b.record IS DISTINCT FROM a.record THEN 'revised'
                ELSE 'unchanged' END AS cause,
           b.taz AS old_taz, a.taz AS new_taz, b.vehicles AS had, a.vehicles AS has
    FROM ({_scored_households_sql(merge_updates_sql("false"))}) b
    FULL JOIN ({_scored_households_sql(merge_updates_sql("true"))}) a ON a.hid = b.hid
)
SELECT taz, cause, count(had) AS households_before, count(has) AS households_after,
       coalesce(sum(had), 0)::BIGINT AS fleet_before, coalesce(sum(has), 0)::BIGINT AS fleet_after,
       fleet_after - fleet_before AS fleet_change
FROM (
    SELECT old_taz AS taz, cause, had FROM compared WHERE had IS NOT NULL
    UNION ALL BY NAME
    SELECT new_taz AS taz, cause, has FROM compared WHERE has IS NOT NULL
)
GROUP BY taz, cause
"""

OWNERSHIP_BY_DENSITY = f"""
SELECT decile, count(*) AS households, min(actden) AS min_actden, max(actden) AS max_actden,
       avg(vehicles) AS mean_vehicles, avg(hh_veh0) AS carless_share
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY actden) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM ({RESIDENT_SCORES})
) GROUP BY decile
"""

TRANSIT_GAP_ZONES = f"""
SELECT taz, town,
       (row_number() OVER (PARTITION BY town ORDER BY short_households DESC, taz))::INTEGER
           AS town_rank,
       short_households, pctemp30t
FROM (
    SELECT taz, pctemp30t, count(*) AS short_households FROM ({RESIDENT_SCORES})
    WHERE vehicles = 0 OR vehicles < workers GROUP BY ALL
) JOIN zones ON id = taz
WHERE town IS NOT NULL
  AND pctemp30t <= (SELECT quantile_disc(pctemp30t, 0.5) FROM ({EMPLOYMENT_ACCESSIBILITY}))
QUALIFY town_rank <= 3
"""

ACCESSIBILITY_BY_INCOME = f"""
SELECT hhinc_cat1 + 2 * hhinc_cat2 + 3 * hhinc_cat3 + 4 * hhinc_cat4 AS income_band,
       count(*) AS households, avg(pctemp30a) AS mean_pctemp30a, avg(pctemp30t) AS mean_pctemp30t,
       quantile_disc(pctemp30t, 0.5) AS median_pctemp30t,
       avg((pctemp30t = 0)::INTEGER) AS no_transit_share
FROM ({RESIDENT_FEATURES}) GROUP BY income_band
"""

_PROFILED_COLUMNS = ["persons", "workers", "hh_inc", *MEASURE_COLUMNS]

MODEL_INPUT_PROFILE = f"""
WITH input AS (
    SELECT hid, unnest({_PROFILED_COLUMNS}) AS input_column,
           unnest([{", ".join(_PROFILED_COLUMNS)}]::DOUBLE[]) AS x
    FROM ({RESIDENT_FEATURES})
), split AS (SELECT *, CASE WHEN isfinite(x) THEN x END AS finite FROM input)
SELECT input_column, count(hid) - count(x) AS missing_values,
       count(*) FILTER (isinf(x)) AS infinite_values, count(finite) AS finite_values,
       count(*) FILTER (x = 0) AS zero_values, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_pop(finite) AS std_value
FROM (SELECT unnest({_PROFILED_COLUMNS}) AS input_column) LEFT JOIN split USING (input_column)
GROUP BY input_column
"""

_TERM_COEFFICIENTS = {
    term.column: str(term.coefficient) for term in DEFAULT_SPECIFICATION.terms
}

TERM_CONTRIBUTIONS = f"""
SELECT taz, term, avg(x) AS mean_value, b * avg(x) AS contribution,
       b * sum(x * m) / nullif(sum(m), 0) AS elasticity
FROM (
    SELECT taz, exp(log_veh) AS m, unnest({list(_TERM_COEFFICIENTS)}) AS term,
           unnest({list(_TERM_COEFFICIENTS.values())}::DOUBLE[]) AS b,
           unnest([{", ".join(_TERM_COEFFICIENTS)}]::DOUBLE[]) AS x
    FROM ({RESIDENT_SCORES}) WHERE isfinite(log_veh)
) GROUP BY taz, term, b
"""

_SWEEP_INPUTS = "unnest(['hh_inc', 'actden', 'intden', 'pctemp30t']) AS input_column"
_SWEEP_SCALES = "unnest([50, 75, 100, 125, 200]) AS scale_percent"


def _scaled_input_sql(column_name: str) -> str:
    return f"{column_name} * CASE input_column WHEN '{column_name}' THEN scale_percent / 100 ELSE 1 END"


_SWEEP_VARIANTS = f"""
SELECT * REPLACE (
    coalesce({_scaled_input_sql("hh_inc")} < 35000, false)::INTEGER AS dum_income,
    {_scaled_input_sql("actden")} AS actden, {_scaled_input_sql("intden")} AS intden,
    {_scaled_input_sql("pctemp30t")} AS pctemp30t
)
FROM (SELECT *, {_SWEEP_SCALES} FROM (SELECT *, {_SWEEP_INPUTS} FROM ({RESIDENT_FEATURES})))
"""

SENSITIVITY_SWEEP = f"""
SELECT input_column, scale_percent,
       {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in VEHICLE_CLASSES)},
       coalesce(sum(vehicles), 0)::BIGINT AS fleet,
       coalesce(sum(exp(log_veh)), 0) AS expected_vehicles
FROM (SELECT *, {_SWEEP_SCALES} FROM (SELECT {_SWEEP_INPUTS}))
LEFT JOIN ({scores_sql(_SWEEP_VARIANTS)}) USING (input_column, scale_percent)
GROUP BY input_column, scale_percent
"""

SURVEY_RESPONSES = """
SELECT DISTINCT hid, survey_vehicles FROM person_records
WHERE person_num = 1 AND survey_vehicles >= 0
"""

SURVEY_VALIDATION = f"""
WITH answer AS (
    SELECT DISTINCT hid, least(survey_vehicles, 3) AS observed_class,
           least(vehicles, 3)::INTEGER AS predicted_class
    FROM ({RESIDENT_SCORES}) JOIN ({SURVEY_RESPONSES}) USING (hid)
), pair AS (
    SELECT observed_class, predicted_class, count(hid) AS households
    FROM (
        SELECT (i // 4)::INTEGER AS observed_class, (i % 4)::INTEGER AS predicted_class
        FROM range(16) cells(i)
    ) LEFT JOIN answer USING (observed_class, predicted_class) GROUP BY ALL
)
SELECT *,
       households / nullif(sum(households) OVER (PARTITION BY observed_class), 0)
           AS share_of_observed,
       households / nullif(sum(households) OVER (PARTITION BY predicted_class), 0)
           AS share_of_predicted
FROM pair
"""
