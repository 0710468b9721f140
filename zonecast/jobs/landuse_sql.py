"""DuckDB reference queries for the land-use jobs under the default settings."""

from zonecast.jobs.households_sql import HOUSEHOLD_RECORDS
from zonecast.jobs.numbers_sql import nan_to_null_sql


def zone_population_sql(households_sql: str) -> str:
    """Return SQL aggregating a household query into households, people and workers per zone."""
    return f"""
    SELECT taz, coalesce(sum({nan_to_null_sql("area_fct")}), 0) AS households,
           coalesce(sum({nan_to_null_sql("persons * area_fct")}), 0) AS hh_pop,
           coalesce(sum({nan_to_null_sql("workers * area_fct")}), 0) AS hh_workers
    FROM ({households_sql}) JOIN block_crosswalk USING (block_id)
    WHERE taz IS NOT NULL GROUP BY taz
    """


ZONE_ATTRIBUTES = """
SELECT taz, tot_emp AS emp, gq_pop, land_area
FROM group_quarters JOIN employment ON employment.id = taz JOIN zones ON zones.id = taz
"""


def activity_density_sql(households_sql: str) -> str:
    """Return SQL for per-zone activity density and job-population balance from a household query."""
    return f"""
    SELECT taz,
           CASE WHEN land_area <> 0 THEN {nan_to_null_sql("((pop + emp) / 1000) / land_area")}
                WHEN land_area = 0 AND pop + emp > 0 AND NOT isnan(pop) THEN 'inf'::DOUBLE
                WHEN land_area = 0 AND pop + emp < 0 THEN '-inf'::DOUBLE END AS actden,
           CASE WHEN hh_pop = 0 AND gq_pop = 0 AND emp = 0 THEN 0
                ELSE {nan_to_null_sql("1 - abs(emp - 0.2 * pop) / nullif(emp + 0.2 * pop, 0)")}
           END AS jobpop
    FROM (
        SELECT *, hh_pop + gq_pop AS pop
        FROM ({zone_population_sql(households_sql)}) JOIN ({ZONE_ATTRIBUTES}) USING (taz)
    )
    """


ZONE_POPULATION = zone_population_sql(HOUSEHOLD_RECORDS)

ACTIVITY_DENSITY = activity_density_sql(HOUSEHOLD_RECORDS)

INTERSECTION_DENSITY = f"""
SELECT geoid10 AS blockgroup_id,
       {nan_to_null_sql("d3bao + d3bmm3 + d3bmm4 + d3bpo3 + d3bpo4")} AS intden,
       {nan_to_null_sql("d3bmm4 + d3bpo4")} AS pct4way
FROM block_groups WHERE sfips = 25
"""

CROSSWALK_AUDIT = f"""
WITH piece AS (
    SELECT block_id, count(*) AS n, count(DISTINCT c.taz) AS zone_n,
           sum({nan_to_null_sql("area_fct")}) AS factors,
           bool_or(c.taz IS NULL OR area_fct IS NULL OR isnan(area_fct)
                   OR area_fct < 0 OR area_fct > 1) AS bad,
           bool_or(c.taz = l.taz) AS meets
    FROM block_crosswalk c LEFT JOIN block_lookup l USING (block_id) GROUP BY block_id
), home AS (
    SELECT block_id, count(*) AS homes FROM ({HOUSEHOLD_RECORDS})
    WHERE block_id IS NOT NULL GROUP BY block_id
)
SELECT block_id, coalesce(n, 0) AS pieces, coalesce(zone_n, 0) AS zone_count,
       coalesce(factors, 0) AS factor_sum, coalesce(homes, 0) AS households,
       CASE WHEN n IS NULL THEN 'no_split'
            WHEN bad THEN 'bad_piece'
            WHEN abs(factors - 1) > 1e-6 THEN 'bad_sum'
            WHEN taz IS NULL THEN 'no_lookup'
            WHEN NOT meets THEN 'zone_conflict'
            ELSE 'ok' END AS status
FROM piece FULL JOIN block_lookup USING (block_id) FULL JOIN home USING (block_id)
"""

CROSSWALK_REPAIR = """
WITH usable AS (
    SELECT DISTINCT block_id, taz, area_fct AS factor FROM block_crosswalk
    WHERE taz IN (SELECT id FROM zones) AND isfinite(area_fct) AND area_fct > 0
)
SELECT block_id, taz, sum(factor) / sum(sum(factor)) OVER (PARTITION BY block_id) AS area_fct,
       false AS from_lookup
FROM usable GROUP BY block_id, taz
UNION ALL
SELECT block_id, taz, 1, true FROM block_lookup
WHERE taz IN (SELECT id FROM zones) AND block_id NOT IN (SELECT block_id FROM usable)
"""

ZONE_SHARES = """
SELECT block_id, taz, sum(area_fct) AS area_share FROM block_crosswalk
WHERE taz IS NOT NULL AND isfinite(area_fct) AND area_fct > 0 GROUP BY ALL
"""

DOMINANT_ZONE_LOOKUP = f"""
SELECT block_id, s.taz, area_share, l.taz AS lookup_taz, coalesce(s.taz = l.taz, false) AS agrees
FROM ({ZONE_SHARES}) s LEFT JOIN block_lookup l USING (block_id)
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY area_share DESC, s.taz) = 1
"""

ZONE_COVERAGE_AUDIT = """
WITH mention(taz, source) AS (
    SELECT id, 'zones' FROM zones
    UNION SELECT id, 'employment' FROM employment
    UNION SELECT taz, 'quarters' FROM group_quarters
    UNION SELECT taz, 'lookup' FROM block_lookup
    UNION SELECT taz, 'crosswalk' FROM block_crosswalk
    UNION SELECT unnest([origin, destination]), 'road' FROM road_skims
    UNION SELECT unnest([origin, destination]), 'transit' FROM transit_skims
), known AS (SELECT taz, list(source) AS sources FROM mention WHERE taz IS NOT NULL GROUP BY taz)
SELECT taz, z.id IS NOT NULL AS in_zones, coalesce(rpa = 'METRO', false) AS in_region,
       coalesce(isfinite(land_area) AND land_area > 0, false) AS has_area,
       tot_emp IS NOT NULL AS has_jobs, gq_pop IS NOT NULL AS has_gq,
       list_contains(sources, 'lookup') AS in_lookup,
       list_contains(sources, 'crosswalk') AS in_crosswalk,
       list_contains(sources, 'road') AS in_road,
       list_contains(sources, 'transit') AS in_transit
FROM known
LEFT JOIN group_quarters USING (taz)
LEFT JOIN zones z ON z.id = taz
LEFT JOIN employment e ON e.id = taz
"""
