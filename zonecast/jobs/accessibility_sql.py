"""DuckDB reference queries for the accessibility jobs under the default settings."""

from zonecast.jobs.landuse_sql import ZONE_POPULATION
from zonecast.jobs.skims_sql import (
    COMBINED_AVERAGES,
    COMBINED_SKIM_COMPOSITE,
    COMPOSITE_SKIMS,
    REGION_ZONES,
    ROAD_SKIM_COMPOSITE,
)


def zone_jobs_sql(count: str) -> str:
    """Return SQL for the region's zones with job counts from the employment column `count`."""
    return f"""
    SELECT taz, coalesce({count}, 0) AS emp FROM ({REGION_ZONES}) LEFT JOIN employment ON id = taz
    """


ZONE_JOBS = zone_jobs_sql("tot_emp")


def reachable_jobs_sql(
    times_sql: str, jobs_sql: str = ZONE_JOBS, outbound: bool = False
) -> str:
    """Return SQL counting the jobs within the three default travel time thresholds of each zone."""
    zone_key, job_key = (
        ("origin", "destination") if outbound else ("destination", "origin")
    )
    return f"""
    SELECT z.taz,
           coalesce(sum(j.emp) FILTER (congtime <> 0 AND congtime <= 10), 0)::BIGINT
               AS jobs_pctemp10a,
           coalesce(sum(j.emp) FILTER (congtime <> 0 AND congtime <= 30), 0)::BIGINT
               AS jobs_pctemp30a,
           coalesce(sum(j.emp) FILTER (totaltime <> 0 AND totaltime <= 30), 0)::BIGINT
               AS jobs_pctemp30t
    FROM ({jobs_sql}) z LEFT JOIN ({times_sql}) ON {zone_key} = z.taz LEFT JOIN ({jobs_sql}) j ON j.taz = {job_key}
    GROUP BY z.taz
    """


def job_shares_sql(
    times_sql: str, jobs_sql: str = ZONE_JOBS, outbound: bool = False
) -> str:
    """Return SQL for the `reachable_jobs_sql` counts as shares of total regional employment."""
    return f"""
    SELECT taz, jobs_pctemp10a / regional AS pctemp10a, jobs_pctemp30a / regional AS pctemp30a,
           jobs_pctemp30t / regional AS pctemp30t
    FROM (
        SELECT *, (SELECT nullif(sum(emp), 0)::DOUBLE FROM ({jobs_sql})) AS regional
        FROM ({reachable_jobs_sql(times_sql, jobs_sql, outbound)})
    )
    """


def _peak_times_sql(peak: str) -> str:
    predicate = f"scenario = 'base' AND peak = '{peak}'"
    return f"""
    SELECT origin, destination, congtime, NULL::DOUBLE AS totaltime FROM road_skims WHERE {predicate}
    UNION ALL
    SELECT origin, destination, NULL, total_ivtt + total_ovtt FROM transit_skims WHERE {predicate}
    """


_REGIONAL_JOBS = f"(SELECT nullif(sum(emp), 0)::DOUBLE FROM ({ZONE_JOBS}))"

EMPLOYMENT_ACCESSIBILITY = job_shares_sql(COMBINED_SKIM_COMPOSITE)

OUTBOUND_ACCESSIBILITY = job_shares_sql(COMBINED_SKIM_COMPOSITE, outbound=True)

SECTOR_ACCESSIBILITY = " UNION ALL ".join(
    f"""
    SELECT taz, '{sector}' AS sector, * EXCLUDE (taz)
    FROM ({job_shares_sql(COMBINED_SKIM_COMPOSITE, zone_jobs_sql(emp_col))})
    """
    for sector, emp_col in (
        ("service", "srv_emp"),
        ("retail", "ret_emp"),
        ("basic", "bas_emp"),
    )
)

PEAK_ACCESSIBILITY = " UNION ALL ".join(
    f"SELECT taz, '{peak}' AS peak, * EXCLUDE (taz) FROM ({job_shares_sql(_peak_times_sql(peak))})"
    for peak in ("AM", "PM")
)

ACCESSIBILITY_CURVE = f"""
WITH point AS (
    SELECT *, unnest(range(5, 65, 5))::INTEGER AS threshold
    FROM (SELECT taz, unnest(['road', 'transit']) AS travel_mode FROM ({REGION_ZONES}))
)
SELECT p.taz, p.travel_mode, threshold,
       coalesce(sum(emp) FILTER (minutes <> 0 AND minutes <= threshold), 0)::BIGINT AS jobs,
       jobs / {_REGIONAL_JOBS} AS share
FROM point p
LEFT JOIN ({COMPOSITE_SKIMS}) c ON c.travel_mode = p.travel_mode AND destination = p.taz
LEFT JOIN ({ZONE_JOBS}) j ON j.taz = origin
GROUP BY p.taz, p.travel_mode, threshold
"""

SCENARIOS = "SELECT scenario FROM road_skims UNION SELECT scenario FROM transit_skims"

SCENARIO_REACHABLE_JOBS = f"""
SELECT * EXCLUDE (inside) FROM (
    SELECT scenario, origin, destination AS taz, emp,
           unnest(['pctemp10a', 'pctemp30a', 'pctemp30t']) AS metric,
           unnest([congtime <> 0 AND congtime <= 10, congtime <> 0 AND congtime <= 30,
                   totaltime <> 0 AND totaltime <= 30]) AS inside
    FROM ({COMBINED_AVERAGES}) JOIN ({ZONE_JOBS}) j ON j.taz = origin
) WHERE inside
"""

SCENARIO_SHARES = f"""
WITH measure AS (
    SELECT *, unnest(['pctemp10a', 'pctemp30a', 'pctemp30t']) AS metric
    FROM (
        SELECT unnest((SELECT list(scenario) FROM ({SCENARIOS}))) AS scenario, taz
        FROM ({REGION_ZONES})
    )
)
SELECT scenario, taz, metric, coalesce(sum(emp), 0)::DOUBLE / {_REGIONAL_JOBS} AS share
FROM measure LEFT JOIN ({SCENARIO_REACHABLE_JOBS}) USING (scenario, taz, metric)
GROUP BY scenario, taz, metric
"""

SCENARIO_ACCESSIBILITY = f"""
WITH reach AS ({SCENARIO_REACHABLE_JOBS}), baseline AS (
    SELECT unnest((SELECT list(scenario) FROM ({SCENARIOS}))) AS scenario, * EXCLUDE (scenario)
    FROM (FROM reach WHERE scenario = 'base')
), gain AS (
    SELECT scenario, taz, metric, sum(emp) AS gained
    FROM (FROM reach EXCEPT FROM baseline) GROUP BY ALL
), loss AS (
    SELECT scenario, taz, metric, sum(emp) AS lost
    FROM (FROM baseline EXCEPT FROM reach) GROUP BY ALL
)
SELECT scenario, taz, metric,
       coalesce(gained, 0)::BIGINT AS jobs_gained, coalesce(lost, 0)::BIGINT AS jobs_lost, share,
       (jobs_gained - jobs_lost) / {_REGIONAL_JOBS} AS share_change
FROM ({SCENARIO_SHARES})
LEFT JOIN gain USING (scenario, taz, metric)
LEFT JOIN loss USING (scenario, taz, metric)
WHERE scenario <> 'base'
"""

DECAY_ACCESSIBILITY = f"""
WITH trip AS (
    SELECT destination AS taz, travel_mode, pow(0.5, minutes / 15) * emp AS jobs
    FROM ({COMPOSITE_SKIMS}) JOIN ({ZONE_JOBS}) j ON j.taz = origin
    WHERE isfinite(minutes) AND minutes > 0
)
SELECT taz, coalesce(sum(jobs) FILTER (travel_mode = 'road'), 0) AS road_jobs,
       coalesce(sum(jobs) FILTER (travel_mode = 'transit'), 0) AS transit_jobs,
       transit_jobs / nullif(road_jobs, 0) AS transit_ratio
FROM ({REGION_ZONES}) LEFT JOIN trip USING (taz) GROUP BY taz
"""

COMPETITIVE_ACCESSIBILITY = f"""
WITH link AS (FROM ({ROAD_SKIM_COMPOSITE}) WHERE congtime <> 0 AND congtime <= 30), demand AS (
    SELECT destination AS taz, sum(hh_workers) AS rivals
    FROM link JOIN ({ZONE_POPULATION}) p ON p.taz = origin GROUP BY destination
), supply AS (
    SELECT origin AS taz, sum(emp / rivals) AS openings
    FROM link JOIN demand d ON d.taz = destination JOIN ({ZONE_JOBS}) j ON j.taz = destination
    WHERE rivals > 0 GROUP BY origin
)
SELECT taz, coalesce(rivals, 0) AS competitors, coalesce(openings, 0) AS jobs_per_worker
FROM ({REGION_ZONES}) LEFT JOIN demand USING (taz) LEFT JOIN supply USING (taz)
"""

MINUTES_TO_JOBS = f"""
WITH trip AS (
    SELECT origin, travel_mode AS by_mode, minutes,
           sum(greatest(emp, 0)) OVER (PARTITION BY origin, travel_mode ORDER BY minutes) AS jobs
    FROM ({COMPOSITE_SKIMS}) JOIN ({ZONE_JOBS}) ON taz = destination
    WHERE isfinite(minutes) AND minutes > 0
), goal AS (
    SELECT *, unnest([500, 1000, 2000]) AS target_jobs
    FROM (SELECT taz, unnest(['road', 'transit']) AS travel_mode FROM ({REGION_ZONES}))
)
SELECT taz, travel_mode, target_jobs, min(minutes) AS minutes_needed,
       arg_min(jobs, minutes)::BIGINT AS jobs_reached
FROM goal LEFT JOIN trip ON origin = taz AND by_mode = travel_mode AND jobs >= target_jobs
GROUP BY ALL
"""

_INTRAZONAL_MINUTES = f"""
WITH near AS (
    SELECT origin AS taz, max(congtime) FILTER (origin = destination) AS own,
           list_avg((list(congtime ORDER BY congtime) FILTER (origin <> destination))[1:3]) / 2
               AS guess
    FROM ({ROAD_SKIM_COMPOSITE}) WHERE isfinite(congtime) AND congtime > 0 GROUP BY origin
)
SELECT taz, coalesce(own, guess) AS intrazonal_minutes,
       own IS NULL AND guess IS NOT NULL AS estimated
FROM ({REGION_ZONES}) LEFT JOIN near USING (taz)
"""

_IMPUTED_ROAD_TIMES = f"""
SELECT origin, destination, congtime, NULL::DOUBLE AS totaltime FROM ({ROAD_SKIM_COMPOSITE})
WHERE origin <> destination
UNION ALL
SELECT taz, taz, intrazonal_minutes, NULL FROM ({_INTRAZONAL_MINUTES})
"""

INTRAZONAL_TIMES = f"""
SELECT * EXCLUDE (pctemp30t)
FROM ({_INTRAZONAL_MINUTES}) JOIN ({job_shares_sql(_IMPUTED_ROAD_TIMES)}) USING (taz)
"""

TILED_ACCESSIBILITY = EMPLOYMENT_ACCESSIBILITY
