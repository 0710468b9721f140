"""DuckDB reference queries for the skim jobs under the default settings."""

from zonecast.jobs.numbers_sql import nan_to_null_sql

REGION_ZONES = "SELECT id AS taz FROM zones WHERE rpa = 'METRO'"

IN_REGION = f"origin IN ({REGION_ZONES}) AND destination IN ({REGION_ZONES})"

ROAD_AVERAGES = f"""
WITH cell AS (SELECT *, {nan_to_null_sql("congtime")} AS t FROM road_skims)
SELECT scenario, origin, destination, am.t AS am_congtime, pm.t AS pm_congtime,
       CASE WHEN am.t IS NOT NULL OR pm.t IS NOT NULL
            THEN (coalesce(am.t, 0) + coalesce(pm.t, 0)) / 2 END AS congtime
FROM (FROM cell WHERE peak = 'AM') am
FULL JOIN (FROM cell WHERE peak = 'PM') pm USING (scenario, origin, destination)
"""

TRANSIT_AVERAGES = f"""
WITH cell AS (
    SELECT *, {nan_to_null_sql("total_ivtt")} AS ivtt, {nan_to_null_sql("total_ovtt")} AS ovtt
    FROM transit_skims
)
SELECT scenario, origin, destination,
       am.ivtt AS am_ivtt, am.ovtt AS am_ovtt, pm.ivtt AS pm_ivtt, pm.ovtt AS pm_ovtt,
       CASE WHEN coalesce(am.ivtt, am.ovtt, pm.ivtt, pm.ovtt) IS NOT NULL
            THEN (coalesce(am.ivtt, 0) + coalesce(am.ovtt, 0)
                  + coalesce(pm.ivtt, 0) + coalesce(pm.ovtt, 0)) / 2 END AS totaltime
FROM (FROM cell WHERE peak = 'AM') am
FULL JOIN (FROM cell WHERE peak = 'PM') pm USING (scenario, origin, destination)
"""

COMBINED_AVERAGES = f"""
FROM ({ROAD_AVERAGES}) FULL JOIN ({TRANSIT_AVERAGES}) USING (scenario, origin, destination)
"""

ROAD_SKIM_COMPOSITE = f"""
SELECT * EXCLUDE (scenario) FROM ({ROAD_AVERAGES}) WHERE scenario = 'base' AND {IN_REGION}
"""

TRANSIT_SKIM_COMPOSITE = f"""
SELECT * EXCLUDE (scenario) FROM ({TRANSIT_AVERAGES}) WHERE scenario = 'base' AND {IN_REGION}
"""

COMBINED_SKIM_COMPOSITE = f"""
SELECT * EXCLUDE (scenario) FROM ({COMBINED_AVERAGES}) WHERE scenario = 'base' AND {IN_REGION}
"""

COMPOSITE_SKIMS = f"""
SELECT origin, destination, 'road' AS travel_mode, congtime AS minutes FROM ({ROAD_SKIM_COMPOSITE})
UNION ALL
SELECT origin, destination, 'transit', totaltime FROM ({TRANSIT_SKIM_COMPOSITE})
"""

STRICT_SKIM_COMPOSITE = f"""
WITH cell AS (
    SELECT *, am_congtime + pm_congtime IS NOT NULL AS road_whole,
           am_ivtt + am_ovtt + pm_ivtt + pm_ovtt IS NOT NULL AS transit_whole
    FROM ({COMBINED_SKIM_COMPOSITE})
)
SELECT origin, destination,
       CASE WHEN road_whole THEN cell.congtime END AS congtime,
       CASE WHEN transit_whole THEN cell.totaltime END AS totaltime,
       cell.congtime IS NOT NULL AND NOT road_whole AS road_withheld,
       cell.totaltime IS NOT NULL AND NOT transit_whole AS transit_withheld
FROM cell
"""

SKIM_POSITIONAL_EXPORT = f"""
WITH zone_index AS (SELECT taz, row_number() OVER (ORDER BY taz) - 1 AS pos FROM ({REGION_ZONES}))
SELECT o.pos AS row_pos, d.pos AS col_pos, congtime, totaltime
FROM ({COMBINED_SKIM_COMPOSITE})
JOIN zone_index o ON o.taz = origin
JOIN zone_index d ON d.taz = destination
"""

SKIM_AUDIT = """
WITH cell AS (
    SELECT scenario, peak, origin, destination, 'congtime' AS core, congtime AS t FROM road_skims
    UNION ALL
    SELECT scenario, peak, origin, destination, 'total_ivtt', total_ivtt FROM transit_skims
    UNION ALL
    SELECT scenario, peak, origin, destination, 'total_ovtt', total_ovtt FROM transit_skims
), checked AS (
    SELECT c.*, back.origin IS NULL AS one_way, o.id IS NULL OR d.id IS NULL AS stray,
           CASE WHEN isfinite(c.t) AND c.t > 0 THEN c.t END AS usable
    FROM cell c
    LEFT JOIN cell back ON back.scenario = c.scenario AND back.peak = c.peak AND back.core = c.core
                       AND back.origin = c.destination AND back.destination = c.origin
    LEFT JOIN zones o ON o.id = c.origin
    LEFT JOIN zones d ON d.id = c.destination
)
SELECT scenario, peak, core, count(*) AS cells,
       count(*) FILTER (t IS NULL OR isnan(t)) AS missing_cells,
       count(*) FILTER (t = 0) AS zero_cells,
       count(*) FILTER (t < 0) AS negative_cells,
       count(*) FILTER (stray) AS unknown_cells,
       count(*) FILTER (one_way) AS one_way_cells,
       min(usable) AS min_minutes, avg(usable) AS mean_minutes, max(usable) AS max_minutes
FROM checked GROUP BY ALL
"""

SKIM_ASYMMETRY = f"""
WITH trip AS (FROM ({COMPOSITE_SKIMS}) WHERE isfinite(minutes) AND minutes > 0)
SELECT ab.travel_mode, ab.origin AS zone_a, ab.destination AS zone_b,
       ab.minutes AS minutes_ab, ba.minutes AS minutes_ba,
       greatest(ab.minutes, ba.minutes) / least(ab.minutes, ba.minutes) AS ratio
FROM trip ab
JOIN trip ba ON ab.travel_mode = ba.travel_mode
            AND ab.origin = ba.destination AND ab.destination = ba.origin
WHERE ab.origin < ab.destination
  AND greatest(ab.minutes, ba.minutes) > 1.5 * least(ab.minutes, ba.minutes)
"""

SKIM_TILE_EXPORT = f"FROM ({COMPOSITE_SKIMS}) WHERE minutes IS NOT NULL"
