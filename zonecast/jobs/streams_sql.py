"""DuckDB reference queries for the streaming jobs' final output under the default settings."""

from zonecast.jobs.accessibility_sql import EMPLOYMENT_ACCESSIBILITY
from zonecast.jobs.households_sql import (
    VALIDATED_LINES,
    HOUSEHOLD_UPDATES_MERGE,
    LOAD_PERSON_PARTS,
)
from zonecast.jobs.landuse_sql import zone_population_sql
from zonecast.jobs.ownership_sql import RESIDENT_SCORES, ZONE_TOTALS

STREAM_PARTS = LOAD_PERSON_PARTS

STREAM_PERSON_FILES = f"""
SELECT file_id, file_name, count(line_no) - count(reason) AS loaded_rows,
       count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND person_num = 1) AS households,
       coalesce(sum(persons) FILTER (reason IS NULL AND person_num = 1), 0)::BIGINT AS people
FROM (SELECT DISTINCT file_id, file_name FROM person_files)
LEFT JOIN ({VALIDATED_LINES}) USING (file_id, file_name)
GROUP BY file_id, file_name
"""

STREAM_SCORE_HOUSEHOLDS = (
    f"SELECT DISTINCT hid, taz, log_veh, vehicles FROM ({RESIDENT_SCORES})"
)

STREAM_ZONE_TOTALS = ZONE_TOTALS

STREAM_ACCESSIBILITY = EMPLOYMENT_ACCESSIBILITY

STREAM_ZONE_POPULATION = zone_population_sql(HOUSEHOLD_UPDATES_MERGE)

STREAM_UPDATE_COUNTS = """
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS updates,
       count(*) FILTER (removed) AS removals,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_updates,
       count(*) FILTER (NOT removed AND taz IS NULL) AS unplaced
FROM (SELECT DISTINCT * FROM household_updates) LEFT JOIN block_lookup USING (block_id)
GROUP BY change_date
"""
