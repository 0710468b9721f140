"""DuckDB reference queries for the household jobs under the default settings."""

from zonecast.jobs.numbers_sql import nan_to_null_sql

HOUSEHOLD_RECORDS = f"""
SELECT hid, blockgroup_id, block_id, persons, workers, {nan_to_null_sql("hh_inc")} AS hh_inc
FROM person_records WHERE person_num = 1
"""

_FIELD_TYPES = {
    "hid": "BIGINT",
    "person_num": "INTEGER",
    "blockgroup_id": "BIGINT",
    "block_id": "BIGINT",
    "persons": "INTEGER",
    "workers": "INTEGER",
    "hh_inc": "DOUBLE",
}


def _text(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _parse_field_sql(name: str) -> str:
    raw_value = _text(name)
    sql_type = _FIELD_TYPES[name]
    if sql_type == "DOUBLE":
        cast_expr = f"try_cast({raw_value} AS DOUBLE)"
        is_valid = f"regexp_full_match({raw_value}, '-?[0-9]+([.][0-9]+)?') AND isfinite({cast_expr})"
    else:
        cast_expr = f"try_cast(split_part({raw_value}, '.', 1) AS {sql_type})"
        is_valid = f"regexp_full_match({raw_value}, '-?[0-9]+([.]0)?')"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END AS {name}"


_INVALID_HEADER_CONDITION = " OR ".join(
    f"len([n FOR n IN names IF n = '{name}']) <> 1" for name in _FIELD_TYPES
)
_MALFORMED_VALUE_CONDITION = " OR ".join(
    f"({name} IS NULL AND {_text(name)} NOT IN ('', 'NA'))" for name in _FIELD_TYPES
)

VALIDATED_LINES = f"""
WITH delivery AS (
    SELECT file_id, file_name,
           string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM (SELECT DISTINCT file_id, file_name, csv_text FROM person_files)
), numbered AS (
    SELECT file_id, file_name, string_split(lines[1], ',') AS names,
           unnest(lines) AS line_text, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM delivery
), typed AS (
    SELECT *, {", ".join(map(_parse_field_sql, _FIELD_TYPES))}
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM numbered)
    WHERE line_no > 1 AND line_text <> ''
)
SELECT *, CASE WHEN {_INVALID_HEADER_CONDITION} THEN 'header'
               WHEN len(fields) <> len(names) THEN 'field_count'
               WHEN {_MALFORMED_VALUE_CONDITION} THEN 'number'
               WHEN hid IS NULL OR person_num IS NULL THEN 'no_key' END AS reason
FROM typed
"""

PERSON_FILES_INGEST = f"""
SELECT file_id, line_no, {", ".join(_FIELD_TYPES)} FROM ({VALIDATED_LINES}) WHERE reason IS NULL
"""

PERSON_FILES_QUARANTINE = f"""
SELECT file_id, line_no, file_name, line_text, reason
FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

FORECAST_PERSONS = f"""
SELECT {", ".join(_FIELD_TYPES)} FROM person_records
UNION ALL
SELECT {", ".join(_FIELD_TYPES)} FROM ({PERSON_FILES_INGEST})
"""

HOUSEHOLD_ROSTER_AUDIT = f"""
WITH roster AS (
    SELECT hid, count(DISTINCT person_num) AS members, count(*) AS n,
           count(DISTINCT person_num) FILTER (is_worker) AS working,
           count(DISTINCT (blockgroup_id, block_id, persons, workers, {nan_to_null_sql("hh_inc")}))
               AS versions
    FROM person_records GROUP BY hid
)
SELECT hid, members, n - members AS repeated_rows, head.hid IS NULL AS no_head,
       head.hid IS NOT NULL AND persons IS DISTINCT FROM members AS size_mismatch,
       head.hid IS NOT NULL AND workers IS DISTINCT FROM working AS worker_mismatch,
       versions > 1 AS values_differ
FROM roster LEFT JOIN (SELECT DISTINCT * FROM ({HOUSEHOLD_RECORDS})) head USING (hid)
WHERE repeated_rows > 0 OR no_head OR size_mismatch OR worker_mismatch OR values_differ
"""

HOUSEHOLD_REBUILD = """
SELECT hid,
       first(p.blockgroup_id ORDER BY person_num) FILTER (p.block_id IS NOT NULL) AS blockgroup_id,
       first(p.block_id ORDER BY person_num) FILTER (p.block_id IS NOT NULL) AS block_id,
       count(DISTINCT person_num)::INTEGER AS persons,
       (count(DISTINCT person_num) FILTER (is_worker))::INTEGER AS workers,
       first(p.hh_inc ORDER BY person_num) FILTER (NOT isnan(p.hh_inc)) AS hh_inc
FROM person_records p GROUP BY hid
"""

HOUSEHOLD_ATTRITION = f"""
WITH fate AS (
    SELECT persons,
           CASE WHEN h.block_id IS NULL THEN 'no_block'
                WHEN l.block_id IS NULL THEN 'not_in_lookup'
                WHEN taz IS NULL THEN 'no_zone'
                WHEN id IS NULL THEN 'unknown_zone'
                WHEN rpa IS DISTINCT FROM 'METRO' THEN 'outside_region'
                WHEN h.block_id NOT IN (SELECT block_id FROM block_crosswalk)
                    THEN 'not_in_crosswalk'
                ELSE 'kept' END AS outcome
    FROM ({HOUSEHOLD_RECORDS}) h
    LEFT JOIN block_lookup l ON l.block_id = h.block_id
    LEFT JOIN zones ON id = taz
)
SELECT outcome, count(*) AS households, sum(coalesce(persons, 0))::BIGINT AS people,
       count(*) / (SELECT count(*) FROM fate) AS share
FROM fate GROUP BY outcome
"""


def merge_updates_sql(predicate: str) -> str:
    """Return SQL for the deduplicated households after merging the updates matching `predicate`."""
    return f"""
    WITH winner AS (
        FROM household_updates WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY hid ORDER BY changed_at DESC, update_id DESC) = 1
    )
    SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM ({HOUSEHOLD_RECORDS})
    WHERE hid NOT IN (SELECT hid FROM winner)
    UNION ALL
    SELECT hid, blockgroup_id, block_id, persons, workers, {nan_to_null_sql("hh_inc")}, update_id
    FROM winner WHERE NOT removed
    """


HOUSEHOLD_UPDATES_MERGE = merge_updates_sql("true")

CUSTOM_CATEGORY_TOTALS = f"""
SELECT taz, count(*) AS households,
       {", ".join(f"count(*) FILTER (persons = {size}) AS size{size}" for size in range(1, 7))},
       count(*) FILTER (persons >= 7) AS size7p,
       count(*) FILTER (workers = 0) AS workers0,
       count(*) FILTER (workers = 1) AS workers1,
       count(*) FILTER (workers >= 2) AS workers2p,
       count(*) FILTER (hh_inc >= 0 AND hh_inc < 25000) AS income1,
       count(*) FILTER (hh_inc >= 25000 AND hh_inc < 50000) AS income2,
       count(*) FILTER (hh_inc >= 50000 AND hh_inc < 100000) AS income3,
       count(*) FILTER (hh_inc >= 100000 AND hh_inc < 200000) AS income4,
       count(*) FILTER (hh_inc >= 200000 AND hh_inc < 9999999) AS income5,
       count(*) FILTER (hh_inc < 50000) AS low_income
FROM ({HOUSEHOLD_RECORDS}) JOIN block_lookup USING (block_id)
WHERE taz IS NOT NULL GROUP BY taz
"""

LOAD_PERSON_PARTS = f"""
SELECT hid, person_num, blockgroup_id, block_id, persons, workers, {nan_to_null_sql("hh_inc")} AS hh_inc,
       age, is_worker, tenure, survey_vehicles
FROM person_records
"""
