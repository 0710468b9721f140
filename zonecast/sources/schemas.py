"""Schema definitions for the input tables."""

from collections.abc import Mapping, Sequence

from zonecast.functions.basics import quoted
from zonecast.modes import MODES

_CELL_KEY_TYPES = {
    "origin": "bigint",
    "destination": "bigint",
    "scenario": "string",
    "peak": "string",
}

HOUSEHOLD_VALUES = {
    "blockgroup_id": "bigint",
    "block_id": "bigint",
    "persons": "int",
    "workers": "int",
    "hh_inc": "double",
}
HOUSEHOLD = {"hid": "bigint", **HOUSEHOLD_VALUES}
PERSON = {"hid": "bigint", "person_num": "int", **HOUSEHOLD_VALUES}

TABLE_SCHEMAS = {
    "person_records": {
        **PERSON,
        "age": "int",
        "is_worker": "boolean",
        "tenure": "string",
        "survey_vehicles": "int",
    },
    "person_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
    "household_updates": {
        "update_id": "bigint",
        "hid": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "removed": "boolean",
        **HOUSEHOLD_VALUES,
    },
    "zones": {
        "id": "bigint",
        "rpa": "string",
        "town": "string",
        "land_area": "double",
        "remarks": "string",
    },
    "road_skims": {**_CELL_KEY_TYPES, "congtime": "double"},
    "transit_skims": {
        **_CELL_KEY_TYPES,
        "total_ivtt": "double",
        "total_ovtt": "double",
    },
    "employment": {
        "id": "bigint",
        "tot_emp": "bigint",
        "srv_emp": "bigint",
        "ret_emp": "bigint",
        "bas_emp": "bigint",
    },
    "group_quarters": {"taz": "bigint", "gq_pop": "bigint"},
    "land_area": {"taz": "bigint", "land_area": "double"},
    "block_lookup": {"block_id": "bigint", "taz": "bigint"},
    "block_crosswalk": {"block_id": "bigint", "taz": "bigint", "area_fct": "double"},
    "block_groups": {
        "geoid10": "bigint",
        "sfips": "int",
        "d3bao": "double",
        "d3bmm3": "double",
        "d3bmm4": "double",
        "d3bpo3": "double",
        "d3bpo4": "double",
        "d3b": "double",
    },
    "model_specs": {
        "spec_name": "string",
        "term_no": "int",
        "term": "string",
        "coefficient": "double",
        "input_column": "string",
    },
}

# Alternative skim inputs, used only when configured in the `files` setting.
SKIM_FILES = tuple(
    name for m in MODES for name in (*m.peak_files.values(), m.composite_file)
)
SKIM_TABLES = ("road_skims", "transit_skims", *SKIM_FILES)
BLOCK_TABLES = ("block_lookup", "block_crosswalk")
GEOGRAPHY_TABLES = (
    "zones",
    "land_area",
    "employment",
    "group_quarters",
    "block_groups",
    *BLOCK_TABLES,
)


def declared_types(table: str, columns: Sequence[str] = ()) -> dict[str, str]:
    """Return the types of `columns` (all by default). Undeclared columns default to double."""
    return {
        name: TABLE_SCHEMAS[table].get(name, "double")
        for name in columns or TABLE_SCHEMAS[table]
    }


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
