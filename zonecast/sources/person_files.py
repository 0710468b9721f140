"""Parse and validate raw person files that are stored as text in a table.

Lines end in LF or CRLF and every comma is a delimiter; there is no quoting or trimming. The
first line of each file is its header. Empty fields and `NA` are read as null.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import is_finite, total
from zonecast.sources.schemas import PERSON

# Unlike `$`, `\z` does not match before the trailing carriage return of a truncated file.
_WHOLE_NUMBER = r"\A-?[0-9]+(\.0)?\z"
_DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"

_LOADED, _SKIPPED = "loaded", "skipped"


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each distinct file into one row per line, with typed fields and an `outcome`.

    Header and empty lines are "skipped". Other lines are either "loaded" or rejected with the
    first matching reason: "header", "field_count", "number" or "no_key". Only rejected lines
    retain their raw text.
    """
    lines = (
        _with_field_positions(files)
        .select("*", F.posexplode("lines").alias("offset", "line_text"))
        .withColumn("fields", F.split("line_text", ","))
        .withColumns({f"{name}_text": F.get("fields", f"{name}_at") for name in PERSON})
        .withColumns(
            {
                name: _parse_number(F.col(f"{name}_text"), dtype)
                for name, dtype in PERSON.items()
            }
        )
    )
    malformed = [
        F.col(name).isNull() & ~F.col(f"{name}_text").isin("", "NA") for name in PERSON
    ]
    outcome = (
        F.when((F.col("offset") == 0) | (F.col("line_text") == ""), _SKIPPED)
        .when(~F.col("header_ok"), "header")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(reduce(or_, malformed), "number")
        .when(F.col("hid").isNull() | F.col("person_num").isNull(), "no_key")
        .otherwise(_LOADED)
    )
    return lines.withColumn("outcome", outcome).select(
        "file_id",
        (F.col("offset") + 1).alias("line_no"),
        "file_name",
        F.when(_is_rejected(), F.col("line_text")).alias("line_text"),
        *PERSON,
        "outcome",
    )


def loaded_persons(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed person records."""
    return lines.filter(F.col("outcome") == _LOADED).select(
        "file_id", "line_no", *PERSON
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection `reason`."""
    return lines.filter(_is_rejected()).select(
        "file_id", "line_no", "file_name", "line_text", F.col("outcome").alias("reason")
    )


def file_ledger(lines: DataFrame) -> DataFrame:
    """Return load statistics for each file, including empty files."""
    is_loaded = F.col("outcome") == _LOADED
    is_household_head = is_loaded & (F.col("person_num") == 1)
    return lines.groupBy("file_id", "file_name").agg(
        F.count_if(is_loaded).alias("loaded_rows"),
        F.count_if(_is_rejected()).alias("rejected_rows"),
        F.count_if(is_household_head).alias("households"),
        total(F.when(is_household_head, F.col("persons"))).alias("people"),
    )


def _with_field_positions(files: DataFrame) -> DataFrame:
    """Deduplicate files, split them into lines and find each field's position in the header."""
    header = F.col("header")
    appears_once = [
        F.size(header) - F.size(F.array_remove(header, name)) == 1 for name in PERSON
    ]
    return (
        files.select("file_id", "file_name", "csv_text")
        .dropDuplicates(["file_id"])
        .withColumn("lines", F.split("csv_text", r"\r?\n"))
        .withColumn("header", F.split(F.get("lines", 0), ","))
        .select(
            "file_id",
            "file_name",
            "lines",
            reduce(and_, appears_once).alias("header_ok"),
            F.size(header).alias("width"),
            *(
                (F.array_position(header, n) - 1).cast("int").alias(f"{n}_at")
                for n in PERSON
            ),
        )
    )


def _is_rejected() -> Column:
    return ~F.col("outcome").isin(_LOADED, _SKIPPED)


def _parse_number(text: Column, kind: str) -> Column:
    """Cast `text` to type `kind`, returning null if it is not a plain number or does not fit."""
    if kind != "double":
        return F.when(
            text.rlike(_WHOLE_NUMBER), F.substring_index(text, ".", 1).try_cast(kind)
        )
    value = text.try_cast(kind)
    return F.when(text.rlike(_DECIMAL_NUMBER) & is_finite(value), value)
