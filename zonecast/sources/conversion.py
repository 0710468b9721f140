"""Lossless casts from source column types to declared types."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.functions.basics import column, nan_to_null, quoted

_SMALL_INT_TYPES = ("tinyint", "smallint", "int")
_FLOAT_TYPES = ("float", "double")
_NUMERIC_TYPES = (*_SMALL_INT_TYPES, "bigint", "decimal", *_FLOAT_TYPES)
# Target type -> source types. Safe casts are always lossless; checked casts validate each value.
_SAFE_CASTS = {
    "int": ("boolean", *_SMALL_INT_TYPES),
    "bigint": ("boolean", *_SMALL_INT_TYPES),
    "double": ("boolean", *_SMALL_INT_TYPES, "float"),
    "string": ("boolean", *_SMALL_INT_TYPES, "bigint", "decimal", "binary", "date"),
    "timestamp": ("timestamp_ntz", "date"),
}
_CHECKED_CASTS = {
    **dict.fromkeys(
        ("int", "bigint", "double", "boolean"), (*_NUMERIC_TYPES, "string")
    ),
    "string": _FLOAT_TYPES,
    "timestamp": ("string",),
}
_NULL_STRINGS = ("", "NA", "NaN")


def locate_columns(
    header: Sequence[str], required: Iterable[str], source: str
) -> list[int]:
    """Return the index of each required column, matching case-insensitively as Spark does."""
    names = [name.lower() for name in header]
    counts = {name: names.count(name.lower()) for name in required}
    if missing := [name for name, count in counts.items() if count == 0]:
        raise InputError(f"{source} lacks the columns {missing}")
    if duplicates := [name for name, count in counts.items() if count > 1]:
        raise InputError(f"{source} repeats the columns {duplicates}")
    return [names.index(name.lower()) for name in counts]


def is_numeric_type(dtype: str) -> bool:
    """Return whether a type string from `DataFrame.dtypes` is numeric."""
    return _base_type(dtype) in _NUMERIC_TYPES


def with_types(
    stored: DataFrame,
    types: Mapping[str, str],
    source: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select and cast the columns in `types`, filling missing `optional` columns with null.

    A lossy or invalid cast fails the job with an error naming the column. Examples are a fraction
    or overflow in an integer column, an id that a double would round, and non-numeric text in a
    numeric column. NaN is preserved in columns declared as double and becomes null elsewhere. The
    strings "", "NA" and "NaN" become null when cast to a number.
    """
    available = {name.lower() for name in stored.columns}
    required = [
        name for name in types if name not in optional or name.lower() in available
    ]
    positions = locate_columns(stored.columns, required, source)
    dtypes = stored.dtypes
    source_types = {
        name: _base_type(dtypes[i][1]) for name, i in zip(required, positions)
    }

    def cast_column(name: str, target_type: str) -> Column:
        if source_types.get(name, "void") == "void":
            return F.lit(None).cast(target_type).alias(name)
        if source_types[name] in (target_type, *_SAFE_CASTS.get(target_type, ())):
            return F.expr(f"CAST({quoted(name)} AS {target_type}) AS {quoted(name)}")
        if source_types[name] in _CHECKED_CASTS.get(target_type, ()):
            return _checked_cast(name, source_types[name], target_type).alias(name)
        raise InputError(
            f"{source} stores {name} as {source_types[name]}, which cannot be read as {target_type}"
        )

    return stored.select(*map(cast_column, types, types.values()))


def first_cast_error(stored: DataFrame, types: Mapping[str, str]) -> Column:
    """Return each row's first `with_types` cast error message, or null if all casts succeed."""
    source_types = {name.lower(): _base_type(dtype) for name, dtype in stored.dtypes}
    errors = [F.lit(None).cast("string")]
    for name, dtype in types.items():
        source_type = source_types.get(name.lower())
        if source_type in _CHECKED_CASTS.get(dtype, ()) and source_type not in (
            dtype,
            *_SAFE_CASTS.get(dtype, ()),
        ):
            value, result = _try_cast(name, source_type, dtype)
            errors.append(
                F.when(
                    value.isNotNull() & result.isNull(),
                    _cast_error_message(name, value),
                )
            )
    return F.coalesce(*errors)


def _checked_cast(name: str, source_type: str, target_type: str) -> Column:
    value, result = _try_cast(name, source_type, target_type)
    return F.when(
        value.isNotNull(),
        F.coalesce(result, F.raise_error(_cast_error_message(name, value))),
    )


def _try_cast(name: str, source_type: str, target_type: str) -> tuple[Column, Column]:
    """Return the column with missing values normalized to null, and its cast (null on failure)."""
    value = nan_to_null(name) if source_type in _FLOAT_TYPES else column(name)
    if source_type != "string":
        return value, _cast_from_number(value, source_type, target_type)
    value = F.when(~value.isin(*_NULL_STRINGS), value)
    return value, _cast_from_string(value, target_type)


def _cast_error_message(name: str, value: Column) -> Column:
    template = "%s holds a value that does not fit: %.80s; column_types can give it another type"
    return F.format_string(template, F.lit(name), value)


def _cast_from_string(text: Column, target_type: str) -> Column:
    """Cast a string, returning null if invalid. Integers may end in a decimal point and zeros."""
    if target_type not in ("int", "bigint"):
        return text.try_cast(target_type)
    digits = F.when(
        text.contains("."), F.regexp_replace(text, r"\.0*\z", "")
    ).otherwise(text)
    return digits.try_cast(target_type)


def _cast_from_number(number: Column, source_type: str, target_type: str) -> Column:
    """Cast a number, returning null if the cast would be lossy."""
    if target_type == "boolean":
        return F.when(number.isin(0, 1), number == 1)
    if target_type == "string":
        # An id promoted to double because of nulls must still match the same id in other files.
        return F.coalesce(
            _cast_from_number(number, source_type, "bigint").cast(target_type),
            number.cast(target_type),
        )
    if target_type == "double":
        integer = _cast_from_number(number, source_type, "bigint")
        result = number.cast(target_type)
        return F.when(
            integer.isNull()
            | (_cast_from_number(result, target_type, "bigint") == integer),
            result,
        )
    integer = number.try_cast(target_type)
    # The double 2^63 casts to the maximum bigint and compares equal to it, so check the range too.
    in_range = number < 2.0**63 if source_type in _FLOAT_TYPES else F.lit(True)
    return F.when((integer == number) & in_range, integer)


def _base_type(dtype: str) -> str:
    return dtype.partition("(")[0]
