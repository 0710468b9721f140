"""Schemas and readers for model inputs, whether preprocessed by this library or another tool."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from zonecast.settings import Settings
from zonecast.sources.csv_files import CsvFiles
from zonecast.sources.schemas import HOUSEHOLD, declared_types


def model_input_types(settings: Settings) -> dict[str, str]:
    """Return the model input columns and their types, in column order."""
    flags = [
        *settings.size_flags,
        *settings.worker_flags,
        "dum_income",
        *settings.income_flags,
    ]
    measures = [
        "intden",
        "pct4way",
        *(m.name for m in settings.metrics),
        "actden",
        "jobpop",
    ]
    columns = {
        **declared_types("person_records", [*HOUSEHOLD, *settings.extra_columns]),
        "taz": "bigint",
        **dict.fromkeys(flags, "int"),
        **dict.fromkeys(measures, "double"),
    }
    return settings.retyped(columns)


def counted_types(settings: Settings, keys: Iterable[str]) -> dict[str, str]:
    """Return the column types for a table of weighted counts grouped by `keys`."""
    input_types = model_input_types(settings)
    key_types = {key: input_types.get(key, "double") for key in keys}
    return {**key_types, **dict.fromkeys(settings.counted_columns, "double")}


def read_model_inputs(
    spark: SparkSession, path: str, settings: Settings, required: Iterable[str] = ()
) -> DataFrame:
    """Read model inputs from CSV by header name, with declared types.

    Header matching is case-insensitive. Missing columns are omitted unless `required`, so a file
    only needs the columns its model uses. Extra columns follow the declared ones. They are read
    as doubles if the model or totals use them in calculations; otherwise they are inferred from
    the whole file as numbers or verbatim strings. Use `column_types` to override this, e.g. for
    codes like "007".
    """
    source = CsvFiles(spark, path)
    declared = model_input_types(settings)
    numeric_cols = [*settings.specification.columns, *settings.totals_columns]
    canonical_names = {
        name.lower(): name for name in (*numeric_cols, settings.totals_key, *declared)
    }
    source_cols = [
        h if h in numeric_cols else canonical_names.get(h.lower(), h)
        for h in source.shared_columns
    ]
    selected_cols = dict.fromkeys([*source_cols, *required])
    fallback_types = {
        name: "double" if name in numeric_cols else None for name in selected_cols
    }
    types = {name: dtype for name, dtype in declared.items() if name in selected_cols}
    types |= {
        name: dtype
        for name, dtype in settings.retyped(fallback_types).items()
        if name not in types
    }
    types |= source.infer_types(
        [name for name, dtype in types.items() if dtype is None]
    )
    return source.read(types, multiline="string" in types.values(), exact_text=True)


def read_measures(
    spark: SparkSession, path: str, key: str, settings: Settings
) -> DataFrame:
    """Read a CSV of location measures keyed by `key`, treating all other columns as numeric."""
    source = CsvFiles(spark, path)
    canonical_names = {name.lower(): name for name in model_input_types(settings)}
    names = [
        canonical_names.get(header.lower(), header) for header in source.shared_columns
    ]
    measure_types = {name: "double" for name in names if name != key}
    return source.read(settings.retyped({key: "bigint", **measure_types}))
