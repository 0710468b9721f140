"""Tests for schema drift across Parquet part files. All values, valid or not, are synthetic."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.samples import INF, NAN
from tests.support import (
    assert_same_table,
    rows_of,
    run_sql,
    run_concurrently,
    write_inputs,
)
from zonecast import InputError, Settings
from zonecast.jobs import households, ownership, ownership_sql
from zonecast.sources import parquet_files
from zonecast.sources.conversion import with_types
from zonecast.sources.parquet_files import ParquetFiles
from zonecast.sources.peeking import peek, schema_digest

LONG_ID = 2**63 - 1
JOBS = {"id": "bigint", "tot_emp": "bigint"}

VALID_CASTS = {
    "doubles as counts": ([2.0, NAN, None, -0.0], "int", [2, None, None, 0]),
    "text as ids": (
        [str(LONG_ID), "-7.00", "", "NA"],
        "bigint",
        [LONG_ID, -7, None, None],
    ),
    "decimals as ids": ([Decimal(f"{LONG_ID}.0")], "bigint", [LONG_ID]),
    "whole numbers as doubles": ([2**60, -3], "double", [2.0**60, -3]),
    "decimals as doubles": ([Decimal("0.10")], "double", [0.1]),
    "text as doubles": (["1e3", "-inf"], "double", [1000, -INF]),
    "numbers as truth": ([0.0, 1.0, NAN], "boolean", [False, True, None]),
    "doubles as text": (
        [250173001001000.0, 0.5, NAN],
        "string",
        ["250173001001000", "0.5", None],
    ),
}
INVALID_CASTS = {
    "a fraction": ([1.0, 1.5], "int"),
    "infinity": ([INF], "bigint"),
    "two to the 63rd": ([2.0**63], "bigint"),
    "beyond 32 bits": ([2**31], "int"),
    "a fraction as text": (["1.5"], "int"),
    "a word": (["many"], "double"),
    "an id that a double rounds": ([2**53 + 1], "double"),
    "two as truth": ([2], "boolean"),
}


def write_parts(folder, *parts):
    folder.mkdir(exist_ok=True)
    for index, columns in enumerate(parts):
        pq.write_table(pa.table(columns), folder / f"é {index}%.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def converted(spark):
    def cast_values(values, data_type):
        source_df = spark.createDataFrame(pa.table({"a.b": values}))
        return [
            row[0]
            for row in with_types(source_df, {"a.b": data_type}, "the test").collect()
        ]

    return run_concurrently(
        {
            name: lambda case=case: cast_values(*case[:2])
            for name, case in (VALID_CASTS | INVALID_CASTS).items()
        }
    )


@pytest.mark.parametrize("case", VALID_CASTS)
def test_valid_cast_preserves_values(converted, case):
    assert converted(case) == VALID_CASTS[case][2]


@pytest.mark.parametrize("case", INVALID_CASTS)
def test_invalid_cast_raises_with_column_name(converted, case):
    with pytest.raises(Exception, match="a.b holds a value that does not fit"):
        converted(case)


def test_one_scan_per_schema_with_predicate_pushdown(spark, tmp_path, capsys):
    part_builders = (
        lambda n: {"id": [n], "tot_emp": [7]},
        lambda n: {"TOT_EMP": [7.0, NAN], "note": ["a", "b"], "id": [str(n), "99"]},
        lambda n: {"tot_emp": [7], "id": [n]},
    )
    source = ParquetFiles(
        spark, write_parts(tmp_path, *(part_builders[n % 3](n) for n in range(40)))
    )
    df = source.read(JOBS, where={"tot_emp": 7})
    df.explain("formatted")
    plan = capsys.readouterr().out

    assert df.dtypes == list(JOBS.items()) and rows_of(df) == [
        (n, 7) for n in range(40)
    ]
    assert plan.count("ReadSchema") == plan.lower().count("equalto(tot_emp,7") == 2
    assert "Exchange" not in plan and "note" not in plan


def test_footers_are_compared_in_tasks_with_fallback_to_spark(
    spark, tmp_path, monkeypatch
):
    folder = write_parts(tmp_path, *({"id": [n if n != 2 else 2.0]} for n in range(18)))
    paths = [
        *(f"file://{folder}/é {n}%.parquet" for n in range(3)),
        "unknown://host/a.parquet",
    ]
    first_digest, second_digest, drifted_digest, unsupported_digest = peek(
        spark, paths, schema_digest
    )
    assert (
        first_digest == second_digest != drifted_digest and unsupported_digest is None
    )

    monkeypatch.setattr(
        parquet_files, "peek", lambda _, paths, read_fn: [None] * len(paths)
    )
    assert rows_of(ParquetFiles(spark, folder).read({"id": "bigint"})) == [
        (n,) for n in range(18)
    ]


def test_partition_columns_are_preserved_under_schema_drift(spark, tmp_path):
    write_parts(tmp_path / "id=1", {"tot_emp": [5]})
    write_parts(tmp_path / "id=2", {"tot_emp": [6.0]})

    assert rows_of(ParquetFiles(spark, str(tmp_path)).read(JOBS)) == [(1, 5), (2, 6)]


def test_part_file_may_omit_only_optional_columns(spark, tmp_path):
    source = ParquetFiles(
        spark, write_parts(tmp_path, {"id": [1], "tot_emp": [5]}, {"id": [2]})
    )

    assert rows_of(source.read(JOBS, optional=["tot_emp"])) == [(1, 5), (2, None)]
    with pytest.raises(InputError, match=r"1%.parquet lacks the columns \['tot_emp'\]"):
        source.read(JOBS)
    with pytest.raises(InputError, match="stores id as array"):
        ParquetFiles(spark, write_parts(tmp_path, {"id": [[1]]})).read({"id": "bigint"})


def test_schema_drift_preserves_totals_and_failed_load_keeps_existing_table(
    spark, village, tmp_path
):
    data_dir = write_inputs(tmp_path, **samples.village())
    persons = pq.read_table(tmp_path / "person_records.parquet")
    drifted_pdf = (
        persons[9:]
        .to_pandas()
        .astype({"workers": float, "person_num": str, "block_id": str})
    )
    write_parts(
        tmp_path / "parts",
        persons[:9],
        drifted_pdf.drop(columns="tenure").iloc[:, ::-1],
    )
    settings = Settings(files={"person_records": "parts"})

    totals_df = ownership.zone_totals(spark, data_dir, tmp_path, settings)
    assert_same_table(totals_df, run_sql(village, ownership_sql.ZONE_TOTALS))
    assert_same_table(
        households.load_person_parts(spark, data_dir, tmp_path, settings), persons
    )

    write_parts(tmp_path / "parts", drifted_pdf.assign(workers=1.5))
    with pytest.raises(Exception, match="workers holds a value that does not fit: 1.5"):
        households.load_person_parts(spark, data_dir, tmp_path, settings)
    assert_same_table(pq.read_table(tmp_path / households.LOADED_TABLE), persons)
