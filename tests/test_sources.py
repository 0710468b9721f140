"""Tests for readers and writers. All file contents, including the corrupt ones, are synthetic."""

import gzip
import math
from types import SimpleNamespace

import pytest

from tests.samples import INF, PERSON_HEADER
from tests.support import assert_same_table, frame, rows_of, run_sql
from zonecast import (
    InputError,
    Settings,
    SettingsError,
    Specification,
    SpecificationError,
    Study,
)
from zonecast.jobs import landuse, ownership, skims
from zonecast.jobs.skims_sql import COMBINED_SKIM_COMPOSITE
from zonecast.sources import person_files, scratch
from zonecast.sources.csv_files import CsvFiles, publish_csv
from zonecast.sources.inputs import InputFolder
from zonecast.sources.parquet import (
    partition_path,
    read_partitioned,
    write_partitioned,
    write_table,
)
from zonecast.sources.snapshots import RETAINED_SNAPSHOTS, SnapshotStore

LONG_ID = 2**63 - 1
GRID_INDEX = "taz,grid,position\n7,a,0\n3,a,1\n9,b,0\n"


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [
        (LONG_ID, 0.1 + 0.2, ' a "b",\nc\\'),
        (-1, INF, None),
        (None, -INF, "é"),
        (0, 1e-300),
    ]
    df = frame(spark, "id bigint, x double, note string", rows).repartition(3)
    path = str(tmp_path / "out put")

    assert rows_of(publish_csv(df, path)) == rows_of(df)
    assert rows_of(
        CsvFiles(spark, path).read(dict(df.dtypes), multiline=True)
    ) == rows_of(df)
    assert publish_csv(df.limit(0), path).count() == 0


def test_csv_columns_are_resolved_from_each_files_header(spark, tmp_path):
    files = {
        "a.csv": f"\ufeffID,n,x\r\n{LONG_ID}.0,2.0,inf\r\n5,,NA\r\n",
        "b.csv": 'x,"other",n,id\n-inf,words,NaN,6\nNaN,,3,\n',
        "empty.csv": "",
    }
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"n,id,x\n1,7,1e3\n"))
    source = CsvFiles(spark, write_files(tmp_path, files))

    assert rows_of(source.read({"id": "bigint", "n": "int", "x": "double"})) == [
        (None, 3, None),
        (5, None, None),
        (6, None, -INF),
        (7, 1, 1000),
        (LONG_ID, 2, INF),
    ]


@pytest.mark.parametrize(
    "line", ["1.5,1,1", "1,1.5,1", "1,3000000000,1", "1,1,many", "1,1,1,1"]
)
def test_malformed_csv_values_fail_the_job(spark, tmp_path, line):
    source = CsvFiles(spark, write_files(tmp_path, {"a.csv": f"id,n,x\n{line}\n"}))

    with pytest.raises(Exception, match="holds a value|FAILED_READ_FILE"):
        source.read({"id": "bigint", "n": "int", "x": "double"}).collect()


def test_wide_csv_files_use_strict_casts(spark, tmp_path):
    schema = {f"{dtype}{i}": dtype for dtype in ("int", "bigint") for i in range(5)}

    def parse_line(line):
        folder = write_files(tmp_path, {"a.csv": f"{','.join(schema)}\n{line}\n"})
        return rows_of(CsvFiles(spark, folder).read(schema))

    assert parse_line(f"1,2.0,,NA,-3,{LONG_ID}.0,5,,NA,-6.0") == [
        (1, 2, None, None, -3, LONG_ID, 5, None, None, -6)
    ]
    with pytest.raises(Exception, match="int3 holds a value that does not fit: 0.5"):
        parse_line("1,1,1,0.5,1,1,1,1,1,1")


def test_partially_written_directory_is_rejected(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()

    with pytest.raises(InputError, match="has not finished"):
        CsvFiles(spark, write_files(tmp_path, {"part-00000.csv": "id\n1\n"}))


def test_missing_inputs_and_columns_are_reported(spark, tmp_path):
    write_files(tmp_path, {"block_lookup.csv": "block_id,zone\n1,2\n"})
    frame(spark, "id int", [(1,)]).write.parquet(str(tmp_path / "zones.parquet"))
    inputs = InputFolder(spark, tmp_path)

    assert inputs.read("zones", "id").dtypes == [("id", "bigint")]
    for table, error_pattern in [
        ("zones", "rpa"),
        ("block_lookup", "taz"),
        ("employment", "no input"),
    ]:
        with pytest.raises(InputError, match=error_pattern):
            inputs.read(table)


def test_zone_file_columns_are_read_by_position(spark, tmp_path):
    files = {
        "jobs 2020.csv": "a,a,c\n1,10,x\n2,,y\n3,30,z\n",
        "group_quarters.csv": "gq_pop,taz\n1,5\n2,0\n",
        "land_area.csv": 'z,sqmi,note\n1,0.5,"two\n3,9,lines ""quoted"""\n2,,\n',
    }
    folder = write_files(tmp_path, files)
    settings = Settings(files={"employment": "jobs 2020.csv"})

    attributes_df = landuse.zone_attributes(spark, folder, settings)
    assert rows_of(attributes_df) == [(1, 10, 5, 0.5), (2, None, 0, None)]
    write_files(tmp_path, {"group_quarters.csv": "taz\n1\n"})
    with pytest.raises(InputError, match="fewer than 2 columns"):
        landuse.zone_attributes(spark, folder, settings)


def test_model_inputs_require_only_specification_columns(spark, tmp_path):
    folder = write_files(
        tmp_path, {"model_inputs.csv": "parking,workers,hid\n,2.0,7.0\n"}
    )
    custom_spec = Specification.from_coefficients({"k": 0, "parking": 1, "workers": 1})

    inputs_df = ownership.load_model_inputs(
        spark, folder, Settings(specification=custom_spec)
    )
    assert (inputs_df.columns, rows_of(inputs_df)) == (
        ["hid", "workers", "parking"],
        [(7, 2, 0)],
    )
    with pytest.raises(SpecificationError, match="hhsize_cat1"):
        ownership.load_model_inputs(spark, folder)


def test_grids_are_unpivoted_to_cells_keyed_by_zone(spark, tmp_path):
    files = {
        "grid_index.csv": GRID_INDEX,
        "skim_grids.txt": "a,1,-99,\r\nb,0,\n\na,0,0,2.5\n",
    }
    cells_df = skims.import_skim_grids(spark, write_files(tmp_path, files))

    assert rows_of(cells_df) == [
        (3, 3, None),
        (3, 7, -99),
        (7, 3, 2.5),
        (7, 7, 0),
        (9, 9, None),
    ]


@pytest.mark.parametrize(
    ("grids", "index"),
    [
        pytest.param("a,0,1,2\nb,0,1", GRID_INDEX, id="line missing"),
        pytest.param("a,0,1,2\na,1,1\nb,0,1", GRID_INDEX, id="line short"),
        pytest.param("a,0,1,2\na,0,1,2\nb,0,1", GRID_INDEX, id="line repeated"),
        pytest.param("a,0,1,2\na,1,1,2", GRID_INDEX, id="grid missing"),
        pytest.param("b,0,1\nc,0,1", "taz,grid,position\n9,b,0", id="index missing"),
        pytest.param(
            "a,0,1,2\na,1,1,2", "taz,grid,position\n7,a,0\n7,a,1", id="zone repeated"
        ),
    ],
)
def test_malformed_grids_are_rejected(spark, tmp_path, grids, index):
    folder = write_files(tmp_path, {"grid_index.csv": index, "skim_grids.txt": grids})

    with pytest.raises(InputError, match="not square or do not match"):
        skims.import_skim_grids(spark, folder)


def test_positional_export_round_trips_to_composite_skims(spark, awkward, tmp_path):
    skims.skim_positional_export(spark, awkward, tmp_path)
    sql = f"SELECT origin, destination, congtime, totaltime FROM ({COMBINED_SKIM_COMPOSITE})"

    assert_same_table(
        skims.import_positional_skims(spark, str(tmp_path)), run_sql(awkward, sql)
    )


def test_person_lines_are_loaded_or_rejected_with_first_error(spark):
    reason_by_line = {
        f"{LONG_ID}.0,001,NA,,-0,0,-12.50": None,
        "1,1,1,1,1,1": "field_count",
        " ": "field_count",
        PERSON_HEADER: "number",
        f"{LONG_ID + 1},1,1,1,1,1,1": "number",
        "1,1,1,1,2147483648,1,1": "number",
        "1,1,1,1,1.00,1,1": "number",
        ",1,1,1,1,1,1e3": "number",
        "1,1,1,1,1,1," + "9" * 400: "number",
        "1,NA,1,1,1,1,1": "no_key",
        "1,1,1,1,1,1,1\r": "number",
    }
    csv_texts = [
        "\r\n".join([PERSON_HEADER, "", *reason_by_line]),
        PERSON_HEADER + ",hid\n1,1,1,1,1,1,1,1",
        "",
    ]
    files = [(file_id, "made-up.csv", text) for file_id, text in enumerate(csv_texts)]
    parsed_df = person_files.parse_lines(
        frame(spark, "file_id bigint, file_name string, csv_text string", files * 2)
    )

    assert rows_of(person_files.loaded_persons(parsed_df)) == [
        (0, 3, LONG_ID, 1, None, None, 0, 0, -12.5)
    ]
    rejected = dict(
        rows_of(person_files.get_rejected_lines(parsed_df), "line_text", "reason")
    )
    assert rejected == {
        "1,1,1,1,1,1,1,1": "header",
        **{k: v for k, v in reason_by_line.items() if v},
    }
    file_counts = rows_of(
        person_files.file_ledger(parsed_df), "file_id", "loaded_rows", "rejected_rows"
    )
    assert file_counts == [(0, 1, 10), (1, 0, 1), (2, 0, 0)]


def test_partition_values_do_not_collide_and_are_read_independently(spark, tmp_path):
    names = ["", "A", "a", "a ", "1e3", "é/..", "x" * 300]
    df = frame(spark, "name string, n int", [(name, 1) for name in names])
    write_partitioned(df, str(tmp_path / "t"), "name")
    replacement_df = frame(spark, "name string, n int", [("a", 2)])

    assert {partition_path(str(tmp_path / "t"), name) for name in names} == {
        str(partition_dir) for partition_dir in (tmp_path / "t").glob("part=*")
    }
    write_table(replacement_df, partition_path(str(tmp_path / "t"), "a"))
    stored_df = read_partitioned(spark, str(tmp_path / "t"))
    assert dict(rows_of(stored_df)) == {**dict.fromkeys(names, 1), "a": 2}
    assert rows_of(read_partitioned(spark, str(tmp_path / "t"), "a ")) == [("a ", 1)]


def test_uncommitted_snapshot_is_not_visible(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for size in range(1, RETAINED_SNAPSHOTS + 2):
        with store.draft(store.latest(), size=size) as draft:
            draft.write("numbers", spark.range(size))
    with pytest.raises(InterruptedError), store.draft(store.latest()) as draft:
        draft.write("numbers", spark.range(99))
        raise InterruptedError

    assert (
        store.read("numbers").count()
        == store.latest().notes["size"]
        == RETAINED_SNAPSHOTS + 1
    )
    assert len(list(tmp_path.iterdir())) == RETAINED_SNAPSHOTS


def test_scratch_tables_are_written_to_shared_directory(spark):
    scratch_files = scratch.materialize(spark.range(3)).inputFiles()
    folder = scratch.shared_folder(spark).removeprefix("file:")

    assert scratch_files and all(folder in path for path in scratch_files)


def test_scratch_directory_falls_back_to_warehouse_without_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}

    folder = scratch.shared_folder(
        SimpleNamespace(conf=conf, sparkContext=spark_context)
    )
    assert folder == "hdfs:///warehouse"


def test_driver_local_scratch_directory_is_rejected_on_cluster():
    def make_stub_session(master):
        spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
        conf = {"spark.sql.warehouse.dir": "file:/home/planner/spark-warehouse"}
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert scratch.shared_folder(make_stub_session("local[2]")).endswith(
        "spark-warehouse"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session("yarn"))


def test_append_compacts_layers_and_keeps_earlier_snapshots_readable(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    drafts = []
    for number in range(7):
        with store.draft(store.latest()) as draft:
            draft.append(
                "numbers", spark.range(number, number + 1, 1, 1), lambda df: df
            )
        drafts.append(draft)

    assert [len(draft.layers("numbers")) for draft in drafts] == [1, 1, 2, 1, 2, 2, 3]
    for draft in [*drafts[-RETAINED_SNAPSHOTS:-1], store.latest()]:
        snapshot_rows = [
            row for layer in draft.layers("numbers") for row in rows_of(layer)
        ]
        assert sorted(snapshot_rows) == [
            (number,) for number in range(draft.number + 1)
        ]


def test_household_and_state_filters_are_pushed_down_to_csv_scan(
    spark, tmp_path, capsys
):
    files = {
        "person_records.csv": f"{PERSON_HEADER}\n1,1.0,1,1,2,1,9\n1,2,1,1,2,1,9\n",
        "block_groups.csv": "geoid10,sfips,d3bao,d3bmm3,d3bmm4,d3bpo3,d3bpo4\n1,25,1,1,1,1,1\n",
    }
    study = Study.open(spark, write_files(tmp_path, files))
    study.households.explain("formatted")
    study.streets.explain("formatted")
    plans = capsys.readouterr().out

    assert "EqualTo(person_num,1.0)" in plans and "EqualTo(sfips,25.0)" in plans
    assert rows_of(study.households) == [(1, 1, 1, 2, 1, 9)]


def test_headers_of_many_files_are_read_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("zonecast.sources.files.opened_lines")
    files = {
        f"é {n}%.csv": f"\na,b\n{n},0\n" if n % 2 else f"B,A\n0,{n}\n"
        for n in range(20)
    }
    source = CsvFiles(spark, write_files(tmp_path, {**files, "empty.csv": ""}))

    assert rows_of(source.read({"a": "int", "b": "int"})) == [(n, 0) for n in range(20)]


def test_fractional_parquet_values_are_not_truncated(spark, tmp_path):
    employment_df = frame(
        spark, "id double, tot_emp double", [(1, 0.9), (2, 3), (3, math.nan)]
    )
    write_table(employment_df, str(tmp_path / "employment.parquet"))

    with pytest.raises(Exception, match="0.9; column_types"):
        Study.open(spark, tmp_path).employment.collect()
    fractional_study = Study.open(
        spark, tmp_path, Settings(column_types={"tot_emp": "double"})
    )
    assert rows_of(fractional_study.employment.dropna()) == [(1, 0.9), (2, 3)]
