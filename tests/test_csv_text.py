"""Tests for parallel CSV reads, multiline fields and type inference. All text is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.event_log import recorded
from tests.samples import INF, PERSON_HEADER
from tests.support import read_csv_rows, frame, rows_of, session_options
from zonecast import InputError, Settings, Specification, Study
from zonecast.functions.categories import count_flags
from zonecast.jobs import runs
from zonecast.sources.compressed import MIN_PARALLEL_FILES, decompress_large_files
from zonecast.sources.csv_files import CsvFiles, publish_csv
from zonecast.sources.csv_records import find_multiline_files
from zonecast.sources.model_inputs import read_model_inputs
from zonecast.sources.peeking import MAX_DRIVER_FILES

COLUMNS = {"id": "bigint", "note": "string", "more": "string"}
CSV_FRAGMENTS = ["\n", "\n", "\n\n", "\r\n", "\r", '"', '""', ",", '","']
CSV_FRAGMENTS += [" ", "é", "7,x,y", "\\", "NA", "#"]


def override_split_size(split_bytes):
    """Return Spark options that set the file split size and force small Arrow batches."""
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }


def make_edge_case_records(count, seed):
    rng = random.Random(seed)

    def random_text():
        return (
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice((0, 1, 2, 5, 30)))) or None
        )

    return [(record_id, random_text(), random_text()) for record_id in range(count)]


def to_csv_bytes(header, records, line_ending="\n"):
    def format_record(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_ending

    return "".join(map(format_record, [header, *records])).encode()


def read(spark, path):
    return CsvFiles(spark, str(path)).read(COLUMNS, multiline=True, exact_text=True)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_line_breaks_are_preserved_across_split_boundaries(spark, tmp_path, ending):
    multi_split_records = [
        (300, "line\n" * 1500, '"q"\n,' * 900),
        (301, "x" * 5000, "\n"),
    ]
    records = make_edge_case_records(300, 1) + multi_split_records
    content = to_csv_bytes(
        list(COLUMNS), random.Random(2).sample(records, len(records)), ending
    )
    (tmp_path / "a.csv").write_bytes(
        ending.encode() + content.removesuffix(ending.encode())
    )

    with session_options(spark, override_split_size(1500)):
        assert rows_of(read(spark, tmp_path)) == records


def test_only_files_with_quoted_line_breaks_are_read_as_multiline(spark, tmp_path):
    records = make_edge_case_records(20, 3)
    contents = {
        "plain.csv": b'id,note,more\n20,"a ""b"", c",5" pipe\n',
        "stray quote.csv": b'id,note,more\n21,5" pipe,"two\nlines"\n22,3" nail,\n',
        "return.csv": b'\xef\xbb\xbfmore,note,id\n"a\rb",,23\n',
        "packed.csv.gz": gzip.compress(to_csv_bytes(list(COLUMNS), records)),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths = [f"file://{tmp_path / name}" for name in contents]

    assert find_multiline_files(spark, paths) == paths[1:]
    assert rows_of(read(spark, tmp_path)) == [
        *records,
        (20, 'a "b", c', '5" pipe'),
        (21, '5" pipe', "two\nlines"),
        (22, '3" nail', None),
        (23, None, "a\rb"),
    ]


def test_rejects_malformed_multiline_files(spark, tmp_path):
    def write_and_read(content):
        (tmp_path / "a.csv").write_bytes(content)
        return read(spark, tmp_path).collect()

    with pytest.raises(InputError, match="never closed"):
        write_and_read(b'id,note,more\n1,"cut off\n2,b,c\n')
    with pytest.raises(Exception, match="MALFORMED"):
        write_and_read(b'id,note,more\n1,"two\nlines",c,one too many\n')
    with pytest.raises(Exception, match="must end in LF or CRLF"):
        write_and_read(b'id,note,more\r1,"two\nlines",c\r')


@pytest.mark.parametrize(
    "remark", ["plain, with a comma", "two\nlines"], ids=["plain", "broken"]
)
def test_large_model_input_file_is_read_in_parallel(spark, tmp_path, remark):
    records = [(hid, 1001, 10, hid % 90, f"{remark} {hid}") for hid in range(20_000)]
    (tmp_path / "own.csv").write_bytes(
        to_csv_bytes(["hid", "block_id", "taz", "age", "remark"], records)
    )

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        inputs_df = read_model_inputs(spark, str(tmp_path / "own.csv"), Settings())
        assert rows_of(inputs_df) == records
        assert largest_task_share(inputs_df) < 0.15


def test_unused_input_column_may_contain_line_breaks(spark, tmp_path):
    records = [
        (1, person_num, 1, 1001, 2, 1, 9, "was\n2,1,1,1001,1,0,5,")
        for person_num in (1, 2)
    ]
    header = [*PERSON_HEADER.split(","), "history"]
    (tmp_path / "person_records.csv").write_bytes(to_csv_bytes(header, records))

    assert rows_of(Study.open(spark, tmp_path).households) == [(1, 1, 1001, 2, 1, 9)]


def test_type_inference_scans_all_rows(spark, tmp_path):
    cases = {
        "count": ("3", "", "-4.0", "bigint", [-4, 3]),
        "id": (
            str(2**63 - 1),
            "+7",
            f"{2**53 + 1}.0",
            "bigint",
            [7, 2**53 + 1, 2**63 - 1],
        ),
        "long_id": ("1", "", f"{10**30 + 1}.0", "decimal(38,0)", [1, 10**30 + 1]),
        "share": ("1", "-inf", ".5e1", "double", [-INF, 1, 5]),
        "nothing": ("", "", '""', "bigint", []),
        "late_word": ("1", "2.5", "NA", "string", ["1", "2.5", "NA"]),
        "spaced": ("1", " 2", "3d", "string", [" 2", "1", "3d"]),
        "endless": ("1", "", "9" * 39, "string", ["1", "9" * 39]),
    }
    common_line, *rare_lines = (
        ",".join(case[i] for case in cases.values()) for i in range(3)
    )
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(cases), *[common_line] * 5000, *rare_lines])
    )
    source = CsvFiles(spark, str(tmp_path))
    inferred_types = source.infer_types(list(cases))
    table = source.read(inferred_types, exact_text=True).distinct().toArrow()

    assert inferred_types == {name: case[3] for name, case in cases.items()}
    for name, (*_, expected) in cases.items():
        assert sorted(table[name].drop_null().to_pylist()) == expected


def test_custom_rule_can_use_columns_not_declared_in_settings(spark, village, tmp_path):
    header = ["hid", "block_id", "taz", "licences", "miles", "code", "story"]
    records = [
        (1, 1001, 10, 2, 10.5, "007", 'said "no",\r\nthen left'),
        (2, 2001, 20, *[None] * 4),
    ]
    (tmp_path / "own.csv").write_bytes(to_csv_bytes(header, records))
    settings = Settings(
        specification=Specification(intercept=0),
        totals_columns=("hh_veh0", "hh_veh3p"),
        column_types={"code": "string"},
        single_files="all",
    )

    def custom_rule(inputs, settings):
        assert [dtype for _, dtype in inputs.dtypes[3:]] == [
            "bigint",
            "double",
            "string",
            "string",
        ]
        vehicles_df = inputs.withColumn("vehicles", F.expr("licences + int(miles > 9)"))
        return vehicles_df.withColumns(
            count_flags("vehicles", settings.vehicle_flags, start=0)
        )

    path = str(tmp_path / "own.csv")
    report = runs.model_run(spark, village, tmp_path, settings, path, rule=custom_rule)
    results = read_csv_rows(tmp_path / settings.outputs.results)

    assert rows_of(report, "taz", "hh_veh0", "hh_veh3p") == [(10, 0, 1), (20, 1, 0)]
    assert sorted(tuple(row[name] for name in header[3:]) for row in results) == [
        ("0", "0.0", "0", "0"),
        ("2", "10.5", "007", 'said "no",\r\nthen left'),
    ]


def test_single_file_output_has_one_header_and_round_trips(spark, tmp_path):
    records = make_edge_case_records(50, 4)
    df = frame(spark, "id bigint, note string, more string", records).toDF(
        "id", 'a "b"', "c,d"
    )

    assert (
        rows_of(publish_csv(df.repartition(5), str(tmp_path / "a.csv"), True))
        == records
    )
    assert [tuple(row) for row in read_csv_rows(tmp_path / "a.csv")] == [
        ("id", 'a "b"', "c,d")
    ] * 50
    assert publish_csv(df.limit(0), str(tmp_path / "b.csv"), True).count() == 0
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a.csv", "b.csv"]


def test_glob_characters_in_file_names_are_treated_literally(spark, tmp_path):
    names = ["copy [2].csv", "copy 2.csv", "copy*.csv", "{a,b}.csv"]
    records = [(1, "a", None), (2, "b", None), (3, "two\nlines", None), (4, "d", None)]
    for name, record in zip(names, records):
        (tmp_path / name).write_bytes(to_csv_bytes(list(COLUMNS), [record]))

    assert rows_of(read(spark, tmp_path)) == records
    assert rows_of(read(spark, tmp_path / names[0])) == records[:1]


@pytest.mark.parametrize(
    "count", [2, MAX_DRIVER_FILES + 1], ids=["few files", "many files"]
)
def test_reads_multiline_header(spark, tmp_path, count):
    header = ["zone\nnumber", 'all\n\n"jobs",' + "\n7,7" * 9]
    bom = b"\xef\xbb\xbf"
    for taz in range(count):
        (tmp_path / f"{taz}.csv").write_bytes(
            bom + to_csv_bytes(header, [(taz, 5)], "\r\n")
        )
    source = CsvFiles(spark, str(tmp_path))

    assert source.shared_columns == header
    with session_options(spark, override_split_size(1500)):
        employment_df = source.read_leading({"taz": "bigint", "emp": "int"})
        assert rows_of(employment_df) == [(taz, 5) for taz in range(count)]


@pytest.mark.parametrize("one_file", [True, False], ids=["one file", "parts"])
def test_multiline_column_name_round_trips(spark, tmp_path, one_file):
    df = spark.range(9, numPartitions=3).toDF("years\nhere")
    published_df = publish_csv(df, str(tmp_path / "a.csv"), one_file)

    assert published_df.columns == df.columns and rows_of(published_df) == rows_of(df)


@pytest.mark.parametrize(
    ("lines", "fault"), [(3, "never closed"), (200, "does not end")]
)
def test_rejects_header_with_unclosed_quote(spark, tmp_path, lines, fault):
    (tmp_path / "a.csv").write_text('taz,"jobs\n' + f"1,{'0' * 999}\n" * lines)

    with pytest.raises(InputError, match=fault):
        CsvFiles(spark, str(tmp_path)).read_leading({"taz": "bigint", "emp": "int"})


@pytest.mark.parametrize(
    "remark", ["plain, é", "two\r\n\nlines"], ids=["plain", "broken"]
)
def test_large_compressed_file_is_decompressed_once_and_read_in_parallel(
    spark, tmp_path, remark
):
    records = [(hid, 1001, 10, hid % 90, f"{remark} {hid}") for hid in range(20_000)]
    content = to_csv_bytes(["hid", "block_id", "taz", "age", "remark"], records, "\r\n")
    (path := tmp_path / "own [1] 5%.csv.gz").write_bytes(gzip.compress(content))

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        with recorded(spark, tmp_path / "log") as log:
            inputs_df = read_model_inputs(spark, str(path), Settings())
            assert rows_of(inputs_df) == records
        assert largest_task_share(inputs_df) < 0.15
    plan_summaries = [plan["simpleString"] for plan in log.plans.values()]
    assert (
        sum(
            "InsertInto" in summary and "unpacked-" in summary
            for summary in plan_summaries
        )
        == 1
    )


def test_evenly_sized_compressed_files_are_not_decompressed(spark, tmp_path):
    paths = [tmp_path / f"{i}.csv.gz" for i in range(MIN_PARALLEL_FILES + 1)]
    for path in paths:
        records = make_edge_case_records(900 if path == paths[0] else 30, 5)
        path.write_bytes(gzip.compress(to_csv_bytes(list(COLUMNS), records)))
    uris = [path.as_uri() for path in paths]

    assert not decompress_large_files(spark, uris)
    with session_options(spark, override_split_size(800)):
        assert not decompress_large_files(spark, uris[1:])
        assert list(decompress_large_files(spark, uris)) == uris[:1]
