import gzip
from datetime import date, datetime

import pytest

from emberline.jobs.prepare import prepare_exports
from emberline.jobs.run_folder import RunFolder
from emberline.operators import cleaning, joins
from emberline.plans.stages import prepare_export_all_columns
from emberline.runtime.frames import create_local_df
from emberline.runtime.scratch import checkpoint
from emberline.sources import csv_tables, exports
from emberline.sources.csv_tables import write_csv
from emberline.sources.tables import SCHEMAS, read_table, write_table
from tests.awkward_tables import REMARKS, write_data_dir
from tests.support import physical_plan, spy_on_calls, rows


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, tiny_blocks):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 500)]
    (tmp_path / "plain.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    lines_df = exports.read_lines(spark, str(tmp_path))
    assert rows(lines_df.filter("file_id LIKE '%plain.csv'").drop("file_id")) == list(
        enumerate(lines, 1)
    )
    assert rows(lines_df.filter("file_id LIKE '%.gz'").drop("file_id")) == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.concurrent
def test_read_detections_merges_schemas_and_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("frp,op. note,type\n1.5,seen,NA\nx,,2\n")
    (tmp_path / "b.csv").write_text("frp,FRP\n3,4\n")
    df = exports.read_detections(spark, str(tmp_path))
    assert df.dtypes == [
        ("frp", "double"),
        ("FRP_", "double"),
        ("op. note", "string"),
        ("type", "double"),
    ]
    assert rows(df) == [
        (3.0, 4.0, None, None),
        (1.5, None, "seen", None),
        (None, None, None, 2.0),
    ]


@pytest.mark.concurrent
def test_each_file_is_parsed_with_its_own_header(spark):
    # Synthetic files; the last two lines of the first file are intentionally malformed.
    files = {
        1: ["frp,acq_date", "1,2024-01-01", "2", '"3', "4,x,y"],
        2: ["date,other,frp", '"a ""b""",c, 5e0 '],
    }
    line_records = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    parsed_df, rejected_df = exports.parse_exports(
        create_local_df(spark, line_records, SCHEMAS["export_lines"])
    )
    assert rows(parsed_df.select("file_id", "line_no", "acq_date", "frp")) == [
        (1, 1, "2024-01-01", 1.0),
        (2, 1, 'a "b"', 5.0),
        (1, 2, None, 2.0),
    ]
    assert rows(rejected_df) == [
        (1, 3, "bad_quoting", '"3'),
        (1, 4, "too_many_fields", "4,x,y"),
    ]


@pytest.mark.concurrent
def test_all_columns_are_used_for_type_inference_and_deduplication(spark, tmp_path):
    files = {
        1: ["frp,version,type", "1,6.1,0", "1,6.1,0", "1,6.1,2", "9,,"],
        2: ["frp,version", "5,6.1NRT"],
    }
    line_records = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    assert rows(
        prepare_export_all_columns(
            spark, write_data_dir(tmp_path, {"export_lines": line_records})
        )
    ) == [
        (9.0, "6.1", 1.0, "Alto", 0, 1.0),
        (1.0, "6.1", 0.0, "Médio", 1, 0.0),
        (1.0, "6.1", 2.0, "Médio", 1, 0.0),
        (5.0, "6.1NRT", 1.0, "Alto", 0, 0.5),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("names", [("acq_date", "date"), ("date", "datetime")])
def test_date_column_aliases_are_merged_across_files(spark, tmp_path, names):
    # Synthetic files with one record in common.
    files = [
        [f"frp,{names[0]}", "1,2024-01-01"],
        [f"{names[1]},frp", "2024-01-01,1", "2024-07-07,2"],
    ]
    line_records = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]
    lines_df = create_local_df(spark, line_records, SCHEMAS["export_lines"])
    prepared_df = prepare_exports(
        RunFolder(spark, str(tmp_path)), lines_df, all_columns=True
    )
    assert names[1] not in prepared_df.columns
    assert rows(prepared_df.select(names[0], "frp")) == [
        (date(2024, 1, 1), 1.0),
        (date(2024, 7, 7), 2.0),
    ]


@pytest.mark.concurrent
def test_second_date_column_in_file_is_kept_as_extra_column(spark, tmp_path):
    (tmp_path / "both.csv").write_text("date,acq_date\nprinted today,2024-01-01\n")
    (tmp_path / "one.csv").write_text("date\n2024-07-07\n")
    df = exports.read_detections(spark, str(tmp_path)).select("acq_date", "date")
    assert rows(df) == [("2024-01-01", "printed today"), ("2024-07-07", None)]


def test_parse_exports_avoids_header_sort_and_splits_lines_once_without_materializing(
    spark, small_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        joins,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    parsed_df, _ = exports.parse_exports(read_table(spark, small_dir, "export_lines"))
    assert plans and not any("Sort" in plan for plan in plans)
    assert physical_plan(parsed_df).count("regexp_extract_all") == 1
    assert all("export_lines" in file for file in parsed_df.inputFiles())


@pytest.mark.concurrent
def test_duplicate_files_only_affect_rejected_line_count(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    run = RunFolder(spark, str(tmp_path))
    expected = rows(prepare_exports(run, lines_df))
    n_rejected = run.read("prepare", "rejected_lines").count()
    assert (
        rows(
            prepare_exports(
                run,
                lines_df.union(lines_df.selectExpr("-file_id", "line_no", "line_text")),
            )
        )
        == expected
    )
    assert run.read_report("prepare")["lines_rejected"] == 2 * n_rejected > 0


@pytest.mark.concurrent
def test_write_csv_round_trips_values_and_overwrites_previous_output(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, None]
    texts = [*filter(None, REMARKS), "nul\0inside", "\r", "\n", "trailing\r", " ", None]
    day = date(1999, 12, 31)
    timestamp = datetime(2024, 10, 6, 2, 30, 0, 1)
    records = [
        (text, numbers[i % 4], day, timestamp, text) for i, text in enumerate(texts)
    ]
    df = create_local_df(
        spark,
        [*records, (None,) * 5],
        "a string, b double, c date, d timestamp_ntz, e string",
    )
    write_csv(df, str(tmp_path / "table"))
    assert rows(write_csv(df, str(tmp_path / "table"))) == rows(df)


@pytest.mark.concurrent
@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    existing_file = tmp_path / "download.csv"
    existing_file.write_text("frp\n1\n")
    for path in (tmp_path, existing_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert existing_file.read_text() == "frp\n1\n"


def test_csv_header_filter_is_pushed_down_and_fields_are_reordered_once(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "one.csv").write_text("a,b,c\n,x,1\nb,a,2\n,,\n")
    (tmp_path / "other.csv").write_text("c,a,b\n3,y,z\n,a,b\n")
    join_calls = spy_on_calls(monkeypatch, csv_tables, "lookup_join")
    df = csv_tables.read_csv_by_name(
        spark, str(tmp_path), {"a": "string", "b": "string", "c": "int"}
    )
    expected = [
        (None, "x", 1),
        ("b", "a", 2),
        (None, None, None),
        ("y", "z", 3),
        ("a", "b", None),
    ]
    assert physical_plan(df).count("raise_error") == 1
    assert "In(_0, [a,b,c])" in physical_plan(join_calls[0][1])
    assert sorted(rows(df), key=str) == sorted(expected, key=str)


def test_csv_files_with_same_column_order_are_read_without_join(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b,c\n,x,1\na,b,c\nb,a,2\n")
    (tmp_path / "other.csv").write_text("a,b,c\n,,\n")
    (tmp_path / "bare.csv").write_text("a,b,c\n")
    df = csv_tables.read_csv_by_name(
        spark, str(tmp_path), {"a": "string", "b": "string", "c": "int"}
    )
    assert "Join" not in physical_plan(df)
    assert rows(df) == [("b", "a", 2), (None, "x", 1), (None, None, None)]


@pytest.fixture
def run_with_copies(spark, tmp_path):
    """Return a run backed by a prepared CSV with seven duplicate rows, and the expected rows with IDs.

    The expected IDs come from applying `with_copy_ids` to the whole table.
    """
    # Synthetic rows for a prepared table.
    records = (
        [(i + 0.5, 1) for i in range(50)]
        + [(2.0, 8)] * 3
        + [(None, 8)] * 2
        + [(0.0, 8), (-0.0, 8), (-0.0, 9)]
    )
    df = create_local_df(spark, records, "frp double, mes int")
    write_csv(df.repartition(3), str(tmp_path / "prepared"))
    run = RunFolder(
        spark, str(tmp_path / "out"), prepared_csv=str(tmp_path / "prepared")
    )
    return run, rows(cleaning.with_copy_ids(df))


def test_prepared_csv_id_assignment_shuffles_only_duplicate_rows(
    run_with_copies, monkeypatch
):
    (run, expected), calls = run_with_copies, spy_on_calls(
        monkeypatch, cleaning, "with_copy_ids"
    )
    assert rows(run.read_prepared()) == expected
    assert [shuffled_df.count() for (shuffled_df,) in calls] == [7]


def test_prepared_csv_ids_are_unchanged_when_duplicates_exceed_broadcast_limit(
    run_with_copies, monkeypatch
):
    monkeypatch.setattr(cleaning, "MAX_BROADCAST_REPEATS", 2)
    run, expected = run_with_copies
    prepared_df = run.read_prepared()
    assert "Broadcast" not in physical_plan(prepared_df)
    assert rows(prepared_df) == expected
