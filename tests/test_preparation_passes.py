"""Check that the prepare stage computes each intermediate DataFrame once and still reports accurate row counts."""

import io
from contextlib import redirect_stdout

import pytest

from emberline.jobs.prepare import prepare_table
from emberline.jobs.run_folder import RunFolder
from emberline.operators import cleaning
from emberline.sources.tables import read_table

DATE_FORMATS = ["dd/MM/yyyy"]


def reads_materialized_cache(df):
    """Return whether the plan reads a fully materialized cache, since Spark only reports its row count then."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.select("*").explain("cost")
    return "rowCount" in next(
        line
        for line in explain_output.getvalue().splitlines()
        if "InMemoryRelation" in line
    )


@pytest.mark.parametrize("step", ["frequencies", "exact_quantiles"])
def test_shared_cache_is_materialized_before_downstream_scans(
    spark, awkward_dir, tmp_path, monkeypatch, step
):
    original_step = getattr(cleaning, step)
    materialized_flags = []

    def step_spy(df, *args, **kwargs):
        materialized_flags.append(reads_materialized_cache(df))
        return original_step(df, *args, **kwargs)

    monkeypatch.setattr(cleaning, step, step_spy)
    prepare_table(
        RunFolder(spark, str(tmp_path)),
        read_table(spark, awkward_dir, "detections"),
        DATE_FORMATS,
    )
    assert materialized_flags and all(materialized_flags)


@pytest.mark.concurrent
@pytest.mark.parametrize("kind", ["awkward", "hollow", "empty"])
def test_report_row_counts_handle_duplicates_nulls_and_empty_input(
    spark, folders, tmp_path, kind
):
    run = RunFolder(spark, str(tmp_path))
    detections_df = read_table(spark, folders[kind], "detections")
    prepared_df = prepare_table(run, detections_df.union(detections_df), DATE_FORMATS)
    report = run.read_report("prepare")
    assert report["rows_read"] == 2 * detections_df.count()
    assert (
        report["rows_written"]
        == prepared_df.count()
        == detections_df.distinct().count()
    )
