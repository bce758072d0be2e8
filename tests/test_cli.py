import pytest

from emberline.cli import main
from emberline.jobs.archive import DetectionArchive
from emberline.jobs.run_folder import RunFolder
from tests.support import assert_matches_sql


def test_query_command_writes_and_prints_result(spark, small_dir, tmp_path, capsys):
    main(["query", "counts_by_risk", "--data", small_dir, "--output", str(tmp_path)])
    assert "Médio" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "counts_by_risk")),
        "counts_by_risk",
        small_dir,
    )


@pytest.mark.concurrent
def test_stages_can_run_individually(spark, small_dir, tmp_path):
    main(
        [
            "prepare",
            f"{small_dir}/detections.parquet",
            "--format",
            "parquet",
            "--output",
            str(tmp_path),
        ]
    )
    main(["explore", "--output", str(tmp_path)])
    assert len(list(tmp_path.glob("explore/*/_SUCCESS"))) == 11


@pytest.mark.concurrent
def test_runs_end_to_end_with_custom_date_format_and_explores_prepared_csv(
    spark, tmp_path
):
    # Synthetic detections, most of them in August.
    lines = [
        f"2024/{8 if n % 3 else 2:02}/{1 + n % 28:02},{300 + n % 90},{n}"
        for n in range(300)
    ]
    (tmp_path / "in.csv").write_text("\n".join(["acq_date,brightness,frp", *lines]))
    run = RunFolder(spark, str(tmp_path / "out"))
    main(
        [
            "run",
            str(tmp_path / "in.csv"),
            "--date-format",
            "yyyy/MM/dd",
            "--output",
            run.root,
        ]
    )
    insight = run.read("evaluate", "insight").first()
    assert (insight.peak_month, insight.peak_month_n, insight.peak_season) == (
        "Agosto",
        200,
        "Inverno",
    )
    main(
        [
            "explore",
            "--prepared-csv",
            run.path("prepare", "detections_csv"),
            "--output",
            str(tmp_path / "again"),
        ]
    )
    assert len(list(tmp_path.glob("again/explore/*/_SUCCESS"))) == 10


@pytest.mark.concurrent
def test_score_command_writes_one_row_per_detection(spark, small_dir, trained_run):
    feed_path = f"{small_dir}/detection_feed.parquet"
    main(["score", "--feed", feed_path, "--output", trained_run.root])
    n_detections = (
        spark.read.parquet(feed_path).select("detection_id").distinct().count()
    )
    assert trained_run.read("score", "detections").count() == n_detections


@pytest.mark.concurrent
def test_merge_command_upserts_feed_into_archive(spark, small_dir, tmp_path):
    input_args = [
        "--archive",
        f"{small_dir}/detections.parquet",
        "--feed",
        f"{small_dir}/detection_feed.parquet",
    ]
    main(["merge", *input_args, "--output", str(tmp_path)])
    archive_df = (
        DetectionArchive(spark, str(tmp_path / "archive")).read().drop("received_at")
    )
    assert_matches_sql(archive_df, "merge_feed_into_archive", small_dir)


@pytest.mark.concurrent
def test_stream_command_requires_centres_and_processes_available_data(
    spark, small_dir, tmp_path
):
    command = [
        "stream",
        "zone-totals",
        "--feed",
        f"{small_dir}/detection_feed.parquet",
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="--centres"):
        main(command)
    main([*command, "--centres", f"{small_dir}/zone_centres.parquet"])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "totals")), "stream_zone_totals", small_dir
    )
