import csv
import math

import numpy as np
import pytest

from emberline.jobs.evaluate import evaluate
from emberline.jobs.explore import CHARTS, collect_chart_metrics, explore
from emberline.jobs.full_run import run_from_files
from emberline.jobs.prepare import prepare_exports, prepare_table
from emberline.jobs.run_folder import RunFolder
from emberline.jobs.train import train
from emberline.models.zones import Zones
from emberline.operators import distributions
from emberline.plans import sql
from emberline.plans.catalog import QUERIES
from emberline.runtime.frames import named
from emberline.sources.tables import read_table
from tests.brute_force import best_inertia, exact_silhouette, sq_distances
from tests.support import assert_same_rows, connect_duckdb, rows


@pytest.mark.concurrent
def test_explore_metrics_match_sql_on_imputed_table(spark, small_dir):
    conn = connect_duckdb(small_dir)
    conn.sql(f"CREATE TABLE filled AS {sql.load_statement('clean_detections')}")
    conn.sql("CREATE OR REPLACE VIEW detections AS SELECT * FROM filled")
    expected = {("map_points", "all", "n"): len(conn.table("filled"))}
    for name in CHARTS.keys() - {"map_points"}:
        chart_rows, key = (
            conn.sql(sql.load_statement(name)).to_arrow_table().to_pylist(),
            CHARTS[name].key,
        )
        for row in [{"n": len(chart_rows)}] if key is None else chart_rows:
            item = "/".join(str(row.pop(column)) for column in key or []) or "all"
            expected |= {
                (name, item, m): value
                for m, value in row.items()
                if not isinstance(value, str | bool)
            }
    metrics = QUERIES["explore_detections"](spark, small_dir).collect()
    assert {row[:3]: row.value for row in metrics} == pytest.approx(expected, rel=1e-9)
    assert len(metrics) == len(expected)


@pytest.mark.concurrent
def test_explore_skips_and_clears_charts_with_missing_columns(
    spark, small_dir, tmp_path
):
    run = RunFolder(spark, str(tmp_path))
    detections_df = read_table(spark, small_dir, "detections")
    prepare_table(run, detections_df.select("brightness"))
    assert explore(run)["brightness_histogram"].count() == 80
    prepare_table(run, detections_df.selectExpr("frp", "acq_date AS date"))
    explore(run)
    assert run.read_report("explore")["skipped"] == [
        "brightness_density",
        "brightness_histogram",
        "correlation_matrix",
        "map_points",
        "monthly_series",
    ]
    assert run.read("explore", "brightness_histogram").isEmpty()


def test_charts_reuse_shared_frequency_table(spark, trained_run, tmp_path, monkeypatch):
    monkeypatch.delattr(distributions, "frequencies")
    (tmp_path / "prepare").symlink_to(trained_run.path("prepare"))
    assert explore(RunFolder(spark, str(tmp_path))).keys() == CHARTS.keys()


@pytest.mark.concurrent
def test_stage_results_match_for_prepared_csv_and_typed_table(
    spark, small_dir, tmp_path
):
    typed_run = RunFolder(spark, str(tmp_path))
    prepared_pdf = prepare_exports(
        typed_run, read_table(spark, small_dir, "export_lines")
    ).toPandas()
    actual = QUERIES["run_from_prepared_csv"](spark, small_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual if row.trained is None],
        collect_chart_metrics(explore(typed_run)).collect(),
    )
    metrics = {row.item: row for row in actual if row.result == "evaluate_models"}
    assert [row.reloaded for row in metrics.values()] == pytest.approx(
        [row.trained for row in metrics.values()]
    )
    assert len(metrics) == 6
    assert (metrics["f1"].value, metrics["inertia"].value) == (
        math.ceil(prepared_pdf.mes.count() / 5),
        len(prepared_pdf),
    )


@pytest.mark.concurrent
def test_prepared_csv_resolves_columns_by_name_and_keeps_duplicates(spark, tmp_path):
    # Synthetic rows for a prepared table.
    first = {
        "frp": "1.5",
        "mes": "8.0",
        "acq_date": "2024-08-01",
        "op. note": 'a,"b"\nc',
        "type": "2",
    }
    second = dict.fromkeys(first, "") | {"op. note": "NA"}

    def write_and_read_csv(folder, *files):
        (tmp_path / folder).mkdir()
        for i, (columns, records) in enumerate(files):
            with (tmp_path / folder / f"{i}.csv").open("w", newline="") as file:
                csv.writer(file).writerows(
                    [
                        columns,
                        *([record.get(name) for name in columns] for record in records),
                    ]
                )
        run = RunFolder(
            spark, str(tmp_path / "out"), prepared_csv=str(tmp_path / folder)
        )
        return run.read_prepared().select("detection_id", *map(named, first))

    single_file_df = write_and_read_csv("whole", (list(first), [first, first, second]))
    assert [dtype for _, dtype in single_file_df.dtypes[1:]] == [
        "double",
        "int",
        "date",
        "string",
        "double",
    ]
    assert single_file_df.select("detection_id").distinct().count() == 3
    assert rows(
        write_and_read_csv(
            "split", (sorted(first), [second, first]), (list(first)[::-1], [first])
        )
    ) == rows(single_file_df)
    with pytest.raises(Exception, match="columns differ"):
        write_and_read_csv(
            "mixed", (list(first), [first]), ([*list(first)[1:], "other"], [first])
        )


@pytest.mark.concurrent
def test_training_summary_matches_saved_models(spark, trained_run):
    summary = trained_run.read("train", "summary").first()
    prepared_pdf = trained_run.read_prepared().toPandas()
    n_complete = prepared_pdf.mes.count()
    assert (summary.n_train + summary.n_test, summary.n_test) == (
        n_complete,
        math.ceil(n_complete / 5),
    )
    assert min(summary.accuracy, summary.precision, summary.recall, summary.f1) >= 0.95

    zone_model = Zones.load(spark, trained_run.model("zones"))
    points = prepared_pdf[zone_model.features].to_numpy()
    distances = sq_distances(points, np.array(list(zone_model.centres.values())))
    assert (summary.k, summary.n_points) == (3, len(points))
    assert summary.inertia == pytest.approx(distances.min(axis=1).sum())
    assert summary.inertia <= 1.02 * best_inertia(points, 3)
    assert summary.silhouette == pytest.approx(
        exact_silhouette(points, distances.argmin(axis=1)), abs=0.005
    )

    row_counts = {
        "confusion_matrix": 9,
        "classification_report": 6,
        "feature_importance": 11,
        "elbow_curve": 7,
    }
    assert {
        name: trained_run.read("train", name).count() for name in row_counts
    } == row_counts
    assert trained_run.read("train", "zone_map_points").count() == len(points)


@pytest.mark.concurrent
def test_training_is_deterministic(spark, small_dir, trained_run):
    retrained_summary = QUERIES["train_models"](spark, small_dir).first()
    assert tuple(retrained_summary) == pytest.approx(
        tuple(trained_run.read("train", "summary").first()), rel=1e-9
    )


@pytest.mark.concurrent
def test_evaluation_reproduces_training_metrics(spark, small_dir):
    metrics = QUERIES["evaluate_models"](spark, small_dir).collect()
    assert [row.reloaded for row in metrics] == pytest.approx(
        [row.trained for row in metrics], rel=1e-9
    )
    assert {row.metric: row.meets_bar for row in metrics} == {
        "accuracy": True,
        "precision": True,
        "recall": True,
        "f1": True,
        "inertia": None,
        "silhouette": None,
    }


@pytest.mark.concurrent
def test_evaluation_requires_only_models_and_prepared_rows_in_any_order(
    spark, trained_run, tmp_path
):
    run = RunFolder(spark, str(tmp_path))
    run.write(
        "prepare",
        "detections",
        trained_run.read_prepared().orderBy("frp").repartition(7),
    )
    with pytest.raises(FileNotFoundError, match="No saved forest"):
        evaluate(run)
    (tmp_path / "models").symlink_to(trained_run.path("models"))
    train_summary = trained_run.read("train", "summary").first()
    metrics = {row.metric: row.reloaded for row in evaluate(run).collect()}
    assert metrics == pytest.approx(
        {metric: train_summary[metric] for metric in metrics}, rel=1e-9
    )
    row_counts = {
        "classification_report": 6,
        "metric_scorecard": 4,
        "zone_summary": 3,
        "insight": 1,
        "dashboard": 11,
    }
    assert {
        name: run.read("evaluate", name).count() for name in row_counts
    } == row_counts


@pytest.mark.concurrent
def test_training_fails_and_saves_no_models_without_risk_level(
    spark, small_dir, tmp_path
):
    run = RunFolder(spark, str(tmp_path))
    prepare_table(
        run, read_table(spark, small_dir, "detections").drop("brightness", "frp")
    )
    with pytest.raises(ValueError, match="nivel_risco"):
        train(run)
    assert [path.name for path in (tmp_path / "models").iterdir()] == ["preparation"]


@pytest.mark.concurrent
def test_resumed_run_matches_uninterrupted_run(spark, small_dir, tmp_path):
    lines_pdf = (
        read_table(spark, small_dir, "export_lines").toPandas().sort_values("line_no")
    )
    for file_id, lines in lines_pdf.groupby("file_id").line_text:
        (tmp_path / f"{file_id}.csv").write_text("\n".join(lines), encoding="utf-8")
    run = RunFolder(spark, str(tmp_path / "out"))

    # Create a file at a chart's output path so that the run fails in the explore stage.
    conflicting_file = tmp_path / "out" / "explore" / "map_points"
    conflicting_file.parent.mkdir(parents=True)
    conflicting_file.touch()
    with pytest.raises(FileExistsError):
        run_from_files(spark, [f"{tmp_path}/*.csv"], run.root, all_columns=False)
    assert list(run.finished_stages()) == ["prepare"]
    conflicting_file.unlink()
    resumed = run_from_files(
        spark, [f"{tmp_path}/never-read.csv"], run.root, resume=True
    ).first()
    assert list(run.read_report("run")["stage_seconds"]) == [
        "prepare",
        "explore",
        "train",
        "evaluate",
    ]

    expected = QUERIES["run_all_stages"](spark, small_dir).first().asDict()
    assert_same_rows([[resumed[name] for name in expected]], [expected.values()])
    assert expected["total"] == len(
        connect_duckdb(small_dir).sql(sql.load_statement("prepare_export_files")).df()
    )


@pytest.mark.concurrent
def test_rerunning_stage_invalidates_downstream_stages(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    for name in ("prepare", "explore", "train", "evaluate"):
        with run.stage(name):
            pass
    with pytest.raises(InterruptedError), run.stage("train"):
        raise InterruptedError
    assert list(run.finished_stages()) == ["prepare", "explore"]


@pytest.mark.concurrent
def test_all_stages_handle_missing_brightness_column(spark, medium_dir):
    result = QUERIES["run_all_without_brightness"](spark, medium_dir).first()
    prepared_pdf = (
        connect_duckdb(medium_dir)
        .sql(sql.load_statement("prepare_without_brightness"))
        .df()
    )
    assert (result.total, result.n_test) == (
        len(prepared_pdf),
        math.ceil(prepared_pdf.mes.count() / 5),
    )
    assert result.pct_high == pytest.approx(
        100 * (prepared_pdf.nivel_risco == "Alto").mean()
    )
    assert result.skipped == [
        "brightness_density",
        "brightness_histogram",
        "monthly_series",
    ]
    assert result.forest_features == [
        "frp",
        "confidence",
        "track",
        "mes",
        "estacao_enc",
        "daynight_enc",
    ]
    assert result.cluster_features == ["latitude", "longitude", "frp"]
    assert result.accuracy >= 0.95 and result.top_feature == "frp"
