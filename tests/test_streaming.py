"""Check that streaming results match batch results regardless of arrival order, batch size and restarts."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberline.models.forest import RiskForest
from emberline.models.preparation import FittedPreprocessor
from emberline.models.zones import Zones
from emberline.plans import inputs, sql
from emberline.plans.catalog import QUERIES
from emberline.sources.tables import SCHEMAS, read_table
from emberline.streaming import activity, centres, deliveries, detections, zones
from emberline.streaming.feed import read_feed, deduplicate_within_batches
from tests.awkward_tables import write_rows
from tests.support import assert_matches_sql, connect_duckdb, rows

pytestmark = pytest.mark.concurrent

JOBS = {
    "stream_ingest_feed": (deliveries.ingest, None),
    "stream_latest_detections": (detections.latest_detections, None),
    "stream_high_risk_alerts": (detections.high_risk_alerts, None),
    "stream_hourly_risk_counts": (activity.hourly_risk_counts, None),
    "stream_cell_episodes": (activity.cell_episodes, None),
    "stream_area_activity": (
        activity.area_activity,
        lambda spark, data_dir: read_table(spark, data_dir, "watch_areas"),
    ),
    "stream_zone_totals": (zones.zone_totals, inputs.given_zones),
}


def crash_before_commit(table):
    """Write one micro-batch and fail before Spark commits it, forcing a replay on restart."""

    def store_and_fail(batch_df, batch_id):
        table.store(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(table, store=store_and_fail).catch_up()


def run_with_failures(spark, job, data_dir, tmp_path, *job_args):
    """Run the job on three overlapping, out-of-order feed files, crashing while processing the second."""
    feed = pq.read_table(f"{data_dir}/detection_feed.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def restart():
        return job(
            read_feed(spark, str(input_dir), files_per_batch=1),
            str(tmp_path / "out"),
            *job_args,
        )

    pq.write_table(feed.slice(250), input_dir / "first.parquet")
    restart().catch_up()
    pq.write_table(feed.slice(0, 200), input_dir / "second.parquet")
    crash_before_commit(restart())
    pq.write_table(feed.slice(150, 150), input_dir / "overlapping.parquet")
    return restart().catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_results_are_invariant_to_arrival_order_batching_and_crashes(
    spark, awkward_dir, tmp_path, name
):
    job, load_job_arg = JOBS[name]
    result_df = run_with_failures(
        spark,
        job,
        awkward_dir,
        tmp_path,
        *([load_job_arg(spark, awkward_dir)] if load_job_arg else []),
    )
    assert_matches_sql(
        result_df.select(
            connect_duckdb(awkward_dir).sql(sql.load_statement(name)).columns
        ),
        name,
        awkward_dir,
    )


def test_streamed_scores_equal_batch_scores(spark, awkward_dir, trained_run, tmp_path):
    streamed_df = run_with_failures(
        spark, deliveries.score_risk, awkward_dir, tmp_path, trained_run
    )
    preprocessor = FittedPreprocessor.load(spark, trained_run.model("preparation"))
    prepared_df = preprocessor.transform(
        read_table(spark, awkward_dir, "detection_feed").distinct()
    )
    forest = RiskForest.load(spark, trained_run.model("forest"))
    assert rows(streamed_df) == rows(
        forest.predict(prepared_df).select(streamed_df.columns)
    )


def test_streamed_scores_agree_with_rule_based_labels(spark, small_dir):
    scored_pdf = QUERIES["stream_score_risk"](spark, small_dir).toPandas()
    assert (
        len(scored_pdf)
        == read_table(spark, small_dir, "detection_feed").distinct().count()
    )
    assert scored_pdf.scorable.equals(scored_pdf.prediction.notna())
    assert (scored_pdf.prediction == scored_pdf.nivel_risco)[
        scored_pdf.scorable
    ].mean() >= 0.95


def test_hot_key_is_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS delivery_id"
    )
    assert deduplicate_within_batches(skewed_df).count() == 6000 + 3


def test_late_delivery_merges_two_episodes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_deliveries(*days):
        common_fields = {"latitude": -9.0, "longitude": -54.0, "acq_time": 1200}
        records = [
            {"delivery_id": day, "acq_date": f"2024-10-0{day}", **common_fields}
            for day in days
        ]
        write_rows(input_dir / f"{days[0]}.parquet", SCHEMAS["detection_feed"], records)
        episodes_df = activity.cell_episodes(
            read_feed(spark, str(input_dir)), str(tmp_path / "out")
        ).catch_up()
        return rows(
            episodes_df.selectExpr("day(first_seen)", "day(last_seen)", "n_deliveries")
        )

    assert process_deliveries(1, 3, 7) == [(1, 1, 1), (3, 3, 1), (7, 7, 1)]
    assert process_deliveries(2) == [(1, 3, 3), (7, 7, 1)]


def test_centres_update_incrementally_with_half_life_decay(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_delivery(delivery_id, day_offset, frp):
        record = {
            "delivery_id": delivery_id,
            "received_at": datetime(2024, 10, 1) + timedelta(day_offset),
            "frp": frp,
        }
        write_rows(
            input_dir / f"{delivery_id}.parquet",
            SCHEMAS["detection_feed"],
            [record, record],
        )
        initial_model = Zones(["frp"], {1: [10.0], 2: [1000.0]})
        return centres.adaptive_centres(
            read_feed(spark, str(input_dir)),
            str(tmp_path / "out"),
            initial_model,
            7,
            start_weight=1,
        )

    assert rows(add_delivery(1, 0, 20.0).catch_up()) == [
        (1, 15.0, 2.0, 1, 5.0),
        (2, 1000.0, 1.0, 0, 0.0),
    ]
    crash_before_commit(add_delivery(2, 7, 45.0))
    assert rows(add_delivery(3, 0, 80.0).catch_up()) == [
        (1, 40.0, 2.5, 3, 30.0),
        (2, 1000.0, 0.5, 0, 0.0),
    ]


def test_adapted_centres_have_lower_inertia_than_initial_centres(spark, small_dir):
    initial_model = inputs.given_zones(spark, small_dir)
    adapted_df = QUERIES["stream_adapt_zone_centres"](spark, small_dir)
    points_df = (
        read_table(spark, small_dir, "detection_feed")
        .distinct()
        .dropna(subset=initial_model.features)
    )
    before, after = (
        model.assign(points_df).toPandas().sq_distance
        for model in (initial_model, Zones.from_table(adapted_df))
    )
    assert after.sum() < before.sum()
    assert adapted_df.groupBy().sum("n_deliveries").first()[0] == points_df.count()
