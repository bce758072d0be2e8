"""Queries that run a streaming job over all available feed data and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.train import train_forest
from emberline.models.forest import classifier_input
from emberline.plans import inputs
from emberline.runtime.scratch import new_scratch_path
from emberline.schema import ID_COLUMN
from emberline.sources.tables import read_table, table_path
from emberline.streaming import activity, centres, deliveries, detections, zones
from emberline.streaming.feed import DELIVERY_ID_COLUMN, read_feed


def _init_feed_and_folder(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_feed(spark, table_path(data_dir, "detection_feed")), new_scratch_path(
        spark, "stream"
    )


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery exactly once, marked as ok, late, or quarantined for an invalid time or position."""
    ingested_df = deliveries.ingest(*_init_feed_and_folder(spark, data_dir)).catch_up()
    return ingested_df.select(
        DELIVERY_ID_COLUMN, ID_COLUMN, "received_at", "acquired_at", "status"
    )


def stream_score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery on arrival with a random forest trained on the archive."""
    run = inputs.create_prepared_run(spark, data_dir)
    train_forest(run, classifier_input(run.read_prepared()))
    return deliveries.score_risk(
        *_init_feed_and_folder(spark, data_dir), run
    ).catch_up()


def stream_latest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each detection, handling out-of-order corrections."""
    return detections.latest_detections(
        *_init_feed_and_folder(spark, data_dir)
    ).catch_up()


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per high-risk detection and retract it if a correction lowers the risk."""
    return detections.high_risk_alerts(
        *_init_feed_and_folder(spark, data_dir)
    ).catch_up()


def stream_hourly_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count by acquisition hour and risk level, assigning late deliveries to their event-time hour."""
    return activity.hourly_risk_counts(
        *_init_feed_and_folder(spark, data_dir)
    ).catch_up()


def stream_area_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming reports for each watch area over a sliding 24-hour window."""
    areas_df = read_table(spark, data_dir, "watch_areas")
    return activity.area_activity(
        *_init_feed_and_folder(spark, data_dir), areas_df
    ).catch_up()


def stream_cell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each small grid cell's activity into fire episodes that end after a day of inactivity."""
    return activity.cell_episodes(*_init_feed_and_folder(spark, data_dir)).catch_up()


def stream_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per predefined zone, reassigning a detection when a correction changes its zone."""
    return zones.zone_totals(
        *_init_feed_and_folder(spark, data_dir), inputs.given_zones(spark, data_dir)
    ).catch_up()


def stream_adapt_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the predefined centroids from the feed, weighting recent deliveries most heavily."""
    initial_zones = inputs.given_zones(spark, data_dir)
    return centres.adaptive_centres(
        *_init_feed_and_folder(spark, data_dir), initial_zones
    ).catch_up()
