"""Batch processing of the feed: upserts, incremental counts, preprocessing, scoring and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.archive import DetectionArchive
from emberline.jobs.monthly_risk import MonthlyRiskCounts
from emberline.jobs.score import prepare_feed, score_feed
from emberline.jobs.train import train_forest, train_zones
from emberline.models.forest import classifier_input
from emberline.models.preparation import FittedPreprocessor
from emberline.operators.drift import drift_report
from emberline.operators.versions import VERSION_COLUMNS, get_latest_deliveries
from emberline.plans import inputs
from emberline.runtime.parallel import run_concurrently
from emberline.runtime.scratch import new_scratch_path
from emberline.schema import DETECTION_COLUMNS, ID_COLUMN, SCALED_COLUMNS
from emberline.sources.tables import read_table


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected detections into the stored archive and return the result."""
    archive = DetectionArchive(spark, new_scratch_path(spark, "archive"))
    archive.create(read_table(spark, data_dir, "detections"))
    archive.merge(read_table(spark, data_dir, "detection_feed"))
    return archive.read().drop("received_at")


def refresh_monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly risk counts before and after applying the feed, with retractions and additions."""
    archive_df = read_table(spark, data_dir, "detections")
    monthly_counts = MonthlyRiskCounts(spark, new_scratch_path(spark, "monthly_risk"))
    monthly_counts.create(archive_df)
    monthly_counts.apply(read_table(spark, data_dir, "detection_feed"), archive_df)
    return monthly_counts.read()


def prepare_feed_with_archive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the feed with the saved imputation values, label encodings and scaling ranges fitted on the archive."""
    run = inputs.create_run_folder(spark)
    FittedPreprocessor.fit(inputs.detections(spark, data_dir, *DETECTION_COLUMNS)).save(
        run.model("preparation")
    )
    return prepare_feed(run, read_table(spark, data_dir, "detection_feed"))


def score_feed_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk level and zone of each feed detection using saved models trained on the archive."""
    run = inputs.create_prepared_run(spark, data_dir)
    prepared_df = run.read_prepared()
    run_concurrently(
        spark,
        [
            lambda: train_forest(run, classifier_input(prepared_df)),
            lambda: train_zones(run, prepared_df),
        ],
    )
    return score_feed(run, read_table(spark, data_dir, "detection_feed"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift between the archive and the feed to show when scaling ranges and models need refitting."""
    feed_df = read_table(spark, data_dir, "detection_feed").select(
        ID_COLUMN, *VERSION_COLUMNS, *SCALED_COLUMNS
    )
    return drift_report(
        inputs.detections(spark, data_dir, *SCALED_COLUMNS),
        get_latest_deliveries(feed_df),
    )
