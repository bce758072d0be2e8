"""Streaming jobs that validate or score deliveries and write each one exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from emberline.functions.calendar import parse_acquisition_time, hours_interval
from emberline.functions.geo import has_valid_coordinates
from emberline.jobs.run_folder import RunFolder
from emberline.models.forest import RiskForest
from emberline.models.preparation import FittedPreprocessor
from emberline.schema import ID_COLUMN, RISK_COLUMN
from emberline.sources.updatable import BatchTable
from emberline.streaming.feed import DELIVERY_ID_COLUMN, deduplicate_deliveries
from emberline.streaming.live_table import LiveTable

SCORE_SCHEMA = f"{DELIVERY_ID_COLUMN} bigint, {ID_COLUMN} bigint, {RISK_COLUMN} string, scorable boolean, prediction string"


def ingest(feed: DataFrame, folder: str, late_after_hours: int = 24) -> LiveTable:
    """Validate deliveries and append them, with ``acquired_at`` and ``status``, to ``accepted`` or ``quarantine``.

    Rows with an invalid timestamp or coordinates are quarantined. Late deliveries are accepted and flagged as late.
    """
    status = (
        when(isnull("acquired_at"), "bad_time")
        .when(~has_valid_coordinates(), "bad_position")
        .when(
            col("received_at") > col("acquired_at") + hours_interval(late_after_hours),
            "late",
        )
        .otherwise("ok")
    )
    acquired_at = parse_acquisition_time(col("acq_date"), col("acq_time"))
    validated = (
        deduplicate_deliveries(feed)
        .withColumn("acquired_at", acquired_at)
        .withColumn("status", status)
    )
    accepted = BatchTable(feed.sparkSession, f"{folder}/accepted", validated.schema)
    quarantine = BatchTable(feed.sparkSession, f"{folder}/quarantine", validated.schema)
    is_valid = col("status").isin("ok", "late")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted.append(batch_df.filter(is_valid), batch_id)
        quarantine.append(batch_df.filter(~is_valid), batch_id)

    return LiveTable(
        folder, validated, write_batch, lambda: accepted.read().union(quarantine.read())
    )


def score_risk(feed: DataFrame, folder: str, trained: RunFolder) -> LiveTable:
    """Append each delivery's rule-based risk level and the prediction of the random forest saved in ``trained``."""
    spark = feed.sparkSession
    preprocessor = FittedPreprocessor.load(spark, trained.model("preparation"))
    forest = RiskForest.load(spark, trained.model("forest"))
    scores = BatchTable(spark, f"{folder}/scores", SCORE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = forest.predict(preprocessor.transform(batch_df))
        scores.append(
            scored.select(
                DELIVERY_ID_COLUMN, ID_COLUMN, RISK_COLUMN, "scorable", "prediction"
            ),
            batch_id,
        )

    return LiveTable(folder, deduplicate_deliveries(feed), write_batch, scores.read)
