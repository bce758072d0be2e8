"""Evaluation of the risk levels called by dispatch desks against those confirmed by crews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.calendar import month_start
from emberline.operators import metrics
from emberline.operators.versions import get_confirmed_levels
from emberline.plans import inputs
from emberline.schema import HIGH, ID_COLUMN
from emberline.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of called versus confirmed levels, including every pair of classes."""
    return metrics.confusion_matrix(inputs.load_triage_calls(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for triage calls, plus accuracy and averages."""
    return metrics.classification_report(inputs.load_triage_calls(spark, data_dir))


def metric_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the accuracy and weighted metrics of triage calls against the 0.8 threshold."""
    return metrics.metric_scorecard(
        metrics.weighted_metrics(inputs.load_triage_calls(spark, data_dir))
    )


def metrics_by_caller_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted classification metrics by dispatch desk and month."""
    calls_df = inputs.load_triage_calls(
        spark, data_dir, "caller", month_start(col("called_at")).alias("month_start")
    )
    return metrics.weighted_metrics(calls_df, by=["caller", "month_start"])


def high_risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every possible brightness threshold as a classifier of crew-confirmed high-risk fires."""
    # Deduplicate on the join key alone so the join can reuse the partitioning.
    readings_df = (
        read_table(spark, data_dir, "detections")
        .select(ID_COLUMN, "brightness")
        .dropDuplicates([ID_COLUMN])
    )
    confirmed_df = readings_df.join(
        get_confirmed_levels(read_table(spark, data_dir, "triage_calls")), ID_COLUMN
    )
    return metrics.threshold_sweep(
        confirmed_df, "brightness", col("confirmed_level") == HIGH
    )
