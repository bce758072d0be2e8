"""Descriptive statistics of the deduplicated raw archive. Nulls are not imputed unless stated."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import counts, distributions, reports
from emberline.operators.cleaning import impute, profile_columns
from emberline.operators.features import derive_features
from emberline.operators.metrics import weighted_metrics
from emberline.plans import inputs
from emberline.runtime.scratch import checkpoint
from emberline.schema import SENSOR_READINGS, SUMMARY_READINGS


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the four main readings."""
    return distributions.summary_stats(
        inputs.detections(spark, data_dir, *SUMMARY_READINGS)
    )


def brightness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a brightness histogram with counts and densities for 80 equal-width bins."""
    return distributions.histogram(inputs.detections(spark, data_dir, "brightness"))


def brightness_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all brightness readings, evaluated at 300 points."""
    return distributions.kernel_density(
        inputs.detections(spark, data_dir, "brightness")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the six numeric readings."""
    return distributions.correlation_matrix(
        inputs.detections(spark, data_dir, *SENSOR_READINGS)
    )


def frp_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of fire radiative power (FRP) for each risk level."""
    return distributions.box_stats(
        inputs.load_with_features(spark, data_dir, "brightness", "frp")
    )


def frp_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detections whose FRP is an outlier within their risk level."""
    return distributions.box_outliers(
        inputs.load_with_features(spark, data_dir, "brightness", "frp")
    )


def frp_upper_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 97th percentile of FRP, used as the upper axis limit in charts."""
    return distributions.upper_quantile(inputs.detections(spark, data_dir, "frp"))


def counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by month of the year and flag the peak."""
    return counts.counts_by_month(inputs.load_labels(spark, data_dir, "acq_date"))


def counts_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by Southern Hemisphere season and flag the peak."""
    return counts.counts_by_season(inputs.load_labels(spark, data_dir, "acq_date"))


def counts_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by risk level, with each level's share of the total."""
    return counts.counts_by_risk(inputs.load_labels(spark, data_dir, "brightness"))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly time series of detection counts with the peak flagged."""
    return counts.monthly_series(inputs.load_labels(spark, data_dir, "acq_date"))


def monthly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fire activity and the high-risk share by month to identify peak months."""
    return counts.monthly_risk_profile(
        inputs.load_labels(spark, data_dir, "acq_date", "brightness")
    )


def season_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate season and risk level to show when each level is most frequent."""
    return counts.season_risk_table(
        inputs.load_with_features(spark, data_dir, "acq_date", "brightness", "frp")
    )


def weekday_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detection counts and intensity by weekday and time of day, with subtotals."""
    detections_df = inputs.load_with_features(
        spark, data_dir, "acq_date", "acq_time", "brightness", "frp"
    )
    return counts.weekday_period_profile(detections_df)


def risk_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the FRP-based fallback risk rule and the brightness rule."""
    return counts.risk_rule_agreement(
        inputs.detections(spark, data_dir, "brightness", "frp")
    )


def insight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's total count, peak month, peak season and high-risk share after imputing nulls."""
    columns = "acq_date", "brightness"
    counts_df = checkpoint(
        inputs.detections(spark, data_dir, *columns).groupBy(*columns).count()
    )
    return reports.insight_summary(
        derive_features(impute(counts_df, profile_columns(counts_df, "count"))), "count"
    )


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine counts by risk level, triage call metrics and counts by season into one table."""
    metrics_df = weighted_metrics(inputs.load_triage_calls(spark, data_dir))
    return reports.dashboard(
        inputs.load_labels(spark, data_dir, "acq_date", "brightness"), metrics_df
    )
