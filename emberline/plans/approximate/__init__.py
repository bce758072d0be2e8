"""Approximate queries based on sketches. Queries on the archive read its rows as is, without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.operators import sketches
from emberline.operators.cleaning import deduplicate
from emberline.operators.features import (
    add_calendar_features,
    classify_risk,
    parse_dates,
)
from emberline.schema import ID_COLUMN
from emberline.sources.tables import read_with_inferred_schema, read_table


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles, risk thresholds and axis limits for six sensor columns, within 0.025% rank error."""
    return sketches.approx_quantiles(read_table(spark, data_dir, "detections"))


def approx_risk_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the risk of each distinct detection that lacks brightness, using estimated power quantiles."""
    power_df = deduplicate(
        read_with_inferred_schema(spark, data_dir, "power_detections").select(
            ID_COLUMN, "frp"
        )
    )
    thresholds = sketches.approx_power_thresholds(power_df)
    threshold_columns = {
        name: lit(threshold).cast("double")
        for name, threshold in zip(("q33", "q66"), thresholds)
    }
    return classify_risk(power_df.withColumns(threshold_columns), thresholds)


def approx_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fire extent and 97th-percentile power per month, per year and overall."""
    return sketches.approx_period_profile(
        add_calendar_features(parse_dates(read_table(spark, data_dir, "detections")))
    )


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small cells with at least 0.1% of all detections, which indicate very large fires or fixed heat sources."""
    return sketches.approx_hot_cells(read_table(spark, data_dir, "detections"))
