"""Geospatial analysis of detections by grid cell, watch area and fire event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.calendar import parse_date, parse_moment
from emberline.functions.risk import risk_level
from emberline.models import forecast
from emberline.operators import areas, events, grids
from emberline.operators.cleaning import deduplicate
from emberline.operators.matching import match_nearest
from emberline.plans import inputs
from emberline.schema import ID_COLUMN, RISK_COLUMN
from emberline.sources.tables import read_with_inferred_schema, read_table

_COORDINATE_COLUMNS = ("latitude", "longitude")


def grid_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all detections into counts and intensity per grid cell at three zoom levels."""
    return grids.heat_map(
        inputs.detections(spark, data_dir, *_COORDINATE_COLUMNS, "brightness", "frp")
    )


def critical_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each one-degree cell's fire season: the three consecutive months with the most detections."""
    return grids.critical_months(
        inputs.load_with_features(spark, data_dir, *_COORDINATE_COLUMNS, "acq_date")
    )


def persistent_heat_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with steady year-round activity, so industrial sites can be excluded from fire counts and alerts."""
    return grids.persistent_heat_sources(
        inputs.load_with_features(spark, data_dir, *_COORDINATE_COLUMNS, "acq_date")
    )


def priority_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten half-degree cells by high-risk count, with a month-over-month comparison."""
    return grids.priority_cells(
        inputs.load_with_features(
            spark, data_dir, *_COORDINATE_COLUMNS, "acq_date", "brightness"
        )
    )


def forecast_cell_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each one-degree cell's weekly probability of a high-risk fire in the latest year from its history."""
    return forecast.forecast_cell_risk(
        inputs.load_with_features(
            spark, data_dir, *_COORDINATE_COLUMNS, "acq_date", "brightness"
        )
    )


def match_sensor_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each second-sensor detection to the nearest same-day archive detection within 5 km and its risk level."""
    sensor_df = read_with_inferred_schema(spark, data_dir, "power_detections").select(
        ID_COLUMN,
        parse_moment(col("datetime")).cast("date").alias("day"),
        *_COORDINATE_COLUMNS
    )
    archive_df = read_table(spark, data_dir, "detections").select(
        ID_COLUMN,
        parse_date(col("acq_date")).alias("day"),
        *_COORDINATE_COLUMNS,
        risk_level(col("brightness")).alias(RISK_COLUMN)
    )
    return match_nearest(deduplicate(sensor_df), archive_df)


def area_month_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by watch area, month and risk level, with a year-over-year comparison."""
    detections_df = inputs.load_with_features(
        spark, data_dir, *_COORDINATE_COLUMNS, "acq_date", "brightness", "frp"
    )
    return areas.area_month_risk(
        detections_df, read_table(spark, data_dir, "watch_areas")
    )


def fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group detections adjacent in space and time into fire events, with their duration, extent and FRP."""
    return events.fire_events(
        inputs.load_with_features(
            spark, data_dir, *_COORDINATE_COLUMNS, "acq_date", "brightness", "frp"
        )
    )
