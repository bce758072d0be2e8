"""Threshold rules that map a sensor reading to a risk level."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from emberline.schema import BRIGHTNESS_THRESHOLDS, HIGH, LOW, MEDIUM

RiskThresholds = tuple[float | None, float | None]


def risk_level(reading: Column, cuts: RiskThresholds = BRIGHTNESS_THRESHOLDS) -> Column:
    """Classify a reading using the inclusive ``(medium, high)`` thresholds. Lower readings and nulls are low risk."""
    medium_threshold, high_threshold = cuts
    return (
        when(reading >= high_threshold, HIGH)
        .when(reading >= medium_threshold, MEDIUM)
        .otherwise(LOW)
    )


def is_high_risk(brightness_col: str = "brightness") -> Column:
    """Check whether brightness is at or above the high-risk threshold. False for null."""
    return coalesce(col(brightness_col) >= BRIGHTNESS_THRESHOLDS[1], lit(False))
