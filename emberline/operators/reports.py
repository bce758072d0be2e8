"""Summary statistics and dashboard data. Each scans the detections once, in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    lit,
    struct,
    try_element_at,
)

from emberline.functions.arithmetic import argmax_position, percent
from emberline.operators.counts import count_where, count_per_label
from emberline.operators.metrics import METRICS
from emberline.schema import (
    HIGH,
    MONTH_NAMES,
    MONTHS,
    RISK_COLUMN,
    RISK_LEVELS,
    SEASONS,
)


def _column_or_null(df: DataFrame, name: str) -> Column:
    return col(name) if name in df.columns else lit(None)


def _peak_columns(counts_column: str, labels: Sequence[str], name: str) -> list[Column]:
    peak_label = coalesce(
        try_element_at(lit(list(labels)), argmax_position(counts_column)), lit("N/A")
    )
    return [peak_label.alias(name), array_max(counts_column).alias(f"{name}_n")]


def insight_summary(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with the total, the peak month and season with their counts, and the high-risk percentage.

    A peak is 'N/A' if it has no rows or its column is missing. ``weight`` names a column holding the number of
    detections each row represents.
    """
    totals = df.agg(
        count_where(lit(True), weight).alias("total"),
        count_per_label(_column_or_null(df, "mes"), MONTHS, weight).alias("months"),
        count_per_label(_column_or_null(df, "estacao"), SEASONS, weight).alias(
            "seasons"
        ),
        count_where(_column_or_null(df, RISK_COLUMN) == HIGH, weight).alias("n_high"),
    )
    return totals.select(
        "total",
        *_peak_columns("months", MONTH_NAMES, "peak_month"),
        *_peak_columns("seasons", SEASONS, "peak_season"),
        "n_high",
        percent("n_high", "total").alias("pct_high"),
    )


def _panel_struct(name: str, labels: Sequence[str], values: Column) -> Column:
    return struct(
        lit(name).alias("panel"),
        lit(list(labels)).alias("labels"),
        values.cast("array<double>").alias("bars"),
    )


def dashboard(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the risk, metrics and season panels as ``(panel, position, label, value)``. ``metrics`` has one row."""
    risk_panel = _panel_struct(
        "risk",
        RISK_LEVELS,
        count_per_label(_column_or_null(df, RISK_COLUMN), RISK_LEVELS),
    )
    season_panel = _panel_struct(
        "season", SEASONS, count_per_label(_column_or_null(df, "estacao"), SEASONS)
    )
    metrics_panel = _panel_struct(
        "metrics", [name.capitalize() for name in METRICS], array(*METRICS)
    )
    return (
        df.agg(array(risk_panel, season_panel).alias("panels"))
        .union(metrics.select(array(metrics_panel)))
        .selectExpr("inline(panels)")
        .selectExpr("panel", "labels", "posexplode(bars) AS (index, value)")
        .selectExpr("panel", "index + 1 AS position", "labels[index] AS label", "value")
    )
