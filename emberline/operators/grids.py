"""Fire detection aggregates on regular grids. Map-side aggregation reduces a skewed cell to one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from emberline.functions.arithmetic import argmax_position, percent
from emberline.functions.calendar import month_index, month_start
from emberline.functions.geo import GRID_CELL_COLUMNS, grid_cell, in_view
from emberline.functions.risk import is_high_risk
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.operators.counts import count_per_label
from emberline.schema import MONTHS


def filter_valid_location_and_date(df: DataFrame) -> DataFrame:
    """Keep detections that have both coordinates and a parsed date."""
    return drop_incomplete_rows(df, ["latitude", "longitude", "acq_date"])


def heat_map(df: DataFrame, resolutions: Sequence[int] = (1, 4, 16)) -> DataFrame:
    """Aggregate counts and intensity per cell within the map bounds, at several resolutions (cells per degree).

    Detections are aggregated once at the finest resolution, then rolled up to the others, which must divide it evenly.
    """
    max_resolution = max(resolutions)
    if any(max_resolution % resolution for resolution in resolutions):
        raise ValueError("Every zoom must divide the finest one.")
    cells = (
        df.filter(in_view())
        .groupBy(*grid_cell(max_resolution))
        .agg(
            expr("count(*) AS n"),
            count_if(is_high_risk()).alias("n_high"),
            expr("count(brightness) AS n_brightness"),
            expr("sum(brightness) AS total_brightness"),
            expr("max(brightness) AS max_brightness"),
            expr("sum(frp) AS total_frp"),
        )
    )
    exploded_df = cells.withColumn("cells_per_degree", explode(lit(list(resolutions))))
    rollup_keys = [
        expr(f"floor({axis} * cells_per_degree / {max_resolution}) AS {axis}")
        for axis in GRID_CELL_COLUMNS
    ]
    return exploded_df.groupBy("cells_per_degree", *rollup_keys).agg(
        expr("sum(n) AS n"),
        expr("sum(n_high) AS n_high"),
        expr("try_divide(sum(total_brightness), sum(n_brightness)) AS mean_brightness"),
        expr("max(max_brightness) AS max_brightness"),
        expr("sum(total_frp) AS total_frp"),
    )


def _rolling_month_sums(window_months: int) -> Column:
    """Sum the twelve counts in ``months`` over a circular window of ``window_months`` starting at each month."""
    sum_exprs = (
        " + ".join(
            f"months[{(start + offset) % 12}]" for offset in range(window_months)
        )
        for start in range(12)
    )
    return array(*map(expr, sum_exprs))


def critical_months(
    df: DataFrame, cells_per_degree: int = 1, window_months: int = 3
) -> DataFrame:
    """Find each cell's fire season: the ``window_months`` consecutive months with most rows, wrapping at year end."""
    cells = (
        filter_valid_location_and_date(df)
        .groupBy(*grid_cell(cells_per_degree))
        .agg(
            count("*").alias("n"),
            count_per_label(F.month("acq_date"), MONTHS).alias("months"),
        )
    )
    return cells.withColumn("runs", _rolling_month_sums(window_months)).select(
        *GRID_CELL_COLUMNS,
        "n",
        argmax_position("runs").alias("start_mes"),
        array_max("runs").alias("n_window"),
        percent(array_max("runs"), "n").alias("pct_window"),
    )


def persistent_heat_sources(
    df: DataFrame,
    cells_per_degree: int = 16,
    min_months: int = 9,
    max_pct_peak_season: int = 40,
    min_days: int = 24,
) -> DataFrame:
    """Find small cells whose detections are evenly distributed across calendar months, pooling all years.

    Vegetation fires are seasonal, so such a cell is more likely a furnace or a gas flare. At least ``min_months``
    months must each hold 1/24 or more of the detections (half of a uniform share), and the peak three-month window at
    most ``max_pct_peak_season`` percent. Both thresholds are relative, so a seasonal cell with a few off-season
    detections does not look persistent as the archive grows. Positions outside the map bounds are excluded because
    they are errors, which also occur year-round.
    """
    daily_counts = (
        filter_valid_location_and_date(df)
        .filter(in_view())
        .groupBy(*grid_cell(cells_per_degree), "acq_date")
        .count()
    )
    cells = daily_counts.groupBy(*GRID_CELL_COLUMNS).agg(
        expr("sum(count) AS n"),
        expr("count(*) AS n_days"),
        count_per_label(F.month("acq_date"), MONTHS, "count").alias("months"),
        expr("min(acq_date) AS first_date"),
        expr("max(acq_date) AS last_date"),
    )
    n_months = expr("size(filter(months, found -> 24 * found >= n))")
    peak_count = array_max(_rolling_month_sums(3))
    is_persistent = (
        (col("n_days") >= min_days)
        & (n_months >= min_months)
        & (100 * peak_count <= max_pct_peak_season * col("n"))
    )
    seasonality_columns = n_months.alias("n_months"), percent(peak_count, "n").alias(
        "pct_peak_season"
    )
    return cells.filter(is_persistent).select(
        *GRID_CELL_COLUMNS,
        "n",
        "n_days",
        *seasonality_columns,
        "first_date",
        "last_date",
    )


def priority_cells(
    df: DataFrame, cells_per_degree: int = 2, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` cells by high-risk detections, with each cell's count for the previous month."""
    month = month_start(col("acq_date")).alias("month_start")
    high_risk_cells = (
        filter_valid_location_and_date(df)
        .groupBy(month, *grid_cell(cells_per_degree))
        .agg(count("*").alias("n"), count_if(is_high_risk()).alias("n_high"))
        .filter("n_high > 0")
    )
    previous_month_window = (
        Window.partitionBy(*GRID_CELL_COLUMNS)
        .orderBy(month_index(col("month_start")))
        .rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("n_high"), desc("n"), *GRID_CELL_COLUMNS
    )
    return (
        high_risk_cells.withColumn(
            "n_high_before",
            coalesce(F.sum("n_high").over(previous_month_window), lit(0)),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "month_start",
            "position",
            *GRID_CELL_COLUMNS,
            "n",
            "n_high",
            "n_high_before",
        )
    )
