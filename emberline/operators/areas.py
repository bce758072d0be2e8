"""Aggregate detections by monitored area: latitude/longitude bounding boxes that may overlap and vary widely in size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
)

from emberline.functions.arithmetic import percent
from emberline.functions.calendar import month_index, month_start
from emberline.functions.geo import GRID_CELL_COLUMNS, grid_cell
from emberline.operators.grids import filter_valid_location_and_date
from emberline.operators.joins import lookup_join
from emberline.schema import RISK_COLUMN, RISK_LEVELS

BOUND_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")

# Each bounding box is indexed on the finest grid where it spans fewer than GRID_SCALE_FACTOR cells. The finest
# grid has half-degree cells, and each subsequent grid is GRID_SCALE_FACTOR times coarser.
FINEST_CELLS_PER_DEGREE = 2
GRID_SCALE_FACTOR = 16


def join_points_to_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per point and containing area (bounds inclusive), with ``area_id`` added.

    A direct range join would require a nested loop. Instead, each bounding box is indexed by the few cells it
    covers at a grid resolution suited to its size, and points are equi-joined to that index on their cell at
    each resolution. Boxes with null or reversed bounds match nothing. ``points`` may be a streaming
    DataFrame.
    """
    span_in_cells = (
        f"greatest(lat_max - lat_min, lon_max - lon_min, 1) * {FINEST_CELLS_PER_DEGREE}"
    )
    resolution_expr = f"{FINEST_CELLS_PER_DEGREE} / pow({GRID_SCALE_FACTOR}, floor(log({GRID_SCALE_FACTOR}, {span_in_cells}))) AS grid"
    boxes = areas.filter("lat_min <= lat_max AND lon_min <= lon_max").selectExpr(
        "area_id", *BOUND_COLUMNS, resolution_expr
    )
    cell_index = boxes.selectExpr(
        "*",
        "explode(sequence(floor(lat_min * grid), floor(lat_max * grid))) AS cell_lat",
    ).selectExpr(
        "*",
        "explode(sequence(floor(lon_min * grid), floor(lon_max * grid))) AS cell_lon",
    )
    (resolutions,) = boxes.agg(collect_set("grid")).first()
    exploded_points = points.withColumn(
        "grid", explode(lit(sorted(resolutions)).cast("array<double>"))
    )
    candidates = lookup_join(
        exploded_points.select("*", *grid_cell(col("grid"))),
        cell_index,
        ["grid", *GRID_CELL_COLUMNS],
    )
    matches = candidates.filter(
        "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
    )
    return matches.drop("grid", *GRID_CELL_COLUMNS, *BOUND_COLUMNS)


def area_month_risk(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Return counts by risk level, total fire power and the prior-year count per area and calendar month."""
    risk_counts = [
        count_if(col(RISK_COLUMN) == level).alias(name)
        for level, name in zip(RISK_LEVELS, ("n_low", "n_medium", "n_high"))
    ]
    monthly_totals = (
        join_points_to_areas(filter_valid_location_and_date(df), areas)
        .groupBy("area_id", month_start(col("acq_date")).alias("month_start"))
        .agg(count("*").alias("n"), *risk_counts, F.sum("frp").alias("total_frp"))
    )
    month_window = Window.partitionBy("area_id").orderBy(
        month_index(col("month_start"))
    )
    prior_year_count = coalesce(
        F.sum("n").over(month_window.rangeBetween(-12, -12)), lit(0)
    )
    return monthly_totals.join(areas.select("area_id", "area_name"), "area_id").select(
        "area_id",
        "month_start",
        "area_name",
        "n",
        "n_low",
        "n_medium",
        "n_high",
        "total_frp",
        prior_year_count.alias("n_year_before"),
    )


def zones_by_area(zoned_points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each zone's percentage of an area's points, flagging the area's dominant zone."""
    area_window = Window.partitionBy("area_id")
    counts = (
        join_points_to_areas(zoned_points, areas)
        .groupBy("area_id", "zone_id")
        .agg(count("*").alias("n"))
    )
    return counts.withColumns(
        {
            "pct": percent("n", F.sum("n").over(area_window)),
            "is_dominant": row_number().over(area_window.orderBy(desc("n"), "zone_id"))
            == 1,
        }
    )
