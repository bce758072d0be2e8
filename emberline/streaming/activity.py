"""Streaming jobs that aggregate deliveries over time by hour, watch area and grid cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, window

from emberline.functions.calendar import (
    parse_acquisition_time,
    truncate_to_hour,
    hours_interval,
)
from emberline.functions.geo import GRID_CELL_COLUMNS, grid_cell, has_coordinates
from emberline.functions.risk import is_high_risk, risk_level
from emberline.operators.areas import join_points_to_areas
from emberline.schema import ID_COLUMN, RISK_COLUMN
from emberline.sources.updatable import (
    KeyedTable,
    partition_by_month,
    partition_by_id_block,
)
from emberline.streaming.feed import (
    DELIVERY_ID_COLUMN,
    deduplicate_deliveries,
    deduplicate_within_batches,
)
from emberline.streaming.live_table import LiveTable, create_upsert_table

INACTIVITY_GAP_HOURS = 24

# Episodes are partitioned by latitude band (128 cells high), modulo the number of partitions.
EPISODE_BAND_BITS = 7
EPISODE_PARTITIONS = 32


def _with_acquisition_time(feed: DataFrame) -> DataFrame:
    parsed = feed.withColumn(
        "acquired_at", parse_acquisition_time(col("acq_date"), col("acq_time"))
    )
    return parsed.filter("acquired_at IS NOT NULL")


def hourly_risk_counts(feed: DataFrame, folder: str) -> LiveTable:
    """Compute delivery count, distinct detection count and maximum FRP per acquisition hour and risk level.

    Streaming does not support distinct aggregations. Each row is therefore unpivoted into two, one with its delivery
    ID and one with its detection ID, so that a single deduplication leaves one row per ID and group.
    """
    group_keys = ["hour_start", RISK_COLUMN]
    deliveries = _with_acquisition_time(feed).select(
        truncate_to_hour(col("acquired_at")).alias("hour_start"),
        risk_level(col("brightness")).alias(RISK_COLUMN),
        DELIVERY_ID_COLUMN,
        ID_COLUMN,
        "frp",
    )
    unpivot_expr = (
        f"stack(2, true, {DELIVERY_ID_COLUMN}, false, {ID_COLUMN}) AS (is_delivery, id)"
    )
    unpivoted = deduplicate_within_batches(deliveries).selectExpr(
        *group_keys, "frp", unpivot_expr
    )
    counts = (
        unpivoted.dropDuplicates([*group_keys, "is_delivery", "id"])
        .groupBy(*group_keys)
        .agg(
            expr("count_if(is_delivery) AS n_deliveries"),
            expr("count_if(NOT is_delivery) AS n_detections"),
            expr("max(frp) AS max_frp"),
        )
    )
    return create_upsert_table(
        counts, folder, group_keys, partition_by_month("hour_start")
    )


def area_activity(feed: DataFrame, folder: str, areas: DataFrame) -> LiveTable:
    """Aggregate deliveries per watch area over 24-hour arrival-time windows that slide every six hours."""
    deliveries = deduplicate_deliveries(
        feed, "received_at", "latitude", "longitude", "brightness", "frp"
    )
    windowed = join_points_to_areas(deliveries, areas).withColumn(
        "span", window("received_at", "24 hours", "6 hours")
    )
    counts = windowed.groupBy("area_id", col("span.start").alias("window_start")).agg(
        count("*").alias("n_deliveries"),
        count_if(is_high_risk()).alias("n_high"),
        F.max("frp").alias("max_frp"),
    )
    return create_upsert_table(
        counts, folder, ["area_id", "window_start"], partition_by_month("window_start")
    )


def _build_episodes(cell_days: DataFrame) -> DataFrame:
    """Sessionize each cell's active days into episodes. The input has one row per cell and day."""
    cell_window = Window.partitionBy(*GRID_CELL_COLUMNS).orderBy("first_seen")
    is_new_episode = col("first_seen") > lag("last_seen").over(
        cell_window
    ) + hours_interval(INACTIVITY_GAP_HOURS)
    sessionized = cell_days.withColumn("starts", is_new_episode).withColumn(
        "episode", count_if("starts").over(cell_window)
    )
    return (
        sessionized.groupBy(*GRID_CELL_COLUMNS, "episode")
        .agg(
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr("sum(n_deliveries) AS n_deliveries"),
            expr("max(max_brightness) AS max_brightness"),
        )
        .drop("episode")
    )


def cell_episodes(
    feed: DataFrame, folder: str, cells_per_degree: int = 16
) -> LiveTable:
    """Track fire episodes per grid cell, including open ones. A gap of over 24 hours without detections ends an episode.

    Spark's session windows require a watermark and emit only closed sessions. Since the inactivity gap cannot fit
    within a calendar day, the stream aggregates by cell and day instead, and each batch rebuilds the episodes of its
    cells from the stored daily aggregates. This lets a late delivery merge two episodes.
    """
    spark = feed.sparkSession
    with_cells = (
        _with_acquisition_time(feed)
        .filter(has_coordinates())
        .select("*", *grid_cell(cells_per_degree))
    )
    day = col("acquired_at").cast("date").alias("day")
    daily_stats = (
        deduplicate_deliveries(
            with_cells, *GRID_CELL_COLUMNS, "acquired_at", "brightness"
        )
        .groupBy(*GRID_CELL_COLUMNS, day)
        .agg(
            expr("min(acquired_at) AS first_seen"),
            expr("max(acquired_at) AS last_seen"),
            expr("count(*) AS n_deliveries"),
            expr("max(brightness) AS max_brightness"),
        )
    )
    partitioning = partition_by_id_block(
        "cell_lat", EPISODE_PARTITIONS, EPISODE_BAND_BITS
    )
    daily_table = KeyedTable(
        spark,
        f"{folder}/cell_days",
        daily_stats.schema,
        [*GRID_CELL_COLUMNS, "day"],
        partitioning,
    )
    episode_table = KeyedTable(
        spark,
        f"{folder}/table",
        _build_episodes(daily_table.read()).schema,
        GRID_CELL_COLUMNS,
        partitioning,
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        daily_table.upsert(batch_df)
        episode_table.upsert(
            _build_episodes(daily_table.matching(batch_df.select(*GRID_CELL_COLUMNS)))
        )

    return LiveTable(folder, daily_stats, write_batch, episode_table.read)
