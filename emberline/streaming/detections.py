"""Streaming jobs that track each detection across corrections, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from emberline.functions.risk import is_high_risk
from emberline.operators.versions import VERSION_COLUMNS, get_latest_deliveries
from emberline.schema import ID_COLUMN
from emberline.sources.updatable import partition_by_id_block
from emberline.streaming.feed import DELIVERY_ID_COLUMN, deduplicate_deliveries
from emberline.streaming.live_table import LiveTable, create_upsert_table


def latest_detections(
    feed: DataFrame, folder: str, partitioning: str = partition_by_id_block(ID_COLUMN)
) -> LiveTable:
    """Maintain the latest version of each detection, with its delivery count and first arrival time."""
    latest_df = get_latest_deliveries(
        deduplicate_deliveries(feed),
        count("*").alias("n_deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    return create_upsert_table(latest_df, folder, [ID_COLUMN], partitioning)


def high_risk_alerts(
    feed: DataFrame, folder: str, partitioning: str = partition_by_id_block(ID_COLUMN)
) -> LiveTable:
    """Maintain one alert per detection from its earliest high-risk delivery, withdrawn while the latest is not high risk.

    Duplicates do not affect ``min_by`` or ``max_by``, so the feed does not need to be deduplicated.
    """
    version = struct(*VERSION_COLUMNS)
    alert = struct(
        DELIVERY_ID_COLUMN,
        col("received_at").alias("raised_at"),
        "latitude",
        "longitude",
        "brightness",
    )
    detections = feed.groupBy(ID_COLUMN).agg(
        min_by(alert, when(is_high_risk(), version)).alias("alert"),
        max_by(is_high_risk(), version).alias("is_high"),
    )
    alerts = detections.filter("alert IS NOT NULL").selectExpr(
        ID_COLUMN, "alert.*", "if(is_high, 'active', 'withdrawn') AS status"
    )
    return create_upsert_table(alerts, folder, [ID_COLUMN], partitioning)
