"""Latest-version resolution for records that receive corrections: detection deliveries and calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct

from emberline.schema import ID_COLUMN, RISK_LEVELS

VERSION_COLUMNS = ("received_at", "delivery_id")


def get_latest_deliveries(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each detection's latest delivery by arrival time, then delivery id, plus any extra aggregates.

    Uses an aggregation rather than a window because it needs no prior deduplication, reduces frequently
    corrected detections before the shuffle, and supports streaming.
    """
    value_columns = [name for name in feed.columns if name != ID_COLUMN]
    latest_df = feed.groupBy(ID_COLUMN).agg(
        max_by(struct(*value_columns), struct(*VERSION_COLUMNS)).alias("latest"),
        *aggregates
    )
    return latest_df.select(ID_COLUMN, "latest.*", *latest_df.columns[2:])


def filter_newer_deliveries(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep deliveries that have no stored version or are newer than it, adding the stored row's other columns."""
    stored_versions = stored.withColumn("_stored", struct(*VERSION_COLUMNS)).drop(
        *VERSION_COLUMNS
    )
    # Structs compare field by field with nulls first, so a row never updated by a delivery sorts as the oldest.
    is_newer = isnull("_stored") | (struct(*VERSION_COLUMNS) > col("_stored"))
    return (
        deliveries.join(stored_versions, ID_COLUMN, "left")
        .filter(is_newer)
        .drop("_stored")
    )


def get_confirmed_levels(calls: DataFrame) -> DataFrame:
    """Return each detection's ``confirmed_level`` from its latest call that confirmed a valid risk level."""
    confirmed_calls = calls.filter(
        col("confirmed_level").isin(*RISK_LEVELS) & isnotnull(ID_COLUMN)
    )
    latest_level = max_by("confirmed_level", struct("called_at", "call_id"))
    return confirmed_calls.groupBy(ID_COLUMN).agg(latest_level.alias("confirmed_level"))
