"""Streaming totals per intensity zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberline.functions.risk import is_high_risk
from emberline.models.zones import Zones
from emberline.operators.versions import VERSION_COLUMNS, get_latest_deliveries
from emberline.runtime.frames import create_local_df
from emberline.schema import ID_COLUMN
from emberline.sources.files import exists
from emberline.sources.tables import write_table
from emberline.sources.updatable import (
    KeyedTable,
    AggregatedTable,
    partition_by_id_block,
)
from emberline.streaming.live_table import LiveTable


def _zone_contributions(members: DataFrame) -> DataFrame:
    """Return each detection's contribution to its zone's totals.

    Power is summed as a decimal so that retracting a corrected detection leaves no rounding error.
    """
    measures = (
        "1L AS n",
        "bigint(is_high) AS n_high",
        "CAST(frp AS decimal(38, 14)) AS total_frp",
    )
    return members.filter("zone_id IS NOT NULL").selectExpr("zone_id", *measures)


def _aggregate_zone_totals(sums_df: DataFrame, zones: Zones) -> DataFrame:
    all_zones_df = create_local_df(
        sums_df.sparkSession,
        [(zone_id, 0, 0, None) for zone_id in zones.centres],
        sums_df.schema,
    )
    return (
        sums_df.union(all_zones_df)
        .groupBy("zone_id")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n_high) AS n_high"),
            expr("try_divide(double(sum(total_frp)), sum(n)) AS mean_frp"),
        )
    )


def zone_totals(
    feed: DataFrame,
    folder: str,
    zones: Zones,
    partitioning: str = partition_by_id_block(ID_COLUMN),
) -> LiveTable:
    """Maintain the count, high-risk count and mean power per zone, over the latest version of each detection.

    A corrected detection must be retracted from its previous zone, which a streaming sum cannot do. Each
    detection's current zone is therefore stored, and each batch subtracts its detections' previous contributions.
    """
    spark = feed.sparkSession
    measurement_columns = sorted({*zones.features, "brightness", "frp"})
    assigned_df = zones.assign(
        get_latest_deliveries(
            feed.select(ID_COLUMN, *VERSION_COLUMNS, *measurement_columns)
        )
    )
    changes = assigned_df.select(
        ID_COLUMN, "zone_id", is_high_risk().alias("is_high"), "frp"
    )
    members_table = KeyedTable(
        spark, f"{folder}/members", changes.schema, [ID_COLUMN], partitioning
    )
    sums_table = AggregatedTable(members_table, ["zone_id"], _zone_contributions)
    totals_path = f"{folder}/totals"

    def store_batch(batch_df: DataFrame, _: int) -> None:
        sums_table.upsert(batch_df)
        write_table(_aggregate_zone_totals(sums_table.totals(), zones), totals_path)

    def read_totals() -> DataFrame:
        is_stored = exists(spark, f"{totals_path}/_SUCCESS")
        return (
            spark.read.parquet(totals_path)
            if is_stored
            else _aggregate_zone_totals(sums_table.totals(), zones)
        )

    return LiveTable(folder, changes, store_batch, read_totals)
