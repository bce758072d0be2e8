"""The detection archive table: one row per detection, updated incrementally from the feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when
from pyspark.sql.types import StructType

from emberline.operators.cleaning import deduplicate
from emberline.operators.versions import (
    VERSION_COLUMNS,
    get_latest_deliveries,
    filter_newer_deliveries,
)
from emberline.runtime.scratch import cached, checkpoint
from emberline.schema import DETECTION_COLUMNS, DETECTION_TYPES, ID_COLUMN
from emberline.sources.tables import SCHEMAS
from emberline.sources.updatable import KeyedTable, partition_by_id_block

_RECORD_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in DETECTION_TYPES.items())}>"
ARCHIVE_SCHEMA = f"{SCHEMAS['detections']}, received_at timestamp_ntz, delivery_id bigint, original {_RECORD_TYPE}"

ROWS_PER_RANGE = 4_000_000
MIN_RANGES, MAX_RANGES = 8, 1024
GROWTH_FACTOR = 4


class DetectionArchive:
    """Detection table in which each row tracks the delivery that last wrote it and, if updated, its original record.

    A row is only overwritten by a newer delivery, so merges are idempotent and feeds can be applied out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            StructType.fromDDL(ARCHIVE_SCHEMA),
            [ID_COLUMN],
            partition_by_id_block(ID_COLUMN),
        )

    def exists(self) -> bool:
        return self.table.exists()

    def create(self, detections_df: DataFrame) -> None:
        """Deduplicate the detections and write them, overwriting any existing archive."""
        null_metadata = (
            "NULL::timestamp_ntz AS received_at",
            "NULL::bigint AS delivery_id",
            f"NULL::{_RECORD_TYPE} AS original",
        )
        # The write caches these rows anyway, so compute the id ranges from that cache to avoid a second scan.
        with cached(
            deduplicate(detections_df.select(ID_COLUMN, *DETECTION_COLUMNS)).selectExpr(
                "*", *null_metadata
            )
        ) as df:
            replace(self.table, partitioning=_plan_id_ranges(df)).create(df)

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert the feed's new and corrected detections. Only those rows are written."""
        deliveries_df = checkpoint(get_latest_deliveries(feed_df))
        self.table.upsert(
            _get_rows_to_upsert(
                self.table.matching(deliveries_df.select(ID_COLUMN)), deliveries_df
            )
        )

    def read(self) -> DataFrame:
        """Return all detections with an ``outcome`` column: unchanged, inserted or updated since the initial load."""
        outcome = (
            when(
                isnull("delivery_id") | (col("original") == struct(*DETECTION_COLUMNS)),
                "unchanged",
            )
            .when(isnull("original"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().withColumn("outcome", outcome).drop("original")


def _plan_id_ranges(detections_df: DataFrame) -> str:
    """Size the id range partitions to the archive, allowing for growth. Updates to recent ids don't touch older ranges."""
    row_count, min_id, max_id = detections_df.agg(
        count("*"), F.min(ID_COLUMN), F.max(ID_COLUMN)
    ).first()
    if not row_count:
        return partition_by_id_block(ID_COLUMN)
    num_ranges = min(max(row_count // ROWS_PER_RANGE, MIN_RANGES), MAX_RANGES)
    return partition_by_id_block(
        ID_COLUMN,
        num_ranges * GROWTH_FACTOR,
        ((max_id - min_id) // num_ranges).bit_length(),
    )


def _get_rows_to_upsert(existing_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    original = when(isnull("delivery_id"), struct(*DETECTION_COLUMNS)).otherwise(
        col("original")
    )
    return filter_newer_deliveries(
        deliveries_df,
        existing_df.select(ID_COLUMN, *VERSION_COLUMNS, original.alias("original")),
    )
