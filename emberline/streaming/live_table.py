"""Shared abstraction for streaming jobs: a stream, a micro-batch sink and a reader for the stored result."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.runtime.scratch import cached
from emberline.runtime.session import default_settings, is_local
from emberline.sources.updatable import KeyedTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for streaming queries.

    Each shuffle partition opens a state store per operator, so local mode uses only one partition per core.
    """
    if is_local(spark):
        return {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return STATE_STORE_SETTINGS


@dataclass(frozen=True)
class LiveTable:
    """A materialized result kept up to date by a streaming query.

    ``store`` receives each micro-batch's new or updated rows and the batch ID. The last batch may be
    replayed after a restart. ``read`` returns the result stored so far.
    """

    folder: str
    changes: DataFrame
    store: Callable[[DataFrame, int], Any]
    read: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if any. Keyword arguments are passed to Spark's ``trigger``."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self._store_once
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        spark = self.changes.sparkSession
        with default_settings(spark, _stream_settings(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the micro-batch, caching it so that each action does not rerun the stateful operators."""
        # Spark 4.1 fails to cache a batch that has a sort order. This coalesce drops it without merging partitions.
        with cached(batch_df.coalesce(2**31 - 1)) as cached_df:
            self.store(cached_df, batch_id)


def create_upsert_table(
    changes: DataFrame, folder: str, keys: Sequence[str], partitioning: str
) -> LiveTable:
    """Create a live table that upserts the changed rows of a streaming aggregate into ``<folder>/table``."""
    table = KeyedTable(
        changes.sparkSession, f"{folder}/table", changes.schema, keys, partitioning
    )
    return LiveTable(
        folder, changes, lambda batch_df, _: table.upsert(batch_df), table.read
    )
