"""Streaming source for the detection feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberline.sources.files import is_file
from emberline.sources.tables import SCHEMAS

DELIVERY_ID_COLUMN = "delivery_id"
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from a directory or a single file, splitting any backlog into micro-batches."""
    reader = spark.readStream.schema(SCHEMAS["detection_feed"])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts directories and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch[DELIVERY_ID_COLUMN].to_numpy(), return_index=True)[1]
        )


def deduplicate_within_batches(feed: DataFrame) -> DataFrame:
    """Drop duplicate deliveries within each Arrow batch, as a first pass before stateful deduplication.

    Streaming ``dropDuplicates`` has no map-side step, so a heavily duplicated message would skew a single task.
    """
    return feed.mapInArrow(_deduplicate_arrow_batches, feed.schema)


def deduplicate_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by delivery ID, returning the ID and ``columns`` (default: all). Only IDs are kept in state."""
    return deduplicate_within_batches(
        feed.select(DELIVERY_ID_COLUMN, *columns) if columns else feed
    ).dropDuplicates([DELIVERY_ID_COLUMN])
