"""Checkpointing and caching of intermediate results that tolerate executor loss.

Lineage is only truncated by writing to the shared directory set in ``spark.checkpoint.dir``. Cached DataFrames
keep their lineage, so Spark can recompute the partitions of a lost executor.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from emberline.runtime.session import default_settings, is_local
from emberline.sources.files import delete_on_exit

log = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="emberline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch directory and log it so the output can be located."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing to %s", path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared scratch directory."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but use Parquet for compression and column pruning. Deleted on application exit."""
    path = new_scratch_path(df.sparkSession, "spill")
    df.write.parquet(path)
    delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    # Let AQE coalesce shuffle partitions; otherwise the cache keeps all of them, however small.
    with default_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
