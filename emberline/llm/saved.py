"""Save and load fitted models and indexes as directories on any file system that Spark supports.

The metadata file is written last, so an interrupted save is treated as missing. Existing paths are never overwritten.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from emberline.sources.files import exists, read_json, write_json


@contextmanager
def saving(spark: SparkSession, path: str, kind: str) -> Iterator[dict[str, Any]]:
    """Yield a metadata dict to populate, and write it to the new directory on success. The block may add other files."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; save to a new folder.")
    yield (metadata := {})
    write_json(spark, f"{path}/{kind}.json", metadata)


def load_model_metadata(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    """Load the metadata that :func:`saving` wrote for this kind of model."""
    if (metadata := read_json(spark, f"{path}/{kind}.json")) is None:
        raise FileNotFoundError(f"No saved {kind} in {path}.")
    return metadata
