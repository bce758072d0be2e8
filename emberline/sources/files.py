"""Path and small JSON file utilities for any Hadoop file system that Spark is configured to use."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a regular file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything but Spark output, e.g. when an input directory is passed by mistake."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return
    table_files = (
        filesystem.globStatus(hadoop_path.suffix("/{part-*,_SUCCESS,_temporary}")) or []
    )
    if len(filesystem.listStatus(hadoop_path)) > len(table_files):
        raise FileExistsError(
            f"{path} holds something other than a table and will not be replaced."
        )


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory created by this application for deletion on exit."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, creating parent directories and overwriting any existing file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, ensure_ascii=False, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document. Return None if it is missing or invalid, e.g. after an interrupted write."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
