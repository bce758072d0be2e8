"""Helpers for looking up columns and moving small, bounded datasets between Spark and the Python driver."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, create_map, lit, try_element_at
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 200_000


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL, so dots and spaces from file headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping special characters."""
    return col(quoted(name))


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in the DataFrame, in the requested order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def try_collect(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``. The result is never truncated."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as model parameters, raising ValueError if it exceeds ``limit`` rows."""
    rows = try_collect(df, limit)
    if rows is None:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its size and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def reindex_by_labels(summary_df: DataFrame, **labels: Sequence[Any]) -> DataFrame:
    """Reindex a summary with one row per key to the Cartesian product of a few fixed labels.

    Missing combinations get null measures. Rows with other labels are dropped, which bounds the broadcast size.
    """
    keys_df = create_local_df(
        summary_df.sparkSession,
        itertools.product(*labels.values()),
        summary_df.select(*labels).schema,
    )
    for name, allowed_values in labels.items():
        summary_df = summary_df.where(col(name).isin(*allowed_values))
    return keys_df.join(broadcast(summary_df), list(labels), "left")


def translate(key: Column, mapping: Mapping[Any, Any], value_type: str) -> Column:
    """Map a column's values through a small dictionary, returning null for unknown keys."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return (try_element_at(create_map(*entries), key) if entries else lit(None)).cast(
        value_type
    )
