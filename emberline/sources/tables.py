"""Schemas and I/O for the Parquet tables in a data directory and the intermediate tables between stages."""

from pyspark.sql import DataFrame, SparkSession

from emberline.schema import DETECTION_TYPES
from emberline.sources.files import check_safe_to_overwrite

_DETECTION_DDL = ", ".join(f"{name} {dtype}" for name, dtype in DETECTION_TYPES.items())

SCHEMAS = {
    "detections": f"detection_id bigint, {_DETECTION_DDL}",
    "detection_feed": f"delivery_id bigint, detection_id bigint, received_at timestamp_ntz, {_DETECTION_DDL}",
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "triage_calls": (
        "call_id bigint, detection_id bigint, called_at timestamp_ntz, caller string, "
        "called_level string, confirmed_level string"
    ),
    "zone_centres": "zone_id bigint, latitude double, longitude double, brightness double, frp double",
    "watch_areas": (
        "area_id bigint, area_name string, lat_min double, lat_max double, lon_min double, lon_max double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with schema inference, for stages that adapt to the available columns."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    check_safe_to_overwrite(df.sparkSession, path)
    (df.coalesce(1) if df.isLocal() else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
