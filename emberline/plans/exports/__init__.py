"""Queries that validate, read and write CSV files."""

from pyspark.sql import DataFrame, SparkSession

from emberline.runtime.scratch import new_scratch_path
from emberline.sources import exports
from emberline.sources.csv_tables import write_csv
from emberline.sources.tables import read_with_inferred_schema, read_table, write_table


def export_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each export file's valid and invalid lines and its available date, risk and feature columns."""
    return exports.summarize_files(read_table(spark, data_dir, "export_lines"))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each column of each export file is numeric or text, using all of its values."""
    return exports.infer_column_types(read_table(spark, data_dir, "export_lines"))


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all export files into one typed DataFrame and write malformed lines to a separate table."""
    records_df, rejected_df = exports.parse_exports(
        read_table(spark, data_dir, "export_lines")
    )
    write_table(rejected_df, new_scratch_path(spark, "rejected_lines"))
    return records_df


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed export lines with their rejection reasons, so they can be repaired or downloaded again."""
    _, rejected_df = exports.parse_exports(
        read_table(spark, data_dir, "export_lines"), kinds={}
    )
    return rejected_df


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the second sensor's table, including free-text remarks, to CSV and read it back."""
    return write_csv(
        read_with_inferred_schema(spark, data_dir, "power_detections"),
        new_scratch_path(spark, "csv"),
    )
