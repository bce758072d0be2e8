"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.sources.tables import read_with_inferred_schema


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning it by ``partition_key`` if it has fewer partitions than the default parallelism."""
    df = read_with_inferred_schema(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, partition_key)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_repartitioned(spark, data_dir, "documents", "doc_id")
