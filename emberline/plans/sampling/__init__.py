"""Deterministic samples and train/test splits of the archive."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import sampling
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.plans import inputs
from emberline.runtime.scratch import checkpoint_to_parquet
from emberline.schema import ID_COLUMN, RISK_COLUMN
from emberline.sources.tables import read_table


def sample_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of exactly 10,000 distinct detections."""
    return sampling.sample_capped(read_table(spark, data_dir, "detections"), 10_000)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 30,000 points for the detection map."""
    return sampling.map_points(read_table(spark, data_dir, "detections"))


def sample_systematic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 50th brightness reading in ID order."""
    readings_df = drop_incomplete_rows(
        inputs.detections(spark, data_dir, "brightness"), ["brightness"]
    )
    return sampling.sample_systematic(readings_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign detections to an 80/20 train/test split, stratified by risk level with exact quotas."""
    risk_levels_df = checkpoint_to_parquet(
        inputs.load_with_features(spark, data_dir, "brightness").select(
            ID_COLUMN, RISK_COLUMN
        )
    )
    return sampling.stratified_split(risk_levels_df, RISK_COLUMN)
