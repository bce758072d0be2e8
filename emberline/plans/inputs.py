"""Shared helpers that load query inputs from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from emberline.jobs.prepare import prepare_table
from emberline.jobs.run_folder import RunFolder
from emberline.models.preparation import FittedPreprocessor
from emberline.models.zones import Zones, select_zone_features
from emberline.operators.cleaning import deduplicate, deduplicate_and_drop_id
from emberline.operators.features import (
    add_calendar_features,
    classify_risk,
    derive_features,
    parse_dates,
)
from emberline.runtime.scratch import cached, new_scratch_path, checkpoint_to_parquet
from emberline.schema import (
    FOREST_FEATURES,
    ID_COLUMN,
    RISK_COLUMN,
    SENSOR_READINGS,
    ZONE_FEATURES,
)
from emberline.sources.tables import read_with_inferred_schema, read_table


def detections(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated detections with their ID and the requested columns.

    Rows that share an ID are exact duplicates, so deduplication does not need to read or shuffle other columns.
    """
    return deduplicate(
        read_table(spark, data_dir, "detections").select(ID_COLUMN, *columns)
    )


def load_with_features(
    spark: SparkSession, data_dir: str, *columns: str, strict: bool = False
) -> DataFrame:
    """Like :func:`detections`, but also parse dates and add derived features. Nulls are not imputed."""
    raw_df = read_table(spark, data_dir, "detections").select(ID_COLUMN, *columns)
    return derive_features(deduplicate(parse_dates(raw_df)), strict=strict)


def load_labels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Like :func:`load_with_features`, but drop the ID and brightness. Sufficient for counts and much cheaper."""
    raw_df = read_table(spark, data_dir, "detections").select(ID_COLUMN, *columns)
    return add_calendar_features(
        deduplicate_and_drop_id(classify_risk(parse_dates(raw_df)).drop("brightness"))
    )


def load_forest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess detections and return only the ID, year, random forest features and risk level."""
    with cached(
        detections(
            spark, data_dir, *SENSOR_READINGS, "acq_date", "acq_time", "daynight"
        )
    ) as df:
        return checkpoint_to_parquet(
            FittedPreprocessor.fit(df)
            .transform(df)
            .select(ID_COLUMN, "ano", *FOREST_FEATURES, RISK_COLUMN)
        )


def load_triage_calls(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Load deduplicated triage calls, with the confirmed level as ``actual`` and the called level as ``predicted``."""
    raw_df = read_table(spark, data_dir, "triage_calls").select(
        "call_id", "confirmed_level", "called_level", *columns
    )
    renamed_df = raw_df.withColumnsRenamed(
        {"confirmed_level": "actual", "called_level": "predicted"}
    )
    return deduplicate_and_drop_id(renamed_df, "call_id")


def load_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated detections that have coordinates, brightness and FRP."""
    return select_zone_features(detections(spark, data_dir, *ZONE_FEATURES))


def given_zones(spark: SparkSession, data_dir: str) -> Zones:
    """Load the predefined zone centroids as a model."""
    return Zones.from_table(read_table(spark, data_dir, "zone_centres"))


def create_run_folder(spark: SparkSession) -> RunFolder:
    """Create an empty run folder at a new scratch path."""
    return RunFolder(spark, new_scratch_path(spark, "run"))


def create_prepared_run(spark: SparkSession, data_dir: str) -> RunFolder:
    """Create a run folder and write the prepared archive to it."""
    run = create_run_folder(spark)
    prepare_table(run, read_with_inferred_schema(spark, data_dir, "detections"))
    return run
