"""Queries for the individual preprocessing steps and their fitted parameters."""

from pyspark.sql import DataFrame, SparkSession

from emberline.models.preparation import FittedPreprocessor, build_parameter_table
from emberline.operators import cleaning
from emberline.plans import inputs
from emberline.runtime.scratch import checkpoint_to_parquet
from emberline.schema import DETECTION_COLUMNS, ID_COLUMN
from emberline.sources.tables import read_with_inferred_schema, read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's row count and column names as a sanity check after loading."""
    return cleaning.table_shape(
        read_with_inferred_schema(spark, data_dir, "detections")
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate archive rows. Rows are equal if and only if their IDs match, so only IDs are read."""
    return cleaning.duplicate_report(
        read_table(spark, data_dir, "detections").select(ID_COLUMN)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after deduplication, omitting columns with no nulls."""
    # Only nullness matters, so replace values with flags to reduce the shuffle size.
    not_null_exprs = [
        f"nvl2({name}, true, NULL) AS {name}" for name in DETECTION_COLUMNS
    ]
    flags_df = read_table(spark, data_dir, "detections").selectExpr(
        ID_COLUMN, *not_null_exprs
    )
    return cleaning.null_profile(cleaning.deduplicate_and_drop_id(flags_df))


def invalid_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct detections with an invalid date, time, position, FRP or confidence."""
    columns_to_validate = [
        "acq_date",
        "acq_time",
        "latitude",
        "longitude",
        "frp",
        "confidence",
    ]
    return cleaning.invalid_value_profile(
        inputs.detections(spark, data_dir, *columns_to_validate)
    )


def preparation_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation value and range fitted for each archive column."""
    return build_parameter_table(
        spark,
        cleaning.profile_columns(
            inputs.detections(spark, data_dir, *DETECTION_COLUMNS)
        ),
    )


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive and impute nulls, without parsing columns or deriving features."""
    return cleaning.impute(
        checkpoint_to_parquet(inputs.detections(spark, data_dir, *DETECTION_COLUMNS))
    )


def derive_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar, time-of-day and risk features, returning null instead of a default for invalid input."""
    features_df = inputs.load_with_features(
        spark, data_dir, "acq_date", "acq_time", "brightness", strict=True
    )
    return features_df.drop("acq_time", "brightness")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count for each code in the prepared table's five encoded columns."""
    detections_df = inputs.detections(
        spark, data_dir, "acq_date", "acq_time", "brightness", "daynight", "satellite"
    )
    return FittedPreprocessor.fit(detections_df).dictionary
