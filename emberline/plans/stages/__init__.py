"""Queries that run the four pipeline stages individually or end to end."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from emberline.jobs.evaluate import evaluate
from emberline.jobs.explore import collect_chart_metrics, explore
from emberline.jobs.full_run import run_stages
from emberline.jobs.prepare import prepare_exports, prepare_table
from emberline.jobs.train import train
from emberline.plans import inputs
from emberline.sources.tables import read_with_inferred_schema, read_table


def prepare_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, impute nulls, add derived, encoded and scaled columns, and store the result."""
    return prepare_table(
        inputs.create_run_folder(spark),
        read_with_inferred_schema(spark, data_dir, "detections"),
    )


def prepare_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the twelve standard columns of all export files as one dataset and write it as CSV."""
    return prepare_exports(
        inputs.create_run_folder(spark), read_table(spark, data_dir, "export_lines")
    )


def prepare_export_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all columns of the export files, inferring the types of non-standard columns from their values."""
    return prepare_exports(
        inputs.create_run_folder(spark),
        read_table(spark, data_dir, "export_lines"),
        all_columns=True,
    )


def prepare_without_brightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare data from the sensor without brightness, deriving the risk level from FRP quantiles."""
    return prepare_table(
        inputs.create_run_folder(spark),
        read_with_inferred_schema(spark, data_dir, "power_detections"),
    )


def explore_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration tables for the prepared archive and return all of their metrics."""
    return collect_chart_metrics(explore(inputs.create_prepared_run(spark, data_dir)))


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest and the three-zone model on the prepared archive, and return their metrics."""
    return train(inputs.create_prepared_run(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric reported by training with its value recomputed from the saved models."""
    run = inputs.create_prepared_run(spark, data_dir)
    train(run)
    return evaluate(run)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the export files and return summary statistics and model metrics."""
    prepare = partial(
        prepare_exports, lines=read_table(spark, data_dir, "export_lines")
    )
    return run_stages(inputs.create_run_folder(spark), prepare).drop(
        "peak_month_n", "peak_season_n"
    )


def run_from_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stages two to four with the prepared CSV as their input and return exploration and model metrics."""
    source_run = inputs.create_run_folder(spark)
    prepare_exports(source_run, read_table(spark, data_dir, "export_lines"))
    run = replace(
        inputs.create_run_folder(spark),
        prepared_csv=source_run.path("prepare", "detections_csv"),
    )
    chart_metrics_df = collect_chart_metrics(explore(run))
    train(run)
    model_metrics_df = evaluate(run).selectExpr(
        "'evaluate_models' AS result",
        "metric AS item",
        "'n_rows' AS measure",
        "double(n_rows) AS value",
        "trained",
        "reloaded",
    )
    return chart_metrics_df.unionByName(model_metrics_df, allowMissingColumns=True)


def run_all_without_brightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for the sensor without brightness and report how each stage adapted to its schema."""
    run = inputs.create_run_folder(spark)
    summary_df = run_stages(
        run,
        partial(
            prepare_table,
            raw=read_with_inferred_schema(spark, data_dir, "power_detections"),
        ),
    )
    report = run.read_report("explore") | run.read_report("train")
    array_fields = ("skipped", "forest_features", "cluster_features")
    top_feature_df = run.read("train", "feature_importance").agg(
        max_by("feature", "position")
    )
    return summary_df.select(
        "total",
        "peak_month",
        "peak_season",
        "pct_high",
        *(lit(report[name]).cast("array<string>").alias(name) for name in array_fields),
        run.read("evaluate", "forest_metrics").select("n").scalar().alias("n_test"),
        "accuracy",
        top_feature_df.scalar().alias("top_feature"),
    )
