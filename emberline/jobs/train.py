"""Stage 3: train, evaluate and save the risk classifier and the intensity zone model."""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from emberline.jobs.run_folder import RunFolder
from emberline.models.forest import ForestSettings, RiskForest, classifier_input
from emberline.models.kmeans import (
    ELBOW_COUNTS,
    ZONE_COUNT,
    Clustering,
    elbow_curve,
    fit_kmeans,
)
from emberline.models.seeding import KMeansSettings
from emberline.models.silhouette import silhouette
from emberline.models.validation import fit_and_predict_holdout, materialize_predictions
from emberline.models.zones import zone_map_points, select_zone_features
from emberline.operators.metrics import (
    classification_report,
    confusion_matrix,
    weighted_metrics,
)
from emberline.runtime.frames import create_local_df, get_existing_columns
from emberline.runtime.parallel import run_concurrently
from emberline.schema import FOREST_FEATURES, ZONE_FEATURES

SUMMARY_SCHEMA = (
    "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, "
    "k int, n_points bigint, inertia double, silhouette double"
)


def train_forest(
    run: RunFolder, rows: DataFrame, settings: ForestSettings = ForestSettings()
) -> tuple[RiskForest, DataFrame]:
    """Train the random forest on classifier input, save it, and return it with its holdout predictions."""
    forest, predictions_df = fit_and_predict_holdout(
        rows, get_existing_columns(rows, FOREST_FEATURES), settings=settings
    )
    if forest.model is None:
        raise ValueError("Too few complete detections to train the risk forest.")
    forest.save(run.spark, run.model("forest"))
    return forest, predictions_df


def train_zones(
    run: RunFolder,
    prepared: DataFrame,
    extra_k_values: Sequence[int] = (),
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, Clustering]:
    """Fit and save the zone model. Return the clusterings for ``ZONE_COUNT`` and ``extra_k_values``, keyed by k."""
    clusterings = fit_kmeans(
        prepared,
        get_existing_columns(prepared, ZONE_FEATURES),
        sorted({ZONE_COUNT, *extra_k_values}),
        settings,
    )
    if ZONE_COUNT not in clusterings:
        raise ValueError(f"Too few different detections to find {ZONE_COUNT} zones.")
    clusterings[ZONE_COUNT].zones.save(run.spark, run.model("zones"))
    return clusterings


def _train_and_summarize_forest(
    run: RunFolder, rows: DataFrame, settings: ForestSettings
) -> dict[str, Any]:
    forest, predictions_df = train_forest(run, rows, settings)
    scored_df = materialize_predictions(predictions_df)
    tables = run.publish(
        "train",
        {
            "forest_metrics": partial(weighted_metrics, scored_df),
            "confusion_matrix": partial(confusion_matrix, scored_df),
            "classification_report": partial(classification_report, scored_df),
            "feature_importance": partial(forest.importances, run.spark),
        },
    )
    return {
        "forest_features": forest.features,
        "classes": forest.classes,
        "n_train": sum(forest.class_sizes.values()),
        **tables["forest_metrics"].withColumnRenamed("n", "n_test").first().asDict(),
    }


def _train_and_summarize_zones(
    run: RunFolder, prepared: DataFrame, settings: KMeansSettings
) -> dict[str, Any]:
    clusterings = train_zones(run, prepared, ELBOW_COUNTS, settings)
    clustering = clusterings[ZONE_COUNT]
    assigned_df = clustering.zones.assign(select_zone_features(prepared))
    tables = {"elbow_curve": partial(elbow_curve, run.spark, clusterings)}
    if {"latitude", "longitude"} <= set(assigned_df.columns):
        tables["zone_map_points"] = partial(
            zone_map_points, assigned_df, clustering.zones.names
        )
    run.publish("train", tables)
    return {
        "cluster_features": clustering.zones.features,
        "k": ZONE_COUNT,
        "n_points": clustering.n_points,
        "inertia": clustering.inertia,
        "silhouette": silhouette(assigned_df, clustering.zones.features).score,
    }


def train(
    run: RunFolder,
    forest: ForestSettings = ForestSettings(),
    kmeans: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Train both models on the full prepared table, save them with their reports, and return a one-row summary.

    If the table has no risk level, an error is raised before either model is trained or overwritten.
    """
    prepared = run.read_prepared()
    rows = classifier_input(prepared)
    with run.stage("train"):
        forest_metrics, zone_metrics = run_concurrently(
            run.spark,
            [
                partial(_train_and_summarize_forest, run, rows, forest),
                partial(_train_and_summarize_zones, run, prepared, kmeans),
            ],
        )
        metrics = forest_metrics | zone_metrics
        schema = StructType.fromDDL(SUMMARY_SCHEMA)
        run.report("train", **metrics)
        summary_df = create_local_df(
            run.spark, [[metrics[name] for name in schema.names]], schema
        )
        return run.write("train", "summary", summary_df)
