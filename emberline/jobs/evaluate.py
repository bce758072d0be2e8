"""Stage 4: reload and evaluate the saved models, and write the reports."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from emberline.jobs.run_folder import RunFolder
from emberline.models.forest import RiskForest, classifier_input
from emberline.models.silhouette import Silhouette, silhouette
from emberline.models.validation import hold_out, materialize_predictions
from emberline.models.zones import Zones, select_zone_features, zone_summary
from emberline.operators.metrics import (
    METRICS,
    classification_report,
    meets_bar,
    metric_scorecard,
    weighted_metrics,
)
from emberline.operators.reports import dashboard, insight_summary
from emberline.runtime.frames import create_local_df
from emberline.runtime.parallel import run_concurrently
from emberline.schema import RISK_COLUMN
from emberline.sources.files import exists


def _evaluate_forest(run: RunFolder, prepared: DataFrame, forest: RiskForest) -> Row:
    _, test_df = hold_out(
        classifier_input(prepared, forest.features), RISK_COLUMN, forest.settings.seed
    )
    predictions_df = materialize_predictions(forest.predict(test_df))
    metrics_df = weighted_metrics(predictions_df)
    tables = run.publish(
        "evaluate",
        {
            "forest_metrics": lambda: metrics_df,
            "classification_report": partial(classification_report, predictions_df),
            "metric_scorecard": partial(metric_scorecard, metrics_df),
            "dashboard": partial(dashboard, prepared, metrics_df),
        },
    )
    return tables["forest_metrics"].first()


def _evaluate_zones(
    run: RunFolder, prepared: DataFrame, zones: Zones
) -> tuple[float, Silhouette]:
    assignments_df = zones.assign(select_zone_features(prepared, zones.features))
    summary_df, silhouette_result = run_concurrently(
        run.spark,
        [
            lambda: run.write("evaluate", "zone_summary", zone_summary(assignments_df)),
            partial(silhouette, assignments_df, zones.features),
        ],
    )
    return summary_df.agg(F.sum("inertia")).first()[0], silhouette_result


def _compare_with_training(
    run: RunFolder, figures: list[tuple[str, str, int, float]]
) -> DataFrame:
    """Pair each recomputed metric with the value reported during training, if the training summary exists."""
    summary_path = run.path("train", "summary")
    training_metrics = (
        run.spark.read.parquet(summary_path).first().asDict()
        if exists(run.spark, summary_path)
        else {}
    )
    rows = [
        (metric, model, n_rows, training_metrics.get(metric), value)
        for metric, model, n_rows, value in figures
    ]
    schema = (
        "metric string, model string, n_rows bigint, trained double, reloaded double"
    )
    meets_threshold = when(col("model") == "forest", meets_bar(col("reloaded")))
    return create_local_df(run.spark, rows, schema).withColumn(
        "meets_bar", meets_threshold
    )


def evaluate(run: RunFolder) -> DataFrame:
    """Reload both models, rebuild the test split and recompute all metrics without retraining.

    Returns one row per metric, with the value reported during training and the recomputed value.
    """
    forest = RiskForest.load(run.spark, run.model("forest"))
    zones = Zones.load(run.spark, run.model("zones"))
    prepared = run.read_prepared()
    with run.stage("evaluate"):
        metrics, (inertia, silhouette_result) = run_concurrently(
            run.spark,
            [
                partial(_evaluate_forest, run, prepared, forest),
                partial(_evaluate_zones, run, prepared, zones),
            ],
        )
        metric_rows = [
            *((name, "forest", metrics.n, metrics[name]) for name in METRICS),
            ("inertia", "kmeans", silhouette_result.n_points, inertia),
            (
                "silhouette",
                "kmeans",
                silhouette_result.n_points,
                silhouette_result.score,
            ),
        ]
        model_scores = {
            "accuracy": metrics.accuracy,
            "f1": metrics.f1,
            "silhouette": silhouette_result.score,
        }
        insight_df = insight_summary(prepared).withColumns(
            {k: lit(v).cast("double") for k, v in model_scores.items()}
        )
        tables = run.publish(
            "evaluate",
            {
                "insight": lambda: insight_df,
                "comparison": partial(_compare_with_training, run, metric_rows),
            },
        )
        return tables["comparison"]
