"""Holdout evaluation, cross-validation and backtesting for the random forest."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from emberline.models.forest import ForestSettings, RiskForest
from emberline.operators.metrics import LABEL_COLUMNS, weighted_metrics
from emberline.operators.sampling import stratified_folds, stratified_split
from emberline.runtime.frames import translate
from emberline.runtime.parallel import run_concurrently
from emberline.runtime.scratch import checkpoint, checkpoint_to_parquet
from emberline.schema import ID_COLUMN, RISK_COLUMN, RISK_LEVELS


def hold_out(df: DataFrame, target: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return a stratified 80/20 train/test split. The split is deterministic for the same ids and seed."""
    split_df = stratified_split(df, target, seed=seed, allow_lone_rows=True)
    return split_df.filter("split = 'train'").drop("split"), split_df.filter(
        "split = 'test'"
    ).drop("split")


def fit_and_predict_holdout(
    df: DataFrame,
    features: Sequence[str],
    target: str = RISK_COLUMN,
    settings: ForestSettings = ForestSettings(),
) -> tuple[RiskForest, DataFrame]:
    """Train on 80% of a materialized table; return the forest and its predictions for the remaining 20%."""
    train_df, test_df = hold_out(df, target, settings.seed)
    forest = RiskForest.fit(train_df, features, target, settings)
    return forest, forest.predict(test_df)


def materialize_predictions(
    predictions: DataFrame, target: str = RISK_COLUMN
) -> DataFrame:
    """Select the label columns that the metrics expect, and checkpoint them so inference runs once for all reports."""
    return checkpoint(predictions.select(target, "prediction").toDF(*LABEL_COLUMNS))


def cross_validate_depths(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    depths: Sequence[int] = (4, 8, 12),
    folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the out-of-fold prediction for every row of a materialized table, for each ``max_depth``.

    ``f1`` is a depth's support-weighted F1 over all rows. ``is_chosen`` marks the best depth, with ties going to the smallest.
    """
    folds_df = stratified_folds(df, target, folds, settings.seed)

    def predict_fold(forest: RiskForest, fold: int) -> DataFrame:
        fold_predictions = forest.predict(folds_df.filter(col("fold") == fold))
        depth = lit(forest.settings.depth).alias("max_depth")
        return checkpoint_to_parquet(
            fold_predictions.select(depth, ID_COLUMN, target, "fold", "prediction")
        )

    def fit_and_predict_fold(fold: int) -> DataFrame:
        forests = RiskForest.fit_depths(
            folds_df.filter(col("fold") != fold), features, depths, target, settings
        )
        predict_tasks = [partial(predict_fold, forest, fold) for forest in forests]
        return reduce(DataFrame.union, run_concurrently(df.sparkSession, predict_tasks))

    fold_tasks = [partial(fit_and_predict_fold, fold + 1) for fold in range(folds)]
    predictions = reduce(DataFrame.union, run_concurrently(df.sparkSession, fold_tasks))
    metrics_df = weighted_metrics(
        predictions.withColumnsRenamed(
            dict(zip((target, "prediction"), LABEL_COLUMNS))
        ),
        ["max_depth"],
    )
    f1_by_depth = dict.fromkeys(sorted(depths), 0.0) | dict(
        metrics_df.select("max_depth", "f1").collect()
    )
    best_depth = max(f1_by_depth, key=lambda depth: round(f1_by_depth[depth], 12))
    depth = col("max_depth")
    return predictions.withColumns(
        {
            "f1": translate(depth, f1_by_depth, "double"),
            "is_chosen": depth == best_depth,
        }
    )


def backtest_latest_year(
    df: DataFrame, features: Sequence[str], settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on all years before the latest, then count the latest year's predictions by month and actual risk level.

    With only one year there is no training data, so the result is empty.
    """
    (latest_year,) = df.agg(F.max("ano")).first()
    forest = RiskForest.fit(
        df.filter(col("ano") < latest_year), features, settings=settings
    )
    predictions = forest.predict(df.filter(col("ano") == latest_year)).filter(
        "scorable"
    )
    prediction_counts = [
        count_if(col("prediction") == level).alias(name)
        for level, name in zip(RISK_LEVELS, ("as_baixo", "as_medio", "as_alto"))
    ]
    recall = expr(f"count_if(prediction = {RISK_COLUMN}) / count(*) AS recall")
    return predictions.groupBy("mes", RISK_COLUMN).agg(
        count("*").alias("support"), *prediction_counts, recall
    )
