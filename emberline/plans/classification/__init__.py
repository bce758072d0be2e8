"""Random forest risk classification: model input, predictions and evaluation without target leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.models import forest, validation
from emberline.operators.versions import get_confirmed_levels
from emberline.plans import inputs
from emberline.runtime.scratch import checkpoint_to_parquet
from emberline.schema import FOREST_FEATURES, HIGH, ID_COLUMN, LOW, MEDIUM, RISK_COLUMN
from emberline.sources.tables import read_table

LEAKAGE_FREE_FEATURES = tuple(name for name in FOREST_FEATURES if name != "brightness")


def _load_classifier_input(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return forest.classifier_input(
        inputs.load_forest_columns(spark, data_dir), keep=keep
    )


def _load_confirmed_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_to_parquet(
        _load_classifier_input(spark, data_dir).join(
            get_confirmed_levels(read_table(spark, data_dir, "triage_calls")), ID_COLUMN
        )
    )


def classifier_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven features and the encoded risk level for each complete prepared detection."""
    return forest.encode_target(_load_classifier_input(spark, data_dir))


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk level and class probabilities for the archive's 20% holdout set."""
    _, predictions = validation.fit_and_predict_holdout(
        _load_classifier_input(spark, data_dir), FOREST_FEATURES
    )
    level_by_column = {"p_alto": HIGH, "p_baixo": LOW, "p_medio": MEDIUM}
    probability_exprs = [
        f"coalesce(probabilities['{level}'], 0D) AS {name}"
        for name, level in level_by_column.items()
    ]
    return predictions.selectExpr(
        ID_COLUMN, RISK_COLUMN, "prediction", *probability_exprs
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return its feature importances."""
    model, _ = validation.fit_and_predict_holdout(
        _load_classifier_input(spark, data_dir), FOREST_FEATURES
    )
    return model.importances(spark)


def predict_risk_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions and a majority-class baseline, excluding brightness as it leaks the target."""
    model, predictions = validation.fit_and_predict_holdout(
        _load_classifier_input(spark, data_dir), LEAKAGE_FREE_FEATURES
    )
    baseline = lit(model.commonest_class).cast("string").alias("baseline")
    return predictions.select(ID_COLUMN, RISK_COLUMN, baseline, "prediction")


def backtest_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on earlier years, without brightness, and evaluate it on each month of the latest year."""
    return validation.backtest_latest_year(
        _load_classifier_input(spark, data_dir, "ano"), LEAKAGE_FREE_FEATURES
    )


def predict_confirmed_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on crew-confirmed risk levels and return holdout predictions alongside the brightness-based level."""
    _, predictions = validation.fit_and_predict_holdout(
        _load_confirmed_detections(spark, data_dir), FOREST_FEATURES, "confirmed_level"
    )
    return predictions.select(ID_COLUMN, "confirmed_level", RISK_COLUMN, "prediction")


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold cross-validated predictions of confirmed levels at depths 4, 8 and 12, flagging the best depth."""
    return validation.cross_validate_depths(
        _load_confirmed_detections(spark, data_dir), FOREST_FEATURES, "confirmed_level"
    )
