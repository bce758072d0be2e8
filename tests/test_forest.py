import math

import pytest
from pyspark.sql.functions import expr

from emberline.models.forest import ForestSettings, RiskForest
from emberline.models.validation import backtest_latest_year
from emberline.plans import sql
from emberline.plans.catalog import QUERIES
from emberline.schema import FOREST_FEATURES
from tests.support import connect_duckdb, rows

pytestmark = pytest.mark.concurrent

FEATURES = ["signal", "noise", "constant"]
SHALLOW_SETTINGS = ForestSettings(trees=10, depth=5)


@pytest.fixture(scope="module")
def planted(spark):
    return spark.range(1200).selectExpr(
        "id AS detection_id",
        "double(id % 100) AS signal",
        "double(hash(id)) AS noise",
        "1D AS constant",
        "if(id % 100 < 30, 'Alto', 'Baixo') AS nivel_risco",
        "2024 AS ano",
        "1 AS mes",
    )


@pytest.fixture(scope="module")
def forest(planted):
    return RiskForest.fit(planted, FEATURES, settings=SHALLOW_SETTINGS)


def labelled(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(sql.load_statement("classifier_input"))
        .df()
        .set_index("detection_id")
    )


def test_each_tree_bootstraps_from_full_training_set(spark, tmp_path):
    n_rows = 90_000
    df = spark.range(n_rows).selectExpr(
        "id AS detection_id", "id % 2 AS signal", "string(id % 2) AS nivel_risco"
    )
    RiskForest.fit(df, ["signal"], settings=ForestSettings(depth=1)).save(
        spark, str(tmp_path)
    )
    roots_df = spark.read.parquet(str(tmp_path / "trees" / "data")).where(
        "nodeData.id = 0"
    )
    sample_sizes = [
        sum(class_counts)
        for (class_counts,) in roots_df.select("nodeData.impurityStats").collect()
    ]
    assert sample_sizes == pytest.approx([n_rows] * 100, rel=0.02)


def test_forest_predicts_accurately_and_ranks_signal_feature_highest(
    spark, planted, forest
):
    predictions = forest.predict(planted).toPandas()
    assert (predictions.prediction == predictions.nivel_risco).mean() > 0.98
    assert [
        sum(probs.values()) for probs in predictions.probabilities
    ] == pytest.approx([1] * 1200)
    importances = forest.importances(spark).collect()
    assert [row.feature for row in importances] == [
        "constant",
        "noise",
        "signal",
    ] and importances[0].importance == 0


def test_training_is_independent_of_row_order_and_partitioning(planted, forest):
    refitted = RiskForest.fit(
        planted.orderBy("noise").repartition(5), FEATURES, settings=SHALLOW_SETTINGS
    )
    assert refitted.predict(planted).collect() == forest.predict(planted).collect()


def test_reloaded_forest_gives_same_predictions_and_skips_incomplete_rows(
    spark, planted, forest, tmp_path
):
    with pytest.raises(FileNotFoundError):
        RiskForest.load(spark, str(tmp_path))
    forest.save(spark, str(tmp_path))
    with_null_df = planted.withColumn(
        "noise", expr("if(detection_id > 0, noise, NULL)")
    )
    predictions = RiskForest.load(spark, str(tmp_path)).predict(with_null_df).collect()
    assert predictions == forest.predict(with_null_df).collect()
    assert [(row.scorable, row.prediction) for row in predictions[:2]] == [
        (False, None),
        (True, "Alto"),
    ]


def test_single_class_model_always_predicts_that_class(spark, planted):
    model = RiskForest.fit(
        planted.where("nivel_risco = 'Baixo'"), FEATURES, settings=SHALLOW_SETTINGS
    )
    assert rows(model.predict(planted).select("prediction").distinct()) == [("Baixo",)]
    assert {row.importance for row in model.importances(spark).collect()} == {0}


def test_backtest_is_empty_for_single_year(planted):
    assert backtest_latest_year(planted, FEATURES, SHALLOW_SETTINGS).isEmpty()


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert QUERIES["predict_risk"](spark, empty_dir).isEmpty()


def test_brightness_is_most_important_feature(spark, small_dir):
    ranked = (
        QUERIES["feature_importance"](spark, small_dir)
        .toPandas()
        .sort_values("position")
    )
    assert (
        sorted(ranked.feature) == sorted(FOREST_FEATURES)
        and ranked.importance.is_monotonic_increasing
    )
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.feature.iloc[-1] == "brightness" and ranked.importance.iloc[-1] >= 0.4


def test_forest_beats_baseline_without_brightness(spark, medium_dir):
    holdout = QUERIES["predict_risk_without_leak"](spark, medium_dir).toPandas()
    assert set(holdout.baseline) == {"Baixo"}
    assert (holdout.prediction != holdout.nivel_risco).sum() <= 0.6 * (
        holdout.baseline != holdout.nivel_risco
    ).sum()


def test_confirmed_level_predictions_beat_majority_class(spark, medium_dir):
    holdout = QUERIES["predict_confirmed_level"](spark, medium_dir).toPandas()
    assert holdout.detection_id.is_unique and set(holdout.confirmed_level) == {
        "Baixo",
        "Médio",
        "Alto",
    }
    majority_share = holdout.confirmed_level.value_counts(normalize=True).max()
    assert (
        holdout.prediction == holdout.confirmed_level
    ).mean() >= majority_share + 0.05


def test_forest_is_accurate_on_large_archive(spark, large_dir):
    holdout = QUERIES["predict_risk"](spark, large_dir).toPandas()
    assert (holdout.prediction == holdout.nivel_risco).mean() >= 0.99


def test_cross_validation_stratifies_folds_and_selects_best_depth(spark, medium_dir):
    predictions = QUERIES["cross_validate_forest"](spark, medium_dir).toPandas()
    assert set(
        predictions.groupby("detection_id")
        .fold.agg(["size", "nunique"])
        .itertuples(index=False)
    ) == {(3, 1)}
    fold_sizes = (
        predictions[predictions.is_chosen]
        .groupby(["confirmed_level", "fold"])
        .size()
        .unstack()
    )
    assert (
        list(fold_sizes.columns) == [1, 2, 3]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    )
    for _, group in predictions.groupby("max_depth"):
        support = group.confirmed_level.value_counts()
        n_predicted = group.prediction.value_counts()
        true_positives = group.prediction[
            group.prediction == group.confirmed_level
        ].value_counts()
        assert group.f1.tolist() == pytest.approx(
            [
                (2 * true_positives / (support + n_predicted) * support).sum()
                / len(group)
            ]
            * len(group)
        )
    chosen = predictions[predictions.is_chosen]
    assert chosen.max_depth.nunique() == 1 and chosen.f1.max() == predictions.f1.max()
    majority_share = chosen.confirmed_level.value_counts(normalize=True).max()
    assert (chosen.prediction == chosen.confirmed_level).mean() >= majority_share + 0.1


def test_cross_validation_is_empty_for_empty_input(spark, empty_dir):
    assert QUERIES["cross_validate_forest"](spark, empty_dir).isEmpty()
