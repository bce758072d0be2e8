"""Compare the level-wise random forest with brute-force results and with MLlib."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from emberline.models import forest, large_forest, trees
from emberline.models.forest import ForestSettings, RiskForest
from emberline.models.large_forest import LargeForest, compute_bin_thresholds
from emberline.operators.sampling import sampling_hash
from emberline.runtime.parallel import run_concurrently
from tests.support import spy_on_calls, rows

FEATURES = ["signal", "weak", "noise", "constant"]
SHALLOW_SETTINGS = ForestSettings(trees=4, depth=3)


@pytest.fixture(scope="module")
def archive(spark):
    return spark.range(forest.MAX_ESTIMATOR_ROWS + 1, numPartitions=2).selectExpr(
        "id AS detection_id",
        "double(id % 100) AS signal",
        "double(id % 100 + id % 37) AS weak",
        "double(hash(id) % 999) AS noise",
        "1D AS constant",
        "if(id % 100 < 30, 'Alto', 'Baixo') AS nivel_risco",
    )


@pytest.fixture(scope="module")
def trained(archive):
    return RiskForest.fit(archive, FEATURES, settings=SHALLOW_SETTINGS)


def test_each_tree_uses_distinct_bootstrap_of_full_training_set(archive, trained):
    assert isinstance(trained.model, LargeForest)
    sample_sizes = [tree.counts[:, 0].sum() for tree in trained.model.trees]
    assert (
        sample_sizes == pytest.approx([archive.count()] * 4, rel=0.01)
        and len(set(sample_sizes)) == 4
    )


def test_bootstrap_weights_are_poisson_and_independent(archive):
    row_hashes = (
        archive.select(sampling_hash("bootstrap", 42))
        .toArrow()[0]
        .to_numpy()
        .view(np.uint64)
    )
    multipliers = np.random.default_rng(0).integers(
        2**64, size=20, dtype=np.uint64
    ) | np.uint64(1)
    weights = np.array(
        [
            large_forest._bootstrap_weights(row_hashes, multiplier)
            for multiplier in multipliers
        ]
    )
    assert np.bincount(weights.ravel())[:4] / weights.size == pytest.approx(
        1 / np.e / np.array([1, 1, 2, 6]), abs=0.002
    )
    assert np.cov(weights) == pytest.approx(np.eye(20), abs=0.02)


def test_tree_matches_mllib_when_sampling_is_disabled(spark, monkeypatch):
    rng = np.random.default_rng(3)
    df = pd.DataFrame(
        rng.integers([40, 9, 25, 1], size=(6000, 4)).astype(float), columns=FEATURES
    )
    df["nivel_risco"] = np.digitize(
        df.signal + 2 * df.weak + rng.normal(0, 9, 6000), [20, 35]
    ).astype(str)
    df = spark.createDataFrame(df.rename_axis("detection_id").reset_index())
    settings = ForestSettings(trees=1, depth=5, min_rows_to_split=80)
    estimator = (
        forest._estimator(4, settings).setBootstrap(False).setFeatureSubsetStrategy("4")
    )
    monkeypatch.setattr(forest, "_estimator", lambda *_: estimator)
    expected = RiskForest.fit(df, FEATURES, settings=settings)
    monkeypatch.setattr(forest, "MAX_ESTIMATOR_ROWS", 0)
    monkeypatch.setattr(large_forest, "_COPIES", np.ones(2**16, np.uint8))
    actual = RiskForest.fit(df, FEATURES, settings=settings)
    assert len(actual.model.trees[0].left) == expected.model.totalNumNodes > 15
    assert actual.predict(df).collect() == expected.predict(df).collect()
    assert actual.model.importances() == pytest.approx(
        expected.model.featureImportances.toArray()
    )


def test_training_is_independent_of_row_order_and_partitioning(
    archive, trained, monkeypatch
):
    monkeypatch.setattr(large_forest, "MIN_ROWS_PER_TASK", 100_000)
    refitted = RiskForest.fit(
        archive.repartition(3, "noise"), FEATURES, settings=SHALLOW_SETTINGS
    )
    np.testing.assert_equal(
        [vars(tree) for tree in refitted.model.trees],
        [vars(tree) for tree in trained.model.trees],
    )


def test_bins_are_equal_frequency_or_one_per_distinct_value(spark):
    df = spark.range(1000).selectExpr(
        "id AS even", "least(id, 2) AS rare", "7 AS constant"
    )
    actual = [
        thresholds.tolist() for thresholds in compute_bin_thresholds(df, df.columns, 4)
    ]
    assert actual == [[249.5, 499.5, 749.5], [0.5, 1.5], []]


def test_reloaded_forest_gives_same_predictions(spark, archive, trained, tmp_path):
    trained.save(spark, str(tmp_path))
    subset_df = archive.where("detection_id < 500")
    assert (
        RiskForest.load(spark, str(tmp_path)).predict(subset_df).collect()
        == trained.predict(subset_df).collect()
    )


def test_learns_from_weak_feature_and_scores_identical_rows_consistently(archive):
    predictions = (
        RiskForest.fit(archive, FEATURES[1:], settings=SHALLOW_SETTINGS)
        .predict(archive)
        .drop("probabilities")
        .toPandas()
    )
    assert (predictions.prediction == predictions.nivel_risco).mean() > 0.88
    assert predictions.groupby(FEATURES[1:]).prediction.nunique().max() == 1


def test_scores_unseen_values_and_skips_incomplete_rows(spark, trained):
    records = [(-1e9, -1e9, 0.0, 5.0), (1e9, 1e9, 0.0, -5.0), (None, 1.0, 0.0, 1.0)]
    predictions = (
        trained.predict(spark.createDataFrame(records, FEATURES))
        .select("scorable", "prediction")
        .collect()
    )
    assert predictions == [(True, "Alto"), (True, "Baixo"), (False, None)]


def test_large_and_small_forests_overwrite_each_other_on_save(
    spark, archive, trained, tmp_path
):
    subset_df = archive.where("detection_id < 300")
    for model in (
        trained,
        RiskForest.fit(subset_df, ["noise"], settings=SHALLOW_SETTINGS),
        trained,
    ):
        model.save(spark, str(tmp_path))
        assert (
            RiskForest.load(spark, str(tmp_path)).predict(subset_df).collect()
            == model.predict(subset_df).collect()
        )


def test_importances_identify_informative_features(spark, trained):
    importances = dict(rows(trained.importances(spark).select("feature", "importance")))
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["constant"] == 0
    )
    assert importances["signal"] + importances["weak"] > 0.99


def test_predicted_probabilities_are_mean_of_leaf_probabilities(archive, trained):
    def get_leaf_probabilities(tree, row):
        node = 0
        while tree.left[node]:
            feature_index = tree.feature[node]
            node = tree.left[node] + (
                row[FEATURES[feature_index]]
                > trained.model.thresholds[feature_index][tree.cut[node]]
            )
        return tree.counts[:, node] / tree.counts[:, node].sum()

    for row in trained.predict(archive.where("detection_id < 200")).collect():
        expected = np.mean(
            [get_leaf_probabilities(tree, row) for tree in trained.model.trees], axis=0
        )
        assert [row.probabilities[name] for name in trained.classes] == pytest.approx(
            expected
        )


def test_streaming_predictions_match_batch(spark, archive, trained, tmp_path):
    subset_df = archive.where("detection_id < 300")
    stream_predictions = []
    subset_df.repartition(2).write.parquet(str(tmp_path / "feed"))
    stream_df = (
        spark.readStream.schema(subset_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "feed"))
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: stream_predictions.extend(
            trained.predict(batch_df).collect()
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert (
        isinstance(trained.model, LargeForest)
        and sorted(stream_predictions) == trained.predict(subset_df).collect()
    )


def test_identical_rows_with_string_ids_are_all_counted(archive):
    string_id_df = archive.selectExpr(
        "concat('copy-', detection_id) AS detection_id", "signal", "nivel_risco"
    )
    fitted = RiskForest.fit(string_id_df, ["signal"], settings=SHALLOW_SETTINGS)
    expected = [fitted.class_sizes[name] for name in fitted.classes]
    assert all(
        tree.counts[:, 0] == pytest.approx(expected, rel=0.02)
        for tree in fitted.model.trees
    )


def test_concurrent_fits_each_reach_their_configured_depth(spark, archive):
    fits = [
        partial(
            RiskForest.fit,
            archive,
            FEATURES[1:3],
            settings=replace(SHALLOW_SETTINGS, depth=depth),
        )
        for depth in (1, 2)
    ]
    assert [
        {tree.depth for tree in fitted.model.trees}
        for fitted in run_concurrently(spark, fits)
    ] == [{1}, {2}]


def test_cached_row_uses_twenty_bytes_regardless_of_tree_count():
    batch = pa.record_batch(
        [np.arange(100.0)] * 11 + [np.zeros(100), np.arange(100)], list("abcdefghijklm")
    )
    (packed,) = large_forest._pack_batches(
        [np.arange(127.0)] * 11, np.dtype(np.uint8), [batch]
    )
    assert sum(len(column[0].as_py()) for column in packed.columns) == 20 * 100


def test_fit_handles_constant_feature_and_single_class(spark, archive):
    single_class_df = archive.selectExpr(
        "detection_id", "constant", "'Baixo' AS nivel_risco"
    )
    fitted = RiskForest.fit(single_class_df, ["constant"], settings=SHALLOW_SETTINGS)
    assert [len(tree.left) for tree in fitted.model.trees] == [1] * 4
    assert rows(fitted.predict(single_class_df).select("prediction").distinct()) == [
        ("Baixo",)
    ]
    assert rows(fitted.importances(spark)) == [("constant", 0, 1)]


@pytest.mark.parametrize("n_bins", [128, 1000])
@pytest.mark.parametrize("depth", [0, 1, 4, 5, 9])
def test_rows_are_routed_to_leaves_without_lookups_in_top_levels(
    monkeypatch, depth, n_bins
):
    rng = np.random.default_rng(8)
    tree = trees.Tree.root(2)
    nodes = np.zeros(1, np.intp)
    for _ in range(depth):
        splits = np.column_stack(
            [
                rng.integers([3, n_bins - 1], size=(len(nodes), 2)),
                np.full((len(nodes), 4), 9),
            ]
        )
        splits[1::3, 0] = -1
        tree, nodes = tree.deepened(nodes, splits, 1)
    columns = rng.integers(n_bins, size=(3, 900), dtype=np.min_scalar_type(n_bins))
    row_indices = np.arange(1, 900, 2)
    expected = np.zeros(len(row_indices), int)
    for _ in range(depth):
        child = tree.left[expected] + (
            columns[tree.feature[expected], row_indices] > tree.cut[expected]
        )
        expected = np.where(tree.left[expected] > 0, child, expected)
    lookups = spy_on_calls(monkeypatch, trees, "_pick")
    assert tree.routes().leaves(columns, row_indices).tolist() == expected.tolist()
    assert len(lookups) <= 1 + 3 * max(depth - 4, 0)


def test_fit_depths_shares_passes_and_matches_standalone_fit(archive, monkeypatch):
    standalone = RiskForest.fit(archive, FEATURES[1:3], settings=SHALLOW_SETTINGS)
    passes = spy_on_calls(monkeypatch, large_forest, "_best_splits")
    forests = RiskForest.fit_depths(
        archive, FEATURES[1:3], [1, 3, 4], settings=SHALLOW_SETTINGS
    )
    assert len(passes) == 4 and forests[1].settings == standalone.settings
    assert [max(tree.depth for tree in fitted.model.trees) for fitted in forests] == [
        1,
        3,
        4,
    ]
    np.testing.assert_equal(
        *(
            [vars(tree) for tree in fitted.model.trees]
            for fitted in (forests[1], standalone)
        )
    )


def _packed_rows(block):
    batch = pa.record_batch(
        {
            "block": [block.tobytes()],
            "tickets": [np.arange(len(block), dtype=np.uint64).tobytes()],
        }
    )
    return list(large_forest._unpack_batches([batch], block.dtype))


@pytest.mark.parametrize("n_bins", [(128, 7, 40), (1000, 2, 300)])
def test_histograms_match_bootstrap_counts_for_each_frontier_node(monkeypatch, n_bins):
    monkeypatch.setattr(trees, "ROWS_PER_STEP", 100)
    monkeypatch.setattr(large_forest, "ROWS_PER_BLOCK", 1000)
    rng, tree, nodes, n_bins = (
        np.random.default_rng(5),
        trees.Tree.root(4),
        np.zeros(1, np.intp),
        np.array(n_bins),
    )
    block = rng.integers([*n_bins, 3], size=(5003, 4)).astype(
        np.min_scalar_type(n_bins.max())
    )
    weights, row_nodes = rng.poisson(size=len(block)).astype(np.uint8), np.zeros(
        len(block), int
    )
    samples = [(chunk, weights[row_ids]) for chunk, row_ids in _packed_rows(block)]
    for _ in range(12):
        frontier = tree.frontier(nodes, n_bins, 2, rng)
        expected = [
            np.bincount(
                block[:, feature],
                weights * (row_nodes == node) * (block[:, -1] == label),
                n_bins[feature],
            )
            for label in range(4)
            for node, feature_subset in zip(nodes, frontier.drawn)
            for feature in feature_subset
        ]
        histogram = frontier.histogram(samples)
        np.testing.assert_array_equal(histogram, np.concatenate(expected))
        tree, nodes = tree.deepened(
            nodes, frontier.best_splits(histogram.astype(np.int64), 5), 5
        )
        child = tree.left[row_nodes] + (
            block[np.arange(len(block)), tree.feature[row_nodes]] > tree.cut[row_nodes]
        )
        row_nodes = np.where(tree.left[row_nodes] > 0, child, row_nodes)


def test_histogram_skips_lookups_for_rows_in_shallow_leaves(monkeypatch):
    tree = trees.Tree.root(2)
    nodes = np.zeros(1, np.intp)
    for split_bin in range(89, 99):
        tree, nodes = tree.deepened(nodes, np.array([0, split_bin, 9, 0, 9, 9]), 1)
    block = np.column_stack([np.arange(1000) % 100, np.zeros(1000)]).astype(np.uint8)
    frontier = tree.frontier(nodes, np.array([100]), 1, np.random.default_rng(0))
    lookups = spy_on_calls(monkeypatch, trees, "_pick")
    histogram = frontier.histogram(
        (chunk, np.ones(len(row_ids), np.uint8))
        for chunk, row_ids in _packed_rows(block)
    )
    assert histogram[99] == histogram.sum() == 10
    assert max(len(indices) for _, indices in lookups) < 100
