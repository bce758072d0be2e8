"""Test clustering and silhouette scores against brute-force NumPy implementations."""

import numpy as np
import pytest

from emberline.models import kmeans, zones
from emberline.models import silhouette as scoring
from emberline.models.seeding import KMeansSettings, sample_initial_centres
from emberline.plans import inputs
from emberline.plans.catalog import QUERIES
from emberline.runtime.frames import create_local_df
from emberline.schema import ZONE_FEATURES, ZONE_NAMES
from tests.brute_force import (
    best_inertia,
    exact_silhouette,
    run_lloyd,
    silhouette_samples,
    sq_distances,
)
from tests.support import assert_matches_sql

FEATURES = list(ZONE_FEATURES)
POINT_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def load_points_pdf(spark, data_dir):
    return (
        inputs.load_zone_points(spark, data_dir)
        .toPandas()
        .set_index("detection_id")
        .sort_index()
    )


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_refine_zone_centres_matches_lloyds_algorithm(
    spark, folders, monkeypatch, folder
):
    data_dir = folders[folder]
    if folder == "awkward":
        monkeypatch.setattr(kmeans, "MAX_COLLECTED_TASKS", 0)
    points = load_points_pdf(spark, data_dir).to_numpy()
    centres, iterations = run_lloyd(
        points, np.array(list(inputs.given_zones(spark, data_dir).centres.values()))
    )
    refined_pdf = (
        QUERIES["refine_zone_centres"](spark, data_dir)
        .toPandas()
        .sort_values("zone_id")
    )
    distances = sq_distances(points, centres)
    assert refined_pdf[FEATURES].to_numpy() == pytest.approx(centres, rel=1e-10)
    assert set(refined_pdf["rounds"]) == {iterations}
    assert (
        refined_pdf.n.tolist()
        == np.bincount(distances.argmin(axis=1), minlength=len(centres)).tolist()
    )
    assert refined_pdf.inertia.sum() == pytest.approx(distances.min(axis=1).sum())


@pytest.mark.concurrent
def test_fit_kmeans_converges_and_names_zones_by_frp(spark, small_dir):
    points = load_points_pdf(spark, small_dir).to_numpy()
    zones_pdf = (
        QUERIES["fit_kmeans"](spark, small_dir)
        .toPandas()
        .sort_values("frp", ascending=False)
    )
    distances = sq_distances(points, zones_pdf[FEATURES].to_numpy())
    assert tuple(zones_pdf.name) == ZONE_NAMES
    assert zones_pdf.n.tolist() == np.bincount(distances.argmin(axis=1)).tolist()
    assert zones_pdf.pct.sum() == pytest.approx(100)
    assert zones_pdf.inertia.sum() == pytest.approx(distances.min(axis=1).sum())
    assert zones_pdf.inertia.sum() <= 1.02 * best_inertia(points, 3)


@pytest.mark.concurrent
def test_elbow_curve_inertia_decreases_and_is_close_to_reference(spark, small_dir):
    points = load_points_pdf(spark, small_dir).to_numpy()
    curve = QUERIES["elbow_curve"](spark, small_dir).collect()
    assert [(row.k, row.is_chosen) for row in curve] == [
        (k, k == 3) for k in range(2, 9)
    ]
    assert (np.diff([row.inertia for row in curve]) < 0).all()
    for row in curve:
        assert row.inertia == pytest.approx(
            sq_distances(points, np.array(row.centres)).min(axis=1).sum()
        )
        assert row.inertia <= 1.05 * best_inertia(points, row.k)


@pytest.mark.concurrent
def test_fit_kmeans_scaled_converges_and_orders_clusters_by_longitude(spark, small_dir):
    points = load_points_pdf(spark, small_dir)
    scaled_pdf = (points - points.min()) / (points.max() - points.min())
    labelled_pdf = (
        QUERIES["fit_kmeans_scaled"](spark, small_dir)
        .toPandas()
        .set_index("detection_id")
        .sort_index()
    )
    centres_pdf = scaled_pdf.groupby(labelled_pdf.cluster_id).mean()
    distances = sq_distances(scaled_pdf.to_numpy(), centres_pdf.to_numpy())
    assert (
        labelled_pdf.index.equals(points.index)
        and centres_pdf.longitude.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == labelled_pdf.cluster_id).mean() >= 0.99
    assert labelled_pdf.sq_distance.sum() == pytest.approx(
        distances.min(axis=1).sum(), rel=0.005
    )
    assert labelled_pdf.sq_distance.sum() <= 1.02 * best_inertia(
        scaled_pdf.to_numpy(), 3
    )


@pytest.mark.concurrent
def test_k_is_capped_at_distinct_point_count_with_extreme_outlier(spark):
    records = [(0, 0, 300, 1)] * 50 + [
        (0, 0, 300, 1.1),
        (0, 0, 300.1, 1),
        (0, 0, 300, 1e6),
        (0, 0, None, 1),
    ]
    fits = kmeans.fit_kmeans(
        create_local_df(spark, records, POINT_SCHEMA), FEATURES, kmeans.ELBOW_COUNTS
    )
    assert list(fits) == [2, 3, 4]
    assert sorted(fits[4].sizes.values()) == [1, 1, 1, 50]
    assert kmeans.fit_at_most_k(
        create_local_df(spark, records[:50], POINT_SCHEMA), FEATURES
    ).sizes == {0: 50}


@pytest.mark.concurrent
def test_close_points_stay_distinct_with_extreme_outlier(spark):
    records = [(0, 0, 300, 1 + step / 10) for step in range(9)] + [(0, 0, 300, 1e12)]
    fits = kmeans.fit_kmeans(
        create_local_df(spark, records, POINT_SCHEMA), FEATURES, kmeans.ELBOW_COUNTS
    )
    assert list(fits) == list(range(2, 9)) and all(
        min(fit.sizes.values()) > 0 for fit in fits.values()
    )
    assert [fits[k].inertia for k in (2, 3, 8)] == pytest.approx([0.6, 0.15, 0.01])


@pytest.mark.concurrent
def test_fit_kmeans_inertia_is_close_to_reference_on_large_dataset(spark, large_dir):
    points = load_points_pdf(spark, large_dir).to_numpy()
    zones_pdf = QUERIES["fit_kmeans"](spark, large_dir).toPandas()
    assert zones_pdf.inertia.sum() == pytest.approx(
        sq_distances(points, zones_pdf[FEATURES].to_numpy()).min(axis=1).sum()
    )
    assert zones_pdf.inertia.sum() <= 1.02 * best_inertia(points, 3)


@pytest.mark.concurrent
def test_initial_centre_sampling_is_weighted_by_point_frequency(spark):
    df = create_local_df(spark, [(1.0,)] * 8 + [(2.0,), (3.0,)], "frp double")
    with kmeans._cache_points(df, ["frp"]) as points:
        initial_centres = sample_initial_centres(
            points.blocks, 1, 3, KMeansSettings(starts=400)
        )[:, :, 0]
    assert (initial_centres[:, 0] == 1).mean() == pytest.approx(0.8, abs=0.06)
    assert (np.sort(initial_centres) == [1, 2, 3]).all()


@pytest.mark.concurrent
def test_fit_kmeans_is_independent_of_partitioning(spark, small_dir):
    points = inputs.load_zone_points(spark, small_dir)
    baseline_fit, repartitioned_fit = (
        kmeans.fit_kmeans(df, FEATURES, [5])[5]
        for df in (points, points.repartition(7))
    )
    assert (
        baseline_fit.sizes == repartitioned_fit.sizes
        and baseline_fit.inertias == pytest.approx(repartitioned_fit.inertias)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", ["fit_kmeans", "elbow_curve", "fit_kmeans_scaled"])
def test_empty_input_returns_no_clusters(spark, hollow_dir, name):
    assert QUERIES[name](spark, hollow_dir).isEmpty()


@pytest.mark.concurrent
def test_empty_clusters_keep_initial_centres(spark, hollow_dir):
    refined_rows = QUERIES["refine_zone_centres"](spark, hollow_dir).collect()
    assert {row.zone_id: list(row[1:5]) for row in refined_rows} == inputs.given_zones(
        spark, hollow_dir
    ).centres
    assert {row[5:] for row in refined_rows} == {(0, 0.0, 1)}


def test_assign_zones_matches_sql_above_unroll_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(zones, "MAX_UNROLLED_CENTRES", 1)
    assert_matches_sql(
        QUERIES["assign_zones"](spark, awkward_dir), "assign_zones", awkward_dir
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_zone_silhouette_matches_brute_force(spark, folders, folder):
    data_dir = folders[folder]
    points = load_points_pdf(spark, data_dir).to_numpy()
    labels = sq_distances(
        points, np.array(list(inputs.given_zones(spark, data_dir).centres.values()))
    ).argmin(axis=1)
    expected = (len(points), len(set(labels)), exact_silhouette(points, labels))
    assert tuple(QUERIES["zone_silhouette"](spark, data_dir).first()) == pytest.approx(
        expected, abs=0.005
    )


def compute_silhouette(spark, points, labels):
    records = [
        (int(label), *point)
        for label, point in zip(labels, np.asarray(points, float).tolist())
    ]
    features = FEATURES[: len(points[0])]
    schema = ", ".join(["zone_id bigint", *(f"{name} double" for name in features)])
    return scoring.silhouette(create_local_df(spark, records, schema), features).score


@pytest.mark.concurrent
@pytest.mark.parametrize("n_features", [3, 4])
@pytest.mark.parametrize(
    "shape", ["ball", "line", "heavy tails", "far outlier", "a third alike"]
)
def test_silhouette_is_within_tolerance_on_difficult_distributions(
    spark, shape, n_features
):
    rng = np.random.default_rng(5)
    size = (3000, n_features)
    points = (
        rng.standard_cauchy(size) if shape == "heavy tails" else rng.normal(size=size)
    )
    if shape == "line":
        points[:, 1:] = 7
    elif shape == "far outlier":
        points[0] = 1e4
    elif shape == "a third alike":
        points[:1000] = 0.4
    labels = np.digitize(points[:, 0], [-0.5, 0.5])
    assert compute_silhouette(spark, points, labels) == pytest.approx(
        exact_silhouette(points, labels), abs=0.01
    )


@pytest.mark.concurrent
def test_silhouette_handles_singleton_cluster_duplicate_points_and_single_zone(spark):
    collinear_points = [(x, 0, 0, 0) for x in (0, 2, 10, 12, 30)]
    assert compute_silhouette(
        spark, collinear_points, [0, 0, 1, 1, 2]
    ) == pytest.approx(0.638384, abs=1e-6)
    assert compute_silhouette(spark, [(1, 1, 1, 1)] * 4, [0, 0, 1, 1]) == 0
    assert compute_silhouette(spark, collinear_points, [0] * 5) is None


def test_silhouette_scales_to_many_zones_and_cells(spark, monkeypatch):
    original_summarise = scoring.summarise
    cell_counts = []

    def summarise_spy(*args):
        cells_df = original_summarise(*args)
        cell_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(scoring, "summarise", summarise_spy)
    # Zones lie along one axis, so a point's nearest other zone is adjacent to its own
    # and the brute-force reference only needs three zones at a time.
    points = np.random.default_rng(1).random((120_000, 4)) * (600, 1, 1, 1)
    labels = points[:, 0].astype(int)
    zone_masks = ((zone, np.abs(labels - zone) <= 1) for zone in range(600))
    score_sum = sum(
        silhouette_samples(points[mask], labels[mask])[labels[mask] == zone].sum()
        for zone, mask in zone_masks
    )
    assert compute_silhouette(spark, points, labels) == pytest.approx(
        score_sum / len(points), abs=0.002
    )
    assert cell_counts[0] > 100_000
