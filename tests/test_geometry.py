"""Compare cluster sums and inertias computed over bounding boxes with brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from emberline.models import geometry
from tests.brute_force import sq_distances
from tests.support import spy_on_calls


def pack_points(points, weights):
    table = pa.table(
        [*points.T, weights], [str(axis) for axis in range(points.shape[1] + 1)]
    )
    return list(geometry.pack(table.to_batches(1000)))


def reference_cluster_sums(points, weights, centroids):
    nearest = sq_distances(points, centroids).argmin(axis=1)
    return np.column_stack(
        [
            np.bincount(nearest, term, len(centroids))
            for term in (weights, *(points.T * weights))
        ]
    )


@pytest.mark.parametrize("n_points", [1, 128, 129, 20_001])
@pytest.mark.parametrize("shape", ["heavy tails", "ties", "far from the origin"])
def test_total_sums_match_brute_force(monkeypatch, shape, n_points):
    monkeypatch.setattr(geometry, "BLOCK_POINTS", 100 * geometry.POINTS_PER_BOX)
    rng = np.random.default_rng(2)
    size = (n_points + 8, 3)
    samples = (
        rng.standard_cauchy(size)
        if shape == "heavy tails"
        else rng.integers(4, size=size).astype(float)
    )
    centroids, points = np.split(samples + 1e9 * (shape == "far from the origin"), [8])
    weights = rng.integers(1, 5, n_points).astype(float)
    models = [centroids[:1], centroids[[0, 1, 1]], centroids]
    expected = np.concatenate(
        [reference_cluster_sums(points, weights, model) for model in models]
    )
    assert geometry.total_sums(
        models, pack_points(points, weights), 3
    ) == pytest.approx(expected, rel=1e-10)


def test_total_sums_compute_distances_only_near_cluster_boundaries(monkeypatch):
    cluster_sums = geometry.cluster_sums
    point_counts = []

    def cluster_sums_spy(models, points, weights):
        point_counts.append(len(weights))
        return cluster_sums(models, points, weights)

    monkeypatch.setattr(geometry, "cluster_sums", cluster_sums_spy)
    points = np.random.default_rng(4).random((100_000, 2))
    weights = np.ones(100_000)
    sums = geometry.total_sums([points[:3]], pack_points(points, weights), 2)
    assert sums == pytest.approx(
        reference_cluster_sums(points, weights, points[:3]), rel=1e-10
    )
    assert sum(point_counts) < 15_000


@pytest.mark.parametrize("shape", ["heavy tails", "ties", "far from the origin"])
def test_total_inertias_match_brute_force(shape):
    rng, size = np.random.default_rng(5), (100_003, 2)
    samples = (
        rng.integers(9, size=size).astype(float)
        if shape == "ties"
        else rng.standard_t(2, size)
    )
    centroids, points = np.split(samples + 1e9 * (shape == "far from the origin"), [3])
    weights = rng.integers(1, 5, len(points)).astype(float)
    distances = sq_distances(points, centroids)
    expected = [
        np.bincount(distances.argmin(axis=1), term, 3)
        for term in (weights, weights * distances.min(axis=1))
    ]
    actual = geometry.total_inertias([centroids], pack_points(points, weights), 2)
    assert actual == pytest.approx(np.column_stack(expected), rel=1e-11)


def test_total_inertias_compute_distances_only_near_cluster_boundaries(monkeypatch):
    calls = spy_on_calls(monkeypatch, geometry, "cluster_inertias")
    points = np.random.default_rng(4).random((100_000, 2))
    actual = geometry.total_inertias(
        [points[:3]], pack_points(points, np.ones(100_000)), 2
    )
    assert actual[:, 1].sum() == pytest.approx(
        sq_distances(points, points[:3]).min(axis=1).sum(), rel=1e-11
    )
    assert sum(len(weights) for _, _, weights in calls) < 15_000


def test_bounding_boxes_are_narrow_along_feature_that_separates_clusters(monkeypatch):
    calls = spy_on_calls(monkeypatch, geometry, "cluster_sums")
    points = np.random.default_rng(6).normal(size=(100_000, 4)) * (1, 1, 1, 10)
    weights = np.ones(100_000)
    centroids = np.array(
        [
            cluster.mean(axis=0)
            for cluster in np.split(points[points[:, 3].argsort()], 5)
        ]
    )
    sums = geometry.total_sums([centroids], pack_points(points, weights), 4)
    assert sums == pytest.approx(
        reference_cluster_sums(points, weights, centroids), rel=1e-10
    )
    assert sum(len(weights) for _, _, weights in calls) < 8_000
