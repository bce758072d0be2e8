"""Compare weighted sampling for k-means initialization, pruned by bounding box, with brute force."""

import numpy as np
import pytest

from emberline.models import geometry, seeding
from tests.brute_force import sq_distances
from tests.support import spy_on_calls
from tests.test_geometry import pack_points


@pytest.mark.parametrize(("n_chosen", "n_candidates"), [(0, 0), (0, 4), (3, 4)])
@pytest.mark.parametrize("shape", ["ball", "heavy tails", "far from the origin"])
def test_weighted_sampling_matches_brute_force_and_prunes_most_points(
    monkeypatch, shape, n_chosen, n_candidates
):
    monkeypatch.setattr(geometry, "BLOCK_POINTS", 200 * geometry.POINTS_PER_BOX)
    rng, size = np.random.default_rng(7), (60_001, 3)
    points = (
        rng.standard_cauchy(size) if shape == "heavy tails" else rng.normal(size=size)
    )
    points += 1e9 * (shape == "far from the origin")
    weights = rng.zipf(3, len(points)).astype(float)
    seeds = rng.integers(2**64, size=(5, 4), dtype=np.uint64)
    centres, candidates = (
        points[rng.integers(len(points), size=(5, n))] for n in (n_chosen, n_candidates)
    )
    waiting_times = seeding._waiting_times(points.T.copy(), seeds)
    calls = spy_on_calls(monkeypatch, seeding, "_waiting_times")
    inertias, _, samples = seeding._sample_blocks(
        geometry.unpack(pack_points(points, weights), 3), centres, candidates, seeds
    )
    for init_idx, candidate_idx in np.ndindex(samples.shape[:2]):
        costs = weights
        if n_candidates:
            costs = weights * sq_distances(
                points,
                np.vstack([centres[init_idx], candidates[init_idx, candidate_idx]]),
            ).min(axis=1)
            assert inertias[init_idx, candidate_idx] == pytest.approx(
                costs.sum(), rel=1e-11
            )
        assert (
            samples[init_idx, candidate_idx]
            == points[(waiting_times[init_idx] / (costs + 1e-200)).argmin(axis=1)]
        ).all()
    assert sum(evaluated_points.shape[1] for evaluated_points, _ in calls) < 0.25 * len(
        seeds
    ) * len(points)
