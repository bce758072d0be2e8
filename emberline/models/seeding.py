"""Greedy k-means++ initialization (Arthur and Vassilvitskii 2007) over all points, with all restarts sharing each pass.

Weighted sampling uses exponential keys: each point gets an exponential variate from a salted hash of its coordinates,
divided by its sampling weight, and the point with the smallest key is selected. The minimum can be computed per task,
and does not depend on row order or partitioning. Each pass evaluates the candidates for the next centre of every
restart, and also samples the following candidates for each of them, so k centres take k + 1 passes. Point distances are
only computed in bounding boxes that may contain the smallest key or straddle a cluster boundary.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from emberline.models.geometry import (
    PointBlock,
    block_inertias,
    squared_distances,
    unpack,
)
from emberline.schema import SEED

NUM_CANDIDATES = 4

# Sized so that a batch's random values for all draws fit in the CPU cache.
BOXES_PER_BATCH = 4

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class KMeansSettings:
    """K-means parameters. Iteration stops when the total squared centre shift falls to ``tolerance`` times the mean feature variance."""

    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = SEED


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        bits = (bits ^ (bits >> np.uint64(31))) * multiplier
    return bits


def _hash_points(points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(points.shape[1:], np.uint64)
    for coordinate in points.view(np.uint64):
        hashes = _mix_bits(hashes + coordinate)
    return hashes


def _waiting_times(points: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return an exponential variate for each draw and point. Each draw is identified by a random salt."""
    return -np.log(
        ((_mix_bits(_hash_points(points) + salts[..., None]) >> np.uint64(12)) + 0.5)
        / 2.0**52
    )


def _sampling_key_lower_bounds(block: PointBlock, salts: np.ndarray) -> np.ndarray:
    """Return a lower bound on a point's variate divided by its weight, per draw and box, using -log(u) >= 1 - u."""
    hashes = _hash_points(block.boxed[:-1])
    scales = 2.0**-52 / block.boxed[-1]
    bounds = np.empty((*salts.shape, len(hashes)))
    for boxes in (
        slice(offset, offset + BOXES_PER_BATCH)
        for offset in range(0, len(hashes), BOXES_PER_BATCH)
    ):
        random_bits = ~_mix_bits(hashes[boxes] + salts[..., None, None]) >> np.uint64(
            12
        )
        bounds[..., boxes] = (random_bits * scales[boxes]).min(axis=-1)
    return bounds


def _sample_blocks(
    blocks: Iterable[PointBlock],
    centres: np.ndarray,
    candidates: np.ndarray,
    salts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the blocks' inertia, smallest sampling key and the point with that key, per restart, candidate and draw."""
    shape = len(centres), max(candidates.shape[1], 1), salts.shape[1]
    inertias = np.zeros(shape)
    min_keys = np.full(shape, np.inf)
    sampled_points = np.zeros((*shape, centres.shape[2]))
    models = [
        np.vstack([selected, candidate])
        for selected, start_candidates in zip(centres, candidates)
        for candidate in start_candidates
    ]

    def compute_keys(
        start: int, variates: np.ndarray, distance_fn: Callable, weights: np.ndarray
    ) -> np.ndarray:
        costs = weights[None]
        if models:
            min_distances = distance_fn(centres[start]).min(axis=0, initial=np.inf)
            costs = np.minimum(min_distances, distance_fn(candidates[start])) * weights
        with np.errstate(divide="ignore", over="ignore"):
            return variates / costs[:, None]

    def scan_boxes(start: int, block: PointBlock, boxes: np.ndarray) -> None:
        for points, weights in block.opened(boxes):
            distance_fn = partial(squared_distances, points=points)
            keys = compute_keys(
                start, _waiting_times(points, salts[start]), distance_fn, weights
            )
            is_smaller = keys.min(axis=2) < min_keys[start]
            min_keys[start][is_smaller] = keys[is_smaller].min(axis=1)
            sampled_points[start][is_smaller] = points.T[
                keys[is_smaller].argmin(axis=1)
            ]

    for block in blocks:
        if models:
            inertias += (
                block_inertias(models, block)[:, 1]
                .reshape(*shape[:2], -1)
                .sum(axis=2, keepdims=True)
            )
        for start, variate_bounds in enumerate(
            _sampling_key_lower_bounds(block, salts)
        ):
            # Lower bound on every key in a box. Scan the lowest-bound boxes first, as their keys prune most of the others.
            key_bounds = compute_keys(
                start, variate_bounds, block.farthest, np.ones(1)
            ) * (1 - 1e-9)
            if key_bounds.size:
                scan_boxes(start, block, np.unique(key_bounds.argmin(axis=2)))
            scan_boxes(
                start,
                block,
                np.flatnonzero(
                    ~(key_bounds > min_keys[start][..., None]).all(axis=(0, 1))
                ),
            )
    return inertias, min_keys, sampled_points


def _run_sampling_pass(
    blocks: DataFrame, centres: np.ndarray, candidates: np.ndarray, salts: np.ndarray
) -> list[np.ndarray]:
    """Run one pass and return, per restart and candidate, the inertia if it is added and the points sampled next.

    ``centres`` and ``candidates`` have shape (starts, centres, features). With no candidates, all points are
    equally likely to be sampled.
    """
    n_starts = len(centres)
    n_candidates = max(candidates.shape[1], 1)
    n_features = centres.shape[2]
    shape = n_starts, n_candidates, salts.shape[1]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inertias, min_keys, sampled_points = _sample_blocks(
            unpack(batches, n_features), centres, candidates, salts
        )
        columns = [
            range(inertias.size),
            inertias.ravel(),
            min_keys.ravel(),
            sampled_points.reshape(-1, n_features).tolist(),
        ]
        yield pa.record_batch(columns, ["slot", "inertia", "arrival", "point"])

    partials_df = blocks.mapInArrow(
        sample_partition,
        "slot bigint, inertia double, arrival double, point array<double>",
    )
    aggregated_df = partials_df.groupBy("slot").agg(
        F.sum("inertia"), min_by("point", "arrival")
    )
    _, inertias, sampled_points = zip(*sorted(aggregated_df.collect()))
    return [
        np.reshape(inertias, shape)[..., 0],
        np.reshape(sampled_points, (*shape, n_features)),
    ]


def sample_initial_centres(
    blocks: DataFrame, n_features: int, count: int, settings: KMeansSettings
) -> np.ndarray:
    """Sample ``count`` distinct points per restart, as an array of shape (starts, count, features).

    The data must have at least that many distinct points. A restart's first k points are its centres for k clusters.
    """
    rng = np.random.default_rng(settings.seed)
    start_indices = np.arange(settings.starts)
    centres = candidates = np.zeros((settings.starts, 0, n_features))
    while centres.shape[1] < count:
        salts = rng.integers(
            2**64,
            size=(settings.starts, NUM_CANDIDATES if candidates.size else 1),
            dtype=np.uint64,
        )
        inertias, sampled_points = _run_sampling_pass(
            blocks, centres, candidates, salts
        )
        # Take the first candidate within tolerance of the minimum, so floating-point summation error cannot break ties.
        best = (inertias <= inertias.min(axis=1, keepdims=True) * (1 + 1e-9)).argmax(
            axis=1
        )
        if candidates.size:
            centres = np.concatenate(
                [centres, candidates[start_indices, best, None]], axis=1
            )
        candidates = sampled_points[start_indices, best]
    return centres
