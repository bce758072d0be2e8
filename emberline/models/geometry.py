"""NumPy k-means kernels that tasks run on blocks of points. Point arrays have shape (features, points)."""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Nearby points are grouped into bounding boxes, and nearby boxes into blocks. A batch fits in the CPU cache.
POINTS_PER_BOX = 128
BLOCK_POINTS = 2_048 * POINTS_PER_BOX
POINTS_PER_BATCH = 64 * POINTS_PER_BOX

# Up to this many points, bounding boxes give no speedup, so points are summed in input order.
BOXING_THRESHOLD = 20_000


def _kd_sort(columns: np.ndarray, feature_stds: np.ndarray) -> None:
    """Sort weighted points in place into k-d tree order, so that each box holds nearby points.

    Centres differ most along features with a high standard deviation, so boxes that are narrow along those features
    cross fewer cluster boundaries.
    """
    if columns.shape[1] > POINTS_PER_BOX:
        split_index = math.ceil(columns.shape[1] / POINTS_PER_BOX) // 2 * POINTS_PER_BOX
        order = columns[
            (np.ptp(columns[:-1], axis=1) * feature_stds).argmax()
        ].argpartition(split_index)
        for column in columns:
            column[:] = column.take(order)
        _kd_sort(columns[:, :split_index], feature_stds)
        _kd_sort(columns[:, split_index:], feature_stds)


def _split_into_boxes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the full boxes, shaped (columns, boxes, points), and the remaining points. Small inputs get no boxes."""
    n_boxes = (
        columns.shape[1] // POINTS_PER_BOX if columns.shape[1] > BOXING_THRESHOLD else 0
    )
    return (
        columns[:, : n_boxes * POINTS_PER_BOX].reshape(
            len(columns), n_boxes, POINTS_PER_BOX
        ),
        columns[:, n_boxes * POINTS_PER_BOX :],
    )


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise a partition's double columns (weight last) into binary blocks, so later passes avoid per-row copies.

    ``boxes`` holds the lower and upper bounds, total weight and weighted sums of each box in the ``block``.
    """
    blocks = [
        np.array([column.to_numpy() for column in batch.columns])
        for batch in filter(len, batches)
    ]
    if sum(block.shape[1] for block in blocks) > BOXING_THRESHOLD:
        columns = np.hstack(blocks)
        blocks.clear()
        _kd_sort(columns, np.array([column.std() for column in columns[:-1]]))
        blocks = [
            columns[:, start : start + BLOCK_POINTS]
            for start in range(0, columns.shape[1], BLOCK_POINTS)
        ]
    for block in blocks:
        points, weights = np.split(_split_into_boxes(block)[0], [-1])
        boxes = np.vstack(
            [
                points.min(axis=2),
                points.max(axis=2),
                weights.sum(axis=2),
                (points * weights).sum(axis=2),
            ]
        )
        yield pa.record_batch({"block": [block.tobytes()], "boxes": [boxes.tobytes()]})


class PointBlock(NamedTuple):
    """A block of boxed and unboxed weighted points, with each box's bounds, total weight and weighted ``sums``."""

    boxed: np.ndarray
    rest: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    def extents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each box's midpoint, half-widths and floating-point error scale."""
        error_scales = (np.square(self.lows) + np.square(self.highs)).sum(axis=0)
        return (self.lows + self.highs) / 2, (self.highs - self.lows) / 2, error_scales

    def farthest(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance from each centre to the farthest corner of each box, shaped (k, boxes)."""
        return np.square(
            np.maximum(centres[..., None] - self.lows, self.highs - centres[..., None])
        ).sum(axis=1)

    def opened(self, boxes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of points and weights from the given boxes, followed by the unboxed points."""
        boxes_per_batch = POINTS_PER_BATCH // POINTS_PER_BOX
        for start in range(0, len(boxes), boxes_per_batch):
            columns = np.array(
                [
                    column.take(boxes[start : start + boxes_per_batch], axis=0).ravel()
                    for column in self.boxed
                ]
            )
            yield columns[:-1], columns[-1]
        if self.rest.size:
            yield self.rest[:-1], self.rest[-1]


def unpack(batches: Iterable[pa.RecordBatch], n_features: int) -> Iterator[PointBlock]:
    """Deserialise the blocks produced by :func:`pack`."""
    for batch in batches:
        for packed in zip(batch["block"], batch["boxes"]):
            columns, boxes = (np.frombuffer(part.as_buffer()) for part in packed)
            box_stats = np.split(
                boxes.reshape(3 * n_features + 1, -1), [n_features, 2 * n_features]
            )
            yield PointBlock(
                *_split_into_boxes(columns.reshape(n_features + 1, -1)), *box_stats
            )


def squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances from centres of shape (k, features) to the points, shaped (k, points)."""
    total = np.zeros((len(centres), points.shape[1]))
    for axis, values in enumerate(points):
        diffs = values - centres[:, axis, None]
        total += np.square(diffs, out=diffs)
    return total


def cluster_sums(
    models: Sequence[np.ndarray], points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per centre of each model: the total weight of its assigned points, then their weighted sums.

    Centres are ranked with a matrix product. Near-ties within floating-point error fall back to direct distances.
    """
    terms = np.vstack([weights, points * weights]).T
    augmented = np.vstack([points, np.ones(len(weights))])
    squared_norms = np.square(points).sum(axis=0)
    sums = []
    for centres in models:
        scores = (
            np.column_stack([centres, np.square(centres).sum(axis=1) / -2]) @ augmented
        )
        best_scores = scores.max(axis=0)
        assignments = scores >= best_scores - 1e-12 * (
            squared_norms + np.abs(best_scores)
        )
        if np.count_nonzero(assignments) > len(weights):
            ambiguous = np.flatnonzero(assignments.sum(axis=0) > 1)
            nearest = squared_distances(centres, points[:, ambiguous]).argmin(axis=0)
            assignments[:, ambiguous] = np.arange(len(centres))[:, None] == nearest
        sums.append(assignments.astype(float) @ terms)
    return np.concatenate(sums)


def cluster_inertias(
    models: Sequence[np.ndarray], points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per centre of each model: the total weight and inertia of its assigned points."""
    totals = []
    for centres in models:
        distances = squared_distances(centres, points)
        nearest, terms = distances.argmin(axis=0), (
            weights,
            weights * distances.min(axis=0),
        )
        totals.append(
            np.column_stack(
                [np.bincount(nearest, term, len(centres)) for term in terms]
            )
        )
    return np.concatenate(totals)


def _assign_boxes_to_centres(
    centres: np.ndarray,
    midpoints: np.ndarray,
    half_widths: np.ndarray,
    error_scales: np.ndarray,
) -> np.ndarray:
    """Return a (k, boxes) mask, true where a centre is nearest throughout a box by more than floating-point error."""
    distances = squared_distances(centres, midpoints)
    nearest = distances.argmin(axis=0)
    margins = distances * (1 - 1e-9) - distances.min(axis=0)
    for coordinates, half_width in zip(centres.T, half_widths):
        margins -= (2 * np.abs(coordinates - coordinates[:, None])).take(
            nearest, axis=1
        ) * half_width
    candidates = ~(margins > 1e-9 * error_scales)
    return candidates & (candidates.sum(axis=0) == 1)


def total_sums(
    models: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch], n_features: int
) -> np.ndarray:
    """Compute :func:`cluster_sums` over all packed points, scanning only boxes that may cross a cluster boundary.

    All other boxes contribute their precomputed sums, which gives the same totals (Kanungo et al. 2002).
    """
    totals = [np.zeros((len(centres), n_features + 1)) for centres in models]
    for block in unpack(batches, n_features):
        extents = block.extents()
        for centres, total in zip(models, totals):
            assignments = _assign_boxes_to_centres(centres, *extents)
            total += assignments.astype(float) @ block.sums.T
            for batch in block.opened(np.flatnonzero(~assignments.any(axis=0))):
                total += cluster_sums([centres], *batch)
    return np.concatenate(totals)


def block_inertias(models: Sequence[np.ndarray], block: PointBlock) -> np.ndarray:
    """Compute :func:`cluster_inertias` for a block, using central moments for boxes that lie within one cluster."""
    weights = block.sums[0]
    means = block.sums[1:] / block.sums[0]
    extents = block.extents()
    offsets = block.boxed[:-1] - means[..., None]
    weighted_offsets = offsets * block.boxed[-1]
    # The means have rounding error, so the weighted offsets do not sum to exactly zero.
    residuals = weighted_offsets.sum(axis=2)
    sum_squares = (weighted_offsets * offsets).sum(axis=(0, 2))
    totals = []
    for centres in models:
        assignments = _assign_boxes_to_centres(centres, *extents)
        nearest, boxes = np.nonzero(assignments)
        diffs = means[:, boxes] - centres[nearest].T
        inertias = sum_squares[boxes] + (
            diffs * (weights[boxes] * diffs + 2 * residuals[:, boxes])
        ).sum(axis=0)
        box_totals = np.column_stack(
            [
                np.bincount(nearest, term, len(centres))
                for term in (weights[boxes], inertias)
            ]
        )
        unassigned_batches = block.opened(np.flatnonzero(~assignments.any(axis=0)))
        totals.append(
            sum(
                (cluster_inertias([centres], *batch) for batch in unassigned_batches),
                box_totals,
            )
        )
    return np.concatenate(totals)


def total_inertias(
    models: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch], n_features: int
) -> np.ndarray:
    """Compute :func:`cluster_inertias` over all packed points."""
    zero_totals = np.zeros((sum(map(len, models)), 2))
    return sum(
        (block_inertias(models, block) for block in unpack(batches, n_features)),
        zero_totals,
    )


def update_centres(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the cluster means as new centres, and the total squared shift. Empty clusters keep their centre."""
    weight = sums[:, :1]
    new_centres = np.divide(sums[:, 1:], weight, out=centres.copy(), where=weight > 0)
    return new_centres, float(np.square(new_centres - centres).sum())
