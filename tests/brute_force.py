"""Brute-force NumPy reference implementations for validating the distributed clustering code on small inputs."""

import numpy as np


def sq_distances(points, centres):
    return sum(
        (centre_coords[:, None] - point_coords) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T)
    ).T


def run_lloyd(points, centres):
    """Run Lloyd's algorithm and return the converged centres and the iteration count."""
    for iteration in range(1, 301):
        labels = sq_distances(points, centres).argmin(axis=1)
        prev_centres = centres
        centres = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else centre
                for j, centre in enumerate(prev_centres)
            ]
        )
        if ((centres - prev_centres) ** 2).sum() <= 1e-4 * points.var(axis=0).mean():
            break
    return centres, iteration


def best_inertia(points, k):
    """Return the lowest inertia over ten k-means++ initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            costs = sq_distances(points, centres).min(axis=1)
            centres = np.vstack([centres, rng.choice(points, p=costs / costs.sum())])
        inertias.append(
            sq_distances(points, run_lloyd(points, centres)[0]).min(axis=1).sum()
        )
    return min(inertias)


def silhouette_samples(points, labels):
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        if sizes[label] > 1:
            distance_sums = np.bincount(labels, np.linalg.norm(points - point, axis=1))
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[i] = (b - a) / max(a, b)
    return scores


def exact_silhouette(points, labels):
    return silhouette_samples(points, labels).mean()
