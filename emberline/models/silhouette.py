"""Approximate mean silhouette score with Euclidean distance, using all points but no pairwise point comparisons.

MLlib's evaluator only offers squared distance, which inflates the score, and the exact computation is
quadratic. However, a point's mean distance to a zone is at least its distance to the zone's centroid, and at least
half the zone's spread. A zone can therefore be aggregated into an exponential grid, whose cells are narrow near the
centroid and double in width as the distance doubles, with a small relative error in every mean distance (Har-Peled and
Mazumdar 2004). Each cell is then scored once and weighted by its point count.

The grid resolution is independent of the data size. A cell's width is at most half its distance from the centroid.
Representing its points by their mean cancels the first-order distance error; the second-order error is about 1% per
orthogonal direction, and is corrected using the cell's total variance (``scatter``). The residual is well below 0.02.

The grid also bounds the cost. With four features a ring has under 6,600 cells, and since no point is further out
than n times the mean distance, a zone of n points has at most log2(n) rings. A zone's cells thus always fit in one task.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    rint,
    sqrt,
    xxhash64,
)

from emberline.models.geometry import squared_distances
from emberline.runtime.frames import collect_bounded, create_local_df
from emberline.runtime.scratch import cached, checkpoint

CELLS_PER_RADIUS = 4
DISTANCES_PER_BATCH = 2**17
QUERY_CELLS_PER_TASK = 1_024


class Silhouette(NamedTuple):
    """Silhouette result. ``score`` ranges from -1 to 1, and is None if there are fewer than two zones."""

    n_points: int
    n_zones: int
    score: float | None


def _moment_aggregates(features: Sequence[str]) -> list:
    total_variance = expr(" + ".join(f"var_pop({name})" for name in features))
    return [
        count("*").alias("n"),
        total_variance.alias("scatter"),
        array(*map(avg, features)).alias("mean"),
    ]


def _to_mean_matrix(cells: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(cells["mean"]).to_numpy().reshape(len(cells), -1)


def summarise(
    points: DataFrame, features: Sequence[str], zones: Sequence[Row]
) -> DataFrame:
    """Aggregate points into non-empty grid cells ``(cell, zone_id, n, scatter, mean)``. ``zones`` holds each zone's moments."""
    centre_rows = [(zone.zone_id, zone.mean) for zone in zones]
    centres_df = create_local_df(
        points.sparkSession, centre_rows, "zone_id bigint, centre array<double>"
    )
    joined_df = points.join(broadcast(centres_df), "zone_id")
    offsets = [col(name) - get("centre", axis) for axis, name in enumerate(features)]
    distance = sqrt(sum(offset * offset for offset in offsets))
    spreads_df = joined_df.groupBy("zone_id").agg(
        coalesce(nullifzero(avg(distance)), lit(1.0)).alias("spread")
    )

    scaled_offsets = [offset / col("spread") for offset in offsets]
    ring = ceil(log2(greatest(lit(1.0), *map(F.abs, scaled_offsets))))
    grid_coords = [
        rint(offset * CELLS_PER_RADIUS / F.pow(2.0, "ring"))
        for offset in scaled_offsets
    ]
    with_ring_df = joined_df.join(broadcast(spreads_df), "zone_id").withColumn(
        "ring", ring
    )
    cells = with_ring_df.groupBy("zone_id", "ring", *grid_coords).agg(
        *_moment_aggregates(features)
    )
    cell_id = monotonically_increasing_id().alias("cell")
    return checkpoint(cells.select(cell_id, "zone_id", "n", "scatter", "mean"))


def _pair_cells_with_zones(cells: DataFrame, zones: Sequence[Row]) -> DataFrame:
    """Return one row per cell and ``target`` zone: its own zone, plus every candidate for its nearest other zone.

    Candidates are pruned by bounds: the mean distance to a zone lies between the centroid distance and the RMS distance.
    """
    zone_ids, variances, centres = (
        np.array([zone[name] for zone in zones])
        for name in ("zone_id", "scatter", "mean")
    )
    chunk_size = math.ceil(DISTANCES_PER_BATCH / len(zones))

    def select_target_zones(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            is_own_zone = chunk["zone_id"].to_numpy()[:, None] == zone_ids
            sq_distances = np.where(
                is_own_zone,
                np.inf,
                squared_distances(_to_mean_matrix(chunk), centres.T),
            )
            rows, targets = np.nonzero(
                is_own_zone
                | (
                    sq_distances
                    <= (sq_distances + variances).min(axis=1, keepdims=True)
                )
            )
            yield chunk.take(rows).append_column("target", pa.array(zone_ids[targets]))

    return checkpoint(
        cells.mapInArrow(
            select_target_zones,
            cells.withColumn("target", col("zone_id").cast("bigint")).schema,
        )
    )


def _sum_distances(visitors: pa.Table, hosts: pa.Table) -> pa.Table:
    """Sum the distances from a point in each query cell (``visitors``) to all points in the target zone's cells (``hosts``)."""
    sums = np.zeros(len(visitors))
    weights = hosts["n"].to_numpy()
    if len(visitors):
        query_means = _to_mean_matrix(visitors)
        target_means = _to_mean_matrix(hosts).T.copy()
        # Within-cell variance only increases a distance in the orthogonal directions, i.e. all dimensions but one.
        query_variances, target_variances = (
            cells["scatter"].to_numpy() * (1 - 1 / len(target_means))
            for cells in (visitors, hosts)
        )
        chunk_size = math.ceil(DISTANCES_PER_BATCH / len(hosts))
        for chunk in (
            slice(offset, offset + chunk_size)
            for offset in range(0, len(visitors), chunk_size)
        ):
            sq_distances = squared_distances(query_means[chunk], target_means)
            sq_distances += query_variances[chunk, None] + target_variances
            sums[chunk] = np.sqrt(sq_distances, out=sq_distances) @ weights
    result = visitors.select(["cell", "zone_id", "n", "target"]).append_column(
        "total", [sums]
    )
    return result.append_column("target_size", [np.full(len(visitors), weights.sum())])


def _sum_scores(cells: DataFrame, zones: Sequence[Row]) -> float:
    """Sum the silhouette scores of all points. Each cogroup pairs a target zone's cells with one block of its query cells."""
    pairs_df = _pair_cells_with_zones(cells, zones)
    block_counts_df = pairs_df.groupBy("target").agg(
        ceil(count("*") / QUERY_CELLS_PER_TASK).alias("blocks")
    )
    query_cells = pairs_df.join(broadcast(block_counts_df), "target").withColumn(
        "block", pmod(xxhash64("cell"), "blocks")
    )
    target_cells = cells.join(
        broadcast(block_counts_df.toDF("zone_id", "blocks")), "zone_id"
    ).selectExpr(
        "zone_id AS target",
        "explode(sequence(0L, blocks - 1)) AS block",
        "n",
        "scatter",
        "mean",
    )

    # The data is small but compute-heavy, so set the partition count explicitly rather than deriving it from data size.
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(n_partitions, "target", "block").groupBy("target", "block")
        for df in (query_cells, target_cells)
    )
    schema = "cell bigint, zone_id bigint, n bigint, target bigint, total double, target_size bigint"
    distances_df = (
        left.cogroup(right)
        .applyInArrow(_sum_distances, schema)
        .groupBy("cell", "n")
        .agg(
            expr(
                "min(try_divide(total, target_size - 1)) FILTER (WHERE target = zone_id) AS a"
            ),
            expr("min(total / target_size) FILTER (WHERE target <> zone_id) AS b"),
        )
    )
    return (
        distances_df.agg(expr("sum(n * try_divide(b - a, greatest(a, b)))")).first()[0]
        or 0.0
    )


def silhouette(assigned: DataFrame, features: Sequence[str]) -> Silhouette:
    """Compute the mean silhouette score for ``zone_id``. Features must be non-null. A point in a singleton zone scores 0.

    Only one row per zone is collected or broadcast; an error is raised if there are too many zones to collect.
    """
    with cached(assigned.select(col("zone_id").cast("bigint"), *features)) as points:
        zones = collect_bounded(
            points.groupBy("zone_id").agg(*_moment_aggregates(features)), "zones"
        )
        n_points = sum(zone.n for zone in zones)
        if len(zones) < 2:
            return Silhouette(n_points, len(zones), None)
        cells = summarise(points, features, zones)
    return Silhouette(
        n_points, len(zones), round(_sum_scores(cells, zones) / n_points, 9)
    )
