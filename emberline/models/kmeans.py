"""Distributed Euclidean k-means over a full table.

MLlib's estimator runs a single initialisation, does not accept initial centres and fits one model at a time. Zone
fitting needs either the best of several initialisations for several values of k, or user-supplied centres. This module
therefore implements Lloyd's algorithm: each pass over the cached points updates every run for every k, and tasks
return only aggregates. Runs are compared by their inertia on all points.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from emberline.models.geometry import update_centres, pack, total_inertias, total_sums
from emberline.models.seeding import KMeansSettings, sample_initial_centres
from emberline.models.zones import Zones, find_intensity_column
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.runtime.frames import create_local_df
from emberline.runtime.scratch import cached

ZONE_COUNT = 3
ELBOW_COUNTS = tuple(range(2, 9))

MIN_POINTS_PER_TASK = 20_000
MAX_POINTS_PER_TASK = 2_000_000

# Above this task count, partial aggregates are merged in a shuffle before being collected to the driver.
MAX_COLLECTED_TASKS = 256


@dataclass(frozen=True)
class Clustering:
    """Fitted zones, with each zone's size and inertia on the training points."""

    zones: Zones
    sizes: dict[int, int]
    inertias: dict[int, float]
    iterations: int

    @classmethod
    def empty(cls, features: Sequence[str]) -> Self:
        return cls(Zones(list(features), {}), {}, {}, 0)

    @property
    def n_points(self) -> int:
        return sum(self.sizes.values())

    @property
    def inertia(self) -> float:
        return sum(self.inertias.values())

    def numbered_by(self, feature: str, descending: bool = False) -> Self:
        """Return a copy with the clusters renumbered from 0, ordered by the ``feature`` coordinate of their centres."""
        axis, centres = self.zones.features.index(feature), self.zones.centres
        order = sorted(
            centres, key=lambda zone: centres[zone][axis], reverse=descending
        )
        centres, sizes, inertias = (
            {new_id: by_zone[old_id] for new_id, old_id in enumerate(order)}
            for by_zone in (centres, self.sizes, self.inertias)
        )
        return type(self)(
            Zones(self.zones.features, centres), sizes, inertias, self.iterations
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per zone with its id, name, centre, point count ``n`` and ``inertia``."""
        names = self.zones.names
        rows = [
            (zone, names[zone], *centre, self.sizes[zone], self.inertias[zone])
            for zone, centre in self.zones.centres.items()
        ]
        centre_fields = ", ".join(f"{name} double" for name in self.zones.features)
        return create_local_df(
            spark,
            rows,
            f"zone_id bigint, name string, {centre_fields}, n bigint, inertia double",
        )


@dataclass(frozen=True)
class _WeightedPoints:
    """A table's distinct points, weighted by occurrence count and cached as packed blocks."""

    blocks: DataFrame
    features: list[str]
    tasks: int
    n_different: int
    variance: float

    def totals(
        self, agg_func: Callable, models: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Sum ``agg_func(models, blocks, n_features)`` over all partitions in one pass. Returns one array per model."""
        n_features = len(self.features)
        zero_totals = agg_func(models, [], n_features)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"totals": [agg_func(models, batches, n_features).ravel()]}
            )

        partials_df = self.blocks.mapInArrow(
            aggregate_partition, "totals array<double>"
        )
        if self.tasks > MAX_COLLECTED_TASKS:
            merged_df = (
                partials_df.select(posexplode("totals")).groupBy("pos").sum("col")
            )
            totals = np.array([total for _, total in sorted(merged_df.collect())])
        else:
            totals = np.sum(
                [partial_totals for (partial_totals,) in partials_df.collect()], axis=0
            )
        totals = totals.reshape(zero_totals.shape) if self.n_different else zero_totals
        return np.split(
            totals, np.cumsum([len(centres) for centres in models[:-1]], dtype=int)
        )


@contextmanager
def _cache_points(df: DataFrame, features: Sequence[str]) -> Iterator[_WeightedPoints]:
    complete_df = drop_incomplete_rows(df, features).selectExpr(
        *(f"double({name}) AS {name}" for name in features)
    )
    with ExitStack() as stack:
        with cached(
            complete_df.groupBy(*features).agg(
                F.count("*").cast("double").alias("_weight")
            )
        ) as weighted_df:
            mean_exprs = (
                expr(f"sum({name} * _weight) / sum(_weight)") for name in features
            )
            n_distinct, *mean = weighted_df.agg(F.count("*"), *mean_exprs).first()
            n_cores = df.sparkSession.sparkContext.defaultParallelism
            tasks_per_core = math.ceil(n_distinct / n_cores / MAX_POINTS_PER_TASK)
            n_partitions = max(
                min(
                    math.ceil(n_distinct / MIN_POINTS_PER_TASK),
                    n_cores * tasks_per_core,
                ),
                1,
            )
            packed_df = weighted_df.repartition(n_partitions, *features).mapInArrow(
                pack, "block binary, boxes binary"
            )
            blocks_df = stack.enter_context(cached(packed_df))
            points = _WeightedPoints(
                blocks_df, list(features), n_partitions, n_distinct, variance=0.0
            )
            if n_distinct:
                ((size, inertia),) = points.totals(total_inertias, [np.array([mean])])[
                    0
                ]
                points = replace(points, variance=inertia / size / len(features))
        yield points


def _run_until_converged(
    points: _WeightedPoints, starts: Sequence[Zones], settings: KMeansSettings
) -> list[Clustering]:
    """Iterate each run to convergence or the iteration limit, then compute final sizes and inertias in one more pass."""
    models = [np.array(list(start.centres.values()), dtype=float) for start in starts]
    active_runs, iterations = list(range(len(models))), [0] * len(models)
    while active_runs := [
        index for index in active_runs if iterations[index] < settings.max_iterations
    ]:
        for index, sums in zip(
            list(active_runs),
            points.totals(total_sums, [models[index] for index in active_runs]),
        ):
            models[index], squared_shift = update_centres(models[index], sums)
            iterations[index] += 1
            if squared_shift <= settings.tolerance * points.variance:
                active_runs.remove(index)
    return [
        Clustering(
            zones=Zones(start.features, dict(zip(start.centres, centres.tolist()))),
            sizes=dict(zip(start.centres, map(int, totals[:, 0]))),
            inertias=dict(zip(start.centres, totals[:, 1].tolist())),
            iterations=n_iterations,
        )
        for start, centres, totals, n_iterations in zip(
            starts, models, points.totals(total_inertias, models), iterations
        )
    ]


def refine_zones(
    df: DataFrame, start: Zones, settings: KMeansSettings = KMeansSettings()
) -> Clustering:
    """Run k-means on a table's complete rows from the given initial centres. Empty clusters keep their centre."""
    if not start.centres:
        return Clustering.empty(start.features)
    with _cache_points(df, start.features) as points:
        return _run_until_converged(points, [start], settings)[0]


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    counts: Sequence[int] = (ZONE_COUNT,),
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, Clustering]:
    """Return the best clustering for each k in ``counts`` that does not exceed the number of distinct complete rows.

    Zones are numbered in descending order of intensity.
    """
    with _cache_points(df, features) as points:
        counts = sorted(k for k in counts if k <= points.n_different)
        if not counts:
            return {}
        initial_centres = sample_initial_centres(
            points.blocks, len(features), counts[-1], settings
        ).tolist()
        starts = [
            Zones(list(features), dict(enumerate(centres[:k])))
            for k in counts
            for centres in initial_centres
        ]
        fits = _run_until_converged(points, starts, settings)
    intensity_col = find_intensity_column(features) or features[0]
    best_fits = {
        k: _select_best_fit([fit for fit in fits if len(fit.sizes) == k])
        for k in counts
    }
    return {
        k: best_fit.numbered_by(intensity_col, descending=True)
        for k, best_fit in best_fits.items()
    }


def _select_best_fit(fits: Sequence[Clustering]) -> Clustering:
    """Return the first fit within tolerance of the lowest inertia, so floating-point error cannot decide a tie."""
    min_inertia = min(fit.inertia for fit in fits)
    return next(fit for fit in fits if fit.inertia <= min_inertia * (1 + 1e-12))


def fit_at_most_k(
    df: DataFrame, features: Sequence[str], count: int = ZONE_COUNT
) -> Clustering:
    """Fit ``count`` clusters, capped at the number of distinct points."""
    for k in range(count, 0, -1):
        if fits := fit_kmeans(df, features, [k]):
            return fits[k]
    return Clustering.empty(features)


def elbow_curve(
    spark: SparkSession, fits: dict[int, Clustering], chosen: int = ZONE_COUNT
) -> DataFrame:
    """Convert the result of :func:`fit_kmeans` to a DataFrame for choosing the zone count with the elbow method."""
    rows = [
        (k, fit.n_points, fit.inertia, list(fit.zones.centres.values()), k == chosen)
        for k, fit in fits.items()
    ]
    schema = "k int, n_points bigint, inertia double, centres array<array<double>>, is_chosen boolean"
    return create_local_df(spark, rows, schema)
