"""Update zone centroids from the feed using streaming k-means with exponential decay."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor

from emberline.models.zones import Zones
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.runtime.frames import collect_bounded, create_local_df
from emberline.sources.updatable import BatchTable
from emberline.streaming.feed import deduplicate_deliveries
from emberline.streaming.live_table import LiveTable

CENTROID_SCHEMA = "zone_id bigint, position array<double>, weight double, n_deliveries bigint, time double"
SECONDS_PER_DAY = 86_400


class Centroid(NamedTuple):
    """A weighted mean as of ``time``, which is measured in half-lives and is None before any delivery."""

    zone_id: int
    position: list[float]
    weight: float
    n_deliveries: int = 0
    time: float | None = None

    def faded(self, now: float) -> Self:
        elapsed = 0.0 if self.time is None else now - self.time
        return self._replace(weight=self.weight * 0.5**elapsed, time=now)

    def pulled(self, n: int, weight: float, weighted_sums: list[float]) -> Self:
        """Return the centroid updated with ``n`` deliveries, given their total weight and weighted feature sums."""
        total_weight = self.weight + weight
        new_position = [
            coord + (weighted_sum - weight * coord) / (total_weight or 1)
            for coord, weighted_sum in zip(self.position, weighted_sums)
        ]
        return self._replace(
            position=new_position,
            weight=total_weight,
            n_deliveries=self.n_deliveries + n,
        )


def _update_centroids(
    centroids: list[Centroid], points: DataFrame, features: list[str], max_time: float
) -> list[Centroid]:
    """Run one k-means step over points up to ``max_time``. Late points never move a centroid's time backwards."""
    now = max(
        [
            max_time,
            *(centroid.time for centroid in centroids if centroid.time is not None),
        ]
    )
    weight = F.pow(0.5, now - col("time"))
    assigned = Zones(
        features, {centroid.zone_id: centroid.position for centroid in centroids}
    ).assign(points)
    zone_stats = (
        assigned.filter("zone_id IS NOT NULL")
        .groupBy("zone_id")
        .agg(
            count("*"),
            F.sum(weight),
            array(*(F.sum(weight * col(name)) for name in features)),
        )
    )
    updated = {centroid.zone_id: centroid.faded(now) for centroid in centroids}
    for zone_id, *stats in zone_stats.collect():
        updated[zone_id] = updated[zone_id].pulled(*stats)
    return list(updated.values())


def _get_latest_centroids(history: DataFrame, features: list[str]) -> DataFrame:
    first_and_last = history.groupBy("zone_id").agg(
        expr("min_by(position, n_deliveries) AS origin"),
        expr(
            "max_by(struct(position, weight, n_deliveries), struct(n_deliveries, time)) AS last"
        ),
    )
    coordinates = [
        f"last.position[{axis}] AS {name}" for axis, name in enumerate(features)
    ]
    squared_distance = " + ".join(
        f"pow(last.position[{axis}] - origin[{axis}], 2)"
        for axis in range(len(features))
    )
    return first_and_last.selectExpr(
        "zone_id",
        *coordinates,
        "last.weight",
        "last.n_deliveries",
        f"sqrt({squared_distance}) AS moved",
    )


def adaptive_centres(
    feed: DataFrame,
    folder: str,
    start: Zones,
    half_life_days: float = 7.0,
    start_weight: float = 20.0,
) -> LiveTable:
    """Maintain each centroid as the mean of its deliveries, exponentially weighted by arrival time.

    An initial centroid counts as ``start_weight`` deliveries, which limits the influence of a single outlier.
    A backlog is processed one half-life at a time to approximate live processing. Each batch's centroids are
    saved in ``<folder>/history``; the result has the latest ones, with their distance from the start in ``moved``.
    """
    spark = feed.sparkSession
    features = start.features
    history = BatchTable(spark, f"{folder}/history", CENTROID_SCHEMA)
    initial_df = create_local_df(
        spark,
        [
            Centroid(zone_id, position, start_weight)
            for zone_id, position in start.centres.items()
        ],
        CENTROID_SCHEMA,
    )
    epoch_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    deliveries = deduplicate_deliveries(
        drop_incomplete_rows(feed, features), "received_at", *features
    )
    points = deliveries.selectExpr(
        *features, f"{epoch_seconds} / {half_life_days * SECONDS_PER_DAY}D AS time"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        centroids = [
            Centroid(*row)
            for row in (
                history.read(batch_id - 1) if batch_id else initial_df
            ).collect()
        ]
        time_buckets = collect_bounded(
            batch_df.groupBy(floor("time")).agg(F.max("time")), "half-lives in a batch"
        )
        for bucket, max_time in sorted(time_buckets):
            centroids = _update_centroids(
                centroids, batch_df.filter(floor("time") == bucket), features, max_time
            )
        history.append(
            create_local_df(spark, centroids, CENTROID_SCHEMA).coalesce(1), batch_id
        )

    return LiveTable(
        folder,
        points,
        write_batch,
        lambda: _get_latest_centroids(history.read().union(initial_df), features),
    )
