"""Intensity zones: assign each detection to the nearest cluster centre, whether predefined or fitted."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from emberline.functions.geo import in_view
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.runtime.frames import (
    collect_bounded,
    create_local_df,
    get_existing_columns,
    translate,
)
from emberline.schema import ID_COLUMN, ZONE_FEATURES, ZONE_NAMES
from emberline.sources.files import read_json, write_json

# Up to this many centres are unrolled into generated code; larger models iterate over an array instead.
MAX_UNROLLED_CENTRES = 32


def select_zone_features(
    df: DataFrame, features: Sequence[str] = ZONE_FEATURES
) -> DataFrame:
    """Select the id and the available feature columns, dropping rows with a missing value in any of those features."""
    features = get_existing_columns(df, features)
    return drop_incomplete_rows(df, features).select(ID_COLUMN, *features)


def find_intensity_column(names: Sequence[str]) -> str | None:
    """Return the column used to rank zones by intensity, or None if there is none."""
    return next((name for name in ("frp", "brightness") if name in names), None)


def name_zones(intensities: dict[int, float]) -> dict[int, str]:
    """Name zones in descending order of intensity, breaking ties by id. Zones after the third are named by their id."""
    ranked = sorted(intensities, key=lambda zone: (-intensities[zone], zone))
    return {zone: f"Cluster {zone}" for zone in ranked} | dict(zip(ranked, ZONE_NAMES))


@dataclass(frozen=True)
class Zones:
    """Zone centres keyed by zone id, each with one coordinate per feature."""

    features: list[str]
    centres: dict[int, list[float]]

    @classmethod
    def from_table(
        cls, centres_df: DataFrame, features: Sequence[str] = ZONE_FEATURES
    ) -> Self:
        """Build a model from a DataFrame of centres with ``zone_id`` and the feature columns."""
        rows = collect_bounded(centres_df.select("zone_id", *features), "zone centres")
        return cls(
            list(features), {zone: list(centre) for zone, *centre in sorted(rows)}
        )

    @property
    def names(self) -> dict[int, str]:
        """Zone names keyed by zone id, assigned by the intensity of each centre."""
        intensity_column = find_intensity_column(self.features)
        features_by_zone = {
            zone: dict(zip(self.features, centre))
            for zone, centre in self.centres.items()
        }
        return name_zones(
            {
                zone: centre.get(intensity_column, 0.0)
                for zone, centre in features_by_zone.items()
            }
        )

    def _nearest(self) -> Column:
        def build_candidate_sql(zone: str, centre: Sequence[str]) -> str:
            sq_distance = " + ".join(
                f"({name} - {coord}) * ({name} - {coord})"
                for name, coord in zip(self.features, centre)
            )
            return f"named_struct('sq_distance', {sq_distance}, 'zone_id', {zone})"

        literals = {
            f"{zone}L": [f"{coord}D" for coord in centre]
            for zone, centre in self.centres.items()
        }
        if len(literals) <= MAX_UNROLLED_CENTRES:
            candidates = f"array({', '.join(build_candidate_sql(*entry) for entry in literals.items())})"
        else:
            centre_structs = ", ".join(
                f"struct({zone} AS id, array({', '.join(coords)}) AS at)"
                for zone, coords in literals.items()
            )
            lambda_body = build_candidate_sql(
                "centre.id",
                [f"centre.at[{axis}]" for axis in range(len(self.features))],
            )
            candidates = f"transform(array({centre_structs}), centre -> {lambda_body})"
        return expr(
            f"array_min(CAST({candidates} AS array<struct<sq_distance: double, zone_id: bigint>>))"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``zone_id`` and ``sq_distance`` of the nearest centre, breaking ties by smallest id.

        Both are null if any feature is null. This is a projection, so it also works on streaming DataFrames.
        """
        return (
            df.withColumn("_nearest", self._nearest())
            .withColumns(
                {
                    "zone_id": expr(
                        "nvl2(_nearest.sq_distance, _nearest.zone_id, NULL)"
                    ),
                    "sq_distance": expr("_nearest.sq_distance"),
                }
            )
            .drop("_nearest")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centres and their names to a directory, overwriting any previous save."""
        names = self.names
        zones = [
            {"zone_id": zone, "name": names[zone], "centre": centre}
            for zone, centre in self.centres.items()
        ]
        write_json(
            spark, f"{path}/zones.json", {"features": self.features, "zones": zones}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        saved = read_json(spark, f"{path}/zones.json")
        if saved is None:
            raise FileNotFoundError(f"No saved zones in {path}.")
        return cls(
            saved["features"],
            {zone["zone_id"]: zone["centre"] for zone in saved["zones"]},
        )


def zone_summary(assigned: DataFrame) -> DataFrame:
    """Return each non-empty zone's name (assigned by mean intensity), point count, percentage of points and inertia."""
    intensity_column = find_intensity_column(assigned.columns)
    zones = collect_bounded(
        assigned.groupBy("zone_id").agg(
            count("*").alias("n"),
            avg(intensity_column or lit(0)).alias("mean"),
            F.sum("sq_distance").alias("inertia"),
        ),
        "zones",
    )
    names = name_zones({zone.zone_id: zone.mean for zone in zones})
    n_points = sum(zone.n for zone in zones)
    total_inertia = sum(zone.inertia for zone in zones)
    return create_local_df(
        assigned.sparkSession,
        [
            (zone, names[zone], n, 100 * n / n_points, mean, inertia, total_inertia)
            for zone, n, mean, inertia in sorted(zones)
        ],
        f"zone_id bigint, name string, n bigint, pct double, mean_{intensity_column or 'intensity'} double, "
        "inertia double, total_inertia double",
    )


def zone_map_points(
    assigned: DataFrame, names: dict[int, str] | None = None
) -> DataFrame:
    """Return every point with its zone name, for the map layer. Names default to those from :func:`zone_summary`."""
    if names is None:
        names = dict(zone_summary(assigned).select("zone_id", "name").collect())
    name = translate(col("zone_id"), names, "string").alias("name")
    return assigned.select(
        ID_COLUMN, "longitude", "latitude", "zone_id", name, in_view().alias("in_view")
    )
