"""Geospatial expressions over the ``latitude`` and ``longitude`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, floor, isnotnull, radians, sin

from emberline.schema import MAP_LATITUDE_RANGE, MAP_LONGITUDE_RANGE

GRID_CELL_COLUMNS = ("cell_lat", "cell_lon")
EARTH_RADIUS_KM = 6371.0


def has_coordinates() -> Column:
    """Check whether both coordinates are non-null."""
    return isnotnull("latitude") & isnotnull("longitude")


def in_bounding_box(
    lat_range: tuple[float, float], lon_range: tuple[float, float]
) -> Column:
    """Check whether the point is within a bounding box (inclusive). False if either coordinate is null."""
    in_bounds = col("latitude").between(*lat_range) & col("longitude").between(
        *lon_range
    )
    return has_coordinates() & in_bounds


def in_view() -> Column:
    """Check whether the point is within the map bounds."""
    return in_bounding_box(MAP_LATITUDE_RANGE, MAP_LONGITUDE_RANGE)


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return in_bounding_box((-90.0, 90.0), (-180.0, 180.0))


def cartesian_coordinates() -> list[Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres, assuming a spherical Earth."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return [
        (EARTH_RADIUS_KM * component).alias(axis)
        for axis, component in unit_vector.items()
    ]


def grid_cell(cells_per_degree: float | Column) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the grid indices of the south-west corner of the point's cell."""
    return [
        floor(col(axis) * cells_per_degree).alias(name)
        for axis, name in zip(("latitude", "longitude"), GRID_CELL_COLUMNS)
    ]
