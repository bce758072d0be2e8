"""Cluster detections into fire events: connected components of spatially and temporally adjacent detections.

Detections are first aggregated into spots (one grid cell on one day), so a cell with a million detections is
one row and no pairwise join of detections is needed. Space and time are partitioned into fixed-size tiles,
which bounds the input of each task. Each tile labels its local components (the ``piece`` column). Only
components that connect across tile boundaries take part in the distributed connected components step.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_if, expr, unix_date

from emberline.functions.geo import GRID_CELL_COLUMNS, grid_cell
from emberline.functions.risk import is_high_risk
from emberline.operators.components import connected_components, union_sets
from emberline.operators.grids import filter_valid_location_and_date
from emberline.runtime.scratch import checkpoint
from emberline.schema import ID_COLUMN

# Tile size along each axis. Including its halo, a tile holds at most 257 * 257 * 65 spots.
TILE = {"cell_lat": 256, "cell_lon": 256, "day": 64}


def _assign_tiles(spots: DataFrame) -> DataFrame:
    """Assign each spot to its tile, replicating spots on a lower boundary into the preceding tile's halo.

    This guarantees that any two adjacent spots share at least one tile.
    """
    for axis, size in TILE.items():
        origin = f"{axis} - pmod({axis}, {size})"
        tile_origins = f"if(pmod({axis}, {size}) = 0, array({origin}, {origin} - {size}), array({origin}))"
        spots = spots.selectExpr("*", f"explode({tile_origins}) AS tile_{axis}")
    return spots


def _label_tile_components(tile: pa.Table) -> pa.Table:
    """Label the connected components within one tile, setting ``piece`` to the ID of a spot in the component."""
    span = max(TILE.values()) + 3
    strides = np.array([span * span, span, 1])
    flat_indices = strides @ [
        tile[axis].to_numpy() - tile[f"tile_{axis}"].to_numpy() for axis in TILE
    ]
    order = np.argsort(flat_indices)
    tile, flat_indices, roots = (
        tile.take(order),
        flat_indices[order],
        np.arange(len(order)),
    )
    offsets = np.array(list(itertools.product((-1, 0, 1), repeat=3))) @ strides
    for offset in offsets[offsets > 0]:
        neighbor_rows = np.searchsorted(flat_indices, flat_indices + offset) % len(
            flat_indices
        )
        matched_rows = np.flatnonzero(
            flat_indices[neighbor_rows] == flat_indices + offset
        )
        roots = union_sets(roots, matched_rows, neighbor_rows[matched_rows])
    return tile.append_column("piece", tile["spot"].take(roots))


def _build_cross_tile_edges(labeled_spots: DataFrame) -> DataFrame:
    """Return edges between local components that share a spot. Each spot is in at most eight tiles."""
    boundary_spots = labeled_spots.filter(
        " OR ".join(f"pmod({axis}, {size}) = 0" for axis, size in TILE.items())
    )
    components_by_spot = boundary_spots.groupBy("spot").agg(
        collect_set("piece").alias("pieces")
    )
    return (
        components_by_spot.selectExpr("array_min(pieces) AS a", "explode(pieces) AS b")
        .filter("a <> b")
        .distinct()
    )


def fire_events(df: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Return one row per fire event with its minimum detection ID, detection and cell counts, dates and peak power.

    Two detections are connected if both their cells and their dates are equal or adjacent, including diagonally.
    """
    day = unix_date("acq_date").cast("bigint").alias("day")
    spots = (
        filter_valid_location_and_date(df)
        .groupBy(*grid_cell(cells_per_degree), day)
        .agg(
            F.min(ID_COLUMN).alias("spot"),
            expr("count(*) AS n"),
            count_if(is_high_risk()).alias("n_high"),
            expr("max(frp) AS max_frp"),
        )
    )
    tiled_spots = _assign_tiles(spots)
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in tiled_spots.dtypes), "piece bigint"]
    )
    labeled_spots = checkpoint(
        tiled_spots.groupBy(*(f"tile_{axis}" for axis in TILE)).applyInArrow(
            _label_tile_components, schema
        )
    )

    non_halo_spots = labeled_spots.filter(
        " AND ".join(f"{axis} - tile_{axis} < {size}" for axis, size in TILE.items())
    )
    event_spots = non_halo_spots.join(
        connected_components(_build_cross_tile_edges(labeled_spots)).toDF(
            "piece", "event"
        ),
        "piece",
        "left",
    )
    event_cells = event_spots.groupBy(
        expr("coalesce(event, piece) AS event"), *GRID_CELL_COLUMNS
    ).agg(
        *map(
            expr,
            [
                "min(spot) AS spot",
                "sum(n) AS n",
                "sum(n_high) AS n_high",
                "max(max_frp) AS max_frp",
            ],
        ),
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
    )
    return (
        event_cells.groupBy("event")
        .agg(
            expr("min(spot) AS event_id"),
            expr("sum(n) AS n"),
            expr("count(*) AS n_cells"),
            expr("sum(n_high) AS n_high"),
            expr("date_from_unix_date(min(first_day)) AS first_date"),
            expr("date_from_unix_date(max(last_day)) AS last_date"),
            expr("max(max_frp) AS max_frp"),
        )
        .drop("event")
    )
