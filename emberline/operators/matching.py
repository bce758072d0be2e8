"""Nearest-neighbour matching against same-day archive detections, using a hierarchical grid to avoid an all-pairs join.

Positions are converted to 3D Cartesian coordinates, so the poles and the date line need no special handling. Each probe
(a detection to match) starts in the coarse cells within its search radius. At each level it is compared with the sites
(archive detections) in sparse leaf cells, and descends into the children of dense cells whose bounding box could
contain its nearest site. A dense day or location therefore adds levels rather than candidate pairs, and only its own
sites are shuffled more than once.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
)

from emberline.functions.geo import (
    EARTH_RADIUS_KM,
    has_valid_coordinates,
    cartesian_coordinates,
)
from emberline.operators.joins import salted_join
from emberline.runtime.scratch import checkpoint
from emberline.schema import ID_COLUMN

# A search overlaps about three cells when they are four radii wide, but always eight when they are two radii wide.
RADII_PER_COARSE_CELL = 4
SITES_PER_LEAF = 48
CHILDREN_PER_AXIS = 4
MAX_BROADCAST_CELLS = 10_000
TIE_TOLERANCE_KM = 1e-6

_AXES = ("x", "y", "z")
_CELL, _PARENT = (
    ["day", *(f"{prefix}_{axis}" for axis in _AXES)] for prefix in ("cell", "parent")
)


def _cell_index_columns(width: float, prefix: str = "cell") -> dict[str, Column]:
    return {f"{prefix}_{axis}": floor(col(axis) / width) for axis in _AXES}


def _vector_norm(component: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for its components with ``{0}`` as the axis."""
    return expr(
        f"sqrt({' + '.join(f'pow({component.format(axis)}, 2)' for axis in _AXES)})"
    )


def _find_coarse_cells(
    probes: DataFrame, sites: DataFrame, width: float, reach: float
) -> DataFrame:
    """Pair each probe with every non-empty cell within the search radius ``reach``, and the cell's site count ``n``.

    Bounding boxes are skipped at this level: in sparse cells they take as much space as the sites themselves.
    """
    probe_cells = probes
    for axis in _AXES:
        index_bounds = (
            floor((col(axis) + offset) / width) for offset in (-reach, reach)
        )
        probe_cells = probe_cells.withColumn(
            f"cell_{axis}", explode(sequence(*index_bounds))
        )
    site_counts = (
        sites.withColumns(_cell_index_columns(width))
        .groupBy(*_CELL)
        .agg(count("*").alias("n"))
    )
    return salted_join(probe_cells, site_counts, _CELL).withColumn("reach", lit(reach))


def _refine_dense_cells(
    dense_probe_cells: DataFrame, sites: DataFrame, width: float
) -> DataFrame:
    """Pair each probe with the children of its dense cells that could contain its nearest site, and their count ``n``.

    A bounding box contains a site no farther than its farthest corner, so that distance caps the probe's ``reach``.
    """
    bounds = [
        expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for axis in _AXES
        for agg_name in ("min", "max")
    ]
    min_distance = _vector_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    max_distance = _vector_norm("greatest({0} - min_{0}, max_{0} - {0})")
    indexed_sites = sites.withColumns(
        _cell_index_columns(width)
        | _cell_index_columns(width * CHILDREN_PER_AXIS, "parent")
    )
    bounding_boxes = indexed_sites.groupBy(*_PARENT, *_CELL[1:]).agg(
        count("*").alias("n"), *bounds
    )
    probe_parents = dense_probe_cells.drop("n").withColumnsRenamed(
        dict(zip(_CELL, _PARENT))
    )
    return (
        salted_join(probe_parents, bounding_boxes, _PARENT)
        .withColumn("nearest", min_distance)
        .filter("nearest <= reach")
        .withColumn(
            "reach",
            least(
                "reach",
                F.min(max_distance).over(Window.partitionBy(ID_COLUMN))
                + 2 * TIE_TOLERANCE_KM,
            ),
        )
        .filter("nearest <= reach")
    )


def _join_cell_sites(
    leaf_probe_cells: DataFrame,
    dense_probe_cells: DataFrame,
    sites: DataFrame,
    width: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the in-radius pairs ``(id, chord, site)`` from the probed leaf cells, and the sites in probed dense cells.

    A single join produces both, so no site is shuffled twice. Sites in the densest cells, capped in number so that they
    can be broadcast, bypass that join because each such cell would land in a single task.
    """
    dense_cells = dense_probe_cells.select(*_CELL, "n", "is_leaf").distinct()
    hot_cells = checkpoint(
        dense_cells.orderBy(desc("n")).limit(MAX_BROADCAST_CELLS).select(*_CELL)
    )
    indexed_sites = sites.withColumns(_cell_index_columns(width)).withColumnsRenamed(
        {axis: f"site_{axis}" for axis in _AXES}
    )
    hot_cell_sites, other_sites = (
        indexed_sites.join(broadcast(hot_cells), _CELL, how) for how in ("semi", "anti")
    )

    cell_lookups = leaf_probe_cells.unionByName(
        dense_cells, allowMissingColumns=True
    ).drop("n")
    joined_df = salted_join(cell_lookups, other_sites, _CELL).withColumn(
        "chord", _vector_norm("{0} - site_{0}")
    )
    joined_df = checkpoint(
        joined_df.filter("NOT is_leaf OR chord <= reach").drop(
            *_CELL[1:], *_AXES, "reach"
        )
    )
    site_exprs = ["day", "site", *(f"site_{axis} AS {axis}" for axis in _AXES)]
    dense_sites = hot_cell_sites.selectExpr(*site_exprs).union(
        joined_df.filter("NOT is_leaf").selectExpr(*site_exprs)
    )
    return joined_df.filter("is_leaf").select(ID_COLUMN, "chord", "site"), dense_sites


def _find_candidate_pairs(
    probes: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return candidates ``(id, chord, site)`` that include each probe's nearest site within the radius and any ties.

    When several sites have identical coordinates, only the smallest is guaranteed to be included.
    """
    reach = radius_km + 2 * TIE_TOLERANCE_KM
    width = coarse_width = RADII_PER_COARSE_CELL * reach
    probe_cells = _find_coarse_cells(probes, sites, width, reach)
    pairs_by_level = []
    while True:
        is_leaf = (col("n") <= SITES_PER_LEAF) | lit(width < TIE_TOLERANCE_KM)
        candidate_cells = checkpoint(
            probe_cells.select(
                ID_COLUMN, *_AXES, "reach", *_CELL, "n", is_leaf.alias("is_leaf")
            )
        )
        dense_probe_cells = candidate_cells.filter("NOT is_leaf")
        leaf_pairs, sites = _join_cell_sites(
            candidate_cells.filter("is_leaf"), dense_probe_cells, sites, width
        )
        pairs_by_level.append(leaf_pairs)
        if dense_probe_cells.isEmpty():
            return reduce(DataFrame.union, pairs_by_level)

        if width == coarse_width:
            # Deduplicate sites with identical coordinates, since no finer grid can separate them.
            sites = sites.groupBy("day", *_AXES).agg(F.min("site").alias("site"))
        sites = checkpoint(sites)
        width = width / CHILDREN_PER_AXIS
        probe_cells = _refine_dense_cells(dense_probe_cells, sites, width)


def match_nearest(
    detections: DataFrame, archive: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Return each detection's ``status``, plus the ``archive_id``, ``distance_km`` and extra columns of its match.

    Both tables need an id, a ``day`` and coordinates, and ids must be unique in ``detections``. The match is the
    nearest same-day archive row within the radius, by great-circle distance. Distances within a millimetre count as
    ties, broken by smallest id. Rows without a day or valid coordinates are 'unusable'; the rest are 'matched' or
    'unmatched'.
    """
    is_usable = isnotnull("day") & has_valid_coordinates()
    extra_columns = [
        name
        for name in archive.columns
        if name not in (ID_COLUMN, "day", "latitude", "longitude")
    ]
    site = struct(col(ID_COLUMN).alias("archive_id"), *extra_columns).alias("site")
    sites = checkpoint(
        archive.filter(is_usable).select("day", *cartesian_coordinates(), site)
    )
    probes = checkpoint(
        detections.select(
            ID_COLUMN, "day", *cartesian_coordinates(), is_usable.alias("usable")
        )
    )

    great_circle_km = 2 * EARTH_RADIUS_KM * asin(col("chord") / (2 * EARTH_RADIUS_KM))
    matches = (
        _find_candidate_pairs(probes.filter("usable").drop("usable"), sites, radius_km)
        .withColumn("distance_km", great_circle_km)
        .filter(col("distance_km") <= radius_km)
        .withColumn("least", F.min("distance_km").over(Window.partitionBy(ID_COLUMN)))
        .filter(col("distance_km") <= col("least") + TIE_TOLERANCE_KM)
        .groupBy(ID_COLUMN)
        .agg(F.min(struct("site", "distance_km")).alias("best"))
    )
    return probes.join(matches, ID_COLUMN, "left").selectExpr(
        ID_COLUMN,
        "CASE WHEN NOT usable THEN 'unusable' WHEN best IS NULL THEN 'unmatched' ELSE 'matched' END AS status",
        "best.site.archive_id",
        "best.distance_km",
        *(f"best.site.{name}" for name in extra_columns),
    )
