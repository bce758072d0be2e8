"""Deterministic, exact-size samples and splits that are independent of input order and partitioning."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from emberline.functions.geo import in_view
from emberline.operators.cleaning import select_existing_columns
from emberline.operators.ordering import add_running_totals
from emberline.operators.quantiles import RankSearch
from emberline.runtime.frames import translate
from emberline.runtime.scratch import checkpoint
from emberline.schema import ID_COLUMN, SEED

TEST_FRACTION = 0.2
MAP_SAMPLE_SIZE = 30_000


def sampling_hash(salt: str, seed: int) -> Column:
    """Return a seeded hash of the detection id, uniformly distributed over the 64-bit integers.

    For a fixed seed and salt, xxhash64 permutes the 64-bit integers, so distinct integer ids never collide.
    """
    return xxhash64(lit(seed), lit(salt), ID_COLUMN)


def sample_capped(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample the ``size`` distinct rows with the lowest hashes, or all distinct rows if there are fewer.

    Rows above a hash threshold are filtered out during the scan, so only about twice ``size`` rows are
    shuffled. If duplicates leave too few candidates, the threshold is raised until there are enough.
    """
    id_hash = sampling_hash("sample", seed)
    candidates = df.distinct()
    fraction = Fraction(2 * size + 64, max(df.count(), 1))
    while fraction < 1:
        prefiltered_df = checkpoint(
            df.filter(id_hash < int(fraction * 2**64) - 2**63).distinct()
        )
        if prefiltered_df.count() >= size:
            candidates = prefiltered_df
            break
        fraction *= 4
    return candidates.orderBy(id_hash).limit(size)


def map_points(
    df: DataFrame, size: int = MAP_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample positions with their brightness and flag whether each is within the map bounds."""
    points = select_existing_columns(
        df, [ID_COLUMN, "longitude", "latitude", "brightness"]
    )
    return sample_capped(points, size, seed).withColumn("in_view", in_view())


def sample_systematic(
    df: DataFrame, stride: int = 50, order_by: str = ID_COLUMN
) -> DataFrame:
    """Return every ``stride``-th row from ``position`` 0, ordered by the unique column ``order_by``."""
    numbered_df = add_running_totals(
        df.withColumn("_rows", lit(1)), order_by, ["_rows"]
    )
    indexed_df = numbered_df.select(expr("_rows_so_far - 1 AS position"), *df.columns)
    return indexed_df.filter(col("position") % stride == 0)


def allocate_class_quotas(
    class_sizes: Mapping[str, int], fraction: float
) -> dict[str, int]:
    """Allocate ``fraction`` of all rows, rounded up, among classes by largest remainder, breaking ties by name."""
    total = sum(class_sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {name: sample_size * size // total for name, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda name: (-(sample_size * class_sizes[name] % total), name)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def stratified_folds(
    df: DataFrame, label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column such that each class's counts differ by at most one between folds.

    Like :func:`stratified_split`, this only searches for each class's boundary hashes instead of sorting its rows.
    """
    id_hash = sampling_hash("fold", seed)
    boundary_indices = range(1, n_folds)
    hashes_df = df.select(label, id_hash.alias("value"), lit(1).alias("n"))
    search = RankSearch(hashes_df, [k / n_folds for k in boundary_indices], [label])
    ranks = {
        group: [size * k // n_folds for k in boundary_indices]
        for group, size in search.sizes.items()
    }
    hash_by_rank = search.values_at(
        (group, rank) for group, group_ranks in ranks.items() for rank in group_ranks
    )
    boundaries = {
        group[0]: [hash_by_rank[group, rank] for rank in group_ranks]
        for group, group_ranks in ranks.items()
    }
    crossed_boundaries = F.filter(
        translate(col(label), boundaries, "array<bigint>"),
        lambda boundary: id_hash >= boundary,
    )
    return df.withColumn("fold", F.size(crossed_boundaries) + 1)


def stratified_split(
    df: DataFrame,
    label: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    allow_lone_rows: bool = False,
) -> DataFrame:
    """Add a ``split`` column, 'train' or 'test', assigning each class exactly its quota of test rows.

    The input must have one row per detection and is scanned more than once. Each class's test rows are those
    with its lowest hashes. Only the cutoff hash is searched for and rows are compared against it, so no class is
    sorted or shuffled. A single-row class cannot be in both splits and raises unless ``allow_lone_rows`` is set.
    """
    id_hash = sampling_hash("split", seed)
    search = RankSearch(
        df.select(label, id_hash.alias("value"), lit(1).alias("n")),
        [test_fraction],
        [label],
    )
    class_sizes = {name: size for (name,), size in search.sizes.items()}
    if None in class_sizes:
        raise ValueError(f"Cannot stratify: {label} has nulls.")
    if not allow_lone_rows and (
        singleton_classes := sorted(
            name for name, size in class_sizes.items() if size == 1
        )
    ):
        raise ValueError(
            f"Cannot stratify: only one row has {label} {singleton_classes[0]!r}."
        )
    quotas = allocate_class_quotas(class_sizes, test_fraction)
    hash_by_rank = search.values_at(
        ((name,), quota - 1) for name, quota in quotas.items() if quota
    )
    cutoff_hash = translate(
        col(label),
        {name: value for ((name,), _), value in hash_by_rank.items()},
        "bigint",
    )
    return df.withColumn(
        "split", when(id_hash <= cutoff_hash, "test").otherwise("train")
    )
