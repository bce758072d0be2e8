"""Exact quantiles and order statistics without sorting the data or holding it in one task.

Spark's ``percentile`` gathers every distinct value of a group in a single task, and ``percentile_approx``
does not interpolate. This module builds a histogram with narrow bins instead. The bin containing a
target rank either has one distinct value, which is the result, or is subdivided in another pass.
Every pass is a map-side aggregation whose output size depends on the number of bins, not of rows.
Fixed-precision sensor readings are usually resolved in the first pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    expr,
    floor,
    lit,
    when,
)

from emberline.runtime.frames import collect_bounded

GroupKey = tuple[Any, ...]
GroupRank = tuple[GroupKey, int]

# The initial bins are log-scaled, so the data's range does not need to be known in advance.
BINS_PER_LOG_UNIT = 4096
REFINEMENT_BINS = 1024
RANK_TOLERANCE = 3


class _Bin(NamedTuple):
    """A histogram bin of a group's values from ``low`` to ``high``, covering ``n`` ranks starting at ``first``."""

    group: GroupKey
    low: float
    high: float
    first: int
    n: int


def _bin_aggregates() -> list[Column]:
    return [expr("min(value) AS low"), expr("max(value) AS high"), expr("sum(n) AS n")]


class RankSearch:
    """Find the values at given ranks per group in a table ``(*by, value, n)`` with a small number of groups.

    Requested ranks must lie within ``RANK_TOLERANCE`` of ``p * (size - 1)`` for some ``p`` in ``probabilities``.
    This lets a single pass both compute the group :attr:`sizes` and narrow the search.
    Null and NaN values are ignored.
    """

    def __init__(
        self, counts: DataFrame, probabilities: Sequence[float], by: Sequence[str]
    ) -> None:
        self._by = list(by)
        self._counts = counts.filter("value IS NOT NULL AND NOT isnan(value)")
        log_bin_index = expr(
            f"floor(signum(value) * log1p(abs(double(value))) * {BINS_PER_LOG_UNIT})"
        )
        group_window = Window.partitionBy(*by)
        bins = (
            self._counts.groupBy(*by, log_bin_index)
            .agg(*_bin_aggregates())
            .select(
                *by,
                "low",
                "high",
                (F.sum("n").over(group_window.orderBy("low")) - col("n")).alias(
                    "first"
                ),
                "n",
                F.sum("n").over(group_window).alias("size"),
            )
        )
        rank_filter = " OR ".join(
            f"{probability}D * (size - 1) BETWEEN first - {RANK_TOLERANCE} AND first + n + {RANK_TOLERANCE}"
            for probability in probabilities
        )
        self.sizes: dict[GroupKey, int] = {}
        self._bins: dict[GroupKey, list[_Bin]] = defaultdict(list)
        for *key, low, high, first_rank, n, size in collect_bounded(
            bins.filter(rank_filter), "quantiles"
        ):
            self.sizes[tuple(key)] = size
            self._bins[tuple(key)].append(_Bin(tuple(key), low, high, first_rank, n))

    def values_at(self, ranks: Iterable[GroupRank]) -> dict[GroupRank, float]:
        """Return the value at each ``(group, zero-based rank)``."""
        bin_by_rank = {
            (group, rank): _find_bin_for_rank(self._bins[group], rank)
            for group, rank in ranks
        }
        while unresolved_bins := list(
            {bin_ for bin_ in bin_by_rank.values() if bin_.low != bin_.high}
        ):
            sub_bins = self._subdivide(unresolved_bins)
            bin_by_rank = {
                key: _find_bin_for_rank(sub_bins.get(bin_, [bin_]), key[1])
                for key, bin_ in bin_by_rank.items()
            }
        return {key: bin_.low for key, bin_ in bin_by_rank.items()}

    def _subdivide(self, bins: list[_Bin]) -> dict[_Bin, list[_Bin]]:
        """Split all the given bins into equal-width sub-bins in a single pass."""
        bin_assignments = []
        for index, (group, low, high, _, _) in enumerate(bins):
            in_bin = col("value").between(low, high)
            for name, key in zip(self._by, group):
                in_bin &= equal_null(name, lit(key))
            sub_bin_index = floor((col("value") - low) / (high - low) * REFINEMENT_BINS)
            bin_assignments.append(when(in_bin, array(lit(index), sub_bin_index)))
        binned_df = self._counts.withColumn("place", coalesce(*bin_assignments)).filter(
            "place IS NOT NULL"
        )
        sub_bins: dict[_Bin, list[_Bin]] = {parent: [] for parent in bins}
        for (index, _), low, high, n in sorted(
            binned_df.groupBy("place").agg(*_bin_aggregates()).collect()
        ):
            parent = bins[index]
            siblings = sub_bins[parent]
            first_rank = (
                siblings[-1].first + siblings[-1].n if siblings else parent.first
            )
            siblings.append(_Bin(parent.group, low, high, first_rank, n))
        return sub_bins


def _find_bin_for_rank(bins: Sequence[_Bin], rank: int) -> _Bin:
    return next(bin_ for bin_ in bins if bin_.first <= rank < bin_.first + bin_.n)


def exact_quantiles(
    counts: DataFrame, probabilities: Sequence[float], by: Sequence[str]
) -> dict[GroupKey, list[float]]:
    """Compute quantiles per group of ``(*by, value, n)``, interpolated at position ``probability * (size - 1)``.

    Positions and interpolation use exact fractions, so a quantile that falls on a value equals it and can
    be used as a threshold. Groups without values are omitted.
    """
    search = RankSearch(counts, probabilities, by)
    positions = {
        group: [
            Fraction(str(probability)) * (size - 1) for probability in probabilities
        ]
        for group, size in search.sizes.items()
    }
    values = search.values_at(
        (group, rank)
        for group, group_positions in positions.items()
        for position in group_positions
        for rank in (math.floor(position), math.ceil(position))
    )

    def interpolate(group: GroupKey, position: Fraction) -> float:
        lower = values[group, math.floor(position)]
        upper = values[group, math.ceil(position)]
        if lower == upper:
            return float(lower)
        return float(
            Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1)
        )

    return {
        group: [interpolate(group, position) for position in group_positions]
        for group, group_positions in positions.items()
    }
