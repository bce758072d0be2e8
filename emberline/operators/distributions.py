"""Distributions of sensor readings: summary statistics, histograms, density, box plots and correlations.

Except for correlations, statistics are computed from a frequency table built in one scan. To share that scan across
operators, build the frequency table once with all the required columns and groups, and pass it as ``counted``.
"""

import itertools
import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnotnull, isnull, lit, struct, when

from emberline.operators.frequencies import column_quantiles, frequencies
from emberline.operators.quantiles import exact_quantiles
from emberline.runtime.frames import create_local_df, get_existing_columns, translate
from emberline.runtime.scratch import cached, checkpoint
from emberline.schema import (
    ID_COLUMN,
    RISK_COLUMN,
    RISK_LEVELS,
    SENSOR_READINGS,
    SUMMARY_READINGS,
    TOLERANCE,
)

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR_MULTIPLIER = 1.5

# Each column pair needs 15 aggregation buffer fields, and Spark's whole-stage codegen is limited to 100 fields.
PAIRS_PER_AGGREGATE = 6
MIN_DENSITY = 1e-12

# Beyond this many bandwidths, the Gaussian kernel underflows to zero in double precision.
KERNEL_CUTOFF = 39


def _value_counts(
    df: DataFrame,
    counted: DataFrame | None,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    if counted is None:
        return frequencies(df, columns, by).filter("value IS NOT NULL")
    filtered_counts = counted.filter(
        col("column_name").isin(*columns) & isnotnull("value")
    )
    return filtered_counts.groupBy(*by, "column_name", "value").agg(
        F.sum("n").alias("n")
    )


def summary_stats(
    df: DataFrame,
    columns: Sequence[str] = SUMMARY_READINGS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each existing column."""
    columns = get_existing_columns(df, columns)
    with cached(_value_counts(df, counted, columns)) as counts:
        quartiles = column_quantiles(counts, QUARTILES)
        # Center on the median, which is within one standard deviation of the mean, to avoid catastrophic cancellation.
        median = translate(
            col("column_name"), {name: q[1] for name, q in quartiles.items()}, "double"
        )
        moments = (
            counts.withColumn("gap", col("value") - median)
            .groupBy("column_name")
            .agg(
                F.sum("n"),
                expr("sum(gap * n)"),
                expr("sum(gap * gap * n)"),
                F.min("value"),
                F.max("value"),
            )
        )
        rows = {name: (name, 0, *[None] * 7) for name in columns}
        for name, n, sum_deviations, sum_squares, low, high in moments.collect():
            stddev = (
                math.sqrt((sum_squares - sum_deviations * sum_deviations / n) / (n - 1))
                if n > 1
                else None
            )
            rows[name] = (
                name,
                n,
                quartiles[name][1] + sum_deviations / n,
                stddev,
                low,
                *quartiles[name],
                high,
            )
    stat_fields = ", ".join(
        f"{name} double" for name in ("mean", "std", "min", "p25", "p50", "p75", "max")
    )
    return create_local_df(
        df.sparkSession, rows.values(), f"column_name string, n bigint, {stat_fields}"
    )


def upper_quantile(
    df: DataFrame,
    column: str = "frp",
    percent: int = 97,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return a single row with the non-null count, the exact percentile as ``q<percent>``, and the count above it."""
    with cached(_value_counts(df, counted, [column])) as counts:
        (threshold,) = column_quantiles(counts, [percent / 100]).get(column, [None])
        n, n_above = counts.agg(
            F.sum("n"), F.sum(when(col("value") - threshold > TOLERANCE, col("n")))
        ).first()
    schema = f"n bigint, q{percent} double, n_above bigint"
    return create_local_df(df.sparkSession, [(n or 0, threshold, n_above or 0)], schema)


def histogram(
    df: DataFrame,
    column: str = "brightness",
    bins: int = 80,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return counts and densities for equal-width bins over the column's range, including empty bins.

    A value on an interior bin edge belongs to the upper bin. A constant column uses the range value ± 0.5.
    """
    counts = checkpoint(_value_counts(df, counted, [column]))
    total, low, high = counts.agg(F.sum("n"), F.min("value"), F.max("value")).first()
    if total is None:
        return create_local_df(
            df.sparkSession,
            [],
            "bin int, lo double, hi double, n bigint, density double",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    binned = counts.selectExpr(
        f"least(floor((value - {low}D + {TOLERANCE}D) / {width}D), {bins - 1})", "n"
    )
    all_bins = df.sparkSession.range(0, bins, numPartitions=1).selectExpr(
        "id AS bin", "0L AS n"
    )
    return (
        all_bins.union(binned)
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "int(bin) AS bin",
            f"{low}D + bin * {width}D AS lo",
            f"{low}D + (bin + 1) * {width}D AS hi",
            "n",
            f"n / {total * width}D AS density",
        )
    )


def kernel_density(
    df: DataFrame,
    column: str = "brightness",
    points: int = 300,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points, using Scott's rule for the bandwidth.

    Each distinct value is evaluated once, and only at points within the kernel cutoff. The result is empty if
    there are fewer than two distinct values.
    """
    counts = checkpoint(_value_counts(df, counted, [column]))
    total, low, high, mean = counts.selectExpr(
        "sum(n)", "min(value)", "max(value)", "sum(value * n) / sum(n)"
    ).first()
    if low == high:
        return create_local_df(
            df.sparkSession, [], "i int, x double, density double, bandwidth double"
        )
    (sum_squares,) = counts.selectExpr(f"sum(pow(value - {mean}D, 2) * n)").first()
    bandwidth = math.sqrt(sum_squares / (total - 1)) * total ** (-1 / 5)
    step = (high - low) / (points - 1)

    center_index = f"int((value - {low}D) / {step}D)"
    radius = math.ceil(KERNEL_CUTOFF * bandwidth / step) + 1
    support_indices = f"sequence(greatest({center_index} - {radius}, 0), least({center_index} + {radius}, {points - 1}))"
    x = f"{low}D + i * {step}D"
    kernels = counts.selectExpr(
        "value", "n", f"explode({support_indices}) AS i"
    ).selectExpr("i", f"n * exp(-0.5D * pow(({x} - value) / {bandwidth}D, 2)) AS mass")
    all_points = df.sparkSession.range(0, points, numPartitions=1).selectExpr(
        "int(id)", "0D"
    )
    density = F.sum("mass") / (total * bandwidth * math.sqrt(math.tau))
    return (
        kernels.union(all_points)
        .groupBy("i")
        .agg(
            expr(x).alias("x"),
            when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
            lit(bandwidth).alias("bandwidth"),
        )
    )


class BoxPlotStats(NamedTuple):
    """A group's quartiles and the Tukey fences used to identify its outliers."""

    q1: float
    median: float
    q3: float

    @property
    def fences(self) -> list[float]:
        margin = WHISKER_IQR_MULTIPLIER * (self.q3 - self.q1)
        return [self.q1 - margin, self.q3 + margin]


def _compute_box_stats(counts: DataFrame, by: str) -> dict[str, BoxPlotStats]:
    return {
        group: BoxPlotStats(*quartiles)
        for (group,), quartiles in exact_quantiles(counts, QUARTILES, [by]).items()
    }


def _crossed_fence(value: Column, by: str, boxes: dict[str, BoxPlotStats]) -> Column:
    """Return a ``(side, fence)`` struct for an outlier, or null if the value is within its group's fences."""
    fences = translate(
        col(by), {group: box.fences for group, box in boxes.items()}, "array<double>"
    )
    lower, upper = get(fences, 0), get(fences, 1)
    return when(
        value < lower - TOLERANCE,
        struct(lit("low").alias("side"), lower.alias("fence")),
    ).when(
        value > upper + TOLERANCE,
        struct(lit("high").alias("side"), upper.alias("fence")),
    )


def box_stats(
    df: DataFrame,
    column: str = "frp",
    by: str = RISK_COLUMN,
    order: Sequence[str] = RISK_LEVELS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the quartiles, whiskers and outlier count for each non-empty group in ``order``.

    Each whisker ends at the most extreme value within its fence, but never inside the interquartile range.
    """
    with cached(
        _value_counts(df, counted, [column], [by]).filter(col(by).isin(*order))
    ) as counts:
        boxes = _compute_box_stats(counts, by)
        flagged_counts = counts.withColumn(
            "inside", isnull(_crossed_fence(col("value"), by, boxes))
        )
        group_stats = flagged_counts.groupBy(by).agg(
            F.sum("n"),
            expr("min(value) FILTER (WHERE inside)"),
            expr("max(value) FILTER (WHERE inside)"),
            expr("sum(if(inside, 0, n))"),
        )
        rows = []
        for group, n, low, high, n_outliers in group_stats.collect():
            box = boxes[group]
            rows.append(
                (
                    group,
                    order.index(group) + 1,
                    n,
                    *box,
                    min(low, box.q1),
                    max(high, box.q3),
                    n_outliers,
                )
            )
    stat_fields = ", ".join(
        f"{name} double" for name in (*BoxPlotStats._fields, "whisker_lo", "whisker_hi")
    )
    schema = f"{by} string, position int, n bigint, {stat_fields}, n_outliers bigint"
    return create_local_df(
        df.sparkSession, sorted(rows, key=lambda row: row[1]), schema
    )


def box_outliers(
    df: DataFrame,
    column: str = "frp",
    by: str = RISK_COLUMN,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the outlier detections in each group, with the ``side`` and ``fence`` that they crossed."""
    with cached(
        _value_counts(df, counted, [column], [by]).filter(isnotnull(by))
    ) as counts:
        crossed_fence = _crossed_fence(col(column), by, _compute_box_stats(counts, by))
    outliers = df.withColumn("crossing", crossed_fence).filter("crossing IS NOT NULL")
    return outliers.select(ID_COLUMN, by, column, "crossing.*")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = SENSOR_READINGS
) -> DataFrame:
    """Compute Pearson's r for each pair of existing columns, over the rows where both are non-null.

    ``col_a`` is the later column of each pair. ``r`` is null if either column is constant. That is checked by
    comparing min and max, since rounding error can make the computed variance slightly nonzero.
    """

    def build_correlation_expr(a: str, b: str) -> str:
        non_null_filter = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        has_variance = " AND ".join(
            f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
            for name in (a, b)
        )
        pearson = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b})) * sqrt(regr_syy({a}, {b})))"
        return f"struct('{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, if({has_variance}, {pearson}, NULL) AS r)"

    columns = get_existing_columns(df, columns)
    pair_exprs = (
        build_correlation_expr(a, b) for b, a in itertools.combinations(columns, 2)
    )
    batches = [
        ", ".join(batch) for batch in itertools.batched(pair_exprs, PAIRS_PER_AGGREGATE)
    ] or [""]
    values = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    aggregates = (values.selectExpr(f"array({batch}) AS pairs") for batch in batches)
    return reduce(DataFrame.union, aggregates).selectExpr("inline(pairs)")
