"""Detection counts and peaks by month, season, weekday and risk level.

The operators expect one row per detection, with derived features. Ties for a peak resolve to the earliest period.
"""

import itertools
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    equal_null,
    get,
    left,
    lit,
    monthname,
    row_number,
    when,
    year,
)

from emberline.functions.arithmetic import argmax_position, percent
from emberline.functions.calendar import month_name, month_start, season
from emberline.functions.risk import risk_level
from emberline.operators.cleaning import drop_incomplete_rows
from emberline.operators.frequencies import frequencies
from emberline.operators.quantiles import exact_quantiles
from emberline.runtime.frames import reindex_by_labels, create_local_df
from emberline.runtime.scratch import cached, checkpoint
from emberline.schema import (
    HIGH,
    MONTHS,
    POWER_THRESHOLD_QUANTILES,
    RISK_COLUMN,
    RISK_LEVELS,
    SEASONS,
)


def count_where(condition: Column, weight: str | None = None) -> Column:
    """Build an aggregate that counts rows matching ``condition``, optionally weighted by the ``weight`` column."""
    return (
        coalesce(F.sum(when(condition, col(weight))), lit(0))
        if weight
        else count_if(condition)
    )


def count_per_label(
    column: Column | str, labels: Sequence[Any], weight: str | None = None
) -> Column:
    """Build an aggregate that returns an array of row counts, one for each of a small, fixed set of labels."""
    return array(
        *(count_where(equal_null(column, lit(label)), weight) for label in labels)
    )


def _count_labels(
    df: DataFrame, column: str, labels: Sequence[Any], *extra_aggs: Column
) -> DataFrame:
    """Return ``position``, ``n``, ``pct`` and ``is_peak`` for each label, including labels with no rows."""
    totals = df.agg(
        count_per_label(column, labels).alias("counts"),
        count("*").alias("total"),
        *extra_aggs
    )
    position = col("index") + 1
    return totals.selectExpr("*", "posexplode(counts) AS (index, n)").withColumns(
        {
            column: get(lit(list(labels)), "index"),
            "position": position,
            "pct": percent("n", "total"),
            "is_peak": equal_null(position, argmax_position("counts")),
        }
    )


def counts_by_month(df: DataFrame) -> DataFrame:
    """Count detections per month of the year across all years, omitting empty months."""
    label = left(month_name(col("mes")), lit(3)).alias("month_label")
    return (
        _count_labels(df, "mes", MONTHS)
        .filter("n > 0")
        .select("mes", label, "n", "is_peak")
    )


def counts_by_season(df: DataFrame) -> DataFrame:
    """Count detections in each of the four seasons."""
    return _count_labels(df, "estacao", SEASONS).select(
        "estacao", "position", "n", "is_peak"
    )


def counts_by_risk(df: DataFrame) -> DataFrame:
    """Count detections at each of the three risk levels, with their percentage of the total."""
    return _count_labels(df, RISK_COLUMN, RISK_LEVELS).select(
        RISK_COLUMN, "position", "n", "pct"
    )


def monthly_risk_profile(df: DataFrame) -> DataFrame:
    """Return the season, detection count and high-risk count for each month of the year with detections."""
    high_risk_counts = count_per_label(
        when(col(RISK_COLUMN) == HIGH, col("mes")), MONTHS
    ).alias("high")
    n_high = get("high", "index")
    return (
        _count_labels(df, "mes", MONTHS, high_risk_counts)
        .filter("n > 0")
        .select(
            "mes",
            season(col("mes")).alias("estacao"),
            "n",
            n_high.alias("n_high"),
            percent(n_high, "n").alias("pct_high"),
            "is_peak",
        )
    )


def monthly_series(df: DataFrame, date: str = "acq_date") -> DataFrame:
    """Count detections per non-empty calendar month, labeled like Sep/2024, and flag the peak month."""
    grouped_by_month = drop_incomplete_rows(df, [date]).groupBy(
        month_start(col(date)).alias("month_start")
    )
    monthly_counts = grouped_by_month.agg(count("*").alias("n"))
    peak_month = monthly_counts.selectExpr(
        "min_by(month_start, struct(-n, month_start))"
    ).scalar()
    label = concat(
        monthname("month_start"), lit("/"), year("month_start").cast("string")
    )
    return monthly_counts.select(
        "month_start",
        label.alias("label"),
        "n",
        (col("month_start") == peak_month).alias("is_peak"),
    )


def season_risk_table(df: DataFrame) -> DataFrame:
    """Cross-tabulate seasons and risk levels, flagging the peak season for each level."""
    counts = df.groupBy("estacao", RISK_COLUMN).agg(
        count("*").alias("n"), avg("frp").alias("mean_frp")
    )
    calendar_order = array_position(lit(list(SEASONS)), col("estacao"))
    rank = row_number().over(
        Window.partitionBy(RISK_COLUMN).orderBy(desc("n"), calendar_order)
    )
    return (
        reindex_by_labels(counts, estacao=SEASONS, nivel_risco=RISK_LEVELS)
        .fillna({"n": 0})
        .select(
            "estacao",
            RISK_COLUMN,
            "n",
            percent("n", F.sum("n").over(Window.partitionBy("estacao"))).alias(
                "pct_of_season"
            ),
            "mean_frp",
            ((rank == 1) & (col("n") > 0)).alias("is_peak"),
        )
    )


def risk_rule_agreement(df: DataFrame) -> DataFrame:
    """Cross-tabulate the brightness and fire power risk levels of detections that have both readings."""
    complete_df = drop_incomplete_rows(df, ["brightness", "frp"])
    classified_df = complete_df.withColumn(
        "brightness_level", risk_level(col("brightness"))
    )
    frp_counts = checkpoint(
        frequencies(classified_df, ["frp"], by=["brightness_level"])
    )
    medium, high = exact_quantiles(
        frp_counts, POWER_THRESHOLD_QUANTILES, ["column_name"]
    ).get(("frp",), (None, None))
    frp_level = risk_level(col("value"), (medium, high)).alias("frp_level")
    counts = frp_counts.groupBy("brightness_level", frp_level).agg(
        F.sum("n").alias("n")
    )
    return (
        reindex_by_labels(counts, brightness_level=RISK_LEVELS, frp_level=RISK_LEVELS)
        .fillna({"n": 0})
        .withColumns(
            {
                "pct": percent(
                    "n", F.sum("n").over(Window.partitionBy("brightness_level"))
                ),
                "q33": lit(medium).cast("double"),
                "q66": lit(high).cast("double"),
            }
        )
    )


def weekday_period_profile(df: DataFrame) -> DataFrame:
    """Return counts and exact median fire power by weekday and period of day. Subtotal rows have null keys."""
    keys = ["dia_semana", "periodo_dia"]
    frp_counts = (
        drop_incomplete_rows(df, keys)
        .groupBy(*keys, col("frp").alias("value"))
        .agg(count("*").alias("n"), count_if(col(RISK_COLUMN) == HIGH).alias("n_high"))
    )
    sums = [F.sum(name).alias(name) for name in ("n", "n_high")]
    grouping_sets = [
        [*key_subset, "value"]
        for size in range(3)
        for key_subset in itertools.combinations(keys, size)
    ]
    with cached(
        frp_counts.groupingSets(grouping_sets, *keys, "value").agg(*sums)
    ) as counts:
        medians = exact_quantiles(counts, [0.5], keys)
        rows = [
            (*row, *medians.get(row[:2], [None]))
            for row in counts.groupBy(*keys).agg(*sums).collect()
        ]
    schema = (
        "dia_semana int, periodo_dia string, n bigint, n_high bigint, median_frp double"
    )
    return create_local_df(df.sparkSession, rows, schema)
