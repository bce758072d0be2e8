"""Forecast whether a one-degree grid cell will have a high-risk fire in the coming week, based on its history.

Detections are aggregated once by cell and week, and all later steps use those aggregates. The logistic regression
features are the cell's fire rates, the monthly rates overall and per cell, and the cell's lagged detection counts.
Rates are computed from training weeks only. Each training row is excluded from its own rates (leave-one-out) to
prevent target leakage.
"""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    exp,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    month,
    unix_date,
)

from emberline.functions.geo import GRID_CELL_COLUMNS, grid_cell, in_view
from emberline.functions.risk import is_high_risk
from emberline.runtime.frames import collect_bounded, create_local_df
from emberline.runtime.scratch import checkpoint

TEST_WEEKS = 52
# Upper bound on the number of distinct weeks in dates with four-digit years.
MAX_WEEKS = 530_000

_FORECAST_SCHEMA = "week_start date, cell_lat bigint, cell_lon bigint, n_high bigint, baseline double, p_high double"
_COUNT_COLUMNS = ("n", "n_high", "n_weekend")


def _aggregate_by_cell_week(df: DataFrame) -> DataFrame:
    weekday = F.weekday("acq_date")
    valid_df = df.filter(in_view() & isnotnull("acq_date"))
    return valid_df.groupBy(
        date_sub("acq_date", weekday).alias("week_start"), *grid_cell(1)
    ).agg(
        count("*").alias("n"),
        count_if(is_high_risk()).alias("n_high"),
        count_if(weekday >= 5).alias("n_weekend"),
    )


def _build_features() -> Column:
    """Build the feature array expression. Requires a table with one row for every cell and week."""

    def loo_count(condition: str, *partition_cols: str) -> Column:
        indicator = expr(f"int(is_training AND {condition})")
        return F.sum(indicator).over(Window.partitionBy(*partition_cols)) - indicator

    def log_rate(condition: str, *partition_cols: str) -> Column:
        return log(
            (loo_count(condition, *partition_cols) + 0.5)
            / (loo_count("true", *partition_cols) + 1)
        )

    def log_lagged_sum(count_col: str, weeks: int) -> Column:
        lookback = (
            Window.partitionBy(*GRID_CELL_COLUMNS)
            .orderBy(unix_date("week_start"))
            .rangeBetween(-7 * weeks, -7)
        )
        return log1p(coalesce(F.sum(count_col).over(lookback), lit(0)))

    return array(
        log_rate("n_high > 0", "month"),
        log_rate("n > 0", *GRID_CELL_COLUMNS),
        log_rate("n_high > 0", *GRID_CELL_COLUMNS),
        log_rate("n > 0", *GRID_CELL_COLUMNS, "month"),
        log_lagged_sum("n_weekend", 1),
        log_lagged_sum("n_high", 1),
        log_lagged_sum("n", 4),
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the baseline if all training labels are the same."""
    examples = train_df.select(
        array_to_vector("features").alias("features"),
        expr("double(n_high > 0) AS label"),
    )
    if examples.agg(F.min("label") == F.max("label")).first()[0]:
        return col("baseline")
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(examples)
    terms = (
        weight * get("features", index)
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 9)


def forecast_cell_risk(df: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Forecast the ``test_weeks`` before the latest detection's week, for in-view cells with earlier detections.

    Expects one row per detection with a parsed date. ``p_high`` uses no data from its own week or later, and
    ``baseline`` is the cell's fraction of training weeks with a high-risk detection. Returns an empty DataFrame if
    there are no training weeks.
    """
    spark = df.sparkSession
    weekly_df = checkpoint(_aggregate_by_cell_week(df))
    observed_weeks = sorted(
        week
        for (week,) in collect_bounded(
            weekly_df.select("week_start").distinct(), "weeks", MAX_WEEKS
        )
    )
    training_weeks = (
        (observed_weeks[-1] - observed_weeks[0]).days // 7 - test_weeks
        if observed_weeks
        else 0
    )
    if training_weeks <= 0:
        return create_local_df(spark, [], _FORECAST_SCHEMA)
    holdout_weeks = [
        observed_weeks[-1] - timedelta(weeks=offset)
        for offset in range(test_weeks, 0, -1)
    ]
    is_training = col("week_start") < lit(holdout_weeks[0])

    # Weeks with no detections in any cell are treated as missing data and excluded from training.
    weeks = explode(
        lit(
            [week for week in observed_weeks if week < holdout_weeks[0]] + holdout_weeks
        )
    ).alias("week_start")
    grid_df = (
        weekly_df.filter(is_training)
        .select(*GRID_CELL_COLUMNS)
        .distinct()
        .select(weeks, *GRID_CELL_COLUMNS)
    )
    high_risk_weeks = count_if(is_training & (col("n_high") > 0)).over(
        Window.partitionBy(*GRID_CELL_COLUMNS)
    )
    features_df = checkpoint(
        grid_df.join(weekly_df, ["week_start", *GRID_CELL_COLUMNS], "left")
        .fillna(0, list(_COUNT_COLUMNS))
        .withColumns(
            {"is_training": is_training, "month": month(date_add("week_start", 3))}
        )
        .withColumns(
            {
                "features": _build_features(),
                "baseline": high_risk_weeks / training_weeks,
            }
        )
    )
    probability = _fit_probability_expr(features_df.filter("is_training")).alias(
        "p_high"
    )
    return features_df.filter("NOT is_training").select(
        "week_start", *GRID_CELL_COLUMNS, "n_high", "baseline", probability
    )
