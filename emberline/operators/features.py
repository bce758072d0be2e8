"""Calendar, time-of-day and risk features, and min-max scaling. Each is added only if its source column exists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, weekday, when, year
from pyspark.sql.types import StringType

from emberline.functions.calendar import (
    day_period,
    hhmm_hour,
    parse_date,
    parse_moment,
    season,
)
from emberline.functions.risk import RiskThresholds, risk_level
from emberline.operators.frequencies import column_quantiles, frequencies
from emberline.runtime.frames import get_existing_columns
from emberline.schema import (
    BRIGHTNESS_THRESHOLDS,
    DATE_SOURCE_COLUMNS,
    POWER_THRESHOLD_QUANTILES,
    RISK_COLUMN,
    RISK_SOURCE_COLUMNS,
)

Range = tuple[float | None, float | None]


def find_date_column(df: DataFrame) -> str | None:
    """Return the name of the detection date column, or None if there is none."""
    return next(iter(get_existing_columns(df, DATE_SOURCE_COLUMNS)), None)


def find_risk_column(df: DataFrame) -> str | None:
    """Return the name of the column used to classify risk: brightness if present, otherwise fire power."""
    return next(iter(get_existing_columns(df, RISK_SOURCE_COLUMNS)), None)


def parse_dates(df: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse the date column if it is still a string. Only ``datetime`` retains the time of day.

    Non-ISO values are tried against ``formats``, such as dd/MM/yyyy, and become null if none match.
    """
    date_column = find_date_column(df)
    if date_column is None or not isinstance(
        df.schema[date_column].dataType, StringType
    ):
        return df
    return df.withColumn(
        date_column,
        (parse_moment if date_column == "datetime" else parse_date)(
            col(date_column), formats
        ),
    )


def add_calendar_features(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add month, year, weekday (Monday is 0) and season from the parsed date column."""
    date_column = find_date_column(df)
    if date_column is None:
        return df
    month = F.month(date_column)
    return df.withColumns(
        {
            "mes": month,
            "ano": year(date_column),
            "dia_semana": weekday(date_column),
            "estacao": season(month, strict),
        }
    )


def add_time_of_day_features(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the hour and period of day from ``acq_time``."""
    if "acq_time" not in df.columns:
        return df
    hour = hhmm_hour(col("acq_time"), strict)
    return df.withColumns({"hora": hour, "periodo_dia": day_period(hour, strict)})


def compute_power_thresholds(df: DataFrame) -> RiskThresholds:
    """Compute the medium and high risk thresholds as exact quantiles of fire power."""
    medium, high = column_quantiles(
        frequencies(df, ["frp"]), POWER_THRESHOLD_QUANTILES
    ).get("frp", (None, None))
    return medium, high


def classify_risk(
    df: DataFrame, thresholds: RiskThresholds | None = None, strict: bool = False
) -> DataFrame:
    """Add the risk level. ``thresholds`` defaults to fixed values for brightness and to quantiles for fire power."""
    source_column = find_risk_column(df)
    if source_column is None:
        return df
    level = risk_level(
        col(source_column),
        thresholds
        or (
            BRIGHTNESS_THRESHOLDS
            if source_column == "brightness"
            else compute_power_thresholds(df)
        ),
    )
    return df.withColumn(
        RISK_COLUMN, when(isnotnull(source_column), level) if strict else level
    )


def derive_features(
    df: DataFrame, thresholds: RiskThresholds | None = None, strict: bool = False
) -> DataFrame:
    """Parse the date and add all features.

    Missing or invalid inputs get a default label, so that every row is included in the counts. With
    ``strict``, they produce null features instead.
    """
    return classify_risk(
        add_time_of_day_features(
            add_calendar_features(parse_dates(df), strict), strict
        ),
        thresholds,
        strict,
    )


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Return the minimum and maximum of each column."""
    bounds = df.agg(*(array(F.min(name), F.max(name)) for name in columns)).first()
    return {name: (low, high) for name, (low, high) in zip(columns, bounds)}


def minmax_scale(
    df: DataFrame, ranges: Mapping[str, Range], suffix: str = "_norm"
) -> DataFrame:
    """Add a copy of each column with its range scaled to [0, 1]. A zero-width range only subtracts the minimum."""
    scaled_columns = {}
    for name in get_existing_columns(df, ranges):
        low, high = ranges[name]
        scale_expr = (
            "NULL" if low is None else f"({name} - {low}D) / {high - low or 1}D"
        )
        scaled_columns[name + suffix] = expr(f"double({scale_expr})")
    return df.withColumns(scaled_columns)
