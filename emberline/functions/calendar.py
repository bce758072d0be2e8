"""Dates, clock times, seasons and parts of the day. Nothing here depends on the session's time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    get,
    lit,
    make_dt_interval,
    regexp_replace,
    trunc,
    try_element_at,
    when,
)

from emberline.schema import DAY_PERIODS, MONTH_NAMES, SEASONS

# Spark's casts also accept partial dates such as 2024-9 and trailing text, so validate the format first.
_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"
_DATE_FIELDS = ("yyyy", "MM", "dd")
_TIME_FIELDS = ("HH", "mm", "ss")


def _to_iso_format(text: Column, pattern: str, with_time: bool) -> Column:
    """Convert ``text`` to ISO format if it matches ``pattern`` exactly, otherwise return null."""
    tokens = re.split(f"({'|'.join(_DATE_FIELDS + _TIME_FIELDS)})", pattern)
    fields = tokens[1::2]
    separators = "".join(tokens[::2])
    if (
        len(set(fields)) < len(fields)
        or set(_DATE_FIELDS) - set(fields)
        or re.search("[A-SU-Za-z]", separators)
    ):
        raise ValueError(
            f"A date format needs yyyy, MM and dd, and may have HH, mm and ss, each once: {pattern!r}."
        )
    regex = "".join(
        f"(?<{token}>[0-9]{{{len(token)}}})" if token in fields else rf"\Q{token}\E"
        for token in tokens
    )
    regex = r"\A" + regex.replace("'", "") + r"\z"
    year, month, day, *time_parts = (
        f"${{{field}}}" if field in fields else "00"
        for field in _DATE_FIELDS + _TIME_FIELDS
    )
    replacement = f"{year}-{month}-{day}" + (
        f" {':'.join(time_parts)}" if with_time else ""
    )
    return when(text.rlike(regex), regexp_replace(text, regex, replacement))


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date as strict yyyy-MM-dd, falling back to ``formats`` in order. Returns null if none gives a valid date."""
    candidates = [
        when(text.rlike(_DATE_PATTERN), text),
        *(_to_iso_format(text, pattern, False) for pattern in formats),
    ]
    return coalesce(*(iso.try_cast("date") for iso in candidates))


def parse_moment(text: Column, formats: Sequence[str] = ()) -> Column:
    """Like :func:`parse_date`, but return a ``timestamp_ntz``. An ISO date may be followed by a space or T and HH:mm:ss."""
    candidates = [
        when(text.rlike(_TIMESTAMP_PATTERN), text),
        *(_to_iso_format(text, pattern, True) for pattern in formats),
    ]
    return coalesce(*(iso.try_cast("timestamp_ntz") for iso in candidates))


def month_start(date: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date.cast("date"), "month")


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def month_name(month: Column) -> Column:
    """Return the Portuguese name for a month number (1 to 12)."""
    return try_element_at(lit(list(MONTH_NAMES)), month)


def season(month: Column, strict: bool = False) -> Column:
    """Return the Southern Hemisphere season (three months each, from December). Null maps to spring unless ``strict``."""
    label = get(lit(list(SEASONS)), (month % 12 / 3).cast("int"))
    return label if strict else coalesce(label, lit(SEASONS[-1]))


def hhmm_hour(hhmm: Column, strict: bool = False) -> Column:
    """Extract the hour from a numeric HHMM time. If ``strict``, hours outside 0 to 23 become null."""
    hour = floor(hhmm / 100).try_cast("int")
    return when(hour.between(0, 23), hour) if strict else hour


def day_period(hour: Column, strict: bool = False) -> Column:
    """Return the six-hour period of the day. A null or invalid hour maps to the first period, or null if ``strict``."""
    label = get(lit(list(DAY_PERIODS)), floor(hour / 6).cast("int"))
    return label if strict else coalesce(label, lit(DAY_PERIODS[0]))


def is_valid_hhmm(hhmm: Column) -> Column:
    """Check whether a numeric HHMM value is a valid time of day."""
    return hhmm.between(0, 2359) & (hhmm % 100 < 60)


def parse_acquisition_time(date_text: Column, hhmm: Column) -> Column:
    """Combine a date string and an HHMM time into a ``timestamp_ntz``. Returns null if either is invalid."""
    time_of_day = make_dt_interval(hours=hhmm_hour(hhmm), mins=hhmm % 100)
    return when(
        is_valid_hhmm(hhmm), parse_date(date_text).cast("timestamp_ntz") + time_of_day
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def hours_interval(num_hours: int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))
