import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from emberline.functions import calendar, csv_fields
from emberline.functions.risk import risk_level
from emberline.runtime.frames import create_local_df


def apply(spark, function, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(function(col("x"))).collect()]


CASES = {
    "dates": (
        calendar.parse_date,
        "string",
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-09": None,
            "2024-02-09 ": None,
            None: None,
        },
    ),
    "moments": (
        calendar.parse_moment,
        "string",
        {
            "2024-03-01": datetime(2024, 3, 1),
            "2024-10-06T02:30:00": datetime(2024, 10, 6, 2, 30),
            "2024-03-01 24:00:00": None,
            "2024-03-01 10:00": None,
        },
    ),
    "seasons": (
        calendar.season,
        "int",
        {
            2: "Verão",
            3: "Outono",
            5: "Outono",
            6: "Inverno",
            8: "Inverno",
            9: "Primavera",
            11: "Primavera",
            12: "Verão",
            None: "Primavera",
        },
    ),
    "month names": (
        calendar.month_name,
        "int",
        {1: "Janeiro", 12: "Dezembro", None: None},
    ),
    "hours": (
        calendar.hhmm_hour,
        "double",
        {5.0: 0, 130.0: 1, 1200.0: 12, 2359.0: 23, -1.0: -1, 1e300: None},
    ),
    "parts of the day": (
        calendar.day_period,
        "int",
        {
            -1: "Madrugada",
            5: "Madrugada",
            6: "Manhã",
            11: "Manhã",
            12: "Tarde",
            17: "Tarde",
            18: "Noite",
            23: "Noite",
            24: "Madrugada",
            None: "Madrugada",
        },
    ),
    "risk levels": (
        risk_level,
        "double",
        {
            339.9: "Baixo",
            340.0: "Médio",
            369.9: "Médio",
            370.0: "Alto",
            None: "Baixo",
        },
    ),
    "numbers": (
        csv_fields.number_value,
        "string",
        {
            "0130": 130.0,
            " -1.5e1 ": -15.0,
            ".5": 0.5,
            "5.": 5.0,
            "1e999": None,
            "NaN": None,
            "1d": None,
            "1 2": None,
        },
    ),
    "bad quoting": (
        csv_fields.split_fields,
        "string",
        {'a,"b': None, 'a"b': None, '"a"b': None, ' "a"': None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_boundary_values(spark, case):
    function, data_type, expected = CASES[case]
    assert apply(spark, function, data_type, expected) == list(expected.values())


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a," \\é'), min_size=2, max_size=5), max_size=30))
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields):
        csv.writer(buffer := io.StringIO(), lineterminator="").writerow(fields)
        return buffer.getvalue()

    def parse_fields(line):
        return transform(csv_fields.split_fields(line), csv_fields.unquote)

    assert apply(spark, parse_fields, "string", map(to_csv_line, records)) == records
