"""A small edge-case dataset. All rows, including the malformed lines, are synthetic test data."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.schema import DETECTION_COLUMNS
from emberline.sources.tables import SCHEMAS

POWER_SCHEMA = (
    "detection_id bigint, latitude double, longitude double, bright_ti4 double, track double, datetime string, "
    "satellite string, confidence int, frp double, daynight string, remarks string"
)

# Boundary values at and around every threshold, grid cell edge and calendar boundary.
COLUMN_VALUES = {
    "latitude": [
        -9.0,
        -9.015625,
        -8.99,
        -8.5,
        -35.0,
        6.0,
        6.0001,
        0.0,
        -0.0001,
        -90.0,
        91.0,
    ],
    "longitude": [
        -54.0,
        -53.984375,
        -54.01,
        -53.5,
        -75.0,
        -28.0,
        -27.9999,
        0.0,
        180.0,
        -181.0,
    ],
    "brightness": [
        300.0,
        310.5,
        320.0,
        339.9,
        340.0,
        355.0,
        369.9,
        370.0,
        420.0,
        500.0,
    ],
    "scan": [1.0, 1.5, 4.8],
    "track": [1.1],
    "acq_date": [
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-03-01",
        "2023-10-05",
        "2024-10-05",
        "2024-10-06",
        "2024-10-07",
        "2024-10-09",
        "2024-09-30",
        "2024-02-30",
        "2024-9-01",
        "2024-09",
        "17/08/2023",
        "",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-1T",
        "2024-01-01 10:00:00",
    ],
    "acq_time": [
        0,
        5,
        130,
        230,
        230,
        559,
        600,
        1159,
        1200,
        1800,
        2359,
        2400,
        1375,
        9999,
        -1,
    ],
    "satellite": [
        "Terra",
        "Aqua",
        "Aqua ",
        "terra",
        "",
        "nan",
        "Água",
        "～",
        "\U0001f6f0",
    ],
    "confidence": [0, 41, 42, 100],
    "bright_t31": [280.1, 295.0, 321.9],
    "frp": [-61.5, 0.0, 8.2, 20.0, 20.0, 30.0, 35.0, 35.1, 40.0, 50.0, 12000.0],
    "daynight": ["D", "N", "d"],
}
DATETIME_STRINGS = [
    "2024-03-01",
    "2024-10-06 02:30:00",
    "2024-06-30T23:59:59",
    "2024-06-31 04:12:00",
    "2024-08-19 25:10:00",
    "2024-08-19 24:00:00",
    "2024-08-19 10:00",
    "2024-08-19 10:00:00.5",
    "2024-08-19 10:00:00Z",
    "",
]
REMARKS = [
    "",
    " ",
    "NA",
    "null",
    '"',
    '""',
    'say "no"',
    "a,b",
    "line\nbreak",
    "dos\r\nbreak",
    "old\rbreak",
    "ends\\",
    '\\"',
    "#3",
    "  padded ",
    "fumaça",
    "\U0001f525",
    "﻿mark",
    "\ttab",
    "long, " * 4000,
]
RISK_LABELS = ["Baixo", "Baixo", "Médio", "Alto", "alto", "Médio", "accuracy", None]

EXPORT_FILES = {
    1: [
        "latitude,longitude,brightness,acq_date,acq_time,satellite,frp,note",
        "-9.1,-54.2,340,2024-09-01,0130,Terra,10,plain",
        '-9.1,-54.2,"340.0",2024-09-01,130.0,"Terra",1e1,"with, comma and ""quotes"""',
        "",
        "latitude,longitude,brightness,acq_date,acq_time,satellite,frp,note",
        '-9.1,-54.2,"unclosed,2024-09-01',
        '-9.1,-54.2,34"0,2024-09-01',
        '-9.1,-54.2,"340"x,2024-09-01',
        "-9.1,-54.2,340,2024-09-01,130,Terra,10,note,surplus",
        "-9.1,-54.2",
        ' +1.5 ,.5,5.,2024-02-30,1e999, Aqua ,0x10,"NA"',
        'NaN,Infinity,1d,"",n/a,None,-2E-1,' + '"' + 'x,""' * 5000 + '"',
        ",,,,,,,",
        " ",
    ],
    2: ['"frp",datetime,date,frp,,Latitude', "7,2024-01-01 10:00:00,2024-01-02,8,9,10"],
    3: ['latitude,"broken', "1,2", "", 'latitude,"broken'],
    4: ["brightness,confidence"],
    5: ["", "one", "one,two"],
}


def write_rows(path, schema, records):
    """Write a list of dicts to a single Parquet file. Missing keys become null."""
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def _random_detection(rng):
    return {
        name: None if rng.random() < 0.08 else rng.choice(COLUMN_VALUES[name])
        for name in DETECTION_COLUMNS
    }


def _with_duplicates(records, rng):
    """Return the records shuffled, with some duplicates and one hot row that makes up about a third of the table."""
    all_records = records + rng.sample(records, 20) + [records[0]] * (len(records) // 2)
    return rng.sample(all_records, len(all_records))


def build():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    start = datetime(2024, 10, 5)
    archive = [
        {"detection_id": 3 * i - 20, **_random_detection(rng)} for i in range(400)
    ]
    feed = []
    for delivery_id in rng.sample(range(1000), 300):
        detection_id = rng.choice(
            [1, rng.randrange(150), rng.randrange(2**21, 2**21 + 50)]
        )
        record = (
            rng.choice(archive)
            if rng.random() < 0.1
            else {"detection_id": detection_id, **_random_detection(rng)}
        )
        received_at = start + timedelta(
            minutes=rng.choice([0, 150, 360]) + 720 * rng.randrange(6)
        )
        feed.append({**record, "delivery_id": delivery_id, "received_at": received_at})
    power_detections = [
        {
            **_random_detection(rng),
            "detection_id": i,
            "datetime": rng.choice([*DATETIME_STRINGS, None]),
            "remarks": remark,
        }
        for i, remark in enumerate([*REMARKS, "", None, None] * 3)
    ]
    triage_calls = [
        {
            "call_id": i,
            "detection_id": rng.choice([None, 2, 1, *range(4, 200, 3)]),
            "called_at": datetime(2024, 9, 30, 23, 30)
            + timedelta(minutes=30 * rng.randrange(3)),
            "caller": rng.choice(["desk", "Desk", None]),
            "called_level": rng.choice(["Baixo", "Médio", "Indefinido", None]),
            "confirmed_level": rng.choice(RISK_LABELS),
        }
        for i in range(200)
    ]
    centres = [
        (7, -9, -54, 300, 20),
        (2, -9, -54, 340, 20),
        (9, -9, -54, 420, 35),
        (4, 0, 0, 400, 9000),
        (5, 0, 0, 0, 0),
    ]
    areas = [
        (1, "all", -90, 90, -180, 180),
        (2, "edge", -9, -8.5, -54, -53.5),
        (3, "edge", -9, -8.5, -54, -53.5),
        (4, None, 0, 0, 0, 0),
        (5, "reversed", 6, -35, -75, -28),
        (6, "open", None, 6, -75, -28),
        (7, "mistyped", -9, 1e12, -1e15, -54),
    ]
    return {
        "detections": _with_duplicates(archive, rng),
        "detection_feed": _with_duplicates(feed, rng),
        "power_detections": _with_duplicates(power_detections, rng),
        "triage_calls": _with_duplicates(triage_calls, rng),
        "export_lines": [
            {"file_id": file_id, "line_no": 10 * index - 5, "line_text": text}
            for file_id, lines in EXPORT_FILES.items()
            for index, text in reversed(list(enumerate(lines)))
        ],
        "zone_centres": [
            dict(zip(["zone_id", "latitude", "longitude", "brightness", "frp"], c))
            for c in centres
        ],
        "watch_areas": [
            dict(
                zip(
                    [
                        "area_id",
                        "area_name",
                        "lat_min",
                        "lat_max",
                        "lon_min",
                        "lon_max",
                    ],
                    area,
                )
            )
            for area in areas
        ],
    }


def write_data_dir(data_dir, tables):
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, records in tables.items():
        write_rows(
            data_dir / f"{name}.parquet", SCHEMAS.get(name, POWER_SCHEMA), records
        )
    return str(data_dir)
