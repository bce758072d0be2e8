from datetime import date, timedelta

import numpy as np
import pytest

from emberline.operators import components, events
from emberline.plans import inputs
from emberline.plans.geography import fire_events
from emberline.runtime.frames import create_local_df
from tests.support import assert_same_rows

COLUMNS = ["detection_id", "latitude", "longitude", "acq_date", "brightness", "frp"]
SCHEMA = "detection_id bigint, latitude double, longitude double, acq_date date, brightness double, frp double"


def brute_force_events(records):
    """Compute the expected fire events by flood fill, checking every pair of detections for adjacency."""
    records = [record for record in records if None not in record[1:4]]
    grid_coords = np.floor(
        [(64 * lat, 64 * lon, day.toordinal()) for _, lat, lon, day, *_ in records]
    )
    unvisited = set(range(len(records)))
    event_rows = []
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = unvisited.intersection(
                np.flatnonzero(
                    np.abs(grid_coords - grid_coords[member]).max(axis=1) <= 1
                )
            )
            unvisited -= neighbours
            members += neighbours
        ids, _, _, days, brightness, frp = zip(*(records[member] for member in members))
        n_cells = len(np.unique(grid_coords[members, :2], axis=0))
        n_high = sum((value or 0) >= 370 for value in brightness)
        max_frp = max((value for value in frp if value is not None), default=None)
        event_rows.append(
            (min(ids), len(ids), n_cells, n_high, min(days), max(days), max_frp)
        )
    return event_rows


def make_random_detections(n, extent):
    """Generate random detections around a corner shared by eight tiles, dense enough to form winding chains."""
    grid_coords = np.random.default_rng(3).integers(-extent, extent, (n, 3)).tolist()
    return [
        (
            i,
            (lat + 0.5) / 64,
            lon / 64,
            date(1970, 1, 1) + timedelta(day),
            360.0 + i % 20,
            float(i),
        )
        for i, (lat, lon, day) in enumerate(grid_coords)
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("folder", ["small", "awkward", "hollow", "empty"])
def test_events_match_brute_force(spark, folders, folder):
    data_dir = folders[folder]
    records = (
        inputs.load_with_features(spark, data_dir, *COLUMNS[1:])
        .select(COLUMNS)
        .collect()
    )
    assert_same_rows(
        fire_events(spark, data_dir).collect(), brute_force_events(records)
    )


@pytest.mark.concurrent
def test_connects_components_across_tile_faces_edges_and_corners(spark):
    records = make_random_detections(1500, 12)
    assert_same_rows(
        events.fire_events(create_local_df(spark, records, SCHEMA)).collect(),
        brute_force_events(records),
    )


def test_contracts_graph_exceeding_per_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(events, "TILE", dict.fromkeys(events.TILE, 2))
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 10)
    records = make_random_detections(500, 8)
    assert_same_rows(
        events.fire_events(create_local_df(spark, records, SCHEMA)).collect(),
        brute_force_events(records),
    )


@pytest.mark.concurrent
def test_multi_year_detections_in_one_cell_form_single_event(spark):
    records = [
        (i, -9.0, -54.0, date(2020, 1, 1) + timedelta(i % 1500), None, None)
        for i in range(6000)
    ]
    (event,) = events.fire_events(create_local_df(spark, records, SCHEMA)).collect()
    assert (event.n, event.n_cells, (event.last_date - event.first_date).days) == (
        6000,
        1,
        1499,
    )
