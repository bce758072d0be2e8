"""Tests for the correctness and shuffle volume of nearest-neighbour matching. All detections are synthetic."""

from datetime import date

import numpy as np
import pytest

from emberline.functions.geo import EARTH_RADIUS_KM
from emberline.operators import matching
from emberline.runtime.frames import create_local_df
from tests.support import assert_same_rows, spy_on_calls, rows

LOCATION_SCHEMA = "detection_id bigint, day date, latitude double, longitude double"
DAY = date(2024, 9, 11)


def make_locations_df(spark, positions):
    return create_local_df(
        spark,
        [(i, DAY, *coords) for i, coords in enumerate(positions.tolist())],
        LOCATION_SCHEMA,
    )


def make_clustered_positions(seed, n_uniform, n_per_cluster):
    """Return positions distributed uniformly over four square degrees, plus three dense fire clusters in that area."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(centre, 0.02, (n_per_cluster, 2))
        for centre in ((-9.5, -54.5), (-9.0, -54.0), (-8.4, -53.3))
    ]
    return np.vstack([rng.uniform((-10, -55), (-8, -53), (n_uniform, 2)), *clusters])


@pytest.mark.parametrize("broadcast_cells", [1, 1_000])
def test_matches_equal_brute_force_regardless_of_broadcast_cell_limit(
    spark, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_CELLS", broadcast_cells)
    sites = make_clustered_positions(0, 1_000, 150)
    probes = make_clustered_positions(1, 400, 20)
    (lat, lon), (site_lat, site_lon) = (
        np.radians(probes).T[:, :, None],
        np.radians(sites).T,
    )
    haversines = (
        np.sin((lat - site_lat) / 2) ** 2
        + np.cos(lat) * np.cos(site_lat) * np.sin((lon - site_lon) / 2) ** 2
    )
    expected = [
        (
            (i, "matched", distances_km.argmin(), distances_km.min())
            if distances_km.min() <= 5
            else (i, "unmatched", None, None)
        )
        for i, distances_km in enumerate(
            2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversines))
        )
    ]
    assert_same_rows(
        matching.match_nearest(
            make_locations_df(spark, probes), make_locations_df(spark, sites)
        ).collect(),
        expected,
    )


def test_sparse_sites_are_joined_once_and_each_detection_probes_few_cells(
    spark, monkeypatch
):
    join_calls = spy_on_calls(monkeypatch, matching, "salted_join")
    sites = make_clustered_positions(0, 2_000, 150)
    probes = make_clustered_positions(1, 400, 20)
    matching.match_nearest(
        make_locations_df(spark, probes), make_locations_df(spark, sites)
    )
    assert sum(
        df.count()
        for *input_dfs, _ in join_calls
        for df in input_dfs
        if "site" in df.columns
    ) < 1.5 * len(sites)
    assert max(probe_df.count() for probe_df, *_ in join_calls) < 4 * len(probes)


@pytest.mark.concurrent
@pytest.mark.parametrize("stacked", [3, 300])
def test_duplicate_and_incomplete_archive_rows_do_not_affect_matches(spark, stacked):
    colocated = [
        (10 + i, DAY, -9.0, -54.0, "Alto" if i else None) for i in range(stacked)
    ]
    incomplete = [
        (1, None, -9.0, -54.0, ""),
        (2, DAY, None, -54.0, ""),
        (3, DAY, -9.0, float("nan"), ""),
    ]
    archive_df = create_local_df(
        spark, (colocated + incomplete)[::-1] * 2, f"{LOCATION_SCHEMA}, level string"
    )
    detections = [
        (1, DAY, -9.0, -54.0),
        (2, None, -9.0, -54.0),
        (3, DAY, -9.0, None),
        (4, DAY, -9.05, -54.0),
    ]
    assert sorted(
        rows(
            matching.match_nearest(
                create_local_df(spark, detections, LOCATION_SCHEMA), archive_df
            )
        )
    ) == [
        (1, "matched", 10, 0.0, None),
        (2, "unusable", None, None, None),
        (3, "unusable", None, None, None),
        (4, "unmatched", None, None, None),
    ]


@pytest.mark.concurrent
def test_handles_empty_input_on_either_side(spark):
    single_row_df = create_local_df(spark, [(1, DAY, -9.0, -54.0)], LOCATION_SCHEMA)
    assert rows(matching.match_nearest(single_row_df, single_row_df.limit(0))) == [
        (1, "unmatched", None, None)
    ]
    assert matching.match_nearest(single_row_df.limit(0), single_row_df).isEmpty()
