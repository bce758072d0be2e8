"""Tests for grid aggregations, spatial matching and forecasting on synthetic detections with known results."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from emberline.functions.geo import cartesian_coordinates
from emberline.models.forecast import forecast_cell_risk
from emberline.operators import grids, matching
from emberline.plans import inputs
from emberline.plans.catalog import QUERIES
from emberline.runtime.frames import create_local_df
from tests.support import assert_matches_sql, assert_same_rows, rows

pytestmark = pytest.mark.concurrent

LOCATION_SCHEMA = "detection_id bigint, day date, latitude double, longitude double"
DAY = date(2024, 9, 11)


def make_fires_df(spark, records):
    return create_local_df(
        spark,
        records,
        "latitude double, longitude double, acq_date date, brightness double",
    )


@pytest.mark.parametrize("copies", [1, 100])
def test_persistent_heat_sources_exclude_seasonal_sites_and_invalid_coordinates(
    spark, copies
):
    weekly_dates = [date(2023, 1, 3) + timedelta(7 * week) for week in range(52)]
    persistent, out_of_bounds = (
        [(*coords, day, 320.0) for day in weekly_dates]
        for coords in ((-10.0, -50.0), (0.0, 0.0))
    )
    seasonal = [
        (-12.0, -55.0, day, 320.0)
        for day in weekly_dates + [date(2023, 9, 1 + n % 30) for n in range(1_000)]
    ]
    result_df = grids.persistent_heat_sources(
        make_fires_df(spark, (persistent + out_of_bounds + seasonal) * copies)
    )
    assert rows(
        result_df.select("cell_lat", "cell_lon", "n", "n_days", "n_months")
    ) == [(-160, -800, 52 * copies, 52, 12)]


@pytest.mark.parametrize("name", ["persistent_heat_sources", "match_sensor_detections"])
def test_queries_requiring_dense_data_match_sql_on_large_archive(
    spark, large_dir, name
):
    result_df = QUERIES[name](spark, large_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, name, large_dir)


def test_fire_season_can_span_year_boundary(spark):
    records = [
        (-1.5, -50.5, date(2023, month, 1), 320.0)
        for month in (11, 12, 12, 1, 1, 6, 6, 6)
    ]
    assert_same_rows(
        grids.critical_months(make_fires_df(spark, records)).collect(),
        [(-2, -51, 8, 11, 5, 62.5)],
    )


def test_priority_cells_are_ranked_and_compared_with_previous_calendar_month(spark):
    north, south = (-1.0, -50.0), (-9.0, -50.0)
    records = [(*north, date(2023, 12, 5), 380.0)] * 2 + [
        (*north, date(2024, month, 5), 370.0) for month in (1, 3)
    ]
    records += [(*south, date(2024, 1, 5), brightness) for brightness in (400.0, 300.0)]
    assert rows(grids.priority_cells(make_fires_df(spark, records))) == [
        (date(2023, 12, 1), 1, -2, -100, 2, 2, 0),
        (date(2024, 1, 1), 1, -18, -100, 2, 1, 0),
        (date(2024, 1, 1), 2, -2, -100, 1, 1, 2),
        (date(2024, 3, 1), 1, -2, -100, 1, 1, 0),
    ]


def test_matching_handles_antimeridian_and_poles_and_breaks_ties_by_smallest_id(spark):
    archive = [
        (1, DAY, 0.0, 179.99),
        (2, DAY, 89.99, 0.0),
        (4, DAY, 10.0, 19.99),
        (3, DAY, 10.0, 20.01),
    ]
    archive += [
        (5, DAY + timedelta(1), 10.0, 20.0),
        (6, DAY, 30.046, 0.0),
        (7, DAY, 91.0, 0.0),
    ]
    archive += [(100 + i, DAY, -90.0, float(i)) for i in range(60)]
    positions = [
        (0.0, -179.99),
        (89.99, 180.0),
        (10.0, 20.0),
        (-90.0, 77.0),
        (30.0, 0.0),
        (91.0, 0.0),
        (None, 0.0),
    ]
    sensor_df = create_local_df(
        spark,
        [(i, DAY, *coords) for i, coords in enumerate(positions)],
        LOCATION_SCHEMA,
    )
    matches = sorted(
        matching.match_nearest(
            sensor_df, create_local_df(spark, archive, LOCATION_SCHEMA)
        ).collect()
    )
    assert [row.archive_id or row.status for row in matches] == [
        1,
        2,
        3,
        100,
        "unmatched",
        "unusable",
        "unusable",
    ]
    assert [row.distance_km for row in matches[:2]] == pytest.approx([2.223899] * 2)


def test_matching_in_dense_area_avoids_cross_join(spark):
    rng = np.random.default_rng(0)
    sites = rng.normal((-9, -54), 0.002, (20_000, 2))
    probes = rng.normal((-9, -54), 0.01, (400, 2))
    archive_df, sensor_df = (
        create_local_df(
            spark,
            [(i, DAY, *coords) for i, coords in enumerate(positions.tolist())],
            LOCATION_SCHEMA,
        )
        for positions in (sites, probes)
    )
    (lat, lon), (site_lat, site_lon) = (
        np.radians(probes).T[:, :, None],
        np.radians(sites).T,
    )
    haversines = (
        np.sin((lat - site_lat) / 2) ** 2
        + np.cos(lat) * np.cos(site_lat) * np.sin((lon - site_lon) / 2) ** 2
    )
    matches = sorted(matching.match_nearest(sensor_df, archive_df).collect())
    assert [row.archive_id for row in matches] == haversines.argmin(axis=1).tolist()

    cartesian_dfs = (
        df.select("detection_id", "day", *cartesian_coordinates())
        for df in (sensor_df, archive_df)
    )
    pairs_df = matching._find_candidate_pairs(
        next(cartesian_dfs),
        next(cartesian_dfs).withColumnRenamed("detection_id", "site"),
        5.0,
    )
    assert pairs_df.count() < 100 * len(probes)


def test_forecast_beats_per_cell_historical_baseline(spark, large_dir):
    forecast = QUERIES["forecast_cell_risk"](spark, large_dir).toPandas()
    has_high_risk = forecast.n_high > 0
    assert forecast.p_high.between(0, 1).all() and forecast.week_start.nunique() == 52
    assert (
        forecast.p_high[has_high_risk].mean()
        >= 2 * forecast.p_high[~has_high_risk].mean()
    )
    assert ((forecast.p_high - has_high_risk) ** 2).mean() <= 0.95 * (
        (forecast.baseline - has_high_risk) ** 2
    ).mean()


def test_forecast_has_no_leakage_from_target_week_or_later(spark, medium_dir):
    cutoff = date(2024, 8, 5)
    history_df = inputs.load_with_features(
        spark, medium_dir, "latitude", "longitude", "acq_date", "brightness"
    )
    perturbed_df = history_df.union(
        history_df.where(col("acq_date") >= cutoff).withColumn("brightness", lit(400.0))
    )
    original, perturbed = (
        forecast_cell_risk(df).drop("n_high").collect()
        for df in (history_df, perturbed_df)
    )
    assert_same_rows(
        *(
            [row for row in forecast if row.week_start <= cutoff]
            for forecast in (original, perturbed)
        )
    )
    assert sorted(original) != sorted(perturbed)


def test_forecast_weeks_cells_and_baseline_match_hand_computed_values(spark):
    def week_date(week_index, weekday=0):
        return date(2024, 1, 1) + timedelta(7 * week_index + weekday)

    cell_records = [
        (-1.5, -50.5, day, brightness)
        for day, brightness in (
            (week_date(0, 6), 370.0),
            (week_date(3), None),
            (week_date(5, 2), 400.0),
        )
    ]
    other_records = [
        (-7.0, -60.0, week_date(4), 400.0),
        (-7.0, -60.0, week_date(6, 1), 300.0),
        (0.0, 0.0, week_date(20), 400.0),
    ]
    forecast_df = forecast_cell_risk(
        make_fires_df(spark, cell_records + other_records), test_weeks=2
    )
    assert rows(forecast_df.drop("p_high")) == [
        (week_date(4), -2, -51, 0, 0.25),
        (week_date(5), -2, -51, 1, 0.25),
    ]
    assert rows(
        forecast_cell_risk(
            make_fires_df(spark, cell_records[1:] + other_records), 2
        ).select("p_high")
    ) == [(0.0,), (0.0,)]
    assert (
        forecast_cell_risk(make_fires_df(spark, cell_records)).isEmpty()
        and forecast_cell_risk(make_fires_df(spark, [])).isEmpty()
    )
