"""Check that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from emberline.operators.sketches import approx_hot_cells
from emberline.plans import sql
from emberline.plans.catalog import QUERIES
from tests.support import connect_duckdb

pytestmark = pytest.mark.concurrent
parametrize_datasets = pytest.mark.parametrize(
    "folder", ["medium", "awkward", "hollow", "empty"]
)


def load_dated_rows(data_dir):
    return connect_duckdb(data_dir).sql(sql.load_statement("dated")).df()


def assert_near_rank(estimate, column, probability, rank_error):
    values = column.dropna()
    if values.empty:
        assert estimate is None
    else:
        assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - rank_error) * len(
            values
        ) - 1


@parametrize_datasets
def test_quantiles(spark, folders, folder):
    detections_pdf = load_dated_rows(folders[folder])
    estimates = QUERIES["approx_summary_quantiles"](spark, folders[folder]).collect()
    assert len({row[:2] for row in estimates}) == 36
    for name, percentile, n, value in estimates:
        assert n == detections_pdf[name].count()
        assert_near_rank(value, detections_pdf[name], percentile / 100, 0.0005)


@parametrize_datasets
def test_risk_levels_match_estimated_thresholds(spark, folders, folder):
    frp_pdf = (
        connect_duckdb(folders[folder])
        .sql("SELECT DISTINCT * FROM power_detections")
        .df()
    )
    labelled_rows = QUERIES["approx_risk_by_quantile"](spark, folders[folder]).collect()
    assert sorted(row.detection_id for row in labelled_rows) == sorted(
        frp_pdf.detection_id
    )
    for q33, q66 in {(row.q33, row.q66) for row in labelled_rows}:
        assert_near_rank(q33, frp_pdf.frp, 0.33, 0.0005)
        assert_near_rank(q66, frp_pdf.frp, 0.66, 0.0005)
    for _, frp, q33, q66, level in labelled_rows:
        assert level == (
            "Baixo" if frp is None or frp < q33 else "Médio" if frp < q66 else "Alto"
        )


@parametrize_datasets
def test_period_profile(spark, folders, folder):
    detections_pdf = load_dated_rows(folders[folder])
    valid_pdf = detections_pdf.dropna(subset=["latitude", "longitude", "day"])
    periods = {
        key: group
        for fmt in ("%Y-%m", "%Y", "all")
        for key, group in valid_pdf.groupby(valid_pdf.day.dt.strftime(fmt))
    }
    profile = QUERIES["approx_period_profile"](spark, folders[folder]).collect()
    assert sorted(row.period for row in profile) == sorted(periods)
    for row in profile:
        group = periods[row.period]
        n_cells = len(np.floor(group[["latitude", "longitude"]] * 64).drop_duplicates())
        assert (row.n_rows, row.n) == (len(group), group.frp.count())
        assert row.n_cells == pytest.approx(n_cells, rel=0.03, abs=2)
        assert_near_rank(row.frp_p97, group.frp, 0.97, 0.004)


@parametrize_datasets
def test_hot_cells(spark, folders, folder):
    detections_pdf = load_dated_rows(folders[folder])
    exact_counts = np.floor(
        detections_pdf[["latitude", "longitude"]].dropna() * 16
    ).value_counts()
    reported = {
        row[:2]: row
        for row in QUERIES["approx_hot_cells"](spark, folders[folder]).collect()
    }
    required, allowed = (
        set(exact_counts[exact_counts >= exact_counts.sum() * fraction].index)
        for fraction in (0.001, 0.0005)
    )
    assert required <= set(reported) <= allowed
    for cell, row in reported.items():
        assert (
            row.n_total == exact_counts.sum()
            and abs(row.n_estimate - exact_counts[cell]) <= exact_counts.sum() / 4000
        )


def test_finds_hot_cells_when_cardinality_exceeds_sketch_capacity(spark):
    latitude = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3 ELSE id END"
    result_df = approx_hot_cells(
        spark.range(600_000).selectExpr(
            f"double({latitude}) AS latitude", "0D AS longitude"
        ),
        1,
    )
    assert {
        row.cell_lat: row.n_estimate for row in result_df.collect()
    } == pytest.approx({-1: 200_000, -2: 601}, abs=150)
