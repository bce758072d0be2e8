import math

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.operators import sampling
from emberline.operators.quantiles import RANK_TOLERANCE
from emberline.plans.catalog import QUERIES
from emberline.sources.tables import read_table
from tests.support import rows


@pytest.fixture(scope="module")
def archive(spark, medium_dir):
    pdf = read_table(spark, medium_dir, "detections").distinct().toPandas()
    return pdf.assign(tenth=pd.qcut(pdf.detection_id, 10, labels=False)).set_index(
        "detection_id"
    )


@pytest.mark.concurrent
def test_sample_has_exact_size_and_matches_source_distribution(
    spark, medium_dir, archive
):
    sample_df = QUERIES["sample_capped"](spark, medium_dir)
    assert sample_df.subtract(read_table(spark, medium_dir, "detections")).isEmpty()
    sample_pdf = archive.loc[sample_df.toPandas().detection_id]
    assert len(sample_pdf) == sample_pdf.index.nunique() == 10_000
    for name in ("satellite", "acq_date", "tenth"):
        diffs = (
            sample_pdf[name]
            .value_counts(normalize=True)
            .sub(archive[name].value_counts(normalize=True), fill_value=0)
        )
        assert diffs.abs().max() < 0.015


@pytest.mark.concurrent
@pytest.mark.parametrize("size", [0, 10, 1000, 2000])
def test_sample_is_invariant_to_order_partitioning_and_duplicates(spark, size):
    df = spark.range(1000).toDF("detection_id")
    duplicated_df = df.union(spark.range(200_000).selectExpr("id % 3")).repartition(5)
    sample = rows(sampling.sample_capped(df, size))
    assert len(sample) == min(size, 1000)
    assert rows(sampling.sample_capped(duplicated_df, size)) == sample


@pytest.mark.concurrent
def test_different_seeds_produce_different_samples(spark):
    df = spark.range(1000).toDF("detection_id")
    assert rows(sampling.sample_capped(df, 10)) != rows(
        sampling.sample_capped(df, 10, seed=1)
    )


@pytest.mark.concurrent
def test_map_points_flag_in_view_rows_without_filtering(spark, awkward_dir):
    points = QUERIES["map_points"](spark, awkward_dir).toPandas()
    assert len(points) == 400
    assert points.in_view.equals(
        points.longitude.between(-75, -28) & points.latitude.between(-35, 6)
    )


@pytest.mark.concurrent
def test_map_points_sample_large_table_uniformly(spark, large_dir):
    points = QUERIES["map_points"](spark, large_dir).toPandas()
    source_pdf = (
        spark.read.parquet(f"{large_dir}/detections.parquet")
        .select(*points.columns[:4])
        .distinct()
        .toPandas()
    )
    is_sampled = (
        source_pdf.sort_values("detection_id").merge(points, "left").in_view.notna()
    )
    assert len(points) == is_sampled.sum() == 30_000
    decile_counts = is_sampled.groupby(is_sampled.index * 10 // len(is_sampled)).sum()
    assert decile_counts.tolist() == pytest.approx([3_000] * 10, rel=0.06)


def test_quotas_use_largest_remainder_and_break_ties_by_name():
    assert sampling.allocate_class_quotas({"B": 8015, "M": 1384, "A": 601}, 0.2) == {
        "B": 1603,
        "M": 277,
        "A": 120,
    }
    assert sampling.allocate_class_quotas({"M": 2, "B": 2, "A": 2}, 0.2) == {
        "A": 1,
        "B": 1,
        "M": 0,
    }


@given(
    st.dictionaries(st.text(max_size=2), st.integers(1, 10**13), min_size=1),
    st.sampled_from([0.01, 0.2, 0.5, 0.9]),
)
def test_quotas_sum_to_target_and_stay_within_rank_tolerance(sizes, fraction):
    quotas = sampling.allocate_class_quotas(sizes, fraction)
    assert sum(quotas.values()) == -(
        -sum(sizes.values()) * round(fraction * 100) // 100
    )
    for name, quota in quotas.items():
        assert (
            quota <= sizes[name]
            and abs(quota - 1 - fraction * (sizes[name] - 1)) < RANK_TOLERANCE
        )


@pytest.mark.concurrent
def test_stratified_split_meets_quotas_and_is_uniform_across_ids(
    spark, medium_dir, archive
):
    split_pdf = (
        QUERIES["stratified_split"](spark, medium_dir)
        .toPandas()
        .set_index("detection_id")
    )
    assert sorted(split_pdf.index) == sorted(archive.index)
    is_test = split_pdf.split == "test"
    assert is_test.sum() == math.ceil(len(split_pdf) / 5)
    quotas = sampling.allocate_class_quotas(
        split_pdf.nivel_risco.value_counts().to_dict(), 0.2
    )
    assert split_pdf[is_test].nivel_risco.value_counts().to_dict() == quotas
    assert is_test.groupby(archive.tenth).mean().between(0.16, 0.24).all()


@pytest.mark.concurrent
def test_stratified_split_is_invariant_to_partitioning_and_rejects_single_row_class(
    spark,
):
    df = spark.range(500).selectExpr(
        "id AS detection_id", "if(id < 2, 'rare', 'common') AS level"
    )
    expected = rows(sampling.stratified_split(df, "level"))
    assert rows(sampling.stratified_split(df.repartition(7), "level")) == expected
    with pytest.raises(ValueError, match="only one row"):
        sampling.stratified_split(df.where("detection_id > 0"), "level")
