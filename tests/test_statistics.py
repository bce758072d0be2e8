"""Test the statistics operators on small inputs with hand-computed expected values."""

import pytest

from emberline.operators import counts, distributions, drift, metrics, reports
from emberline.operators.frequencies import frequencies
from emberline.runtime.frames import create_local_df
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.concurrent


def make_readings_df(spark, values):
    schema = "detection_id int, nivel_risco string, frp double"
    return create_local_df(
        spark, [(i, "Alto", value) for i, value in enumerate(values)], schema
    )


def test_histogram_last_bin_includes_upper_edge(spark):
    bins_df = distributions.histogram(
        make_readings_df(spark, [0, 1, 2, 3, 4, None]), "frp", bins=2
    )
    assert_same_rows(bins_df.collect(), [(0, 0.0, 2.0, 2, 0.2), (1, 2.0, 4.0, 3, 0.3)])


def test_constant_column_has_histogram_but_no_density(spark):
    constant_df = make_readings_df(spark, [7, 7])
    bins_df = distributions.histogram(constant_df, "frp", bins=2)
    assert_same_rows(bins_df.collect(), [(0, 6.5, 7.0, 0, 0.0), (1, 7.0, 7.5, 2, 2.0)])
    assert distributions.kernel_density(constant_df, "frp").isEmpty()


def test_kernel_density_uses_scotts_bandwidth(spark):
    midpoint = (
        distributions.kernel_density(make_readings_df(spark, [0, 2]), "frp", points=3)
        .where("i = 1")
        .first()
    )
    assert tuple(midpoint) == pytest.approx((1, 1.0, 0.232990, 1.231144), abs=1e-6)


def test_box_statistics_outliers_and_axis_cap(spark):
    df = make_readings_df(spark, [1, 2, 3, 4, 100])
    assert_same_rows(
        distributions.box_stats(df).collect(),
        [("Alto", 3, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)],
    )
    assert_same_rows(
        distributions.box_outliers(df).collect(), [(4, "Alto", 100.0, "high", 7.0)]
    )
    assert_same_rows(distributions.upper_quantile(df).collect(), [(5, 88.48, 1)])


def test_whisker_is_clamped_to_quartile(spark):
    box = distributions.box_stats(make_readings_df(spark, [0, 0, 0, 100])).first()
    assert (box.q3, box.whisker_hi, box.n_outliers) == (25.0, 25.0, 1)


def test_stddev_is_numerically_stable_with_large_offset(spark):
    summary = distributions.summary_stats(
        make_readings_df(spark, [1e12 + 1, 1e12 + 2, 1e12 + 3])
    ).first()
    assert (summary.mean, summary.std) == (1e12 + 2, 1.0)


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    df = create_local_df(
        spark,
        [(1, 5, 0.1), (2, 7, 0.1), (3, 6, 0.1), (9, None, 0.1)],
        "a int, b int, c double",
    )
    matrix_df = distributions.correlation_matrix(df, ["a", "b", "c"])
    assert_same_rows(
        matrix_df.collect(),
        [("b", "a", 3, 0.5), ("c", "a", 4, None), ("c", "b", 3, None)],
    )


def test_correlations_are_aggregated_before_explode(spark):
    plan = physical_plan(
        distributions.correlation_matrix(
            spark.range(9).selectExpr("id AS a", "id AS b"), ["a", "b"]
        )
    )
    assert plan.count("Generate (") == 1 and plan.index("Generate") < plan.index(
        "HashAggregate"
    )


def test_six_column_correlation_uses_whole_stage_codegen(spark, capsys):
    df = spark.range(50, numPartitions=1).selectExpr(
        *(f"id % {i + 2} AS c{i}" for i in range(6))
    )
    matrix_df = distributions.correlation_matrix(df, df.columns)
    expected = df.toPandas().corr()
    assert_same_rows(
        matrix_df.collect(),
        [(a, b, 50, expected[a][b]) for a in expected for b in expected if a > b],
    )
    matrix_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    aggregates = [line for line in final_plan.splitlines() if "HashAggregate" in line]
    assert aggregates and all("*(" in line for line in aggregates)


@pytest.mark.parametrize(
    "chart",
    ["summary_stats", "histogram", "kernel_density", "box_stats", "upper_quantile"],
)
def test_precomputed_frequency_table_avoids_source_scan(spark, chart):
    build_chart = getattr(distributions, chart)
    df = make_readings_df(spark, [1, 2, 2, 9, None]).selectExpr(
        "*", "frp AS brightness"
    )
    frequency_df = frequencies(df, ["frp", "brightness"], ["nivel_risco"])
    assert_same_rows(
        build_chart(df.limit(0), counted=frequency_df).collect(),
        build_chart(df).collect(),
    )


def test_drift_is_kolmogorov_smirnov_statistic(spark):
    report_df = drift.drift_report(
        make_readings_df(spark, [1, 2, 3, 4, None]),
        make_readings_df(spark, [0, 4, 4, 5, 7]),
        ["frp"],
    )
    assert_same_rows(report_df.collect(), [("frp", 4, 5, 2.5, 4.0, 3, 0.55)])


def test_peak_tie_resolves_to_earliest_and_missing_column_has_no_peak(spark):
    months_df = create_local_df(spark, [(9,), (9,), (8,), (8,)], "mes int")
    assert_same_rows(
        counts.counts_by_month(months_df).collect(),
        [(8, "Ago", 2, True), (9, "Set", 2, False)],
    )
    assert tuple(reports.insight_summary(months_df).first()) == (
        4,
        "Agosto",
        2,
        "N/A",
        0,
        0,
        0.0,
    )


def test_classification_report_handles_never_predicted_class(spark):
    pairs = (
        [("A", "M")] * 2
        + [("B", "B")] * 4
        + [("B", "M")]
        + [("M", "M")] * 2
        + [("M", "B"), ("A", None)]
    )
    report_df = metrics.classification_report(
        create_local_df(spark, pairs, "actual string, predicted string")
    )
    assert_same_rows(
        report_df.collect(),
        [
            ("class", "A", 0.0, 0.0, 0.0, 2),
            ("class", "B", 0.8, 0.8, 0.8, 5),
            ("class", "M", 0.4, 2 / 3, 0.5, 3),
            ("summary", "accuracy", None, None, 0.6, 10),
            ("summary", "macro avg", 0.4, (0.8 + 2 / 3) / 3, 1.3 / 3, 10),
            ("summary", "weighted avg", 0.52, 0.6, 0.55, 10),
        ],
    )
