import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.operators.ordering import add_running_totals
from emberline.operators.quantiles import RankSearch, exact_quantiles
from emberline.runtime.frames import create_local_df

PROBABILITIES = [0.0, 0.25, 0.33, 0.5, 0.97, 1.0]


def compute_group_quantiles(spark, groups, probabilities=PROBABILITIES):
    records = [(name, value, 1) for name, values in groups.items() for value in values]
    df = create_local_df(spark, records, "g string, value double, n bigint")
    return {
        name: quantiles
        for (name,), quantiles in exact_quantiles(df, probabilities, ["g"]).items()
    }


@pytest.mark.concurrent
def test_quantiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "heavy tails": rng.standard_cauchy(3000) ** 3,
        "all in one bin": 1000 + rng.random(3000) * 1e-7,
        "a third are ties": np.where(
            rng.random(3000) < 1 / 3, 35.0, rng.lognormal(3, 1, 3000)
        ),
        "near zero": rng.normal(0, 1e-12, 500),
        None: np.array([4.0]),
    }
    actual = compute_group_quantiles(spark, groups)
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-12, abs=0
        )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e12, 1e12, allow_subnormal=False), min_size=1, max_size=40))
def test_median_is_mean_of_middle_values(spark, values):
    sorted_values = sorted(values)
    (median,) = compute_group_quantiles(spark, {"g": values}, [0.5])["g"]
    assert (
        median
        == (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2
    )


@pytest.mark.concurrent
def test_quantile_at_integer_rank_returns_exact_value(spark):
    assert compute_group_quantiles(
        spark, {"g": [i / 10 for i in range(301)]}, [0.33, 0.66]
    ) == {"g": [9.9, 19.8]}


@pytest.mark.concurrent
def test_excludes_nulls_nans_and_all_null_groups(spark):
    assert compute_group_quantiles(
        spark, {"some": [1.0, 2.0, None, float("nan")], "none": [None]}, [0.5]
    ) == {"some": [1.5]}


@pytest.mark.concurrent
def test_weights_are_treated_as_frequencies(spark):
    counts_df = create_local_df(
        spark,
        [("g", 1.0, 10**12), ("g", 3.0, 10**12)],
        "g string, value double, n bigint",
    )
    assert exact_quantiles(counts_df, [0.25, 0.5, 0.75], ["g"]) == {
        ("g",): [1.0, 2.0, 3.0]
    }


@pytest.mark.concurrent
def test_rank_search_distinguishes_integers_beyond_double_precision(spark):
    values = [2**63 - 1 - i for i in range(11)]
    search = RankSearch(
        create_local_df(
            spark, [(0, v, 1) for v in values], "g int, value bigint, n int"
        ),
        [0.5],
        ["g"],
    )
    assert search.values_at([((0,), 4), ((0,), 5)]) == {
        ((0,), 4): values[6],
        ((0,), 5): values[5],
    }


@pytest.mark.concurrent
def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    records = [("big", key, key % 7) for key in range(500)] + [
        ("small", key, 2) for key in range(3)
    ]
    df = create_local_df(spark, records[::-1], "g string, key int, w bigint")
    actual = (
        add_running_totals(df, "key", ["w"], by=["g"]).orderBy("g", "key").collect()
    )
    for group in ("big", "small"):
        expected = np.cumsum([w for name, _, w in records if name == group]).tolist()
        assert [(row.w_so_far, row.w_total) for row in actual if row.g == group] == [
            (s, expected[-1]) for s in expected
        ]
