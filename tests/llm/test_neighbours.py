import math
from collections import defaultdict

import numpy as np
import pytest

from emberline.llm import neighbours, queries
from emberline.llm.neighbours import MultiIndex, iter_pairs_by_sum
from emberline.runtime.frames import create_local_df
from tests.llm.support import read_parquet_rows, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "vec_id bigint, embedding array<double>"
        ).repartition(3)
    )


def collect_ranked_neighbours(result_df):
    hits_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        hits_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


def brute_force_neighbours(vectors, query_id):
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = (
        np.array([vectors[vec_id] for vec_id in candidate_ids]) * vectors[query_id]
    ).cumsum(axis=1)[:, -1]
    return sorted(
        zip(candidate_ids, scores.tolist()), key=lambda hit: (-hit[1], hit[0])
    )


def recall(hits_by_query, vectors, k):
    """Return recall@k against brute-force search, asserting that the hits have the correct scores and order."""
    true_positives = 0
    for query_id, hits in hits_by_query.items():
        ground_truth = brute_force_neighbours(vectors, query_id)
        assert len(hits) == k and hits == [
            hit for hit in ground_truth if hit in set(hits)
        ]
        true_positives += len(set(hits) & set(ground_truth[:k]))
    return true_positives / (k * len(hits_by_query))


def test_iter_pairs_by_sum_yields_each_pair_once_in_ascending_order():
    first = np.array([3.0, -1, 3, 0])
    second = np.array([2.0, 2, -5, 7, 0.5])
    visited = list(iter_pairs_by_sum(first, second))
    assert sorted(visited) == list(range(20))
    assert (np.diff(np.add.outer(first, second).ravel()[visited]) >= 0).all()


@pytest.mark.concurrent
def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_parquet_rows(data_dir, "embeddings")
    }
    hits_by_query = collect_ranked_neighbours(
        queries.nearest_neighbours(spark, data_dir)
    )
    assert set(hits_by_query) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert 0.93 <= recall(hits_by_query, vectors, 20) < 1


@pytest.mark.concurrent
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (-20, [1.0, 0.0]),
        (-20, [1.0, 0.0]),
        (11, [2.0, 5.0]),
        (10, [2.0, -1.0]),
        (12, [-3.0, 0.0]),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
    )
    hits_by_query = collect_ranked_neighbours(
        MultiIndex.build(vectors_df).search(vectors_df, 20)
    )
    assert set(hits_by_query) == {-20, 10, 11, 12}
    assert hits_by_query[-20] == [(10, 2.0), (11, 2.0), (12, -3.0)]


@pytest.mark.concurrent
@pytest.mark.parametrize("indexed, asked", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_search_returns_empty_result_without_queries_or_neighbours(
    spark, indexed, asked
):
    result_df = MultiIndex.build(table(spark, [(1, [2.0])] * indexed)).search(
        table(spark, [(1, [2.0])] * asked), 5
    )
    assert (
        result_df.columns[:4] == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_handles_varying_norms_and_skewed_cell_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ENTRIES_PER_SHARD", 200)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(2_400, 9)) * rng.lognormal(0, 0.5, (2_400, 1))
    matrix[::3] = np.full(9, 4.0)
    vectors_df = table(spark, enumerate(matrix.tolist()))
    hits_by_query = collect_ranked_neighbours(
        MultiIndex.build(vectors_df, 500).search(
            vectors_df.filter("vec_id % 10 = 0"), 10, max_trial_queries=80
        )
    )
    assert recall(hits_by_query, dict(enumerate(matrix)), 10) >= 0.9
    assert hits_by_query[30] == brute_force_neighbours(dict(enumerate(matrix)), 30)[:10]
