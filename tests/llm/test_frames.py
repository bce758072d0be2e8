import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from emberline.llm.columnar import (
    WorkerCache,
    slice_by_weight,
    map_texts,
    rebatch_by_key,
)
from emberline.llm.frames import bounded_sample, with_group_aggregates

pytestmark = pytest.mark.concurrent


def test_group_aggregates_handle_skewed_key(spark):
    df = spark.range(3_000).withColumn("key", expr("if(id < 2000, -1, id DIV 2)"))
    actual = with_group_aggregates(
        df, ["key"], "id", low=(F.min, "id"), members=(F.sum, lit(1))
    ).collect()
    assert sorted((row.id, row.low, row.members) for row in actual) == [
        (n, 0, 2_000) if n < 2_000 else (n, n - n % 2, 2) for n in range(3_000)
    ]


def test_bounded_sample_has_exact_size_regardless_of_partitioning(spark):
    samples = [
        sorted(
            bounded_sample(spark.range(0, 5_000, 1, num_partitions), "id", 40).collect()
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert bounded_sample(spark.range(9), "id", 40).count() == 9


def test_map_texts_sanitizes_nulls_and_invalid_utf8(spark):
    texts_df = spark.sql(
        "SELECT CAST(bytes AS STRING) AS text FROM VALUES (X'61FF62'), (NULL) AS rows (bytes)"
    )
    assert [
        row[0]
        for row in texts_df.select(map_texts("text", lambda x: x, "string")).collect()
    ] == ["a�b", ""]


def test_rebatch_by_key_merges_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3, 3],
        [4],
    ]


def test_slice_by_weight_covers_all_elements_in_order():
    weights = np.array([0, 4, 4, 4, 50, 0, 1])
    assert [weights[chunk].tolist() for chunk in slice_by_weight(weights, 10)] == [
        [0, 4, 4, 4],
        [50],
        [0, 1],
    ]
    assert list(slice_by_weight(weights[:0], 10)) == []


def test_full_cache_evicts_newest_entries_and_returns_correct_values(spark):
    cache = WorkerCache(max_bytes=32)
    computed_keys = []

    def double_keys(keys):
        computed_keys.extend(keys)
        return pa.array([2 * key for key in keys], pa.int64())

    results = [
        cache.get(pa.array(keys), double_keys).to_pylist()
        for keys in ([1, 1, 2], [3, 2], [1, 3])
    ]
    assert results == [[2, 2, 4], [6, 4], [2, 6]] and computed_keys == [1, 2, 3, 3]
