"""Check that joins return the same rows above and below the broadcast threshold."""

import pytest
from pyspark.sql.functions import spark_partition_id

from emberline.operators import encoding, joins
from tests.support import physical_plan, rows


@pytest.fixture
def beyond_limits(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", 2)


@pytest.fixture
def sides(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN 0 WHEN id < 290 THEN id % 20 END AS key"
    )
    return skewed_df, spark.range(30).selectExpr("id % 15 AS key", "id AS found")


def test_small_lookup_table_is_broadcast(sides):
    assert "BroadcastHashJoin" in physical_plan(joins.lookup_join(*sides, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(beyond_limits, sides, how):
    joined_df = joins.lookup_join(*sides, ["key"], how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert rows(joined_df) == rows(sides[0].join(sides[1], ["key"], how))


def test_skewed_key_is_spread_across_partitions(spark, beyond_limits, sides):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        key_partitions = (
            joins.lookup_join(*sides, ["key"])
            .select("key", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2
