from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest

from emberline.runtime.frames import create_local_df
from emberline.sources import updatable
from emberline.sources.updatable import KeyedTable, AggregatedTable
from tests.support import rows

SCHEMA = "id bigint, state int"


def make_keyed_table(spark, table_dir, n_rows):
    initial_df = spark.range(n_rows).selectExpr("id", "0 AS state")
    table = KeyedTable(
        spark, str(table_dir), initial_df.schema, ["id"], f"id div {n_rows // 4}"
    )
    table.create(initial_df)
    return table


def list_data_files(table_dir):
    return set(table_dir.glob("rows/*/*/*.parquet"))


@pytest.mark.concurrent
def test_sparse_upsert_writes_only_changed_rows(spark, tmp_path):
    table = replace(make_keyed_table(spark, tmp_path, 100_000), partitioning="id")
    initial_files = list_data_files(tmp_path)
    table.upsert(spark.range(0, 100_000, 500).selectExpr("id", "1 AS state"))
    assert initial_files < list_data_files(tmp_path) and len(table.manifest().runs) == 4
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path) - initial_files
        )
        == 200
    )
    assert rows(table.read().groupBy("state").count()) == [(0, 99_800), (1, 200)]
    assert rows(
        table.matching(spark.range(499, 200_000, 100_000).union(spark.range(500, 501)))
    ) == [(499, 0), (500, 1)]


def test_compaction_limits_run_count_and_defers_rewriting_large_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(updatable, "MAX_RUNS", 3)
    table = make_keyed_table(spark, tmp_path, 400)
    rng = Random(0)
    expected, initial_files = {key: [0] for key in range(400)}, list_data_files(
        tmp_path
    )
    for step, n_keys in enumerate([12] * 5 + [400] * 3, 1):
        changes = {
            key: [step] * rng.randint(1, 2) for key in rng.sample(range(450), n_keys)
        }
        table.upsert(
            create_local_df(
                spark,
                [(key, state) for key, states in changes.items() for state in states],
                SCHEMA,
            )
        )
        expected |= changes
        assert rows(table.read()) == sorted(
            (key, state) for key, states in expected.items() for state in states
        )
        assert max(map(len, table.manifest().runs.values())) <= 3
        assert step > 5 or initial_files < list_data_files(tmp_path)
    assert all(table.manifest().runs[partition][0].rows > 100 for partition in range(4))


@pytest.mark.concurrent
def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, 8)
    (tmp_path / "manifest-0.json").write_text('{"version": 2, "parti')
    assert rows(table.read()) == [(key, 0) for key in range(8)]


def test_totals_stay_consistent_after_failed_commit_and_repeated_upsert(
    spark, tmp_path, monkeypatch
):
    first_df = create_local_df(spark, [(1, 5), (2, 5)], SCHEMA)
    second_df = create_local_df(spark, [(2, 6), (3, 6)], SCHEMA)
    table = KeyedTable(spark, str(tmp_path), first_df.schema, ["id"], "0")
    aggregated = AggregatedTable(
        table, ["state"], lambda df: df.selectExpr("state", "1L AS n")
    )
    aggregated.upsert(first_df)

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_commit", fail_commit)
        aggregated.upsert(second_df)
    assert rows(aggregated.totals()) == [(5, 2)]
    for _ in range(2):
        aggregated.upsert(second_df)
        assert (
            rows(aggregated.totals())
            == rows(table.read().groupBy("state").count())
            == [(5, 1), (6, 2)]
        )
