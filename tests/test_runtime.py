from types import SimpleNamespace

import pytest

from emberline.runtime.frames import collect_bounded, try_collect
from emberline.runtime.parallel import run_concurrently
from emberline.runtime.scratch import cached, new_scratch_path, get_scratch_root
from emberline.runtime.session import default_settings


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_is_under_configured_checkpoint_dir():
    assert new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "run"
    ).startswith("hdfs:///shared/run-")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session("yarn", None))


def test_bounded_collect_never_returns_partial_results(spark):
    assert len(try_collect(spark.range(5), 5)) == 5
    assert try_collect(spark.range(6), 5) is None
    with pytest.raises(ValueError, match="at most 5 things"):
        collect_bounded(spark.range(6), "things", 5)


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(7)) as outer_df:
        with cached(outer_df):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original,
            "5",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original,
        None,
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
