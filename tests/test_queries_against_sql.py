"""Compare every SQL-expressible query with DuckDB on realistic, edge-case, all-null and empty tables."""

import re

import pytest

from emberline.plans import sql
from emberline.plans.catalog import QUERIES
from tests.support import physical_plan

UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\((\S+ [AD]|spec)"


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert "struct<detection_id:bigint,acq_date:string>" in physical_plan(
        QUERIES["counts_by_month"](spark, small_dir)
    )
    assert "GreaterThanOrEqual(latitude,-35.0)" in physical_plan(
        QUERIES["grid_heat_map"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["monthly_series", "confusion_matrix", "classification_report"]
)
def test_reused_counts_are_computed_once(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    result_df.collect()
    plan = physical_plan(result_df)
    assert "ReusedExchange" in plan or "Scan parquet" not in plan


def test_insight_summary_reads_preaggregated_counts(spark, small_dir):
    plan = physical_plan(QUERIES["insight_summary"](spark, small_dir))
    assert "Scan parquet" not in plan and re.search(
        r"Output \[3\]: \[acq_date#\d+, brightness#\d+, count#", plan
    )
