import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, read_parquet_rows


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs_df, data_dir):
        return docs_df.selectExpr("*", "string(raise_error('lost')) AS lost")

    stages = corpus_pipeline.STAGES
    expected = collect_by_id(corpus_pipeline.run(spark, small_dir))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_output_dir(spark, small_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    report = corpus_pipeline.run_with_output_dir(
        spark, small_dir, str(tmp_path)
    ).collect()
    assert collect_by_id(spark.read.parquet(report[-1].path)) == expected
    assert [row.rows_in for row in report] + [len(expected)] == [
        len(read_parquet_rows(small_dir, "documents")),
        *(row.rows_out for row in report),
    ]
    with pytest.raises(ValueError, match="another folder"):
        corpus_pipeline.run_with_output_dir(spark, medium_dir, str(tmp_path))
