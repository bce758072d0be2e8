import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from emberline.llm.frames import stage
from emberline.llm.queries import load_corpus_tokenizer
from tests.llm.support import collect_by_id, make_documents_df, prose, read_parquet_rows

pytestmark = pytest.mark.concurrent


def collect_pipeline_outputs(spark, docs_df, data_dir):
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(stage_fn(spark, docs_df, data_dir))
        outputs[name] = collect_by_id(docs_df)
    return outputs


def make_corpus_df(spark, texts):
    return make_documents_df(spark, texts).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def test_each_stage_affects_only_its_target_documents(spark, medium_dir):
    toxic_ids = {
        row["doc_id"] for row in read_parquet_rows(medium_dir, "labels") if row["toxic"]
    }
    toxic_english_texts = [
        doc["text"]
        for doc in read_parquet_rows(medium_dir, "documents")
        if doc["doc_id"] in toxic_ids and doc["lang"] == "en"
    ]
    clean_text = prose(1, 200)
    benchmark_text = read_parquet_rows(medium_dir, "benchmark")[0]["text"]
    # The email address is synthetic.
    pii_text = f"{prose(3, 20)} ana.77@mail.example.com {prose(4, 20)}"
    texts = [
        clean_text,
        max(toxic_english_texts, key=len),
        clean_text + " again",
        f"{prose(2, 90)} {benchmark_text}",
        pii_text,
        None,
        "",
        (0, clean_text),
    ]
    outputs = collect_pipeline_outputs(spark, make_corpus_df(spark, texts), medium_dir)
    assert [sorted(rows) for rows in outputs.values()] == [
        [0, 2, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        *[[0, 4, 5, 6]] * 3,
    ]
    masked_text = pii_text.replace("ana.77@mail.example.com", "<EMAIL>")
    assert [
        (row.text, row.n_chars) for _, row in sorted(outputs["personal_data"].items())
    ] == [
        (clean_text, len(clean_text)),
        (masked_text, len(masked_text)),
        (None, None),
        ("", 0),
    ]
    assert [row.n_tokens > 0 for _, row in sorted(outputs["encoding"].items())] == [
        True,
        True,
        False,
        False,
    ]


def test_all_stages_handle_empty_corpus(spark, small_dir):
    assert not any(
        collect_pipeline_outputs(spark, make_corpus_df(spark, []), small_dir).values()
    )


def test_full_run_keeps_most_documents_and_removes_duplicates_and_emails(
    spark, medium_dir
):
    decoded_df = corpus_pipeline.run(spark, medium_dir).select(
        load_corpus_tokenizer().decode("token_ids")
    )
    texts = [row[0] for row in decoded_df.collect()]
    assert 0.6 < len(texts) / len(read_parquet_rows(medium_dir, "documents")) < 0.9
    assert len(set(texts)) == len(texts) and not any("@" in text for text in texts)
