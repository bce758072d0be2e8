"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII masking and tokenization.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Null text is treated as empty and is
retained, and an empty input produces an empty output.

``python corpus_pipeline.py tables/ results/`` persists each stage's output and resumes an interrupted run.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, length, size, when

from emberline.llm import pii
from emberline.llm.decontamination import drop_contaminated
from emberline.llm.frames import stage
from emberline.llm.jaccard import drop_near_duplicates
from emberline.llm.queries import load_corpus_tokenizer, train_corpus_toxicity_model
from emberline.llm.tables import read_documents
from emberline.runtime.frames import create_local_df
from emberline.runtime.session import build_session
from emberline.sources.files import read_json, write_json
from emberline.sources.tables import read_with_inferred_schema


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return train_corpus_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked_text = when(
        isnotnull("text"), pii.mask_pii("text", pii.train_pii_model(docs))
    )
    return docs.withColumn("text", masked_text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``(doc_id, token_ids, n_tokens)``."""
    tokenized_df = docs.select(
        "doc_id", load_corpus_tokenizer().encode("text").alias("token_ids")
    )
    return tokenized_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_output_dir(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but persist the tables in ``output``. Returns ``(stage, rows_in, rows_out, path)`` per stage.

    A stage is recorded in ``progress.json`` once its table is fully written. A rerun resumes after the last recorded
    stage, so the input must not change between runs. Each attempt writes to a new directory, and nothing is deleted.
    """
    progress_path = f"{output}/progress.json"
    progress = read_json(spark, progress_path) or {
        "input": sf_dir.rstrip("/"),
        "tables": {},
    }
    if progress["input"] != sf_dir.rstrip("/"):
        raise ValueError(
            f"{output} holds a run over {progress['input']}; choose another folder."
        )
    docs = read_documents(spark, sf_dir)
    stage_stats = []
    row_count = docs.count()
    for name, stage_fn in STAGES:
        if name not in progress["tables"]:
            table_name = progress["tables"][name] = f"{name}-{uuid.uuid4().hex[:8]}"
            stage_fn(spark, docs, sf_dir).write.parquet(f"{output}/{table_name}")
            write_json(spark, progress_path, progress)
        docs = spark.read.parquet(path := f"{output}/{progress['tables'][name]}")
        stage_stats.append((name, row_count, row_count := docs.count(), path))
    return create_local_df(
        spark, stage_stats, "stage string, rows_in bigint, rows_out bigint, path string"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    options = parser.parse_args()
    run_with_output_dir(build_session(), options.data, options.output).show(
        truncate=False
    )
