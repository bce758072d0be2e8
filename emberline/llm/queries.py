"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from emberline.llm import pii
from emberline.llm.bpe import BpeTokenizer
from emberline.llm.decontamination import find_contamination
from emberline.llm.jaccard import find_near_duplicate_groups
from emberline.llm.neighbours import MultiIndex
from emberline.llm.pii.patterns import PATTERNS
from emberline.llm.repeats import remove_repeats
from emberline.llm.secrets import SecretScanner
from emberline.llm.tables import read_documents
from emberline.llm.toxicity import REJECT_THRESHOLD, ToxicityModel
from emberline.llm.url_filter import apply_url_rules, create_rules_df
from emberline.sources.tables import read_with_inferred_schema

VOCABULARY_FILE = "word_bpe_49k.json"
# URL filter rules for the pages table, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
QUERY_EVERY, NEIGHBOURS = 20, 20


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BpeTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split reserved for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the holdout split."""
    train_labels_df = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~is_held_out()
    )
    return ToxicityModel.fit(
        read_with_inferred_schema(spark, data_dir, "documents"), train_labels_df
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    tokenized_df = read_documents(spark, data_dir).select(
        "doc_id", load_corpus_tokenizer().round_trip("text").alias("coded")
    )
    return tokenized_df.select(
        "doc_id",
        expr("length(coded.packed_ids) DIV 4").alias("n_tokens"),
        sha2("coded.packed_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and its matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    return apply_url_rules(
        read_with_inferred_schema(spark, data_dir, "pages"),
        create_rules_df(spark, URL_RULES),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = train_corpus_toxicity_model(spark, data_dir).score("text")
    scored_df = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= REJECT_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by type, a match digest, and all PII spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(matches, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs_df = read_documents(spark, data_dir)
    spans_df = docs_df.select(
        "doc_id", pii.find_pii("text", pii.train_pii_model(docs_df)).alias("found")
    )
    matches = F.filter("found", lambda span: span.by_pattern)
    digest = sha2(format_spans(matches), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans("found").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings_df = read_with_inferred_schema(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum edit distance."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    summary_df = contamination_df.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min("edits").alias("fewest_edits"),
        sort_array(collect_list("item_id")).alias("items"),
    )
    return (
        read_with_inferred_schema(spark, data_dir, "documents")
        .select("doc_id")
        .join(summary_df, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "fewest_edits",
            concat_ws(",", col("items").cast("array<string>")).alias("items"),
        )
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))
