"""DataFrame helpers shared by the corpus operators: staging, skew-safe group aggregates and training samples."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    pmod,
    regexp_extract_all,
    substring,
    xxhash64,
)

from emberline.llm.columnar import sanitize_text
from emberline.runtime.scratch import checkpoint_to_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and have Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return checkpoint_to_parquet(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_to_parquet(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for cluster size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add per-group aggregates, given as ``name=(F.min or F.max or F.sum, column)``. Rows with null keys are dropped.

    Unlike a window or a plain join, this never shuffles a whole group to one partition. Rows are salted by
    ``salt_by``, pre-aggregated per salt, and joined back on both the keys and the salt.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), get_shuffle_partitions(df)).cast("int")
    )
    partial = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    aggregated = partial.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(aggregated, [*keys, "_salt"]).drop("_salt")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hash. At most about twice that many reach the final task."""
    key_hash = xxhash64(lit("sample"), key)
    fraction = (2 * limit + 50) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )


def sample_context_words(docs: DataFrame, limit: int) -> list[list[str]]:
    """Sample consecutive words from the middle of up to ``limit`` documents, as context for training examples.

    Words with digits or symbols are excluded, so the context contains nothing that would need a label.
    """
    text = sanitize_text("text")
    middle = substring(text, greatest(lit(1), (length(text) / 2).cast("int") - 80), 160)
    words = regexp_extract_all(middle, lit(r"(?<!\S)\p{L}+[.,!?]*(?!\S)"), 0)
    sampled = bounded_sample(
        docs.select("doc_id", words.alias("words")), "doc_id", limit
    )
    return sorted(row.words for row in sampled.collect() if row.words)
