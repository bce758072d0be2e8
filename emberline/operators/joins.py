"""Joins against a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from emberline.runtime.frames import named
from emberline.runtime.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 2_000_000
MAX_SALTED_KEYS = 50_000
STREAM_SALT_BUCKETS = 16


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup`` if it is small and using :func:`salted_join` otherwise."""
    lookup = checkpoint(lookup)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting each skewed key of ``df`` in proportion to its row count.

    Lookup rows are replicated only for the most skewed keys; all other keys join as usual. A stream cannot
    be counted in advance, so all of its keys get the same number of salt buckets.
    """
    row_hash = xxhash64(*map(named, df.columns))
    if df.isStreaming:
        df, lookup = (
            side.withColumn("_salts", lit(STREAM_SALT_BUCKETS)) for side in (df, lookup)
        )
    else:
        salts_per_key = df.groupBy(*on).agg(
            ceil(count("*") / ROWS_PER_SALT).alias("_salts")
        )
        skewed_keys = checkpoint(
            salts_per_key.filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
        df, lookup = (
            side.join(broadcast(skewed_keys), list(on), "left") for side in (df, lookup)
        )
    n_salts = coalesce("_salts", lit(1)).cast("long")
    df = df.withColumn("_salt", pmod(row_hash, n_salts)).drop("_salts")
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
        "_salts"
    )
    return df.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")
