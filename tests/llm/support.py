"""Synthetic corpora and helpers for testing the corpus operators."""

from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from emberline.runtime.frames import create_local_df
from tests.support import assert_same_rows

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "é", "sch", "an", "vo", "ñi", "ber", "qu")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "score",
    "host",
    "path",
    "rule",
    "verdict",
    "spans",
    "edges",
    "first",
    "bucket",
    "component",
    "part",
    "cell",
    "features",
    "label",
    "fold",
    "words",
    "tokens",
    "item_id",
    "passage",
    "_salt",
)


def prose(seed, length):
    """Generate a text of ``length`` random pseudo-words. Texts with different seeds have almost no overlap."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, texts, num_partitions=3):
    """Build a repartitioned corpus from texts or ``(doc_id, text)`` tuples, with conflicting columns added."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(
            num_partitions
        )
    )


def read_parquet_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def assert_matches_statement(df, statement, data_dir, table):
    connection = duckdb.connect(config={"memory_limit": "3GB", "temp_directory": ""})
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    actual = df.toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
