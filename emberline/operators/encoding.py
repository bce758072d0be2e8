"""Label encoding: each value's code is its index among the column's sorted distinct values."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from emberline.operators.frequencies import frequencies
from emberline.operators.joins import lookup_join
from emberline.operators.ordering import add_running_totals
from emberline.runtime.frames import try_collect, create_local_df, translate

DICTIONARY_SCHEMA = "column_name string, value string, code int, n bigint"

# Dictionaries up to this size are inlined as query literals; larger ones are joined.
MAX_INLINE_VALUES = 256


def _category(name: str) -> Column:
    """Cast a column to string, mapping any nulls left after imputation to the ``nan`` category."""
    return expr(f"coalesce(string({name}), 'nan')")


def assign_category_codes(counts: DataFrame) -> DataFrame:
    """Build an encoding dictionary with one code per value from ``(column_name, value, n)`` rows."""
    totals = counts.groupBy("column_name", _category("value").alias("value")).agg(
        F.sum("n").alias("n")
    )
    collected_rows = try_collect(totals, MAX_INLINE_VALUES)
    if collected_rows is None:
        ranked = add_running_totals(
            totals.withColumn("seen", lit(1)), "value", ["seen"], by=["column_name"]
        )
        return ranked.selectExpr(
            "column_name", "value", "int(seen_so_far - 1) AS code", "n"
        )
    entries = defaultdict(list)
    for name, value, n in sorted(collected_rows):
        entries[name].append((name, value, len(entries[name]), n))
    rows = [entry for column_entries in entries.values() for entry in column_entries]
    return create_local_df(counts.sparkSession, rows, DICTIONARY_SCHEMA)


def label_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the code and row count of each distinct value in the columns. Strings sort by code point."""
    return assign_category_codes(frequencies(df, columns, as_type="string"))


def label_encode(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_enc`` using ``dictionary``, or one built from ``df`` if omitted. Unseen values encode as null."""
    dictionary = label_dictionary(df, columns) if dictionary is None else dictionary
    collected_rows = try_collect(dictionary, MAX_INLINE_VALUES)
    if collected_rows is not None:
        codes = {
            name: {
                row.value: row.code for row in collected_rows if row.column_name == name
            }
            for name in columns
        }
        return df.withColumns(
            {
                f"{name}_enc": translate(_category(name), codes[name], "int")
                for name in codes
            }
        )
    for name in columns:
        lookup_df = dictionary.filter(col("column_name") == name).select(
            "value", "code"
        )
        keyed_df = df.drop(f"{name}_enc").withColumn("_category", _category(name))
        df = lookup_join(
            keyed_df, lookup_df.toDF("_category", f"{name}_enc"), ["_category"], "left"
        )
        df = df.drop("_category")
    return df
