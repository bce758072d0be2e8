"""Frequency tables: ``(column_name, value, n)``.

Most column statistics depend only on value counts. Computing those takes one map-side aggregation, and
for sensor readings the result is much smaller than the table, so multi-pass statistics run on the counts
instead. The counts stay distributed in case a column has high cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from emberline.operators.quantiles import exact_quantiles
from emberline.runtime.frames import quoted
from emberline.runtime.scratch import cached


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``(*keep, column_name, value)``, including nulls."""
    quoted_columns = list(map(quoted, columns))
    cast_df = df.selectExpr(
        *keep, *(f"CAST({name} AS {as_type}) AS {name}" for name in quoted_columns)
    )
    return cast_df.unpivot(list(keep), quoted_columns, "column_name", "value")


def frequencies(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    as_type: str = "double",
    weight: str | None = None,
) -> DataFrame:
    """Count each value in each column, including null, and return ``(*by, column_name, value, n)``.

    ``weight`` names a column holding the number of records each row represents.
    """
    casts_sql = ", ".join(f"CAST({quoted(name)} AS {as_type})" for name in columns)
    # Group by column index and look up names afterwards, since integers are much cheaper to hash than strings.
    exploded_df = df.selectExpr(
        *by, f"{weight or 1} AS n", f"posexplode(array({casts_sql})) AS (slot, value)"
    )
    counts = exploded_df.groupBy(*by, "slot", "value").agg(F.sum("n").alias("n"))
    return counts.select(
        *by, get(lit(list(columns)), "slot").alias("column_name"), "value", "n"
    )


def column_quantiles(
    counts: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles for each column in a frequency table, omitting columns with no values."""
    with cached(counts):
        return {
            name: values
            for (name,), values in exact_quantiles(
                counts, probabilities, ["column_name"]
            ).items()
        }
