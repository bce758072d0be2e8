"""Deduplication, column profiling and null imputation."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    sha2,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from emberline.functions.arithmetic import percent
from emberline.functions.calendar import is_valid_hhmm, parse_date
from emberline.functions.geo import has_coordinates, in_view
from emberline.operators.frequencies import frequencies
from emberline.operators.quantiles import exact_quantiles
from emberline.runtime.frames import named, get_existing_columns, quoted
from emberline.runtime.scratch import cached, checkpoint_to_parquet
from emberline.schema import ID_COLUMN, NUMERIC, TEXT

# If more distinct rows than this have duplicates, shuffle the whole table to number them instead of broadcasting.
MAX_BROADCAST_REPEATS = 200_000


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns`` and ``column_names``."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(df.columns).alias("column_names"),
    )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns in the given order, skipping any that do not exist."""
    return df.select(*map(quoted, get_existing_columns(df, columns)))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. The predicate is pushed down to the Parquet scan."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise be classed as high risk."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows. Partial aggregation collapses any number of duplicates before the shuffle."""
    return df.distinct()


def _content_hash(df: DataFrame) -> Column:
    return sha2(
        to_json(struct(*map(named, sorted(df.columns))), {"timeZone": "UTC"}), 256
    )


def with_content_ids(distinct_df: DataFrame) -> DataFrame:
    """Add a SHA-256 content hash as the ID if there is no ID column, so samples and splits are reproducible."""
    if ID_COLUMN in distinct_df.columns:
        return distinct_df
    return distinct_df.select(_content_hash(distinct_df).alias(ID_COLUMN), "*")


def with_copy_ids(df: DataFrame) -> DataFrame:
    """Add IDs like :func:`with_content_ids`, with a sequence number suffix so that duplicates get unique IDs.

    Duplicates are counted and regenerated rather than ranked, which avoids sorting a skewed group in one task.
    """
    if ID_COLUMN in df.columns:
        return df
    row_counts = df.groupBy(*map(named, df.columns)).agg(count("*").alias("_copies"))
    chunks = row_counts.withColumn(
        "_first", expr("explode(sequence(1L, _copies, 65536))")
    )
    numbered_df = chunks.withColumn(
        "_copy", expr("explode(sequence(_first, least(_first + 65535, _copies)))")
    )
    return numbered_df.select(
        concat_ws("-", _content_hash(df), "_copy").alias(ID_COLUMN),
        *map(named, df.columns),
    )


def materialize_with_copy_ids(df: DataFrame) -> DataFrame:
    """Materialize the same rows as :func:`with_copy_ids` to shared storage, reading the input only once.

    Every row is first written with sequence number 1. ID hashes then identify possible duplicates to renumber.
    """
    if ID_COLUMN in df.columns:
        return checkpoint_to_parquet(df)
    float_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    # Adding zero normalizes -0.0 to 0.0, as groupBy does, so that equal rows have equal hashes.
    normalized_df = df.withColumns(
        {name: named(name) + lit(0).cast(dtype) for name, dtype in float_types.items()}
    )
    keyed_df = normalized_df.select(
        concat_ws("-", _content_hash(df), lit(1)).alias(ID_COLUMN), "*"
    )
    staged_df = checkpoint_to_parquet(
        keyed_df.withColumn("_id_hash", xxhash64(ID_COLUMN))
    )
    duplicate_hashes = checkpoint_to_parquet(
        staged_df.groupBy("_id_hash").count().filter("count > 1").drop("count")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_REPEATS:
        return checkpoint_to_parquet(
            with_copy_ids(staged_df.drop(ID_COLUMN, "_id_hash"))
        )
    unique_df, duplicates_df = (
        staged_df.join(broadcast(duplicate_hashes), "_id_hash", how).drop("_id_hash")
        for how in ("anti", "semi")
    )
    return unique_df.union(
        checkpoint_to_parquet(with_copy_ids(duplicates_df.drop(ID_COLUMN)))
    )


def _count_by_id_bitmap(df: DataFrame, id_column: str) -> DataFrame:
    """Count total (``_listed``) and distinct (``_distinct``) rows that differ only in the low six bits of their ID.

    Each ID sets one bit of a 64-bit bitmap, so duplicates set the same bit and each group is shuffled as one row.
    """
    id_expr = id_column if id_column in df.columns else "0"
    other_columns = [quoted(name) for name in df.columns if name != id_column]
    return df.groupBy(expr(f"shiftright({id_expr}, 6) AS _run"), *other_columns).agg(
        expr("count(*) AS _listed"),
        expr(f"bit_count(bit_or(shiftleft(1L, int({id_expr} & 63)))) AS _distinct"),
    )


def deduplicate_and_drop_id(df: DataFrame, id_column: str = ID_COLUMN) -> DataFrame:
    """Return the same rows as :func:`deduplicate`, without the integer ID column.

    When consecutive IDs tend to share their other values, such as a date or risk level, this shuffles only
    a small fraction of the rows. Otherwise it shuffles as many as :func:`deduplicate`.
    """
    distinct_df = _count_by_id_bitmap(df, id_column).withColumn(
        "_row", expr("explode(array_repeat(0, _distinct))")
    )
    return distinct_df.drop("_run", "_listed", "_distinct", "_row")


def duplicate_report(df: DataFrame) -> DataFrame:
    """Return a single row with the row counts before and after :func:`deduplicate`, and the number removed."""
    return _count_by_id_bitmap(df, ID_COLUMN).selectExpr(
        "coalesce(sum(_listed), 0) AS n_before",
        "coalesce(sum(_distinct), 0) AS n_after",
        "coalesce(sum(_listed - _distinct), 0) AS n_removed",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    null_counts = array(
        *(expr(f"count_if({quoted(name)} IS NULL)") for name in df.columns)
    )
    return (
        df.agg(
            count("*").alias("n"),
            map_from_arrays(lit(df.columns), null_counts).alias("nulls"),
        )
        .selectExpr("explode(nulls) AS (column_name, n_null)", "n")
        .filter("n_null > 0")
        .selectExpr("column_name", "n_null", "100D * n_null / n AS pct_null")
    )


def invalid_value_profile(df: DataFrame) -> DataFrame:
    """Count the detections with non-null but invalid values, per validation check.

    Imputation does not change these values, so they get a default label or widen the fitted ranges.
    """
    invalid_conditions = {
        "bad_date": isnotnull("acq_date") & isnull(parse_date(col("acq_date"))),
        "bad_time": ~is_valid_hhmm(col("acq_time")),
        "off_the_map": has_coordinates() & ~in_view(),
        "no_power": col("frp") <= 0,
        "bad_confidence": ~col("confidence").between(0, 100),
    }
    invalid_counts = map_from_arrays(
        lit(list(invalid_conditions)),
        array(*map(count_if, invalid_conditions.values())),
    )
    totals = df.agg(invalid_counts.alias("found"), count("*").alias("total"))
    return totals.selectExpr("explode(found) AS (problem, n)", "total").select(
        "problem", "n", percent("n", "total").alias("pct")
    )


def get_column_kinds(df: DataFrame) -> dict[str, str]:
    """Map each imputable column to its kind, numeric or text. The ID column is excluded."""
    return {
        field.name: NUMERIC if isinstance(field.dataType, NumericType) else TEXT
        for field in df.schema
        if field.name != ID_COLUMN
        and isinstance(field.dataType, NumericType | StringType)
    }


@contextmanager
def census(df: DataFrame, weight: str | None = None) -> Iterator[DataFrame]:
    """Yield a cached frequency table of all numeric and text columns, as ``(column_name, value, text, n)``.

    ``weight`` names an optional column holding the number of rows that each row represents.
    """
    kinds = get_column_kinds(df.drop(weight) if weight else df)
    frequency_dfs = []
    if numeric_columns := [name for name in kinds if kinds[name] == NUMERIC]:
        counts = frequencies(df, numeric_columns, weight=weight)
        frequency_dfs.append(
            counts.selectExpr("column_name", "value", "string(NULL) AS text", "n")
        )
    if text_columns := [name for name in kinds if kinds[name] == TEXT]:
        counts = frequencies(df, text_columns, as_type="string", weight=weight)
        frequency_dfs.append(
            counts.selectExpr(
                "column_name", "double(NULL) AS value", "value AS text", "n"
            )
        )
    if not frequency_dfs:
        raise ValueError("The table has no numeric or text column besides its id.")
    with cached(reduce(DataFrame.union, frequency_dfs)) as counts:
        yield counts


@dataclass(frozen=True)
class ColumnProfile:
    """Column statistics used for cleaning. ``fill`` is the median for numeric columns and the mode for text."""

    kind: str
    n_null: int = 0
    fill: float | str | None = None
    minimum: float | None = None
    maximum: float | None = None


def build_profiles_from_counts(
    counts: DataFrame, kinds: Mapping[str, str]
) -> dict[str, ColumnProfile]:
    """Build column profiles from a frequency table. Medians are exact; mode ties resolve to the smallest value."""
    column_stats = counts.groupBy("column_name").agg(
        expr("sum(if(value IS NULL AND text IS NULL, n, 0))"),
        expr("min_by(text, struct(-n, text)) FILTER (WHERE text IS NOT NULL)"),
        F.min("value"),
        F.max("value"),
    )
    # Run these sequentially: concurrent jobs on an unmaterialized cache would each compute it.
    rows = column_stats.collect()
    medians = exact_quantiles(counts, [0.5], ["column_name"])
    profiles = {name: ColumnProfile(kind) for name, kind in kinds.items()}
    for name, n_null, mode, minimum, maximum in rows:
        (fill_value,) = medians.get((name,), [mode])
        profiles[name] = ColumnProfile(
            kinds[name], n_null, fill_value, minimum, maximum
        )
    return profiles


def profile_columns(
    df: DataFrame, weight: str | None = None
) -> dict[str, ColumnProfile]:
    """Profile every numeric and text column. See :func:`census` for ``weight``."""
    with census(df, weight) as counts:
        return build_profiles_from_counts(
            counts, get_column_kinds(df.drop(weight) if weight else df)
        )


def impute(
    df: DataFrame, profiles: Mapping[str, ColumnProfile] | None = None
) -> DataFrame:
    """Impute nulls using ``profiles``, or profiles computed from ``df`` if omitted.

    Numeric columns are cast to double, since the median of integers may be fractional. Columns with no fill
    value (all null when profiled) keep their nulls.
    """
    profiles = profile_columns(df) if profiles is None else profiles
    imputed_columns = {}
    for name in get_existing_columns(df, profiles):
        as_type = "double" if profiles[name].kind == NUMERIC else "string"
        imputed_columns[name] = coalesce(
            expr(f"{as_type}({quoted(name)})"), lit(profiles[name].fill)
        )
    return df.withColumns(imputed_columns)


def _impute_by_kind(df: DataFrame, kind: str) -> DataFrame:
    columns = [
        name
        for name, column_kind in get_column_kinds(df).items()
        if column_kind == kind
    ]
    return (
        impute(df, profile_columns(select_existing_columns(df, columns)))
        if columns
        else df
    )


def impute_median(df: DataFrame) -> DataFrame:
    """Impute nulls in each numeric column with its exact median."""
    return _impute_by_kind(df, NUMERIC)


def impute_mode(df: DataFrame) -> DataFrame:
    """Impute nulls in each text column with its mode."""
    return _impute_by_kind(df, TEXT)
