"""Parse downloaded CSV exports, each with its own header.

The input is a DataFrame of lines, ``(file_id, line_no, line_text)``, in which a file's
lowest-numbered line is its header. Headers are joined to the lines, so a large file is parsed in parallel,
one task per block, and is never shuffled into a single partition.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from emberline.functions.csv_fields import (
    number_value,
    split_fields,
    text_value,
    unquote,
)
from emberline.operators.joins import lookup_join
from emberline.runtime.frames import collect_bounded
from emberline.runtime.scratch import checkpoint_to_parquet
from emberline.schema import (
    DATE_SOURCE_COLUMNS,
    DETECTION_TYPES,
    ID_COLUMN,
    NUMERIC,
    RISK_SOURCE_COLUMNS,
    SENSOR_READINGS,
    TEXT,
)

STANDARD_KINDS = {
    name: TEXT if dtype == "string" else NUMERIC
    for name, dtype in DETECTION_TYPES.items()
}
LINE_KEY = ("file_id", "line_no")
REJECTION_REASONS = ("bad_quoting", "too_many_fields")
MAX_COLUMNS = 2_000


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as lines numbered from 1, with each file's path as its ``file_id``.

    Lines are numbered within each block, then offset by the line count of the preceding blocks.
    """
    lines = checkpoint_to_parquet(
        spark.read.text(paths).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("file_id", "block").agg(
        count("*").alias("n"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = blocks.select(
        "file_id", "block", (last_line_no - col("last")).alias("offset")
    )
    with_offsets = lookup_join(lines, offsets, ["file_id", "block"])
    return with_offsets.select(
        "file_id", (col("serial") + col("offset")).alias("line_no"), "line_text"
    )


def _parse_header(header_text: Column) -> Column:
    return coalesce(transform(split_fields(header_text), unquote), array())


def _columns_in_header(names: Sequence[str]) -> Column:
    """Return the ``names`` present in a file's header, in the order given."""
    return array_intersect(lit(list(names)), "column_names")


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line. Aggregating only line numbers avoids a sort; the text is joined back afterwards."""
    header_keys = lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    return (
        lookup_join(lines, header_keys, LINE_KEY)
        .select("file_id", "line_no", "line_text")
        .distinct()
        .select(
            "file_id",
            col("line_no").alias("header_no"),
            col("line_text").alias("header_text"),
            _parse_header(col("line_text")).alias("column_names"),
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it into a filter and evaluate it twice."""
    return explode(array(expr))


def _classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its header and add the ``fields`` and ``status`` columns."""
    text = col("line_text")
    status = (
        when(col("line_no") == col("header_no"), "header")
        .when((text == "") | (text == col("header_text")), "skipped")
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") > size("column_names"), "too_many_fields")
        .otherwise("record")
    )
    joined = lookup_join(lines, headers, ["file_id"])
    return joined.withColumn("fields", _evaluate_once(split_fields(text))).withColumn(
        "status", status
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Count each file's valid, short, skipped and rejected lines, and list its available columns."""
    status = col("status")
    is_record = status == "record"
    counts = (
        _classify_lines(lines, _extract_headers(lines))
        .groupBy("file_id", "header_text")
        .agg(
            count_if(is_record).alias("n_rows"),
            count_if(is_record & (size("fields") < size("column_names"))).alias(
                "n_short"
            ),
            count_if(status == "skipped").alias("n_skipped"),
            count_if(status.isin(*REJECTION_REASONS)).alias("n_rejected"),
        )
    )
    return counts.withColumn("column_names", _parse_header(col("header_text"))).select(
        "file_id",
        "n_rows",
        "n_short",
        "n_skipped",
        "n_rejected",
        size("column_names").alias("n_columns"),
        "column_names",
        get(_columns_in_header(DATE_SOURCE_COLUMNS), 0).alias("date_column"),
        get(_columns_in_header(RISK_SOURCE_COLUMNS), 0).alias("risk_column"),
        _columns_in_header(SENSOR_READINGS).alias("features"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count null, numeric and text values per file and column. A column with any text value is inferred as text."""
    is_record = col("status") == "record"
    cells = (
        _classify_lines(lines, _extract_headers(lines))
        .select("*", posexplode("column_names").alias("index", "column_name"))
        .withColumn("text", unquote(get("fields", "index")))
        .withColumns(
            {"text": text_value(col("text")), "number": number_value(col("text"))}
        )
    )
    counts = cells.groupBy(
        "file_id", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        count_if(is_record & isnull("text")).alias("n_null"),
        count_if(is_record & isnotnull("number")).alias("n_number"),
        count_if(is_record & isnotnull("text") & isnull("number")).alias("n_text"),
    )
    kind = when(col("n_text") > 0, TEXT).otherwise(NUMERIC).alias("kind")
    return counts.select(
        "file_id", "position", "column_name", kind, "n_null", "n_number", "n_text"
    )


def infer_column_kinds(lines: DataFrame) -> dict[str, str]:
    """Map every column across all files to its kind, in header order. Unknown columns are inferred from all values.

    The files' date columns are merged into one column under the highest-priority name among them.
    """
    date_priority = nullifzero(
        array_position(lit(list(DATE_SOURCE_COLUMNS)), col("column_name"))
    )
    is_date_source = equal_null(
        "preference", F.min("preference").over(Window.partitionBy("file_id"))
    )
    column_stats = (
        infer_column_types(lines)
        .filter(col("column_name") != "")
        .withColumn("preference", date_priority)
    )
    merged_columns = (
        column_stats.withColumn(
            "identity", when(isnull("preference") | ~is_date_source, col("column_name"))
        )
        .groupBy("identity")
        .agg(
            F.min(struct("preference", "column_name")).column_name.alias("column_name"),
            F.min("position").alias("position"),
            F.sum("n_text").alias("n_text"),
        )
    )
    rows = collect_bounded(merged_columns, "different column names", MAX_COLUMNS)
    return {
        row.column_name: STANDARD_KINDS.get(
            row.column_name, TEXT if row.n_text or not row.identity else NUMERIC
        )
        for row in sorted(rows, key=lambda row: (row.position, row.column_name))
    }


def _field_index(name: str, date_name: str | None) -> Column:
    """Return a column's zero-based index in a file. The file's date column, under any name, maps only to ``date_name``."""
    file_date_column = get(_columns_in_header(DATE_SOURCE_COLUMNS), 0)
    source_name = (
        file_date_column if name == date_name else nullif(lit(name), file_date_column)
    )
    return (array_position("column_names", source_name) - 1).cast("int")


def _disambiguate_names(names: Iterable[str]) -> list[str]:
    """Append underscores to extra columns whose names collide, ignoring case as Spark does."""
    used_names = {*STANDARD_KINDS, *LINE_KEY, ID_COLUMN}
    result = []
    for name in names:
        while name not in STANDARD_KINDS and name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        result.append(name)
    return result


def parse_exports(
    lines: DataFrame, kinds: Mapping[str, str] = STANDARD_KINDS
) -> tuple[DataFrame, DataFrame]:
    """Return the typed records and rejected lines of all files. Neither is cached, so each rescans the lines.

    Records have ``file_id``, ``line_no`` and one column for each entry of ``kinds``, null where a file
    lacks it or a line ends early. Rejected lines have ``file_id``, ``line_no``, ``reason`` and ``line_text``.
    """
    parsers = {NUMERIC: number_value, TEXT: text_value}
    names_by_kind = {
        kind: [name for name in kinds if kinds[name] == kind] for kind in parsers
    }
    get_index = partial(
        _field_index,
        date_name=next((name for name in DATE_SOURCE_COLUMNS if name in kinds), None),
    )
    indexes = {
        kind: array(*map(get_index, names)).cast("array<int>")
        for kind, names in names_by_kind.items()
    }

    # Parse one array per kind: one expression per column would exceed the JVM method size limit in generated code.
    def parse_values(kind: str) -> Column:
        return transform(
            transform(kind, lambda index: unquote(get("fields", index))), parsers[kind]
        )

    value_cols = {
        f"value_{i}": get(kind, names_by_kind[kind].index(name))
        for i, (name, kind) in enumerate(kinds.items())
    }
    classified = _classify_lines(lines, _extract_headers(lines).withColumns(indexes))
    status = col("status")
    parsed = classified.filter(status == "record").withColumns(
        {kind: parse_values(kind) for kind in parsers}
    )
    records = parsed.withColumns(value_cols).select(*LINE_KEY, *value_cols)
    rejected = classified.filter(status.isin(*REJECTION_REASONS)).select(
        *LINE_KEY, status.alias("reason"), "line_text"
    )
    return records.toDF(*LINE_KEY, *_disambiguate_names(kinds)), rejected


def read_detections(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the valid records of CSV files into one DataFrame with the union of their columns."""
    lines = read_lines(spark, paths)
    records, _ = parse_exports(lines, infer_column_kinds(lines))
    return records.drop(*LINE_KEY)
