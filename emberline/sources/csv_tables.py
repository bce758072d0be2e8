"""Read and write CSV as a lossless interchange format."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    elt,
    expr,
    get,
    isnull,
    lit,
    raise_error,
    sort_array,
    transform,
)
from pyspark.sql.types import StructType

from emberline.functions.csv_fields import number_value
from emberline.operators.joins import lookup_join
from emberline.runtime.frames import named
from emberline.runtime.scratch import cached
from emberline.sources.files import check_safe_to_overwrite

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
ROWS_PER_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`. Malformed records raise an error instead of becoming null rows."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def _read_string_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings. Files must have the same column names, but column order may differ."""

    def make_reader(**options: bool):
        return spark.read.options(
            quote='"', escape='"', multiLine=True, mode="FAILFAST", **options
        )

    names = make_reader(header=True).csv(path).columns
    raw_cols = [f"_{i}" for i in range(len(names))]
    records = (
        make_reader()
        .schema(", ".join(f"{raw_col} string" for raw_col in raw_cols))
        .csv(path)
    )
    records = records.select(col("_metadata.file_path").alias("file"), *raw_cols)
    fields = array(*raw_cols)
    # The simple predicate on the first field is pushed down to the parser, which then skips the rest of each data row.
    is_header = col(raw_cols[0]).isin(names) & (
        sort_array(fields) == lit(sorted(names))
    )
    positions = transform(
        lit(names), lambda name: array_position(fields, name).cast("int")
    ).alias("places")
    data_df = records.filter(isnull(raw_cols[0]) | ~is_header)
    in_order = expr(f"places = sequence(1, {len(names)})")
    with cached(
        records.filter(is_header).select("file", positions).distinct()
    ) as layouts:
        n_layouts, n_in_order = layouts.agg(count("*"), count_if(in_order)).first()
        if n_layouts == n_in_order == len(records.inputFiles()):
            return data_df.select(*raw_cols).toDF(*names)
        joined = lookup_join(data_df, layouts, ["file"], "left")
    valid_positions = coalesce(
        "places",
        raise_error(
            concat(lit("The columns differ from the other files' in "), "file")
        ),
    )
    # Use a single transform: one expression per column would exceed the JVM method size limit in generated code.
    reordered = joined.select(
        transform(valid_positions, lambda pos: elt(pos, *raw_cols)).alias("fields")
    )
    return reordered.select(
        *(get("fields", i).alias(name) for i, name in enumerate(names))
    )


def read_csv_by_name(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV table without a stored schema. Empty fields become null, and invalid casts raise an error.

    Columns in ``types`` are cast to that type. Others are inferred as double if all values are numeric, else string.
    """
    raw_df = _read_string_fields(spark, path)
    if untyped_cols := [name for name in raw_df.columns if name not in types]:
        text_flags = raw_df.agg(
            *(
                count(named(name)) > count(number_value(named(name)))
                for name in untyped_cols
            )
        ).first()
        types = {
            **types,
            **{
                name: "string" if has_text else "double"
                for name, has_text in zip(untyped_cols, text_flags)
            },
        }
    # Other tools write integers in nullable columns as 8.0, so cast through double first.
    values = {
        name: named(name).cast("double") if types[name] == "int" else named(name)
        for name in raw_df.columns
    }
    return raw_df.select(
        *(value.cast(types[name]).alias(name) for name, value in values.items())
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and return a DataFrame that reads it back.

    All values round-trip except empty strings, which CSV cannot distinguish from null.
    """
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema)
