"""Stage 1: preprocess raw detections and write the prepared table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from emberline.jobs.run_folder import RunFolder
from emberline.models.preparation import FittedPreprocessor
from emberline.operators.cleaning import nan_to_null, with_content_ids
from emberline.runtime.frames import named
from emberline.runtime.parallel import run_concurrently
from emberline.runtime.scratch import cached
from emberline.schema import ID_COLUMN
from emberline.sources.csv_tables import write_csv
from emberline.sources.exports import (
    LINE_KEY,
    STANDARD_KINDS,
    infer_column_kinds,
    parse_exports,
)


def _prepare(
    run: RunFolder, raw: DataFrame, date_formats: Sequence[str], **source_stats: int
) -> DataFrame:
    if not raw.columns:
        raise ValueError("The input has no columns.")
    # Deduplicating with a grouped count also gives the input row count without a second scan.
    with cached(
        nan_to_null(raw)
        .groupBy(*map(named, raw.columns))
        .agg(count("*").alias("_listed"))
    ) as grouped_df:
        # This action materializes the cache. Otherwise the two concurrent scans in fit would each try to populate it.
        rows_read, rows_written = grouped_df.selectExpr(
            "coalesce(sum(_listed), 0)", "count(*)"
        ).first()
        deduplicated_df = with_content_ids(grouped_df.drop("_listed"))
        preprocessor = FittedPreprocessor.fit(deduplicated_df, date_formats)
        prepared_df, _ = run_concurrently(
            run.spark,
            [
                lambda: run.write(
                    "prepare", "detections", preprocessor.transform(deduplicated_df)
                ),
                lambda: preprocessor.save(run.model("preparation")),
            ],
        )
    run.report(
        "prepare",
        **source_stats,
        rows_read=rows_read,
        repeats_removed=rows_read - rows_written,
        nulls={
            name: profile.n_null
            for name, profile in preprocessor.profiles.items()
            if profile.n_null
        },
        rows_written=rows_written,
        columns=prepared_df.columns,
    )
    return prepared_df


def prepare_table(
    run: RunFolder, raw: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate, impute nulls, and derive, encode and scale features; save the table and the fitted preprocessor.

    Features whose source column is missing are skipped, and unknown columns are imputed and passed through.
    Non-ISO dates are parsed with ``date_formats``, such as dd/MM/yyyy. Returns the persisted table.
    """
    with run.stage("prepare"):
        return _prepare(run, raw, date_formats)


def prepare_exports(
    run: RunFolder,
    lines: DataFrame,
    all_columns: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse and prepare the lines of CSV exports as one dataset, and also write the result as CSV.

    Keeps the twelve standard columns, or exactly the columns in the files if ``all_columns`` is set. Malformed
    lines are written to ``rejected_lines``. Returns the table read back from the CSV output.
    """
    with run.stage("prepare"):
        parsed_df, rejected_df = parse_exports(
            lines, infer_column_kinds(lines) if all_columns else STANDARD_KINDS
        )
        lines_rejected = run.write("prepare", "rejected_lines", rejected_df).count()
        prepared_df = _prepare(
            run, parsed_df.drop(*LINE_KEY), date_formats, lines_rejected=lines_rejected
        )
        return write_csv(
            prepared_df.drop(ID_COLUMN), run.path("prepare", "detections_csv")
        )
