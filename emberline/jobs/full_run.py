"""End-to-end pipeline that runs all four stages in order and can resume after any of them."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.evaluate import evaluate
from emberline.jobs.explore import explore
from emberline.jobs.prepare import prepare_exports, prepare_table
from emberline.jobs.run_folder import RunFolder
from emberline.jobs.train import train
from emberline.sources.exports import read_lines

log = logging.getLogger(__name__)

DOWNSTREAM_STAGES = {"explore": explore, "train": train, "evaluate": evaluate}


def run_stages(
    run: RunFolder, prepare_fn: Callable[[RunFolder], DataFrame], resume: bool = False
) -> DataFrame:
    """Run ``prepare_fn`` and the downstream stages, and return the insight summary.

    With ``resume``, stages already completed in the same run directory are skipped. Stages share data
    only through that directory, so the result matches an uninterrupted run.
    """
    start_time = time.monotonic()
    if not resume:
        run.record_progress({})
    for name, stage_fn in {"prepare": prepare_fn, **DOWNSTREAM_STAGES}.items():
        if name in run.finished_stages():
            log.info("%s: already finished", name)
        else:
            stage_fn(run)
    run.report(
        "run",
        total_seconds=round(time.monotonic() - start_time, 1),
        stage_seconds=run.finished_stages(),
    )
    return run.read("evaluate", "insight")


def prepare_files(
    run: RunFolder,
    paths: list[str],
    file_format: str = "csv",
    all_columns: bool = True,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run the prepare stage on CSV exports, each parsed with its own header, or on a Parquet table."""
    if file_format == "csv":
        return prepare_exports(
            run, read_lines(run.spark, paths), all_columns, date_formats
        )
    return prepare_table(
        run, run.spark.read.format(file_format).load(paths), date_formats
    )


def run_from_files(
    spark: SparkSession,
    paths: list[str],
    output: str,
    file_format: str = "csv",
    all_columns: bool = True,
    resume: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run the full pipeline on raw files, write the tables and models to ``output``, and return the insight summary."""
    prepare_fn = partial(
        prepare_files,
        paths=paths,
        file_format=file_format,
        all_columns=all_columns,
        date_formats=date_formats,
    )
    return run_stages(RunFolder(spark, output), prepare_fn, resume)
