"""The run output directory, which the pipeline stages use to share their results."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.cleaning import materialize_with_copy_ids
from emberline.runtime.frames import create_local_df
from emberline.runtime.parallel import run_concurrently
from emberline.schema import PREPARED_TYPES
from emberline.sources.csv_tables import read_csv_by_name
from emberline.sources.files import exists, read_json, write_json
from emberline.sources.tables import write_table

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to the downstream stages that depend on it.
STAGES = {
    "prepare": ("explore", "train", "evaluate"),
    "explore": (),
    "train": ("evaluate",),
    "evaluate": (),
}


@dataclass(frozen=True)
class RunFolder:
    """Manages a run's tables (``<root>/<stage>/<table>``), models (``<root>/models/<model>``) and progress file.

    If ``prepared_csv`` is set, downstream stages read that file or directory instead of the prepare stage's table.
    """

    spark: SparkSession
    root: str
    prepared_csv: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def model(self, name: str) -> str:
        return self.path("models", name)

    def read(self, stage: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, table))

    def read_prepared(self) -> DataFrame:
        """Read the prepared table. CSV input is parsed once and materialized in the shared directory with row ids."""
        if self.prepared_csv is None:
            return self.read("prepare", "detections")
        return materialize_with_copy_ids(
            read_csv_by_name(self.spark, self.prepared_csv, PREPARED_TYPES)
        )

    def write(self, stage: str, table: str, df: DataFrame) -> DataFrame:
        """Write a table, overwriting any existing one, and return the persisted result."""
        return write_table(df, self.path(stage, table))

    def clear(self, stage: str, table: str) -> None:
        """Truncate a table left by a previous run, if any, so stale data isn't mistaken for current output."""
        if exists(self.spark, self.path(stage, table, "_SUCCESS")):
            self.write(
                stage,
                table,
                create_local_df(self.spark, [], self.read(stage, table).schema),
            )

    def publish(
        self, stage: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(table: str) -> DataFrame:
            return self.write(stage, table, builders[table]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(build_and_write, t) for t in builders]
                ),
            )
        )

    def report(self, stage: str, **stats: Any) -> None:
        """Log a stage's statistics and write them to ``report.json`` in the stage directory."""
        for name, value in stats.items():
            log.info("%s: %s = %s", stage, name, value)
        write_json(self.spark, self.path(stage, "report.json"), stats)

    def read_report(self, stage: str) -> dict[str, Any]:
        return read_json(self.spark, self.path(stage, "report.json"))

    def finished_stages(self) -> dict[str, float]:
        """Return the completed, up-to-date stages mapped to their durations in seconds."""
        return read_json(self.spark, self.path("progress.json")) or {}

    def record_progress(self, stage_durations: Mapping[str, float]) -> None:
        write_json(self.spark, self.path("progress.json"), stage_durations)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Invalidate a stage and its downstream stages, then mark the stage complete if the block succeeds."""
        stale_stages = {name, *STAGES[name]}
        stage_durations = {
            stage: seconds
            for stage, seconds in self.finished_stages().items()
            if stage not in stale_stages
        }
        self.record_progress(stage_durations)
        start_time = time.monotonic()
        yield
        stage_durations[name] = round(time.monotonic() - start_time, 1)
        self.record_progress(stage_durations)
        log.info("%s: finished in %s s", name, stage_durations[name])
