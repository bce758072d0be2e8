"""Parquet tables with idempotent appends and upserts, so a job can be retried after a failure at any point."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank
from pyspark.sql.types import LongType, StructField, StructType

from emberline.operators.joins import lookup_join
from emberline.runtime.frames import collect_bounded, create_local_df
from emberline.runtime.scratch import cached, checkpoint
from emberline.sources.files import exists, read_json, write_json

# Compaction is triggered when a partition has more segments (runs) than this.
MAX_RUNS = 8


def partition_by_id_block(
    column: str, partitions: int = 256, block_bits: int = 20
) -> str:
    """Return a partition expression that groups consecutive IDs into blocks, so recent IDs touch few partitions."""
    return f"pmod(shiftright({column}, {block_bits}), {partitions})"


def partition_by_month(column: str) -> str:
    """Return a year-month partition expression (e.g. 202410) for a date or timestamp column."""
    return f"year({column}) * 100 + month({column})"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID. Rewriting a batch overwrites it, so retries add no duplicates."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table or one batch. Return an empty DataFrame if it has not been written yet."""
        path = self.path if batch_id is None else f"{self.path}/batch={batch_id}"
        if not exists(self.spark, path):
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(path).drop("batch")


class Segment(NamedTuple):
    """The output of one write to a partition, described by its directory slot and row count."""

    slot: int
    rows: int


SegmentsByPartition = dict[int, list[Segment]]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: its partition expression and each partition's segments (``runs``), oldest first."""

    version: int
    partitioning: str
    runs: SegmentsByPartition


def _next_free_slot(segments: Sequence[Segment]) -> int:
    return min(set(range(len(segments) + 1)) - {segment.slot for segment in segments})


def _find_compaction_start(runs: Sequence[Segment]) -> int:
    """Return the index of the first segment at most twice the size of all newer ones combined, or the second to last."""
    candidates = (
        i
        for i, segment in enumerate(runs[:-2])
        if segment.rows <= 2 * sum(newer.rows for newer in runs[i + 1 :])
    )
    return next(candidates, len(runs) - 2)


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned, merge-on-read Parquet table whose upsert cost scales with the number of changed rows.

    ``partitioning`` is an integer SQL expression derived from ``keys``, which must not be null. A table keeps the
    partitioning it was created with.

    An upsert writes one new segment to each affected partition, and reads take each key from its latest
    segment. When a partition has too many segments, the newer ones are compacted; an old, large segment is rewritten
    only once the newer ones total half its size. Segments go to directories that the current manifest does not
    reference, and an upsert is committed when its manifest is fully written, so a failure at any point leaves the
    previous version intact. Only one writer is supported at a time. A DataFrame returned by :meth:`read` is valid
    until the second subsequent update, which may reuse its directories.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partitioning: str

    def manifest(self) -> Manifest:
        """Load the latest committed manifest. Versions alternate between two files; version 0 means no table yet."""
        documents = filter(
            None,
            (
                read_json(self.spark, f"{self.path}/manifest-{parity}.json")
                for parity in (0, 1)
            ),
        )
        if (
            latest := max(
                documents, key=lambda document: document["version"], default=None
            )
        ) is None:
            return Manifest(0, self.partitioning, {})
        runs = {
            int(part): [Segment(*entry) for entry in entries]
            for part, entries in latest["runs"].items()
        }
        return Manifest(latest["version"], latest["partitioning"], runs)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.manifest().version > 0

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._resolve(self.manifest().runs)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which must have the first key column and any used for partitioning.

        The scan is pruned to the requested partitions and first-key range, and only matching rows are deduplicated.
        """
        manifest = self.manifest()
        first_key = self.keys[0]
        bounds_df = keys_df.groupBy(expr(f"bigint({manifest.partitioning})")).agg(
            F.min(first_key), F.max(first_key)
        )
        requested_bounds = (
            collect_bounded(bounds_df, "partitions") if manifest.runs else []
        )
        if not (
            scan_bounds := [
                bounds for bounds in requested_bounds if bounds[0] in manifest.runs
            ]
        ):
            return self._resolve({})
        parts, min_keys, max_keys = zip(*scan_bounds)
        stored = self._scan({part: manifest.runs[part] for part in parts})
        candidates = stored.filter(col(first_key).between(min(min_keys), max(max_keys)))
        return self._newest(
            lookup_join(candidates, keys_df.distinct(), keys_df.columns)
        )

    def create(self, df: DataFrame) -> None:
        """Create or replace the table. The previous version stays readable until the new one is committed."""
        old = self.manifest()
        new = Manifest(old.version + 1, self.partitioning, {})
        self._commit(
            replace(
                new,
                runs={
                    part: [segment]
                    for part, segment in self._add_runs(df, new, old.runs).items()
                },
            )
        )

    def upsert(self, changes: DataFrame) -> None:
        """Insert the changes, replacing all stored rows with the same keys. This operation is idempotent."""
        old = self.manifest()
        new = replace(old, version=old.version + 1)
        added = self._add_runs(changes, new, old.runs)
        runs = old.runs | {
            part: [*old.runs.get(part, []), segment] for part, segment in added.items()
        }
        if to_compact := {
            part: segments[_find_compaction_start(segments) :]
            for part, segments in runs.items()
            if len(segments) > MAX_RUNS
        }:
            compacted = self._add_runs(self._resolve(to_compact), new, runs)
            runs |= {
                part: [*runs[part][: -len(to_compact[part])], segment]
                for part, segment in compacted.items()
            }
        if added or not old.version:
            self._commit(replace(new, runs=runs))

    def _resolve(self, runs: SegmentsByPartition) -> DataFrame:
        """Merge segments, keeping each key's latest rows. The base segments hold most rows and need only an anti join."""
        base_df = self._scan(
            {part: segments[:1] for part, segments in runs.items()}
        ).drop("_version")
        if all(len(segments) == 1 for segments in runs.values()):
            return base_df
        delta_df = self._scan({part: segments[1:] for part, segments in runs.items()})
        return self._newest(delta_df).unionByName(
            base_df.join(delta_df, list(self.keys), "anti")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        ranked = df.withColumn(
            "_age",
            rank().over(Window.partitionBy(*self.keys).orderBy(desc("_version"))),
        )
        return ranked.filter("_age = 1").select(self.schema.names)

    def _scan(self, runs: SegmentsByPartition) -> DataFrame:
        schema = StructType([*self.schema, StructField("_version", LongType())])
        paths = [
            f"{self.path}/rows/part={part}/slot={segment.slot}"
            for part, segments in runs.items()
            for segment in segments
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _add_runs(
        self, df: DataFrame, version: Manifest, existing: SegmentsByPartition
    ) -> dict[int, Segment]:
        """Write one new segment per affected partition, using slots not occupied by ``existing`` segments."""
        metadata_exprs = (
            f"{version.version}L AS _version",
            f"bigint({version.partitioning}) AS part",
        )
        with cached(df):
            with_metadata = df.selectExpr(*self.schema.names, *metadata_exprs)
            row_counts = collect_bounded(
                with_metadata.groupBy("part").count(), "partitions"
            )
            added = {
                part: Segment(_next_free_slot(existing.get(part, [])), n_rows)
                for part, n_rows in row_counts
            }
            if added:
                slot_entries = ", ".join(
                    f"{part}L, {segment.slot}" for part, segment in added.items()
                )
                self._write(
                    with_metadata.withColumn("slot", expr(f"map({slot_entries})[part]"))
                )
        return added

    def _write(self, df: DataFrame) -> None:
        """Write with range partitioning, which keeps the file count low but spreads a large partition across tasks."""
        sorted_df = df.repartitionByRange("part", *self.keys).sortWithinPartitions(
            "part", "slot", *self.keys
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", "slot").parquet(f"{self.path}/rows")

    def _commit(self, manifest: Manifest) -> None:
        write_json(
            self.spark,
            f"{self.path}/manifest-{manifest.version % 2}.json",
            asdict(manifest),
        )


@dataclass(frozen=True)
class AggregatedTable:
    """A keyed table with per-group totals, maintained incrementally from the rows each upsert adds and replaces.

    ``contributions`` maps rows to the ``groups`` columns plus integer or decimal measures, so retracting a row is
    exact. Totals alternate between two directories and are written before their table version is committed, so
    the totals and the table are always consistent.
    """

    table: KeyedTable
    groups: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]

    def totals(self) -> DataFrame:
        """Return the per-group totals over all stored rows."""
        spark = self.table.spark
        manifest = self.table.manifest()
        empty_df = self._add_up(
            self.contributions(create_local_df(spark, [], self.table.schema))
        )
        return (
            spark.read.schema(empty_df.schema).parquet(self._folder(manifest.version))
            if manifest.runs
            else empty_df
        )

    def upsert(self, changes: DataFrame) -> None:
        """Update the totals and upsert the changes. See :meth:`KeyedTable.upsert`."""
        changes = checkpoint(changes)
        if changes.isEmpty():
            return
        replaced = self.contributions(
            self.table.matching(changes.select(*self.table.keys))
        )
        retractions = replaced.withColumns(
            {name: -col(name) for name in replaced.columns if name not in self.groups}
        )
        totals = self._add_up(
            self.totals()
            .unionByName(self.contributions(changes))
            .unionByName(retractions)
        )
        totals.write.mode("overwrite").parquet(
            self._folder(self.table.manifest().version + 1)
        )
        self.table.upsert(changes)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in df.columns if name not in self.groups
        )
        return df.groupBy(*self.groups).agg(*sums)

    def _folder(self, version: int) -> str:
        return f"{self.table.path}/totals-{version % 2}"
