"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky 2012).

The two halves of each vector are quantised separately, and the pair of centroids identifies its cell. A query's
distance to a centroid is the negative inner product, so its distance to a cell is the sum of two such distances,
and a heap enumerates the cells nearest first. Entries in the probed cells are reranked exactly. The number of cells
to probe is calibrated against a brute-force search on a sample of the queries.

Consecutive cells are packed into shards of bounded size, and an oversized cell spans several shards. Each task
scores one shard against a bounded block of the queries that probe it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from emberline.llm.columnar import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from emberline.llm.frames import bounded_sample, get_shuffle_partitions, stage
from emberline.llm.saved import load_model_metadata, saving
from emberline.operators.joins import lookup_join
from emberline.runtime.frames import create_local_df

ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1_024
ENTRIES_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192
MIN_PROBES_PER_TASK = 256
SCORES_PER_BATCH = 2**19
ROWS_PER_BATCH = 1_024

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``(vec_id, embedding)``, dropping null ids and vectors that are null, all zero or not entirely finite."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.select(col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    bias = (centroids**2).sum(axis=1) / 2
    starts = range(0, len(points), ROWS_PER_BATCH)
    return np.concatenate(
        [
            (points[i : i + ROWS_PER_BATCH] @ centroids.T - bias).argmax(axis=1)
            for i in starts
        ]
    )


def _train_codebook(
    points: np.ndarray, size: int, num_iterations: int = 12
) -> np.ndarray:
    """Fit k-means on the distinct points of a sample and return the centroids."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:size]
    for _ in range(num_iterations):
        labels = _nearest(points, centroids)
        order = np.argsort(labels, kind="stable")
        offsets = find_run_boundaries(labels[order])
        centroids = (
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return centroids


def iter_pairs_by_sum(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Lazily yield every ``i * len(second) + j`` in ascending order of ``first[i] + second[j]``."""
    rows = np.argsort(first, kind="stable").tolist()
    columns = np.argsort(second, kind="stable").tolist()
    row_values = first[rows].tolist()
    column_values = second[columns].tolist()
    frontier = [(row_values[0] + column_values[0], 0, 0)]
    while frontier:
        _, i, j = heappop(frontier)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heappush(frontier, (row_values[i] + column_values[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(frontier, (row_values[i + 1] + column_values[0], i + 1, 0))


@dataclass(frozen=True)
class CellLayout:
    """The two codebooks and the start offset of each cell when all entries are sorted by cell."""

    codebooks: list[np.ndarray]
    offsets: np.ndarray

    def half_distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the distances from each half of the query to the centroids of its codebook."""
        return [
            -codebook @ subvector
            for codebook, subvector in zip(self.codebooks, _split_subvectors(query))
        ]

    def walks(
        self, queries: np.ndarray, min_cells: int, min_entries: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's non-empty cells, nearest first, until ``min_cells`` and ``min_entries`` are reached."""
        sizes = np.diff(self.offsets).tolist()
        for query in queries:
            visited, num_entries = [], 0
            for cell in iter_pairs_by_sum(*self.half_distances(query)):
                if sizes[cell]:
                    visited.append(cell)
                    num_entries += sizes[cell]
                    if len(visited) >= min_cells and num_entries >= min_entries:
                        break
            yield np.array(visited, np.int32)

    def shard_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each entry's shard, found by hashing its id to a position within its cell."""
        sizes = self.offsets[cells + 1] - self.offsets[cells]
        return (
            self.offsets[cells] + mix64(ids).view(np.int64) % sizes
        ) // ENTRIES_PER_SHARD

    def by_shard(self, cells: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Group cells by shard, returning the shard ids and the list of cells in each."""
        cells = np.sort(cells)
        first = self.offsets[cells] // ENTRIES_PER_SHARD
        last = (self.offsets[cells + 1] - 1) // ENTRIES_PER_SHARD
        shards = concat_ranges(first, last - first + 1)
        boundaries = find_run_boundaries(shards)
        return shards[boundaries[:-1]], to_list_array(
            np.repeat(cells, last - first + 1), boundaries
        )


def _rerank(
    queries: pa.Table,
    entries: pa.Table,
    probes: Iterable[tuple[np.ndarray, slice]],
    k: int,
) -> pa.Table:
    """Return the top ``k`` entries per query. Each probe pairs query indices with the range of entries to score.

    Matrix products are used only to shortlist, because their rounding depends on a row's position. Final scores are
    summed in dimension order, so identical vectors tie exactly regardless of position.
    """
    query_matrix = _to_embedding_matrix(queries)
    entry_matrix = _to_embedding_matrix(entries)
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    tolerance = 1e-11 * np.abs(query_matrix).sum(axis=1) * np.abs(entry_matrix).max()
    kth_scores = np.full(len(query_matrix), -np.inf)

    def keep_top_k(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros(pairs.shape[1])
        for query_dim, entry_dim in zip(query_matrix.T, entry_matrix.T):
            scores += query_dim[pairs[0]] * entry_dim[pairs[1]]
        order = np.lexsort((entry_ids[pairs[1]], -scores, pairs[0]))
        ranks = concat_ranges(0, np.diff(find_run_boundaries(pairs[0, order])))
        kth_idx = order[ranks == k - 1]
        kth_scores[pairs[0, kth_idx]] = scores[kth_idx]
        return pairs[:, order[ranks < k]], scores[order[ranks < k]]

    shortlist = [np.zeros((2, 0), np.int64)]
    num_pending = 0
    for query_idx, cell in probes:
        batch_size = max(SCORES_PER_BATCH // (cell.stop - cell.start), 1)
        for rows in (
            query_idx[i : i + batch_size] for i in range(0, len(query_idx), batch_size)
        ):
            scores, cutoff = query_matrix[rows] @ entry_matrix[cell].T, kth_scores[rows]
            if scores.shape[1] > 4 * k:
                cutoff = np.maximum(
                    cutoff, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
                )
            row, column = np.nonzero(scores >= (cutoff - tolerance[rows])[:, None])
            pairs = np.stack([rows[row], column + cell.start])
            shortlist.append(pairs[:, query_ids[pairs[0]] != entry_ids[pairs[1]]])
            if (num_pending := num_pending + len(row)) > 2 * k * len(query_matrix):
                shortlist = [keep_top_k(np.hstack(shortlist))[0]]
                num_pending = 0
    (row, column), scores = keep_top_k(np.hstack(shortlist))
    columns = [query_ids[row], entry_ids[column], scores, entries["cell"].take(column)]
    return pa.table(columns, ["query_id", "vec_id", "score", "cell"])


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over the stored table ``entries(vec_id, embedding, cell)``.

    ``cells`` is None if the index is empty.
    """

    entries: DataFrame
    dimensions: int
    cells: CellLayout | None

    @classmethod
    def build(cls, vectors: DataFrame, max_training_rows: int = 20_000) -> Self:
        """Index all vectors that pass :func:`filter_valid_vectors`.

        Only codebook training uses a sample, of up to ``max_training_rows``. Vectors whose length differs from the
        most common one cannot be compared and are dropped. Rows are deduplicated by id, keeping the smallest vector.
        Other columns are ignored.
        """
        valid_df = stage(
            filter_valid_vectors(vectors)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        if not num_vectors:
            return cls(valid_df.withColumn("cell", lit(0)), dimensions, None)
        valid_df = valid_df.filter(F.size("embedding") == dimensions)
        sample = _to_embedding_matrix(
            bounded_sample(valid_df, "vec_id", max_training_rows).toArrow()
        )
        num_centroids = min(
            math.ceil(math.sqrt(num_vectors / ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        codebooks = [
            _train_codebook(subvectors, num_centroids)
            for subvectors in _split_subvectors(sample)
        ]

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                row, column = map(
                    _nearest, _split_subvectors(_to_embedding_matrix(batch)), codebooks
                )
                yield batch.append_column(
                    "cell", pa.array(row * len(codebooks[1]) + column, pa.int32())
                )

        entries = stage(
            valid_df.mapInArrow(quantise, valid_df.withColumn("cell", lit(0)).schema)
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(math.prod(map(len, codebooks)), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(
            entries, dimensions, CellLayout(codebooks, lengths_to_offsets(sizes))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        max_trial_queries: int = 256,
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each row of ``queries(vec_id, embedding)``.

        Returns ``(query_id, rank, vec_id, score, trial_recall)``. ``score`` is the exact inner product in double
        precision, and ties are broken by the smaller id. An entry with the query's own id is excluded, and if there
        are fewer than ``k`` candidates, all are returned. Queries are filtered and deduplicated as in :meth:`build`.
        Up to ``max_trial_queries`` are first run by brute force to calibrate how many cells to probe for the target
        ``recall``; ``trial_recall`` is the recall measured on that sample.
        """
        if self.cells is not None:
            valid_queries = filter_valid_vectors(queries).filter(
                F.size("embedding") == self.dimensions
            )
            valid_queries = stage(
                valid_queries.groupBy("vec_id").agg(
                    F.min("embedding").alias("embedding")
                )
            )
            if len(
                sample := bounded_sample(
                    valid_queries, "vec_id", max_trial_queries
                ).toArrow()
            ):
                depth, trial_recall = self._calibrate(sample, k, recall)
                top_k = _select_top_k(self._probe(valid_queries, depth, k), k)
                return top_k.select(
                    "query_id",
                    "rank",
                    "vec_id",
                    "score",
                    lit(trial_recall).alias("trial_recall"),
                )
        schema = "query_id bigint, rank int, vec_id bigint, score double, trial_recall double"
        return create_local_df(queries.sparkSession, [], schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Persist the index to a new directory. An unsaved index lasts only as long as the Spark application."""
        with saving(spark, path, "multi_index") as metadata:
            self.entries.write.parquet(f"{path}/entries")
            metadata["dimensions"] = self.dimensions
            if self.cells is not None:
                metadata.update(
                    codebooks=[codebook.tolist() for codebook in self.cells.codebooks]
                )
                metadata.update(offsets=self.cells.offsets.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by :meth:`save`. The entries are read in place, not copied."""
        metadata = load_model_metadata(spark, path, "multi_index")
        cells = None
        if "codebooks" in metadata:
            cells = CellLayout(
                list(map(np.array, metadata["codebooks"])),
                np.array(metadata["offsets"]),
            )
        return cls(spark.read.parquet(f"{path}/entries"), metadata["dimensions"], cells)

    def _calibrate(self, sample: pa.Table, k: int, recall: float) -> tuple[int, float]:
        """Return the number of cells to probe for the target recall on the sample queries, and the recall achieved."""

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _rerank(
                    sample, batch, [(np.arange(len(sample)), slice(0, len(batch)))], k
                ).to_batches()

        ground_truth = _select_top_k(
            self.entries.mapInArrow(search_brute_force, _HITS_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        if not len(ground_truth):
            return 1, 1.0
        queries = dict(zip(sample["vec_id"].to_pylist(), _to_embedding_matrix(sample)))
        non_empty = np.diff(self.cells.offsets) > 0
        depths = np.zeros(len(ground_truth), np.int64)
        for query_id, query in queries.items():
            distances = np.add.outer(*self.cells.half_distances(query)).ravel()
            mask = query_ids == query_id
            depths[mask] = np.searchsorted(
                np.sort(distances[non_empty]), distances[true_cells[mask]], side="right"
            )
        depth = int(np.quantile(depths, recall, method="higher"))
        return depth, float(np.mean(depths <= depth))

    def _probe(self, queries: DataFrame, depth: int, k: int) -> DataFrame:
        """Return each query's top ``k`` hits from every shard it probes."""
        layout = self.cells

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = max(SCORES_PER_BATCH // (depth * 8), 1)
            for chunk in (
                batch[i : i + chunk_size]
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            ):
                shards, cell_lists = zip(
                    *map(
                        layout.by_shard,
                        layout.walks(_to_embedding_matrix(chunk), depth, k + 1),
                    )
                )
                replicated = chunk.take(
                    np.repeat(
                        np.arange(len(chunk)), [len(shard_ids) for shard_ids in shards]
                    )
                )
                columns = [
                    *replicated.columns,
                    np.concatenate(shards),
                    pa.concat_arrays(cell_lists),
                ]
                yield pa.record_batch(
                    columns, ["vec_id", "embedding", "shard", "cells"]
                )

        def search_shard(query_block: pa.Table, entries: pa.Table) -> pa.Table:
            if not len(query_block) or not len(entries):
                fields = {
                    "query_id": pa.int64(),
                    "vec_id": pa.int64(),
                    "score": pa.float64(),
                    "cell": pa.int32(),
                }
                return pa.schema(fields).empty_table()
            entries = entries.sort_by("cell")
            cell_lists = query_block["cells"].combine_chunks()
            entry_cells = entries["cell"].to_numpy()
            probe_cells = cell_lists.flatten().to_numpy()
            offsets = find_run_boundaries(entry_cells)
            order = np.argsort(probe_cells)
            query_idx = pc.list_parent_indices(cell_lists).to_numpy()[order]
            bounds = (
                np.searchsorted(probe_cells[order], entry_cells[offsets[:-1]], side)
                for side in ("left", "right")
            )
            probes = zip(
                (query_idx[start:end] for start, end in zip(*bounds)),
                map(slice, offsets, offsets[1:]),
            )
            return _rerank(query_block, entries, probes, k)

        @arrow_udf("bigint")
        def assign_shard(entry_cells: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(layout.shard_of(entry_cells.to_numpy(), ids.to_numpy()))

        # Queries are small but expensive to process, so size partitions by row count rather than bytes.
        num_tasks = min(
            math.ceil(queries.count() / MIN_PROBES_PER_TASK),
            get_shuffle_partitions(queries),
        )
        partitioned = queries.repartition(num_tasks, "vec_id")
        routed = stage(
            partitioned.mapInArrow(
                route_queries,
                f"{queries.schema.toDDL()}, shard bigint, cells array<int>",
            )
        )
        block_counts = routed.groupBy("shard").agg(
            ceil(count("*") / QUERIES_PER_BLOCK).alias("blocks")
        )
        query_blocks = lookup_join(routed, block_counts, ["shard"]).withColumn(
            "block", pmod(xxhash64("vec_id"), "blocks")
        )
        entries = self.entries.withColumn(
            "shard", assign_shard.asNondeterministic()("cell", "vec_id")
        )
        block_ids = expr("explode(sequence(0L, blocks - 1))")
        entries = lookup_join(entries, block_counts, ["shard"]).withColumn(
            "block", block_ids
        )
        return (
            query_blocks.groupBy("shard", "block")
            .cogroup(entries.groupBy("shard", "block"))
            .applyInArrow(search_shard, _HITS_SCHEMA)
        )
