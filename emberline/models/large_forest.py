"""Histogram-based random forest for datasets too large for MLlib's estimator to keep in memory.

The estimator caches a bootstrap weight and a node id per row and tree, over a kilobyte per row, and rescans that data
for every few thousand nodes. This implementation caches only each row's bin indices, class label and id hash (its
``ticket``), from which the bootstrap weights are derived. Each pass adds one level to all trees: tasks build a partial
histogram per tree, a shuffle by tree merges them, and only the best splits are collected. Counts are integers, so the
result is independent of row order and partitioning.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit

from emberline.models.trees import ROWS_PER_BLOCK, ClassBlock, Frontier, Tree
from emberline.operators.frequencies import frequencies
from emberline.operators.ordering import add_running_totals
from emberline.operators.sampling import sampling_hash
from emberline.runtime.frames import collect_bounded, create_local_df
from emberline.runtime.scratch import cached
from emberline.sources.files import read_json, write_json
from emberline.sources.tables import write_table

TREE_SCHEMA = "tree int, feature array<int>, cut array<int>, left array<int>, counts array<bigint>, depth int"

MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 2_000_000

# A task stores one bit per row and candidate split, so a very high bin count reduces the rows per task.
MAX_BITS_PER_TASK = 8 * 160 * 2**20

# Lookup table mapping 2^16 equally likely hash values to Poisson(1) bootstrap weights.
_COPIES = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def compute_bin_thresholds(
    df: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return each feature's thresholds for up to ``bins`` quantile bins, or one bin per distinct value if they fit."""
    with cached(frequencies(df, features).withColumn("different", lit(1))) as counts_df:
        cumulative_df = add_running_totals(
            counts_df, "value", ["n", "different"], ["column_name"]
        )
    bin_index = expr(
        f"if(different_total <= {bins}, different_so_far, (2 * n_so_far - n) * {bins} div (2 * n_total))"
    )
    bin_ranges = cumulative_df.groupBy("column_name", bin_index.alias("bin")).agg(
        F.min("value"), F.max("value")
    )
    bin_ranges, thresholds = (
        sorted(collect_bounded(bin_ranges, "bins", len(features) * bins)),
        [],
    )
    for feature in features:
        lows, highs = np.array(
            [row[2:] for row in bin_ranges if row.column_name == feature]
        ).T
        midpoints = highs[:-1] / 2 + lows[1:] / 2
        thresholds.append(np.where(midpoints < lows[1:], midpoints, highs[:-1]))
    return thresholds


def _pack_batches(
    thresholds: Sequence[np.ndarray], kind: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and serialise each batch, with its labels and row hashes, into a single row."""
    for batch in filter(len, batches):
        *values, labels, tickets = (column.to_numpy() for column in batch.columns)
        block = np.array([*map(np.searchsorted, thresholds, values), labels], kind).T
        yield pa.record_batch(
            {"block": [block.tobytes()], "tickets": [tickets.tobytes()]}
        )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[tuple[ClassBlock, np.ndarray]]:
    """Deserialise packed rows into single-class blocks, each paired with its row hashes."""
    for batch in filter(len, batches):
        tickets = np.frombuffer(b"".join(batch["tickets"].to_pylist()), np.uint64)
        block = np.frombuffer(b"".join(batch["block"].to_pylist()), kind).reshape(
            len(tickets), -1
        )
        labels = block[:, -1].copy()
        for label in np.flatnonzero(np.bincount(labels)).tolist():
            class_indices = np.flatnonzero(labels == label)
            for indices in np.array_split(
                class_indices, math.ceil(len(class_indices) / ROWS_PER_BLOCK)
            ):
                yield ClassBlock(
                    label, block.take(indices, axis=0)[:, :-1].T.copy()
                ), tickets.take(indices)


def _bootstrap_weights(tickets: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Return each row's bootstrap weight for one tree. The tree's odd multiplier permutes the hash values."""
    return _COPIES.take(
        (tickets * multiplier >> np.uint64(48)).view(np.int64), mode="wrap"
    )


def _best_splits(
    blocks_df: DataFrame,
    kind: np.dtype,
    frontiers: Mapping[int, Frontier],
    multipliers: np.ndarray,
    min_child_rows: int,
) -> dict[int, np.ndarray]:
    """Find the best splits for each tree's frontier on its bootstrap sample, in one pass over all rows."""
    sc = blocks_df.sparkSession.sparkContext
    broadcast_frontiers = sc.broadcast(frontiers)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_blocks = list(_unpack_batches(batches, kind))
        for tree, frontier in broadcast_frontiers.value.items():
            counts = frontier.histogram(
                (block, _bootstrap_weights(tickets, multipliers[tree]))
                for block, tickets in class_blocks
            )
            compressed = pa.compress(counts, "zstd", asbytes=True)
            yield pa.record_batch(
                {"tree": [tree], "size": [counts.nbytes], "counts": [compressed]}
            )

    def select_splits(partials: pa.Table) -> pa.Table:
        tree = partials["tree"][0].as_py()
        size = partials["size"][0].as_py()
        counts = (
            np.frombuffer(pa.decompress(part.as_buffer(), size, "zstd"), np.int32)
            for part in partials["counts"]
        )
        splits = broadcast_frontiers.value[tree].best_splits(
            sum(counts, np.int64(0)), min_child_rows
        )
        return pa.table({"tree": [tree], "splits": [splits.tobytes()]})

    # Set the partition count explicitly: this stage is compute-heavy, so its data size would give too little parallelism.
    n_partitions = min(len(frontiers), sc.defaultParallelism)
    histograms_df = blocks_df.mapInArrow(
        build_histograms, "tree bigint, size bigint, counts binary"
    ).repartition(n_partitions, "tree")
    try:
        split_rows = (
            histograms_df.groupBy("tree")
            .applyInArrow(select_splits, "tree bigint, splits binary")
            .collect()
        )
    finally:
        broadcast_frontiers.destroy()
    return {tree: np.frombuffer(splits, np.int64) for tree, splits in split_rows}


@dataclass(frozen=True)
class LargeForest:
    """A random forest whose trees split on features binned by ``thresholds``."""

    thresholds: list[np.ndarray]
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        estimator: RandomForestClassifier,
        df: DataFrame,
        features: Sequence[str],
        n_rows: int,
        n_classes: int,
        depths: Sequence[int],
    ) -> dict[int, Self]:
        """Train with the parameters of ``estimator``. All rows must be complete and have an id and its label column.

        No level depends on a deeper one, so the forests for all ``depths`` (which must be positive) share the same passes.
        """
        seed = estimator.getSeed()
        min_child_rows = estimator.getMinInstancesPerNode()
        rng = np.random.default_rng(seed % 2**64)
        features_per_node = int(estimator.getFeatureSubsetStrategy())
        thresholds = compute_bin_thresholds(df, features, estimator.getMaxBins())
        n_bins = np.array([len(edges) + 1 for edges in thresholds])
        kind = np.min_scalar_type(max(*n_bins, n_classes))
        trees = [Tree.root(n_classes)] * estimator.getNumTrees()
        active_nodes = dict.fromkeys(range(len(trees)), np.zeros(1, np.intp))
        multipliers = rng.integers(
            2**64, size=len(trees), dtype=np.uint64
        ) | np.uint64(1)

        n_cores = df.sparkSession.sparkContext.defaultParallelism
        max_task_rows = min(MAX_ROWS_PER_TASK, MAX_BITS_PER_TASK / n_bins.sum())
        n_partitions = min(
            math.ceil(n_rows / MIN_ROWS_PER_TASK),
            n_cores * math.ceil(n_rows / n_cores / max_task_rows),
        )
        feature_cols = [col(name).cast("double") for name in features]
        examples = df.select(
            *feature_cols,
            estimator.getLabelCol(),
            sampling_hash("bootstrap", seed).alias("_ticket"),
        )
        packed_df = examples.mapInArrow(
            partial(_pack_batches, thresholds, kind), "block binary, tickets binary"
        )
        trees_by_depth = {}
        with cached(packed_df.repartition(n_partitions)) as blocks_df:
            for depth in range(1, max(depths) + 1):
                frontiers = {
                    index: trees[index].frontier(nodes, n_bins, features_per_node, rng)
                    for index, nodes in active_nodes.items()
                    if len(nodes)
                }
                if not frontiers:
                    break
                for index, splits in _best_splits(
                    blocks_df, kind, frontiers, multipliers, min_child_rows
                ).items():
                    trees[index], active_nodes[index] = trees[index].deepened(
                        active_nodes[index], splits, min_child_rows
                    )
                trees_by_depth[depth] = list(trees)
        return {
            depth: cls(
                thresholds, [tree.pruned() for tree in trees_by_depth.get(depth, trees)]
            )
            for depth in depths
        }

    def votes(self, feature_array: Column) -> Column:
        """Return the class probabilities summed over all trees, for an array column of feature values."""
        thresholds = self.thresholds
        trees = [(tree.routes(), tree.shares()) for tree in self.trees]
        kind = np.min_scalar_type(max(map(len, thresholds)))

        @arrow_udf("array<double>")
        def sum_votes(rows: pa.Array) -> pa.Array:
            columns = rows.flatten().to_numpy().reshape(-1, len(thresholds)).T
            bins = np.array(list(map(np.searchsorted, thresholds, columns)), kind)
            row_indices = np.arange(len(rows))
            votes = sum(
                probabilities.take(routes.leaves(bins, row_indices), axis=0)
                for routes, probabilities in trees
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * votes.shape[1], votes.ravel()
            )

        return sum_votes(feature_array)

    def importances(self) -> np.ndarray:
        """Return each feature's normalised Gini importance, averaged over all trees."""
        return np.mean(
            [tree.importances(len(self.thresholds)) for tree in self.trees], axis=0
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the thresholds and one row per tree, overwriting any existing model."""
        rows = [
            (index, tree.feature, tree.cut, tree.left, tree.counts.ravel(), tree.depth)
            for index, tree in enumerate(self.trees)
        ]
        write_table(create_local_df(spark, rows, TREE_SCHEMA), f"{path}/trees")
        write_json(
            spark,
            f"{path}/thresholds.json",
            [edges.tolist() for edges in self.thresholds],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a forest written by :meth:`save`."""
        trees = []
        tree_table = (
            spark.read.schema(TREE_SCHEMA)
            .parquet(f"{path}/trees")
            .toArrow()
            .sort_by("tree")
        )
        for _, *arrays, depth in zip(*tree_table.columns):
            feature, cut, left, counts = (array.values.to_numpy() for array in arrays)
            trees.append(
                Tree(feature, cut, left, counts.reshape(-1, len(left)), depth.as_py())
            )
        return cls(
            [np.array(edges) for edges in read_json(spark, f"{path}/thresholds.json")],
            trees,
        )
