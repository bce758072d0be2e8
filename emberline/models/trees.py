"""A classification tree over binned features, and the executor-side routines that grow it one level at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np

# Impurity decreases below this are treated as floating-point noise.
MIN_GAIN = 1e-15

# The top levels have few enough nodes to compare whole columns against each threshold, and to fit node ids in a byte.
TOP_LEVELS = 4

# Row bitsets are cheaper than per-row lookups down to this depth, because all trees share the comparisons.
BITSET_LEVELS = 7

# Rows per histogram update and rows per bitset. Both are sized to keep the working set in the CPU cache.
ROWS_PER_STEP, ROWS_PER_BLOCK = 16_384, 262_144


def _pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without bounds checking, which costs more than the lookup itself."""
    return values.take(indices, mode="wrap")


def _gini(counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of each column of class counts."""
    return 1 - np.square(counts / np.maximum(counts.sum(axis=0), 1)).sum(axis=0)


def _gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    return _gini(left + right) - (n_left * _gini(left) + n_right * _gini(right)) / (
        n_left + n_right
    )


@dataclass(frozen=True)
class ClassBlock:
    """Up to ``ROWS_PER_BLOCK`` rows of one class, stored as one column of bin indices per feature."""

    label: int
    columns: np.ndarray
    _sets: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def above(self, feature: int, threshold: int) -> np.ndarray:
        """Return the bitset of rows whose bin exceeds ``threshold``. The result is cached and shared by all trees."""
        if (feature, threshold) not in self._sets:
            self._sets[feature, threshold] = np.packbits(
                self.columns[feature] > threshold
            )
        return self._sets[feature, threshold]


class NodeSplit(NamedTuple):
    """A split and the ids of the bitsets that receive its left and right rows. A side with no frontier nodes has id -1."""

    feature: int
    cut: int
    low: int
    high: int


def _decode_set_membership(
    bitsets: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in the disjoint bitsets and each row's bitset id, decoded bit by bit by merging halves in place."""
    bitset_ids = np.zeros(n_rows, np.min_scalar_type(len(bitsets) - 1))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper_half = bitsets[: 1 << bit], bitsets[1 << bit :]
        bitsets[: len(upper_half)] |= upper_half
        bitset_ids += bitset_ids
        bitset_ids += np.unpackbits(np.bitwise_or.reduce(upper_half), count=n_rows)
    rows = np.flatnonzero(np.unpackbits(bitsets[0], count=n_rows).view(bool))
    return rows, _pick(bitset_ids, rows)


def _partition_rows(
    block: ClassBlock,
    row_mask: np.ndarray,
    splits: Iterable[NodeSplit],
    buffer: np.ndarray,
) -> np.ndarray:
    """Partition the rows in ``row_mask`` into bitsets. The last bitset in ``buffer`` is scratch space for sides with id -1."""
    root_bitset = np.packbits(row_mask)
    buffer = buffer[:, : len(root_bitset)]
    buffer[0], bitsets = root_bitset, list(buffer)
    for feature, threshold, left_id, right_id in splits:
        if left_id < 0:
            bitsets[right_id] &= block.above(feature, threshold)
        else:
            bitsets[left_id] ^= np.bitwise_and(
                bitsets[left_id], block.above(feature, threshold), out=bitsets[right_id]
            )
    return buffer[:-1]


@dataclass(frozen=True)
class RoutingTable:
    """Lookup arrays for routing rows through a tree.

    Below the top levels a row moves to node ``(steps[node] + bin) >> 32``, where ``bin`` is its bin for the feature
    ``tested[node]``. A bin above the threshold causes a carry that selects the right child, and a leaf maps to itself.
    """

    tested: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    steps: np.ndarray
    depth: int

    def _descend(
        self, columns: np.ndarray, node: int, levels: int
    ) -> np.ndarray | np.uint8:
        """Return the node each row reaches after descending ``levels`` levels from ``node``."""
        if not (levels and (left := self.left.item(node))):
            return np.uint8(node)
        left_nodes = self._descend(columns, left, levels - 1)
        right_nodes = self._descend(columns, left + 1, levels - 1)
        node_ids = (columns[self.tested.item(node)] > self.cut.item(node)).view(
            np.uint8
        )
        right_nodes ^= left_nodes
        node_ids *= right_nodes
        node_ids ^= left_nodes
        return node_ids

    def leaves(self, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf for each of ``rows``, which are indices into the binned feature ``columns``."""
        node = _pick(
            np.broadcast_to(self._descend(columns, 0, TOP_LEVELS), columns.shape[1]),
            rows,
        ).astype(np.intp)
        return self.leaves_below(columns, rows, node, TOP_LEVELS)

    def leaves_below(
        self, columns: np.ndarray, rows: np.ndarray, node: np.ndarray, level: int
    ) -> np.ndarray:
        """Like :meth:`leaves`, but resume from the ``node`` that each row has reached at depth ``level``."""
        bins = columns.ravel()
        offsets = self.tested * columns.shape[1]
        for _ in range(level, self.depth):
            indices = _pick(offsets, node)
            indices += rows
            node = _pick(self.steps, node)
            node += _pick(bins, indices)
            node >>= 32
        return node

    def forks(self, nodes: np.ndarray) -> tuple[list[NodeSplit], np.ndarray]:
        """Return the splits in the first ``BITSET_LEVELS`` levels that lead to the leaves ``nodes``, and each bitset's end node.

        Parents precede children. The root has bitset id 0, and a node's id passes to its first child that leads to ``nodes``.
        """
        on_path = np.zeros(len(self.left), bool)
        parents = np.flatnonzero(self.left)
        on_path[nodes] = True
        for _ in range(self.depth):
            on_path[parents] = (
                on_path[self.left[parents]] | on_path[self.left[parents] + 1]
            )
        splits, end_nodes = [], []

        def assign_bitset_id(node: int, level: int) -> int:
            if not on_path[node]:
                return -1
            bitset_id = len(end_nodes)
            left = self.left.item(node)
            if left and level < BITSET_LEVELS:
                left_id = assign_bitset_id(left, level + 1)
                right_id = assign_bitset_id(left + 1, level + 1)
                splits.append(
                    NodeSplit(
                        self.tested.item(node), self.cut.item(node), left_id, right_id
                    )
                )
            else:
                end_nodes.append(node)
            return bitset_id

        assign_bitset_id(0, 0)
        return splits[::-1], np.array(end_nodes, np.intp)


@dataclass(frozen=True)
class Frontier:
    """The ``nodes`` of a tree that may be split next, and the features sampled for each (``drawn``).

    A histogram has one row per class, and one column per combination of node, sampled feature and bin.
    """

    routes: RoutingTable
    nodes: np.ndarray
    drawn: np.ndarray
    n_bins: np.ndarray
    n_classes: int

    def _columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the histogram column offset and bin count of each sampled feature."""
        widths = self.n_bins[self.drawn].ravel()
        return widths.cumsum() - widths, widths

    def _arrivals(
        self, samples: Iterable[tuple[ClassBlock, np.ndarray]]
    ) -> Iterator[tuple[ClassBlock, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(block, rows, frontier positions, sample counts)`` in chunks, for sampled rows that reach the frontier."""
        (splits, end_nodes), position_by_node = self.routes.forks(self.nodes), np.full(
            len(self.routes.steps), -1
        )
        position_by_node[self.nodes] = np.arange(len(self.nodes))
        buffer = np.empty((len(end_nodes) + 1, ROWS_PER_BLOCK // 8), np.uint8)
        for block, sample_counts in samples:
            active_rows, bitset_ids = _decode_set_membership(
                _partition_rows(block, sample_counts > 0, splits, buffer),
                len(sample_counts),
            )
            for chunk in (
                slice(offset, offset + ROWS_PER_STEP)
                for offset in range(0, len(active_rows), ROWS_PER_STEP)
            ):
                rows = active_rows[chunk]
                chunk_bitset_ids = bitset_ids[chunk].astype(np.intp)
                if self.routes.depth <= BITSET_LEVELS:
                    positions = _pick(position_by_node[end_nodes], chunk_bitset_ids)
                else:
                    leaf_ids = self.routes.leaves_below(
                        block.columns,
                        rows,
                        _pick(end_nodes, chunk_bitset_ids),
                        BITSET_LEVELS,
                    )
                    in_frontier = np.flatnonzero(
                        (positions := _pick(position_by_node, leaf_ids)) >= 0
                    )
                    rows = _pick(rows, in_frontier)
                    positions = _pick(positions, in_frontier)
                yield block, rows, positions, _pick(sample_counts, rows)

    def histogram(self, samples: Iterable[tuple[ClassBlock, np.ndarray]]) -> np.ndarray:
        """Build the flattened histogram from blocks, each paired with its rows' bootstrap sample counts."""
        sampled_features = self.drawn.T.astype(np.intp, order="C")
        bin_bits = int(self.n_bins.max() - 1).bit_length()
        # Pad all features to the same width, so a row's frontier position gives one offset for all its sampled features.
        counts = np.zeros(
            (self.n_classes, len(sampled_features), len(self.nodes) << bin_bits),
            np.int32,
        )
        for block, rows, positions, sample_counts in self._arrivals(samples):
            bins = block.columns.ravel()
            node_offsets = positions << bin_bits
            weights = sample_counts.astype(counts.dtype)
            for feature_offsets, bin_counts in zip(
                sampled_features * block.columns.shape[1], counts[block.label]
            ):
                indices = _pick(feature_offsets, positions)
                indices += rows
                np.add.at(
                    bin_counts,
                    np.add(node_offsets, _pick(bins, indices), out=indices),
                    weights,
                )
        by_node = (
            counts.reshape(self.n_classes, len(sampled_features), -1, 1 << bin_bits)
            .swapaxes(1, 2)
            .reshape(self.n_classes, -1)
        )
        return by_node.compress(
            (np.arange(1 << bin_bits) < self.n_bins[self.drawn, None]).ravel(), axis=1
        ).ravel()

    def best_splits(self, histogram: np.ndarray, min_child_rows: int) -> np.ndarray:
        """Return each node's best split as a row: feature, last bin on the left, and left and right class counts.

        The feature is -1 if no split lowers the Gini impurity while leaving at least ``min_child_rows`` in each child.
        """
        starts, widths = self._columns()
        counts = histogram.reshape(self.n_classes, -1)
        prefix_sums = np.pad(counts.cumsum(axis=1), ((0, 0), (1, 0)))
        is_candidate = counts.any(axis=0)
        is_candidate[starts] = True
        candidates = np.flatnonzero(is_candidate)
        slots = np.repeat(np.arange(len(widths)), widths)[candidates]
        start_sums, split_sums, end_sums = (
            prefix_sums.take(idx, axis=1)
            for idx in (starts[slots], candidates + 1, (starts + widths)[slots])
        )
        left = split_sums - start_sums
        right = end_sums - split_sums
        is_valid = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= min_child_rows
        gains = np.zeros(len(candidates))
        gains[is_valid] = _gini_gain(
            left.compress(is_valid, axis=1), right.compress(is_valid, axis=1)
        )
        node_starts = np.searchsorted(candidates, starts[:: self.drawn.shape[1]])
        max_gain_indices = np.flatnonzero(
            gains
            == np.maximum.reduceat(gains, node_starts)[slots // self.drawn.shape[1]]
        )
        best = max_gain_indices[np.searchsorted(max_gain_indices, node_starts)]
        feature = np.where(gains[best] > MIN_GAIN, self.drawn.ravel()[slots[best]], -1)
        return np.vstack(
            [
                feature,
                candidates[best] - starts[slots[best]],
                left[:, best],
                right[:, best],
            ]
        ).T


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as arrays in breadth-first order, with one column of class ``counts`` per node.

    ``left`` is the left child's index, or 0 for a leaf; the right child is ``left + 1``. ``cut`` is the last bin that goes left.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray
    depth: int

    @classmethod
    def root(cls, n_classes: int) -> Self:
        return cls(*np.zeros((3, 1), np.int32), np.zeros((n_classes, 1), np.int64), 0)

    def routes(self) -> RoutingTable:
        split_steps = ((self.left.astype(np.int64) + 1) << 32) - 1 - self.cut
        steps = np.where(self.left > 0, split_steps, np.arange(len(self.left)) << 32)
        return RoutingTable(
            self.feature.astype(np.intp), self.cut, self.left, steps, self.depth
        )

    def frontier(
        self,
        nodes: np.ndarray,
        n_bins: np.ndarray,
        n_sampled: int,
        rng: np.random.Generator,
    ) -> Frontier:
        """Build a frontier, sampling ``n_sampled`` features without replacement for each node."""
        shuffled_features = rng.permuted(
            np.tile(np.arange(len(n_bins), dtype=np.int32), (len(nodes), 1)), axis=1
        )
        return Frontier(
            self.routes(),
            nodes,
            shuffled_features[:, :n_sampled],
            n_bins,
            len(self.counts),
        )

    def deepened(
        self, nodes: np.ndarray, splits: np.ndarray, min_child_rows: int
    ) -> tuple[Self, np.ndarray]:
        """Apply :meth:`Frontier.best_splits` output; return the new tree and the new nodes that are impure and large enough to split."""
        splits = splits.reshape(len(nodes), -1)
        split_counts = splits[:, 2:].reshape(len(nodes), 2, -1)
        has_split = splits[:, 0] >= 0
        first_child = len(self.left)
        parents = nodes[has_split]
        child_counts = split_counts[has_split].reshape(-1, len(self.counts)).T
        feature, threshold, left = np.pad(
            [self.feature, self.cut, self.left], ((0, 0), (0, 2 * len(parents)))
        )
        feature[parents], threshold[parents] = splits[has_split, :2].T
        left[parents] = first_child + 2 * np.arange(len(parents))
        counts = np.hstack([self.counts, child_counts])
        counts[:, nodes] = split_counts.sum(axis=1).T
        is_splittable = (np.count_nonzero(child_counts, axis=0) > 1) & (
            child_counts.sum(axis=0) >= 2 * min_child_rows
        )
        return type(self)(
            feature, threshold, left, counts, self.depth + 1
        ), first_child + np.flatnonzero(is_splittable)

    def pruned(self) -> Self:
        """Return a copy that merges sibling leaves predicting the same class, as MLlib does."""
        left = self.left.copy()
        prediction = self.counts.argmax(axis=0)
        for _ in range(self.depth):
            parents = np.flatnonzero(left)
            left_child = left[parents]
            right_child = left[parents] + 1
            left[
                parents[
                    (left[left_child] == 0)
                    & (left[right_child] == 0)
                    & (prediction[left_child] == prediction[right_child])
                ]
            ] = 0
        reachable = np.sort(np.concatenate([[0], left[left > 0], left[left > 0] + 1]))
        left = np.searchsorted(reachable, left[reachable]).astype(np.int32)
        return type(self)(
            self.feature[reachable],
            self.cut[reachable],
            left,
            self.counts[:, reachable],
            self.depth,
        )

    def shares(self) -> np.ndarray:
        """Return the class probabilities, with one row per node."""
        return (self.counts / np.maximum(self.counts.sum(axis=0), 1)).T.copy()

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's fraction of the tree's total decrease in Gini impurity."""
        parents = np.flatnonzero(self.left)
        left = self.counts[:, self.left[parents]]
        right = self.counts[:, self.left[parents] + 1]
        gains = np.bincount(
            self.feature[parents],
            _gini_gain(left, right) * (left + right).sum(axis=0),
            n_features,
        )
        return gains / (gains.sum() or 1)
