"""Prefix filtering with token-combination signatures (Wang, Xiao, Qin, Wang, Zhang and Ishikawa 2016).

Tokens are ordered rarest first and assigned to classes by frequency. A rare token is a signature by itself. Tokens of
class k are too frequent for that, so each signature combines k of them, and the prefix is extended to compensate:
given n combinable prefix tokens, a set containing none of their combinations lacks at least n - k + 1 of them. The
prefix ends once these guaranteed mismatches exceed what the threshold allows, so two similar sets always share a
signature.

To keep the number of combinations proportional to the set size, each class is hash-partitioned and tokens are
combined only within a partition. The number of partitions is derived from the size of the smaller set of a pair.
"""

from dataclasses import dataclass

import numpy as np

from emberline.llm.columnar import mix64, concat_ranges, find_run_boundaries


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard join settings: sets of ``width``-word shingles are linked if their similarity is at least ``percent``.

    ``class_limits`` are the maximum document frequencies of tokens indexed individually, in pairs, and so on.
    They affect only the cost of the join, never its result.
    """

    width: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (32, 32_768)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Expected a width of at least 1 and a percentage from 1 to 100."
            )

    def least_overlap(self, size):
        """Return the minimum number of tokens that a set of this size must share with any similar set."""
        return (size * self.percent + 99) // 100

    def links(self, overlap, size, other_size):
        """Check whether this overlap and these sizes meet the threshold. Accepts 64-bit scalars, arrays or columns."""
        return overlap * 100 >= (size + other_size - overlap) * self.percent

    def parts(self, size: int) -> int:
        """Return the number of hash partitions per token class for a set of this size.

        It is a power of two small enough for the prefix to fit in the set, despite the tokens spent on incomplete
        combinations. It is 0 if the set is too small for that overhead, and all tokens are then indexed individually.
        """
        overhead_per_part = sum(range(len(self.class_limits) + 1))
        return (
            2
            ** (
                self.least_overlap(size) // (2 * max(overhead_per_part, 1))
            ).bit_length()
            // 2
        )

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and the ``reach`` of each, given its shared tokens in order.

        The reach is an upper bound on the overlap with any set that shares no earlier signature with this one.
        """
        classes = np.searchsorted(self.class_limits, frequencies) + 1
        max_misses = len(tokens) - self.least_overlap(size)
        if (classes[: max_misses + 1] == 1).all() or max_misses < 0:
            signatures = tokens[: max(max_misses + 1, 0)]
            misses = np.arange(max_misses + 1)
        else:
            min_parts = self.parts(self.least_overlap(size))
            max_parts = self.parts(size)
            part_counts = [
                2**power // 2
                for power in range(min_parts.bit_length(), max_parts.bit_length() + 1)
            ]
            signatures, misses = np.hstack(
                [
                    _prefix_signatures(tokens, classes, n, max_misses)
                    for n in part_counts
                ]
            )
        return signatures, len(tokens) - misses


def _prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, num_parts: int, max_misses: int
) -> np.ndarray:
    """Return two rows: the extended prefix's signatures, and the guaranteed mismatches before each one's last token."""
    if not num_parts:
        return np.stack([tokens[: max_misses + 1], np.arange(max_misses + 1)])
    groups = classes * num_parts + (tokens >> 32) % num_parts
    order = np.argsort(groups, kind="stable")
    rank_in_group = concat_ranges(0, np.diff(find_run_boundaries(groups[order])))
    tokens, classes = tokens[order], classes[order]
    ends_signature = np.zeros(len(tokens), bool)
    ends_signature[order] = rank_in_group >= classes - 1
    misses = (np.cumsum(ends_signature) - ends_signature)[order]

    results = []
    for k in np.unique(classes):
        last_idx = token_idx = np.flatnonzero((classes == k) & (misses <= max_misses))
        signatures = tokens[last_idx]
        for _ in range(k - 1):
            num_choices = rank_in_group[token_idx]
            last_idx = np.repeat(last_idx, num_choices)
            token_idx = concat_ranges(token_idx - num_choices, num_choices)
            signatures = (
                np.repeat(mix64(signatures).view(np.int64), num_choices)
                + tokens[token_idx]
            )
        results.append(np.stack([signatures, misses[last_idx]]))
    return np.hstack(results)
