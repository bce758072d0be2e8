"""Exact verification of candidate sets in bounded-size tiles, without materialising candidate pairs.

Sets that share a signature are assigned to one *family*, a blocking key given by the first set with that signature.
Every possible link therefore lies within a family, and a set is shuffled once per family rather than once per shared
signature. Within a tile, a flood fill compares each set only with those it is not yet connected to, so a group of
near-duplicates costs about one comparison per member.
"""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from emberline.llm.columnar import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_run_boundaries,
    rebatch_by_key,
)
from emberline.llm.frames import stage, with_group_aggregates
from emberline.llm.jaccard.signatures import SimilarityConfig
from emberline.operators.joins import lookup_join

# A set's weight is its size plus a constant, which bounds both the tokens and the members per block.
BLOCK_WEIGHT = 2**19
MEMBER_WEIGHT = 2**10
LINKS_PER_BATCH = 2**16

# Two row indices within a tile and the number of tokens they share.
Link = tuple[int, int, int]


def filter_candidate_signatures(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the rows ``(id, size, component, signature, reach)`` that could yield a new link, and add their ``family``.

    The smaller set of a pair needs an overlap bound (``reach``) high enough to match a set of its own size, and the
    larger one needs enough to match the smallest such set. Signatures confined to a single component are pruned.
    """
    size, reach = col("size"), col("reach")
    may_be_smaller = similarity.links(reach, size, size)
    aggregated = with_group_aggregates(
        signatures,
        ["signature"],
        "id",
        lowest=(F.min, "component"),
        highest=(F.max, "component"),
        family=(F.min, when(may_be_smaller, col("id"))),
        smallest=(F.min, when(may_be_smaller, size)),
    )
    is_candidate = (col("lowest") < col("highest")) & similarity.links(
        reach, size, col("smallest")
    )
    return stage(aggregated.filter(is_candidate).select(*signatures.columns, "family"))


def _get_family_members(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        "family", "id", "component", (col("size") + MEMBER_WEIGHT).alias("weight")
    ).distinct()


def _count_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def assign_chained_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each family member its ``tiles`` for a linear-cost first pass.

    A single-block family is one tile and is fully resolved by this pass. A larger one is flagged ``crowded``: each
    of its blocks is compared only with the next, which is enough to connect a group of near-duplicates.
    """
    members = with_group_aggregates(
        _get_family_members(candidates), ["family"], "id", total=(F.sum, "weight")
    )
    n_blocks = _count_blocks(col("total"))
    block = pmod(xxhash64("family", "id"), n_blocks)
    tiles = array(
        *(
            xxhash64("family", greatest(lit(0), least(i, n_blocks - 2)))
            for i in (block - 1, block)
        )
    )
    columns = (
        "family",
        "id",
        "component",
        array_distinct(tiles).alias("tiles"),
        (n_blocks > 1).alias("crowded"),
    )
    return stage(members.filter("total > weight").select(*columns))


def assign_remaining_tiles(candidates: DataFrame) -> DataFrame:
    """Assign ``tiles`` that cover all pairs in a family, except pairs within its largest component (the ``core``)."""
    members = _get_family_members(candidates)
    weights = members.groupBy("family", "component").agg(
        F.sum("weight").alias("weight")
    )
    families = weights.groupBy("family").agg(
        F.max(struct("weight", "component")).component.alias("core"),
        _count_blocks(F.max("weight")).alias("core_blocks"),
        _count_blocks(F.sum("weight") - F.max("weight")).alias("loose_blocks"),
    )
    in_core = expr("component = core")
    non_core_blocks = col("loose_blocks")
    id_hash = xxhash64("family", "id")
    block = when(in_core, non_core_blocks + pmod(id_hash, "core_blocks")).otherwise(
        pmod(id_hash, non_core_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(in_core, non_core_blocks).otherwise(non_core_blocks + col("core_blocks"))
        - 1,
    )
    tiles = transform(
        other_blocks,
        lambda other: xxhash64("family", least(block, other), greatest(block, other)),
    )
    joined = lookup_join(members, families.filter("loose_blocks > 0"), ["family"])
    return joined.select("id", "component", tiles.alias("tiles"))


class Tile:
    """Compares the sets in one tile, tracking those still to be compared in ``_waiting``."""

    def __init__(self, batch: pa.RecordBatch, similarity: SimilarityConfig):
        data, offsets = get_bytes_and_offsets(batch["tokens"])
        distinct, self._codes = np.unique(data.view(np.int64), return_inverse=True)
        self._own_codes = np.split(self._codes, offsets[1:-1] // 8)
        self._lengths = np.diff(offsets) // 8
        self._marked = np.zeros(len(distinct), bool)
        self._sizes = batch["size"].to_numpy().astype(np.int64)
        self._components = batch["component"].to_numpy()
        self._similarity = similarity
        self._waiting = np.arange(len(batch))

    def spanning_links(self) -> Iterator[Link]:
        """Yield links that form a spanning forest over the known components."""
        frontier: list[int] = []
        while len(self._waiting):
            if frontier:
                link_by_component = {
                    self._components[link[1]]: link
                    for link in self._links_of(frontier.pop())
                }
                yield from link_by_component.values()
                new_components = list(link_by_component)
            else:
                new_components = [self._components[self._waiting[0]]]
            if new_components:
                frontier += self._release(
                    np.isin(self._components[self._waiting], new_components)
                )

    def all_links(self) -> Iterator[Link]:
        """Yield every link exactly once."""
        while len(self._waiting) > 1:
            yield from self._links_of(*self._release(self._waiting == self._waiting[0]))

    def _links_of(self, member: int) -> list[Link]:
        self._marked[self._own_codes[member]] = True
        starts = lengths_to_offsets(self._lengths[self._waiting])[:-1]
        overlaps = np.add.reduceat(self._marked[self._codes], starts, dtype=np.int64)
        self._marked[self._own_codes[member]] = False
        is_match = self._similarity.links(
            overlaps, self._sizes[member], self._sizes[self._waiting]
        )
        return [
            (member, other, overlap)
            for other, overlap in zip(self._waiting[is_match], overlaps[is_match])
        ]

    def _release(self, mask: np.ndarray) -> list[int]:
        removed = self._waiting[mask].tolist()
        self._codes = self._codes[np.repeat(~mask, self._lengths[self._waiting])]
        self._waiting = self._waiting[~mask]
        return removed


def verify_candidates(
    assignments: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    link_fn: Callable[[Tile], Iterator[Link]],
) -> DataFrame:
    """Run ``link_fn`` on each tile of ``assignments(id, component, tiles)``, giving ``(a, b, n_shared, n_either)``."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            ids = batch["id"].to_numpy()
            sizes = batch["size"].to_numpy()
            tiles = pairwise(find_run_boundaries(batch["tile"].to_numpy()))
            links = (
                (lo + a, lo + b, n)
                for lo, hi in tiles
                for a, b, n in link_fn(Tile(batch[lo:hi], similarity))
            )
            while chunk := list(islice(links, LINKS_PER_BATCH)):
                a, b, shared = np.array(chunk).T
                pair = np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])
                yield pa.record_batch(
                    [*pair, shared, sizes[a] - shared + sizes[b]],
                    ["a", "b", "n_shared", "n_either"],
                )

    assigned_sets = lookup_join(
        sets.drop("frequencies"), assignments.select("id", "component", "tiles"), ["id"]
    )
    exploded = assigned_sets.select(
        "id", "size", "component", "tokens", explode("tiles").alias("tile")
    )
    partitioned = exploded.repartition("tile").sortWithinPartitions("tile", "id")
    return stage(
        partitioned.mapInArrow(
            verify_tiles, "a bigint, b bigint, n_shared bigint, n_either bigint"
        )
    )
