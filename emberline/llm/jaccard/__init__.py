"""Exact Jaccard similarity self-join on word shingles, producing similar pairs and near-duplicate groups.

``shingles`` computes corpus-wide token frequencies, ``signatures`` indexes each set's prefix, and ``verification``
compares the candidates. Nothing is capped or sampled. Comparisons are skipped only for exact duplicates, which are
replaced by one representative, and, when grouping, for sets already known to be in the same connected component.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from emberline.llm.columnar import to_python_list, text_cuts
from emberline.llm.frames import stage, with_group_aggregates
from emberline.llm.jaccard.shingles import profile_shingle_sets, build_candidate_sets
from emberline.llm.jaccard.signatures import SimilarityConfig
from emberline.llm.jaccard.verification import (
    Tile,
    assign_chained_tiles,
    filter_candidate_signatures,
    assign_remaining_tiles,
    verify_candidates,
)
from emberline.operators.components import connected_components
from emberline.operators.joins import lookup_join


class _CandidateTables(NamedTuple):
    """Staged intermediate tables used to compute both pairs and groups."""

    measured: DataFrame
    copies: DataFrame
    sets: DataFrame
    signatures: DataFrame


def _link_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return links ``(a, b)`` from the representative (smallest id) of identical sets to each of its duplicates."""
    min_ids = with_group_aggregates(
        profiles.filter("size > 0").select("id", "digest"),
        ["digest"],
        "id",
        a=(F.min, "id"),
    )
    return stage(min_ids.filter("a < id").select("a", col("id").alias("b")))


def _select_representatives(texts: DataFrame, duplicate_links: DataFrame) -> DataFrame:
    joined = lookup_join(
        texts, duplicate_links.toDF("original", "doc_id"), ["doc_id"], "left"
    )
    return joined.filter("original IS NULL").drop("original")


def _compute_signatures(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in text_cuts(batch["tokens"])
        ):
            tokens = (
                np.frombuffer(packed, np.int64)
                for packed in to_python_list(chunk["tokens"])
            )
            frequencies = (
                np.frombuffer(packed, np.int32)
                for packed in to_python_list(chunk["frequencies"])
            )
            signatures, bounds = zip(
                *map(
                    similarity.signatures,
                    chunk["size"].to_pylist(),
                    tokens,
                    frequencies,
                )
            )
            counts = [len(doc_signatures) for doc_signatures in signatures]
            doc_cols = {
                name: np.repeat(chunk[name].to_numpy().astype(np.int64), counts)
                for name in ("id", "size")
            }
            yield pa.record_batch(
                doc_cols
                | {
                    "signature": np.concatenate(signatures),
                    "reach": np.concatenate(bounds),
                }
            )

    return stage(
        sets.mapInArrow(
            generate_signatures,
            "id bigint, size bigint, signature bigint, reach bigint",
        )
    )


def _candidates(docs: DataFrame, similarity: SimilarityConfig) -> _CandidateTables:
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).filter("doc_id IS NOT NULL")
    profiles = profile_shingle_sets(texts, similarity.width)
    duplicate_links = _link_exact_duplicates(profiles)
    sets = build_candidate_sets(
        _select_representatives(texts, duplicate_links), profiles, similarity
    )
    signatures = _compute_signatures(sets, similarity).withColumn(
        "component", col("id")
    )
    return _CandidateTables(
        profiles,
        duplicate_links,
        sets,
        filter_candidate_signatures(signatures, similarity),
    )


def _with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Set each row's ``component`` from ``labels``. An id without links forms a singleton component."""
    labelled = df.drop("component").join(labels.toDF("id", "component"), "id", "left")
    return labelled.withColumn("component", coalesce("component", "id"))


def _components(
    candidates: _CandidateTables, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for every set with at least one link."""

    def find_links(tiles: DataFrame) -> DataFrame:
        return verify_candidates(
            tiles, candidates.sets, similarity, Tile.spanning_links
        ).select("a", "b")

    assignments = assign_chained_tiles(candidates.signatures)
    links = candidates.copies.union(find_links(assignments))
    labels = stage(connected_components(links))

    oversized = assignments.filter("crowded").select("family", "id")
    if oversized.isEmpty():
        return labels
    relabelled = candidates.signatures.drop("component").join(
        _with_components(oversized, labels), ["family", "id"]
    )
    unresolved = filter_candidate_signatures(
        stage(relabelled.drop("family")), similarity
    )
    if (
        unresolved.isEmpty()
        or (new_links := find_links(assign_remaining_tiles(unresolved))).isEmpty()
    ):
        return labels
    return stage(connected_components(links.union(new_links)))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for each row of ``docs(doc_id, text)``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains the distinct shingles of its
    full text, or its whole word sequence if it is shorter than one shingle. Documents are linked when their
    similarity is at or above the threshold, and ``component_id`` is the smallest id in the connected component.

    A null or blank text has an empty set and no links. ``doc_id`` is an integer that identifies a text: duplicate
    rows count once and each receives the same result. Rows with a null id are excluded. Other columns are ignored.
    """
    candidates = _candidates(docs, similarity)
    labels = _components(candidates, similarity)
    groups = with_group_aggregates(
        labels, ["component"], "node", smallest=(F.min, "node"), members=(F.sum, lit(1))
    )
    return candidates.measured.join(groups, col("id") == col("node"), "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("smallest", "id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``(a, b, n_shared, n_either)`` and the exact duplicates ``(doc_id, representative)``.

    Documents with identical sets are represented by their smallest id, and only that id appears in pairs. Tokenisation
    and edge cases follow :func:`find_near_duplicate_groups`. The number of pairs is quadratic in the size of a
    near-duplicate group, so groups are far cheaper for deduplication.
    """
    candidates = _candidates(docs, similarity)
    pairs = verify_candidates(
        assign_remaining_tiles(candidates.signatures),
        candidates.sets,
        similarity,
        Tile.all_links,
    )
    return (
        pairs.distinct(),
        candidates.copies.selectExpr("b AS doc_id", "a AS representative").distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Rows with a null id cannot be compared and are all kept.
    """
    representatives = (
        find_near_duplicate_groups(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = docs.join(representatives, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.filter(isnull("doc_id")).unionByName(deduplicated)
