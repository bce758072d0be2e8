"""Build each document's word shingle set, keeping only shingles shared with other documents, ordered rarest first.

A token is the 64-bit hash of a shingle. There is roughly one per word in the corpus, so tokens are packed for the
shuffle: each row holds all the tokens that one chunk of texts sends to one bucket.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, pmod

from emberline.llm.columnar import (
    to_binary_array,
    get_bytes_and_offsets,
    flat_map_texts,
    to_list_array,
    mix64,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
    find_run_boundaries,
)
from emberline.llm.frames import get_shuffle_partitions, stage
from emberline.llm.jaccard.signatures import SimilarityConfig

TOKENS_PER_BUCKET = 2**20
MIN_TOKENS_PER_TASK = 2**15
# Minimum document count for a token to be pre-counted in a chunk, and minimum total of those counts to be a hot key.
HOT_IN_SLICE, HOT_FROM = 4, 2_048
MAX_HOT_TOKENS = 500_000

SETS_SCHEMA = "id bigint, size int, tokens binary, frequencies binary"


def shingle_tokens(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens of each text, concatenated, and the token count per text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = to_python_list(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    doc_idx = pc.list_parent_indices(words).to_numpy()
    if b"" in vocabulary:
        non_empty = codes != vocabulary.index(b"")
        codes = codes[non_empty]
        doc_idx = doc_idx[non_empty]

    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    padded = np.zeros(len(codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(codes)) + doc_idx * width] = hashes[codes]
    rolling_hash = padded[:-width]
    for shift in range(1, width):
        rolling_hash = mix64(rolling_hash) + padded[shift : shift - width]
    lengths = np.bincount(doc_idx, minlength=len(texts))
    counts = np.maximum(lengths - width + 1, lengths > 0)
    tokens = rolling_hash[
        concat_ranges(lengths_to_offsets(lengths + width)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)

    for doc_tokens in np.split(tokens, offsets[1:-1]):
        doc_tokens.sort()
    is_dup = np.zeros(len(tokens) + 1, bool)
    is_dup[1:-1] = tokens[1:] == tokens[:-1]
    is_dup[offsets] = False
    return tokens[~is_dup[:-1]].view(np.int64), counts - np.diff(
        np.searchsorted(np.flatnonzero(is_dup), offsets)
    )


def _pack_buckets(
    buckets: np.ndarray, ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with that bucket's values from each column packed as raw bytes.

    Ids are delta-encoded, split into byte planes and compressed, so sorted ids take only a few bits each.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets, ids = find_run_boundaries(buckets := buckets[order]), ids[order]
    deltas = np.diff(ids, prepend=0)
    deltas[offsets[:-1]] = ids[offsets[:-1]]
    planes = deltas.view(np.uint8).reshape(-1, 8).T.copy()
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "ids": pa.array(
                [
                    compress(planes[:, start:end].tobytes())
                    for start, end in pairwise(offsets)
                ],
                pa.binary(),
            ),
            **{
                name: to_binary_array(values[order], offsets)
                for name, values in columns.items()
            },
        }
    )


def _unpack_column(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return get_bytes_and_offsets(table[name].combine_chunks())[0].view(kind)


def _unpack_ids(table: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(packed), np.uint8).reshape(8, -1)
        for packed in table["ids"].to_pylist()
    )
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *(deltas.T.copy().view(np.int64).cumsum() for deltas in planes),
        ]
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return mix64(ids).view(np.int64)


def _search_sorted(
    sorted_tokens: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``tokens`` found in ``sorted_tokens``, and their positions in it."""
    positions = np.searchsorted(sorted_tokens, tokens)
    found = (
        np.flatnonzero(sorted_tokens.take(positions, mode="clip") == tokens)
        if len(sorted_tokens)
        else positions[:0]
    )
    return found, positions[found]


def profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each set's ``size`` and ``digest``. The first row of a chunk also holds its frequent-token counts."""

    def profile_chunk(ids: pa.Array, chunk_texts: pa.Array) -> Iterator[pa.RecordBatch]:
        tokens, sizes = shingle_tokens(chunk_texts, width)
        digests = [
            xxhash.xxh3_128_digest(doc_tokens)
            for doc_tokens in np.split(tokens, lengths_to_offsets(sizes)[1:-1])
        ]
        tokens.sort()
        offsets = find_run_boundaries(tokens)
        frequent = np.flatnonzero(np.diff(offsets) >= HOT_IN_SLICE)
        counts = pa.StructArray.from_arrays(
            [tokens[offsets[frequent]], np.diff(offsets)[frequent]], ["token", "tally"]
        )
        yield pa.record_batch(
            {
                "id": ids,
                "scatter": _hash_ids(ids.to_numpy()),
                "size": sizes,
                "digest": digests,
                "tallies": to_list_array(
                    counts, np.r_[0, np.full(len(ids), len(frequent))]
                ),
            }
        )

    schema = "id bigint, scatter bigint, size bigint, digest binary, tallies array<struct<token:bigint, tally:bigint>>"
    return stage(flat_map_texts(texts, profile_chunk, schema))


def _find_hot_tokens(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted tokens that would skew a bucket, and their counts. Any beyond the cap are counted normally."""
    counts = (
        profiles.select(inline("tallies"))
        .groupBy("token")
        .agg(F.sum("tally").alias("tally"))
    )
    hot_tokens = (
        counts.filter(col("tally") >= HOT_FROM)
        .orderBy(desc("tally"), "token")
        .limit(MAX_HOT_TOKENS)
    )
    table = hot_tokens.toArrow().sort_by("token")
    return table["token"].to_numpy(), table["tally"].to_numpy()


def build_candidate_sets(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents with enough shared tokens to reach the threshold, with those tokens and their frequencies.

    Tokens are bucketed by value to compute document frequencies, and those that occur more than once are regrouped
    by document. To avoid skew, a hot token is bucketed by document instead and uses its pre-computed count as its
    frequency. This is safe because any token order gives the same links, as long as all documents use the same one.
    """
    total_tokens = profiles.agg(F.sum("size")).first()[0] or 0
    num_tasks = min(
        math.ceil(total_tokens / MIN_TOKENS_PER_TASK) or 1,
        get_shuffle_partitions(texts),
    )
    num_buckets = num_tasks * max(
        math.ceil(total_tokens / TOKENS_PER_BUCKET / num_tasks), 1
    )
    hot_tokens, hot_counts = _find_hot_tokens(profiles)

    def emit_postings(ids: pa.Array, chunk_texts: pa.Array) -> Iterator[pa.RecordBatch]:
        tokens, sizes = shingle_tokens(chunk_texts, similarity.width)
        doc_ids = np.repeat(ids.to_numpy(), sizes)
        bucket_keys = tokens.copy()
        hot_idx, _ = _search_sorted(hot_tokens, tokens)
        bucket_keys[hot_idx] = _hash_ids(doc_ids[hot_idx])
        yield _pack_buckets(bucket_keys % num_buckets, doc_ids, tokens=tokens)

    def count_tokens(postings: pa.Table) -> pa.Table:
        tokens = _unpack_column(postings, "tokens")
        ids = _unpack_ids(postings)
        distinct, inverse, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        hot_idx, positions = _search_sorted(hot_tokens, distinct)
        counts[hot_idx] = hot_counts[positions]
        frequencies = np.minimum(counts, 2**31 - 1).astype(np.int32)[inverse]
        shared = np.flatnonzero(frequencies > 1)
        shared = shared[np.argsort(ids[shared], kind="stable")]
        buckets = _hash_ids(ids[shared]) % num_buckets
        return pa.table(
            _pack_buckets(
                buckets,
                ids[shared],
                tokens=tokens[shared],
                frequencies=frequencies[shared],
            )
        )

    def assemble_sets(documents: pa.Table, postings: pa.Table) -> pa.Table:
        documents = documents.group_by("id").aggregate([("size", "max")]).sort_by("id")
        ids = documents["id"].to_numpy()
        sizes = documents["size_max"].to_numpy()
        tokens = _unpack_column(postings, "tokens")
        frequencies = _unpack_column(postings, "frequencies", np.int32)
        doc_idx = np.searchsorted(ids, _unpack_ids(postings))
        is_candidate = np.bincount(
            doc_idx, minlength=len(ids)
        ) >= similarity.least_overlap(sizes)
        order = np.flatnonzero(is_candidate[doc_idx])
        order = order[
            np.lexsort((tokens[order], doc_idx[order] << 32 | frequencies[order]))
        ]
        # Deduplicate postings, since a duplicate input row emits each of its tokens again.
        order = order[find_run_boundaries(tokens[order] ^ doc_idx[order])[:-1]]
        offsets = find_run_boundaries(doc_idx[order])
        candidate_idx = doc_idx[order[offsets[:-1]]]
        return pa.table(
            {
                "id": ids[candidate_idx],
                "size": np.maximum(sizes[candidate_idx], np.diff(offsets)).astype(
                    np.int32
                ),
                "tokens": to_binary_array(tokens[order], offsets),
                "frequencies": to_binary_array(frequencies[order], offsets),
            }
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_tasks, "bucket").groupBy("bucket")

    schema = "bucket int, ids binary, tokens binary"
    counted = group_by_bucket(
        flat_map_texts(texts, emit_postings, schema)
    ).applyInArrow(count_tokens, f"{schema}, frequencies binary")
    doc_bucket = pmod("scatter", lit(num_buckets)).cast("int").alias("bucket")
    sizes = profiles.filter("size > 0").select(doc_bucket, "id", "size")
    return stage(
        group_by_bucket(sizes)
        .cogroup(group_by_bucket(counted))
        .applyInArrow(assemble_sets, SETS_SCHEMA)
    )
