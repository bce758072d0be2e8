"""Exact substring deduplication, using a suffix order built from a prefix-free parse.

A substring is a duplicate if it equals a neighbour in suffix order. Equal substrings have the same first trigger, so
the suffix order splits into independent buckets, one per trigger, and only potential duplicates are sorted:

1. Count triggers. The substrings of a trigger that occurs once are unique.
2. Count the remaining occurrences by context. The substrings of a context that occurs more than once are duplicates.
3. Sort the distinct contexts of each bucket in corpus order to resolve the remaining substrings.

Each step outputs what is *unique*. A unique value has exactly one location, which the aggregation can carry along,
so duplicates are only ever counted. This avoids a skewed join back to passages that millions of documents share.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    substring,
    unhex,
)

from emberline.llm.columnar import (
    to_binary_array,
    slice_by_weight,
    get_bytes_and_offsets,
    flat_map_texts,
    lengths_to_offsets,
    to_python_list,
    find_run_boundaries,
    text_cuts,
    rebatch_by_key,
)
from emberline.llm.frames import stage
from emberline.llm.prefix_free import PrefixFreeParser, extract_substrings
from emberline.operators.joins import lookup_join

# Limits on the total substring bytes that one task sorts at once, and on the bytes that a single bucket may add.
SORTED_BYTES = 16 * 2**20
BUCKET_BYTES = 48 * 2**20
CONTEXTS_PER_BATCH = 2**14

_RUNS_SCHEMA = "doc_id bigint, first int, stop int"


def _build_runs_batch(
    ids: pa.Array,
    first: np.ndarray,
    stop: np.ndarray,
    **extra_cols: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": ids,
            "first": first.astype(np.int32),
            "stop": stop.astype(np.int32),
            **extra_cols,
        }
    )


def _count_with_location(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum ``copies`` by key. Where the sum is 1, the location columns identify the single occurrence."""
    location_aggs = (F.min(name).alias(name) for name in ("doc_id", "first", "stop"))
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _filter_unique(df: DataFrame, *keys: str | Column) -> DataFrame:
    return (
        _count_with_location(df, *keys)
        .filter("copies = 1")
        .select("doc_id", "first", "stop")
    )


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Merge each document's adjacent runs of start offsets and return their boundaries as one sorted array."""
    boundary_aggs = (collect_list(name).alias(name) for name in ("first", "stop"))
    grouped_df = runs.repartition("doc_id").groupBy("doc_id").agg(*boundary_aggs)
    boundaries = sort_array(
        concat(array_except("first", "stop"), array_except("stop", "first"))
    )
    return grouped_df.select("doc_id", boundaries.alias("edges"))


def _with_run_boundaries(texts_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    return texts_df.join(boundaries_df, "doc_id", "left").withColumn(
        "edges", coalesce("edges", array())
    )


def _find_unique_by_trigger(texts_df: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Step 1: find the runs whose trigger occurs once. Fingerprint collisions are safe: they fall through to step 2."""

    def extract_triggers(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        data, offsets = get_bytes_and_offsets(texts)
        parse = parser.parse(data, offsets)
        doc_offsets = offsets[parse.text]
        bucket = parser.fingerprints(data, parse.trigger)
        yield _build_runs_batch(
            ids.take(parse.text),
            parse.first - doc_offsets,
            parse.stop - doc_offsets,
            bucket=bucket,
        )

    triggers_df = flat_map_texts(
        texts_df, extract_triggers, f"{_RUNS_SCHEMA}, bucket bigint"
    )
    return _filter_unique(triggers_df.withColumn("copies", lit(1)), "bucket")


def _deduplicate_contexts(texts_df: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Step 2: deduplicate and count the unresolved contexts. ``edges`` holds the unique run boundaries from step 1."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_cuts(batch["text"])
        ):
            data, offsets = get_bytes_and_offsets(docs["text"])
            boundaries = docs["edges"].flatten().to_numpy() + np.repeat(
                offsets[:-1], docs["edges"].value_lengths()
            )
            full_parse = parser.parse(data, offsets)
            unresolved = full_parse.take(
                np.searchsorted(boundaries, full_parse.first, side="right") % 2 == 0
            )
            width = parser.depth + parser.window
            data = np.pad(data, (0, width))
            for batch_start in range(0, len(unresolved.first), CONTEXTS_PER_BATCH):
                parse = unresolved.take(
                    slice(batch_start, batch_start + CONTEXTS_PER_BATCH)
                )
                doc_offsets = offsets[parse.text]
                lengths = parse.stop - parse.first + parser.depth - 1
                context_bytes = extract_substrings(data, parse.first, lengths, width)[
                    np.tri(width + 1, width, -1, bool)[lengths]
                ]
                yield _build_runs_batch(
                    docs["doc_id"].take(parse.text),
                    parse.first - doc_offsets,
                    parse.stop - doc_offsets,
                    bucket=parser.fingerprints(data, parse.trigger),
                    lead=(parse.trigger - parse.first).astype(np.int32),
                    context=to_binary_array(context_bytes, lengths_to_offsets(lengths)),
                )

    all_unique = col("edges") == array(lit(0), length("text") - parser.depth + 1)
    contexts_df = texts_df.filter(~all_unique).mapInArrow(
        extract_contexts, f"{_RUNS_SCHEMA}, bucket bigint, lead int, context binary"
    )
    return _count_with_location(
        contexts_df.withColumn("copies", lit(1)), "bucket", "lead", "context"
    )


def _find_unique_by_sort(contexts_df: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Step 3 for buckets that fit in one task: find the unique substrings by sorting each bucket."""

    def find_unique_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        context_idx, start, equals_next = parser.corpus_order(
            batch["context"], batch["lead"].to_numpy()
        )
        is_unique = (
            ~equals_next
            & ~np.roll(equals_next, 1)
            & (batch["copies"].to_numpy()[context_idx] == 1)
        )
        positions = np.sort(context_idx[is_unique] * parser.depth + start[is_unique])
        boundaries = find_run_boundaries(positions - np.arange(len(positions)))
        context_idx, start = np.divmod(positions[boundaries[:-1]], parser.depth)
        first = batch["first"].to_numpy()[context_idx] + start
        return _build_runs_batch(
            batch["doc_id"].take(context_idx), first, first + np.diff(boundaries)
        )

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            boundaries = find_run_boundaries(batch["bucket"].to_numpy())
            substring_offsets = lengths_to_offsets(
                pc.binary_length(batch["context"]).to_numpy() - parser.depth + 1
            )
            for bucket_slice in slice_by_weight(
                np.diff(substring_offsets[boundaries]) * parser.depth, SORTED_BYTES
            ):
                yield find_unique_runs(
                    batch[
                        boundaries[bucket_slice.start] : boundaries[bucket_slice.stop]
                    ]
                )

    return (
        contexts_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_buckets, _RUNS_SCHEMA)
    )


def _find_unique_by_count(contexts_df: DataFrame, depth: int) -> DataFrame:
    """Step 3 for buckets too large for one task: count substrings by SHA-256, which spreads them across all tasks."""
    exploded_df = contexts_df.withColumn(
        "start", explode(sequence(lit(0), length("context") - depth))
    )
    substrings_df = exploded_df.withColumns(
        {"first": expr("first + start"), "stop": expr("first + start + 1")}
    )
    return _filter_unique(
        substrings_df, unhex(sha2(substring("context", col("start") + 1, depth), 256))
    )


def _remove_repeated_spans(
    text: bytes, boundaries: list[int], depth: int
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the maximal duplicate spans and the remaining bytes, given the boundaries of the unique start offsets."""
    limit = len(text) - depth + 1
    duplicate_bounds = [0, *(min(boundary, limit) for boundary in boundaries), limit]
    spans: list[tuple[int, int]] = []
    for first, stop in zip(duplicate_bounds[::2], duplicate_bounds[1::2]):
        if first < stop:
            spans.append(
                (
                    spans.pop()[0] if spans and first <= spans[-1][1] else first,
                    stop - 1 + depth,
                )
            )
    retained_bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return spans, b"".join(
        text[start:end]
        for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
    )


def remove_repeats(docs_df: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` and return ``(doc_id, n_bytes, spans, kept)``.

    A substring is a duplicate if it also occurs at any other offset, in the same text or another, overlapping or not.
    All occurrences are removed. ``spans`` lists the maximal removed ranges as ``(start, end)`` in UTF-8 bytes, and
    ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Texts are not truncated, and a null text is treated as empty. ``doc_id`` is an integer that identifies a text: a
    duplicate row counts as another occurrence and gets its own output row. Rows with a null id are dropped. Other
    columns are ignored.
    """
    parser = PrefixFreeParser(min_bytes)
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    texts_df = docs_df.select(col("doc_id").cast("bigint"), text).filter(
        "doc_id IS NOT NULL"
    )

    unique_by_trigger_df = stage(
        _merge_runs_by_document(_find_unique_by_trigger(texts_df, parser))
    )
    contexts_df = stage(
        _deduplicate_contexts(
            _with_run_boundaries(
                texts_df.filter(length("text") >= min_bytes), unique_by_trigger_df
            ),
            parser,
        )
    )
    bucket_sizes_df = contexts_df.groupBy("bucket").agg(
        (F.sum(expr("stop - first")) * min_bytes).alias("oversize")
    )
    flagged_df = lookup_join(
        contexts_df,
        bucket_sizes_df.filter(col("oversize") > BUCKET_BYTES),
        ["bucket"],
        "left",
    )
    unique_by_sort_df = _find_unique_by_sort(
        flagged_df.filter("oversize IS NULL"), parser
    )
    unique_by_count_df = _find_unique_by_count(
        flagged_df.filter("oversize IS NOT NULL"), min_bytes
    )
    boundaries_df = unique_by_trigger_df.union(
        stage(_merge_runs_by_document(unique_by_sort_df.union(unique_by_count_df)))
    )
    boundaries_df = boundaries_df.groupBy("doc_id").agg(
        sort_array(flatten(collect_list("edges"))).alias("edges")
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_cuts(batch["text"])
        ):
            pairs = zip(to_python_list(docs["text"]), docs["edges"].to_pylist())
            spans, retained = zip(
                *(
                    _remove_repeated_spans(doc_text, boundaries, min_bytes)
                    for doc_text, boundaries in pairs
                )
            )
            lengths = pc.binary_length(docs["text"]).cast(pa.int64())
            columns = [
                docs["doc_id"],
                lengths,
                pa.array(spans, spans_type),
                pa.array(retained, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return _with_run_boundaries(texts_df, boundaries_df).mapInArrow(
        remove_spans, schema
    )
