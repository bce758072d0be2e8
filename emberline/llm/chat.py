"""Vectorized formatting of conversations as ChatML training text with a loss mask, and parsing of the result.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In texts and roles, ``<|`` is escaped by inserting
a backslash between the two characters, even if there are already backslashes between them. This prevents content
from injecting control tokens and leaves all other text unchanged. Removing one backslash restores the original.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from emberline.llm.columnar import (
    SLICE_BYTES,
    to_binary_array,
    slice_by_weight,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    sanitize_text,
    concat_ranges,
    find_run_boundaries,
    text_cuts,
    rebatch_by_key,
)
from emberline.operators.joins import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_KEY = ("conv_id", "part", "overflow")

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPED_MARKER_PATTERN = re.compile(r"<\\(\\*\|)")


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*\|)", r"<\\\1")


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Escape roles and percent-encode their newlines, since a newline terminates the role."""
    return _escape(
        pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A")
    )


def unescape(text: str) -> str:
    """Restore the original text by reversing the control token escaping."""
    return _ESCAPED_MARKER_PATTERN.sub(r"<\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse ChatML text into an unescaped ``(role, text)`` pair for each turn."""
    turns = _TURN_PATTERN.findall(formatted_text)
    return [
        (unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
        for role, text in turns
    ]


def _format_turns(turns: pa.RecordBatch, trained_role: str) -> pa.RecordBatch:
    """Format each run of turns as one row, using one vectorized scatter for each of a turn's five segments."""
    prefix, newline, suffix = (
        pa.repeat(literal, len(turns)) for literal in (TURN_START, "\n", TURN_END)
    )
    segments = [
        prefix,
        _escape_roles(turns["role"]),
        newline,
        _escape(turns["text"]),
        suffix,
    ]
    n_segments, text_index = len(segments), 3
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, segment in enumerate(segments):
        data, offsets = get_bytes_and_offsets(segment)
        output[concat_ranges(byte_offsets[i:-1:n_segments], np.diff(offsets))] = data

    boundaries = find_run_boundaries(turns["run"].to_numpy())
    trained_turns = (
        pc.indices_nonzero(pc.equal(turns["role"], trained_role))
        .to_numpy()
        .astype(np.int64)
    )
    row_starts = np.repeat(
        char_offsets[boundaries[:-1] * n_segments], np.diff(boundaries)
    )[trained_turns]
    span_bounds = [
        (
            char_offsets[trained_turns * n_segments + text_index + side] - row_starts
        ).astype(np.int32)
        for side in (0, 1)
    ]
    columns = {
        name: turns[name].take(boundaries[:-1]) for name in (*PART_KEY, "is_whole")
    } | {
        "n_turns": np.diff(boundaries),
        "text": to_binary_array(output, byte_offsets[boundaries * n_segments]).view(
            pa.string()
        ),
        "loss_spans": to_list_array(
            pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
            np.searchsorted(trained_turns, boundaries),
        ),
    }
    return pa.record_batch(columns)


def _flag_single_part(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``is_whole``, true if the conversation is guaranteed to fit in one part. The check reads no text."""
    part_number = coalesce("part", lit(2**63 - 1))
    fits_one_part = (F.min(part_number) == F.max(part_number)) & (
        count("*") <= turns_per_part
    )
    multipart_df = (
        df.groupBy("conv_id")
        .agg(fits_one_part.alias("is_whole"))
        .filter("NOT is_whole")
    )
    flagged_df = lookup_join(df, multipart_df, ["conv_id"], "left")
    return flagged_df.withColumn("is_whole", coalesce("is_whole", isnotnull("conv_id")))


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Format ``turns_df(conv_id, turn, role, text)`` as ChatML training text.

    Returns ``(conv_id, part, overflow, is_whole, n_turns, text, loss_spans)``. ``loss_spans`` holds the
    ``(start, end)`` code point offsets of each text from ``trained_role``. A typical conversation fits in one row,
    with ``is_whole`` set. A long one is partitioned by turn number into parts of ``turns_per_part`` turns, and
    ``overflow`` numbers the extra rows needed when duplicate turn numbers push a part over that limit.
    Concatenating the rows in ``(part, overflow)`` order gives the full conversation.

    Null roles and texts are treated as empty. Turns with a null turn number come last, with a null ``part``. Ties
    are broken by role, then text. Duplicate rows are kept, rows with a null ID form one conversation, and other
    columns are ignored.
    """
    id_columns = (col(name).cast("bigint") for name in ("conv_id", "turn"))
    clean_df = turns_df.select(
        *id_columns,
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    numbered_df = (
        _flag_single_part(
            clean_df.withColumn("part", expr(f"turn DIV {turns_per_part:d}")),
            turns_per_part,
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
            ),
        )
        .sortWithinPartitions("conv_id", "part", "place")
        .withColumn("overflow", expr(f"(place - 1) DIV {turns_per_part:d}"))
        .withColumn("run", xxhash64(*PART_KEY, isnull("conv_id"), isnull("part")))
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "run"):
            boundaries = find_run_boundaries(batch["run"].to_numpy())
            for run_slice in slice_by_weight(
                np.diff(get_bytes_and_offsets(batch["text"])[1][boundaries]),
                SLICE_BYTES,
            ):
                yield _format_turns(
                    batch[boundaries[run_slice.start] : boundaries[run_slice.stop]],
                    trained_role,
                )

    key_fields = ", ".join(f"{name} bigint" for name in PART_KEY)
    schema = f"{key_fields}, is_whole boolean, n_turns bigint, text string, loss_spans array<struct<start: int, end: int>>"
    return numbered_df.mapInArrow(format_batches, schema)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = parse_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return {
        "conv_id": pa.scalar(conv_id, pa.int64()),
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for reconciliation with the source.

    Returns one row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans), and
    ``formatted_chars``. Single-part conversations need no shuffle. Hashing is sequential, so all parts of a
    multipart conversation are streamed through one task, one slice at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for row_slice in text_cuts(batch["text"])
            for row in batch[row_slice].to_pylist()
        )
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 4_096)):
            yield pa.RecordBatch.from_pylist(rows)

    multipart_df = formatted_df.filter("NOT is_whole").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions(*map(asc_nulls_last, PART_KEY))
    digest_fields = "turns_sha256 string, loss_chars bigint, loss_sha256 string"
    schema = f"conv_id bigint, n_turns bigint, {digest_fields}, formatted_chars bigint"
    return (
        formatted_df.filter("is_whole")
        .mapInArrow(digest_batches, schema)
        .union(sorted_df.mapInArrow(digest_batches, schema))
    )
