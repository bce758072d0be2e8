"""Benchmark decontamination by approximate matching with q-gram filtering (Rasmussen, Stoye and Myers 2006).

Texts are lowercased, and each run of punctuation and whitespace is collapsed to one space. A passage starts at
every character of a benchmark item. By the q-gram lemma, a passage of m characters that matches with at most k edits
shares at least m + 1 - q (k + 1) q-grams with the matched text, all within k + 1 adjacent diagonals. The q-grams
shared with an item are therefore counted in bands of that width, one starting at each diagonal. A window slides along
each band, and passages that reach the threshold are verified by banded alignment. There are no false negatives
within the edit budget.

The corpus is never shuffled. The benchmark is sent to the executors in blocks of bounded size, and each block
requires one scan of the corpus.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, explode, pmod, xxhash64

from emberline.llm.columnar import (
    slice_by_weight,
    get_bytes_and_offsets,
    flat_map_texts,
    map_texts,
    mix64,
    lengths_to_offsets,
    sanitize_text,
    concat_ranges,
)
from emberline.llm.frames import stage
from emberline.operators.joins import MAX_BROADCAST_BYTES

CHARS_PER_BLOCK = 2_000_000
PASSAGES_PER_CHUNK = 2**10
CHARS_AT_ONCE = 2**16
HITS_AT_ONCE = 2**21
BANDS_AT_ONCE = 2**13

_SPACE, _OUTSIDE = ord(" "), 0
_HASH_BASE = np.uint32(0x9E3779B1)
# Maps letters, marks and digits in the Basic Multilingual Plane to lowercase, and the rest of the plane to a space.
_CASE_FOLD_TABLE = np.array(
    [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
        for c in map(chr, range(2**16))
    ],
    np.uint32,
)


@dataclass(frozen=True)
class ContaminationRule:
    """Matching criteria for benchmark contamination.

    An item matches if any ``passage_chars`` consecutive characters of it, or all of a shorter item, occur within the
    edit budget. Passages of ``excerpt_chars`` (about 13 words) also match if that length is smaller. Neither length
    subsumes the other: the shorter finds brief quotations, and the longer tolerates more clustered edits.

    The edit budget is ``error_rate`` times the passage length, capped so that the q-gram threshold stays positive.
    Items shorter than ``min_chars`` are ignored because they match by chance.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    excerpt_chars: int = 75

    def __post_init__(self) -> None:
        if not (
            4 <= self.q <= self.min_chars <= self.passage_chars <= 10_000
            and 0 <= self.error_rate <= 0.2
        ):
            raise ValueError(
                "Expected 4 <= q <= min_chars <= passage_chars <= 10,000 and an error rate up to 0.2."
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            np.floor(self.error_rate * length + 1e-9).astype(np.int64),
            length // self.q - 1,
        )

    def lengths(self) -> list[int]:
        """Return the passage lengths to search for."""
        return sorted(
            {
                min(max(self.excerpt_chars, self.min_chars), self.passage_chars),
                self.passage_chars,
            }
        )

    def pieces(self, item: str) -> list[str]:
        """Split a normalized item into chunks of bounded size that overlap so every passage fits within one."""
        if len(item := item.strip()) < self.min_chars:
            return []
        starts = range(
            0, max(len(item) - self.passage_chars, 0) + 1, PASSAGES_PER_CHUNK
        )
        return [
            item[start : start + PASSAGES_PER_CHUNK + self.passage_chars - 1]
            for start in starts
        ]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def fold(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize case, punctuation and whitespace, returning the code points and the offsets of the texts in them."""
    points, offsets = _to_code_points(texts)
    folded = _CASE_FOLD_TABLE.take(points, mode="clip")
    np.copyto(folded, points, where=points >= len(_CASE_FOLD_TABLE))
    is_space = folded == _SPACE
    is_repeated_space = np.zeros(len(folded) + 1, bool)
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[offsets] = False
    return folded[~is_repeated_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


def banded_edit_distance(
    patterns: np.ndarray, lengths: np.ndarray, text_windows: np.ndarray
) -> np.ndarray:
    """For each column, return the minimum edit distance between the pattern and any substring of its text window.

    The window length is the longest pattern length plus the band width minus one. Alignments stay within that band.
    """
    band_width = len(text_windows) - len(patterns) + 1
    costs = np.zeros((band_width, len(lengths)), np.int16)
    distances = np.zeros(len(lengths), np.int32)
    for row, characters in enumerate(patterns):
        prev_costs = costs
        costs = costs + (text_windows[row : row + band_width] != characters)
        np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
        # Propagate insertion costs by doubling: any run of insertions is a sum of runs with power-of-two lengths.
        for power in range((band_width - 1).bit_length()):
            np.minimum(
                costs[2**power :],
                costs[: -(2**power)] + 2**power,
                out=costs[2**power :],
            )
        is_finished = lengths == row + 1
        distances[is_finished] = costs[:, is_finished].min(axis=0)
    return distances


class PassageIndex:
    """Hashed q-gram index over a block of items. Collisions only inflate counts, so they cause no false negatives.

    Passage IDs are assigned by item, then by start position. Passages share their item's index entries and are never
    materialized.
    """

    def __init__(self, items: pa.Array, rule: ContaminationRule):
        self._points, self._offsets = points, offsets = _to_code_points(items)
        item_lengths = np.diff(offsets)
        self._q = rule.q
        self._lengths = np.minimum(item_lengths, rule.passage_chars)
        self._first_passages = lengths_to_offsets(item_lengths - self._lengths + 1)
        self._budgets = rule.budget(self._lengths)
        self._needed = self._lengths + 1 - rule.q * (self._budgets + 1)
        self._longest, self._slack, self._shift = (
            int(self._lengths.max()),
            int(self._budgets.max()),
            int(item_lengths.max()),
        )

        qgram_counts = item_lengths - rule.q + 1
        item_indices = np.repeat(np.arange(len(qgram_counts)), qgram_counts)
        item_positions = concat_ranges(0, qgram_counts)
        self._bits = min(len(item_positions).bit_length() + 3, 22)
        slots = self._slots(points)[offsets[item_indices] + item_positions]
        self._starts = lengths_to_offsets(
            np.bincount(slots, minlength=2**self._bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._starts) > 0
        # Adding a text position to an entry gives the item index in the high 32 bits and the diagonal in the low 32.
        self._entries = ((item_indices << 32) + self._shift - item_positions)[
            np.argsort(slots)
        ]

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as ``(text indices, passage IDs, edit distances)``."""
        points, offsets = fold(texts)
        # Pad between texts by more than the edit budget so that no match can span two texts.
        padding = self._slack + 1
        points = np.insert(points, np.repeat(offsets, padding), _OUTSIDE)
        offsets = offsets + padding * np.arange(1, len(offsets) + 1)
        for passage_ids, starts in self._candidate_batches(points):
            item_indices = self.items_of(passage_ids)
            text_windows = points.take(
                starts + np.arange(-self._slack, self._longest + self._slack)[:, None],
                mode="clip",
            )
            distances = banded_edit_distance(
                self._patterns(passage_ids), self._lengths[item_indices], text_windows
            )
            is_match = distances <= self._budgets[item_indices]
            midpoints = starts[is_match] + self._lengths[item_indices[is_match]] // 2
            yield np.searchsorted(offsets[1:-1], midpoints, side="right"), passage_ids[
                is_match
            ], distances[is_match]

    def items_of(self, passage_ids: np.ndarray) -> np.ndarray:
        """Return the index of the item that each passage belongs to."""
        return np.searchsorted(self._first_passages, passage_ids, side="right") - 1

    def digests(self, passage_ids: np.ndarray) -> np.ndarray:
        """Return a 64-bit content hash of each passage that is stable across indexes."""
        lengths = self._lengths[self.items_of(passage_ids)]
        digests = np.zeros(len(passage_ids), np.uint64)
        for row, characters in enumerate(self._patterns(passage_ids)):
            np.copyto(digests, mix64(digests + characters), where=row < lengths)
        return digests.view(np.int64)

    def _patterns(self, passage_ids: np.ndarray) -> np.ndarray:
        item_indices = self.items_of(passage_ids)
        starts = (
            self._offsets[item_indices]
            + passage_ids
            - self._first_passages[item_indices]
        )
        return self._points.take(
            starts + np.arange(self._longest)[:, None], mode="clip"
        )

    def _slots(self, points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(points) - self._q + 1, 0), np.uint32)
        for i in range(self._q):
            hashes += points[i : i + len(hashes)]
            hashes *= _HASH_BASE
        return (hashes >> np.uint32(32 - self._bits)).astype(np.intp)

    def _candidate_batches(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the IDs and text positions of passages that reach the q-gram threshold, batched for alignment."""
        pending = np.zeros(0, np.int64)
        for candidates in self._candidates(points, 0, len(points)):
            pending = np.concatenate([pending, candidates])
            while len(pending) >= BANDS_AT_ONCE:
                batch, pending = np.split(pending, [BANDS_AT_ONCE])
                yield batch >> 32, (batch & 0xFFFFFFFF) - self._shift
        yield pending >> 32, (pending & 0xFFFFFFFF) - self._shift

    def _candidates(
        self, points: np.ndarray, low: int, high: int
    ) -> Iterator[np.ndarray]:
        """Yield candidates for matches starting between ``low`` and ``high``, bisecting ranges with too many hits."""
        if high - low <= CHARS_AT_ONCE:
            slots = self._slots(points[low : high + self._longest + self._slack])
            relative_positions = np.flatnonzero(self._occupied[slots])
            slots = slots[relative_positions]
            entry_starts = self._starts[slots]
            hit_counts = self._starts[slots + 1] - entry_starts
            if hit_counts.sum() <= HITS_AT_ONCE or high - low <= self._longest:
                positions = np.repeat(relative_positions + low, hit_counts)
                yield from self._slide(
                    self._entries[concat_ranges(entry_starts, hit_counts)] + positions,
                    positions,
                )
                return
        yield from self._candidates(points, low, (low + high) // 2)
        yield from self._candidates(points, (low + high) // 2, high)

    def _slide(self, hits: np.ndarray, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Slide a window along each candidate band and yield the passages that reach the q-gram threshold.

        Each result packs the passage ID into the high 32 bits and its shifted start position into the low 32.
        """
        bands = self._crowded(np.sort(hits))
        candidate_indices = np.flatnonzero(np.isin(hits >> 32, bands >> 32))
        order = candidate_indices[np.argsort(hits[candidate_indices])]
        hits, band_items = hits[order], bands >> 32
        item_positions = positions[order] + self._shift - (hits & 0xFFFFFFFF)
        hit_starts = np.searchsorted(hits, bands)
        hit_counts = (
            np.searchsorted(hits, bands + self._budgets[band_items], side="right")
            - hit_starts
        )
        passage_counts = (
            self._first_passages[band_items + 1] - self._first_passages[band_items]
        )
        for band_slice in slice_by_weight(hit_counts + passage_counts, CHARS_AT_ONCE):
            band_indices = np.arange(band_slice.start, band_slice.stop)
            shared_qgrams = np.unique(
                np.repeat(band_indices << 32, hit_counts[band_slice])
                + item_positions[
                    concat_ranges(hit_starts[band_slice], hit_counts[band_slice])
                ]
            )
            window_bands = np.repeat(band_indices, passage_counts[band_slice])
            window_starts = concat_ranges(0, passage_counts[band_slice])
            window_items = band_items[window_bands]
            window_keys = (window_bands << 32) + window_starts
            stops = np.searchsorted(
                shared_qgrams,
                window_keys + self._lengths[window_items] - self._q,
                side="right",
            )
            meets_threshold = (
                stops - np.searchsorted(shared_qgrams, window_keys)
                >= self._needed[window_items]
            )
            yield (
                ((self._first_passages[window_items] + window_starts) << 32)
                + (bands[window_bands] & 0xFFFFFFFF)
                + window_starts
            )[meets_threshold]

    def _crowded(self, hits: np.ndarray) -> np.ndarray:
        """Return the start of each band that reaches the q-gram threshold. ``hits`` must be sorted.

        A hit starts a band of n hits if the n-th hit counting from it is at most the edit budget away in diagonals.
        """
        lookahead = hits[self._needed.min() - 1 :]
        candidate_indices = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self._slack
        )
        item_indices = hits[candidate_indices] >> 32
        last_indices = candidate_indices + self._needed[item_indices] - 1
        meets_threshold = (last_indices < len(hits)) & (
            hits.take(last_indices, mode="clip") - hits[candidate_indices]
            <= self._budgets[item_indices]
        )
        return np.unique(hits[candidate_indices[meets_threshold]])


def _build_chunk_table(benchmark_df: DataFrame, rule: ContaminationRule) -> DataFrame:
    def split_into_chunks(items: pa.Array) -> pa.Array:
        points, offsets = fold(items)
        normalized_items = (
            item.tobytes().decode("utf-32-le")
            for item in np.split(points, offsets[1:-1])
        )
        return pa.array(map(rule.pieces, normalized_items), pa.list_(pa.string()))

    chunked_df = benchmark_df.select(
        "item_id", map_texts("text", split_into_chunks, "array<string>").alias("pieces")
    )
    return stage(
        chunked_df.select("item_id", explode("pieces").alias("piece")).distinct()
    )


def _scan(texts_df: DataFrame, block: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Scan the corpus for passages from one block of benchmark chunks."""
    item_ids, chunks = (column.combine_chunks() for column in block.toArrow().columns)
    indexes = [
        PassageIndex(chunks, replace(rule, passage_chars=length))
        for length in rule.lengths()
        if len(chunks)
    ]

    def find_matches(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for index in indexes:
            for row_indices, passage_ids, distances in index.search(texts):
                columns = [
                    doc_ids.take(row_indices),
                    item_ids.take(index.items_of(passage_ids)),
                    index.digests(passage_ids),
                    distances,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "item_id", "passage", "edits"]
                )

    schema = f"doc_id {texts_df.dtypes[0][1]}, item_id {block.dtypes[0][1]}, passage bigint, edits int"
    return flat_map_texts(texts_df, find_matches, schema)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Find the items of ``benchmark_df(item_id, text)`` that occur in ``docs_df(doc_id, text)``.

    Returns ``(doc_id, item_id, n_passages, edits)``, where ``n_passages`` is the number of distinct matched passages
    and ``edits`` is their minimum edit distance. Texts are never truncated. Null texts, empty texts and empty tables
    produce no matches. Rows with the same ID, including null, are aggregated together. Other columns are ignored.
    """
    texts_df = docs_df.select("doc_id", sanitize_text("text"))
    chunks_df = _build_chunk_table(benchmark_df, rule)
    indexed_chars = (chunks_df.agg(F.sum(F.length("piece"))).first()[0] or 0) * len(
        rule.lengths()
    )
    n_blocks = max(math.ceil(indexed_chars / CHARS_PER_BLOCK), 1)
    block_id = pmod(xxhash64("item_id", "piece"), n_blocks)
    # Materialize each scan before indexing the next block, so only one block is in memory at a time.
    match_dfs = [
        stage(_scan(texts_df, chunks_df.filter(block_id == i), rule))
        for i in range(n_blocks)
    ]
    grouped_matches = reduce(DataFrame.union, match_dfs).groupBy("doc_id", "item_id")
    return grouped_matches.agg(
        count_distinct("passage").alias("n_passages"), F.min("edits").alias("edits")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop rows with a contaminated ``doc_id``, preserving all columns and duplicates in the remaining rows.

    The contaminated IDs are counted and, if there are few enough, broadcast to avoid shuffling the corpus.
    """
    contaminated_df = stage(
        find_contamination(docs_df, benchmark_df, rule).select("doc_id").distinct()
    )
    join_condition = docs_df["doc_id"].eqNullSafe(contaminated_df["doc_id"])
    return docs_df.join(
        (
            broadcast(contaminated_df)
            if contaminated_df.count() * 64 <= MAX_BROADCAST_BYTES
            else contaminated_df
        ),
        join_condition,
        "anti",
    )
