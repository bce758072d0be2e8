"""Prefix-free parsing and suffix sorting (Boucher, Gagie, Kuhnle, Langmead, Manzini, Mun 2019).

A rolling hash marks some windows of the text as triggers, and a phrase extends to the end of the next trigger.
Whether a window is a trigger depends only on its bytes, so no phrase suffix that includes the trigger is a proper
prefix of another. Corpus suffixes can therefore be sorted by their phrase suffixes, with ties broken by the parse
suffixes that follow. Repetitive text has few distinct phrases to sort.

A window is a trigger if its minimum rolling hash is at the first or last position (a closed syncmer, Edgar 2021).
Unlike a modulo test, this bounds the distance between triggers, so every substring of the comparison length
contains a complete trigger.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from emberline.llm.columnar import (
    HASH_MULTIPLIER,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

HASH_WINDOW_BYTES = 8
BYTES_PER_BATCH = 2**16


class Parse(NamedTuple):
    """Phrase occurrences. Each covers the substrings whose start offsets are in ``[first, stop)``."""

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    trigger: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Parse":
        """Return the occurrences selected by ``rows``."""
        return Parse(*(column[rows] for column in self))


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy, overlapping view of the eight bytes at each position as a little-endian integer."""
    return np.ndarray(max(len(data) - HASH_WINDOW_BYTES + 1, 0), "<u8", data, strides=1)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return each substring as a row zero-padded to ``width`` bytes. ``data`` needs ``width`` bytes of end padding."""
    rows = sliding_window_view(data, width)[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return rows


def _lexicographic_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each byte row in lexicographic order, as in an inverse suffix array."""
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses text into phrases and sorts suffixes by their first ``depth`` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth < 2 * HASH_WINDOW_BYTES:
            raise ValueError(
                f"Strings must have at least {2 * HASH_WINDOW_BYTES} bytes."
            )

    @property
    def window(self) -> int:
        """The maximum trigger length that guarantees a trigger in every substring of ``depth`` bytes."""
        return (self.depth + HASH_WINDOW_BYTES + 1) // 2

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all triggers."""
        hashes_per_window = self.window - HASH_WINDOW_BYTES + 1
        positions = [np.zeros(0, np.int64)]
        for offset in range(0, len(data) - self.window + 1, BYTES_PER_BATCH):
            batch = data[offset : offset + BYTES_PER_BATCH + self.window - 1]
            min_hashes = hashes = (
                (_rolling_hashes(batch) * HASH_MULTIPLIER) >> np.uint64(32)
            ).astype(np.uint32)
            covered = 1
            while step := min(covered, hashes_per_window - covered):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered += step
            positions.append(
                offset
                + np.flatnonzero(
                    (min_hashes == hashes[: len(min_hashes)])
                    | (min_hashes == hashes[hashes_per_window - 1 :])
                )
            )
        return np.concatenate(positions)

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Parse:
        """Assign every substring of ``depth`` bytes within a text to the phrase that ends in its first trigger."""
        trigger_starts = self.triggers(data)
        text_idx = np.searchsorted(offsets, trigger_starts, side="right") - 1
        first = np.maximum(np.r_[0, trigger_starts + 1][:-1], offsets[text_idx])
        stop = np.minimum(trigger_starts, offsets[text_idx + 1] - self.depth) + 1
        return Parse(text_idx, first, stop, trigger_starts).take(first < stop)

    def fingerprints(self, data: np.ndarray, trigger_starts: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each trigger."""
        words = _rolling_hashes(data)
        hashes = np.zeros(len(trigger_starts), np.uint64)
        for offset in range(0, self.window, HASH_WINDOW_BYTES):
            hashes = mix64(
                hashes
                + words[trigger_starts + min(offset, self.window - HASH_WINDOW_BYTES)]
            )
        return hashes.view(np.int64)

    def corpus_order(
        self, contexts: pa.Array, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort all substrings of ``depth`` bytes in ``contexts``, whose triggers start at ``trigger_offsets``.

        A context is the text covered by the substrings of one phrase occurrence. Returns, in sorted order, each
        substring's context index, its start offset in that context, and whether it equals the next substring.
        """
        data, offsets = get_bytes_and_offsets(contexts)
        data = np.pad(data, (0, self.depth))
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        phrase_ranks = _lexicographic_ranks(
            extract_substrings(data, starts, trigger_offsets + self.window, self.depth)
        )
        dictionary = np.unique(phrase_ranks, return_index=True)[1]
        suffix_counts = trigger_offsets[dictionary] + 1
        suffix_starts = concat_ranges(starts[dictionary], suffix_counts)
        suffix_lengths = (
            np.repeat(
                (starts + trigger_offsets)[dictionary] + self.window, suffix_counts
            )
            - suffix_starts
        )
        dictionary_ranks = _lexicographic_ranks(
            extract_substrings(data, suffix_starts, suffix_lengths, self.depth)
        )

        # Phrases are prefix-free, so phrase sequences sort in the same order as their underlying bytes.
        parse_suffixes = extract_substrings(
            data, starts + trigger_offsets, lengths - trigger_offsets, self.depth
        )
        parse_ranks = _lexicographic_ranks(parse_suffixes)

        substring_counts = lengths - self.depth + 1
        context_idx = np.repeat(np.arange(len(substring_counts)), substring_counts)
        start = concat_ranges(0, substring_counts)
        suffix_ranks = dictionary_ranks[
            lengths_to_offsets(suffix_counts)[phrase_ranks[context_idx]] + start
        ]
        order = np.argsort(
            suffix_ranks * len(substring_counts) + parse_ranks[context_idx]
        )
        context_idx = context_idx[order]
        start = start[order]
        suffix_ranks = suffix_ranks[order]

        ties = np.flatnonzero(suffix_ranks[:-1] == suffix_ranks[1:])
        pairs, pair_idx = np.unique(
            context_idx[ties] * len(substring_counts) + context_idx[ties + 1],
            return_inverse=True,
        )
        mismatches = (
            parse_suffixes[pairs // len(substring_counts)]
            != parse_suffixes[pairs % len(substring_counts)]
        )
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self.depth
        )
        equals_next = np.zeros(len(order), bool)
        equals_next[ties] = (
            trigger_offsets[context_idx[ties]] - start[ties] + lcp_lengths[pair_idx]
            >= self.depth
        )
        return context_idx, start, equals_next
