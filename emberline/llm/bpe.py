"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary, as column functions that need no shuffle.

Texts are split on whitespace into chunks that no token spans, and each distinct chunk is encoded once per
worker. Chunks are split into words by the tokenizer file's own normalizer and pre-tokenizer, so Unicode handling
matches the original tokenizer exactly. This module implements the BPE merges and the decoding.

Null text is treated as empty and produces no tokens. Texts are never truncated, and every row, including
duplicates, gets its own result.
"""

import json
import re
import struct
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Tokenizer

from emberline.llm.columnar import (
    WorkerCache,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_python_list,
)

UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# UTF-8 lead bytes of all whitespace characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map these bytes to the same code point, and the rest to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_TOMBSTONE = -1
_WORD, _SPECIAL = "w", "s"


def apply_merges(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols until no rule applies, lowest rank first, breaking ties by leftmost position.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. Stale entries, whose pair
    has changed since they were queued, are skipped when popped, so a word of n symbols takes O(n log n).
    """
    queue = [
        (rank, pos)
        for pos, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapify(queue)
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    # Both ends of the list point to this sentinel, which never merges.
    symbols = [*symbols, _TOMBSTONE]
    while queue:
        rank, pos = heappop(queue)
        neighbor = next_pos[pos]
        if ranks.get((symbols[pos], symbols[neighbor])) != rank:
            continue
        symbols[pos] = merged_id = merged_ids[rank]
        symbols[neighbor] = _TOMBSTONE
        left, right = prev_pos[pos], next_pos[neighbor]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks.get((symbols[left], merged_id))) is not None:
            heappush(queue, (rank, left))
        if (rank := ranks.get((merged_id, symbols[right]))) is not None:
            heappush(queue, (rank, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _validate_spec(spec: dict) -> None:
    model = spec["model"]
    decoder_type = (spec["decoder"] or {}).get("type", "ByteLevel")
    unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for token in spec["added_tokens"]
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if token[option]
    ]
    unsupported += [
        repr(token["content"])
        for token in spec["added_tokens"]
        if re.search(r"\s", token["content"])
    ]
    unsupported += sorted({model["type"], decoder_type} - {"BPE", "ByteLevel"})
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}."
        )


def _build_decode_table(vocabulary: dict[str, int], byte_level: bool) -> pa.Array:
    """Build a lookup table from token ID to decoded bytes."""
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin1 = {256 + i: byte for i, byte in enumerate(non_printable)}
    alphabet = set(map(chr, [*PRINTABLE_BYTES, *to_latin1]))
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_encoded = byte_level and alphabet.issuperset(token)
        token_bytes[token_id] = (
            token.translate(to_latin1).encode("latin-1")
            if is_byte_encoded
            else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


@dataclass(frozen=True)
class BpeTokenizer:
    """A BPE vocabulary and its merge rules. Serialized with each task; its size is independent of the corpus."""

    vocabulary: dict[str, int]
    ranks: dict[tuple[int, int], int]
    products: list[int]
    word_end: str
    special: dict[str, int]
    special_pattern: re.Pattern
    normalizer: Any
    pre_tokenizer: Any
    spellings: pa.Array
    byte_level: bool

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a local BPE ``tokenizer.json``, rejecting options that would silently change the token IDs."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_spec(spec)
        model = spec["model"]
        byte_level = spec["decoder"] is not None
        vocabulary = model["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_regex = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        spec_without_vocab = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = Tokenizer.from_str(json.dumps(spec_without_vocab))
        tokenizer = cls(
            vocabulary=vocabulary,
            ranks={
                (vocabulary[left], vocabulary[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            products=[vocabulary[left + right] for left, right in merges],
            word_end=model.get("end_of_word_suffix") or "",
            special=special_tokens,
            special_pattern=re.compile(f"({special_regex})"),
            normalizer=hf_tokenizer.normalizer,
            pre_tokenizer=hf_tokenizer.pre_tokenizer,
            spellings=_build_decode_table(vocabulary | special_tokens, byte_level),
            byte_level=byte_level,
        )
        chunks = ["One,", " two ", " 3", " 4.", "\nfive"]
        if tokenizer._words("".join(chunks)) != [
            word for chunk in chunks for word in tokenizer._words(chunk)
        ]:
            raise ValueError(
                "The tokenizer's words reach across white space, which is not supported."
            )
        return tokenizer

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token IDs. Special tokens are recognized but never added."""
        caches = WorkerCache(), WorkerCache()
        return map_texts(text, lambda texts: self._encode(texts, *caches), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. Tokens are concatenated, or joined with spaces if the file specifies no decoder.

        A null array is treated as empty. Null and unknown IDs are skipped.
        """
        valid_ids = F.filter(
            ids, lambda token_id: token_id.between(0, len(self.spellings) - 1)
        )
        return arrow_udf(lambda id_lists: self._decode(id_lists), "string")(
            coalesce(valid_ids, array())
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning ``packed_ids`` (little-endian 32-bit integers) and ``decoded``."""
        caches = WorkerCache(), WorkerCache()

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts, *caches)
            packed = to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
            return pa.StructArray.from_arrays(
                [packed, self._decode(ids)], ["packed_ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<packed_ids: binary, decoded: string>"
        )

    def _encode(
        self, texts: pa.Array, chunk_cache: WorkerCache, word_cache: WorkerCache
    ) -> pa.ListArray:
        def encode_words(words: list[str]) -> pa.Array:
            return pa.array([self._encode_word(word) for word in words], pa.binary())

        def encode_chunks(chunks: list[str]) -> pa.Array:
            words_per_chunk = [self._words(chunk) for chunk in chunks]
            encoded = word_cache.get(
                pa.array(list(chain.from_iterable(words_per_chunk)), pa.string()),
                encode_words,
            )
            packed, word_offsets = get_bytes_and_offsets(encoded)
            return to_binary_array(
                packed,
                word_offsets[
                    lengths_to_offsets([len(words) for words in words_per_chunk])
                ],
            )

        data, offsets = get_bytes_and_offsets(texts)
        boundaries = self._chunk_edges(data, offsets)
        packed, chunk_offsets = get_bytes_and_offsets(
            chunk_cache.get(
                to_binary_array(data, boundaries).view(pa.string()), encode_chunks
            )
        )
        return to_list_array(
            packed.view("<i4"), chunk_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def _chunk_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split between texts, and before the last space or newline of a run unless a special token may follow."""
        starts_word = np.ones(256, bool)
        starts_word[
            WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in self.special]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_positions] = starts_word[data[whitespace_positions + 1]]
        # Ignore the lookahead at the last byte of each text, since it reads into the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _words(self, chunk: str) -> list[str]:
        """Split a chunk into words and special tokens, each prefixed with a one-character type tag."""
        words = []
        for segment in self.special_pattern.split(chunk):
            if segment in self.special:
                words.append(_SPECIAL + segment)
            elif segment := (
                self.normalizer.normalize_str(segment)
                if self.normalizer is not None
                else segment
            ):
                pre_tokens = (
                    self.pre_tokenizer.pre_tokenize_str(segment)
                    if self.pre_tokenizer is not None
                    else [(segment, 0)]
                )
                words += [_WORD + word for word, _ in pre_tokens]
        return words

    def _encode_word(self, tagged_word: str) -> bytes:
        tag, word = tagged_word[0], tagged_word[1:]
        if tag == _SPECIAL:
            return struct.pack("<I", self.special[word])
        symbols = map(self.vocabulary.get, [*word[:-1], word[-1] + self.word_end])
        ids = apply_merges(
            [symbol for symbol in symbols if symbol is not None],
            self.ranks,
            self.products,
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        token_bytes = to_list_array(
            self.spellings.take(ids.flatten()),
            lengths_to_offsets(ids.value_lengths().to_numpy()),
        )
        if not self.byte_level:
            return pc.binary_join(token_bytes, b" ").cast(pa.string())
        joined = to_python_list(pc.binary_join(token_bytes, b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
