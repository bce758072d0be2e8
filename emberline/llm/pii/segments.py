"""Generate candidate entity segments and extract their span-level features.

An entity lies within one line and has at most ``MAX_TOKENS`` tokens. It begins with a word, a number, "+" or "(",
and ends with a number or a word that is not a spelled-out symbol. Every such segment of a text is a candidate.
"""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from emberline.llm.columnar import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
)
from emberline.llm.pii.patterns import luhn_checksum

MAX_TOKENS = 16
# Number of context tokens on each side of a segment used for feature extraction.
CONTEXT_TOKENS = 2
FEATURE_BITS = 16
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Sra", "Mme", "Herr", "Frau")
# Words that replace a symbol in a spelled-out email address.
SPELLED_OUT_SYMBOLS = {"at": "@", "dot": "."}

_TOKEN_PATTERN = re.compile(r"\s*(?:[^\W\d_]+|[0-9]+|\S)")
_GLUED, _SPACED, _BROKEN = range(3)
_TOKEN_ATTRIBUTES = (
    "word",
    "shape",
    "digits",
    "letters",
    "plain",
    "at",
    "dot",
    "large",
    "luhn",
    "luhn_shifted",
    "opens",
    "gap",
    "blanks",
    "chars",
)
_ATTRIBUTE_STRUCT = struct.Struct(f"{len(_TOKEN_ATTRIBUTES)}q")


@lru_cache(2**16)
def _pack_token_attributes(spelling: str) -> bytes:
    """Pack the attributes of a token and its leading whitespace, in ``_TOKEN_ATTRIBUTES`` order."""
    token = spelling.lstrip()
    whitespace_length = len(spelling) - len(token)
    digits = token if token.isascii() and token.isdigit() else ""
    lower = token.lower()
    is_word = token.isalpha() and lower not in SPELLED_OUT_SYMBOLS
    if digits:
        shape = f"{min(len(digits), 20)} digits"
    elif token in TITLES:
        shape = "title"
    elif is_word:
        shape = (
            "lower" if token.islower() else "capital" if token.istitle() else "upper"
        )
    else:
        shape = lower
    symbol = SPELLED_OUT_SYMBOLS.get(lower, token)
    return _ATTRIBUTE_STRUCT.pack(
        zlib.crc32((shape if digits else lower).encode()),
        zlib.crc32(shape.encode()),
        len(digits),
        is_word,
        is_word or bool(digits),
        symbol == "@",
        symbol == ".",
        len(digits) > 3 or int(digits or 0) > 255,
        luhn_checksum(digits) if digits else 0,
        luhn_checksum(digits + "0") if digits else 0,
        token.isalnum() or token in ("+", "("),
        (
            _BROKEN
            if "\n" in spelling or not token
            else _SPACED if whitespace_length else _GLUED
        ),
        whitespace_length,
        len(token),
    )


def is_entity_candidate(text: str) -> bool:
    """Return whether the entire text, taken in isolation, is a candidate segment."""
    attrs = [
        dict(
            zip(
                _TOKEN_ATTRIBUTES,
                _ATTRIBUTE_STRUCT.unpack(_pack_token_attributes(token)),
            )
        )
        for token in _TOKEN_PATTERN.findall(text)
    ]
    return bool(
        0 < len(attrs) <= MAX_TOKENS
        and "\n" not in text
        and attrs[0]["opens"]
        and attrs[-1]["plain"]
    )


def tokenise(texts: Sequence[str]) -> tuple[Iterator[str], np.ndarray]:
    """Return all tokens, including their leading whitespace, and each text's offset in the concatenated texts.

    Each text is padded with empty tokens so that every real token has a full context window.
    """
    padding = [""] * CONTEXT_TOKENS
    lengths = [len(text.rstrip()) for text in texts]
    tokens_by_text = (
        chain(map(re.Match.group, _TOKEN_PATTERN.finditer(text, 0, end)), padding)
        for text, end in zip(texts, lengths)
    )
    return chain(padding, chain.from_iterable(tokens_by_text)), lengths_to_offsets(
        lengths
    )


def _hash_features(features: dict[int, tuple[np.ndarray, ...]]) -> np.ndarray:
    """Return one row of hashed values per feature. Keys are hashed too, so changing one invalidates saved models."""
    rows = []
    for key, values in features.items():
        hashes = np.full(1, key, np.uint64)
        for value in values:
            hashes = mix64(hashes) + value.astype(np.uint64)
        rows.append(mix64(hashes) >> np.uint64(64 - FEATURE_BITS))
    return np.array(rows, np.intp)


class Segments:
    """A token sequence in which each segment is a half-open range ``[first, stop)`` of token indices."""

    def __init__(self, tokens: Iterable[str]):
        encoded = pa.array(list(tokens), pa.large_string()).dictionary_encode()
        packed_attrs = np.frombuffer(
            b"".join(map(_pack_token_attributes, to_python_list(encoded.dictionary))),
            np.int64,
        )
        self._trait = attrs = dict(
            zip(
                _TOKEN_ATTRIBUTES,
                packed_attrs.reshape(-1, len(_TOKEN_ATTRIBUTES)).T.take(
                    encoded.indices, axis=1
                ),
            )
        )
        self._gap = attrs["gap"]
        self.end = np.cumsum(attrs["blanks"] + attrs["chars"])
        self.start = self.end - attrs["chars"]

        has_leading_space = self._gap == _SPACED
        is_word_or_number = attrs["plain"] > 0
        # A number's contribution to the Luhn checksum depends on the parity of the digit count that follows it.
        digit_parity = np.cumsum(attrs["digits"]) % 2
        token_counts = attrs | {
            "breaks": self._gap == _BROKEN,
            "spaces": has_leading_space,
            "joints": has_leading_space
            & is_word_or_number
            & np.roll(is_word_or_number, 1),
            "numbers": attrs["digits"] > 0,
            "luhn_even": np.where(digit_parity, attrs["luhn_shifted"], attrs["luhn"]),
            "luhn_odd": np.where(digit_parity, attrs["luhn"], attrs["luhn_shifted"]),
        }
        self._before = {
            name: lengths_to_offsets(values) for name, values in token_counts.items()
        }

    def __len__(self) -> int:
        return len(self.end)

    def candidates(
        self, token_range: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``first`` and ``stop`` indices of the candidate segments that start within ``token_range``."""
        start_tokens = np.flatnonzero(self._trait["opens"][token_range]) + (
            token_range.start or 0
        )
        end_tokens = np.flatnonzero(self._trait["plain"])
        cum_breaks = self._before["breaks"]
        cum_end_tokens = self._before["plain"]
        line_ends = np.r_[np.flatnonzero(self._gap == _BROKEN), len(self)][
            cum_breaks[start_tokens + 1]
        ]
        counts = (
            cum_end_tokens[np.minimum(start_tokens + MAX_TOKENS, line_ends)]
            - cum_end_tokens[start_tokens]
        )
        return (
            np.repeat(start_tokens, counts),
            (end_tokens + 1)[concat_ranges(cum_end_tokens[start_tokens], counts)],
        )

    def features(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return hashed feature indices, with one row per segment and one column per feature."""
        return np.vstack(
            [self._inner(first, stop), self._opening(first), self._closing(stop)]
        ).T

    def scores(
        self, first: np.ndarray, stop: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum each segment's feature weights, reusing partial sums for segments with the same boundary or signature."""

        def sum_weights(features: np.ndarray) -> np.ndarray:
            return sum(weights.take(row, axis=0) for row in features)

        signatures = pa.array(self._forms(first, stop)).dictionary_encode()
        signature_ids = signatures.indices.to_numpy()
        representatives = np.empty(len(signatures.dictionary), np.intp)
        representatives[signature_ids] = np.arange(len(signature_ids))
        token_indices = np.arange(len(self) - CONTEXT_TOKENS)
        scores = sum_weights(
            self._inner(first[representatives], stop[representatives])
        ).take(signature_ids, axis=0)
        scores += sum_weights(self._opening(token_indices)).take(first, axis=0)
        scores += sum_weights(self._closing(token_indices + 1)).take(stop - 1, axis=0)
        return scores

    def _forms(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return each segment's signature: a 64-bit rolling hash of all attributes its inner features depend on."""
        token_hashes = np.ones(len(self), np.uint64)
        for name in ("shape", "gap", "digits", "large", "luhn", "luhn_shifted"):
            token_hashes = mix64(token_hashes + self._trait[name].astype(np.uint64))
        bases = HASH_MULTIPLIER, pow(int(HASH_MULTIPLIER), -1, 2**64)
        powers, inverses = (
            np.cumprod(np.full(len(self), base, np.uint64)) for base in bases
        )
        prefix_hashes = np.r_[np.uint64(0), np.cumsum(token_hashes * powers)]
        return (prefix_hashes[stop] - prefix_hashes[first]) * inverses[first]

    def _opening(self, first: np.ndarray) -> np.ndarray:
        word = self._trait["word"]
        shape = self._trait["shape"]
        return _hash_features(
            {
                10: (shape[first], self._gap[first + 1], shape[first + 1]),
                13: (np.where(self._gap[first] == _GLUED, shape[first - 1], 0),),
                15: (shape[first - 2], shape[first - 1]),
                16: (word[first - 1],),
                17: (word[first - 2], shape[first - 1]),
            }
        )

    def _closing(self, stop: np.ndarray) -> np.ndarray:
        word = self._trait["word"]
        shape = self._trait["shape"]
        last = stop - 1
        unspaced_shape = np.where(self._gap == _GLUED, shape, 0)
        return _hash_features(
            {
                11: (shape[last - 1], self._gap[last], shape[last]),
                12: (word[last],),
                14: (
                    unspaced_shape[stop],
                    (unspaced_shape[stop] > 0)
                    & (unspaced_shape[stop + 1] > 0)
                    & (self._trait["plain"][stop + 1] > 0),
                ),
                18: (shape[stop],),
            }
        )

    def _inner(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        n_digits, has_word, n_numbers, has_large_number, n_at_signs, n_dots = (
            np.minimum(self._count(name, first, stop), cap)
            for name, cap in (
                ("digits", 20),
                ("letters", 1),
                ("numbers", 6),
                ("large", 1),
                ("at", 2),
                ("dot", 4),
            )
        )
        n_spaces, n_word_gaps = (
            np.minimum(self._count(name, first + 1, stop), 2)
            for name in ("spaces", "joints")
        )
        end_parity = self._before["digits"][stop] % 2
        passes_luhn = (
            np.where(
                end_parity,
                self._count("luhn_odd", first, stop),
                self._count("luhn_even", first, stop),
            )
            % 10
            == 0
        )
        shape_hash = self._outline(first, stop)
        return _hash_features(
            {
                1: (np.zeros_like(first),),
                2: (stop - first,),
                3: (shape_hash,),
                4: (shape_hash, passes_luhn, has_large_number),
                5: (n_digits, has_word),
                6: ((n_digits >= 13) & (n_digits <= 19), passes_luhn, has_word),
                7: (n_numbers, has_large_number, n_dots, has_word),
                8: (n_at_signs, np.minimum(n_dots, 1), n_spaces),
                9: (n_word_gaps, has_word),
            }
        )

    def _count(self, name: str, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return self._before[name][stop] - self._before[name][first]

    def _outline(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash each segment's sequence of token shapes and the gaps between them."""
        token_codes = (self._trait["shape"] * 3 + self._gap).astype(np.uint64)
        shape_hash = self._trait["shape"][first].astype(np.uint64)
        for offset in range(1, MAX_TOKENS):
            active_rows = np.flatnonzero(first + offset < stop)
            shape_hash[active_rows] = (
                shape_hash[active_rows] * HASH_MULTIPLIER
                + token_codes[first[active_rows] + offset]
            )
        return shape_hash
