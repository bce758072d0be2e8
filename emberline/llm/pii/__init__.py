"""Detect and mask personally identifiable information (PII).

Strict regex patterns match well-formed email addresses, IP addresses, card numbers and phone numbers. A semi-Markov
conditional random field (CRF) detects what the patterns cannot: spelled-out addresses, national phone numbers, social
security numbers and names after a title. Both process each text independently, so no shuffle is needed.

Null text is treated as empty and has no spans. Texts are never truncated, and every row, including duplicates,
gets its own result. Offsets are in code points, and end offsets are exclusive.
"""

from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from emberline.llm.columnar import map_texts, to_python_list
from emberline.llm.frames import sample_context_words
from emberline.llm.pii.crf import SemiMarkovCrf
from emberline.llm.pii.examples import generate_labelled_passages
from emberline.llm.pii.patterns import ENTITY_TYPES, Span, find_pattern_spans

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("by_pattern", pa.bool_()),
        ]
    )
)


def train_pii_model(docs_df: DataFrame, max_examples: int = 3_000) -> SemiMarkovCrf:
    """Train on ``max_examples`` synthetic passages built from corpus words, so no annotations are needed."""
    return SemiMarkovCrf.fit(
        generate_labelled_passages(
            sample_context_words(docs_df, max_examples), max_examples
        )
    )


def find_pii(text: Column | str, model: SemiMarkovCrf) -> Column:
    """Return PII spans as ``(kind, start, end, by_pattern)``, sorted in ``ENTITY_TYPES`` order and then by start.

    All pattern matches are included. A predicted span is added unless it is contained in a pattern match.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, model)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return map_texts(
        text,
        detect_batch,
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>",
    )


def mask_pii(text: Column | str, model: SemiMarkovCrf) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Overlapping spans use the first span's type."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, model)
        has_pii = np.isin(np.arange(len(texts)), list(spans_by_row))
        replacements = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in spans_by_row.items()
        ]
        return pc.replace_with_mask(texts, has_pii, pa.array(replacements, texts.type))

    return map_texts(text, mask_batch, "string")


def _find_spans(texts: pa.Array, model: SemiMarkovCrf) -> dict[int, list[tuple]]:
    """Return PII spans keyed by row index, in row order. Rows without spans are omitted."""
    values, spans_by_row = to_python_list(texts), {}
    # Prefilter for the patterns, which all require a digit or an "@". The model still runs on every text.
    may_match = to_python_list(pc.match_substring_regex(texts, "[0-9@]"))
    for row, (text, predicted) in enumerate(zip(values, model.predict(values))):
        matched = find_pattern_spans(text) if may_match[row] else []
        if spans := [(*span, True) for span in matched] + [
            (*span, False) for span in _drop_contained_spans(predicted, matched)
        ]:
            spans_by_row[row] = sorted(
                spans, key=lambda span: (ENTITY_TYPES.index(span[0]), span[1:])
            )
    return spans_by_row


def _drop_contained_spans(spans: Iterable[Span], others: Iterable[Span]) -> list[Span]:
    starts, ends = zip((-1, -1), *sorted((other.start, other.end) for other in others))
    max_ends = list(accumulate(ends, max))
    return [
        span
        for span in spans
        if max_ends[bisect_right(starts, span.start) - 1] < span.end
    ]


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
