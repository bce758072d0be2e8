"""Semi-Markov conditional random field (Sarawagi and Cohen 2004) over text segments.

A segmentation labels single tokens as outside (non-entity) and runs of up to ``MAX_TOKENS`` tokens as entities. Its
score is the sum of each entity's span-level feature weights, plus a transition weight for each pair of adjacent
entities. Outside tokens score zero.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from emberline.llm.pii.patterns import ENTITY_TYPES, Span
from emberline.llm.pii.segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    CONTEXT_TOKENS,
    Segments,
    tokenise,
)
from emberline.llm.saved import load_model_metadata, saving

TOKENS_AT_ONCE = 16_384
PASSAGES_PER_BATCH = 50

Passage = tuple[str, Sequence[Span]]
Entity = tuple[int, int, int]


def viterbi_decode(
    scored_segments: Iterable[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[Entity]:
    """Return the ``(first, stop, kind)`` entities of the highest-scoring segmentation. Ties keep the earlier path.

    The Viterbi recursion only visits positions where a segment ends. Each path is stored as a total score
    and a linked list of entities.
    """
    stops, best_paths = [-1], [(0.0, None)]
    paths_by_stop = defaultdict(list)
    for first, stop, kind, score in sorted(scored_segments, key=itemgetter(1, 0, 2)):
        after_outside = best_paths[bisect_left(stops, first) - 1]
        after_entity = [
            (total + transitions[node[0][2], kind], node)
            for total, node in paths_by_stop.get(first, ())
        ]
        total, node = max([after_outside, *after_entity], key=itemgetter(0))
        path = total + score, ((first, stop, kind), node)
        paths_by_stop[stop].append(path)
        stops.append(stop)
        best_paths.append(max(best_paths[-1], path, key=itemgetter(0)))
    entities, node = [], best_paths[-1][1]
    while node:
        entity, node = node
        entities.append(entity)
    return entities[::-1]


def compute_marginals(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on short passages. ``potentials[passage, first, length - 1, kind]`` is exp(score), or 0.

    Returns each segment's marginal probability, in the same shape, and the expected count of each transition.
    """
    n_passages, n_tokens, max_length, n_kinds = potentials.shape
    exp_transitions = np.exp(transitions)
    # Forward (alpha) mass of paths reaching a position via an outside token, via an entity, and entering a new entity.
    alpha_outside = np.ones((n_passages, n_tokens + 1))
    alpha_entity, alpha_start, beta_entity = np.zeros(
        (3, n_passages, n_tokens + max_length + 1, n_kinds)
    )
    for pos in range(n_tokens):
        alpha_start[:, pos] = (
            alpha_outside[:, pos, None] + alpha_entity[:, pos] @ exp_transitions
        )
        alpha_entity[:, pos + 1 : pos + 1 + max_length] += (
            alpha_start[:, pos, None] * potentials[:, pos]
        )
        alpha_outside[:, pos + 1] = alpha_outside[:, pos] + alpha_entity[:, pos].sum(
            axis=1
        )
    beta_outside = 1 / (
        alpha_outside[:, n_tokens] + alpha_entity[:, n_tokens].sum(axis=1)
    )
    beta_entity[:, n_tokens] = beta_outside[:, None]
    marginals = np.empty_like(potentials)
    transition_mass = np.zeros_like(exp_transitions)
    for pos in reversed(range(n_tokens)):
        beta_segment = (
            potentials[:, pos] * beta_entity[:, pos + 1 : pos + 1 + max_length]
        )
        marginals[:, pos] = alpha_start[:, pos, None] * beta_segment
        beta_start = beta_segment.sum(axis=1)
        transition_mass += alpha_entity[:, pos].T @ beta_start
        beta_entity[:, pos] = beta_outside[:, None] + beta_start @ exp_transitions.T
        beta_outside = beta_outside + beta_start.sum(axis=1)
    return marginals, transition_mass * exp_transitions


def _to_local_offsets(
    offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert spans in the concatenated texts to a text index and start and end offsets within that text."""
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    return text_idx, start - offsets[text_idx], end - offsets[text_idx]


class _TrainingBatch:
    """A mini-batch of labelled passages, with features precomputed for reuse across gradient steps."""

    def __init__(self, passages: Sequence[Passage], batch_start: int):
        tokens, offsets = tokenise([text for text, _ in passages])
        segments = Segments(tokens)
        first, stop = segments.candidates()
        text_idx, start, end = _to_local_offsets(
            offsets, segments.start[first], segments.end[stop - 1]
        )
        self.used, features = np.unique(
            segments.features(first, stop), return_inverse=True
        )
        self.features = features.astype(np.int32)
        token_offset = np.searchsorted(segments.end, offsets, side="right")[text_idx]
        self.places = text_idx, first - token_offset, stop - first - 1
        self.layout = (
            len(passages),
            (stop - token_offset).max(initial=0),
            MAX_TOKENS,
            len(ENTITY_TYPES),
        )

        self.truth = np.zeros((len(first), len(ENTITY_TYPES)), bool)
        for i, (_, spans) in enumerate(passages):
            for span in spans:
                if not (
                    matches_span := (text_idx == i)
                    & (start == span.start)
                    & (end == span.end)
                ).any():
                    raise ValueError(
                        f"{span} of passage {batch_start + i} cannot be learnt: an entity is up to {MAX_TOKENS} "
                        "whole tokens of one line, from a word, a number, '+' or '(' to a number or a word other "
                        "than 'at' and 'dot'."
                    )
                self.truth[matches_span, ENTITY_TYPES.index(span.kind)] = True
        rows, kinds = np.nonzero(self.truth)
        is_adjacent = stop[rows[:-1]] == first[rows[1:]]
        self.true_pairs = np.zeros((len(ENTITY_TYPES), len(ENTITY_TYPES)))
        np.add.at(self.true_pairs, (kinds[:-1][is_adjacent], kinds[1:][is_adjacent]), 1)

    def gradients(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) for the features in ``used`` and the transitions."""
        potentials = np.zeros(self.layout)
        potentials[self.places] = np.exp(
            weights[self.used].take(self.features.T, axis=0).sum(axis=0)
        )
        marginals, expected_transitions = compute_marginals(potentials, transitions)
        residuals = self.truth - marginals[self.places]
        active_rows = np.flatnonzero(np.abs(residuals).max(axis=1) > 1e-4)
        feature_gradients = np.zeros((len(self.used), len(ENTITY_TYPES)))
        np.add.at(
            feature_gradients, self.features[active_rows], residuals[active_rows, None]
        )
        return feature_gradients, self.true_pairs - expected_transitions


@dataclass(frozen=True)
class SemiMarkovCrf:
    """Fixed-size model with one weight per hashed feature and entity type, and one per entity type transition."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, passages: Sequence[Passage], epochs: int = 5, learning_rate: float = 0.6
    ) -> Self:
        """Maximise the conditional likelihood of sentence-length labelled passages using AdaGrad.

        Raises ``ValueError`` if a labelled span is not a candidate segment, since it could never be predicted.
        """
        batch_starts = range(0, len(passages), PASSAGES_PER_BATCH)
        batches = [
            _TrainingBatch(passages[start : start + PASSAGES_PER_BATCH], start)
            for start in batch_starts
        ]
        parameters = np.zeros((2**FEATURE_BITS, len(ENTITY_TYPES))), np.zeros(
            (len(ENTITY_TYPES), len(ENTITY_TYPES))
        )
        accumulators = [np.ones_like(param) for param in parameters]
        for batch in batches * epochs:
            updates = zip(
                parameters,
                accumulators,
                (batch.used, slice(None)),
                batch.gradients(*parameters),
            )
            for param, accumulator, rows, gradient in updates:
                accumulator[rows] += gradient**2
                param[rows] += learning_rate * gradient / np.sqrt(accumulator[rows])
        return cls(*(param.astype(np.float32) for param in parameters))

    def predict(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans of each text's best segmentation, decoding boundaries and types jointly."""
        candidates = {
            (first, stop, kind): rest
            for first, stop, kind, *rest in self._hopeful_segments(texts)
        }
        scored_segments = (
            (*entity, score) for entity, (score, *_) in candidates.items()
        )
        spans: list[list[Span]] = [[] for _ in texts]
        for entity in viterbi_decode(scored_segments, self.transitions):
            _, text_idx, start, end = candidates[entity]
            spans[text_idx].append(Span(ENTITY_TYPES[entity[2]], start, end))
        return spans

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Features are stored as hashes, so no training text is persisted."""
        nonzero_rows = np.flatnonzero(self.weights.any(axis=1))
        with saving(spark, path, "span_model") as metadata:
            metadata.update(
                used=nonzero_rows.tolist(),
                weights=self.weights[nonzero_rows].tolist(),
                transitions=self.transitions.tolist(),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        metadata = load_model_metadata(spark, path, "span_model")
        weights = np.zeros((2**FEATURE_BITS, len(ENTITY_TYPES)), np.float32)
        weights[metadata["used"]] = np.reshape(
            metadata["weights"], (-1, len(ENTITY_TYPES))
        )
        return cls(weights, np.array(metadata["transitions"], np.float32))

    def _hopeful_segments(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Yield ``(first, stop, kind, score, text_idx, start, end)``, scored in overlapping windows of bounded size.

        A segment is pruned if the best transitions on both sides cannot raise its score above zero, since
        labelling its tokens as outside scores at least as well.
        """
        min_score = -2 * max(self.transitions.max(), 0)
        tokens, offsets = tokenise(texts)
        window, window_start, has_more = [], 0, True
        while has_more:
            window += (new_tokens := list(islice(tokens, TOKENS_AT_ONCE)))
            has_more = len(new_tokens) == TOKENS_AT_ONCE
            cutoff = len(window) - (MAX_TOKENS + CONTEXT_TOKENS if has_more else 0)
            segments = Segments(window)
            first, stop = segments.candidates(slice(CONTEXT_TOKENS, cutoff))
            scores = segments.scores(first, stop, self.weights)
            rows, kinds = np.divmod(
                np.flatnonzero(scores > min_score), len(ENTITY_TYPES)
            )
            first, stop = first[rows], stop[rows]
            local_offsets = _to_local_offsets(
                offsets, segments.start[first], segments.end[stop - 1]
            )
            columns = (
                first + window_start,
                stop + window_start,
                kinds,
                scores[rows, kinds],
                *local_offsets,
            )
            yield from zip(*(column.tolist() for column in columns))
            offsets = offsets - segments.end[cutoff - CONTEXT_TOKENS - 1]
            window = window[cutoff - CONTEXT_TOKENS :]
            window_start = window_start + cutoff - CONTEXT_TOKENS
