"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import pii, queries
from emberline.llm.pii import crf, segments
from emberline.llm.pii.crf import SemiMarkovCrf, viterbi_decode, compute_marginals
from emberline.llm.pii.examples import generate_labelled_passages
from emberline.llm.pii.patterns import Span, find_pattern_spans
from tests.llm.support import collect_by_id, make_documents_df, prose, read_parquet_rows

TEXT_FRAGMENTS = [
    *"a@.+-_ (é٣\n",
    "1",
    "0255",
    "256",
    "1.2.",
    "a@b.c",
    "+4",
    "4111",
    "4111111111111111",
]


def find_reference_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def enumerate_segmentations(scores, transitions, start=0, prev_kind=None):
    """Yield (score, entities) for every segmentation of the tokens from `start` onwards."""
    if start == len(scores):
        yield 0.0, ()
        return
    yield from enumerate_segmentations(scores, transitions, start + 1)
    for (end_offset, kind), score in np.ndenumerate(
        scores[start, : len(scores) - start]
    ):
        segment_score = score + (
            0 if prev_kind is None else transitions[prev_kind, kind]
        )
        for suffix_score, entities in enumerate_segmentations(
            scores, transitions, start + end_offset + 1, kind
        ):
            yield segment_score + suffix_score, (
                (start, start + end_offset + 1, kind),
                *entities,
            )


@pytest.fixture(scope="module")
def model():
    return SemiMarkovCrf.fit(
        generate_labelled_passages(
            [prose(seed, 20).split() for seed in range(200)], 3_000
        )
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_matches(
        "".join(fragments)
    )


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1.5, (6, 3, 2))
    transitions = rng.normal(0, 1, (2, 2))
    scores[np.add.outer(np.arange(6), np.arange(3)) >= 6] = -np.inf
    segmentations = list(enumerate_segmentations(scores, transitions))
    scored_segments = [
        (start, start + end_offset + 1, kind, score)
        for (start, end_offset, kind), score in np.ndenumerate(scores)
    ]
    assert tuple(viterbi_decode(scored_segments, transitions)) == max(segmentations)[1]

    normaliser = sum(math.exp(score) for score, _ in segmentations)
    expected_marginals = np.zeros_like(scores)
    expected_transitions = np.zeros((2, 2))
    for score, entities in segmentations:
        for prev_entity, (start, stop, kind) in zip((None, *entities), entities):
            expected_marginals[start, stop - start - 1, kind] += (
                math.exp(score) / normaliser
            )
            if prev_entity and prev_entity[1] == start:
                expected_transitions[prev_entity[2], kind] += (
                    math.exp(score) / normaliser
                )
    actual_marginals, actual_transitions = compute_marginals(
        np.exp(scores)[None], transitions
    )
    assert np.allclose(actual_marginals[0], expected_marginals) and np.allclose(
        actual_transitions, expected_transitions
    )


def test_meets_precision_and_recall_targets_on_held_out_passages(model):
    passages = generate_labelled_passages(
        [prose(seed, 20).split() for seed in range(900, 990)], 1_000, seed=7
    )
    counts = Counter()
    for (_, expected), predicted in zip(
        passages, model.predict([text for text, _ in passages])
    ):
        counts.update(
            right=len(set(expected) & set(predicted)),
            true=len(expected),
            found=len(predicted),
        )
    assert (
        min(counts["right"] / counts["true"], counts["right"] / counts["found"]) > 0.95
    )


def test_predictions_are_independent_of_scoring_window_size(model, monkeypatch):
    texts = [
        " ".join(text for text, _ in generate_labelled_passages([], 100, seed))
        for seed in range(2)
    ]
    expected = model.predict(texts)
    monkeypatch.setattr(crf, "TOKENS_AT_ONCE", 25)
    assert model.predict(texts) == expected and all(expected)


def test_headings_and_punctuation_noise_are_not_entities(model):
    assert model.predict(
        ["free under the GNU General Public License today", "lo&&& ren.&&& At%%% kami"]
    ) == [[], []]


def test_segment_scores_match_sum_of_feature_weights(model):
    text_segments = segments.Segments(
        segments.tokenise([text for text, _ in generate_labelled_passages([], 500)])[0]
    )
    starts, stops = text_segments.candidates()
    expected = model.weights[text_segments.features(starts, stops)].sum(axis=1)
    assert np.allclose(
        text_segments.scores(starts, stops, model.weights), expected, atol=1e-4
    )


@pytest.mark.concurrent
def test_learns_names_after_any_cue_from_custom_annotations(spark):
    def make_passage(seed):
        prefix = f"{prose(seed, 4)} {('Name:', 'MR.', 'Contact')[seed % 3]} "
        name = prose(seed + 900, 2)
        name = name.split()[0].upper() if seed % 3 == 1 else name.title()
        return f"{prefix}{name} {prose(seed + 2_000, 4)}", [
            Span("person", len(prefix), len(prefix + name))
        ]

    custom_model = SemiMarkovCrf.fit([make_passage(seed) for seed in range(600)])
    filler = prose(5_000, 40)
    names_by_cue = {"Name:": "John Smith", "MR.": "SMITH", "Contact": "Maria Silva"}
    cases = {
        f"{filler} {cue} {name} {filler}": f"{filler} {cue} <PERSON> {filler}"
        for cue, name in names_by_cue.items()
    }
    assert (
        dict(
            make_documents_df(spark, list(cases))
            .select("text", pii.mask_pii("text", custom_model))
            .collect()
        )
        == cases
    )


@pytest.mark.parametrize(
    ("text", "end"), [("Ana\nLima", 8), ("Analima", 3), ("Ana " * 17, 67)]
)
def test_fit_rejects_annotation_without_matching_segment(text, end):
    with pytest.raises(ValueError, match="passage 1 cannot be learnt"):
        SemiMarkovCrf.fit([("", []), (text, [Span("person", 0, end)])])


@pytest.mark.concurrent
def test_masks_pii_missed_by_patterns_without_false_positives(spark, model):
    cases = {
        "write to ana.lima [at] exemplo [dot] org today": "write to <EMAIL> today",
        "call (212) 555-0187 or +1 (212) 555-0143.": "call <PHONE> or <PHONE>.",
        "😀 ask Dr. Maria Exemplo about 078-05-1120": "😀 ask Dr. <PERSON> about <SSN>",
        "from 192.0.2.7 by josé.k@mail.example.com": "from <IP> by <EMAIL>",
        "paid 4111 1111 1111 1111 not 4111111111111112": "paid <CARD> not 4111111111111112",
    }
    clean_texts = [
        "",
        "Apache License, Version 2.0.",
        "on 2024-09-11 at 10:45:00 we saw 1,200 fires",
        "a dot on the map",
    ]
    cases |= dict(zip(clean_texts, clean_texts))
    masked_df = make_documents_df(spark, list(cases)).select(
        "text", pii.mask_pii("text", model)
    )
    assert dict(masked_df.collect()) == cases


@pytest.mark.concurrent
def test_scans_edge_case_texts_without_truncation(spark, model):
    long_text = prose(1, 300_000)
    texts = [
        None,
        "",
        "@",
        "a" * 300_000 + " @",
        "7" * 50_000,
        "1 " * 20_000,
        long_text + " x@example.org",
    ]
    texts += ["1.2.3.4"] * 2
    rows_by_id = collect_by_id(
        make_documents_df(spark, texts).select(
            "doc_id", pii.find_pii("text", model).alias("found")
        )
    )
    pattern_spans = [
        [tuple(span)[:3] for span in rows_by_id[doc_id].found if span.by_pattern]
        for doc_id in sorted(rows_by_id)
    ]
    assert (
        pattern_spans
        == [[]] * 6
        + [[("email", len(long_text) + 1, len(long_text) + 14)]]
        + [[("ip", 0, 7)]] * 2
    )


@pytest.mark.concurrent
def test_trains_model_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        empty_df.select(
            pii.find_pii("text", pii.train_pii_model(empty_df, 100))
        ).collect()
        == []
    )


@pytest.mark.concurrent
def test_query_reports_all_pattern_matches_and_no_spans_for_clean_documents(
    spark, medium_dir
):
    rows_by_id = collect_by_id(queries.personal_data(spark, medium_dir))
    for doc in read_parquet_rows(medium_dir, "documents"):
        row, matches = rows_by_id[doc["doc_id"]], find_reference_matches(doc["text"])
        expected_spans, counts_by_kind = [
            ":".join(map(str, span)) for span in matches
        ], Counter(span[0] for span in matches)
        assert row[1:5] == tuple(
            counts_by_kind[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and (
            matches or not row.spans
        )
