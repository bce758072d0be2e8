import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from emberline.llm import queries, sql
from emberline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    shingles,
    find_similar_pairs,
    verification,
)
from tests.llm.support import assert_matches_statement, make_documents_df, prose


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, similarity):
    shingle_sets, labels = [
        shingle_set(text, similarity.width) for text in texts
    ], list(range(len(texts)))
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if x and 100 * len(x & y) >= similarity.percent * len(x | y):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def assert_matches_brute_force(spark, texts, similarity):
    actual_df = find_near_duplicate_groups(make_documents_df(spark, texts), similarity)
    assert sorted(map(tuple, actual_df.collect())) == brute_force_clusters(
        texts, similarity
    )


def make_near_duplicates(seed, count):
    """Generate edited and truncated variants of a few texts, above and below the threshold, many sharing a footer."""
    rng = Random(seed)
    footer = prose("footer", 25).split()
    base_texts = [
        prose((seed + 1) * length, length).split()
        for length in (8, 30, 90, 90 + 1, 200)
    ]
    texts = []
    for _ in range(count):
        words = list(rng.choice(base_texts))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = rng.choice(
                ["one", "two", str(rng.random())]
            )
        texts.append(
            " ".join(
                words[rng.randrange(1 + len(words) // 6) :] + footer * rng.randrange(2)
            )
        )
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(percent=50),
        SimilarityConfig(1, 90, (1, 40, 900)),
    ],
)
def test_similar_sets_share_a_signature_whose_bound_covers_their_overlap(similarity):
    rng, num_similar = np.random.default_rng(0), 0
    for _ in range(1_500):
        vocab_size = int(rng.choice([3, 12, 40, 150, 600]) * rng.uniform(1, 2))
        tokens = rng.integers(-(2**63), 2**63, vocab_size)
        frequencies = np.sort(
            rng.choice([2, 33, 500, 10**6], vocab_size, p=rng.dirichlet([0.5] * 4))
        )
        # Dropping the rarest tokens first is the worst case for prefix filtering.
        rarity = np.linspace(1, 0, vocab_size) ** rng.integers(3)
        drop_probs = rng.uniform(0, 2 - similarity.percent / 50, (2, 1)) * rarity
        masks = rng.random((2, vocab_size)) >= drop_probs
        sizes, overlap = masks.sum(axis=1).tolist(), masks.all(axis=0).sum()
        if overlap and similarity.links(overlap, *sizes):
            num_similar += 1
            results = [
                similarity.signatures(size, tokens[mask], frequencies[mask])
                for size, mask in zip(sizes, masks)
            ]
            assert set.intersection(
                *(
                    set(signatures[max_overlap >= overlap])
                    for signatures, max_overlap in results
                )
            )
    assert num_similar > 500


def test_frequent_tokens_are_indexed_only_as_a_bounded_number_of_combinations():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    results = (
        SimilarityConfig().signatures(20_000, tokens, np.full(20_000, frequency))
        for frequency in (2, 99, 10**6)
    )
    rare, frequent, very_frequent = (signatures for signatures, _ in results)
    assert rare.tolist() == tokens[:5_001].tolist()
    assert not set(tokens) & {*frequent, *very_frequent}
    assert len(rare) < len(frequent) < len(very_frequent) < 5 * len(tokens)


@pytest.mark.concurrent
def test_near_duplicates_query_matches_reference_sql(spark, medium_dir):
    actual_df = queries.near_duplicates(spark, medium_dir)
    assert_matches_statement(
        actual_df, sql.get_statement("near_duplicates"), medium_dir, "documents"
    )


@pytest.mark.concurrent
def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(200)]
    long_text = prose(1, 120_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "Two words",
        "two\x0bWORDS\r\n",
        "two\xa0words",
        "two\x1cwords",
        "É",
        "é",
        "a " * 500,
        "a a a a a",
        "a a a a",
        "p q r s t u v",
        "p q r s t u v w",
        "p q r s t u",
        long_text,
        long_text + " and more",
        *(" ".join(words[start : start + 60]) for start in range(0, 140, 7)),
    ]
    assert_matches_brute_force(spark, texts, SimilarityConfig())


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 90, (2, 20))]
)
def test_near_duplicate_groups_match_brute_force(spark, similarity):
    assert_matches_brute_force(spark, make_near_duplicates(0, 300), similarity)


@pytest.mark.concurrent
def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    docs_df = make_documents_df(
        spark,
        [
            (5, text),
            (-3, text + " x"),
            (7, other_text),
            (7, other_text),
            (8, None),
            (9, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        str(row.doc_id) for row in deduped_df.collect()
    ) == ["-3", *"789", "None"]


@pytest.mark.concurrent
def test_handles_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_hot_tokens_and_large_candidate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_FROM", 20)
    monkeypatch.setattr(shingles, "MAX_HOT_TOKENS", 100)
    monkeypatch.setattr(shingles, "TOKENS_PER_BUCKET", 2_000)
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", 4_000)
    assert_matches_brute_force(
        spark,
        make_near_duplicates(1, 400),
        SimilarityConfig(percent=85, class_limits=(4, 60)),
    )


def test_finds_all_similar_pairs_between_representatives(spark, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_WEIGHT", 8_000)
    texts = make_near_duplicates(2, 200)
    shingle_sets = [shingle_set(text, 5) for text in texts]
    representative_ids = [
        shingle_sets.index(doc_shingles) for doc_shingles in shingle_sets
    ]
    pairs_df, duplicates_df = find_similar_pairs(
        make_documents_df(spark, texts), SimilarityConfig(class_limits=(4, 30))
    )
    assert dict(duplicates_df.collect()) == {
        doc_id: rep_id
        for doc_id, rep_id in enumerate(representative_ids)
        if rep_id < doc_id
    }
    all_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(representative_ids)), 2)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == [
        pair for pair in all_pairs if 4 * pair[2] >= 3 * pair[3]
    ]
