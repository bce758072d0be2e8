import hashlib
import re
from collections import Counter
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import queries, repeats
from emberline.llm.columnar import get_bytes_and_offsets
from emberline.llm.prefix_free import PrefixFreeParser
from emberline.llm.repeats import remove_repeats
from tests.llm.support import collect_by_id, make_documents_df, prose, read_parquet_rows

BYTE_FRAGMENTS = [b"\0", b"a", b"\xff", b"a" * 9, b"the same twenty bytes"]


def byte_ngrams(text, depth):
    return [text[start : start + depth] for start in range(len(text) - depth + 1)]


def brute_force_deduplicate(texts, depth):
    """Yield the removed spans and remaining bytes of each text, computed by counting all byte n-grams."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        ngram for text in encoded_texts for ngram in byte_ngrams(text, depth)
    )
    for text in encoded_texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start, ngram in enumerate(byte_ngrams(text, depth)):
            if counts[ngram] > 1:
                keep_mask[start : start + depth] = bytes(depth)
        yield [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(text, keep_mask)
        )


def assert_matches_brute_force(spark, texts, depth):
    rows_by_id = collect_by_id(remove_repeats(make_documents_df(spark, texts), depth))
    assert [
        ([tuple(span) for span in rows_by_id[doc_id].spans], rows_by_id[doc_id].kept)
        for doc_id in sorted(rows_by_id)
    ] == list(brute_force_deduplicate(texts, depth))


def make_overlapping_texts(seed, depth):
    """Return edge-case texts plus texts built from overlapping excerpts of one passage, each about `depth` long."""
    rng, passage = Random(seed), prose(seed, depth)

    def sample_excerpt():
        start = rng.randrange(len(passage))
        random_suffix = prose(rng.random(), rng.randrange(4))
        return (
            passage[start : start + rng.randint(depth // 2, depth * 3 // 2)]
            + random_suffix
        )

    random_chars = "".join(rng.choices("xyz", k=2 * depth))
    boundary_texts = [f"{marker}{random_chars[:depth]}{marker}" for marker in "12"] + [
        f"{marker}{random_chars[depth + 1 :]}{marker}" for marker in "34"
    ]
    periodic_texts = [
        "a" * depth,
        "b" * (depth + 1),
        "\0" * (depth - 1),
        "\0" * 3 * depth,
        "cde" * depth + "f",
        "é" * depth,
    ]
    return [
        None,
        "",
        "short",
        "short",
        *boundary_texts,
        *periodic_texts,
        *(sample_excerpt() + sample_excerpt() + sample_excerpt() for _ in range(25)),
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), max_size=5),
    st.integers(16, 41),
)
def test_prefix_free_parse_sorts_all_ngrams(texts, depth):
    texts = [*texts, b"z" * depth]
    parser, (data, offsets) = PrefixFreeParser(depth), get_bytes_and_offsets(
        pa.array(texts)
    )
    parse = parser.parse(data, offsets)
    contexts = [
        data[start : stop - 1 + depth].tobytes()
        for start, stop in zip(parse.first, parse.stop)
    ]
    context_indices, starts, equals_next = parser.corpus_order(
        pa.array(contexts), parse.trigger - parse.first
    )
    sorted_ngrams = [
        contexts[index][start : start + depth]
        for index, start in zip(context_indices, starts)
    ]
    assert sorted_ngrams == sorted(
        ngram for text in texts for ngram in byte_ngrams(text, depth)
    )
    assert equals_next.tolist() == [a == b for a, b in pairwise([*sorted_ngrams, None])]


def test_triggers_depend_only_on_local_content():
    parser = PrefixFreeParser(200)
    data = np.frombuffer(prose(0, 30_000).encode(), np.uint8)
    all_triggers = parser.triggers(data)
    assert np.array_equal(
        parser.triggers(data[777:]) + 777, all_triggers[all_triggers >= 777]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("depth", [16, 51, 200])
def test_edge_case_texts_match_brute_force(spark, depth):
    assert_matches_brute_force(spark, make_overlapping_texts(depth, depth), depth)


@pytest.mark.concurrent
def test_removes_duplicate_substring_at_end_of_long_text(spark):
    long_text = prose(1, 400_000)
    passage = "!" + prose(2, 60)
    rows_by_id = collect_by_id(
        remove_repeats(
            make_documents_df(spark, [long_text + passage, passage, "ab" * 40_000])
        )
    )
    assert [rows_by_id[doc_id].kept for doc_id in range(3)] == [
        long_text.encode(),
        b"",
        b"",
    ]


@pytest.mark.concurrent
def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, prose(1, 80)),
        (1, prose(1, 80)),
        (None, prose(2, 80)),
        (2, prose(2, 80)),
    ]
    actual = sorted(
        (row.doc_id, row.kept)
        for row in remove_repeats(make_documents_df(spark, rows)).collect()
    )
    assert actual == [(1, b""), (1, b""), (2, prose(2, 80).encode())]
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


@pytest.mark.concurrent
def test_query_matches_brute_force(spark, small_dir):
    docs = read_parquet_rows(small_dir, "documents")
    rows_by_id = collect_by_id(queries.repeated_strings(spark, small_dir))
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_deduplicate([doc["text"] for doc in docs], 200)
    ):
        n_bytes = len(doc["text"].encode())
        assert rows_by_id[doc["doc_id"]][1:] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_oversized_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 60_000)
    monkeypatch.setattr(repeats, "SORTED_BYTES", 20_000)
    assert_matches_brute_force(spark, make_overlapping_texts(3, 200), 200)
