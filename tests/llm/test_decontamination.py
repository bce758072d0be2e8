import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import decontamination, queries
from emberline.llm.decontamination import (
    ContaminationRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from emberline.runtime.frames import create_local_df
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)


def make_benchmark_df(spark, texts):
    return with_conflicting_columns(
        create_local_df(spark, enumerate(texts), "item_id bigint, text string")
    )


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text, using the full DP table."""
    code_points = np.array([ord(char) for char in text])
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.r_[
            costs[0] + 1,
            np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1),
        ]
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


def corrupt_text(text, num_edits, rng):
    """Apply ``num_edits`` random character deletions, substitutions or insertions to the text."""
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["x"], ["x", chars[pos]]])
    return "".join(chars)


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(60, 0.2, 4, 10),
        ContaminationRule(40, 0, 8, 8),
    ],
)
def test_search_finds_all_matches_within_edit_budget(rule, monkeypatch):
    for name, limit in (
        ("CHARS_AT_ONCE", 700),
        ("HITS_AT_ONCE", 2_000),
        ("BANDS_AT_ONCE", 64),
    ):
        monkeypatch.setattr(decontamination, name, limit)
    rng = Random(rule.q)
    length_bounds = rule.min_chars, rule.passage_chars
    lengths = [*length_bounds, *(rng.randint(*length_bounds) for _ in range(5))]
    passages = ["".join(rng.choices("abcé", k=length)) for length in lengths] + [
        "ab" * (rule.passage_chars // 2)
    ]
    texts = []
    for passage in passages * 12:
        corrupted = corrupt_text(
            passage, rng.randint(0, int(rule.budget(len(passage))) + 3), rng
        )
        prefix, suffix = (
            "".join(rng.choices("abcé", k=rng.choice([0, 40]))) for _ in range(2)
        )
        texts.append(prefix + corrupted + suffix)
    texts += ["", passages[1][:30], passages[1][30:], passages[1][2:-2]]

    actual = {}
    for matches in PassageIndex(pa.array(passages), rule).search(pa.array(texts)):
        for text, passage, edits in zip(*matches):
            actual[text, passage] = min(edits, actual.get((text, passage), edits))
    distances = {
        (t, p): substring_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= rule.budget(len(passages[pair[1]]))
    }


@pytest.mark.concurrent
def test_benchmark_leaks_flags_exactly_the_contaminated_documents(spark, medium_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = {
        str(row["item_id"]): normalize(row["text"])
        for row in read_parquet_rows(medium_dir, "benchmark")
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, medium_dir))
    for doc in read_parquet_rows(medium_dir, "documents"):
        text, row = normalize(doc["text"]), actual[doc["doc_id"]]
        leaked_ids = [item_id for item_id, item in items.items() if item in text]
        assert (row.contaminated, row.n_items, row["items"]) == (
            bool(leaked_ids),
            len(leaked_ids),
            ",".join(leaked_ids),
        )
    assert any(row.contaminated for row in actual.values())


def contaminated_corpus(spark):
    items = [prose(1, 60), prose(2, 8), None, "", "Yes.", prose(1, 60)]
    texts = [
        items[0].upper().replace(" ", "!!\n "),
        f"{prose(3, 300_000)} {corrupt_text(items[0], 12, Random(0))}",
        f"{prose(4, 30)} {items[0][100:270]} {prose(5, 30)}",
        f"😀 {items[1]}",
        None,
        "",
        "Yes.",
        prose(6, 500),
        items[0][:60],
        (7, prose(6, 500)),
        (0, items[0]),
    ]
    return make_documents_df(spark, texts), make_benchmark_df(spark, items)


@pytest.mark.concurrent
def test_drops_reformatted_edited_and_partial_leaks_only(spark):
    docs_df, benchmark_df = contaminated_corpus(spark)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [4, 5, 6, 7, 7, 8]


@pytest.mark.concurrent
def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [prose(1, 30)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [prose(1, 30)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_handles_benchmark_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CHARS_PER_BLOCK", 600)
    actual = sorted(
        row[:2] for row in find_contamination(*contaminated_corpus(spark)).collect()
    )
    assert actual == [(0, 0), (0, 5), (1, 0), (1, 5), (2, 0), (2, 5), (3, 1)]


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(30, 0.2, 4, 10),
        ContaminationRule(40, 0, 8, 8),
    ],
)
def test_search_matches_brute_force_at_every_passage_offset(rule, monkeypatch):
    for name, limit in (
        ("CHARS_AT_ONCE", 700),
        ("HITS_AT_ONCE", 2_000),
        ("BANDS_AT_ONCE", 512),
    ):
        monkeypatch.setattr(decontamination, name, limit)
    rng, length = Random(rule.q), rule.passage_chars
    budget = int(rule.budget(length))
    items = ["".join(rng.choices("abcé", k=length + 24)), "ab" * (length // 2 + 1)]
    passages = [
        item[offset : offset + length]
        for item in items
        for offset in range(len(item) - length + 1)
    ]
    texts = []
    for passage in passages:
        prefix, suffix = (
            "".join(rng.choices("abcé", k=rng.choice([0, 40]))) for _ in range(2)
        )
        texts.append(
            prefix + corrupt_text(passage, rng.randint(0, budget + 3), rng) + suffix
        )

    actual = {}
    for matches in PassageIndex(pa.array(items), rule).search(pa.array(texts)):
        for text, passage, edits in zip(*matches):
            actual[text, passage] = min(edits, actual.get((text, passage), edits))
    distances = {
        (t, p): substring_edit_distance(passage, text)
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= budget
    }


@pytest.mark.concurrent
@pytest.mark.parametrize(("length", "edits"), [(114, 0), (100, 10), (75, 0), (75, 7)])
def test_finds_excerpt_at_any_offset(spark, length, edits):
    item, texts = prose(1, 200), []
    for offset in range(len(item) - length + 1):
        # Inject synthetic substitutions, all in the middle of the excerpt.
        chars = list(item[offset : offset + length])
        chars[30 : 30 + 4 * edits : 4] = "x" * edits
        texts.append(f"{'z' * 20}{''.join(chars)}{'z' * 20}")
    actual = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, [item])
        )
    )
    assert (
        sorted(actual) == list(range(len(texts)))
        and max(row.edits for row in actual.values()) == edits
    )
