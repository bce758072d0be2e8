import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberline.llm import queries
from emberline.llm.toxicity import REJECT_THRESHOLD, DictionaryPair, ToxicityModel
from emberline.runtime.frames import create_local_df
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan

# Nonsense words used as placeholders for real insults.
INSULTS = ("dimwhistle", "gropfzag", "pixwurdy")


def insulting(seed, length):
    rng = Random(seed)
    words = prose(seed, length).split()
    for _ in range(2 + length // 60):
        words.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (insulting if seed % 5 == 0 else prose)(seed, 20 + seed) for seed in range(300)
    ] + [None, ""]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [*labels[:9], (300, 0), (301, None), (None, 1)]
    return ToxicityModel.fit(
        make_documents_df(spark, texts),
        make_labels_df(spark, labels + edge_case_labels),
    )


@pytest.mark.concurrent
def test_meets_per_class_recall_targets_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows_by_id.values()
    )
    labelled_rows = [
        (row["toxic"], rows_by_id[row["doc_id"]])
        for row in read_parquet_rows(data_dir, "labels")
    ]
    for label, min_recall in ((1, 0.9), (0, 0.995)):
        is_correct = [
            row.predicted == label
            for toxic, row in labelled_rows
            if row.held_out and toxic == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


@pytest.mark.concurrent
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    rows = read_parquet_rows(small_dir, "labels")
    for row in rows:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert collect_by_id(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_by_id(queries.toxicity_scores(spark, small_dir))


@pytest.mark.concurrent
def test_scores_edge_case_texts_without_truncation(spark, model):
    clean_texts = [
        None,
        "",
        " \n",
        "!!!",
        "\0",
        "x" * 100_000,
        "語" * 5_000,
        prose(901, 300_000),
        *[prose(902, 80)] * 2,
    ]
    toxic_texts = [
        insulting(903, 50).upper().replace(" ", "!! "),
        prose(904, 600) + " “dimwhistle” gropfzag," * 8,
    ]
    toxic_texts += [f"{prose(905, 50_000)} {insulting(906, 600)}"]
    rows_by_id = collect_by_id(
        make_documents_df(spark, clean_texts + toxic_texts).select(
            "doc_id", model.score("text").alias("score")
        )
    )
    assert [
        rows_by_id[doc_id].score >= REJECT_THRESHOLD for doc_id in sorted(rows_by_id)
    ] == [False] * len(clean_texts) + [True] * len(toxic_texts)
    assert rows_by_id[8].score == rows_by_id[9].score


@pytest.mark.concurrent
def test_drop_toxic_preserves_columns_and_duplicates_and_evaluates_udf_once(
    spark, model
):
    docs_df = make_documents_df(
        spark, [(1, None), (2, prose(5, 40)), (2, prose(5, 40)), (3, insulting(6, 40))]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [1, 2, 2]
    assert model.drop_toxic(make_documents_df(spark, [])).collect() == []


@pytest.mark.concurrent
def test_model_trained_without_labels_drops_no_documents(spark):
    docs_df = make_documents_df(spark, [insulting(1, 30), None])
    assert (
        ToxicityModel.fit(docs_df, make_labels_df(spark, []))
        .drop_toxic(docs_df)
        .count()
        == 2
    )


def test_toxic_dictionary_compresses_unseen_inflections(model):
    known_savings, inflected_savings, clean_savings = model.dictionaries.savings(
        ["dimwhistle", "dimwhistlers", "kalomi"]
    )
    assert known_savings > inflected_savings > 0.3 > clean_savings


def test_toxic_stem_adds_rare_variants_to_dictionary_but_not_common_words():
    counts = {
        "grop*": (4, 12),
        "gropfa": (0, 1),
        "gropfen": (1, 1),
        "grope": (4, 1),
        "kalo": (300, 30),
        "mi": (0, 1),
    }
    dictionaries = DictionaryPair.train(
        np.array(list(counts), object), *np.array(list(counts.values())).T
    )
    assert (dictionaries.toxic.split(), dictionaries.ordinary.split()) == (
        [b"gropfa", b"gropfen"],
        [b"grope", b"kalo"],
    )


@pytest.mark.concurrent
def test_learns_insult_when_each_variant_occurs_once(spark):
    def make_text(seed):
        variants = (
            [f"dimwhistle{seed}{suffix}" for suffix in "aeo"] if seed % 5 == 0 else []
        )
        return " ".join([prose(seed, 60), *variants])

    labels_df = make_labels_df(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(150)]
    )
    fitted_model = ToxicityModel.fit(
        make_documents_df(spark, list(map(make_text, range(150)))), labels_df
    )
    filtered_df = fitted_model.drop_toxic(
        make_documents_df(spark, [(seed, make_text(seed)) for seed in range(700, 750)])
    )
    assert sorted(collect_by_id(filtered_df)) == [
        seed for seed in range(700, 750) if seed % 5
    ]


@pytest.mark.concurrent
def test_learns_rare_insult_variants_with_large_vocabulary(spark):
    variants = [f"dimwhistle{i}" for i in range(12)]
    large_vocab_texts = [
        " ".join(map(str, range(start, 320_000, 8))) for start in range(8)
    ]
    texts = [
        *variants,
        *large_vocab_texts,
        *(f"{text} again" for text in large_vocab_texts),
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < len(variants))) for doc_id in range(len(texts))]
    )
    fitted_model = ToxicityModel.fit(make_documents_df(spark, texts), labels_df)
    assert sorted(fitted_model.dictionaries.toxic.decode().split()) == sorted(variants)


def test_toxic_word_weights_are_non_negative(model):
    assert (model.weights[2:] >= 0).all() and model.weights[2:].any()
