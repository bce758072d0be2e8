import hashlib
import json
import os
import struct
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberline.llm import queries
from emberline.llm.bpe import BpeTokenizer, apply_merges
from emberline.runtime.frames import create_local_df
from tests.llm.support import collect_by_id, make_documents_df, prose, read_parquet_rows
from tests.support import physical_plan

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\0",
    "\N{ZERO WIDTH SPACE}",
    "'s",
    "'LL",
    "a",
    "The",
    "İ",
    "ΟΔΟΣ",
    "ß",
    "e\N{COMBINING ACUTE ACCENT}",
    "한",
    "日本語",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}",
    "😀",
    "½",
    "12",
    "...",
    "</w>",
    "<|",
    "|>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    chr(0x1E900),
    chr(0x1C89),
]


def vocabulary(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def edge_case_texts():
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(1_500)
    ]
    return [
        None,
        "",
        " ",
        *["same \n\n"] * 9,
        "a" * 60_000,
        "ab" * 20_000,
        prose(0, 400_000),
        *random_texts,
    ]


@given(st.lists(st.integers(0, 2), max_size=30))
def test_apply_merges_matches_naive_greedy_merging(symbols):
    ranks = {
        (0, 0): 0,
        (1, 2): 1,
        (0, 1): 2,
        (3, 3): 3,
        (3, 4): 4,
        (2, 0): 5,
        (3, 0): 6,
    }
    merged_ids = [3, 4, 5, 6, 7, 8, 9]
    expected = list(symbols)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(expected))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [merged_ids[rank]]
    assert apply_merges(symbols, ranks, merged_ids) == expected


@pytest.mark.concurrent
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    tokenizer = BpeTokenizer.from_file(vocabulary(name))
    reference = Tokenizer.from_file(vocabulary(name))
    texts = edge_case_texts()
    encoded_df = make_documents_df(spark, texts).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    actual = (
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for text, row in zip(texts, actual, strict=True):
        assert (
            row["ids"] == reference.encode(text or "", add_special_tokens=False).ids
        ), repr(text)
        assert row["decoded"] == reference.decode(row["ids"], skip_special_tokens=False)


@pytest.mark.concurrent
def test_token_digests_match_reference_for_every_document(spark, small_dir):
    reference = Tokenizer.from_file(vocabulary(queries.VOCABULARY_FILE))
    actual = collect_by_id(queries.token_digests(spark, small_dir))
    for doc in read_parquet_rows(small_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual[doc["doc_id"]][1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


@pytest.mark.concurrent
def test_decode_skips_null_and_out_of_range_ids(spark):
    ids_df = create_local_df(
        spark, [(None,), ([],), ([-1, None, 320, 10**6],)], "ids array<int>"
    )
    assert [
        row[0]
        for row in ids_df.select(
            queries.load_corpus_tokenizer().decode("ids")
        ).collect()
    ] == ["", "", "a</w>"]


@pytest.mark.concurrent
def test_encode_avoids_shuffle_and_handles_empty_input(spark, small_dir):
    encoded_col = queries.load_corpus_tokenizer().encode("text")
    assert "Exchange" not in physical_plan(
        spark.read.parquet(f"{small_dir}/documents.parquet").select(encoded_col)
    )
    assert make_documents_df(spark, []).select(encoded_col).collect() == []


def test_rejects_unsupported_options_that_affect_token_ids(tmp_path):
    spec = json.loads(Path(vocabulary("word_bpe_49k.json")).read_text(encoding="utf-8"))
    spec["model"]["byte_fallback"] = True
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        BpeTokenizer.from_file(str(tmp_path / "changed.json"))
