"""Tests for secret scanning. All credentials are fake: random characters in the published formats."""

import re
from random import Random

import pytest

from emberline.llm import queries
from emberline.llm.formats import fill
from emberline.llm.secrets import SecretScanner
from emberline.llm.secrets.findings import Lexicon
from emberline.runtime.frames import create_local_df
from tests.llm.support import make_documents_df, prose

pytestmark = pytest.mark.concurrent

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def make_fake_secret(template, seed=0):
    return fill(template, Random(seed), {})


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(spark, [prose(seed, 40) for seed in range(200)])


def test_learns_to_classify_by_file_path_from_custom_labels(spark):
    paths = ("config/prod.env", "tests/fixture.py")
    training_rows = [
        (
            make_fake_secret("{hex:32}", seed),
            "key=",
            None,
            paths[seed % 2],
            seed % 2 == 0,
        )
        for seed in range(200)
    ]
    scanner = SecretScanner.fit(
        create_local_df(
            spark,
            [*training_rows, (None, "", "", "", True), ("abc", "", "", "", None)],
            FINDINGS_SCHEMA,
        )
    )
    files = [
        (doc_id, make_fake_secret("key={hex:32}", 999), path)
        for doc_id, path in enumerate(paths)
    ]
    secrets_df = scanner.secrets(
        create_local_df(spark, files, "doc_id bigint, text string, file string"), "file"
    )
    assert [row.doc_id for row in secrets_df.collect()] == [0]
    with pytest.raises(ValueError, match="Training needs"):
        SecretScanner.fit(create_local_df(spark, [], FINDINGS_SCHEMA))


def test_coverage_counts_overlapping_words_once():
    assert Lexicon(["pass", "sword"]).coverage("PassWord42") == 0.8
