import re
from random import Random

import pytest

from emberline.llm import queries, sql
from emberline.llm.url_filter import apply_url_rules, create_rules_df
from emberline.operators import joins
from emberline.runtime.frames import create_local_df
from tests.llm.support import assert_matches_statement, with_conflicting_columns
from tests.support import physical_plan


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    )


def brute_force_verdicts(urls, rules):
    for page_id, url in enumerate(urls):
        host, path = (
            url_match.groups()
            if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
            else ("", "")
        )
        host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
        matching_rules = [
            (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        yield page_id, host, path, rule, verdict


def make_random_case(seed):
    rng = Random(seed)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab", "É", "org"], k=rng.randint(1, 4)))

    def make_path():
        return "".join(
            f"/{rng.choice(['', 'x', 'xy', '😀'])}" for _ in range(rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), make_host(), make_path()) for _ in range(400)
    ]
    return [
        f"http://{rng.choice([str, str.upper])(make_host())}{make_path()}"
        for _ in range(600)
    ], rules


@pytest.mark.concurrent
def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert_matches_statement(
        verdicts_df, sql.get_statement("url_verdicts"), medium_dir, "pages"
    )
    assert not re.search("Python|InArrow|html", physical_plan(verdicts_df))


@pytest.mark.concurrent
def test_edge_case_urls_match_brute_force(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://EXAMPLE.org/es/",
        "http://badexample.org/es/",
        "http://a.example.org/en/15?x#y",
        "http://example.org/EN/1",
        "http://example.org?/es/",
        "http://x.com:80/de/",
        "http://net/r?to=http://x.com/de/",
        "http://..com/de/\n",
        "http://com./de/",
        "http://" + "a." * 50_000 + "com/de/",
    ]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls).union(make_pages_df(spark, urls[:6])),
        create_rules_df(spark, queries.URL_RULES),
    )
    assert sorted(map(tuple, verdicts_df.collect())) == list(
        brute_force_verdicts(urls, queries.URL_RULES)
    )


@pytest.mark.concurrent
def test_full_digest_resolves_hash_prefix_collisions(spark):
    urls, rules = make_random_case(1)
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls), create_rules_df(spark, rules), prefix_bytes=1
    )
    assert sorted(map(tuple, verdicts_df.collect())) == list(
        brute_force_verdicts(urls, rules)
    )


@pytest.mark.concurrent
def test_handles_empty_input_and_invalid_rules(spark):
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    invalid_rules += [("allow", "or", "g/")]
    (row,) = apply_url_rules(
        make_pages_df(spark, ["http://a.org/"]),
        create_rules_df(spark, invalid_rules),
        default="block",
    ).collect()
    assert (row.rule, row.verdict) == (None, "block")
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rules_df(spark, queries.URL_RULES)
        ).collect()
        == []
    )


def test_matches_brute_force_when_rules_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    urls, rules = make_random_case(2)
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls), create_rules_df(spark, rules)
    )
    assert sorted(map(tuple, verdicts_df.collect())) == list(
        brute_force_verdicts(urls, rules)
    )
