"""URL allowlist and blocklist filtering with hashed lookup expressions, in the style of Safe Browsing lists.

A rule consists of a host and a path. It matches URLs on that host or its subdomains whose path starts with the
rule's path. Each URL is expanded into the cross product of its host suffixes and path prefixes, limited to the
lengths that occur in the rules. The expressions are joined to the rules on a SHA-256 prefix, matches are verified
against the full digest, and the verified rule with the highest precedence is selected. Everything runs in the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from emberline.operators.joins import lookup_join
from emberline.runtime.frames import create_local_df

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for :func:`apply_url_rules` from a short list of ``(verdict, host, path)`` tuples."""
    return create_local_df(spark, rules, "verdict string, host string, path string")


def _sha256(expression: str) -> Column:
    return unhex(sha2(expression, 256))


def _build_lookup_expressions(
    label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Concatenate every host suffix with every path prefix. An out-of-range length yields the full host or path."""
    suffixes = transform(lit(label_counts).cast("array<int>"), _host_suffix)
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left("path", length)
    )

    def append_path_prefixes(suffix: Column) -> Column:
        return transform(
            array_distinct(prefixes), lambda prefix: concat(suffix, prefix)
        )

    return flatten(transform(array_distinct(suffixes), append_path_prefixes))


def _host_suffix(labels: Column) -> Column:
    return call_function("substring_index", col("host"), lit("."), -labels)


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Apply ``rules_df(verdict, host, path)`` to ``pages_df(page_id, url)``.

    Returns ``(page_id, host, path, rule, verdict)``. The longest matching rule takes precedence; ties are broken in
    favour of block, then the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``. The
    same applies to a null URL or one without ``://``. Rows are deduplicated on id, host and path, and other columns
    are ignored. A null rule path is treated as empty and matches every path. Rules with no host, an unknown verdict
    or a path that lacks its leading ``/`` are ignored.

    The rules are broadcast if their measured size is small enough. Otherwise, skewed hash prefixes are salted.
    """
    valid_rules_df = rules_df.select(
        "verdict",
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    is_well_formed = expr("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
    valid_rules_df = valid_rules_df.filter(
        col("verdict").isin(*VERDICTS) & is_well_formed
    )
    rule_lengths = valid_rules_df.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()

    precedence = struct(
        F.length("rule").alias("length"),
        "verdict",
        F.length("host").alias("depth"),
        "rule",
    )
    hash_prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    rule_lookup_df = (
        valid_rules_df.withColumn("rule", concat("host", "path"))
        .groupBy(_sha256("rule").alias("digest"))
        .agg(F.max(precedence).alias("precedence"))
        .groupBy(hash_prefix)
        .agg(collect_list(struct("digest", "precedence")).alias("entries"))
    )
    url_hashes_df = (
        pages_df.select(
            "page_id", url_host("url").alias("host"), url_path("url").alias("path")
        )
        .withColumn(
            "expression",
            explode_outer(_build_lookup_expressions(*map(sorted, rule_lengths))),
        )
        .select("page_id", "host", "path", _sha256("expression").alias("digest"))
        .withColumn("prefix", hash_prefix)
    )
    matched_precedence = get(
        F.filter("entries", lambda entry: entry.digest == col("digest")), 0
    ).precedence
    best_match_df = (
        lookup_join(url_hashes_df, rule_lookup_df, ["prefix"], "left")
        .groupBy("page_id", "host", "path")
        .agg(F.max(matched_precedence).alias("best"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return best_match_df.select("page_id", "host", "path", "best.rule", verdict)
