"""Pattern-based URL allow and block rules, implemented with built-in Spark functions.

Testing every rule against every URL does not scale to real blocklists. Instead, each rule is
indexed by one literal token that any matching URL must contain: the least frequent among the URLs.
Joining on tokens gives each URL a few candidate rules, and only their regexes are evaluated.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    transform,
    translate,
)

from ordermart.operators.joins import join_groups
from ordermart.session import scratch_table

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_CHARS = "A-Za-z0-9"
# Added to every URL's tokens as the join key for rules with no literal token.
_WILDCARD = "*"


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``.

    In both patterns, ``*`` matches any characters and ``^`` matches the boundary of a token (an
    alphanumeric run). A rule with no complete literal token, like ``*bet*``, is tested on every URL.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Read long lists with Spark instead."""
    rules_json = json.dumps(
        [dict(zip(Rule._fields, rule, strict=True)) for rule in rules]
    )
    schema = "array<struct<verdict: string, host: string, path: string, priority: int>>"
    return spark.tvf.inline(from_json(lit(rules_json), schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``priority``, and the ``verdict``.

    ``pages`` has a ``url`` column and ``rules`` has the fields of `Rule`; both can be any size. The
    host runs from ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Precedence is highest
    priority, then longest rule, then block over allow. If no rule matches, ``rule`` is null.

    Returns one row per input row. Rules with a null host or verdict are ignored; a null path
    defaults to empty and a null priority to 0. Input columns named like an output are replaced.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    parsed = pages.drop("host", "path", "rule", "priority", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    tokens = array_append(
        _tokens(f"[{_TOKEN_CHARS}]+", col("host"), col("path")), _WILDCARD
    )
    distinct_urls = scratch_table(parsed.select("host", "path").distinct(), "addresses")
    postings = distinct_urls.withColumn("token", explode(tokens))
    candidates = postings.join(
        build_rule_index(rules, postings.select("token")), "token"
    )
    best_rule = F.max(struct("priority", length("rule"), "verdict", "rule")).alias(
        "best"
    )
    best_matches = (
        candidates.where(rlike(concat("host", "path"), col("expression")))
        .groupBy("host", "path")
        .agg(best_rule)
        .select("host", "path", "best.rule", "best.priority", "best.verdict")
    )
    joined = join_groups(parsed, best_matches, ["host", "path"], "left")
    return joined.withColumn("verdict", coalesce("verdict", lit(default_verdict)))


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its regex ``expression`` and rarest literal ``token``."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    # A token next to a wildcard or at the end of the path prefix may be part of a longer token.
    whole_token = f"(?<![{_TOKEN_CHARS}*])[{_TOKEN_CHARS}]+(?![{_TOKEN_CHARS}*])"
    rule_tokens = rules.dropna(subset=["host", "verdict"]).select(
        concat(host, path).alias("rule"),
        coalesce("priority", lit(0)).alias("priority"),
        "verdict",
        regex.alias("expression"),
        explode_outer(_tokens(whole_token, host, concat(path, lit("*")))).alias(
            "token"
        ),
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_index = (
        join_groups(rule_tokens, url_tokens.groupBy("token").count(), ["token"], "left")
        .groupBy("rule", "priority", "verdict", "expression")
        .agg(coalesce(F.min(sort_key)["token"], lit(_WILDCARD)).alias("token"))
    )
    return scratch_table(rule_index, "rule-index")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(pattern: str, host: Column, path: Column) -> Column:
    """Return the distinct host and path tokens, with path tokens prefixed by a slash."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(pattern), 0) for part in (host, path)
    )
    return array_union(
        host_tokens, transform(path_tokens, lambda token: concat(lit("/"), token))
    )


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    boundary = f"(?:(?<![{_TOKEN_CHARS}])|(?![{_TOKEN_CHARS}]))"
    return replace(replace(escaped, lit("^"), lit(boundary)), lit("*"), lit(wildcard))
