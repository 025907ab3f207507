"""Test indexed URL rule matching against brute force. All URLs are synthetic."""

import random
import re

from ordermart.llm import jobs
from ordermart.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    build_rule_index,
    create_rule_table,
)
from ordermart.session import create_small_dataframe
from ordermart.specs import get_spec_query
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    require_supplied_data_dir,
)

PAGES_SCHEMA = "page_id long, url string"
URL_RULE_CASES = [
    (None, "", "", None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("http://", "", "", None, ALLOW),
    ("http://example.com", "example.com", "", None, ALLOW),
    ("http://example.com?/en/", "example.com", "", None, ALLOW),
    ("HTTP://EXAMPLE.com/en/A?b#c", "example.com", "/en/A", "example.com/en/", BLOCK),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com/english", "example.com", "/english", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    (
        "x://a.www.example.com/en/\n",
        "a.www.example.com",
        "/en/\n",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://É.net/fr/x://y.com/", "É.net", "/fr/x://y.com/", "net/fr/", BLOCK),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, ALLOW),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, ALLOW),
    ("http://casino-win.example.com/", "casino-win.example.com", "/", "com/", ALLOW),
    ("http://casino-win.example.org/", "casino-win.example.org", "/", None, BLOCK),
    (
        "http://example.org/buy/pills.html",
        "example.org",
        "/buy/pills.html",
        None,
        BLOCK,
    ),
    (
        "http://alphabets.example.org/spills",
        "alphabets.example.org",
        "/spills",
        None,
        ALLOW,
    ),
]


def matches_rule(rule, host, path):
    def to_regex(pattern):
        metachar_regexes = {"*": ".*", "^": "(?!(?<=[A-Za-z0-9])[A-Za-z0-9])"}
        return "".join(
            metachar_regexes.get(character, re.escape(character))
            for character in pattern
        )

    domains = [host.split(".", n_splits)[-1] for n_splits in range(host.count(".") + 1)]
    host_matches = any(re.fullmatch(to_regex(rule.host), domain) for domain in domains)
    return host_matches and re.match(to_regex(rule.path), path)


def test_production_rules_return_expected_verdicts(spark, tmp_path):
    urls = [row[0] for row in URL_RULE_CASES]
    create_small_dataframe(spark, enumerate(urls), PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result = jobs.url_verdicts(spark, str(tmp_path)).drop("spam_pattern")
    assert_rows_equal(
        result, [(page_id, *row[1:]) for page_id, row in enumerate(URL_RULE_CASES)]
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result))


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(12)

    def generate_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["a", "b", "ab", ".", ".", "-"]
    path_parts = ["x", "y", "/", "/", "+", "(", "\\E"]
    host_path_pairs = [
        (generate_string(host_parts, 5), "/" + generate_string(path_parts, 5))
        for _ in range(600)
    ] + [("a", "")]
    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            generate_string([*host_parts, "*", "^"], 3),
            rng.choice(["", *["/" + generate_string([*path_parts, "*", "^"], 3)] * 9]),
            rng.choice([0, 0, 1]),
        )
        for _ in range(150)
    ]

    def build_expected_row(host, path):
        matching_rules = [
            (rule, rule.host + rule.path)
            for rule in rules
            if matches_rule(rule, host, path)
        ]
        ranked = [
            (rule.priority, len(name), rule.verdict, name)
            for rule, name in matching_rules
        ]
        priority, _, verdict, name = max(ranked, default=(None, 0, "undecided", None))
        return host, path, name, priority, verdict

    pages = create_small_dataframe(
        spark,
        [(1, f"s://{host}{path}#z") for host, path in host_path_pairs],
        PAGES_SCHEMA,
    )
    rules_with_edge_cases = create_rule_table(
        spark, [*rules, rules[0], (BLOCK, None, "", 9), (None, "*", "", 9)]
    )
    result = apply_url_rules(pages, rules_with_edge_cases, "undecided").drop(
        "page_id", "url"
    )
    assert_rows_equal(result, [build_expected_row(*pair) for pair in host_path_pairs])


def test_indexes_rule_by_rarest_complete_token(spark):
    observed_tokens = ["com"] * 9 + ["example"] * 5 + ["/en"] * 3 + ["www"] * 4
    rules = [
        Rule(ALLOW, "www.example.com", "/en/"),
        Rule(ALLOW, "WWW.example.com", "/en"),
        Rule(BLOCK, "ad*.com"),
        Rule(BLOCK, "*bet*"),
    ]
    index = build_rule_index(
        create_rule_table(spark, rules),
        create_small_dataframe(spark, zip(observed_tokens), "token string"),
    )
    assert_rows_equal(index.select("token"), zip(["/en", "www", "com", "*"]))


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    long_url = "http://a.net/es/" + "x/" * 100_000
    rows = [
        (None, long_url, "mine", 1, 2),
        (None, long_url, "mine", 1, 2),
        (2, None, None, None, None),
    ]
    pages = create_small_dataframe(
        spark, rows, f"{PAGES_SCHEMA}, token string, Rule int, verdict int"
    )
    rules = create_rule_table(spark, jobs.SITE_RULES)
    result = apply_url_rules(pages, rules).select("page_id", "token", "rule", "verdict")
    assert_rows_equal(
        result, [*[(None, "mine", "net/es/", BLOCK)] * 2, (2, None, None, ALLOW)]
    )
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert apply_url_rules(pages, rules.limit(0)).where("rule IS NULL").count() == 3


def test_job_matches_spec_query(spark):
    data_dir = require_supplied_data_dir("sf0.01")
    assert_matches_sql(
        jobs.url_verdicts(spark, data_dir), data_dir, get_spec_query("url_verdicts")
    )
