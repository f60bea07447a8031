"""Tests for URL filtering rules and the Bloom filter cascade. All URLs are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest

from kitchenclock.llm.bloom_cascade import build_cascade
from kitchenclock.llm.queries import URL_RULES
from kitchenclock.llm.url_filter import evaluate_url_rules
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

RULE_SCHEMA = "action string, host string, path string"

URL_CASES = {
    "HTTPS://WWW.Example.ORG/es/x?q=/#f": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://a.org.É/": ("a.org.É", "/", None, "allow"),
    "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    f"://{'.' * 50_000}com/de/": ("." * 50_000 + "com", "/de/", "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id long, url string", rows))


def test_evaluates_edge_case_and_duplicate_urls_without_join_or_shuffle(spark):
    result_df = evaluate_url_rules(
        pages(spark, [(None, url) for url in URL_CASES] * 2),
        make_df(spark, RULE_SCHEMA, URL_RULES),
    )
    assert_same_rows(
        result_df, [(None, *expected) for expected in URL_CASES.values()] * 2
    )
    assert not re.search(
        "Join|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rules_split_across_two_cascades_match_brute_force(spark):
    rng = Random(1)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, max_labels)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randrange(6)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + path_prefix), action, domain + path_prefix)
            for action, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, action, rule = max(matching_rules, default=(0, "block", None))
        expected.append((0, host, path, rule, action))
    rules_df = make_df(
        spark, RULE_SCHEMA, [*rules, ("allow", None, None), ("allow", "a.", "b")]
    )
    urls_df = pages(spark, [(0, f"http://{host}{path}") for host, path in url_parts])
    assert_same_rows(
        evaluate_url_rules(urls_df, rules_df, default="block", rules_per_cascade=200),
        expected,
    )


def test_later_cascade_levels_eliminate_false_positives(spark):
    keys_df = spark.range(50_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(
        keys_df.where("id % 50 = 0").select("key"),
        keys_df.selectExpr("array(key) AS keys"),
    )
    universe = pa.array(map(str, range(50_000)))
    assert cascade.holds(universe).nonzero()[0].tolist() == list(range(0, 50_000, 50))
    assert cascade.levels[0].passes(universe).sum() > 1000 and len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2000


def test_rejects_unknown_action_and_uses_default_for_empty_rules(spark):
    urls_df = pages(spark, [(1, "http://a/b")])
    with pytest.raises(ValueError, match="deny"):
        evaluate_url_rules(urls_df, make_df(spark, RULE_SCHEMA, [("deny", "a", "/")]))
    assert_same_rows(
        evaluate_url_rules(urls_df, make_df(spark, RULE_SCHEMA, [])),
        [(1, "a", "/b", None, "allow")],
    )
