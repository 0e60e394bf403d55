"""Check URL filter verdicts against brute-force rule matching. All URLs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import ASCII_LOWER, table, to_multiset, with_conflicting_columns
from tradelake.llm.queries import URL_RULES, url_verdicts
from tradelake.llm.url_filters import (
    MAX_BLOOM_BLOCKS,
    RULES_PER_BLOCK,
    apply_url_rules,
    bloom_filter_candidates,
)
from tradelake.operators import joins

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"
HOSTS = [
    "com",
    "example.com",
    "WWW.Example.com",
    "a.www.example.com",
    "notexample.com",
    "example.com:80",
    "É.net",
]
HOSTS += [
    "",
    ".com",
    "example.com.",
    "a.b.test",
    "s7.test",
    "s700.test",
    "a." * 3000 + "net",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/es/1?u=http://x.com/",
    "?/en/",
    "#/fr/",
    "/fr/\n",
    "/ab/" + "c" * 9000,
]
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
]
EXTRA_RULES = [
    ("b.test", "/ab/", "allow"),
    ("a.b.test", "/a", "block"),
    ("b.test", "/en", "allow"),
]
EXTRA_RULES += [
    ("a.b.test", "/", "allow"),
    *((f"s{index}.test", "", "block") for index in range(300)),
]


def expected_row(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(ASCII_LOWER), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    if not matching_rules:
        return host, path, None, "allow"
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
    )
    return host, path, best_match[0] + best_match[1], best_match[2]


@pytest.mark.parametrize(
    "is_strained", [False, True], ids=["usual", "full filter and salted joins"]
)
def test_edge_case_urls(spark, monkeypatch, is_strained):
    monkeypatch.setattr(
        joins, "BROADCAST_BYTES", -1 if is_strained else joins.BROADCAST_BYTES
    )
    rows = [*enumerate(URLS), (None, URLS[17]), (17, URLS[17])]
    rules = spark.sql(URL_RULES).collect() + EXTRA_RULES
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "host", "rule", "Verdict"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        table(spark, rules, RULE_SCHEMA),
        most_blocks=1 if is_strained else MAX_BLOOM_BLOCKS,
    )
    actual = verdicts_df.select("page_id", "host", "path", "rule", "verdict").collect()
    assert to_multiset(actual) == to_multiset(
        (page_id, *expected_row(url, rules)) for page_id, url in rows
    )


def test_edge_case_rules(spark):
    rules = [
        ("A.test", None, None),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
        (None, "/", "block"),
    ]
    rules += [("c.tes", "t/", "block"), ("", "", "block")]
    pages_df = table(
        spark,
        enumerate(["x://a.test", "x://b.test/", "x://c.test/", None]),
        PAGE_SCHEMA,
    )
    actual = [
        row[-2:]
        for row in sorted(
            apply_url_rules(pages_df, table(spark, rules, RULE_SCHEMA)).collect()
        )
    ]
    assert actual == [
        ("a.test", "block"),
        ("b.test/", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
    with pytest.raises(Exception, match="must allow or block"):
        apply_url_rules(pages_df, table(spark, [("a.test", "/", "deny")], RULE_SCHEMA))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = spark.range(50_000).select(
        "id", F.format_string("s%d.test/", "id").alias("rule")
    )
    filtered_df = bloom_filter_candidates(
        candidates_df, candidates_df.filter("id < 5000"), 5000 // RULES_PER_BLOCK
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 5000), F.count_if(F.col("id") >= 5000)
    ).first()
    assert true_positives == 5000
    assert 0 < false_positives < 450


def test_empty_tables(spark):
    assert (
        apply_url_rules(table(spark, [], PAGE_SCHEMA), spark.sql(URL_RULES)).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        table(spark, [(1, "x://a/b")], PAGE_SCHEMA),
        table(spark, [], RULE_SCHEMA),
        default="block",
    )
    assert verdicts_df.first()[2:] == ("a", "/b", None, "block")


def test_url_verdicts_query(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()
    rules = spark.sql(URL_RULES).collect()
    expected = [(page.page_id, *expected_row(page.url, rules)) for page in pages]
    assert to_multiset(
        url_verdicts(spark, f"{data_root}/sf0.01").collect()
    ) == to_multiset(expected)
