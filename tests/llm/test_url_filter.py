"""Tests for URL rule and blocklist matching with a blocked Bloom filter as a prefilter."""

import pytest
from pyspark.sql.functions import col

from creditloom import cli
from creditloom.llm import jobs
from creditloom.llm.__main__ import JOBS
from creditloom.llm.bloom import BlockedBloomFilter
from creditloom.llm.statements import URL_VERDICTS_SQL
from creditloom.llm.url_filter import canonicalize_url, evaluate_urls
from tests.llm.corpora import with_colliding_columns
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)

RULE_SCHEMA = "host string, path string, verdict string"

# All of these URLs are synthetic test data.
EXPECTED_VERDICTS = {
    "http://A.Example.ORG/es/x?q=/en/1": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "https://example.org/en/123#top": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org?next=x://com/de/": ("example.org", "", None, "allow"),
    "https://example.org:8080/es/": ("example.org:8080", "/es/", None, "allow"),
    "x://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "https://www.example.net/a/?utm_source=x": (
        "www.example.net",
        "/a/",
        None,
        "block",
    ),
    "https://example.net/a/b": ("example.net", "/a/b", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://com/de/"
    + "x" * 100_000: ("com", "/de/" + "x" * 100_000, "com/de/", "block"),
}


def create_pages_df(spark, rows):
    return with_colliding_columns(create_df(spark, "page_id long, url string", rows))


def test_url_verdicts_match_reference_sql_without_python_udfs(spark, sample_corpus):
    verdicts_df = jobs.url_verdicts(spark, sample_corpus)
    assert_matches_sql(verdicts_df, sample_corpus, URL_VERDICTS_SQL)
    plan = get_executed_plan(verdicts_df)
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "NestedLoop", "Cartesian", "html")
    )


@pytest.mark.parametrize("limits", [{}, {"max_blocks": 1, "max_broadcast_bytes": 0}])
def test_edge_case_url_verdicts_are_independent_of_bloom_filter_saturation(
    spark, limits
):
    rows = [
        *enumerate(EXPECTED_VERDICTS),
        (0, next(iter(EXPECTED_VERDICTS))),
        (None, None),
    ]
    blocked_urls = [
        "http://example.net:80/a",
        "https://example.org/ES/",
        None,
        "no address",
    ]
    blocked_urls += [f"http://example.net/{i}" for i in range(2_000)]
    blocklist_df = create_df(spark, "url string", ([url] for url in blocked_urls))
    rules_df = create_df(spark, RULE_SCHEMA, jobs.URL_RULES)
    actual = collect_sorted_rows(
        evaluate_urls(create_pages_df(spark, rows), rules_df, blocklist_df, **limits)
    )
    expected = [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url in rows]
    assert actual == [expected[0], *expected[:-2], expected[-1]]


def test_handles_edge_case_rules_and_empty_inputs(spark):
    edge_case_rules = [("A.net", None, "allow"), ("net", "/x", None)]
    edge_case_rules += [(None, "/", "block"), ("net", "x", "block")]
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [*edge_case_rules, ("b.net", "/", "allow"), ("b.net", "/", "block")],
    )
    pages_df = create_pages_df(
        spark, enumerate(["h://a.net", "h://a.net/x", "h://b.net/y", "h://netx"])
    )
    assert [
        row[3:] for row in collect_sorted_rows(evaluate_urls(pages_df, rules_df))
    ] == [
        ("a.net", "allow"),
        ("net/x", "block"),
        ("b.net/", "block"),
        (None, "allow"),
    ]
    assert {
        row[3:]
        for row in collect_sorted_rows(evaluate_urls(pages_df, rules_df.limit(0)))
    } == {(None, "allow")}
    assert collect_sorted_rows(evaluate_urls(pages_df.limit(0), rules_df)) == []


def test_cli_accepts_blocklist(spark, sample_corpus, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    caplog.set_level("WARNING", "creditloom")
    options = [
        "--block-list",
        f"{sample_corpus}/pages.parquet",
        "--save",
        f"{tmp_path}/verdicts",
    ]
    cli.main(["url_verdicts", sample_corpus, *options], JOBS)
    no_rule_df = spark.read.parquet(f"{tmp_path}/verdicts").filter("rule IS NULL")
    assert set(collect_sorted_rows(no_rule_df.select("verdict"))) == {("block",)}


def test_equivalent_urls_have_same_canonical_form(spark):
    urls = [
        "HTTPS://someone@WWW.Example.net.:443/A/?b=2&ref=x&a=1#c",
        "h://example.net/A?a=1&&b=2",
    ]
    canonical_df = create_df(spark, "url string", ([url] for url in urls)).select(
        canonicalize_url(col("url"))
    )
    assert collect_sorted_rows(canonical_df) == [("example.net/A?a=1&b=2",)] * 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(110_000)
    key_col = col("id")
    bloom = BlockedBloomFilter.of(keys_df.filter(key_col < 10_000), key_col)
    hits = [
        key for (key,) in collect_sorted_rows(bloom.possible_hits(keys_df, key_col))
    ]
    assert hits[:10_000] == list(range(10_000)) and 0 < len(hits) - 10_000 < 300
    assert bloom.certain_misses(keys_df, key_col).count() == 110_000 - len(hits)
