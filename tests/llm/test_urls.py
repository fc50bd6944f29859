"""Tests for Bloom filter cascade exactness and join-free, longest-match URL filtering."""

from pyspark.sql.functions import col

from tableshift.catalog import read_reference_sql
from tableshift.llm.bloom import build_cascade
from tableshift.llm.queries import URL_RULES, url_verdicts
from tableshift.llm.urls import apply_url_rules
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, get_query_plan

RULE_SCHEMA = "host string, path string, verdict string"


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(30_000).selectExpr(
        "concat('key', id) AS key", "id % 60 = 0 AS listed"
    )
    cascade = build_cascade(
        universe_df.filter("listed").select("key"), universe_df.select("key")
    )
    key, is_listed = col("key"), col("listed")
    assert len(cascade.levels) > 3
    assert universe_df.filter(cascade.levels[0].admits(key) != is_listed).count() > 100
    assert universe_df.filter(cascade.holds(key) != is_listed).isEmpty()
    assert 64 * sum(len(level.words) for level in cascade.levels) < 20 * 500


def test_verdicts_match_reference_sql_without_join_shuffle_or_udf(spark, sample):
    verdicts_df = url_verdicts(spark, sample)
    assert_matches_sql(verdicts_df, read_reference_sql("url_verdicts"), sample)
    assert not [
        operator
        for operator in ("Join", "Exchange", "Python")
        if operator in get_query_plan(verdicts_df)
    ]


def test_verdicts_for_edge_case_urls_and_rules(spark):
    rules = [
        *URL_RULES,
        ("BAD.test", None, "block"),
        (None, "/", "block"),
        ("net", "x", "block"),
    ]
    rules += [("both.test", "/", "allow"), ("both.test", "/", "block")]
    rules += [("a.tie", "/", "allow"), ("tie", "/ab", "block"), ("net", "/", None)]
    long_path = "/en/1" + "x" * 100_000
    expected = [
        (None, "", "", None, "review"),
        (None, "", "", None, "review"),
        ("", "", "", None, "review"),
        ("example.org/es/", "", "", None, "review"),
        ("http://example.org", "example.org", "", None, "review"),
        ("http://example.org?/es/", "example.org", "", None, "review"),
        ("HTTP://É.Example.ORG/ES/#x", "É.example.org", "/ES/", "org/", "allow"),
        (
            "x://a.b.example.org/es/?u=y://com/",
            "a.b.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "review"),
        ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
        ("http://www.bad.test", "www.bad.test", "", "bad.test", "block"),
        ("http://both.test/", "both.test", "/", "both.test/", "block"),
        ("http://a.tie/ab", "a.tie", "/ab", "a.tie/", "allow"),
        ("http://netx/", "netx", "/", None, "review"),
    ]
    pages_df = add_conflicting_columns(
        create_literal_df(
            spark, [(row[0], 1) for row in expected], "url string, rule int"
        )
    )
    verdicts_df = apply_url_rules(
        pages_df, create_literal_df(spark, rules, RULE_SCHEMA), default="review"
    )
    assert to_multiset(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_literal_df(spark, [("a://org/",)], "url string")
    rules_df = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    assert apply_url_rules(pages_df.filter("false"), rules_df).isEmpty()
    assert apply_url_rules(pages_df, rules_df.filter("false")).first()[-2:] == (
        None,
        "allow",
    )
