"""Tests that quality metrics are exact and the rule cascade short-circuits without changing results."""

from tableshift.catalog import read_reference_sql
from tableshift.llm.quality import (
    RULES,
    QualityRule,
    apply_rule_cascade,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from tableshift.llm.queries import QUALITY_METRICS, document_quality
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_matches_sql, to_multiset, get_query_plan


def test_sample_matches_reference_sql_and_quality_labels(spark, sample):
    quality_df = document_quality(spark, sample)
    assert_matches_sql(quality_df, read_reference_sql("document_quality"), sample)
    predictions = dict(
        quality_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in read_sample_rows(sample, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.99 * len(labels)


def test_metrics_cover_edge_case_and_long_texts_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e x a b c d e #|", "go " * 300_000]
    quality_df = evaluate_quality(
        make_documents(spark, texts), measures=QUALITY_METRICS
    )
    assert [row[1:6] for row in sorted(quality_df.collect())] == [
        *[(0, 0, 0, 0, 0)] * 3,
        (1, 3, 0, 0, 0),
        (2, 8, 0, 0, 0),
        (10, 22, 0, 0, 0),
        (3, 11, 0, 0, 0),
        (9, 36, 0, 1, 9),
        (12, 13, 2, 0, 10),
        (300_000, 600_000, 0, 0, 300_000),
    ]


def test_each_rule_rejects_its_target_text(spark):
    words = prose(0, 60).split()
    text_by_rule = {
        None: prose(0),
        "too_short": "only a few words",
        "repeated_passages": " ".join(words * 2),
        "repeated_lines": "".join(
            f"{word} {i}\nagain\nmore\nagain\n" for i, word in enumerate(words)
        ),
        "repeated_words": " ".join(f"{word} {word} {word}" for word in words),
        "symbols": " | ".join(words),
        "word_length": " ".join(word * 9 for word in words),
        "few_letters": " ".join(map(str, range(100, 160))),
        "shouting": prose(0).upper(),
    }
    docs_df = make_documents(spark, list(text_by_rule.values()))
    for rules in (RULES, RULES[::-1]):
        rejections_df = docs_df.select(
            "doc_id", apply_rule_cascade("text", rules)["rejected_by"]
        )
        assert dict(rejections_df.collect()) == dict(enumerate(text_by_rule))


def test_rules_are_ordered_by_rejections_per_second(spark):
    rules = [
        QualityRule("useless", lambda t: False),
        QualityRule("strict_but_slow", lambda t: sum(range(100_000)) > 0),
        QualityRule("cheap", lambda t: len(t.text) % 2 == 0),
    ]
    profiles = profile_rules(
        make_documents(spark, ["x" * size for size in range(100)]), rules, share=1.0
    )
    ranked = [(profile.rule.name, profile.rejected) for profile in profiles]
    assert ranked == [("cheap", 0.5), ("strict_but_slow", 1), ("useless", 0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda t: not t.text),
        QualityRule("divides", lambda t: 1 / len(t.text) > 1),
    ]
    rejections_df = make_documents(spark, ["", "x"]).select(
        apply_rule_cascade("text", rules)["rejected_by"]
    )
    assert to_multiset(rejections_df) == to_multiset([("empty",), (None,)])


def test_filter_preserves_schema_null_keys_and_duplicates(spark):
    rows = [(None, prose(1)), (2, prose(2)), (2, prose(2)), (3, None)]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string")
    filtered_df = drop_low_quality(add_conflicting_columns(docs_df))
    assert filtered_df.dtypes == add_conflicting_columns(docs_df).dtypes
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(rows[:3])
    assert "Exchange" not in get_query_plan(drop_low_quality(docs_df))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).isEmpty()
