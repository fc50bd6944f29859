"""Tests that the language model trains on labels and predicts from text alone."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tableshift.llm import language
from tableshift.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tableshift.llm.queries import document_languages
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    add_conflicting_columns,
    make_documents,
    prose,
    read_sample_rows,
)
from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(i, 80, lang), lang) for lang in SYLLABLES for i in range(40)]
    rows += [
        (None, None, "en"),
        (1, "", "de"),
        (2, prose(2), None),
        (3, prose(3), "und"),
        rows[0],
    ]
    return train_language_model(
        add_conflicting_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA)),
        docs_per_language=20,
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample, "documents")
    }
    predictions = document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_german = f"{prose(90, 20_000, 'en')} {prose(91, 100_000, 'de')}"
    texts = [None, "", " 12 ?! \u0301 🙂", prose(92, 9, "ru").upper(), mostly_german]
    predictions = sorted(
        identify_languages(make_documents(spark, texts), model).collect()
    )
    assert [row[1:] for row in predictions] == [*[("und", 0)] * 3, ("ru", 1), ("de", 1)]


def test_prediction_is_independent_of_other_texts_in_batch(spark, model):
    docs_df = make_documents(
        spark, ["er", prose(1, 50, "ru"), "er", "", "er", "sch"]
    ).coalesce(1)
    single_score = (
        identify_languages(make_documents(spark, ["er"]), model).first().score
    )
    batch_scores = [
        row.score
        for row in identify_languages(docs_df, model).collect()
        if row.doc_id % 2 == 0
    ]
    assert batch_scores == pytest.approx([single_score] * 3) and single_score < 1


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = train_language_model(
        create_literal_df(spark, [(1, "same", "b"), (2, "same", "a")], DOCUMENT_SCHEMA)
    )
    assert identify_languages(make_documents(spark, ["same"]), tied_model).first()[
        1:
    ] == ("a", 0.5)


def test_filter_drops_unknown_scripts_and_preserves_schema_and_duplicates(spark, model):
    rows = [(None, prose(95), None)] * 2 + [(2, "漢字漢字", "en"), (3, "1 2 3", "en")]
    docs_df = add_conflicting_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
    filtered_df = drop_unidentified(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id", "text", "lang")) == to_multiset(
        rows[:2]
    )


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    empty_df = create_literal_df(spark, [], DOCUMENT_SCHEMA)
    untrained_model = train_language_model(empty_df)
    docs_df = make_documents(spark, ["word", "42"])
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert to_multiset(identify_languages(docs_df, untrained_model)) == to_multiset(
        [(0, "und", 1), (1, "und", 0)]
    )
    assert [
        row.text for row in drop_unidentified(docs_df, untrained_model).collect()
    ] == ["word"]


def test_scoring_few_languages_skips_ngram_sort(model, monkeypatch):
    monkeypatch.setattr(
        np, "unique_counts", lambda _: pytest.fail("n-grams were sorted")
    )
    predictions = model._predict(pa.array([prose(7, 50, lang) for lang in SYLLABLES]))
    assert predictions.field("lang_pred").to_pylist() == list(SYLLABLES)


@pytest.mark.parametrize("window", [1, 5, 2**16])
@pytest.mark.parametrize(
    "texts", [[""], ["", "a"], [*EDGE_CASE_TEXTS, "er", "er", "er " * 40, "ge он"]]
)
def test_scores_match_with_and_without_ngram_aggregation(
    model, monkeypatch, texts, window
):
    texts = pa.array(texts).fill_null("")
    with monkeypatch.context() as patch:
        patch.setattr(language, "_FEW_LANGUAGES", 0)
        expected = model._predict(texts)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", window)
    assert model._predict(texts).to_pylist() == expected.to_pylist()


def test_preserves_null_and_duplicate_keys(spark, model):
    rows = [
        (None, prose(3, 50, "de"), None),
        *[(1, prose(4), "en")] * 2,
        (1, None, "en"),
    ]
    result_df = identify_languages(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), model
    )
    assert to_multiset(result_df) == to_multiset(
        [(None, "de", 1), (1, "en", 1), (1, "en", 1), (1, "und", 0)]
    )
