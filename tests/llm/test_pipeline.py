"""Tests that each stage applies its filter and only clean, deduplicated documents are packed."""

import pytest

import corpus_pipeline
from tableshift.sources.scan import create_literal_df
from tableshift.sources.scratch import stage
from tableshift.sources.store import Store
from tests.llm.corpus import SYLLABLES, add_conflicting_columns, prose
from tests.llm.test_packing import count_gapless_sequences, compute_expected_pieces
from tests.support import to_multiset, stopped_at_release

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
CLEAN_DOCS = [
    (i, prose(i, 400, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 8)
]
CLEAN_DOCS += [
    (30, prose(30, 40_000), "en"),
    (31, prose(31), None),
    (None, prose(32), "en"),
]
LOW_QUALITY_DOCS = [(40, None, "en"), (41, "", None), (42, prose(42).upper(), "en")]
FOREIGN_LANGUAGE_DOCS = [(50, " ".join(chr(0x4E00 + i) * 4 for i in range(12)), None)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (60, *CLEAN_DOCS[1][1:]),
    (61, prose(30, 40_000) + " more", "en"),
]


def test_each_stage_drops_expected_documents_and_preserves_schema(spark):
    docs_df = input_df = add_conflicting_columns(
        create_literal_df(
            spark,
            CLEAN_DOCS + LOW_QUALITY_DOCS + FOREIGN_LANGUAGE_DOCS + DUPLICATE_DOCS,
            DOCUMENT_SCHEMA,
        )
    )
    expected_per_stage = [
        CLEAN_DOCS + FOREIGN_LANGUAGE_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS,
    ]
    for (_, transform), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_per_stage, strict=True
    ):
        docs_df = stage(transform(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(docs_df.select("doc_id")) == to_multiset(
            [row[:1] for row in expected]
        )


def test_run_packs_exactly_the_clean_documents(spark, out):
    docs_df = add_conflicting_columns(
        create_literal_df(
            spark,
            CLEAN_DOCS + LOW_QUALITY_DOCS + FOREIGN_LANGUAGE_DOCS + DUPLICATE_DOCS,
            DOCUMENT_SCHEMA,
        )
    )
    docs_df.write.parquet(f"{out}/documents.parquet")
    pieces = corpus_pipeline.run(spark, out).collect()
    assert to_multiset([piece[:5] for piece in pieces]) == compute_expected_pieces(
        {row[0]: row[1] for row in CLEAN_DOCS}
    )
    assert (
        count_gapless_sequences(pieces)
        < sum(piece.length for piece in pieces) / 4096 + 2
    )


def test_publish_resumes_unless_input_changed(spark, tmp_path, out, monkeypatch):
    executed_stages = []
    corpus_dir = str(tmp_path / "corpus")

    def make_drop_stage(doc_id: int):
        def transform(spark, docs_df, sf_dir):
            executed_stages.append(doc_id)
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"without_{doc_id}", transform

    def publish_and_read_ids() -> list[int]:
        final_df = corpus_pipeline.publish(spark, corpus_dir, out).read("without_2")
        return sorted(row.doc_id for row in final_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    add_conflicting_columns(spark.range(4).toDF("doc_id")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    with stopped_at_release(2):
        publish_and_read_ids()
    assert publish_and_read_ids() == publish_and_read_ids() == [
        3
    ] and executed_stages == [0, 1, 1, 2]
    new_docs_df = add_conflicting_columns(spark.range(4, 5).toDF("doc_id"))
    new_docs_df.write.parquet(f"{corpus_dir}/documents.parquet", mode="append")
    assert publish_and_read_ids() == [3, 4] and executed_stages[4:] == [0, 1, 2]


def test_publish_refuses_to_overwrite_another_jobs_output(spark, sample, out):
    Store(spark, out).publish(version=2)
    with pytest.raises(ValueError, match="another job"):
        corpus_pipeline.publish(spark, sample, out)


def test_empty_input_returns_no_rows(spark, out):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{out}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, out).isEmpty()
