"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage reads the previous stage's output. All but the last return a subset of their input rows,
with every column unchanged. The first stage drops null or empty texts, and the third removes
duplicate rows. Nulls in other columns, extra columns, and texts of any length pass through. Every
stage returns an empty result for empty input.

Run it as ``spark-submit corpus_pipeline.py CORPUS_DIR OUT_DIR``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableshift.llm.language import drop_unidentified, train_language_model
from tableshift.llm.packing import pack_pieces
from tableshift.llm.quality import drop_low_quality
from tableshift.llm.queries import document_pieces, read_table
from tableshift.llm.simhash import drop_near_duplicates
from tableshift.session import build_session
from tableshift.sources.scan import Database
from tableshift.sources.scratch import stage
from tableshift.sources.spec import TableSpec
from tableshift.sources.store import Store, open_output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop those with no confident match.

    Unlabelled documents can still pass. With no labels at all, only texts without letters are
    dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with token ids and sequence positions."""
    return pack_pieces(document_pieces(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, out_dir: str) -> Store:
    """Like ``run``, but save each stage's output in ``out_dir`` as a table named after the stage.

    An interrupted job resumes after its last completed stage. If the input documents have changed,
    it restarts from the first stage; earlier outputs remain in storage but are no longer listed.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = open_output(spark, sf_dir, out_dir, whole=True)
    source_version = Database(spark, sf_dir).origin(TableSpec("documents", fields=()))
    if store.release and "documents" not in store.notes:
        raise ValueError(f"{out_dir} holds the output of another job")
    if store.notes.get("documents") != source_version:
        store.tables.clear()
    for name, transform in STAGES:
        if name not in store:
            store.write(name, transform(spark, docs, sf_dir))
            store.publish(documents=source_version)
        docs = store.read(name)
    return store


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the corpus pipeline and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus_dir", help="a folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder, or that of a run to resume")
    options = parser.parse_args(arguments)
    store = publish(build_session(), options.corpus_dir, options.out_dir)
    for name, _ in STAGES:
        print(name, store.read(name).count())


if __name__ == "__main__":
    main()
