"""Tests that shard sizes are exact and the shuffle is uniform and deterministic."""

from collections import Counter
from math import comb
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from tableshift.llm import queries, sharding
from tableshift.llm.queries import document_shards
from tableshift.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    read_sample_rows,
    spy_on_bucket_sizes,
)
from tests.support import to_multiset, compute_max_partition_fraction, get_query_plan


def compute_expected_shard_positions(num_rows: int, num_shards: int) -> Counter:
    return to_multiset([(i % num_shards, i // num_shards) for i in range(num_rows)])


def test_sample_fills_each_slot_once_without_python_udfs(spark, sample):
    sharded_df = document_shards(spark, sample)
    expected_sizes = [
        (row["doc_id"], len(row["text"].encode()) + 1)
        for row in read_sample_rows(sample, "documents")
    ]
    assert to_multiset(
        sharded_df.select("shard", "slot")
    ) == compute_expected_shard_positions(len(expected_sizes), 8)
    assert to_multiset(sharded_df.select("doc_id", "size")) == to_multiset(
        expected_sizes
    )
    assert not [
        node
        for node in ("Python", "Arrow", "RDD", "SinglePartition")
        if node in get_query_plan(sharded_df)
    ]


def test_sizes_and_checksums_are_computed_after_shuffle(spark, sample, monkeypatch):
    def shuffle_and_corrupt(*args):
        # Simulate corruption of each shuffled text, which its size and checksum must reflect.
        return shuffle_into_shards(*args).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_corrupt)
    texts = {
        row["doc_id"]: row["text"].encode() + b"!"
        for row in read_sample_rows(sample, "documents")
    }
    result_df = document_shards(spark, sample).select("doc_id", "size", "text_crc32")
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items()]
    )


def test_communication_matrix_is_hypergeometric():
    rng = np.random.default_rng(0)
    bucket_sizes = np.array([3, 0, 5, 4])
    shard_sizes = np.array([6, 4, 2])
    matrices = np.array(
        [
            sample_communication_matrix(bucket_sizes, shard_sizes, rng)
            for _ in range(3000)
        ]
    )
    assert (matrices.sum(axis=2) == bucket_sizes).all() and (
        matrices.sum(axis=1) == shard_sizes
    ).all()
    expected_pmf = [comb(6, k) * comb(6, 5 - k) / comb(12, 5) for k in range(6)]
    assert np.bincount(matrices[:, 2, 0]) / len(matrices) == pytest.approx(
        expected_pmf, abs=0.03
    )


def test_communication_matrix_scales_to_a_trillion_rows():
    sizes = np.full(10, 10**11)
    matrix = sample_communication_matrix(sizes, sizes, np.random.default_rng(0))
    assert (matrix.sum(axis=0) == sizes).all()
    assert matrix.std() == pytest.approx(0.9 * 10**5, rel=0.25)


def test_order_is_random_and_depends_only_on_keys_and_seed(spark, as_on_a_cluster):
    df = spark.range(4000)
    sharded_df = shuffle_into_shards(df, 2, key="id")
    assert compute_max_partition_fraction(sharded_df) < 0.3
    assert to_multiset(sharded_df) == to_multiset(
        shuffle_into_shards(df.repartition(5), 2, key="id")
    )
    assert (
        len(
            to_multiset(sharded_df)
            & to_multiset(shuffle_into_shards(df, 2, key="id", seed=1))
        )
        < 10
    )
    assert np.abs(np.corrcoef(np.array(sharded_df.collect()).T)[0, 1:]).max() < 0.06


def test_hot_key_is_spread_even_when_matrix_fits_only_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MATRIX_CELLS", 3)
    bucket_sizes = spy_on_bucket_sizes(monkeypatch, sharding)
    df = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    sharded_rows = shuffle_into_shards(df, 3).collect()
    assert to_multiset(
        [row[1:] for row in sharded_rows]
    ) == compute_expected_shard_positions(3000, 3)
    assert bucket_sizes[-1].max() < 110
    nulls_per_half_shard = Counter(
        (row.shard, row.slot // 500) for row in sharded_rows if row.doc_id is None
    )
    assert list(nulls_per_half_shard.values()) == pytest.approx([1000 / 6] * 6, abs=40)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_edge_case_rows_are_sharded_and_written_with_all_columns(spark, out, shards):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 10**6]),
        (1, ""),
        (1, "other"),
        (None, "a"),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        create_literal_df(
            spark,
            [(*row, "old") for row in rows],
            "doc_id int, text string, shard string",
        )
    )
    sharded_df = shuffle_into_shards(docs_df, shards)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    write_shards(sharded_df, out)
    written_df = spark.read.parquet(out)
    assert to_multiset(
        written_df.select("shard", "slot")
    ) == compute_expected_shard_positions(len(rows), shards)
    assert to_multiset(written_df.select("doc_id", "text", "lane")) == to_multiset(
        [(*row, "lane") for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(spark.range(0), 8, key="id").isEmpty()
