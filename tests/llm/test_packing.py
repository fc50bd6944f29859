"""Tests that every token is packed exactly once, into a near-minimal number of sequences."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from tableshift.llm import packing, queries
from tableshift.llm.bpe import resolve_tokenizer_path
from tableshift.llm.configurations import find_best_configurations, plan_sequences
from tableshift.llm.packing import assemble_sequences, pack_pieces
from tableshift.llm.queries import TOKENIZER_FILE, document_pieces, packed_documents
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    read_sample_rows,
    spy_on_bucket_sizes,
)
from tests.support import (
    to_multiset,
    executed_plans,
    compute_max_partition_fraction,
    settings,
)


def compute_expected_pieces(texts: dict[int, str | None]) -> Counter:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    pieces = []
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    for doc_id, encoding in zip(texts, encodings, strict=True):
        ids = np.array([*encoding.ids, 1], "<u4")
        for index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            pieces.append(
                (doc_id, index, 4096 * index, len(piece), crc32(piece.tobytes()))
            )
    return to_multiset(pieces)


def count_gapless_sequences(pieces: list, capacity: int = 4096) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_sample_is_packed_within_one_sequence_of_lower_bound(spark, sample):
    pieces = packed_documents(spark, sample).collect()
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    assert to_multiset([piece[:5] for piece in pieces]) == compute_expected_pieces(
        texts
    )
    assert (
        count_gapless_sequences(pieces)
        < sum(piece.length for piece in pieces) / 4096 + 2
    )


def test_checksums_are_computed_after_packing(spark, sample, monkeypatch):
    def pack_and_corrupt(pieces_df):
        # Simulate corruption: truncate each packed piece to its first ID, which the checksum must reflect.
        return pack_pieces(pieces_df).withColumn("ids", substring("ids", 1, 4))

    monkeypatch.setattr(queries, "pack_pieces", pack_and_corrupt)
    result_df = packed_documents(spark, sample).select("doc_id", "piece", "ids_crc32")
    pieces = document_pieces(queries.read_table(spark, sample, "documents")).collect()
    assert to_multiset(result_df) == to_multiset(
        [(row.doc_id, row.piece, crc32(row.ids[:4])) for row in pieces]
    )


def test_splits_only_documents_longer_than_sequence_length(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, "b " * 300_000]
    packed_df = pack_pieces(document_pieces(make_documents(spark, texts)))
    expected = compute_expected_pieces(dict(enumerate(texts)))
    assert to_multiset(packed_df.drop("ids", "sequence_id", "offset")) == expected
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.offsets


def test_knapsack_matches_brute_force():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([2.9, 5.2, 7.1, 11.6])
    feasible = np.array(
        [counts for counts in product(range(11), repeat=4) if sizes @ counts <= 31]
    )
    best = find_best_configurations(sizes, prices, 31)
    assert (best @ sizes <= 31).all()
    assert best @ prices == pytest.approx(
        [(feasible[size_counts > 0] @ prices).max() for size_counts in feasible.T]
    )


@pytest.mark.parametrize("scale", [100, 10**10])
def test_linear_program_finds_optimum_that_greedy_packing_misses(scale):
    histogram = {2058: 6 * scale, 1044: 6 * scale, 1034: 6 * scale, 1004: 12 * scale}
    assert sum(copies for _, copies in plan_sequences(histogram, 4096)) == 9 * scale


def test_short_pieces_follow_linear_program_solution():
    # Twelve long and five short pieces fit in one sequence; longest-first packing fits only sixteen.
    assert (
        sum(copies for _, copies in plan_sequences({245: 12_000, 230: 5000}, 4096))
        == 1000
    )


@pytest.mark.parametrize("seed", range(4))
def test_plan_covers_histogram_exactly(seed):
    lengths = np.random.default_rng(seed).integers(1, 201, 10**seed)
    histogram = Counter(lengths.tolist())
    planned_counts = Counter()
    for layout, copies in plan_sequences(histogram, 200):
        assert sum(length * count for length, count in layout.items()) <= 200
        planned_counts.update(
            {length: count * copies for length, count in layout.items()}
        )
    assert planned_counts == histogram


def test_skewed_length_is_numbered_across_partitions(spark, as_on_a_cluster):
    pieces_df = spark.range(3000).selectExpr("id", "if(id < 2000, 3, 4) AS length")
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert (
        count_gapless_sequences(packed_df.collect(), 10) == 1000
        and compute_max_partition_fraction(packed_df) < 0.3
    )


def test_packs_duplicate_rows_and_leaves_empty_pieces_unassigned(spark):
    pieces_df = add_conflicting_columns(
        create_literal_df(spark, [(5,), (5,), (5,), (0,), (None,)], "length int")
    )
    packed_rows = pack_pieces(pieces_df, capacity=10).collect()
    assert (
        count_gapless_sequences([piece for piece in packed_rows if piece.length], 10)
        == 2
    )
    assert [piece[-2:] for piece in packed_rows if not piece.length] == [
        (None, None)
    ] * 2
    assert {piece.group for piece in packed_rows} == {"group"}
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces_df, capacity=4)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(document_pieces(make_documents(spark, []))).collect() == []


def test_heavily_duplicated_row_is_spread_across_buckets(spark, monkeypatch):
    bucket_sizes = spy_on_bucket_sizes(monkeypatch, packing)
    pieces_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "4 AS length"
    )
    packed_df = pack_pieces(pieces_df, capacity=12).select("sequence_id", "offset")
    assert to_multiset(packed_df) == to_multiset(product(range(1000), (0, 4, 8)))
    assert bucket_sizes[-1].filter("count > 110").isEmpty()


def test_token_ids_are_never_shuffled_or_broadcast(spark, sample, as_on_a_cluster):
    with executed_plans(spark) as plans:
        packed_documents(spark, sample).collect()
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    exchanged_columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert (
        "digest" in exchanged_columns and not {"row", "ids", "text"} & exchanged_columns
    )


@pytest.mark.parametrize("split_bytes", ["2k", "128m"])
@pytest.mark.parametrize("key", ["id", "nullif(id % 1500, 7)", "if(id % 3 = 0, 1, id)"])
def test_in_place_numbering_matches_shuffle_based_numbering(
    spark, as_on_a_cluster, monkeypatch, key, split_bytes
):
    keys_df = spark.range(3000, numPartitions=13).selectExpr(f"{key} AS doc_id")
    ids_expr = "CAST(repeat(string(doc_id), nullif(doc_id % 4, 3)) AS binary) AS ids"
    pieces_df = keys_df.selectExpr("doc_id", "doc_id % 5 AS length", ids_expr)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        in_place_df = pack_pieces(pieces_df, capacity=10)
    monkeypatch.setattr(packing, "number_in_place", packing.number_in_groups)
    shuffled_df = pack_pieces(pieces_df, capacity=10)
    assert in_place_df.schema == shuffled_df.schema and to_multiset(
        in_place_df
    ) == to_multiset(shuffled_df)


def test_preserves_invalid_utf8_and_legacy_dates_in_passthrough_columns(spark):
    # Synthetic edge cases: an invalid UTF-8 byte and a date skipped by the Gregorian calendar reform.
    edge_case_exprs = "CAST(X'FF' AS string) AS name", "DATE'1582-10-10' AS day"
    packed_df = pack_pieces(
        spark.range(1).selectExpr("1 AS length", "X'01000000' AS ids", *edge_case_exprs)
    )
    assert to_multiset(packed_df.selectExpr("hex(name)", "string(day)")) == to_multiset(
        [("FF", "1582-10-10")]
    )


def test_packing_preserves_session_batch_size(spark):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    with settings(spark, {conf_key: "1000"}):
        pack_pieces(spark.range(1).selectExpr("1 AS length", "X'01000000' AS ids"))
        assert spark.conf.get(conf_key) == "1000"
