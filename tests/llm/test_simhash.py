"""Tests that SimHash fingerprints and near-duplicate clusters match a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tableshift.llm.queries import document_clusters
from tableshift.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    compute_connected_components,
    prose,
    read_sample_rows,
)
from tests.support import to_multiset, get_query_plan


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)]
        for column in zip(*hash_bits, strict=True)
    ]
    return int("0" + "".join(majority_bits), 2)


def compute_expected_clusters(fingerprints: dict, max_distance: int = 4) -> dict:
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    ]
    return compute_connected_components(list(fingerprints), edges)


def test_sample_clusters_match_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_expected_clusters(fingerprints).items()
    ]
    assert to_multiset(document_clusters(spark, sample)) == to_multiset(expected)


def test_fingerprints_cover_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c",
        "a b c d e",
        prose(0, 270_000),
        prose(1),
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    actual = find_near_duplicates(make_documents(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {
        row.doc_id: row.component_id for row in actual
    } == compute_expected_clusters(fingerprints)


@pytest.mark.parametrize(
    "distance, block_rows", [(4, 8192), (4, 12), (0, 12), (7, 100)]
)
def test_components_match_brute_force_for_any_index_partitioning(
    spark, distance, block_rows
):
    rng, fingerprints = random.Random(1), [0, -1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([2, 4, 4, 5, 7, 8, 30]))
        )
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    fingerprints_df = create_literal_df(
        spark, zip(set(fingerprints)), "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, block_rows).collect()
    assert compute_connected_components(
        fingerprints, edges
    ) == compute_expected_clusters({value: value for value in fingerprints}, distance)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    long_text = prose(1, 3000)
    rows = [
        (7, long_text),
        (5, long_text + " end"),
        (None, long_text),
        (None, prose(2)),
        (3, None),
        (4, ""),
    ]
    rows += [(9, prose(3))] * 2 + [(100 + i, prose(4)) for i in range(300)]
    docs_df = add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "id")) == to_multiset(
        [(doc_id, "id") for doc_id in (5, None, 3, 9, 100)]
    )
    components_df = (
        find_near_duplicates(docs_df)
        .filter("doc_id IS NULL OR doc_id = 9")
        .drop("fingerprint")
    )
    assert to_multiset(components_df) == to_multiset(
        [(None, 5), (None, None), (9, 9), (9, 9)]
    )


def test_texts_are_shuffled_only_once(spark, as_on_a_cluster):
    deduplicated_df = drop_near_duplicates(
        create_literal_df(spark, [(1, "a")], "doc_id bigint, text string")
    )
    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", get_query_plan(deduplicated_df)
    )
    assert sum("row#" in columns for columns in exchange_inputs) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
