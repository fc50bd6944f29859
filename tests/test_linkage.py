"""Compare text matching and clustering with brute force on random strings over a small alphabet."""

import itertools
import random

import pytest

from tableshift.operators.components import connected_components, build_token_edges
from tableshift.operators.linkage import link_by_substring
from tableshift.operators.similarity import build_one_edit_edges, find_similar_pairs
from tableshift.sources.scan import create_literal_df
from tests.brute_force import (
    find_component_roots,
    is_one_edit_apart,
    similar_by_trigrams,
)
from tests.support import to_multiset


def generate_random_texts(
    count: int, min_length: int, max_length: int, alphabet: str = "AB%É𠀀"
) -> list[str]:
    rng = random.Random(count)
    lengths = (rng.randint(min_length, max_length) for _ in range(count))
    return sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})


def create_text_df(spark, texts):
    return create_literal_df(spark, [(text,) for text in texts], "text string")


def test_link_by_substring_finds_all_matches(spark, as_on_a_cluster):
    texts = [*generate_random_texts(150, 0, 14), "x" * 5000 + "needle at the end"]
    patterns = [
        *generate_random_texts(200, 2, 7),
        "\\",
        "",
        " ab ",
        "AB",
        "Needle at the end",
    ]
    dimension_df = create_literal_df(
        spark, enumerate(patterns), "id bigint, needle string"
    )
    normalized_patterns = [pattern.strip(" ").upper() for pattern in patterns]
    matches_by_text = {
        text: [
            pattern_id
            for pattern_id, pattern in enumerate(normalized_patterns)
            if pattern and pattern in text.upper()
        ]
        for text in texts
    }
    expected = [
        (text, min(ids), len(ids)) for text, ids in matches_by_text.items() if ids
    ]
    links_df = link_by_substring(
        create_text_df(spark, [*texts, None]), dimension_df, "needle"
    )
    assert to_multiset(links_df) == to_multiset(expected)


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    keys = generate_random_texts(250, 4, 7) + ["Z" * length for length in range(28, 36)]
    keys += ["YX" * 1500 + suffix for suffix in ("", "A", "BB")]
    keys_df = create_literal_df(spark, enumerate(keys), "id bigint, key string")
    edges = [
        (keys[src], keys[dst]) for src, dst in build_one_edit_edges(keys_df).collect()
    ]
    brute_force_edges = [
        pair for pair in itertools.combinations(keys, 2) if is_one_edit_apart(*pair)
    ]
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert find_component_roots(edges) == find_component_roots(brute_force_edges) != {}


def test_shared_token_produces_one_edge_per_record(spark):
    tokens_df = spark.range(1000).selectExpr("id", "if(id < 900, -1, id) AS token")
    assert build_token_edges(tokens_df).count() == 900


def test_distributed_connected_components_converges_on_chains_and_hubs(
    spark, as_on_a_cluster
):
    chain = random.Random(1).sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((9999, leaf) for leaf in range(1000, 1300))]
    edges += [(5000, 5000), (6001, 6000), (6000, 6001)]
    edges_df = create_literal_df(spark, edges, "one bigint, other bigint")
    roots_df = connected_components(edges_df, edges_in_memory=50)
    assert dict(roots_df.collect()) == find_component_roots(edges)


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(
        create_literal_df(spark, [], "one string, other string")
    ).isEmpty()


@pytest.mark.parametrize(
    "crowded", [1000, 1], ids=["never split", "split to the last level"]
)
def test_find_similar_pairs_has_at_least_90_percent_recall(spark, crowded):
    keys = [
        "AB",
        *(
            f"COMMON SURNAME {suffix}"
            for suffix in generate_random_texts(120, 1, 8, "ABCDEFG")
        ),
    ]
    expected = similar_by_trigrams(keys, 0.7)
    actual = to_multiset(find_similar_pairs(create_text_df(spark, keys), 0.7, crowded))
    assert actual <= to_multiset(expected)
    assert len(actual) >= 0.9 * len(expected) > 100
