"""Tests that joins and surrogate key assignment stay correct and balanced under data skew."""

import pytest
from pyspark.sql.functions import desc

from tableshift.operators import joins
from tableshift.operators.keys import assign_surrogate_keys, get_high_water_mark
from tests.support import to_multiset, compute_max_partition_fraction, get_query_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 1 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 500 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(400).selectExpr("CAST(id AS int) AS key", "id * 2 AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_is_correct_and_balanced(as_on_a_cluster, facts, dimension, how):
    joined_df = joins.join_dimension(facts, dimension, "key", how)
    unsalted_df = facts.join(dimension, "key", how).select(*joined_df.columns)
    assert to_multiset(joined_df) == to_multiset(unsalted_df)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert (
        compute_max_partition_fraction(joined_df)
        < 0.25
        < compute_max_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize("rows", [0, 1, 100, 255, 20_000])
def test_uniform_keys_are_not_salted(spark, as_on_a_cluster, dimension, rows):
    facts_df = spark.range(rows).selectExpr("id", "id AS key")
    assert "_salt" not in get_query_plan(
        joins.join_dimension(facts_df, dimension, "key")
    )


def test_small_dimension_is_broadcast_without_shuffle(facts, dimension):
    plan = get_query_plan(joins.join_dimension(facts, dimension, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_left_join_children_spreads_hot_key_across_partitions(
    as_on_a_cluster, facts, dimension
):
    children_df = facts.filter("key != 7")
    joined_df = joins.left_join_children(dimension, children_df, "key", spread="id")
    assert to_multiset(joined_df) == to_multiset(
        dimension.join(children_df, "key", "left")
    )
    assert compute_max_partition_fraction(joined_df) < 0.25


def test_with_group_size_is_correct_and_balanced(as_on_a_cluster, facts):
    non_null_df = facts.filter("key IS NOT NULL")
    result_df = joins.with_group_size(non_null_df, "key", "count")
    assert to_multiset(result_df) == to_multiset(
        non_null_df.join(non_null_df.groupBy("key").count(), "key").select(
            *result_df.columns
        )
    )
    assert compute_max_partition_fraction(result_df) < 0.25


def test_tiled_join_handles_skew_on_both_sides(spark, as_on_a_cluster):
    left_df = spark.range(300).selectExpr(
        "id AS a", "if(id < 200, 0, if(id < 250, 1, id)) AS key"
    )
    right_df = spark.range(300).selectExpr(
        "id AS b", "if(id < 100, 0, if(id < 150, 2, id)) AS key"
    )
    joined_df = joins.tiled_join(left_df, right_df, "key", tile_rows=10)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert compute_max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("pieces", [1, 13])
def test_surrogate_keys_are_consecutive_regardless_of_partitioning(
    spark, as_on_a_cluster, pieces
):
    df = (
        spark.range(2000)
        .selectExpr("id AS place", "id > 100 AS hot")
        .repartition(pieces)
    )
    keyed_df = assign_surrogate_keys(df, [desc("hot"), desc("place")], after=2**40)
    assert compute_max_partition_fraction(keyed_df) < 0.25
    assert all(row.id == 2**40 + 2000 - row.place for row in keyed_df.collect())


def test_empty_table_has_no_surrogate_keys_and_zero_high_water_mark(spark):
    assert assign_surrogate_keys(spark.range(0).toDF("place"), ["place"]).isEmpty()
    assert get_high_water_mark(spark.range(0)) == 0
