"""Tests that the round-trip dry run checks every column but shuffles only those that changed."""

import re

import pytest
from pyspark.sql.functions import col

from tableshift.catalog import read_reference_sql
from tableshift.operators.joins import join_dimension
from tableshift.operators.reconcile import column_loss
from tableshift.plans.phases.rollback import round_trip_loss
from tableshift.sources.scan import create_literal_df
from tests.support import (
    assert_matches_sql,
    to_multiset,
    executed_plans,
    get_query_plan,
    settings,
)


def test_unchanged_columns_are_never_shuffled(spark, awkward, as_on_a_cluster):
    with executed_plans(spark) as plans:
        report_df = round_trip_loss(spark, awkward)
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert {"doctor_name", "city", "gender"} <= shuffled_columns
    assert (
        not {"symptoms", "diagnosis", "notes", "fee_amount", "ssn", "email"}
        & shuffled_columns
    )
    assert_matches_sql(report_df, read_reference_sql("round_trip_loss"), awkward)


def test_column_loss_counts_changes_in_columns_not_expected_to_change(spark):
    ddl = "id int, kept string, swapped string, emptied string, suspect string"
    before_df = create_literal_df(
        spark, [(1, "a", "b", "", "d"), (2, None, "c", None, "e")], ddl
    )
    after_df = create_literal_df(
        spark, [(1, "a", "c", None, "d"), (2, None, "b", "", None)], ddl
    )
    loss_df = column_loss(before_df, after_df, ["id"], suspects=["suspect"])
    expected_losses = [("swapped", 2, 0, 2), ("emptied", 2, 1, 1), ("suspect", 2, 1, 0)]
    assert to_multiset(loss_df) == to_multiset(
        [("id", 2, 0, 0), ("kept", 2, 0, 0), *expected_losses]
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(None, "a"), (1, "b")], (2, 1, 0)),
        ([(1, "a"), (1, "b")], (4, 0, 2)),
        ([], (0, 0, 0)),
    ],
)
def test_null_join_keys_never_match_and_duplicate_keys_fan_out(spark, rows, expected):
    df = create_literal_df(spark, rows, "id int, text string")
    loss_df = column_loss(df, df, ["id"])
    assert to_multiset(loss_df) == to_multiset(
        [("id", expected[0], 0, 0), ("text", *expected)]
    )


def test_prunable_join_preserves_rows_for_duplicate_keys(spark, as_on_a_cluster):
    fact_df = create_literal_df(spark, [(1, 7), (2, None)], "id int, key int")
    dim_df = create_literal_df(
        spark, [(7, "a"), (7, "b"), (None, "c")], "key int, label string"
    )
    joined_df = join_dimension(fact_df, dim_df, "key", prunable=True)
    assert to_multiset(joined_df) == to_multiset(
        [(1, 7, "a"), (1, 7, "b"), (2, None, None)]
    )
    assert to_multiset(joined_df.select("id")) == to_multiset([(1,), (1,), (2,)])


@pytest.mark.parametrize("key", ["id % 500", "if(id % 5 = 0, 0, id % 500)"])
def test_prunable_join_is_eliminated_when_unused_and_supports_skew_join(
    spark, as_on_a_cluster, key
):
    fact_df = spark.range(20_000, numPartitions=4).selectExpr("id", f"{key} AS key")
    dim_df = spark.range(500).selectExpr("id AS key", "-id AS label")
    joined_df = join_dimension(fact_df, dim_df, "key", prunable=True)
    assert "Exchange" not in get_query_plan(joined_df.drop("label"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        sums_df = joined_df.select(col("key") + col("label"))
        assert to_multiset(sums_df) == {(0,): 20_000} and "skew=true" in get_query_plan(
            sums_df
        )
