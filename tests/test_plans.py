"""Tests that query plans avoid unnecessary reads and shuffles, and results are plan-independent."""

import re

import pytest

from tableshift.catalog import discover_jobs, read_reference_sql
from tableshift.operators.changes import merge_changes
from tableshift.plans import schema
from tableshift.plans.coexistence import sync, views
from tableshift.plans.phases.tables import read_version
from tableshift.plans.quality import comparisons
from tableshift.plans.reports import counts, listings
from tableshift.sources.layout import is_out_of_range
from tableshift.sources.scan import scan_table, scan_tables
from tests.support import assert_matches_sql, get_query_plan


@pytest.mark.parametrize(
    "name",
    [
        "load_initial_database",
        "expand_consultations",
        "merge_consultation_changes",
        "coexistence_sync",
        "append_patients",
        "rekey_prescriptions",
        "undo_expand_loss",
        "reconcile_partitioned_copy",
        "cluster_duplicate_patients",
        "stream_doctor_name_sync",
    ],
)
def test_job_matches_reference_sql_when_planned_for_large_tables(
    spark, as_on_a_cluster, awkward, name
):
    assert_matches_sql(
        discover_jobs()[name](spark, awkward), read_reference_sql(name), awkward
    )


def test_report_prunes_unused_columns(spark, sample):
    plan = get_query_plan(counts.activity_summary(spark, sample))
    assert (
        "ReadSchema: struct<patient_id:bigint,consultation_date:timestamp_ntz>" in plan
    )


def test_out_of_range_filter_is_pushed_down(spark, sample):
    out_of_range_df = scan_table(spark, sample, schema.CONSULTATIONS).filter(
        is_out_of_range(schema.YEARLY_PARTITIONING)
    )
    assert "LessThan(consultation_date,2021-01-01T00:00)" in get_query_plan(
        out_of_range_df
    )


def test_latest_consultations_avoids_global_sort(spark, sample):
    plan = get_query_plan(listings.latest_consultations(spark, sample))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_consultations_view_avoids_shuffle(spark, sample):
    assert "hashpartitioning" not in get_query_plan(
        views.consultations_v2_view(spark, sample)
    )


def test_registering_views_triggers_no_jobs_even_without_broadcasts(
    spark, as_on_a_cluster, sample
):
    tables = read_version(spark, sample, schema.LIVE_TABLES)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "defining views")
    try:
        views.register_compatibility_views(tables)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert sc.statusTracker().getJobIdsForGroup("defining views") == []


def test_small_change_feed_is_merged_without_shuffling_target(spark, sample):
    target_df, changes_df = scan_tables(
        spark, sample, schema.ADDRESSES, schema.ADDRESS_CHANGES
    )
    plan = get_query_plan(
        merge_changes(target_df, changes_df.withColumnRenamed("address_id", "id"))
    )
    assert "BroadcastHashJoin LeftAnti" in plan and "partial_max_by" in plan


def test_sync_report_reads_one_column_without_joins(spark, awkward):
    plan = get_query_plan(sync.coexistence_sync(spark, awkward))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {"", "change:string"}
    assert "Join" not in plan


def test_exact_reconciliation_shuffles_full_rows_once_and_only_for_mismatches(
    spark, sample
):
    plan = get_query_plan(
        comparisons.reconcile_partitioned_copy(spark, sample), "simple"
    )
    _, shuffle_subplan = plan.split(" Exchange ")
    assert (
        shuffle_subplan.count("BroadcastHashJoin")
        == shuffle_subplan.count("LeftSemi")
        == 2
    )
