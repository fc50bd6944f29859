"""Tests for the storage layout of year-partitioned copies and for data skipping on reads."""

import itertools
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tableshift.catalog import read_reference_sql
from tableshift.functions.times import parse_periods
from tableshift.plans import schema
from tableshift.plans.coexistence.views import LEGACY_VIEW
from tableshift.plans.partitions import copies, cutover, ranges, reads, staged_copy
from tableshift.sources.store import Store
from tests.support import (
    to_multiset,
    list_files_recursively,
    get_query_plan,
    read_export,
    stopped_at_release,
    write_export,
)

BY_YEAR_TABLE_NAME = schema.BY_YEAR.name


def test_patient_filter_is_pushed_down(spark, awkward):
    assert "EqualTo(patient_id,7)" in get_query_plan(
        reads.lookup_patient_addresses(spark, awkward, patient_id=7)
    )


def test_clustered_files_are_sorted_and_disjoint(spark, as_on_a_cluster, tmp_path):
    rows = [
        {"id": id, "consultation_id": 1 if id % 2 else id % 50}
        for id in range(2000, 0, -1)
    ]
    export = write_export(tmp_path, {schema.PRESCRIPTIONS: rows})
    clustered_df = reads.cluster_prescriptions(spark, export)
    tables = [
        pq.ParquetFile(urlparse(uri).path).read().to_pylist()
        for uri in clustered_df.inputFiles()
    ]
    keys_per_file = sorted(
        [(row["consultation_id"], row["id"]) for row in table] for table in tables
    )
    assert list(itertools.chain(*keys_per_file)) == sorted(
        (r["consultation_id"], r["id"]) for r in rows
    )
    assert max(map(len, keys_per_file)) < 500


def test_partition_sizes_match_files_on_disk(spark, awkward, out):
    sizes = reads.partition_sizes(spark, awkward, out).collect()
    assert sorted(row.period for row in sizes) == schema.YEARLY_PARTITIONING.labels
    assert ("2022", 0, 0, 0, "0 bytes") in sizes
    for row in sizes:
        files = list(Path(out).rglob(f"period={row.period}/*.parquet"))
        assert row.row_count == sum(pq.read_metadata(path).num_rows for path in files)
        assert row.file_count == len(files)
        assert row.total_bytes == sum(path.stat().st_size for path in files)


def test_empty_table_has_six_empty_partitions(spark, tmp_path):
    sizes_df = reads.partition_sizes(
        spark, write_export(tmp_path, {schema.BY_YEAR: []})
    )
    assert [row.total_bytes for row in sizes_df.collect()] == [0] * 6


def test_partition_catch_up_is_idempotent(spark, awkward, out):
    first_df = copies.catch_up_partitions(spark, awkward, out)
    quarantined = to_multiset(
        Store(spark, out).read(f"{BY_YEAR_TABLE_NAME}_quarantine")
    )
    second_df = copies.catch_up_partitions(spark, awkward, out)
    assert second_df.filter("added").isEmpty()
    assert to_multiset(second_df.drop("added")) == to_multiset(first_df.drop("added"))
    assert (
        to_multiset(Store(spark, out).read(f"{BY_YEAR_TABLE_NAME}_quarantine"))
        == quarantined
        != {}
    )


def test_repair_rewrites_only_mismatched_partitions(spark, tmp_path, out):
    consultations = [
        {"id": year, "consultation_date": datetime(year, 1, 1)}
        for year in range(2021, 2024)
    ]
    tables = {schema.LIVE_CONSULTATIONS: consultations, schema.BY_YEAR: []}
    copies.repair_partitioned_copy(spark, write_export(tmp_path, tables), out)
    unchanged_partition = Store(spark, out).tables[BY_YEAR_TABLE_NAME].only(["2021"])

    updated_tables = {
        schema.LIVE_CONSULTATIONS: [consultations[0], consultations[1] | {"notes": ""}]
    }
    updated_export = write_export(tmp_path / "later", updated_tables)
    repairs_df = copies.repair_partitioned_copy(spark, updated_export, out).filter(
        "period < '2024'"
    )
    assert to_multiset(repairs_df.drop("fee_total")) == to_multiset(
        [("2021", 0, 0, 0, 1, 1), ("2022", 0, 1, 0, 0, 1), ("2023", 0, 0, 1, 0, 0)]
    )
    repaired_table = Store(spark, out).tables[BY_YEAR_TABLE_NAME]
    assert repaired_table.only(["2021"]) == unchanged_partition

    rerun_df = copies.repair_partitioned_copy(spark, updated_export, out)
    assert rerun_df.filter("unchanged != row_count").isEmpty()
    assert Store(spark, out).tables[BY_YEAR_TABLE_NAME] == repaired_table


def test_progressive_copy_commits_per_partition_and_resumes_from_last_commit(
    spark, awkward, out
):
    with stopped_at_release(3):
        staged_copy.progressive_partition_copy(spark, awkward, out)
    interrupted_store = Store(spark, out)
    assert [entry["period"] for entry in interrupted_store.notes["ledger"]] == [
        "2021",
        "2022",
    ]
    ledger_df = staged_copy.progressive_partition_copy(
        spark, awkward, out, pause_after="future"
    )
    assert [row.run_number for row in ledger_df.collect()] == [1, 1, 2, 2, 2, 2]
    assert Store(spark, out).release == 6
    assert (
        Store(spark, out).tables[BY_YEAR_TABLE_NAME].only(["2021", "2022"])
        == interrupted_store.tables[BY_YEAR_TABLE_NAME]
    )
    copied_df, quarantined_df = Store(spark, out).read_existing(
        BY_YEAR_TABLE_NAME, f"{BY_YEAR_TABLE_NAME}_quarantine"
    )
    source_rows = [
        tuple(row.values()) for row in read_export(awkward, schema.CONSULTATIONS)
    ]
    assert to_multiset(copied_df.drop("period")) + to_multiset(
        quarantined_df
    ) == to_multiset(source_rows)


@pytest.mark.parametrize(
    ("lookup", "pushed"),
    [
        (reads.lookup_patient_addresses, "EqualTo(patient_id,1)"),
        (reads.lookup_patients_by_name, "LessThan(last_name,E)"),
        (reads.lookup_doctor_consultations, "EqualTo(doctor_id,1)"),
    ],
)
def test_repeated_lookup_reuses_existing_files(spark, awkward, out, lookup, pushed):
    first_df = lookup(spark, awkward, out)
    files_before = list_files_recursively(out)
    for rerun_df in (lookup(spark, awkward, out), lookup(spark, out)):
        assert sorted(rerun_df.inputFiles()) == sorted(
            first_df.inputFiles()
        ) and pushed in get_query_plan(rerun_df)
    assert list_files_recursively(out) == files_before


def test_lookup_refreshes_when_export_changes(spark, tmp_path, out):
    names = ["De Passage", "D", "Dz", "E", "de Passage", " D"]
    patients = [
        dict(id=id, last_name=name, first_name="Patient")
        for id, name in enumerate(names)
    ]
    reads.lookup_patients_by_name(
        spark, write_export(tmp_path, {schema.PATIENTS: []}), out
    )
    export = write_export(tmp_path, {schema.PATIENTS: patients})
    matches_df = reads.lookup_patients_by_name(spark, export, out).select(
        "search_name", "id"
    )
    assert to_multiset(matches_df) == to_multiset(
        [("full_name", 0), *(("surname_range", id) for id in range(3))]
    )


def make_consultation(id: int, year: int, **overrides) -> dict:
    return {
        "id": id,
        "doctor_name": "x",
        "consultation_date": datetime(year, 1, 1),
        **overrides,
    }


def test_split_rewrites_only_future_partition_and_later_jobs_use_new_ranges(
    spark, tmp_path
):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    export = write_export(
        tmp_path, {schema.BY_YEAR: [make_consultation(y, y) for y in range(2025, 2029)]}
    )
    with stopped_at_release(1):
        ranges.split_future_period(spark, export, first_dir)
    assert not Store(spark, first_dir).tables
    first_result = to_multiset(ranges.split_future_period(spark, export, first_dir))
    assert (
        to_multiset(ranges.split_future_period(spark, export, first_dir))
        == first_result
    )
    with pytest.raises(ValueError, match="starts with 2029"):
        ranges.split_future_period(spark, first_dir, year=2029)

    split_df = ranges.split_future_period(spark, first_dir, second_dir, year=2027)
    assert [row.period for row in sorted(split_df.collect())] == [
        "2025",
        "2026",
        "2027",
        "future",
    ]
    assert {path.name for path in Path(second_dir).rglob("period=*")} == {
        "period=2027",
        "period=future",
    }
    file_counts = dict(
        reads.partition_sizes(spark, second_dir)
        .select("period", "file_count")
        .collect()
    )
    assert (len(file_counts), file_counts["2021"], file_counts["2026"]) == (8, 0, 1)
    year_df = reads.scan_one_year(
        spark, second_dir, start=datetime(2026, 1, 1), end=datetime(2027, 1, 1)
    )
    assert to_multiset(year_df.select("id")) == to_multiset([(2026,)])


@pytest.mark.parametrize(
    ("periods", "fault"),
    [
        ("a=2000-01-01/2022-01-01,b=2021-01-01/", "overlaps"),
        ("a=2024-01-01/", "without a period"),
    ],
)
def test_cutover_rejects_invalid_partition_ranges(spark, awkward, out, periods, fault):
    with pytest.raises(ValueError, match=fault):
        cutover.retire_old_consultations(
            spark, awkward, out, ranges=parse_periods(periods)
        )
    assert not Store(spark, out).tables


def test_cutover_preserves_old_rows_and_routes_appends_to_new_table(spark, tmp_path):
    cutover_dir, first_dir, second_dir = (str(tmp_path / name) for name in "abc")
    insert = {"op": "INSERT", "consultation_date": datetime(2019, 1, 1)}
    changes = [insert | {"change_seq": 5}] * 2 + [
        insert | {"change_seq": 6, "doctor_id": 404}
    ]
    tables = {
        schema.LIVE_CONSULTATIONS: [
            make_consultation(1, 2021),
            make_consultation(2, 2022, notes=""),
            make_consultation(9, 2019),
        ],
        schema.BY_YEAR: [
            make_consultation(1, 2021),
            make_consultation(1, 2030),
            make_consultation(2, 2022),
            make_consultation(3, 2023),
        ],
        schema.LIVE_PATIENTS: [{}],
        schema.DOCTORS: [],
        schema.CONSULTATION_CHANGES: changes,
    }
    final_df = cutover.retire_old_consultations(
        spark, write_export(tmp_path, tables), cutover_dir
    )
    assert sorted(final_df.select("id", "period", "outcome").collect()) == [
        (1, "2021", "same"),
        (1, "future", "differs"),
        (2, "2022", "differs"),
        (3, "2023", "copy_only"),
        (9, "archive", "carried"),
    ]
    assert to_multiset(
        Store(spark, cutover_dir).read(cutover.SUPERSEDED).select("id", "notes")
    ) == to_multiset([(2, "")])
    assert spark.table(LEGACY_VIEW).count() == 5

    cutover.append_partitioned_consultations(spark, cutover_dir, first_dir)
    extended_feed = {
        schema.CONSULTATION_CHANGES: [*changes, insert | {"change_seq": 2}]
    }
    feed_dir = write_export(tmp_path / "later", extended_feed)
    receipts_df = cutover.append_partitioned_consultations(
        spark, first_dir, second_dir, feed_dir=feed_dir
    )
    assert to_multiset(receipts_df.select("change_seq", "id")) == to_multiset(
        [(5, 10), (2, 11)]
    )
    store = Store(spark, second_dir)
    archived_df = store.read("consultations").filter("period = 'archive'")
    assert to_multiset(archived_df.select("id")) == to_multiset([(9,), (10,), (11,)])
    assert to_multiset(
        store.read(cutover.QUARANTINED_INSERTS).select("change_seq")
    ) == to_multiset([(6,)])
    assert store.notes["last_consultation_id"] == 11
