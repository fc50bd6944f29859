"""Verify exactly-once stream processing across restarts, late files and any batch boundaries."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableshift.catalog import has_reference_sql, discover_jobs, read_reference_sql
from tableshift.plans import schema
from tableshift.plans.coexistence import views
from tableshift.plans.coexistence.sync import DOCTOR_NAME_SYNC, stop_syncs
from tableshift.plans.partitions.cutover import append_partitioned_consultations
from tableshift.plans.partitions.reads import partition_sizes
from tableshift.plans.phases.contract import contract_database
from tableshift.plans.phases.rollback import undo_expand_database
from tableshift.plans.settings import RUN_TIME
from tableshift.sources.scan import export_file_name
from tableshift.sources.store import Store
from tableshift.streaming import maintained, monitors, runner, sync
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    to_multiset,
    stopped_at_release,
    write_export,
)

STREAMING_JOBS = [
    name
    for name in discover_jobs()
    if name.startswith("stream_") and has_reference_sql(name)
]


def deliver(export_dir: str, spec, rows: list[dict]) -> None:
    feed_dir = Path(export_dir) / export_file_name(spec)
    feed_dir.mkdir(exist_ok=True)
    temp_file = feed_dir / "_unfinished"
    pq.write_table(build_arrow_table(spec, rows), temp_file)
    temp_file.rename(feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_failures_before_and_after_publish(
    spark, awkward, out, monkeypatch, name
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    for published in (False, True):
        with stopped_at_release(3, published=published):
            discover_jobs()[name](spark, awkward, out)
    assert_matches_sql(
        discover_jobs()[name](spark, awkward, out), read_reference_sql(name), awkward
    )
    assert Store(spark, out).notes["last_batch"] == 2


def test_streaming_append_matches_batch_job_across_restarts_without_id_gaps(
    spark, awkward, out, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    for published in (False, True):
        with stopped_at_release(3, published=published):
            sync.stream_partitioned_append(spark, awkward, out)
    stream_df = sync.stream_partitioned_append(spark, awkward, out)
    batch_df = append_partitioned_consultations(spark, awkward, f"{out}-at-once")
    assert (
        to_multiset(stream_df.drop("id"))
        == to_multiset(batch_df.drop("id"))
        != to_multiset([])
    )
    assert to_multiset(stream_df.select("id")) == to_multiset(batch_df.select("id"))
    stream_table, batch_table = (
        Store(spark, path).read(schema.BY_YEAR.name) for path in (out, f"{out}-at-once")
    )
    assert to_multiset(stream_table.drop("id")) == to_multiset(batch_table.drop("id"))
    assert to_multiset(stream_df.select(*stream_table.columns)) <= to_multiset(
        stream_table
    )


@pytest.mark.parametrize("waiting_share", [0, 1000], ids=["merged", "waiting"])
def test_late_update_does_not_restore_deleted_rows_or_rewrite_other_partitions(
    spark, tmp_path, out, monkeypatch, waiting_share
):
    def make_change(change_seq, op, id, year):
        date_field = {"consultation_date": datetime(year, 1, 1)}
        return dict(change_seq=change_seq, op=op, consultation_id=id) | date_field

    monkeypatch.setattr(maintained, "WAITING_SHARE", waiting_share)
    initial_rows = [
        {"id": id, "consultation_date": datetime(2020 + id, 1, 1)} for id in (1, 2, 3)
    ]
    export_dir = write_export(tmp_path, {schema.BY_YEAR: initial_rows})
    feed = schema.CONSULTATION_CHANGES
    deliver(
        export_dir,
        feed,
        [make_change(5, "DELETE", 1, 2021), make_change(6, "UPDATE", 2, 2030)],
    )
    sync.stream_partitioned_upsert(spark, export_dir, out)
    deliver(
        export_dir,
        feed,
        [make_change(1, "UPDATE", 1, 2024), make_change(2, "UPDATE", 2, 2024)],
    )
    result_df = sync.stream_partitioned_upsert(spark, export_dir, out)
    assert to_multiset(result_df.select("id", "period")) == to_multiset(
        [(2, "future"), (3, "2023")]
    )
    initial, latest = (
        Store(spark, out, release).tables[schema.BY_YEAR.name] for release in (1, None)
    )
    assert initial.only(["2023"]) == latest.only(["2023"])
    sizes_df = partition_sizes(spark, out).filter("row_count > 0")
    assert to_multiset(sizes_df.select("period", "row_count")) == to_multiset(
        [("2023", 1), ("future", 1)]
    )
    assert to_multiset(views.consultations_legacy_view(spark, out)) == to_multiset(
        result_df.drop("period")
    )


@pytest.mark.parametrize(
    ("filler_bytes", "from_input"),
    [(0, False), (2**20, False), (0, True)],
    ids=["small", "over_16_mib", "from_the_syncs_input"],
)
@pytest.mark.parametrize("phase", [undo_expand_database, contract_database])
def test_readers_and_phases_see_all_writes_from_sync_in_follow_mode(
    spark, tmp_path, out, monkeypatch, phase, filler_bytes, from_input
):
    monkeypatch.setattr(runner, "FOLLOW_INTERVAL", "1 second")
    # Use random bytes as dummy ciphertext, solely to increase the table size.
    patients = [
        {"id": id, "ssn_encrypted": os.urandom(filler_bytes)} for id in range(1, 19)
    ]
    default_tables = {spec: [{"doctor_id": 1}] for spec in schema.LIVE_TABLES}
    export_dir = write_export(
        tmp_path, default_tables | {schema.LIVE_PATIENTS: patients}
    )
    feed = schema.ADDRESS_CHANGES
    phase_output_dir = str(tmp_path / "after")
    deliver(export_dir, feed, [{"change_seq": 1, "city": "First"}])
    with ThreadPoolExecutor() as pool:
        sync_future = pool.submit(
            sync.stream_address_sync, spark, export_dir, out, follow=True
        )
        try:
            while (
                Store(spark, out).notes.get("last_batch") != 0
                and not sync_future.done()
            ):
                time.sleep(0.2)
            for current_df in (
                Store(spark, out).read("patients"),
                views.patients_v2_view(spark, out),
            ):
                assert to_multiset(
                    current_df.select("id", "city").dropna()
                ) == to_multiset([(1, "First")])
            deliver(
                export_dir, feed, [{"change_seq": 2, "patient_id": 2, "city": "Second"}]
            )
            phase(spark, export_dir if from_input else out, phase_output_dir)
        finally:
            stop_syncs(spark, export_dir)
    assert to_multiset(sync_future.result().select("id", "city")) == to_multiset(
        [(1, "First"), (2, "Second")]
    )
    written_rows = (
        Store(spark, phase_output_dir).read("patients").drop("ssn_encrypted").collect()
    )
    synced_cities = {
        row.id: row.asDict().get("city")
        for row in written_rows
        if row.updated_at == RUN_TIME
    }
    assert synced_cities == (
        {1: None, 2: None} if phase is contract_database else {1: "First", 2: "Second"}
    )


def test_address_monitor_skips_files_outside_batch_key_range(
    spark, as_on_a_cluster, tmp_path, out
):
    addresses = [{"id": id, "patient_id": id} for id in range(1, 801)]
    export_dir = write_export(tmp_path, {schema.ADDRESSES: addresses})
    feed = schema.ADDRESS_CHANGES
    (Path(export_dir) / export_file_name(feed)).mkdir()
    assert monitors.stream_primary_address_watch(spark, export_dir, out).isEmpty()
    out_of_range_files = [
        path
        for path in Path(out).glob("address_*/*/*.parquet")
        if pq.read_metadata(path).row_group(0).column(0).statistics.min > 300
    ]
    for path in out_of_range_files:
        # Deliberately corrupt the file: the footer stays readable, but reading any row would fail.
        path.write_bytes(b"PAR1" + b"\xff" * 40 + path.read_bytes()[44:])
        path.with_name(f".{path.name}.crc").unlink()
    deliver(export_dir, feed, [{"op": "UPDATE", "address_id": 2, "patient_id": 1}])
    violations_df = monitors.stream_primary_address_watch(spark, export_dir, out)
    assert len(out_of_range_files) > 4 and to_multiset(violations_df) == to_multiset(
        [(1, 2, 2, "several_primaries")]
    )


def test_stream_raises_when_feed_file_is_overwritten(spark, tmp_path, out):
    export_dir = write_export(
        tmp_path, {schema.DOCTORS: [], schema.CONSULTATION_CHANGES: []}
    )
    assert sync.stream_doctor_name_sync(spark, export_dir, out).isEmpty()
    write_export(tmp_path, {schema.CONSULTATION_CHANGES: [{}]})
    with pytest.raises(ValueError, match="must be a folder"):
        sync.stream_doctor_name_sync(spark, export_dir, out)


def test_stream_raises_when_checkpoint_is_missing(spark, awkward, out):
    Store(spark, out).publish(stream=DOCTOR_NAME_SYNC, last_batch=5)
    with pytest.raises(FileNotFoundError, match="progress"):
        sync.stream_doctor_name_sync(spark, awkward, out)
