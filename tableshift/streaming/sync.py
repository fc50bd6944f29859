"""Streaming jobs that apply the change data capture (CDC) feeds."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators.changes import SEQUENCE_COLUMN, is_upsert
from tableshift.operators.children import APPLIED_SEQ, select_primary_upserts
from tableshift.plans.coexistence.sync import (
    ADDRESS_SYNC,
    DOCTOR_NAME_SYNC,
    SYNCED_COLUMNS,
    resolve_doctor_names,
    patient_audit_columns,
    require_syncs_allowed,
)
from tableshift.plans.partitions.cutover import (
    RECEIPTS,
    append_inserts,
    open_for_inserts,
)
from tableshift.plans.partitions.ranges import open_by_year_table
from tableshift.plans.schema import (
    ADDRESS_CHANGES,
    ADDRESS_LINK,
    CONSULTATION_CHANGES,
    DOCTORS,
    LIVE_PATIENTS,
)
from tableshift.plans.settings import RUN_TIME
from tableshift.session import run_concurrently
from tableshift.sources.layout import (
    is_out_of_range,
    quarantine_table_name,
    write_with_quarantine,
)
from tableshift.sources.scan import scan_table
from tableshift.sources.store import open_output
from tableshift.streaming.feeds import deduplicate_batch, open_feed
from tableshift.streaming.maintained import (
    PartitionedMergeOnReadTable,
    MergeOnReadTable,
)
from tableshift.streaming.runner import run_stream

NAMED_CHANGES = "named_changes"
QUARANTINED_CHANGES = quarantine_table_name(CONSULTATION_CHANGES.name)


def stream_address_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    follow: bool = False,
) -> DataFrame:
    """Sync each patient's inline address to the latest primary upsert; return updated patients."""
    require_syncs_allowed(spark, data_dir)
    store = open_output(spark, data_dir, out_dir)
    if LIVE_PATIENTS.name not in store:
        store.write(LIVE_PATIENTS.name, scan_table(spark, data_dir, LIVE_PATIENTS))
    patients = MergeOnReadTable(store, LIVE_PATIENTS.name)
    feed = open_feed(store, feed_dir or data_dir, ADDRESS_CHANGES, follow=follow)
    upserts = select_primary_upserts(feed, ADDRESS_LINK).withColumns(
        patient_audit_columns(run_time)
    )
    run_stream(store, upserts, patients.take, ADDRESS_SYNC, follow=follow)
    applied = patients.last_changes().withColumnRenamed(SEQUENCE_COLUMN, APPLIED_SEQ)
    return store.read(LIVE_PATIENTS.name).join(applied, "id").select(*SYNCED_COLUMNS)


def stream_doctor_name_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append each consultation upsert once, resolving its doctor name from the doctor id.

    Rows left without a doctor name are quarantined.
    """
    require_syncs_allowed(spark, data_dir)
    store = open_output(spark, data_dir, out_dir)
    store.declare(NAMED_CHANGES, CONSULTATION_CHANGES.fields)
    doctors = scan_table(spark, data_dir, DOCTORS)

    def append_batch(batch: DataFrame) -> None:
        written_dfs = store.read_existing(
            NAMED_CHANGES, quarantine_table_name(NAMED_CHANGES)
        )
        resolved = resolve_doctor_names(
            deduplicate_batch(batch, written_dfs, SEQUENCE_COLUMN), doctors
        )
        write_with_quarantine(store, NAMED_CHANGES, resolved, append=True)

    feed = open_feed(store, feed_dir or data_dir, CONSULTATION_CHANGES, follow=follow)
    run_stream(
        store, feed.filter(is_upsert()), append_batch, DOCTOR_NAME_SYNC, follow=follow
    )
    return store.read(NAMED_CHANGES).select(
        SEQUENCE_COLUMN,
        "consultation_id",
        "patient_id",
        "doctor_id",
        "doctor_name",
        "consultation_date",
    )


def stream_partitioned_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Apply consultation changes to the by-year table, moving rows whose partition changes.

    Upserts whose date is null or outside every partition range are quarantined and not applied.
    """
    store = open_output(spark, data_dir, out_dir)
    spec = open_by_year_table(store, data_dir)
    table = PartitionedMergeOnReadTable(store, spec)
    is_invalid = is_upsert() & is_out_of_range(spec.partitioning)

    def quarantine_changes(invalid_df: DataFrame) -> None:
        rejected = deduplicate_batch(
            invalid_df, store.read_existing(QUARANTINED_CHANGES), SEQUENCE_COLUMN
        )
        store.write(QUARANTINED_CHANGES, rejected, append=True)

    def upsert_batch(batch: DataFrame) -> None:
        changes = batch.filter(~is_invalid).withColumnRenamed("consultation_id", "id")
        run_concurrently(
            spark,
            lambda: table.take(changes),
            lambda: quarantine_changes(batch.filter(is_invalid)),
        )

    feed = open_feed(store, feed_dir or data_dir, CONSULTATION_CHANGES, follow=follow)
    run_stream(store, feed, upsert_batch, "by-year upsert", follow=follow)
    return store.read(spec.name)


def stream_partitioned_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append each new consultation to the by-year table once, continuing the id sequence.

    Ids are assigned in arrival order, and by ``change_seq`` within a batch. Invalid inserts are
    quarantined. Returns all insert receipts: ``change_seq``, the inserted row and its period.
    """
    store = open_output(spark, data_dir, out_dir)
    append_batch = partial(
        append_inserts, store, data_dir, open_for_inserts(store, data_dir)
    )
    feed = open_feed(store, feed_dir or data_dir, CONSULTATION_CHANGES, follow=follow)
    run_stream(store, feed, append_batch, "by-year append", follow=follow)
    return store.read(RECEIPTS)
