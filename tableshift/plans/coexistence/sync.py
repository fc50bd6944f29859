"""Apply change feeds to an expanded database and keep the legacy columns in sync."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tableshift.functions.crypto import Secret
from tableshift.functions.times import timestamp_literal
from tableshift.operators.changes import (
    CHANGE_COLUMN,
    SEQUENCE_COLUMN,
    classify_change,
    is_upsert,
    merge_and_classify,
    merge_changes,
)
from tableshift.operators.checks import require_none
from tableshift.operators.children import APPLIED_SEQ, sync_child_to_parent
from tableshift.operators.constraints import has_missing_required, flag_rejections
from tableshift.operators.encryption import decrypt_column
from tableshift.operators.frames import union_with_label
from tableshift.operators.labels import sync_label
from tableshift.operators.reconcile import count_recorded_changes
from tableshift.plans import rules
from tableshift.plans.schema import (
    ADDRESS_CHANGES,
    ADDRESS_LINK,
    ADDRESSES,
    CONSULTATION_CHANGES,
    DOCTORS,
    EXPANDED_VERSION,
    INLINE_ADDRESS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
)
from tableshift.plans.settings import RUN_TIME, DEMO_KEY
from tableshift.session import run_concurrently
from tableshift.sources.layout import write_with_quarantine
from tableshift.sources.scan import Database, scan_table, scan_tables
from tableshift.sources.store import Store, open_output
from tableshift.streaming.runner import drain_and_stop_streams

ADDRESS_SYNC = "address sync"
DOCTOR_NAME_SYNC = "doctor name sync"
MERGED_CHANGES = "merged_changes"

SYNCED_COLUMNS = ("id", *INLINE_ADDRESS, "updated_at", APPLIED_SEQ)

_log = logging.getLogger(__name__)


def coexistence_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply both change feeds to addresses, consultations and patients, and return change counts.

    The three tables are published together, and reapplying the same feeds is idempotent.
    Each row is written with its change type, so the counts do not require a table diff.
    """
    require_syncs_allowed(spark, data_dir)
    store = open_output(spark, data_dir, out_dir)
    patients, addresses, doctors, consultations = scan_tables(
        spark, data_dir, LIVE_PATIENTS, ADDRESSES, DOCTORS, LIVE_CONSULTATIONS
    )
    address_feed, consultation_feed = scan_tables(
        spark, feed_dir or data_dir, ADDRESS_CHANGES, CONSULTATION_CHANGES
    )

    def merge_and_write(name: str, target: DataFrame, changes: DataFrame) -> DataFrame:
        return store.write(
            name, merge_and_classify(target, changes), remarks=[CHANGE_COLUMN]
        )

    new_addresses, new_consultations, new_patients = run_concurrently(
        spark,
        lambda: merge_and_write(
            "addresses", addresses, address_feed.withColumnRenamed("address_id", "id")
        ),
        lambda: merge_and_write(
            "consultations",
            consultations,
            _validate_consultation_changes(store, consultation_feed, doctors),
        ),
        lambda: _sync_patients(store, patients, address_feed, run_time),
    )
    store.publish()
    versions = {
        "addresses": (addresses, new_addresses),
        "consultations": (consultations, new_consultations),
        "patients": (patients, new_patients),
    }
    return union_with_label(
        {name: count_recorded_changes(*pair) for name, pair in versions.items()}
    )


def sync_address_to_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Propagate each patient's latest primary address upsert to the legacy inline columns."""
    require_syncs_allowed(spark, data_dir)
    store = open_output(spark, data_dir, out_dir)
    feed = scan_table(spark, feed_dir or data_dir, ADDRESS_CHANGES)
    written = _sync_patients(
        store, scan_table(spark, data_dir, LIVE_PATIENTS), feed, run_time
    )
    store.publish()
    return written.select(*SYNCED_COLUMNS)


def sync_doctor_name(
    spark: SparkSession, data_dir: str, *, feed_dir: str | None = None
) -> DataFrame:
    """Resolve the legacy ``doctor_name`` of each consultation upsert from its doctor id."""
    require_syncs_allowed(spark, data_dir)
    feed = scan_table(spark, feed_dir or data_dir, CONSULTATION_CHANGES)
    upserts = feed.filter(is_upsert()).select(
        SEQUENCE_COLUMN, "consultation_id", "doctor_id", "doctor_name"
    )
    doctor_names = rules.format_titled_names(scan_table(spark, data_dir, DOCTORS))
    resolved = sync_label(upserts.distinct(), doctor_names, spread=SEQUENCE_COLUMN)
    return resolved.withColumn("has_name", isnotnull("doctor_name"))


def merge_address_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
) -> DataFrame:
    """Merge a feed of inserts, updates and deletes into the address table."""
    store = open_output(spark, data_dir, out_dir)
    feed = scan_table(spark, feed_dir or data_dir, ADDRESS_CHANGES)
    addresses = scan_table(spark, data_dir, ADDRESSES)
    merged = merge_changes(addresses, feed.withColumnRenamed("address_id", "id"))
    written = store.write(ADDRESSES.name, merged)
    store.publish()
    return written


def merge_consultation_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
) -> DataFrame:
    """Merge a change feed into consultations, resolving doctor names from doctor ids.

    Upserts with an unknown doctor or a missing required value are quarantined and not applied.
    """
    require_syncs_allowed(spark, data_dir)
    store = open_output(spark, data_dir, out_dir)
    consultations, doctors = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, DOCTORS)
    feed = scan_table(spark, feed_dir or data_dir, CONSULTATION_CHANGES)
    merged = merge_changes(
        consultations, _validate_consultation_changes(store, feed, doctors)
    )
    written = store.write(LIVE_CONSULTATIONS.name, merged)
    store.publish()
    return written


def backfill_pending_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY,
) -> DataFrame:
    """Backfill ``gender_new`` and ``ssn_encrypted`` where the legacy application left them null.

    Existing values are preserved even if invalid, so the job is idempotent. Returns one row per
    patient with flags for the backfilled columns, any existing ciphertext, and the decrypted SSN.
    """
    store = open_output(spark, data_dir, out_dir)
    backfill_flags = {
        "gender_filled": isnull("gender_new"),
        "cipher_filled": isnull("ssn_encrypted"),
    }
    flagged = scan_table(spark, data_dir, LIVE_PATIENTS).withColumns(backfill_flags)
    backfilled = rules.fill_new_patient_columns(flagged, key)
    written = store.write(LIVE_PATIENTS.name, backfilled, remarks=backfill_flags)
    require_none(
        "backfill",
        pending=written.filter("gender_new IS NULL OR ssn_encrypted IS NULL"),
    )
    store.publish()
    existing_ciphertext = when(~col("cipher_filled"), col("ssn_encrypted")).alias(
        "kept_cipher"
    )
    decrypted = decrypt_column(written, "ssn_encrypted", "ssn_decrypted", key)
    return decrypted.select(
        "id", "gender_new", *backfill_flags, existing_ciphertext, "ssn_decrypted"
    )


def patient_audit_columns(run_time: datetime) -> dict[str, Column]:
    """Return the audit columns to update when a patient's inline address is synced."""
    return {"updated_at": timestamp_literal(run_time)}


def resolve_doctor_names(changes: DataFrame, doctors: DataFrame) -> DataFrame:
    """Resolve doctor names for deduplicated changes, setting ``reason`` on unresolved upserts."""
    resolved = sync_label(
        changes, rules.format_titled_names(doctors), spread=SEQUENCE_COLUMN
    )
    is_missing_name = is_upsert() & isnull("doctor_name")
    return flag_rejections(
        resolved,
        unknown_doctor=is_missing_name & isnotnull("doctor_id"),
        no_name=is_missing_name,
    )


def require_syncs_allowed(spark: SparkSession, data_dir: str) -> None:
    """Raise if the latest migration phase ended the syncs. Rolling it back re-enables them."""
    version = Database(spark, data_dir).notes.get("version", EXPANDED_VERSION)
    if version != EXPANDED_VERSION:
        raise ValueError(
            f"{data_dir} is at version {version}, where the syncs have ended"
        )


def stop_syncs(spark: SparkSession, data_dir: str) -> str:
    """Drain and stop this session's two sync streams for a database.

    Returns the directory with the current data: the address sync's output if one ran, otherwise
    ``data_dir``.
    """
    drain_and_stop_streams(spark, data_dir, DOCTOR_NAME_SYNC)
    output_dirs = drain_and_stop_streams(spark, data_dir, ADDRESS_SYNC)
    if not output_dirs:
        return data_dir
    if len(output_dirs) > 1:
        raise ValueError(
            f"{data_dir} was synced into {' and '.join(output_dirs)}; name one of those"
        )
    _log.warning(
        "the address sync has ended; from now on, read the database from %s",
        output_dirs[0],
    )
    return output_dirs[0]


def _sync_patients(
    store: Store, patients: DataFrame, feed: DataFrame, run_time: datetime
) -> DataFrame:
    audit_columns = patient_audit_columns(run_time)
    tracked_values = struct(*INLINE_ADDRESS, *audit_columns)
    synced = sync_child_to_parent(
        patients.withColumn("_old", tracked_values), feed, ADDRESS_LINK, audit_columns
    )
    classified = synced.select(
        *patients.columns, APPLIED_SEQ, classify_change(col("_old"), tracked_values)
    )
    return store.write(
        LIVE_PATIENTS.name, classified, remarks=[APPLIED_SEQ, CHANGE_COLUMN]
    )


def _validate_consultation_changes(
    store: Store, feed: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Return valid, deduplicated changes with doctor names resolved, and quarantine the rest."""
    changes = feed.distinct().withColumnRenamed("consultation_id", "id")
    resolved = resolve_doctor_names(changes, doctors)
    flagged = flag_rejections(
        resolved,
        missing_value=is_upsert() & has_missing_required(LIVE_CONSULTATIONS.fields),
    )
    return write_with_quarantine(store, MERGED_CHANGES, flagged)
