"""Streaming ingestion of new patients from the legacy application into the expanded schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tableshift.functions.crypto import Secret
from tableshift.operators.encryption import decrypt_column
from tableshift.plans import rules
from tableshift.plans.coexistence.intake import parse_intake_lines
from tableshift.plans.schema import INTAKE_LINES, LIVE_PATIENTS, PATIENTS
from tableshift.plans.settings import RUN_TIME, DEMO_KEY
from tableshift.sources.layout import (
    REASON,
    quarantine_table_name,
    write_with_quarantine,
)
from tableshift.sources.store import open_output
from tableshift.streaming.feeds import deduplicate_batch, open_feed
from tableshift.streaming.runner import run_stream

NEW_PATIENTS = "new_patients"
NEW_ADDRESSES = "new_addresses"

# Incoming patients have no id yet, so they are keyed by their intake line id.
_INTAKE_FIELDS = (INTAKE_LINES["line_id"], *LIVE_PATIENTS.fields_except("id"))


def stream_patient_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY,
    run_time: datetime = RUN_TIME,
    follow: bool = False,
) -> DataFrame:
    """Ingest each patient line once, adding a widened gender code, encrypted SSN and home address.

    Invalid lines and partial addresses are quarantined. The result includes the SSN decrypted from
    the stored ciphertext and the status of the address extraction.
    """
    store = open_output(spark, data_dir, out_dir)
    store.declare(NEW_PATIENTS, _INTAKE_FIELDS)

    def append_batch(batch: DataFrame) -> None:
        written_dfs = store.read_existing(
            NEW_PATIENTS, quarantine_table_name(NEW_PATIENTS)
        )
        parsed = parse_intake_lines(
            deduplicate_batch(batch, written_dfs, "line_id"), PATIENTS, run_time
        )
        expanded = rules.fill_new_patient_columns(parsed, key)
        incoming = expanded.select(
            *(field.name for field in _INTAKE_FIELDS), "payload", REASON
        )
        patients = write_with_quarantine(
            store, NEW_PATIENTS, incoming, evidence=["payload"], append=True
        )
        addresses = rules.build_home_addresses(
            patients.withColumnRenamed("line_id", "id")
        )
        addresses_by_line = addresses.withColumnRenamed("patient_id", "line_id")
        write_with_quarantine(store, NEW_ADDRESSES, addresses_by_line, append=True)

    feed = open_feed(store, data_dir, INTAKE_LINES, follow=follow)
    run_stream(store, feed, append_batch, "patient intake", follow=follow)

    address_state = (
        when(rules.partial_address(), "partial")
        .when(rules.has_address(), "extracted")
        .otherwise("none")
    )
    decrypted = decrypt_column(
        store.read(NEW_PATIENTS), "ssn_encrypted", "ssn_decrypted", key
    )
    output_cols = (
        "line_id",
        "last_name",
        "birth_date",
        "created_at",
        "gender_new",
        "ssn_decrypted",
    )
    return decrypted.select(*output_cols, address_state.alias("address_state"))
