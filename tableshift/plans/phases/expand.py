"""The expand phase: add the new structures alongside the legacy ones and backfill them.

It makes five changes, each also available as a standalone job: move addresses to their own table,
normalise free-text doctor names into a doctors table with a foreign key, widen the gender code, add
an encrypted copy of the social security number, and copy consultations into yearly partitions.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, octet_length

from tableshift.functions.crypto import Secret
from tableshift.functions.text import normalize_text
from tableshift.operators.checks import (
    Check,
    Report,
    aggregate_metrics,
    collect_metrics,
    require_none,
    row_counts,
)
from tableshift.operators.constraints import check_foreign_key, exceeds_max_length
from tableshift.operators.encryption import decrypt_column
from tableshift.operators.joins import join_dimension
from tableshift.operators.keys import assign_surrogate_keys, max_key
from tableshift.operators.linkage import count_spellings, link_by_substring
from tableshift.plans import rules
from tableshift.plans.coexistence.views import register_compatibility_views
from tableshift.plans.phases.tables import Tables, read_written_tables, read_version
from tableshift.plans.schema import (
    ADDRESSES,
    BY_YEAR,
    PASSTHROUGH_TABLES,
    CONSULTATIONS,
    DOCTORS,
    EXPANDED_VERSION,
    GENDER_REF,
    LIVE_TABLES,
    OLD_TABLES,
    PATIENTS,
    YEARLY_PARTITIONING,
)
from tableshift.plans.settings import RUN_TIME, DEMO_KEY
from tableshift.session import run_concurrently
from tableshift.sources.layout import (
    REASON,
    is_out_of_range,
    quarantine_table_name,
    write_partitioned,
)
from tableshift.sources.scan import create_literal_df, scan_table
from tableshift.sources.store import Store, open_output

OVERLONG_DOCTORS = "doctors_overlong"

_EXPANDED_TABLES = (*LIVE_TABLES, *PASSTHROUGH_TABLES)
_log = logging.getLogger(__name__)


def expand_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Run the full expand phase and report each table's column, row and quarantined row counts.

    Partial addresses and out-of-range consultations are quarantined; with ``strict`` they fail the
    job before anything is written. The seven tables are published together once row counts, foreign
    keys and ciphertext are validated, and the compatibility views are then registered.
    """
    store = open_output(spark, data_dir, out_dir, whole=True)
    counts = run_expand(
        store, read_version(spark, data_dir, OLD_TABLES), key, run_time, strict
    )
    summary = [
        (
            spec.name,
            len(spec.columns),
            counts[spec.name],
            counts.get(quarantine_table_name(spec.name), 0),
        )
        for spec in _EXPANDED_TABLES
    ]
    ddl = "table_name string, column_count int, row_count bigint, quarantined bigint"
    return create_literal_df(spark, summary, ddl)


def expand_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Extract inline addresses into their own table, with ids assigned from 1 in patient order.

    An address missing its first line, city or postal code is quarantined, or with ``strict``
    fails the job.
    """
    store = open_output(spark, data_dir, out_dir)
    patients = scan_table(spark, data_dir, PATIENTS)
    if strict:
        require_none(
            "strict expand", partial_addresses=patients.filter(rules.partial_address())
        )
    addresses = _write_addresses(store, patients)
    store.publish()
    return addresses


def expand_doctors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Build the doctors table, one row per distinct spelling, and return it with ``source_name``.

    Surnames over the declared length are kept and reported, or with ``strict`` fail the job.
    """
    store = open_output(spark, data_dir, out_dir)
    doctors = build_doctors(scan_table(spark, data_dir, CONSULTATIONS), run_time)
    _write_doctors(store, doctors, strict)
    store.publish()
    return doctors


def expand_consultations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Link each consultation to the lowest-id doctor whose surname occurs in ``doctor_name``."""
    store = open_output(spark, data_dir, out_dir)
    linked_df = _write_linked_consultations(
        store, scan_table(spark, data_dir, CONSULTATIONS), run_time, False
    )
    require_none("doctor links", unknown_doctors=_find_orphan_doctor_ids(store))
    store.publish()
    return linked_df


def expand_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY,
) -> DataFrame:
    """Add the widened gender code and an encrypted copy of the social security number to patients.

    For verification, the result also includes the ciphertext length and the decrypted value.
    """
    store = open_output(spark, data_dir, out_dir)
    written_df = _write_patients(store, scan_table(spark, data_dir, PATIENTS), key)
    require_none("gender codes", unlisted_genders=_find_invalid_gender_codes(store))
    store.publish()
    with_length_df = written_df.withColumn(
        "cipher_bytes", octet_length("ssn_encrypted")
    )
    return decrypt_column(with_length_df, "ssn_encrypted", "ssn_decrypted", key)


def expand_partitioned_copy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Copy the linked consultations into yearly range partitions, preserving their ids.

    Out-of-range rows are quarantined, or with ``strict`` fail the job before it writes.
    """
    store = open_output(spark, data_dir, out_dir)
    source = scan_table(spark, data_dir, CONSULTATIONS)
    if strict:
        require_none(
            "strict expand",
            outside_ranges=source.filter(is_out_of_range(YEARLY_PARTITIONING)),
        )
    linked_df = link_doctors(source, build_doctors(source, RUN_TIME))
    by_year_df = write_partitioned(store, BY_YEAR, linked_df, cluster=True)
    metrics = collect_metrics(
        aggregate_metrics(source, source=count("*"), last_id=max_key()),
        row_counts(
            copied=by_year_df, outside=store.read(quarantine_table_name(BY_YEAR.name))
        ),
    )
    row_count_check = Check.equal(
        "rows_placed", metrics["copied"] + metrics["outside"], metrics["source"]
    )
    Report("by-year copy", [row_count_check]).require()
    store.publish(last_consultation_id=metrics["last_id"])
    return by_year_df


def build_addresses(patients: DataFrame) -> DataFrame:
    """Build the addresses table from complete inline addresses, assigning ids in patient order."""
    valid_df = rules.build_home_addresses(patients).filter(isnull(REASON)).drop(REASON)
    return assign_surrogate_keys(valid_df, ["patient_id"])


def build_doctors(consultations: DataFrame, run_time: datetime) -> DataFrame:
    """Build one doctor per distinct ``source_name``, with ids in normalised then raw name order."""
    spellings_df = count_spellings(consultations, "doctor_name").select(
        normalize_text("doctor_name").alias("normalised"),
        col("doctor_name").alias("source_name"),
    )
    doctors = rules.add_doctor_columns(
        spellings_df, ["normalised", "source_name"], run_time
    )
    return doctors.select(*DOCTORS.columns, "source_name")


def link_doctors(
    consultations: DataFrame, doctors: DataFrame, *, prunable: bool = False
) -> DataFrame:
    """Add ``doctor_id``, matching each distinct spelling from ``build_doctors`` only once."""
    links_df = link_by_substring(doctors.select("source_name"), doctors, "last_name")
    lookup_df = links_df.selectExpr(
        "source_name AS doctor_name", "link_id AS doctor_id"
    )
    return join_dimension(consultations, lookup_df, "doctor_name", prunable=prunable)


def expand(legacy_tables: Tables, key: Secret, run_time: datetime) -> Tables:
    """Build the expanded tables without writing them, excluding rows that would be quarantined."""
    patients = legacy_tables["patients"]
    consultations = legacy_tables["consultations"]
    spark = patients.sparkSession
    addresses, doctors = run_concurrently(
        spark,
        lambda: build_addresses(patients),
        lambda: build_doctors(consultations, run_time),
    )
    linked_df = link_doctors(consultations, doctors, prunable=True)
    return legacy_tables | {
        "patients": rules.fill_new_patient_columns(patients, key),
        "addresses": addresses,
        "doctors": doctors.drop("source_name"),
        "consultations": linked_df,
        GENDER_REF.name: rules.build_gender_ref(spark),
        BY_YEAR.name: linked_df.filter(~is_out_of_range(YEARLY_PARTITIONING)).select(
            *BY_YEAR.columns
        ),
    }


def run_expand(
    store: Store, legacy_tables: Tables, key: Secret, run_time: datetime, strict: bool
) -> dict[str, int]:
    """Write, validate and publish the expanded database. Returns the row counts by table name."""
    patients = legacy_tables["patients"]
    consultations = legacy_tables["consultations"]
    if strict:
        require_none(
            "strict expand",
            partial_addresses=patients.filter(rules.partial_address()),
            outside_ranges=consultations.filter(is_out_of_range(YEARLY_PARTITIONING)),
        )

    def write_consultations() -> None:
        linked_df = _write_linked_consultations(store, consultations, run_time, strict)
        write_partitioned(store, BY_YEAR, linked_df, cluster=True)

    run_concurrently(
        store.spark,
        write_consultations,
        lambda: _write_addresses(store, patients),
        lambda: _write_patients(store, patients, key),
        lambda: store.write("prescriptions", legacy_tables["prescriptions"]),
    )
    metrics = _validate_written_tables(store, legacy_tables, key)
    store.publish(version=EXPANDED_VERSION, last_consultation_id=metrics["last_id"])
    register_compatibility_views(read_written_tables(store, LIVE_TABLES))
    return metrics


def _write_addresses(store: Store, patients: DataFrame) -> DataFrame:
    rejected_df = rules.build_home_addresses(patients).filter(isnotnull(REASON))
    written_df, _ = run_concurrently(
        store.spark,
        lambda: store.write(ADDRESSES.name, build_addresses(patients)),
        lambda: store.write(quarantine_table_name(ADDRESSES.name), rejected_df),
    )
    return written_df


def _write_patients(store: Store, patients: DataFrame, key: Secret) -> DataFrame:
    written_df, _ = run_concurrently(
        store.spark,
        lambda: store.write(
            PATIENTS.name, rules.fill_new_patient_columns(patients, key)
        ),
        lambda: store.write(GENDER_REF.name, rules.build_gender_ref(store.spark)),
    )
    return written_df


def _write_doctors(store: Store, doctors: DataFrame, strict: bool) -> None:
    overlong_df = doctors.filter(exceeds_max_length(DOCTORS["last_name"]))
    if strict:
        require_none("strict expand", overlong_surnames=overlong_df)
    _, overlong_count = run_concurrently(
        store.spark,
        lambda: store.write(DOCTORS.name, doctors.drop("source_name")),
        lambda: store.write(OVERLONG_DOCTORS, overlong_df).count(),
    )
    if overlong_count:
        _log.warning(
            "%d surnames exceed their declared length; see %s",
            overlong_count,
            OVERLONG_DOCTORS,
        )


def _write_linked_consultations(
    store: Store, source: DataFrame, run_time: datetime, strict: bool
) -> DataFrame:
    doctors = build_doctors(source, run_time)
    written_df, _ = run_concurrently(
        store.spark,
        lambda: store.write(CONSULTATIONS.name, link_doctors(source, doctors)),
        lambda: _write_doctors(store, doctors, strict),
    )
    return written_df


def _validate_written_tables(
    store: Store, legacy_tables: Tables, key: Secret
) -> dict[str, int]:
    quarantine_names = (
        quarantine_table_name(ADDRESSES.name),
        quarantine_table_name(BY_YEAR.name),
    )
    table_names = [*(spec.name for spec in _EXPANDED_TABLES), *quarantine_names]
    decrypted_df = decrypt_column(
        store.read("patients"), "ssn_encrypted", "opened", key
    )
    metrics = collect_metrics(
        row_counts(**{name: store.read(name) for name in table_names}),
        aggregate_metrics(
            legacy_tables["patients"],
            old_patients=count("*"),
            inline=count_if(rules.has_address()),
        ),
        aggregate_metrics(
            legacy_tables["consultations"],
            old_consultations=count("*"),
            last_id=max_key(),
        ),
        row_counts(
            old_prescriptions=legacy_tables["prescriptions"],
            unknown_doctors=_find_orphan_doctor_ids(store),
            unlisted_genders=_find_invalid_gender_codes(store),
            bad_ciphertext=decrypted_df.filter("NOT opened <=> ssn"),
        ),
    )
    total_counts = {
        spec.name: metrics[spec.name] + metrics[quarantine_table_name(spec.name)]
        for spec in (ADDRESSES, BY_YEAR)
    }
    checks = [
        *(
            Check.equal(name, metrics[name], metrics[f"old_{name}"])
            for name in legacy_tables
        ),
        Check.equal(ADDRESSES.name, total_counts[ADDRESSES.name], metrics["inline"]),
        Check.equal(
            BY_YEAR.name, total_counts[BY_YEAR.name], metrics["old_consultations"]
        ),
        Check("unknown_doctors", metrics["unknown_doctors"]),
        Check("unlisted_genders", metrics["unlisted_genders"]),
        Check("bad_ciphertext", metrics["bad_ciphertext"]),
    ]
    Report("expand", checks).require()
    return metrics


def _find_orphan_doctor_ids(store: Store) -> DataFrame:
    return check_foreign_key(
        store.read("consultations"), store.read("doctors"), "doctor_id"
    )


def _find_invalid_gender_codes(store: Store) -> DataFrame:
    used_codes_df = store.read("patients").selectExpr("gender_new AS code").distinct()
    return used_codes_df.join(store.read(GENDER_REF.name), "code", "left_anti")
