"""Compatibility views that let legacy and new applications read the same tables."""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators.children import flatten_primary
from tableshift.operators.frames import prefer_new_column
from tableshift.operators.labels import lookup_with_fallback
from tableshift.plans import rules
from tableshift.plans.partitions.reads import ensure_by_year_store
from tableshift.plans.schema import (
    ADDRESS_LINK,
    ADDRESSES,
    BY_YEAR,
    DOCTORS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    PATIENTS,
)
from tableshift.sources.scan import scan_table, scan_tables

OLD_PATIENTS_VIEW = "patients_v1_view"
NEW_PATIENTS_VIEW = "patients_v2_view"
NEW_CONSULTATIONS_VIEW = "consultations_v2_view"
COMPATIBILITY_VIEWS = (OLD_PATIENTS_VIEW, NEW_PATIENTS_VIEW, NEW_CONSULTATIONS_VIEW)
LEGACY_VIEW = "consultations_legacy"

# Concurrent jobs share their session's temp views.
_view_lock = threading.RLock()


def patients_v1_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the v1 patients view: the legacy schema, with addresses from the address table."""
    patients, addresses = scan_tables(spark, data_dir, LIVE_PATIENTS, ADDRESSES)
    return register_view(
        OLD_PATIENTS_VIEW, build_old_patients_view(patients, addresses)
    )


def patients_v2_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the v2 patients view, preferring the widened gender code over the legacy one."""
    return register_view(
        NEW_PATIENTS_VIEW, new_patients(scan_table(spark, data_dir, LIVE_PATIENTS))
    )


def consultations_v2_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the v2 consultations view, preferring doctors table names over free-text names."""
    consultations, doctors = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, DOCTORS)
    return register_view(
        NEW_CONSULTATIONS_VIEW, build_new_consultations_view(consultations, doctors)
    )


def consultations_legacy_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize the by-year table and register a view that hides its partitioning."""
    store, spec = ensure_by_year_store(spark, data_dir, out_dir)
    return register_view(
        LEGACY_VIEW, build_legacy_consultations_view(store.read(spec.name))
    )


def build_old_patients_view(patients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per patient and primary address, with empty address text if there is none."""
    return flatten_primary(patients, addresses, ADDRESS_LINK).select(*PATIENTS.columns)


def new_patients(patients: DataFrame) -> DataFrame:
    """Return patients with a single gender column and both the plaintext and encrypted SSN."""
    columns = PATIENTS.columns
    columns.insert(columns.index("ssn") + 1, "ssn_encrypted")
    return prefer_new_column(patients, "gender_new", "gender").select(*columns)


def build_new_consultations_view(
    consultations: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Return consultations with the linked doctor's name, falling back to the free-text name."""
    return lookup_with_fallback(consultations, rules.format_plain_names(doctors))


def build_legacy_consultations_view(by_year: DataFrame) -> DataFrame:
    """Return the by-year table without its partition column."""
    return by_year.select(*BY_YEAR.columns)


def register_view(name: str, rows: DataFrame) -> DataFrame:
    """Create or replace a temp view for the DataFrame and return the DataFrame."""
    with _view_lock:
        rows.createOrReplaceTempView(name)
    return rows


def refresh_legacy_view(by_year: DataFrame) -> int | None:
    """Recreate the legacy view and return its row count.

    If the table lacks any required column, drop the view and return None.
    """
    spark = by_year.sparkSession
    with _view_lock:
        drop_views(spark, LEGACY_VIEW)
        if set(BY_YEAR.columns) <= set(by_year.columns):
            register_view(LEGACY_VIEW, build_legacy_consultations_view(by_year))
        if not spark.catalog.tableExists(LEGACY_VIEW):
            return None
        view = spark.table(LEGACY_VIEW)
    return view.count()


def register_compatibility_views(tables: Mapping[str, DataFrame]) -> None:
    """Register the three compatibility views for an expanded database."""
    register_view(
        OLD_PATIENTS_VIEW,
        build_old_patients_view(tables["patients"], tables["addresses"]),
    )
    register_view(NEW_PATIENTS_VIEW, new_patients(tables["patients"]))
    register_view(
        NEW_CONSULTATIONS_VIEW,
        build_new_consultations_view(tables["consultations"], tables["doctors"]),
    )


def drop_views(spark: SparkSession, *names: str) -> None:
    """Drop the named temp views if they exist."""
    with _view_lock:
        for name in names:
            spark.catalog.dropTempView(name)
