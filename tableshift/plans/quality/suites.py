"""Acceptance suites for the five schema changes of the expand phase.

Each suite reports one row per check, even if checks fail or a table is missing. A failed
error-level check emits ``ChecksFailedWarning``, or raises ``ChecksFailed`` if ``strict`` is set.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    year,
)

from tableshift.functions.crypto import Secret, decrypt
from tableshift.operators.checks import (
    WARNING,
    Check,
    Report,
    count_present_columns,
    aggregate_metrics,
    collect_metrics,
    row_counts,
)
from tableshift.operators.children import primary_faults
from tableshift.operators.constraints import bad_code, check_foreign_key, check_unique
from tableshift.operators.frames import add_missing_columns
from tableshift.plans import rules
from tableshift.plans.coexistence.views import build_old_patients_view
from tableshift.plans.schema import (
    ADDRESS_LINK,
    ADDRESSES,
    BY_YEAR,
    DOCTORS,
    GENDER_REF,
    GENDERS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
)
from tableshift.plans.settings import DEMO_KEY
from tableshift.sources.layout import is_out_of_range
from tableshift.sources.scan import Database, Database, inspect_tables
from tableshift.sources.spec import TableSpec


def validate_addresses(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the address columns, types, row count, primary flags and compatibility view."""
    addresses, patients = _inspect(spark, data_dir, ADDRESSES, LIVE_PATIENTS)
    invalid_type_count = count_if(bad_code(ADDRESSES["address_type"]))
    metrics = collect_metrics(
        aggregate_metrics(
            addresses.rows, rows=count("*"), bad_types=invalid_type_count
        ),
        row_counts(
            primary_faults=primary_faults(addresses.rows, ADDRESS_LINK),
            view_rows=build_old_patients_view(patients.rows, addresses.rows),
        ),
    )
    required_cols = [
        field.name for field in ADDRESSES.fields_except("line2", "created_at")
    ]
    checks = [
        Check.equal(
            "required_columns", addresses.has(*required_cols), len(required_cols)
        ),
        Check("bad_types", metrics["bad_types"]),
        Check.reaches("address_rows", metrics["rows"]),
        Check("primary_faults", metrics["primary_faults"], severity=WARNING),
        Check.reaches("view_rows", metrics["view_rows"]),
    ]
    return Report("addresses", checks).deliver(spark, strict)


def validate_doctors(
    spark: SparkSession,
    data_dir: str,
    *,
    fewest: int = 3,
    most: int = 10,
    strict: bool = False
) -> DataFrame:
    """Validate the doctors table's columns, row count, RPPS uniqueness and inbound foreign keys."""
    doctors, consultations = _inspect(spark, data_dir, DOCTORS, LIVE_CONSULTATIONS)
    orphaned_keys = check_foreign_key(consultations.rows, doctors.rows, "doctor_id")
    null_name_count = count_if(isnull("doctor_name"))
    metrics = collect_metrics(
        aggregate_metrics(
            consultations.rows, linked=count("doctor_id"), nameless=null_name_count
        ),
        aggregate_metrics(orphaned_keys, unknown=coalesce(F.sum("violations"), lit(0))),
        row_counts(
            doctors=doctors.rows, repeated=check_unique(doctors.rows, ["rpps_number"])
        ),
    )
    required_cols = [field.name for field in DOCTORS.fields_except("created_at")]
    checks = [
        Check.reaches(
            "required_columns", doctors.has(*required_cols), len(required_cols) - 1
        ),
        Check.equal("link_column", consultations.has("doctor_id"), 1),
        Check("doctor_rows", metrics["doctors"], at_least=fewest, at_most=most),
        Check.reaches("linked_rows", metrics["linked"]),
        Check("repeated_numbers", metrics["repeated"]),
        Check("null_names", metrics["nameless"]),
        Check("unknown_doctors", metrics["unknown"], severity=WARNING),
    ]
    return Report("doctors", checks).deliver(spark, strict)


def validate_gender(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate both gender columns and the reference table; new codes must be set and valid."""
    (patients,) = _inspect(spark, data_dir, LIVE_PATIENTS)
    database = Database(spark, data_dir)
    codes = (
        database.scan(GENDER_REF)
        if GENDER_REF in database
        else rules.build_gender_ref(spark)
    )
    invalid_count = count_if(bad_code(LIVE_PATIENTS["gender_new"]))
    metrics = collect_metrics(
        aggregate_metrics(
            patients.rows, pending=count_if(isnull("gender_new")), invalid=invalid_count
        ),
        row_counts(codes=codes),
    )
    checks = [
        Check.equal("gender_columns", patients.has("gender", "gender_new"), 2),
        Check.equal("reference_codes", metrics["codes"], len(GENDERS)),
        Check("null_codes", metrics["pending"]),
        Check("invalid_codes", metrics["invalid"]),
    ]
    return Report("gender", checks).deliver(spark, strict)


def validate_encryption(
    spark: SparkSession, data_dir: str, *, key: Secret = DEMO_KEY, strict: bool = False
) -> DataFrame:
    """Validate that the encrypted SSN is present, complete, not plaintext, and decryptable."""
    (patients,) = _inspect(spark, data_dir, LIVE_PATIENTS)
    ciphertext = col("ssn_encrypted")
    metrics = collect_metrics(
        aggregate_metrics(
            patients.rows,
            encrypted=count(ciphertext),
            plain=count("ssn"),
            clear=count_if(ciphertext == col("ssn").cast("binary")),
            pending=count_if(isnotnull("ssn") & ciphertext.isNull()),
            readable=count(decrypt(ciphertext, key)),
        )
    )
    checks = [
        Check.equal("cipher_column", patients.has("ssn_encrypted"), 1),
        Check.reaches("encrypted_rows", metrics["encrypted"]),
        Check.reaches("plain_rows", metrics["plain"]),
        Check("stored_in_clear", metrics["clear"], severity=WARNING),
        Check("not_encrypted", metrics["pending"]),
        Check("unreadable", metrics["encrypted"] - metrics["readable"]),
    ]
    return Report("encryption", checks).deliver(spark, strict)


def validate_partitioning(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the partitioned copy's columns, key, ranges and row count against the source."""
    partitioned, source = _inspect(spark, data_dir, BY_YEAR, LIVE_CONSULTATIONS)
    year_count = count_distinct(year("consultation_date"))
    out_of_range_count = count_if(
        is_out_of_range(Database(spark, data_dir).current(BY_YEAR).partitioning)
    )
    metrics = collect_metrics(
        aggregate_metrics(partitioned.rows, copied=count("*"), years=year_count),
        aggregate_metrics(source.rows, source=count("*"), outside=out_of_range_count),
        row_counts(repeated=check_unique(partitioned.rows, BY_YEAR.key)),
    )
    required_cols = ("id", "patient_id", "consultation_date", "doctor_name")
    checks = [
        Check.reaches(
            "required_columns", partitioned.has(*required_cols), len(required_cols) - 1
        ),
        Check.reaches("copied_rows", metrics["copied"]),
        Check("count_gap", metrics["source"] - metrics["copied"]),
        Check("outside_ranges", metrics["outside"]),
        Check("repeated_keys", metrics["repeated"], severity=WARNING),
        Check.reaches("distinct_years", metrics["years"]),
    ]
    return Report("partitioning", checks).deliver(spark, strict)


class _InspectedTable(NamedTuple):
    """A table as ``stored``, and as ``rows`` with any missing declared columns added as nulls."""

    stored: DataFrame
    rows: DataFrame

    def has(self, *columns: str) -> int:
        return count_present_columns(self.stored, *columns)


def _inspect(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[_InspectedTable]:
    tables = zip(specs, inspect_tables(spark, data_dir, *specs), strict=True)
    return [
        _InspectedTable(df, add_missing_columns(df, spec.fields)) for spec, df in tables
    ]
