"""Check the declared constraints on the tables available in a data directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators import constraints
from tableshift.operators.children import primary_faults
from tableshift.operators.frames import union_with_label
from tableshift.plans.phases.tables import read_version
from tableshift.plans.schema import (
    ADDRESS_LINK,
    ADDRESSES,
    BY_YEAR,
    CONSULTATIONS,
    DOCTORS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    LIVE_TABLES,
    OLD_TABLES,
    PATIENTS,
    PRESCRIPTIONS,
)
from tableshift.plans.versions import detect_databases, scan_available
from tableshift.sources.scan import scan_table
from tableshift.sources.spec import Field, TableSpec

_WRITABLE_TABLES = (LIVE_PATIENTS, ADDRESSES, DOCTORS, LIVE_CONSULTATIONS)

# Columns that should be unique besides the primary key. Rows that share them are duplicates.
_NATURAL_KEYS = {
    PATIENTS: ("ssn",),
    DOCTORS: ("rpps_number",),
    BY_YEAR: ("id",),
    CONSULTATIONS: ("patient_id", "consultation_date", "doctor_name"),
    PRESCRIPTIONS: ("consultation_id", "medication_name", "dosage", "created_at"),
}


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the live database.

    ``list_missing_values`` identifies the rows, and ``find_incomplete_rows`` returns them in full.
    """
    return _check_each_table(
        spark, data_dir, _WRITABLE_TABLES, constraints.check_not_null
    )


def list_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each live row that has a null in a required column, once per such column."""
    return _check_each_table(
        spark, data_dir, _WRITABLE_TABLES, constraints.missing_values
    )


def find_incomplete_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the full rows that have a null in a required column, keyed by live table."""
    return {
        spec.export_name: df.filter(constraints.has_missing_required(spec.fields))
        for spec, df in scan_available(spark, data_dir, _WRITABLE_TABLES).items()
    }


def check_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genders and address types that are not among the allowed codes."""
    specs = (PATIENTS, LIVE_PATIENTS, ADDRESSES)
    return _check_each_table(spark, data_dir, specs, constraints.check_domain)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the old database that exceed their declared length."""
    return _check_each_table(spark, data_dir, OLD_TABLES, constraints.check_type_bounds)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of rows that share a natural key, including duplicate records."""
    keys_by_table = {spec.name: key for spec, key in _NATURAL_KEYS.items()}
    duplicates = {}
    for spec, df in scan_available(spark, data_dir, _NATURAL_KEYS).items():
        # Contracted consultations reference their doctor only by id.
        key = [
            name if name in spec.columns else "doctor_id"
            for name in keys_by_table[spec.name]
        ]
        duplicates[spec.export_name] = constraints.check_unique(df, key)
    return union_with_label(duplicates)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys per table; other jobs assume there are none."""
    results = {
        spec.export_name: constraints.check_primary_key(df, spec.key)
        for spec, df in scan_available(
            spark, data_dir, (*OLD_TABLES, *LIVE_TABLES)
        ).items()
    }
    return union_with_label(results)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row, in either database."""
    violations = {}
    for specs in detect_databases(spark, data_dir) or [OLD_TABLES]:
        tables = read_version(spark, data_dir, specs)
        for spec in specs:
            orphaned_keys = constraints.check_foreign_keys(
                tables[spec.name], spec.fields, tables
            )
            if orphaned_keys:
                violations[spec.export_name] = union_with_label(
                    orphaned_keys, "column_name"
                )
    return union_with_label(violations)


def check_one_primary_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose addresses do not include exactly one primary."""
    violations = primary_faults(scan_table(spark, data_dir, ADDRESSES), ADDRESS_LINK)
    return violations.withColumnsRenamed(
        {"child_count": "address_count", "winning_id": "winning_address_id"}
    )


def _check_each_table(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    check: Callable[[DataFrame, Sequence[Field]], DataFrame],
) -> DataFrame:
    tables = scan_available(spark, data_dir, specs)
    return union_with_label(
        {spec.export_name: check(tables[spec], spec.fields) for spec in tables}
    )
