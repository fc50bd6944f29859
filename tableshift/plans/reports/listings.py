"""Row-level reports for manual review: old and new values side by side, and sorted listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tableshift.operators.joins import left_join_children, join_dimension
from tableshift.operators.keys import assign_surrogate_keys, top_rows
from tableshift.plans.schema import (
    ADDRESSES,
    BY_YEAR,
    DOCTORS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
)
from tableshift.plans.versions import scan_current
from tableshift.sources.scan import scan_table, scan_tables


def patients_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every patient with all their addresses, keeping patients who have none."""
    patients, addresses = scan_current(spark, data_dir, LIVE_PATIENTS, ADDRESSES)
    return left_join_children(
        patients.select("id", "first_name", "last_name"),
        addresses.selectExpr(
            "patient_id id", "id address_id", "address_type", "line1", "city"
        ),
        "id",
        spread="address_id",
    )


def consultations_with_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each consultation's ``doctor_name`` alongside the name of its linked doctor."""
    consultations, doctors = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, DOCTORS)
    doctor_names = doctors.selectExpr("id AS doctor_id", "first_name", "last_name")
    joined = join_dimension(consultations, doctor_names, "doctor_id")
    return joined.select(
        "id", "consultation_date", "first_name", "last_name", "doctor_name"
    )


def latest_consultations(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the latest consultations in the partitioned table, breaking ties by lowest id."""
    partitioned = scan_table(spark, data_dir, BY_YEAR)
    projected = partitioned.select(
        "id", "patient_id", "consultation_date", "doctor_name"
    )
    return top_rows(projected, [desc("consultation_date"), "id"], count)


def preview_gender_change(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the old and new gender values of the patients with the lowest ids."""
    patients = scan_table(spark, data_dir, LIVE_PATIENTS)
    projected = patients.select("id", "first_name", "last_name", "gender", "gender_new")
    return projected.orderBy("id").limit(count)


def doctor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all doctors, numbered in order of surname, first name and id."""
    doctors = scan_table(spark, data_dir, DOCTORS)
    projected = doctors.select(
        "id", "rpps_number", "first_name", "last_name", "specialty"
    )
    return assign_surrogate_keys(
        projected, ["last_name", "first_name", "id"], "ordinal"
    )
