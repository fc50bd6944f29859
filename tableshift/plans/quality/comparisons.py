"""Reconcile the old and new representations of the same data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    row_number,
    sha2,
    when,
)

from tableshift.functions.text import normalize_text
from tableshift.operators.children import select_primary_child
from tableshift.operators.joins import join_dimension
from tableshift.operators.reconcile import column_drift, fingerprints, reconcile_wide
from tableshift.plans.schema import (
    ADDRESS_LINK,
    ADDRESSES,
    BY_YEAR,
    DOCTORS,
    INLINE_ADDRESS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    YEARLY_PARTITIONING,
)
from tableshift.sources.layout import PERIOD, assign_range_partition
from tableshift.sources.scan import scan_tables
from tableshift.sources.scratch import stage


def reconcile_partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full rows found only in consultations or only in the partitioned copy."""
    return reconcile_wide(*scan_tables(spark, data_dir, LIVE_CONSULTATIONS, BY_YEAR))


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column drift between consultations and the partitioned copy."""
    source, partitioned = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, BY_YEAR)
    return column_drift(source, partitioned, BY_YEAR.key)


def reconcile_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily fingerprints of consultations and their copy, shuffling only aggregates."""
    day = col("consultation_date").cast("date")
    source, partitioned = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, BY_YEAR)
    daily_fingerprints = [
        fingerprints(df, day).toDF(
            "consultation_day", f"{side}_rows", f"{side}_fingerprint"
        )
        for side, df in (("source", source), ("copy", partitioned))
    ]
    joined = (
        daily_fingerprints[0]
        .join(daily_fingerprints[1], "consultation_day", "full")
        .fillna(0)
    )
    return joined.selectExpr(
        "consultation_day",
        "source_rows",
        "copy_rows",
        "source_fingerprint",
        "copy_fingerprint",
        "source_fingerprint <=> copy_fingerprint AS in_step",
    )


def reconcile_inline_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients whose inline and latest primary addresses differ, and in which columns."""
    patients, addresses = scan_tables(spark, data_dir, LIVE_PATIENTS, ADDRESSES)
    primary_addresses = select_primary_child(addresses, ADDRESS_LINK)
    joined = patients.alias("old").join(primary_addresses.alias("new"), "id", "left")
    diff_cols = [
        when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in INLINE_ADDRESS
    ]
    problem = (
        when(isnull("child_id"), "no_primary")
        .when(
            coalesce(*[f"old.{name}" for name in INLINE_ADDRESS]).isNull(), "no_inline"
        )
        .otherwise("different")
    )
    compared = joined.select(
        col("id").alias("patient_id"),
        col("child_id").alias("address_id"),
        problem.alias("problem"),
        concat_ws(",", *diff_cols).alias("differing_columns"),
    )
    return compared.filter("differing_columns != ''")


def reconcile_doctor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List consultations whose ``doctor_name`` does not contain the linked doctor's surname."""
    consultations, doctors = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, DOCTORS)
    linked = consultations.filter("doctor_id IS NOT NULL").select(
        "id", "doctor_id", "doctor_name"
    )
    surnames = doctors.selectExpr("id AS doctor_id", "last_name", "true AS known")
    surname = normalize_text("last_name")
    problem = (
        when(isnull("known"), "unknown_doctor")
        .when(isnull("doctor_name"), "no_name")
        .when(
            (surname == "") | ~normalize_text("doctor_name").contains(surname),
            "surname_absent",
        )
    )
    compared = join_dimension(linked, surnames, "doctor_id").withColumn(
        "problem", problem
    )
    return compared.filter("problem IS NOT NULL").drop("known")


def review_sample(
    spark: SparkSession, data_dir: str, *, per_period: int = 15
) -> DataFrame:
    """Return a deterministic sample of each period's consultations, joined to the partitioned copy.

    The ids with the lowest SHA-256 digests are selected, so input order does not matter.
    """
    source, partitioned = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, BY_YEAR)
    output_cols = ("id", PERIOD, "consultation_date", "doctor_name", "fee_amount")
    with_period = (
        assign_range_partition(source, YEARLY_PARTITIONING)
        .filter(isnotnull(PERIOD))
        .select(*output_cols)
    )
    # Spark applies the rank limit before the shuffle, so each period's task receives few rows.
    sample_window = Window.partitionBy(PERIOD).orderBy(
        sha2(col("id").cast("string"), 256)
    )
    ranked = with_period.withColumn("draw", row_number().over(sample_window))
    sample = stage(ranked.filter(col("draw") <= per_period).drop("draw"))
    matched = join_dimension(
        partitioned, sample.select(*BY_YEAR.key), BY_YEAR.key, "left_semi"
    ).selectExpr(
        *BY_YEAR.key,
        "true AS in_copy",
        "doctor_name AS copy_doctor_name",
        "fee_amount AS copy_fee_amount",
    )
    joined = sample.join(matched, list(BY_YEAR.key), "left").fillna(False, ["in_copy"])
    return joined.select(*output_cols, "in_copy", "copy_doctor_name", "copy_fee_amount")
