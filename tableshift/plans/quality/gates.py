"""Pre-flight checks for migration steps that are hard to reverse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    length,
    lit,
    when,
)

from tableshift.functions.text import normalize_text
from tableshift.operators.checks import (
    ERROR,
    WARNING,
    Check,
    Report,
    aggregate_metrics,
    collect_metrics,
    row_counts,
)
from tableshift.operators.children import (
    find_unmatched_children,
    find_unmatched_parents,
)
from tableshift.operators.frames import union_with_label
from tableshift.plans import rules
from tableshift.plans.schema import (
    ADDRESS_LINK,
    ADDRESSES,
    BY_YEAR,
    CONSULTATIONS,
    DOCTORS,
    INLINE_ADDRESS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    LIVE_TABLES,
    PATIENTS,
    YEARLY_PARTITIONING,
)
from tableshift.sources.layout import is_out_of_range
from tableshift.sources.scan import scan_tables


def expand_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that would fail a strict expand run or silently lose their address."""
    patients, consultations = scan_tables(spark, data_dir, PATIENTS, CONSULTATIONS)
    surname = rules.extract_surname(normalize_text("doctor_name"))
    violations = {
        PATIENTS.name: _explode_violations(
            patients,
            partial_address=rules.partial_address(),
            dropped_address=coalesce(*INLINE_ADDRESS).isNotNull()
            & ~rules.has_address(),
        ),
        CONSULTATIONS.name: _explode_violations(
            consultations,
            no_partition=is_out_of_range(YEARLY_PARTITIONING),
            long_doctor_name=length(surname) > DOCTORS["last_name"].max_length,
        ),
    }
    severity = when(col("problem") == "dropped_address", WARNING).otherwise(ERROR)
    return union_with_label(violations).withColumn("severity", severity)


def contract_readiness(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count rows that are not yet migrated or would lose data in the contract phase.

    Any such row emits ``ChecksFailedWarning``, or raises ``ChecksFailed`` if ``strict`` is set.
    """
    patients, addresses, doctors, consultations, partitioned = scan_tables(
        spark, data_dir, *LIVE_TABLES
    )
    counts_by_doctor = (
        consultations.filter("doctor_name IS NOT NULL").groupBy("doctor_id").count()
    )
    unlinked = counts_by_doctor.join(
        doctors.selectExpr("id AS doctor_id"), "doctor_id", "left_anti"
    )
    metrics = collect_metrics(
        aggregate_metrics(
            patients,
            gender_pending=count_if(isnull("gender_new")),
            cipher_pending=count_if(isnull("ssn_encrypted")),
        ),
        row_counts(
            address_only_inline=find_unmatched_parents(
                patients, addresses, ADDRESS_LINK
            )
        ),
        aggregate_metrics(unlinked, name_only_inline=coalesce(F.sum("count"), lit(0))),
        row_counts(
            not_copied=consultations.join(partitioned, list(BY_YEAR.key), "left_anti")
        ),
    )
    checks = [
        Check(name, count)
        for name, count in {**metrics, "total": sum(metrics.values())}.items()
    ]
    report = Report("contract readiness", checks).deliver(spark, strict)
    return report.selectExpr("check_name", "observed AS violations", "passed")


def undo_expand_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses, genders and consultations that rolling back expand would lose."""
    patients, addresses, consultations, partitioned = scan_tables(
        spark, data_dir, LIVE_PATIENTS, ADDRESSES, LIVE_CONSULTATIONS, BY_YEAR
    )
    partitioned_ids = partitioned.groupBy("id").agg(
        F.min("patient_id").alias("patient_id")
    )
    gender_mismatches = patients.filter(col("gender_new") != rules.widened_gender())
    losses = {
        "address": find_unmatched_children(patients, addresses, ADDRESS_LINK),
        "gender": gender_mismatches.withColumn("patient_id", col("id")),
        "consultation": partitioned_ids.join(consultations, "id", "left_anti"),
    }
    ids_by_kind = {kind: df.select("id", "patient_id") for kind, df in losses.items()}
    return union_with_label(ids_by_kind, "kind")


def _explode_violations(rows: DataFrame, **faults: Column) -> DataFrame:
    violations = array(*[when(condition, name) for name, condition in faults.items()])
    return rows.select("id", explode(violations).alias("problem")).filter(
        "problem IS NOT NULL"
    )
