"""Summary counts for sanity-checking each schema change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when

from tableshift.operators.frames import union_with_label
from tableshift.operators.joins import count_per_dimension
from tableshift.operators.keys import assign_surrogate_keys, max_key
from tableshift.plans import rules
from tableshift.plans.schema import (
    ADDRESSES,
    BY_YEAR,
    DOCTORS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    LIVE_TABLES,
    OLD_TABLES,
)
from tableshift.plans.versions import scan_current, scan_available
from tableshift.sources.scan import scan_table


def consultations_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all doctors by consultation count, including those with no consultations."""
    doctors, consultations = scan_current(spark, data_dir, DOCTORS, LIVE_CONSULTATIONS)
    doctor_counts = count_per_dimension(
        doctors.select("id", "last_name"),
        consultations,
        "doctor_id",
        "consultation_count",
    )
    ranked = assign_surrogate_keys(
        doctor_counts, [desc("consultation_count"), "id"], "ordinal"
    )
    return ranked.select(*doctor_counts.columns, "ordinal")


def address_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses of each type, and the patients with a primary address of that type."""
    primary_patient_id = when(col("is_primary"), col("patient_id"))
    by_type = scan_table(spark, data_dir, ADDRESSES).groupBy("address_type")
    return by_type.agg(
        count("*").alias("row_count"),
        count_distinct(primary_patient_id).alias("patients_with_primary"),
    )


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per ``gender_new`` code; unused codes get 0 and invalid ones a null label."""
    code_counts = (
        scan_table(spark, data_dir, LIVE_PATIENTS).groupBy("gender_new").count()
    )
    gender_ref = rules.build_gender_ref(spark).select("code", "label")
    return gender_ref.join(
        code_counts.toDF("code", "patient_count"), "code", "full"
    ).fillna(0)


def yearly_consultation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partitioned table's rows per calendar year, sorted by year."""
    year = F.year("consultation_date").alias("consultation_year")
    by_year = scan_table(spark, data_dir, BY_YEAR).groupBy(year)
    return by_year.agg(count("*").alias("row_count")).orderBy("consultation_year")


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitioned table's row count, date range and exact distinct patient count."""
    return scan_table(spark, data_dir, BY_YEAR).agg(
        count("*").alias("total_consultations"),
        F.min("consultation_date").alias("earliest_date"),
        F.max("consultation_date").alias("latest_date"),
        count_distinct("patient_id").alias("unique_patients"),
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count, maximum id and next available id."""
    tables = scan_available(spark, data_dir, (*OLD_TABLES, *LIVE_TABLES))
    agg_exprs = (count("*").alias("row_count"), max_key().alias("max_id"))
    table_stats = {spec.export_name: df.agg(*agg_exprs) for spec, df in tables.items()}
    return union_with_label(table_stats).withColumn("next_id", col("max_id") + 1)
