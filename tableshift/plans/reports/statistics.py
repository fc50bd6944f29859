"""Column statistics, refreshed after a rewrite or collected to plan one."""

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators import profile
from tableshift.operators.frames import union_with_label
from tableshift.plans.schema import (
    CONSULTATIONS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    OLD_TABLES,
    PRESCRIPTIONS,
)
from tableshift.plans.versions import scan_current, scan_available
from tableshift.sources.scan import scan_tables
from tableshift.sources.store import open_output

STATISTICS = "column_statistics"

# Join and grouping keys used by the migration.
_KEY_COLUMNS = {
    CONSULTATIONS: ("patient_id", "doctor_name"),
    PRESCRIPTIONS: ("consultation_id", "medication_name"),
}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profiles of live patients and consultations, redacting sensitive values."""
    profiles = {}
    for spec, df in scan_available(
        spark, data_dir, (LIVE_PATIENTS, LIVE_CONSULTATIONS)
    ).items():
        sensitive_columns = [field.name for field in spec.fields if field.secret]
        profiles[spec.export_name] = profile.profile_columns(df, sensitive_columns)
    return union_with_label(profiles)


def approx_column_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write exact null counts and approximate distinct counts (5%) for the three main tables."""
    store = open_output(spark, data_dir, out_dir)
    tables = scan_available(spark, data_dir, OLD_TABLES).items()
    statistics = {
        spec.export_name: profile.estimate_distinct(df) for spec, df in tables
    }
    statistics_df = store.write(STATISTICS, union_with_label(statistics))
    store.publish()
    return statistics_df


def approx_histogram_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99 percentile boundaries of an equi-depth histogram of consultation dates."""
    (consultations,) = scan_current(spark, data_dir, CONSULTATIONS)
    bounds = profile.estimate_bounds(consultations, "consultation_date", ranges=100)
    return bounds.withColumnRenamed("position", "percentile")


def approx_common_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find hot keys: ids and names that appear in at least ``share`` of their table's rows."""
    tables = zip(_KEY_COLUMNS, scan_tables(spark, data_dir, *_KEY_COLUMNS), strict=True)
    return union_with_label(
        {
            spec.export_name: profile.estimate_common_values(
                df, _KEY_COLUMNS[spec], share
            )
            for spec, df in tables
        }
    )
