"""Verify that a migration phase preserved all data except what it is declared to drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tableshift.operators.frames import promote_column, union_with_label
from tableshift.operators.reconcile import columns_intact
from tableshift.plans import rules
from tableshift.plans.schema import (
    CONTRACTED_VERSION,
    EXPANDED_VERSION,
    OLD_VERSION,
    PATIENTS,
)
from tableshift.plans.versions import VERSIONS
from tableshift.sources.scan import Database, inspect_tables


def reconcile_versions(
    spark: SparkSession, data_dir: str, *, migrated_dir: str, live: bool = False
) -> DataFrame:
    """Reconcile each column of a database against its migrated version.

    ``outcome`` is ``same``, ``differs``, ``missing``, or ``dropped`` if the target schema omits the
    column; only ``same`` and ``dropped`` count as ``intact``. The widened gender column is compared
    across its rename. Gender codes and ciphertext backfilled by the contract phase are not reported
    as differences.

    A source with no recorded version is treated as a legacy database, or as expanded with ``live``.
    """
    source_db = Database(spark, data_dir)
    target_db = Database(spark, migrated_dir)
    source = source_db.notes.get("version", EXPANDED_VERSION if live else OLD_VERSION)
    target = target_db.notes.get("version", source)
    target_specs = {spec.name: spec for spec in VERSIONS[target]}
    reports = {}
    for spec in filter(source_db.__contains__, VERSIONS[source]):
        target_spec = target_specs.get(spec.name)
        source_df, (target_df,) = source_db.as_stored(spec), inspect_tables(
            spark, migrated_dir, target_spec or spec
        )
        retained_columns = set(target_spec.columns if target_spec else ())
        if spec.name == PATIENTS.name and CONTRACTED_VERSION in {source} ^ {target}:
            source_df, target_df = _align_patients(source_df, target_df, source, target)
            if source == EXPANDED_VERSION:
                retained_columns = retained_columns - {"gender"} | {"gender_new"}
        is_dropped = col("column_name").isin(set(spec.columns) - retained_columns)
        outcome = when(is_dropped, "dropped").otherwise(col("outcome"))
        reports[spec.name] = columns_intact(source_df, target_df, spec.key).withColumn(
            "outcome", outcome
        )
    if not reports:
        raise FileNotFoundError(f"{data_dir} has no table of version {source}")
    return union_with_label(reports).withColumn(
        "intact", col("outcome").isin("same", "dropped")
    )


def _align_patients(
    source_df: DataFrame, target_df: DataFrame, source: int, target: int
) -> tuple[DataFrame, DataFrame]:
    """Make patients comparable across the contract phase, using the source column names."""
    if source == CONTRACTED_VERSION:
        return source_df, (
            promote_column(target_df, "gender_new", "gender")
            if target != OLD_VERSION
            else target_df
        )
    if source == OLD_VERSION:
        return source_df.withColumn("gender", rules.widened_gender()), target_df
    if {"id", "ssn_encrypted"} <= set(target_df.columns):
        pending_df = source_df.filter("ssn_encrypted IS NULL").selectExpr(
            "id", "true AS pending"
        )
        ciphertext_before_backfill = expr("if(pending, NULL, ssn_encrypted)")
        target_df = target_df.join(pending_df, "id", "left").withColumn(
            "ssn_encrypted", ciphertext_before_backfill
        )
    backfilled_df = source_df.withColumn(
        "gender_new", coalesce("gender_new", rules.widened_gender())
    )
    return backfilled_df, promote_column(target_df, "gender", "gender_new")
