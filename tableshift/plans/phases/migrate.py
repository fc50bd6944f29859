"""Resumable migration of the old database to a target schema version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tableshift.functions.crypto import Secret
from tableshift.operators.joins import count_per_dimension
from tableshift.plans.coexistence.sync import stop_syncs
from tableshift.plans.phases.contract import run_contract
from tableshift.plans.phases.expand import run_expand
from tableshift.plans.phases.tables import read_version
from tableshift.plans.schema import (
    BY_YEAR,
    CONTRACTED_VERSION,
    EXPANDED_VERSION,
    FINAL_CONSULTATIONS,
    FINAL_PATIENTS,
    LIVE_TABLES,
    OLD_TABLES,
    OLD_VERSION,
)
from tableshift.plans.settings import RUN_TIME, DEMO_KEY
from tableshift.sources.store import Store, open_output


def migrate_to_target(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target: int = CONTRACTED_VERSION,
    key: Secret = DEMO_KEY,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Migrate ``out_dir`` to version 2 (expanded) or 3 (contracted) and summarise each patient.

    Each version is applied by a separate ``migrate`` call, as in separate maintenance windows.
    The output directory is the only state carried from one call to the next.
    """
    if target not in (EXPANDED_VERSION, CONTRACTED_VERSION):
        raise ValueError(
            f"the target is {EXPANDED_VERSION} or {CONTRACTED_VERSION}, not {target}"
        )
    store = open_output(spark, data_dir, out_dir, whole=True)
    if _get_schema_version(store) > target:
        raise ValueError(
            f"{store.root.uri} is past version {target}; going back takes an undo job"
        )
    for version in range(EXPANDED_VERSION, target + 1):
        store = migrate(
            spark, data_dir, store.root.uri, version, key, run_time, strict=strict
        )
    return _patient_summary(store)


def migrate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    target: int,
    key: Secret,
    run_time: datetime,
    *,
    strict: bool = False,
) -> Store:
    """Apply pending versions up to ``target`` to ``out_dir``, each building on the previous one.

    A version is recorded in the same step that publishes its validated tables. An interrupted
    version is therefore rerun, a failed one leaves the previous version readable, and nothing is
    written if the output is already at the target.
    """
    store = open_output(spark, data_dir, out_dir, whole=True)
    if _get_schema_version(store) < EXPANDED_VERSION <= target:
        run_expand(
            store, read_version(spark, data_dir, OLD_TABLES), key, run_time, strict
        )
    if _get_schema_version(store) < CONTRACTED_VERSION <= target:
        expanded = read_version(spark, stop_syncs(spark, store.root.uri), LIVE_TABLES)
        # The other tables are unchanged, so the new release reuses their files.
        changed_specs = (FINAL_PATIENTS, FINAL_CONSULTATIONS)
        run_contract(store, expanded, key, changed_specs)
    return store


def _get_schema_version(store: Store) -> int:
    return store.notes.get("version", OLD_VERSION)


def _patient_summary(store: Store) -> DataFrame:
    """Return each patient's widened gender, city and row counts, aggregating before each join."""
    patients = store.read("patients")
    gender_col = "gender_new" if "gender_new" in patients.columns else "gender"
    consultations = count_per_dimension(
        store.read("consultations"),
        store.read("prescriptions"),
        "consultation_id",
        "prescribed",
    )
    activity = consultations.groupBy(col("patient_id").alias("id")).agg(
        count("*").alias("consultation_count"),
        F.sum("prescribed").alias("prescription_count"),
    )
    cities = store.read("addresses").selectExpr("patient_id AS id", "city")
    summary = (
        patients.select("id", col(gender_col).alias("gender"))
        .join(cities, "id", "left")
        .join(activity, "id", "left")
    )
    with_counts = count_per_dimension(
        summary, store.read(BY_YEAR.name), "patient_id", "partitioned_count"
    )
    count_cols = ["consultation_count", "partitioned_count", "prescription_count"]
    return with_counts.select("id", "gender", "city", *count_cols).fillna(0, count_cols)
