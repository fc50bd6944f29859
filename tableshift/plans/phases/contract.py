"""The contract phase: drop the legacy structures once no reader depends on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from tableshift.functions.crypto import Secret
from tableshift.operators.checks import (
    WARNING,
    Check,
    Report,
    count_present_columns,
    aggregate_metrics,
    collect_metrics,
    require_none,
    row_counts,
)
from tableshift.operators.frames import add_missing_columns, promote_column
from tableshift.plans import rules
from tableshift.plans.coexistence import views
from tableshift.plans.coexistence.sync import stop_syncs
from tableshift.plans.phases.tables import (
    Tables,
    list_written_columns,
    read_written_tables,
    read_version,
    write_version,
)
from tableshift.plans.schema import (
    BY_YEAR,
    PASSTHROUGH_TABLES,
    CONTRACTED_VERSION,
    FINAL_CONSULTATIONS,
    FINAL_PATIENTS,
    FINAL_TABLES,
    INLINE_ADDRESS,
    LIVE_PATIENTS,
    LIVE_TABLES,
)
from tableshift.plans.settings import DEMO_KEY
from tableshift.sources.layout import write_clustered
from tableshift.sources.scan import Database, inspect_tables
from tableshift.sources.spec import TableSpec, enforce_schema
from tableshift.sources.store import Store, open_output


def contract_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY
) -> DataFrame:
    """Run the full contract phase on an expanded database and list its final columns.

    Gender codes and ciphertext omitted by the legacy application are backfilled first. Tables are
    clustered for lookups by patient and published together, only if ``validate_contract`` passes.
    The syncs are stopped, and the legacy view replaces the compatibility views.
    """
    store = open_output(spark, data_dir, out_dir, whole=True)
    data_dir = stop_syncs(spark, data_dir)
    expanded_tables = read_version(
        spark, data_dir, LIVE_TABLES, optional=PASSTHROUGH_TABLES
    )
    specs = map(Database(spark, data_dir).current, FINAL_TABLES)
    run_contract(store, expanded_tables, key, (*specs, *PASSTHROUGH_TABLES))
    return list_written_columns(store, FINAL_TABLES)


def contract_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY
) -> DataFrame:
    """Drop the inline address from patients and promote the widened gender code to ``gender``."""
    store = open_output(spark, data_dir, out_dir)
    patients = Database(spark, data_dir).scan(LIVE_PATIENTS, exact=True)
    written_df = store.write(FINAL_PATIENTS.name, build_final_patients(patients, key))
    require_none("promoted gender", null_genders=written_df.filter("gender IS NULL"))
    store.publish()
    return written_df


def contract_consultations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite consultations clustered by patient, dropping ``doctor_name`` if present."""
    store = open_output(spark, data_dir, out_dir)
    source_df = Database(spark, data_dir).as_stored(FINAL_CONSULTATIONS)
    written_df = write_clustered(
        store, FINAL_CONSULTATIONS, build_final_consultations(source_df)
    )
    store.publish()
    return written_df


def validate_contract(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the acceptance checks on a contracted database.

    Checks that legacy columns are dropped, gender is promoted, doctor links exist and tables are
    non-empty. Views are session-scoped, so the legacy view is first re-registered if the by-year
    table can back it. The view check then looks it up by name and counts its rows.
    """
    stored_tables = zip(
        FINAL_TABLES, inspect_tables(spark, data_dir, *FINAL_TABLES), strict=True
    )
    tables = {spec.name: df for spec, df in stored_tables}
    legacy_row_count = views.refresh_legacy_view(tables[BY_YEAR.name])
    min_rows = 1 if legacy_row_count is None else 0
    view_check = Check.reaches(
        "legacy_view_rows", legacy_row_count or 0, min_rows, WARNING
    )
    return Report("contract", [*_build_contract_checks(tables), view_check]).deliver(
        spark, strict
    )


def build_final_patients(patients: DataFrame, key: Secret) -> DataFrame:
    """Backfill the new columns of expanded patients and convert them to the contracted schema."""
    backfilled_df = rules.fill_new_patient_columns(patients, key)
    return promote_column(backfilled_df, "gender_new", "gender").select(
        *FINAL_PATIENTS.columns
    )


def build_final_consultations(consultations: DataFrame) -> DataFrame:
    """Convert expanded or already contracted consultations to the contracted schema."""
    return enforce_schema(
        consultations.drop("doctor_name"), FINAL_CONSULTATIONS, exact=True
    )


def contract(expanded_tables: Tables, key: Secret) -> Tables:
    """Build the contracted tables from the expanded ones without writing them."""
    return expanded_tables | {
        "patients": build_final_patients(expanded_tables["patients"], key),
        "consultations": build_final_consultations(expanded_tables["consultations"]),
    }


def run_contract(
    store: Store, expanded_tables: Tables, key: Secret, specs: Sequence[TableSpec]
) -> None:
    """Write the contracted tables in ``specs``, then validate and publish the whole database."""
    write_version(store, contract(expanded_tables, key), specs, cluster=True)
    written_tables = read_written_tables(store, FINAL_TABLES)
    Report("contract", _build_contract_checks(written_tables)).require()
    store.publish(version=CONTRACTED_VERSION)
    views.drop_views(store.spark, *views.COMPATIBILITY_VIEWS)
    views.register_view(
        views.LEGACY_VIEW,
        views.build_legacy_consultations_view(written_tables[BY_YEAR.name]),
    )


def _build_contract_checks(tables: Tables) -> list[Check]:
    """Build the contract phase's acceptance checks, tolerating missing or extra columns."""
    patients, addresses, doctors, consultations, _ = (
        add_missing_columns(tables[spec.name], spec.fields) for spec in FINAL_TABLES
    )
    patients_with_primary = count_distinct(when(col("is_primary"), col("patient_id")))
    metrics = collect_metrics(
        aggregate_metrics(
            patients, patients=count("*"), null_genders=count_if(isnull("gender"))
        ),
        aggregate_metrics(
            addresses, addresses=count("*"), with_primary=patients_with_primary
        ),
        aggregate_metrics(consultations, linked=count("doctor_id")),
        row_counts(doctors=doctors),
    )
    return [
        Check(
            "old_address_columns",
            count_present_columns(tables["patients"], *INLINE_ADDRESS),
        ),
        Check(
            "doctor_name_column",
            count_present_columns(tables["consultations"], "doctor_name"),
        ),
        Check.equal(
            "gender_column", count_present_columns(tables["patients"], "gender"), 1
        ),
        Check("null_genders", metrics["null_genders"]),
        Check.reaches("linked_rows", metrics["linked"]),
        Check.reaches(
            "smallest_table",
            min(metrics["patients"], metrics["addresses"], metrics["doctors"]),
        ),
        Check.reaches(
            "patients_with_primary", metrics["with_primary"], severity=WARNING
        ),
    ]
