"""Rollback jobs for the expand and contract phases, and a dry run that measures data loss."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableshift.functions.codes import restrict_codes
from tableshift.functions.crypto import Secret
from tableshift.operators.checks import require_none
from tableshift.operators.children import restore_inline
from tableshift.operators.frames import union_with_label
from tableshift.operators.labels import restore_label
from tableshift.operators.reconcile import column_loss, reconcile
from tableshift.plans import rules
from tableshift.plans.coexistence import views
from tableshift.plans.coexistence.sync import stop_syncs
from tableshift.plans.phases.contract import contract
from tableshift.plans.phases.expand import expand
from tableshift.plans.phases.tables import (
    Tables,
    list_written_columns,
    read_written_tables,
    read_version,
    write_version,
)
from tableshift.plans.schema import (
    ADDRESS_LINK,
    ADDRESSES,
    PASSTHROUGH_TABLES,
    CONSULTATIONS,
    DOCTORS,
    EXPANDED_VERSION,
    FINAL_CONSULTATIONS,
    FINAL_PATIENTS,
    FINAL_TABLES,
    INLINE_ADDRESS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    LIVE_PRESCRIPTIONS,
    LIVE_TABLES,
    OLD_GENDERS,
    OLD_TABLES,
    OLD_VERSION,
    PATIENTS,
)
from tableshift.plans.settings import RUN_TIME, DEMO_KEY
from tableshift.session import run_concurrently
from tableshift.sources.scan import Database
from tableshift.sources.scratch import checkpoint
from tableshift.sources.spec import TableSpec, enforce_schema
from tableshift.sources.store import Store, open_output

_ADDED_COLUMNS = ("gender_new", "ssn_encrypted", "doctor_id")
_REBUILT_COLUMNS = {"patients": INLINE_ADDRESS, "consultations": ("doctor_name",)}


def undo_expand_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll back an expanded database to the old schema and list its columns.

    Values synced since the expansion are kept. Data that exists only in the new tables and columns
    is dropped; ``undo_expand_loss`` lists it. Safe to run on a database already rolled back.
    """
    store = open_output(spark, data_dir, out_dir, whole=True)
    # A Database is a snapshot taken when it is opened, so the last sync batch must finish first.
    database = Database(spark, stop_syncs(spark, data_dir))
    specs = [LIVE_PATIENTS, LIVE_CONSULTATIONS]
    if LIVE_PRESCRIPTIONS in database:
        specs.append(LIVE_PRESCRIPTIONS)
    old_tables = undo_expand({spec.name: database.as_stored(spec) for spec in specs})
    store.tables.clear()
    write_version(store, old_tables, OLD_TABLES)
    store.publish(version=OLD_VERSION)
    views.drop_views(spark, *views.COMPATIBILITY_VIEWS)
    return list_written_columns(store, (PATIENTS, CONSULTATIONS))


def undo_contract_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll back a contracted database to the expanded schema and list its columns.

    Inline addresses, doctor names and the old gender are rebuilt from the new schema. The
    compatibility views replace the legacy view, and the syncs can run on the output again.
    """
    contracted = read_version(
        spark, data_dir, FINAL_TABLES, optional=PASSTHROUGH_TABLES
    )
    specs = list(map(Database(spark, data_dir).current, LIVE_TABLES))
    return run_undo_contract(
        open_output(spark, data_dir, out_dir, whole=True), contracted, specs
    )


def undo_contract_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the inline address and the two-value gender of contracted patients."""
    contracted = read_version(spark, data_dir, (FINAL_PATIENTS, ADDRESSES))
    return run_restore_patients(open_output(spark, data_dir, out_dir), **contracted)


def undo_contract_consultations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the doctor name of contracted consultations; unlinked rows get null."""
    contracted = read_version(spark, data_dir, (FINAL_CONSULTATIONS, DOCTORS))
    return run_restore_consultations(
        open_output(spark, data_dir, out_dir), **contracted
    )


def round_trip_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    key: Secret = DEMO_KEY,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run expand, contract and both rollbacks, and count the values not restored per column.

    Fails unless every id is restored exactly once. Columns that a rollback rebuilds with a join
    are compared separately, which keeps the remaining columns out of those joins.
    """
    before = read_version(spark, data_dir, (PATIENTS, CONSULTATIONS))
    after = undo_expand(
        undo_contract(contract(expand(before, key, run_time), key), prunable=True)
    )
    id_mismatches = {
        name: reconcile(before[name], after[name].select("id")) for name in before
    }
    losses = {
        name: column_loss(
            before[name], after[name], ["id"], suspects=_REBUILT_COLUMNS[name]
        )
        for name in before
    }
    report, _ = run_concurrently(
        spark,
        partial(checkpoint, union_with_label(losses)),
        partial(require_none, "ids lost or repeated", **id_mismatches),
    )
    return report


def undo_expand(expanded: Tables) -> Tables:
    """Return the old tables of an expanded database, dropping the columns added by expand."""
    return {
        spec.name: enforce_schema(
            expanded[spec.name].drop(*_ADDED_COLUMNS), spec, exact=True
        )
        for spec in OLD_TABLES
        if spec.name in expanded
    }


def undo_contract(contracted: Tables, *, prunable: bool = False) -> Tables:
    """Rebuild the expanded tables from the contracted ones without writing them.

    Set ``prunable`` when only some columns will be read; see ``join_dimension``.
    """
    consultations = contracted["consultations"]
    doctors = contracted["doctors"]
    return contracted | {
        "patients": restore_patients(contracted["patients"], contracted["addresses"]),
        "consultations": restore_consultations(
            consultations, doctors, prunable=prunable
        ),
    }


def restore_patients(patients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Convert contracted patients to the expanded schema; the old gender is null for new codes."""
    renamed = enforce_schema(patients, FINAL_PATIENTS, exact=True).withColumnRenamed(
        "gender", "gender_new"
    )
    with_old_gender = renamed.withColumn(
        "gender", restrict_codes(col("gender_new"), OLD_GENDERS)
    )
    return restore_inline(with_old_gender, addresses, ADDRESS_LINK).select(
        *LIVE_PATIENTS.columns
    )


def restore_consultations(
    consultations: DataFrame, doctors: DataFrame, *, prunable: bool = False
) -> DataFrame:
    """Append the linked doctor's name to contracted consultations as the last column."""
    validated = enforce_schema(consultations, FINAL_CONSULTATIONS, exact=True)
    return restore_label(
        validated, rules.format_titled_names(doctors), prunable=prunable
    )


def run_undo_contract(
    store: Store, contracted: Tables, specs: Sequence[TableSpec] = LIVE_TABLES
) -> DataFrame:
    """Write and publish the ``undo_contract`` result, swap the views, and list the columns."""
    write_version(store, undo_contract(contracted), (*specs, *PASSTHROUGH_TABLES))
    store.publish(version=EXPANDED_VERSION)
    views.drop_views(store.spark, views.LEGACY_VIEW)
    views.register_compatibility_views(read_written_tables(store, LIVE_TABLES))
    return list_written_columns(store, LIVE_TABLES).drop("ordinal")


def run_restore_patients(
    store: Store, patients: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Write and publish the restored patients, and return them without the ciphertext."""
    written = store.write(PATIENTS.name, restore_patients(patients, addresses))
    store.publish()
    return written.drop("ssn_encrypted")


def run_restore_consultations(
    store: Store, consultations: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Write and publish the restored consultations, and return the written table."""
    written = store.write(
        CONSULTATIONS.name, restore_consultations(consultations, doctors)
    )
    store.publish()
    return written
