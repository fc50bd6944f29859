"""End-to-end tests for migration phases: outputs, precondition checks and failure recovery."""

from dataclasses import replace
from datetime import datetime

import pytest

from tableshift.catalog import read_reference_sql
from tableshift.operators.checks import ChecksFailed
from tableshift.plans import schema
from tableshift.plans.coexistence.sync import sync_doctor_name
from tableshift.plans.coexistence.views import COMPATIBILITY_VIEWS, LEGACY_VIEW
from tableshift.plans.phases import contract, expand, load, rollback
from tableshift.plans.phases.integrity import reconcile_versions
from tableshift.plans.phases.migrate import migrate_to_target
from tableshift.plans.privacy.ssn import rotate_ssn_key
from tableshift.plans.quality import constraints, suites
from tableshift.plans.reports import counts
from tableshift.sources.scan import Database, scan_table
from tableshift.sources.spec import SchemaMismatch
from tableshift.sources.store import Store
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_files_recursively,
    stopped_at_release,
    write_export,
)


def get_registered_views(spark) -> set[str]:
    return {
        name
        for name in (*COMPATIBILITY_VIEWS, LEGACY_VIEW)
        if spark.catalog.tableExists(name)
    }


def test_quarantine_cascades_from_parent_to_child_rows(spark, tmp_path, out):
    tables = {
        schema.PATIENTS: [
            {"id": 1, "ssn": "a", "gender": "m"},
            {"id": 2, "ssn": "a"},
            {"id": 3, "ssn": "a"},
            {"id": 4, "ssn": None},
        ],
        schema.CONSULTATIONS: [{"id": 1, "patient_id": 2}, {"id": 2, "patient_id": 3}],
        schema.PRESCRIPTIONS: [{"id": 1, "consultation_id": 2}],
    }
    summary_df = load.load_initial_database(spark, write_export(tmp_path, tables), out)
    assert [row.next_id for row in summary_df.collect()] == [3, 2, 1]
    store = Store(spark, out)
    reasons = [
        dict(store.read(f"{spec.name}_quarantine").select("id", "reason").collect())
        for spec in schema.OLD_TABLES
    ]
    assert reasons[0] == {1: "bad_code", 3: "duplicate_ssn", 4: "missing_value"}
    assert reasons[1:] == [{2: "no_parent"}, {1: "no_parent"}]


def test_each_phase_runs_on_previous_phase_output(spark, awkward, tmp_path):
    # Temp views are session-scoped, and other tests leave theirs in the shared session.
    spark = spark.newSession()
    expanded_dir, contracted_dir, restored_dir, rollback_dir, rerun_dir = (
        str(tmp_path / name) for name in "abcde"
    )

    expand.expand_database(spark, awkward, expanded_dir)
    assert get_registered_views(spark) == set(COMPATIBILITY_VIEWS)
    assert Store(spark, expanded_dir).notes == {
        "version": 2,
        "last_consultation_id": 2**40 + 7,
    }
    reconciliation = reconcile_versions(
        spark, awkward, migrated_dir=expanded_dir
    ).collect()
    assert [row.intact for row in reconciliation] == [True] * 34
    suites.validate_gender(spark, expanded_dir, strict=True)
    suites.validate_encryption(spark, expanded_dir, strict=True)

    contract.contract_database(spark, expanded_dir, contracted_dir)
    assert get_registered_views(spark) == {LEGACY_VIEW}
    assert to_multiset(spark.table(LEGACY_VIEW)) == to_multiset(
        scan_table(spark, expanded_dir, schema.BY_YEAR)
    )
    contract.validate_contract(spark, contracted_dir, strict=True)
    reconciliation = reconcile_versions(
        spark, expanded_dir, migrated_dir=contracted_dir, live=True
    ).collect()
    assert all(row.intact for row in reconciliation)
    dropped_columns = {
        row.column_name for row in reconciliation if row.outcome == "dropped"
    }
    assert dropped_columns == {"gender", "doctor_name", *schema.INLINE_ADDRESS}
    with pytest.raises(ValueError, match="syncs have ended"):
        sync_doctor_name(spark, contracted_dir, feed_dir=awkward)

    rollback.undo_contract_database(spark, contracted_dir, restored_dir)
    assert get_registered_views(spark) == set(COMPATIBILITY_VIEWS)
    Database(spark, restored_dir).scan_all(
        schema.LIVE_TABLES + schema.PASSTHROUGH_TABLES, exact=True
    )
    assert not sync_doctor_name(spark, restored_dir, feed_dir=awkward).isEmpty()

    rollback.undo_expand_database(spark, expanded_dir, rollback_dir)
    rollback.undo_expand_database(spark, rollback_dir, rerun_dir)
    assert get_registered_views(spark) == set()
    assert schema.ADDRESSES not in Database(spark, rerun_dir)
    for spec in schema.OLD_TABLES:
        assert to_multiset(Store(spark, rerun_dir).read(spec.name)) == to_multiset(
            scan_table(spark, awkward, spec)
        )


def test_reconciliation_flags_missing_tables_columns_and_changed_values(
    spark, tmp_path
):
    before_dir = write_export(tmp_path, dict.fromkeys(schema.OLD_TABLES, [{}]))
    spec_without_ssn = replace(
        schema.PATIENTS, fields=schema.PATIENTS.fields_except("ssn")
    )
    after_dir = write_export(
        tmp_path / "after",
        {spec_without_ssn: [{}], schema.CONSULTATIONS: [{"notes": ""}]},
    )
    mismatches_df = reconcile_versions(
        spark, before_dir, migrated_dir=after_dir
    ).filter("NOT intact")
    assert to_multiset(
        mismatches_df.select("table_name", "column_name", "outcome")
    ) == to_multiset(
        [("patients", "ssn", "missing"), ("consultations", "notes", "differs")]
        + [("prescriptions", name, "missing") for name in schema.PRESCRIPTIONS.columns]
    )


def test_contract_suite_detects_missing_legacy_view(spark, tmp_path):
    spark.range(3).createOrReplaceTempView(LEGACY_VIEW)
    tables = {
        spec: [{"doctor_id": 1}]
        for spec in schema.FINAL_TABLES
        if spec != schema.BY_YEAR
    }
    report_df = contract.validate_contract(
        spark, write_export(tmp_path, tables), strict=True
    )
    assert to_multiset(report_df.filter("NOT passed")) == to_multiset(
        [("legacy_view_rows", "warning", 0, False)]
    )


def test_contract_rollback_restores_recoverable_values(spark, tmp_path):
    tables = {
        schema.FINAL_PATIENTS: [{"id": 1, "gender": "NB"}, {"id": 2, "gender": "F"}],
        schema.ADDRESSES: [
            {"id": 1, "patient_id": 1, "city": "Old", "line2": "upstairs"},
            {"id": 2, "patient_id": 1, "city": "New"},
            {"id": 3, "patient_id": 2, "is_primary": False},
        ],
        schema.DOCTORS: [{"id": 1, "first_name": "Unknown", "last_name": " roux"}],
        schema.FINAL_CONSULTATIONS: [
            {"id": id, "doctor_id": id or None} for id in range(3)
        ],
    }
    export = write_export(tmp_path, tables)
    patients_df = rollback.undo_contract_patients(spark, export)
    assert to_multiset(
        patients_df.select("id", "gender", "gender_new", "city", "address_line2")
    ) == to_multiset([(1, None, "NB", "New", None), (2, "F", "F", None, None)])
    names_df = rollback.undo_contract_consultations(spark, export).select(
        "id", "doctor_name"
    )
    assert dict(names_df.collect()) == {0: None, 1: "Dr Unknown  roux", 2: None}
    assert contract.contract_consultations(spark, export).count() == 3


def test_phase_rejects_wrong_schema_version(spark, awkward, tmp_path):
    with pytest.raises(SchemaMismatch, match="gender_new is not declared"):
        rollback.undo_contract_database(spark, awkward)
    contracted_dir = write_export(tmp_path, dict.fromkeys(schema.FINAL_TABLES, []))
    with pytest.raises(SchemaMismatch, match="gender_new is missing"):
        contract.contract_database(spark, contracted_dir)


@pytest.mark.parametrize(
    ("job", "fault"),
    [
        (expand.expand_database, "partial_addresses"),
        (expand.expand_addresses, "partial_addresses"),
        (expand.expand_doctors, "overlong_surnames"),
        (expand.expand_partitioned_copy, "outside_ranges"),
    ],
)
def test_strict_mode_fails_before_writing(spark, awkward, out, job, fault):
    with pytest.raises(ChecksFailed, match=fault):
        job(spark, awkward, out, strict=True)
    assert not list_files_recursively(out)


def test_failed_contract_phase_keeps_expanded_version(spark, tmp_path, out):
    tables_without_addresses = {
        schema.PATIENTS: [{"id": 1}],
        schema.CONSULTATIONS: [{"id": 1, "consultation_date": datetime(2019, 1, 1)}],
        schema.PRESCRIPTIONS: [],
    }
    with pytest.raises(ChecksFailed, match="smallest_table"):
        migrate_to_target(spark, write_export(tmp_path, tables_without_addresses), out)
    assert Store(spark, out).notes["version"] == schema.EXPANDED_VERSION
    assert scan_table(spark, out, schema.LIVE_PATIENTS).count() == 1


def test_reports_and_key_rotation_work_on_migrated_database(spark, awkward, out):
    migrate_to_target(spark, awkward, out)
    assert counts.table_counts(spark, out).count() == 6
    assert constraints.check_primary_keys(spark, out).filter("passed").count() == 6
    assert {
        row.column_name for row in constraints.check_foreign_keys(spark, out).collect()
    } == {
        "patient_id",
        "consultation_id",
    }
    assert not constraints.check_unique_keys(spark, out).isEmpty()
    assert {row.outcome for row in rotate_ssn_key(spark, out).collect()} == {"rotated"}


def test_interrupted_migration_resumes_and_rerun_is_noop(spark, awkward, out):
    with stopped_at_release(2):
        migrate_to_target(spark, awkward, out)
    doctors_table = Store(spark, out).tables["doctors"]

    result_df = migrate_to_target(spark, awkward, out)
    assert_matches_sql(result_df, read_reference_sql("migrate_to_target"), awkward)
    assert Store(spark, out).tables["doctors"] == doctors_table

    files_before = list_files_recursively(out)
    migrate_to_target(spark, awkward, out)
    assert list_files_recursively(out) == files_before
    with pytest.raises(ValueError, match="past version 2"):
        migrate_to_target(spark, awkward, out, target=2)
