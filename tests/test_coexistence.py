"""Tests that feed and repair jobs are idempotent and can be chained up to the contract phase."""

import json
from datetime import datetime

import pytest

from tableshift.operators.checks import ChecksFailed
from tableshift.plans import schema
from tableshift.plans.coexistence import addresses, intake, retention, sync, views
from tableshift.plans.matching.doctors import link_pending_consultations
from tableshift.plans.partitions.copies import repair_partitioned_copy
from tableshift.plans.quality.gates import contract_readiness
from tableshift.sources.store import Store
from tests.awkward import VALID_PAYLOADS
from tests.support import to_multiset, stopped_at_release, write_export


def test_coexistence_sync_is_idempotent(spark, awkward, out):
    sync.coexistence_sync(spark, awkward, out)
    store = Store(spark, out)
    assert store.read("patients").columns == schema.LIVE_PATIENTS.columns
    reasons = {row.reason for row in store.read("merged_changes_quarantine").collect()}
    assert reasons == {"unknown_doctor", "no_name", "missing_value"}
    for row in sync.coexistence_sync(spark, out).collect():
        assert (row.inserted, row.updated, row.deleted, row.unchanged) == (
            0,
            0,
            0,
            row.row_count,
        )


def test_append_patients_deduplicates_lines_across_runs(spark, tmp_path, out):
    # Synthetic patients; lines 2 and 4 have duplicate SSNs.
    def make_line(line_id: int, ssn: str) -> dict:
        patient = dict(
            first_name="A", last_name="B", birth_date="1980-01-01", gender="F", ssn=ssn
        )
        return {
            "line_id": line_id,
            "target_table": "patients",
            "payload": json.dumps(patient),
        }

    lines = [make_line(1, "new"), make_line(2, "known"), make_line(1, "new")]
    tables = {schema.PATIENTS: [{"id": 10, "ssn": "known"}], schema.INTAKE_LINES: lines}
    export_dir = write_export(tmp_path, tables)
    with stopped_at_release(1):
        intake.append_patients(spark, export_dir, out)
    intake.append_patients(spark, export_dir, out)

    extended_feed = {
        schema.INTAKE_LINES: [*lines, make_line(3, "newer"), make_line(4, "new")]
    }
    feed_dir = write_export(tmp_path / "later", extended_feed)
    receipts_df = intake.append_patients(spark, export_dir, out, feed_dir=feed_dir)
    store = Store(spark, out)
    assert to_multiset(receipts_df.select("line_id", "id")) == to_multiset(
        [(1, 11), (3, 12)]
    )
    assert to_multiset(store.read("patients").select("id")) == to_multiset(
        [(10,), (11,), (12,)]
    )
    quarantined_df = store.read("patients_lines_quarantine").select("line_id", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [(2, "duplicate_ssn"), (4, "duplicate_ssn")]
    )


@pytest.mark.parametrize("spec", schema.OLD_TABLES, ids=lambda spec: spec.name)
def test_chained_runs_append_each_line_exactly_once(spark, tmp_path, spec):
    # Synthetic payloads with duplicate JSON keys in their unknown fields.
    def make_line(line_id: int) -> dict:
        valid_json = json.dumps(VALID_PAYLOADS[spec.name] | {"ssn": f"n{line_id}"})
        payload = valid_json[:-1] + ', "x": 1, "x": {"y": 1, "y": 1}}'
        foreign_keys = {"patient_id": 1, "consultation_id": 1}
        return {
            "line_id": line_id,
            "target_table": spec.name,
            "payload": payload,
            **foreign_keys,
        }

    append_job = getattr(intake, f"append_{spec.name}")
    lines = [make_line(1), make_line(2) | {"payload": "{"}]
    tables = dict.fromkeys(schema.OLD_TABLES, [{}]) | {schema.INTAKE_LINES: lines}
    data_dir = write_export(tmp_path, tables)
    extended_feed_dir = write_export(
        tmp_path / "later", {schema.INTAKE_LINES: [*lines, make_line(3)]}
    )
    for run_name, feed_dir, expected_count in (
        ("a", None, 2),
        ("b", None, 2),
        ("c", extended_feed_dir, 3),
    ):
        append_job(
            spark, data_dir, data_dir := str(tmp_path / run_name), feed_dir=feed_dir
        )
        assert Store(spark, data_dir).read(spec.name).count() == expected_count
    assert Store(spark, data_dir).read(f"{spec.name}_lines_quarantine").count() == 1


def test_inline_only_addresses_are_backfilled_or_quarantined(spark, tmp_path, out):
    complete_row = {
        "id": 1,
        "address_line1": "1 rue Haute",
        "city": "Nulle-Part",
        "postal_code": "01000",
    }
    patients = [
        complete_row,
        {"id": 2, "city": ""},
        {"id": 3, "postal_code": "01000"},
        {"id": 4},
    ]
    export_dir = write_export(
        tmp_path, {schema.LIVE_PATIENTS: patients, schema.ADDRESSES: []}
    )
    backfilled_df = addresses.backfill_missing_addresses(spark, export_dir, out)
    quarantined_df = (
        Store(spark, out).read("addresses_quarantine").select("patient_id", "reason")
    )
    assert to_multiset(backfilled_df.select("patient_id")) == to_multiset([(1,)])
    assert to_multiset(quarantined_df) == to_multiset(
        [(2, "partial_address"), (3, "fragment")]
    )


def test_cascade_deletes_only_unreferenced_patients_and_their_addresses(
    spark, tmp_path, out
):
    inactive_patients = [
        {"id": id, "updated_at": datetime(2015, 1, 1)} for id in (1, 2, 3)
    ]
    tables = {
        schema.LIVE_PATIENTS: [*inactive_patients, {"id": 4}],
        schema.ADDRESSES: [{"id": id, "patient_id": id} for id in (1, 2, 3, 4)],
        schema.LIVE_CONSULTATIONS: [{"patient_id": 2}],
        schema.BY_YEAR: [{"patient_id": 3}],
    }
    retention.delete_patients_cascade(spark, write_export(tmp_path, tables), out)
    for table_name in ("patients", "addresses"):
        assert to_multiset(
            Store(spark, out).read(table_name).select("id")
        ) == to_multiset([(2,), (3,), (4,)])


def test_views_are_queryable_by_name(spark, awkward):
    for job in (
        views.patients_v1_view,
        views.patients_v2_view,
        views.consultations_v2_view,
    ):
        assert to_multiset(job(spark, awkward)) == to_multiset(
            spark.sql(f"SELECT * FROM {job.__name__}")
        )


def test_contract_readiness_passes_after_chained_repairs(spark, tmp_path):
    inline_address = {
        "address_line1": "1 rue Haute",
        "city": "Nulle-Part",
        "postal_code": "01000",
    }
    tables = {
        schema.LIVE_PATIENTS: [inline_address],
        schema.ADDRESSES: [],
        schema.DOCTORS: [{"last_name": "Roux"}],
        schema.LIVE_CONSULTATIONS: [{"doctor_name": "Dr Roux"}],
        schema.BY_YEAR: [],
    }
    data_dir = write_export(tmp_path, tables)
    with pytest.raises(ChecksFailed, match="total = 5"):
        contract_readiness(spark, data_dir, strict=True)
    for repair_job in (
        sync.backfill_pending_patients,
        addresses.backfill_missing_addresses,
        link_pending_consultations,
        repair_partitioned_copy,
    ):
        repaired_dir = str(tmp_path / repair_job.__name__)
        repair_job(spark, data_dir, repaired_dir)
        data_dir = repaired_dir
    contract_readiness(spark, data_dir, strict=True)
