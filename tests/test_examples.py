"""Job tests on small synthetic datasets, clean and dirty, with hand-computed expected results."""

import json
from datetime import datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from tableshift.catalog import discover_jobs
from tableshift.plans import schema
from tableshift.plans.settings import RUN_TIME
from tests.awkward import VALID_PAYLOADS
from tests.support import write_export

HOME = {"address_line1": "x", "city": "x", "postal_code": "x"}
END_OF_2020 = datetime(2020, 12, 31, 23, 59, 59)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns selected columns, sorted."""

    def run_job(job_name: str, tables: dict, columns: str) -> list[tuple]:
        result_df = discover_jobs()[job_name](spark, write_export(tmp_path, tables))
        return sorted(map(tuple, result_df.select(*columns.split()).collect()))

    return run_job


def make_batch_line(
    line_id: int, table: str, parent: int | None = 1, **overrides
) -> dict:
    payload = json.dumps(VALID_PAYLOADS[table] | overrides)
    foreign_keys = {"patient_id": parent, "consultation_id": parent}
    return {
        "line_id": line_id,
        "target_table": table,
        "payload": payload,
        **foreign_keys,
    }


def make_change_record(change_seq: int, op: str = "UPDATE", **values) -> dict:
    return {"change_seq": change_seq, "op": op, **values}


def test_append_consultations(run):
    lines = [
        make_batch_line(
            9, "consultations", fee_amount="-1.005", is_paid=True, fee_currency="CHF"
        ),
        *[make_batch_line(2, "consultations")] * 2,
        make_batch_line(3, "consultations", fee_currency=None),
        make_batch_line(4, "consultations", fee_amount="99999999.995"),
        make_batch_line(5, "consultations", parent=404),
    ]
    tables = {
        schema.PATIENTS: [{}],
        schema.CONSULTATIONS: [{"id": 40}],
        schema.INTAKE_LINES: lines,
    }
    columns = "line_id id fee_amount fee_currency is_paid created_at"
    assert run("append_consultations", tables, columns) == [
        (2, 41, Decimal("25.00"), "EUR", False, RUN_TIME),
        (9, 42, Decimal("-1.01"), "CHF", True, RUN_TIME),
    ]


def test_append_prescriptions(run):
    lines = [
        *(
            make_batch_line(line_id, "prescriptions", duration_days=-7)
            for line_id in (1, 2)
        ),
        make_batch_line(3, "prescriptions", duration_days="7"),
        make_batch_line(4, "prescriptions", parent=None),
        make_batch_line(5, "prescriptions", dosage="x" * 101),
    ]
    tables = {
        schema.CONSULTATIONS: [{}],
        schema.PRESCRIPTIONS: [],
        schema.INTAKE_LINES: lines,
    }
    assert run("append_prescriptions", tables, "line_id id duration_days") == [
        (1, 1, -7),
        (2, 2, -7),
    ]


def test_duplicate_unknown_field_does_not_mask_validation_errors(run):
    lines = [
        make_batch_line(1, "consultations"),
        make_batch_line(2, "consultations", is_paid=None),
    ]
    lines += [
        make_batch_line(3, "consultations", fee_amount=1),
        make_batch_line(4, "consultations"),
    ]
    for row, suffix in zip(lines, ["", "", "", ",{}"], strict=True):
        row["payload"] = '{"x": 1, "x": 2, ' + row["payload"][1:] + suffix
    tables = {
        schema.PATIENTS: [{}],
        schema.CONSULTATIONS: [],
        schema.INTAKE_LINES: lines,
    }
    expected_rejects = [(2, "missing_value"), (3, "bad_value"), (4, "malformed")]
    assert run("intake_rejects", tables, "line_id reason") == expected_rejects


def test_sync_address_to_patients(run):
    changes = [
        make_change_record(3, city="Last"),
        make_change_record(2, city="Earlier", line2="upstairs"),
        make_change_record(4, "DELETE"),
        make_change_record(5, patient_id=2, is_primary=False),
        make_change_record(6, patient_id=404),
    ]
    patients = [{"id": id, "city": "Old", "address_line2": "back"} for id in (1, 2)]
    tables = {schema.LIVE_PATIENTS: patients, schema.ADDRESS_CHANGES: changes}
    expected = [(1, "Last", None, 3), (2, "Old", "back", None)]
    assert (
        run("sync_address_to_patients", tables, "id city address_line2 applied_seq")
        == expected
    )


def test_merge_address_changes(run):
    changes = [
        make_change_record(1, "DELETE", address_id=2),
        make_change_record(3, address_id=3, city="Back"),
        make_change_record(2, "DELETE", address_id=3),
        *[make_change_record(4, address_id=4, city="New")] * 2,
        make_change_record(5, "DELETE", address_id=404),
    ]
    tables = {
        schema.ADDRESSES: [{"id": id} for id in (1, 2, 3)],
        schema.ADDRESS_CHANGES: changes,
    }
    assert run("merge_address_changes", tables, "id city") == [
        (1, "x"),
        (3, "Back"),
        (4, "New"),
    ]


def test_mend_primary_addresses(run):
    primary_flags = [
        (1, True),
        (1, False),
        (2, True),
        (2, True),
        (2, False),
        (3, False),
        (3, False),
    ]
    rows = [
        dict(id=id, patient_id=patient_id, is_primary=flag)
        for id, (patient_id, flag) in enumerate(primary_flags)
    ]
    updated_rows = run(
        "mend_primary_addresses", {schema.ADDRESSES: rows}, "id is_primary"
    )
    assert updated_rows == [(2, False), (6, True)]


def test_round_trip_loss(run):
    doctor_names = ["Dr Jean Martin", "MARTIN Jean", ""]
    tables = {
        schema.PATIENTS: [{"id": 1, **HOME}, {"id": 2, "gender": "m", "city": "x"}],
        schema.CONSULTATIONS: [
            {"id": id, "doctor_name": name} for id, name in enumerate(doctor_names)
        ],
    }
    losses = run("round_trip_loss", tables, "column_name lost altered")
    assert len(losses) == 26
    expected_losses = [("city", 1, 0), ("doctor_name", 1, 1), ("gender", 1, 0)]
    assert [row for row in losses if any(row[1:])] == expected_losses


def test_undo_expand_loss(run):
    tables = {
        schema.LIVE_PATIENTS: [
            {"id": 1, "gender_new": "M", **HOME},
            {"id": 2, "gender_new": "NB"},
        ],
        schema.ADDRESSES: [
            {"id": 1},
            {"id": 2, "line2": ""},
            {"id": 3, "patient_id": 404},
        ],
        schema.LIVE_CONSULTATIONS: [{"id": 1}],
        schema.BY_YEAR: [{"id": 1}, {"id": 7, "patient_id": 2}],
    }
    expected_losses = [
        ("address", 2, 1),
        ("address", 3, 404),
        ("consultation", 7, 2),
        ("gender", 2, 2),
    ]
    assert run("undo_expand_loss", tables, "kind id patient_id") == expected_losses


def test_expand_blockers(run):
    tables = {
        schema.PATIENTS: [
            HOME,
            {"id": 2},
            {"id": 3, "city": ""},
            {"id": 4, "postal_code": "1"},
        ],
        schema.CONSULTATIONS: [
            {
                "id": 1,
                "doctor_name": "petit" + "z" * 100,
                "consultation_date": datetime(2021, 1, 1),
            },
            {"id": 2, "doctor_name": "z" * 101, "consultation_date": END_OF_2020},
        ],
    }
    assert run("expand_blockers", tables, "id problem severity") == [
        (2, "long_doctor_name", "error"),
        (2, "no_partition", "error"),
        (3, "partial_address", "error"),
        (4, "dropped_address", "warning"),
    ]


def failures(report: list[tuple]) -> dict[str, int]:
    return {name: observed for name, observed, passed in report if not passed}


def test_validate_doctors(run):
    doctors = [{"id": id, "rpps_number": str(id)} for id in (1, 2, 3)]
    valid_tables = {
        schema.DOCTORS: doctors,
        schema.LIVE_CONSULTATIONS: [{"doctor_id": 1}],
    }
    assert (
        failures(run("validate_doctors", valid_tables, "check_name observed passed"))
        == {}
    )
    invalid_tables = {
        schema.DOCTORS: [{"id": 1}, {"id": 2}],
        schema.LIVE_CONSULTATIONS: [{"doctor_id": 404, "doctor_name": None}],
    }
    expected_failures = {
        "doctor_rows": 2,
        "repeated_numbers": 1,
        "null_names": 1,
        "unknown_doctors": 1,
    }
    assert (
        failures(run("validate_doctors", invalid_tables, "check_name observed passed"))
        == expected_failures
    )


def test_validate_partitioning(run):
    valid_tables = {schema.BY_YEAR: [{}], schema.LIVE_CONSULTATIONS: [{}]}
    assert (
        failures(
            run("validate_partitioning", valid_tables, "check_name observed passed")
        )
        == {}
    )
    out_of_range_row = {"consultation_date": END_OF_2020}
    invalid_tables = {
        schema.BY_YEAR: [{}] * 3,
        schema.LIVE_CONSULTATIONS: [out_of_range_row],
    }
    expected_failures = {"count_gap": -2, "outside_ranges": 1, "repeated_keys": 1}
    assert (
        failures(
            run("validate_partitioning", invalid_tables, "check_name observed passed")
        )
        == expected_failures
    )


def test_reconcile_columns(run):
    def make_consultations(*notes: str | None) -> list[dict]:
        return [
            {"id": id, "doctor_name": "x", "notes": note}
            for id, note in enumerate(notes)
        ]

    tables = {
        schema.LIVE_CONSULTATIONS: make_consultations(
            None, "a", None, "", "a", "unpaired"
        ),
        schema.BY_YEAR: make_consultations(None, "a", "", None, "A"),
    }
    columns = "column_name pairs null_in_source null_in_copy different first_id"
    drift_by_column = {
        row[0]: row[1:] for row in run("reconcile_columns", tables, columns)
    }
    assert drift_by_column.pop("notes") == (5, 1, 1, 1, 2)
    assert list(drift_by_column.values()) == [(5, 0, 0, 0, None)] * 10


def test_review_sample(run):
    consultations = [
        *({"id": id} for id in range(20)),
        {"id": 99, "consultation_date": END_OF_2020},
    ]
    stale_id, redated_id, *missing_ids = sorted(
        range(20), key=lambda id: sha256(b"%d" % id).hexdigest()
    )[:15]
    copy_rows = [
        {"id": stale_id, "doctor_name": "y"},
        {"id": redated_id, "consultation_date": RUN_TIME},
    ]
    tables = {schema.LIVE_CONSULTATIONS: consultations, schema.BY_YEAR: copy_rows}
    expected = [
        (stale_id, True, "y"),
        *((id, False, None) for id in (redated_id, *missing_ids)),
    ]
    assert run("review_sample", tables, "id in_copy copy_doctor_name") == sorted(
        expected
    )


def test_stream_sync_monitor(run):
    two_am = datetime(2026, 3, 8, 2)
    three_am = datetime(2026, 3, 8, 3)
    tables = {
        schema.LIVE_PATIENTS: [{}],
        schema.ADDRESS_CHANGES: [
            make_change_record(1, "INSERT", changed_at=two_am.replace(minute=59)),
            make_change_record(3, changed_at=three_am),
            make_change_record(2, "DELETE", changed_at=two_am, patient_id=404),
            make_change_record(1, "INSERT", changed_at=two_am.replace(minute=59)),
        ],
        schema.CONSULTATION_CHANGES: [
            make_change_record(1, changed_at=two_am, patient_id=None)
        ],
    }
    assert run("stream_sync_monitor", tables, "*") == [
        ("address_changes", two_am, 3, 2, 1, 0, 1, 1, 2),
        ("address_changes", three_am, 1, 1, 0, 1, 0, 0, 3),
        ("consultation_changes", two_am, 1, 1, 0, 1, 0, 1, 1),
    ]
