"""Generator for a small test database of edge cases.

All names, numbers and payloads are synthetic, and many are deliberately invalid.
"""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from tableshift.plans import schema
from tableshift.sources.spec import TableSpec
from tests.support import write_export

_IDS = [-3, 0, *range(1, 36), 2**40, 2**40 + 7]
_PARENT_IDS = [1] * 12 + _IDS[:20] + [2**40, 999]

_TIMESTAMPS = [
    datetime(2019, 5, 5),
    datetime(2020, 12, 31, 23, 59, 59, 999999),
    datetime(2021, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30, 0, 120),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 15),
    datetime(2031, 7, 1),
]

_DOCTOR_NAMES = [
    *(
        "Dr Jean Martin",
        "  dr jean martin ",
        "MARTIN, Jean",
        "Dr Martinez",
        "Dr. Martin",
    ),
    *("Pr Anne Petit-Dubois\t", "Dr Claire Dubois", "Dr Dubois", "Docteur Lœwy Hélène"),
    *("Dr Helene Lœwy", "Dr Hélène Lœwi", "Dr Hélène Lwi", "Dr H. Lœwy", "Dr Ana Roux"),
    *(
        "Dr Eva Roux",
        "Roux",
        "Dr Rouxel",
        "Dr Ng",
        "Dr 𠀀𠀁 Ｚｏ",
        "Dr Ｚｏ",
        "Nobody Known",
    ),
    *("", "   ", "%", "Dr _", "Dr \\", "Z" * 101, "Dr Petit " + "y" * 200),
]

_VALUES_BY_COLUMN = {
    "patient_id": _PARENT_IDS,
    "consultation_id": _PARENT_IDS,
    "address_id": _PARENT_IDS,
    "doctor_id": [None, None, None, 1, 1, 2, 3, 5, 8, 999],
    "doctor_name": _DOCTOR_NAMES,
    "first_name": ["Ana", " ana", "Ana", "Éva", "Unknown", "", "é" * 100 + "  "],
    "last_name": ["Roux", "ROUX ", "Roux", "Ng", "Lœwy", "_", "\\", " "],
    "birth_date": [date(1900, 1, 1), date(1980, 2, 29)],
    "gender": ["M", "F"] * 6 + ["m", "", "MF", None],
    "gender_new": ["M", "F", "NB", "U", "nb", "", None, None],
    "ssn": [*map(str, range(100, 160)), "1 0 0", "000", "", "1" * 16],
    "ssn_encrypted": [None, b"", b"100", bytes(range(40))],
    "phone": [None, "0000000000", "01 02", "0102", "0304", "n/a"],
    "email": [None, None, " ", "a@example.org", " A@Example.org ", "b@example.org"],
    "rpps_number": ["1", "1 ", "2", "3"],
    "address_type": ["HOME", "WORK", "BILLING", "home", "", None],
    "address_line1": ["1 rue Haute", "1 rue Haute", "1 rue Haute", "", None],
    "line1": ["1 rue Haute", "1 rue Haute", ""],
    "city": ["Nulle-Part"] * 5 + [""],
    "postal_code": ["01000"] * 6 + [" 0123456789", None],
    "is_primary": [True, False],
    "is_paid": [True, False],
    "fee_amount": [Decimal("0.00"), Decimal("-1.50"), Decimal("99999999.99")],
    "fee_currency": ["EUR"] * 8 + ["EUR  ", "EURO"],
    "op": ["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"],
    "same_doctor": [True, False, None],
    "name_a": _DOCTOR_NAMES,
    "name_b": _DOCTOR_NAMES,
}

VALID_PAYLOADS = {
    "patients": {
        "first_name": "Ana",
        "last_name": "",
        "birth_date": "1980-02-29",
        "gender": "F",
    },
    "consultations": {
        "doctor_name": "Dr Roux",
        "consultation_date": "2026-03-08 02:30:00",
        "consultation_type": "GENERAL",
        "fee_amount": "25",
    },
    "prescriptions": {
        "medication_name": "X",
        "dosage": "1",
        "frequency": "2",
        "duration_days": 0,
    },
}

_PAYLOAD_VARIANTS = {
    "patients": {
        "ssn": ["100", "101", "twice", "twice", None, 123, "1" * 16],
        "gender": ["f", "MF", "F ", None],
        "birth_date": [
            "1981-02-29",
            "1980-2-1",
            "1980-02-01\n",
            "1980-02-01 00:00",
            "0900-01-01",
        ],
        "city": ["Nulle-Part", "c" * 100 + " ", ["Nulle-Part"]],
        "created_at": [
            None,
            "2026-03-01 24:00:00",
            "2026-03-01T09:00:00",
            "2026-03-01 09:00:00",
        ],
        "GENDER": ["?"],
    },
    "consultations": {
        "fee_amount": [
            "1.005",
            "-1.005",
            "99999999.994",
            "99999999.995",
            "1e2",
            " 1",
            "1,5",
            1.5,
        ],
        "fee_currency": [None, "", "EURO"],
        "is_paid": [True, None, "true", 1],
        "notes": ['a "quoted"\nline', "", {"nested": 1}],
        "patient_id": [999],
    },
    "prescriptions": {"duration_days": [-7, 2**31 - 1, 2**31, 1.0, "7", True, None]},
}

_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"a"',
    "{",
    "{}",
    "{} {}",
    "{},{}",
    "{}]",
    "{'a': 1}",
]


def write_edge_case_database(folder: Path, seed: int = 7) -> str:
    """Write all tables and feeds as an export, and return its path."""
    rng = random.Random(seed)

    def generate_rows(
        spec: TableSpec, keys: list[int], *nullable_cols: str
    ) -> list[dict]:
        rows = [{spec.key[0]: key} for key in keys]
        for field in spec.fields[1:]:
            type_defaults = _TIMESTAMPS if field.type == "timestamp_ntz" else None
            candidates = _VALUES_BY_COLUMN.get(
                field.name,
                type_defaults or (None if field.required else [None, None, ""]),
            )
            for row in rows if candidates else ():
                is_null = field.name in nullable_cols and rng.random() < 0.15
                row[field.name] = None if is_null else rng.choice(candidates)
        rng.shuffle(rows)
        return rows

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 3)

    consultations = generate_rows(schema.LIVE_CONSULTATIONS, _IDS, "doctor_name")
    stale = [
        row | {"notes": "" if row["notes"] is None else None}
        for row in consultations[20:25]
    ]
    moved = [
        row | {"consultation_date": datetime(2023, 2, 2)}
        for row in consultations[15:30:3]
    ]
    orphan = {"id": 77, "consultation_id": 999}
    seq_numbers = list(range(1, 81))
    consultation_changes = generate_rows(
        schema.CONSULTATION_CHANGES,
        seq_numbers,
        "patient_id",
        "doctor_name",
        "consultation_date",
    )
    tables = {
        schema.PATIENTS: generate_rows(schema.PATIENTS, _IDS, "city"),
        schema.CONSULTATIONS: generate_rows(
            schema.CONSULTATIONS, _IDS + list(range(100, 200))
        ),
        schema.PRESCRIPTIONS: [*generate_rows(schema.PRESCRIPTIONS, _IDS), orphan],
        schema.LIVE_PATIENTS: generate_rows(schema.LIVE_PATIENTS, _IDS, "city"),
        schema.ADDRESSES: generate_rows(schema.ADDRESSES, _IDS),
        schema.DOCTORS: generate_rows(schema.DOCTORS, [*range(1, 20), 10**11]),
        schema.LIVE_CONSULTATIONS: consultations,
        schema.BY_YEAR: consultations[:20]
        + stale
        + moved
        + generate_rows(schema.BY_YEAR, [500, 501]),
        schema.ADDRESS_CHANGES: add_duplicates(
            generate_rows(schema.ADDRESS_CHANGES, seq_numbers)
        ),
        schema.CONSULTATION_CHANGES: add_duplicates(consultation_changes),
        schema.NAME_REVIEWS: generate_rows(
            schema.NAME_REVIEWS, seq_numbers, "reviewed_at"
        ),
        schema.INTAKE_LINES: add_duplicates(_build_intake_lines()),
    }
    return write_export(folder, tables)


def _build_intake_lines() -> list[dict]:
    lines = [("Patients", "{}", 1), ("invoices", None, 1)]
    for table, valid_payload in VALID_PAYLOADS.items():
        address = {"address_line1": "", "city": "Nulle-Part", "postal_code": "01000"}
        lines += [
            (table, json.dumps(valid_payload | address | {"ssn": "new"}), parent_id)
            for parent_id in (1, 999, None)
        ]
        lines += [(table, payload, 1) for payload in _MALFORMED_PAYLOADS]
        for name, values in _PAYLOAD_VARIANTS[table].items():
            for value in values:
                lines.append(
                    (
                        table,
                        json.dumps(
                            valid_payload | {"ssn": f"n{len(lines)}", name: value}
                        ),
                        1,
                    )
                )
    return [
        dict(
            line_id=line_id,
            target_table=table,
            payload=payload,
            patient_id=parent_id,
            consultation_id=parent_id,
        )
        for line_id, (table, payload, parent_id) in enumerate(lines)
    ]
