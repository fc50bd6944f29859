"""Schemas for the clinical database (old, expanded and contracted versions) and its feeds."""

from dataclasses import replace

from tableshift.functions.times import yearly_periods
from tableshift.operators.children import ChildLink
from tableshift.sources.spec import Default, Field, Partitioning, TableSpec

OLD_VERSION = 1
EXPANDED_VERSION = 2
CONTRACTED_VERSION = 3

OLD_GENDERS = ("M", "F")
UNKNOWN_GENDER = "U"

# Widened gender codes, with the label and description displayed by the application.
GENDER_REF_ROWS = (
    ("M", "Masculin", "Masculin"),
    ("F", "Féminin", "Féminin"),
    ("NB", "Non-binaire", "Non-binaire"),
    ("U", "Non renseigné", "Non renseigné / Inconnu"),
)
GENDERS = tuple(code for code, _, _ in GENDER_REF_ROWS)

ADDRESS_TYPES = ("HOME", "WORK", "BILLING")

YEARLY_PARTITIONING = Partitioning(
    "consultation_date", yearly_periods(2021, 2025, later="future")
)

ADDRESS_LINK = ChildLink(
    parent_key="patient_id",
    primary="is_primary",
    columns={
        "address_line1": "line1",
        "address_line2": "line2",
        "city": "city",
        "postal_code": "postal_code",
    },
)
INLINE_ADDRESS = tuple(ADDRESS_LINK.columns)

_ID = Field("id", "bigint")
_PATIENT_ID = Field("patient_id", "bigint", parent="patients")
_DOCTOR_ID = Field("doctor_id", "bigint", required=False, parent="doctors")
_CREATED_AT = Field("created_at", "timestamp_ntz", default=Default.RUN_TIME)

# The old schema.

PATIENTS = TableSpec(
    "patients",
    (
        _ID,
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("birth_date", "date"),
        Field("gender", "string", 1, codes=OLD_GENDERS),
        Field("ssn", "string", 15, unique=True, secret=True),
        Field("phone", "string", 20, required=False),
        Field("email", "string", 255, required=False),
        Field("address_line1", "string", 255, required=False),
        Field("address_line2", "string", 255, required=False),
        Field("city", "string", 100, required=False),
        Field("postal_code", "string", 10, required=False),
        _CREATED_AT,
        Field("updated_at", "timestamp_ntz", default=Default.RUN_TIME),
    ),
)

CONSULTATIONS = TableSpec(
    "consultations",
    (
        _ID,
        _PATIENT_ID,
        Field("doctor_name", "string", 200),
        Field("consultation_date", "timestamp_ntz"),
        Field("symptoms", "string", required=False),
        Field("diagnosis", "string", required=False),
        Field("notes", "string", required=False),
        Field("consultation_type", "string", 50),
        Field("fee_amount", "decimal(10,2)"),
        Field("fee_currency", "string", 3, default="EUR"),
        Field("is_paid", "boolean", default=False),
        _CREATED_AT,
    ),
    read_by=("patient_id",),
)

PRESCRIPTIONS = TableSpec(
    "prescriptions",
    (
        _ID,
        Field("consultation_id", "bigint", parent="consultations"),
        Field("medication_name", "string", 255),
        Field("dosage", "string", 100),
        Field("frequency", "string", 100),
        Field("duration_days", "int"),
        Field("notes", "string", required=False),
        _CREATED_AT,
    ),
    read_by=("consultation_id",),
)

OLD_TABLES = (PATIENTS, CONSULTATIONS, PRESCRIPTIONS)

# The expanded schema, compatible with old and new readers. Exports use the "live_" prefix.

LIVE_PATIENTS = replace(
    PATIENTS,
    fields=(
        *PATIENTS.fields,
        Field("gender_new", "string", 10, required=False, codes=GENDERS),
        Field("ssn_encrypted", "binary", required=False, secret=True),
    ),
    exported_as="live_patients",
)

LIVE_CONSULTATIONS = replace(
    CONSULTATIONS,
    fields=(*CONSULTATIONS.fields, _DOCTOR_ID),
    exported_as="live_consultations",
)

LIVE_PRESCRIPTIONS = replace(PRESCRIPTIONS, exported_as="live_prescriptions")

ADDRESSES = TableSpec(
    "addresses",
    (
        _ID,
        _PATIENT_ID,
        Field("address_type", "string", 20, codes=ADDRESS_TYPES),
        Field("line1", "string", 255),
        Field("line2", "string", 255, required=False),
        Field("city", "string", 100),
        Field("postal_code", "string", 10),
        Field("country", "string", 100, default="France"),
        Field("is_primary", "boolean", default=False),
        _CREATED_AT,
    ),
    read_by=("patient_id",),
    exported_as="live_addresses",
)

DOCTORS = TableSpec(
    "doctors",
    (
        _ID,
        Field("rpps_number", "string", 11, unique=True),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("specialty", "string", 100, required=False),
        Field("email", "string", 255, required=False),
        _CREATED_AT,
    ),
    exported_as="live_doctors",
)

GENDER_REF = TableSpec(
    "gender_ref",
    (
        Field("code", "string", 2),
        Field("label", "string", 50),
        Field("description", "string", 255, required=False),
    ),
    key=("code",),
    exported_as="live_gender_ref",
)

BY_YEAR = TableSpec(
    "consultations_partitioned",
    (
        _ID,
        _PATIENT_ID,
        _DOCTOR_ID,
        replace(CONSULTATIONS["doctor_name"], required=False),
        *CONSULTATIONS.fields_except("id", "patient_id", "doctor_name"),
    ),
    key=("id", "consultation_date"),
    read_by=("patient_id",),
    partitioning=YEARLY_PARTITIONING,
    exported_as="live_partitioned",
)

LIVE_TABLES = (LIVE_PATIENTS, ADDRESSES, DOCTORS, LIVE_CONSULTATIONS, BY_YEAR)

# These tables do not change after the expand phase and are optional in an export.
PASSTHROUGH_TABLES = (LIVE_PRESCRIPTIONS, GENDER_REF)

# The contracted schema, with the legacy columns dropped.

FINAL_PATIENTS = replace(
    LIVE_PATIENTS,
    fields=(
        *PATIENTS.fields_except("gender", *INLINE_ADDRESS),
        Field("gender", "string", 10, codes=GENDERS),
        LIVE_PATIENTS["ssn_encrypted"],
    ),
    read_by=("id",),
)

FINAL_CONSULTATIONS = replace(
    LIVE_CONSULTATIONS, fields=LIVE_CONSULTATIONS.fields_except("doctor_name")
)

FINAL_TABLES = (FINAL_PATIENTS, ADDRESSES, DOCTORS, FINAL_CONSULTATIONS, BY_YEAR)

# Change feeds, the intake feed and labelled name pairs.


def _build_change_feed_spec(
    name: str, id_column: str, table_spec: TableSpec
) -> TableSpec:
    cdc_fields = (
        Field("change_seq", "bigint"),
        Field("op", "string"),
        Field("changed_at", "timestamp_ntz"),
        Field(id_column, "bigint"),
    )
    return TableSpec(
        name, (*cdc_fields, *table_spec.fields_except("id")), key=("change_seq",)
    )


ADDRESS_CHANGES = _build_change_feed_spec("address_changes", "address_id", ADDRESSES)
CONSULTATION_CHANGES = _build_change_feed_spec(
    "consultation_changes", "consultation_id", BY_YEAR
)

INTAKE_LINES = TableSpec(
    "intake_lines",
    (
        Field("line_id", "bigint"),
        Field("target_table", "string"),
        Field("patient_id", "bigint", required=False),
        Field("consultation_id", "bigint", required=False),
        Field("sent_at", "timestamp_ntz"),
        Field("payload", "string", required=False),
    ),
    key=("line_id",),
)

NAME_REVIEWS = TableSpec(
    "name_reviews",
    (
        Field("review_id", "bigint"),
        Field("name_a", "string"),
        Field("name_b", "string"),
        Field("same_doctor", "boolean", required=False),
        Field("reviewed_at", "timestamp_ntz", required=False),
    ),
    key=("review_id",),
)
