"""Verify the tables that jobs write in addition to the DataFrames they return."""

from collections import Counter

import pytest

from tableshift.plans import schema
from tableshift.plans.coexistence.intake import intake_rejects
from tableshift.plans.matching import doctors, patients, spellings
from tableshift.plans.partitions import copies
from tableshift.plans.phases import expand, load
from tableshift.sources.scan import Database
from tableshift.sources.store import Store
from tableshift.streaming import intake
from tests.support import to_multiset, read_export, write_export


def test_partial_addresses_are_quarantined(spark, awkward, out):
    expand.expand_addresses(spark, awkward, out)
    expected_rows = [
        (row["id"], "partial_address")
        for row in read_export(awkward, schema.PATIENTS)
        if {row["address_line1"], row["city"]} != {None}
        and None in (row["address_line1"], row["city"], row["postal_code"])
    ]
    quarantined_df = (
        Store(spark, out).read("addresses_quarantine").select("patient_id", "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset(expected_rows) != {}


def test_overlong_last_names_are_preserved_and_reported(spark, awkward, out):
    result_df = expand.expand_doctors(spark, awkward, out)
    store = Store(spark, out)
    assert to_multiset(store.read("doctors")) == to_multiset(
        result_df.drop("source_name")
    )
    assert [row.last_name for row in store.read(expand.OVERLONG_DOCTORS).collect()] == [
        "Z" * 101
    ]


def test_rejected_lines_preserve_payload(spark, awkward, out):
    intake_rejects(spark, awkward, out)
    source_payloads = {
        row["line_id"]: row["payload"]
        for row in read_export(awkward, schema.INTAKE_LINES)
    }
    rejected_rows = Store(spark, out).read("intake_lines_quarantine").collect()
    assert len({row.reason for row in rejected_rows}) == 8
    assert all(row.payload == source_payloads[row.line_id] for row in rejected_rows)


def test_rekeyed_prescriptions_preserve_all_values(spark, awkward, out):
    copies.rekey_prescriptions(spark, awkward, out)
    table_name = copies.PRESCRIPTIONS_BY_YEAR.name
    rekeyed_df, quarantined_df = Store(spark, out).read_existing(
        table_name, f"{table_name}_quarantine"
    )
    columns = schema.PRESCRIPTIONS.columns
    source_rows = [
        tuple(row.values()) for row in read_export(awkward, schema.PRESCRIPTIONS)
    ]
    assert to_multiset(rekeyed_df.select(*columns)) + to_multiset(
        quarantined_df.select(*columns)
    ) == to_multiset(source_rows)


def test_linking_preserves_all_rows_and_existing_links(spark, awkward, out):
    linked_df = doctors.link_pending_consultations(spark, awkward, out).select(
        "id", "doctor_id"
    )
    source_rows = read_export(awkward, schema.LIVE_CONSULTATIONS)
    original_links = {row["id"]: row["doctor_id"] for row in source_rows}
    written_df = Store(spark, out).read("consultations").select("id", "doctor_id")
    assert to_multiset(written_df) == to_multiset(
        (original_links | dict(linked_df.collect())).items()
    )


@pytest.mark.parametrize(
    ("merge", "parents", "children", "column"),
    [
        (
            doctors.merge_duplicate_doctors,
            schema.DOCTORS,
            schema.LIVE_CONSULTATIONS,
            "doctor_id",
        ),
        (
            patients.merge_duplicate_patients,
            schema.PATIENTS,
            schema.CONSULTATIONS,
            "patient_id",
        ),
    ],
)
def test_merge_remaps_consultation_foreign_keys(
    spark, awkward, out, merge, parents, children, column
):
    duplicates_df = merge(spark, awkward, out).filter("id != survivor_id")
    id_mapping = dict(duplicates_df.select("id", "survivor_id").collect())
    store = Store(spark, out)
    survivor_ids = {row["id"] for row in read_export(awkward, parents)} - set(
        id_mapping
    )
    assert (
        id_mapping
        and {row.id for row in store.read(parents.name).collect()} == survivor_ids
    )
    expected_rows = [
        (row | {column: id_mapping.get(row[column], row[column])}).values()
        for row in read_export(awkward, children)
    ]
    assert to_multiset(store.read(children.name)) == to_multiset(expected_rows)


def test_doctor_merge_creates_no_new_orphans_in_partitioned_table(spark, tmp_path, out):
    tables = {
        schema.DOCTORS: [{"id": 1}, {"id": 2}],
        schema.LIVE_CONSULTATIONS: [],
        schema.BY_YEAR: [{"id": id, "doctor_id": id or None} for id in range(4)],
    }
    doctors.merge_duplicate_doctors(spark, write_export(tmp_path, tables), out)
    partitioned_df = Database(spark, out).scan(schema.BY_YEAR, exact=True)
    assert dict(partitioned_df.select("id", "doctor_id").collect()) == {
        0: None,
        1: 1,
        2: 1,
        3: 3,
    }


def test_patient_merge_keeps_record_that_passes_load_validation(spark, tmp_path, out):
    tables = {
        schema.PATIENTS: [{"id": 1, "ssn": "7", "gender": "?"}, {"id": 2, "ssn": "7"}],
        schema.CONSULTATIONS: [{"id": id, "patient_id": id} for id in (1, 2)],
        schema.PRESCRIPTIONS: [],
    }
    merged_df = patients.merge_duplicate_patients(
        spark, write_export(tmp_path, tables), out
    )
    assert to_multiset(merged_df) == to_multiset([(1, 2, 1)])
    assert [
        row.rows_loaded for row in load.load_initial_database(spark, out).collect()
    ] == [1, 2, 0]


def test_entity_resolution_writes_one_row_per_person_with_total_consultations(
    spark, awkward, out
):
    expected_counts = Counter()
    for row in (
        spellings.resolve_doctor_entities(spark, awkward, out).dropna().collect()
    ):
        expected_counts[row.person_key] += row.consultation_count
    persons_df = (
        Store(spark, out)
        .read(spellings.PERSONS)
        .select("person_key", "consultation_count")
    )
    assert to_multiset(persons_df) == to_multiset(expected_counts.items())


def test_ingested_addresses_are_appended_or_quarantined(spark, awkward, out):
    ingested_rows = intake.stream_patient_intake(spark, awkward, out).collect()
    store = Store(spark, out)
    for state, table_name in (
        ("extracted", "new_addresses"),
        ("partial", "new_addresses_quarantine"),
    ):
        expected_rows = [
            (row.line_id, "HOME", True)
            for row in ingested_rows
            if row.address_state == state
        ]
        written_df = store.read(table_name).select(
            "line_id", "address_type", "is_primary"
        )
        assert to_multiset(written_df) == to_multiset(expected_rows) != {}
    assert "payload" not in store.read("new_patients").columns
