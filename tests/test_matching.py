"""Tests for supervised and unsupervised matching, using holdout accuracy and synthetic names."""

import random
import re
import string
from datetime import datetime

import pytest

from tableshift.plans import schema
from tableshift.plans.matching import doctors, learned, registry, spellings
from tableshift.sources.store import Store
from tests.brute_force import similar_by_trigrams
from tests.support import to_multiset, read_export, write_export


def test_name_matcher_predicts_holdout_labels(spark, sample, out):
    scored = learned.learn_name_matcher(spark, sample, out).collect()
    labeled = [row for row in scored if row.same_doctor is not None]
    accuracy = sum(row.predicted == row.same_doctor for row in labeled) / len(labeled)
    assert len(labeled) >= 100 and accuracy >= 0.93
    assert Store(spark, out).notes["accuracy"] == accuracy


@pytest.mark.parametrize("database", ["awkward", "sample"])
def test_scores_ignore_order_case_and_holdout_labels(
    spark, request, tmp_path, database
):
    def get_scores(data_dir: str) -> dict[int, float]:
        scored_df = learned.learn_name_matcher(spark, data_dir)
        return {row.review_id: row.score for row in scored_df.collect()}

    original_dir = request.getfixturevalue(database)
    scores = get_scores(original_dir)
    modified_rows = []
    for row in reversed(read_export(original_dir, schema.NAME_REVIEWS)):
        label_mask = {"same_doctor": None} if row["review_id"] in scores else {}
        modified_rows.append(
            row
            | {"name_a": row["name_b"].lower(), "name_b": row["name_a"]}
            | label_mask
        )
    assert (
        get_scores(write_export(tmp_path, {schema.NAME_REVIEWS: modified_rows}))
        == scores
    )
    assert all(0 <= value <= 1 for value in scores.values())


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    export = write_export(tmp_path, {schema.NAME_REVIEWS: [{}]})
    assert learned.learn_name_matcher(spark, export).first().score == 0.5


def test_suggested_links_match_holdout_links(spark, sample, out):
    known_ids = {row["id"] for row in read_export(sample, schema.DOCTORS)}
    suggestions = learned.learn_doctor_links(spark, sample, out).collect()
    linked = [row for row in suggestions if row.doctor_id in known_ids]
    accuracy = sum(row.suggested_doctor_id == row.doctor_id for row in linked) / len(
        linked
    )
    assert len(linked) >= 100 and accuracy >= 0.93
    assert Store(spark, out).notes["accuracy"] == accuracy
    assert {row.suggested_doctor_id for row in suggestions} <= known_ids | {None}
    assert all(0 <= row.confidence <= 1 for row in suggestions)


def test_suggestions_ignore_row_order_and_holdout_links(spark, awkward, tmp_path):
    suggestions = to_multiset(
        learned.learn_doctor_links(spark, awkward).drop("doctor_id")
    )
    predicted_ids = {row[0] for row in suggestions}
    masked_rows = [
        row | {"doctor_id": None} if row["id"] in predicted_ids else row
        for row in reversed(read_export(awkward, schema.LIVE_CONSULTATIONS))
    ]
    doctor_rows = read_export(awkward, schema.DOCTORS)
    export = write_export(
        tmp_path, {schema.LIVE_CONSULTATIONS: masked_rows, schema.DOCTORS: doctor_rows}
    )
    assert (
        to_multiset(learned.learn_doctor_links(spark, export).drop("doctor_id"))
        == suggestions
    )


def test_patient_history_disambiguates_doctors_with_same_surname(spark, tmp_path):
    def make_consultation(id, patient_id, doctor_name, doctor_id, year):
        row = dict(
            id=id, patient_id=patient_id, doctor_name=doctor_name, doctor_id=doctor_id
        )
        return row | {"created_at": datetime(year, 1, 1)}

    doctor_rows = [
        (1, "Ana", "Rouxelle"),
        (2, "Eva", "Rouxelle"),
        (3, "Luc", "Vermandois"),
    ]
    tables = {
        schema.DOCTORS: [
            dict(id=row[0], first_name=row[1], last_name=row[2]) for row in doctor_rows
        ],
        schema.LIVE_CONSULTATIONS: [
            make_consultation(1, 10, "Dr Rouxelle", 1, 2024),
            make_consultation(2, 20, "Dr Rouxelle", 2, 2024),
            make_consultation(3, 20, "ROUXELLE", 1, 2026),
            make_consultation(4, 30, "Dr Luc Vermandios", None, 2024),
            make_consultation(5, 30, "%", 3, 2026),
            make_consultation(6, 30, None, 3, 2026),
        ],
    }
    rows = learned.learn_doctor_links(spark, write_export(tmp_path, tables)).collect()
    assert {row.id: row.suggested_doctor_id for row in rows} == {3: 2, 4: 3, 5: None}
    assert {row.id for row in rows if row.confidence == 0} == {5}


@pytest.mark.parametrize("database", ["awkward", "sample"])
def test_similar_spellings_have_full_precision_and_high_recall(
    spark, request, database
):
    data_dir = request.getfixturevalue(database)
    names = {
        row["doctor_name"].upper()
        for row in read_export(data_dir, schema.CONSULTATIONS)
    }
    token_sets = [
        set(re.findall(r"[^\W\d_]{2,}", name)) - {"DR", "DOCTEUR", "PR"}
        for name in names
    ]
    expected = similar_by_trigrams(
        {" ".join(sorted(tokens)) for tokens in token_sets}, 0.7
    )
    actual = to_multiset(spellings.similar_doctor_spellings(spark, data_dir))
    assert actual <= to_multiset(expected) and len(actual) >= 0.9 * len(expected)


def test_extend_doctor_table_is_idempotent(spark, awkward, out):
    added_df = doctors.extend_doctor_table(spark, awkward, out).drop("changes")
    assert doctors.extend_doctor_table(spark, awkward, out).isEmpty()
    before = [tuple(row.values()) for row in read_export(awkward, schema.DOCTORS)]
    assert (
        to_multiset(Store(spark, out).read("doctors"))
        == to_multiset(before) + to_multiset(added_df)
        != to_multiset(before)
    )


def test_registry_has_one_row_per_distinct_doctor(spark, tmp_path, out):
    names_by_patient = {
        1: [
            "Dr Hélène Lœwy",
            "LŒWY, Hélène",
            "Dr Helene Loewy",
            "Dr Hélène Lœwyy",
            "Dr Lœwy",
        ],
        2: [
            "Dr Ana Rouxelle",
            "Rouxelle Ana",
            "Rouxelle Ana",
            "Dr Rouxelle",
            "Dr Ana Rxouele",
        ],
        3: ["Dr. Eva ROUXELLE", "dr eva rouxelle", "Dr Rouxelle"],
        4: ["Dr E. Rouxelle (absent le lundi)", "Dr Rouxelle / Dr H. Lœwy"],
        5: [
            "Dr Ana Rouxel",
            "Dr Rouxel",
            "Docteur de La Tour Jean-Luc",
            "Dr de La Tour",
        ],
        6: ["DR VERMANDOIS", "remplaçant_2", "Interne de garde", "", "Dr %"],
    }
    mentions = [
        (patient_id, name)
        for patient_id, names in names_by_patient.items()
        for name in names
    ]
    rows = [
        dict(id=id, patient_id=patient_id, doctor_name=name)
        for id, (patient_id, name) in enumerate(mentions)
    ]
    registry_df = registry.build_doctor_registry(
        spark, write_export(tmp_path, {schema.CONSULTATIONS: rows}), out
    )
    assert sorted(registry_df.drop("spellings").collect()) == [
        (1, "Jean-Luc", "de La Tour", 2),
        (2, "Hélène", "Lœwy", 6),
        (3, "Ana", "Rouxel", 2),
        (4, "Ana", "Rouxelle", 6),
        (5, "Eva", "Rouxelle", 4),
        (6, None, "Vermandois", 1),
    ]
    surname_only_df = (
        Store(spark, out).read(registry.MENTIONS).filter("doctor_name = 'Dr Rouxelle'")
    )
    assert dict(surname_only_df.select("patient_id", "doctor_id").collect()) == {
        2: 4,
        3: 5,
    }


def test_registry_handles_long_names_and_patients_with_many_doctors(spark, tmp_path):
    rng = random.Random(0)

    def generate_surname(length: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=length)).title()

    long_name = generate_surname(150)
    other_names = [generate_surname(12) for _ in range(49)]
    names_by_patient = {
        1: [f"Dr Luc {long_name}", f"{long_name.upper()} Luc"],
        2: [f"Dr Luc {long_name[:70]}{long_name[71:]}"],
        3: [f"Dr Luc {long_name[:9]}{long_name[10:140]}{long_name[141:]}"],
        4: [
            "Dr Ana Rouxelle",
            "Dr Ana Rxouele",
            *(f"Dr Eva {name}" for name in other_names),
        ],
        5: ["ROUXELLE Ana"],
    }
    mentions = [
        (patient_id, name)
        for patient_id, names in names_by_patient.items()
        for name in names
    ]
    rows = [
        dict(id=id, patient_id=patient_id, doctor_name=name)
        for id, (patient_id, name) in enumerate(mentions)
    ]
    export = write_export(tmp_path, {schema.CONSULTATIONS: rows})
    counts_df = registry.build_doctor_registry(spark, export).select(
        "last_name", "consultation_count"
    )
    assert dict(counts_df.collect()) == {long_name: 4, "Rouxelle": 3} | dict.fromkeys(
        other_names, 1
    )


def test_registry_agrees_with_manual_reviews(spark, sample, out):
    registry.build_doctor_registry(spark, sample, out)
    ids_by_name: dict[str, set[int]] = {}
    for row in Store(spark, out).read(registry.MENTIONS).collect():
        ids_by_name.setdefault(row.doctor_name, set()).add(row.doctor_id)
    agreements = [
        bool(ids_by_name[row["name_a"]] & ids_by_name[row["name_b"]])
        == row["same_doctor"]
        for row in read_export(sample, schema.NAME_REVIEWS)
        if row["same_doctor"] is not None
        and {row["name_a"], row["name_b"]} <= set(ids_by_name)
    ]
    assert len(agreements) >= 100 and sum(agreements) >= 0.95 * len(agreements)
