"""Tests for SSN encryption jobs. All SSNs and keys are synthetic."""

import hashlib
import hmac

import pytest
from pyspark.sql.functions import aes_decrypt, aes_encrypt, lit

from tableshift.functions.crypto import Secret
from tableshift.operators.checks import ChecksFailed
from tableshift.plans import schema
from tableshift.plans.coexistence.sync import backfill_pending_patients
from tableshift.plans.phases.contract import contract_patients
from tableshift.plans.phases.expand import expand_patients
from tableshift.plans.privacy import ssn
from tableshift.plans.quality.suites import validate_encryption
from tableshift.plans.settings import DEMO_INDEX_KEY, DEMO_KEY, DEMO_NEXT_KEY
from tableshift.sources.store import Store
from tests.support import to_multiset, read_export, write_export


@pytest.fixture(scope="module")
def stored(spark) -> dict[int, bytes | None]:
    """Return the stored ciphertext by patient ID. Each patient's plaintext SSN is ``n<id>``."""

    def encrypt(plaintext: str, key: Secret = DEMO_KEY) -> bytes:
        ciphertext_col = aes_encrypt(lit(plaintext), lit(key.value))
        return bytes(spark.range(1).select(ciphertext_col).first()[0])

    return {
        1: encrypt("n1"),
        2: encrypt("n1"),
        3: None,
        4: b"n4",
        5: b"",
        6: encrypt("n6")[:-1],
        7: encrypt("n7", DEMO_NEXT_KEY),
        8: encrypt("n8 "),
    }


@pytest.fixture(scope="module")
def export(tmp_path_factory, stored) -> str:
    gender_overrides = {1: {"gender_new": "nb"}, 2: {"gender": "m"}}
    live_rows = [
        {"id": id, "ssn": f"n{id}", "ssn_encrypted": ciphertext}
        | gender_overrides.get(id, {})
        for id, ciphertext in stored.items()
    ]
    lookup_rows = [
        {"id": id, "ssn": plaintext}
        for id, plaintext in enumerate(["n1", "n1", "n4", "n8"], 11)
    ]
    tables = {schema.LIVE_PATIENTS: live_rows, schema.PATIENTS: lookup_rows}
    return write_export(tmp_path_factory.mktemp("privacy"), tables)


def column(df, name: str) -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.id)]


def test_expand_patients_preserves_values_and_encrypts_with_unique_ivs(spark, awkward):
    source_by_id = {row["id"]: row for row in read_export(awkward, schema.PATIENTS)}
    expanded = expand_patients(spark, awkward).collect()
    assert len({bytes(row.ssn_encrypted[:12]) for row in expanded}) == len(source_by_id)
    for row in expanded:
        assert row[:14] == tuple(source_by_id[row.id].values())
        assert row.gender_new == (row.gender if row.gender in ("M", "F") else "U")
        assert (row.ssn_decrypted, row.cipher_bytes) == (
            row.ssn,
            len(row.ssn.encode()) + 28,
        )


def test_verification_classifies_each_kind_of_invalid_ciphertext(spark, export):
    verdicts = column(ssn.verify_ssn_ciphertext(spark, export), "verdict")
    assert verdicts == [
        "ok",
        "mismatch",
        "missing",
        "clear",
        *["unreadable"] * 3,
        "mismatch",
    ]


def test_decrypts_externally_generated_ciphertext(spark, sample):
    verdicts = column(ssn.verify_ssn_ciphertext(spark, sample), "verdict")
    assert verdicts.count("ok") > 0.8 * len(verdicts)


def test_encryption_suite_counts_invalid_ciphertext(spark, export):
    assert validate_encryption(spark, export).collect() == [
        ("cipher_column", "error", 1, True),
        ("encrypted_rows", "error", 7, True),
        ("plain_rows", "error", 8, True),
        ("stored_in_clear", "warning", 1, False),
        ("not_encrypted", "error", 1, False),
        ("unreadable", "error", 4, False),
    ]


def test_backfill_updates_only_nulls_and_is_idempotent(spark, export, stored, out):
    backfilled_df = backfill_pending_patients(spark, export, out)
    assert column(backfilled_df, "kept_cipher") == list(stored.values())
    assert column(backfilled_df, "cipher_filled") == [
        ciphertext is None for ciphertext in stored.values()
    ]
    assert column(backfilled_df, "ssn_decrypted") == [
        "n1",
        "n1",
        "n3",
        *[None] * 4,
        "n8 ",
    ]
    assert column(backfilled_df, "gender_new") == ["nb", "U", *["M"] * 6]
    assert column(backfilled_df, "gender_filled") == [False, *[True] * 7]
    assert (
        backfill_pending_patients(spark, out)
        .filter("gender_filled OR cipher_filled")
        .isEmpty()
    )


def test_contract_patients_preserves_or_backfills_ciphertext(spark, export, stored):
    contracted_df = contract_patients(spark, export)
    assert contracted_df.columns == schema.FINAL_PATIENTS.columns
    assert column(contracted_df, "gender") == ["nb", "U", *["M"] * 6]
    ciphertext_by_id = dict(contracted_df.select("id", "ssn_encrypted").collect())
    assert ciphertext_by_id | {3: None} == stored
    decrypted_col = aes_decrypt("ssn_encrypted", lit(DEMO_KEY.value))
    assert contracted_df.filter("id = 3").select(decrypted_col).first()[0] == b"n3"


def test_lookup_matches_on_decrypted_ssn(spark, export):
    matches_df = ssn.lookup_by_encrypted_ssn(spark, export)
    assert to_multiset(matches_df) == to_multiset([(11, 1), (11, 2), (12, 1), (12, 2)])


def test_search_index_stores_hmac_tokens_instead_of_plaintext(spark, export, out):
    def compute_token(plaintext: bytes) -> str:
        return hmac.new(DEMO_INDEX_KEY.value, plaintext, hashlib.sha256).hexdigest()

    expected = to_multiset(
        [
            (1, compute_token(b"n1"), 2),
            (2, compute_token(b"n1"), 2),
            (8, compute_token(b"n8 "), 1),
        ]
    )
    assert to_multiset(ssn.ssn_search_index(spark, export, out)) == expected
    assert to_multiset(Store(spark, out).read(ssn.SEARCH_INDEX)) == expected
    assert column(
        ssn.find_patient_ids_by_ssn(spark, out, "n1", DEMO_INDEX_KEY), "id"
    ) == [1, 2]


def test_old_key_decrypts_nothing_after_rotation(spark, export, stored, out):
    rotated_df = ssn.rotate_ssn_key(spark, export, out)
    expected_outcomes = [
        "rotated",
        "rotated",
        "missing",
        *["unreadable"] * 3,
        "current",
        "rotated",
    ]
    assert column(rotated_df, "outcome") == expected_outcomes
    assert column(rotated_df, "ssn_decrypted") == ["n1", "n1", *[None] * 4, "n7", "n8 "]
    assert column(rotated_df, "ssn_encrypted")[2:7] == list(stored.values())[2:7]
    assert column(Store(spark, out).read(ssn.UNDECRYPTABLE_SSNS), "id") == [4, 5, 6]
    assert "rotated" not in column(ssn.rotate_ssn_key(spark, out), "outcome")


def test_repair_leaves_only_valid_ciphertext(spark, export, stored, out):
    assert column(ssn.repair_ssn_ciphertext(spark, export, out), "id") == list(
        range(2, 9)
    )
    assert set(column(ssn.verify_ssn_ciphertext(spark, out), "verdict")) == {"ok"}
    assert column(Store(spark, out).read("patients"), "ssn_encrypted")[0] == stored[1]


def test_repair_with_wrong_key_publishes_nothing(spark, export, out):
    with pytest.raises(ChecksFailed, match="opened_rows"):
        ssn.repair_ssn_ciphertext(spark, export, out, key=Secret(b"x" * 16))
    assert not Store(spark, out).tables
