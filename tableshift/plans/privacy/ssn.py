"""Jobs on the encrypted social security number (SSN) column.

Keys are passed as arguments and never appear in a query plan, log or written table. Joins and
indexes use keyed tokens, so decrypted SSNs never reach shuffle files either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from tableshift.functions.crypto import Secret, search_token, compute_search_token
from tableshift.functions.formats import hex_text_length
from tableshift.operators.checks import Check, Report
from tableshift.operators.encryption import (
    ciphertext_status,
    decrypt_column,
    repair_ciphertext,
    rotate_key,
    build_search_tokens,
)
from tableshift.operators.joins import tiled_join, with_group_size
from tableshift.plans.schema import LIVE_PATIENTS, PATIENTS
from tableshift.plans.settings import DEMO_INDEX_KEY, DEMO_KEY, DEMO_NEXT_KEY
from tableshift.plans.versions import scan_current
from tableshift.session import run_concurrently
from tableshift.sources.layout import cluster_by_range
from tableshift.sources.scan import scan_table
from tableshift.sources.scratch import stage
from tableshift.sources.spec import SchemaMismatch
from tableshift.sources.store import Store, open_output

SEARCH_INDEX = "ssn_index"
UNDECRYPTABLE_SSNS = "ssn_unreadable"

# Status labels used by ssn_masked_status.
_PLAIN_PRESENT = "PRESENT"
_CIPHER_PRESENT = "CHIFFRÉ"
_ABSENT = "NULL"


def verify_ssn_ciphertext(
    spark: SparkSession, data_dir: str, *, key: Secret = DEMO_KEY
) -> DataFrame:
    """Decrypt each SSN and compare it with the plaintext; corrupt values do not fail the job."""
    patients = _read_patients(spark, data_dir)
    decrypted = decrypt_column(patients, "ssn_encrypted", "ssn_decrypted", key)
    status = ciphertext_status("ssn", "ssn_encrypted", "ssn_decrypted")
    return decrypted.select("id", "ssn_decrypted", status.alias("verdict"))


def lookup_by_encrypted_ssn(
    spark: SparkSession,
    data_dir: str,
    *,
    sought_dir: str | None = None,
    key: Secret = DEMO_KEY,
    index_key: Secret = DEMO_INDEX_KEY,
) -> DataFrame:
    """Match the patients of an old database to live patients by SSN.

    The live side uses only the ciphertext. A duplicate SSN yields every matching pair.
    """
    live_patients = _read_patients(spark, data_dir)
    old_patients = scan_table(spark, sought_dir or data_dir, PATIENTS)
    old_tokens, live_tokens = run_concurrently(
        spark,
        lambda: stage(
            old_patients.select(
                "id", search_token(col("ssn"), index_key).alias("token")
            )
        ),
        lambda: stage(
            build_search_tokens(live_patients, "ssn_encrypted", key, index_key)
        ),
    )
    pairs = tiled_join(
        old_tokens.toDF("patient_id", "token"),
        live_tokens.toDF("live_patient_id", "token"),
        "token",
    )
    return pairs.drop("token")


def ssn_search_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY,
    index_key: Secret = DEMO_INDEX_KEY,
) -> DataFrame:
    """Write a sorted index of keyed tokens, with the patient count per token in ``holders``.

    Encryption is randomised, so equality lookups need a deterministic token.
    """
    store = open_output(spark, data_dir, out_dir)
    patients = _read_patients(spark, data_dir)
    tokens = stage(build_search_tokens(patients, "ssn_encrypted", key, index_key))
    index = with_group_size(tokens, "search_token", "holders")
    written = store.write(SEARCH_INDEX, cluster_by_range(index, ["search_token", "id"]))
    store.publish()
    return written


def find_patient_ids_by_ssn(
    spark: SparkSession, index_dir: str, number: str, index_key: Secret
) -> DataFrame:
    """Return the ids of patients with the given SSN, skipping index files that cannot match."""
    index = Store(spark, index_dir).read(SEARCH_INDEX)
    return index.filter(
        col("search_token") == compute_search_token(number, index_key)
    ).select("id")


def rotate_ssn_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY,
    new_key: Secret = DEMO_NEXT_KEY,
) -> DataFrame:
    """Re-encrypt all SSNs with a new key, and record rows that neither key decrypts for repair.

    Rows already encrypted with the new key are unchanged, so a partial rotation can be rerun.
    """
    store = open_output(spark, data_dir, out_dir)
    rotated = rotate_key(_read_patients(spark, data_dir), "ssn_encrypted", key, new_key)
    written = store.write(LIVE_PATIENTS.name, rotated, remarks=["outcome"])
    store.write(
        UNDECRYPTABLE_SSNS, written.filter("outcome = 'unreadable'").select("id")
    )
    store.publish()
    outcomes = written.select("id", "outcome", "ssn_encrypted")
    return decrypt_column(outcomes, "ssn_encrypted", "ssn_decrypted", new_key)


def repair_ssn_ciphertext(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: Secret = DEMO_KEY,
) -> DataFrame:
    """Re-encrypt the plaintext SSN wherever its ciphertext is invalid, and list each ``fault``.

    Valid ciphertext is preserved byte for byte. If some rows are unreadable and none are valid,
    the key is assumed to be wrong and nothing is published.
    """
    store = open_output(spark, data_dir, out_dir)
    patients = _read_patients(spark, data_dir)
    repaired = repair_ciphertext(patients, "ssn", "ssn_encrypted", key)
    written = store.write(LIVE_PATIENTS.name, repaired, remarks=["verdict"])
    status_counts = dict(written.groupBy("verdict").count().collect())
    key_check = Check.reaches(
        "opened_rows",
        status_counts.get("ok", 0),
        least=int("unreadable" in status_counts),
    )
    Report("ciphertext repair", [key_check]).require()
    store.publish()
    return written.filter("verdict != 'ok'").selectExpr("id", "verdict AS fault")


def ssn_masked_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each patient has a plaintext and an encrypted SSN, exposing neither value."""
    plain_status = when(isnull("ssn"), _ABSENT).otherwise(_PLAIN_PRESENT)
    cipher_status = when(isnull("ssn_encrypted"), _ABSENT).otherwise(_CIPHER_PRESENT)
    return _read_patients(spark, data_dir).select(
        "id",
        "first_name",
        plain_status.alias("ssn_v1_status"),
        cipher_status.alias("ssn_encrypted_status"),
        hex_text_length("ssn_encrypted").alias("encrypted_length"),
    )


def ssn_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all patients, those with a plaintext SSN, and those with an encrypted SSN."""
    return _read_patients(spark, data_dir).agg(
        count("*").alias("total_patients"),
        count("ssn").alias("patients_with_ssn"),
        count("ssn_encrypted").alias("patients_with_encrypted_ssn"),
    )


def _read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patients table of an expanded or contracted database."""
    (patients,) = scan_current(spark, data_dir, LIVE_PATIENTS)
    if "ssn_encrypted" not in patients.columns:
        raise SchemaMismatch(f"the patients in {data_dir} have no encrypted number yet")
    return patients
