"""Migration rules for addresses, genders and doctors, shared by several jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from tableshift.functions.codes import classify_by_keywords, remap_codes
from tableshift.functions.crypto import Secret
from tableshift.functions.formats import zero_pad
from tableshift.operators.children import extract_child
from tableshift.operators.encryption import encrypt_column
from tableshift.operators.frames import add_missing_columns
from tableshift.operators.keys import assign_surrogate_keys
from tableshift.operators.payloads import apply_defaults
from tableshift.plans.schema import (
    ADDRESS_LINK,
    ADDRESSES,
    DOCTORS,
    GENDER_REF_ROWS,
    GENDER_REF,
    LIVE_PATIENTS,
    OLD_GENDERS,
    UNKNOWN_GENDER,
)
from tableshift.sources.layout import REASON
from tableshift.sources.scan import create_literal_df

# Map keywords in a normalised name to the doctor's canonical name. The first match wins.
FIRST_NAME_RULES = (
    (("MARTIN", "JEAN"), "Jean"),
    (("DUBOIS", "CLAIRE"), "Claire"),
    (("PETIT", "ANNE"), "Anne"),
)
LAST_NAME_RULES = (
    (("MARTIN",), "Martin"),
    (("DUBOIS",), "Dubois"),
    (("PETIT",), "Petit"),
)
UNKNOWN_FIRST_NAME = "Unknown"

# Honorifics that appear in free-text names but are not part of the person's name.
TITLES = ("DR", "DOCTEUR", "PR")


def has_address() -> Column:
    """Check whether a patient has an inline address, meaning a non-null first line or city."""
    return expr("address_line1 IS NOT NULL OR city IS NOT NULL")


def partial_address() -> Column:
    """Check whether a patient has an inline address that is missing a required field."""
    return has_address() & expr(
        "address_line1 IS NULL OR city IS NULL OR postal_code IS NULL"
    )


def build_home_addresses(patients: DataFrame, *, fragments: bool = False) -> DataFrame:
    """Extract inline addresses as primary home addresses, setting ``reason`` on partial ones.

    With ``fragments``, rows with only a second line or postal code are rejected, not skipped.
    """
    condition = (
        coalesce(*ADDRESS_LINK.columns).isNotNull() if fragments else has_address()
    )
    extra_columns = {
        "address_type": lit("HOME"),
        "country": lit(ADDRESSES["country"].default),
        "created_at": col("created_at"),
        REASON: when(partial_address(), "partial_address").when(
            ~has_address(), "fragment"
        ),
    }
    addresses = extract_child(patients, ADDRESS_LINK, condition, extra_columns)
    return addresses.select(*ADDRESSES.columns[1:], REASON)


def build_gender_ref(spark: SparkSession) -> DataFrame:
    """Build the reference table of widened gender codes."""
    return create_literal_df(spark, GENDER_REF_ROWS, GENDER_REF.ddl)


def widened_gender() -> Column:
    """Map the old ``gender`` to a widened code, keeping valid codes and defaulting to unknown."""
    return remap_codes(
        col("gender"), {code: code for code in OLD_GENDERS}, UNKNOWN_GENDER
    )


def fill_new_patient_columns(patients: DataFrame, key: Secret) -> DataFrame:
    """Add ``gender_new`` and ``ssn_encrypted`` if missing, and backfill only their null values."""
    widened_df = add_missing_columns(patients, [LIVE_PATIENTS["gender_new"]])
    filled_df = widened_df.withColumn(
        "gender_new", coalesce("gender_new", widened_gender())
    )
    return encrypt_column(filled_df, "ssn", "ssn_encrypted", key)


def extract_surname(normalised_name: Column) -> Column:
    """Return the known surname in a normalised free-text name, falling back to the full text."""
    return classify_by_keywords(normalised_name, LAST_NAME_RULES, normalised_name)


def add_doctor_columns(
    names_df: DataFrame, order_by: Sequence[str], run_time: datetime, *, after: int = 0
) -> DataFrame:
    """Assign surrogate keys in sort order and derive the doctor columns from ``normalised``."""
    name = col("normalised")
    doctors = assign_surrogate_keys(names_df, order_by, after=after).withColumns(
        {
            "rpps_number": zero_pad(col("id"), DOCTORS["rpps_number"].max_length),
            "first_name": classify_by_keywords(
                name, FIRST_NAME_RULES, lit(UNKNOWN_FIRST_NAME)
            ),
            "last_name": extract_surname(name),
        }
    )
    return apply_defaults(doctors, DOCTORS.fields, run_time)


def format_plain_names(doctors: DataFrame) -> DataFrame:
    """Return each ``doctor_id`` with the untitled ``doctor_name`` exposed to new readers."""
    return doctors.selectExpr(
        "id AS doctor_id", "concat(first_name, ' ', last_name) doctor_name"
    )


def format_titled_names(doctors: DataFrame) -> DataFrame:
    """Return each ``doctor_id`` with the "Dr"-prefixed ``doctor_name`` stored for old readers."""
    return format_plain_names(doctors).withColumn(
        "doctor_name", concat(lit("Dr "), "doctor_name")
    )
