"""Detect and merge duplicate patient records."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    trim,
    unhex,
)

from tableshift.functions.crypto import Secret, search_token
from tableshift.functions.text import significant_digits
from tableshift.operators.checks import require_none
from tableshift.operators.components import label_clusters, build_token_edges
from tableshift.operators.constraints import validate_uniqueness, validate_values
from tableshift.operators.deletion import find_referenced_ids, remap_foreign_keys
from tableshift.operators.joins import (
    count_per_dimension,
    join_dimension,
    stage_for_size_estimate,
    with_group_size,
)
from tableshift.plans.schema import CONSULTATIONS, PATIENTS
from tableshift.session import run_concurrently
from tableshift.sources.layout import REASON
from tableshift.sources.scan import Database, scan_table
from tableshift.sources.scratch import stage
from tableshift.sources.store import open_output

MERGED_PATIENTS = "patients_merged"


def cluster_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into connected components by shared identifiers, labeled by lowest id.

    Two patients match if they share SSN digits, or a birth date plus a phone number or email.
    Placeholder values such as all zeros never match.
    """
    patients = scan_table(spark, data_dir, PATIENTS)
    clustered = label_clusters(
        patients.select("id"), "id", _build_match_edges(patients), "cluster_id"
    )
    return with_group_size(stage(clustered), "cluster_id", "cluster_size")


def merge_duplicate_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each cluster of duplicate patients in a legacy database into one loadable record.

    A load would reject a record with a duplicate SSN along with its consultations. This job
    reassigns them to the survivor: the lowest id that passes validation, or else the lowest id
    overall. Removed records are archived in a separate table. Twins who share a phone number also
    form a cluster, so review the clusters before merging.
    """
    store = open_output(spark, data_dir, out_dir)
    database = Database(spark, data_dir)
    patients, consultations = database.scan_all((PATIENTS, CONSULTATIONS), exact=True)
    duplicates = stage(_find_duplicate_patients(patients))
    written, _, _ = run_concurrently(
        spark,
        lambda: store.write(
            CONSULTATIONS.name,
            remap_foreign_keys(consultations, "patient_id", duplicates),
        ),
        lambda: store.write(
            PATIENTS.name, patients.join(duplicates, "id", "left_anti")
        ),
        lambda: store.write(MERGED_PATIENTS, patients.join(duplicates, "id")),
    )
    require_none(
        "patient merge", dangling=find_referenced_ids(written, "patient_id", duplicates)
    )
    store.publish()
    return count_per_dimension(
        duplicates, consultations, "patient_id", "consultations_moved"
    )


def _find_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Return ``id`` and ``survivor_id`` for each patient to be merged into another."""
    validated = validate_uniqueness(
        validate_values(patients, PATIENTS.fields), PATIENTS.fields, "id"
    )
    flagged = validated.select("id", isnotnull(REASON).alias("refused"))
    clustered = stage(
        label_clusters(flagged, "id", _build_match_edges(patients), "cluster_id")
    )
    survivors = clustered.groupBy("cluster_id").agg(
        min_by("id", struct("refused", "id")).alias("survivor_id"),
        count("*").alias("size"),
    )
    joined = join_dimension(
        clustered,
        stage_for_size_estimate(survivors.filter("size > 1")),
        "cluster_id",
        "inner",
    )
    return joined.filter("id != survivor_id").select("id", "survivor_id")


def _build_match_edges(patients: DataFrame) -> DataFrame:
    """Build edges between patients who share an identifier.

    Identifiers are tokenized with an ephemeral key, so they are never staged in plaintext.
    """
    identifiers = patients.select("id", explode(_match_keys()).alias("identifier"))
    token = unhex(search_token(col("identifier"), Secret(secrets.token_bytes())))
    return build_token_edges(stage(identifiers.select("id", token.alias("token"))))


def _match_keys() -> Column:
    birth_date = col("birth_date").cast("string")
    email = nullif(lower(trim("email")), lit(""))
    return array_compact(
        array(
            concat(lit("ssn "), significant_digits("ssn")),
            concat(birth_date, lit(" phone "), significant_digits("phone")),
            concat(birth_date, lit(" email "), email),
        )
    )
