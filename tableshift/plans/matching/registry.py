"""Build a deduplicated doctors table from free-text names alone."""

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators.joins import join_dimension
from tableshift.operators.keys import assign_surrogate_keys
from tableshift.operators.people import resolve_people
from tableshift.plans.rules import TITLES, UNKNOWN_FIRST_NAME
from tableshift.plans.schema import CONSULTATIONS
from tableshift.sources.scan import scan_table
from tableshift.sources.store import open_output

REGISTRY = "doctor_registry"
MENTIONS = "doctor_mentions"

# Placeholders (accents stripped) that clerks enter when the doctor is unknown.
ROLES = ("INCONNU", "INTERNE", "MEDECIN", "REMPLACANT", "REMPLACANTE")


def build_doctor_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve free-text names into one row per doctor, with a canonical first and last name.

    Misspellings are merged, and shared patients disambiguate doctors with the same name. A value
    that names two doctors counts for both, and one that names only a role is ignored. The first
    name is null or an initial if no spelling provides more.

    Also writes a table that maps each (name, patient) pair to its doctor id.
    """
    store = open_output(spark, data_dir, out_dir)
    mentions = scan_table(spark, data_dir, CONSULTATIONS).select(
        "doctor_name", "patient_id"
    )
    people, resolved_mentions = resolve_people(
        mentions, (*TITLES, UNKNOWN_FIRST_NAME), ROLES
    )
    people_with_ids = assign_surrogate_keys(
        people.withColumnRenamed("uses", "consultation_count"), ["person"]
    )
    registry = store.write(REGISTRY, people_with_ids, remarks=["person"])
    linked = join_dimension(
        resolved_mentions, registry.select("person", "id"), "person", spread="witness"
    )
    store.write(MENTIONS, linked.drop("person").toDF(*mentions.columns, "doctor_id"))
    store.publish()
    return registry.drop("person")
