"""Group doctor name variants by normalized words, edit distance and trigram similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tableshift.operators.components import label_clusters
from tableshift.operators.joins import join_dimension
from tableshift.operators.keys import assign_surrogate_keys
from tableshift.operators.linkage import build_name_keys, resolve_entities
from tableshift.operators.similarity import build_one_edit_edges, find_similar_pairs
from tableshift.plans.rules import TITLES
from tableshift.plans.schema import CONSULTATIONS
from tableshift.sources.scan import scan_table
from tableshift.sources.scratch import stage
from tableshift.sources.store import open_output

PERSONS = "doctor_persons"
SPELLING_MAP = "doctor_spellings"


def resolve_doctor_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each spelling to one person, ignoring title, case, punctuation and word order.

    A single-word name is matched only if exactly one person's name contains that word. Typos are
    not merged. Writes the mapping and a table with one row per person, and returns the mapping.
    """
    store = open_output(spark, data_dir, out_dir)
    resolved = resolve_entities(
        scan_table(spark, data_dir, CONSULTATIONS), "doctor_name", TITLES
    )
    spellings = store.write(
        SPELLING_MAP, resolved.withColumnRenamed("uses", "consultation_count")
    )
    persons = spellings.groupBy("person_key").agg(
        count("*").alias("spellings"),
        F.sum("consultation_count").alias("consultation_count"),
        bool_or(col("resolution") == "ambiguous").alias("ambiguous"),
    )
    store.write(PERSONS, persons.filter("person_key IS NOT NULL"))
    store.publish()
    return spellings


def cluster_doctor_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster multi-word names into connected components, linking names at edit distance 1."""
    spellings = _read_keyed_spellings(spark, data_dir).filter("size(words) > 1")
    key_counts = spellings.groupBy("name_key").agg(F.sum("uses").alias("uses"))
    vertices = assign_surrogate_keys(key_counts, ["name_key"])
    edges = build_one_edit_edges(vertices.select("id", "name_key"))
    clustered = stage(label_clusters(vertices, "id", edges, "cluster"))
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("name_key").alias("cluster_key"),
        count("*").alias("cluster_keys"),
        F.sum("uses").alias("cluster_consultations"),
    )
    names = spellings.select("doctor_name", "name_key")
    clustered_names = join_dimension(
        names, clustered.select("name_key", "cluster"), "name_key", spread="doctor_name"
    )
    return join_dimension(
        clustered_names, cluster_stats, "cluster", spread="doctor_name"
    ).drop("cluster")


def similar_doctor_spellings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Return name pairs with high trigram similarity as candidates for manual review."""
    return find_similar_pairs(
        _read_keyed_spellings(spark, data_dir).select("name_key").distinct(), threshold
    )


def _read_keyed_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_name_keys(
        scan_table(spark, data_dir, CONSULTATIONS), "doctor_name", TITLES
    )
