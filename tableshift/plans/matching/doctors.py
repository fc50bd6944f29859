"""Maintain the live doctors table: backfill foreign keys, add missing doctors and deduplicate."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, lit, when

from tableshift.functions.text import normalize_text
from tableshift.operators.changes import SEQUENCE_COLUMN, is_upsert
from tableshift.operators.checks import require_none
from tableshift.operators.deletion import find_referenced_ids, remap_foreign_keys
from tableshift.operators.frames import union_all
from tableshift.operators.joins import count_per_dimension, join_dimension
from tableshift.operators.keys import get_high_water_mark
from tableshift.operators.linkage import link_by_substring
from tableshift.plans import rules
from tableshift.plans.schema import (
    BY_YEAR,
    CONSULTATION_CHANGES,
    DOCTORS,
    LIVE_CONSULTATIONS,
)
from tableshift.plans.settings import RUN_TIME
from tableshift.plans.versions import scan_current
from tableshift.session import run_concurrently
from tableshift.sources.layout import PERIOD, quarantine_table_name, write_partitioned
from tableshift.sources.scan import Database, scan_table, scan_tables
from tableshift.sources.scratch import stage
from tableshift.sources.spec import Field
from tableshift.sources.store import Store, open_output

_OLD_DOCTOR_ID = Field("old_doctor_id", "bigint", required=False)


def link_pending_consultations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill null doctor ids by matching known last names as substrings of ``doctor_name``.

    The whole table is written, with existing links unchanged. Returns the previously unlinked
    rows, each with its number of ``candidates`` and the lowest candidate id.
    """
    store = open_output(spark, data_dir, out_dir)
    consultations, doctors = scan_tables(spark, data_dir, LIVE_CONSULTATIONS, DOCTORS)
    is_unlinked = isnull("doctor_id")
    unlinked_names = consultations.filter(is_unlinked).select("doctor_name").distinct()
    joined = join_dimension(
        consultations,
        link_by_substring(unlinked_names, doctors, "last_name"),
        "doctor_name",
    )
    linked = joined.withColumns(
        {
            "candidates": when(is_unlinked, coalesce("candidates", lit(0))),
            "doctor_id": coalesce("doctor_id", "link_id"),
        }
    )
    written = store.write(
        LIVE_CONSULTATIONS.name, linked.drop("link_id"), remarks=["candidates"]
    )
    store.publish()
    previously_unlinked = written.filter("candidates IS NOT NULL")
    return previously_unlinked.select("id", "doctor_name", "doctor_id", "candidates")


def extend_doctor_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Add a doctor for each unlinked name in the feed that contains no known last name.

    New doctors are appended to the table's copy in ``out_dir``, so the job is idempotent.
    Returns the added doctors, each with the number of ``changes`` that reference the name.
    """
    store = open_output(spark, data_dir, out_dir)
    if DOCTORS.name not in store:
        store.write(DOCTORS.name, scan_table(spark, data_dir, DOCTORS))
    doctors = store.read(DOCTORS.name)
    feed = scan_table(spark, feed_dir or data_dir, CONSULTATION_CHANGES)
    unlinked_names = (
        feed.filter(is_upsert() & isnull("doctor_id"))
        .groupBy(normalize_text("doctor_name").alias("normalised"))
        .agg(count_distinct(SEQUENCE_COLUMN).alias("changes"))
        .filter("normalised != ''")
    )
    matched_names, max_id = run_concurrently(
        spark,
        lambda: link_by_substring(
            unlinked_names.select("normalised"), doctors, "last_name"
        ),
        lambda: get_high_water_mark(doctors),
    )
    unmatched_names = unlinked_names.join(matched_names, "normalised", "left_anti")
    new_doctors = rules.add_doctor_columns(
        unmatched_names, ["normalised"], run_time, after=max_id
    )
    written = store.write(
        DOCTORS.name,
        new_doctors.select(*DOCTORS.columns, "changes"),
        append=True,
        remarks=["changes"],
    )
    store.publish()
    return written


def merge_duplicate_doctors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate doctors by full name, keeping the lowest id, and remap their consultations.

    Doctors with an empty or unknown name are never merged. The by-year copy is also remapped if it
    exists, and all tables are published together.
    """
    store = open_output(spark, data_dir, out_dir)
    doctors, consultations = scan_current(spark, data_dir, DOCTORS, LIVE_CONSULTATIONS)
    duplicates, _ = _merge_doctors(store, data_dir)
    written = store.read(LIVE_CONSULTATIONS.name)
    mapped = doctors.join(duplicates, "id", "left")
    report = mapped.select("id", coalesce("survivor_id", "id").alias("survivor_id"))
    report = count_per_dimension(
        report, consultations, "doctor_id", "consultations_before"
    )
    return count_per_dimension(report, written, "doctor_id", "consultations_after")


def repoint_partitioned_doctors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate doctors and return the by-year table with each row's ``old_doctor_id``."""
    if BY_YEAR not in Database(spark, data_dir):
        raise FileNotFoundError(f"no table {BY_YEAR.export_name} in {data_dir}")
    _, remapped_tables = _merge_doctors(open_output(spark, data_dir, out_dir), data_dir)
    return remapped_tables[-1].select(*BY_YEAR.columns, PERIOD, _OLD_DOCTOR_ID.name)


def _merge_doctors(store: Store, data_dir: str) -> tuple[DataFrame, list[DataFrame]]:
    """Write, validate and publish a merge. Return the removed duplicates and remapped tables."""
    spark = store.spark
    database = Database(store.spark, data_dir)
    doctors, consultations = scan_current(spark, data_dir, DOCTORS, LIVE_CONSULTATIONS)
    duplicates = stage(_find_duplicate_doctors(doctors))
    by_year_spec = database.current(BY_YEAR)

    def write_legacy_table() -> DataFrame:
        return store.write(
            LIVE_CONSULTATIONS.name,
            remap_foreign_keys(consultations, "doctor_id", duplicates),
        )

    def write_by_year_table() -> DataFrame:
        df = database.scan(BY_YEAR).withColumn(_OLD_DOCTOR_ID.name, col("doctor_id"))
        extended_spec = replace(
            by_year_spec, fields=(*by_year_spec.fields, _OLD_DOCTOR_ID)
        )
        written = write_partitioned(
            store, extended_spec, remap_foreign_keys(df, "doctor_id", duplicates)
        )
        for name in (by_year_spec.name, quarantine_table_name(by_year_spec.name)):
            store.put(name, store.tables[name].hiding(_OLD_DOCTOR_ID.name))
        return written

    # Once the legacy table is retired, the by-year table takes its name and replaces this entry.
    writers = {LIVE_CONSULTATIONS.name: write_legacy_table}
    if BY_YEAR in database:
        writers[by_year_spec.name] = write_by_year_table
    survivors = doctors.join(duplicates, "id", "left_anti")
    _, *remapped_tables = run_concurrently(
        spark, lambda: store.write(DOCTORS.name, survivors), *writers.values()
    )
    foreign_keys = union_all(df.select("doctor_id") for df in remapped_tables)
    require_none(
        "doctor merge",
        dangling=find_referenced_ids(foreign_keys, "doctor_id", duplicates),
    )
    store.publish()
    return duplicates, remapped_tables


def _find_duplicate_doctors(doctors: DataFrame) -> DataFrame:
    """Return ``id`` and ``survivor_id`` for each doctor that duplicates one with a lower id."""
    first_name = normalize_text("first_name")
    last_name = normalize_text("last_name")
    has_full_name = ~first_name.isin("", rules.UNKNOWN_FIRST_NAME.upper()) & (
        last_name != ""
    )
    normalized = doctors.filter(has_full_name).select(
        "id", first_name.alias("first"), last_name.alias("last")
    )
    survivors = normalized.groupBy("first", "last").agg(
        F.min("id").alias("survivor_id")
    )
    joined = join_dimension(normalized, survivors, ["first", "last"], "inner")
    return joined.filter("id != survivor_id").select("id", "survivor_id")
