"""Partitioned and clustered layouts, and queries that use them for pruning and data skipping."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tableshift.operators.checks import Check, Report, collect_metrics, row_counts
from tableshift.operators.frames import union_with_label
from tableshift.plans.schema import ADDRESSES, BY_YEAR, PATIENTS, PRESCRIPTIONS
from tableshift.plans.versions import resolve_versioned_specs
from tableshift.sources.layout import (
    is_clustered,
    period_sizes,
    scan_period,
    write_clustered,
    write_partitioned,
)
from tableshift.sources.scan import Database, scan_table
from tableshift.sources.spec import TableSpec
from tableshift.sources.store import Store, open_output


@dataclass(frozen=True)
class NameSearch:
    """Filter on an exact surname or the range ``[last_name, before)``; first name is optional."""

    last_name: str
    first_name: str | None = None
    before: str | None = None

    def matches(self) -> Column:
        """Build a predicate of exact code point comparisons that can be pushed down to Parquet."""
        surname = col("last_name")
        if self.before is None:
            predicate = surname == self.last_name
        else:
            predicate = (surname >= self.last_name) & (surname < self.before)
        return (
            predicate
            if self.first_name is None
            else predicate & (col("first_name") == self.first_name)
        )


NameSearches = Mapping[str, NameSearch]

# Match the shared walk-in patient record, and all surnames with the same initial.
WALK_IN_SEARCHES = {
    "full_name": NameSearch("De Passage", "Patient"),
    "surname_range": NameSearch("D", before="E"),
}


def scan_one_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Read the by-year table for ``[start, end)``, pruning partitions outside that range."""
    store, spec = ensure_by_year_store(spark, data_dir, out_dir)
    return scan_period(store.read(spec.name), spec.partitioning, start, end)


def partition_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report row, file and byte counts for each by-year partition, including empty ones."""
    return period_sizes(*ensure_by_year_store(spark, data_dir, out_dir))


def lookup_patient_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    patient_id: int = 1,
) -> DataFrame:
    """Return one patient's addresses, clustering by patient on first use for data skipping."""
    return ensure_clustered(spark, data_dir, out_dir, ADDRESSES).filter(
        col("patient_id") == patient_id
    )


def lookup_patients_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    searches: NameSearches = WALK_IN_SEARCHES,
) -> DataFrame:
    """Find patients by full name or surname range, clustering the table by name on first use."""
    (spec,) = resolve_versioned_specs(Database(spark, data_dir), [PATIENTS])
    patients_df = ensure_clustered(
        spark, data_dir, out_dir, replace(spec, read_by=("last_name", "first_name"))
    )
    results = {
        name: patients_df.filter(search.matches()) for name, search in searches.items()
    }
    return union_with_label(results, "search_name")


def lookup_doctor_consultations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    doctor_id: int = 1,
) -> DataFrame:
    """Return all of a doctor's consultations, clustering each partition by doctor on first use."""
    spec = replace(Database(spark, data_dir).current(BY_YEAR), read_by=("doctor_id",))
    return ensure_clustered(spark, data_dir, out_dir, spec).filter(
        col("doctor_id") == doctor_id
    )


def cluster_prescriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster prescriptions by consultation, so that lookups by consultation can skip files."""
    store = open_output(spark, data_dir, out_dir)
    source_df = scan_table(spark, data_dir, PRESCRIPTIONS)
    written_df = write_clustered(store, PRESCRIPTIONS, source_df)
    metrics = collect_metrics(row_counts(source=source_df, written=written_df))
    Report(
        "clustering", [Check.equal("rows", metrics["written"], metrics["source"])]
    ).require()
    store.publish()
    return written_df


def ensure_clustered(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: TableSpec
) -> DataFrame:
    """Return the table clustered by its ``read_by`` columns, rewriting it if needed.

    Nothing is written if the table is already clustered in ``data_dir``, or if ``out_dir`` holds a
    clustered copy from an earlier call on the same source files.
    """
    database = Database(spark, data_dir)
    if is_clustered(source_store := database.holder(spec), spec):
        return source_store.read(spec.name)
    store = open_output(spark, data_dir, out_dir)
    origin = database.origin(spec)
    if (
        not is_clustered(store, spec)
        or store.notes.get(f"{spec.name}_origin") != origin
    ):
        if spec.partitioning:
            write_partitioned(store, spec, database.scan(spec), cluster=True)
        else:
            write_clustered(store, spec, database.scan(spec))
        store.publish(**{f"{spec.name}_origin": origin})
    return store.read(spec.name)


def ensure_by_year_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Store, TableSpec]:
    """Return a store holding the by-year table in one directory per partition, and its spec.

    The output of an earlier job is already partitioned, and is copied only if ``out_dir`` is set.
    """
    database = Database(spark, data_dir)
    store = database.holder(BY_YEAR)
    spec = database.current(BY_YEAR)
    if spec.name not in store or out_dir is not None:
        store = open_output(spark, data_dir, out_dir)
        write_partitioned(store, spec, database.scan(spec))
        store.publish()
    return store, spec
