"""Metrics and constraint violations, maintained incrementally from the change feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableshift.functions.times import hour_start
from tableshift.operators.changes import SEQUENCE_COLUMN, is_upsert
from tableshift.operators.children import primary_violation_type
from tableshift.operators.frames import union_with_label
from tableshift.operators.joins import flag_parent_exists
from tableshift.operators.keys import filter_by_ids
from tableshift.plans.schema import (
    ADDRESS_CHANGES,
    ADDRESSES,
    CONSULTATION_CHANGES,
    LIVE_PATIENTS,
)
from tableshift.session import run_concurrently
from tableshift.sources.layout import cluster_by_range
from tableshift.sources.scan import scan_table
from tableshift.sources.scratch import stage
from tableshift.sources.spec import Field
from tableshift.sources.store import Store, open_output
from tableshift.streaming.feeds import deduplicate_batch, open_feed
from tableshift.streaming.maintained import MergeOnReadTable
from tableshift.streaming.runner import run_stream

HOURLY_METRICS = "hourly_figures"
COUNTED_CHANGES = "counted_changes"
OPEN_VIOLATIONS = "open_problems"
ADDRESS_OWNERS = "address_owners"
ADDRESS_COUNTS = "address_counts"

# Maps each hourly count of distinct changes to the SQL predicate that selects them.
_CHANGE_COUNT_PREDICATES = {
    "changes": "true",
    "inserts": "op = 'INSERT'",
    "updates": "op = 'UPDATE'",
    "deletes": "op = 'DELETE'",
    "unknown_patient": "NOT known_patient",
}
_COUNT_COLUMNS = ("deliveries", *_CHANGE_COUNT_PREDICATES)
_HOURLY_FIELDS = (
    Field("feed", "string"),
    Field("hour_start", "timestamp_ntz"),
    *(Field(name, "bigint") for name in (*_COUNT_COLUMNS, "last_seq")),
)


def stream_sync_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Count deliveries, distinct changes and unknown patients per feed and event-time hour."""
    store = open_output(spark, data_dir, out_dir)
    store.declare(HOURLY_METRICS, _HOURLY_FIELDS)
    input_cols = (
        SEQUENCE_COLUMN,
        "op",
        "patient_id",
        hour_start("changed_at").alias("hour_start"),
    )
    feeds = {
        spec.name: open_feed(store, feed_dir or data_dir, spec, follow=follow).select(
            *input_cols
        )
        for spec in (ADDRESS_CHANGES, CONSULTATION_CHANGES)
    }
    update_metrics = partial(
        _update_hourly_metrics, store, scan_table(spark, data_dir, LIVE_PATIENTS)
    )
    run_stream(
        store,
        union_with_label(feeds, "feed"),
        update_metrics,
        "sync monitor",
        follow=follow,
    )
    return store.read(HOURLY_METRICS)


def stream_primary_address_watch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track the patients who have addresses but not exactly one primary address.

    The address owner and per-patient count tables are sorted by id, so each batch reads only the
    data near its affected ids and applies its deltas to the counts.
    """
    store = open_output(spark, data_dir, out_dir)
    if ADDRESS_OWNERS not in store:
        snapshot = scan_table(spark, data_dir, ADDRESSES).select(
            "id", "patient_id", "is_primary"
        )
        _, initial_counts = run_concurrently(
            spark,
            lambda: store.write(ADDRESS_OWNERS, cluster_by_range(snapshot, ["id"])),
            lambda: store.write(
                ADDRESS_COUNTS,
                cluster_by_range(
                    _sum_counts_by_id(_address_count_deltas(snapshot, 1)), ["id"]
                ),
            ),
        )
        store.write(OPEN_VIOLATIONS, _find_primary_violations(initial_counts))
    owners_table = MergeOnReadTable(store, ADDRESS_OWNERS, by_id=True)
    counts_table = MergeOnReadTable(store, ADDRESS_COUNTS, by_id=True)

    def update_violations(changes: DataFrame) -> None:
        previous_owners = store.read(ADDRESS_OWNERS)
        accepted = owners_table.take(changes)
        old_rows = filter_by_ids(previous_owners, accepted)
        new_rows = accepted.filter(is_upsert())
        deltas = stage(
            _sum_counts_by_id(
                _address_count_deltas(old_rows, -1).union(
                    _address_count_deltas(new_rows, 1)
                )
            )
        )
        totals = _sum_counts_by_id(
            filter_by_ids(store.read(ADDRESS_COUNTS), deltas).union(deltas)
        )
        updated = counts_table.take(
            totals.selectExpr("*", "'UPDATE' op", f"{store.release}L {SEQUENCE_COLUMN}")
        )
        affected_ids = updated.selectExpr("id AS patient_id")
        unaffected = store.read(OPEN_VIOLATIONS).join(
            affected_ids, "patient_id", "left_anti"
        )
        store.write(
            OPEN_VIOLATIONS, unaffected.union(_find_primary_violations(updated))
        )

    feed = open_feed(store, feed_dir or data_dir, ADDRESS_CHANGES, follow=follow)
    changes = feed.selectExpr(
        SEQUENCE_COLUMN, "op", "address_id AS id", "patient_id", "is_primary"
    )
    run_stream(
        store, changes, update_violations, "primary address watch", follow=follow
    )
    return store.read(OPEN_VIOLATIONS)


def _update_hourly_metrics(store: Store, patients: DataFrame, batch: DataFrame) -> None:
    """Merge a batch into the stored metrics, which have one row per feed and hour."""
    group_cols = ("feed", "hour_start")
    deduplicated = deduplicate_batch(
        batch, store.read_existing(COUNTED_CHANGES), SEQUENCE_COLUMN, "feed"
    )
    changes = store.write(COUNTED_CHANGES, deduplicated, append=True)
    flagged = flag_parent_exists(
        changes, patients, "patient_id", "known_patient", spread=SEQUENCE_COLUMN
    )
    indicators = [
        f"CAST({predicate} AS bigint) AS {name}"
        for name, predicate in _CHANGE_COUNT_PREDICATES.items()
    ]
    metrics = store.read(HOURLY_METRICS)
    for increments in (
        batch.selectExpr(*group_cols, "1L AS deliveries"),
        flagged.selectExpr(*group_cols, *indicators, f"{SEQUENCE_COLUMN} AS last_seq"),
    ):
        metrics = metrics.unionByName(increments, allowMissingColumns=True)
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    totals = metrics.groupBy(*group_cols).agg(
        *sums, F.max("last_seq").alias("last_seq")
    )
    store.write(HOURLY_METRICS, totals)


def _address_count_deltas(addresses: DataFrame, sign: int) -> DataFrame:
    """Return each address's signed contribution to its patient's counts."""
    return addresses.selectExpr(
        "patient_id AS id",
        f"{sign}L AS address_count",
        f"if(is_primary, {sign}L, 0L) AS primary_count",
    )


def _sum_counts_by_id(counts: DataFrame) -> DataFrame:
    return counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def _find_primary_violations(counts: DataFrame) -> DataFrame:
    violations = counts.filter("address_count > 0 AND primary_count != 1")
    output_cols = (col("id").alias("patient_id"), "address_count", "primary_count")
    return violations.select(*output_cols, primary_violation_type())
