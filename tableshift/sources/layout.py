"""File layouts that emulate indexes and range partitions, and the reads that use them."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when

from tableshift.functions.formats import pretty_size
from tableshift.functions.times import (
    Period,
    covers_range,
    format_periods,
    period_of,
    within,
)
from tableshift.sources.scan import create_literal_df
from tableshift.sources.spec import Partitioning, TableSpec
from tableshift.sources.store import Store, TableFiles, pending_table_name

PERIOD = "period"
OUT_OF_RANGE = "outside"
REASON = "reason"

_ACCEPTED = "accepted"
_SMALL_FOLDER_BYTES = 128 * 2**20


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return f"{table_name}_quarantine"


def period_label(partitioning: Partitioning) -> Column:
    """Return each row's period label, or null if the row is outside all partition ranges."""
    return period_of(col(partitioning.column), partitioning.periods)


def is_out_of_range(partitioning: Partitioning) -> Column:
    """Build a predicate for rows outside all partition ranges, suitable for Parquet pushdown."""
    timestamp = col(partitioning.column)
    return timestamp.isNull() | ~within(timestamp, partitioning.periods)


def in_periods(partitioning: Partitioning, labels: Collection[str]) -> Column:
    """Build a predicate for rows in the given periods, suitable for Parquet pushdown."""
    selected_periods = [
        period for period in partitioning.periods if period.label in labels
    ]
    return within(col(partitioning.column), selected_periods)


def assign_range_partition(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Add the ``period`` partition column."""
    return df.withColumn(PERIOD, period_label(partitioning))


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows so that Parquet statistics enable file skipping.

    End ``columns`` with a unique column so that a skewed leading key spreads over several files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_clustered(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Write a table clustered by its lookup and key columns, then read it back."""
    sort_cols = _get_sort_columns(spec)
    store.put(
        spec.name,
        replace(
            store.save(spec.name, cluster_by_range(df, sort_cols)), order=sort_cols
        ),
    )
    return store.read(spec.name)


def is_clustered(store: Store, spec: TableSpec) -> bool:
    """Return whether the table exists and is clustered by its lookup and key columns."""
    return spec.name in store and store.tables[spec.name].order == _get_sort_columns(
        spec
    )


def is_fully_merged(store: Store, name: str) -> bool:
    """Return whether the table exists and has no pending changes to merge."""
    return name in store and pending_table_name(name) not in store


def save_periods(
    store: Store, spec: TableSpec, df: DataFrame, *, cluster: bool = False
) -> TableFiles:
    """Save rows partitioned by period, with an extra partition for out-of-range rows.

    Each file is always sorted. ``cluster`` adds a shuffle to also make file ranges disjoint.
    """
    label = coalesce(period_label(spec.partitioning), lit(OUT_OF_RANGE))
    labelled_df = df.select(*spec.columns, label.alias(PERIOD))
    sort_cols = [PERIOD, *_get_sort_columns(spec)]
    sorted_df = (
        cluster_by_range(labelled_df, sort_cols)
        if cluster
        else labelled_df.sortWithinPartitions(*sort_cols)
    )
    return replace(
        store.save(spec.name, sorted_df, PERIOD),
        periods=format_periods(spec.partitioning.periods),
        order=_get_sort_columns(spec) if cluster else None,
    )


def write_partitioned(
    store: Store,
    spec: TableSpec,
    df: DataFrame,
    *,
    cluster: bool = False,
    append: bool = False,
) -> DataFrame:
    """Write rows partitioned by period, quarantining out-of-range rows in the same pass.

    Returns the accepted rows, read back from storage.
    """
    files = save_periods(store, spec, df, cluster=cluster)
    store.put(
        quarantine_table_name(spec.name),
        files.only([OUT_OF_RANGE]).hiding(PERIOD),
        append=append,
    )
    store.put(spec.name, files.without([OUT_OF_RANGE]), append=append)
    return store.load(files.without([OUT_OF_RANGE]))


def overwrite_periods(
    store: Store, spec: TableSpec, df: DataFrame, labels: Collection[str]
) -> None:
    """Overwrite the given partitions with their rows from ``df``, leaving the others untouched."""
    if not labels:
        return
    files = save_periods(store, spec, df.filter(in_periods(spec.partitioning, labels)))
    if spec.name in store:
        store.tables[spec.name] = store.tables[spec.name].without(labels)
    store.put(spec.name, files, append=True)


def write_with_quarantine(
    store: Store,
    name: str,
    df: DataFrame,
    *,
    evidence: Sequence[str] = (),
    append: bool = False,
) -> DataFrame:
    """Write rows with a null ``reason`` to the table and quarantine the rest in a single pass.

    Only the quarantine keeps the ``evidence`` columns. Returns the accepted rows from storage.
    """
    is_rejected = col(REASON).isNotNull()
    column_updates = {column: when(is_rejected, col(column)) for column in evidence}
    column_updates[REASON] = coalesce(REASON, lit(_ACCEPTED))
    files = store.save(name, df.withColumns(column_updates), REASON)
    store.put(quarantine_table_name(name), files.without([_ACCEPTED]), append=append)
    accepted_files = files.only([_ACCEPTED]).hiding(REASON, *evidence)
    store.put(name, accepted_files, append=append)
    return store.load(accepted_files)


def compact(store: Store, name: str) -> None:
    """Compact the small directories left in a table by repeated appends."""
    files = store.tables[name]
    small_dirs = [
        folder
        for folder in files.folders
        if store.root.size(folder) < _SMALL_FOLDER_BYTES
    ]
    partitions = {
        folder.rpartition("/")[2] if files.partition_by else "" for folder in small_dirs
    }
    if len(small_dirs) > len(partitions):
        df = store.load(replace(files, folders=small_dirs)).hint("rebalance")
        retained_files = replace(
            files, folders=sorted(set(files.folders) - set(small_dirs))
        )
        store.tables[name] = retained_files + store.save(name, df, files.partition_by)


def scan_period(
    df: DataFrame, partitioning: Partitioning, start: datetime, end: datetime
) -> DataFrame:
    """Filter a period-partitioned table to the time range ``[start, end)``.

    The label filter prunes partitions, and the timestamp filter skips row groups within them.
    """
    labels = [
        period.label for period in partitioning.periods if period.overlaps(start, end)
    ]
    if not covers_range(partitioning.periods, start, end):
        labels.append(OUT_OF_RANGE)
    in_range = Period("wanted", start, end).holds(col(partitioning.column))
    return df.filter(col(PERIOD).isin(labels) & in_range).drop(PERIOD)


def fill_missing_periods(
    metrics_df: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Left-join the declared periods to ``metrics_df``, which must be unique by period."""
    labels = [(label,) for label in partitioning.labels]
    periods_df = create_literal_df(metrics_df.sparkSession, labels, f"{PERIOD} string")
    return periods_df.join(broadcast(metrics_df), PERIOD, "left")


def period_sizes(store: Store, spec: TableSpec) -> DataFrame:
    """Return the row count, file count and size of each declared partition of a stored table."""
    sizes = []
    for label in spec.partitioning.labels:
        folders = store.tables[spec.name].only([label]).folders
        file_count = sum(store.root.count(f"{folder}/*.parquet") for folder in folders)
        sizes.append((label, file_count, sum(map(store.root.size, folders))))
    sizes_df = create_literal_df(
        store.spark, sizes, f"{PERIOD} string, file_count bigint, total_bytes bigint"
    )
    counts_df = store.read(spec.name).groupBy(PERIOD).agg(count("*").alias("row_count"))
    stats_df = (
        fill_missing_periods(counts_df, spec.partitioning)
        .fillna(0)
        .join(sizes_df, PERIOD)
    )
    return stats_df.withColumn("size_text", pretty_size(col("total_bytes")))


def _get_sort_columns(spec: TableSpec) -> list[str]:
    return list(dict.fromkeys(spec.read_by + spec.key))
