"""Merge-on-read tables, whose write cost scales with batch size rather than table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tableshift.operators.changes import SEQUENCE_COLUMN, is_upsert, latest_per_key
from tableshift.operators.frames import union_all
from tableshift.operators.joins import join_dimension
from tableshift.session import run_concurrently
from tableshift.sources.layout import (
    PERIOD,
    assign_range_partition,
    cluster_by_range,
    overwrite_periods,
)
from tableshift.sources.spec import TableSpec
from tableshift.sources.store import Store, pending_table_name

# Rewrite a table once its pending changes reach this fraction of its size.
WAITING_SHARE = 0.25


class MergeOnReadTable:
    """A stored table in which the change with the highest sequence number wins for each id.

    Rewriting a large table for every small batch would be too expensive. Changes are instead
    appended to a pending table, where every reader of the store sees them immediately, until enough
    have accumulated to justify a rewrite. The highest applied sequence number is tracked per id,
    including deleted ids, so a late or duplicate change can never overwrite a newer one.

    Changes use the format of ``apply_changes``. With ``by_id``, rewrites keep files sorted by id.
    """

    def __init__(self, store: Store, name: str, *, by_id: bool = False):
        self._store = store
        self._name = name
        self._by_id = by_id
        self._waiting = pending_table_name(name)
        self._applied = f"{name}_applied"

    def last_changes(self) -> DataFrame:
        """Return the highest accepted sequence number for each ``id``."""
        return (
            self._taken()
            .groupBy("id")
            .agg(F.max(SEQUENCE_COLUMN).alias(SEQUENCE_COLUMN))
        )

    def take(self, changes: DataFrame) -> DataFrame:
        """Apply a batch that may be unordered or contain duplicates; return the accepted changes."""
        store = self._store
        if self._waiting in store:
            if store.size(self._waiting) >= WAITING_SHARE * store.size(self._name):
                self._fold()
        is_stale = expr(
            f"new.id = old.id AND new.{SEQUENCE_COLUMN} <= old.{SEQUENCE_COLUMN}"
        )
        latest = latest_per_key(changes, "id").alias("new")
        accepted = latest.join(self._taken().alias("old"), is_stale, "left_anti")
        return store.write(self._waiting, accepted, append=True)

    def _taken(self) -> DataFrame:
        empty_df = self._store.spark.range(0).withColumn(SEQUENCE_COLUMN, col("id"))
        accepted_dfs = self._store.read_existing(self._waiting, self._applied) or [
            empty_df
        ]
        return union_all(
            changes.select("id", SEQUENCE_COLUMN) for changes in accepted_dfs
        )

    def _fold(self) -> None:
        current = self._store.read(self._name)
        pending = self._store.read(self._waiting)
        max_seq_by_id = self.last_changes()
        del self._store.tables[self._waiting]
        run_concurrently(
            self._store.spark,
            lambda: self._rewrite(current, pending),
            lambda: self._store.write(self._applied, max_seq_by_id),
        )

    def _rewrite(self, current: DataFrame, changes: DataFrame) -> None:
        self._store.write(
            self._name, cluster_by_range(current, ["id"]) if self._by_id else current
        )


class PartitionedMergeOnReadTable(MergeOnReadTable):
    """A merge-on-read table partitioned by period that rewrites only the affected partitions."""

    def __init__(self, store: Store, spec: TableSpec):
        super().__init__(store, spec.name)
        self._spec = spec

    def take(self, changes: DataFrame) -> DataFrame:
        """Apply a batch of deletes and full-row upserts. Upserts must be in a partition range."""
        return super().take(assign_range_partition(changes, self._spec.partitioning))

    def _rewrite(self, current: DataFrame, changes: DataFrame) -> None:
        stored = self._store.read(self._name)
        ids = changes.select("id").distinct()
        # The same id may be stored under any number of dates.
        old_rows = join_dimension(
            stored, ids, "id", "left_semi", spread=self._spec.partitioning.column
        )
        affected = (
            old_rows.select(PERIOD)
            .union(changes.filter(is_upsert()).select(PERIOD))
            .distinct()
        )
        periods = [row[PERIOD] for row in affected.collect()]
        overwrite_periods(self._store, self._spec, current, periods)
