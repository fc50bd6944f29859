"""Apply change data capture (CDC) feeds, keeping the change with the highest sequence number.

Each change record has a ``change_seq``, an ``op`` and the full row. Out-of-order and duplicate
deliveries are safe because precedence depends only on the sequence number.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct, when

from tableshift.operators.frames import update_where

SEQUENCE_COLUMN = "change_seq"
CHANGE_COLUMN = "change"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def is_upsert() -> Column:
    """Return whether a change is an upsert, i.e. any operation other than a delete."""
    return col("op") != "DELETE"


def latest_per_key(df: DataFrame, key: str, order: str = SEQUENCE_COLUMN) -> DataFrame:
    """Return the row with the highest ``order`` per key. Map-side aggregation handles hot keys."""
    value_cols = [name for name in df.columns if name != key]
    latest_df = df.groupBy(key).agg(max_by(struct(*value_cols), order).alias("_latest"))
    return latest_df.select(key, "_latest.*")


def merge_changes(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Merge a feed of inserts, updates and deletes into the table. The merge is idempotent.

    All rows for a changed key are removed, then replaced by its latest change if that is an upsert.
    """
    latest_changes_df = latest_per_key(
        changes.select(SEQUENCE_COLUMN, "op", *table.columns), key
    )
    unchanged_df = table.join(latest_changes_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(
        latest_changes_df.filter(is_upsert()).select(*table.columns)
    )


def merge_and_classify(
    table: DataFrame, changes: DataFrame, key: str = "id"
) -> DataFrame:
    """Merge like ``merge_changes`` and add each resulting row's ``change`` type.

    The table must have unique keys. It is scanned once in full, and its keys are scanned again to
    find inserts.
    """
    row = struct(*table.columns)
    latest_changes_df = latest_per_key(
        changes.select(SEQUENCE_COLUMN, "op", key, row.alias("_new")), key
    )
    existing_df = table.select(key, row.alias("_old")).join(
        latest_changes_df, key, "left"
    )
    new_keys_df = latest_changes_df.join(table.select(key), key, "left_anti")
    combined_df = existing_df.unionByName(new_keys_df, allowMissingColumns=True).filter(
        isnull("_new") | is_upsert()
    )
    merged_df = combined_df.withColumn("_new", coalesce("_new", "_old"))
    return merged_df.select("_new.*", classify_change(col("_old"), col("_new")))


def classify_change(old: Column, new: Column) -> Column:
    """Return the ``change`` type between two row structs. ``old`` is null for an inserted row."""
    change_type = (
        when(old.isNull(), INSERTED)
        .when(old.eqNullSafe(new), UNCHANGED)
        .otherwise(UPDATED)
    )
    return change_type.alias(CHANGE_COLUMN)


def patch_rows(
    table: DataFrame, patches: DataFrame, key: str, extra_values: Mapping[str, Column]
) -> DataFrame:
    """Overwrite matching rows with the column values in ``patches``, including nulls.

    ``patches`` must have one row per key. ``extra_values`` are also set on every patched row.
    """
    patch_cols = [name for name in patches.columns if name != key]
    joined_df = table.join(
        patches.select(key, struct(*patch_cols).alias("_patch")), key, "left"
    )
    patch_values = {name: col(f"_patch.`{name}`") for name in patch_cols}
    return update_where(
        joined_df, col("_patch").isNotNull(), {**patch_values, **extra_values}
    ).drop("_patch")


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per id, as a full-row merge if ``op`` is present or else a patch."""
    if "op" in changes.columns:
        return merge_changes(table, changes)
    return patch_rows(
        table, latest_per_key(changes, "id").drop(SEQUENCE_COLUMN), "id", {}
    )
