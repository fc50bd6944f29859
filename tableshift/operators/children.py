"""Normalise a parent table's inline columns into a child table, and denormalise them back."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tableshift.operators.changes import (
    SEQUENCE_COLUMN,
    is_upsert,
    latest_per_key,
    patch_rows,
)
from tableshift.operators.frames import alias_columns
from tableshift.operators.joins import (
    left_join_children,
    join_dimension,
    stage_for_size_estimate,
)

APPLIED_SEQ = "applied_seq"


@dataclass(frozen=True)
class ChildLink:
    """The mapping between a child table and the inline parent columns that it replaces.

    ``parent_key`` is the child's foreign key column, ``primary`` is the column that flags the row
    exposed to legacy readers, and ``columns`` maps each inline column name to its child column name.
    """

    parent_key: str
    primary: str
    columns: Mapping[str, str]


def extract_child(
    parents: DataFrame,
    link: ChildLink,
    condition: Column,
    extra_values: Mapping[str, Column],
) -> DataFrame:
    """Create one primary child, with no id assigned yet, per parent that matches ``condition``."""
    child_to_inline = {child: inline for inline, child in link.columns.items()}
    columns = {
        link.parent_key: "id",
        **child_to_inline,
        link.primary: lit(True),
        **extra_values,
    }
    return parents.filter(condition).select(*alias_columns(columns))


def flatten_primary(
    parents: DataFrame, children: DataFrame, link: ChildLink
) -> DataFrame:
    """Join each primary child's values to its parent inline, replacing nulls with empty strings."""
    base_df = parents.drop(*link.columns)
    joined_df = left_join_children(
        base_df, _primary_children(children, link), "id", spread=None
    )
    return joined_df.drop("child_id").fillna("", list(link.columns))


def select_primary_child(children: DataFrame, link: ChildLink) -> DataFrame:
    """Select the primary child with the highest ``child_id`` per parent ``id``.

    Its values are returned under the inline column names.
    """
    return latest_per_key(_primary_children(children, link), "id", order="child_id")


def restore_inline(
    parents: DataFrame, children: DataFrame, link: ChildLink
) -> DataFrame:
    """Restore the inline columns from the highest-id primary child, or null if there is none."""
    return parents.join(select_primary_child(children, link), "id", "left").drop(
        "child_id"
    )


def primary_faults(children: DataFrame, link: ChildLink) -> DataFrame:
    """Return the parent keys whose children do not include exactly one primary."""
    counts_df = children.groupBy(link.parent_key).agg(
        count("*").alias("child_count"),
        count_if(link.primary).alias("primary_count"),
        F.max(when(col(link.primary), col("id"))).alias("winning_id"),
    )
    return counts_df.filter("primary_count != 1").select(
        link.parent_key,
        "child_count",
        "primary_count",
        primary_violation_type(),
        "winning_id",
    )


def primary_violation_type() -> Column:
    """Return the ``problem`` label for a parent whose ``primary_count`` is not 1."""
    return expr("if(primary_count = 0, 'no_primary', 'several_primaries') AS problem")


def enforce_single_primary(children: DataFrame, link: ChildLink) -> DataFrame:
    """Flag exactly one primary child per parent: the highest primary id, or else the highest id."""
    primary_id = coalesce(F.max(when(col(link.primary), col("id"))), F.max("id"))
    counts_df = children.groupBy(link.parent_key).agg(
        count_if(link.primary).alias("_primaries"), primary_id.alias("_chosen")
    )
    joined_df = join_dimension(
        children,
        stage_for_size_estimate(counts_df.filter("_primaries != 1")),
        link.parent_key,
    )
    is_primary = coalesce(col("id") == col("_chosen"), link.primary)
    return joined_df.withColumn(link.primary, is_primary).select(*children.columns)


def find_unmatched_parents(
    parents: DataFrame, children: DataFrame, link: ChildLink
) -> DataFrame:
    """Return parents that have inline values but no child with exactly matching values."""
    populated_df = _with_values_struct(
        parents.filter(coalesce(*link.columns).isNotNull()), link.columns
    )
    child_values_df = _with_values_struct(children, link.columns.values()).select(
        link.parent_key, "_values"
    )
    unmatched_df = populated_df.join(
        child_values_df.toDF("id", "_values").distinct(), ["id", "_values"], "left_anti"
    )
    return unmatched_df.drop("_values")


def find_unmatched_children(
    parents: DataFrame, children: DataFrame, link: ChildLink
) -> DataFrame:
    """Return children that are orphaned or whose values differ from the parent's inline values."""
    join_keys = [link.parent_key, "_values"]
    parent_values_df = (
        _with_values_struct(parents, link.columns)
        .select("id", "_values")
        .toDF(*join_keys)
    )
    child_values_df = _with_values_struct(children, link.columns.values())
    return join_dimension(
        child_values_df, parent_values_df, join_keys, "left_anti"
    ).drop("_values")


def select_primary_upserts(changes: DataFrame, link: ChildLink) -> DataFrame:
    """Select primary child upserts as parent ``id``, inline values and sequence number."""
    upserts_df = changes.filter(is_upsert() & col(link.primary))
    return upserts_df.select(
        *alias_columns({"id": link.parent_key, **link.columns}), SEQUENCE_COLUMN
    )


def sync_child_to_parent(
    parents: DataFrame,
    changes: DataFrame,
    link: ChildLink,
    extra_values: Mapping[str, Column],
) -> DataFrame:
    """Apply each parent's latest primary child upsert to its inline columns.

    Deletes and demotions do not revert earlier values, and upserts for unknown parents are ignored.
    The added ``applied_seq`` column is the upsert's sequence number, or null if there was none.
    """
    latest_upserts_df = latest_per_key(select_primary_upserts(changes, link), "id")
    unsynced_df = parents.withColumn(APPLIED_SEQ, lit(None).cast("bigint"))
    return patch_rows(
        unsynced_df,
        latest_upserts_df.withColumnRenamed(SEQUENCE_COLUMN, APPLIED_SEQ),
        "id",
        extra_values,
    )


def _primary_children(children: DataFrame, link: ChildLink) -> DataFrame:
    columns = {"id": link.parent_key, "child_id": "id", **link.columns}
    return children.filter(col(link.primary)).select(*alias_columns(columns))


def _with_values_struct(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add the columns as a single ``_values`` struct for use as a null-safe join key."""
    fields = {f"part_{i}": name for i, name in enumerate(columns)}
    return df.withColumn("_values", struct(*alias_columns(fields)))
