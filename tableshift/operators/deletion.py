"""Delete parent rows while preserving referential integrity."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tableshift.operators.frames import union_all
from tableshift.operators.joins import count_per_dimension, join_dimension
from tableshift.sources.scratch import stage


class DeletionResult(NamedTuple):
    """The outcome for each requested id, and the remaining parent and child rows."""

    outcomes: DataFrame
    parents: DataFrame
    children: DataFrame


def cascade_delete(
    requested_ids: DataFrame,
    parents: DataFrame,
    children: DataFrame,
    restricting_tables: Sequence[DataFrame],
    foreign_key: str,
) -> DeletionResult:
    """Delete the requested parents and their children, unless a restricting table references them.

    ``foreign_key`` is the column that references the parent in the other tables. A blocked
    deletion does not affect the others.
    """
    blocking_refs = union_all(table.select(foreign_key) for table in restricting_tables)
    blocking_counts = count_per_dimension(
        requested_ids.select("id"), blocking_refs, foreign_key, "blocking_rows"
    )
    reference_counts = count_per_dimension(
        blocking_counts, children, foreign_key, "children"
    )
    is_deletable = col("blocking_rows") == 0
    outcomes = stage(
        reference_counts.select(
            "id",
            when(is_deletable, "deleted").otherwise("refused").alias("outcome"),
            "blocking_rows",
            when(is_deletable, col("children")).otherwise(0).alias("children_deleted"),
        )
    )
    deleted_ids = outcomes.filter(is_deletable).select("id")
    return DeletionResult(
        outcomes,
        parents.join(deleted_ids, "id", "left_anti"),
        join_dimension(
            children, deleted_ids.toDF(foreign_key), foreign_key, "left_anti"
        ),
    )


def remap_foreign_keys(
    children: DataFrame, foreign_key: str, removed: DataFrame
) -> DataFrame:
    """Replace references to each removed ``id`` with its ``survivor_id``; others are unchanged."""
    joined = join_dimension(
        children, removed.withColumnRenamed("id", foreign_key), foreign_key
    )
    return joined.withColumn(foreign_key, coalesce("survivor_id", foreign_key)).drop(
        "survivor_id"
    )


def find_referenced_ids(
    children: DataFrame, foreign_key: str, removed: DataFrame
) -> DataFrame:
    """Return the removed ids that are still referenced by a child row."""
    return (
        children.select(col(foreign_key).alias("id"))
        .distinct()
        .join(removed.select("id"), "id")
    )
