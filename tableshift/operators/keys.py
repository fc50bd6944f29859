"""Key utilities, including sequential numbering without moving a table to a single partition."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tableshift.sources.scratch import checkpoint

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33
_COVERING_RANGES = 32


def max_key(key_col: str = "id") -> Column:
    """Return the aggregate that new keys continue from: the maximum key, or 0 with no rows."""
    return coalesce(F.max(key_col), lit(0))


def get_high_water_mark(df: DataFrame, key_col: str = "id") -> int:
    """Return the table's maximum key, or 0 if it is empty."""
    return df.agg(max_key(key_col)).first()[0]


def is_primary_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Return whether the columns are non-null and uniquely identify each row."""
    is_violation = reduce(or_, map(isnull, key_cols), col("_rows") > 1)
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("_rows"))
        .filter(is_violation)
        .count()
        == 0
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter to the ids in a small, materialized DataFrame, using a few covering range predicates.

    If the table's files are sorted by id, files outside those ranges are skipped.
    """
    min_id, max_id = ids_df.agg(F.min("id"), F.max("id")).first()
    bucket_width = ((max_id or 0) - (min_id or 0)) // _COVERING_RANGES + 1
    id_ranges = (
        ids_df.groupBy(expr(f"id DIV {bucket_width}"))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    in_range = reduce(
        or_, (col("id").between(low, high) for _, low, high in id_ranges), lit(False)
    )
    return df.filter(in_range).join(ids_df, "id", "left_semi")


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key_col: str = "id",
    *,
    after: int = 0,
) -> DataFrame:
    """Assign consecutive keys starting at ``after + 1``. The ordering must have no ties.

    Rows are range-partitioned, sorted and checkpointed, which fixes the partition boundaries. Each
    key is then the row's position in its partition plus the sizes of all preceding partitions.
    Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_slot, {_POSITION_BITS}) AS INT)"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_id)).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=after + 1)
    )
    surrogate_key = expr(
        f"array({offsets})[{partition_id}] + (_slot & {2**_POSITION_BITS - 1})"
    )
    return indexed_df.select(surrogate_key.alias(key_col), *df.columns)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``ordinal``; only these go to a single partition."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("ordinal"), "*"
    )
