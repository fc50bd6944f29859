"""Helpers for reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when, xxhash64

from tableshift.session import get_target_parallelism
from tableshift.sources.spec import Field


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Build aliased columns from a mapping of alias to source column or expression."""
    return [
        (col(source) if isinstance(source, str) else source).alias(name)
        for name, source in columns.items()
    ]


def repartition_across_cores(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work. The key must not be skewed.

    Spark sizes partitions by bytes, so short strings that are costly to process get too few tasks.
    """
    # Use the key's hash, or Spark would skip this repartition after a shuffle on the key itself.
    return df.repartition(get_target_parallelism(df.sparkSession), xxhash64(*key_cols))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only where it is selected.

    Predicate pushdown inlines an ordinary column's expression into each filter, but Spark does
    not push a filter below the generator that produces the column.
    """
    return explode(array(expr))


def add_missing_columns(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a typed null column for each field that is missing from the DataFrame."""
    missing_fields = [field for field in fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.type) for field in missing_fields}
    )


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply the updates, including nulls, where the condition is true; other rows are unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def promote_column(df: DataFrame, new_col: str, old_col: str) -> DataFrame:
    """Drop the old column and rename the new column to replace it."""
    return df.drop(old_col).withColumnRenamed(new_col, old_col)


def prefer_new_column(df: DataFrame, new_col: str, old_col: str) -> DataFrame:
    """Coalesce the new and old columns under the old name, preferring the new value."""
    return df.withColumn(old_col, coalesce(new_col, old_col)).drop(new_col)


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Aggregate multiple columns in a single pass, returning one row per column.

    ``metrics`` maps each column name to the same set of named SQL aggregates. The result has
    ``column_name``, ``ordinal`` (its 1-based position in ``metrics``) and those aggregates.
    """
    struct_exprs = []
    for ordinal, (column, aggregates) in enumerate(metrics.items(), start=1):
        aggregates_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in aggregates.items()
        )
        struct_exprs.append(
            f"struct({column!r} AS column_name, {ordinal} AS ordinal, {aggregates_sql})"
        )
    aggregated = df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries")
    return aggregated.selectExpr("inline(entries)")


def any_column_differs(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return whether two aliases or structs differ in any given column, using null-safe equality."""
    all_equal = " AND ".join(
        f"{left}.`{name}` <=> {right}.`{name}`" for name in columns
    )
    return F.expr(f"NOT ({all_equal or 'true'})")
