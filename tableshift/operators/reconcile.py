"""Reconcile two versions of a table using exact string comparison and null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from tableshift.operators.changes import (
    CHANGE_COLUMN,
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
)
from tableshift.operators.frames import any_column_differs, aggregate_per_column
from tableshift.operators.joins import fits_broadcast
from tableshift.operators.keys import is_primary_key
from tableshift.sources.scratch import stage


def reconcile(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return rows that occur more often on one ``side``, once per extra occurrence.

    Both directions are computed in a single shuffle, in which matching rows cancel out.
    """
    side = when(col("_surplus") > 0, "source").otherwise("copy").alias("side")
    return _replicate_rows(
        _find_count_mismatches(source, copy), "abs(_surplus)"
    ).select(side, *copy.columns)


def reconcile_wide(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Like ``reconcile``, but optimized for wide rows with few differences.

    Rows are first compared by two 64-bit hashes. If the mismatched hashes can be broadcast, only
    their rows are shuffled in full; otherwise all rows are. Both inputs are read twice.
    """
    hash_columns = dict(
        zip(
            ("_first", "_second"), map(expr, _row_hashes_sql(copy.columns)), strict=True
        )
    )
    sides = [
        df.select(*copy.columns).withColumns(hash_columns) for df in (source, copy)
    ]
    mismatched_hashes = stage(
        _find_count_mismatches(*(df.select(*hash_columns) for df in sides)).select(
            *hash_columns
        )
    )
    if fits_broadcast(mismatched_hashes):
        sides = [
            df.join(broadcast(mismatched_hashes), list(hash_columns), "left_semi")
            for df in sides
        ]
    return reconcile(*(df.drop(*hash_columns) for df in sides))


def classify_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in either table, with the type of ``change`` from old to new."""
    value_columns = [name for name in old.columns if name not in key]
    change_type = (
        when(isnull("old._present"), INSERTED)
        .when(isnull("new._present"), DELETED)
        .when(any_column_differs("old", "new", value_columns), UPDATED)
        .otherwise(UNCHANGED)
    )
    return _join_old_and_new(old, new, key, "full").select(
        *key, change_type.alias(CHANGE_COLUMN)
    )


def change_counts() -> list[Column]:
    """Return aggregates that count the rows of ``classify_changes`` by change type."""
    change_types = (INSERTED, UPDATED, DELETED, UNCHANGED)
    return [
        count_if(col(CHANGE_COLUMN) == change_type).alias(change_type)
        for change_type in change_types
    ]


def count_recorded_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row of ``change_counts`` and ``row_count`` from the ``change`` column of ``new``.

    Deletes are the old row count minus updated and unchanged rows, so only that column is read.
    """
    counts = new.agg(*change_counts(), count("*").alias("row_count"))
    retained_count = col(UPDATED) + col(UNCHANGED)
    return counts.withColumn(DELETED, old.groupBy().count().scalar() - retained_count)


def column_drift(source: DataFrame, copy: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count mismatches per non-key column for the keys present in both tables."""

    def build_aggregations(name: str) -> dict[str, str]:
        old, new = f"old.`{name}`", f"new.`{name}`"
        return {
            "pairs": "count(*)",
            "null_in_source": f"count_if({old} IS NULL AND {new} IS NOT NULL)",
            "null_in_copy": f"count_if({old} IS NOT NULL AND {new} IS NULL)",
            "different": f"count_if({old} != {new})",
            "first_id": f"min(if({old} <=> {new}, NULL, `{key[0]}`))",
        }

    aggregations = {
        name: build_aggregations(name) for name in copy.columns if name not in key
    }
    return aggregate_per_column(
        _join_old_and_new(source, copy, key, "inner"), aggregations
    ).drop("ordinal")


def column_loss(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    *,
    suspects: Sequence[str] = (),
) -> DataFrame:
    """Count the values per column that became null (``lost``) or changed (``altered``).

    Columns that ``columns_intact`` reports as unchanged are left out of the join. ``suspects`` are
    columns expected to differ, and are joined without that check. All columns are joined if a key
    is null or duplicated, because such rows match either no row or several.
    """
    unchanged_columns = set()
    if is_primary_key(before, key):
        outcomes = columns_intact(before.drop(*suspects), after, key).collect()
        unchanged_columns = {
            row.column_name for row in outcomes if row.outcome == "same"
        }

    def build_aggregations(name: str) -> dict[str, str]:
        if name in unchanged_columns:
            return {"row_count": "count(*)", "lost": "0L", "altered": "0L"}
        old, new = f"old.`{name}`", f"new.`{name}`"
        return {
            "row_count": "count(*)",
            "lost": f"count_if({old} IS NOT NULL AND {new} IS NULL)",
            "altered": f"count_if({new} IS NOT NULL AND NOT {old} <=> {new})",
        }

    aggregations = {name: build_aggregations(name) for name in before.columns}
    return aggregate_per_column(
        _join_old_and_new(before, after, key, "left"), aggregations
    ).drop("ordinal")


def fingerprints(df: DataFrame, group_key: Column) -> DataFrame:
    """Compute each group's ``rows`` count and a ``fingerprint`` that ignores row and column order.

    The fingerprint aggregates 112 hash bits per row, so only one small row per task and group is
    shuffled. It detects accidental corruption, but not deliberate tampering.
    """
    fingerprint = expr(_fingerprint_sql(df.columns)).alias("fingerprint")
    return df.groupBy(group_key).agg(count("*").alias("rows"), fingerprint)


def columns_intact(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Check for each column of ``before`` whether ``after`` has the same value for every key.

    The ``outcome`` is same, differs or missing. Each side is reduced to one fingerprint per column,
    so no input rows are shuffled.
    """

    def fingerprint_columns(df: DataFrame) -> DataFrame:
        aggregations = {}
        for name in before.columns:
            hashed_columns = [column for column in (*key, name) if column in df.columns]
            fingerprint = (
                _fingerprint_sql(hashed_columns)
                if name in df.columns
                else "string(NULL)"
            )
            aggregations[name] = {"size": "count(*)", "fingerprint": fingerprint}
        return aggregate_per_column(df, aggregations)

    joined = (
        fingerprint_columns(before)
        .alias("old")
        .join(fingerprint_columns(after).alias("new"), "column_name")
    )
    return joined.selectExpr(
        "column_name",
        "old.size AS rows_before",
        "new.size AS rows_after",
        "CASE old.fingerprint = new.fingerprint WHEN true THEN 'same' WHEN false THEN 'differs'"
        " ELSE 'missing' END AS outcome",
    )


def _find_count_mismatches(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with ``_surplus`` as source minus copy count."""
    columns = copy.columns
    signed_rows = source.select(*columns, lit(1).alias("_vote")).union(
        copy.select("*", lit(-1))
    )
    return (
        signed_rows.groupBy(*columns)
        .agg(F.sum("_vote").alias("_surplus"))
        .filter("_surplus != 0")
    )


def _row_hashes_sql(columns: Sequence[str]) -> list[str]:
    # Spark's hash skips nulls, so each value is preceded by a null flag.
    hash_inputs = ", ".join(f"isnull(`{name}`), `{name}`" for name in sorted(columns))
    return [f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)]


def _fingerprint_sql(columns: Sequence[str]) -> str:
    xor_hash, sum_hash = _row_hashes_sql(columns)
    # Pairs of duplicate rows cancel out in the XOR but not in the sums, whose 24-bit terms cannot
    # overflow with fewer than 2**40 rows.
    sums = ", ".join(
        f"sum(shiftright(shiftleft({sum_hash}, {bit_offset}), 40))"
        for bit_offset in (0, 24)
    )
    return f"md5(concat_ws(':', count(*), bit_xor({xor_hash}), {sums}))"


def _join_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    old, new = (df.withColumn("_present", lit(True)) for df in (old, new))
    return old.alias("old").join(new.alias("new"), list(key), how)


def _replicate_rows(
    df: DataFrame, count_sql: str, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row ``count_sql`` times, exploding in chunks to keep array sizes bounded."""
    chunks = df.withColumn(
        "_from", expr(f"explode(sequence(1, {count_sql}, {chunk_size}))")
    )
    copy_index = expr(
        f"explode(sequence(_from, least(_from + {chunk_size - 1}, {count_sql})))"
    )
    return chunks.withColumn("_copy", copy_index).drop("_from", "_copy")
