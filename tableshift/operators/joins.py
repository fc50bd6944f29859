"""Equi-joins that handle data skew in the join key."""

from collections import Counter
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tableshift.operators.keys import is_primary_key
from tableshift.sources.scratch import stage

# A key is hot if it spans several of these quantiles, which is true of any key with at least 1% of
# the rows. Milder skew is left to adaptive query execution (AQE).
KEY_QUANTILES = 256
# Salts hash to random partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16
TILE_ROWS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def stage_for_size_estimate(df: DataFrame) -> DataFrame:
    """Stage a likely small DataFrame to get its actual size, unless it is already broadcastable."""
    return df if fits_broadcast(df) else stage(df)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread: str | None = "id",
    prunable: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension that has at most one row per join key.

    The dimension is broadcast if its size estimate is within the threshold. Otherwise, one pass
    over the join key detects hot keys, including null. Their fact rows are salted by ``spread``, a
    high-cardinality fact column, and only their dimension rows are replicated, in proportion to
    key frequency. With ``spread=None``, nothing is scanned up front and AQE handles the skew. This
    suits views, whose queries may need only a few rows.

    With ``prunable``, a salted join verifies that the dimension key is unique and exposes that to
    the optimizer, which can then eliminate a left join from queries that use only fact columns.

    ``how`` is left, inner, left_semi or left_anti. The fact table's column order is preserved.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        joined = facts.join(broadcast(dimension), join_keys, how)
    elif spread is None:
        joined = facts.join(dimension, join_keys, how)
    else:
        is_unique = prunable and is_primary_key(dimension, join_keys)
        joined = _salted_join(facts, dimension, join_keys, how, spread, is_unique)
    column_order = list(dict.fromkeys(facts.columns + joined.columns))
    return joined if column_order == joined.columns else joined.select(*column_order)


def flag_parent_exists(
    facts: DataFrame, parents: DataFrame, on: str, flag_col: str, *, spread: str = "id"
) -> DataFrame:
    """Add ``flag_col``, which is true if ``on`` matches a parent id. It is false for null keys."""
    parent_ids = parents.select(col("id").alias(on), lit(True).alias(flag_col))
    return join_dimension(facts, parent_ids, on, spread=spread).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def left_join_children(
    parents: DataFrame, children: DataFrame, on: str, *, spread: str | None
) -> DataFrame:
    """Left join parents to their children, handling skew on the child side.

    A plain outer join would send all children of a hot parent to one task, on the side that AQE
    cannot split. Instead, inner join children to parents and union the parents without children.
    """
    matched = join_dimension(children, parents, on, "inner", spread=spread)
    unmatched = parents.join(children.select(on).distinct(), on, "left_anti")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def count_per_dimension(
    dimension: DataFrame, facts: DataFrame, on: str, count_col: str
) -> DataFrame:
    """Add the number of fact rows that reference each dimension row via ``on``, or 0 if none."""
    counts = facts.groupBy(col(on).alias("id")).agg(count("*").alias(count_col))
    return dimension.join(counts, "id", "left").fillna(0, [count_col])


def with_group_size(
    df: DataFrame, key_col: str, size_col: str, *, spread: str = "id"
) -> DataFrame:
    """Add the row count of each row's non-null key. A window would send a hot key to one task."""
    group_sizes = df.groupBy(key_col).agg(count("*").alias(size_col))
    duplicate_keys = stage_for_size_estimate(group_sizes.filter(col(size_col) > 1))
    return join_dimension(df, duplicate_keys, key_col, spread=spread).fillna(
        1, [size_col]
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join on a key that may be skewed on both sides.

    A hot key's rows are split into blocks of about ``tile_rows`` on each side, and each pair of
    blocks gets its own join key. Both inputs are read twice, so stage expensive inputs first.
    """
    all_keys = left.select(on, lit(True).alias("_is_left")).union(
        right.select(on, lit(False))
    )
    block_counts = all_keys.groupBy(on).agg(
        F.ceil(count_if("_is_left") / tile_rows).alias("_left_blocks"),
        F.ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_blocks"),
    )
    hot_keys = stage_for_size_estimate(
        block_counts.filter("_left_blocks > 1 OR _right_blocks > 1")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hashed = df.withColumn("_row", xxhash64(*df.columns))
        return join_dimension(hashed, hot_keys, on, spread="_row").select(
            *df.columns,
            expr(f"pmod(_row, greatest(_{side}_blocks, 1)) AS _{side}"),
            expr(
                f"explode(sequence(0, greatest(_{other_side}_blocks, 1) - 1)) AS _{other_side}"
            ),
        )

    join_keys = [on, "_left", "_right"]
    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), join_keys)
        .drop(*join_keys[1:])
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: list[str],
    how: str,
    spread: str,
    is_unique: bool,
) -> DataFrame:
    num_salts = _salts_per_key(facts, join_keys)
    if num_salts is None:
        if not is_unique:
            return facts.join(dimension, join_keys, how)
        num_salts = lit(1)
    salted = facts.withColumn("_salt", pmod(F.hash(spread), num_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    if is_unique:
        # This drops no rows, but Spark infers key uniqueness only from an aggregate. Partitioning
        # without the salt makes the join keep its own shuffle, which AQE can split.
        replicated = replicated.repartition(*join_keys).dropDuplicates(
            [*join_keys, "_salt"]
        )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _salts_per_key(facts: DataFrame, join_keys: list[str]) -> Column | None:
    """Return an expression for each key's number of salts, or None if there are no hot keys.

    The expression uses hashes, so no key values appear in the query plan. The hashes are truncated
    so that the quantile sketch can store them exactly as doubles.
    """
    dtypes = dict(facts.dtypes)
    typed_keys = ", ".join(f"CAST(`{key}` AS {dtypes[key]})" for key in join_keys)
    key_hash = f"shiftright(xxhash64({typed_keys}), 12)"
    probabilities = ", ".join(
        f"{(i + 0.5) / KEY_QUANTILES}D" for i in range(KEY_QUANTILES)
    )
    quantiles_sql = f"approx_percentile({key_hash}, array({probabilities}))"
    row_count, quantiles = facts.selectExpr("count(*)", quantiles_sql).first()
    quantiles_per_row = ceil(KEY_QUANTILES / max(row_count, 1))
    total_salts = SALTS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_entries = [
        f"{hash_value}L, {ceil(total_salts * quantile_count / KEY_QUANTILES)}"
        for hash_value, quantile_count in Counter(quantiles).items()
        if quantile_count > quantiles_per_row
    ]
    return (
        expr(f"coalesce(map({', '.join(hot_key_entries)})[{key_hash}], 1)")
        if hot_key_entries
        else None
    )
