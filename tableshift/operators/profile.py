"""Column profiling with exact statistics or mergeable sketches."""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, inline, posexplode

from tableshift.operators.frames import aggregate_per_column, union_with_label
from tableshift.session import get_target_parallelism

# 2**14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14
# Error is at most 1 in this many rows for quantiles, and about 3 for frequent-item counts.
_SKETCH_ACCURACY = 3000


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its position, non-null count and table row count."""

    def count_column_values(df: DataFrame) -> DataFrame:
        aggregations = {
            name: {"non_null_rows": f"count(`{name}`)", "row_count": "count(*)"}
            for name in df.columns
        }
        return aggregate_per_column(df, aggregations)

    return union_with_label(
        {name: count_column_values(df) for name, df in tables.items()}
    )


def profile_columns(
    df: DataFrame, sensitive_columns: Collection[str] = ()
) -> DataFrame:
    """Compute exact null and distinct counts per column, plus min and max unless sensitive."""

    def build_aggregations(name: str, data_type: str) -> dict[str, str]:
        aggregations = {
            "data_type": repr(data_type),
            "null_count": f"count_if(`{name}` IS NULL)",
        }
        for agg_func in ("min", "max"):
            value_sql = "NULL" if name in sensitive_columns else f"{agg_func}(`{name}`)"
            aggregations[f"{agg_func}_value"] = _to_string_sql(value_sql, data_type)
        return aggregations

    summaries = aggregate_per_column(
        df, {name: build_aggregations(name, data_type) for name, data_type in df.dtypes}
    )
    distinct_counts = broadcast(_distinct_counts(df))
    profile = summaries.join(distinct_counts, "ordinal", "left").fillna(
        0, ["distinct_count"]
    )
    return profile.select(
        *summaries.columns[:-2], "distinct_count", "min_value", "max_value"
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for all columns in one pass."""

    def build_aggregations(name: str) -> dict[str, str]:
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        hashed = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_HLL_BITS}))"
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count(`{name}`)",
            "distinct_estimate": f"least({estimate}, count(`{name}`))",
        }

    aggregations = {name: build_aggregations(name) for name in df.columns}
    return aggregate_per_column(_limit_sketch_partitions(df), aggregations).drop(
        "ordinal"
    )


def estimate_bounds(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Estimate the bounds that split a column into equal-sized ranges, by 1-based ``position``."""
    quantiles = ", ".join(f"{position / ranges}D" for position in range(1, ranges))
    aggregated = _limit_sketch_partitions(df).selectExpr(
        f"percentile_approx(`{column}`, array({quantiles}), {_SKETCH_ACCURACY}) AS bounds",
        "count(*) AS row_count",
    )
    bounds = aggregated.select(
        posexplode("bounds").alias("position", "upper_bound"), "row_count"
    )
    return bounds.withColumn("position", col("position") + 1)


def estimate_common_values(
    df: DataFrame, columns: Sequence[str], min_frequency: float
) -> DataFrame:
    """Return all values in at least ``min_frequency`` of the rows, and none below half of that."""
    cutoff = 0.75 * min_frequency
    top_k = math.ceil(1 / cutoff)
    max_items_tracked = max(_SKETCH_ACCURACY, 20 * top_k)
    aggregations = {
        name: {
            "top": f"approx_top_k(CAST(`{name}` AS string), {top_k}, {max_items_tracked})",
            "row_count": "count(*)",
        }
        for name in columns
    }
    top_values = aggregate_per_column(
        _limit_sketch_partitions(df), aggregations
    ).select(
        "column_name",
        inline("top").alias("common_value", "count_estimate"),
        "row_count",
    )
    return top_values.filter(col("count_estimate") >= col("row_count") * cutoff)


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core to bound the number of sketches to merge."""
    return df.coalesce(4 * get_target_parallelism(df.sparkSession))


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Count distinct values per column position with a single shuffle of (position, value)."""
    values_sql = ", ".join(
        f"CAST(CAST(`{name}` AS string) AS binary)" for name in df.columns
    )
    unpivoted = df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
    distinct_values = unpivoted.filter("value IS NOT NULL").distinct()
    ordinal = (col("position") + 1).alias("ordinal")
    return distinct_values.groupBy(ordinal).agg(count("*").alias("distinct_count"))


def _to_string_sql(value_sql: str, data_type: str) -> str:
    string_sql = f"CAST({value_sql} AS string)"
    if data_type == "timestamp_ntz":
        # Avoid date_format, which would convert through the session time zone.
        return f"rpad(if(contains({string_sql}, '.'), {string_sql}, {string_sql} || '.'), 26, '0')"
    return f"hex({value_sql})" if data_type == "binary" else string_sql
