"""Data quality checks for declared constraints: report violations or validate rows before a load."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tableshift.functions.text import stored_length
from tableshift.operators.frames import aggregate_per_column
from tableshift.operators.joins import (
    flag_parent_exists,
    join_dimension,
    stage_for_size_estimate,
)
from tableshift.sources.layout import REASON
from tableshift.sources.spec import Field


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; the result is false if there are none."""
    return reduce(or_, conditions, lit(False))


def has_missing_required(fields: Iterable[Field]) -> Column:
    """Return whether any required column in the row is null."""
    return any_of(isnull(field.name) for field in fields if field.required)


def exceeds_max_length(field: Field) -> Column:
    """Return whether the column's value exceeds its declared maximum length."""
    return stored_length(field.name) > field.max_length


def bad_code(field: Field) -> Column:
    """Return whether the column's value is outside its code list, or null if the value is null."""
    return ~col(field.name).isin(*field.codes)


def check_not_null(rows: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Return one row per required column with its null count and lowest violating id."""
    metrics = {
        field.name: {
            "violations": f"count_if(`{field.name}` IS NULL)",
            "first_id": f"min(if(`{field.name}` IS NULL, id, NULL))",
        }
        for field in fields
        if field.required
    }
    return (
        aggregate_per_column(rows, metrics)
        .drop("ordinal")
        .withColumn("passed", expr("violations = 0"))
    )


def missing_values(rows: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """List the violations counted by ``check_not_null``, one row per required column and id."""
    findings = [
        when(isnull(field.name), _finding_struct(field))
        for field in fields
        if field.required
    ]
    return _explode_findings(rows, findings).select("column_name", "id")


def check_domain(rows: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Return one row per column and distinct value outside its code list. Nulls are allowed."""
    findings = [
        when(
            bad_code(field), _finding_struct(field, col(field.name).alias("bad_value"))
        )
        for field in fields
        if field.codes
    ]
    return _summarize_violations(
        _explode_findings(rows, findings), "column_name", "bad_value"
    )


def check_type_bounds(rows: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Return one row per string value that exceeds its column's maximum length."""
    findings = []
    for field in fields:
        if field.max_length:
            length = stored_length(field.name).alias("actual_length")
            limit = lit(field.max_length).alias("max_length")
            findings.append(
                when(exceeds_max_length(field), _finding_struct(field, length, limit))
            )
    violations = _explode_findings(rows, findings)
    return violations.select("column_name", "id", "actual_length", "max_length")


def check_unique(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key, omitting the key value. Null keys are ignored."""
    groups = rows.dropna(subset=list(key_cols)).groupBy(*key_cols)
    key_counts = groups.agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("row_count"),
    )
    return key_counts.filter("row_count > 1").drop(*key_cols)


def check_primary_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one summary row counting all rows, rows with a null key column, and duplicates."""
    has_null_key = any_of(isnull(name) for name in key_cols).alias("incomplete")
    key_counts = rows.groupBy(*key_cols).count().select(has_null_key, "count")
    totals = key_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE incomplete), 0) AS null_keys",
        "coalesce(sum(count - 1) FILTER (WHERE NOT incomplete), 0) AS surplus_rows",
    )
    return totals.withColumn("passed", expr("null_keys + surplus_rows = 0"))


def check_foreign_key(
    children: DataFrame, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Return one row per foreign key value that has no matching parent. Nulls are allowed.

    Children are aggregated by foreign key before the join, so a hot key contributes only one row.
    """
    references = children.select("id", col(foreign_key).alias("missing_id"))
    reference_counts = _summarize_violations(
        references.filter("missing_id IS NOT NULL"), "missing_id"
    )
    return reference_counts.join(
        parents.select(col("id").alias("missing_id")), "missing_id", "left_anti"
    )


def check_foreign_keys(
    children: DataFrame, fields: Iterable[Field], tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run ``check_foreign_key`` for each field that declares a parent, looked up in ``tables``."""
    return {
        field.name: check_foreign_key(children, tables[field.parent], field.name)
        for field in fields
        if field.parent
    }


def flag_rejections(rows: DataFrame, **faults: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching condition, keeping any existing reason."""
    existing_reason = [col(REASON)] if REASON in rows.columns else []
    reasons = [when(condition, name) for name, condition in faults.items()]
    return rows.withColumn(REASON, coalesce(*existing_reason, *reasons))


def validate_values(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Flag rows with missing required values, strings that are too long, or invalid codes."""
    return flag_rejections(
        rows,
        missing_value=has_missing_required(fields),
        too_long=any_of(
            exceeds_max_length(field) for field in fields if field.max_length
        ),
        bad_code=any_of(bad_code(field) for field in fields if field.codes),
    )


def validate_foreign_keys(
    rows: DataFrame,
    fields: Iterable[Field],
    parents: Mapping[str, DataFrame],
    row_key: str,
) -> DataFrame:
    """Flag rows whose foreign key has no matching parent, or is required but null."""
    for field in fields:
        if field.parent:
            flagged = flag_parent_exists(
                rows, parents[field.parent], field.name, "_known", spread=row_key
            )
            needs_parent = lit(field.required) | isnotnull(field.name)
            rows = flag_rejections(
                flagged, no_parent=needs_parent & ~col("_known")
            ).drop("_known")
    return rows


def validate_uniqueness(
    rows: DataFrame,
    fields: Iterable[Field],
    row_key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Flag rows that duplicate a unique value in ``existing`` or a valid row of lower ``row_key``.

    Run this after the other validations, because rejected rows must not count toward duplicates.
    """
    for name in (field.name for field in fields if field.unique):
        values = rows.filter(isnull(REASON)).select(name, row_key)
        if existing is not None:
            values = values.unionByName(existing.select(name), allowMissingColumns=True)
        value_counts = values.groupBy(name).agg(
            count("*").alias("_claims"),
            count(row_key).alias("_new_claims"),
            F.min(row_key).alias("_first"),
        )
        duplicates = stage_for_size_estimate(
            value_counts.filter("_claims > 1 AND _new_claims > 0")
        )
        is_duplicate = expr(f"_claims > _new_claims OR `{row_key}` > _first")
        joined = join_dimension(rows, duplicates, name, spread=row_key)
        rows = flag_rejections(joined, **{f"duplicate_{name}": is_duplicate}).select(
            *rows.columns
        )
    return rows


def _finding_struct(field: Field, *details: Column) -> Column:
    return struct(lit(field.name).alias("column_name"), *details)


def _explode_findings(rows: DataFrame, findings: list[Column]) -> DataFrame:
    return rows.select("id", inline(array(*findings))).filter("column_name IS NOT NULL")


def _summarize_violations(violations: DataFrame, *group_cols: str) -> DataFrame:
    return violations.groupBy(*group_cols).agg(
        count("*").alias("violations"), F.min("id").alias("first_id")
    )
