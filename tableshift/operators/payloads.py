"""Strict parsing of JSON payloads against a declared schema.

``from_json`` cannot distinguish an omitted field from a null one, and it coerces numbers to
strings. The variant type preserves both distinctions, so defaults apply only to omitted fields.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tableshift.functions.times import timestamp_literal
from tableshift.operators.constraints import any_of, flag_rejections
from tableshift.operators.frames import evaluate_once
from tableshift.sources.spec import Default, Field

# Expected JSON type for each column type; all other types are encoded as JSON strings.
_JSON_TYPES = {"boolean": "BOOLEAN", "int": "BIGINT", "bigint": "BIGINT"}

# Required formats for types that are encoded as JSON strings.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMAT_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "decimal": "-?[0-9]+([.][0-9]+)?",
}


def parse_payloads(
    df: DataFrame, payload_col: str, fields: Sequence[Field], run_time: datetime
) -> DataFrame:
    """Parse the payload into typed columns, adding a rejection ``reason`` where parsing fails.

    A payload is ``malformed`` unless it is exactly one JSON object. A ``bad_value`` has the wrong
    format or cannot be cast to its type. Omitted fields get their default, explicit nulls stay
    null, unknown fields are ignored, and the last value is used for duplicate keys.
    """
    parsed_json = coalesce(
        _parse_json_strict(payload_col), _parse_known_fields(payload_col, fields)
    )
    parsed_df = df.withColumn("_parsed", evaluate_once(parsed_json))
    extracted_df = parsed_df.withColumns(
        {
            "_json": _parse_json_fields(payload_col, fields, "variant"),
            "_text": _parse_json_fields(payload_col, fields, "string"),
        }
    )
    typed_df = extracted_df.withColumns(
        {field.name: _value_or_default(field, run_time) for field in fields}
    )
    has_bad_value = any_of(
        expr(f"`{field.name}` IS NULL AND _text.`{field.name}` IS NOT NULL")
        for field in fields
    )
    flagged_df = flag_rejections(
        typed_df, malformed=isnull("_json"), bad_value=has_bad_value
    )
    return flagged_df.drop("_parsed", "_json", "_text")


def default_value(field: Field, run_time: datetime) -> Column:
    """Return the value to use when a new row omits the field."""
    if field.default is Default.RUN_TIME:
        return timestamp_literal(run_time)
    return lit(field.default).cast(field.type)


def apply_defaults(
    df: DataFrame, fields: Sequence[Field], run_time: datetime
) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    missing_fields = [field for field in fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: default_value(field, run_time) for field in missing_fields}
    )


def _parse_json_strict(payload_col: str) -> Column:
    """Parse ``[payload, checksum]`` to detect trailing content, which the parser would ignore."""
    return expr(
        f"try_parse_json(concat('[', `{payload_col}`, ',', xxhash64(`{payload_col}`), ']'))"
    )


def _parse_known_fields(payload_col: str, fields: Sequence[Field]) -> Column:
    """Parse like ``_parse_json_strict``, but allow duplicate keys, which a variant cannot store."""
    checksum = xxhash64(payload_col).cast("string")
    fields_ddl = ", ".join(f"`{field.name}`: variant" for field in fields)
    envelope = from_json(
        concat(lit("["), payload_col, lit(',{"_seal":"'), checksum, lit('"}]')),
        f"array<struct<{fields_ddl}, _seal: string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    reserialized = concat(
        lit("["), to_json(get(envelope, 0)), lit(","), checksum, lit("]")
    )
    return when(get(envelope, 1)["_seal"] == checksum, try_parse_json(reserialized))


def _parse_json_fields(
    payload_col: str, fields: Sequence[Field], data_type: str
) -> Column:
    """Return a struct of the fields as ``data_type``, or null unless the payload is one object."""
    checksum_matches = try_variant_get("_parsed", "$[1]", "bigint") == xxhash64(
        payload_col
    )
    fields_ddl = ", ".join(f"`{field.name}`: {data_type}" for field in fields)
    return when(
        checksum_matches, try_variant_get("_parsed", "$[0]", f"struct<{fields_ddl}>")
    )


def _value_or_default(field: Field, run_time: datetime) -> Column:
    base_type = field.type.partition("(")[0]
    variant_col = f"_json.`{field.name}`"
    text_col = f"_text.`{field.name}`"
    format_check = (
        f"schema_of_variant({variant_col}) = '{_JSON_TYPES.get(base_type, 'STRING')}'"
    )
    if base_type in _FORMAT_PATTERNS:
        format_check += rf" AND {text_col} RLIKE r'\A{_FORMAT_PATTERNS[base_type]}\z'"
    parsed_value = expr(
        f"CASE WHEN {format_check} THEN try_cast({text_col} AS {field.type}) END"
    )
    if field.default is None:
        return parsed_value
    return when(isnull(variant_col), default_value(field, run_time)).otherwise(
        parsed_value
    )
