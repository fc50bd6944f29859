"""Apply host and path allowlists and blocklists to URLs without a join."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from tableshift.llm.bloom import build_cascade
from tableshift.llm.constants import constant_array

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return _lower_ascii(coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")))


def extract_path(url: Column | str) -> Column:
    """Extract the text between the host and ``?`` or ``#``, or an empty string if there is none."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each row's ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; a null or empty path matches any path.
    Ties on rule length go to the longer host, and a rule listed with both verdicts blocks. Rules
    without a host or verdict are ignored. If no rule matches, e.g. for a null URL or one without
    ``://``, the verdict is ``default``. Duplicate rows are preserved, URLs may be any length, and
    either table may be empty.

    A URL's lookup keys are its host and path, truncated to each (label count, path length) pair
    found in the rules. One Bloom filter cascade over all keys of ``pages`` identifies the keys that
    are rules, and a second identifies the rules that block. ``pages`` is scanned but not
    materialised, so it must not change until the result has been read.
    """
    rules = _prepare_rules(rules)
    rule_shapes = (
        rules.select(size(split("host", r"\.")), F.length("path")).distinct().collect()
    )
    label_counts, path_lengths = (
        constant_array([shape[i] for shape in rule_shapes]) for i in (0, 1)
    )
    parsed_df = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    lookup_keys = zip_with(label_counts, path_lengths, _rule_key)
    all_keys_df = parsed_df.select(explode(lookup_keys))
    rule_cascade = build_cascade(rules.select("key"), all_keys_df)
    block_rules_df = rules.filter(col("verdict") == BLOCK)
    block_cascade = build_cascade(block_rules_df.select("key"), rules.select("key"))
    matching_rules = transform(
        F.filter(lookup_keys, lambda key: rule_cascade.holds(key)), _precedence
    )
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_cascade.holds(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed_df.withColumn("rule", array_max(matching_rules)["key"]).withColumn(
        "verdict", verdict
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalise rules, drop invalid ones and add a ``key`` whose first slash starts the path."""
    normalised_df = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_well_formed = expr(
        "host != '' AND host NOT LIKE '%/%' AND left(path, 1) IN ('', '/')"
    )
    valid_df = normalised_df.filter(is_well_formed & col("verdict").isin(ALLOW, BLOCK))
    return valid_df.withColumn("key", concat("host", "path"))


def _rule_key(labels: Column, length: Column) -> Column:
    domain = call_function(
        "substring_index", col("host"), lit("."), (-labels).cast("int")
    )
    return concat(domain, left("path", length.cast("int")))


def _precedence(key: Column) -> Column:
    host = substring_index(key, "/", 1)
    return struct(
        F.length(key).alias("length"), F.length(host).alias("host"), key.alias("key")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
