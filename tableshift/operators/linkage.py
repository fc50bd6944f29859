"""Record linkage: match free text to a dimension and resolve name spellings to entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    size,
    when,
)

from tableshift.functions.text import normalize_text, sorted_words
from tableshift.operators.frames import repartition_across_cores
from tableshift.operators.joins import join_dimension, stage_for_size_estimate
from tableshift.sources.scratch import stage

# Patterns are indexed by a prefix of this length, or by their first character if they are shorter.
_PREFIX_LENGTH = 4


def count_spellings(facts: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct non-null value of a text column with its row count as ``uses``."""
    return (
        facts.filter(isnotnull(text_col))
        .groupBy(text_col)
        .agg(count("*").alias("uses"))
    )


def link_by_substring(
    spellings: DataFrame, dimension: DataFrame, pattern_col: str
) -> DataFrame:
    """Match each spelling to the dimension rows whose ``pattern_col`` is a substring of it.

    ``spellings`` has one column of distinct strings. Both sides are normalized, patterns are
    matched literally, and an empty pattern matches nothing. Each matched spelling gets ``link_id``,
    the lowest matching id, and ``candidates``, the number of matching rows.

    A prefix index avoids a cross join. At each position in a string, the next few characters look
    up the lengths of the patterns with that prefix. Only substrings of those lengths are then
    equi-joined to the patterns, which is exact and scales linearly with both inputs.
    """
    (text_col,) = spellings.columns
    patterns = stage_for_size_estimate(
        dimension.groupBy(normalize_text(pattern_col).alias("_needle"))
        .agg(F.min("id").alias("link_id"), count("*").alias("candidates"))
        .filter("_needle != ''")
    )
    prefix = expr(
        f"left(_needle, if(length(_needle) < {_PREFIX_LENGTH}, 1, {_PREFIX_LENGTH}))"
    ).alias("_head")
    prefix_index = patterns.groupBy(prefix).agg(
        collect_set(length("_needle")).alias("_lengths")
    )
    ngrams = (
        repartition_across_cores(spellings, text_col)
        .withColumn("_whole", normalize_text(text_col))
        .withColumn("_end", length("_whole") + 1)
        .withColumn("_start", expr("explode(sequence(1, _end))"))
        .withColumn("_width", expr(f"explode(array(1, {_PREFIX_LENGTH}))"))
        .filter("_start + _width <= _end")
        .withColumn("_head", expr("substr(_whole, _start, _width)"))
    )
    substrings = (
        join_dimension(
            ngrams,
            stage_for_size_estimate(prefix_index),
            "_head",
            "inner",
            spread=text_col,
        )
        .withColumn("_length", explode("_lengths"))
        .filter("_start + _length <= _end")
        .select(text_col, expr("substr(_whole, _start, _length) AS _needle"))
    )
    matches = join_dimension(
        substrings, patterns, "_needle", "inner", spread=text_col
    ).distinct()
    links = matches.groupBy(text_col).agg(
        F.min("link_id").alias("link_id"), F.sum("candidates").alias("candidates")
    )
    return stage(links)


def build_name_keys(
    facts: DataFrame, text_col: str, titles: Sequence[str]
) -> DataFrame:
    """Return distinct spellings with ``uses``, ``words`` and the joined words as ``name_key``.

    The key ignores case, titles, initials, punctuation, whitespace and word order.
    """
    tokenized = count_spellings(facts, text_col).withColumn(
        "words", sorted_words(text_col, titles)
    )
    return stage(tokenized.withColumn("name_key", array_join("words", " ")))


def resolve_entities(
    facts: DataFrame, text_col: str, titles: Sequence[str]
) -> DataFrame:
    """Map each spelling to a ``person_key``, recording the rule applied as ``resolution``.

    A multi-word key is a ``full`` name. A single word is ``attached`` if exactly one full name
    contains it. Otherwise it keeps its own key and is ``ambiguous`` (several matches) or ``alone``
    (no match). A spelling with no words is ``blank``.
    """
    spellings = build_name_keys(facts, text_col, titles)
    full_names_by_word = (
        spellings.filter("size(words) > 1")
        .select(col("name_key").alias("person"), explode("words").alias("name_key"))
        .groupBy("name_key")
        .agg(F.min("person").alias("first_owner"), F.max("person").alias("last_owner"))
    )
    has_unique_match = col("first_owner") == col("last_owner")
    resolution = (
        when(size("words") == 0, "blank")
        .when(size("words") > 1, "full")
        .when(isnull("first_owner"), "alone")
        .when(has_unique_match, "attached")
        .otherwise("ambiguous")
    )
    person_key = when(has_unique_match, col("first_owner")).otherwise(
        nullif("name_key", lit(""))
    )
    return join_dimension(
        spellings, full_names_by_word, "name_key", spread=text_col
    ).select(
        text_col, person_key.alias("person_key"), resolution.alias("resolution"), "uses"
    )
