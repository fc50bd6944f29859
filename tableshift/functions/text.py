"""Text normalization, tokenization and similarity functions for fuzzy matching."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    translate,
    trim,
    upper,
    when,
)

# Maps each accented Latin letter to the base letter of its NFD decomposition.
_ACCENT_MAP = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x180))
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
_LIGATURES = {"Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe"}


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase the text, preserving accents, tabs and inner spaces."""
    return upper(trim(text))


def fold_accents(text: Column | str) -> Column:
    """Strip diacritics from Latin letters and expand ligatures."""
    accent_chars = "".join(_ACCENT_MAP) + _COMBINING_MARKS
    folded = translate(text, accent_chars, "".join(_ACCENT_MAP.values()))
    for ligature, replacement in _LIGATURES.items():
        folded = replace(folded, lit(ligature), lit(replacement))
    return folded


def stored_length(text: Column | str) -> Column:
    """Return the length checked against a column limit: code points, excluding trailing spaces."""
    return length(rtrim(text))


def significant_digits(text: Column | str) -> Column:
    """Strip non-digit characters, returning null for placeholders with no nonzero digit."""
    return when(regexp_like(text, lit("[1-9]")), regexp_replace(text, "[^0-9]", ""))


def sorted_words(text: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Tokenize into distinct uppercase words of two or more letters, sorted by code point."""
    words = regexp_extract_all(upper(text), lit(r"\p{L}{2,}"), 0)
    return sort_array(array_except(words, lit(list(stop_words)).cast("array<string>")))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a string of three or more characters."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays."""
    return size(array_intersect(left, right)) / size(array_union(left, right))
