"""Column expressions for parsing and normalizing free-text person names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    greatest,
    initcap,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    upper,
    when,
)

from tableshift.functions.text import fold_accents

# Surname particles, treated as part of the surname that follows them.
_PARTICLES = ("de", "des", "du", "la", "le", "van", "von")

_NAME_PART_PATTERN = (
    rf"(?iu)(?<!\p{{L}})(?:(?:{'|'.join(_PARTICLES)}) )*\p{{L}}(?:[-'’]?\p{{L}})++"
)
_INITIAL_PATTERN = r"(?<![\p{L}'’-])\p{L}(?![\p{L}'’])"


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name and strip its accents for comparison."""
    return fold_accents(upper(name))


def initial_of(name: Column | str) -> Column:
    """Extract the first standalone letter, or null if there is none."""
    return regexp_substr(name, lit(_INITIAL_PATTERN))


def extract_person_names(text: Column | str) -> Column:
    """Split text that may list several people into names, dropping remarks in parentheses."""
    return split(regexp_replace(text, r"\([^)]*\)?", " "), "[/&;]")


def split_name_parts(name: Column | str, titles: Sequence[str]) -> Column:
    """Extract first names and surnames verbatim and in order, keeping particles and hyphens."""
    title_pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(titles)})(?!\p{{L}})"
    cleaned = regexp_replace(
        regexp_replace(name, title_pattern, " "), r"[\s\p{Z}]+", " "
    )
    return regexp_extract_all(cleaned, lit(_NAME_PART_PATTERN), 0)


def capitalised(name: Column) -> Column:
    """Title-case each part of a name, unless the name is already in mixed case."""
    parts = transform(split(name, "(?<=[-'’])"), lambda part: initcap(part))
    return when(name.rlike(r"\p{Lu}\p{Ll}"), name).otherwise(array_join(parts, ""))


def edit_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the Levenshtein distance of two non-empty words over the longer length."""
    return 1 - levenshtein(left, right) / greatest(length(left), length(right))
