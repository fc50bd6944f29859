"""Column expressions for mapping values to code lists."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

KeywordRule = tuple[Sequence[str], str]


def restrict_codes(code: Column, allowed: Sequence[str]) -> Column:
    """Return the code if it exactly matches a value in ``allowed``, otherwise null."""
    return when(code.isin(*allowed), code)


def remap_codes(code: Column, mapping: dict[str, str], default: str) -> Column:
    """Look up the code in ``mapping``, using ``default`` for null and unmapped codes."""
    cases = [when(code == old, new) for old, new in mapping.items()]
    return coalesce(*cases, lit(default))


def classify_by_keywords(
    text: Column, rules: Sequence[KeywordRule], default: Column
) -> Column:
    """Return the value of the first rule whose keywords all occur in the text, or ``default``."""
    matches = [
        when(reduce(and_, (text.contains(word) for word in keywords)), value)
        for keywords, value in rules
    ]
    return coalesce(*matches, default)
