"""Quality rules, applied as a cascade that short-circuits at the first rule a document fails.

Each rule is profiled on a sample to measure its cost and rejection rate. The rules then run in
descending order of rejections per second, so few low-quality documents reach the expensive ones.
The order affects the cost and which rule is reported, but never whether a document is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from tableshift.llm.batches import map_text_slices

PROFILE_FRACTION = 0.1
PROFILE_SAMPLE_SIZE = 500

_WINDOW_WORDS = 5
_SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"


class TextMetrics:
    """Lazily computed metrics for a document. Words are split on ASCII whitespace."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The words, as UTF-8 bytes."""
        return self.text.encode().split()

    @cached_property
    def lines(self) -> list[str]:
        """The non-blank lines."""
        return [line for line in self.text.split("\n") if line.strip(_WHITESPACE)]

    @cached_property
    def characters(self) -> dict[str, int]:
        """The number of occurrences of each character."""
        unique = np.unique_counts(np.frombuffer(self.text.encode("utf-32-le"), "<u4"))
        return dict(
            zip(map(chr, unique.values.tolist()), unique.counts.tolist(), strict=True)
        )

    def count(self, predicate: Callable[[str], bool]) -> int:
        """Count the characters that satisfy ``predicate``."""
        return sum(map(self.characters.get, filter(predicate, self.characters)))

    @cached_property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return len(self.text) - sum(map(self.text.count, _WHITESPACE))

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters typical of markup and spam."""
        return sum(map(self.text.count, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_stutters(self) -> int:
        """The number of words that repeat the previous word."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a word 5-gram that occurs more than once."""
        ngrams = list(
            zip(*(self.words[i:] for i in range(_WINDOW_WORDS)), strict=False)
        )
        if len(set(ngrams)) == len(ngrams):
            return 0
        is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS))))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns True for documents to reject."""

    name: str
    rejects: Callable[[TextMetrics], bool]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's mean CPU time per document and its rejection rate, measured on a sample."""

    rule: QualityRule
    seconds: float
    rejected: float


RULES = (
    QualityRule("too_short", lambda m: m.n_words < 10),
    QualityRule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    QualityRule("repeated_lines", lambda m: m.n_dup_lines > 0.5 * len(m.lines)),
    QualityRule("repeated_words", lambda m: m.n_stutters > 0.4 * m.n_words),
    QualityRule("symbols", lambda m: m.n_symbols > 0.2 * m.n_words),
    QualityRule(
        "word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words
    ),
    QualityRule("few_letters", lambda m: m.count(str.isalpha) < 0.4 * m.word_chars),
    QualityRule(
        "shouting", lambda m: m.count(str.isupper) > 0.6 * m.count(str.isalpha)
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    measures: Sequence[str] = (),
    *,
    text: str = "text",
    share: float = PROFILE_FRACTION,
    size: int = PROFILE_SAMPLE_SIZE,
) -> list[RuleProfile]:
    """Profile each rule independently on a sample, and sort by rejections per second, descending.

    Samples a random fraction (``share``) of only as many partitions as needed to collect ``size``
    documents, which avoids a full scan. The ``measures`` are computed for every document anyway, so
    their cost is not attributed to any rule. Rules that reject nothing come last, cheapest first.
    """
    timings = map_text_slices(
        partial(_time_rules, rules, measures), text, "array<array<double>>"
    )
    results = [row[0] for row in docs.sample(share, seed=0).select(timings).take(size)]
    means = np.mean(results, axis=0) if results else np.zeros((len(rules), 2))
    profiles = [
        RuleProfile(rule, *mean)
        for rule, mean in zip(rules, means.tolist(), strict=True)
    ]
    return sorted(
        profiles, key=lambda p: (-p.rejected / max(p.seconds, 1e-9), p.seconds)
    )


def apply_rule_cascade(
    text: str, rules: Sequence[QualityRule], measures: Sequence[str] = ()
) -> Column:
    """Return a struct of the requested metrics and ``rejected_by``: the first failed rule, or null."""
    schema = ", ".join([*(f"{name} bigint" for name in measures), "rejected_by string"])
    return map_text_slices(partial(_apply_rules, rules, measures), text, schema)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    measures: Sequence[str] = (),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, the requested ``TextMetrics`` values, ``rejected_by`` and ``kept``.

    Null text is treated as empty, and texts are never truncated. Rows are evaluated independently,
    so duplicate rows and null keys are preserved. Empty input produces empty output.
    """
    sorted_rules = [
        profile.rule for profile in profile_rules(docs, rules, measures, text=text)
    ]
    results_df = docs.select(
        col(key).alias("id"),
        apply_rule_cascade(text, sorted_rules, measures).alias("found"),
    )
    return results_df.select(
        col("id").alias(key), "found.*", isnull("found.rejected_by").alias("kept")
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Keep the rows that pass ``evaluate_quality``, preserving all columns. Requires no shuffle."""
    sorted_rules = [profile.rule for profile in profile_rules(docs, rules, text=text)]
    return docs.filter(apply_rule_cascade(text, sorted_rules)["rejected_by"].isNull())


def _apply_rules(
    rules: Sequence[QualityRule], measures: Sequence[str], texts: pa.Array
) -> pa.Array:
    def evaluate(text: TextMetrics) -> tuple:
        rejected_by = next((rule.name for rule in rules if rule.rejects(text)), None)
        return *(getattr(text, name) for name in measures), rejected_by

    fields = [*((name, pa.int64()) for name in measures), ("rejected_by", pa.string())]
    return pa.array(
        [evaluate(TextMetrics(text)) for text in texts.to_pylist()], pa.struct(fields)
    )


def _time_rules(
    rules: Sequence[QualityRule], measures: Sequence[str], texts: pa.Array
) -> pa.Array:
    def profile_document(metrics: TextMetrics) -> list[list[float]]:
        for name in measures:
            getattr(metrics, name)
        return [time_rule(rule, copy(metrics)) for rule in rules]

    def time_rule(rule: QualityRule, text: TextMetrics) -> list[float]:
        start_time = time.thread_time()
        rejected = rule.rejects(text)
        return [time.thread_time() - start_time, float(rejected)]

    results = [profile_document(TextMetrics(text)) for text in texts.to_pylist()]
    return pa.array(results, pa.list_(pa.list_(pa.float64())))
