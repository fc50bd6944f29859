"""Exact set membership from a cascade of Bloom filters, in built-in functions only.

The first level holds the listed keys. The second holds the keys of the universe that the first
wrongly admits, the third the listed keys that the second wrongly admits, and so on until a level
makes no mistake (Larisch et al., "CRLite", 2017). For every key of that universe, the first level
that refuses it then tells for certain whether it is listed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tableshift.llm.constants import MAX_ARRAY_LENGTH, constant_array
from tableshift.sources.scratch import stage

_FALSE_POSITIVE_RATE = 0.25


@dataclass(frozen=True)
class BloomFilter:
    """Bits in 64-bit ``words``, of which each key sets ``probes``."""

    words: Sequence[int]
    probes: int
    seed: int

    def admits(self, key: Column) -> Column:
        """True for every encoded key, and for a few others."""
        words = constant_array(self.words)

        def is_set(probe: Column) -> Column:
            word, bit = _bit_position(key, self.seed, probe, len(self.words))
            return getbit(get(words, word), bit) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """Filters that encode listed and unlisted keys in turn."""

    levels: Sequence[BloomFilter]

    def holds(self, key: Column) -> Column:
        """Whether a key is listed. Only for a key outside the universe may a yes be wrong."""
        refusals = [
            when(~level.admits(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        ]
        return key.isNotNull() & coalesce(*refusals, lit(len(self.levels) % 2 == 1))


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Encode which of the keys that will ever be asked for are listed.

    Both frames have one column of the same type; nulls and repeats do not matter. The first level
    is made so tight that it wrongly admits about as many keys as are listed, and only admitted
    keys are shuffled. The size thus grows with the list, and only by a logarithm with the
    universe. A list whose filter would not fit into a plan is refused.
    """
    listed = stage(listed.toDF("key").dropna().distinct())
    universe = universe.toDF("key").dropna()
    size = listed.count()
    if not size:
        return BloomCascade([])
    known = universe.agg(approx_count_distinct("key")).first()[0]
    levels = [
        _encode(listed, size, min(_FALSE_POSITIVE_RATE, size / max(known, 1)), seed=0)
    ]
    admitted = universe.filter(levels[0].admits(col("key"))).distinct()
    mistaken = stage(admitted.join(listed, "key", "left_anti"))
    encoded = listed
    while size := mistaken.count():
        levels.append(_encode(mistaken, size, _FALSE_POSITIVE_RATE, seed=len(levels)))
        mistaken, encoded = (
            stage(encoded.filter(levels[-1].admits(col("key")))),
            mistaken,
        )
    return BloomCascade(levels)


def _encode(keys: DataFrame, size: int, false_rate: float, seed: int) -> BloomFilter:
    probes = round(-log2(false_rate))
    length = ceil(size * probes / log(2) / 64)
    if length > MAX_ARRAY_LENGTH:
        raise ValueError(
            f"a filter of {size} keys takes {8 * length} bytes, too many for a plan"
        )
    word, bit = _bit_position(col("key"), seed, col("probe"), length)
    filled = (
        keys.withColumn("probe", explode(sequence(lit(1), lit(probes))))
        .select(word.alias("word"), bit.alias("bit"))
        .groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit))"))
    )
    words = dict(filled.collect())
    return BloomFilter([words.get(place, 0) for place in range(length)], probes, seed)


def _bit_position(
    key: Column, seed: int, probe: Column, length: int
) -> tuple[Column, Column]:
    hashed = xxhash64(lit(seed), probe, key)
    return pmod(shiftright(hashed, 6), length).cast("int"), hashed.bitwiseAND(63).cast(
        "int"
    )
