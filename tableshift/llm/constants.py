"""Numeric lookup tables embedded in the query plan as literals, so that lookups need no join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when

# Every task holds a copy of the plan's literals, so a table is limited to 32 MiB.
MAX_ARRAY_LENGTH = 2**22


def constant_array(values: Sequence[int]) -> Column:
    """Return a constant array of longs, sent as one JSON string and parsed once during planning."""
    if len(values) > MAX_ARRAY_LENGTH:
        raise ValueError(
            f"{len(values)} numbers are too many for a plan; {MAX_ARRAY_LENGTH} fit"
        )
    return from_json(lit(f"[{','.join(map(str, values))}]"), "array<bigint>")


def binary_search_floor(boundaries: Sequence[int], value: Column) -> Column:
    """Binary search ascending ``boundaries`` for the index of the last one at most ``value``."""
    lookup = constant_array(boundaries)
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        candidate = (index + step).cast("int")
        return when(get(lookup, candidate) <= value, candidate).otherwise(index)

    return aggregate(constant_array(steps), lit(0), advance)
