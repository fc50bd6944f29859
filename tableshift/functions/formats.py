"""Column expressions for human-readable formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    greatest,
    length,
    lit,
    lpad,
    octet_length,
    when,
)

_SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
_SIZE_STEP = 1024


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad a non-negative integer to ``width`` digits without truncating longer values."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def hex_text_length(value: Column | str) -> Column:
    """Return the hex-encoded length of a binary value, including a two-character prefix."""
    return octet_length(value) * 2 + 2


def pretty_size(size: Column) -> Column:
    """Format a byte count, rounded, in the largest unit that gives a value of at least 10."""
    formatted = format_string(f"%d {_SIZE_UNITS[0]}", size)
    for power, unit in enumerate(_SIZE_UNITS[1:], start=1):
        amount = F.round(size / _SIZE_STEP**power).cast("bigint")
        in_unit = format_string(f"%d {unit}", amount)
        formatted = when(size >= 10 * _SIZE_STEP**power, in_unit).otherwise(formatted)
    return formatted
