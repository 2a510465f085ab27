"""Scalar column expressions: parsing, hashing, rounding and array helpers.

Everything here is a composition of built-in functions, so it stays inside whole-stage
code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, digits with an optional point, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def trim_space(c: Column) -> Column:
    """Text without white space at either end, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Text as a double when, after trimming white space, it is a plain decimal; else null.

    Empty text, ``n/a`` and a decimal comma (``0,25``) all give null.
    """
    t = trim_space(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_number(c: Column) -> Column:
    """Trimmed text as a double (``40.0`` is 40), null when empty or unparsable."""
    return trim_space(c).try_cast("double")


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round half up: ``floor(x * 10^d + 0.5) / 10^d``, the same in every engine."""
    scale = float(10**digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def floor_int(c: Column) -> Column:
    """Truncate towards minus infinity and return an int (casts disagree across engines)."""
    return F.floor(c).cast("int")


def split_hash(key: Column, seed: int = 42) -> Column:
    """Hex MD5 of ``'<seed>:' || key``: a portable, partition-independent order key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def argmax(arr: Column) -> Column:
    """Position from 0 of the largest element, the lowest position on ties."""
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")


def has_null_element(arr: Column) -> Column:
    """True when the array holds a null element."""
    return F.exists(arr, lambda x: x.isNull())


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
