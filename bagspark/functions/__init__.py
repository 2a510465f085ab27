"""Column expressions shared by the operators. All are built-in Spark expressions."""

from bagspark.functions.expressions import (
    argmax,
    file_name,
    floor_int,
    has_null_element,
    parse_decimal,
    parse_number,
    round_half_up,
    split_hash,
)

__all__ = [
    "argmax",
    "file_name",
    "floor_int",
    "has_null_element",
    "parse_decimal",
    "parse_number",
    "round_half_up",
    "split_hash",
]
