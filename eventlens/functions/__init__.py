"""Column expressions shared by the operators: parsing, rendering and hashing."""

from eventlens.functions.parse import (
    field,
    is_decimal_number,
    is_integer_text,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    strip_control,
)
from eventlens.functions.hashing import bitmap_offset

__all__ = [
    "bitmap_offset",
    "field",
    "is_decimal_number",
    "is_integer_text",
    "parse_double",
    "parse_int",
    "parse_long",
    "split_fields",
    "strip_control",
]
