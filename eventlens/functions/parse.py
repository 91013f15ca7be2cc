"""Strict, JVM-side parsing of delimited text fields.

Every helper returns a Column and stays inside whole-stage code generation.
A field that does not parse becomes null; ingest code turns "any required
field is null" into a quarantine decision, so no exception ever stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the JVM's String.trim removes. Spark's own
# trim only removes spaces, so tabs would survive it.
_CONTROL = "".join(map(chr, range(0x21)))
# Optional sign, then ASCII digits only.
_INTEGER = r"^[+-]?[0-9]+$"
# A decimal number with optional fraction and exponent, or NaN / Infinity with a sign.
_DECIMAL = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$"


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, newlines)."""
    return F.btrim(col, F.lit(_CONTROL))


def split_fields(col: Column, sep: str, drop_trailing_empty: bool = False) -> Column:
    """Split on a literal one-character separator, keeping empty fields.

    With ``drop_trailing_empty`` trailing empty fields are removed first, as the
    JVM's ``String.split`` does.
    """
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    text = col
    if drop_trailing_empty:
        text = F.regexp_replace(col, f"({pattern})+$", "")
    return F.split(text, pattern, -1)


def field(parts: Column, i: int) -> Column:
    """The i-th (0-based) field, or null when the line is too short."""
    return F.get(parts, i)


def is_integer_text(col: Column) -> Column:
    return col.rlike(_INTEGER)


def is_decimal_number(col: Column) -> Column:
    return col.rlike(_DECIMAL)


def parse_long(col: Column) -> Column:
    """Signed 64-bit integer from sign-and-digits text; null when malformed or out of range."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def parse_int(col: Column) -> Column:
    """Signed 32-bit integer from sign-and-digits text; null when malformed or out of range."""
    return F.when(col.rlike(_INTEGER), col.try_cast("int"))


def parse_double(col: Column) -> Column:
    """A double from decimal text (optional exponent) or signed NaN / Infinity; else null."""
    return F.when(col.rlike(_DECIMAL), col.try_cast("double"))
