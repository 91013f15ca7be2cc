"""The unique-visitor bitmap hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the polynomial string hash over the decimal user id.
BITMAP_SEED = 61
# Default bitmap size in bits (64 MiB of bitmap per window).
DEFAULT_BITMAP_BITS = 2**29


def bitmap_piece(offset: Column) -> Column:
    """Which piece of a bitmap holds ``offset``; a piece has 32,768 bits, so 4 KB."""
    return F.bitmap_bucket_number(offset + 1)


def bitmap_of(offset: Column) -> Column:
    """Aggregate: the bitmap of the offsets of one piece."""
    return F.bitmap_construct_agg(F.bitmap_bit_position(offset + 1))


def bitmap_offset(user_id: Column, bits: int = DEFAULT_BITMAP_BITS, seed: int = BITMAP_SEED) -> Column:
    """Offset of a user in a ``bits``-wide bitmap.

    Over the characters of the decimal text of ``user_id`` (with '-' when
    negative): ``h = h * seed + code(char)`` in wrapping 64-bit arithmetic, then
    ``h mod bits``. ``bits`` is a power of two, so reducing modulo ``bits`` after
    every step gives the same low bits and never overflows.
    """
    if bits <= 0 or bits & (bits - 1):
        raise ValueError("bits must be a positive power of two")
    if bits > 2**56:
        raise ValueError("bits above 2^56 are not supported")
    text = user_id.cast("string")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(seed) + F.ascii(c).cast("bigint"), F.lit(bits).cast("bigint")),
    )
