"""Running (prefix) aggregates in arrival order that stay parallel under skew.

``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task, and an
unkeyed running total sends the whole table to one task. Here a key with many rows is cut
into stretches of its order first. The cut points are fetched once, so every part of the plan
sees the same stretches and nothing has to be cached. Each stretch
is aggregated by a window of its own; what earlier stretches of the key contribute, the
carry, comes from a grouped aggregate per stretch. There is at most one cut point for every
``STRETCH_ROWS`` rows, whatever the number of tasks, so the carry table is small and is broadcast.

Supported operations (``op``):

``count``   rows so far (the input column is ignored)
``sum``     running total; nulls add nothing
``max``     running maximum, NaN above every number
``min``     running minimum, NaN above every number
``first``   the value at the key's first row
``prev``    the value at the key's previous row (null on its first row)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key is cut after about every so many of its rows.
STRETCH_ROWS = 250_000
_OPS = ("count", "sum", "max", "min", "first", "prev")
_CUTS, _PART, _SOME = "_scan_cuts", "_scan_part", "_scan_some"


@dataclass(frozen=True)
class Agg:
    out: str
    op: str
    col: str | None = None

    def __post_init__(self) -> None:
        if self.op not in _OPS:
            raise ValueError(f"unknown running aggregate {self.op!r}")


def _out_type(agg: Agg, schema: T.StructType) -> T.DataType:
    if agg.op == "count":
        return T.LongType()
    source = schema[agg.col].dataType
    if agg.op == "sum":
        return T.LongType() if isinstance(source, T.IntegralType) else T.DoubleType()
    return source


def _cut_points(df: DataFrame, keys: list[str], place: Column, stretch: int) -> dict[tuple, list]:
    """Where to cut each key that has more than ``stretch`` rows, by approximate quantiles of its places.

    Tables without such a key are counted once and no more.
    """
    placed = df.select(*keys, place.alias("_place")).filter("_place is not null")
    counts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > stretch).collect()
    if not counts:
        return {}
    parts = max(row._n for row in counts) // stretch + 1
    names = [f"_hot{i}" for i in range(len(keys))]
    same = F.lit(True)
    for key, name in zip(keys, names):
        same = same & F.col(key).eqNullSafe(F.col(name))
    fields = [T.StructField(n, placed.schema[k].dataType) for n, k in zip(names, keys)]
    hot = df.sparkSession.createDataFrame([tuple(row) for row in counts], T.StructType([*fields, T.StructField("_n", T.LongType())]))
    # Every key gets as many quantiles as the largest needs and keeps those that it needs itself.
    quantiles = F.percentile_approx("_place", [i / parts for i in range(1, parts)], max(10_000, 20 * parts))
    step = F.greatest(F.lit(1), F.expr(f"bigint({parts}) div (_n div {stretch} + 1)"))
    found = (placed.join(F.broadcast(hot), same).groupBy(*keys, "_n").agg(quantiles.alias("_cuts"))
             .select(*keys, F.array_distinct(F.filter("_cuts", lambda x, i: (i + 1) % step == 0)).alias("_cuts")).collect())
    return {tuple(row)[:-1]: sorted(row._cuts) for row in found if row._cuts}


def _segment(agg: Agg, order: list[str]) -> Column:
    """What one stretch of a key contributes to the rows after it."""
    position = F.struct(*order)
    found = {
        "count": lambda: F.count(F.lit(1)), "sum": lambda: F.sum(agg.col), "max": lambda: F.max(agg.col),
        "min": lambda: F.min(agg.col), "first": lambda: F.min_by(agg.col, position), "prev": lambda: F.max_by(agg.col, position),
    }[agg.op]()
    return found.alias(f"_seg_{agg.out}")


def _over(op: str, value: Column, window) -> Column:
    chain = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min, "first": F.first, "prev": F.last}
    return chain[op](value).over(window)


def _total(agg: Agg, ordered, row: Column) -> Column:
    """A row's aggregate: its own stretch up to it, and the carry of those before."""
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = F.col(f"_carry_{agg.out}")
    if agg.op == "count":
        return row + F.coalesce(carry, F.lit(0))
    if agg.op == "sum":
        return F.coalesce(F.sum(agg.col).over(so_far), F.lit(0)) + F.coalesce(carry, F.lit(0))
    if agg.op in ("max", "min"):
        return (F.greatest if agg.op == "max" else F.least)(_over(agg.op, F.col(agg.col), so_far), carry)
    earlier = F.col(_SOME).isNotNull()
    if agg.op == "first":
        return F.when(earlier, carry).otherwise(F.first(agg.col).over(so_far))
    return F.when(earlier & (row == 1), carry).otherwise(F.lag(agg.col).over(ordered))


def _with_carries(df: DataFrame, keys: list[str], order: list[str], place: Column, aggs: list[Agg], cuts: dict[tuple, list]) -> DataFrame:
    """``df`` with the stretch of each row and what the key's earlier stretches contribute to it."""
    names = [f"_scan_key{i}" for i in range(len(keys))]
    place_type = T.LongType() if isinstance(df.schema[order[0]].dataType, T.TimestampType) else df.schema[order[0]].dataType
    same = F.lit(True)
    for key, name in zip(keys, names):
        same = same & F.col(key).eqNullSafe(F.col(name))
    types = [T.StructField(n, df.schema[k].dataType) for n, k in zip(names, keys)] + [T.StructField(_CUTS, T.ArrayType(place_type))]
    if keys:
        # At most one row per cut point, since only keys with one are listed.
        hot = df.sparkSession.createDataFrame([(*key, found) for key, found in cuts.items()], T.StructType(types))
        marked = df.join(F.broadcast(hot), same, "left").drop(*names)
    else:
        marked = df.withColumn(_CUTS, F.lit(cuts.get((), [])).cast(T.ArrayType(place_type)))
    parted = marked.withColumn(
        _PART, F.when(F.col(_CUTS).isNotNull(), F.size(F.filter(_CUTS, lambda cut: cut <= place))).otherwise(0))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        parted.filter(F.col(_CUTS).isNotNull()).groupBy(*keys, _PART).agg(*[_segment(a, order) for a in aggs])
        .select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(_PART).alias("_carry_part"), F.max(F.lit(True)).over(before).alias(_SOME),
                *[_over(a.op, F.col(f"_seg_{a.out}"), before).alias(f"_carry_{a.out}") for a in aggs]))
    return parted.join(F.broadcast(carry), same & (F.col(_PART) == F.col("_carry_part")), "left")


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], num_ranges: int | None = None) -> DataFrame:
    """Add inclusive running aggregates per key in ``order`` (which must be unique per key and begin
    with a number or a time).

    ``keys`` may be empty for one running aggregate over the whole table. Null keys are a
    key of their own. ``num_ranges`` cuts the table into about so many stretches instead of
    those of ``STRETCH_ROWS`` rows.
    """
    schema = df.schema
    stretch = max(1, df.count() // num_ranges) if num_ranges else STRETCH_ROWS
    first = F.col(order[0])
    place = F.unix_micros(first) if isinstance(schema[order[0]].dataType, T.TimestampType) else first
    cuts = _cut_points(df, keys, place, stretch)
    if cuts:
        joined = _with_carries(df, keys, order, place, aggs, cuts)
    else:
        none = [F.lit(None).cast(_out_type(a, schema)).alias(f"_carry_{a.out}") for a in aggs]
        joined = df.select("*", F.lit(0).alias(_PART), F.lit(None).cast("boolean").alias(_SOME), *none)
    ordered = Window.partitionBy(*keys, _PART).orderBy(*order)
    row = F.row_number().over(ordered).cast("long")
    return joined.select(*df.columns, *[_total(a, ordered, row).cast(_out_type(a, schema)).alias(a.out) for a in aggs])
