"""Lay a table out along a space-filling curve, so that filters on any of several columns skip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into so many parts (a power of two) with about as many rows.
PARTS = 64


def along_curve(rows: DataFrame, columns: list[str], files: int | None = None) -> DataFrame:
    """``rows`` range-partitioned and sorted by their place on a Z-order curve through numeric or time columns.

    The place interleaves the bits of each column's part, so neighbours on the curve are near in all columns.
    Parts come from quantiles, so skewed columns are cut evenly; rows without a value come first."""
    values = [_as_number(rows, name) for name in columns]
    shares = F.array(*[F.lit(i / PARTS) for i in range(1, PARTS)])
    cuts = rows.select(*[F.percentile_approx(v, shares).alias(f"c{i}") for i, v in enumerate(values)]).first()
    parts = [_part(value, cut or [0.0]) for value, cut in zip(values, cuts)]
    place = sum((F.shiftleft(F.shiftright(part, bit).bitwiseAND(1).cast("bigint"), bit * len(parts) + i)
                 for i, part in enumerate(parts) for bit in range(PARTS.bit_length())), F.lit(0).cast("bigint"))
    placed = rows.withColumn("curve_place", place)
    spread = placed.repartitionByRange(files, "curve_place") if files else placed.repartitionByRange("curve_place")
    return spread.sortWithinPartitions("curve_place").drop("curve_place")


def _part(value: Column, cuts: list[float]) -> Column:
    """How many cuts lie at or below a value. Frequent values have several, so few values spread over all parts too."""
    return F.coalesce(F.size(F.filter(F.lit(cuts), lambda cut: cut <= value)), F.lit(0))


def _as_number(rows: DataFrame, name: str) -> Column:
    kind = rows.schema[name].dataType.typeName()
    return (F.col(name).cast("timestamp") if kind in ("date", "timestamp_ntz") else F.col(name)).cast("double")
