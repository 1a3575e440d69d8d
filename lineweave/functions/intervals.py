"""Dyadic blocks: turning "point in interval" into an equality test.

A half-open interval [lo, hi) of non-negative integers is the disjoint union of at
most two aligned blocks per level j (blocks [b * 2^j, (b + 1) * 2^j) whose parent
block is not inside the interval). A point x lies in the interval exactly when, at
some level j, its block ``x >> j`` is one of the interval's blocks at that level,
and then at exactly one level. So a containment join becomes an equi-join on
(level, block): intervals expand to at most 2 blocks per level, points to one probe
per level, whatever the interval lengths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shr(x: Column, j) -> Column:
    return F.call_function("shiftright", x, j if isinstance(j, Column) else F.lit(j))


def _pow2(j: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), j)


def _ceil_shift(x: Column, j: Column) -> Column:
    """ceil(x / 2^j) for x >= 0, without overflow."""
    return _shr(x, j) + F.when(x.bitwiseAND(_pow2(j) - 1) != 0, 1).otherwise(0)


def levels_for(max_value: Column) -> Column:
    """Number of levels needed for values below ``max_value`` (one spare level)."""
    return (F.floor(F.log2(F.greatest(max_value, F.lit(1)).cast("double"))) + 2).cast("int")


def cover_blocks(lo: Column, hi: Column, levels: Column) -> Column:
    """array<struct<level int, block bigint>>: the canonical block cover of [lo, hi)."""
    def per_level(j):
        first = _ceil_shift(lo, j)
        last = _shr(hi, j) - 1
        parent_first = _ceil_shift(lo, j + 1)
        parent_last = _shr(hi, j + 1) - 1

        def parent_inside(b):
            p = _shr(b, 1)
            return (p >= parent_first) & (p <= parent_last)

        def blk(b):
            return F.array(F.struct(j.cast("int").alias("level"), b.cast("bigint").alias("block")))

        empty = F.array().cast("array<struct<level:int,block:bigint>>")
        left = F.when((first <= last) & ~parent_inside(first), blk(first)).otherwise(empty)
        right = F.when((last > first) & ~parent_inside(last), blk(last)).otherwise(empty)
        return F.concat(left, right)

    return F.when(lo < hi, F.flatten(F.transform(F.sequence(F.lit(0), levels - 1), per_level))) \
            .otherwise(F.array().cast("array<struct<level:int,block:bigint>>"))


def probe_blocks(x: Column, levels: Column) -> Column:
    """array<struct<level int, block bigint>>: the block holding x at every level."""
    return F.transform(F.sequence(F.lit(0), levels - 1),
                       lambda j: F.struct(j.cast("int").alias("level"), _shr(x, j).alias("block")))
