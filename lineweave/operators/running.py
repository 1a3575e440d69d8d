"""Running counts and maxima along an ordered column without one task per partition key.

A window partitioned only by a file would put the whole file in one task. Here the
order column is cut into blocks (``order div block_size``):

1. per (key, block): the block's total (a partial aggregate);
2. per key: the combined totals of all earlier blocks, a window over one row per block;
3. per (key, block): the running value inside the block, a window partitioned by the
   block, combined with the earlier blocks' total.

The work per task is bounded by the block size, however large one key grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.sources.store import materialize

DEFAULT_BLOCK = 1 << 16


def _block(order: str, block_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(block_size)).cast("bigint")


def running_count(df: DataFrame, keys, order: str, condition: Column, out: str,
                  block_size: int = DEFAULT_BLOCK, inclusive: bool = True) -> DataFrame:
    """Adds ``out``: rows satisfying ``condition`` at or before (or strictly before) each row.

    Rows are ordered by ``order``, which must be unique within ``keys``.
    """
    keys = list(keys)
    flagged = df.withColumn("_blk", _block(order, block_size)).withColumn("_hit", condition.cast("int"))
    totals = flagged.groupBy(*keys, "_blk").agg(F.sum("_hit").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    joined = flagged.join(offsets, [*keys, "_blk"])
    value = F.col("_before") + F.coalesce(F.sum("_hit").over(inside), F.lit(0))
    return joined.withColumn(out, value.cast("bigint")).drop("_blk", "_hit", "_before")


def running_max_before(df: DataFrame, keys, order: str, value: str, out: str,
                       block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``out``: the largest ``value`` over rows strictly before each row (NULL for the first)."""
    keys = list(keys)
    blocked = df.withColumn("_blk", _block(order, block_size))
    totals = blocked.groupBy(*keys, "_blk").agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.max("_m").over(earlier)).drop("_m")
    inside = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.join(offsets, [*keys, "_blk"])
    combined = F.greatest(F.col("_before"), F.max(value).over(inside))
    return joined.withColumn(out, combined).drop("_blk", "_before")


def numbered_in_order(df: DataFrame, keys, order: str, number: str, following: str) -> DataFrame:
    """Adds ``number``, from 1 in the order of ``order``, and ``following``, the next value (NULL for the last).

    Rows are sorted into ranges whose borders Spark samples from the data, so the tasks are of
    about equal size however many rows a key has and wherever its values lie. ``order`` must be
    unique within ``keys``.
    """
    keys, tasks = list(keys), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(df.repartitionByRange(tasks, *keys, order).withColumn("_range", F.spark_partition_id()), "ranges")
    in_turn, inside = Window.partitionBy(*keys).orderBy("_range"), Window.partitionBy(*keys, "_range").orderBy(order)
    sizes = ranges.groupBy(*keys, "_range").agg(F.count("*").alias("_rows"), F.min(order).alias("_first"))
    offsets = sizes.select(*keys, "_range", F.lead("_first").over(in_turn).alias("_next"), F.coalesce(
        F.sum("_rows").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return ranges.join(offsets, [*keys, "_range"]).withColumn(number, F.col("_before") + F.row_number().over(inside)).withColumn(
        following, F.coalesce(F.lead(order).over(inside), "_next")).drop("_range", "_before", "_next")


VALUE_BITS = 16


def running_max_by_value(df: DataFrame, keys, order: str, value: str, out: str,
                         inclusive: bool = False, bits: int = VALUE_BITS) -> DataFrame:
    """Adds ``out``: the largest ``value`` over rows of the same keys whose ``order`` is
    smaller (or, with ``inclusive``, smaller or equal); NULL when there are none.

    For an order column of arbitrary non-negative values (interval starts, say),
    where ``running_max_before``'s one-row-per-block table could be as large as the
    data. The order value is split into 16-bit digits: a row's predecessors are the
    earlier rows with the same top three digits (a window), plus, for each higher
    digit, the earlier sibling blocks under the same parent (a window over one row
    per block). Every window partition holds at most 2^16 rows, however many rows a
    key has. ``order`` must be unique within ``keys``.
    """
    keys = list(keys)

    def block(t):
        return F.call_function("shiftright", F.col(order), F.lit(bits * t))

    base = df.withColumn("_b1", block(1)).withColumn("_b2", block(2)).withColumn("_b3", block(3))
    end = Window.currentRow if inclusive else -1
    w0 = Window.partitionBy(*keys, "_b1").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    result = base.withColumn("_m0", F.max(value).over(w0))
    parts = ["_m0"]
    for t in (1, 2, 3):
        here, parent = f"_b{t}", ([f"_b{t + 1}"] if t < 3 else [])
        per_block = base.groupBy(*keys, *parent, here).agg(F.max(value).alias("_bm"))
        earlier = Window.partitionBy(*keys, *parent).orderBy(here).rowsBetween(Window.unboundedPreceding, -1)
        prefix = per_block.select(*keys, here, F.max("_bm").over(earlier).alias(f"_m{t}"))
        result = result.join(prefix, [*keys, here])
        parts.append(f"_m{t}")
    return result.withColumn(out, F.greatest(*[F.col(p) for p in parts])).drop(
        "_b1", "_b2", "_b3", *parts)
