"""Neighbours, runs and digests over ordered rows, however many rows one key has.

The order column is cut into blocks, as in ``running``. What a block needs to know of the others,
such as its nearest row that counts before and after it, is one row per block; so no task holds
more than a block of rows, and nothing ends at a block's border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lineweave.operators.running import DEFAULT_BLOCK, running_count
from lineweave.sources.tables import spread


def with_neighbours(df: DataFrame, keys, order: str, counts: Column, values, before: str | None = None,
                    after: str | None = None, block_size: int = DEFAULT_BLOCK, table: DataFrame | None = None) -> DataFrame:
    """Adds the nearest rows strictly before and after each row for which ``counts`` holds.

    ``before`` and ``after`` name the new columns: structs of ``order`` and ``values``, null where
    there is no such row. Rows that don't count get neighbours as well. ``order`` must be unique
    within ``keys``. A ``table`` of about as many rows, quickly counted, lets the number of tasks
    grow with it.
    """
    keys = list(keys)
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)).cast("bigint")).withColumn(
        "_near", F.when(counts, F.struct(order, *values)))
    if table is not None:
        rows = spread(rows, *keys, "_blk", table=table)
    # Rows after a row are those before it in descending order: Spark extends such a frame row by row,
    # but would go through all that is left of a frame that ends at the last row.
    sides = [side for side in ((before, F.max, F.asc), (after, F.min, F.desc)) if side[0]]
    blocks = rows.groupBy(*keys, "_blk").agg(*[nearest("_near").alias(f"_{name}") for name, nearest, _ in sides])

    def passed(by: list[str], column: Column) -> WindowSpec:
        return Window.partitionBy(*by).orderBy(column).rowsBetween(Window.unboundedPreceding, -1)

    others = blocks.select(*keys, "_blk", *[
        nearest(f"_{name}").over(passed(keys, way("_blk"))).alias(f"_{name}") for name, nearest, way in sides])
    found = rows.join(others, [*keys, "_blk"])
    for name, nearest, way in sides:
        found = found.withColumn(name, F.coalesce(nearest("_near").over(passed([*keys, "_blk"], way(order))), F.col(f"_{name}")))
    return found.drop("_blk", "_near", *[f"_{name}" for name, *_ in sides])


def runs_of_rows(df: DataFrame, keys, order: str, label: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Longest stretches of rows with consecutive ``order`` values and the same ``label``.

    One row per stretch: keys, label, first, last and rows. Null labels are equal to each other.
    """
    keys = list(keys)
    linked = with_neighbours(df.select(*keys, order, label), keys, order, F.lit(True), [label], before="_previous",
                             block_size=block_size)
    goes_on = (F.col(f"_previous.{order}") == F.col(order) - 1) & F.col(f"_previous.{label}").eqNullSafe(F.col(label))
    runs = running_count(linked, keys, order, ~F.coalesce(goes_on, F.lit(False)), "_run", block_size)
    return runs.groupBy(*keys, "_run").agg(
        F.first(label).alias(label), F.min(order).alias("first"), F.max(order).alias("last"),
        F.count("*").alias("rows")).drop("_run")


def ordered_digest(df: DataFrame, keys, order: str, value: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One 128-bit digest per key of its values in order, as ``digest`` (32 hexadecimal digits).

    Each value is hashed together with its position, counted from 1 without gaps, and the hashes
    are combined by exclusive or. Parts of a key can therefore be combined in any sequence, and
    still values in another order, or one more or less of them, give another digest.
    """
    keys = list(keys)
    placed = running_count(df.select(*keys, order, value), keys, order, F.lit(True), "_place", block_size)
    hashed = placed.withColumn("_hash", F.sha2(F.concat(F.col("_place").cast("string"), F.lit("\n"), F.col(value)), 256))
    halves = [F.conv(F.substring("_hash", at, 16), 16, -10).cast("bigint") for at in (1, 17)]
    combined = hashed.groupBy(*keys).agg(*[F.bit_xor(half).alias(f"_h{i}") for i, half in enumerate(halves)])
    digest = F.concat(*[F.lpad(F.hex(f"_h{i}"), 16, "0") for i in range(2)])
    return combined.select(*keys, F.lower(digest).alias("digest"))
