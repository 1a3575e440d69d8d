"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of documents in shuffled order. A document leaves its queue at a
virtual time: the source's words up to and including it, divided by the source's target.
Sorting all documents by that time interleaves the sources in proportion to their targets at
every point of the mix, and the mix is cut where its words reach the total budget. A source
whose target exceeds its size passes through its queue again.

Running totals are taken in blocks of the order value, so a source holding a third of all
documents is spread over all tasks.

Defined results: a null text has size 0; documents of size 0 are never taken; rows without a
source form a source of their own, which comes last; repeated rows count each time; an empty
table gives an empty mix. The mix depends on ids, sizes and the seed only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineweave.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
SEED = 17
ORDER_BITS = 48
HIGH_BITS, LOW_BITS = 8, 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its number in order, ``source_size`` and ``target`` words.

    Targets are in proportion to the weights, but none exceeds ``max_passes`` times its
    source; what is cut off goes to the others by weight. Sources fill up in order of size
    per weight, so the common level is found by running sums over the sources in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", weight)
              .withColumn("most", max_passes * F.col("source_size").cast("double")))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = totals.withColumn(
        "level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(onwards))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))).select(
        "source", "source_no", "source_size", "target")


def running_total(df: DataFrame, keys: list[str], order: str, value: str, ties: list[str], out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` up to each row by ``order`` (48 bits), then ``ties``."""
    low = F.shiftrightunsigned(order, ORDER_BITS - HIGH_BITS - LOW_BITS)
    rows = df.withColumn("_low", low)
    low_sums = rows.groupBy(*keys, "_low").agg(F.sum(value).alias("_sum")).withColumn(
        "_high", F.shiftrightunsigned("_low", LOW_BITS))
    high_sums = low_sums.groupBy(*keys, "_high").agg(F.sum("_sum").alias("_sum"))

    def earlier(partition, by):
        window = Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_sum").over(window), F.lit(0))

    high = high_sums.select(*keys, "_high", earlier(keys, "_high").alias("_before_high"))
    lows = low_sums.select(*keys, "_high", "_low", earlier([*keys, "_high"], "_low").alias("_before_low"))
    before = lows.join(high, [*keys, "_high"]).select(
        *keys, "_low", (F.col("_before_low") + F.col("_before_high")).alias("_before"))
    inside = Window.partitionBy(*keys, "_low").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, [*keys, "_low"]).withColumn(
        out, F.col("_before") + F.sum(value).over(inside)).drop("_low", "_before")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: id, text_hash, size, source_size, target and ``finishes``.

    ``finishes`` holds the virtual time of each pass in which the mix takes the document.
    """
    sizes = materialize(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size")), "sizes")
    targets = materialize(source_targets(sizes, weights, share, max_passes), "targets")
    queued = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
              .drop("source").withColumn("place", F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 64 - ORDER_BITS)))
    queued = materialize(running_total(queued, ["source_no"], "place", "size", ["id", "text_hash"], "words"), "queues")

    def finish(earlier_passes: Column) -> Column:
        return (earlier_passes * F.col("source_size") + F.col("words")) / F.col("target")

    timed = queued.where("size > 0 and target > 0").select(
        "id", "text_hash", "size", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), finish)).alias("finish"))
    clock = (F.col("finish") / (F.col("finish") + 1) * F.lit(float(1 << ORDER_BITS))).cast("long")
    total = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    ordered = running_total(timed.withColumn("clock", clock), [], "clock", "size", ["finish", "id", "text_hash"], "mixed")
    last = ordered.where(F.col("mixed") <= total + 0.5).agg(F.max(F.struct("finish", "id", "text_hash")).alias("last"))
    taken = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), finish),
        lambda t: F.struct(t.alias("finish"), F.col("id"), F.col("text_hash")) <= F.col("last"))
    return queued.crossJoin(F.broadcast(last)).select(
        "id", "text_hash", "size", "source_size", "target",
        F.when((F.col("size") > 0) & (F.col("target") > 0) & F.col("last").isNotNull(), taken)
        .otherwise(F.array().cast("array<double>")).alias("finishes"))


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target, and the words the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixing_plan(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.size("finishes") * F.col("size")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, sorted by virtual time, as often as the mix takes them."""
    plan = mixing_plan(docs, id_col, text_col, source_col, **settings)
    times = plan.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"),
                        F.explode("finishes").alias("_finish"))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"),
                       F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash")).dropDuplicates(["_id", "_hash"])
    same = F.col("r._hash").eqNullSafe(F.col("t._hash")) & F.col("r._id").eqNullSafe(F.col("t._id"))
    return rows.alias("r").join(times.alias("t"), same).orderBy("_finish", "r._id").select("_row.*")
