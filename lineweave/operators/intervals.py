"""Interval joins, interval merging and remapping interval sets through stages.

All intervals are half-open [lo, hi) over non-negative integers. Containment joins go
through dyadic blocks (``functions.intervals``), so they are hash equi-joins on (key,
level, block), whatever mix of tiny and huge intervals the data holds. Remapping cuts each
stage into numbered segments, and joins on their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineweave.functions.intervals import cover_blocks, probe_blocks
from lineweave.operators.running import numbered_in_order, running_max_by_value
from lineweave.sources.store import materialize


def containment_join(points: DataFrame, x: str, intervals: DataFrame, keys, levels: str = "levels",
                     lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Inner join of each point with every interval of the same ``keys`` containing it.

    Both frames carry a ``levels`` column (equal within a key) saying how many block
    levels cover their values. Columns other than the join helpers are kept from
    both sides, so their names must differ apart from ``keys``.
    """
    keys = list(keys)
    probes = points.withColumn("_b", F.explode(probe_blocks(F.col(x), F.col(levels))))
    probes = probes.select("*", F.col("_b.level").alias("_level"), F.col("_b.block").alias("_block")).drop("_b", levels)
    cover = intervals.withColumn("_b", F.explode(cover_blocks(F.col(lo), F.col(hi), F.col(levels))))
    cover = cover.select("*", F.col("_b.level").alias("_level"), F.col("_b.block").alias("_block")).drop("_b")
    return probes.join(cover, keys + ["_level", "_block"]).drop("_level", "_block")


def merge_intervals(df: DataFrame, keys, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Union of the intervals of each key as maximal disjoint intervals; touching ones merge.

    A running maximum of ``hi`` over earlier intervals (ordered by lo) marks where a new
    merged interval starts. The window is partitioned by ``keys``, and the final
    grouping reuses that partitioning.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(lo, hi)
    prev_hi = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = df.select(*keys, lo, hi).withColumn(
        "_new", (prev_hi.isNull() | (F.col(lo) > prev_hi)).cast("int"))
    grouped = marked.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy(*keys, "_grp").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_grp")


def merge_intervals_by_blocks(df: DataFrame, keys, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """``merge_intervals`` for keys that may hold very many intervals, such as all rules
    of a file's stage: no window partition ever holds more than 2^16 rows.

    Intervals are reduced to one per distinct ``lo`` (the longest); one starts a
    merged piece when its lo exceeds every earlier hi, and each belongs to the piece
    of the latest start at or before it. Both are running maxima ordered by value
    (``running_max_by_value``), which reads its input once per block level, so each
    input is written to the scratch area first and no plan is recomputed per level.
    Values must be non-negative.
    """
    keys = list(keys)
    per_lo = materialize(df.groupBy(*keys, lo).agg(F.max(hi).alias(hi)), "interval-starts")
    prev = running_max_by_value(per_lo, keys, lo, hi, "_prev_hi")
    starts = materialize(prev.withColumn(
        "_start", F.when(F.col("_prev_hi").isNull() | (F.col(lo) > F.col("_prev_hi")), F.col(lo))), "interval-flags")
    pieces = running_max_by_value(starts, keys, lo, "_start", "_piece", inclusive=True)
    return pieces.groupBy(*keys, "_piece").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_piece")


#: Segments are also cut at the borders of equal blocks of a file's values: at least so many, and
#: more for files with more rules and intervals than that many blocks should hold.
BLOCKS = 32
ROWS_PER_BLOCK = 1 << 12


def numbered_segments(rules: DataFrame, extents: DataFrame, stages, file_key: str) -> DataFrame:
    """Every stage of every file cut where a rule begins or ends, and at the borders of blocks.

    ``rules`` has file_key, stage_no, lo and hi; ``extents`` has, per file, a bound ``extent``
    above all its values and the ``shift`` that gives a value's block. Result: file_key,
    stage_no, n (from 1 in order), s_lo and s_hi (null after the last).
    """
    key = [file_key, "stage_no"]
    borders = extents.select(
        file_key, F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage_no"),
        F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.call_function("shiftright", "extent", F.col("shift"))),
                              lambda b: F.call_function("shiftleft", b, F.col("shift")))).alias("s_lo"))
    ends = rules.select(*key, F.explode(F.array("lo", "hi")).alias("s_lo"))
    return materialize(numbered_in_order(borders.unionByName(ends).distinct(), key, "s_lo", "n", "s_hi").select(
        *key, "n", "s_lo", "s_hi"), "segments")


def covered_segments(rules: DataFrame, segments: DataFrame, file_key: str) -> DataFrame:
    """``rules`` once for each segment they cover, with its number ``n``.

    As rules begin and end where segments do, they find their segments by equality.
    """
    key = [file_key, "stage_no"]

    def at(column: str, name: str) -> DataFrame:
        return segments.select(*key, F.col("s_lo").alias(column), F.col("n").alias(name))

    return rules.join(at("lo", "_first"), [*key, "lo"]).join(at("hi", "_end"), [*key, "hi"]).withColumn(
        "n", F.explode(F.sequence(F.col("_first"), F.col("_end") - 1))).drop("_first", "_end")


def stage_segments(rules: DataFrame, extents: DataFrame, stages, file_key: str) -> DataFrame:
    """One row per segment and distinct shift of the rules covering it (0 where none does).

    Columns: file_key, stage_no, n, s_lo, s_hi, delta. Rules with the same shift are merged first,
    so rules that overlap give no more rows than the different places they send values to.
    """
    rules = materialize(merge_intervals(rules, [file_key, "stage_no", "delta"]), "merged-rules")
    segments, key = numbered_segments(rules, extents, stages, file_key), [file_key, "stage_no", "n"]
    shifts = covered_segments(rules, segments, file_key).select(*key, "delta").distinct()
    return segments.join(shifts, key, "left").withColumn("delta", F.coalesce("delta", F.lit(0).cast("bigint")))


def file_extents(starts: DataFrame, rules: DataFrame, file_key: str) -> DataFrame:
    """Per file: ``extent``, above every value that ``starts`` can reach, and the ``shift`` of its blocks."""
    tops = F.greatest(F.col("hi"), F.col("hi") + F.col("delta"))
    reach = starts.select(file_key, F.col("hi").alias("top")).unionByName(rules.select(file_key, tops.alias("top")))
    blocks = F.greatest(F.lit(BLOCKS), F.ceil(F.col("rows") / ROWS_PER_BLOCK))
    return reach.groupBy(file_key).agg(F.max("top").alias("extent"), F.count("*").alias("rows")).withColumn(
        "shift", F.greatest(F.length(F.bin("extent")) - F.length(F.bin(blocks)) + 1, F.lit(0))).drop("rows")


def shifted_pieces(current: DataFrame, segments: DataFrame, keys, file_key: str) -> DataFrame:
    """The intervals in ``current`` (keys, lo, hi, shift) cut by one stage's ``segments``, each piece with its ``delta``.

    An interval reaches from the segment of its first value to that of its last. Both are found
    by sorting values and segment starts together; as a segment starts at every block's border,
    each block of a file is sorted on its own.
    """
    block = F.call_function("shiftright", "x", F.col("shift"))
    probes = current.withColumn("x", F.explode(F.array("lo", F.col("hi") - 1)))
    shifts = current.select(file_key, "shift").distinct()
    starts = segments.select(file_key, F.col("s_lo").alias("x"), "n").join(shifts, file_key)
    so_far = Window.partitionBy(file_key, block).orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = probes.unionByName(starts, allowMissingColumns=True).withColumn("at", F.max("n").over(so_far)).where("lo is not null")
    reach = found.groupBy(*keys, "shift", "lo", "hi").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    parts = reach.withColumn("n", F.explode(F.sequence("first", "last"))).join(segments, [file_key, "n"])
    low, high = F.greatest("lo", "s_lo"), F.least(F.col("hi"), F.coalesce("s_hi", "hi"))
    return parts.select(*keys, "shift", low.alias("lo"), high.alias("hi"), "delta")


def images(current: DataFrame, segments: DataFrame, keys, file_key: str) -> DataFrame:
    """Images of the intervals in ``current`` (keys, lo, hi, shift) under one stage's ``segments``."""
    return shifted_pieces(current, segments, keys, file_key).select(
        *keys, "shift", (F.col("lo") + F.col("delta")).alias("lo"), (F.col("hi") + F.col("delta")).alias("hi"))


def combined_shifts(rules: DataFrame, stages, file_key: str = "dataset_id") -> DataFrame:
    """All stages as one: per value, the shifts that lead from it straight to its last values.

    ``rules`` is as for ``remap_through_stages``. Result: file_key, lo, hi and shift, one row for
    each shift of the longest intervals whose values share all their shifts. Intervals that only
    keep their values are left out. Values travel in groups of equal shift so far, so ways that
    meet again are followed once.
    """
    rules = materialize(rules.where("lo < hi").select(file_key, "stage_no", "lo", "hi", "delta"), "rules")
    whole = rules.groupBy(file_key).agg(F.lit(0).cast("bigint").alias("lo"), F.max("hi").alias("hi"))
    extents = materialize(file_extents(whole, rules, file_key), "extents")
    segments = materialize(stage_segments(rules, extents, stages, file_key), "stage-segments")
    moved = [file_key, "moved"]
    current = materialize(whole.join(extents.select(file_key, "shift"), file_key).withColumn("moved", F.lit(0).cast("bigint")), "stage")
    for stage in stages:
        pieces = shifted_pieces(current, segments.where(F.col("stage_no") == stage).drop("stage_no"), moved, file_key)
        current = materialize(merge_intervals(pieces.select(
            file_key, "shift", (F.col("moved") + F.col("delta")).alias("moved"), (F.col("lo") + F.col("delta")).alias("lo"),
            (F.col("hi") + F.col("delta")).alias("hi")), [*moved, "shift"]), "stage")
    # Intervals of one shift never touch, so the set of shifts changes wherever one of them begins or ends.
    found = materialize(current.select(*moved, F.lit(0).alias("stage_no"), (F.col("lo") - F.col("moved")).alias("lo"),
                                       (F.col("hi") - F.col("moved")).alias("hi")), "shifts")
    pieces = numbered_segments(found, whole.select(file_key, F.col("hi").alias("extent"), F.lit(62).alias("shift")), [0], file_key)
    sets = covered_segments(found, pieces, file_key).select(*moved, "n").withColumn(
        "changes", F.bool_or(F.col("moved") != 0).over(Window.partitionBy(file_key, "n")))
    return sets.where("changes").join(pieces, [file_key, "n"]).select(
        file_key, F.col("s_lo").alias("lo"), F.col("s_hi").alias("hi"), F.col("moved").alias("shift"))


def remap_through_stages(starts: DataFrame, rules: DataFrame, stages, keys, file_key: str = "dataset_id",
                         every_stage: bool = True) -> DataFrame:
    """Send interval sets through ordered stages of shift rules.

    ``starts``: keys (including ``file_key``), lo, hi - the set at stage 0 per key.
    ``rules``: file_key, stage_no, lo, hi, delta - a value x with lo <= x < hi maps to
    x + delta under every rule covering it; values no rule of the stage covers keep
    their value. ``stages`` is the ordered list of stage numbers.

    Result: keys, stage_no, lo, hi - the maximal disjoint intervals of the set after
    each stage (with stage 0, the merged start set), or only after the last stage
    when ``every_stage`` is False. Each stage's set is written to the scratch area, which
    keeps plans small and computes no stage twice.
    """
    keys = list(keys)
    rules = materialize(rules.where(F.col("lo") < F.col("hi")).select(file_key, "stage_no", "lo", "hi", "delta"), "rules")
    starts = materialize(starts.where(F.col("lo") < F.col("hi")).select(*keys, "lo", "hi"), "starts")
    extents = materialize(file_extents(starts, rules, file_key), "extents")
    segments = materialize(stage_segments(rules, extents, stages, file_key), "stage-segments")
    current = merge_intervals(starts.join(extents.select(file_key, "shift"), file_key), keys + ["shift"])
    out = []
    for stage in [0, *stages]:
        if stage:
            current = merge_intervals(
                images(current, segments.where(F.col("stage_no") == stage).drop("stage_no"), keys, file_key), keys + ["shift"])
        current = materialize(current, "stage")
        out.append(current.select(*keys, F.lit(stage).alias("stage_no"), "lo", "hi"))
    if not every_stage:
        return out[-1]
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
