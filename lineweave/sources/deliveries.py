"""Resolving raw line deliveries into the current lines of each file.

A line (dataset_id, line_no) may be delivered several times; the latest non-null
delivery by ``loaded_at`` wins, null deliveries never supersede, and rows equal in
(dataset_id, line_no, loaded_at) are plain copies. Resolution is one aggregation
keyed by the line, so it partitions by line and has no hot key even when one file
holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.operators.ordered import ordered_digest, runs_of_rows, with_neighbours
from lineweave.sources.tables import spread

LINE_KEY = ("dataset_id", "line_no")


def _latest_non_null() -> Column:
    return F.max(F.when(F.col("value").isNotNull(), F.struct("loaded_at", "value")))


def current_lines(raw: DataFrame, with_source: bool = False) -> DataFrame:
    """Current lines: one row per line key with a non-null delivery.

    Columns: [source,] dataset_id, line_no, value, loaded_at, deliveries.
    ``deliveries`` counts every input row of the key, copies and null rows included.
    """
    keys = (["source"] if with_source else []) + list(LINE_KEY)
    agg = raw.groupBy(*keys).agg(_latest_non_null().alias("latest"),
                                 F.count(F.lit(1)).alias("deliveries"))
    return (agg.where(F.col("latest").isNotNull())
               .select(*keys, F.col("latest.value").alias("value"),
                       F.col("latest.loaded_at").alias("loaded_at"), "deliveries"))


def line_conflicts(raw_with_source: DataFrame) -> DataFrame:
    """Lines whose non-null deliveries carry two or more distinct values."""
    keys = ["source", *LINE_KEY]
    non_null = raw_with_source.where(F.col("value").isNotNull())
    agg = non_null.groupBy(*keys).agg(
        F.countDistinct("value").alias("versions"),
        F.min(F.struct("loaded_at", "value")).alias("first"),
        F.max(F.struct("loaded_at", "value")).alias("last"))
    return (agg.where(F.col("versions") >= 2)
               .select(*keys, "versions",
                       F.col("first.value").alias("first_value"),
                       F.col("last.value").alias("current_value"),
                       F.col("first.loaded_at").alias("first_loaded_at"),
                       F.col("last.loaded_at").alias("last_loaded_at")))


def repeated_deliveries(raw_with_source: DataFrame) -> DataFrame:
    """Input rows loaded more than once, identified by source, line key and loaded_at."""
    keys = ["source", *LINE_KEY, "loaded_at"]
    agg = raw_with_source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("value").isNotNull()).alias("has_value"))
    return agg.where(F.col("copies") >= 2).select(*keys, "copies", "has_value")


def lost_lines(raw_with_source: DataFrame) -> DataFrame:
    """Line keys all of whose deliveries are null, with their count and latest time."""
    keys = ["source", *LINE_KEY]
    agg = raw_with_source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("null_rows"),
        F.count("value").alias("value_rows"),
        F.max("loaded_at").alias("last_loaded_at"))
    return agg.where(F.col("value_rows") == 0).select(*keys, "null_rows", "last_loaded_at")


def delivery_profile(raw_with_source: DataFrame) -> DataFrame:
    """Per file: rows, null rows, repeated rows, superseded lines and time span.

    Two aggregation levels: first per line key (keeping the count of distinct rows
    and of distinct non-null delivery times), then per file.
    """
    per_line = raw_with_source.groupBy("source", *LINE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.countDistinct("loaded_at").alias("distinct_rows"),
        F.countDistinct(F.when(F.col("value").isNotNull(), F.col("loaded_at"))).alias("value_times"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return per_line.groupBy("source", "dataset_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_rows").alias("null_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count_if(F.col("value_times") >= 2).alias("superseded_lines"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"))


def line_number_gaps(current: DataFrame) -> DataFrame:
    """Per file of current lines: first and last line number, count, and how many are missing."""
    agg = current.groupBy("source", "dataset_id").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("lines"))
    return agg.withColumn("missing", F.col("last_line") - F.col("first_line") + 1 - F.col("lines"))


def line_profile(current: DataFrame) -> DataFrame:
    """Per file of current lines: counts, blank lines, code-point lengths, non-ASCII lines."""
    chars = F.length("value").cast("bigint")
    return current.groupBy("source", "dataset_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value") == "").alias("blank_lines"),
        F.max(chars).alias("max_chars"),
        F.sum(chars).alias("total_chars"),
        F.count_if(F.col("value").rlike("[^\\x00-\\x7F]")).alias("non_ascii_lines"))


def missing_line_runs(raw_with_source: DataFrame) -> DataFrame:
    """Longest stretches of line numbers without a current line, from 1 to each file's last delivered number.

    A row after the last number closes each file, so a stretch is what lies between a row and the
    current line before it.
    """
    file_key = ["source", "dataset_id"]
    lines = spread(raw_with_source, "source", *LINE_KEY).where(F.col("value").isNotNull()).select("source", *LINE_KEY).distinct()
    ends = raw_with_source.groupBy(*file_key).agg((F.max("line_no") + 1).alias("line_no"))
    rows = lines.withColumn("current", F.lit(True)).unionByName(ends.withColumn("current", F.lit(False)))
    before = F.coalesce(F.col("before.line_no"), F.lit(0))
    return with_neighbours(rows, file_key, "line_no", F.col("current"), [], before="before", table=raw_with_source).select(
        *file_key, (before + 1).alias("first_line"), (F.col("line_no") - 1).alias("last_line"),
        (F.col("line_no") - 1 - before).alias("lines")).where("lines > 0")


def lost_line_context(raw_with_source: DataFrame) -> DataFrame:
    """Each line that only arrived as null, with the nearest current lines of its file on both sides."""
    lines = spread(raw_with_source, "source", *LINE_KEY).groupBy("source", *LINE_KEY).agg(_latest_non_null()["value"].alias("value"))
    near = with_neighbours(lines, ["source", "dataset_id"], "line_no", F.col("value").isNotNull(), ["value"], "before", "after",
                           table=raw_with_source)
    return near.where(F.col("value").isNull()).select(
        "source", *LINE_KEY, F.col("before.line_no").alias("previous_line"), F.col("before.value").alias("previous_value"),
        F.col("after.line_no").alias("next_line"), F.col("after.value").alias("next_value"))


def file_digests(current: DataFrame) -> DataFrame:
    """Per file of current lines: the length of its text in bytes and a digest that equal texts share."""
    file_key = ["source", "dataset_id"]
    sizes = current.groupBy(*file_key).agg(F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"))
    return sizes.join(ordered_digest(current, file_key, "line_no", "value"), file_key)


def repeated_line_runs(current: DataFrame) -> DataFrame:
    """Stretches of two or more consecutive lines of a file that hold the same text, blank lines aside."""
    runs = runs_of_rows(current.where("value <> ''"), ["source", "dataset_id"], "line_no", "value")
    return runs.where("rows > 1").select("source", "dataset_id", F.col("first").alias("first_line"),
                                         F.col("last").alias("last_line"), F.col("rows").alias("lines"), "value")


def delivery_delay_profile(raw_with_source: DataFrame) -> DataFrame:
    """Per file and month: lines that arrived and corrections, with the median and longest delay of each.

    A delay is counted in whole seconds since the first delivery of the file. Equal delays are
    counted before they are ordered, so a month of a file has at most as many rows as seconds.
    """
    file_key = ["source", "dataset_id"]
    monthly = [*file_key, "month"]
    kind, month = [*monthly, "correction"], F.trunc("loaded_at", "month").alias("month")
    # One row per file and month, so that the rows of a long file meet its start in as many tasks as it has months.
    starts = raw_with_source.groupBy(*file_key, month).agg(F.min("loaded_at").alias("first")).select(
        *monthly, F.min("first").over(Window.partitionBy(*file_key)).alias("start"))
    versions = spread(raw_with_source, "source", *LINE_KEY).where(F.col("value").isNotNull()).select(
        "source", *LINE_KEY, "value", "loaded_at").distinct()
    before = F.lag("value").over(Window.partitionBy("source", *LINE_KEY).orderBy("loaded_at"))
    arrivals = versions.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("value"))).select(
        *file_key, month, F.col("before").isNotNull().alias("correction"), "loaded_at")
    delays = spread(arrivals, *monthly, table=raw_with_source).join(starts, monthly).groupBy(
        *kind, F.timestamp_diff("SECOND", "start", "loaded_at").alias("delay")).agg(F.count("*").alias("rows"))
    ordered = Window.partitionBy(*kind).orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = delays.withColumn("reached", F.sum("rows").over(ordered)).withColumn(
        "total", F.sum("rows").over(Window.partitionBy(*kind)))

    def of(correction: bool, name: str) -> list[Column]:
        here = F.col("correction") == correction
        return [F.coalesce(F.sum(F.when(here, F.col("rows"))), F.lit(0)).alias(f"{name}s"),
                F.min(F.when(here & (2 * F.col("reached") >= F.col("total")), F.col("delay"))).alias(f"{name}_delay_median"),
                F.max(F.when(here, F.col("delay"))).alias(f"{name}_delay_max")]

    return reached.groupBy(*file_key, "month").agg(*of(False, "line"), *of(True, "correction"))
