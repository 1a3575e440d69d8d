"""Keeping a stored current-lines table up to date by merging batches of deliveries.

The table holds each line's latest non-null delivery. Batches are consecutive time ranges. A second
table holds, for each merged batch, how many rows it had and a sum of their hashes. A later run
merges exactly those batches whose rows have changed since, so deliveries that arrive late, in an
old range, a new file or a rewritten one, are never missed. A batch is noted after its merge, so
after a stop it is merged again, which changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.sources.keyed import KeyedTable

KEY = ["source", "dataset_id", "line_no"]
SCHEMA = "source string, dataset_id string, line_no bigint, value string, loaded_at timestamp_ntz"
BATCH_SCHEMA = "unit string, start timestamp_ntz, rows bigint, hashes decimal(38,0)"
LINES_PER_BUCKET = 4096


def line_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """The current-lines table at ``path``; neighbouring lines of a file share a bucket."""
    block = F.floor(F.col("line_no") / LINES_PER_BUCKET)
    return KeyedTable(spark, f"{path}/lines", SCHEMA, KEY, "loaded_at", [F.col("source"), F.col("dataset_id"), block], buckets)


def delivered(raw: DataFrame) -> DataFrame:
    """Deliveries that hold a line; null copies never change the table."""
    return raw.where(F.col("value").isNotNull()).select(*KEY, "value", "loaded_at")


def batch_sums(raw: DataFrame, unit: str) -> DataFrame:
    """Per calendar ``unit`` with deliveries: its start, and what its rows add up to."""
    hashes = F.xxhash64(*KEY, "value", "loaded_at").cast("decimal(38,0)")
    return raw.groupBy(F.date_trunc(unit, "loaded_at").cast("timestamp_ntz").alias("start")).agg(
        F.count("*").alias("rows"), F.sum(hashes).cast("decimal(38,0)").alias("hashes")).withColumn("unit", F.lit(unit))


def between(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Deliveries from ``start`` up to ``end``, by limits that the scan can use to skip row groups."""
    first, last = (F.lit(str(t)).cast("timestamp_ntz") for t in (start, end))
    return raw.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < last))


def merge_in_batches(store: KeyedTable, raw: DataFrame, unit: str = "month") -> DataFrame:
    """Merge every batch of ``raw`` that ``store`` doesn't hold as it is now."""
    merged = KeyedTable(store.spark, f"{store.path}-batches", BATCH_SCHEMA, ["unit", "start"], buckets=1)
    new = batch_sums(raw, unit).join(merged.table(), ["unit", "start", "rows", "hashes"], "left_anti")
    for batch in new.withColumn("end", F.timestamp_add(unit.upper(), F.lit(1), "start")).orderBy("start").collect():
        store.upsert(delivered(between(raw, batch["start"], batch["end"])))
        merged.upsert(store.spark.createDataFrame([(unit, batch["start"], batch["rows"], batch["hashes"])], BATCH_SCHEMA))
    return store.table()
