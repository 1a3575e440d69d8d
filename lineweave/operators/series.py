"""Making rows of number series, long ones by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20


def expand_series(df: DataFrame, first: Column, last: Column, out: str, chunk: int = CHUNK) -> DataFrame:
    """Each row of ``df`` once for every whole number from ``first`` to ``last``, both included.

    A series of more than ``chunk`` numbers is cut into chunks, which are dealt to all tasks before
    rows are made of them. Rows whose bounds are null or crossed give nothing. ``df`` is read twice,
    so it should be stored.
    """
    bounded = df.withColumn("_first", first.cast("bigint")).withColumn("_last", last.cast("bigint")).where("_first <= _last")
    short, tasks = F.col("_last") - F.col("_first") < chunk, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (bounded.where(~short).withColumn("_first", F.explode(F.sequence("_first", "_last", F.lit(chunk).cast("bigint"))))
             .withColumn("_last", F.least("_last", F.col("_first") + (chunk - 1))).repartition(tasks, "_first"))
    return bounded.where(short).unionByName(dealt).withColumn(out, F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")
