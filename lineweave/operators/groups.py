"""Groups that are kept or dropped by how many rows they have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collect_exactly(df: DataFrame, keys, value: str, k: int, out: str = "values") -> DataFrame:
    """Keys with exactly ``k`` rows, and their values in ascending order as the array ``out``.

    Of larger groups only the first ``k`` + 1 rows get as far as the array, so it never grows with a group.
    """
    keys = list(keys)
    first = Window.partitionBy(*keys).orderBy(value)
    few = df.select(*keys, value).withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k + 1)
    return few.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(out)).where(F.size(out) == k)
