"""Writing result tables so that reruns replace rather than append."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lineweave.session import fresh_scratch_path, table_location


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path``; a rerun replaces the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_whole_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a derived table (checks, quarantines) that a rerun replaces entirely."""
    return replace_table(df, table_location(spark, name))


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared scratch area and read it back.

    This cuts the lineage of iterative jobs in one write job; the copy survives the
    loss of executors, unlike cached blocks.
    """
    spark = df.sparkSession
    path = fresh_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
