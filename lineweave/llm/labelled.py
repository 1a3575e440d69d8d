"""Labelled documents to learn from, held-out rows left aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column, parts: int, part: int) -> Column:
    """True for ids whose checksum leaves ``part`` when divided by ``parts``."""
    return F.crc32(id_col.cast("string")) % parts == part


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, out: Column, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents for which ``out`` is false.

    Rows are chosen by the hash of their id, so reruns agree. The chosen ids are few enough
    to be sent to every task, hence the texts are read in one pass without a shuffle.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull() & ~out)
              .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
