"""Connected components of a graph whose links lie in a table.

Alternating star rounds: every node points its larger neighbours, then its smaller ones, to
the least node it knows, until nothing changes. Each round is a grouped minimum and a join,
so a node with very many links is never gathered in one place, and the table of links
doesn't grow. Rounds are written to the shared scratch folder, which survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.sources.store import materialize


def _least_known(pairs: DataFrame) -> DataFrame:
    """Pairs (node, other) with ``least``, the smallest of the node and all its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("_other"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "_other"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (node, other); component is its least node.

    Links of a node to itself and nulls say nothing and are skipped; an empty table gives none.
    """
    links = materialize(links.where("node <> other").distinct(), "links")
    seen = None
    while True:
        large = _least_known(_both_ways(links)).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _least_known(large)
        links = materialize(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.withColumnRenamed("other", "component").unionByName(roots)
