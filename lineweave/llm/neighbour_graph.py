"""Nearest neighbours by a neighbour graph, built by NN-descent and searched greedily.

Neighbours of neighbours are likely neighbours. Starting from rough lists, every round joins
each vector with the vectors around it, compares these with one another, and lets each keep
its nearest, until no list gets better. Only vectors whose surroundings changed are joined again.
Rough lists come from cells: each vector joins the cells of its nearest pivots (a sample of
bounded size) and is compared within them; large cells are compared block against block.

A search keeps the nearest vectors found so far for each query, follows the links of those it
hasn't followed yet, and ends when none of the nearest is left to follow. All queries advance
together, one round of joins at a time; vectors met in earlier rounds are only looked up.

Equal vectors are one node of the graph and are told apart only in the answer, so a vector
that very many rows share is no hot spot.

Defined results: vectors that are null, empty, zero or hold null or non-finite components take
no part, nor do those of another length than most (of the shorter one, if two are as common); with fewer candidates than asked for, all are returned; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineweave.session import fresh_scratch_path
from lineweave.sources.store import materialize

LINKS = 16
CELLS = 6
CELL_SIZE = 512
MAX_PIVOTS = 1 << 14
BLOCK = 4096
BEAM = 128
ANSWERS = 10


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two arrays.

    They are taken around the middle of the second, so that groups far from zero keep their precision.
    """
    middle = b.mean(0)
    a, b = a - middle, b - middle
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def stack(vectors, kind=np.float32) -> np.ndarray:
    data = b"".join(vectors)
    return np.frombuffer(data, kind).reshape(len(vectors), -1).astype(np.float32)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, data) of the rows that take part; data holds the vector's 32-bit floats."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.asarray(v, np.float32).tobytes())

    usable = table.where(finite & F.exists(vector_col, lambda x: x != 0))
    length = F.size(vector_col)
    common = usable.groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(length == (common["n"] if common else 0)).select(
        F.col(id_col).alias("id"), pack(F.col(vector_col)).alias("data"))


def distinct_nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """(node, data, ids): one row per distinct vector with the smallest ids that have it."""
    first = Window.partitionBy("data").orderBy("id")
    few = vectors.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= copies)
    return few.groupBy("data").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        F.col("ids")[0].alias("node"), "data", "ids")


def nearest_lists(members: np.ndarray, vectors: np.ndarray, links: int) -> pd.DataFrame:
    """For each member its nearest others, with squared distances.

    Those of the nearest are taken from the two vectors alone, so that a pair has the same one in every group.
    """
    k = min(links, len(members) - 1)
    if k < 1:
        return pd.DataFrame(columns=["node", "others", "gaps"])
    others, gaps = [], []
    for at in range(0, len(members), 1024):
        gap = distances(vectors[at:at + 1024], vectors)
        gap[np.arange(len(gap)), np.arange(at, at + len(gap))] = np.inf
        near = np.argpartition(gap, k - 1, axis=1)[:, :k]
        others += list(members[near])
        gaps += list(((vectors[at:at + 1024, None] - vectors[near]) ** 2).sum(2))
    return pd.DataFrame({"node": members, "others": others, "gaps": gaps})


LISTS = "node long, others array<long>, gaps array<float>"


def merged_lists(lists: DataFrame, links: int) -> DataFrame:
    """(node, others, gaps) with the nearest ``links`` of all lists of a node."""
    pairs = F.arrays_zip(F.col("gaps").alias("gap"), F.col("others").alias("other"))
    nearest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(pairs)))), 1, links)
    return lists.groupBy("node").agg(nearest.alias("n")).select(
        "node", F.col("n.other").alias("others"), F.col("n.gap").alias("gaps"))


def lists_in_cells(nodes: DataFrame, links: int) -> DataFrame:
    """Rough neighbour lists from comparisons within cells around pivots."""
    count = nodes.count()
    wanted = min(MAX_PIVOTS, max(1, count // CELL_SIZE))
    pivots = stack([r[0] for r in nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).select("data").collect()] or [b""])

    @F.pandas_udf("array<int>")
    def cells(data: pd.Series) -> pd.Series:
        take, found = min(CELLS, len(pivots)), []
        for at in range(0, len(data), 1024):
            gap = distances(stack(data[at:at + 1024]), pivots)
            found += list(np.argpartition(gap, take - 1, axis=1)[:, :take].astype(np.int32))
        return pd.Series(found)

    if not count:
        return nodes.sparkSession.createDataFrame([], LISTS)
    placed = materialize(nodes.select("node", "data", F.explode(cells("data")).alias("cell")), "cells")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return nearest_lists(frame["node"].to_numpy(), stack(frame["data"]), links)

    return merged_lists(block_pairs(placed).groupBy("cell", "low", "high").applyInPandas(compare, LISTS), links)


def block_pairs(placed: DataFrame, block: int = BLOCK) -> DataFrame:
    """Members of cells with the pairs of blocks (``low``, ``high``) in which they meet all others of the cell."""
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    split = placed.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (F.col("parts") == 1) | (p != F.col("part"))))
    return split.select("cell", "node", "data", "part", other.alias("other")).select(
        "cell", "node", "data", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def surroundings(graph: DataFrame, links: int) -> DataFrame:
    """(node, others): links of each node and the nearest of those that lead to it, by id."""
    forward = graph.select("node", F.explode(F.arrays_zip("others", "gaps")).alias("l")).select(
        "node", F.col("l.others").alias("other"), F.col("l.gaps").alias("gap"))
    nearest = Window.partitionBy("other").orderBy("gap", "node")
    back = forward.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= links)
    both = forward.select("node", "other").unionAll(back.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return both.groupBy("node").agg(F.array_sort(F.collect_set("other")).alias("others"))


def descend(graph: DataFrame, nodes: DataFrame, links: int, around: DataFrame | None = None) -> DataFrame:
    """One round: all vectors around a node are compared with one another and improve their lists.

    ``around`` are the surroundings to compare, by default those of all nodes.
    """
    around = surroundings(graph, links) if around is None else around
    around = around.select("node", F.explode(F.concat(F.array("node"), "others")).alias("other")).join(
        nodes.select(F.col("node").alias("other"), "data"), "other")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node", kind="stable")
        owner, members, vectors = frame["node"].to_numpy(), frame["other"].to_numpy(), stack(frame["data"])
        edges = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))
        found = [nearest_lists(members[a:b], vectors[a:b], links // 2) for a, b in zip(edges, [*edges[1:], len(owner)])]
        return pd.concat([f for f in found if len(f)] or found[:1])

    groups = max(1, nodes.count() // CELL_SIZE)
    better = around.groupBy(F.pmod(F.xxhash64("node"), F.lit(groups))).applyInPandas(compare, LISTS)
    return merged_lists(graph.unionByName(better), links)


def moved_nodes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` whose node has other ``others`` than in ``before``."""
    old = before.select("node", F.col("others").alias("old"))
    return after.join(old, "node", "left").where(~F.col("others").eqNullSafe(F.col("old"))).drop("old")


def neighbour_graph(nodes: DataFrame, links: int = LINKS) -> DataFrame:
    """(node, others): the links of each node.

    Vectors that were compared around a node are compared there again only when others have come or gone.
    """
    graph = materialize(lists_in_cells(nodes, links), "graph")
    around = moved = materialize(surroundings(graph, links), "around")
    while not moved.isEmpty():
        graph = materialize(descend(graph, nodes, links, moved), "graph")
        before, around = around, materialize(surroundings(graph, links), "around")
        moved = materialize(moved_nodes(before, around), "moved")
    return around


def euclidean(a: str, b: str) -> Column:
    """Distance between two columns of packed vectors, in double precision."""
    @F.pandas_udf("double")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (stack(v).astype(np.float64) for v in (a, b))
        return pd.Series(np.sqrt(((x - y) ** 2).sum(1)))

    return distance(a, b)


def greedy_search(queries: DataFrame, graph: DataFrame, nodes: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query_id, node, gap): the nearest nodes found for each query (query_id, query, start)."""
    spark, vectors = nodes.sparkSession, nodes.select(F.col("node").alias("other"), "data")
    targets = materialize(queries.select("query_id", "query"), "queries")
    nearest = Window.partitionBy("query_id").orderBy("gap", "node")
    fresh, best, met, number = queries.select("query_id", F.col("start").alias("other")), None, fresh_scratch_path(spark, "met"), 0
    while True:
        measured = fresh.join(vectors, "other").join(targets, "query_id").select(
            "query_id", F.col("other").alias("node"), euclidean("query", "data").alias("gap"), F.lit(True).alias("new"))
        found = materialize(measured, "found")
        if found.isEmpty():
            return best.select("query_id", "node", "gap")
        found.select("query_id", "node").write.parquet(f"{met}/round={number}")
        both = found if best is None else best.withColumn("new", F.lit(False)).unionByName(found)
        best = materialize(both.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= beam).drop("_rank"), "best")
        known = spark.read.schema("query_id long, node long").parquet(met).select("query_id", F.col("node").alias("other"))
        fresh = (best.where("new").join(graph, "node").select("query_id", F.explode("others").alias("other")).distinct()
                 .join(known, ["query_id", "other"], "left_anti"))
        number += 1


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector its ten nearest others, with rank and Euclidean distance."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    nodes = materialize(distinct_nodes(vectors, ANSWERS + 1), "nodes")
    queries = vectors.where("id % 100 = 0").select(F.col("id").alias("query_id"), F.col("data").alias("query")).join(
        nodes.select(F.col("data").alias("query"), F.col("node").alias("start")), "query")
    queries = materialize(queries, "queries")
    if queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    met = greedy_search(queries, neighbour_graph(nodes), nodes)
    best = Window.partitionBy("query_id").orderBy("gap", "node")
    near = met.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= ANSWERS + 1)
    order = Window.partitionBy("query_id").orderBy("gap", "vec_id")
    return (near.join(nodes.select("node", "ids"), "node").select("query_id", F.explode("ids").alias("vec_id"), "gap")
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ANSWERS)
            .select("query_id", "rank", "vec_id", F.col("gap").alias("score")))
