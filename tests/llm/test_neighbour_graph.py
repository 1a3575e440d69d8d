import numpy as np
import pytest
from pyspark.sql import functions as F

from lineweave.llm import neighbour_graph as ng


def write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, data string").write.parquet(f"{folder}/embeddings.parquet")


def answers(spark, folder):
    found = {}
    for r in ng.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


def test_recall_copies_and_unusable_vectors(spark, tmp_folder):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12)).astype("f4")
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, None), (1100, [0.0] * 12, None), (1200, [float("nan")] * 12, None), (1300, [None] * 12, None)]
    write(spark, tmp_folder, rows)
    found, hits = answers(spark, tmp_folder), 0
    assert sorted(found) == list(range(0, 900, 100))
    for query, near in found.items():
        gaps = np.sqrt(((vectors.astype("f8") - vectors[query].astype("f8")) ** 2).sum(1))
        gaps[query] = np.inf
        best = np.lexsort((np.arange(900), gaps))[:10]
        hits += len({int(b) for b in best} & {v for v, _ in near})
        assert [s for _, s in near] == pytest.approx([gaps[v] for v, _ in near])
        assert near == sorted(near, key=lambda x: (x[1], x[0])) and len(near) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert [v for v, _ in found[300]] == list(range(301, 311))


def test_many_cells_some_of_them_split(spark, tmp_folder, monkeypatch):
    """Tight made-up groups far from zero, one holding a third of all vectors, in cells split into small blocks."""
    monkeypatch.setattr(ng, "CELL_SIZE", 64)
    monkeypatch.setattr(ng.block_pairs, "__defaults__", (100,))
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16)) * 50 + 300
    group = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(0, 40, 3000))
    vectors = (centres[group] + rng.normal(size=(3000, 16))).astype("f4")
    write(spark, tmp_folder, [(i, v.tolist(), None) for i, v in enumerate(vectors)] + [(3100, [1.0, 2.0], None)])
    found, hits = answers(spark, tmp_folder), 0
    for query, near in found.items():
        gaps = np.sqrt(((vectors.astype("f8") - vectors[query].astype("f8")) ** 2).sum(1))
        gaps[query] = np.inf
        hits += len({int(b) for b in np.argsort(gaps)[:10]} & {v for v, _ in near})
    assert len(found) == 30 and hits >= 0.95 * 300


def test_blocks_of_a_cell_meet_in_pairs(spark):
    placed = spark.range(50).select((F.col("id") % 2).cast("int").alias("cell"), F.col("id").alias("node"), F.lit(b"").alias("data"))
    groups = {}
    for r in ng.block_pairs(placed, 7).collect():
        groups.setdefault((r["cell"], r["low"], r["high"]), set()).add(r["node"])
    together = {(a, b) for members in groups.values() for a in members for b in members}
    assert together == {(a, b) for a in range(50) for b in range(50) if a % 2 == b % 2}


def test_few_or_no_candidates(spark, tmp_folder):
    write(spark, tmp_folder + "/few", [(0, [1.0, 0.0], None), (1, [0.0, 1.0], None), (2, [1.0, 1.0], None)])
    assert [v for v, _ in answers(spark, tmp_folder + "/few")[0]] == [2, 1]
    write(spark, tmp_folder + "/none", [])
    assert answers(spark, tmp_folder + "/none") == {}


def test_graph_is_done_when_no_list_gets_better(spark, monkeypatch):
    """The last round leaves every list as it was, however few of them the round before had changed."""
    monkeypatch.setattr(ng, "CELL_SIZE", 32)
    monkeypatch.setattr(ng, "CELLS", 2)
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype("f4")
    nodes = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(vectors)], "node long, data binary")
    graphs, descend = [], ng.descend

    def recorded(graph, *args):
        graphs.append(graph)
        return descend(graph, *args)

    monkeypatch.setattr(ng, "descend", recorded)
    ng.neighbour_graph(nodes, 6)
    last = graphs[-1]
    assert len(graphs) > 2 and ng.moved_nodes(last, descend(last, nodes, 6)).isEmpty()


def test_only_changed_surroundings_are_compared_again(spark):
    """One list of a made-up ring of links gets better: what stays around other nodes isn't compared again."""
    ring = {n: [(n + 1) % 40, (n + 2) % 40] for n in range(40)}
    before, after = (spark.createDataFrame([(n, others, [1.0, 2.0]) for n, others in links.items()], ng.LISTS)
                     for links in (ring, ring | {0: [1, 20]}))
    moved = ng.moved_nodes(ng.surroundings(before, 2), ng.surroundings(after, 2))
    assert {r["node"]: r["others"] for r in moved.collect()} == {0: [1, 20, 38, 39], 2: [1, 3, 4], 20: [0, 19, 21, 22]}
