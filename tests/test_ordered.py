import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lineweave.operators.ordered import ordered_digest, runs_of_rows, with_neighbours
from lineweave.sources import deliveries as dl
from lineweave.sources.tables import spread

SCHEMA = "source string, dataset_id string, line_no bigint, value string, loaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def rows():
    """Made-up rows with gaps in their places, long stretches of one label, and labels that are null."""
    rng = random.Random(3)
    return [(k, i, rng.choice(["x", "x", "x", None, "y"])) for k in "ab" for i in range(1, 200) if rng.random() < 0.8]


def test_neighbours_equal_a_loop(spark, rows):
    df = spark.createDataFrame(rows, "k string, pos bigint, v string")
    got = with_neighbours(df, ["k"], "pos", F.col("v") == "y", ["v"], "before", "after", block_size=6)
    for key, pos, _, before, after in got.collect():
        hits = [p for k, p, v in rows if k == key and v == "y"]
        assert (before and before["pos"]) == max((p for p in hits if p < pos), default=None)
        assert (after and after["pos"]) == min((p for p in hits if p > pos), default=None)


@pytest.mark.parametrize("block_size", [5, 1 << 16])
def test_runs_equal_a_loop(spark, rows, block_size):
    df = spark.createDataFrame(rows, "k string, pos bigint, v string")
    expected = []
    for key, pos, label in rows:
        last = expected[-1] if expected else None
        if last and last[0] == key and last[3] == pos - 1 and last[1] == label:
            last[3:] = [pos, last[4] + 1]
        else:
            expected.append([key, label, pos, pos, 1])
    got = runs_of_rows(df, ["k"], "pos", "v", block_size).collect()
    assert sorted(map(repr, map(list, got))) == sorted(map(repr, expected))


def digest_by_hand(text):
    """The digest of a whole text, from its lines one after the other."""
    total = 0
    for place, line in enumerate(text.split("\n")[:-1], 1):
        total ^= int(hashlib.sha256(f"{place}\n{line}".encode()).hexdigest()[:32], 16)
    return f"{total:032x}"


def test_digests_depend_on_the_text_alone(spark):
    texts = {"a": ["one", "", "two é"], "b": ["one", "", "two é"], "c": ["", "one", "two é"], "d": ["one", "two é"], "e": [""],
             "f": ["x"] * 40, "g": ["x"] * 41}
    rows = [(k, 3 * i + len(k + "b") * (k == "b"), v) for k, vs in texts.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v string")
    got = dict(map(tuple, ordered_digest(df, ["k"], "pos", "v", block_size=4).collect()))
    assert got == {k: digest_by_hand("".join(v + "\n" for v in vs)) for k, vs in texts.items()}
    assert got["a"] == got["b"] and len(set(got.values())) == len(texts) - 1


def test_missing_stretches_and_context_across_blocks(spark):
    """A made-up file whose lines 3 to 200,000 are missing, one of them delivered as null."""
    rows = [("t", "a", 2, "two", None), ("t", "a", 70_000, None, None), ("t", "a", 200_001, "far", None),
            ("t", "a", 200_003, None, None), ("t", "b", 3, None, None), ("t", "c", 1, "", None)]
    raw = spark.createDataFrame(rows, SCHEMA).withColumn("loaded_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    assert sorted(tuple(r)[1:] for r in dl.missing_line_runs(raw).collect()) == [
        ("a", 1, 1, 1), ("a", 3, 200_000, 199_998), ("a", 200_002, 200_003, 2), ("b", 1, 3, 3)]
    assert sorted(tuple(r)[1:] for r in dl.lost_line_context(raw).collect()) == [
        ("a", 70_000, 2, "two", 200_001, "far"), ("a", 200_003, 200_001, "far", None, None), ("b", 3, None, None, None, None)]


def test_no_frame_reaches_to_the_end_of_a_block(spark, capsys):
    """Such frames take time by the square of a block's rows."""
    df = spark.createDataFrame([("a", 1, "x")], "k string, pos bigint, v string")
    with_neighbours(df, ["k"], "pos", F.col("v") == "y", ["v"], "before", "after").explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_tasks_grow_with_the_table(spark):
    """Made-up numbers, dealt out a few to a task."""
    rows = spark.range(1000).withColumn("v", F.col("id") % 500)
    many = spread(rows, "v", per_task=10)
    assert many.rdd.getNumPartitions() == 100 and sorted(many.collect()) == sorted(rows.collect())
    assert spread(rows, "v", per_task=1000) is rows
    assert spread(rows.where("id < 5"), "v", table=rows, per_task=20).rdd.getNumPartitions() == 50
