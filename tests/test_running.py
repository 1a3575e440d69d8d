import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lineweave.operators.running import numbered_in_order, running_count, running_max_before, running_max_by_value


def frame(spark):
    rng = random.Random(2)
    rows = [(k, i, rng.random() < 0.3, rng.randrange(0, 100)) for k in ("a", "b") for i in rng.sample(range(500), 120)]
    return spark.createDataFrame(rows, "k string, pos bigint, hit boolean, v bigint")


def test_running_count_matches_plain_window(spark):
    df = frame(spark)
    got = running_count(df, ["k"], "pos", F.col("hit"), "n", block_size=7)
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.withColumn("n", F.count_if("hit").over(w))
    assert sorted(got.select("k", "pos", "n").collect()) == sorted(exp.select("k", "pos", "n").collect())


def test_running_max_before_matches_plain_window(spark):
    df = frame(spark)
    got = running_max_before(df, ["k"], "pos", "v", "m", block_size=5)
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.select("k", "pos", "m").collect()) == sorted(exp.select("k", "pos", "m").collect())


def test_running_max_by_value_matches_plain_window(spark):
    rng = random.Random(5)
    # Order values that share and differ in each 16-bit digit, up to 2^50.
    spots = [rng.randrange(0, 1 << 50) for _ in range(6)]
    orders = {o + rng.randrange(0, 1 << rng.choice([3, 17, 33])) for o in spots for _ in range(40)}
    rows = [(k, o, rng.choice([None, rng.randrange(0, 1000)])) for k in ("a", "b") for o in orders if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    for inclusive, end in ((False, -1), (True, Window.currentRow)):
        got = running_max_by_value(df, ["k"], "pos", "v", "m", inclusive=inclusive)
        w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, end)
        exp = df.withColumn("m", F.max("v").over(w))
        assert sorted(got.select("k", "pos", "m").collect()) == sorted(exp.select("k", "pos", "m").collect())


def test_numbers_in_order_across_sampled_ranges(spark):
    """One key with most rows, nearly all of them close together, and a key of a single row."""
    values = {"a": [*range(400), 10 ** 15, 10 ** 17], "b": [7], "c": [3, 1 << 62]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v bigint")
    found = {(r["k"], r["v"]): (r["n"], r["next"]) for r in numbered_in_order(df, ["k"], "v", "n", "next").collect()}
    assert found == {(k, v): (i, following) for k, vs in values.items() for i, (v, following) in enumerate(zip(vs, [*vs[1:], None]), 1)}
