import random

from pyspark.sql import functions as F

from lineweave.functions.intervals import levels_for
from lineweave.operators.intervals import (containment_join, file_extents, merge_intervals, merge_intervals_by_blocks,
                                          remap_through_stages, stage_segments)
from lineweave.operators.series import expand_series


def test_containment_join_matches_brute_force(spark):
    rng = random.Random(11)
    ivs = []
    for i in range(60):
        lo = rng.randrange(0, 5000)
        ivs.append((i, lo, lo + rng.choice([0, 1, 2, 7, 100, 1000, 4000])))
    pts = [(j, rng.randrange(0, 6000)) for j in range(300)] + [(1000 + i, lo) for i, lo, _ in ivs[:20]]
    idf = spark.createDataFrame([("k", i, lo, hi) for i, lo, hi in ivs], "k string, iv int, lo bigint, hi bigint")
    pdf = spark.createDataFrame([("k", j, x) for j, x in pts], "k string, p int, x bigint")
    lv = levels_for(F.lit(6001))
    got = containment_join(pdf.withColumn("levels", lv), "x", idf.withColumn("levels", lv), ["k"])
    got = sorted((r["p"], r["iv"]) for r in got.collect())
    exp = sorted((j, i) for j, x in pts for i, lo, hi in ivs if lo <= x < hi)
    assert got == exp


def test_merge_intervals_merges_touching(spark):
    df = spark.createDataFrame([("k", 1, 3), ("k", 3, 5), ("k", 7, 9), ("k", 8, 8), ("k", 2, 4)],
                               "k string, lo bigint, hi bigint")
    assert sorted((r["lo"], r["hi"]) for r in merge_intervals(df, ["k"]).collect()) == [(1, 5), (7, 9)]


def test_merge_intervals_by_blocks_matches_window_merge(spark):
    rng = random.Random(8)
    rows = []
    for k in ("a", "b", "c"):
        for _ in range(150):
            lo = rng.choice([rng.randrange(0, 300), rng.randrange(0, 1 << 40)])
            rows.append((k, lo, lo + rng.choice([0, 1, 5, 70, 1 << 17, 1 << 35])))
    rows += [("a", 1, 3), ("a", 3, 5), ("a", 1, 3)]
    df = spark.createDataFrame(rows, "k string, lo bigint, hi bigint")
    plain = sorted(merge_intervals(df, ["k"]).collect())
    assert sorted(merge_intervals_by_blocks(df, ["k"]).collect()) == plain


def test_segments_cover_the_line_and_carry_every_rule(spark):
    rules = spark.createDataFrame([("a", 1, 2, 5, 10), ("a", 1, 4, 9, -2), ("a", 1, 20, 21, 0), ("b", 2, 0, 3, 7)],
                                  "dataset_id string, stage_no int, lo bigint, hi bigint, delta bigint")
    extents = spark.createDataFrame([("a", 40, 3), ("b", 10, 0)], "dataset_id string, extent bigint, shift int")
    rows = stage_segments(rules, extents, [1, 2], "dataset_id").collect()
    for name, top in (("a", 40), ("b", 10)):
        for stage in (1, 2):
            mine = [r for r in rows if (r["dataset_id"], r["stage_no"]) == (name, stage)]
            here = [r for r in rules.collect() if (r["dataset_id"], r["stage_no"]) == (name, stage)]
            for x in range(top):
                got = sorted(r["delta"] for r in mine if r["s_lo"] <= x and (r["s_hi"] is None or x < r["s_hi"]))
                assert got == (sorted(r["delta"] for r in here if r["lo"] <= x < r["hi"]) or [0])


def brute_remap(values, rules, stages):
    for s in stages:
        out = set()
        for x in values:
            hits = [x + d for st, lo, hi, d in rules if st == s and lo <= x < hi]
            out.update(hits or [x])
        values = out
    return values


def test_remap_matches_point_enumeration(spark):
    rng = random.Random(5)
    rules = []
    for s in (1, 2, 3):
        for _ in range(6):
            lo = rng.randrange(0, 300)
            rules.append((s, lo, lo + rng.randrange(0, 60), rng.randrange(-lo, 200)))
    starts = [(1, 10, 90), (2, 150, 151), (3, 200, 320)]
    sdf = spark.createDataFrame([("f", k, lo, hi) for k, lo, hi in starts], "dataset_id string, k int, lo bigint, hi bigint")
    rdf = spark.createDataFrame([("f", s, lo, hi, d) for s, lo, hi, d in rules],
                                "dataset_id string, stage_no int, lo bigint, hi bigint, delta bigint")
    out = remap_through_stages(sdf, rdf, [1, 2, 3], ["dataset_id", "k"])
    for k, lo, hi in starts:
        for stage in (0, 1, 2, 3):
            got = set()
            for r in out.where((F.col("k") == k) & (F.col("stage_no") == stage)).collect():
                got.update(range(r["lo"], r["hi"]))
            assert got == brute_remap(set(range(lo, hi)), rules, [1, 2, 3][:stage]), (k, stage)


def test_nested_rules_give_rows_in_proportion_to_the_result(spark):
    """10,000 rules inside one another that share two shifts, and a file of many rules in many blocks."""
    nested = spark.range(10_000).select(F.lit("a").alias("dataset_id"), F.lit(1).alias("stage_no"), F.col("id").alias("lo"),
                                        (30_000 - F.col("id")).alias("hi"), (F.col("id") % 2).alias("delta"))
    starts = spark.createDataFrame([("a", 0, 40_000)], "dataset_id string, lo bigint, hi bigint")
    extents = file_extents(starts, nested, "dataset_id")
    rows = stage_segments(nested, extents, [1], "dataset_id").orderBy("s_lo", "delta").collect()
    assert len(rows) < 150
    assert {r["delta"] for r in rows if r["s_lo"] == 0} == {0} and {r["delta"] for r in rows if r["s_lo"] == 1} == {0, 1}
    many = nested.crossJoin(spark.range(100).select("id")).drop("id")
    extent, shift = file_extents(starts, many, "dataset_id").select("extent", "shift").first()
    assert extent >> shift > 64


def test_long_series_are_made_by_many_tasks(spark):
    rows = [(1, 0, 20_000_000), (2, 5, 5), (3, 7, 6), (4, None, 3), (5, -2, 1)]
    made = expand_series(spark.createDataFrame(rows, "k int, a bigint, b bigint"), F.col("a"), F.col("b"), "x", chunk=1 << 18)
    assert {r["k"]: (r["count"], r["total"]) for r in made.groupBy("k").agg(
        F.count("*").alias("count"), F.sum("x").alias("total")).collect()} == {
        1: (20_000_001, 20_000_001 * 10_000_000), 2: (1, 5), 5: (4, -2)}
    assert made.where("k = 1").groupBy(F.spark_partition_id()).count().count() == 8
