import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lineweave.sources import deliveries as dl
from lineweave.sources.merge import between, delivered, line_table, merge_in_batches

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "source string, dataset_id string, line_no bigint, value string, loaded_at timestamp_ntz"


def t(days, seconds=0):
    return T0 + dt.timedelta(days=days, seconds=seconds)


# Deliveries of two made-up files: a corrected line, a lost copy, a repeated chunk,
# a line that only ever arrived as null, and a late line.
RAW = [
    ("token_lines", "a", 1, "one", t(0)),
    ("token_lines", "a", 1, "one", t(0)),
    ("token_lines", "a", 1, "oneX", t(40)),
    ("token_lines", "a", 1, None, t(50)),
    ("token_lines", "a", 2, "", t(0)),
    ("token_lines", "a", 3, None, t(0)),
    ("token_lines", "a", 3, None, t(1)),
    ("token_lines", "a", 5, "late", t(90)),
    ("game_lines", "b", 1, "Game 1: 1 red", t(10)),
]


def raw_frame(spark, rows=RAW):
    return spark.createDataFrame(rows, SCHEMA)


def test_current_lines(spark):
    cur = {(r["dataset_id"], r["line_no"]): (r["value"], r["deliveries"])
           for r in dl.current_lines(raw_frame(spark), with_source=True).collect()}
    assert cur == {("a", 1): ("oneX", 4), ("a", 2): ("", 1), ("a", 5): ("late", 1), ("b", 1): ("Game 1: 1 red", 1)}


def test_current_lines_ignore_order_and_repeats(spark):
    base = dl.current_lines(raw_frame(spark), with_source=True).drop("deliveries")
    shuffled = raw_frame(spark, list(reversed(RAW)) + RAW[:3]).repartition(5)
    again = dl.current_lines(shuffled, with_source=True).drop("deliveries")
    assert sorted(base.collect()) == sorted(again.collect())


def test_conflicts_repeats_and_lost_lines(spark):
    raw = raw_frame(spark)
    conflicts = dl.line_conflicts(raw).collect()
    assert [(r["line_no"], r["versions"], r["first_value"], r["current_value"]) for r in conflicts] == [(1, 2, "one", "oneX")]
    repeats = dl.repeated_deliveries(raw).collect()
    assert [(r["line_no"], r["copies"], r["has_value"]) for r in repeats] == [(1, 2, True)]
    lost = dl.lost_lines(raw).collect()
    assert [(r["line_no"], r["null_rows"], r["last_loaded_at"]) for r in lost] == [(3, 2, t(1))]


def test_delays_of_a_month_share_a_task(spark, monkeypatch):
    """Made-up deliveries: delays since the file's first row, which is a lost copy, in as many tasks as there are rows."""
    monkeypatch.setattr(dl, "spread", lambda rows, *keys, table=None: rows.repartition(30, *keys))
    rows = [("a", "f", 1, None, t(0)), ("a", "f", 1, "x", t(0, 5)), ("a", "f", 2, "x", t(0, 9)), ("a", "f", 2, "x", t(0, 20)),
            ("a", "f", 3, "x", t(0, 7)), ("a", "f", 1, "y", t(31, 1)), ("a", "f", 2, "y", t(31, 3)), ("b", "f", 1, "x", t(40))]
    found = dl.delivery_delay_profile(raw_frame(spark, rows))
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    day = 86400
    assert sorted(map(tuple, found.collect())) == [
        ("a", "f", january, 3, 7, 9, 0, None, None),
        ("a", "f", february, 0, None, None, 2, 31 * day + 1, 31 * day + 3), ("b", "f", february, 1, 0, 0, 0, None, None)]
    assert found.rdd.getNumPartitions() == 30


def test_profiles_and_gaps(spark):
    raw = raw_frame(spark)
    prof = {r["dataset_id"]: r for r in dl.delivery_profile(raw).collect()}
    a = prof["a"]
    assert (a["rows"], a["null_rows"], a["repeated_rows"], a["superseded_lines"]) == (8, 3, 1, 1)
    cur = dl.current_lines(raw, with_source=True)
    gaps = {r["dataset_id"]: (r["first_line"], r["last_line"], r["lines"], r["missing"])
            for r in dl.line_number_gaps(cur).collect()}
    assert gaps == {"a": (1, 5, 3, 2), "b": (1, 1, 1, 0)}
    lp = {r["dataset_id"]: (r["lines"], r["blank_lines"], r["max_chars"], r["total_chars"])
          for r in dl.line_profile(cur).collect()}
    assert lp["a"] == (3, 1, 4, 8)


def test_merge_gives_current_lines_for_any_split(spark, tmp_folder):
    raw = raw_frame(spark)
    expected = sorted(dl.current_lines(raw, with_source=True).drop("deliveries").collect())
    monthly = line_table(spark, tmp_folder + "/monthly", buckets=4)
    assert sorted(merge_in_batches(monthly, raw, "month").collect()) == expected
    daily = line_table(spark, tmp_folder + "/daily", buckets=4)
    assert sorted(merge_in_batches(daily, raw, "day").collect()) == expected
    monthly.upsert(delivered(raw.where(F.col("loaded_at") < t(45))))
    assert sorted(monthly.table().collect()) == expected


def test_merge_includes_rows_that_arrive_later_in_an_old_range(spark, tmp_folder, monkeypatch):
    store = line_table(spark, tmp_folder + "/store", buckets=4)
    merge_in_batches(store, raw_frame(spark))
    with monkeypatch.context() as unchanged:
        unchanged.setattr(store, "upsert", lambda rows: 1 / 0)
        merge_in_batches(store, raw_frame(spark))
    more = raw_frame(spark, [*RAW, ("token_lines", "a", 2, "corrected", t(3)), ("token_lines", "a", 4, "new", t(2)),
                             ("race_lines", "c", 1, "Time: 1", t(1))])
    expected = sorted(dl.current_lines(more, with_source=True).drop("deliveries").collect())
    assert sorted(merge_in_batches(store, more).collect()) == expected


def test_a_batch_reads_only_its_time_range(spark, tmp_folder):
    raw_frame(spark).write.parquet(tmp_folder + "/raw")
    plan = between(spark.read.parquet(tmp_folder + "/raw"), t(30), t(60))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan and "LessThan(loaded_at" in plan
