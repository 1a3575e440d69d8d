import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lineweave.sources import deliveries as dl
from lineweave.sources.merge import line_table
from lineweave.sources.tables import LINE_SCHEMA
from lineweave.streaming.current_lines import start_current_lines
from lineweave.streaming.token_sums import TokenSums

T0 = dt.datetime(2026, 3, 1)


def t(h):
    return T0 + dt.timedelta(hours=h)


# Made-up deliveries in three arrival chunks; the third holds a late correction and
# a row repeated from the first chunk.
CHUNKS = [
    [("a", 1, "two1", t(0)), ("a", 2, "x", t(0)), ("b", 1, None, t(1))],
    [("a", 2, "nine", t(5)), ("b", 1, "3", t(6)), ("a", 3, "", t(6))],
    [("a", 1, "seven", t(200)), ("a", 2, None, t(300)), ("a", 1, "two1", t(0))],
]


def write_chunks(spark, folder, chunks):
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/chunk={i}")


def stream(spark, folder):
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def expected_lines(spark, chunks):
    rows = [("token_lines", *r) for c in chunks for r in c]
    raw = spark.createDataFrame(rows, "source string, " + LINE_SCHEMA)
    return dl.current_lines(raw, with_source=True).drop("deliveries")


def test_stream_current_lines_with_restart(spark, tmp_folder):
    src, ck = f"{tmp_folder}/src", f"{tmp_folder}/ck"
    store = line_table(spark, f"{tmp_folder}/sink", buckets=4)
    write_chunks(spark, src, CHUNKS[:2])
    start_current_lines({"token_lines": stream(spark, src)}, store, ck).awaitTermination()
    assert sorted(store.table().collect()) == sorted(expected_lines(spark, CHUNKS[:2]).collect())
    # Stop, more data arrives, restart from saved progress.
    write_chunks(spark, src + "/more", CHUNKS[2:])
    start_current_lines({"token_lines": stream(spark, src)}, store, ck).awaitTermination()
    assert sorted(store.table().collect()) == sorted(expected_lines(spark, CHUNKS).collect())


def test_a_batch_repeated_after_a_stop_changes_nothing(spark, tmp_folder, monkeypatch):
    """Whether the query stops between the two writes or after both."""
    store = TokenSums(spark, f"{tmp_folder}/sink", buckets=4)

    def codes(rows):
        return spark.createDataFrame(rows, "dataset_id string, line_no bigint, code int, loaded_at timestamp_ntz")

    first = codes([("a", 1, 21, t(0)), ("a", 2, None, t(0)), ("b", 1, 33, t(0))])
    second = codes([("a", 1, 77, t(5)), ("a", 2, 11, t(6)), ("c", 1, None, t(6)), ("b", 1, 99, t(-1))])
    store.add(first, "0")
    with monkeypatch.context() as stopped:
        stopped.setattr(store.codes, "upsert", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.add(second, "1")
    for _ in range(2):
        store.add(second, "1")
        assert sorted(map(tuple, store.table().collect())) == [("a", 2, 2, 88), ("b", 1, 1, 33), ("c", 1, 0, None)]
