"""Per-file token code sums kept up to date from a stream of token line deliveries.

One table holds the code of each line's latest delivery, another the sums of each file. A
micro-batch is compared with the stored codes: a new line adds its code, and a corrected line adds
the difference between its new code and the old one. So the work follows the changes, not the size
of the files.

The sums are written before the codes, together with the name of the batch. If the query stops in
between, the batch comes again: files whose sums name it are left alone, and the codes follow. If
it comes again after both, there is no difference left to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.plans.tokens import DigitWords, boundary_digit_columns
from lineweave.session import input_id, table_location
from lineweave.sources.keyed import KeyedTable
from lineweave.sources.merge import LINES_PER_BUCKET
from lineweave.sources.store import materialize
from lineweave.streaming.current_lines import consume, line_stream

CODE_SCHEMA = "dataset_id string, line_no bigint, code int, loaded_at timestamp_ntz"
SUM_SCHEMA = "dataset_id string, lines bigint, coded_lines bigint, code_sum bigint, batch string"


class TokenSums:
    """The stored sums of each file and the codes that they consist of."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        block = F.floor(F.col("line_no") / LINES_PER_BUCKET)
        self.codes = KeyedTable(spark, f"{path}/codes", CODE_SCHEMA, ["dataset_id", "line_no"], "loaded_at",
                                [F.col("dataset_id"), block], buckets)
        self.sums = KeyedTable(spark, f"{path}/sums", SUM_SCHEMA, ["dataset_id"], buckets=buckets)

    def table(self) -> DataFrame:
        """Per file: lines, coded_lines and code_sum (NULL when no line has a code)."""
        return self.sums.table().select("dataset_id", "lines", "coded_lines",
                                        F.when(F.col("coded_lines") > 0, F.col("code_sum")).alias("code_sum"))

    def differences(self, codes: DataFrame) -> DataFrame:
        """What ``codes`` change about each file's sums, compared with the stored codes."""
        key = ["dataset_id", "line_no"]
        new = codes.groupBy(*key).agg(F.max(F.struct("loaded_at", "code")).alias("new"))
        old = self.codes.rows_near(codes).select(*key, F.struct("loaded_at", "code").alias("old"))
        changed = new.join(old, key, "left").where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))

        def added(value) -> F.Column:
            return F.sum(value(F.col("new.code")) - value(F.col("old.code")))

        return changed.groupBy("dataset_id").agg(
            F.count_if(F.col("old").isNull()).alias("lines"), added(lambda c: c.isNotNull().cast("int")).alias("coded_lines"),
            added(lambda c: F.coalesce(c, F.lit(0))).alias("code_sum"))

    def add(self, codes: DataFrame, batch: str) -> None:
        """Bring both tables up to date with a batch of codes."""
        codes = materialize(codes, "codes")
        change = materialize(self.differences(codes), "differences")
        stored = self.sums.rows_near(change).select("dataset_id", F.struct("lines", "coded_lines", "code_sum", "batch").alias("s"))
        sums = change.join(stored, "dataset_id", "left").where(~F.col("s.batch").eqNullSafe(batch)).select(
            "dataset_id", *[(F.col(c) + F.coalesce(f"s.{c}", F.lit(0))).alias(c) for c in ("lines", "coded_lines", "code_sum")],
            F.lit(batch).alias("batch"))
        self.sums.upsert(sums)
        self.codes.upsert(codes)


def start_token_sums(deliveries: DataFrame, words: DigitWords, store: TokenSums, checkpoint: str,
                     trigger: dict | None = None):
    """Start the query that keeps ``store`` up to date."""
    code = boundary_digit_columns(F.col("value"), words)[2]
    codes = deliveries.where(F.col("value").isNotNull()).select("dataset_id", "line_no", code.alias("code"), "loaded_at")
    writer = codes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: store.add(batch, f"{checkpoint}/{number}"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_boundary_token_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all token line deliveries as a stream, then return the per-file sums."""
    path = f"{table_location(spark, 'stream_boundary_token_sum')}/{input_id(data_dir)}"
    store, words = TokenSums(spark, path), DigitWords.load(spark, data_dir)
    deliveries = line_stream(spark, data_dir, "token_lines")
    consume(path, spark, data_dir, ["token_lines"], lambda progress: start_token_sums(deliveries, words, store, progress))
    return store.table()
