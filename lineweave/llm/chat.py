"""Chat training texts from logged conversations, without snapshots that longer ones contain.

A chat service that logs the whole conversation after every turn stores each conversation many
times, as ever longer snapshots. Every turn gets the rolling hash of the conversation up to it.
A conversation is a snapshot when its final hash also occurs in the middle of another one; an
anti-join removes it. Of equal conversations the one with the smallest id stays. What is left
is rendered as one text each.

Both sides of the anti-join hold each hash once, so a very common first turn or conversation
never gathers its copies in one task.

Defined results: turns are taken in order of turn number (missing numbers are closed up, ties
ordered by role and text); exactly repeated turns count once; a null role or text reads as
empty; a conversation without an id is dropped; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineweave.sources.store import materialize

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``step`` (place from 1), ``last`` and the hash of the conversation so far.

    Each turn's hash covers its place too, so XOR over the turns so far names their exact
    sequence. Two independent hashes together have 128 bits.
    """
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("step", F.row_number().over(so_far))
    second = F.conv(F.substring(F.md5(F.concat_ws("\u0001", "step", "role", "text")), 1, 15), 16, 10).cast("long")
    hashed = placed.withColumn("_a", F.xxhash64("step", "role", "text")).withColumn("_b", second)
    return hashed.select(
        *turns.columns, "step", (F.col("step") == F.count("*").over(whole)).alias("last"),
        F.struct(F.col("step"), F.bit_xor("_a").over(running).alias("a"),
                 F.bit_xor("_b").over(running).alias("b")).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, step, role, text) of conversations that no longer one starts with."""
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    hashed = prefix_hashes(clean)
    marks = materialize(hashed.select("conv_id", "prefix", "last"), "prefixes")
    ends = marks.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    inner = marks.where("not last").select("prefix").distinct()
    kept = ends.join(inner, "prefix", "left_anti").select("conv_id")
    return clean.join(kept, "conv_id", "left_semi")


def render(turns: DataFrame, start: str = TURN_START, end: str = TURN_END) -> DataFrame:
    """(conv_id, turns, text): one text per conversation, each turn between its markers.

    A marker inside a turn's own text loses its bar signs, so it can't open or close a turn.
    """
    def plain(text):
        for marker in (start, end):
            text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", "")))
        return text

    line = F.concat(F.lit(start), plain(F.col("role")), F.lit("\n"), plain(F.col("text")), F.lit(end + "\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return turns.groupBy("conv_id").agg(ordered.alias("_turns")).select(
        "conv_id", F.size("_turns").alias("turns"), F.array_join(F.col("_turns.line"), "").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training text per conversation that isn't a snapshot of a longer one."""
    return render(maximal_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet")))
