"""Card files: two token lists per card, their overlap, and the copy cascade.

After squeezing runs of spaces, a card line contains ``Card <id>: <list> | <list>``;
tokens are the non-empty space-separated fields, compared as text. m is the number
of distinct tokens in both lists. A card with m matches hands copies to the cards
whose ids follow within m.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.functions.text import non_empty_fields
from lineweave.operators.cascade import band_edges, cascade_copies, exact_total, expand_levels
from lineweave.plans.common import current_lines_of
from lineweave.sources.keyed import write_report
from lineweave.sources.store import materialize, write_whole_table

DEC = "decimal(38,0)"
CARD_PATTERN = r"Card ([0-9]+): ([0-9 ]+) \| ([0-9 ]+)"


def parse_cards(lines: DataFrame) -> DataFrame:
    """dataset_id, line_no, card_id, left_tokens, right_tokens of every card line."""
    squeezed = F.regexp_replace("value", " +", " ")
    parsed = lines.select("dataset_id", "line_no", squeezed.alias("s")).where(F.col("s").rlike(CARD_PATTERN))
    return parsed.select(
        "dataset_id", "line_no",
        F.regexp_extract("s", CARD_PATTERN, 1).try_cast("bigint").alias("card_id"),
        non_empty_fields(F.regexp_extract("s", CARD_PATTERN, 2)).alias("left_tokens"),
        non_empty_fields(F.regexp_extract("s", CARD_PATTERN, 3)).alias("right_tokens"))


def with_matches(cards: DataFrame) -> DataFrame:
    """Adds shared (distinct common tokens, sorted), matches and score = 2^(matches - 1)."""
    shared = F.array_sort(F.array_intersect("left_tokens", "right_tokens"))
    out = cards.withColumn("shared", shared).withColumn("matches", F.size("shared"))
    return out.withColumn("score", F.when(F.col("matches") >= 1,
                                          F.expr("shiftleft(cast(1 as bigint), matches - 1)")))


def exact_score(matches: F.Column) -> F.Column:
    """2^(m - 1) as decimal(38,0); a power of two converts from double exactly."""
    return F.when(matches >= 1, F.pow(F.lit(2.0), matches - 1).cast(DEC))


def overlap_summary(matched: DataFrame) -> DataFrame:
    return matched.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("matches") >= 1).alias("matching_cards"),
        F.try_sum(exact_score(F.col("matches"))).cast("double").alias("score_sum"))


def line_overlap_summary(lines: DataFrame) -> DataFrame:
    """``overlap_summary`` straight from current lines, in one aggregation: lines that
    are not cards count for nothing, so every file with a current line gets its row
    without a second pass to list the files."""
    s = F.regexp_replace("value", " +", " ")
    is_card = is_card_line()
    shared = F.array_intersect(non_empty_fields(F.regexp_extract(s, CARD_PATTERN, 2)),
                               non_empty_fields(F.regexp_extract(s, CARD_PATTERN, 3)))
    m = F.when(is_card, F.size(shared))
    per_line = lines.select("dataset_id", is_card.alias("is_card"), m.alias("matches"))
    return per_line.groupBy("dataset_id").agg(
        F.count_if("is_card").alias("cards"),
        F.count_if(F.col("matches") >= 1).alias("matching_cards"),
        F.try_sum(exact_score(F.col("matches"))).cast("double").alias("score_sum"))


def cascade_input(matched: DataFrame) -> DataFrame:
    return matched.select("dataset_id", "line_no", "card_id", F.col("matches").alias("reach"))


def is_card_line() -> F.Column:
    return F.regexp_replace("value", " +", " ").rlike(CARD_PATTERN)


def key_violations(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Repeated card ids per file, and (card_id NULL) the current lines that are not cards."""
    repeated = cards.groupBy("dataset_id", "card_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line")).where(F.col("lines") >= 2)
    missing = lines.where(~is_card_line()).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line")).select(
        "dataset_id", F.lit(None).cast("bigint").alias("card_id"), "lines", "first_line")
    return repeated.unionByName(missing)


class CardFrames:
    def __init__(self, lines: DataFrame):
        self.lines = lines
        self.cards = parse_cards(lines)
        self.matched = with_matches(self.cards)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, staged: bool = False) -> "CardFrames":
        """The card frames of ``data_dir``; ``staged`` writes the current lines once
        (see ``current_lines_of``) for jobs that read the cards on many branches."""
        return cls(current_lines_of(spark, data_dir, "card_lines", staged=staged))

    def cascade(self) -> DataFrame:
        """The cascade of all cards, which reads them on many branches: their matches are found once and stored."""
        return cascade_copies(materialize(cascade_input(self.matched), "cards"))

    def files(self) -> DataFrame:
        return self.lines.select("dataset_id").distinct()


def _zero(df, cols):
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return df


# Jobs over a data folder -------------------------------------------------------------

def card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return CardFrames.load(spark, data_dir).cards


def card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return CardFrames.load(spark, data_dir).matched.select(
        "dataset_id", "line_no", "card_id", "shared", "matches", "score")


def set_overlap_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_overlap_summary(current_lines_of(spark, data_dir, "card_lines")).select(
        "dataset_id", "cards", "matching_cards", "score_sum")


def card_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations per file, also written to the ``card_key_violations`` table."""
    c = CardFrames.load(spark, data_dir)
    return write_whole_table(spark, key_violations(c.lines, c.cards), "card_key_violations")


def card_copy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_edges(cascade_input(CardFrames.load(spark, data_dir, staged=True).matched))


def card_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return CardFrames.load(spark, data_dir, staged=True).cascade().select(
        "dataset_id", "line_no", "card_id", F.col("reach").alias("matches"), "copies")


def cascade_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CardFrames.load(spark, data_dir, staged=True)
    totals = c.cascade().groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("cards"), exact_total("copies").alias("total_copies"))
    return _zero(c.files().join(totals, "dataset_id", "left"), ["cards"]).select(
        "dataset_id", "cards", "total_copies")


def cascade_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return CardFrames.load(spark, data_dir, staged=True).cascade().groupBy("dataset_id", "segment_no").agg(
        F.min("card_id").alias("first_id"), F.max("card_id").alias("last_id"),
        F.count(F.lit(1)).alias("cards"), exact_total("copies").alias("total_copies"))


def longest_cascade_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return CardFrames.load(spark, data_dir, staged=True).cascade().groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("cards"), F.max("depth").alias("longest_path"))


def card_copy_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CardFrames.load(spark, data_dir, staged=True)
    inp = cascade_input(c.matched)
    return expand_levels(inp.select("dataset_id", "line_no"), band_edges(inp))


def cascade_segment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: its cards, the longest chain of cards feeding one another, and the copy total."""
    return CardFrames.load(spark, data_dir, staged=True).cascade().groupBy("dataset_id", "segment_no").agg(
        F.count(F.lit(1)).alias("cards"), F.max("depth").alias("longest_path"), exact_total("copies").alias("total_copies"))


def cards_summary(c: CardFrames) -> DataFrame:
    """Per file: cards, matching cards, score, copy total and repeated ids."""
    totals = c.cascade().groupBy("dataset_id").agg(exact_total("copies").alias("total_copies"))
    violations = c.cards.groupBy("dataset_id", "card_id").count().where(F.col("count") >= 2) \
                  .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("id_violations"))
    out = (c.files().join(overlap_summary(c.matched), "dataset_id", "left")
                    .join(totals, "dataset_id", "left")
                    .join(violations, "dataset_id", "left"))
    return _zero(out, ["cards", "matching_cards", "id_violations"]).select(
        "dataset_id", "cards", "matching_cards", "score_sum", "total_copies", "id_violations")


def cards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card deliveries in, per-file scores, copy totals and id check written to ``cards_report``."""
    return write_report(spark, cards_summary(CardFrames.load(spark, data_dir, staged=True)), "cards_report", ["dataset_id"])
