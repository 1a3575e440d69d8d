"""How late and corrected lines changed the answers of files.

An answer that sums over lines changes by what a line adds now, less what it added before. So
versions of lines are summed instead of versions of files. Where a line can change everything
that follows (cascades, stages of maps, products), each state of a file is answered as a file
of its own; its name is then the state's tag, a line break and the file's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineweave.plans.almanac import AlmanacFrames, Stages
from lineweave.plans.reports import ANSWERS, DEC, answers_of, as_text, summaries_of
from lineweave.plans.rule_corrections import least_before_corrections
from lineweave.sources.store import materialize
from lineweave.sources.tables import LINE_TABLES, read_all_line_tables

FILE = ["source", "dataset_id"]
LINE = [*FILE, "line_no"]

# Answers that are sums: how many items each one adds up. A sum of no items is NULL.
ITEMS = {
    "token_lines": ("coded_lines", None),
    "game_lines": ("within_limits", "records"),
    "grid_rows": ("marked_spans", "paired_stars"),
}
# What a line adds depends on itself alone, or on so many lines before and after it as well.
BY_LINE = ("token_lines", "game_lines")
NEIGHBOURS = {"token_lines": 0, "game_lines": 0, "grid_rows": 2}
# Almanac files are left out: most of their corrections are judged by the numbers that they send elsewhere.
WHOLE = ("card_lines", "race_lines")
SUMS = ["items_1", "sum_1", "items_2", "sum_2"]


def tagged(lines: DataFrame, tag: Column) -> DataFrame:
    """``lines`` under names that start with ``tag``, so that each tag makes a file of its own."""
    return lines.select("source", F.concat(tag.cast("string"), F.lit("\n"), "dataset_id").alias("dataset_id"), "line_no", "value")


def untagged(found: DataFrame) -> DataFrame:
    """Splits the names made by ``tagged`` into ``tag`` and ``dataset_id``."""
    parts = F.split("dataset_id", "\n", 2)
    return found.withColumn("tag", parts[0]).withColumn("dataset_id", parts[1])


def sums_of(summaries: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per file, the items and the sum of each answer; sums of no items are 0 here, so they can be added."""
    def columns(source: str):
        for i, (items, total) in enumerate(zip(ITEMS[source], ANSWERS[source]), 1):
            n = F.lit(0) if items is None else F.col(items)
            yield n.cast(DEC).alias(f"items_{i}")
            yield F.when(n == 0, F.lit(0).cast(DEC)).otherwise(
                F.lit(None) if total is None else F.col(total).cast(DEC)).alias(f"sum_{i}")

    frames = [df.select(F.lit(source).alias("source"), "dataset_id", *columns(source)) for source, df in summaries]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return untagged(out)


def answer(i: int, items: Column, total: Column) -> Column:
    return F.when(items > 0, as_text(total)).alias(f"answer_{i}")


def differs(before: str, after: str) -> Column:
    return ~F.col(before).eqNullSafe(F.col(after))


def line_versions(raw: DataFrame) -> DataFrame:
    """Each line as it stood from the end of month ``since`` to that of month ``until`` (NULL: to this day)."""
    month = F.trunc(F.col("loaded_at").cast("date"), "month")
    versions = raw.where(F.col("value").isNotNull()).groupBy(*LINE, month.alias("since")).agg(
        F.max(F.struct("loaded_at", "value"))["value"].alias("value"))
    return versions.withColumn("until", F.lead("since").over(Window.partitionBy(*LINE).orderBy("since")))


def monthly_lines(versions: DataFrame) -> DataFrame:
    """All lines of a file at the end of each month in which it received any, with that ``month``."""
    months = versions.groupBy(*FILE).agg(F.collect_set("since").alias("months"))
    held = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return versions.join(months, FILE).select(*LINE, "value", F.explode(held).alias("month"))


def monthly_sums(spark: SparkSession, versions: DataFrame, data_dir: str) -> DataFrame:
    """Answers at month ends of sources in which each line adds to a sum: what came, less what it replaced."""
    came = tagged(versions, F.concat(F.lit("+"), F.col("since").cast("string")))
    went = tagged(versions.where(F.col("until").isNotNull()), F.concat(F.lit("-"), F.col("until").cast("string")))
    parts = sums_of(summaries_of(spark, came.unionByName(went), data_dir, BY_LINE))
    sign = F.when(F.col("tag").startswith("-"), -1).otherwise(1)
    changes = parts.groupBy(*FILE, F.substring("tag", 2, 10).cast("date").alias("month")).agg(
        *[F.sum((F.col(c) * sign).cast(DEC)).cast(DEC).alias(c) for c in SUMS])
    so_far = Window.partitionBy(*FILE).orderBy("month")
    totals = changes.select(*FILE, "month", *[F.sum(c).over(so_far).cast(DEC).alias(c) for c in SUMS])
    return totals.select(*FILE, "month", *[answer(i, F.col(f"items_{i}"), F.col(f"sum_{i}")) for i in (1, 2)])


def monthly_states(spark: SparkSession, versions: DataFrame, data_dir: str, sources) -> DataFrame:
    """Answers at month ends of any sources, each month's lines taken as a file of their own."""
    lines = monthly_lines(versions.where(F.col("source").isin(*sources)))
    return untagged(answers_of(spark, tagged(lines, F.col("month")), data_dir, sources)).select(
        *FILE, F.col("tag").cast("date").alias("month"), "answer_1", "answer_2")


def monthly_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's answers at the end of every month in which they changed."""
    versions = materialize(line_versions(read_all_line_tables(spark, data_dir)), "line-versions")
    found = monthly_sums(spark, versions, data_dir).unionByName(
        monthly_states(spark, versions, data_dir, [t for t in LINE_TABLES if t not in BY_LINE]))
    earlier = F.lag(F.struct("answer_1", "answer_2")).over(Window.partitionBy(*FILE).orderBy("month"))
    return found.withColumn("_before", earlier).where(
        F.col("_before").isNull() | differs("_before.answer_1", "answer_1") | differs("_before.answer_2", "answer_2")).drop("_before")


def corrected_sums(spark: SparkSession, lines: DataFrame, fixed: DataFrame, data_dir: str) -> DataFrame:
    """Old and present answers per corrected line, where answers are sums.

    Only the lines near a corrected one are answered again, once with its first and once with its
    present value; all that they share cancels out.
    """
    reach = F.create_map(*[F.lit(x) for pair in NEIGHBOURS.items() for x in pair])[F.col("source")]
    around = fixed.select(*FILE, F.col("line_no").alias("fixed"), "first_value",
                          F.explode(F.sequence(F.col("line_no") - reach, F.col("line_no") + reach)).alias("line_no"))
    near = around.join(lines.drop("first_value"), LINE)
    before = F.when(F.col("line_no") == F.col("fixed"), F.col("first_value")).otherwise(F.col("value"))
    whole = lines.join(fixed.select(*FILE).distinct(), FILE, "left_semi")
    states = (tagged(near.withColumn("value", before), F.concat(F.lit("+"), F.col("fixed").cast("string")))
              .unionByName(tagged(near, F.concat(F.lit("-"), F.col("fixed").cast("string"))))
              .unionByName(tagged(whole, F.lit("all"))))
    sums = materialize(sums_of(summaries_of(spark, states, data_dir, tuple(ITEMS))), "sums")

    def part(sign: str, column: str) -> Column:
        return F.max(F.when(F.col("tag").startswith(sign), F.col(column)))

    changes = sums.where("tag != 'all'").groupBy(*FILE, F.substr("tag", F.lit(2)).cast("bigint").alias("line_no")).agg(
        *[F.try_subtract(part("+", c), part("-", c)).alias(f"more_{c}") for c in SUMS])
    old = [answer(i, F.col(f"items_{i}") + F.col(f"more_items_{i}"), F.try_add(F.col(f"sum_{i}"), F.col(f"more_sum_{i}"))).alias(
        f"old_answer_{i}") for i in (1, 2)]
    return changes.join(sums.where("tag = 'all'"), FILE).select(
        *LINE, *old, *[answer(i, F.col(f"items_{i}"), F.col(f"sum_{i}")) for i in (1, 2)])


def corrected_states(spark: SparkSession, lines: DataFrame, fixed: DataFrame, data_dir: str, sources) -> DataFrame:
    """Old and present answers per corrected line of any sources, from whole files with that line put back."""
    lines, fixed = [df.where(F.col("source").isin(*sources)) for df in (lines, fixed)]
    back = fixed.select(*FILE, F.col("line_no").alias("fixed"), F.col("first_value").alias("old_value"))
    before = F.when(F.col("line_no") == F.col("fixed"), F.col("old_value")).otherwise(F.col("value"))
    states = tagged(lines.join(back, FILE).withColumn("value", before), F.col("fixed")).unionByName(
        tagged(lines.join(fixed.select(*FILE).distinct(), FILE, "left_semi"), F.lit("all")))
    found = materialize(untagged(answers_of(spark, states, data_dir, sources)), "answers")
    old = found.where("tag != 'all'").select(*FILE, F.col("tag").cast("bigint").alias("line_no"),
                                             *[F.col(f"answer_{i}").alias(f"old_answer_{i}") for i in (1, 2)])
    return old.join(found.where("tag = 'all'").drop("tag"), FILE).select(
        *LINE, "old_answer_1", "old_answer_2", "answer_1", "answer_2")


def corrected_rules(spark: SparkSession, lines: DataFrame, fixed: DataFrame, data_dir: str) -> DataFrame:
    """Old and present answers per corrected line of almanac files that a correction can have changed.

    Only the numbers that a corrected rule sends elsewhere are followed again. Whole files are
    answered again for the few corrections that this leaves open.
    """
    table = "almanac_lines"
    fixed = fixed.where(F.col("source") == table)
    own = lines.where(F.col("source") == table).join(fixed.select(*FILE).distinct(), FILE, "left_semi")
    a = AlmanacFrames(own.select("dataset_id", "line_no", "value"), Stages.load(spark, data_dir), staged=True)
    found = materialize(least_before_corrections(a, fixed.select("dataset_id", "line_no", "first_value")), "least-before")
    known = found.where("known").select(F.lit(table).alias("source"), "dataset_id", "line_no", *[
        as_text(F.col(f"{when}_{i}")).alias(f"{name}_{i}") for when, name in (("before", "old_answer"), ("now", "answer")) for i in (1, 2)])
    open_lines = materialize(fixed.join(found.where("not known"), ["dataset_id", "line_no"], "left_semi"), "open-lines")
    return known.unionByName(corrected_states(spark, lines, open_lines, data_dir, (table,)))


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected lines that changed an answer of their file, with both answers as they would be without the correction.

    Each line alone is put back to its first value. A sum that exceeds 38 digits is NULL, with
    and without the correction.
    """
    delivered = F.struct("loaded_at", "value")
    lines = materialize(read_all_line_tables(spark, data_dir).where(F.col("value").isNotNull()).groupBy(*LINE).agg(
        F.min(delivered)["value"].alias("first_value"), F.max(delivered)["value"].alias("value")), "lines")
    fixed = materialize(lines.where("first_value != value").drop("value"), "corrected-lines")
    summed = fixed.where(F.col("source").isin(*ITEMS))
    effects = corrected_sums(spark, lines, summed, data_dir).unionByName(
        corrected_states(spark, lines, fixed, data_dir, WHOLE)).unionByName(corrected_rules(spark, lines, fixed, data_dir))
    return effects.where(differs("old_answer_1", "answer_1") | differs("old_answer_2", "answer_2"))
