"""All checks of all kinds of file in one table of findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.plans import almanac, cards, games, grid, races
from lineweave.plans.common import current_lines_of
from lineweave.sources.store import write_whole_table
from lineweave.sources.tables import read_all_line_tables


def lost_lines(raw: DataFrame) -> DataFrame:
    """Per file: lines up to its highest delivered number that never arrived, and those at its end.

    A line that only arrived as a lost copy counts as delivered but not as there.
    """
    lines = raw.groupBy("source", "dataset_id", "line_no").agg((F.count("value") > 0).alias("there"))
    files = lines.groupBy("source", "dataset_id").agg(
        F.max("line_no").alias("highest"), F.count_if("there").alias("present"),
        F.coalesce(F.max(F.when(F.col("there"), F.col("line_no"))), F.lit(0)).alias("last"))
    return files.select("source", "dataset_id", (F.col("highest") - F.col("present")).alias("lost_lines"),
                        (F.col("highest") - F.col("last")).alias("lost_tail"))


def findings(df: DataFrame, source: str | None, checks: dict[str, F.Column | str]) -> DataFrame:
    """(source, dataset_id, check_name, findings) for each check that found something."""
    counts = [F.struct(F.lit(name).alias("check_name"), (F.col(c) if isinstance(c, str) else c).cast("bigint").alias("findings"))
              for name, c in checks.items()]
    found = df.select(F.col("source") if source is None else F.lit(source).alias("source"), "dataset_id",
                      F.explode(F.array(*counts)).alias("c"))
    return found.select("source", "dataset_id", "c.check_name", "c.findings").where("findings > 0")


def all_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each file, also written to the ``all_checks`` table."""
    def lines(table: str) -> DataFrame:
        return current_lines_of(spark, data_dir, table, staged=True)

    stages = almanac.Stages.load(spark, data_dir)
    bad_games = games.format_check(lines("game_lines"), games.Limits.load(spark, data_dir)).groupBy("dataset_id").count()
    card_lines = lines("card_lines")
    bad_cards = cards.key_violations(card_lines, cards.parse_cards(card_lines)).groupBy("dataset_id").agg(
        F.sum("lines").alias("lines"))
    almanacs = almanac.structure_check(almanac.AlmanacFrames(lines("almanac_lines"), stages, staged=True))
    parts = [
        findings(lost_lines(read_all_line_tables(spark, data_dir)), None,
                 {"lost_lines": "lost_lines", "lost_tail": "lost_tail"}),
        findings(bad_games, "game_lines", {"bad_format": "count"}),
        findings(grid.shape_check(lines("grid_rows")), "grid_rows", {"ragged_rows": "ragged_rows", "cr_rows": "cr_rows"}),
        findings(bad_cards, "card_lines", {"bad_ids": "lines"}),
        findings(almanacs, "almanac_lines", {
            "malformed_lines": "malformed_lines", "repeated_stages": "stages_repeated",
            "missing_stages": F.lit(len(stages.order)) - F.col("stages_present"), "bad_seeds": F.col("seeds_lines") != 1}),
        findings(races.sheet_check(races.classify(lines("race_lines"))), "race_lines", {
            "bad_sheet": ~F.coalesce("valid", F.lit(False))}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return write_whole_table(spark, out, "all_checks")
