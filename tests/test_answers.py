"""Answers of text files and month ends, findings per file, and profiles."""

import datetime as dt
import os

from lineweave.plans import cards, checks, history
from lineweave.sources.tables import LINE_SCHEMA, LINE_TABLES
from tests.helpers import CATEGORY_LIMITS, DIGIT_WORDS, STAGE_HEADERS

# One small made-up file of each kind, with its two answers worked out by hand.
FILES = {
    "token_lines": (["two1nine", "x", "eightwo"], ("111", None)),
    "game_lines": (["Game 1: 3 blue, 4 red; 1 red, 2 green", "Game 2: 20 red"], ("1", "24")),
    "grid_rows": (["12.", ".*3", "..."], ("15", "36")),
    "card_lines": (["Card 1: 1 2 | 2 1", "Card 2: 5 | 6", "Card 3: 5 | 5"], ("3", "5")),
    "almanac_lines": (["seeds: 5 2", "", "seed-to-soil map:", "1 5 1"], ("1", "1")),
    "race_lines": (["Time:  7 15", "Distance: 9 40"], ("32", "712")),
}


def write_tables(spark, folder, rows):
    for table in LINE_TABLES:
        spark.createDataFrame(rows.get(table, []), LINE_SCHEMA).write.parquet(f"{folder}/{table}.parquet")
    dictionaries = {"digit_words": (DIGIT_WORDS, "token string, digit int"),
                    "category_limits": (CATEGORY_LIMITS, "category string, max_count bigint"),
                    "map_stages": ([{"stage_no": i + 1, "header": h} for i, h in enumerate(STAGE_HEADERS)], "stage_no int, header string")}
    for name, (entries, schema) in dictionaries.items():
        spark.createDataFrame(entries, schema).write.parquet(f"{folder}/{name}.parquet")


def test_monthly_answers_show_late_corrections(spark, tmp_folder):
    def at(month):
        return dt.datetime(2026, month, 15)

    write_tables(spark, tmp_folder, {"token_lines": [
        ("f", 1, "1", at(1)), ("f", 2, "x", at(1)), ("f", 2, "y", at(2)), ("f", 1, None, at(3)),
        ("f", 2, "2", at(4)), ("f", 2, "2", at(4)), ("f", 1, "5", at(6)), ("g", 1, "nil", at(5))]})
    found = {(r["dataset_id"], r["month"].month, r["answer_1"]) for r in history.monthly_answers(spark, tmp_folder).collect()}
    assert found == {("f", 1, "11"), ("f", 4, "33"), ("f", 6, "77"), ("g", 5, None)}


def test_all_checks_by_hand(spark, tmp_folder):
    now = dt.datetime(2026, 1, 1)
    write_tables(spark, tmp_folder, {
        "token_lines": [("t", 1, "x", now), ("t", 4, "x", now), ("t", 6, None, now), ("gone", 2, None, now)],
        "game_lines": [("g", 1, "Game 1: 1 red", now), ("g", 2, "Game 3: 1 red", now)],
        "grid_rows": [("r", 1, "..\r", now), ("r", 2, "..\r", now), ("r", 3, ".", now)],
        "card_lines": [("c", 1, "Card 1: 1 | 1", now), ("c", 2, "Card 1: 1 | 1", now), ("c", 3, "Card", now)],
        "almanac_lines": [("a", 1, "what", now)], "race_lines": [("e", 1, "Time: 7", now)]})
    assert {tuple(r) for r in checks.all_checks(spark, tmp_folder).collect()} == {
        ("token_lines", "t", "lost_lines", 4), ("token_lines", "t", "lost_tail", 2),
        ("token_lines", "gone", "lost_lines", 2), ("token_lines", "gone", "lost_tail", 2),
        ("game_lines", "g", "bad_format", 1), ("grid_rows", "r", "ragged_rows", 1), ("grid_rows", "r", "cr_rows", 2),
        ("card_lines", "c", "bad_ids", 3), ("almanac_lines", "a", "malformed_lines", 1),
        ("almanac_lines", "a", "missing_stages", 7), ("almanac_lines", "a", "bad_seeds", 1), ("race_lines", "e", "bad_sheet", 1)}
