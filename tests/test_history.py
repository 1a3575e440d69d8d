"""Answers as they stood in the past and without corrections, against answers of whole files."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lineweave.plans import history
from lineweave.plans.almanac import AlmanacFrames
from lineweave.plans.rule_corrections import least_before_corrections
from lineweave.sources.tables import LINE_TABLES, read_all_line_tables
from tests.helpers import STAGE_HEADERS, lines_frame, stages
from tests.test_answers import FILES, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_effects_of_corrections_by_hand(spark, tmp_folder):
    """Made-up files whose lines first arrived with mistakes."""
    first, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    wrong = {"token_lines": (2, "7"), "game_lines": (1, "Game 1: 13 red"), "grid_rows": (2, ".#3"),
             "card_lines": (2, "Card 2: 5 | 5"), "almanac_lines": (4, "0 5 1"), "race_lines": (2, "Distance: 9")}
    tables = {}
    for source, (lines, _) in FILES.items():
        tables[source] = [("f", i, text, first) for i, text in enumerate(lines, 1) if i != wrong[source][0]]
        number, text = wrong[source]
        tables[source] += [("f", number, text, first), ("f", number, lines[number - 1], later), ("f", number, None, later)]
    # Back at its first value, or changed without effect: no row.
    tables["token_lines"] += [("g", 1, "1", first), ("g", 1, "2", later), ("g", 1, "1", dt.datetime(2026, 3, 1)),
                              ("g", 2, "x", first), ("g", 2, "y", later)]
    # The only line with a code had none at first.
    tables["token_lines"] += [("h", 1, "x", first), ("h", 1, "4", later)]
    write_tables(spark, tmp_folder, tables)
    old = {"token_lines": ("188", None), "game_lines": (None, "0"), "grid_rows": ("15", None), "card_lines": ("4", "7"),
           "almanac_lines": ("0", "0"), "race_lines": ("4", "714")}
    expected = {(s, "f", wrong[s][0], *old[s], *answers) for s, (_, answers) in FILES.items()}
    expected.add(("token_lines", "h", 1, None, None, "44", None))
    found = history.correction_effects(spark, tmp_folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_summed_differences_equal_answers_of_whole_files(spark, medium_dir):
    lines = read_all_line_tables(spark, medium_dir).where("value is not null and source in ('token_lines', 'game_lines', 'grid_rows')")
    lines = lines.where("dataset_id != 'tok-shared'").groupBy(*history.LINE).agg(
        F.min(F.struct("loaded_at", "value"))["value"].alias("first_value"),
        F.max(F.struct("loaded_at", "value"))["value"].alias("value"))
    fixed = lines.where("first_value != value").drop("value")
    assert fixed.select("source").distinct().count() == 3
    assert rows(history.corrected_sums(spark, lines, fixed, medium_dir)) == rows(
        history.corrected_states(spark, lines, fixed, medium_dir, tuple(history.ITEMS)))


def test_monthly_sums_equal_answers_of_monthly_files(spark, small_dir):
    versions = history.line_versions(read_all_line_tables(spark, small_dir, LINE_TABLES[:2]))
    assert rows(history.monthly_sums(spark, versions, small_dir)) == rows(
        history.monthly_states(spark, versions, small_dir, history.BY_LINE))


def test_corrected_rules_equal_answers_of_whole_files(spark, small_dir):
    """Made-up files with overlapping rules, all of them corrected, and corrected headers, blank lines and seeds."""
    draw = random.Random(7)

    def rule():
        return f"{draw.randrange(300, 900)} {draw.randrange(300, 900)} {draw.choice([0, 5, 60, 200])}"

    deliveries = []
    for file in "abcdef":
        now = ["seeds: " + " ".join(str(draw.randrange(100, 900)) for _ in range(4))]
        for header in STAGE_HEADERS:
            now += ["", header, *[rule() for _ in range(4)]]
        first = [rule() if t[:1].isdigit() else t for t in now]
        first[0], first[7], first[8], first[5] = "seeds: 700 40", "x", "lost header", "not a rule"
        deliveries += [("almanac_lines", file, i, a, b) for i, (a, b) in enumerate(zip(first, now), 1)]
    lines = spark.createDataFrame(deliveries, "source string, dataset_id string, line_no long, first_value string, value string")
    fixed = lines.where("first_value != value").drop("value")

    def effects(found):
        return rows(found.where(history.differs("old_answer_1", "answer_1") | history.differs("old_answer_2", "answer_2")))

    expected = effects(history.corrected_states(spark, lines, fixed, small_dir, ("almanac_lines",)))
    assert len(expected) > 10
    assert effects(history.corrected_rules(spark, lines, fixed, small_dir)) == expected


def test_few_corrected_rules_need_the_whole_file(spark):
    """Made-up rules that each move a hundred numbers; the first texts were cut short."""
    now = ["seeds: 0 70000"] + [t for header in STAGE_HEADERS for t in ("", header, *[f"{i + 7} {i} 100" for i in range(0, 70000, 700)])]
    a = AlmanacFrames(lines_frame(spark, now), stages(), staged=True)
    fixed = spark.createDataFrame([("f1", i, t[:-1]) for i, t in enumerate(now, 1) if t[:1].isdigit()],
                                  "dataset_id string, line_no long, first_value string")
    found = least_before_corrections(a, fixed)
    assert found.count() == 700 and found.where("not known").count() <= 7
