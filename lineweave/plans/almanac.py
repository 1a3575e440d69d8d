"""Almanac files: seeds sent through seven ordered stages of interval shift rules.

In line order, each empty line opens a new section. A rule line is exactly
``<dest> <source> <length>``; stage k's rules are the rule lines of every section
holding a line equal to stage k's header. A rule maps source <= x < source + length
to x - source + dest; a stage sends x to its image under every rule covering it
(overlapping rules fan out) and keeps x where none does.

Seed points and seed ranges are both handled as interval sets, so ranges of
hundreds of millions of values are never expanded (``operators.intervals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineweave.functions.intervals import levels_for
from lineweave.functions.text import digit_runs
from lineweave.operators.intervals import (combined_shifts, containment_join, covered_segments, file_extents, merge_intervals_by_blocks,
                                          numbered_segments, remap_through_stages, stage_segments)
from lineweave.operators.running import running_count
from lineweave.operators.series import expand_series
from lineweave.plans.common import current_lines_of
from lineweave.sources.keyed import write_groups, write_report
from lineweave.sources.store import materialize, write_whole_table
from lineweave.sources.tables import read_dictionary

RULE_PATTERN = r"\A([0-9]+) ([0-9]+) ([0-9]+)\z"
SEEDS_LABEL = "seeds:"


class Stages:
    """Ordered stage numbers and a header-to-stage lookup, from ``map_stages``."""

    def __init__(self, rows):
        pairs = sorted((int(r["stage_no"]), r["header"]) for r in rows)
        if not pairs:
            raise ValueError("no stages")
        self.order = [s for s, _ in pairs]
        self.lookup = F.create_map(*[x for s, h in pairs for x in (F.lit(h), F.lit(s))])

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Stages":
        return cls(read_dictionary(spark, data_dir, "map_stages"))

    def stage_of(self, col):
        return F.try_element_at(self.lookup, col)


def annotate(lines: DataFrame, stages: Stages) -> DataFrame:
    """Adds section_no, is_rule, dest/source/length, header stage and is_seeds to each line.

    section_no is a running count of empty lines per file in line order, computed in
    blocks of lines so no file is numbered by a single task.
    """
    return typed_lines(running_count(lines, ["dataset_id"], "line_no", F.col("value") == "", "section_no"), stages)


def typed_lines(numbered: DataFrame, stages: Stages) -> DataFrame:
    """What each line (dataset_id, line_no, value, section_no) says by itself."""
    is_rule = F.col("value").rlike(RULE_PATTERN)

    def num(i):
        return F.when(is_rule, F.regexp_extract("value", RULE_PATTERN, i).cast("bigint"))

    return numbered.select(
        "dataset_id", "line_no", "value", "section_no", is_rule.alias("is_rule"),
        num(1).alias("dest"), num(2).alias("source"), num(3).alias("length"),
        stages.stage_of(F.col("value")).alias("header_stage"),
        F.col("value").startswith(SEEDS_LABEL).alias("is_seeds"))


def section_stages(annotated: DataFrame) -> DataFrame:
    """dataset_id, section_no, stage_no of every section with a stage's header."""
    return annotated.where(F.col("header_stage").isNotNull()).select(
        "dataset_id", "section_no", F.col("header_stage").alias("stage_no")).distinct()


def stage_rules(annotated: DataFrame, rule_lines: DataFrame | None = None) -> DataFrame:
    """dataset_id, stage_no, line_no, dest, source, length, lo, hi, delta of every stage rule.

    With ``rule_lines``, of these lines instead, in the sections of ``annotated``.
    """
    rules = (annotated if rule_lines is None else rule_lines).where("is_rule").select(
        "dataset_id", "section_no", "line_no", "dest", "source", "length")
    return rules.join(section_stages(annotated), ["dataset_id", "section_no"]).select(
        "dataset_id", "stage_no", "line_no", "dest", "source", "length",
        F.col("source").alias("lo"), (F.col("source") + F.col("length")).alias("hi"),
        (F.col("dest") - F.col("source")).alias("delta"))


def seed_lists(annotated: DataFrame) -> DataFrame:
    """dataset_id and numbers: the seeds line of files with exactly one seeds line."""
    digits = digit_runs(F.substr("value", F.lit(len(SEEDS_LABEL) + 1)))
    lists = annotated.where("is_seeds").select("dataset_id", F.transform(digits, lambda d: d.cast("bigint")).alias("numbers"))
    return lists.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"), F.any_value("numbers").alias("numbers")).where(
        "n = 1").drop("n")


def seed_numbers(annotated: DataFrame) -> DataFrame:
    """dataset_id, pos, value of every number on the seeds line."""
    return seed_lists(annotated).select("dataset_id", F.posexplode("numbers").alias("p", "value")).select(
        "dataset_id", (F.col("p") + 1).cast("int").alias("pos"), "value")


def seed_pairs(annotated: DataFrame) -> DataFrame:
    """dataset_id, range_no, start, length, lo, hi: seed numbers paired in order."""
    numbers = seed_lists(annotated)
    pairs = F.transform(F.sequence(F.lit(1), F.floor(F.size("numbers") / 2).cast("int")), lambda k: F.struct(
        k.alias("range_no"), F.element_at("numbers", 2 * k - 1).alias("start"), F.element_at("numbers", 2 * k).alias("length")))
    return numbers.where(F.size("numbers") >= 2).select("dataset_id", F.explode(pairs).alias("r")).select(
        "dataset_id", "r.range_no", "r.start", "r.length", F.col("r.start").alias("lo"),
        (F.col("r.start") + F.col("r.length")).alias("hi"))


class AlmanacFrames:
    """The parsed lines of almanac files and the frames derived from them.

    With ``staged=True`` the annotated lines are written once to the scratch area
    (one job), so jobs that read them several times - rules, seeds, the file list -
    resolve deliveries and number sections once instead of once per use.
    """

    def __init__(self, lines: DataFrame, stages: Stages, staged: bool = False):
        self.lines = lines
        self.stages = stages
        annotated = annotate(lines, stages)
        self.annotated = materialize(annotated, "almanac-lines") if staged else annotated
        self.rules = stage_rules(self.annotated)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, staged: bool = False) -> "AlmanacFrames":
        return cls(current_lines_of(spark, data_dir, "almanac_lines"), Stages.load(spark, data_dir), staged)

    def files(self) -> DataFrame:
        return self.annotated.select("dataset_id").distinct()

    def point_starts(self) -> DataFrame:
        return seed_numbers(self.annotated).select(
            "dataset_id", "pos", F.col("value").alias("lo"), (F.col("value") + 1).alias("hi"))

    def range_starts(self) -> DataFrame:
        return seed_pairs(self.annotated).where(F.col("length") > 0).select("dataset_id", "range_no", "lo", "hi")

    def point_sets(self, every_stage: bool = True) -> DataFrame:
        """Per seed point and stage, its values as disjoint intervals (only the last
        stage when ``every_stage`` is False)."""
        return remap_through_stages(self.point_starts(), self.rules, self.stages.order, ["dataset_id", "pos"],
                                    every_stage=every_stage)

    def range_sets(self, every_stage: bool = True) -> DataFrame:
        """Per non-empty seed range and stage, its reachable values as disjoint intervals
        (only the last stage when ``every_stage`` is False)."""
        return remap_through_stages(self.range_starts(), self.rules, self.stages.order, ["dataset_id", "range_no"],
                                    every_stage=every_stage)

    def final_sets(self) -> DataFrame:
        """Points (kind 0, id = pos) and ranges (kind 1, id = range_no) after the last stage, in one pass."""
        starts = (self.point_starts().select("dataset_id", F.lit(0).alias("kind"), F.col("pos").alias("id"), "lo", "hi")
                  .unionByName(self.range_starts().select("dataset_id", F.lit(1).alias("kind"),
                                                          F.col("range_no").alias("id"), "lo", "hi")))
        return materialize(remap_through_stages(starts, self.rules, self.stages.order, ["dataset_id", "kind", "id"],
                                                every_stage=False), "locations")

    @property
    def last_stage(self) -> int:
        return self.stages.order[-1]


def point_locations_of(a: AlmanacFrames, final: DataFrame | None = None) -> DataFrame:
    """Per seed point: min_location and locations; ``final`` is its set after the last stage."""
    if final is None:
        final = a.point_sets(every_stage=False)
    per_point = final.groupBy("dataset_id", "pos").agg(
        F.min("lo").alias("min_location"), F.sum(F.col("hi") - F.col("lo")).cast("bigint").alias("locations"))
    seeds = seed_numbers(a.annotated).select("dataset_id", "pos", F.col("value").alias("seed"))
    return seeds.join(per_point, ["dataset_id", "pos"], "left").select(
        "dataset_id", "pos", "seed", "min_location", "locations")


def range_locations_of(a: AlmanacFrames, final: DataFrame | None = None) -> DataFrame:
    """Per seed range: min_location; ``final`` is its set after the last stage."""
    if final is None:
        final = a.range_sets(every_stage=False)
    per_range = final.groupBy("dataset_id", "range_no").agg(F.min("lo").alias("min_location"))
    return seed_pairs(a.annotated).join(per_range, ["dataset_id", "range_no"], "left").select(
        "dataset_id", "range_no", "lo", "hi", "min_location")


def points_summary(a: AlmanacFrames, locations: DataFrame) -> DataFrame:
    per_file = locations.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("points"), F.min("min_location").alias("min_location"))
    out = a.files().join(per_file, "dataset_id", "left")
    return out.select("dataset_id", F.coalesce("points", F.lit(0).cast("bigint")).alias("points"), "min_location")


def ranges_summary(a: AlmanacFrames, locations: DataFrame) -> DataFrame:
    per_file = locations.where(F.col("hi") > F.col("lo")).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("ranges"), F.min("min_location").alias("min_location"))
    out = a.files().join(per_file, "dataset_id", "left")
    return out.select("dataset_id", F.coalesce("ranges", F.lit(0).cast("bigint")).alias("ranges"), "min_location")


def sections_of(a: AlmanacFrames) -> DataFrame:
    ann = a.annotated
    first_non_empty = F.min(F.when(F.col("value") != "", F.struct("line_no", "value")))
    per_section = ann.groupBy("dataset_id", "section_no").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("lines"), F.count_if("is_rule").alias("rule_lines"),
        first_non_empty.alias("h"))
    return per_section.select(
        "dataset_id", "section_no", "first_line", "last_line", "lines", "rule_lines",
        F.col("h.value").alias("header"), a.stages.stage_of(F.col("h.value")).alias("stage_no"))


def structure_check(a: AlmanacFrames) -> DataFrame:
    ann = a.annotated
    headers = ann.where(F.col("header_stage").isNotNull())
    w = Window.partitionBy("dataset_id").orderBy("line_no")
    order = headers.withColumn("prev", F.lag("header_stage").over(w)).groupBy("dataset_id").agg(
        F.count_if(F.col("prev") >= F.col("header_stage")).alias("out_of_order"))
    per_stage = headers.groupBy("dataset_id", "header_stage").count().groupBy("dataset_id").agg(
        F.count(F.lit(1)).cast("int").alias("stages_present"),
        F.count_if(F.col("count") >= 2).cast("int").alias("stages_repeated"))
    per_file = ann.groupBy("dataset_id").agg(
        F.count_if("is_seeds").alias("seeds_lines"),
        F.sum(F.when(F.col("is_seeds"), F.size(digit_runs(F.substr("value", F.lit(len(SEEDS_LABEL) + 1))))))
         .cast("bigint").alias("seed_numbers"),
        F.count_if(F.col("is_rule") & (F.col("length") == 0)).alias("zero_length_rules"),
        F.count_if((F.col("value") != "") & ~F.col("is_seeds") & F.col("header_stage").isNull()
                   & ~F.col("is_rule")).alias("malformed_lines"))
    out = per_file.join(per_stage, "dataset_id", "left").join(order, "dataset_id", "left")
    return out.select(
        "dataset_id", "seeds_lines", F.coalesce("seed_numbers", F.lit(0).cast("bigint")).alias("seed_numbers"),
        F.coalesce("stages_present", F.lit(0)).alias("stages_present"),
        F.coalesce("stages_repeated", F.lit(0)).alias("stages_repeated"),
        (F.coalesce("out_of_order", F.lit(0)) == 0).alias("in_order"),
        "zero_length_rules", "malformed_lines")


def overlapping_pairs(rules: DataFrame) -> DataFrame:
    """Pairs of rules of one stage whose source intervals share an integer."""
    r = rules.where(F.col("lo") < F.col("hi"))
    extent = r.groupBy("dataset_id", "stage_no").agg(levels_for(F.max("hi")).alias("levels"))
    r = r.join(extent, ["dataset_id", "stage_no"])
    a = r.select("dataset_id", "stage_no", F.col("line_no").alias("line_x"), F.col("lo").alias("x_lo"),
                 F.col("hi").alias("x_hi"), "levels")
    b = r.select("dataset_id", "stage_no", F.col("line_no").alias("line_y"), "lo", "hi", "levels")
    pairs = containment_join(a, "x_lo", b, ["dataset_id", "stage_no"]).where(F.col("line_x") != F.col("line_y"))
    return pairs.select(
        "dataset_id", "stage_no",
        F.least("line_x", "line_y").alias("line_a"), F.greatest("line_x", "line_y").alias("line_b"),
        F.greatest("x_lo", "lo").alias("overlap_lo"), F.least("x_hi", "hi").alias("overlap_hi")).distinct()


def coverage(rules: DataFrame) -> DataFrame:
    non_empty = rules.where(F.col("lo") < F.col("hi"))
    pieces = merge_intervals_by_blocks(non_empty, ["dataset_id", "stage_no"]).groupBy("dataset_id", "stage_no").agg(
        F.sum(F.col("hi") - F.col("lo")).cast("bigint").alias("covered"), F.count(F.lit(1)).alias("pieces"))
    per_stage = rules.groupBy("dataset_id", "stage_no").agg(
        F.count(F.lit(1)).alias("rules"),
        F.min(F.when(F.col("lo") < F.col("hi"), F.col("lo"))).alias("min_lo"),
        F.max(F.when(F.col("lo") < F.col("hi"), F.col("hi"))).alias("max_hi"))
    out = per_stage.join(pieces, ["dataset_id", "stage_no"], "left")
    return out.select("dataset_id", "stage_no", "rules",
                      F.coalesce("covered", F.lit(0).cast("bigint")).alias("covered"),
                      F.coalesce("pieces", F.lit(0).cast("bigint")).alias("pieces"), "min_lo", "max_hi")


# Jobs over a data folder -------------------------------------------------------------

def almanac_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return sections_of(AlmanacFrames.load(spark, data_dir, staged=True))


def almanac_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return AlmanacFrames.load(spark, data_dir, staged=True).rules


def almanac_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file structure checks, also written to the ``almanac_structure_check`` table."""
    checks = structure_check(AlmanacFrames.load(spark, data_dir, staged=True))
    return write_whole_table(spark, checks, "almanac_structure_check")


def seed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_numbers(AlmanacFrames.load(spark, data_dir, staged=True).annotated)


def seed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_pairs(AlmanacFrames.load(spark, data_dir, staged=True).annotated)


def point_stage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = AlmanacFrames.load(spark, data_dir, staged=True).point_sets()
    return expand_series(sets, F.col("lo"), F.col("hi") - 1, "value").select("dataset_id", "pos", "stage_no", "value")


def point_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_locations_of(AlmanacFrames.load(spark, data_dir, staged=True))


def range_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_locations_of(AlmanacFrames.load(spark, data_dir, staged=True))


def range_stage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = AlmanacFrames.load(spark, data_dir, staged=True).range_sets()
    return merge_intervals_by_blocks(sets, ["dataset_id", "stage_no"]).select("dataset_id", "stage_no", "lo", "hi")


def overlapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_pairs(AlmanacFrames.load(spark, data_dir, staged=True).rules)


def stage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage(AlmanacFrames.load(spark, data_dir, staged=True).rules)


def remap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    a = AlmanacFrames.load(spark, data_dir, staged=True)
    return points_summary(a, point_locations_of(a))


def remap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    a = AlmanacFrames.load(spark, data_dir, staged=True)
    return ranges_summary(a, range_locations_of(a))


def stage_rule_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule's source interval in pieces, with where it sends them and how many rules share them.

    A piece ends where the set of rules covering it changes.
    """
    a = AlmanacFrames.load(spark, data_dir, staged=True)
    rules = a.rules.where("lo < hi").select("dataset_id", "stage_no", "line_no", "lo", "hi", "delta")
    whole = rules.groupBy("dataset_id").agg(F.max("hi").alias("extent")).withColumn("shift", F.lit(62))
    segments = numbered_segments(rules, whole, a.stages.order, "dataset_id")
    piece = ["dataset_id", "stage_no", "n"]
    covered = covered_segments(rules, segments, "dataset_id").select(*piece, "line_no", "delta")
    shared = covered.groupBy(*piece).agg(F.count(F.lit(1)).alias("rules"), F.countDistinct("delta").alias("images"))
    return covered.join(shared, piece).join(segments, piece).select(
        "dataset_id", "stage_no", "line_no", F.col("s_lo").alias("lo"), F.col("s_hi").alias("hi"),
        (F.col("s_lo") + F.col("delta")).alias("image_lo"), (F.col("s_hi") + F.col("delta")).alias("image_hi"),
        "rules", "images")


def least_location_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeds in a file's ranges from which its least location is reached.

    The least location is traced back: at every stage, each segment of values that is shifted
    onto a value found so far gives one value before that stage. Only a file's few values
    travel. They find segments and ranges by the blocks they lie in, and ranges are never listed.
    """
    a = AlmanacFrames.load(spark, data_dir, staged=True)
    ranges, rules = a.range_starts(), a.rules.where("lo < hi").select("dataset_id", "stage_no", "lo", "hi", "delta")
    extents = materialize(file_extents(ranges, rules, "dataset_id"), "extents")
    levels = extents.select("dataset_id", "extent", levels_for(F.col("extent") + 1).alias("levels"))
    end = F.coalesce("s_hi", F.col("extent") + 1)
    landings = materialize(stage_segments(rules, extents, a.stages.order, "dataset_id").join(levels, "dataset_id").select(
        "dataset_id", "stage_no", "delta", "levels", (F.col("s_lo") + F.col("delta")).alias("lo"),
        (end + F.col("delta")).alias("hi")), "landings")
    least = a.range_sets(every_stage=False).groupBy("dataset_id").agg(F.min("lo").alias("location"))
    values = materialize(least.withColumn("x", F.col("location")).join(levels.drop("extent"), "dataset_id"), "values")
    for stage in reversed(a.stages.order):
        found = containment_join(values, "x", landings.where(F.col("stage_no") == stage), ["dataset_id"])
        values = materialize(found.select(
            "dataset_id", "location", (F.col("x") - F.col("delta")).alias("x"), "levels").distinct(), "values")
    held = containment_join(values, "x", ranges.join(levels.drop("extent"), "dataset_id"), ["dataset_id"])
    return held.select("dataset_id", F.col("x").alias("seed"), "location").distinct()


def almanac_direct_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map per file from any number to its locations, without the stages between.

    Where it holds a number, each row gives a location as number + shift; numbers it doesn't hold
    stay as they are. Also written to the ``almanac_direct_map`` table, where a rerun replaces
    everything stored for the files it covers.
    """
    a = AlmanacFrames.load(spark, data_dir, staged=True)
    return write_groups(spark, combined_shifts(a.rules, a.stages.order), "almanac_direct_map", a.files(), ["lo", "shift"])


def almanac_summary(a: AlmanacFrames) -> DataFrame:
    """Per file: its rules, seed points and ranges, and the least location of either."""
    rules = a.rules.select("dataset_id", "line_no").distinct().groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rules"))
    final = a.final_sets()
    point_final = final.where(F.col("kind") == 0).select("dataset_id", F.col("id").alias("pos"), "lo", "hi")
    range_final = final.where(F.col("kind") == 1).select("dataset_id", F.col("id").alias("range_no"), "lo", "hi")
    pts = points_summary(a, point_locations_of(a, point_final)).withColumnRenamed("min_location", "point_min")
    rng = ranges_summary(a, range_locations_of(a, range_final)).withColumnRenamed("min_location", "range_min")
    out = pts.join(rng, "dataset_id").join(rules, "dataset_id", "left")
    return out.select("dataset_id", F.coalesce("rules", F.lit(0).cast("bigint")).alias("rules"),
                      "points", "point_min", "ranges", "range_min")


def almanac_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw almanac deliveries in, per-file least locations written to ``almanac_report``."""
    return write_report(spark, almanac_summary(AlmanacFrames.load(spark, data_dir, staged=True)), "almanac_report", ["dataset_id"])
