"""What the least locations of almanac files would be if a corrected line still had its first text.

A rule that changes sends only the numbers in its interval elsewhere. For each correction these
numbers are followed to their locations twice, by the present rules and with the old rule put back;
all other numbers keep their ways. The least location before the correction is then the lesser of the
present one and what the old rule leads to. That holds unless the present one is reached only by numbers
that changed; then, as for changed headers, blank lines and seeds, the whole file must be answered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.operators.intervals import (covered_segments, file_extents, images, merge_intervals, numbered_segments,
                                           shifted_pieces, stage_segments)
from lineweave.plans.almanac import SEEDS_LABEL, AlmanacFrames, section_stages, stage_rules, typed_lines
from lineweave.sources.store import materialize

FILE = "dataset_id"
LINE = [FILE, "line_no"]
#: Seed points are of kind 1 and seed ranges of kind 2, as the answers they give.
KINDS = (1, 2)


def corrected_texts(a: AlmanacFrames, fixed: DataFrame) -> DataFrame:
    """Corrected lines with their first text, and whether only rules can have changed (``rule_only``).

    A section that belongs to several stages has its rules in each of them, so these depend on one another.
    """
    several = section_stages(a.annotated).groupBy(FILE, "section_no").count().where("count > 1").select(
        FILE, "section_no", F.lit(True).alias("several"))
    old = typed_lines(a.annotated.select(*LINE, "section_no").join(fixed.withColumnRenamed("first_value", "value"), LINE), a.stages)
    now = a.annotated.select(*LINE, *[F.col(c).alias(f"now_{c}") for c in ("value", "header_stage", "is_seeds")])

    def structural(value: str, header: str, seeds: str):
        return (F.col(value) == "") | F.col(header).isNotNull() | F.col(seeds)

    return old.join(now, LINE).join(several, [FILE, "section_no"], "left").withColumn("rule_only", ~(
        structural("value", "header_stage", "is_seeds") | structural("now_value", "now_header_stage", "now_is_seeds")
        | F.col("several").isNotNull()))


def changed_ways(rules: DataFrame, segments: DataFrame, fixed: DataFrame) -> DataFrame:
    """``segments`` with ``delta``: for each corrected line that changes one, the shifts there before and now.

    ``rules`` holds the present rules and, marked as ``old``, those that stood in the corrected lines ``fixed``.
    """
    piece = [FILE, "stage_no", "n"]
    covered = materialize(covered_segments(rules, segments, FILE).select(*piece, "line_no", "old", "delta"), "covered")
    touched = covered.join(fixed, LINE, "left_semi").select(*piece, F.col("line_no").alias("fixed")).distinct()
    same = F.col("line_no") == F.col("fixed")

    def shifts(there):
        found = F.collect_set(F.when(there, F.col("delta")))
        return F.when(F.size(found) == 0, F.array(F.lit(0).cast("bigint"))).otherwise(found)

    ways = touched.join(covered, piece).where(same | ~F.col("old")).groupBy(*piece, "fixed").agg(
        shifts(F.col("old") == same).alias("before"), shifts(~F.col("old")).alias("now"))
    return segments.join(ways.groupBy(*piece).agg(F.collect_list(F.struct("fixed", "before", "now")).alias("delta")), piece, "left")


def followed_changes(a: AlmanacFrames, starts: DataFrame, old_rules: DataFrame, fixed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Locations of all numbers (dataset_id, kind, lo, hi), and those of the numbers that each correction sends
    elsewhere, with the old rule (``old``) and without."""
    columns = [*LINE, "stage_no", "lo", "hi", "delta"]
    present = materialize(a.rules.where("lo < hi").select(*columns), "rules")
    both = materialize(present.withColumn("old", F.lit(False)).unionByName(
        old_rules.where("lo < hi").select(*columns, F.lit(True).alias("old"))), "all-rules")
    extents = materialize(file_extents(starts, both, FILE), "extents")
    stages = a.stages.order
    segments = materialize(stage_segments(present, extents, stages, FILE), "stage-segments")
    changes = materialize(changed_ways(both, numbered_segments(both, extents, stages, FILE), fixed), "changed-ways")
    every, some = [FILE, "kind"], [FILE, "kind", "fixed", "old"]
    numbers = materialize(merge_intervals(starts.join(extents.select(FILE, "shift"), FILE), [*every, "shift"]), "stage")
    changed = None
    for stage in stages:
        here = segments.where(F.col("stage_no") == stage).drop("stage_no")
        pieces = shifted_pieces(numbers, changes.where(F.col("stage_no") == stage).drop("stage_no"), every, FILE).where("delta is not null")
        ways = pieces.withColumn("way", F.explode("delta")).select(*every, "shift", "lo", "hi", "way.fixed", F.explode(
            F.array(F.struct(F.lit(True).alias("old"), F.col("way.before").alias("by")),
                    F.struct(F.lit(False).alias("old"), F.col("way.now").alias("by")))).alias("version"))
        sent = ways.select(*every, "shift", "lo", "hi", "fixed", "version.old", F.explode("version.by").alias("by")).select(
            *some, "shift", (F.col("lo") + F.col("by")).alias("lo"), (F.col("hi") + F.col("by")).alias("hi"))
        if changed is not None:
            sent = sent.unionByName(images(changed, here, some, FILE))
        changed = materialize(merge_intervals(sent, [*some, "shift"]), "changed")
        numbers = materialize(merge_intervals(images(numbers, here, every, FILE), [*every, "shift"]), "stage")
    return numbers, changed


def least_before_corrections(a: AlmanacFrames, fixed: DataFrame) -> DataFrame:
    """Least locations of seed points (1) and seed ranges (2) before each correction and now.

    ``fixed`` has the corrected lines: dataset_id, line_no and first_value. Columns: dataset_id, line_no, known,
    before_1, before_2, now_1, now_2. Without ``known``, the whole file must be answered again. Corrections
    that can't have changed anything give no row.
    """
    texts = materialize(corrected_texts(a, fixed), "corrected-texts")
    rule_only = texts.where("rule_only")
    starts = materialize(a.point_starts().select(FILE, F.lit(1).alias("kind"), "lo", "hi").unionByName(
        a.range_starts().select(FILE, F.lit(2).alias("kind"), "lo", "hi")), "starts")
    numbers, changed = followed_changes(a, starts, stage_rules(a.annotated, rule_only), rule_only.select(*LINE))
    now = materialize(numbers.groupBy(FILE).agg(*[F.min(F.when(F.col("kind") == k, F.col("lo"))).alias(f"now_{k}") for k in KINDS]), "least")

    def least(kind: int, old: bool):
        return F.min(F.when((F.col("kind") == kind) & (F.col("old") == old), F.col("lo")))

    per_line = changed.groupBy(FILE, F.col("fixed").alias("line_no")).agg(
        *[least(k, old).alias(f"{'old' if old else 'new'}_{k}") for k in KINDS for old in (True, False)]).join(now, FILE)
    # The numbers of a kind that the correction doesn't touch still reach the least location, or the old rule leads as low.
    known = [F.col(f"new_{k}").isNull() | (F.col(f"new_{k}") > F.col(f"now_{k}")) | (F.col(f"old_{k}") <= F.col(f"now_{k}")) for k in KINDS]
    judged = per_line.select(*LINE, (known[0] & known[1]).alias("known"), *[
        F.least(f"old_{k}", f"now_{k}").alias(f"before_{k}") for k in KINDS], "now_1", "now_2")
    return judged.unionByName(texts.where("not rule_only").select(*LINE, F.lit(False).alias("known")), allowMissingColumns=True)
