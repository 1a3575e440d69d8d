import datetime as dt
import random

from lineweave.plans import almanac
from lineweave.session import table_location
from lineweave.sources.tables import LINE_SCHEMA
from tests.helpers import STAGE_HEADERS, lines_frame, stages

EDGE = ["seeds: 8 6 20 0 15", "", "soil-to-fertilizer map:", "50 3 1", "", "seed-to-soil map:", "100 0 10", "3 12 3"]


def summary(lines):
    a = almanac.AlmanacFrames(lines, stages())
    pts = almanac.points_summary(a, almanac.point_locations_of(a)).collect()[0]
    rng = almanac.ranges_summary(a, almanac.range_locations_of(a)).collect()[0]
    return pts, rng


def test_edge_almanac(spark):
    pts, rng = summary(lines_frame(spark, EDGE))
    assert (pts["points"], pts["min_location"]) == (5, 15)
    assert (rng["ranges"], rng["min_location"]) == (1, 4)


def test_overlapping_rule_fans_out(spark):
    pts, rng = summary(lines_frame(spark, EDGE + ["1 8 1"]))
    assert pts["min_location"] == 1
    assert rng["min_location"] == 1


def test_rule_lines_must_be_exact(spark):
    lines = ["seeds: 5 1", "", "seed-to-soil map:", "100 5 1 ", "200 5 1\r", "300 5 1"]
    a = almanac.AlmanacFrames(lines_frame(spark, lines), stages())
    assert [r["dest"] for r in a.rules.collect()] == [300]
    check = almanac.structure_check(a).collect()[0]
    assert (check["malformed_lines"], check["stages_present"], check["in_order"]) == (2, 1, True)


def test_two_seed_lines_take_no_part(spark):
    pts, rng = summary(lines_frame(spark, ["seeds: 1 2", "seeds: 3 4"]))
    assert (pts["points"], pts["min_location"], rng["ranges"]) == (0, None, 0)


def test_sections_and_headers(spark):
    a = almanac.AlmanacFrames(lines_frame(spark, EDGE), stages())
    rows = sorted((r["section_no"], r["lines"], r["rule_lines"], r["stage_no"]) for r in almanac.sections_of(a).collect())
    assert rows == [(0, 1, 0, None), (1, 3, 1, 2), (2, 4, 2, 1)]


def write_almanacs(spark, folder, files):
    """Made-up almanac files with the seven stages, each given as its seeds and rules by stage."""
    rows = []
    for name, (seeds, rules) in files.items():
        texts = ["seeds: " + " ".join(map(str, seeds))]
        for i, header in enumerate(STAGE_HEADERS):
            texts += ["", header, *[" ".join(map(str, r)) for r in rules.get(i + 1, [])]]
        rows += [(name, k + 1, t, dt.datetime(2026, 1, 1)) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{folder}/almanac_lines.parquet")
    spark.createDataFrame([(i + 1, h) for i, h in enumerate(STAGE_HEADERS)], "stage_no int, header string").write.parquet(
        f"{folder}/map_stages.parquet")


def test_least_location_seeds_and_rule_images_match_enumeration(spark, tmp_folder):
    rng = random.Random(21)
    files = {f"f{k}": ([x for _ in range(3) for x in (rng.randrange(60), rng.randrange(20))], {
        s: [(rng.randrange(60), rng.randrange(60), rng.randrange(15)) for _ in range(rng.randrange(4))] for s in range(1, 8)})
        for k in range(6)}
    write_almanacs(spark, tmp_folder, files)
    seeds, covers = set(), {}
    for name, (numbers, rules) in files.items():
        reached = {}
        for seed in {x for a, n in zip(numbers[::2], numbers[1::2]) for x in range(a, a + n)}:
            values = {seed}
            for s in range(1, 8):
                values = {y for x in values for y in ({x - b + a for a, b, n in rules[s] if b <= x < b + n} or {x})}
            reached[seed] = min(values)
        seeds |= {(name, x, v) for x, v in reached.items() if v == min(reached.values())}
        for s in range(1, 8):
            for x in range(90):
                here = [(i, a - b) for i, (a, b, n) in enumerate(rules[s]) if b <= x < b + n]
                for i, shift in here:
                    covers.setdefault((name, s, i), {})[x] = (x + shift, len(here), len({d for _, d in here}), tuple(here))
    assert {tuple(r) for r in almanac.least_location_seeds(spark, tmp_folder).collect()} == seeds
    found, first = {}, {}
    rows = almanac.stage_rule_images(spark, tmp_folder).orderBy("dataset_id", "stage_no", "line_no", "lo").collect()
    for r in rows:
        rule = first.setdefault((r["dataset_id"], r["stage_no"]), sorted({
            x["line_no"] for x in almanac_rule_lines(files, r["dataset_id"], r["stage_no"])})).index(r["line_no"])
        piece = found.setdefault((r["dataset_id"], r["stage_no"], rule), {})
        sets = covers[(r["dataset_id"], r["stage_no"], rule)]
        assert len({sets[x][3] for x in range(r["lo"], r["hi"])}) == 1
        assert r["hi"] not in sets or sets[r["hi"]][3] != sets[r["lo"]][3]
        piece |= {x: (x - r["lo"] + r["image_lo"], r["rules"], r["images"]) for x in range(r["lo"], r["hi"])}
    assert found == {k: {x: v[:3] for x, v in at.items()} for k, at in covers.items()}


def test_direct_map_matches_enumeration_and_replaces_files(spark, tmp_folder):
    rng = random.Random(8)

    def made_up(count):
        return {s: [(rng.randrange(50), rng.randrange(50), rng.randrange(12)) for _ in range(rng.randrange(count))] for s in range(1, 8)}

    runs = [{f"f{k}": ([], made_up(4)) for k in range(5)}, {"f0": ([], {}), "f1": ([], made_up(3)), "g": ([1, 2], {2: [(7, 5, 0)]})}]
    for i, files in enumerate(runs):
        write_almanacs(spark, f"{tmp_folder}/{i}", files)
        expected = set()
        for name, (_, rules) in files.items():
            sets = []
            for x in range(90):
                values = {x}
                for s in range(1, 8):
                    values = {y for v in values for y in ({v - b + a for a, b, n in rules.get(s, []) if b <= v < b + n} or {v})}
                sets.append({v - x for v in values})
            starts = [x for x in range(90) if x == 0 or sets[x] != sets[x - 1]]
            expected |= {(name, lo, hi, shift) for lo, hi in zip(starts, [*starts[1:], 90]) if sets[lo] != {0} for shift in sets[lo]}
        found = almanac.almanac_direct_map(spark, f"{tmp_folder}/{i}").collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    stored = spark.read.parquet(table_location(spark, "almanac_direct_map")).where("lo is not null")
    assert {r[0] for r in stored.select("dataset_id").distinct().collect()} >= {"f2", "f3", "f4"}
    assert stored.where("dataset_id = 'f0'").isEmpty()


def almanac_rule_lines(files, name, stage):
    """Line numbers of a stage's rules in a file written by ``write_almanacs``."""
    rules, line = files[name][1], 1
    for s in range(1, stage):
        line += 2 + len(rules[s])
    return [{"line_no": line + 3 + i} for i in range(len(rules[stage]))]
