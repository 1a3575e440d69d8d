"""Small frames built in tests."""

from pyspark.sql import functions as F

from lineweave.plans.almanac import Stages

WORDS = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]

# The digit tokens: 1-9 and the words one-nine, each with its value.
DIGIT_WORDS = [{"token": str(i), "digit": i} for i in range(1, 10)] + \
              [{"token": w, "digit": i + 1} for i, w in enumerate(WORDS)]

# The colour limits: red 12, green 13, blue 14.
CATEGORY_LIMITS = [{"category": "red", "max_count": 12}, {"category": "green", "max_count": 13},
                   {"category": "blue", "max_count": 14}]

# The seven stage headers, in stage order.
STAGE_HEADERS = ["seed-to-soil map:", "soil-to-fertilizer map:", "fertilizer-to-water map:",
                 "water-to-light map:", "light-to-temperature map:", "temperature-to-humidity map:",
                 "humidity-to-location map:"]


def stages():
    return Stages([{"stage_no": i + 1, "header": h} for i, h in enumerate(STAGE_HEADERS)])


def lines_frame(spark, texts, dataset_id="f1"):
    """Current lines of one file: line i of ``texts`` is line_no i + 1."""
    rows = [(dataset_id, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "dataset_id string, line_no bigint, value string")


def files_frame(spark, files):
    """Current lines of several files: {dataset_id: [texts]}."""
    rows = [(ds, i + 1, t) for ds, texts in files.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "dataset_id string, line_no bigint, value string")


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0][col]


def by_key(df, key, col):
    return {r[key]: r[col] for r in df.select(key, col).collect()}


def lit_null():
    return F.lit(None)
