"""Turning texts into fill-in-the-middle examples.

A text is cut at two unit boundaries (lines by default) into prefix, middle and suffix, and
written with markers so that the middle comes last: a model then learns to fill gaps. The cuts
come from a hash of the document's id, so reruns agree.

Every character belongs to a class: line end, sentence end, blank or other. A wavelet matrix over
these classes says how often a class occurs before any position. A kind of unit ends after certain
classes, so the sum of their ranks is the number of boundaries so far, and bisection on that sum
finds the place of any boundary. The matrix takes about two bits a character.

Defined results: null and empty texts, and texts that already hold a marker, stay plain; a null id
counts as an empty one; repeated rows are cut alike; other columns are kept, but those named like
a new column are replaced.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OTHER, BLANK, STOP, NEWLINE = range(4)
CLASS_BITS = 2
#: The classes that end a unit of each kind.
UNITS = {"line": (NEWLINE,), "sentence": (STOP, NEWLINE), "word": (BLANK, NEWLINE)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
MARKED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

_CLASS_OF = np.full(128, OTHER, np.uint8)
_CLASS_OF[[ord(c) for c in " \t\r\v\f"]] = BLANK
_CLASS_OF[[ord(c) for c in ".!?"]] = STOP
_CLASS_OF[ord("\n")] = NEWLINE


class BitPlane:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, end: int) -> int:
        word, bit = divmod(end, 64)
        return int(self.before[word]) + (int(self.words[word]) & ((1 << bit) - 1)).bit_count()


class WaveletMatrix:
    """Answers how often a small code occurs in the first places of a sequence of codes."""

    def __init__(self, codes: np.ndarray, bits: int = CLASS_BITS):
        self.planes = []
        for shift in reversed(range(bits)):
            ones = (codes >> shift & 1).astype(bool)
            self.planes.append((shift, BitPlane(ones)))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, end: int) -> int:
        start = 0
        for shift, plane in self.planes:
            if code >> shift & 1:
                start, end = plane.zeros + plane.ones(start), plane.zeros + plane.ones(end)
            else:
                start, end = start - plane.ones(start), end - plane.ones(end)
        return end - start


class UnitBoundaries:
    """The boundaries between the units of a text; text after the last one is a unit as well."""

    def __init__(self, text: str, unit: str = "line"):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = _CLASS_OF[np.minimum(points, 127)]
        self.size, self.ends, self.matrix = len(classes), UNITS[unit], WaveletMatrix(classes)
        open_end = self.size > 0 and classes[-1] not in self.ends
        self.units = self.passed(self.size) + int(open_end)

    def passed(self, place: int) -> int:
        """How many units end at or before ``place``."""
        return sum(self.matrix.rank(code, place) for code in self.ends)

    def place(self, units: int) -> int:
        """Where the first ``units`` units end."""
        return min(bisect_left(range(self.size + 1), units, key=self.passed), self.size)


def id_numbers(id_col: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def with_middles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", seed: int = SEED,
                 marked_percent: int = MARKED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``docs`` with fim_text, fim_form (``psm``, ``spm`` or ``plain``), fim_units, prefix_chars and middle_chars.

    ``psm`` holds prefix, suffix and middle in this order, ``spm`` the suffix first.
    """
    @F.pandas_udf("units long, first long, second long")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, one, other):
            bounds = UnitBoundaries(text, unit)
            first, second = sorted((a % (bounds.units + 1), b % (bounds.units + 1)))
            rows.append((bounds.units, bounds.place(first), bounds.place(second)))
        return pd.DataFrame(rows, columns=["units", "first", "second"])

    new = ["fim_text", "fim_form", "fim_units", "prefix_chars", "middle_chars"]
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c not in new]
    h1, h2, h3, h4 = id_numbers(F.col(id_col), seed)
    cut = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"), h3.alias("_h3"), h4.alias("_h4"),
                      F.coalesce(F.col(text_col), F.lit("")).alias("_text"), h1.alias("_h1"), h2.alias("_h2")
                      ).withColumn("_cut", cuts("_text", "_h1", "_h2"))
    text, first, second = F.col("_text"), F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    held = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        held = held | text.contains(marker)
    form = (F.when((text == "") | held | (F.col("_h3") % 100 >= marked_percent), "plain")
            .when(F.col("_h4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, second + 1))
    marked = F.col("fim_form") != "plain"
    return cut.withColumn("fim_form", form).select(
        *kept,
        F.when(~marked, text).when(F.col("fim_form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("fim_text"),
        "fim_form", F.col("_cut.units").alias("fim_units"), F.when(marked, first.cast("long")).alias("prefix_chars"),
        F.when(marked, (second - first).cast("long")).alias("middle_chars"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text, rebuilt from an example and its form alone."""
    def parts(second_marker: str) -> tuple[Column, Column, Column]:
        body = F.substr(output, F.lit(len(PREFIX) + 1))
        one = F.substring_index(body, second_marker, 1)
        rest = F.substr(body, F.length(one) + len(second_marker) + 1)
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substr(rest, F.length(two) + len(MIDDLE) + 1)

    prefix, suffix, middle = parts(SUFFIX)
    last, begin, between = parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(begin, between, last)).otherwise(output))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, the form and cuts of its example, and digests of the example and of the text rebuilt."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_middles(docs).select(
        "doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("fim_text"), F.col("fim_form")), 256).alias("restored_sha256"))
