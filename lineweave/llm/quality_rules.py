"""Quality rules whose thresholds follow the data of each language and source.

A fixed cutoff that suits prose in one language throws away good text in another. Here every
document gets a few measures (word length, symbols, repeated lines, repeated phrases), and
each measure is summarised per language and source in a quantile sketch. A threshold is a
fence some way beyond the middle half of its group, whatever the group's size: the sketch of a
small group holds all of its values, and a least width keeps the fences of few or equal values
apart. The thresholds are joined back and filter the documents.

Everything is a DataFrame expression. A document's words are examined within its own row, so
no text is shuffled; sketches merge, so a very large group is summarised where its rows lie.

Defined results: a null text has no words and fails the base rules; texts without words don't
count towards thresholds; null languages and sources
are groups of their own; repeated rows count each time; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.sources.store import materialize

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Measure: (how many widths of the middle half the fence lies beyond it, least width).
FENCES = {"word_length": (3.0, 0.5), "symbol_share": (3.0, 0.01), "repeated_lines": (3.0, 0.05),
          "repeated_words": (3.0, 0.15)}


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits)


def with_text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Three-word windows are hashed and sorted together with their places, which brings equal
    windows side by side; neighbours with equal hashes are then compared word by word.
    """
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keep = [f"`{c}`" for c in docs.columns if c != text_col and c not in measured]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("_row"), text.alias("_text")).select(
        "_row", F.filter(F.split("_text", BLANKS + "+"), lambda w: w != "").alias("words"),
        F.length(F.translate("_text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    bits = F.length(F.bin(F.size("words").cast("long")))
    sized = split.select(
        "_row", "words", "word_chars", "n_symbols", bits.alias("bits"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    words, places = F.col("words"), F.col("bits")
    window = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: _shift("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), places)
        .bitwiseOR(i.cast("long")))
    placed = sized.withColumn("sorted", F.sort_array(window))
    ordered, mask = F.col("sorted"), _shift("shiftleft", F.lit(1).cast("long"), places) - 1

    def equal(a: Column, b: Column) -> Column:
        p, q = (x.bitwiseAND(mask).cast("int") for x in (a, b))
        same = _shift("shiftright", a, places) == _shift("shiftright", b, places)
        for k in range(3):
            same = same & (F.get(words, p + k) == F.get(words, q + k))
        return same

    repeated = placed.withColumn("repeated", F.sort_array(F.transform(
        F.filter(ordered, lambda x, i: equal(x, F.get(ordered, i - 1)) | equal(x, F.get(ordered, i + 1))),
        lambda x: x.bitwiseAND(mask))))
    at = F.col("repeated")
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return repeated.select("_row.*", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                           "n_dup_lines", covered.alias("n_repeat_words")).drop("_")


def measures() -> dict[str, Column]:
    """The measures that thresholds are set on, null for documents without words."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {"word_length": F.col("word_chars") / words, "symbol_share": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / words, "repeated_words": F.col("n_repeat_words") / words}


def group_thresholds(measured: DataFrame, groups=("lang", "source")) -> DataFrame:
    """Per group with words: ``low_<measure>`` and ``high_<measure>``, the fences of each measure."""
    lang, source = groups
    sketches = measured.where("n_words > 0").groupBy(F.col(lang).alias("_group_lang"), F.col(source).alias("_group_source")).agg(
        *[F.kll_sketch_agg_double(c).alias(m) for m, c in measures().items()])

    def fences(measure: str) -> list[Column]:
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        reach, least = FENCES[measure]
        width = F.greatest(high - low, F.lit(least)) * reach
        return [(low - width).alias(f"low_{measure}"), (high + width).alias(f"high_{measure}")]

    return sketches.select("_group_lang", "_group_source", *[f for m in FENCES for f in fences(m)])


def judge(docs: DataFrame, groups=("lang", "source"), text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with its counts, ``base_failed`` and ``kept``; columns of these names are replaced."""
    measured = materialize(with_text_measures(docs.drop("base_failed", "kept"), text_col), "measures")
    limits = group_thresholds(measured, groups)
    within = F.lit(True)
    for name, value in measures().items():
        within = within & value.between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lang, source = groups
    joined = measured.join(limits, measured[lang].eqNullSafe(limits["_group_lang"])
                           & measured[source].eqNullSafe(limits["_group_source"]), "left")
    return joined.select(*[measured[f"`{c}`"] for c in measured.columns], failed.alias("base_failed"),
                         (~failed & F.coalesce(within, F.lit(False))).alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the base rules, and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge(docs).drop("lang", "source")
