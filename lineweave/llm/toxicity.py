"""Toxic passages as maximum-scoring segments of a text.

Every word is scored by its log-odds between toxic and clean texts. A word counts once a text,
so one text that repeats itself proves little. Counts are smoothed by a Dirichlet prior in
proportion to how common the word is overall, and only the part of the log-odds that its own
uncertainty can't explain counts. Less a constant drift, these scores are negative in ordinary
text, so a passage stands out as a segment whose sum no extension or cut improves. One linear
scan finds all such segments of a text.

How high a segment scores by chance grows with the length of the text and follows an
extreme-value distribution. Its parameters turn each segment into the surprise it would be in
clean text. The surprises of a text's significant segments are added up, and a logistic curve,
fitted on labelled texts that the word scores haven't seen, makes a probability of the sum.

A word seen in labelled texts is scored as a whole, and one that proved neutral stays neutral. Only
a word never seen inherits part of a score: that of the known word it lengthens by an ending, or
else that of its longest telling beginning. A beginning is judged by how many different words share
it, not by how often one of them occurs, so an insult says nothing about its clean neighbours.

Defined results: null, empty and wordless texts have no segments and get the score of a text
without surprise; without toxic examples no text is toxic; repeated rows score alike; other
columns are kept.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm.labelled import held_out, training_texts
from lineweave.sources.store import materialize

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that unseen words are judged by, and of the endings they may add.
BEGINNINGS = (7, 6, 5, 4)
ENDINGS = (1, 2)
INHERITED = 0.5
PRIOR_SHARE = 0.05
DEVIATIONS = 1.64
DRIFT = 0.7
MAX_LABELLED = 20_000
SIGNIFICANT = 1.0


class Lexicon:
    """Scores by the 64-bit hash of a word, at 12 bytes a word; ``^`` marks beginnings.

    Words that were looked up lately are remembered, as most words of a text are common ones.
    """

    REMEMBERED = 1 << 17

    def __init__(self, hashes: np.ndarray, scores: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = array("q", hashes[order].astype("int64").tobytes())
        self.scores = array("f", scores[order].astype("float32").tobytes())
        self.recent: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {"hashes": self.hashes, "scores": self.scores, "recent": {}}

    def get(self, stem: str) -> float | None:
        """The score of a word or beginning, None if no labelled text holds it."""
        value = xxhash.xxh64_intdigest(stem.encode("utf-8", "replace"), seed=42)
        value -= (value >> 63) << 64
        at = bisect_left(self.hashes, value)
        return self.scores[at] if at < len(self.hashes) and self.hashes[at] == value else None

    def inherited(self, word: str) -> float:
        """The score of a word that no labelled text holds."""
        for n in ENDINGS:
            if len(word) - n >= BEGINNINGS[-1] and (s := self.get(word[:-n])):
                return INHERITED * s
        return INHERITED * next((s for n in BEGINNINGS if (s := self.get("^" + word[:n]))), 0.0)

    def score(self, word: str) -> float:
        found = self.recent.get(word)
        if found is None:
            if len(self.recent) >= self.REMEMBERED:
                self.recent.clear()
            known = self.get(word)
            found = self.recent[word] = self.inherited(word) if known is None else known
        return found


@dataclass
class ToxicityModel:
    """Word scores (before the drift) and the parameters that judge segments."""

    lexicon: Lexicon
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def word_scores(words: list[str], lexicon: Lexicon) -> np.ndarray:
    return np.fromiter(map(lexicon.score, words), float, len(words)) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal scoring segments, in time linear in the number of scores.

    A candidate is kept with the running sums before and after it. A new candidate joins the last
    earlier one that began lower, if the sum has since risen above that one's end. Each candidate
    remembers which one that was, so later searches jump over all that lie between.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    kept: list[tuple[float, float, int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        low, high, start = sums[at], sums[at + 1], at
        lower = len(kept) - 1
        while lower >= 0 and kept[lower][0] >= low:
            lower = kept[lower][4]
        while lower >= 0 and kept[lower][1] < high:
            joined = lower
            low, _, start, _, lower = kept[joined]
            del kept[joined:]
        kept.append((low, high, start, at + 1, lower))
    return [(start, end, float(high - low)) for low, high, start, end, _ in kept]


def surprises(text: str, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """(first word, word after the last, surprise) of each significant segment of a text."""
    words = WORD.findall(text.lower())
    if not words:
        return []
    chance = math.log(model.scale * len(words))
    found = [(a, b, model.decay * s - chance) for a, b, s in maximal_segments(word_scores(words, model.lexicon))]
    return [x for x in found if x[2] >= SIGNIFICANT]


def toxicity(text: str, model: ToxicityModel) -> float:
    total = math.log1p(sum(s for _, _, s in surprises(text, model)))
    return 1 / (1 + math.exp(-(model.slope * total + model.offset)))


def _count_words(frames):
    for frame in frames:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(frame["text"], frame["label"]):
            counts[label].update(set(WORD.findall(text.lower())))
        yield pd.DataFrame([(s, c if k == 0 else 0, c if k == 1 else 0) for k in counts for s, c in counts[k].items()],
                           columns=["stem", "clean", "toxic"])


def with_beginnings(words: DataFrame) -> DataFrame:
    """Counts of words, and of their beginnings, to which each different word adds 1 in all."""
    seen = F.col("clean") + F.col("toxic")
    starts = F.array(*[F.when(F.length("stem") >= n, F.concat(F.lit("^"), F.substring("stem", 1, n))) for n in BEGINNINGS])
    beginnings = words.select(F.explode(F.array_compact(starts)).alias("stem"), (F.col("clean") / seen).alias("clean"),
                              (F.col("toxic") / seen).alias("toxic"))
    return words.unionByName(beginnings.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def stem_scores(counts: DataFrame) -> DataFrame:
    """(stem, score, clean share); the score is 0 unless the log-odds exceed their uncertainty."""
    kind = F.when(F.col("stem").startswith("^"), F.length("stem")).otherwise(0)
    total = counts.groupBy(kind.alias("kind")).agg(
        F.greatest(F.sum("clean"), F.lit(1)).alias("all_clean"), F.greatest(F.sum("toxic"), F.lit(1)).alias("all_toxic"))
    prior = PRIOR_SHARE * (F.col("clean") + F.col("toxic"))
    weight = PRIOR_SHARE * (F.col("all_clean") + F.col("all_toxic"))
    toxic = (F.col("toxic") + prior) / (F.col("all_toxic") + weight)
    clean = (F.col("clean") + prior) / (F.col("all_clean") + weight)
    odds = F.log(toxic / clean)
    deviation = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    sure = F.signum(odds) * F.greatest(F.abs(odds) - DEVIATIONS * deviation, F.lit(0.0))
    return (counts.withColumn("kind", kind).join(F.broadcast(total), "kind")
            .select("stem", sure.alias("score"), clean.alias("share")).where("kind = 0 or score <> 0"))


def decay_rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The rate at which high segment sums get rarer in clean text.

    It is the positive x at which the mean of exp(x * score) over clean words is 1.
    """
    rest = max(0.0, 1 - shares.sum())

    def mean(x: float) -> float:
        return float(shares @ np.exp(np.minimum(x * (scores - DRIFT), 700))) + rest * math.exp(-x * DRIFT)

    if not (scores > DRIFT).any():
        return 1.0
    low, high = 1e-3, 1.0
    while mean(high) < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, lightly held towards zero.

    Without examples of 1 there is nothing to tell, and the curve stays near 0.
    """
    if not (y == 1).any():
        return 0.0, -5.0
    features, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        pull = 0.01 * at
        at = at - np.linalg.solve(features.T * (p * (1 - p)) @ features + 0.01 * np.eye(2),
                                  features.T @ (p - y) + pull)
    return float(at[0]), float(at[1])


def fit_toxicity(train: DataFrame) -> ToxicityModel:
    """Learn from (text, label) rows; their number is bounded by the caller.

    Three quarters of the texts teach the word scores. The others are scanned once, and both the
    chance level and the curve are fitted on the segments found there.
    """
    train = materialize(train.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4))), "labelled")
    counts = train.where("part > 0").mapInPandas(_count_words, "stem string, clean double, toxic double")
    words = materialize(counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "words")
    table = stem_scores(with_beginnings(words)).select(
        F.xxhash64("stem").alias("hash"), F.col("score").cast("float"),
        F.when(~F.col("stem").startswith("^"), F.col("share")).otherwise(0.0).alias("share")).toArrow()
    hashes, scores, shares = (table[c].to_numpy() for c in ("hash", "score", "share"))
    model = ToxicityModel(Lexicon(hashes, scores), decay_rate(scores[shares > 0], shares[shares > 0]))
    lexicon = train.sparkSession.sparkContext.broadcast(model.lexicon)

    def scan(frames):
        for frame in frames:
            texts = [WORD.findall(text.lower()) for text in frame["text"]]
            yield pd.DataFrame({"words": [len(t) for t in texts], "label": frame["label"], "sums": [
                [s for _, _, s in maximal_segments(word_scores(t, lexicon.value))] for t in texts]})

    scanned = train.where("part = 0").mapInPandas(scan, "words long, label int, sums array<double>")
    judged = materialize(scanned, "segments")
    best = F.coalesce(F.array_max("sums"), F.lit(0.0))
    chance = judged.where("label = 0 and words > 0").agg(
        F.count("*").alias("texts"), F.sum(F.col("words") * F.exp(-model.decay * best)).alias("expected")).first()
    if chance["texts"]:
        model.scale = chance["texts"] / chance["expected"]
    surprise = F.transform("sums", lambda s: model.decay * s - F.log(model.scale * F.col("words")))
    total = F.aggregate(F.filter(surprise, lambda s: s >= SIGNIFICANT), F.lit(0.0), lambda a, s: a + s)
    totals = judged.select(F.log1p(total).alias("total"), "label").toArrow()
    model.slope, model.offset = logistic_curve(totals["total"].to_numpy(), totals["label"].to_numpy())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity(t or "", shared.value) for t in texts], dtype=float)

    return docs.withColumn(out, score(F.col(text_col)))


def toxic_passages(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per significant passage: the document's id, the passage's text and its surprise."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<passage:string,surprise:double>>")
    def passages(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            text = text or ""
            spans = [m.span() for m in WORD.finditer(text.lower())]
            lower = text.lower()
            out.append([{"passage": lower[spans[a][0]:spans[b - 1][1]], "surprise": s}
                        for a, b, s in surprises(text, shared.value)])
        return pd.Series(out)

    return docs.select(id_col, F.explode(passages(F.col(text_col))).alias("_found")).select(id_col, "_found.*")


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from the labels of ``docs`` that aren't held out."""
    return fit_toxicity(training_texts(docs, labels, "toxic", held_out(F.col("doc_id"), 5, 0), MAX_LABELLED))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its toxicity and the decision."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learned_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts judged toxic."""
    kept = with_toxicity(docs, learned_toxicity(docs, labels), out="_toxicity").where("_toxicity < 0.5")
    return kept.select(*[f"`{c}`" for c in docs.columns])
