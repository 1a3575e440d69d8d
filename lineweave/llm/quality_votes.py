"""Text quality by the votes of the nearest labelled texts in a latent-semantic space.

A text is described by its words, by their shapes (letter case, digits, punctuation around them)
and by how often words and lines repeat. These terms are weighted by rarity and projected to
the leading directions of the labelled texts. The labelled vectors, whose number and width are
fixed, are sent to every task; each document's cosines with all of them are computed exactly, a
block of documents at a time, and its nearest neighbours vote with their similarity as weight.

Defined results: null, empty and blank texts score 0; without labelled texts every score is 0;
repeated rows score alike; other columns are kept.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm.labelled import held_out, training_texts

SHAPE_TERMS = 512
WORD_TERMS = 1024
TERMS = SHAPE_TERMS + WORD_TERMS
#: How much the words of a text count beside their shapes.
WORD_WEIGHT = 0.5
WIDTH = 48
NEIGHBOURS = 15
MAX_LABELLED = 8_192
BLOCK = 512
#: Letters become a or A, digits 0, bytes beyond ASCII a; the rest stays.
SHAPES = bytes(ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90
               else ord("0") if 48 <= b <= 57 else b for b in range(256))
#: Letters in lower case and bytes beyond ASCII; the rest parts words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
RUN = re.compile(rb"(.)\1+", re.S)


@dataclass
class QualityModel:
    """Term weights, projection, and the labelled vectors with their labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(text: str | None) -> np.ndarray:
    """Shares of hashed terms in a text; all zero for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    counts = np.zeros(TERMS, np.float32)
    if not words:
        return counts
    for shape, n in Counter(data.translate(SHAPES).split()).items():
        counts[zlib.crc32(RUN.sub(rb"\1", shape)) % (SHAPE_TERMS - 4)] += n
    for word, n in Counter(data.translate(LETTERS).split()).items():
        counts[SHAPE_TERMS + zlib.crc32(word) % WORD_TERMS] += n * WORD_WEIGHT ** 2
    lines = [x for x in data.split(b"\n") if x.strip()]
    counts[SHAPE_TERMS - 4] = 4 * sum(map(eq, words, words[1:]))
    counts[SHAPE_TERMS - 3] = len(words) * (1 - len(set(lines)) / len(lines))
    counts[SHAPE_TERMS - 2] = max(0.0, 50 - len(words)) / 50 * len(words)
    counts[SHAPE_TERMS - 1] = len(data) / 40
    return np.sqrt(counts / len(words))


def project(counts: np.ndarray, model: QualityModel) -> np.ndarray:
    """Unit vectors in the latent space; zero stays zero."""
    flat = (counts * model.rarity) @ model.directions
    length = np.linalg.norm(flat, axis=1, keepdims=True)
    return np.divide(flat, length, out=np.zeros_like(flat), where=length > 0)


def fit_votes(train: DataFrame) -> QualityModel:
    """Learn from (text, label) rows; their number is bounded by the caller."""
    def describe(frames):
        for frame in frames:
            yield pd.DataFrame({"counts": [term_counts(t).tobytes() for t in frame["text"]], "label": frame["label"]})

    rows = train.mapInPandas(describe, "counts binary, label int").toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, TERMS)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    weighted = counts * rarity
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(rarity, directions[:, ::-1][:, :WIDTH].astype(np.float32), np.zeros((0, WIDTH), np.float32),
                         rows["label"].to_numpy(np.float32))
    model.vectors = project(counts, model)
    return model


def votes(texts: list[str | None], model: QualityModel, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of similarity that a text's nearest labelled neighbours give to label 1."""
    out, k = np.zeros(len(texts)), min(neighbours, len(model.labels))
    if not k:
        return out
    for at in range(0, len(texts), BLOCK):
        vectors = project(np.stack([term_counts(t) for t in texts[at:at + BLOCK]]), model)
        cosines = vectors @ model.vectors.T
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(float)
        total = weight.sum(1)
        out[at:at + BLOCK] = np.divide((weight * model.labels[nearest]).sum(1), total,
                                       out=np.zeros(len(total)), where=total > 0)
    return np.clip(out, 0, 1)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(votes(texts.tolist(), shared.value))

    return docs.withColumn(out, score(F.col(text_col)))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its quality and the decision."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 3, 1)
    train = training_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "quality", out, MAX_LABELLED)
    return with_quality(docs, fit_votes(train)).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
