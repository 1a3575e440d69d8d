"""Ranked search of documents by the words of a query, term at a time with limited accumulators.

The documents are indexed once: how often each holds the terms of the queries. Each task then turns
its part of the index into posting lists and answers every query from them. Terms are taken from
the rarest to the most common. Each document met gets an accumulator with its partial score. The
most that the remaining terms can add is known, so once that can't reach the k-th best partial
score, no further accumulators are made; those there are get the rest of their score exactly. The
best documents found so far carry over to the next lists of the task. The best of all tasks are
merged by query.

Scores are integers, so they don't depend on the order of additions. Queries are sent to the tasks
in blocks of about ``BLOCK_CHARS`` characters; each block reads the documents once.

Defined results: null, empty and wordless texts match nothing and don't count as documents; equal
query rows are one query, and different texts under one id are ranked apart; repeated documents
count each; a null id comes last among equal scores; empty tables give no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lineweave.sources.store import materialize

TOP = 20
BLOCK_CHARS = 1 << 22
#: In how many parts the results of a query are first ranked.
PARTS = 64

_BETWEEN = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLD = bytes.maketrans(_BETWEEN + _CAPITALS, b" " * len(_BETWEEN) + _CAPITALS.lower())


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters beyond ASCII; A to Z in lower case."""
    return text.translate(_FOLD).split()


@dataclass
class Queries:
    """Queries as (term numbers, how often each is asked for), and the weight of each term."""

    terms: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    documents: int
    words: int


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document with a term: its id, its number of terms, and those in ``vocabulary`` with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            words, ends, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py() or b"")
                tally = Counter(map(number, found))
                tally.pop(None, None)
                words.append(len(found))
                terms.extend(tally.keys())
                counts.extend(tally.values())
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["id", "words", "terms", "counts"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = StructType([StructField("id", texts.schema["id"].dataType),
                         *StructType.fromDDL("words long, terms array<int>, counts array<int>").fields])
    return texts.mapInArrow(index, schema).where("words > 0")


class PostingLists:
    """The posting lists of a batch of the index, with what each posting adds to a score."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        batch = batch.take(pc.sort_indices(batch.column("id")))
        self.ids = batch.column("id")
        length = batch.column("words").to_numpy()
        norm = 100 - 25 + 25 * length * queries.documents // queries.words
        terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(length)), pc.list_value_length(batch.column("terms")).to_numpy())
        order = np.argsort(terms, kind="stable")
        terms, times, self.docs = terms[order], times[order], doc[order]
        self.adds = queries.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm[self.docs]))
        self.starts = np.searchsorted(terms, np.arange(len(queries.weights) + 1))
        self.most = np.zeros(len(queries.weights), np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.adds, self.starts[held])

    def best(self, terms: np.ndarray, times: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``top`` documents for a query, those below ``floor`` left out."""
        held = self.most[terms] > 0
        terms, times = terms[held], times[held]
        remaining = np.cumsum((self.most[terms] * times)[::-1])[::-1]
        partial, at = np.zeros(len(self.ids), np.int64), 0
        while at < len(terms) and remaining[at] >= floor:
            own = slice(self.starts[terms[at]], self.starts[terms[at] + 1])
            partial[self.docs[own]] += times[at] * self.adds[own]
            at += 1
            if at < len(terms) and len(partial) >= top and partial.max() > remaining[at]:
                floor = max(floor, int(np.partition(partial, -top)[-top]))
        found = np.flatnonzero(partial)
        scores = partial[found]
        for term, asked in zip(terms[at:], times[at:]):
            if not len(found):
                break
            own = slice(self.starts[term], self.starts[term + 1])
            docs = self.docs[own]
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores += np.where(docs[place] == found, asked * self.adds[own][place], 0)
        if len(found) > top:
            floor = max(floor, int(np.partition(scores, -top)[-top]))
        found, scores = found[scores >= floor], scores[scores >= floor]
        order = np.lexsort((found, -scores))[:top]
        return found[order], scores[order]


def search_index(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each part of the index: query (its place in ``queries``), id and score."""
    asked = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((len(asked.value.terms), top), np.int64)
        for batch in batches:
            lists = PostingLists(batch, asked.value)
            for query, (terms, times) in enumerate(asked.value.terms):
                docs, scores = lists.best(terms, times, top, int(known[query, 0]))
                if len(docs):
                    known[query] = np.sort(np.concatenate([known[query], scores]))[-top:]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), query, np.int32)), lists.ids.take(pa.array(docs)),
                                                      pa.array(scores)], ["query", "id", "score"])

    schema = StructType([StructField("id", index.schema["id"].dataType)])
    return index.mapInArrow(search, StructType([*StructType.fromDDL("query int").fields, *schema.fields,
                                                *StructType.fromDDL("score long").fields]))


def _ranked(found: DataFrame, keys: list, top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, block: list, query_ids: DataFrame, id_col: str, text_col: str, top: int) -> DataFrame:
    asked = [Counter(terms_of((row["text"] or "").encode())) for row in block]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*asked)))}
    index = materialize(index_documents(docs, vocabulary, id_col, text_col), "terms")
    size = index.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * size[0] + 2) / (2 * holding + 1))).astype(np.int64)
    terms = []
    for tally in asked:
        numbers = np.fromiter((vocabulary[t] for t in tally), np.int64, len(tally))
        rarest = np.argsort(holding[numbers], kind="stable")
        terms.append((numbers[rarest], np.fromiter(tally.values(), np.int64, len(tally))[rarest]))
    found = search_index(index, Queries(terms, weights, size[0], size[1]), top)
    parted = _ranked(found, ["query", F.pmod(F.xxhash64("id"), F.lit(PARTS))], top)
    return _ranked(parted, ["query"], top).join(F.broadcast(query_ids), "query").select("query_id", "rank", "id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, query_id_col: str = "item_id", query_text_col: str = "text",
                     id_col: str = "doc_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents with a score above 0 for each query: query_id, rank (from 1), id and score."""
    spark = docs.sparkSession
    texts = materialize(queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).distinct(), "queries")
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    results = []
    for number in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == number).collect()
        ids = spark.createDataFrame([(i, row["query_id"]) for i, row in enumerate(block)],
                                    StructType([*StructType.fromDDL("query int").fields, texts.schema["query_id"]]))
        results.append(_search_block(docs, block, ids, id_col, text_col, top))
    return reduce(DataFrame.unionByName, results)


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item by its words."""
    found = ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
