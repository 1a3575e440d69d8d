import math
import random
import re
from collections import Counter

import pytest

from lineweave.llm import lexical_search as ls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_by_hand(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking_by_hand(docs, items, top):
    """(item, rank, document, score) straight from the definition; ``docs`` and ``items`` are pairs of id and text."""
    held = [(i, Counter(terms_by_hand(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, counts in held:
            norm = 75 + 25 * sum(counts.values()) * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm))
                        for t in terms_by_hand(text) if counts[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts of few common and many rare words, with groups of equal texts."""
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)] + ["Été", "ÉTÉ", "x-y", "漢字"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(600)]
    docs = list(enumerate([*texts, *texts[:5] * 30, None, "", "?! \t"]))
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(40)]
    return docs, [*items, (40, None), (41, "nowhere"), (42, texts[0]), (43, "W1 w1 w1")]


def test_registered_rows_equal_the_definition(spark, tmp_folder, corpus):
    docs, items = corpus
    rows = docs[:]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        found = sorted(map(tuple, ls.benchmark_documents(spark, tmp_folder).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == ranking_by_hand(docs, items, 20)


def test_queries_in_several_blocks(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(ls, "BLOCK_CHARS", 900)
    found = ls.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([*items, items[0]], "item_id long, text string"), top=3)
    assert sorted(map(tuple, found.collect())) == ranking_by_hand(docs, items, 3)


def test_odd_rows(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(None, "word"), (1, "漢字 lines"), (1, None)], "item_id long, text string")
    found = ls.ranked_documents(odd_docs, queries, top=2)
    assert {(r["query_id"], r["rank"]) for r in found.collect()} == {(None, 1), (None, 2), (1, 1), (1, 2)}
    assert ls.ranked_documents(no_docs, queries).count() == 0
    assert ls.ranked_documents(odd_docs, queries.limit(0)).count() == 0
