import random
import time

import numpy as np
import pytest

from lineweave.llm import toxicity as tox

#: Invented words standing for insults and for ordinary prose.
INSULTS = ["grobbel", "snarfit", "plonkish"]
PROSE = ["".join(p) for p in zip("bcdfgklmnprst" * 3, "aeiouaeiouaei" * 3, "lmnrstvzlmnrs" * 3, "oaeiuoaeiuoae" * 3)]


def made_up_text(rng, toxic):
    words = [rng.choice(PROSE) + rng.choice(["", "n", "ra"]) for _ in range(rng.randint(20, 300))]
    for _ in range(rng.randint(1, 4) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s"]))
    return " ".join(words)


def brute_force_segments(scores):
    """Maximal segments by definition: take the best-scoring one, then search on both sides."""
    def best(low, high):
        found = [(round(sum(scores[a:b]), 6), a - b, -a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        top = max(found, default=(0,))
        if top[0] <= 0:
            return []
        a, b = -top[2], top[3]
        return [*best(low, a), (a, b), *best(b, high)]
    return best(0, len(scores))


def test_segments_equal_the_definition():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.normal(-0.3, 1, rng.integers(0, 14))
        assert [(a, b) for a, b, _ in tox.maximal_segments(scores)] == brute_force_segments(scores.tolist())


def test_scan_takes_linear_time():
    """On steadily falling sums, sixteen times the words take nowhere near 256 times as long."""
    def seconds(n):
        scores = np.tile([1.0, -2.0], n)
        start = time.process_time()
        assert len(tox.maximal_segments(scores)) == n
        return time.process_time() - start
    seconds(1000)
    assert seconds(160_000) < 60 * seconds(10_000)


def test_scan_joins_nested_segments():
    rng = np.random.default_rng(9)
    for _ in range(30):
        scores = rng.integers(-3, 4, 40).astype(float)
        spans = [(a, b) for a, b, _ in tox.maximal_segments(scores)]
        assert all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert sum(b - a for a, b in spans) >= (scores > 0).sum()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(made_up_text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    return tox.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))


def test_held_out_texts(model):
    rng = random.Random(5)
    assert all(tox.toxicity(made_up_text(rng, True), model) >= 0.5 for _ in range(50))
    assert sum(tox.toxicity(made_up_text(rng, False), model) >= 0.5 for _ in range(200)) <= 2


def test_passages_name_the_insult(spark, model):
    docs = spark.createDataFrame([(1, "bale coma Grobbel dine"), (2, "bale coma dine")], "doc_id long, text string")
    assert [(r["doc_id"], r["passage"]) for r in tox.toxic_passages(docs, model).collect()] == [(1, "grobbel")]


def test_clean_words_may_begin_like_an_insult(spark):
    """Neither a known neutral word nor an unseen one is taken for the insult it resembles."""
    rng = random.Random(6)
    rows = [(made_up_text(rng, i % 5 == 0) + (" grobbin" if i % 40 < 5 else ""), int(i % 5 == 0)) for i in range(600)]
    model = tox.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    neutral, unseen, inflected, insult = tox.word_scores(["grobbin", "grobato", "snarfitly", "snarfit"], model.lexicon)
    assert neutral <= 0 and unseen <= 0 and neutral < inflected < insult
    assert all(tox.toxicity(f"{made_up_text(rng, False)} grobbin grobato snarlen plonter", model) < 0.5 for _ in range(50))


def test_odd_rows(model, odd_docs, no_docs):
    scored = tox.with_toxicity(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] < 0.5 for r in scored)
    assert tox.with_toxicity(no_docs, model).count() == 0


def test_without_labels_nothing_is_toxic(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert tox.drop_toxic(odd_docs, labels).count() == odd_docs.count()
