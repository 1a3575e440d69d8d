import random

import pytest

from lineweave.llm import quality_votes as qv


def made_up_text(rng, good):
    """Invented prose, or the same words shouted, decorated or repeated."""
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
    kind = 0 if good else rng.randint(1, 3)
    if kind == 1:
        words = [w.upper() + "!!" for w in words]
    elif kind == 2:
        words = [w + rng.choice(["***", "$$$", "###"]) for w in words]
    elif kind == 3:
        words = [w for w in words[:30] for _ in range(6)]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [(made_up_text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    return qv.fit_votes(spark.createDataFrame(rows, "text string, label int"))


def test_held_out_texts(model):
    rng = random.Random(9)
    good = qv.votes([made_up_text(rng, True) for _ in range(100)], model)
    poor = qv.votes([made_up_text(rng, False) for _ in range(100)], model)
    assert (good >= 0.5).mean() >= 0.97 and (poor < 0.5).mean() >= 0.97


def test_labels_may_differ_in_wording_only(spark):
    """Invented plain prose: most words are common to both labels, and all have the same shape."""
    rng = random.Random(11)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 7))) for _ in range(400)]

    def text(label):
        own = words[200:300] if label else words[300:]
        return " ".join(rng.choice(words[:200] if rng.random() < 0.75 else own) for _ in range(rng.randint(60, 200)))

    rows = [(text(i % 2), i % 2) for i in range(500)]
    model = qv.fit_votes(spark.createDataFrame(rows[:300], "text string, label int"))
    found = qv.votes([t for t, _ in rows[300:]], model) >= 0.5
    assert (found == [label == 1 for _, label in rows[300:]]).mean() >= 0.97


def test_blocks_and_single_texts_agree(model):
    rng = random.Random(10)
    texts = [made_up_text(rng, i % 2) for i in range(qv.BLOCK + 5)]
    assert qv.votes(texts, model)[-3:] == pytest.approx([qv.votes([t], model)[0] for t in texts[-3:]], abs=1e-5)


def test_odd_rows(spark, model, odd_docs, no_docs):
    rows = qv.with_quality(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["score"] == 0 for r in rows if not (r["text"] or "").strip())
    assert qv.with_quality(no_docs, model).count() == 0
    nothing = qv.fit_votes(spark.createDataFrame([], "text string, label int"))
    assert qv.votes(["some text"], nothing) == [0]
