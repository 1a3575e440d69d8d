import random
from collections import Counter

import pytest

from lineweave.llm import repeated_passages as rp

PASSAGE = 7


def covered(texts, length):
    """Words of each text inside a window of ``length`` words that starts anywhere else too."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    return [{k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(i, i + length)}
            for w in words]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few distinct words, so repeats of all lengths occur."""
    random.seed(11)
    out = [" ".join(random.choice("abcdefghij") for _ in range(random.randint(0, 60))) for _ in range(60)]
    shared = " ".join(random.choice("klmnopq") for _ in range(12))
    return [*out, f"x {shared} y", f"{shared}\n{shared}", out[0], "a " * 40, None, ""]


def test_matches_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rp.with_ranges(docs, "doc_id", "text", PASSAGE).collect()
    got = {r["_row"]["doc_id"]: {k for a, b in rp.spans(r["ranges"]) for k in range(a, b)} for r in found}
    assert got == dict(enumerate(covered(texts, PASSAGE)))


def test_texts_keep_their_layout_around_removed_words():
    ranges = b"".join(n.to_bytes(4, "little") for n in (1, 3))
    assert rp.without_words(" one\n two  three\tfour ", ranges) == " one\n four "
    assert rp.without_words("one two three", ranges) == "one "
    assert rp.without_words("one  two", None) == "one  two"


def test_odd_rows_keep_their_columns(odd_docs, no_docs):
    out = rp.remove_repeated_passages(odd_docs)
    assert out.columns == odd_docs.columns
    rows = {(r["doc_id"], r["text"] is None) for r in out.collect()}
    assert rows == {(r["doc_id"], r["text"] is None) for r in odd_docs.collect()}
    assert rp.remove_repeated_passages(no_docs).count() == 0
