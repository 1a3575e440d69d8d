import hashlib
import random
import re

import numpy as np
import pytest

from lineweave.llm import fill_in_middle as fim

#: Made-up texts: one or several lines, with and without an end, with a marker, and odd characters.
TEXTS = ["one line", "a\nb\nc\n", "a\n\n\nlast", "\n", "has <S> inside\nand more", "é\n漢字\n🙂 x\r\ny\x00\n", "a <\nP>\n<S\n>", "x" * 300 + "\n" + "y" * 70]


def by_hand(doc_id, text):
    """(n, form, prefix, middle, output) straight from the definition."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    parts = ["".join(p) for p in (lines[:low], lines[low:high], lines[high:])]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    p, m, s = parts
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_ranks_equal_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 500):
        codes = rng.integers(0, 4, size).astype(np.uint8)
        matrix = fim.WaveletMatrix(codes)
        for end in range(size + 1):
            assert [matrix.rank(c, end) for c in range(4)] == [int((codes[:end] == c).sum()) for c in range(4)]


@pytest.mark.parametrize("unit,pattern", [("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^\s]*\s|[^\s]+"), ("sentence", r"[^.!?\n]*[.!?\n]|[^.!?\n]+")])
def test_boundaries_equal_a_pattern(unit, pattern):
    random.seed(2)
    for _ in range(100):
        text = "".join(random.choice("ab é. \n!") for _ in range(random.randint(0, 80)))
        bounds, ends = fim.UnitBoundaries(text, unit), [0, *(m.end() for m in re.finditer(pattern, text))]
        assert bounds.units == len(ends) - 1 and [bounds.place(k) for k in range(len(ends))] == ends


def test_registered_columns_equal_the_definition(spark, tmp_folder):
    rows = [(i, t) for i, t in enumerate([None, "", *TEXTS * 12])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in fim.middle_examples(spark, tmp_folder).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found == {i: (*by_hand(i, t)[:4], sha(by_hand(i, t)[4]), sha(t or "")) for i, t in rows}
    assert {f[1] for f in found.values()} == {"plain", "psm", "spm"}


def test_odd_rows(spark, odd_docs, no_docs):
    clash = odd_docs.withColumnRenamed("score", "fim_form")
    rows = fim.with_middles(clash).collect()
    assert len(rows) == odd_docs.count() and rows[0].__fields__.count("fim_form") == 1
    assert all(r["fim_text"] == by_hand(r["doc_id"], r["text"])[4] for r in rows)
    assert fim.with_middles(no_docs).count() == 0
    assert fim.with_middles(odd_docs, marked_percent=0).where("fim_form <> 'plain'").count() == 0
