import random
import re
from collections import Counter

from lineweave.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark, odd_docs, no_docs):
    random.seed(6)
    texts = ["".join(random.choice("ab# \n") for _ in range(random.randint(0, 200))) for _ in range(100)]
    docs = odd_docs.unionByName(
        spark.createDataFrame([(100 + i, t, "en", "s", 0, 0) for i, t in enumerate(texts)], odd_docs.schema))
    expected = sorted((r["doc_id"], *by_hand(r["text"])) for r in docs.collect())
    found = qr.with_text_measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, found.collect())) == expected
    assert qr.judge(no_docs).count() == 0


def test_thresholds_follow_the_group(spark):
    """A source that writes with many symbols keeps them; elsewhere the same text stands out."""
    random.seed(7)

    def text(symbol):
        return " ".join("".join(random.choice("abcdefgh") for _ in range(5)) + symbol for _ in range(80))

    rows = [(i, text("#" if i < 300 else ""), "en", "code" if i < 300 else "news") for i in range(600)]
    rows += [(900, text("#"), "en", "news"), (901, "short", "en", "news"), (902, None, None, None)]
    kept = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in qr.judge(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i] == (False, True) for i in range(600))
    assert (kept[900], kept[901], kept[902]) == ((False, False), (True, False), (True, False))


def test_a_small_group_has_thresholds_of_its_own(spark):
    """A rare language with long words isn't measured by the common one, nor by its own empty texts."""
    random.seed(8)

    def text(length):
        return " ".join("".join(random.choice("abcdefgh") for _ in range(length)) for _ in range(80))

    rows = [(i, text(4), "en", "news") for i in range(400)] + [(i, text(16), "fi", "news") for i in range(400, 412)]
    rows += [(i, None, "fi", "news") for i in range(500, 540)] + [(600, text(16), "en", "news"), (601, text(4), "fi", "news")]
    kept = {r["doc_id"]: r["kept"] for r in qr.judge(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, k in kept.items() if k} == set(range(412))
