import random
from lineweave.plans import cards
from tests.helpers import by_key, lines_frame, one

EDGE = [
    "Card 1:  1 2 3 |  2  3  9",
    "Card 2:  5 5 6 |  5  5  7",
    "Card 3:  1 2 3 |  1  2  8",
    "Card 5:  1 2 3 |  1  2  3",
    "Card 6: 07 8 9 |  7  1  2",
]


def test_edge_scores_and_copies(spark):
    c = cards.CardFrames(lines_frame(spark, EDGE))
    assert by_key(c.matched, "card_id", "matches") == {1: 2, 2: 1, 3: 2, 5: 3, 6: 0}
    assert one(cards.overlap_summary(c.matched), "score_sum") == 9.0
    copies = by_key(c.cascade(), "card_id", "copies")
    assert {k: int(v) for k, v in copies.items()} == {1: 1, 2: 2, 3: 4, 5: 5, 6: 6}


def test_parse_squeezes_spaces_and_keeps_tokens_as_text(spark):
    recs = cards.parse_cards(lines_frame(spark, ["Card   12:  07  8 |  7 8  \r", "not a card"])).collect()
    assert [(r["card_id"], r["left_tokens"], r["right_tokens"]) for r in recs] == [(12, ["07", "8"], ["7", "8"])]


def brute_copies(cs):
    copies = {}
    for cid, ln, m in sorted(cs):
        copies[ln] = 1 + sum(copies[l2] for c2, l2, m2 in cs if c2 < cid <= c2 + m2)
    return copies


def random_cards(rng, n):
    cs = []
    ids = sorted(rng.sample(range(1, 3 * n), n) + rng.sample(range(1, 3 * n), n // 5))
    for ln, cid in enumerate(ids, 1):
        cs.append((cid, ln, rng.choice([0, 0, 1, 2, 3, 5])))
    return cs


def test_key_violations(spark):
    lines = lines_frame(spark, ["Card 1: 1 | 1", "Card 1: 2 | 2", "junk", "Card 2: 3 | 4"])
    rows = sorted((r["card_id"] or 0, r["lines"], r["first_line"])
                  for r in cards.key_violations(lines, cards.parse_cards(lines)).collect())
    assert rows == [(0, 1, 3), (1, 2, 1)]


def test_overlap_summary_from_lines_keeps_files_without_cards(spark):
    rows = [("f", 1, "Card 1: 1 2 | 2 1"), ("f", 2, "no card"), ("g", 1, ""), ("g", 2, "Card  7: 5 | 6"),
            ("h", 1, "x")]
    lines = spark.createDataFrame(rows, "dataset_id string, line_no bigint, value string")
    got = {r["dataset_id"]: (r["cards"], r["matching_cards"], r["score_sum"])
           for r in cards.line_overlap_summary(lines).collect()}
    assert got == {"f": (1, 1, 2.0), "g": (1, 0, None), "h": (0, 0, None)}
