import pytest

from lineweave.llm import fair_mixing as fm


def by_hand(sizes, weights, share, most):
    """Targets by filling up one source after the other."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target = share * sum(sizes.values()), {}
    while len(target) < len(names):
        rest = [s for s in names if s not in target]
        level = left / sum(weight[s] for s in rest)
        full = [s for s in rest if level * weight[s] > most * sizes[s]]
        for s in full or rest:
            target[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
    return target


def test_sources_reach_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), (None, "a", "b", "c", "B")[i % 5 if i % 3 else 1]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = fm.mixing_plan(docs).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, targets = {}, {}, {}
    for r in plan:
        s = source[r["id"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["size"] * len(r["finishes"])
        targets[s] = r["target"]
        assert len(r["finishes"]) <= 2
    assert targets == pytest.approx(by_hand(sizes, (5, 2, 1), 1.5, 2))
    assert all(abs(taken[s] - targets[s]) <= 8 for s in sizes)
    assert fm.mix_documents(docs).count() == sum(len(r["finishes"]) for r in plan)
    assert sorted(fm.mixing_plan(docs.repartition(3)).collect()) == sorted(plan)


def test_running_total_equals_a_plain_sum(spark):
    rows = [(k % 2, (k * 7919) % 97 << 40, k) for k in range(97)]
    frame = spark.createDataFrame(rows, "key int, place long, n long")
    for r in fm.running_total(frame, ["key"], "place", "n", ["n"], "total").collect():
        assert r["total"] == sum(n for key, place, n in rows if key == r["key"] and (place, n) <= (r["place"], r["n"]))


def test_odd_rows(odd_docs, no_docs):
    mixed = fm.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert all((r["text"] or "").strip() for r in mixed.collect())
    assert fm.mix_documents(no_docs).count() == 0
