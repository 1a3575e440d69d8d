"""The jobs over whole tables, with every column compared with a plain computation of its definition."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from lineweave.llm import byte_bpe, fair_mixing, quality_rules, quality_votes, repeated_passages, simhash, toxicity
from tests.llm.test_quality_rules import by_hand as measures_by_hand

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, {id: (text, source)}): made-up texts that share passages, near and exact copies, and odd ones."""
    rng = random.Random(12)
    words = ["".join(rng.choice("aeiodlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (34, 35, 36, 60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(120)]
    texts += [f"{rng.choice(texts)}\n{s}  {rng.choice(texts)}" for s in shared for _ in range(3)]
    texts += [texts[0], texts[0], texts[1] + " more", "Wow!! ### " * 30, " ".join(["same"] * 90), None, "", " \t\n", "déjà 漢字 🙂"]
    sources = [None if i % 5 == 0 else "ab"[i % 2] for i in range(len(texts))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    write_labels(spark, folder, rows, lambda i: 0)
    return folder, {r[0]: (r[1], r[3]) for r in rows}


def write_labels(spark, folder, rows, changed):
    """Labels that tell symbols and repeats from prose, except that those of some ids are changed."""
    marks = [(r[0], int(("##" not in (r[1] or "")) ^ changed(r[0])), int((r[0] % 7 == 0) ^ changed(r[0]))) for r in rows]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("job,parts,part", [(quality_votes.scored_documents, 3, 1), (toxicity.scored_documents, 5, 0)])
def test_scores_never_see_held_out_labels(spark, corpus, job, parts, part):
    folder, docs = corpus
    held = {i: zlib.crc32(str(i).encode()) % parts == part for i in docs}
    rows = [(i, t) for i, (t, _) in docs.items()]
    first = {r["doc_id"]: tuple(r)[1:] for r in job(spark, folder).collect()}
    write_labels(spark, folder, rows, lambda i: held[i])
    second = {r["doc_id"]: tuple(r)[1:] for r in job(spark, folder).collect()}
    write_labels(spark, folder, rows, lambda i: 0)
    assert first == second and {i: r[0] for i, r in first.items()} == held
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in first.values())


def test_votes_equal_a_plain_count(spark):
    """Neighbours one text at a time, in double precision, from all labelled vectors."""
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["ab", "Cd!", "e#", "f1", "gh", "ij"], rng.integers(1, 40))) for _ in range(120)]
    model = quality_votes.fit_votes(spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts[:80])], "text string, label int"))
    for text, found in zip(texts[80:], quality_votes.votes(texts[80:], model)):
        vector = quality_votes.project(quality_votes.term_counts(text)[None], model)[0].astype(float)
        near = sorted(((float(vector @ v), y) for v, y in zip(model.vectors.astype(float), model.labels)), reverse=True)[:15]
        assert found == pytest.approx(sum(c * y for c, y in near) / sum(c for c, _ in near), abs=1e-4)


def test_repeated_passages(spark, corpus):
    folder, docs = corpus
    words = {i: WORD.findall(t or "") for i, (t, _) in docs.items()}
    windows = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = []
    for i, w in words.items():
        gone = {p for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        expected.append((i, len(w), len(gone), sha(" ".join(x for p, x in enumerate(w) if p not in gone))))
    found = repeated_passages.deduplicated_words(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == expected and any(e[2] for e in expected)


def test_mix(spark, corpus):
    folder, docs = corpus
    sizes = {i: len(WORD.findall(t or "")) for i, (t, _) in docs.items()}
    total = Counter()
    for i, (_, source) in docs.items():
        total[source] += sizes[i]
    weights = dict(zip(["a", "b", None], (5, 2, 1)))
    target, budget, free = {}, 1.5 * sum(total.values()), dict(weights)
    while free:
        level = (budget - sum(target.values())) / sum(free.values())
        full = [s for s in free if free[s] * level > 2 * total[s]]
        target |= {s: 2.0 * total[s] for s in full} if full else {s: free[s] * level for s in free}
        free = {s: w for s, w in free.items() if s not in target}
    order = spark.createDataFrame([(i,) for i in docs], "id long").select(
        "id", F.shiftrightunsigned(F.xxhash64("id", F.lit(fair_mixing.SEED)), 16).alias("place")).collect()
    passed, queue = Counter(), []
    for i in [r["id"] for r in sorted(order, key=lambda r: (r["place"], r["id"]))]:
        source = docs[i][1]
        passed[source] += sizes[i]
        queue += [((p * total[source] + passed[source]) / target[source], i) for p in (0, 1) if sizes[i]]
    taken, mixed = Counter(), 0
    for _, i in sorted(queue):
        mixed += sizes[i]
        if mixed > sum(target.values()) + 0.5:
            break
        taken[i] += sizes[i]
    found = {r["doc_id"]: tuple(r)[1:] for r in fair_mixing.mixed_sizes(spark, folder).collect()}
    assert found == {i: (sizes[i], total[s], pytest.approx(target[s]), taken[i]) for i, (_, s) in docs.items()}


def test_quality_rules(spark, corpus):
    folder, docs = corpus
    measured = {i: measures_by_hand(t) for i, (t, _) in docs.items()}
    groups = defaultdict(list)
    for i, m in measured.items():
        if m[0]:
            groups[docs[i][1]].append([x / m[0] for x in m[1:]])

    def inside(i):
        values = zip(*groups[docs[i][1]])
        for value, own, (reach, least) in zip([x / measured[i][0] for x in measured[i][1:]], values, quality_rules.FENCES.values()):
            low, high = (sorted(own)[math.ceil(q * len(own)) - 1] for q in (0.25, 0.75))
            width = reach * max(high - low, least)
            if not low - width <= value <= high + width:
                return False
        return True

    expected = []
    for i, m in measured.items():
        failed = m[0] < 50 or 100 * m[4] > 50 * m[0]
        expected.append((i, *m, failed, not failed and inside(i)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert sorted(map(tuple, quality_rules.judged_documents(spark, folder).select(*columns).collect())) == expected
    clash = spark.read.parquet(f"{folder}/documents.parquet").withColumn("kept", F.lit("mine")).withColumn("base_failed", F.lit(1))
    assert quality_rules.judge(clash).columns.count("kept") == 1


def test_fingerprints_and_groups(spark, corpus):
    folder, docs = corpus
    prints = {}
    for i, (text, _) in docs.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    for _ in docs:
        group = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 3) for i in docs}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.document_fingerprints(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in docs}
    assert len(set(group.values())) < len(docs)


def test_encoded_documents(spark, corpus):
    folder, docs = corpus
    lines = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=tiktoken_ranks(lines), special_tokens={})
    expected = []
    for i, (text, _) in docs.items():
        ids = encoding.encode_ordinary(text or "")
        expected.append((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or "")))
    assert sorted(map(tuple, byte_bpe.encoded_documents(spark, folder).collect())) == expected


def tiktoken_ranks(lines):
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
