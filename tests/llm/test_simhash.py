import random
from itertools import combinations

import numpy as np

from lineweave.llm import simhash
from lineweave.llm.components import connected_components


def linked(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count() <= 3


def groups(values):
    """Smallest index reachable from each value over links, by brute force."""
    root = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if linked(values[i], values[j]) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return root


def test_any_five_positions_hold_exactly_one_group():
    found = simhash.byte_position_groups()
    assert len(found) == 14
    for five in combinations(range(8), 5):
        assert sum(set(g) <= set(five) for g in found) == 1


def test_links_connect_all_close_fingerprints_in_any_block_size(spark):
    random.seed(5)
    values = [random.getrandbits(64) - (1 << 63) for _ in range(60)]
    for v in values[:20]:
        for _ in range(6):
            flipped = v
            for bit in random.sample(range(64), random.randint(1, 4)):
                flipped ^= (1 << bit) if bit < 63 else -(1 << 63)
            values.append(flipped)
    values = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    expected = groups(values)
    for block in (4096, 3):
        found = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(frame, block)).collect()}
        assert [found.get(v, v) for v in values] == [values[r] for r in expected]


def test_fingerprint_is_the_majority_of_shingle_bits():
    import xxhash

    text = "The the THE quick brown fox jumps over the lazy dog É"
    words = [w.encode() for w in text.replace("T", "t").replace("H", "h").replace("E", "e").split()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text) & (1 << 64) - 1 == expected
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    # The three blank texts share fingerprint zero; every other text has one row left.
    assert sorted(r["doc_id"] for r in rows) == [0, 3, 4, 5, 6, 7, 8]
    assert simhash.drop_near_duplicates(no_docs).count() == 0
    nameless = spark.createDataFrame([(None, "same words here"), (None, "same words here"), (None, None)], "doc_id long, text string")
    assert simhash.drop_near_duplicates(nameless).count() == 2


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "node long, other long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_spanning_links_of_one_ball():
    center = np.int64(12345)
    ball = np.array([center, *[center ^ np.int64(1 << b) for b in range(40)]])
    assert len(simhash.spanning_links(ball)) == len(ball) - 1
