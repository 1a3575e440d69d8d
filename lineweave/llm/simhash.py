"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints lie in an inverted index over their byte positions. Two fingerprints that
differ in at most three bits share at least five of their eight positional bytes. One
posting list per single byte would hold a 256th of all documents, so a posting here is a
group of four positions: the fourteen groups below are chosen so that every set of five
positions contains exactly one of them, hence no link is missed. Where fingerprints meet,
their shared bytes are tallied, pairs with fewer than five are dropped, and the rest are
verified bit by bit. Only distinct fingerprints are indexed, large postings are compared
block against block in separate tasks, and each comparison returns the links of a spanning
forest instead of all pairs.

Defined results: null, empty and blank texts have fingerprint zero and are linked like any
other; texts shorter than a shingle are one shingle; equal texts always share a group;
null ids never name a group that has another id; other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm.components import connected_components
from lineweave.sources.store import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
BYTES = 8
MIN_SHARED_BYTES = BYTES - MAX_BITS
BLOCK = 4096


def byte_position_groups() -> list[tuple[int, ...]]:
    """Fourteen groups of four of the eight byte positions; any five positions contain exactly one.

    Positions are the corners of a cube: a group is four corners whose numbers cancel under XOR.
    """
    return [g for g in combinations(range(BYTES), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """SimHash of a text as a signed 64-bit integer: the majority of its shingles' hash bits."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[span - 1:].tolist())),
        np.uint64, len(words) - span + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words, seed) for t in texts], dtype="int64")

    return simhash(text)


def spanning_links(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links among fingerprints within ``max_bits`` of each other, enough to connect all that are."""
    links, rest = [], np.unique(members)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            differing = rest ^ node
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            near = np.flatnonzero(shared >= BYTES - max_bits)
            near = near[np.bitwise_count(differing[near].view(np.uint64)) <= max_bits]
            if len(near):
                links += [(int(node), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = np.delete(rest, near)
    return links


def _links_of_postings(frames):
    for frame in frames:
        links = []
        for members in frame["members"]:
            if len(members) == 2:
                a, b = map(int, members)
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= MAX_BITS:
                    links.append((a, b))
            else:
                links += spanning_links(np.asarray(members, np.int64))
        yield pd.DataFrame(links, columns=["node", "other"], dtype="int64")


def fingerprint_links(fingerprints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (node, other) that connect all distinct ``fingerprint`` values within three bits."""
    masks = [sum(0xFF << 8 * p for p in group) for group in byte_position_groups()]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    postings = fingerprints.select("fingerprint", F.posexplode(F.array(*[
        value.bitwiseAND(F.lit(m)) for m in masks])).alias("group", "bytes"))
    sizes = (postings.groupBy("group", "bytes").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / block).cast("int")))
    placed = (postings.join(sizes, ["group", "bytes"])
              .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    members = (placed.groupBy("group", "bytes", F.least("part", "with").alias("low"),
                              F.greatest("part", "with").alias("high"))
               .agg(F.collect_list("fingerprint").alias("members")).select("members"))
    return members.mapInPandas(_links_of_postings, "node long, other long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: its id, ``text_hash``, ``fingerprint`` and ``component_id``.

    Rows whose fingerprints are linked, directly or through others, form a group named by
    its smallest id.
    """
    prints = materialize(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    components = connected_components(fingerprint_links(distinct.select("fingerprint")))
    named = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "component").select("fingerprint", "component", "component_id")
    return prints.join(groups, "fingerprint")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id, rows without an id last."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words)
    kept = groups.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("kept"))
    keys = kept.select(F.col("kept.id").alias("_id"), F.col("kept.text_hash").alias("_hash"))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"),
                       F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"))
    same = F.col("r._hash").eqNullSafe(F.col("k._hash")) & F.col("r._id").eqNullSafe(F.col("k._id"))
    return (rows.alias("r").join(keys.alias("k"), same, "left_semi")
            .dropDuplicates(["_id", "_hash"]).select("_row.*"))
