"""Passages of many words that occur more than once in a corpus, found exactly and removed.

Half a passage's length is the anchor length. Cutting every text into blocks of that length
gives non-overlapping reference blocks, and any repeated passage contains one of them whole.
So the blocks are indexed and probed with every rolling window of the same length:

1. Blocks and windows meet by hash. A block whose words also start elsewhere sets a bit in a
   filter of fixed size, which is sent to every task.
2. Every text then extends its hits: all passage-long windows around a hit block are compared
   across the corpus by a 96-bit hash. Overlapping repeats merge into maximal ones.
3. The repeats found go back to their documents, which lose these words.

Hashes travel packed by the thousand, and a batch of texts sends each distinct window once, so
a passage that a third of all texts share costs no more than any other. A full filter only
means more comparisons in step 2; the result stays exact.

``docs`` is read in three passes and should be a stored table. Defined results: null, empty and
short texts lose nothing; repeated rows are repeats of each other; other columns are kept.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PASSAGE_WORDS = 35
FILTER_BITS = 27
SUFFIX_BITS = 24
MIN_BUCKET_BITS = 10
BATCH_WORDS = 1 << 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_A, ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordCodes(dict):
    """64-bit hashes of words, remembered until there are too many."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= 1 << 19:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


def window_hashes(codes: np.ndarray, length: int, odd: np.uint64) -> np.ndarray:
    """Hash of each run of ``length`` codes, by doubling the run; ends come out shorter."""
    total, done, power = None, 0, codes
    size, factor = 1, odd
    step = np.uint64(1)
    with np.errstate(over="ignore"):
        while length:
            if length & 1:
                part = power[done:]
                total = part if total is None else total[:len(part)] + part * step
                done += size
                step = step * factor
            length >>= 1
            if length:
                power = power[:max(len(power) - size, 0)] + power[size:] * factor
                size, factor = 2 * size, factor * factor
    total = total ^ (total >> np.uint64(32))
    total = total * ODD_B
    return total ^ (total >> np.uint64(29))


class Batch:
    """Word codes of a run of texts, with the place of each word in its text."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.codes = np.concatenate(texts)
        self.starts = np.cumsum(sizes) - sizes
        self.place = np.arange(len(self.codes)) - np.repeat(self.starts, sizes)
        self.left = np.repeat(sizes, sizes) - self.place


def batches(frames, limit: int = BATCH_WORDS):
    """(batch, its rows without the text) for about ``limit`` words at a time; a text stays whole."""
    codes, texts, rows, size = WordCodes(), [], [], 0
    for frame in frames:
        others = list(zip(*[frame[c] for c in frame.columns if c != "text"])) or [()] * len(frame)
        for text, row in zip(frame["text"], others):
            words = text.encode("utf-8", "surrogatepass").split()
            texts.append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
            rows.append(row)
            size += len(words)
            if size >= limit:
                yield Batch(texts), rows
                texts, rows, size = [], [], 0
    if size:
        yield Batch(texts), rows


def bucket_slices(buckets: np.ndarray, bits: int):
    """(bucket, slice) of each bucket in a sorted column."""
    edges = np.searchsorted(buckets, np.arange((1 << bits) + 1))
    return [(b, slice(edges[b], edges[b + 1])) for b in np.flatnonzero(np.diff(edges)).tolist()]


def short_suffixes(values: np.ndarray) -> bytes:
    """The lowest 24 bits of each value."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def from_suffixes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 3, 4), np.uint8)
    out[:, :3] = np.frombuffer(data, np.uint8).reshape(-1, 3)
    return out.view("<u4").ravel()


def shared_blocks(texts: DataFrame, anchor: int, bits: int) -> np.ndarray:
    """Filter over the hashes of reference blocks whose words also start elsewhere."""
    shift = np.uint64(64 - bits - SUFFIX_BITS)

    def probe(frames):
        for batch, _ in batches(frames):
            hashes = window_hashes(batch.codes, anchor, ODD_A) >> shift
            whole = batch.left[:len(hashes)] >= anchor
            windows, counts = np.unique(hashes[whole], return_counts=True)
            windows = np.sort(np.concatenate([windows, windows[counts > 1]]))
            blocks = np.unique(hashes[whole & (batch.place[:len(hashes)] % anchor == 0)])
            parts = dict(bucket_slices(blocks >> np.uint64(SUFFIX_BITS), bits))
            rows = [(b, short_suffixes(windows[s]), short_suffixes(blocks[parts[b]]) if b in parts else b"")
                    for b, s in bucket_slices(windows >> np.uint64(SUFFIX_BITS), bits)]
            yield pd.DataFrame(rows, columns=["bucket", "windows", "blocks"])

    slice_bits = max(FILTER_BITS - bits, 3)

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        windows, counts = np.unique(from_suffixes(b"".join(frame["windows"])), return_counts=True)
        blocks = np.unique(from_suffixes(b"".join(frame["blocks"])))
        hit = blocks[np.isin(blocks, windows[counts > 1])] >> (SUFFIX_BITS - slice_bits)
        flags = np.zeros(1 << slice_bits, bool)
        flags[hit] = True
        return pd.DataFrame({"bucket": frame["bucket"].iloc[:1], "flags": [np.packbits(flags, bitorder="little").tobytes()]})

    found = (texts.select("text").mapInPandas(probe, "bucket int, windows binary, blocks binary")
             .groupBy("bucket").applyInPandas(meet, "bucket int, flags binary").toPandas())
    width = (1 << slice_bits) // 8
    out = np.zeros(width << bits, np.uint8)
    for bucket, flags in zip(found["bucket"], found["flags"]):
        out[bucket * width:(bucket + 1) * width] = np.frombuffer(flags, np.uint8)
    return out


def repeated_ranges(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(a, b, ranges) of texts with repeats, by the two hashes that name a row in ``docs`` (a, b, text).

    ``ranges`` holds pairs of 32-bit integers: the first repeated word and the word after the last.
    """
    anchor = (passage_words + 1) // 2
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(MIN_BUCKET_BITS, math.ceil(math.log2(max(chars, 1) / 5 / BATCH_WORDS)) if chars else 0)
    shared = docs.sparkSession.sparkContext.broadcast(shared_blocks(docs, anchor, bits))
    filter_shift = np.uint64(64 - int(math.log2(len(shared.value) * 8)))

    def extend(frames):
        flags, task = shared.value, TaskContext.get().partitionId()
        for number, (batch, rows) in enumerate(batches(frames)):
            index = window_hashes(batch.codes, anchor, ODD_A) >> filter_shift
            hit = (flags[index >> np.uint64(3)] >> (index & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            first = window_hashes(batch.codes, passage_words, ODD_A)
            count = len(first)
            places = batch.place[:count]
            block = np.arange(count) + -places % anchor
            near = np.flatnonzero((batch.left[:count] >= passage_words) & hit[block])
            second = window_hashes(batch.codes, passage_words, ODD_B)[near] >> np.uint64(32)
            order = np.lexsort((second, first[near]))
            near, second = near[order], second[order].astype("<u4")
            first = first[near]
            new = np.ones(len(near), bool)
            new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            heads = np.flatnonzero(new)
            several = np.diff(np.append(heads, len(near))) > 1
            inside = near[np.repeat(several, np.diff(np.append(heads, len(near))))]
            first, second, at = first[heads], second[heads], near[heads].astype("<u4")
            name = (task << 32) + number
            out = [(b, name, first[s].tobytes(), second[s].tobytes(), at[s].tobytes(), several[s].tobytes())
                   for b, s in bucket_slices(first >> np.uint64(64 - bits), bits)]
            if len(near):
                keys = np.array(rows, np.int64)
                out.append(((977 * task + number) % (1 << bits), name, keys.tobytes(), batch.starts.tobytes(),
                            inside.astype("<u4").tobytes(), None))
            yield pd.DataFrame(out, columns=["bucket", "batch", "first", "second", "places", "several"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        names = frame["several"].isna()
        kept, frame = frame.loc[names, ["batch", "first", "second", "places"]], frame[~names]
        if not len(frame):
            return kept
        first = np.frombuffer(b"".join(frame["first"]), np.uint64)
        second = np.frombuffer(b"".join(frame["second"]), "<u4")
        places = np.frombuffer(b"".join(frame["places"]), "<u4")
        several = np.frombuffer(b"".join(frame["several"]), bool)
        order = np.lexsort((second, first))
        same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
        repeated = np.zeros(len(first), bool)
        repeated[order[1:]] |= same
        repeated[order[:-1]] |= same
        repeated &= ~several
        edges = np.concatenate(([0], np.cumsum([len(p) // 4 for p in frame["places"]])))
        found = [(name, None, None, places[a:b][repeated[a:b]].tobytes())
                 for name, a, b in zip(frame["batch"], edges, edges[1:]) if repeated[a:b].any()]
        return pd.concat([kept, pd.DataFrame(found, columns=kept.columns)])

    def to_texts(frame: pd.DataFrame) -> pd.DataFrame:
        table = frame[frame["first"].notna()].iloc[0]
        keys = np.frombuffer(table["first"], np.int64).reshape(-1, 2)
        starts = np.frombuffer(table["second"], np.int64)
        places = np.sort(np.frombuffer(b"".join(frame["places"]), "<u4")).astype(np.int64)
        if not len(places):
            return pd.DataFrame(columns=["a", "b", "ranges"])
        text = np.searchsorted(starts, places, "right") - 1
        fresh = np.ones(len(places), bool)
        fresh[1:] = (np.diff(places) > passage_words) | (np.diff(text) > 0)
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(places)) - 1
        owner = text[heads]
        spans = np.stack([places[heads] - starts[owner], places[tails] + passage_words - starts[owner]], 1).astype("<i4")
        edges = np.flatnonzero(np.diff(owner, prepend=-1))
        ends = [*edges[1:], len(owner)]
        return pd.DataFrame([(*keys[owner[a]].tolist(), spans[a:b].tobytes()) for a, b in zip(edges, ends)],
                            columns=["a", "b", "ranges"])

    windows = docs.select("a", "b", "text").mapInPandas(
        extend, "bucket int, batch long, first binary, second binary, places binary, several binary")
    found = windows.groupBy("bucket").applyInPandas(
        compare, "batch long, first binary, second binary, places binary")
    return (found.groupBy("batch").applyInPandas(to_texts, "a long, b long, ranges binary")
            .groupBy("a", "b").agg(F.max("ranges").alias("ranges")))


def with_ranges(docs: DataFrame, id_col: str, text_col: str, passage_words: int) -> DataFrame:
    """(_row, text, ranges) for every row of ``docs``; ranges are null where nothing repeats."""
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"),
                       F.coalesce(text_col, F.lit("")).alias("text"), F.xxhash64(id_col, text_col).alias("a"),
                       F.xxhash64(F.lit(1), text_col, id_col).alias("b"))
    return rows.join(repeated_ranges(rows.select("a", "b", "text"), passage_words), ["a", "b"], "left").select(
        "_row", "text", "ranges")


def spans(ranges: bytes | None) -> list[list[int]]:
    return np.frombuffer(ranges or b"", "<i4").reshape(-1, 2).tolist()


def without_words(text: str, ranges: bytes | None) -> str:
    """The text without the words in ``ranges``; everything else keeps its layout."""
    if not ranges:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for first, end in spans(ranges):
        parts.append(text[at:places[first][0]])
        at = places[end][0] if end < len(places) else len(text)
    return "".join([*parts, text[at:]])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with texts that have lost every passage occurring more than once."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, r) for t, r in zip(texts, ranges)], dtype=object)

    found = with_ranges(docs, id_col, text_col, passage_words)
    return found.select("_row.*", cut("text", "ranges").alias("_cut")).select(*[
        F.when(F.col(text_col).isNotNull(), F.col("_cut")).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns])


def deduplicated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeated passages cover, and a digest of the others."""
    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, ranges):
            words = text.encode("utf-8", "surrogatepass").split()
            total = len(words)
            for first, end in reversed(spans(found)):
                del words[first:end]
            out.append((total, total - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_sha256"])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_ranges(docs, "doc_id", "text", PASSAGE_WORDS).select(
        "_row.doc_id", digest("text", "ranges").alias("_out")).select("doc_id", "_out.*")
