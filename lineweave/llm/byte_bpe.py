"""Byte-level BPE encoding and decoding of whole texts, long texts chunk by chunk.

A text is cut into chunks that overlap. Every chunk is pre-tokenised from its own first
character, so its first few boundaries may be wrong. A match of the split pattern depends
only on the text from its own start onwards, so as soon as two neighbouring chunks share
one boundary inside their overlap, all later ones agree: that is where they are stitched.
Chunks of long texts are spread over all tasks; the pieces between stitches are encoded
where their chunk lies and joined per text afterwards. Decoding concatenates the bytes of
each id.

Defined results: a null or empty text has no ids; a text without any white space is one
chunk, however long; repeated rows are encoded alike; other columns are ignored.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
BLANKS = " \n\t\r"


def read_ranks(path: str) -> bytes:
    """The lines of a rank file (base64 token, space, rank)."""
    with open(path, "rb") as file:
        return file.read()


_ENCODERS: dict[bytes, tuple] = {}


def encoder(rank_lines: bytes, pattern: str = SPLIT_PATTERN):
    """(tiktoken encoder, token bytes by id), built once per process."""
    key = hashlib.sha256(rank_lines + pattern.encode()).digest()
    if key not in _ENCODERS:
        import tiktoken

        ranks = {}
        for line in rank_lines.splitlines():
            if line:
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        _ENCODERS[key] = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                            special_tokens={}), table)
    return _ENCODERS[key]


def id_bytes(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def chunk_bounds(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[tuple[int, int]]:
    """(start, end) of overlapping chunks; every overlap holds a place where they can be stitched.

    A letter or digit followed by white space ends a match for certain. Where an overlap
    holds no such place, the chunk grows by another ``size`` instead.
    """
    bounds, start, end = [], 0, size
    while end + overlap < len(text):
        if any(text[i].isalnum() and text[i + 1] in BLANKS for i in range(end, end + overlap - 1)):
            bounds.append((start, end + overlap))
            start = end
        end += size
    bounds.append((start, len(text)))
    return bounds


def stitch_points(text: str, pattern: str, low: int, high: int) -> list[int]:
    """Pre-token boundaries in [low, high) at which the text can be cut without changing a piece."""
    import regex

    found = []
    for match in regex.finditer(pattern, text):
        at = match.start()
        if at >= high:
            break
        if at >= low and at > 0 and text[at] in BLANKS and text[at - 1].isalnum():
            found.append(at)
    return found


def encode_chunk(text: str, start: int, first: bool, last: bool, enc, pattern: str,
                 overlap: int) -> tuple[bytes, list[int], list[int]]:
    """Ids of a chunk with the places (in the whole text) where it can be stitched.

    Returns the ids, those places, and how many ids precede each of them. Ids before the
    first place of a chunk that isn't the first are left out, as the chunk before has them.
    """
    head = [] if first else stitch_points(text, pattern, 0, overlap)
    tail = [] if last else stitch_points(text, pattern, len(text) - overlap, len(text))
    cuts = sorted({*head, *tail})
    ids: list[int] = []
    counts, at = [], 0
    if not first:
        at, counts = cuts[0], [0]
    for cut in cuts[len(counts):]:
        ids += enc.encode_ordinary(text[at:cut])
        counts.append(len(ids))
        at = cut
    ids += enc.encode_ordinary(text[at:] if last else "")
    return id_bytes(ids), [start + c for c in cuts], counts


def join_chunks(chunks: list[tuple[bytes, list[int], list[int]]]) -> bytes:
    """Ids of a whole text from its chunks in order."""
    parts, begin = [], 0
    for (ids, places, counts), after in zip(chunks, [*chunks[1:], None]):
        end = len(ids) // 4
        if after is not None:
            shared = set(after[1])
            cut = next(i for i in range(bisect.bisect_left(places, after[1][0]), len(places))
                       if places[i] in shared)
            end = counts[cut]
        parts.append(ids[4 * begin:4 * end])
        if after is not None:
            begin = after[2][after[1].index(places[cut])]
    return b"".join(parts)


def decoded(ids: bytes, table: list[bytes]) -> bytes:
    """The bytes that ids stand for; ``table`` holds the bytes of each id."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_ids(ids: bytes, table: list[bytes]) -> tuple:
    return (ids,)


def digests(ids: bytes, table: list[bytes]) -> tuple:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded(ids, table)).hexdigest()


def encode_texts(docs: DataFrame, rank_lines: bytes, text_col: str = "text", derive=token_ids,
                 schema: str = "token_ids binary", pattern: str = SPLIT_PATTERN,
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """All columns of ``docs`` but the text, and the columns in ``schema``.

    ``derive`` makes these from a text's ids (little-endian 32-bit integers) and the bytes of
    each id; by default they are the ids themselves. It runs where the ids are made, so ids
    that nobody asks for don't leave the Python worker. Columns of the same names are replaced.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(rank_lines)
    names = StructType.fromDDL(schema).names
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *names)]
    rows = docs.select(F.struct(*keep).alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    long_text = F.length("_text") > chunk_chars + overlap_chars

    @F.pandas_udf(schema)
    def encode(texts: pd.Series) -> pd.DataFrame:
        enc, table = encoder(ranks.value, pattern)
        return pd.DataFrame([derive(id_bytes(enc.encode_ordinary(t)), table) for t in texts], columns=names)

    short = rows.where(~long_text).select("_row", encode("_text").alias("_out"))

    def cut(frames):
        for frame in frames:
            for key, value in zip(frame["_key"], frame["_text"]):
                bounds = chunk_bounds(value, chunk_chars, overlap_chars)
                yield pd.DataFrame({"_key": [key] * len(bounds), "_start": [b[0] for b in bounds],
                                    "_last": [b[1] == len(value) for b in bounds],
                                    "_chunk": [value[a:b] for a, b in bounds]})

    def encode_chunks(frames):
        enc, _ = encoder(ranks.value, pattern)
        for frame in frames:
            rows = [encode_chunk(c, s, s == 0, last, enc, pattern, overlap_chars)
                    for s, last, c in zip(frame["_start"], frame["_last"], frame["_chunk"])]
            yield pd.DataFrame({"_key": frame["_key"], "_start": frame["_start"], "_ids": [r[0] for r in rows],
                                "_places": [r[1] for r in rows], "_counts": [r[2] for r in rows]})

    def join_text(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_start")
        ids = join_chunks([(i, list(p), list(c)) for i, p, c in
                           zip(frame["_ids"], frame["_places"], frame["_counts"])])
        values = derive(ids, encoder(ranks.value, pattern)[1])
        return pd.DataFrame([(frame["_key"].iloc[0], *values)], columns=["_key", *names])

    keyed = rows.where(long_text).withColumn("_key", F.sha2("_text", 256))
    chunks = (keyed.select("_key", "_text")
              .mapInPandas(cut, "_key string, _start long, _last boolean, _chunk string")
              .dropDuplicates(["_key", "_start"]))
    pieces = chunks.mapInPandas(
        encode_chunks, "_key string, _start long, _ids binary, _places array<long>, _counts array<long>")
    joined = pieces.groupBy("_key").applyInPandas(join_text, f"_key string, {schema}").select(
        "_key", F.struct(*names).alias("_out"))
    encoded = short.unionByName(keyed.select("_key", "_row").join(joined, "_key").drop("_key"))
    return encoded.select("_row.*", "_out.*")


def decode_ids(ids: Column, rank_lines: bytes, spark: SparkSession) -> Column:
    """The bytes that a column of ids (as ``encode_texts`` gives them) stands for."""
    ranks = spark.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("binary")
    def decode(values: pd.Series) -> pd.Series:
        table = encoder(ranks.value)[1]
        return values.map(lambda v: decoded(v, table))

    return decode(ids)


def _ids_and_digest(ids: bytes, table: list[bytes]) -> tuple:
    return len(ids) // 4, ids, hashlib.sha256(decoded(ids, table)).hexdigest()


def _default_ranks(tokenizer_dir: str | None) -> bytes:
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, token_ids and a digest of the text decoded from them, instead of the text."""
    return encode_texts(docs, _default_ranks(tokenizer_dir), derive=_ids_and_digest,
                        schema="n_tokens long, token_ids binary, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of ids and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, _default_ranks(tokenizer_dir), derive=digests,
                        schema="n_tokens long, ids_sha256 string, decoded_sha256 string")
