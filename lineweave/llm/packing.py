"""Packing documents into training sequences whose lengths are powers of two.

The ids of a document are cut into pieces of the longest length and the binary parts of what is
left: 4,096 + 4,096 + 512 + 8 + 1, for example. Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding. Sequences of equal length lie in one bucket, a
folder of the stored table, from which a training job draws its batches.

Texts repeat most of their words. The vocabulary never joins text across white space, so each
process encodes every different word once and puts texts together from the ids of their words.

Defined results: a null, empty or blank text has only the id that ends each document; repeated
rows are packed each; columns other than id and text are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lineweave.session import fresh_scratch_path

LONGEST = 4096
GROUP_CHARS = 1 << 20
END_ID = 2
#: A character whose ids never occur within other words: it separates words that are encoded together.
SEPARATOR = "\0"


def letters_before_marks(word: str) -> str:
    """The letters of a word that consists of letters and punctuation after them, else an empty text.

    The vocabulary encodes the two apart, unless the last letter is written as a letter and an accent.
    """
    letters = word.rstrip(string.punctuation)
    if len(letters) == len(word) or not letters.isalpha():
        return ""
    return letters if letters.isascii() or unicodedata.normalize("NFC", letters).lower()[-1].isalpha() else ""


class WordEncoder:
    """Ids of texts as little-endian 32-bit integers, by the words between blanks.

    Words that weren't met for long are forgotten: once half of ``REMEMBERED`` words are ``known``, they become
    the ``older`` ones, from which those that are met again are taken back.
    """

    REMEMBERED = 1 << 19

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.separator = self._encode([SEPARATOR])[0]
        self.final = np.zeros(self.tokenizer.get_vocab_size(), bool)
        word_end = self.tokenizer.model.end_of_word_suffix
        self.final[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(word_end)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        buffer = ids.tobytes()
        self.known.update((w, buffer[a:b]) for w, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist(), strict=True))

    def _learn(self, words: list[str]) -> None:
        """Encode words, those with punctuation at their end from the ids of their letters and of the punctuation."""
        ended = {w: letters for w in words if not w.isalpha() and (letters := letters_before_marks(w))}
        parts = set(ended.values()).union(w[len(letters):] for w, letters in ended.items()).difference(self.known)
        again = parts.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        self._learn_whole(list((parts - again).union(w for w in words if w not in ended)))
        for word, letters in ended.items():
            self.known[word] = self.known[letters] + self.known[word[len(letters):]]

    def _learn_whole(self, words: list[str]) -> None:
        """Encode words together: those of letters only end at a token that ends words, others at a separator."""
        letters = [w for w in words if w.isalpha()]
        ids = self._encode([" ".join(letters)])[0]
        ends = np.flatnonzero(self.final[ids]) + 1
        if len(ends) == len(letters):
            self._remember(letters, ids, np.concatenate([[0], ends[:-1]]) if letters else ends, ends)
            words = [w for w in words if not w.isalpha()]
        alone = [w for w in words if SEPARATOR in w]
        self.known.update((w, ids.tobytes()) for w, ids in zip(alone, self._encode(alone)))
        words = [w for w in words if SEPARATOR not in w]
        if words:
            ids = self._encode([f" {SEPARATOR} ".join(words)])[0]
            between = np.flatnonzero(ids == self.separator[0])
            self._remember(words, ids, np.concatenate([[0], between + 1]), np.append(between, len(ids)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Words that are new to the encoder are encoded together, for all ``texts`` at once."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > self.REMEMBERED // 2:
            self.older, self.known = self.known, {}
        missing = set().union(*words).difference(self.known)
        again = missing.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        self._learn(list(missing - again))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


_ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The process's encoder for a vocabulary, with the words it has met in earlier tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def groups_of_texts(texts: pd.Series, chars: int = GROUP_CHARS) -> Iterator[slice]:
    """Consecutive texts of about ``chars`` characters in all."""
    group = texts.str.len().cumsum().to_numpy() // chars
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]))


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, none above ``longest``, that add up to ``tokens``; the longest first."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


def packed_sequences(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                     end_id: int = END_ID, longest: int = LONGEST) -> DataFrame:
    """One row per sequence, stored in one folder per length.

    Columns: the document's id, start (its ids before the sequence), length, ids (little-endian
    32-bit integers), doc_tokens and sequence_id. The latter holds the length's exponent, the task
    and a number, so sequences of a bucket sort together. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number = word_encoder(vocabulary.value), 0
        task = TaskContext.get().partitionId()
        for frame in frames:
            for group in groups_of_texts(frame["text"]):
                rows = []
                for key, ids in zip(frame["id"][group], encoder.encode(frame["text"][group].tolist())):
                    ids, start = ids + end, 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        sequence = length.bit_length() - 1 << 58 | task << 34 | number
                        rows.append((key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence))
                        start, number = start + length, number + 1
                yield pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([StructField("id", texts.schema["id"].dataType), *StructType.fromDDL(
        "start long, length long, ids binary, doc_tokens long, sequence_id long").fields])
    path = fresh_scratch_path(spark, "sequences")
    texts.mapInPandas(pack, schema).write.partitionBy("length").parquet(path)
    return spark.read.schema(schema).parquet(path).select(F.col("id").alias(id_col), *schema.names[1:])


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of each document: its place there, its sequence and place in it, and a checksum of its ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return packed_sequences(docs, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
