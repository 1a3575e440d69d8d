import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lineweave.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def reference(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_give_the_ids_of_the_whole_text(vocabulary, reference):
    """On made-up texts full of characters that end, join or change words."""
    random.seed(5)
    encoder = packing.WordEncoder(vocabulary)
    encoder.REMEMBERED = 500
    letters = ["ab", "H", "̱", "don't", "'s", " ", "\n", "  ", "\t", "\r\n", "\0", "12", "É", "é", "́", "İ", "Σ", " ", " ", "\x1c", "\x85", "…",
               "漢", "🙂", "<|endoftext|>", "!?", "ﬁ", "​", "각", "가"]
    for _ in range(150):
        texts = ["".join(random.choice(letters) for _ in range(random.randint(0, 30))) for _ in range(random.randint(1, 9))]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [reference(t) for t in texts]


def test_frequent_words_are_encoded_once(vocabulary):
    """Made-up texts that share one word, with more other words than the encoder remembers."""
    encoder, encoded = packing.WordEncoder(vocabulary), []
    encoder.REMEMBERED = 100
    learn = encoder._learn
    encoder._learn = lambda words: (encoded.extend(words), learn(words))
    for group in range(40):
        encoder.encode(["always " + " ".join(f"w{group}x{i}" for i in range(20))])
    assert encoded.count("always") == 1 and len(encoded) == 801
    assert len(encoder.known) + len(encoder.older) < 200


def test_letters_are_encoded_once_whatever_punctuation_follows(vocabulary, reference):
    """On made-up words, some of which end in letters that are written with an accent of their own."""
    encoder, encoded = packing.WordEncoder(vocabulary), []
    encode = encoder._encode
    encoder._encode = lambda texts: encoded.extend(texts) or encode(texts)
    texts = ["harvest harvest, harvest. harvest?! (harvest)", "Été, ΑΣ. İ, \u0958. 漢, don't, it's. x3, a'. <|endoftext|>. ,"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [reference(t) for t in texts]
    assert " ".join(encoded).split().count("harvest") == 1


def test_lengths_are_powers_of_two():
    for tokens in [*range(1, 300), 4095, 4096, 4097, 26_001]:
        lengths = packing.piece_lengths(tokens)
        assert sum(lengths) == tokens and lengths == sorted(lengths, reverse=True)
        assert all(n & (n - 1) == 0 and n <= 4096 for n in lengths)
        assert len({n for n in lengths if n < 4096}) == sum(n < 4096 for n in lengths)
    assert packing.piece_lengths(11, 4) == [4, 4, 2, 1]


def test_registered_rows_hold_every_id_once(spark, tmp_folder, odd_docs, reference):
    odd_docs.dropDuplicates(["doc_id"]).write.parquet(f"{tmp_folder}/documents.parquet")
    rows = packing.packed_documents(spark, tmp_folder).collect()
    pieces = defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert pieces.keys() == texts.keys() and len({r["sequence_id"] for r in rows}) == len(rows)
    for doc_id, text in texts.items():
        ids, at = np.array([*reference(text), 2], "<u4"), 0
        for row in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (row["start"], row["doc_tokens"], row["offset"]) == (at, len(ids), 0)
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:at].tobytes())
        assert at == len(ids)


def test_odd_rows(spark, vocabulary, odd_docs, no_docs):
    clash = odd_docs.drop("start").withColumnRenamed("score", "start")
    packed = packing.packed_sequences(clash, vocabulary, longest=64)
    assert packed.columns == ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"]
    assert packed.where("length = octet_length(ids) / 4").count() == packed.count()
    assert packed.where("start = 0").count() == odd_docs.count()
    assert packing.packed_sequences(no_docs, vocabulary).count() == 0
    with pytest.raises(ValueError):
        packing.packed_sequences(odd_docs, vocabulary, longest=100)
