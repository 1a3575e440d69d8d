import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineweave.llm import byte_bpe as bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_stitched_chunks_equal_the_whole_text(ranks):
    enc, table = bpe.encoder(ranks)
    random.seed(3)
    for _ in range(400):
        letters = random.choice(["ab 1.\n' st  ", "a  \n", "abc", "  \n\t", "é' 1s　x ", "ab c d\r\n 's"])
        text = "".join(random.choice(letters) for _ in range(random.randint(0, 400)))
        chunks = [bpe.encode_chunk(text[a:b], a, a == 0, b == len(text), enc, bpe.SPLIT_PATTERN, 12)
                  for a, b in bpe.chunk_bounds(text, 40, 12)]
        ids = bpe.join_chunks(chunks)
        assert np.frombuffer(ids, "<u4").tolist() == enc.encode_ordinary(text)
        assert bpe.decoded(ids, table) == text.encode()


def test_short_and_long_texts_round_trip(spark, ranks, odd_docs):
    enc, _ = bpe.encoder(ranks)
    rows = bpe.encode_texts(odd_docs.withColumn("copy", F.col("text")), ranks, chunk_chars=300, overlap_chars=60)
    out = rows.withColumn("back", bpe.decode_ids(F.col("token_ids"), ranks, spark)).collect()
    assert len(out) == odd_docs.count()
    for row in out:
        text = row["copy"] or ""
        assert bytes(row["back"]) == text.encode()
        assert bytes(row["token_ids"]) == bpe.id_bytes(enc.encode_ordinary(text))


def test_empty_table_and_digests(spark, ranks, no_docs):
    assert bpe.encoded_texts(no_docs).count() == 0
    assert bpe.digests(b"", [])[1] == hashlib.sha256(b"").hexdigest()
