"""Token ids of texts, against another implementation, and the round trip back to the text."""

from __future__ import annotations

import hashlib
import os
import pickle

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from caseledger.llm.byte_pairs import KnownPieces, decode_tokens, encode_texts, read_vocabulary
from caseledger.llm.queries import text_tokens
from tests.conftest import data_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made-up texts: several scripts, odd white space, long runs, repeats and special tokens as plain text.
TEXTS = ["It's a test, isn't it?  We'll see.", "naïve café – Ωmega 東京タワー สวัสดี 안녕하세요 🙂👩‍👩‍👧", "  \n\n\t x  y z \u0085 \x1c\x00 end ",
         "a" * 700, "-=" * 300, " " * 90, "<|endoftext|> 12345678901234567890 ½ Ⅷ", "the the the the", "", None, "the the the the"]


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("frequent", [3, 1000])
def test_ids_and_round_trip(spark, ranks, other, frequent):
    docs = spark.createDataFrame([(number, text, "kept") for number, text in enumerate(TEXTS)], "n int, text string, pieces string")
    encoded = encode_texts(docs, ranks, frequent=frequent)
    rows = encoded.select("n", "text", "pieces", "tokens", decode_tokens(ranks, encoded.tokens).alias("back")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.tokens == other.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
        assert row.pieces == "kept"


def test_empty_table(spark, ranks):
    assert encode_texts(spark.createDataFrame([], "text string"), ranks).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_digests_of_documents(spark, other, name):
    folder = data_folder(name)
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = text_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = other.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(texts[row.doc_id].encode()).hexdigest())


def test_known_pieces_are_sent_in_few_bytes():
    pieces = [f" w{number}" for number in range(100_000)]
    sizes = np.arange(len(pieces)) % 4
    known = KnownPieces(pa.array(pieces), np.cumsum([0, *sizes]), np.repeat(np.arange(len(pieces)) % 50_000, sizes).astype(np.uint16))
    assert len(pickle.dumps(known)) < 30 * len(pieces)
    tokens, ends = known.tokens_of(np.array([known.places[" w3"], -1, known.places[" w4"], known.places[" w99999"], -1]))
    assert tokens.tolist() == [3] * 3 + [49_999] * 3
    assert ends.tolist() == [3, 3, 3, 6, 6]
