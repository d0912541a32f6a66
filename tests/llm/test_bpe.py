import base64
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmate.llm.bpe import BytePairCodec
from shelfmate.llm.kernels.bpe import SPLIT_PATTERN, Encoder
from shelfmate.llm.tokens import ids_to_bytes, tokenize, tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA

FRAGMENTS = [
    *"aaeehtsn  \n\t'.-=0é漢😀\u00a0\u2003\u3000\x85\x1c\x00",
    "'s",
    "'ll",
    " the",
    "ing",
    "\r\n",
]
FRAGMENTS += [",", "<|endoftext|>"]


def make_edge_case_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(count)]


def build_reference_encoder(name):
    lines = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return ranks, tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_backtracking_encoder_matches_tiktoken(name):
    ranks, reference = build_reference_encoder(name)
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    concatenated = ["".join(rng.choices(tokens, k=6)) for _ in range(4000)]
    texts = [
        *make_edge_case_texts(3000),
        *concatenated,
        *(char * length for char in "a-=. " for length in (*range(70), 20_001)),
    ]
    ids = pa.chunked_array(
        Encoder(ranks).encode(iter([pa.array(texts)[:9], pa.array(texts)[9:]]))
    ).to_pylist()
    assert ids == [reference.encode_ordinary(text) for text in texts]


def test_encode_decode_round_trip(spark):
    codec = BytePairCodec.from_file(tokenizer_path("byte_bpe_50k.tiktoken"))
    _, reference = build_reference_encoder("byte_bpe_50k.tiktoken")
    texts = [
        None,
        "",
        "twice",
        "twice",
        "word after word " * 300_000,
        *make_edge_case_texts(50),
    ]
    docs = spark.createDataFrame(
        [(None, text) for text in texts], DOCUMENTS_SCHEMA
    ).withColumn("ids", codec.encode("text"))
    result = docs.select("text", ids_to_bytes("ids"), codec.decode("ids"))
    for text, packed, decoded in result.collect():
        expected = reference.encode_ordinary(text or "")
        assert packed == struct.pack(f"<{len(expected)}I", *expected)
        assert decoded == (text or "").encode()
    assert result.where(F.rand() < 0).collect() == []
    edge_cases = spark.createDataFrame(
        [(None,), ([64, None],), ([64, 10**6],), ([64],)], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in edge_cases.select(codec.decode("ids")).collect()] == [
        None,
        None,
        None,
        b"a",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenize_matches_reference_encoding_of_full_text(spark, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    docs = spark.createDataFrame(
        list(enumerate([None, *make_edge_case_texts(2000)])), DOCUMENTS_SCHEMA
    )
    for text, ids in docs.select(
        "text", tokenize("text", tokenizer_path(name))
    ).collect():
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )
