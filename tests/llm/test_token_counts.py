import random
import shutil
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfmate.llm import queries
from shelfmate.llm.kernels.pieces import count_pieces
from shelfmate.llm.token_counts import TokenCountCache, TokenCounter
from shelfmate.llm.tokens import tokenizer_path
from shelfmate.sources.ledger import VersionedTableStore
from tests.comparing import connect_duckdb
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted, sort_rows, generate_text
from tests.support import run_in_parallel

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Synthetic inputs: special tokens, unusual whitespace, and characters that require byte fallback.
FRAGMENTS = [
    "<s>",
    "</s>",
    "<unk>",
    "<|endoftext|>",
    "  ",
    "\r\n",
    "the",
    *" ▁\n\t\0ﬁ😀語a7",
]


@cache
def plain_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=str(tokenizer_path(name)))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def reference_token_counts(rows, name=SENTENCEPIECE_MODEL):
    return sort_rows(
        (doc_id, len((text or "").encode()), plain_counter(name)(text or ""))
        for doc_id, text in rows
    )


def count_tokens_with_cache(
    spark, cache_dir, rows, name=SENTENCEPIECE_MODEL, **options
):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("id", "digest", "n_tokens")}
    )
    return TokenCountCache(spark, str(cache_dir)).count(
        docs, TokenCounter(tokenizer_path(name)), **options
    )


def test_counts_match_reference_tokenizers_including_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id))) for doc_id in range(60)]
    rows += [
        (None, None),
        (None, " "),
        (7, "twice"),
        (7, "twice"),
        (8, generate_text(rng, 3000)),
        (9, "ab" * 40_000),
    ]

    def check_tokenizer(name):
        assert collect_sorted(
            count_tokens_with_cache(spark, tmp_path / name, rows, name).rows
        ) == reference_token_counts(rows, name)

    run_in_parallel(
        check_tokenizer, [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
    )
    empty_result = count_tokens_with_cache(spark, tmp_path / "empty", [])
    assert (
        empty_result.rows.columns == ["doc_id", "n_bytes", "n_tokens"]
        and empty_result.rows.isEmpty()
        and not empty_result.misses
    )


def test_chunking_does_not_change_token_counts():
    rng = random.Random(1)
    model = tokenizer_path(SENTENCEPIECE_MODEL).read_bytes()
    texts = [
        "".join(rng.choices([*FRAGMENTS, "in ", "x  "], k=200)) for _ in range(200)
    ]
    counts = pa.concat_arrays(
        list(count_pieces(iter([pa.array(texts)]), model, part_chars=3))
    )
    assert counts.to_pylist() == list(map(plain_counter(SENTENCEPIECE_MODEL), texts))


@pytest.mark.parametrize("session_name", ["spark", "shuffling_spark"])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    session_name, request, tmp_path
):
    session = request.getfixturevalue(session_name)
    rng = random.Random(2)
    texts = [generate_text(rng, 1) for _ in range(150)]
    first_batch = list(enumerate(texts[:100] + texts[:1] * 50))
    second_batch = list(enumerate(texts[70:] + texts[140:]))
    for rows, hits, misses in [
        (first_batch, 0, 100),
        (second_batch, 30, 50),
        (first_batch, 100, 0),
    ]:
        result = count_tokens_with_cache(session, tmp_path, rows)
        assert (collect_sorted(result.rows), result.hits, result.misses) == (
            reference_token_counts(rows),
            hits,
            misses,
        )
    table_name = (
        f"tokenizer-{TokenCounter(tokenizer_path(SENTENCEPIECE_MODEL)).version}"
    )
    assert VersionedTableStore(session, str(tmp_path)).read(table_name).count() == 150


def test_cache_hits_skip_encoding_and_failed_run_leaves_cache_unchanged(
    spark, tmp_path, monkeypatch
):
    rows = [(1, "known text"), (2, "another one")]
    count_tokens_with_cache(spark, tmp_path, rows)
    with monkeypatch.context() as patch:
        patch.setattr(
            TokenCounter,
            "count",
            lambda self, text: F.raise_error(F.col(text)).cast("bigint"),
        )
        assert collect_sorted(
            count_tokens_with_cache(spark, tmp_path, rows).rows
        ) == reference_token_counts(rows)
        with pytest.raises(Exception, match="new text"):
            count_tokens_with_cache(spark, tmp_path, [*rows, (3, "new text")])
    assert count_tokens_with_cache(spark, tmp_path, [*rows, (3, "new text")])[1:] == (
        2,
        1,
    )


def test_cache_is_keyed_by_tokenizer_content_and_normalised_text(spark, tmp_path):
    rows = [(1, "one\r\ntwo"), (2, "one\ntwo")]
    cache_dir = tmp_path / "cache"
    result = count_tokens_with_cache(
        spark,
        cache_dir,
        rows,
        normalise=lambda text: F.regexp_replace(text, "\r\n", "\n"),
    )
    assert (
        collect_sorted(result.rows)
        == reference_token_counts([(1, "one\ntwo"), (2, "one\ntwo")])
        and result.misses == 1
    )
    renamed_model = shutil.copy(
        tokenizer_path(SENTENCEPIECE_MODEL), tmp_path / "renamed.model"
    )
    assert count_tokens_with_cache(spark, cache_dir, rows, renamed_model)[1:] == (1, 1)
    assert count_tokens_with_cache(spark, cache_dir, rows, "byte_bpe_50k.json")[1:] == (
        0,
        2,
    )
    with pytest.raises(ValueError):
        TokenCounter(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_document_token_counts_query_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = reference_token_counts(
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert collect_sorted(queries.document_token_counts(spark, data_dir)) == sort_rows(
        (*row, row[2] > 4096) for row in expected
    )
