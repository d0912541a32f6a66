import hashlib
import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmate.llm import queries
from shelfmate.llm.tokens import tokenizer_path
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import make_labelled_corpus, generate_text, words
from tests.support import run_in_parallel


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.texts_without_repeats, queries.TEXTS_WITHOUT_REPEATS_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["exact_copies", "texts_without_repeats", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        connect_duckdb(data_dir).sql(sql).to_arrow_table(),
    )


def test_checksums_match_reference_tokenizer(spark, data_root):
    def pack_uint32(values):
        return struct.pack(f"<{len(values)}I", *values)

    data_dir = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    texts = dict(
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert sorted(map(tuple, queries.byte_pair_digests(spark, data_dir).collect())) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            hashlib.sha256(pack_uint32(token_ids[doc_id])).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(texts.items())
    ]
    pieces = queries.packing_layout(spark, data_dir).collect()
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    for piece in pieces:
        ids_with_eos = [*token_ids[piece.doc_id], 0]
        assert piece.ids_crc32 == zlib.crc32(
            pack_uint32(ids_with_eos[piece.start : piece.start + piece.length])
        )
        assert piece.doc_tokens == len(ids_with_eos)
    assert sum(piece.length for piece in pieces) == total_tokens
    assert 1024 * len({piece.sequence_id for piece in pieces}) < 1.03 * total_tokens


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write low-quality, toxic, duplicate and repeated-passage documents; return the directory and expected clean texts."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_labelled_corpus(500)
    clean_texts = {
        doc_id: text for doc_id, text, quality, toxic in docs if quality and not toxic
    }
    passage = generate_text(rng, 4)
    unique_text = generate_text(rng, 3)
    original = generate_text(rng, 8).replace("\n", " ")
    duplicates = {
        501: passage,
        502: f"{unique_text}\n{passage}",
        503: passage,
        504: original,
        505: original,
    }
    duplicates[506] = " ".join([*original.split()[:-1], *words(rng, 1)])
    texts = {doc_id: text for doc_id, text, _, _ in docs} | duplicates
    documents = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "n_chars": list(map(len, texts.values())),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    # Held-out labels are deliberately flipped; they must not leak into training.
    label_flips = {
        doc_id: int(zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in texts
    }
    labels = [
        {
            "doc_id": doc_id,
            "quality": quality ^ label_flips[doc_id],
            "toxic": toxic ^ label_flips[doc_id],
        }
        for doc_id, _, quality, toxic in docs
    ]
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    return str(data_dir), clean_texts | {501: passage, 502: unique_text, 504: original}


def test_held_out_documents_are_scored_but_excluded_from_training(spark, planted):
    true_labels = {
        doc_id: (quality, toxic)
        for doc_id, _, quality, toxic in make_labelled_corpus(500)
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    training_rows = queries.load_training_labels(spark, planted[0], "toxic").collect()
    assert {row.doc_id for row in training_rows} == set(true_labels) - held_out_ids
    prediction_queries = [queries.quality_predictions, queries.toxicity_predictions]
    for label_index, rows in enumerate(
        run_in_parallel(
            lambda query: query(spark, planted[0]).collect(), prediction_queries
        )
    ):
        actual = {
            row.doc_id: row.predicted
            for row in rows
            if row.held_out and row.doc_id in true_labels
        }
        assert actual == {
            doc_id: true_labels[doc_id][label_index] for doc_id in held_out_ids
        }


def test_pipeline_packs_exactly_the_clean_texts(spark, planted):
    data_dir, expected = planted
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    token_ids = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids.setdefault(piece.doc_id, []).extend(
            struct.unpack(f"<{piece.length}I", piece.ids)
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    } == expected


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, planted):
    rng = random.Random(6)
    text = generate_text(rng, 5)
    long_text = generate_text(rng, 3000)
    rows = [
        (None, None, None),
        (1, "", 0),
        (2, text, None),
        (2, text, None),
        (None, long_text, len(long_text)),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("score", "row", "key", "removed_lines", "ids")}
    )

    def check_stage(case):
        (name, stage), input_df = case
        result = stage(spark, input_df, planted[0])
        if input_df is not docs:
            assert result.count() == 0
        elif name == "packing":
            assert result.where("start = 0").count() == len(rows)
        else:
            assert result.dtypes == docs.dtypes
            assert (
                set(docs.where("length(text) > 0").collect())
                <= set(result.collect())
                <= set(docs.collect())
            )

    run_in_parallel(
        check_stage,
        [
            (stage, input_df)
            for stage in corpus_pipeline.STAGES
            for input_df in (docs, docs.limit(0))
        ],
    )


def test_line_dedup_stage_does_not_require_n_chars(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc"), (2, "a\nb\nc\nd")], "doc_id bigint, text string"
    )
    assert sorted(
        corpus_pipeline.drop_repeated_lines(spark, docs, "unused").collect()
    ) == [(1, "a\nb\nc"), (2, "d")]
