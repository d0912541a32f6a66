import random
import struct
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfmate.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    split_into_pieces,
    pack_pieces,
    plan_sequences,
)
from shelfmate.llm.queries import training_sequences
from tests.llm.corpus import collect_sorted, sort_rows

ENCODED_SCHEMA = "doc_id bigint, ids binary"


def pack_token_ids(*ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(300):
        available, capacity = {
            rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)
        }, rng.randrange(60)
        candidates = product(
            *(
                range(0, length * count + 1, length)
                for length, count in available.items()
            )
        )
        solution = solve_subset_sum(available, capacity)
        assert solution <= Counter(available)
        assert sum(solution.elements()) == max(
            total for total in map(sum, candidates) if total <= capacity
        )


def test_plan_fills_sequences_where_greedy_packing_wastes_space():
    plan = list(plan_sequences({5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}, 10))
    assert sum(n_sequences for _, n_sequences in plan) == 2 * 10**9
    assert len(plan) < 8


def test_sequences_contain_every_token_exactly_once(shuffling_spark):
    rng = random.Random(1)
    lengths = [5000, *[6] * 150, *(rng.randrange(90) for _ in range(300))]
    docs = {
        doc_id: pack_token_ids(*rng.choices(range(1, 70_000), k=length))
        for doc_id, length in enumerate(lengths)
    }
    pieces_df = split_into_pieces(
        shuffling_spark.createDataFrame(list(docs.items()), ENCODED_SCHEMA),
        "ids",
        32,
        end_id=0,
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, 32), 32, pad_id=9).collect()
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        assert sequence.input_ids[4 * sequence.n_tokens :] == pack_token_ids(9) * (
            32 - sequence.n_tokens
        )
        assert len(sequence.input_ids) == 4 * 32
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append(
                (
                    piece.start,
                    sequence.input_ids[4 * piece.offset :][: 4 * piece.length],
                )
            )
    reassembled = {
        doc_id: b"".join(ids for _, ids in sorted(doc_pieces))
        for doc_id, doc_pieces in pieces_by_doc.items()
    }
    assert reassembled == {
        doc_id: ids + pack_token_ids(0) for doc_id, ids in docs.items()
    }
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert 32 * len(sequences) < 1.01 * (sum(lengths) + len(lengths))


def test_training_sequences_are_padded_unless_length_is_power_of_two(spark):
    lengths = [1, 3, 512, 513, 1024]
    rows = [
        (i, i, 0, 0, length, pack_token_ids(7) * length)
        for i, length in enumerate(lengths)
    ]
    packed_df = spark.createDataFrame(
        rows,
        "doc_id long, sequence_id long, offset int, start int, length int, ids binary",
    )
    padded_lengths = {
        row.n_tokens: len(row.input_ids) // 4
        for row in training_sequences(packed_df).collect()
    }
    assert padded_lengths == {1: 1, 3: 1024, 512: 512, 513: 1024, 1024: 1024}


def test_handles_edge_case_rows(spark):
    docs = spark.createDataFrame(
        [
            (1, None),
            (2, b""),
            *[(None, pack_token_ids(7))] * 2,
            (3, pack_token_ids(1, 2, 3, 4)),
        ],
        ENCODED_SCHEMA,
    )
    pieces_df = split_into_pieces(
        docs.withColumn("start", F.lit("mine")), "ids", 4, end_id=0
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: F.lit(name) for name in ("rank", "part", "offset")}
        ),
        4,
    )
    expected = [
        (1, 0, [0]),
        (2, 0, [0]),
        (None, 0, [7, 0]),
        (None, 0, [7, 0]),
        (3, 0, [1, 2, 3, 4]),
        (3, 4, [0]),
    ]
    assert collect_sorted(packed_df, "doc_id", "start", "ids", "rank") == sort_rows(
        (doc_id, start, pack_token_ids(*ids), "rank") for doc_id, start, ids in expected
    )
    assert collect_sorted(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (1, 0),
        (1, 2),
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    assert pack_pieces(pieces_df.limit(0), 4).count() == 0
    with pytest.raises(ValueError, match="from 1 to 3"):
        pack_pieces(pieces_df, 3)
