"""Pack token ids into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into pieces that fit in a sequence. The packing plan is computed from the histogram of piece
lengths, which has at most ``capacity`` rows regardless of corpus size. Pieces are then ranked by length and
assigned to the planned positions by rank.

    pieces = split_into_pieces(docs, tokenize("text", vocabulary), 1024, end_id=0)
    sequences = assemble_sequences(pack_pieces(pieces, 1024), 1024, pad_id=0)

Token ids are always little-endian unsigned 32-bit integers in a binary column. Empty input returns an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.llm.columns import ColumnOrName, wrap_rows, unwrap_rows
from shelfmate.llm.tokens import ID_BYTES
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import running_total
from shelfmate.sources.scratch import store

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    docs: DataFrame,
    token_ids: ColumnOrName,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
) -> DataFrame:
    """Append ``end_id`` to each row's ``token_ids`` and split them into (id, start, length, ids, doc_tokens) rows.

    A document is split only if it exceeds ``capacity``. Null or empty token ids yield just ``end_id``. Every row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    require_positive(capacity=capacity)
    terminated_ids = F.concat(
        F.coalesce(token_ids, F.lit(b"")), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        docs.select(F.col(id_column).alias("id"), terminated_ids.alias("ids"))
        .selectExpr("*", f"length(ids) DIV {ID_BYTES} AS doc_tokens")
        .selectExpr("*", f"explode(sequence(0L, doc_tokens - 1, {capacity}L)) AS start")
        .selectExpr(
            f"id AS `{id_column}`",
            "start",
            f"least({capacity}, doc_tokens - start) AS length",
            f"substring(ids, {ID_BYTES} * int(start) + 1, {ID_BYTES * capacity}) AS ids",
            "doc_tokens",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` for each piece. ``length`` must be from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned in
    input order.
    """
    # Salt each length by input partition to bound group sizes. Full-length pieces hold most tokens and get extra salt.
    row_id = F.monotonically_increasing_id()
    salt = 16 * F.spark_partition_id() + F.when(
        F.col("length") == capacity, row_id % 16
    ).otherwise(0)
    salted = store(
        wrap_rows(pieces, length=F.col("length"), part=salt, serial=row_id),
        as_parquet=True,
    )
    counts = store(salted.frame.groupBy("length", "part").count()).frame
    histogram = dict(
        counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    cumulative_counts = running_total(counts, ["length", "part"], "count", "total")
    rank_offsets = cumulative_counts.selectExpr(
        "length", "part", "total - count AS earlier"
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("length", "part").orderBy("serial"))
        - 1
    )
    ranked = lookup(
        salted, rank_offsets, ["length", "part"], even_keys=True
    ).withColumn("rank", rank)

    # After each pattern, some length has under half of its pieces left, and fewer than fit in a sequence. This bounds
    # the plan at about 3 * capacity patterns regardless of corpus size.
    placements = pieces.sparkSession.createDataFrame(
        list(_places(histogram, capacity)), _PLACEMENT_SCHEMA
    )
    packed = ranked.join(F.broadcast(placements), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return unwrap_rows(
        packed,
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(
    packed_pieces: DataFrame,
    capacity: int,
    pad_id: int,
    id_column: str = "doc_id",
    unpadded: Collection[int] = (),
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: (sequence_id, input_ids, n_tokens, pieces).

    ``input_ids`` is padded to ``capacity`` unless its length is in ``unpadded``, the lengths a trainer accepts without
    padding. ``pieces`` records the document boundaries for the attention mask.
    """
    piece = F.struct("offset", "length", id_column, "start", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").cast("int").alias("n_tokens"),
    )
    padding = F.when(F.col("n_tokens").isin(*unpadded), b"").otherwise(
        pad_id.to_bytes(ID_BYTES, "little") * capacity
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.substring(F.concat(concatenated_ids, padding), 1, ID_BYTES * capacity).alias(
            "input_ids"
        ),
        "n_tokens",
        F.transform("pieces", lambda entry: entry.dropFields("ids")).alias("pieces"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, sequence count) pairs that cover the histogram, where a pattern is a multiset of lengths.

    Each pattern starts with the longest remaining piece, leaving short pieces to fill later gaps.
    """
    remaining = +Counter(histogram)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + solve_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        num_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        remaining -= Counter(
            {length: copies * num_sequences for length, copies in pattern.items()}
        )
        yield pattern, num_sequences


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of available lengths with the largest sum up to ``max_sum``, using a reachable-sum bitset."""
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length in sorted(
        (length for length in available if length <= max_sum), reverse=True
    ):
        steps.append((length, reachable))
        for _ in range(min(available[length], max_sum // length)):
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as rank ranges. Each range puts ``copies`` adjacent pieces in each of its sequences."""
    lengths, sequence_id = sorted(histogram), 0
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    for pattern, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * num_sequences, copies, sequence_id, offset
            next_rank[length] += copies * num_sequences
            offset += copies * length
        sequence_id += num_sequences
