"""A persisted inverted index over a sparse matrix, for cosine similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.functions.scores import quantize_score
from shelfmate.limits import require_positive
from shelfmate.operators.joins import join_and_reduce, lookup
from shelfmate.operators.matrices import UNIT_LENGTH, pack_vectors, rescale_rows
from shelfmate.operators.ranking import score_desc_order, global_rank, top_k
from shelfmate.sources.buckets import BucketedTable
from shelfmate.sources.scratch import Table, store


def write_inverted_index(
    cells: Table, path: str, segment_size: int = 1000
) -> BucketedTable:
    """L2-normalize the rows and write posting lists (col_id, segment, nnz, row_ids, weights), bucketed by col_id.

    Each column's postings are sorted by row_id and split into consecutive segments of ``segment_size``. ``nnz`` is
    the count for the whole column. Cells are ranked using range partitioning, so neither record size nor task size
    grows with the length of a column.
    """
    require_positive(segment_size=segment_size)
    ranked = store(
        global_rank(rescale_rows(cells, [UNIT_LENGTH]).frame, ["col_id", "row_id"])
    )
    column_stats = ranked.frame.groupBy("col_id").agg(
        F.expr("min(rank) AS first_rank"), F.expr("count(*) AS nnz")
    )
    segment = F.expr(f"int((rank - first_rank) DIV {segment_size})")
    segmented = lookup(ranked, column_stats, "col_id").withColumn("segment", segment)
    array_columns = {"row_id": "row_ids", "weight": "weights"}
    return BucketedTable.write(
        pack_vectors(segmented, ["col_id", "segment", "nnz"], array_columns),
        path,
        "col_id",
    )


def search_index(index: BucketedTable, queries: Table, k: int = 100) -> DataFrame:
    """Find the top ``k`` indexed rows by cosine similarity for each row of the sparse matrix ``queries``.

    Returns (lookup_id, neighbour_id, rank, similarity). Only the buckets for the queried columns are read.
    """
    normalized_queries = rescale_rows(queries, [UNIT_LENGTH]).project(
        "row_id AS lookup_id", "col_id", "weight"
    )
    segments = index.matching(normalized_queries)
    postings = segments.selectExpr(
        "col_id", "inline(arrays_zip(row_ids, weights)) AS (neighbour_id, stored)"
    )

    def rank_neighbours(matches: DataFrame) -> DataFrame:
        cosines = matches.groupBy("lookup_id", "neighbour_id").agg(
            F.expr("least(sum(weight * stored), 1D) AS cosine")
        )
        ranked = top_k(
            cosines.where(quantize_score("cosine") > 0),
            "lookup_id",
            score_desc_order("cosine", "neighbour_id"),
            k,
        )
        return ranked.selectExpr(
            "lookup_id", "neighbour_id", "rank", "cosine AS similarity"
        )

    return join_and_reduce(
        normalized_queries, postings, "col_id", "lookup_id", rank_neighbours
    )
