"""Matrix queries: validation, transposition, vector sums and row similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.operators import matrices
from shelfmate.operators.preferences import to_matrix_cells
from shelfmate.plans.inverted_index import search_index, write_inverted_index
from shelfmate.plans.phases import PhaseRange
from shelfmate.plans.row_similarity import read_similarity_matrix, run_row_similarity
from shelfmate.queries import definitions as sql
from shelfmate.queries.inputs import (
    load_embedding_vectors,
    load_matrix_cells,
    load_user_ratings,
)
from shelfmate.similarity.dense import euclidean_neighbours
from shelfmate.similarity.index import Comparison
from shelfmate.similarity.measures import MIN_WEIGHT_FORMULAS, Measure, Monotonicity
from shelfmate.similarity.search import find_nearest_neighbours, find_similar_pairs
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.tables import load_table, table_path

_ROW_LISTS = "SELECT row_id, neighbour_id, rank, similarity FROM neighbours"
_ROW_PAIRS = "SELECT row_id AS row_a, neighbour_id AS row_b, similarity, d AS shared_cols FROM scored"


def matrix_row_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each matrix row: non-zero count, invalid cell counts, maximum weight and norms."""
    return matrices.profile_rows(load_table(spark, sf_dir, "matrix_rows"))


MATRIX_ROW_PROFILE_SQL = f"""
WITH {sql.vector_cells_sql(name="usable")}
SELECT row_id, count(weight) AS nnz, coalesce(max(len(cells)), 0) - count(weight) AS n_dropped,
       count(*) FILTER (col_id < 0 OR col_id >= num_cols) AS n_out_of_range, max(weight) AS max_weight,
       coalesce(sum(abs(weight)), 0) AS sum_abs, coalesce(sum(weight * weight), 0) AS sum_squares
FROM matrix_rows LEFT JOIN usable USING (row_id) GROUP BY row_id"""


def transpose_normalized_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """L2-normalize the rows and build an inverted index from each column to its row IDs and weights."""
    normalized = matrices.rescale_rows(
        load_matrix_cells(spark, sf_dir), [matrices.UNIT_LENGTH]
    ).frame
    columns = matrices.pack_vectors(
        normalized, "col_id", {"row_id": "row_ids", "weight": "weights"}
    )
    return columns.selectExpr("*", "bigint(size(row_ids)) AS nnz")


TRANSPOSE_NORMALIZED_MATRIX_SQL = f"""
WITH {sql.vector_cells_sql()},
units AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY row_id)) AS scaled FROM cells)
SELECT col_id, list(row_id ORDER BY row_id) AS row_ids, list(scaled ORDER BY row_id) AS weights, count(*) AS nnz
FROM units GROUP BY col_id"""


def segmented_inverted_index(
    spark: SparkSession, sf_dir: str, segment_size: int = 100
) -> DataFrame:
    """Write and return an item-to-user inverted index, with ratings L2-normalized per user.

    Posting lists are split into segments to bound the record size for popular items.
    """
    user_cells = to_matrix_cells(load_user_ratings(spark, sf_dir), rows="user_id")
    index = write_inverted_index(
        user_cells,
        f"{new_scratch_path(spark, 'inverted-index')}/segments",
        segment_size,
    )
    return index.read().selectExpr(
        "col_id AS item_id", "segment", "row_ids AS user_ids", "weights", "nnz"
    )


SEGMENTED_INVERTED_INDEX_SQL = f"""
WITH {sql.RATINGS},
units AS (
    SELECT *, pref / sqrt(sum(pref * pref) OVER (PARTITION BY user_id)) AS scaled,
           ((row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // 100)::INTEGER AS segment,
           count(*) OVER (PARTITION BY item_id) AS nnz
    FROM ratings)
SELECT item_id, segment, list(user_id ORDER BY user_id) AS user_ids, list(scaled ORDER BY user_id) AS weights, nnz
FROM units GROUP BY ALL"""


def search_stored_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search a stored inverted index for each partial vector's 100 nearest rows by cosine similarity."""
    index = write_inverted_index(
        load_matrix_cells(spark, sf_dir),
        f"{new_scratch_path(spark, 'inverted-index')}/segments",
    )
    query_cells = matrices.explode_sparse_vectors(
        load_table(spark, sf_dir, "matrix_updates"), "update_id"
    )
    matches = search_index(index, query_cells.withColumnRenamed("update_id", "row_id"))
    return matches.withColumnRenamed("lookup_id", "update_id")


SEARCH_STORED_MATRIX_SQL = f"""
WITH {sql.vector_cells_sql()}, {sql.vector_cells_sql("(SELECT update_id AS row_id, cells FROM matrix_updates)", "lookups")},
cosines AS (
    SELECT a.row_id AS update_id, b.row_id AS neighbour_id,
           sum(a.weight * b.weight) / sqrt(max(a.squares) * max(b.squares)) AS similarity
    FROM (SELECT *, sum(weight * weight) OVER (PARTITION BY row_id) AS squares FROM lookups) a
    JOIN (SELECT *, sum(weight * weight) OVER (PARTITION BY row_id) AS squares FROM cells) b USING (col_id)
    GROUP BY 1, 2 HAVING round(similarity, 9) > 0),
{sql.top_k_sql("best", "cosines", "update_id", "round(similarity, 9) DESC, neighbour_id", 100)}
SELECT update_id, neighbour_id, rank, similarity FROM best"""


def sum_partial_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the partial vectors for each row."""
    return matrices.sum_cells(
        matrices.explode_vector_updates(load_table(spark, sf_dir, "matrix_updates"))
    )


SUM_PARTIAL_VECTORS_SQL = f"""
WITH {sql.vector_cells_sql("matrix_updates", keys="update_id, row_id")}
SELECT row_id, col_id, sum(weight) AS weight, count(*) AS n_updates
FROM cells GROUP BY ALL HAVING round(sum(weight), 9) <> 0"""


def row_similarity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's top 100 neighbours by cosine similarity, including the row itself.

    The job stops after its first phase and is then resumed.
    """
    workspace = new_scratch_path(spark, "row-similarity")
    paths = (
        table_path(sf_dir, "matrix_rows"),
        f"{workspace}/similarity_matrix",
        f"{workspace}/work",
    )
    comparison = Comparison("cosine", include_self=True)
    run_row_similarity(spark, *paths, comparison, phases=PhaseRange(last="weights"))
    run_row_similarity(spark, *paths, comparison)
    return read_similarity_matrix(spark, f"{workspace}/similarity_matrix")


ROW_SIMILARITY_JOB_SQL = f"WITH {sql.vector_cells_sql()}, {sql.neighbours(sql.COSINE, 100, pairing='true')} {_ROW_LISTS}"


def row_similarity_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row similarity job's row, co-occurrence, pruning and pair counters for three thresholded measures."""
    reports = []
    for measure, threshold in {
        "cooccurrence": 10,
        "tanimoto": 0.5,
        "cosine": 0.8,
    }.items():
        workspace = new_scratch_path(spark, "row-similarity")
        paths = (
            table_path(sf_dir, "matrix_rows"),
            f"{workspace}/similarity_matrix",
            f"{workspace}/work",
        )
        run = run_row_similarity(
            spark,
            *paths,
            Comparison(measure, threshold),
            phases=PhaseRange(last="pairwise"),
        )
        reports.append(
            (
                measure,
                *(
                    run.counters[name]
                    for name in ("rows", "cooccurrences", "pruned", "pairs")
                ),
            )
        )
    schema = "measure string, n_rows bigint, cooccurrences bigint, pruned bigint, n_pairs bigint"
    return spark.createDataFrame(reports, schema)


ROW_SIMILARITY_COUNTERS_SQL = f"""
WITH {sql.vector_cells_sql()}, {sql.scored_pairs_sql(sql.COSINE, "a.row_id <= b.row_id")},
peaks AS (SELECT row_id AS id, max(abs(weight)) / sqrt(sum(weight * weight)) AS peak FROM cells GROUP BY ALL),
verdicts AS (
    SELECT d, row_id <> neighbour_id AS different,
           [least(n_a, n_b) < 10, 2 * least(n_a, n_b) < greatest(n_a, n_b),
            round(least(a.peak * n_b, b.peak * n_a), 9) < 0.8] AS is_pruned,
           [d >= 10, {sql.TANIMOTO} >= 0.5, round(similarity, 9) >= 0.8] AS passes
    FROM scored JOIN peaks a ON a.id = row_id JOIN peaks b ON b.id = neighbour_id)
SELECT measure, (SELECT count(*) FROM matrix_rows) AS n_rows,
       coalesce(sum(d) FILTER (NOT is_pruned[place]), 0)::BIGINT AS cooccurrences,
       coalesce(sum(d) FILTER (is_pruned[place]), 0)::BIGINT AS pruned,
       count(*) FILTER (different AND passes[place]) AS n_pairs
FROM (VALUES ('cooccurrence', 1), ('tanimoto', 2), ('cosine', 3)) AS measures(measure, place)
LEFT JOIN verdicts ON true GROUP BY measure"""


def row_cosine_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate rows (cosine similarity of at least 0.8)."""
    pairs = find_similar_pairs(
        load_matrix_cells(spark, sf_dir), Comparison("cosine", threshold=0.8)
    )
    return pairs.selectExpr("row_a", "row_b", "similarity", "shared AS shared_cols")


ROW_COSINE_THRESHOLD_SQL = f"""
WITH {sql.vector_cells_sql()}, {sql.scored_pairs_sql(sql.COSINE, "a.row_id < b.row_id")}
{_ROW_PAIRS} WHERE round(similarity, 9) >= 0.8"""


def row_loglikelihood_pairs(
    spark: SparkSession, sf_dir: str, num_columns: int | None = None
) -> DataFrame:
    """Find all row pairs with a log-likelihood similarity of at least 0.99.

    Similarity is computed over ``num_columns`` columns, which defaults to the declared vector length.
    """
    require_positive(num_columns=num_columns)
    vectors = load_table(spark, sf_dir, "matrix_rows")
    num_columns = num_columns or matrices.get_declared_num_columns(vectors)
    cells = (
        matrices.explode_sparse_vectors(vectors)
        .where(f"col_id >= 0 AND col_id < {num_columns or 0}")
        .drop("weight")
    )
    pairs = find_similar_pairs(
        cells, Comparison("loglikelihood", 0.99, num_columns, threshold_decimals=None)
    )
    return pairs.selectExpr("row_a", "row_b", "similarity", "shared AS shared_cols")


ROW_LOGLIKELIHOOD_PAIRS_SQL = f"""
WITH {sql.vector_cells_sql(name="usable")},
cells AS (SELECT * FROM usable WHERE col_id BETWEEN 0 AND (SELECT max(num_cols) - 1 FROM matrix_rows)),
{sql.scored_pairs_sql(sql.loglikelihood_sql("(SELECT max(num_cols) FROM matrix_rows)"), "a.row_id < b.row_id")}
{_ROW_PAIRS} WHERE similarity >= 0.99"""


WEIGHTED_JACCARD = Measure(
    "weighted_jaccard",
    normalize=(matrices.Rescaling(F.abs),),
    norm=F.sum,
    term=F.least,
    similarity=lambda overlap, norm_a, norm_b, num_columns: overlap
    / F.greatest(norm_a + norm_b - overlap, overlap),
    pair_bound=lambda a, b, threshold: F.least(a.norm, b.norm)
    >= F.greatest(a.norm, b.norm) * threshold,
    ceiling=lambda weight_sum, norm, matrix: weight_sum / norm,
    trend=Monotonicity.MONOTONE,
    arrays=MIN_WEIGHT_FORMULAS,
)


def row_similarity_custom_measure(
    spark: SparkSession, sf_dir: str, measure: Measure = WEIGHTED_JACCARD
) -> DataFrame:
    """Return each row's top 100 neighbours by ``measure``, which defaults to weighted Jaccard."""
    return find_nearest_neighbours(
        load_matrix_cells(spark, sf_dir), Comparison(measure)
    ).drop("dot", "shared")


ROW_SIMILARITY_CUSTOM_MEASURE_SQL = f"""
WITH {sql.vector_cells_sql()}, {sql.neighbours("common / (mass_a + mass_b - common)", 100)} {_ROW_LISTS}"""


def dense_row_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's ten nearest neighbours by Euclidean similarity."""
    neighbours = euclidean_neighbours(load_embedding_vectors(spark, sf_dir), 10)
    return neighbours.selectExpr(
        "id AS vec_id", "match_id AS neighbour_id", "rank", "score AS similarity"
    )


DENSE_ROW_NEIGHBOURS_SQL = f"""
WITH padded AS (
    SELECT vec_id, list_resize(embedding::DOUBLE[], max(len(embedding)) OVER ()) AS raw
    FROM embeddings WHERE embedding IS NOT NULL),
vectors AS (SELECT vec_id, [if(isfinite(x), x, 0) FOR x IN raw] AS v FROM padded),
scored AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, 1 / (1 + list_distance(a.v, b.v)) AS similarity
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE list_dot_product(a.v, b.v) <> 0),
{sql.top_k_sql("best", "scored WHERE similarity >= 5e-10", "vec_id", "round(similarity, 9) DESC, neighbour_id", 10)}
SELECT vec_id, neighbour_id, rank, similarity FROM best"""
