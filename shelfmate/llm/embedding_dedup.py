"""Near-duplicate vector detection by cosine similarity, using learned binary codes.

1. Identical vectors are collapsed into one node. A rotation fitted on a sample maps each node to a binary code, which
   is split into one key per hash table. Each vector dimension has its own rotation and tables.
2. Nodes that share a key are filtered by the Hamming distance between their codes, using at most 256 bits.
3. Only the remaining candidates are joined to their vectors and reranked by exact cosine similarity.

Buckets are never truncated and pairs are never materialized as rows: tiles return counts and spanning links. Vectors
close enough to the centre of a dense cluster (a core) are guaranteed to be linked, so their links are counted without
pairwise comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.llm.columns import hash128
from shelfmate.llm.components import label_components, add_component_stats
from shelfmate.llm.kernels.quantisation import (
    Codebook,
    fit_codebook,
    rerank_tiles,
    screen_tiles,
)
from shelfmate.llm.samples import sample_by_hash
from shelfmate.llm.tiles import repartition_by_tile, assign_tiles
from shelfmate.operators.joins import lookup
from shelfmate.sources.scratch import MaterializedFrame, store

_IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)
_CODE_SCHEMA = "keys array<int>, screened int, radius int, core bigint"
_CANDIDATE_SCHEMA = "tile bigint, side int, table int, node bigint"
_LINK_SCHEMA = "node bigint, other bigint, links bigint"


@dataclass(frozen=True)
class CosineSearchSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    The codebook is fitted on at most ``sample_size`` vectors. ``recall`` is the fraction of pairs found exactly at the
    threshold; it is higher for more similar pairs. ``block_vectors`` only controls how buckets are split into tiles.
    """

    threshold: float = 0.95
    recall: float = 0.99
    sample_size: int = 4096
    block_vectors: int = 256

    def __post_init__(self) -> None:
        require_positive(sample_size=self.sample_size, block_vectors=self.block_vectors)
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


def find_near_duplicate_vectors(
    df: DataFrame,
    settings: CosineSearchSettings = CosineSearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (id, n_links, component_id, component_size, kept) for each input row.

    ``n_links`` is the number of other rows linked directly. ``component_id`` is the smallest id in the connected
    component, and the row with that id is kept. Pairs below the similarity threshold are never linked.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Neither are
    vectors of different dimensions. Duplicate rows are linked to each other and get the same result. A null id is
    kept only if its component has no other id. Other columns are ignored, and empty input gives an empty result.
    """
    input_df = df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    input_df = input_df.withColumn(
        "digest", F.when(F.expr(_IS_VALID_VECTOR), hash128("vector"))
    )
    valid_df = input_df.where("digest IS NOT NULL")
    nodes = _encode_distinct_vectors(
        valid_df, _fit_codebook_on_sample(valid_df, settings)
    )

    links_df = store(_find_links(nodes, settings)).frame
    labeled_nodes = add_component_stats(
        nodes.project("node", "digest", "first", "copies"), label_components(links_df)
    )
    node_stats_df = lookup(
        labeled_nodes,
        links_df.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
        even_keys=True,
    )
    return lookup(input_df.drop("vector"), node_stats_df, "digest", "left").selectExpr(
        f"id AS `{id_column}`",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(class_first, id) AS component_id",
        "coalesce(class_size, 1) AS component_size",
        "id <=> coalesce(class_first, id) AS kept",
    )


def _encode_distinct_vectors(
    valid_df: DataFrame, codebook: Codebook
) -> MaterializedFrame:
    """Return (node, digest, vector, first, copies) and the code columns for each distinct vector.

    ``core`` is -1 for vectors that belong to no core.
    """
    distinct_df = valid_df.groupBy("digest").agg(
        F.first("vector").alias("vector"),
        F.min("id").alias("first"),
        F.count("*").alias("copies"),
    )
    encode_udf = F.arrow_udf(lambda vectors: codebook.encode(vectors), _CODE_SCHEMA)
    encoded_df = distinct_df.withColumns(
        {"node": F.monotonically_increasing_id(), "code": encode_udf("vector")}
    )
    nodes_df = encoded_df.select("node", *distinct_df.columns, "code.*").fillna(
        {"core": -1}
    )
    return store(nodes_df, tables="coalesce(max(size(keys)), 0)")


def _find_links(nodes: MaterializedFrame, settings: CosineSearchSettings) -> DataFrame:
    """Return (node, other, links) edges that span the components. ``links`` sums to each node's neighbour count."""
    entries_df = nodes.frame.selectExpr(
        "*", "posexplode(keys) AS (table, key)"
    ).selectExpr(
        "xxhash64(size(vector), table, key) AS group",
        "node",
        "table",
        "slice(keys, 1, screened) AS keys",
        "screened",
        "radius",
        "core",
        "nullif(core, -1) AS label",
        "1 AS load",
    )
    # Recomputing the explode is cheaper than materializing a copy of the codes for every hash table.
    exploded = MaterializedFrame(
        entries_df,
        nodes.rows * nodes.facts["tables"],
        nodes.nbytes * nodes.facts["tables"],
    )
    tiles_df = assign_tiles(exploded, settings.block_vectors).drop(
        "group", "label", "load"
    )
    candidates_df = repartition_by_tile(tiles_df, "node").mapInArrow(
        screen_tiles, _CANDIDATE_SCHEMA
    )
    rerank = partial(rerank_tiles, threshold=settings.threshold)
    vectors = nodes.project(
        "node", "vector", "copies", "keys", "screened", "radius", "core"
    )
    reranked_df = repartition_by_tile(
        lookup(candidates_df, vectors, "node", even_keys=True), "node"
    ).mapInArrow(rerank, _LINK_SCHEMA)

    core_nodes = nodes.where("core >= 0").project("core", "node", "copies")
    core_stats_df = core_nodes.frame.groupBy("core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    return reranked_df.union(
        lookup(core_nodes, core_stats_df, "core").selectExpr(
            "node", "other", "total - copies"
        )
    )


def _fit_codebook_on_sample(
    valid_df: DataFrame, settings: CosineSearchSettings
) -> Codebook:
    """Fit the codebook on a uniform sample of the distinct vectors."""
    distinct_count = valid_df.agg(F.approx_count_distinct("digest.low")).first()[0]
    distinct_df = (
        valid_df.selectExpr("vector", "digest.low AS draw")
        .groupBy("draw")
        .agg(F.first("vector").alias("vector"))
    )
    sample = (
        sample_by_hash(distinct_df, distinct_count, settings.sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return fit_codebook(sample, distinct_count, settings.threshold, settings.recall)
