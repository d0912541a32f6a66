"""Queries on the structure of the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.graph.communities import detect_communities
from shelfmate.graph.edges import (
    build_item_nodes,
    build_top_k_edges,
    build_loyalty_edges,
    build_support_edges,
)
from shelfmate.graph.structure import (
    connected_components,
    core_numbers,
    find_nearest_goals,
)
from shelfmate.graph.walks import pagerank, find_random_walk_neighbours
from shelfmate.queries import definitions as sql
from shelfmate.queries.inputs import load_basket_items, exceptions
from shelfmate.sources.scratch import store


def item_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find item families, such as kits and series, as connected components over strong co-purchase edges."""
    items = store(load_basket_items(spark, sf_dir))
    components = connected_components(
        build_item_nodes(items),
        build_loyalty_edges(items, min_support=2, min_loyalty=0.1),
    )
    return components.toDF("item", "family", "family_size")


ITEM_FAMILIES_SQL = f"""
WITH RECURSIVE {sql.BASKET_ITEMS}, {sql.supports()},
links AS (SELECT l_item, r_item FROM supports WHERE support >= 2 AND 10 * support >= l_freq + r_freq - support),
reach (item, other) AS (SELECT item, item FROM freqs UNION SELECT item, r_item FROM reach JOIN links ON other = l_item)
SELECT item, min(other) AS family, count(*) AS family_size FROM reach GROUP BY ALL"""


def item_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's PageRank in the related-items graph."""
    items = store(load_basket_items(spark, sf_dir))
    return pagerank(
        build_item_nodes(items), build_top_k_edges(items, k=50, min_support=2)
    ).toDF("item", "pagerank")


def related_by_random_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 related items per item by random-walk score, including items two or three hops away."""
    neighbours = find_random_walk_neighbours(
        build_top_k_edges(store(load_basket_items(spark, sf_dir)), k=10, min_support=1)
    )
    return neighbours.toDF("l_item", "r_item", "score", "direct")


RELATED_BY_RANDOM_WALK_SQL = f"""
WITH {sql.BASKET_ITEMS}, {sql.top_partners_sql(10, 1)},
one AS (SELECT l_item, r_item, 0.5 * support / sum(support) OVER (PARTITION BY l_item) AS p, 1 AS t FROM partners),
two AS (SELECT a.l_item, b.r_item, a.p * b.p AS p, 2 FROM one a JOIN one b ON a.r_item = b.l_item),
three AS (SELECT a.l_item, b.r_item, a.p * b.p AS p, 3 FROM two a JOIN one b ON a.r_item = b.l_item),
reached AS (
    SELECT l_item, r_item, sum(p) AS score, min(t) = 1 AS direct
    FROM (FROM one UNION ALL FROM two UNION ALL FROM three) WHERE l_item <> r_item GROUP BY ALL),
{sql.top_k_sql("best", "reached", "l_item", "round(score + 1e-15, 9) DESC, r_item", 20)}
SELECT * EXCLUDE (rank) FROM best"""


def exception_item_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each item's nearest exception item and its distance in hops in the unfiltered related-items graph."""
    items = store(load_basket_items(spark, sf_dir))
    shortest_paths = find_nearest_goals(
        build_item_nodes(items),
        build_top_k_edges(items, k=10, min_support=2),
        exceptions(spark, sf_dir).toDF("node"),
    )
    return shortest_paths.toDF("item", "hops", "nearest")


EXCEPTION_ITEM_REACH_SQL = f"""
WITH RECURSIVE {sql.BASKET_ITEMS}, {sql.EXCEPTIONS}, {sql.top_partners_sql(10, 2)},
routes (item, hops, nearest) USING KEY (item) AS (
    SELECT item, 0, item FROM exceptions
    UNION ALL
    SELECT l_item, min(hops) + 1, min(nearest) FROM routes JOIN partners ON item = r_item
    WHERE l_item NOT IN (SELECT item FROM recurring.routes) GROUP BY l_item)
SELECT item, hops, nearest FROM freqs LEFT JOIN routes USING (item)"""


def item_core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's degree and k-core number in the co-purchase graph."""
    items = store(load_basket_items(spark, sf_dir))
    return core_numbers(
        build_item_nodes(items), build_support_edges(items, min_support=3)
    ).toDF("item", "degree", "core")


def item_communities(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Detect communities of items that are co-purchased far more often than expected from their popularity."""
    edges = build_support_edges(store(load_basket_items(spark, sf_dir)), min_support=2)
    return detect_communities(edges, seed).toDF("item", "community", "strength")
