"""Item-item and user-user similarity queries for the supported measures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators.preferences import (
    PreparationSettings,
    orders_to_preferences,
    ratings,
    filter_users_by_min_items,
)
from shelfmate.plans import item_similarity as jobs
from shelfmate.plans.indexed_similarity import export_indexed_model, write_indexed_model
from shelfmate.plans.phases import PhaseRange
from shelfmate.plans.releases import ReleaseStore
from shelfmate.queries import definitions as sql
from shelfmate.queries.inputs import (
    EXPORT_FORMAT,
    LATEST_DAY,
    export_text,
    load_user_items,
    load_user_ratings,
)
from shelfmate.similarity.index import Comparison
from shelfmate.similarity.items import item_neighbours, item_pairs, user_neighbours
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.sinks import write_lines_by_folder
from shelfmate.sources.tables import load_table
from shelfmate.sources.text import read_item_pairs

_ITEM_LISTS = "SELECT row_id AS item_id, neighbour_id, rank, similarity FROM neighbours"


def daily_item_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly retraining job on 180 daily text folders and return the published log-likelihood pairs."""
    scratch_dir = new_scratch_path(spark, "daily-similarity")
    input_dir = write_lines_by_folder(
        load_table(spark, sf_dir, "pref_lines"), f"{scratch_dir}/input"
    )
    paths = f"{input_dir}/{LATEST_DAY}", f"{scratch_dir}/result", f"{scratch_dir}/temp"
    version = jobs.run_daily_similarity(
        spark, *paths, LATEST_DAY + timedelta(days=1), text=EXPORT_FORMAT
    )
    return read_item_pairs(spark, f"{scratch_dir}/result/{version}").withColumn(
        "version", F.lit(version)
    )


DAILY_ITEM_SIMILARITY_SQL = f"""
WITH {sql.PARSED_LINES},
held AS (SELECT DISTINCT user_id, item_id, 1 AS pref FROM parsed WHERE {sql.HAS_IDS} AND {sql.IN_WINDOW}),
{sql.item_cells_sql("held", 10_000)}, {sql.neighbours(sql.loglikelihood_sql(), 200)}, {sql.NEIGHBOUR_PAIRS}
SELECT item_a, item_b, similarity, DATE '2024-07-28' AS version FROM picked"""


def item_similarity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cosine item pairs from rating text files, stopping after the rating matrix phase and then resuming."""
    scratch_dir = new_scratch_path(spark, "item-similarity")
    paths = (
        [export_text(spark, sf_dir, "pref_lines", scratch_dir)],
        f"{scratch_dir}/pairs",
        f"{scratch_dir}/work",
    )
    settings = jobs.ItemSimilaritySettings("cosine")
    jobs.run_item_similarity(
        spark, *paths, settings, PhaseRange(last="rating_matrix"), text=EXPORT_FORMAT
    )
    jobs.run_item_similarity(spark, *paths, settings, text=EXPORT_FORMAT)
    return read_item_pairs(spark, f"{scratch_dir}/pairs")


ITEM_SIMILARITY_JOB_SQL = f"""
WITH {sql.TEXT_RATINGS}, {sql.item_cells_sql("ratings", 1000)}, {sql.neighbours(sql.COSINE, 100)}, {sql.NEIGHBOUR_PAIRS}
SELECT item_a, item_b, similarity FROM picked"""


def backfill_similarity_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the last three nightly versions from the ``preferences`` table and summarise them per item."""
    result_dir = new_scratch_path(spark, "backfill")
    versions = [LATEST_DAY - timedelta(days=days_ago) for days_ago in (2, 1, 0)]
    jobs.backfill_versions(
        load_table(spark, sf_dir, "preferences"), versions, result_dir
    )
    return jobs.summarize_versions(jobs.read_versions(spark, result_dir, versions))


BACKFILL_SIMILARITY_VERSIONS_SQL = " UNION ALL ".join(
    f"""(
WITH held AS (
    SELECT DISTINCT user_id, item_id, 1 AS pref FROM preferences
    WHERE {sql.HAS_IDS} AND dt BETWEEN DATE '{version}' - 179 AND DATE '{version}'),
{sql.item_cells_sql("held", 10_000)}, {sql.neighbours(sql.loglikelihood_sql(), 200)}
SELECT DATE '{version}' AS version, row_id AS item_id, count(*) AS n_neighbours, max(similarity) AS best_similarity,
       avg(similarity) AS mean_similarity
FROM neighbours GROUP BY row_id)"""
    for version in ("2024-07-26", "2024-07-27", "2024-07-28")
)


_RELEASE_WINDOWS = {
    "2024-07-18": 180,
    "2024-07-19": 1,
    "2024-07-20": 7,
    "2024-07-21": 180,
}


def gated_similarity_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the release decisions for four nightly versions, two of which use a training window that is too short."""
    scratch_dir = new_scratch_path(spark, "releases")
    input_dir = write_lines_by_folder(
        load_table(spark, sf_dir, "pref_lines"), f"{scratch_dir}/input"
    )
    settings = jobs.ItemSimilaritySettings(
        "tanimoto", 200, preparation=PreparationSettings(boolean=True)
    )
    release_store = ReleaseStore(spark, f"{scratch_dir}/model")
    for version, window_days in _RELEASE_WINDOWS.items():
        release_store.retrain(
            f"{input_dir}/{version}", window_days, settings, EXPORT_FORMAT
        )
    return release_store.decisions()


_RELEASE_LISTS = " UNION ALL ".join(
    f"""(
WITH held AS (
    SELECT DISTINCT user_id, item_id, 1 AS pref FROM parsed
    WHERE {sql.HAS_IDS} AND DATE '{version}' - dt BETWEEN 0 AND {window_days - 1}),
{sql.item_cells_sql("held")}, {sql.neighbours(sql.TANIMOTO, 200)}
SELECT DATE '{version}' AS day, row_id, neighbour_id, rank FROM neighbours)"""
    for version, window_days in _RELEASE_WINDOWS.items()
)

GATED_SIMILARITY_RELEASE_SQL = f"""
WITH RECURSIVE {sql.PARSED_LINES}, lists AS MATERIALIZED ({_RELEASE_LISTS}),
common_items AS MATERIALIZED (
    SELECT a.day, b.day AS other, count(*) AS items
    FROM lists a JOIN lists b USING (row_id, rank) WHERE rank = 1 GROUP BY ALL),
common AS MATERIALIZED (
    FROM common_items LEFT JOIN (
        SELECT a.day, b.day AS other, count(*) AS entries
        FROM lists a JOIN lists b USING (row_id, neighbour_id) GROUP BY ALL) USING (day, other)),
decisions (version, n_items, n_entries, kept_items, kept_entries, released, live_version) AS (
    SELECT DATE '2024-07-17', 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, false, NULL::DATE
    UNION ALL
    SELECT version + 1, coalesce(own.items, 0), coalesce(own.entries, 0),
           coalesce(kept.items, 0), coalesce(kept.entries, 0),
           own.items IS NOT NULL AND 10 * coalesce(kept.items, 0) >= 9 * coalesce(live.items, 0) AS passes,
           if(passes, version + 1, live_version)
    FROM decisions LEFT JOIN common own ON own.day = version + 1 AND own.other = version + 1
    LEFT JOIN common kept ON kept.day = version + 1 AND kept.other = live_version
    LEFT JOIN common live ON live.day = live_version AND live.other = live_version
    WHERE version < DATE '2024-07-21')
FROM decisions WHERE version > DATE '2024-07-17'"""


def export_indexed_similarities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write Tanimoto pairs keyed by 31-bit indexes, then export them with item IDs looked up in the stored item index."""
    scratch_dir = new_scratch_path(spark, "indexed-similarity")
    write_indexed_model(
        load_user_items(spark, sf_dir), f"{scratch_dir}/model", Comparison("tanimoto")
    )
    return export_indexed_model(spark, f"{scratch_dir}/model", f"{scratch_dir}/pairs")


EXPORT_INDEXED_SIMILARITIES_SQL = f"""
WITH {sql.INTERACTIONS}, ids AS (SELECT {sql.ITEM_INDEX} AS code, min(item_id) AS id FROM holdings GROUP BY ALL),
cells AS (SELECT DISTINCT {sql.ITEM_INDEX} AS row_id, user_id AS col_id, 1 AS weight FROM holdings),
{sql.neighbours(sql.TANIMOTO, 100)}, {sql.NEIGHBOUR_PAIRS}
SELECT least(a.id, b.id) AS item_a, greatest(a.id, b.id) AS item_b, if(a.id < b.id, a.code, b.code) AS index_a,
       if(a.id < b.id, b.code, a.code) AS index_b, similarity
FROM picked p JOIN ids a ON a.code = p.item_a JOIN ids b ON b.code = p.item_b"""


def item_cooccurrence_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's top neighbours by co-occurrence count, requiring at least two shared users."""
    return item_neighbours(
        load_user_items(spark, sf_dir), Comparison("cooccurrence", threshold=2)
    ).drop("similarity")


ITEM_COOCCURRENCE_NEIGHBOURS_SQL = f"""
WITH {sql.INTERACTIONS}, {sql.item_cells_sql("holdings")}, {sql.neighbours("d", 100, "d >= 2")}
SELECT row_id AS item_id, neighbour_id, rank, d AS shared_users FROM neighbours"""


def item_loglikelihood_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's top neighbours by log-likelihood similarity over the full ``preferences`` table."""
    return item_neighbours(
        load_user_items(spark, sf_dir), Comparison("loglikelihood")
    ).drop("shared_users")


ITEM_LOGLIKELIHOOD_NEIGHBOURS_SQL = f"""
WITH {sql.INTERACTIONS}, {sql.item_cells_sql("holdings")}, {sql.neighbours(sql.loglikelihood_sql(), 100)} {_ITEM_LISTS}"""


def item_tanimoto_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return item pairs with a Tanimoto similarity of at least 0.25, excluding users with only one item."""
    interactions = filter_users_by_min_items(load_user_items(spark, sf_dir), 2)
    return item_pairs(
        item_neighbours(interactions, Comparison("tanimoto", threshold=0.25))
    )


ITEM_TANIMOTO_THRESHOLD_SQL = f"""
WITH {sql.INTERACTIONS}, {sql.item_cells_sql("holdings QUALIFY count(*) OVER (PARTITION BY user_id) >= 2")},
{sql.neighbours(sql.TANIMOTO, 100, "similarity >= 0.25")}, {sql.NEIGHBOUR_PAIRS}
SELECT * FROM picked"""


def item_city_block_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's nearest neighbours by city-block (Manhattan) distance between binary interaction vectors."""
    return item_neighbours(
        load_user_items(spark, sf_dir), Comparison("city_block")
    ).drop("shared_users")


ITEM_CITY_BLOCK_NEIGHBOURS_SQL = f"""
WITH {sql.INTERACTIONS}, {sql.item_cells_sql("holdings")}, {sql.neighbours("1 / (1 + n_a + n_b - 2 * d)", 100)} {_ITEM_LISTS}"""


def item_pearson_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's top neighbours by the Pearson correlation of centred ratings."""
    return item_neighbours(
        load_user_ratings(spark, sf_dir), Comparison("pearson")
    ).drop("shared_users")


ITEM_PEARSON_NEIGHBOURS_SQL = f"""
WITH {sql.RATINGS},
centred AS (SELECT user_id, item_id, pref - avg(abs(pref)) OVER (PARTITION BY item_id) AS pref FROM ratings),
{sql.item_cells_sql("centred QUALIFY max(round(abs(pref), 9)) OVER (PARTITION BY item_id) > 0")},
{sql.neighbours(sql.COSINE, 100)} {_ITEM_LISTS}"""


def item_euclidean_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's nearest neighbours by Euclidean distance between rating vectors."""
    return item_neighbours(
        load_user_ratings(spark, sf_dir), Comparison("euclidean")
    ).drop("shared_users")


ITEM_EUCLIDEAN_NEIGHBOURS_SQL = f"""
WITH {sql.RATINGS}, {sql.item_cells_sql("ratings")},
{sql.neighbours(sql.EUCLIDEAN, 100, "dot <> 0 AND similarity >= 5e-10")}
{_ITEM_LISTS}"""


def similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top neighbours with a Tanimoto similarity of at least 0.3, among users with five or more items."""
    interactions = filter_users_by_min_items(load_user_items(spark, sf_dir), 5)
    return user_neighbours(interactions, Comparison("tanimoto", threshold=0.3)).drop(
        "shared_items"
    )


SIMILAR_USERS_SQL = f"""
WITH {sql.INTERACTIONS},
cells AS (
    SELECT user_id AS row_id, item_id AS col_id, pref AS weight FROM holdings
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
{sql.neighbours(sql.TANIMOTO, 100, "10 * d >= 3 * (n_a + n_b - d)")}
SELECT row_id AS user_id, neighbour_id, rank, similarity FROM neighbours"""


def part_similarity_from_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cosine similarity between parts from the warehouse order tables, using quantity as the preference."""
    preferences = orders_to_preferences(
        load_table(spark, sf_dir, "orders"), load_table(spark, sf_dir, "lineitem")
    )
    return item_pairs(item_neighbours(ratings(preferences), Comparison("cosine"))).drop(
        "shared_users"
    )


PART_SIMILARITY_FROM_ORDERS_SQL = f"""
WITH ratings AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id, max(l_quantity) AS pref
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE {sql.HAS_IDS} AND isfinite(l_quantity) GROUP BY ALL HAVING max(l_quantity) <> 0),
{sql.item_cells_sql("ratings")}, {sql.neighbours(sql.COSINE, 100)}, {sql.NEIGHBOUR_PAIRS}
SELECT item_a, item_b, similarity FROM picked"""
