"""Queries that validate, prepare and profile the preference data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators import diagnostics
from shelfmate.operators.preferences import (
    PreparationSettings,
    with_item_index,
    ratings,
    sample_vectors,
    user_vectors,
)
from shelfmate.operators.ranking import top_k_with_cutoff
from shelfmate.plans.crawlers import run_quarantine
from shelfmate.plans.item_similarity import TRAINING_DAYS
from shelfmate.plans.preference_matrix import (
    read_rating_matrix,
    run_preparation,
    validate_lines,
)
from shelfmate.queries import definitions as sql
from shelfmate.queries.inputs import (
    EXPORT_FORMAT,
    LATEST_DAY,
    export_text,
    load_user_items,
    load_user_ratings,
)
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.tables import load_table

logger = logging.getLogger(__name__)


def validate_preference_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each preference line's validation status, writing valid rows to a typed table and quarantining the rest."""
    validated = validate_lines(
        load_table(spark, sf_dir, "pref_lines"), new_scratch_path(spark, "validation")
    )
    return validated.select("line_id", "status", "user_id", "item_id", "pref")


VALIDATE_PREFERENCE_LINES_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT line_id,
       CASE WHEN n_fields < 2 THEN 'too_few_fields' WHEN p.user_id IS NULL THEN 'bad_user'
            WHEN p.item_id IS NULL THEN 'bad_item' WHEN p.pref IS NULL THEN 'bad_value' ELSE 'ok' END AS status,
       if(status = 'ok', user_id, NULL) AS user_id, if(status = 'ok', item_id, NULL) AS item_id,
       if(status = 'ok', pref, NULL) AS pref
FROM parsed p"""


def prepare_preference_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the item-by-user rating matrix from all preference text and write it with the item index and user vectors."""
    workspace = new_scratch_path(spark, "preference-matrix")
    input_path = export_text(spark, sf_dir, "pref_lines", workspace)
    run_preparation(spark, input_path, f"{workspace}/output", text=EXPORT_FORMAT)
    return read_rating_matrix(spark, f"{workspace}/output")


PREPARE_PREFERENCE_MATRIX_SQL = f"""
WITH {sql.TEXT_RATINGS}
SELECT item_id, user_id, pref, {sql.ITEM_INDEX} AS item_index,
       (SELECT count(DISTINCT user_id) FROM ratings) AS num_users
FROM ratings"""


def boolean_preference_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the boolean interaction matrix for users with at least two items, ignoring rating values."""
    workspace = new_scratch_path(spark, "boolean-matrix")
    input_path = export_text(spark, sf_dir, "pref_lines", workspace)
    run_preparation(
        spark,
        input_path,
        f"{workspace}/output",
        PreparationSettings(min_items=2, boolean=True),
        EXPORT_FORMAT,
    )
    return read_rating_matrix(spark, f"{workspace}/output").drop("pref")


BOOLEAN_PREFERENCE_MATRIX_SQL = f"""
WITH {sql.PARSED_LINES}, held AS (SELECT DISTINCT user_id, item_id, 1 AS pref FROM parsed WHERE {sql.HAS_IDS}),
{sql.item_cells_sql("(FROM held QUALIFY count(*) OVER (PARTITION BY user_id) >= 2)")}
SELECT row_id AS item_id, col_id AS user_id, {sql.ITEM_INDEX} AS item_index,
       (SELECT count(DISTINCT col_id) FROM cells) AS num_users
FROM cells"""


def training_window_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each day of the nightly training window for missing data, low volume and rejected lines."""
    return diagnostics.audit_window(
        load_table(spark, sf_dir, "pref_lines"), LATEST_DAY, TRAINING_DAYS
    )


TRAINING_WINDOW_AUDIT_SQL = f"""
WITH {sql.PARSED_LINES},
days AS (SELECT DATE '2024-07-28' - CAST(range AS INTEGER) AS dt FROM range(180)),
lines AS (
    SELECT *, {sql.HAS_IDS} AS accepted, row_number() OVER (PARTITION BY user_id, item_id ORDER BY dt) = 1 AS is_new
    FROM parsed WHERE {sql.IN_WINDOW})
SELECT dt, count(line_id) > 0 AS present, count(line_id) AS n_lines, count(*) FILTER (NOT accepted) AS n_rejected,
       count(DISTINCT user_id) FILTER (accepted) AS n_users, count(*) FILTER (accepted AND is_new) AS n_new_pairs
FROM days LEFT JOIN lines USING (dt) GROUP BY dt"""


def item_index_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's 31-bit index and report collisions, which would merge items in a system keyed by it."""
    return with_item_index(load_table(spark, sf_dir, "preferences"))


ITEM_INDEX_COLLISIONS_SQL = f"""
SELECT *, min(item_id) OVER (PARTITION BY item_index) AS kept_id, count(*) OVER (PARTITION BY item_index) AS n_ids
FROM (SELECT DISTINCT item_id, {sql.ITEM_INDEX} AS item_index FROM preferences WHERE item_id IS NOT NULL)"""


def shifted_user_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build vectors for users with at least five items, shifting ratings so that a neutral 3 becomes 0."""
    return user_vectors(
        ratings(load_table(spark, sf_dir, "preferences"), shift=-3), min_items=5
    )


SHIFTED_USER_VECTORS_SQL = f"""
WITH {sql.FINITE_PREFS},
shifted AS (SELECT user_id, item_id, max(pref - 3) AS pref FROM finite GROUP BY ALL)
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(pref ORDER BY item_id) AS prefs,
       count(*) AS n_items, count(*) OVER () AS num_users
FROM shifted WHERE pref <> 0 GROUP BY user_id HAVING count(*) >= 5"""


def sample_user_preferences(
    spark: SparkSession, sf_dir: str, limit: int = 1000, seed: int = 0
) -> DataFrame:
    """Downsample to at most ``limit`` items per user and report the retained and dropped counts."""
    sample = sample_vectors(load_user_items(spark, sf_dir), "user_id", limit, seed)
    logger.info("preferences used: %d, neglected: %d", sample.used, sample.neglected)
    return sample.vectors


def sample_item_preferences(
    spark: SparkSession, sf_dir: str, limit: int = 100, seed: int = 0
) -> DataFrame:
    """Downsample to at most ``limit`` user ratings per item and report the retained and dropped counts."""
    return sample_vectors(
        load_user_ratings(spark, sf_dir), "item_id", limit, seed
    ).vectors


def top_items_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's ten highest-rated items, with the lowest of those ratings as the cutoff."""
    top_items = top_k_with_cutoff(
        load_user_ratings(spark, sf_dir),
        "user_id",
        [F.desc("pref"), "item_id"],
        10,
        "pref",
    )
    return top_items.select("user_id", "item_id", "rank", "pref", "cutoff")


TOP_ITEMS_PER_USER_SQL = f"""
WITH {sql.RATINGS}, {sql.top_k_sql("best", "ratings", "user_id", "pref DESC, item_id", 10)}
SELECT user_id, item_id, rank, pref, min(pref) OVER (PARTITION BY user_id) AS cutoff FROM best"""


def threshold_pruning_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many co-occurrences each Tanimoto threshold would prune."""
    return diagnostics.pruning_report(
        load_user_items(spark, sf_dir), (10, 25, 50, 75, 90)
    )


THRESHOLD_PRUNING_REPORT_SQL = f"""
WITH {sql.INTERACTIONS}, {sql.item_cells_sql("holdings")}, {sql.scored_pairs_sql("d", "a.row_id <= b.row_id")}
SELECT threshold_pct, (SELECT count(*) FROM norms) AS n_rows,
       coalesce(sum(d) FILTER (100 * least(n_a, n_b) >= threshold_pct * greatest(n_a, n_b)), 0)::BIGINT
           AS cooccurrences,
       coalesce(sum(d) FILTER (100 * least(n_a, n_b) < threshold_pct * greatest(n_a, n_b)), 0)::BIGINT AS pruned
FROM (SELECT unnest([10, 25, 50, 75, 90]) AS threshold_pct) LEFT JOIN scored ON true GROUP BY threshold_pct"""


def preference_cap_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the dropped preferences and remaining co-occurrences for each per-user item cap."""
    return diagnostics.estimate_cap_impact(
        load_user_items(spark, sf_dir), (10, 100, 1000, 10_000)
    )


PREFERENCE_CAP_COST_SQL = f"""
WITH {sql.INTERACTIONS},
users AS (SELECT user_id, count(*) AS n FROM holdings GROUP BY ALL),
holders AS (SELECT item_id, min(n) AS n FROM holdings JOIN users USING (user_id) GROUP BY ALL)
SELECT cap, (SELECT count(*) FROM users WHERE n > cap) AS users_capped,
       (SELECT coalesce(sum(least(n, cap)), 0) FROM users)::BIGINT AS used,
       (SELECT coalesce(sum(n - least(n, cap)), 0) FROM users)::BIGINT AS neglected,
       (SELECT coalesce(sum(least(n, cap) * (least(n, cap) + 1) // 2), 0) FROM users)::BIGINT AS cooccurrences,
       (SELECT count(*) FROM holders WHERE n > cap) AS items_at_risk
FROM (SELECT unnest([10, 100, 1000, 10000]) AS cap)"""


def quarantine_crawlers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's peak 15-minute activity window and quarantine crawlers.

    Users with more than 25 distinct items in a window are flagged and excluded from the cleaned log.
    """
    return run_quarantine(
        load_table(spark, sf_dir, "preferences"),
        f"{new_scratch_path(spark, 'crawlers')}/log",
    ).users


QUARANTINE_CRAWLERS_SQL = f"""
WITH {sql.EVENTS},
spans AS (
    SELECT user_id, s.event_time AS peak_start, count(DISTINCT v.item_id) AS items
    FROM views s JOIN views v USING (user_id)
    WHERE epoch_us(v.event_time) - epoch_us(s.event_time) BETWEEN 0 AND 900e6 GROUP BY ALL),
{sql.top_k_sql("peaks", "spans", "user_id", "items DESC, peak_start", 1)},
sizes AS (SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items FROM preferences GROUP BY ALL)
SELECT user_id, n_rows, n_items, coalesce(items, 0) AS peak_items, peak_start, peak_items > 25 AS is_crawler
FROM sizes LEFT JOIN peaks USING (user_id) WHERE user_id IS NOT NULL"""
