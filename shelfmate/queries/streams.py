"""Queries that replay historical data through the streaming jobs in batches, with restarts between batches."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shelfmate.functions.text import parse_day
from shelfmate.mining.pairs import top_partners_with_confidence
from shelfmate.operators.baskets import explode_distinct_items
from shelfmate.plans.item_similarity import TRAINING_DAYS
from shelfmate.queries import definitions as sql
from shelfmate.queries.inputs import BEFORE_HOLDOUT, LATEST_DAY
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.tables import load_table
from shelfmate.streaming.baskets import (
    BasketSuggestions,
    DailyItemFrequency,
    PairRules,
    PurchaseAttribution,
)
from shelfmate.streaming.browsing import CovisitedPairs, SessionBaskets
from shelfmate.streaming.command import run_command
from shelfmate.streaming.preferences import PreferenceIngest, RecentUserItems, TopItems
from shelfmate.streaming.replay import (
    FileStreamSource,
    assign_batch_number,
    replay_as_stream,
)
from shelfmate.streaming.suggestions import RuleModelRegistry, VersionedSuggestions


def stream_preference_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest streaming preference text exactly once into a typed table partitioned by day."""
    lines = load_table(spark, sf_dir, "pref_lines")
    return replay_as_stream(
        PreferenceIngest(spark, new_scratch_path(spark, "ingest")),
        [lines],
        day=parse_day(lines["folder"]),
    )


STREAM_PREFERENCE_INGEST_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT line_id, dt, user_id, item_id, pref FROM parsed WHERE {sql.HAS_IDS} AND pref IS NOT NULL AND dt IS NOT NULL"""


def stream_daily_item_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count units and baskets per item and day from a stream with duplicate and late-arriving baskets."""
    job = DailyItemFrequency(spark, new_scratch_path(spark, "daily-frequency"))
    return replay_as_stream(job, [load_table(spark, sf_dir, "baskets")])


STREAM_DAILY_ITEM_FREQUENCY_SQL = f"""
SELECT {sql.UTC_EVENT_DATE} AS event_day, item, count(*) AS freq, count(DISTINCT basket_id) AS n_baskets
FROM (SELECT *, unnest(item_list) AS item FROM (SELECT DISTINCT * FROM baskets WHERE {sql.ARRIVED_ON_TIME}))
WHERE item <> '' GROUP BY ALL"""


def stream_pair_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the support, confidence and loyalty of item pairs as baskets arrive."""
    return replay_as_stream(
        PairRules(spark, new_scratch_path(spark, "pair-rules")),
        [load_table(spark, sf_dir, "baskets")],
    )


STREAM_PAIR_RULES_SQL = f"""
WITH {sql.BASKET_ITEMS}, {sql.supports()}
SELECT l_item, r_item, support, support / l_freq AS confidence, support / (l_freq + r_freq - support) AS loyalty
FROM supports WHERE support >= 2"""


def stream_recent_user_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each user's 20 most recent items for real-time recommendations."""
    job = RecentUserItems(spark, new_scratch_path(spark, "recent-items"))
    return replay_as_stream(job, [load_table(spark, sf_dir, "preferences")])


STREAM_RECENT_USER_ITEMS_SQL = f"""
WITH {sql.EVENTS}, seen AS (SELECT user_id, item_id, max(event_time) AS last_seen FROM views GROUP BY ALL),
{sql.top_k_sql("recent", "seen", "user_id", "last_seen DESC, item_id", 20)}
SELECT user_id, item_id, rank, last_seen FROM recent"""


def stream_session_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the preference stream and return all browsing sessions, including open ones."""
    return replay_as_stream(
        SessionBaskets(spark, new_scratch_path(spark, "sessions")),
        [load_table(spark, sf_dir, "preferences")],
    )


STREAM_SESSION_BASKETS_SQL = f"""
WITH {sql.EVENTS}, {sql.sessions_sql(f"views WHERE {sql.ARRIVED_ON_TIME}")}
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       list_sort(list(DISTINCT item_id)) AS item_ids
FROM sessions GROUP BY user_id, session"""


def stream_covisited_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running count of the distinct users who view both items of a pair within ten minutes."""
    return replay_as_stream(
        CovisitedPairs(spark, new_scratch_path(spark, "covisits")),
        [load_table(spark, sf_dir, "preferences")],
    )


STREAM_COVISITED_PAIRS_SQL = f"""
WITH {sql.EVENTS}, timely AS (SELECT * FROM views WHERE {sql.ARRIVED_ON_TIME})
SELECT a.item_id AS item_a, b.item_id AS item_b, count(DISTINCT user_id) AS n_users
FROM timely a JOIN timely b USING (user_id)
WHERE a.item_id < b.item_id AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 600e6 GROUP BY ALL"""


def stream_basket_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the top add-on for each incoming basket, using rules trained on baskets from before the holdout day."""
    baskets = load_table(spark, sf_dir, "baskets")
    job = BasketSuggestions(spark, new_scratch_path(spark, "suggestions"))
    job.store_model(
        top_partners_with_confidence(
            explode_distinct_items(baskets.where(BEFORE_HOLDOUT))
        )
    )
    return replay_as_stream(job, [baskets.where(f"NOT {BEFORE_HOLDOUT}")])


_BEST_ADD_ON = f"""applicable AS (
    SELECT basket_id, r_item AS suggestion, l_item AS because_of, support / l_freq AS confidence
    FROM items i JOIN partners ON item = l_item
    WHERE NOT EXISTS (SELECT 1 FROM items held WHERE held.basket_id = i.basket_id AND held.item = r_item)),
{sql.top_k_sql("best", "applicable", "basket_id", "confidence DESC, suggestion, because_of", 1)}"""

STREAM_BASKET_SUGGESTIONS_SQL = f"""
WITH {sql.BASKET_ITEMS}, {sql.top_partners_sql(50, 2, f"items WHERE {BEFORE_HOLDOUT}")}, {_BEST_ADD_ON}
SELECT DISTINCT basket_id, suggestion, because_of, confidence
FROM baskets LEFT JOIN best USING (basket_id) WHERE NOT {BEFORE_HOLDOUT}"""

_MODEL_DAYS = [LATEST_DAY - timedelta(days=days_ago) for days_ago in (28, 14, 0)]


def stream_rule_model_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the top add-on for each incoming basket, retraining the rules every two weeks while the stream runs."""
    baskets = load_table(spark, sf_dir, "baskets")
    job = VersionedSuggestions(
        spark,
        new_scratch_path(spark, "model-refresh"),
        trigger={"processingTime": "0.2 seconds"},
    )
    incoming_baskets = baskets.where(baskets["dt"] > _MODEL_DAYS[0])
    source = FileStreamSource(
        incoming_baskets,
        f"{job.path}/input",
        assign_batch_number(baskets["dt"], _MODEL_DAYS[1:]),
    )
    job.models.retrain(baskets, _MODEL_DAYS[0], TRAINING_DAYS)
    for batches_in_run in ([0, 1], [2]):
        with job.running(source.stream) as (query,):
            for batch_number in batches_in_run:
                if batch_number:
                    job.models.retrain(
                        baskets, _MODEL_DAYS[batch_number], TRAINING_DAYS
                    )
                source.deliver(batch_number)
                # Wait twice: the first call can return after a file listing that began before the batch was delivered.
                query.processAllAvailable()
                query.processAllAvailable()
    return job.result()


STREAM_RULE_MODEL_REFRESH_SQL = " UNION ALL ".join(
    f"""(
WITH {sql.BASKET_ITEMS}, {sql.top_partners_sql(50, 2, f"items WHERE DATE '{day}' - dt BETWEEN 0 AND 179")}, {_BEST_ADD_ON}
SELECT DISTINCT basket_id, DATE '{day}' AS model_version, suggestion, because_of, confidence
FROM baskets LEFT JOIN best USING (basket_id) WHERE dt > DATE '{day}' AND dt <= DATE '{next_day}')"""
    for day, next_day in pairwise([*_MODEL_DAYS, date.max])
)


def stream_suggestion_uptake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the suggested add-ons purchased within a week, per day and model version.

    The streaming job is run through its command-line entry point.
    """
    baskets = load_table(spark, sf_dir, "baskets")
    workspace = new_scratch_path(spark, "uptake")
    incoming_baskets = baskets.where(baskets["dt"] > _MODEL_DAYS[0])
    models_path = f"{workspace}/models"
    source = FileStreamSource(
        incoming_baskets,
        f"{workspace}/input",
        assign_batch_number(baskets["dt"], _MODEL_DAYS[1:]),
    )
    command = [
        "suggestion-uptake",
        "--input",
        source.delivered,
        "--model",
        models_path,
        "--output",
        f"{workspace}/output",
    ]
    for batch_number, day in enumerate(_MODEL_DAYS):
        RuleModelRegistry(spark, models_path).retrain(baskets, day, TRAINING_DAYS)
        source.deliver(batch_number)
        job = run_command(spark, command)
    return job.result()


STREAM_SUGGESTION_UPTAKE_SQL = f"""
WITH answers AS ({STREAM_RULE_MODEL_REFRESH_SQL}),
streamed AS (
    SELECT DISTINCT * FROM baskets JOIN answers USING (basket_id) WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
taken AS (
    SELECT DISTINCT s.basket_id, true AS is_taken FROM streamed s JOIN streamed later USING (user_id)
    WHERE list_contains(later.item_list, s.suggestion)
      AND epoch_us(later.event_time) - epoch_us(s.event_time) BETWEEN 1 AND 168 * 3600e6)
SELECT dt, model_version, count(*) AS n_baskets, count(suggestion) AS n_suggested, count(is_taken) AS n_taken
FROM streamed LEFT JOIN taken USING (basket_id) GROUP BY ALL"""


def stream_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the top ten items by distinct users in each seven-day sliding window, for fallback recommendations."""
    return replay_as_stream(
        TopItems(spark, new_scratch_path(spark, "top-items")),
        [load_table(spark, sf_dir, "preferences")],
    )


STREAM_TOP_ITEMS_SQL = f"""
WITH {sql.EVENTS},
audiences AS (
    SELECT {sql.UTC_EVENT_DATE} - range::INTEGER AS window_start, item_id, count(DISTINCT user_id) AS n_users
    FROM views, range(7) GROUP BY ALL),
{sql.top_k_sql("charts", "audiences", "window_start", "n_users DESC, item_id", 10)}
SELECT window_start, item_id, rank, n_users FROM charts"""


def stream_purchase_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each purchased item to the buyer's last view of it in the preceding seven days."""
    tables = [load_table(spark, sf_dir, name) for name in ("preferences", "baskets")]
    return replay_as_stream(
        PurchaseAttribution(spark, new_scratch_path(spark, "attribution")), tables
    )


STREAM_PURCHASE_ATTRIBUTION_SQL = f"""
WITH {sql.EVENTS}, {sql.BASKET_ITEMS}
SELECT basket_id, item, user_id, max(v.event_time) AS last_seen
FROM (SELECT * FROM items WHERE {sql.ARRIVED_ON_TIME}) b JOIN (SELECT * FROM views WHERE {sql.ARRIVED_ON_TIME}) v USING (user_id)
WHERE item = item_id::VARCHAR AND epoch_us(b.event_time) - epoch_us(v.event_time) BETWEEN 0 AND 168 * 3600e6
GROUP BY ALL"""
