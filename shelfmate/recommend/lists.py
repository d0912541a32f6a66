"""Per-item recommendation lists that combine multiple signals."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.mining.follow_ups import top_follow_ups
from shelfmate.mining.pairs import item_frequencies, pair_supports, with_item_stats
from shelfmate.operators.baskets import flag_items
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import score_desc_order, top_k
from shelfmate.operators.sessions import events_to_spans, bucket_spans_by_slot
from shelfmate.similarity.search import symmetrize_pairs
from shelfmate.sources.scratch import Table, store


def partners_with_fallback(
    items: Table, exceptions: DataFrame | None, k: int = 10, min_support: int = 2
) -> DataFrame:
    """Return (l_item, rank, r_item, source): co-purchased items ranked by support, backfilled to ``k`` with bestsellers.

    Exception items are only recommended for other exception items.
    """
    items = store(items)
    catalogue = store(flag_items(item_frequencies(items), exceptions, "exception"))
    pairs = symmetrize_pairs(
        pair_supports(items, min_support).toDF("l_item", "r_item", "support"),
        "l_item",
        "r_item",
    )
    eligible_pairs = with_item_stats(pairs, catalogue).where(
        "l_exception OR NOT r_exception"
    )

    # Rank bestsellers once for exception items and once for the rest. k + 1 entries fill any list, so at most 2k + 2 rows.
    eligible_items = catalogue.frame.selectExpr(
        "item AS r_item",
        "freq",
        "explode(if(exception, array(true), array(true, false))) AS exception",
    )
    top_items = top_k(eligible_items, "exception", [F.desc("freq"), "r_item"], k + 1)
    bestsellers = catalogue.frame.selectExpr("item AS l_item", "exception").join(
        F.broadcast(top_items), "exception"
    )

    candidates = (
        eligible_pairs.select("l_item", "r_item", "support")
        .unionByName(
            bestsellers.where("l_item != r_item").select("l_item", "r_item", "freq"),
            allowMissingColumns=True,
        )
        .groupBy("l_item", "r_item")
        .agg(
            F.expr("max(support) AS support"),
            F.expr("if(max(support) IS NULL, max(freq), NULL) AS freq"),
        )
    )
    return top_k(
        candidates, "l_item", [F.desc("support"), F.desc("freq"), "r_item"], k
    ).selectExpr(
        "l_item",
        "rank",
        "r_item",
        "if(support IS NULL, 'bestseller', 'rule') AS source",
    )


def fuse_lists(
    rankings: Mapping[str, DataFrame], k: int = 10, damping: int = 60
) -> DataFrame:
    """Merge ranked lists (l_item, r_item, rank) with reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).

    The result has the fused ``score`` and one rank column per list, named after its key in ``rankings``.
    """
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            ranked.selectExpr("l_item", "r_item", f"rank AS {name}")
            for name, ranked in rankings.items()
        ),
    )
    score_sql = " + ".join(
        f"coalesce(1 / ({damping} + {name}), 0D)" for name in rankings
    )
    fused = entries.groupBy("l_item", "r_item").agg(
        *(F.min(name).alias(name) for name in rankings)
    )
    return top_k(
        fused.withColumn("score", F.expr(score_sql)),
        "l_item",
        score_desc_order("score", "r_item"),
        k,
    ).drop("rank")


def bought_after_viewing(
    views: DataFrame, purchases: DataFrame, within: timedelta, k: int = 10
) -> DataFrame:
    """Return, for each viewed item, the top ``k`` items by number of viewers who bought them at most ``within`` later.

    ``views`` has user_id, item_id and event_time; ``purchases`` has user_id, item and event_time.
    """
    view_spans = store(
        bucket_spans_by_slot(events_to_spans(views).dropna(), within)
    ).frame
    purchase_spans = bucket_spans_by_slot(
        events_to_spans(purchases, "item").dropna(), within
    )
    viewer_counts = view_spans.groupBy("item").agg(
        F.expr("count(DISTINCT user_id) AS viewers")
    )
    return lookup(
        top_follow_ups(view_spans, purchase_spans, within, k), viewer_counts, "item"
    ).selectExpr(
        "item AS viewed_item",
        "next_item AS bought_item",
        "rank",
        "n_users",
        "n_users / viewers AS share",
    )
