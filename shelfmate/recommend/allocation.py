"""Greedy allocation of recommendations by descending score, subject to per-user and per-item quotas.

The result matches a sequential pass over the sorted candidates, but is computed in parallel rounds. A user or item with
a remaining quota (``room``) of r proposes its top r pending candidates, which only the other side can reject. Each round

- assigns the candidates proposed by both sides, and
- for any user or item that receives r proposals, drops the candidates ranked below them.

A chain of dependent candidates would need one round per candidate. When a round resolves fewer candidates than a single
task could process sequentially, the next round therefore processes a batch of that many top candidates in one task.

Each user has roughly one neighbour list of candidates per item in their history, far too many to materialize.
:func:`plan_mailing` therefore recomputes the proposals in each early round, and materializes candidates once few remain.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate import limits
from shelfmate.functions.scores import DECIMALS, quantize_score
from shelfmate.kernels.quotas import assign_in_order
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import global_rank, top_k
from shelfmate.recommend.neighbourhood import recommend_items
from shelfmate.recommend.votes import Votes
from shelfmate.sources.scratch import MaterializedFrame, Table, store

logger = logging.getLogger(__name__)

_ALLOCATION_ORDER = ["loss", "user_id", "item_id"]
_PAIR_KEYS = ["user_id", "item_id"]

# Processing one candidate sequentially costs about as much as this many rows in a regular task.
_ROWS_PER_TURN = 10

# Once a round contributes less than this fraction of all assignments, count pending candidates and materialize them if few remain.
_SLOW_ROUND_THRESHOLD = 0.25
_STORED_PER_INTERACTION = 2


def plan_mailing(
    interactions: Table, neighbours: DataFrame, per_user: int = 3, per_item: int = 20
) -> DataFrame:
    """Apply :func:`allocate` to all new items recommended by :func:`recommend_items`."""
    limits.require_positive(per_user=per_user, per_item=per_item)
    quotas, history, assigned = (
        {"user": per_user, "item": per_item},
        store(interactions),
        None,
    )
    max_candidates = _STORED_PER_INTERACTION * history.rows
    is_large = history.rows >= limits.get_min_block_cells(history.spark)
    score_floors, is_slow = [], False
    neighbour_lists = neighbours.selectExpr(
        "item_id AS item", "neighbour_id AS candidate", "similarity AS weight"
    )
    while is_large:
        votes = Votes(
            history.project("user_id", "item_id AS item"), neighbour_lists, "user_id"
        )
        neighbour_lists = votes.entries.frame.where(
            "weight IS NOT NULL OR NOT item <=> candidate"
        )
        if (
            is_slow
            and (remaining := votes.best(None, floors=score_floors)) is not None
            and remaining.count() <= max_candidates
        ):
            return allocate(
                _exclude_assigned(remaining, assigned), per_user, per_item, assigned
            )
        # In a join, each item in the history also matches its own entry.
        is_expensive = votes.count + history.rows > max_candidates / 2
        accepted, score_floors = (
            _allocate_from_votes(votes, quotas, assigned, score_floors)
            if is_expensive
            else (None, [])
        )
        if accepted is None or not accepted.rows:
            break
        assigned = store(assigned.frame.union(accepted.frame)) if assigned else accepted
        is_slow = accepted.rows < _SLOW_ROUND_THRESHOLD * assigned.rows
        full_users, full_items = (
            _count_assignments(assigned, side).where(f"count = {quota}").drop("count")
            for side, quota in quotas.items()
        )
        history = store(lookup(history, full_users, "user_id", "anti", even_keys=True))
        neighbour_lists = lookup(
            neighbour_lists,
            full_items.toDF("candidate"),
            "candidate",
            "anti",
            even_keys=True,
        )
    available_neighbours = neighbour_lists.selectExpr(
        "item AS item_id", "candidate AS neighbour_id", "weight AS similarity"
    )
    return allocate(
        _exclude_assigned(
            recommend_items(history, available_neighbours, k=None), assigned
        ),
        per_user,
        per_item,
        assigned,
    )


def _exclude_assigned(
    recommendations: DataFrame, assigned: MaterializedFrame | None
) -> DataFrame:
    candidates = recommendations.withColumnRenamed("item", "item_id")
    return (
        lookup(
            candidates,
            assigned.project(*_PAIR_KEYS),
            _PAIR_KEYS,
            "anti",
            even_keys=True,
        )
        if assigned
        else candidates
    )


def _count_assignments(assigned: MaterializedFrame, side: str) -> DataFrame:
    return assigned.frame.groupBy(f"{side}_id").count()


def _with_loss(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *_PAIR_KEYS, "score", (-quantize_score("score") + 0.0).alias("loss")
    )


def _allocate_from_votes(
    votes: Votes,
    quotas: dict[str, int],
    assigned: MaterializedFrame | None,
    score_floors: list[MaterializedFrame],
) -> tuple[MaterializedFrame | None, list[MaterializedFrame]]:
    """Return one round's assignments and the minimum viable scores per user and item. ``None`` means fall back to a join."""
    assigned_counts = (
        {side: store(_count_assignments(assigned, side)) for side in quotas}
        if assigned
        else {}
    )

    def top_within_quota(df: DataFrame, side: str) -> DataFrame:
        """Return the top rows within the quota of ``side``, with ranks offset by its existing assignments."""
        ranked = top_k(_with_loss(df), f"{side}_id", _ALLOCATION_ORDER, quotas[side])
        if assigned_counts:
            ranked = lookup(
                ranked, assigned_counts[side], f"{side}_id", "left", even_keys=True
            )
            ranked = ranked.withColumn("rank", F.expr("rank + coalesce(count, 0)"))
        return ranked.where(f"rank <= {quotas[side]}")

    # Fetching a full quota of top candidates covers the remaining capacity, even if it includes already assigned pairs.
    proposals = {}
    for side, quota in quotas.items():
        if (
            candidates := votes.best(
                quota, per_item=side == "item", floors=score_floors
            )
        ) is None:
            return None, []
        proposals[side] = store(
            top_within_quota(_exclude_assigned(candidates, assigned), side).select(
                *_PAIR_KEYS, "score"
            )
        ).frame
    # Subtract a margin so the floor is below every score that rounds to the same value.
    floor_sql = f"score - {2 * 10.0**-DECIMALS}D * (1 + abs(score)) AS floor"
    score_floors = []
    for side, other_side in (("user", "item"), ("item", "user")):
        cutoffs = top_within_quota(proposals[other_side], side).where(
            f"rank = {quotas[side]}"
        )
        score_floors.append(
            store(
                cutoffs.selectExpr(f"{side}_id AS row_id", floor_sql), as_parquet=True
            )
        )
    return (
        store(
            proposals["user"].join(proposals["item"].hint("merge"), _PAIR_KEYS, "semi"),
            as_parquet=True,
        ),
        score_floors,
    )


def allocate(
    candidates: DataFrame,
    per_user: int = 3,
    per_item: int = 20,
    preassigned: MaterializedFrame | None = None,
) -> DataFrame:
    """Greedily assign distinct candidates (user_id, item_id, score) and return (user_id, item_id, slot, score).

    Candidates are ordered by descending rounded score, then by user and item. A candidate is assigned if its user has
    fewer than ``per_user`` and its item fewer than ``per_item`` earlier assignments. ``slot`` numbers each user's
    assignments in that order. ``preassigned`` holds additional candidates that are already assigned.
    """
    limits.require_positive(per_user=per_user, per_item=per_item)
    quotas = {"user": per_user, "item": per_item}
    batch_size = limits.get_rows_per_task(candidates.sparkSession) // _ROWS_PER_TURN
    quota_columns = {f"{side}_room": F.lit(quota) for side, quota in quotas.items()}
    unassigned = _with_loss(candidates).withColumns(quota_columns)
    pending = store(
        (
            _filter_by_remaining_quota(unassigned, preassigned)
            if preassigned
            else unassigned
        ),
        as_parquet=True,
    )
    assigned_dfs = [
        (
            _with_loss(preassigned.frame).withColumns(quota_columns)
            if preassigned
            else pending.frame.limit(0)
        )
    ]
    is_stalled = False
    while num_pending := pending.rows:
        accepted, remaining = (
            _run_sequential_round(pending, batch_size)
            if is_stalled
            else _run_parallel_round(pending, quotas)
        )
        assigned_dfs.append(accepted.frame)
        pending = store(
            _filter_by_remaining_quota(remaining, accepted), as_parquet=True
        )
        logger.info(
            "assigned %d of %d candidates; %d are still open",
            accepted.rows,
            num_pending,
            pending.rows,
        )
        is_stalled = not is_stalled and num_pending - pending.rows < batch_size
    return top_k(
        reduce(DataFrame.union, assigned_dfs),
        "user_id",
        _ALLOCATION_ORDER,
        per_user,
        "slot",
    ).select(*_PAIR_KEYS, "slot", "score")


def _run_parallel_round(
    pending: MaterializedFrame, quotas: dict[str, int]
) -> tuple[MaterializedFrame, DataFrame]:
    """Return the candidates proposed by both sides, and the remaining candidates that may still fit both quotas."""

    def top_within_quota(df: DataFrame, side: str) -> DataFrame:
        return top_k(df, f"{side}_id", _ALLOCATION_ORDER, quotas[side]).where(
            f"rank <= {side}_room"
        )

    proposals = {
        side: store(top_within_quota(pending.frame, side).drop("rank")).frame
        for side in quotas
    }
    accepted = store(proposals["user"].join(proposals["item"], _PAIR_KEYS, "semi"))
    remaining = lookup(
        pending, accepted.project(*_PAIR_KEYS), _PAIR_KEYS, "anti", even_keys=True
    )
    for side, other_side in (("user", "item"), ("item", "user")):
        cutoffs = top_within_quota(proposals[other_side], side).where(
            f"rank = {side}_room"
        )
        with_cutoff = lookup(
            remaining,
            cutoffs.select(f"{side}_id", F.struct(*_ALLOCATION_ORDER).alias("bar")),
            f"{side}_id",
            "left",
        )
        remaining = with_cutoff.where(
            F.isnull("bar") | (F.struct(*_ALLOCATION_ORDER) <= F.col("bar"))
        ).select(*pending.frame.columns)
    return accepted, remaining


def _run_sequential_round(
    pending: MaterializedFrame, batch_size: int
) -> tuple[MaterializedFrame, DataFrame]:
    """Process the top ``batch_size`` candidates in one task; return the assignments and the unprocessed candidates."""
    ranked = store(global_rank(pending.frame, _ALLOCATION_ORDER)).frame
    batch = (
        ranked.where(f"rank <= {batch_size}")
        .repartition(1)
        .sortWithinPartitions("rank")
        .drop("rank")
    )
    return store(batch.mapInArrow(assign_in_order, batch.schema)), ranked.where(
        f"rank > {batch_size}"
    ).drop("rank")


def _filter_by_remaining_quota(
    candidates: DataFrame, assigned: MaterializedFrame
) -> DataFrame:
    for side in ("user", "item"):
        with_counts = lookup(
            candidates, _count_assignments(assigned, side), f"{side}_id", "left"
        )
        remaining_quota = F.expr(f"int({side}_room - coalesce(count, 0))")
        candidates = (
            with_counts.withColumn(f"{side}_room", remaining_quota)
            .where(f"{side}_room > 0")
            .select(*candidates.columns)
        )
    return candidates
