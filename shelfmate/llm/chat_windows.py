"""Assign the turns of a conversation to training windows, using only Spark SQL.

Prefix sums of the token counts give, for *every* turn, the end of a window starting at that turn. Following these end
positions from the first turn yields the chain of windows. A long conversation is split into segments that hold turn
sizes but no text. Each segment computes the chain's exit point for every possible entry point, and these mappings are
composed by pointer doubling. No task holds a whole long conversation, yet the windows depend only on the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.limits import require_positive
from shelfmate.operators.joins import lookup
from shelfmate.operators.ranking import global_rank
from shelfmate.sources.scratch import MaterializedFrame, store

# Per-turn token overhead for the role and markers.
MARKER_TOKENS = 4

_SEGMENT_KEYS = ["conversation", "segment"]


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window and for the history it repeats as context.

    A window that starts with an assistant turn repeats its prompt whenever both fit, regardless of the history limits.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256

    def __post_init__(self) -> None:
        require_positive(max_tokens=self.max_tokens)
        if self.history_turns < 0:
            raise ValueError("history_turns must be at least 0")

    @property
    def segment_turns(self) -> int:
        """Number of turns per segment, which exceeds the number a window can add or repeat."""
        return max(self.max_tokens // MARKER_TOKENS, self.history_turns) + 2


def choose_windows(entries: DataFrame, budget: WindowBudget) -> Iterator[DataFrame]:
    """Build windows (conv_id, first_turn, n_context, entries) from (conversation, entry) rows.

    Entries must sort in turn order. The windows of single-segment conversations are yielded first and stay
    partitioned by ``conv_id``.
    """
    turn_counts = entries.groupBy("conversation").count()
    long_convs = store(
        turn_counts.where(f"count > {budget.segment_turns}"), longest="max(count)"
    )
    short_entries = lookup(entries, long_convs, "conversation", "anti").select(
        "conversation.conv_id", "entry"
    )
    segments = short_entries.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    segments = segments.selectExpr(
        "*", "0 AS borrowed", "size(entries) AS own_end", "0 AS entered"
    )
    yield _follow_window_chain(_add_window_bounds(segments, budget)).selectExpr(
        "conv_id",
        "bigint(start) AS first_turn",
        "pinned + start - history AS n_context",
        "concat(slice(entries, 1, pinned), slice(entries, history + 1, stop - history)) AS entries",
    )
    if long_convs.rows:
        yield _build_multi_segment_windows(
            lookup(entries, long_convs, "conversation", "semi"),
            long_convs.facts["longest"],
            budget,
        )


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0."""
    zero = F.expr("CAST(array(0) AS array<bigint>)")
    return F.aggregate(
        values, zero, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )


def _add_window_bounds(segments: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``histories`` and ``stops``: the history start and end of a window opening at each of a segment's own turns.

    A segment owns the ``entries`` from ``borrowed`` to ``own_end``; ``before[i]`` is the token count before entry i.
    """
    available_tokens = f"{budget.max_tokens} - before[pinned]"
    is_recent = f"i - h <= {budget.history_turns} AND before[i] - before[h] <= {budget.history_tokens}"
    is_prompt = "h = i - 1 AND is_answer[i] AND NOT is_answer[h]"
    history = f"""greatest(pinned, array_min(filter(
        sequence(least(i, greatest(pinned, i - {max(budget.history_turns, 1)})), i),
        h -> h = i OR ({is_recent} OR {is_prompt}) AND before[i + 1] - before[h] <= {available_tokens})))"""
    # Binary search for the window end. A window includes at least one turn besides the system turn.
    strides = ", ".join(
        str(1 << power) for power in reversed(range(budget.segment_turns.bit_length()))
    )
    stop = f"""aggregate(array({strides}), greatest(borrowed + n, pinned) + 1,
        (stop, stride) -> if(get(before, stop + stride) - before[h] <= {available_tokens}, stop + stride, stop))"""
    helper_columns = {
        "pinned": F.expr("int(entries[0].role = 'system')"),
        "is_answer": F.expr("transform(entries.role, role -> role = 'assistant')"),
        "before": prefix_sums(F.col("entries.tokens")),
    }
    return (
        segments.withColumns(helper_columns)
        .withColumn(
            "histories",
            F.expr(f"transform(sequence(borrowed, own_end - 1), i -> {history})"),
        )
        .withColumn(
            "stops",
            F.expr(f"transform(histories, (h, n) -> least({stop}, size(entries)))"),
        )
    )


def _follow_window_chain(segments: DataFrame) -> DataFrame:
    """Explode each segment into one (history, start, stop) row per window starting in it, from offset ``entered``."""
    starts = """aggregate(
        sequence(borrowed, own_end - 1),
        array(borrowed + entered),
        (starts, i) -> if(i = element_at(starts, -1), array_append(starts, stops[i - borrowed]), starts))"""
    window = "struct(histories[i - borrowed] AS history, i AS start, stops[i - borrowed] AS stop)"
    return segments.selectExpr(
        "*", f"inline(transform(filter({starts}, i -> i < own_end), i -> {window}))"
    )


def _build_multi_segment_windows(
    entries: DataFrame, max_turns: int, budget: WindowBudget
) -> DataFrame:
    """Build the windows of conversations that span multiple segments.

    Each segment also gets copies of the conversation's first turn, the turns just before its own, and the next segment.
    """
    size = budget.segment_turns
    ranked = store(global_rank(entries, ["conversation", "entry"]))
    extents = ranked.frame.groupBy("conversation").agg(
        F.min("rank").alias("first"), F.count("*").alias("turns")
    )
    last_use = f"if(rank = first, turns - 1, least(turns - 1, rank - first + {max(budget.history_turns, 1)}))"
    segments = (
        lookup(
            ranked.project("conversation", "rank", "entry.role", "entry.tokens"),
            extents,
            "conversation",
        )
        .withColumn("home", F.expr(f"(rank - first) DIV {size}"))
        .withColumn(
            "segment",
            F.expr(f"explode(sequence(greatest(home - 1, 0), {last_use} DIV {size}))"),
        )
        .groupBy(*_SEGMENT_KEYS, "first")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, role, tokens))) AS entries"),
            F.expr("int(count_if(home < segment)) AS borrowed"),
            F.expr("int(count_if(home <= segment)) AS own_end"),
        )
    )
    bounds = store(
        _add_window_bounds(segments, budget).drop("entries", "is_answer", "before")
    )
    with_entry_points = lookup(
        bounds,
        _find_segment_entry_points(bounds, max_turns // size),
        _SEGMENT_KEYS,
        "left",
        even_keys=True,
    )
    turn_ranks = "sequence(first + first_turn + history - start, first + first_turn + stop - start - 1)"
    assignments = _follow_window_chain(
        with_entry_points.fillna({"entered": 0})
    ).withColumn("first_turn", F.expr(f"segment * {size} + start - borrowed"))
    assignments = assignments.selectExpr(
        "first_turn",
        "pinned + start - history AS n_context",
        f"explode(concat(array_repeat(first, pinned), {turn_ranks})) AS rank",
    )
    windows = lookup(assignments, ranked, "rank").groupBy(
        "conversation.conv_id", "first_turn", "n_context"
    )
    return windows.agg(F.sort_array(F.collect_list("entry")).alias("entries"))


def _find_segment_entry_points(
    segments: MaterializedFrame, last_segment: int
) -> DataFrame:
    """Return ``entered``, the offset at which the window chain enters each segment after the first.

    ``exits`` maps each entry point of a run of segments to the entry point of the following segment. Each iteration
    doubles the run length.
    """
    exits = """aggregate(
        sequence(own_end - 1, borrowed, -1),
        CAST(array() AS array<int>),
        (later, i) -> array_prepend(
            later, coalesce(get(later, stops[i - borrowed] - i - 1), stops[i - borrowed] - own_end)))"""
    runs = store(
        segments.frame.selectExpr(*_SEGMENT_KEYS, f"{exits} AS exits"), as_parquet=True
    )
    for power in range(last_segment.bit_length()):
        previous_runs = runs.project(
            "conversation", f"segment + {1 << power} AS segment", "exits AS earlier"
        )
        joined = lookup(runs, previous_runs, _SEGMENT_KEYS, "left", even_keys=True)
        composed_exits = "coalesce(transform(earlier, entered -> get(exits, entered)), exits) AS exits"
        runs = store(joined.selectExpr(*_SEGMENT_KEYS, composed_exits), as_parquet=True)
    return runs.frame.selectExpr(
        "conversation", "segment + 1 AS segment", "exits[0] AS entered"
    )
