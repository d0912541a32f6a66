"""Format conversations as training windows with a loss mask, using only Spark SQL.

Window boundaries come from prefix sums of the turns' token counts and always fall between turns. Each window repeats
the system turn and some recent history as context. Only an assistant turn's first occurrence is a training target.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.llm.chat_windows import (
    MARKER_TOKENS,
    WindowBudget,
    choose_windows,
    prefix_sums,
)
from shelfmate.llm.columns import null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start`` role ``text_start`` text ``turn_end``.

    These markers and the ``reserved`` strings are control strings. Inside a role or text they are escaped with a
    backslash after their first character, and backslashes are doubled, so no input can inject a turn.
    """

    turn_start: str = "<s>"
    text_start: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {control!r} is too short, holds a backslash or overlaps another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per run of up to four letters or digits, and one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
    text_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format turns (conv_id, turn, role, text) as windows (conv_id, first_turn, n_context, n_tokens, text, loss_spans).

    A window starts with ``n_context`` repeated turns; ``first_turn`` is the zero-based position of the turn after
    them. ``loss_spans`` (zero-based start and length, in code points) cover the new assistant texts, excluding
    markers. A turn's token count is ``text_tokens`` of its text plus four for its role and markers. The system turn
    is a conversation's first turn if that has the role ``system``. Turns are never truncated: one that does not fit
    alongside the system turn gets its own window, whose ``n_tokens`` exceeds the budget.

    Every row is a turn, including duplicates. Turns are ordered by ``turn``, nulls last, then by role and text. A null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, other columns are ignored,
    and empty input produces no windows.
    """
    return reduce(
        DataFrame.union, format_by_length(turns, template, budget, text_tokens)
    )


def format_by_length(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: WindowBudget = WindowBudget(),
    text_tokens: Callable[[Column], Column] = estimate_tokens,
) -> list[DataFrame]:
    """Return the output of :func:`format_conversations` split by conversation length.

    The first DataFrame holds conversations of up to ``segment_turns`` turns, and a second holds longer ones, if any.
    The first stays partitioned by ``conv_id``, so grouping it by conversation does not shuffle its texts again.
    """
    role = null_to_empty("role")
    text = template.escape(null_to_empty("text"))
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        null_to_empty("text").alias("text"),
        (F.greatest(text_tokens(text).cast("bigint"), F.lit(0)) + MARKER_TOKENS).alias(
            "tokens"
        ),
    )
    entries = turns.select(
        F.struct("conv_id").alias("conversation"), entry.alias("entry")
    )
    return [
        _render_windows(windows, template)
        for windows in choose_windows(entries, budget)
    ]


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered windows, adding their new ``turns`` (role, text) and loss-span ``targets``, both unescaped."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(template.turn_start) + 1)),
            re.escape(template.text_start),
        )
        return F.struct(
            template.unescape(parts[0]).alias("role"),
            template.unescape(parts[1]).alias("text"),
        )

    def get_target(span: Column) -> Column:
        return template.unescape(F.substr("text", span.start + 1, span.length))

    rendered_turns = F.split("text", re.escape(template.turn_end))
    new_turns = F.filter(
        rendered_turns,
        lambda turn, position: (position >= F.col("n_context")) & (turn != ""),
    )
    return windows.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "targets": F.transform("loss_spans", get_target),
        }
    )


def _render_windows(windows: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(entry: Column, position: Column) -> Column:
        header = template.header(entry.role)
        return F.struct(
            F.concat(
                header, template.escape(entry.text), F.lit(template.turn_end)
            ).alias("text"),
            F.length(header).alias("header"),
            ((entry.role == "assistant") & (position >= F.col("n_context"))).alias(
                "is_target"
            ),
        )

    def get_loss_span(turn: Column, position: Column) -> Column:
        start = F.col("starts")[position] + turn.header
        length = F.col("starts")[position + 1] - len(template.turn_end) - start
        return F.when(
            turn.is_target,
            F.struct(
                start.cast("int").alias("start"), length.cast("int").alias("length")
            ),
        )

    return (
        windows.withColumn("marked", F.transform("entries", render_turn))
        .withColumn(
            "starts",
            prefix_sums(F.transform("marked", lambda turn: F.length(turn.text))),
        )
        .select(
            "conv_id",
            "first_turn",
            "n_context",
            F.expr(
                "aggregate(entries.tokens, 0L, (total, tokens) -> total + tokens) AS n_tokens"
            ),
            F.array_join("marked.text", "").alias("text"),
            F.array_compact(F.transform("marked", get_loss_span)).alias("loss_spans"),
        )
    )
