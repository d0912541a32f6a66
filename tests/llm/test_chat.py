"""Tests for chat formatting and windowing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from shelfmate.llm.chat import (
    ChatTemplate,
    WindowBudget,
    format_by_length,
    format_conversations,
    parse_windows,
)
from tests.llm.corpus import collect_sorted
from tests.support import get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BUDGET = WindowBudget(max_tokens=80, history_turns=2, history_tokens=30)


def reference_windows(turns):
    """Build windows one turn at a time and return each window's context and new turn positions."""
    token_counts = [len(text) + 4 for _, text in turns]
    pinned = [0] if turns[0][0] == "system" else []

    def count_tokens(positions):
        return sum(token_counts[position] for position in positions)

    windows = []
    for position in range(len(turns)):
        fits = (
            windows
            and count_tokens([*windows[-1][0], *windows[-1][1], position])
            <= BUDGET.max_tokens
        )
        if position and (fits or position == len(pinned)):
            windows[-1][1].append(position)
            continue
        history = list(
            range(max(len(pinned), position - BUDGET.history_turns), position)
        )
        while history and (
            count_tokens(history) > BUDGET.history_tokens
            or count_tokens([*pinned, *history, position]) > 80
        ):
            history.pop(0)
        is_response = (
            position > len(pinned)
            and turns[position][0] == "assistant" != turns[position - 1][0]
        )
        if (
            is_response
            and not history
            and count_tokens([*pinned, position - 1, position]) <= BUDGET.max_tokens
        ):
            history = [position - 1]
        windows.append((pinned + history if position else [], [position]))
    return windows


def test_windows_match_hand_computed_example(spark, capsys):
    messages = [
        ("system", "Be"),
        ("user", "Hi"),
        ("assistant", "😀 </s>"),
        ("user", "Oh"),
        ("assistant", "Bye"),
    ]
    turns = spark.createDataFrame(
        [(1, index, *turn) for index, turn in enumerate(messages)], TURNS_SCHEMA
    )
    windows = format_conversations(
        turns, budget=WindowBudget(20, 2, 10), text_tokens=lambda text: F.lit(1)
    )
    system = "<s>system[TEXT]Be</s>"
    shared_turns = "<s>assistant[TEXT]😀 <\\/s></s><s>user[TEXT]Oh</s>"
    assert collect_sorted(windows) == [
        (1, 0, 0, 20, f"{system}<s>user[TEXT]Hi</s>{shared_turns}", [(58, 7)]),
        (1, 4, 3, 20, f"{system}{shared_turns}<s>assistant[TEXT]Bye</s>", [(87, 3)]),
    ]
    assert "Python" not in get_physical_plan(windows, capsys)


def test_windows_match_reference_including_long_conversations(shuffling_spark):
    rng = random.Random(0)
    conversations = [
        [
            (
                rng.choice(["system", "user", "assistant"]),
                "x" * rng.choice([0, 3, 9, 20, 90]),
            )
            for _ in range(size)
        ]
        for size in [300, 140, *range(1, 50), *range(1, 17)]
    ]
    conversations += [[("system", "")] + [("user", "")] * 400, [("user", "x")] * 353]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    df = shuffling_spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    windows = parse_windows(
        format_conversations(df, budget=BUDGET, text_tokens=F.length)
    )
    assert sorted(
        map(tuple, windows.select("conv_id", "first_turn", "text", "targets").collect())
    ) == [
        (
            conv_id,
            new_positions[0],
            "".join(
                "<s>{}[TEXT]{}</s>".format(*turns[position])
                for position in context + new_positions
            ),
            [
                turns[position][1]
                for position in new_positions
                if turns[position][0] == "assistant"
            ],
        )
        for conv_id, turns in enumerate(conversations)
        for context, new_positions in reference_windows(turns)
    ]


def test_windows_split_only_on_token_budget_and_keep_prompt_with_response(spark):
    short_turns = [(1, turn, "user", "x") for turn in range(130)]
    long_turns = [
        (2, turn, role, "x" * 300)
        for turn, role in enumerate(["user", "assistant"] * 2)
    ]
    windows = format_conversations(
        spark.createDataFrame(short_turns + long_turns, TURNS_SCHEMA),
        text_tokens=F.length,
    )
    assert collect_sorted(windows.drop("text", "loss_spans")) == [
        (1, 0, 0, 650),
        (2, 0, 0, 912),
        (2, 3, 1, 608),
    ]


def test_short_conversations_are_regrouped_without_second_shuffle(spark, capsys):
    rows = [
        (conv_id, turn, "user", "x" * 30)
        for conv_id, size in enumerate([3, 22, 23])
        for turn in range(size)
    ]
    short, long = format_by_length(
        spark.createDataFrame(rows, TURNS_SCHEMA), budget=BUDGET, text_tokens=F.length
    )
    regrouped = short.groupBy("conv_id").agg(F.collect_list("text"))
    assert get_physical_plan(regrouped, capsys).count("Exchange hashpartitioning") == 1
    assert collect_sorted(regrouped, "conv_id") == [(0,), (1,)]
    assert set(collect_sorted(long, "conv_id")) == {(2,)}


def test_control_strings_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[TEXT]",
        "[/INST]",
        "<",
        "[",
        "/s>",
        "s>",
        "\\",
        "\n",
        "$1",
        "é",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in "rt")
        for _ in range(120)
    ]
    df = spark.createDataFrame(
        [(1, index, *turn) for index, turn in enumerate(messages)], TURNS_SCHEMA
    )
    windows = parse_windows(format_conversations(df)).orderBy("first_turn").collect()
    assert [tuple(turn) for window in windows for turn in window.turns] == messages
    assert not any("[/INST]" in window.text for window in windows)


def test_handles_nulls_duplicates_oversized_turns_and_empty_input(spark):
    long_text = "word " * 100_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    df = spark.createDataFrame(
        [*rows, rows[0], (2, 0, "assistant", long_text)], TURNS_SCHEMA
    ).withColumn("entry", F.lit(1))
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
        ("assistant", "last"),
    ]
    assert collect_sorted(
        parse_windows(format_conversations(df)), "conv_id", "turns", "targets"
    ) == [
        (2, [("assistant", long_text)], [long_text]),
        (None, expected_turns, ["last", "last"]),
    ]
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlaps"):
        ChatTemplate(turn_start="<<s>>")
