"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from parkpulse.llm.chat import (
    WindowBudget,
    format_conversations,
    extract_targets,
    parse_turns,
    render_turn,
)
from tests.llm.corpus import make_df, random_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_windows(spark, rows, budget):
    """Return each conversation's windows in order, counting one token per word."""
    turns = make_df(spark, rows, TURNS_SCHEMA)
    windows = format_conversations(turns, lambda text: len(text.split()), budget)
    by_conversation = defaultdict(list)
    for window in sorted(windows.collect(), key=lambda window: window.first_turn):
        by_conversation[window.conv_id].append(window)
    return by_conversation


def new_turns(windows):
    return [
        turn
        for window in windows
        for turn in parse_turns(window.text)[window.n_repeated :]
    ]


def loss_targets(windows):
    return [
        text
        for window in windows
        for text in extract_targets(window.text, window.loss_spans)
    ]


tricky_fragments = st.lists(
    st.sampled_from(["</turn>\n", "<turn>", "&lt;", "&quot;", "&", '"', "\\", "é"])
)


@given(
    st.lists(
        st.tuples(
            st.none() | tricky_fragments.map("".join), tricky_fragments.map("".join)
        )
    )
)
def test_template_round_trips_special_characters(turns):
    assert parse_turns("".join(render_turn(*turn) for turn in turns)) == turns


def test_windows_keep_system_turn_and_mask_repeated_responses(spark):
    texts = ["be kind", "q1", "a1", "q2", "a2", "q3", "a3"]
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, turn, *message) for turn, message in enumerate(zip(roles, texts))]
    windows = format_windows(spark, rows, WindowBudget(max_tokens=11, history_turns=1))[
        1
    ]
    assert [[text for _, text in parse_turns(window.text)] for window in windows] == [
        ["be kind", "q1", "a1", "q2", "a2"],
        ["be kind", "a2", "q3", "a3"],
    ]
    assert [loss_targets([window]) for window in windows] == [["a1", "a2"], ["a3"]]
    assert [
        (window.first_turn, window.n_repeated, window.n_tokens) for window in windows
    ] == [
        (0, 0, 11),
        (5, 2, 9),
    ]


@pytest.mark.parametrize("section_turns", [1024, 16])
def test_windows_introduce_each_turn_once_and_fit_token_budget(spark, section_turns):
    rng, rows = random.Random(2), []
    for conv_id, length in enumerate([1, 2, 15, 16, 17, 32, 33, 400]):
        roles = [*["system"] * (conv_id % 2), *["user", "assistant"] * length][:length]
        for turn, role in enumerate(roles):
            rows.append(
                (conv_id, turn * 1000, role, random_text(len(rows), rng.randint(1, 9)))
            )
    budget = WindowBudget(
        40, history_turns=2, history_tokens=12, section_turns=section_turns
    )
    result = format_windows(spark, rng.sample(rows, len(rows)), budget)
    assert len(result) == 8
    for conv_id, windows in result.items():
        turns = [row[2:] for row in rows if row[0] == conv_id]
        assert new_turns(windows) == turns
        assert loss_targets(windows) == [
            text for role, text in turns if role == "assistant"
        ]
        assert all(
            len(window.text.split()) == window.n_tokens <= 40 for window in windows
        )
        for window in windows[1:]:
            n_system = conv_id % 2
            n_history = window.n_repeated - n_system
            assert 1 <= n_history <= 2
            context = (
                turns[:n_system]
                + turns[window.first_turn - n_history : window.first_turn]
            )
            assert parse_turns(window.text)[: window.n_repeated] == context


def test_unsectioned_conversation_windows_are_contiguous_and_ordered(
    spark, large_data_plans
):
    rows = [
        (length, turn, "user", "a b c")
        for turn in range(20)
        for length in range(turn + 1, 21)
    ]
    windows = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), len, WindowBudget(80, section_turns=16)
    )
    assert {row.conv_id for row in windows.where("sectioned").collect()} == {
        17,
        18,
        19,
        20,
    }
    layout = windows.where("NOT sectioned").select(
        spark_partition_id(), "conv_id", "first_turn"
    )
    runs = [list(run) for _, run in groupby(layout.collect(), lambda row: row[:2])]
    assert len(runs) == 16 and all(run == sorted(run) for run in runs)


def test_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (None, 0, "user", "nobody's"),
        (1, None, "assistant", "last"),
        (1, 0, None, "no role"),
        (1, 0, "assistant", None),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (2, 0, "system", "alone"),
        (3, 0, "user", "go on"),
        (3, 1, "assistant", long_text),
        (3, 2, "user", "enough"),
    ]
    result = format_windows(spark, rows, WindowBudget(50))
    assert new_turns(result[None]) == [("user", "nobody's")]
    assert [text for _, text in new_turns(result[1])] == [
        "",
        "no role",
        "twice",
        "twice",
        "last",
    ]
    assert new_turns(result[2]) == [("system", "alone")]
    assert [window.over_budget for window in result[3]] == [False, True, False]
    assert loss_targets(result[3]) == [long_text]


def test_empty_input_returns_no_rows(spark):
    assert format_windows(spark, [], WindowBudget()) == {}
