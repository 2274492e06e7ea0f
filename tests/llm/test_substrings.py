import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from parkpulse.definitions import load_definition
from parkpulse.llm.queries import repeated_span_report
from parkpulse.llm.substrings import remove_repeated_spans
from parkpulse.llm.suffix_automaton import (
    build_automaton,
    may_match,
    find_repeated_spans,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    connect_duckdb,
    sorted_tuples,
    random_text,
    make_texts_df,
    words,
)


def sliding_windows(tokens, size):
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def covered_positions(tokens, window_counts, size):
    starts = (
        start
        for start, window in enumerate(sliding_windows(tokens, size))
        if window_counts[window] > 1
    )
    return {pos for start in starts for pos in range(start, start + size)}


def brute_force_dedup(rows, size):
    window_counts = Counter(
        window for _, text in rows for window in sliding_windows(words(text), size)
    )
    for doc_id, text in rows:
        removed_positions = covered_positions(words(text), window_counts, size)
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), remaining_words


def run_substring_dedup(spark, rows, size, **partition_options):
    results = remove_repeated_spans(
        make_texts_df(spark, rows), size, **partition_options
    ).collect()
    return sorted_tuples(
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in results
    )


letter_lists = st.lists(st.sampled_from("abc"), max_size=30)


@given(
    st.lists(st.tuples(letter_lists, st.integers(1, 2)), max_size=5),
    letter_lists,
    st.integers(1, 6),
)
def test_automaton_finds_repeated_spans(passages, text, size):
    window_counts = Counter(
        window
        for tokens, copies in passages
        for window in sliding_windows(tokens, size) * copies
    )
    automaton = build_automaton(passages)
    spans = find_repeated_spans(automaton, text, size)
    assert may_match(automaton, text, size) or not spans
    assert {pos for span in spans for pos in range(*span)} == covered_positions(
        text, window_counts, size
    )


@pytest.mark.parametrize(
    "division",
    [
        {},
        {"broadcast_passages": 0, "shard_words": 50},
        {"broadcast_passages": 9, "crowded_anchor": 2},
    ],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, division, large_data_plans, monkeypatch
):
    monkeypatch.setattr("parkpulse.llm.substrings.BROADCAST_SHARD_WORDS", 500)
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(doc_id, rng.randrange(90), vocabulary=3))
        for doc_id in range(120)
    ]
    assert run_substring_dedup(spark, rows, 9, **division) == sorted_tuples(
        brute_force_dedup(rows, 9)
    )


def test_handles_edge_case_rows(spark):
    passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, f"{random_text(3, 50)} {passage} {short_passage}"),
        (None, f"{short_passage} ünï code"),
        (4, random_text(4, 60)),
        (4, random_text(4, 60)),
        (4, random_text(5, 60)),
        (5, "ha " * 36),
        (6, "ho " * 35),
        (7, f"{random_text(6, 150_000)}\n{passage.replace(' ', chr(11))}"),
        (8, "tick tock " * 20_000),
    ]
    assert run_substring_dedup(spark, rows, 35) == sorted_tuples(
        brute_force_dedup(rows, 35)
    )


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [(1, "  first\tline\na b c\nlast  line\n"), (2, "a b  c"), (3, None)]
    actual = (
        remove_repeated_spans(make_texts_df(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == ["  first\tline\nlast  line\n", "", None]
    assert [list(map(tuple, row.removed)) for row in actual] == [[(2, 5)], [(0, 3)], []]
    assert {actual[0][name] for name in CLASHING_COLUMNS} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 35) == []


def test_report_matches_sql_definition(spark, small_corpus_dir):
    expected = connect_duckdb(small_corpus_dir, "documents").execute(
        load_definition("repeated_span_report")
    )
    actual = repeated_span_report(spark, small_corpus_dir).collect()
    assert sorted_tuples(actual) == sorted_tuples(expected.fetchall())
    assert 0 < sum(row.n_removed for row in actual) < sum(row.n_words for row in actual)
