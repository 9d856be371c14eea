"""Check Lyndon arrays against their definition and periodic runs against a brute-force search over all periods."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.lyndon import find_runs, lyndon_groups, add_sentinels
from tarmac.llm.periodic_runs import collapse_periodic_runs, summarise_runs
from tarmac.llm.queries import collapse_repeats
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows

batches = st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4)
periodic_sequences = st.builds(
    lambda root, size: (root * size)[:size],
    st.lists(st.integers(0, 2), max_size=5),
    st.integers(0, 30),
)
repetitive_batches = st.lists(
    st.lists(periodic_sequences, max_size=4).map(lambda parts: sum(parts, [])),
    min_size=1,
    max_size=3,
)
many_examples = settings(max_examples=200, deadline=None, derandomize=True)


def concat_with_borders(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return add_sentinels(
        np.array([symbol for text in texts for symbol in text]),
        np.array(list(map(len, texts))),
    )


def longest_lyndon_word(text: list[int]) -> tuple:
    prefixes = (text[:end] for end in range(len(text), 0, -1))
    return tuple(
        next(
            prefix
            for prefix in prefixes
            if all(prefix < prefix[i:] for i in range(1, len(prefix)))
        )
    )


@many_examples
@given(batches, st.booleans())
def test_lyndon_groups_match_longest_lyndon_word_lengths_and_ranks(texts, reverse):
    symbols, offsets = concat_with_borders(texts)
    lengths, groups = lyndon_groups(symbols, reverse)
    for text, offset in zip(texts, offsets, strict=True):
        sort_keys = [-symbol if reverse else symbol for symbol in text]
        words = [longest_lyndon_word(sort_keys[i:]) for i in range(len(text))]
        assert lengths[offset : offset + len(text)].tolist() == list(map(len, words))
        ranks = np.unique(groups[offset : offset + len(text)], return_inverse=True)[1]
        assert ranks.tolist() == list(map(sorted(set(words)).index, words))


@many_examples
@given(st.one_of(batches, repetitive_batches), st.integers(2, 5))
def test_finds_each_run_once_within_document_boundaries(texts, min_repeats):
    symbols, offsets = concat_with_borders(texts)
    assert find_runs(symbols, min_repeats).tolist() == [
        [offset + start, period, length]
        for text, offset in zip(texts, offsets, strict=True)
        for start, length, period in brute_force.periodic_runs(text, 2, min_repeats)
    ]


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = [1], [0]
    while len(word) < 1500:
        previous, word = word, word + previous
    actual = [
        (start - 1, length, period)
        for start, period, length in find_runs(concat_with_borders([word])[0])
    ]
    assert len(actual) > 1000 and actual == brute_force.periodic_runs(word, 2, 2)


def test_long_runs_do_not_take_quadratic_time():
    text = ([0] * 100_000 + [1]) * 2
    assert find_runs(concat_with_borders([text])[0], 4).tolist() == [
        [1, 1, 100_000],
        [100_002, 1, 100_000],
    ]


def test_runs_and_collapsed_texts_match_brute_force(spark, corpus, texts):
    expected = []
    for doc_id, text in texts:
        runs = brute_force.periodic_runs(words := brute_force.words(text))
        expected.append((doc_id, brute_force.collapsed(words, runs), *runs))
    rows = collect_rows(collapse_repeats(spark, corpus))
    actual = [
        (row.doc_id, row.collapsed, *(tuple(run.values()) for run in row.runs))
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_summary_selects_most_repeated_run_before_rounding_and_breaks_ties_by_position(
    spark,
):
    def make_run(prefix, period, length):
        return " ".join(f"{prefix}{i % period}" for i in range(length))

    docs = [
        (1, f"{make_run('a', 1502, 6009)} {make_run('b', 1501, 6005)}"),
        (2, f"x {make_run('a', 3, 12)} {make_run('b', 2, 8)}"),
    ]
    df = spark.createDataFrame(
        [*docs, (3, "a a a a a A")], "doc_id bigint, text string"
    ).coalesce(1)
    summary = [
        row[:6]
        for row in sorted(collect_rows(summarise_runs(collapse_periodic_runs(df))))
    ]
    assert summary == [
        (1, 2, 6009, 6005, 1501, 4000),
        (2, 2, 1, 12, 3, 4000),
        (3, 0, None, None, None, None),
    ]


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="twice"):
        collapse_periodic_runs(spark.range(0), min_repeats=1.5)
