"""Suffix trees and periodic runs, checked against brute-force reference implementations."""

import hashlib
from fractions import Fraction
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from riskloom.llm.periodic_runs import (
    RunCriteria,
    collapse_runs,
    find_runs,
    find_sequence_runs,
)
from riskloom.llm.queries import periodic_run_report
from riskloom.llm.suffix_trees import SuffixTrees
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import get_physical_plan

sequences = strategies.lists(
    strategies.lists(strategies.integers(0, 2), max_size=40), min_size=1, max_size=4
)


def reference_runs(
    words: list, criteria: RunCriteria = RunCriteria()
) -> list[tuple[int, int, int]]:
    """Find maximal runs by trying every period, keeping the smallest period for each span."""
    symbols = np.array([words.index(word) for word in words])
    periods = {}
    for period in range(1, len(words) // criteria.min_repeats + 1):
        is_match = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, end in (
            np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).tolist()
        ):
            if end - start + period >= max(
                criteria.min_words, criteria.min_repeats * period
            ):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(words: list[bytes]) -> tuple:
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        hashlib.sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        hashlib.sha256(
            b" ".join(
                word for pos, word in enumerate(words) if pos not in dropped_positions
            )
        ).hexdigest(),
    )


def fibonacci_words(n_words: int) -> str:
    previous, current = ["b"], ["a"]
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


@given(sequences)
@settings(deadline=None)
def test_suffix_trees_rank_suffixes_and_compute_longest_common_prefixes(batch):
    trees = SuffixTrees(batch)
    for sequence, offset in zip(batch, trees.offsets):
        positions = range(len(sequence) + 1)
        assert sorted(positions, key=lambda pos: trees.visits[offset + pos]) == sorted(
            positions, key=lambda pos: sequence[pos:]
        )
        pairs = np.array(list(combinations(positions, 2)), int).reshape(-1, 2)
        expected = [
            len(commonprefix([sequence[left:], sequence[right:]]))
            for left, right in pairs
        ]
        assert trees.common_extensions(*(offset + pairs).T).tolist() == expected


@given(sequences, strategies.sampled_from([RunCriteria(2, 2), RunCriteria(6, 3)]))
@settings(deadline=None, max_examples=300)
def test_runs_match_reference(batch, criteria):
    actual = [
        list(map(tuple, runs.tolist())) for runs in find_sequence_runs(batch, criteria)
    ]
    assert actual == [reference_runs(sequence, criteria) for sequence in batch]


def test_report_matches_reference_on_edge_case_nested_and_tied_runs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        fibonacci_words(700),
        "x " * 23,
        "x " * 24,
        f"{generate_text(1, 9)} " * 2 + generate_text(1, 8),
        ("a " * 30 + "b ") * 3,
        "a b " * 15 + "between " + "c d " * 15,
        f"{generate_text(2, 40)} "
        + f"{generate_text(3, 500)}\n" * 3
        + generate_text(4, 10),
    ]
    report_df = periodic_run_report(create_documents_df(spark, texts))
    expected = [reference_report((text or "").encode().split()) for text in texts]
    assert collect_ordered(report_df, *report_df.columns[1:]) == expected
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count(") ArrowEvalPython") == 1
    )


def test_long_repetitive_texts_take_linear_time(spark):
    texts = ["a " * 100_000, "a " * 50_000 + "b " * 50_000]
    assert collect_ordered(
        find_runs(create_documents_df(spark, texts)), "runs", "collapsed_text"
    ) == [
        ([(0, 100_000, 1)], "a "),
        ([(0, 50_000, 1), (50_000, 50_000, 1)], "a b "),
    ]


def test_collapse_runs_preserves_whitespace_in_retained_text(spark):
    texts = [None, "", "no  loop\nhere ", " Title\n\n" + "buy né\tnow\n" * 9 + "\nEnd"]
    collapsed_df = collapse_runs(
        create_documents_df(spark, texts).selectExpr("*", "doc_id AS runs")
    )
    assert collapsed_df.columns == ["doc_id", "text", "runs"]
    assert collect_ordered(collapsed_df, "text") == [
        *texts[:3],
        " Title\n\nbuy né\tnow\n\nEnd",
    ]
    assert collapse_runs(table(spark, [])).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunCriteria(min_repeats=1)
