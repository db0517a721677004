"""Tests for anchor-based substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import exchange
from riskloom.llm.substrings import partition_into_chunks, find_repeats, remove_repeats
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import get_physical_plan


def reference_retained_words(
    rows: list[tuple[int, str | None]], width: int
) -> list[list[bytes]]:
    seen, retained_words = set(), []
    for _, text in sorted(rows):
        words = (text or "").encode().split()
        windows = list(zip(*(words[offset:] for offset in range(width))))
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        retained_words.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
        seen.update(windows)
    return retained_words


@pytest.mark.parametrize("width", [1, 4, 13, 50])
def test_removed_words_match_brute_force(spark, as_if_large, width):
    """Cover duplicate spans just below and above the window width at every alignment, plus small-vocabulary texts."""
    source_words = generate_text(0, 2000).split()
    overlapping_texts = [
        f"{generate_text(seed, seed % 11)} {' '.join(source_words[30 * seed : 30 * seed + width - 1 + seed % 3])} end{seed}"
        for seed in range(1, 60)
    ]
    texts = [
        " ".join(source_words),
        *overlapping_texts,
        *(generate_text(seed, 80, 2) for seed in range(30)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(random.Random(width).sample(range(-500, 500), len(texts)), texts))
    actual = collect_ordered(
        find_repeats(table(spark, rows), width, chunk_bytes=5000),
        "kept_text",
        "n_words",
        "n_removed",
    )
    expected = reference_retained_words(rows, width)
    assert [(text or "").encode().split() for text, _, _ in actual] == expected
    assert [n_words - n_removed for _, n_words, n_removed in actual] == list(
        map(len, expected)
    )


def test_duplicate_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = [
        "a b c d",
        "d e f",
        " x\n\na b\tc d e f  y\nb c d \n",
        "a b c",
        "a b a b a b",
        None,
    ]
    assert collect_ordered(
        find_repeats(create_documents_df(spark, texts), 3), "repeats", "kept_text"
    ) == [
        ([], "a b c d"),
        ([], "d e f"),
        ([(1, 7), (8, 11)], " x\n\ny"),
        ([(0, 3)], ""),
        ([], "a b a b a b"),
        ([], None),
    ]


def test_finds_duplicate_span_at_end_of_long_text(spark):
    docs_df = create_documents_df(
        spark,
        [generate_text(1, 60), f"{generate_text(2, 300_000)} {generate_text(1, 60)}"],
    )
    assert collect_ordered(find_repeats(docs_df, chunk_bytes=100_000), "repeats") == [
        [],
        [(300_000, 300_060)],
    ]


def test_equal_or_null_ids_are_not_deduplicated_against_each_other(spark):
    rows = [
        (None, "a b c"),
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c d"),
        (3, "a b c"),
        (4, ""),
    ]
    deduplicated_rows = (
        remove_repeats(table(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert deduplicated_rows == [*rows[:4], (2, "d"), (4, "")]


def test_hot_key_is_sent_only_twice_per_chunk():
    keys = np.full(100_000, 7, np.uint64)
    buckets = np.zeros(100_000, np.int64)
    requests = [
        exchange.send_keys_to_buckets(
            chunk, keys, np.arange(100_000) + 5 - chunk, buckets
        )
        for chunk in range(2)
    ]
    assert [len(request["payload"][0].as_py()) for request in requests] == [32, 32]
    responses = exchange.resolve_first_docs(0, pa.concat_tables(requests))
    assert exchange.lookup_first_docs(
        responses, np.array([7, 8], np.uint64)
    ).tolist() == [4, exchange.NO_FIRST_DOC]


def test_all_three_steps_reuse_one_scan_and_shuffle(spark, small_dir):
    result_df = remove_repeats(spark.read.parquet(f"{small_dir}/documents.parquet"))
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("ReusedExchange")) == (
        1,
        2,
    )


@pytest.mark.parametrize("doc_id", [500, None])
def test_heavily_duplicated_row_does_not_skew_chunks(spark, doc_id):
    rows = [(seed, generate_text(seed, 40)) for seed in range(400)] + [
        (doc_id, f"{generate_text(0, 40)} end")
    ] * 200
    chunked_df, n_chunks = partition_into_chunks(table(spark, rows), chunk_bytes=8000)
    assert (
        max(size for _, size in chunked_df.groupBy("chunk").count().collect())
        < 2 * len(rows) / n_chunks
    )
    deduplicated_rows = remove_repeats(
        table(spark, rows), 13, chunk_bytes=8000
    ).collect()
    assert [row.text for row in deduplicated_rows if row.doc_id == doc_id] == [
        "end" if doc_id else rows[-1][1]
    ] * 200
