"""Tests for transducer-based token counting against the `tokenizers` library."""

import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from riskloom.llm import token_counts
from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.token_counts import TokenCounter, count_tokens, scan_counts
from riskloom.llm.tokenizing import get_tokenizer_path
from riskloom.llm.transducers import START, MergeTransducer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    any_texts,
    collect_ordered,
    create_documents_df,
    generate_text,
    tricky_texts,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))


@settings(deadline=None, max_examples=400)
@given(texts=tricky_texts | any_texts, chunk_bytes=strategies.sampled_from([1, 3, 16]))
def test_counts_are_independent_of_chunk_boundaries(
    counter, library, texts, chunk_bytes
):
    counts = replace(counter, chunk_bytes=chunk_bytes).count(
        [text.encode() for text in texts]
    )
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_counts_long_texts_without_word_boundaries(counter, library):
    dna_sequence = "".join(random.Random(0).choices("ACGT", k=50_000))
    texts = [
        dna_sequence,
        "x" + "abc" * 20_000,
        " " + "-" * 50_001,
        "\n" * 9999,
        "1" + "0" * 30_000,
        "東京" * 9000,
    ]
    assert counter.count([text.encode() for text in texts]).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_transition_emits_negative_count_on_cascading_merges():
    transducer = MergeTransducer([(b"c", b"d"), (b"b", b"cd"), (b"a", b"bcd")])
    state = np.array([START])
    emitted = []
    for byte in b"abcda":
        state, count = transducer.step(state, np.array([byte], np.uint8))
        emitted += count.tolist()
    assert emitted == [1, 1, 1, -2, 1]


def test_prefix_scan_matches_sequential_reference():
    rng = np.random.default_rng(0)
    entry_states = np.stack([rng.permutation(4) for _ in range(37)])
    exit_states, counts = rng.integers(0, 4, (2, 37, 4))
    state, totals = entry_states[0, 0], [0]
    for chunk in range(37):
        column = entry_states[chunk].tolist().index(state)
        state = exit_states[chunk, column]
        totals.append(totals[-1] + counts[chunk, column])
    assert scan_counts(entry_states, exit_states, counts).tolist() == totals[1:]


def test_transition_cache_eviction_preserves_counts(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 10)
    for seed in range(3):
        assert counter.count([generate_text(seed, 50).encode()]) == [
            len(library.encode(generate_text(seed, 50)))
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter.from_file(get_tokenizer_path(WORD_TOKENIZER))


def test_counts_tokens_for_every_dataframe_row(spark, counter, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 250_000)]
    expected = [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in texts
    ]
    assert (
        collect_ordered(
            count_tokens(create_documents_df(spark, texts), counter),
            "n_bytes",
            "n_tokens",
        )
        == expected
    )
