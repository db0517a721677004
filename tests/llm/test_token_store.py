"""Lossless round-trip tests for Re-Pair grammar compression and the token store."""

from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException

from riskloom.llm.grammar import compress
from riskloom.llm.token_store import read_documents, read_range, write_token_store
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, table

END_TOKEN_ID = 2

runs = strategies.tuples(
    strategies.lists(strategies.integers(0, 4), max_size=5), strategies.integers(0, 40)
)


@settings(deadline=None, max_examples=300)
@given(strategies.lists(runs, max_size=12), strategies.data())
def test_grammar_extracts_any_range_losslessly(token_runs, data):
    ids = [
        token_id
        for pattern, n_repeats in token_runs
        for token_id in pattern * n_repeats
    ]
    grammar = compress(np.array(ids, np.int32))
    start, stop = sorted(data.draw(strategies.integers(0, len(ids))) for _ in range(2))
    assert len(grammar) == len(ids)
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_repeated_pattern_compresses_to_nested_rules_with_correct_lengths():
    pattern = np.random.default_rng(0).integers(0, 100_000, 200)
    grammar = compress(np.tile(pattern, 500))
    assert len(grammar.sequence) + 3 * len(grammar.lefts) < 1000
    lengths = np.concatenate([np.ones(grammar.n_terminals), grammar.lengths])
    assert np.array_equal(
        grammar.lengths, lengths[grammar.lefts] + lengths[grammar.rights]
    )


def test_run_of_identical_tokens_is_halved_each_pass():
    grammar = compress(np.full(1024, 7))
    assert grammar.lengths.tolist() == [2, 4, 8, 16, 32, 64, 128, 256]


def test_store_round_trips_documents_and_ranges(
    spark, word_encoder, tmp_path, as_if_large
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300, 50) for seed in range(40)),
        generate_text(0, 50_000),
    ]
    rows = [(index * 7919 % 101 - 50, text) for index, text in enumerate(texts)]
    write_token_store(
        table(spark, rows), word_encoder, END_TOKEN_ID, str(tmp_path), shard_bytes=2000
    )

    doc_ids, texts = zip(*sorted(rows))
    token_ids = [
        [
            *word_encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_TOKEN_ID,
        ]
        for text in texts
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert sorted(map(tuple, read_documents(spark, str(tmp_path)).collect())) == list(
        zip(doc_ids, offsets, token_ids)
    )
    token_stream = list(chain.from_iterable(token_ids))
    for start, stop in [
        (5, 9000),
        (700, 700),
        (len(token_stream) - 3, len(token_stream) + 10),
    ]:
        segments = sorted(read_range(spark, str(tmp_path), start, stop).collect())
        assert [
            token_id for segment in segments for token_id in segment.ids
        ] == token_stream[start:stop]


def test_store_sorts_null_ids_first_and_keeps_duplicate_rows(
    spark, word_encoder, tmp_path
):
    docs_df = table(spark, [(4, "a"), (4, "a"), (None, "a"), (1, None)]).selectExpr(
        "*", "1 AS part", "NULL AS ids"
    )
    write_token_store(docs_df, word_encoder, END_TOKEN_ID, str(tmp_path))
    actual = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start, len(row.ids)) for row in actual] == [
        (None, 0, 2),
        (1, 2, 1),
        (4, 3, 2),
        (4, 5, 2),
    ]


def test_empty_input_creates_empty_store_that_rejects_overwrite(
    spark, word_encoder, tmp_path
):
    write_token_store(table(spark, []), word_encoder, END_TOKEN_ID, str(tmp_path))
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            table(spark, [(1, "a")]), word_encoder, END_TOKEN_ID, str(tmp_path)
        )


def test_duplicate_rows_are_distributed_across_write_tasks(
    spark, word_encoder, tmp_path, as_if_large
):
    docs_df = spark.range(800, numPartitions=4).selectExpr(
        "7L AS doc_id", "'a' AS text"
    )
    write_token_store(docs_df, word_encoder, END_TOKEN_ID, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/parts").count() == 4
    assert sorted(
        row.start for row in read_documents(spark, str(tmp_path)).collect()
    ) == list(range(0, 1600, 2))


def test_short_range_read_prunes_row_groups(
    spark, word_encoder, tmp_path, as_if_large, configure
):
    write_token_store(
        table(spark, [(n, generate_text(n, 300)) for n in range(64)]),
        word_encoder,
        END_TOKEN_ID,
        str(tmp_path),
        2000,
    )
    configure("spark.sql.adaptive.enabled", "false")
    range_df = read_range(spark, str(tmp_path), 20_000, 20_010)
    assert sum(len(row.ids) for row in range_df.collect()) == 10
    scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "LessThanOrEqual(part," in scan.metadata().apply("PushedFilters")
    assert "GreaterThanOrEqual(offset," in scan.metadata().apply("PushedFilters")
    assert (
        scan.metrics().apply("numOutputRows").value()
        <= spark.read.parquet(f"{tmp_path}/shards").count() / 4
    )
