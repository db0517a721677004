"""Tests for the predefined queries on the sample tables, using SQL and tokenizer libraries as references."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.queries_sql import SUBSTRING_DEDUP_SQL, TEXT_MEASURES_SQL
from riskloom.llm.tokenizing import get_tokenizer_path
from tests.llm.texts import collect_ordered
from tests.support import pairwise_auc


@pytest.fixture(scope="module")
def documents(medium_dir):
    return pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(documents) -> list[str]:
    return documents["text"].fill_null("").to_pylist()


def pack_uint32(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_cascade, TEXT_MEASURES_SQL),
        (queries.substring_dedup, SUBSTRING_DEDUP_SQL),
    ],
    ids=["measures", "substrings"],
)
def test_query_matches_reference_sql(spark, medium_dir, documents, query, sql):
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(
            f"{sql} ORDER BY doc_id"
        )
        assert (
            collect_ordered(query(spark, medium_dir), *expected.columns)
            == expected.fetchall()
        )


def test_bpe_round_trip_digests_match_reference(spark, medium_dir, texts, bpe):
    ids_per_doc = [bpe.encoder.tokenizer.encode(text).ids for text in texts]
    assert collect_ordered(
        queries.bpe_round_trip(spark, medium_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            len(ids),
            hashlib.sha256(pack_uint32(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(ids_per_doc, texts)
    ]


def test_token_store_offsets_and_checksums_match_reference(
    spark, medium_dir, texts, word_encoder
):
    ids_per_doc = [
        [*word_encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    offsets = np.cumsum([0, *map(len, ids_per_doc)])
    actual = collect_ordered(
        queries.compressed_token_store(spark, medium_dir),
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == [
        (offset, len(ids), zlib.crc32(pack_uint32(ids)))
        for offset, ids in zip(offsets, ids_per_doc)
    ]


def test_token_counts_flag_long_texts(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.BYTE_TOKENIZER)))
    counts = [len(tokenizer.encode(text)) for text in texts]
    assert collect_ordered(
        queries.token_counts(spark, medium_dir), "n_tokens", "over_limit"
    ) == [(n, n > 512) for n in counts]


def test_license_scan_locates_exact_phrase_matches(spark, medium_dir, texts):
    def summarize_matches(text: str) -> tuple:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        phrases = {
            "mit": b"mit license",
            "apache": b"apache license",
            "gpl": b"general public license",
        }
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(b" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        return (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert collect_ordered(queries.license_scan(spark, medium_dir), *columns) == list(
        map(summarize_matches, texts)
    )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir, documents):
    predictions = collect_ordered(
        queries.language_id(spark, medium_dir), "doc_id", "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in predictions
    )
    pairs = zip(predictions, documents["lang"].to_pylist())
    assert (
        np.mean(
            [
                predicted == lang
                for (_, held_out, predicted), lang in pairs
                if held_out and lang
            ]
        )
        > 0.97
    )


def test_held_out_toxic_documents_score_higher(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert pairwise_auc(scored_df.select("score", "toxic").collect()) > 0.75


def test_exact_duplicates_share_connected_component(spark, medium_dir, texts):
    components = collect_ordered(queries.near_dedup(spark, medium_dir), "component_id")
    non_blank = [
        (text, component) for text, component in zip(texts, components) if text.strip()
    ]
    assert (
        len({component for _, component in non_blank})
        < len(set(non_blank))
        == len({text for text, _ in non_blank})
    )


def test_flags_documents_containing_full_benchmark_item(spark, medium_dir, texts):
    benchmark_items = pq.read_table(f"{medium_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    has_item = np.array(
        [any(item in text for item in benchmark_items) for text in texts]
    )
    flagged = np.array(
        collect_ordered(queries.benchmark_leaks(spark, medium_dir), "contaminated")
    )
    assert has_item.any() and flagged[has_item].all()
    assert flagged[~has_item].mean() < 0.01
