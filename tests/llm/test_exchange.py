"""Relayed exchange: same results as the direct exchange, with fewer and larger message batches."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import exchange, near_duplicates
from riskloom.llm.arrays import hash_to_bucket, mix_hashes
from riskloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from riskloom.llm.substrings import find_repeats
from tests.llm.test_substrings import reference_retained_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import get_physical_plan

N_CHUNKS, FAN = 144, 12


@pytest.fixture
def relayed(monkeypatch) -> None:
    monkeypatch.setattr(exchange, "MAX_DIRECT_CHUNKS", 0)


def test_relays_reduce_batches_per_chunk_for_large_corpus():
    n_chunks = 24_000_000
    keys = mix_hashes(np.arange(600_000, dtype=np.uint64))
    direct_batches = exchange.send_keys_to_buckets(
        n_chunks - 1,
        keys,
        np.zeros(len(keys), np.int64),
        hash_to_bucket(keys, n_chunks),
    )
    relayed_batches = (
        exchange.first_doc_protocol()
        .route(n_chunks)
        .posted(n_chunks - 1, direct_batches)
    )
    assert len(direct_batches) > 590_000 and len(relayed_batches) < 5000


def test_hot_key_is_sent_twice_per_relay_and_all_chunks_receive_its_first_doc(
    spark, relayed
):
    """Keys are scoped by bucket: the same key in a second bucket is distinct and only the last two chunks see it."""

    def check_and_respond(bucket: int, batches: pa.Table) -> pa.Table:
        assert (
            len(exchange.unpack_messages(batches, protocol.dtype)[0])
            == {77: 2 * FAN, 78: 2}[bucket]
        )
        return protocol.answer(bucket, batches)

    protocol = exchange.first_doc_protocol()
    keys = np.array([7], np.uint64)
    route = protocol._replace(answer=check_and_respond).route(N_CHUNKS)
    occurrences = [(chunk, 1000 - chunk, 77) for chunk in range(N_CHUNKS)] + [
        (142, 5, 78),
        (143, 6, 78),
    ]
    requests = [
        route.posted(
            chunk,
            exchange.send_keys_to_buckets(
                chunk, keys, np.array([doc_id]), np.array([bucket])
            ),
        )
        for chunk, doc_id, bucket in occurrences
    ]
    responses = route.answers(
        spark.createDataFrame(pa.concat_tables(requests))
    ).toArrow()
    for chunk in range(N_CHUNKS):
        chunk_responses = route.opened(
            responses.filter(responses["receiver"].to_numpy() == chunk)
        )
        messages, buckets = exchange.unpack_messages(chunk_responses, protocol.dtype)
        assert dict(zip(buckets, messages["doc"])) == (
            {77: 857, 78: 5} if chunk >= 142 else {77: 857}
        )


@pytest.mark.parametrize(
    ("width", "chunk_bytes"), [(4, 900), (13, 4000), (13, 1 << 30)]
)
def test_relayed_repeats_match_brute_force(spark, relayed, width, chunk_bytes):
    source_words = generate_text(0, 2000).split()
    excerpts = [
        " ".join(source_words[30 * seed :][: width - 1 + seed % 3])
        for seed in range(60)
    ]
    excerpt_texts = [
        f"{generate_text(seed, seed % 11)} {excerpt}"
        for seed, excerpt in enumerate(excerpts)
    ]
    boilerplate_texts = [
        f"{generate_text(seed, 20)} {generate_text(999, 30)}"
        for seed in range(100, 160)
    ]
    rows = list(
        enumerate(
            [
                *boilerplate_texts,
                " ".join(source_words),
                *excerpt_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            -50,
        )
    )
    actual = collect_ordered(
        find_repeats(table(spark, rows), width, chunk_bytes), "kept_text"
    )
    assert [
        (text or "").encode().split() for text in actual
    ] == reference_retained_words(rows, width)


@pytest.mark.parametrize("texts", [[], [None, ""], ["nothing here occurs twice"]])
def test_texts_are_unchanged_when_relays_receive_no_requests_or_responses(
    spark, relayed, texts
):
    assert (
        collect_ordered(
            find_repeats(create_documents_df(spark, texts), 2, chunk_bytes=20),
            "kept_text",
        )
        == texts
    )


def test_relayed_plan_scans_once_and_reuses_exchanges(spark, relayed, small_dir):
    result_df = find_repeats(
        spark.read.parquet(f"{small_dir}/documents.parquet"), chunk_bytes=50_000
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("ReusedExchange")) == (
        1,
        4,
    )


def test_direct_and_relayed_exchanges_find_same_near_duplicates(spark, monkeypatch):
    similar_texts = [
        f"{generate_text(seed % 4, 200)} {generate_text(seed, 1 + seed % 60)}"
        for seed in range(10, 130)
    ]
    docs = create_documents_df(spark, [*similar_texts, *EDGE_CASE_TEXTS])
    config = SimilarityConfig(tile_bytes=20_000, tile_rows=16)
    monkeypatch.setattr(near_duplicates, "KEYS_PER_CHUNK", 1500)
    direct_components = collect_ordered(
        find_near_duplicates(docs, config), "component_id"
    )
    monkeypatch.setattr(exchange, "MAX_DIRECT_CHUNKS", 0)
    assert (
        collect_ordered(find_near_duplicates(docs, config), "component_id")
        == direct_components
    )
    assert (
        4 < len(set(direct_components[: len(similar_texts)])) < len(similar_texts) / 2
    )
