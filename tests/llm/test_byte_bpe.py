"""Tests of byte-level BPE against the tiktoken and tokenizers reference implementations."""

import base64

import pytest
import tiktoken
from hypothesis import given, settings
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm import tokenizing
from riskloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode
from riskloom.llm.queries import BYTE_TOKENIZER, MULTILINGUAL_RANKS
from riskloom.llm.tokenizing import (
    FragmentEncoder,
    build_byte_alphabet,
    token_bytes_to_string,
    get_tokenizer_path,
    token_string_to_bytes,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    any_texts,
    collect_ordered,
    create_documents_df,
    generate_text,
    tricky_texts,
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        line.split()
        for line in get_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(encoder: FragmentEncoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode([text.encode() for text in texts]).to_arrow().to_pylist()


def test_byte_alphabet_matches_reference_and_round_trips():
    assert sorted(build_byte_alphabet()) == sorted(pre_tokenizers.ByteLevel.alphabet())
    assert token_bytes_to_string(b" a\n") == "ĠaĊ"
    assert token_string_to_bytes(token_bytes_to_string(bytes(range(256)))) == bytes(
        range(256)
    )


@settings(deadline=None, max_examples=300)
@given(texts=tricky_texts | any_texts)
def test_fragment_encoding_matches_full_text_encoding(
    bpe, word_encoder, by_ranks, texts
):
    assert encode_to_lists(bpe.encoder, texts) == list(
        map(by_ranks.encode_ordinary, texts)
    )
    expected_ids = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_to_lists(word_encoder, texts) == expected_ids


def test_splitting_and_normalization_match_reference_for_low_code_points(
    bpe, word_encoder, by_ranks
):
    texts = [
        "_, a_b\t__. A_\v\n_=\u0338 _\u0301!".replace("_", chr(code_point))
        for code_point in range(0x900)
    ]
    assert encode_to_lists(bpe.encoder, texts) == list(
        map(by_ranks.encode_ordinary, texts)
    )
    expected_ids = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_to_lists(word_encoder, texts) == expected_ids


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"cd": 258,
        b"abcd": 259,
    }
    assert encode_to_lists(ByteBpe.from_ranks(ranks).encoder, ["abcd", "abcde"]) == [
        [259],
        [97, 256, 100, 101],
    ]


def test_fragment_cache_eviction_preserves_token_ids(bpe, by_ranks, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_FRAGMENTS", 10)
    for seed in range(3):
        assert encode_to_lists(bpe.encoder, [generate_text(seed, 50)]) == [
            by_ranks.encode_ordinary(generate_text(seed, 50))
        ]


def test_rejects_tokenizer_incompatible_with_fragment_encoding():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="does not split"):
        ByteBpe(tokenizer)


def test_encode_decode_round_trip(spark, bpe, by_ranks):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 250_000)]
    result = collect_ordered(
        decode(encode(create_documents_df(spark, texts), bpe), bpe),
        "ids",
        "decoded_bytes",
        "decoded_text",
    )
    assert result == [
        (by_ranks.encode_ordinary(text or ""), (text or "").encode(), text or "")
        for text in texts
    ]


def test_offsets_match_reference(spark):
    bpe = ByteBpe.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    offsets = collect_ordered(
        encode(create_documents_df(spark, EDGE_CASE_TEXTS), bpe, ["offsets"]), "offsets"
    )
    assert offsets == [
        bpe.encoder.tokenizer.encode(text or "").offsets for text in EDGE_CASE_TEXTS
    ]


def test_decodes_split_multibyte_characters_and_unknown_ids(spark, bpe, by_ranks):
    byte_ids = [by_ranks.encode_single_token(bytes([byte])) for byte in "a東".encode()]
    df = spark.createDataFrame(
        list(enumerate([byte_ids, byte_ids[:-1], None, [None, -1, 10**6]])),
        "doc_id long, ids array<int>",
    )
    assert collect_ordered(decode(df, bpe), "decoded_text", "decoded_pieces") == [
        ("a東", ["a", "", "", "東"]),
        ("a�", ["a", "", "�"]),
        ("", []),
        ("�" * 3, ["�"] * 3),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, bpe):
    # The text is corrupted on purpose.
    docs = spark.range(1).select(unhex(lit("61ff62")).cast("string").alias("text"))
    assert decode(encode(docs, bpe), bpe).first().decoded_text == "a�b"
