"""Byte-level BPE: encoding text to token ids with character offsets, and decoding token ids to bytes and text."""

import base64
import codecs
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from riskloom.llm.arrays import (
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_slices,
)
from riskloom.llm.batches import BATCH_BYTES, annotate, columns_except, share
from riskloom.llm.tokenizing import (
    FragmentEncoder,
    token_bytes_to_string,
    token_string_to_bytes,
)

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OUTPUT_TYPES = {
    "ids": "array<int>",
    "packed_ids": "binary",
    "offsets": "array<struct<start: long, end: long>>",
    "decoded_bytes": "binary",
}


class ByteBpe:
    """A byte-level BPE vocabulary, with an encoder from the `tokenizers` library and an id-to-bytes lookup table."""

    def __init__(self, tokenizer: Tokenizer):
        self.encoder = FragmentEncoder(tokenizer.to_str())
        tokens = {
            token_id: token_string_to_bytes(token)
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        tokens |= {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._unknown = max(tokens) + 1
        lookup = [
            tokens.get(token_id, "�".encode()) for token_id in range(self._unknown + 1)
        ]
        self._bytes = Ragged(
            np.frombuffer(b"".join(lookup), np.uint8),
            lengths_to_offsets(list(map(len, lookup))),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a `tokenizers` JSON file, or a `.tiktoken` ranks file that is compatible with `SPLIT_PATTERN`."""
        if Path(path).suffix == ".json":
            return cls(Tokenizer.from_file(str(path)))
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "ByteBpe":
        """Build a tokenizer that always merges the adjacent pair whose concatenated bytes have the lowest rank."""
        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (token_bytes_to_string(parts[0]), token_bytes_to_string(parts[1]))
            for parts in splits
            if len(parts) == 2
        ]
        vocabulary = {
            token_bytes_to_string(token): rank for token, rank in ranks.items()
        }
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer)

    def token_bytes(self, ids: np.ndarray) -> Ragged:
        """Return the bytes of each token id. Out-of-vocabulary ids map to U+FFFD."""
        return self._bytes.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )

    def joined_bytes(self, ids: Ragged) -> pa.BinaryArray:
        """Return the concatenated token bytes for each row of ids."""
        tokens = self.token_bytes(ids.values)
        return to_binary_array(tokens.values, tokens.offsets[ids.offsets])

    def pieces(self, ids: Ragged) -> pa.ListArray:
        """Decode each token id to a string. A character split across tokens is assigned to the last of them."""
        tokens = to_binary_array(*self.token_bytes(ids.values)).to_pylist()
        rows = [
            _decode_token_pieces(tokens[start:end])
            for start, end in zip(ids.offsets, ids.offsets[1:])
        ]
        return pa.array(rows, pa.list_(pa.string()))

    def character_offsets(self, texts: Sequence[bytes], ids: Ragged) -> pa.ListArray:
        """Return the start (inclusive) and end (exclusive) character offsets of each token in `texts`."""
        is_char_start = (np.frombuffer(b"".join(texts), np.uint8) & 0xC0) != 0x80
        n_chars = lengths_to_offsets(is_char_start)
        byte_offsets = lengths_to_offsets(np.diff(self._bytes.offsets)[ids.values])
        text_starts = n_chars[byte_offsets[ids.offsets]][
            offsets_to_segment_ids(ids.offsets)
        ]
        starts = n_chars[byte_offsets[:-1] + 1] - 1 - text_starts
        ends = n_chars[byte_offsets[1:]] - text_starts
        return Ragged(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), ids.offsets
        ).to_arrow()


def encode(
    docs_df: DataFrame, bpe: ByteBpe, outputs: Sequence[str] = ("ids",)
) -> DataFrame:
    """Tokenize each text without truncation and add the columns listed in `outputs`. Null or empty text has no tokens.

    - `ids`: the token ids.
    - `packed_ids`: the token ids packed as little-endian unsigned 32-bit integers.
    - `offsets`: each token's zero-based character span. A character split across tokens is included in each span.
    - `decoded_bytes`: the bytes that `decode` returns for the ids, for checking a round trip without a second pass.
    """
    broadcast_bpe = share(docs_df.sparkSession, bpe)

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        ids = broadcast_bpe.value.encoder.encode(texts)
        output_builders = {
            "ids": ids.to_arrow,
            "packed_ids": lambda: to_binary_array(
                ids.values.astype("<u4"), 4 * ids.offsets
            ),
            "offsets": lambda: broadcast_bpe.value.character_offsets(texts, ids),
            "decoded_bytes": lambda: broadcast_bpe.value.joined_bytes(ids),
        }
        return [output_builders[name]() for name in outputs]

    return annotate(
        docs_df,
        encode_batch,
        ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs),
    )


def decode(df: DataFrame, bpe: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """Decode the token ids in `ids_col` and add the results as columns. Spark prunes any that are unused.

    `decoded_bytes` holds the concatenated token bytes. `decoded_text` decodes them as UTF-8, so a character split
    across tokens is restored, and an incomplete character becomes U+FFFD. `decoded_pieces` splits that text by
    token, assigning a split character to the token that completes it. A null list is treated as empty, and a null
    or unknown id decodes to U+FFFD.
    """
    broadcast_bpe = share(df.sparkSession, bpe)

    def apply_decoder(
        decode_fn: Callable[[ByteBpe, Ragged], pa.Array], result_type: str
    ) -> Column:
        @arrow_udf(result_type)
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in iter_batch_slices(
                    batch.value_lengths().fill_null(0).to_numpy(), BATCH_BYTES // 4
                ):
                    yield decode_fn(
                        broadcast_bpe.value,
                        Ragged.from_arrow(batch[chunk], null_value=-1),
                    )

        return decode_batches(ids_col)

    decoded_bytes = apply_decoder(ByteBpe.joined_bytes, "binary")
    results = {
        "decoded_bytes": decoded_bytes,
        "decoded_text": make_valid_utf8(decoded_bytes.cast("string")),
        "decoded_pieces": apply_decoder(ByteBpe.pieces, "array<string>"),
    }
    return df.select(
        *columns_except(df, results),
        *(column.alias(name) for name, column in results.items()),
    )


def _decode_token_pieces(tokens: list[bytes]) -> list[str]:
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    return [
        decoder.decode(token, final=position == len(tokens))
        for position, token in enumerate(tokens, 1)
    ]


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes by rank until two parts remain; more remain if the token is unreachable by merging.

    Wherever the token is produced in a text, no merge crosses its boundaries, so its final merge is always this pair.
    """
    parts = [token[position : position + 1] for position in range(len(token))]
    while len(parts) > 2:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        best_pair = min(
            (pair for pair in pairs if pair in ranks), key=ranks.get, default=None
        )
        if best_pair is None:
            break
        position = pairs.index(best_pair)
        parts[position : position + 2] = [best_pair]
    return parts
