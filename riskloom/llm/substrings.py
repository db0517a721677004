"""Cross-document substring deduplication using fixed-block anchors.

Each document is split into blocks of half the minimum repeat length. Any repeat then contains a full block of its
earlier copy, regardless of its offset in the later one. The search has three steps:

1. Index: the blocks of all documents are the anchors, and every rolling window of that length probes them. Both
   are shuffled as four-byte fingerprints, since a false positive only adds a little work in the next step.
2. Extend: each hit is extended to the minimum repeat length, for every left/right split. Extensions are grouped
   by hash to find the first document that contains them. Unlike comparing a hit with each occurrence of its
   anchor, this stays linear when a million documents share the anchor.
3. Merge: overlapping extensions that occur in an earlier document are merged into maximal repeats and removed.

The text is shuffled once, into chunks, and all three steps reuse that shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.functions.sql import quote
from riskloom.llm import exchange
from riskloom.llm.arrays import (
    HASH_MULTIPLIER,
    KeyIndex,
    hash_to_bucket,
    window_coverage_mask,
    mix_hashes,
    lengths_to_offsets,
    mark_run_starts,
    sum_segments,
)
from riskloom.llm.batches import ID, TEXT, as_bytes, columns_except, valid_text
from riskloom.llm.words import Words
from riskloom.runtime import materialize, ship_package

CHUNK_BYTES = 4 << 20
# Per-row overhead in bytes, added to the text size when sizing chunks. This also bounds the rows per chunk.
ROW_WEIGHT = 64

_RESULT_FIELDS = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept_text string"


def find_repeats(
    docs: DataFrame, min_words: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Find the words covered by a run of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization, using hashes of at least 64 bits. Runs are
    matched against the original input, so the first copy is kept, and repeats within one document are ignored. Adds
    `n_words`, `n_removed`, `repeats` (the maximal removed word ranges, zero-based and end-exclusive) and `kept_text`
    (the text with those ranges removed, otherwise unchanged).

    A null text has no words and stays null. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. A task holds about `chunk_bytes` of text at a time, and needs roughly
    30 times that in memory.
    """
    result_schema = StructType.fromDDL(_RESULT_FIELDS)
    with_repeats = _with_repeats(docs, min_words, chunk_bytes)
    input_cols = [
        TEXT if name == quote(TEXT) else f"others.{name}"
        for name in columns_except(docs, result_schema.names)
    ]
    return with_repeats.select(*input_cols, *result_schema.names)


def remove_repeats(
    docs: DataFrame, min_words: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace each text with the `kept_text` from `find_repeats`, and drop rows that lose all of their words."""
    retained = _with_repeats(docs, min_words, chunk_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return retained.select(
        *(
            col("kept_text").alias(TEXT) if name == TEXT else f"others.{quote(name)}"
            for name in docs.columns
        )
    )


def partition_into_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Assign rows to chunks of about `chunk_bytes`. Return the rows (`chunk`, id, text, `others`) and the chunk count.

    Chunks are assigned by a hash of id and text, so they are stable across steps and task retries. If the duplicates
    of one row would overflow a chunk, rows are assigned by position instead, and the assignment is materialized.
    """
    row_hash = xxhash64(ID, TEXT)
    row_bytes = coalesce(octet_length(TEXT), lit(0)) + ROW_WEIGHT
    bytes_by_hash = docs.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("single")
    )
    n_bytes, max_duplicate_bytes = bytes_by_hash.agg(
        F.sum("total"), F.max(col("total") - col("single"))
    ).first()
    n_chunks = math.ceil((n_bytes or 1) / chunk_bytes)
    is_skewed = (max_duplicate_bytes or 0) > chunk_bytes
    if is_skewed:
        row_hash = xxhash64(monotonically_increasing_id())
    rows = docs.select(
        pmod(row_hash, lit(n_chunks)).alias("chunk"),
        col(ID).cast("long").alias(ID),
        valid_text().alias(TEXT),
        struct(*columns_except(docs, [TEXT])).alias("others"),
    )
    return materialize(rows) if is_skewed else rows, n_chunks


def _with_repeats(docs: DataFrame, min_words: int, chunk_bytes: int) -> DataFrame:
    """Run the search and return the text, the other input columns in the struct `others`, and the result columns."""
    if min_words < 1:
        raise ValueError("A repeat must have at least one word.")
    ship_package(docs.sparkSession)
    rows, n_chunks = partition_into_chunks(docs, chunk_bytes)
    anchor_route = exchange.ExchangeProtocol(
        "<u4", lambda entries: np.divmod(entries, 2), _match_anchors
    ).route(n_chunks)
    run_route = exchange.first_doc_protocol().route(n_chunks)
    search = _AnchorSearch(min_words, n_chunks, anchor_route, run_route)
    chunks = rows.groupBy("chunk")

    probes = chunks.applyInArrow(
        lambda key, chunk_docs: search.probe(key[0].as_py(), chunk_docs),
        exchange.MESSAGE_SCHEMA,
    )
    hits = anchor_route.answers(probes).groupBy("receiver")
    extensions = chunks.cogroup(hits).applyInArrow(
        lambda key, chunk_docs, messages: search.extend(
            key[0].as_py(), chunk_docs, messages
        ),
        exchange.MESSAGE_SCHEMA,
    )
    first_docs = run_route.answers(extensions).groupBy("receiver")
    schema = StructType(
        [rows.schema[TEXT], rows.schema["others"], *StructType.fromDDL(_RESULT_FIELDS)]
    )
    return chunks.cogroup(first_docs).applyInArrow(
        lambda chunk_docs, messages: search.cut(chunk_docs, messages), schema
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """Per-chunk implementation of the three search steps."""

    min_words: int
    n_buckets: int
    anchors: exchange.Route
    runs: exchange.Route

    @property
    def block(self) -> int:
        """The largest block size for which every run of `min_words` words contains a full block."""
        return (self.min_words + 1) // 2

    def probe(self, chunk_id: int, docs: pa.Table) -> pa.Table:
        """Emit each window's fingerprint, with the lowest bit clear for blocks. Two copies per fingerprint suffice."""
        words = Words(as_bytes(docs[TEXT]))
        window_starts, hashes = words.windows(self.block)
        is_unaligned = (
            window_starts - words.offsets[words.owners[window_starts]]
        ) % self.block != 0
        entries = np.sort(self._addresses(hashes) | is_unaligned)
        should_send = np.ones(len(entries), bool)
        should_send[2:] = entries[2:] >> 1 != entries[:-2] >> 1
        entries = entries[should_send]
        return self.anchors.posted(
            chunk_id,
            exchange.pack(
                chunk_id, (entries >> 32).view(np.int64), entries.astype("<u4")
            ),
        )

    def extend(self, chunk_id: int, docs: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit a key for every run of `min_words` words that contains an anchor hit."""
        docs = docs.filter(docs[ID].is_valid())
        words = Words(as_bytes(docs[TEXT]))
        window_starts, hashes = words.windows(self.block)
        fingerprints, buckets = exchange.unpack_messages(
            self.anchors.opened(hits), "<u4"
        )
        is_hit = (
            KeyIndex(buckets.view(np.uint64) << 32 | fingerprints).find(
                self._addresses(hashes)
            )
            >= 0
        )
        cumulative_hits = lengths_to_offsets(is_hit)
        heads, tails = self._runs(words, window_starts)
        has_hit = cumulative_hits[tails + 1] > cumulative_hits[heads]
        heads, tails = heads[has_hit], tails[has_hit]
        doc_ids = docs[ID].to_numpy()[words.owners[window_starts[heads]]]
        # Derive the bucket from a second hash, so the collision probability does not grow with the corpus.
        buckets = hash_to_bucket(
            _hash_run_keys(hashes[tails], ~hashes[heads]), self.n_buckets
        )
        messages = exchange.send_keys_to_buckets(
            chunk_id, _hash_run_keys(hashes[heads], hashes[tails]), doc_ids, buckets
        )
        return self.runs.posted(chunk_id, messages)

    def cut(self, docs: pa.Table, first_docs: pa.Table) -> pa.Table:
        """Merge the runs that occur in an earlier document into maximal repeats, and remove them from the texts."""
        texts = as_bytes(docs[TEXT])
        words = Words(texts)
        window_starts, hashes = words.windows(self.block)
        heads, tails = self._runs(words, window_starts)
        doc_ids = (
            docs[ID]
            .fill_null(np.iinfo(np.int64).min)
            .to_numpy()[words.owners[window_starts[heads]]]
        )
        is_duplicate = (
            exchange.lookup_first_docs(
                self.runs.opened(first_docs),
                _hash_run_keys(hashes[heads], hashes[tails]),
            )
            < doc_ids
        )
        is_removed = window_coverage_mask(
            window_starts[heads[is_duplicate]], self.min_words, len(words)
        )

        merges_with_next = (
            is_removed[:-1] & is_removed[1:] & (words.owners[:-1] == words.owners[1:])
        )
        starts = np.flatnonzero(is_removed & ~np.append(False, merges_with_next))
        inclusive_ends = np.flatnonzero(
            is_removed & ~np.append(merges_with_next, False)
        )
        doc_starts = words.offsets[words.owners[starts]]
        offsets = np.searchsorted(starts, words.offsets)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, inclusive_ends + 1 - doc_starts], ["start", "end"]
        )
        for doc_index in np.flatnonzero(np.diff(offsets)):
            doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
            texts[doc_index] = _remove_word_ranges(
                words, doc_index, starts[doc_slice], inclusive_ends[doc_slice]
            )
        retained_texts = pa.array(
            texts, pa.binary(), mask=docs[TEXT].is_null().to_numpy()
        )
        return pa.table(
            {
                TEXT: docs[TEXT],
                "others": docs["others"],
                "n_words": words.counts,
                "n_removed": sum_segments(is_removed, words.offsets),
                "repeats": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), spans
                ),
                "kept_text": retained_texts.cast(pa.string()),
            }
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each window's bucket (high 32 bits) and fingerprint (low 32 bits), leaving the lowest bit clear."""
        return (
            hash_to_bucket(hashes, self.n_buckets).view(np.uint64) << 32
            | hashes & 0xFFFFFFFE
        )

    def _runs(
        self, words: Words, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first (head) and last (tail) window index of each `min_words`-word run. Together they cover it."""
        tail_offset = self.min_words - self.block
        doc_indices = words.owners[window_starts]
        heads = np.flatnonzero(
            doc_indices[: max(len(doc_indices) - tail_offset, 0)]
            == doc_indices[tail_offset:]
        )
        return heads, heads + tail_offset


def _hash_run_keys(head_hashes: np.ndarray, tail_hashes: np.ndarray) -> np.ndarray:
    return mix_hashes(head_hashes * HASH_MULTIPLIER + tail_hashes)


def _match_anchors(bucket: int, probes: pa.Table) -> pa.Table:
    """Return to each chunk those of its fingerprints that are a block somewhere, and occur at least twice."""
    entries, senders = exchange.unpack_messages(probes, "<u4")
    sorted_entries = np.sort(entries.astype(np.uint64) << 32 | senders.view(np.uint64))
    group_starts = np.flatnonzero(mark_run_starts(sorted_entries >> 33))
    group_sizes = np.diff(group_starts, append=len(sorted_entries))
    is_block = (sorted_entries[group_starts] >> 32) & 1 == 0
    hits = sorted_entries[np.repeat(is_block & (group_sizes > 1), group_sizes)]
    replies = np.sort(hits << 32 | (hits >> 33) << 1)
    replies = replies[mark_run_starts(replies)]
    return exchange.pack(bucket, (replies >> 32).view(np.int64), replies.astype("<u4"))


def _remove_word_ranges(
    words: Words, doc_index: int, starts: np.ndarray, inclusive_ends: np.ndarray
) -> bytes:
    """Remove word ranges from a text, each with its trailing whitespace, or leading whitespace if it ends the text."""
    pieces = []
    pos = words.text_starts[doc_index]
    text_end = words.text_starts[doc_index + 1] - 1
    for first_word, last_word in zip(starts, inclusive_ends):
        pieces.append(words.data[pos : words.starts[first_word]])
        if last_word + 1 == words.offsets[doc_index + 1]:
            return b"".join(pieces).rstrip()
        pos = words.starts[last_word + 1]
    return b"".join([*pieces, words.data[pos:text_end]])
