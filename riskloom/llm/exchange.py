"""Match billions of keys by shuffling packed arrays.

One Spark row per word would take several times the size of the text. Instead, documents are partitioned into chunks
of bounded size. Each chunk pre-aggregates by key and sends one binary message per hash bucket; each bucket compares
the records it receives and responds in the same format. A key is sent at most twice per chunk regardless of its
frequency, so even a passage shared by half of the corpus does not cause skew.

With very many chunks, messages would be nearly empty and two records per chunk would still be too many. Messages are
then routed through relays, which reduces each task's fan-out to the square root of the number of chunks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import KeyIndex, to_binary_array, distinct, mark_run_starts

MESSAGE_SCHEMA = "receiver long, sender long, payload binary"
NO_FIRST_DOC = np.iinfo(np.int64).max
# Up to this many chunks, messages hold dozens of keys and are routed directly to buckets. Does not affect results.
MAX_DIRECT_CHUNKS = 1 << 14

_KEY_DOC_DTYPE = np.dtype([("key", "<u8"), ("doc", "<i8")])


class ExchangeProtocol(NamedTuple):
    """A request/response protocol between chunks and buckets.

    Attributes:
        dtype: The record type of both requests and responses.
        key_and_rank: Extracts keys and ranks. A response may depend only on its key's min- and max-rank records.
        answer: Maps a bucket's id and request messages to its responses, at most one per sender and key. Responses
            must be safe to deliver to other chunks that sent the same key.
    """

    dtype: np.dtype | str
    key_and_rank: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    answer: Callable[[int, pa.Table], pa.Table]

    def route(self, n_chunks: int) -> "Route":
        """Choose direct or relayed routing between `n_chunks` chunks and the same number of buckets."""
        return (
            Route(self)
            if n_chunks <= MAX_DIRECT_CHUNKS
            else RelayRouter(self, math.isqrt(n_chunks - 1) + 1)
        )


@dataclass(frozen=True)
class Route:
    """Routes messages directly between chunks and buckets."""

    topic: ExchangeProtocol

    def posted(self, chunk: int, messages: pa.Table) -> pa.Table:
        """Prepare a chunk's outgoing messages for the shuffle."""
        return messages

    def answers(self, requests: DataFrame) -> DataFrame:
        """Shuffle all chunks' requests to the buckets and return the responses, with the chunk id as `receiver`."""
        return _dispatch_messages(requests, self.topic.answer)

    def opened(self, responses: pa.Table) -> pa.Table:
        """Return the responses to one chunk, with the bucket id as `sender`."""
        return responses


@dataclass(frozen=True)
class RelayRouter(Route):
    """Routes messages through one relay per group of `fan` chunks and range of `fan` buckets.

    A relay therefore receives about as much data as one chunk sends. It forwards at most two records per key to the
    buckets, and routes each response back to the chunks that sent that key. Between chunk and relay, each record
    has a `place` field holding its bucket's offset within the range.
    """

    fan: int

    def posted(self, chunk: int, messages: pa.Table) -> pa.Table:
        """Repack a chunk's messages into one message per relay."""
        records, buckets = unpack_messages(messages, self.topic.dtype, "receiver")
        return pack(
            chunk,
            chunk - chunk % self.fan + buckets // self.fan,
            self._placed(records, buckets),
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Route requests and responses through the relays. Both directions reuse the same shuffle of the requests."""
        responses = _dispatch_messages(
            _dispatch_messages(requests, self._combine), self.topic.answer
        )
        by_relay = requests.groupBy("receiver").cogroup(responses.groupBy("receiver"))
        return by_relay.applyInArrow(
            lambda key, req, resp: self._hand_back(key[0].as_py(), req, resp),
            MESSAGE_SCHEMA,
        )

    def opened(self, responses: pa.Table) -> pa.Table:
        """Regroup the relays' responses by originating bucket."""
        tagged, relays = unpack_messages(responses, self._dtype)
        by_bucket = pack(
            0, self._buckets(relays, tagged), np.ascontiguousarray(tagged["record"])
        )
        return pa.table(
            {"sender": by_bucket["receiver"], "payload": by_bucket["payload"]}
        )

    def _combine(self, relay: int, messages: pa.Table) -> pa.Table:
        tagged, _ = unpack_messages(messages, self._dtype)
        keys, ranks = self.topic.key_and_rank(tagged["record"])
        order = np.lexsort((ranks, keys, tagged["place"]))
        is_min = mark_run_starts(keys[order]) | mark_run_starts(tagged["place"][order])
        min_max = tagged[order[is_min | np.roll(is_min, -1)]]
        return pack(
            relay,
            self._buckets(relay, min_max),
            np.ascontiguousarray(min_max["record"]),
        )

    def _hand_back(
        self, relay: int, requests: pa.Table, responses: pa.Table
    ) -> pa.Table:
        (req_records, chunks), resp_records = unpack_messages(
            requests, self._dtype
        ), self._placed(*unpack_messages(responses, self.topic.dtype))
        req_keys, resp_keys = (
            self.topic.key_and_rank(x["record"])[0].astype(np.uint64)
            for x in (req_records, resp_records)
        )
        key_index = KeyIndex(distinct(resp_keys))
        resp_index = KeyIndex(
            (key_index.find(resp_keys) * self.fan + resp_records["place"]).view(
                np.uint64
            )
        )
        matches = resp_index.find(
            (key_index.find(req_keys) * self.fan + req_records["place"]).view(np.uint64)
        )
        packed_pairs = distinct((chunks << 32 | matches)[matches >= 0])
        return pack(relay, packed_pairs >> 32, resp_records[packed_pairs & 0xFFFFFFFF])

    @property
    def _dtype(self) -> np.dtype:
        return np.dtype(
            [("place", np.min_scalar_type(self.fan - 1)), ("record", self.topic.dtype)]
        )

    def _placed(self, records: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        tagged = np.empty(len(records), self._dtype)
        tagged["place"], tagged["record"] = buckets % self.fan, records
        return tagged

    def _buckets(self, relays: np.ndarray | int, tagged: np.ndarray) -> np.ndarray:
        return relays % self.fan * self.fan + tagged["place"].astype(np.int64)


def pack(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack records into one message per distinct receiver, preserving their order."""
    if np.any(receivers[1:] < receivers[:-1]):
        order = np.argsort(
            receivers.astype(np.min_scalar_type(receivers.max())), kind="stable"
        )
        receivers = receivers[order]
        records = records[order]
    starts = np.flatnonzero(mark_run_starts(receivers))
    payloads = to_binary_array(
        records, np.append(starts, len(records)) * records.itemsize
    )
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender),
            "payload": payloads,
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype | str, id_col: str = "sender"
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records in the messages, along with each record's sender or receiver, as selected by `id_col`."""
    payloads = messages["payload"].to_pylist()
    counts = np.array(list(map(len, payloads)), np.int64) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        messages[id_col].to_numpy(), counts
    )


def first_doc_protocol(to_all: bool = False) -> ExchangeProtocol:
    """Return the protocol with requests from `send_keys_to_buckets` and responses from `resolve_first_docs`."""
    return ExchangeProtocol(
        _KEY_DOC_DTYPE,
        itemgetter("key", "doc"),
        partial(resolve_first_docs, to_all=to_all),
    )


def send_keys_to_buckets(
    chunk: int, keys: np.ndarray, docs: np.ndarray, buckets: np.ndarray
) -> pa.Table:
    """Build the messages that send each key's min and max document id in this chunk to the key's bucket."""
    order = np.argsort(keys)
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    min_max = np.stack(
        [ufunc.reduceat(docs[order], starts) for ufunc in (np.minimum, np.maximum)],
        axis=1,
    )
    send_mask = np.ones(min_max.shape, bool)
    send_mask[:, 1] = min_max[:, 1] > min_max[:, 0]
    source_idx = np.repeat(order[starts], send_mask.sum(axis=1))
    return pack(
        chunk,
        buckets[source_idx],
        _build_key_doc_records(keys[source_idx], min_max[send_mask]),
    )


def resolve_first_docs(
    bucket: int, announcements: pa.Table, to_all: bool = False
) -> pa.Table:
    """Send the id of the first document containing each key to the chunks that have the key in a later document.

    With `to_all`, the first document's chunk also gets a response, so every chunk learns which of its keys are shared.
    """
    records, senders = unpack_messages(announcements, _KEY_DOC_DTYPE)
    order = np.argsort(records["key"], kind="stable")
    keys = records["key"][order]
    docs = records["doc"][order]
    senders = senders[order]
    starts = np.flatnonzero(mark_run_starts(keys))
    group_ids = np.cumsum(mark_run_starts(keys)) - 1
    first_docs = np.minimum.reduceat(docs, starts)[group_ids]
    notify_idx = np.flatnonzero(
        (np.maximum.reduceat(docs, starts)[group_ids] if to_all else docs) > first_docs
    )
    notify_idx = notify_idx[
        mark_run_starts(keys[notify_idx]) | mark_run_starts(senders[notify_idx])
    ]
    return pack(
        bucket,
        senders[notify_idx],
        _build_key_doc_records(keys[notify_idx], first_docs[notify_idx]),
    )


def lookup_first_docs(responses: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up each key's first document in a chunk's responses. `NO_FIRST_DOC` means no earlier document has it."""
    records, _ = unpack_messages(responses, _KEY_DOC_DTYPE)
    index = KeyIndex()
    _, unique_idx = index.intern(records["key"])
    return np.append(records["doc"][unique_idx], NO_FIRST_DOC)[index.find(keys)]


def _dispatch_messages(
    messages: DataFrame, answer: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Group messages by receiver, call `answer` with each receiver's id and messages, and return the responses."""
    return messages.groupBy("receiver").applyInArrow(
        lambda key, group: answer(key[0].as_py(), group), MESSAGE_SCHEMA
    )


def _build_key_doc_records(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    records = np.empty(len(keys), _KEY_DOC_DTYPE)
    records["key"], records["doc"] = keys, docs
    return records
