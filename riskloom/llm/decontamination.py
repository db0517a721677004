"""Benchmark decontamination: query a BM25 index with each training passage and verify hits by word n-gram overlap."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import (
    KeyIndex,
    Ragged,
    window_coverage_mask,
    distinct,
    hash_windows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from riskloom.llm.batches import TEXT, annotate, columns_except, share
from riskloom.llm.bm25 import Bm25Index, Collection
from riskloom.llm.words import Words, segment_words
from riskloom.operators.bloom import BloomFilter
from riskloom.operators.cohorts import union_all
from riskloom.operators.joins import (
    BLOOM_LIMIT_SETTING,
    Lookup,
    join_lookups,
    get_size_limit,
)
from riskloom.runtime import materialize, ship_package
from riskloom.sources.tables import materialize_as_parquet

# Maximum bytes of item text per broadcast index. Larger benchmarks are sharded across several indexes.
INDEX_BYTES = 8 << 20


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding that a passage contains a test item. Matching ignores case and punctuation.

    Attributes:
        gram_words: The n-gram size. An item's word overlaps if it is part of an n-gram that also occurs in the
            passage. A shorter question or answer must match in full.
        min_overlap: The minimum fraction of overlapping words for the question or the answer to count as leaked.
        min_words: The minimum total number of overlapping words, which rules out short answers and stock phrases.
            Shorter items could occur in any prose, so they only match when they span one or more whole lines.
        run_words: An item also counts as leaked, regardless of overlap, if the passage contains this many
            consecutive words of it. The run may continue from the question into the answer.
        passage_words: The passage length in words. The stride is half of this, so a leak no longer than the stride
            is fully contained in one passage.
    """

    gram_words: int = 5
    min_overlap: float = 0.6
    min_words: int = 10
    run_words: int = 13
    passage_words: int = 2048

    @property
    def half_run_words(self) -> int:
        """The minimum length of the longer part of a run that is split between question and answer."""
        return math.ceil(self.run_words / 2)

    @property
    def term_words(self) -> int:
        """The n-gram size used for retrieval. Every overlap contains such an n-gram, as does a run's longer half."""
        return min(self.gram_words, self.half_run_words)


class Leak(NamedTuple):
    """A test item found in a text. The matching words lie in the word offset range [`start`, `end`)."""

    item_id: Any
    score: float
    question_overlap: float
    answer_overlap: float
    start: int
    end: int


class BenchmarkIndex:
    """A set of test items, indexed for retrieval and stored in full for verification.

    Questions and answers are separate BM25 entries. Terms are word n-grams, as in verification, and each passage is
    a query. An entry's threshold is the lowest score a leak can get for it, so retrieval has no false negatives.
    """

    def __init__(
        self,
        items: pa.Table,
        criteria: LeakCriteria,
        collection: Collection | None = None,
    ):
        self._criteria = criteria
        self._ids = items["item_id"].to_pylist()
        words = _tokenize_items(items)
        self._parts = Ragged(words.hashes, words.offsets)
        min_ngrams = _min_shared_ngrams(words.counts, criteria)
        indexed = np.flatnonzero(min_ngrams)
        self._item_of = indexed // 2
        self._widths = sorted(
            {
                criteria.term_words,
                *np.minimum(words.counts[indexed], criteria.term_words).tolist(),
            }
        )
        self._index = Bm25Index(
            _build_index_entries(words, criteria),
            min_places=min_ngrams[indexed],
            collection=collection,
        )

    def leaks(self, texts: Sequence[bytes]) -> list[list[Leak]]:
        """Return each text's leaks, one per item, from the passage with the highest overlap (the first on ties)."""
        passages, text_ids, starts = _split_passages(texts, self._criteria)
        line_offsets = cache(
            lambda text_id: segment_words(texts[text_id].splitlines()).offsets
        )
        best: list[dict[int, Leak]] = [{} for _ in texts]
        for passage_id, hits in groupby(
            self._retrieve(passages).items(), key=lambda hit: hit[0][0]
        ):
            text_id = text_ids[passage_id]
            passage = _Passage(
                passages.row(passage_id),
                int(starts[passage_id]),
                partial(line_offsets, text_id),
            )
            for (_, item), score in hits:
                if leak := self._confirm(passage, item, score):
                    best[text_id][item] = max(
                        best[text_id].get(item, leak), leak, key=lambda x: sum(x[2:4])
                    )
        return [[by_item[item] for item in sorted(by_item)] for by_item in best]

    def search(self, queries: Ragged) -> tuple[np.ndarray, ...]:
        """Run each row of terms as a query and return the query index, item index and relative score of every hit."""
        terms = self._index.term_numbers(queries.values)
        query_ids, entries, scores = self._index.search(
            offsets_to_segment_ids(queries.offsets)[terms >= 0], terms[terms >= 0], 1.0
        )
        return (
            query_ids,
            self._item_of[entries],
            (scores * self._index.units[entries]).clip(max=1),
        )

    def _retrieve(self, passages: Ragged) -> dict[tuple[int, int], float]:
        """Query the index with every passage and return the best score per (passage, item), sorted by that key."""
        passage_ids, items, scores = self.search(
            _build_query_terms(passages, self._widths)
        )
        return dict(
            sorted(zip(zip(passage_ids.tolist(), items.tolist()), scores.tolist()))
        )

    def _confirm(self, passage: "_Passage", item: int, score: float) -> Leak | None:
        criteria = self._criteria
        parts = (self._parts.row(2 * item), self._parts.row(2 * item + 1))
        item_words = np.concatenate(parts)
        counts = []
        bounds = []
        for part in parts:
            width = min(criteria.gram_words, len(part))
            part_starts, text_starts = passage.shared(part, width)
            counts.append(
                np.count_nonzero(window_coverage_mask(part_starts, width, len(part)))
            )
            bounds += [*text_starts, *(text_starts + width)]
        overlaps = [count / max(len(part), 1) for count, part in zip(counts, parts)]
        _, run_starts = passage.shared(item_words, criteria.run_words)
        if len(item_words) < criteria.min_words:
            bounds = passage.lines_filled_by(item_words)
        elif len(run_starts):
            bounds += run_starts[0], run_starts[-1] + criteria.run_words
        elif max(overlaps) < criteria.min_overlap or sum(counts) < criteria.min_words:
            return None
        return (
            Leak(
                self._ids[item],
                round(score, 9),
                *overlaps,
                int(min(bounds)),
                int(max(bounds)),
            )
            if bounds
            else None
        )


class _Passage:
    """A text's word hashes from offset `start`. `line_offsets` returns the word offsets of its line boundaries."""

    def __init__(
        self, hashes: np.ndarray, start: int, line_offsets: Callable[[], np.ndarray]
    ):
        self._grams = cache(partial(hash_windows, hashes))
        self._start = start
        self._line_edges = line_offsets

    def shared(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets, in `words` and in the text, of the shared n-grams of size `width`."""
        item_ngrams = hash_windows(words, width)
        ngrams = self._grams(width)
        is_shared = KeyIndex(distinct(item_ngrams)).find(ngrams) >= 0
        return np.flatnonzero(
            np.isin(item_ngrams, ngrams[is_shared])
        ), self._start + np.flatnonzero(is_shared)

    def lines_filled_by(self, words: np.ndarray) -> list[int]:
        """Return the start and end of the first match of `words` that spans whole lines, or an empty list."""
        for start in self.shared(words, len(words))[1]:
            if np.isin([start, start + len(words)], self._line_edges()).all():
                return [start, start + len(words)]
        return []


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array with one `Leak` struct per item found in any passage.

    `items` has the columns `item_id`, `question` and `answer`. A null question or answer is treated as empty and has
    overlap 0, and an item without words never matches. Identical items are all reported, ordered by id. A text is
    clean if it is null, has no words, or there are no items. No shuffle is needed if the items fit in one index.
    """
    annotated = _with_leaks(docs, items, criteria, index_bytes)
    columns = [
        f"row.{name}" for name in columns_except(docs, ["contaminated", "leaks"])
    ]
    return annotated.select(
        *columns,
        (size("leaks") > 0).alias("contaminated"),
        sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows in which `find_leaks` finds no leaks, with their columns unchanged."""
    return (
        _with_leaks(docs, items, criteria, index_bytes)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def _tokenize_items(items: pa.Table) -> Words:
    pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    return segment_words([text.encode() for pair in pairs for text in pair])


def _build_index_entries(parts: Words, criteria: LeakCriteria) -> Ragged:
    """Return the n-grams of each question or answer to index. One shorter than the n-gram size is a single term."""
    indexed = np.flatnonzero(_min_shared_ngrams(parts.counts, criteria))
    widths = np.minimum(parts.counts[indexed], criteria.term_words)
    ngram_counts = parts.counts[indexed] - widths + 1
    starts = ranges(parts.offsets[indexed], ngram_counts)
    ngrams = np.zeros(ngram_counts.sum(), np.uint64)
    for width in np.unique(widths).tolist():
        has_width = np.repeat(widths == width, ngram_counts)
        ngrams[has_width] = hash_windows(parts.hashes, width)[starts[has_width]]
    return Ragged(ngrams, lengths_to_offsets(ngram_counts))


def _split_passages(
    texts: Sequence[bytes], criteria: LeakCriteria
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each passage's word hashes, text index and starting word offset. Every text has at least one passage."""
    words = segment_words(texts)
    stride = criteria.passage_words // 2
    n_passages = np.maximum((words.counts - 1) // stride, 1)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(n_passages))
    starts = stride * ranges(0, n_passages)
    lengths = np.minimum(words.counts[text_ids] - starts, 2 * stride)
    return (
        Ragged(
            words.hashes[ranges(words.offsets[text_ids] + starts, lengths)],
            lengths_to_offsets(lengths),
        ),
        text_ids,
        starts,
    )


def _build_query_terms(passages: Ragged, widths: Sequence[int]) -> Ragged:
    """Return each passage's query terms: its n-grams of every size in `widths`."""
    ngram_counts = np.maximum(
        np.diff(passages.offsets)[:, None] - np.array(widths) + 1, 0
    )
    offsets = lengths_to_offsets(ngram_counts.ravel())
    terms = np.zeros(offsets[-1], np.uint64)
    for width, counts, starts in zip(
        widths, ngram_counts.T, offsets[:-1].reshape(ngram_counts.shape).T, strict=True
    ):
        terms[ranges(starts, counts)] = hash_windows(passages.values, width)[
            ranges(passages.offsets[:-1], counts)
        ]
    return Ragged(terms, offsets[:: len(widths)])


def _min_shared_ngrams(lengths: np.ndarray, criteria: LeakCriteria) -> np.ndarray:
    """Return each part's shared n-gram threshold, or 0 if it is not indexed. Every leak meets it for at least one part.

    `lengths` alternates between questions and answers. A very short part, such as the answer "yes", occurs in many
    texts but is not a leak on its own. Its item is retrieved by the remaining words that the other part must match.
    """
    other_idx = np.arange(len(lengths)) ^ 1
    other_lengths = lengths[other_idx]
    min_words = np.minimum(criteria.min_words, lengths + other_lengths)
    is_short = (lengths < other_lengths) & (
        lengths < np.minimum(criteria.term_words, min_words)
    )
    n_words = np.where(
        is_short[other_idx],
        min_words - other_lengths,
        (criteria.min_overlap * lengths).astype(np.int64),
    )
    min_ngrams = np.minimum(
        -(-n_words // criteria.term_words),
        criteria.half_run_words - criteria.term_words + 1,
    )
    return np.where(is_short | (lengths == 0), 0, np.maximum(min_ngrams, 1))


def _with_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria, index_bytes: int
) -> DataFrame:
    """Return each input row as a `row` struct, along with its `leaks`."""
    parts = [
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("question", "answer")
    ]
    items = items.select("item_id", *parts).distinct()
    n_bytes = (
        items.agg(
            F.sum(octet_length("question") + octet_length("answer") + 32)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / index_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    match_fields = "score: double, question_overlap: double, answer_overlap: double, start: long, end: long"
    schema = f"leaks array<struct<item_id: {id_type}, {match_fields}>>"
    rows = docs.select(struct("*").alias("row"), TEXT)

    def annotate_leaks(texts: DataFrame, index: Broadcast[BenchmarkIndex]) -> DataFrame:
        return annotate(texts, lambda batch: [index.value.leaks(batch)], schema)

    if n_shards == 1:
        return annotate_leaks(rows, _broadcast_index(items, criteria))
    shards = _ShardedIndex(items, criteria, n_shards)
    digest = sha2(TEXT, 256).alias("digest")
    candidates = shards.suspects(docs.select(TEXT))
    hits = shards.each(
        candidates,
        lambda df, index: annotate_leaks(df, index).select(digest, explode("leaks")),
    )
    leaks_by_text = materialize(
        hits.groupBy("digest").agg(collect_set("col").alias("leaks"))
    )
    joined = join_lookups(
        rows.select("row", digest), [Lookup.measured(leaks_by_text, "digest")]
    )
    return joined.withColumn("leaks", coalesce("leaks", array()))


def _broadcast_index(
    items: DataFrame, criteria: LeakCriteria, collection: Collection | None = None
) -> Broadcast[BenchmarkIndex]:
    return share(
        items.sparkSession,
        BenchmarkIndex(items.toArrow().sort_by("question"), criteria, collection),
    )


class _ShardedIndex:
    """A benchmark hash-partitioned into index shards that produce the same scores as a single index.

    The number of corpus scans is independent of the number of shards. Each shard receives only the passage terms
    in its vocabulary, and reads a full text only if one of the text's passages has a hit in that shard.
    """

    def __init__(self, items: DataFrame, criteria: LeakCriteria, n_shards: int):
        def compute_term_stats(shard: pa.Table) -> pa.Table:
            parts = _tokenize_items(shard)
            n_entries, n_positions, terms, doc_freqs = Collection.of(
                _build_index_entries(parts, criteria)
            )
            is_first = np.arange(len(terms)) == 0
            counts = {
                "n_holders": doc_freqs,
                "n_entries": is_first * n_entries,
                "n_places": is_first * n_positions,
            }
            width = parts.counts[_min_shared_ngrams(parts.counts, criteria) > 0].min(
                initial=criteria.term_words
            )
            shard_ids = pa.repeat(shard["index"][0], len(terms))
            widths = np.full(len(terms), width)
            return pa.table(
                {
                    "index": shard_ids,
                    "term": terms.view(np.int64),
                    **counts,
                    "min_width": widths,
                }
            )

        ship_package(items.sparkSession)
        items = materialize_as_parquet(
            items.withColumn("index", pmod(xxhash64(*items.columns), lit(n_shards))),
            "index",
        )
        schema = "index long, term long, n_holders long, n_entries long, n_places long, min_width long"
        stats = items.groupBy("index").applyInArrow(compute_term_stats, schema)
        stats = materialize(
            stats.withColumn(
                "n_holders", F.sum("n_holders").over(Window.partitionBy("term"))
            )
        )
        *totals, min_width = (
            stats.agg(F.sum("n_entries"), F.sum("n_places"), F.min("min_width"))
            .fillna(0)
            .first()
        )

        def build_shard(shard_id: int) -> Broadcast[BenchmarkIndex]:
            freqs = (
                stats.filter(col("index") == shard_id)
                .select("term", "n_holders")
                .toArrow()
            )
            collection = Collection(
                *totals,
                freqs["term"].to_numpy().view(np.uint64),
                freqs["n_holders"].to_numpy(),
            )
            return _broadcast_index(
                items.filter(col("index") == shard_id), criteria, collection
            )

        self._indexes = list(map(build_shard, range(n_shards)))
        self._homes = stats.select("term", "index")
        self._criteria = criteria
        self._widths = range(min_width or criteria.term_words, criteria.term_words + 1)

    def each(
        self,
        df: DataFrame,
        func: Callable[[DataFrame, Broadcast[BenchmarkIndex]], DataFrame],
    ) -> DataFrame:
        """Apply `func` to each shard's rows and index. Shards run sequentially, so a worker holds one at a time."""
        staged = materialize_as_parquet(df, "index")
        results = (
            func(staged.filter(col("index") == i), index)
            for i, index in enumerate(self._indexes)
        )
        return union_all(map(materialize, results))

    def suspects(self, texts: DataFrame) -> DataFrame:
        """Return each distinct candidate text with the `index` of every shard in which it has a hit.

        Texts are keyed by hash until they are joined back. A collision only merges their terms, so no hit is lost.
        """

        def retrieve(queries: DataFrame, index: Broadcast[BenchmarkIndex]) -> DataFrame:
            def filter_matching(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    terms, offsets = Ragged.from_arrow(batch["terms"], 0)
                    query_ids, _, _ = index.value.search(
                        Ragged(terms.view(np.uint64), offsets)
                    )
                    yield batch.select(["ticket", "index"]).take(distinct(query_ids))

            return queries.mapInArrow(filter_matching, "ticket long, index long")

        texts = texts.withColumn("ticket", xxhash64(TEXT))
        candidates = (
            self.each(self._routed_queries(texts), retrieve)
            .groupBy("ticket")
            .agg(collect_set("index"))
        )
        lookup = Lookup.measured(
            materialize(candidates.toDF("ticket", "indexes")), "ticket"
        )
        return (
            join_lookups(texts, [lookup], "inner")
            .distinct()
            .select(TEXT, explode("indexes").alias("index"))
        )

    def _routed_queries(self, texts: DataFrame) -> DataFrame:
        """Return the `terms` that each passage shares with each `index`, prefiltered with a Bloom filter."""
        criteria, widths = self._criteria, self._widths

        def build_passage_queries(batch: list[bytes]) -> list[pa.ListArray]:
            passages, text_ids, _ = _split_passages(batch, criteria)
            terms, offsets = _build_query_terms(passages, widths)
            queries = Ragged(terms.view(np.int64), offsets).to_arrow()
            return [
                Ragged(queries, lengths_to_offsets(np.bincount(text_ids))).to_arrow()
            ]

        queries = annotate(texts, build_passage_queries, "queries array<array<long>>")
        queries = queries.select(
            "ticket", posexplode("queries").alias("passage", "terms")
        )
        terms = queries.select("ticket", "passage", explode("terms").alias("term"))
        bloom = BloomFilter.within(
            self._homes.count(), get_size_limit(texts.sparkSession, BLOOM_LIMIT_SETTING)
        )
        terms = materialize(
            bloom.screen(terms, self._homes, "term") if bloom else terms
        )
        routed = join_lookups(terms, [Lookup.measured(self._homes, "term")], "inner")
        return routed.groupBy("index", "ticket", "passage").agg(
            collect_set("term").alias("terms")
        )
