"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures, verified on full shingle sets.

1. Documents with identical shingle sets are linked up front, and one representative of each set is processed further.
2. Each multi-index key maps to a bucket (the `hub` column), identified by the smallest document id with that key. A
   document belongs to the buckets of all its keys, so two signatures within the Hamming radius always share a bucket.
3. Hot buckets are pruned in linear time. Each member is compared, in one small tile, with the nearest representative
   of its hot buckets, which connects large clusters of near-duplicates. Members that share too few shingles with
   other components are then removed, which eliminates large groups that have only a passage in common.
4. The members of each bucket are compared in tiles that contain only the low bits of their signatures, not the text.
5. Independently of its buckets, each document is assigned to one block, so a pair maps to a single tile no matter how
   many buckets it shares. A document is shuffled only to the blocks where it has a neighbour within the radius: first
   as a parity sketch, then as text only if a candidate pair passes that filter.

No stage outputs candidate pairs, no size is capped, and no edge within the radius is lost.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.llm import exchange
from riskloom.llm.arrays import (
    Ragged,
    to_binary_array,
    hash_to_bucket,
    distinct,
    mix_hashes,
    sum_segments,
)
from riskloom.llm.batches import ID, TEXT, annotate, as_bytes, text_or_empty
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import MultiIndex, shingle_sets
from riskloom.llm.pair_tests import (
    BitPlanes,
    ExactShingleSets,
    ParitySketches,
    meets_jaccard_threshold,
)
from riskloom.llm.tiles import (
    assign_blocks,
    hash_to_block,
    assign_tile,
    map_tiles,
    iter_unconnected_pairs,
    partner_ranges,
)
from riskloom.operators.joins import Lookup, join_lookups, semi_join_members
from riskloom.runtime import materialize

KEYS_PER_CHUNK = 1_000_000
# Per-row overhead added to the text size when sizing chunks.
ROW_BYTES = 1024
# The first pass over hot buckets shrinks tiles by this factor. Members are not replicated in that pass, so smaller
# tiles only reduce the number of comparisons.
INITIAL_PREFIX_PLACEHOLDER = 2
MAX_MISS_PROBABILITY = 1e-5

# `version` is a hash of the text that distinguishes rows with the same id.
_TEXT_KEY = [ID, "version"]
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, planes array<long>, parity array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        index: Multi-index over the MinHash signatures. Its radius must be large enough for `min_percent`.
        tile_bytes: Approximate maximum bytes of text on each side of a tile.
        tile_rows: Approximate maximum number of documents on each side of a tile. Smaller tiles reduce task skew
            but replicate more rows.
    """

    shingle_words: int = 5
    min_percent: int = 80
    index: MultiIndex = MultiIndex()
    tile_bytes: int = 4 << 20
    tile_rows: int = 256

    def __post_init__(self):
        if self.index.miss_probability(self.min_percent / 100) > MAX_MISS_PROBABILITY:
            raise ValueError(
                f"The index's radius is too small for a similarity of {self.min_percent}%."
            )

    def weight(self, n_bytes: Column) -> Column:
        """Return a document's effective size in bytes, so that blocks respect both `tile_bytes` and `tile_rows`."""
        return greatest(n_bytes, lit(math.ceil(self.tile_bytes / self.tile_rows)))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per row.

    Texts that are null or contain no words match nothing. Rows with the same id are treated as one document, which
    matches whatever any of its texts matches. Rows with a null id have no component and are kept. Other columns are
    dropped. The threshold is inclusive, and a pair exactly at it is missed with probability `index.miss_probability`:
    2e-7 with the defaults, and far lower for more similar pairs.
    """
    texts = docs.select(col(ID).cast("long").alias(ID), text_or_empty().alias(TEXT))
    texts = texts.withColumn("version", xxhash64(TEXT))
    sketches = _compute_sketches(texts, similarity)
    valid = sketches.filter(col(ID).isNotNull() & (col("n_shingles") > 0))

    first_doc = F.min(
        struct(*_TEXT_KEY, "n_bytes", "n_shingles", "signature", "planes", "parity")
    ).alias("first")
    digest_groups = materialize(
        valid.groupBy("digest").agg(first_doc, F.count("*").alias("n_copies"))
    )
    duplicates = digest_groups.filter("n_copies > 1").select(
        "digest", col(f"first.{ID}").alias("root")
    )
    edges = join_lookups(
        valid.select("digest", ID), [Lookup.measured(duplicates, "digest")], "inner"
    ).select(ID, "root")

    candidates = _find_candidates(digest_groups.select("first.*"), similarity.index)
    candidates, edges = _prune_hot_buckets(candidates, edges, texts, similarity)
    roots = connected_components(
        edges.union(_find_edges_within_buckets(candidates, texts, similarity))
    )
    result = sketches.select(ID, "n_shingles").join(roots.toDF(ID, "root"), ID, "left")
    return result.select(
        ID,
        "n_shingles",
        coalesce("root", ID).alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with its columns unchanged.

    Rows that share a kept id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    duplicate_ids = find_near_duplicates(docs, similarity).filter("NOT kept").select(ID)
    rows = docs.filter(col(ID).isNotNull()).select(ID, struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy(ID).orderBy(col(f"row.{TEXT}").asc_nulls_last())
    )
    deduplicated = rows.withColumn("place", row_number).filter("place = 1")
    return (
        deduplicated.join(duplicate_ids, ID, "left_anti")
        .select("row.*")
        .union(docs.filter(col(ID).isNull()))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each row's shingle count, 128-bit shingle set digest, MinHash signature and parity sketch."""

    def sketch_batch(batch: list[bytes]) -> tuple:
        sets = shingle_sets(batch, similarity.shingle_words)
        digests = np.stack(
            [
                sum_segments(hashes, sets.offsets)
                for hashes in (sets.values, mix_hashes(sets.values))
            ],
            axis=1,
        )
        signatures = similarity.index.signatures(sets)
        planes = BitPlanes.pack(signatures).to_arrow()
        parities = ParitySketches.pack(sets).to_arrow()
        return (
            np.diff(sets.offsets),
            _pack_matrix(digests),
            _pack_matrix(signatures),
            planes,
            parities,
        )

    sketches = annotate(texts, sketch_batch, _SKETCH_SCHEMA)
    return materialize(
        sketches.withColumn("n_bytes", octet_length(TEXT).cast("long")).drop(TEXT)
    )


def _find_candidates(sketches: DataFrame, index: MultiIndex) -> DataFrame:
    """Materialize the distinct `sketches` that share a key with another document, with their bucket ids in `hubs`."""
    n_chunks = math.ceil(max(sketches.count(), 1) * index.n_keys / KEYS_PER_CHUNK)
    chunks = sketches.select(
        *_TEXT_KEY,
        "signature",
        hash_to_block(_text_key_hash(), lit(n_chunks)).alias("chunk"),
    )
    chunks = chunks.groupBy("chunk")
    route = exchange.first_doc_protocol().route(n_chunks)

    def send_keys(group_key: tuple, chunk: pa.Table) -> pa.Table:
        chunk_id = group_key[0].as_py()
        keys = index.keys(_unpack_signatures(chunk, index)).ravel()
        doc_ids = np.repeat(chunk[ID].to_numpy(), index.n_keys)
        return route.posted(
            chunk_id,
            exchange.send_keys_to_buckets(
                chunk_id, keys, doc_ids, hash_to_bucket(keys, n_chunks)
            ),
        )

    def assign_buckets(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        keys = index.keys(_unpack_signatures(chunk, index))
        buckets = np.sort(
            exchange.lookup_first_docs(route.opened(responses), keys.ravel()).reshape(
                keys.shape
            ),
            axis=1,
        )
        is_member = buckets < chunk[ID].to_numpy()[:, None]
        is_member[:, 1:] &= buckets[:, 1:] != buckets[:, :-1]
        return (
            chunk.select(_TEXT_KEY)
            .take(is_member.nonzero()[0])
            .append_column("hub", pa.array(buckets[is_member]))
        )

    responses = route.answers(chunks.applyInArrow(send_keys, exchange.MESSAGE_SCHEMA))
    assigned = chunks.cogroup(responses.groupBy("receiver")).applyInArrow(
        assign_buckets, f"{ID} long, version long, hub long"
    )
    # A text has at most one bucket per key, plus the bucket identified by its own id.
    assigned = materialize(
        assigned.groupBy(_TEXT_KEY).agg(collect_set("hub").alias("hubs"))
    )
    representatives = (
        assigned.select(explode("hubs").alias(ID))
        .distinct()
        .withColumn("own", array(ID))
    )
    members = (
        sketches.drop("signature")
        .join(assigned, _TEXT_KEY, "left")
        .join(representatives, ID, "left")
    )
    members = members.withColumn(
        "hubs", flatten(array_compact(array("hubs", "own")))
    ).drop("own")
    return materialize(members.filter(size("hubs") > 0))


def _prune_hot_buckets(
    candidates: DataFrame,
    edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates, with `root` added and unneeded hot buckets removed, and all edges found so far."""
    members = candidates.select(*_TEXT_KEY, "planes", explode("hubs").alias("hub"))
    is_representative = col(ID) == col("hub")
    buckets = members.select(
        "hub", when(is_representative, struct("version", "planes")).alias("centre")
    ).groupBy("hub")
    buckets = buckets.agg(
        F.min("centre").alias("centre"), F.count("*").alias("n_members")
    )
    hot_buckets = Lookup.measured(
        materialize(
            buckets.filter(
                INITIAL_PREFIX_PLACEHOLDER * col("n_members") > similarity.tile_rows
            )
        ),
        "hub",
    )
    if hot_buckets.n_bytes == 0:
        return candidates.withColumn("root", col(ID)), edges

    distance = BitPlanes.distance(
        col("planes"), col("centre.planes"), similarity.index.n_symbols
    )
    sort_key = struct(
        distance.alias("distance"), "hub", col("centre.version").alias("centre")
    )
    scored = join_lookups(members, [hot_buckets], "inner").select(
        *_TEXT_KEY, "hub", when(~is_representative, sort_key).alias("one")
    )
    hot_docs = scored.groupBy(_TEXT_KEY).agg(
        F.min("one").alias("nearest"), collect_set("hub").alias("crowded")
    )
    hot_docs = materialize(
        _join_texts(
            materialize(hot_docs.join(candidates.drop("parity", "hubs"), _TEXT_KEY)),
            texts,
        )
    )

    roots = connected_components(
        edges.union(_confirm(_tile_by_nearest_hub(hot_docs, similarity), similarity))
    )
    unlinkable = _find_unlinkable_docs(_join_roots(hot_docs, roots), similarity)
    remaining_buckets = coalesce(array_except("hubs", "crowded"), "hubs")
    candidates = (
        candidates.join(unlinkable, _TEXT_KEY, "left")
        .withColumn("hubs", remaining_buckets)
        .drop("crowded")
    )
    return materialize(_join_roots(candidates.filter(size("hubs") > 0), roots)), roots


def _tile_by_nearest_hub(
    hot_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Partition documents within the radius of their `nearest` representative into small tiles that each include it."""
    in_radius = hot_docs.select("*", "nearest.*").filter(
        col("distance") <= similarity.index.radius
    )
    n_blocks = ceil(
        INITIAL_PREFIX_PLACEHOLDER
        * F.sum(similarity.weight(col("n_bytes")))
        / similarity.tile_bytes
    )
    block_counts = materialize(
        in_radius.groupBy("hub", "centre").agg(n_blocks.alias("n_blocks"))
    )
    members = join_lookups(
        in_radius, [Lookup.measured(block_counts.drop("centre"), "hub")]
    )
    members = members.select(
        *hot_docs.columns,
        "hub",
        hash_to_block(_text_key_hash(), col("n_blocks")).alias("number"),
    )
    representatives = hot_docs.join(
        block_counts.toDF(*_TEXT_KEY, "n_blocks"), _TEXT_KEY
    )
    representatives = representatives.select(
        *hot_docs.columns,
        col(ID).alias("hub"),
        _explode_range(col("n_blocks")).alias("number"),
    )
    block = xxhash64("hub", "number")
    return members.union(representatives).select(
        col(ID).alias("root"), "planes", TEXT, *assign_tile(block, block)
    )


def _find_unlinkable_docs(
    hot_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that share too few shingles with the other components in `hot_docs` to meet the threshold."""
    n_chunks = math.ceil(
        hot_docs.agg(F.sum(col("n_bytes") + ROW_BYTES)).first()[0]
        / similarity.tile_bytes
    )
    chunks = hot_docs.select(
        *_TEXT_KEY,
        "crowded",
        "root",
        TEXT,
        hash_to_block(_text_key_hash(), lit(n_chunks)).alias("chunk"),
    )
    chunks = chunks.groupBy("chunk")
    schema = hot_docs.select(*_TEXT_KEY, "crowded").schema
    route = exchange.first_doc_protocol(to_all=True).route(n_chunks)

    def send_shingles(group_key: tuple, chunk: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(
            as_bytes(chunk[TEXT]), similarity.shingle_words
        )
        roots = np.repeat(chunk["root"].to_numpy(), np.diff(offsets))
        messages = exchange.send_keys_to_buckets(
            group_key[0].as_py(), shingles, roots, hash_to_bucket(shingles, n_chunks)
        )
        return route.posted(group_key[0].as_py(), messages)

    def select_unlinkable(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(
            as_bytes(chunk[TEXT]), similarity.shingle_words
        )
        n_shared = sum_segments(
            exchange.lookup_first_docs(route.opened(responses), shingles)
            != exchange.NO_FIRST_DOC,
            offsets,
        )
        return chunk.select(schema.names).filter(
            100 * n_shared < similarity.min_percent * np.diff(offsets)
        )

    responses = route.answers(
        chunks.applyInArrow(send_shingles, exchange.MESSAGE_SCHEMA)
    )
    return chunks.cogroup(responses.groupBy("receiver")).applyInArrow(
        select_unlinkable, schema
    )


def _find_edges_within_buckets(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect the roots of all similar candidates that share a bucket."""
    # Near-duplicates usually have the same smallest bucket id, so blocking on it co-locates them.
    blocked = candidates.withColumn("home", array_min("hubs"))
    blocked = assign_blocks(
        blocked,
        "home",
        _text_key_hash(),
        similarity.weight(col("n_bytes")),
        similarity.tile_bytes,
    )
    docs = materialize(
        blocked.select(*candidates.columns, xxhash64("home", "number").alias("block"))
    )
    base_cols = [*_TEXT_KEY, "root", "block", "planes"]
    tile_cols = assign_tile(col("block"), col("partner"))

    members = docs.select(*base_cols, explode("hubs").alias("hub"))
    members = assign_blocks(
        members, "hub", _text_key_hash(), lit(1), similarity.tile_rows
    )
    members = members.filter("n_partners > 0").withColumn(
        "other", _explode_range(col("n_partners"))
    )
    bucket_tile_cols = assign_tile(xxhash64("hub", "number"), xxhash64("hub", "other"))
    partners = _prefilter_pairs(
        members.select(*base_cols, *bucket_tile_cols), similarity
    )

    sketches = partners.join(docs, _TEXT_KEY).select(
        *base_cols, "n_shingles", "parity", *tile_cols
    )
    partners = (
        _prefilter_pairs(sketches, similarity)
        .join(docs, _TEXT_KEY)
        .select(*_TEXT_KEY, "root", "planes", *tile_cols)
    )
    return _confirm(
        _join_texts(materialize(partners), texts).drop(*_TEXT_KEY), similarity
    )


def _prefilter_pairs(dealt: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row for each document and `partner` block that may contain a match for it.

    A pair passes if its signatures are within the radius and its parity sketches, when present, do not rule it out.
    """

    def find_partner_blocks(tiles: pa.Table) -> pa.Table:
        planes = BitPlanes(_to_ragged(tiles["planes"]))
        parities = (
            ParitySketches(_to_ragged(tiles["parity"]))
            if "parity" in tiles.column_names
            else None
        )
        sizes = tiles["n_shingles"].to_numpy() if parities else None
        blocks, block_indices = np.unique(
            tiles["block"].to_numpy(), return_inverse=True
        )
        packed_pairs = []
        for left, right in iter_unconnected_pairs(tiles):
            passing = np.flatnonzero(
                planes.distances(left, right) <= similarity.index.radius
            )
            if parities:
                total_size = sizes[left[passing]] + sizes[right[passing]]
                max_common = (
                    total_size
                    - parities.least_differences(left[passing], right[passing])
                ) // 2
                passing = passing[
                    meets_jaccard_threshold(
                        max_common, total_size, similarity.min_percent
                    )
                ]
            left, right = left[passing], right[passing]
            packed_pairs.append(
                distinct(
                    np.concatenate(
                        [
                            left << 32 | block_indices[right],
                            right << 32 | block_indices[left],
                        ]
                    )
                )
            )
        row_indices, partner_indices = np.divmod(
            distinct(np.concatenate(packed_pairs)), 1 << 32
        )
        return (
            tiles.select(_TEXT_KEY)
            .take(row_indices)
            .append_column("partner", pa.array(blocks[partner_indices]))
        )

    return map_tiles(
        dealt, find_partner_blocks, f"{ID} long, version long, partner long"
    ).distinct()


def _confirm(dealt: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify each tile's pairs on the full text, and link each root to the smallest connected root in that tile."""

    def merge_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        planes = BitPlanes(_to_ragged(tile["planes"]))
        initial_roots = tile["root"].to_numpy()
        sets = ExactShingleSets(
            shingle_sets(as_bytes(tile[TEXT]), similarity.shingle_words)
        )
        roots = initial_roots.copy()
        for doc, (start, count) in enumerate(zip(*partner_ranges(tile), strict=True)):
            candidates = start + np.flatnonzero(
                roots[start : start + count] != roots[doc]
            )
            if len(candidates):
                candidates = candidates[
                    planes.distances(doc, candidates) <= similarity.index.radius
                ]
                connected_roots = np.append(
                    roots[sets.similar(doc, candidates, similarity.min_percent)],
                    roots[doc],
                )
                roots[np.isin(roots, connected_roots)] = connected_roots.min()
        changed = roots != initial_roots
        return pa.table({"node": initial_roots[changed], "root": roots[changed]})

    return dealt.groupBy("tile").applyInArrow(merge_components, "node long, root long")


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the text onto a materialized DataFrame, filtering out other documents' texts before the shuffle."""
    matching_texts = semi_join_members(texts, df.select(ID).distinct(), ID)
    return df.join(matching_texts.dropDuplicates(_TEXT_KEY), _TEXT_KEY)


def _join_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots.toDF(ID, "root"), ID, "left").withColumn(
        "root", coalesce("root", ID)
    )


def _text_key_hash() -> Column:
    return xxhash64(*_TEXT_KEY)


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0), stop - 1))


def _pack_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def _unpack_signatures(table: pa.Table, index: MultiIndex) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(
        -1, index.n_symbols
    )


def _to_ragged(list_column: pa.ChunkedArray) -> Ragged:
    return Ragged.from_arrow(list_column.combine_chunks(), 0)
