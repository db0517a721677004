"""Corpus storage as a single grammar-compressed stream of token ids, supporting full scans and random access.

A store is a directory with two Parquet tables:

- `shards` has one row per shard of consecutive documents. `part` identifies the range partition of document ids
  (partitions are written in parallel), and `offset` is the shard's position within that partition. `doc_ids` and
  `doc_lengths` list its documents. The other columns hold its `Grammar`, with each array serialized as
  little-endian unsigned integers of `width` bytes.
- `parts` holds the start position of each `part` in the full stream. It is written last, so it also serves as the
  completion marker.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.arrays import (
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    iter_batch_slices,
)
from riskloom.llm.batches import BATCH_BYTES, ID, TEXT, as_bytes, share, text_or_empty
from riskloom.llm.grammar import Grammar, compress
from riskloom.llm.tokenizing import FragmentEncoder
from riskloom.runtime import ship_package

_GRAMMAR_ARRAYS = ("lefts", "rights", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "n_terminals": pa.int64(),
        "width": pa.int32(),
        **dict.fromkeys(_GRAMMAR_ARRAYS, pa.binary()),
    }
)
_PART_SCHEMA = "part int, part_start long"
# Small row groups let a reader skip to a shard, and keep the writer's buffers small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    docs_df: DataFrame,
    encoder: FragmentEncoder,
    end_id: int,
    store_dir: str,
    shard_bytes: int = BATCH_BYTES,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    Each shard holds whole documents totalling about `shard_bytes` of text. A null or empty text is stored as just
    `end_id`. Null document ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    Other columns are dropped. Empty input produces an empty store. `store_dir` must not already contain a store.
    """
    spark = docs_df.sparkSession
    # The input partition id only breaks ties between duplicate rows. It does not affect the result, but lets range
    # partitioning split a run of duplicates.
    sort_keys = [col(ID), xxhash64(TEXT), col("origin")]
    texts_df = docs_df.select(
        col(ID).cast("long").alias(ID), text_or_empty().alias(TEXT)
    )
    texts_df = texts_df.withColumn("origin", spark_partition_id())
    build_shards = partial(
        _compress_partition, share(spark, encoder), end_id, shard_bytes
    )
    shards_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = shards_df.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
    shards_df.write.options(**_WRITE_OPTIONS).parquet(f"{store_dir}/shards")

    sizes = (
        _read_shards(spark, store_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("part")
    )
    parts_table = pa.table(
        {
            "part": sizes["part"],
            "part_start": lengths_to_offsets(sizes["n"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(parts_table, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{store_dir}/parts"
    )


def read_documents(
    spark: SparkSession, store_dir: str, packed: bool = False
) -> DataFrame:
    """Return each stored document's `doc_id`, `start` position in the stream, and token `ids` including the end id.

    `ids` is an array or, if `packed` is set, a binary of little-endian uint32 values, the format that trainers read.
    """

    def decompress_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            ids = grammar.extract(0, len(grammar))
            offsets = lengths_to_offsets(shard["doc_lengths"])
            ids = (
                to_binary_array(ids.astype("<u4"), 4 * offsets)
                if packed
                else Ragged(ids, offsets).to_arrow()
            )
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            yield pa.record_batch(
                {ID: doc_ids, "start": shard["start"] + offsets[:-1], "ids": ids}
            )

    ids_type = "binary" if packed else "array<int>"
    return _read_shards_with_start(spark, store_dir).mapInArrow(
        decompress_documents, f"{ID} long, start long, ids {ids_type}"
    )


def read_range(spark: SparkSession, store_dir: str, start: int, stop: int) -> DataFrame:
    """Return the tokens at positions `[start, stop)`, as one row of `start` and `ids` per overlapping shard.

    Only the row groups containing those shards are read, and only the grammar rules overlapping the range are
    expanded. Positions outside the stream are ignored.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            local_start = max(start - shard["start"], 0)
            ids = grammar.extract(local_start, min(stop - shard["start"], len(grammar)))
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids]}
            )

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    (first_part, first_offset), (last_part, last_offset) = (
        _find_shard_at(spark, store_dir, pos) for pos in (start, stop - 1)
    )
    part, offset = col("part"), col("offset")
    in_bounds = ((part > first_part) | (offset >= first_offset)) & (
        (part < last_part) | (offset <= last_offset)
    )
    shards_df = _read_shards_with_start(spark, store_dir).where(
        part.between(first_part, last_part) & in_bounds & overlaps
    )
    return shards_df.mapInArrow(decompress_range, "start long, ids array<int>")


def _find_shard_at(
    spark: SparkSession, store_dir: str, position: int
) -> tuple[int, int]:
    """Return `part` and `offset` of the last shard starting at or before `position`, without reading any grammar."""
    parts_df = (
        spark.read.schema(_PART_SCHEMA)
        .parquet(f"{store_dir}/parts")
        .where(col("part_start") <= position)
    )
    part, part_start = parts_df.agg(F.max(struct("part", "part_start"))).first()[0] or (
        0,
        0,
    )
    shards_df = _read_shards(spark, store_dir).where(
        (col("part") == part) & (col("offset") <= position - part_start)
    )
    return part, shards_df.agg(F.max("offset")).first()[0] or 0


def _read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        f"{store_dir}/shards"
    )


def _read_shards_with_start(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the shards and add their `start` in the stream. The broadcast table has only one row per write task."""
    ship_package(spark)
    parts_df = spark.read.schema(_PART_SCHEMA).parquet(f"{store_dir}/parts")
    shards_df = _read_shards(spark, store_dir).join(broadcast(parts_df), "part")
    return shards_df.withColumn("start", col("part_start") + col("offset"))


def _compress_partition(
    encoder: Broadcast[FragmentEncoder],
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch[TEXT]).to_numpy(), shard_bytes
        ):
            ids = encoder.value.encode(as_bytes(batch[TEXT][row_slice]))
            grammar = compress(np.insert(ids.values, ids.offsets[1:], end_id))
            arrays = {name: getattr(grammar, name) for name in _GRAMMAR_ARRAYS}
            width = np.min_scalar_type(
                max(array.max(initial=0) for array in arrays.values())
            ).itemsize
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(grammar),
                "doc_ids": batch[ID][row_slice].to_pylist(),
                "doc_lengths": np.diff(ids.offsets) + 1,
                "n_terminals": grammar.n_terminals,
                "width": width,
                **{
                    name: array.astype(f"<u{width}").tobytes()
                    for name, array in arrays.items()
                },
            }
            offset += len(grammar)
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _deserialize_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            arrays = (
                np.frombuffer(shard[name], f"<u{shard['width']}").astype(np.int64)
                for name in _GRAMMAR_ARRAYS
            )
            yield shard, Grammar(shard["n_terminals"], *arrays)
