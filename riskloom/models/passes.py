"""Shared utilities for iterative learners that train several models in each pass over the data."""

import gc
import math
import pickle
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint

from riskloom.encoders.base import Encoder
from riskloom.runtime import RollingCheckpoint, get_core_budget, ship_package
from riskloom.schema import LABEL, WEIGHT

WEIGHTS = "weights"
PAYLOAD = "payload"
BLOCK_ROWS = 32_768
# Number of blocks to merge at a time, for blocks that are much smaller than their source rows.
JOINED_BLOCKS = 4
# A task's output size does not depend on its row count, so small tasks are not worth the overhead.
MIN_TASK_ROWS, MAX_TASK_ROWS = 16_384, 1_000_000
# Each reducer receives about as much data as this many map tasks emit.
FAN_IN = 4
# Values are quantized to integer multiples of this step, which makes their sums exact and order-independent.
QUANTIZATION_STEP = 2.0**-16

Sums = tuple[np.ndarray, ...]


class JointLearner(Encoder):
    """An estimator that fits multiple models in the same Spark jobs, each on its own subset of the same rows."""

    @abstractmethod
    def fit_jointly(self, examples: DataFrame, n_models: int) -> list[Model]:
        """Fit on rows of key, `features`, `train_label` and `weights` (one per model; 0 excludes the row)."""

    def _fit(self, dataset: DataFrame) -> Model:
        return self.fit_jointly(
            dataset.withColumn(WEIGHTS, F.array(col(WEIGHT).cast("double"))), 1
        )[0]


class LabelTotals(NamedTuple):
    """The total row count, and each model's sum of weights and sum of weighted labels."""

    n_rows: int
    weights: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, n_models: int) -> "LabelTotals":
        """Compute the totals in a single scan."""
        terms = [
            col(WEIGHTS)[model] * factor
            for factor in (1, col(LABEL))
            for model in range(n_models)
        ]
        n_rows, *sums = examples.agg(
            count("*"),
            *(
                F.sum(rint(term / QUANTIZATION_STEP)) * QUANTIZATION_STEP
                for term in terms
            ),
        ).first()
        if not all(sums[:n_models]):
            raise ValueError("There are no labelled rows to learn from.")
        return cls(n_rows, *np.reshape(sums, (2, n_models)))


@dataclass(frozen=True)
class Blocks:
    """Rows packed into blocks of arrays and checkpointed to shared storage, so they survive executor loss."""

    table: DataFrame
    n_partitions: int
    checkpoint: RollingCheckpoint
    conclude: Callable[[int, np.ndarray], Any] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        to_block: Callable[[pa.RecordBatch], Any],
        merge: Callable[[list], Any] | None = None,
    ) -> "Blocks":
        """Pack each partition into blocks of at most `BLOCK_ROWS` rows. `merge` combines several blocks into one."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = map(to_block, _rebatch(batches))
            for block in blocks:
                yield _serialize_block(
                    merge([block, *islice(blocks, JOINED_BLOCKS - 1)])
                    if merge
                    else block
                )

        ship_package(df.sparkSession)
        checkpoint = RollingCheckpoint()
        blocks_df = checkpoint.store(df.mapInArrow(pack_partition, f"{PAYLOAD} binary"))
        return cls(blocks_df, blocks_df.rdd.getNumPartitions(), checkpoint)

    def changed(self, transform: Callable[[Any], Any]) -> "Blocks":
        """Apply `transform` to each block and checkpoint the result, replacing the current blocks."""
        updated_df = self.table.mapInArrow(
            lambda batches: map(
                _serialize_block, map(transform, deserialize_payloads(batches))
            ),
            self.table.schema,
        )
        return replace(self, table=self.checkpoint.store(updated_df))

    def close(self) -> None:
        """Release the checkpoint storage."""
        self.checkpoint.close()

    def concluding(self, conclude: Callable[[int, np.ndarray], Any]) -> "Blocks":
        """Return a copy whose `total` finalizes each summed array with `conclude(index, array)` in its reducer task."""
        return replace(self, conclude=conclude)

    def total(self, sums_of: Callable[[Any], Sums]) -> tuple:
        """Sum the integer-valued arrays that `sums_of` returns for each block, in a single scan.

        Partial sums are partitioned by array index, so each array is reduced in one task and different arrays can be
        reduced in parallel.
        """
        schema = f"place int, {PAYLOAD} binary"
        conclude = self.conclude
        if self.n_partitions == 1:
            totals_df = self.table.mapInArrow(
                lambda batches: _placed(
                    enumerate(_sum_partition(sums_of, batches)), conclude
                ),
                schema,
            )
        else:
            n_reducers = math.ceil(self.n_partitions / FAN_IN)
            partial_sums_df = self.table.mapInArrow(
                partial(_emit_partial_sums, sums_of), schema
            ).repartitionById(n_reducers, "place")
            totals_df = partial_sums_df.mapInArrow(
                partial(_merge_partial_sums, conclude), schema
            )
        return tuple(deserialize_payloads([totals_df.toArrow().sort_by("place")]))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks per pass: up to one per core, or a multiple of the core count for large inputs."""
    n_cores = get_core_budget(spark)
    return max(
        1,
        min(
            math.ceil(n_rows / MIN_TASK_ROWS),
            n_cores * math.ceil(n_rows / MAX_TASK_ROWS / n_cores),
        ),
    )


def serialize_payload(obj: Any) -> bytes:
    """Serialize an object for the `payload` column: its uncompressed size followed by its compressed pickle."""
    pickled = pickle.dumps(obj, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def deserialize_payloads(tables: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Any]:
    """Yield the deserialized objects from the `payload` column."""
    _reduce_gc_overhead()
    buffers = (payload.as_buffer() for table in tables for payload in table[PAYLOAD])
    return (
        pickle.loads(pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "zstd"))
        for buffer in buffers
    )


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def add_at(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Call `np.add.at` with canonical dtypes. It is many times slower on dtype copies inherited from unpickled arrays."""
    np.add.at(*(array.view(array.dtype.type) for array in (totals, indices, values)))


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of `BLOCK_ROWS`. The last batch may be smaller."""
    buffered, remaining = [], BLOCK_ROWS
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*buffered, batch.slice(0, remaining)])
            buffered, remaining, batch = [], BLOCK_ROWS, batch.slice(remaining)
        buffered = [*buffered, batch]
        remaining = remaining - batch.num_rows
    if remaining < BLOCK_ROWS:
        yield pa.concat_batches(buffered)


def _serialize_block(block: Any) -> pa.RecordBatch:
    return pa.record_batch({PAYLOAD: [serialize_payload(block)]})


def _placed(
    indexed_arrays: Iterable[tuple[int, np.ndarray]], conclude: Callable | None = None
) -> Iterator[pa.RecordBatch]:
    for index, array in indexed_arrays:
        result = conclude(index, array) if conclude else array
        yield _serialize_block(result).add_column(
            0, "place", pa.array([index], pa.int32())
        )


def _sum_partition(
    sums_of: Callable[[Any], Sums], batches: Iterator[pa.RecordBatch]
) -> Sums:
    """Sum the results of `sums_of` over a partition's blocks. Return an empty tuple for an empty partition."""
    block_sums = map(sums_of, deserialize_payloads(batches))
    return reduce(_add_elementwise, block_sums, next(block_sums, ()))


def _emit_partial_sums(
    sums_of: Callable[[Any], Sums], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _placed(enumerate(map(_downcast_integers, _sum_partition(sums_of, batches))))


def _merge_partial_sums(
    conclude: Callable | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for index, partial_sums in zip(
            batch["place"].to_pylist(), deserialize_payloads([batch]), strict=True
        ):
            totals[index] = np.add(totals.get(index, 0), partial_sums, dtype=np.float64)
    return _placed(totals.items(), conclude)


@cache
def _reduce_gc_overhead() -> None:
    """Freeze a Python worker's existing objects. Its full GC after every task can take longer than a small task."""
    if TaskContext.get():
        gc.freeze()


def _add_elementwise(one: Sums, other: Sums) -> Sums:
    return tuple(map(partial(np.add, dtype=np.float64), one, other))


def _downcast_integers(whole_numbers: np.ndarray) -> np.ndarray:
    return whole_numbers.astype(
        np.min_scalar_type(-1 - int(np.abs(whole_numbers).max(initial=0)))
    )
