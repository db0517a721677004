"""Spark session setup, checkpointing and concurrent job execution."""

import hashlib
import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from importlib import resources
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.filesystem import create_file, hadoop_path, list_names

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 8

_CORES_PROPERTY = "riskloom.cores"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = Lock()


def build_session() -> SparkSession:
    """Return the session for command-line runs. Master, memory and partitions come from `spark-submit`."""
    return (
        SparkSession.builder.appName("riskloom")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # HotSpot does not JIT-compile methods above this size, which codegen easily exceeds on wide tables.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stable_digest(*values: object) -> str:
    """Return a short hash that is stable across runs for values with the same `repr`."""
    return hashlib.blake2b(repr(values).encode(), digest_size=8).hexdigest()


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` to the shared directory to truncate its lineage and survive executor loss."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return table.checkpoint()


class RollingCheckpoint:
    """Retains the latest checkpoint of an intermediate table. Deletes only the checkpoints it created."""

    def __init__(self) -> None:
        self._written: list[tuple[SparkSession, str]] = []

    def store(self, table: DataFrame) -> DataFrame:
        """Checkpoint `table`, then delete the previous checkpoint, making its DataFrame unreadable."""
        checkpointed_df = materialize(table)
        self.close()
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._written.append((checkpointed_df.sparkSession, checkpoint_path))
        return checkpointed_df

    def close(self) -> None:
        """Delete the latest checkpoint."""
        while self._written:
            file_system, checkpoint_path = hadoop_path(*self._written.pop())
            file_system.delete(checkpoint_path, True)


def load_or_compute(
    spark: SparkSession, cache_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the result cached in `cache_dir`, computing and writing it first if no completed write exists."""
    if not list_names(spark, f"{cache_dir}/finished"):
        attempt_id = uuid.uuid4().hex
        compute().write.parquet(f"{cache_dir}/{attempt_id}")
        create_file(spark, f"{cache_dir}/finished/{attempt_id}")
    return spark.read.parquet(
        f"{cache_dir}/{list_names(spark, f'{cache_dir}/finished')[0]}"
    )


@contextmanager
def in_isolated_session(table: DataFrame) -> Iterator[DataFrame]:
    """Yield `table` bound to a new session with a copy of the original session's configuration."""
    spark = table.sparkSession
    new_session = table.sparkSession.newSession()
    view_name = f"riskloom_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime and already apply to the new session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    table.createGlobalTempView(view_name)
    try:
        yield new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def with_shuffle_cleanup(table: DataFrame) -> Iterator[DataFrame]:
    """Yield `table` in an isolated session that deletes shuffle files as soon as each query finishes.

    Otherwise, shuffle files remain until the driver runs garbage collection and accumulate across iterations.
    """
    with in_isolated_session(table) as isolated_df:
        isolated_df.sparkSession.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        yield isolated_df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors via a zip archive in the shared directory."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with resources.as_file(resources.files(__package__)) as root, zipfile.ZipFile(
            buffer, "w"
        ) as archive:
            for source in root.rglob("*.py"):
                archive.writestr(
                    Path(__package__, source.relative_to(root)).as_posix(),
                    source.read_bytes(),
                )
        path = new_scratch_path(spark, __package__) + ".zip"
        spark.sparkContext.addPyFile(create_file(spark, path, buffer.getvalue()))
        _contexts_with_package.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Submit independent Spark jobs from separate threads and return their results in order.

    Boosting runs many short sequential stages, so a single fit leaves most of the cluster idle between them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def run_with_core_budget(
    spark: SparkSession, jobs: Sequence[Callable[[], T]]
) -> list[T]:
    """Run jobs of similar duration concurrently, splitting the cores from `get_core_budget` evenly among them."""
    cores_per_job = math.ceil(
        get_core_budget(spark) / max(1, min(len(jobs), MAX_CONCURRENT_JOBS))
    )

    def run_job(job: Callable[[], T]) -> T:
        spark.sparkContext.setLocalProperty(_CORES_PROPERTY, str(cores_per_job))
        return job()

    return run_concurrently(spark, [partial(run_job, job) for job in jobs])


def get_core_budget(spark: SparkSession) -> int:
    """Return the target number of cores for jobs submitted from this thread."""
    return int(
        spark.sparkContext.getLocalProperty(_CORES_PROPERTY)
        or spark.sparkContext.defaultParallelism
    )


class ConcurrentCache:
    """Thread-safe result cache. The first caller for a key computes its value while other callers wait."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def get(self, key: Hashable, compute: Callable[[], T]) -> T:
        """Return the cached result for `key`, computing it on a cache miss."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
