"""A store for the tables and models of one run, each computed only once."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.operators.profiling import (
    MEASURES,
    ColumnStatsObserver,
    observed_stats_to_df,
)
from riskloom.operators.pruning import prune_by_stats
from riskloom.runtime import ConcurrentCache, new_scratch_path, get_shuffle_partitions
from riskloom.sources.buckets import BucketedTable
from riskloom.sources.manifest import Manifest

# Cap the bucket count for small datasets, where an extra shuffle is cheaper than writing many small files.
FEW_PERSONS, FEW_BUCKETS = 400_000, 8


class PersonStore:
    """Named tables with identical bucketing, so that joins on the person key need no shuffle.

    Each entry is computed by the first thread that requests it. Given a `folder`, the store also reuses results that
    an earlier run completed there, so a name must encode everything its result depends on.
    """

    def __init__(self, spark: SparkSession, n_buckets: int, folder: str | None = None):
        self.manifest = Manifest(spark, folder or new_scratch_path(spark, "store"))
        self._spark = spark
        self.n_buckets = n_buckets
        self._keeps_models = bool(folder)
        self._memo = ConcurrentCache()

    @classmethod
    def sized_for(cls, persons: DataFrame, folder: str | None = None) -> "PersonStore":
        """Use one bucket per shuffle partition to co-partition with event log aggregates, capped for small datasets."""
        spark = persons.sparkSession
        n_buckets = get_shuffle_partitions(spark)
        if n_buckets > FEW_BUCKETS and persons.count() <= FEW_PERSONS:
            n_buckets = FEW_BUCKETS
        return cls(spark, n_buckets, folder)

    def table(self, name: str, compute: Callable[[], DataFrame]) -> BucketedTable:
        """Return the stored result of `compute`."""
        return self._memo.get(name, lambda: self._stored(name, compute)[0])

    def pruned_table(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        rule: Column,
        metrics: Collection[str] = MEASURES,
    ) -> DataFrame:
        """Return the stored table without the columns that `rule` drops. `metrics` are collected during the write."""

        def store_and_prune() -> DataFrame:
            table, stats = self._stored(name, compute, ColumnStatsObserver(metrics))
            return prune_by_stats(
                table.rows, observed_stats_to_df(self._spark, stats, metrics), rule
            ).table

        return self._memo.get(name, store_and_prune)

    def model(self, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """Return the cached result of `fit`. The model is saved only if the store has a directory to resume from."""
        return self._memo.get(
            name, partial(self._saved, name, fit) if self._keeps_models else fit
        )

    def _saved(self, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
        return PipelineModel.load(
            self.manifest.once(name, lambda path: fit().save(path)).path
        )

    def _stored(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        observer: ColumnStatsObserver | None = None,
    ) -> tuple[BucketedTable, str | None]:
        def write(path: str) -> str | None:
            BucketedTable.write(compute(), path, self.n_buckets, observer)
            return observer and observer.findings

        path, stats = self.manifest.once(name, write)
        return BucketedTable.open(self._spark, path), stats
