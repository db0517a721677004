"""Idempotent upserts on plain Parquet."""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from riskloom.operators.joins import semi_join_members
from riskloom.schema import KEY
from riskloom.sources.filesystem import create_file, exists, list_names

_VERSION = "_version"


class _Commit(NamedTuple):
    """A committed directory under `data/` and the ID of the latest change it contains."""

    data_folder: str
    change_id: str


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer keyed table that applies each change ID at most once.

    An upsert writes only the changed rows, to a new directory under `data/`, then a marker under `commits/{epoch}/`.
    Readers see only committed directories and take the latest row per key, so a failed write is never visible.
    After `compact_every` changes, a compacted snapshot starts the next epoch, and each change in the previous one gets
    its own marker under `changes/`. Only the latest epoch is listed or read, regardless of history length.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = (KEY,)
    compact_every: int = 32

    def latest_change(self) -> str | None:
        """Return the ID of the last change applied, if there is one."""
        _, commits = self._newest_epoch()
        return commits[-1].change_id if commits else None

    def has_change(self, change_id: str) -> bool:
        """Return whether a change has been applied."""
        _, commits = self._newest_epoch()
        return any(commit.change_id == change_id for commit in commits) or exists(
            self.spark, self._receipt(change_id)
        )

    def upsert(self, df: DataFrame, change_id: str) -> bool:
        """Upsert `df` (one row per key) unless this change was already applied. Return whether it was written."""
        if not change_id:
            raise ValueError("A change needs a non-empty id.")
        if self.has_change(change_id):
            return False
        epoch, commits = self._newest_epoch()
        self._commit(df, epoch, len(commits), change_id)
        if len(commits) >= self.compact_every:
            for marker_path in (self._receipt(commit.change_id) for commit in commits):
                if not exists(self.spark, marker_path):
                    create_file(self.spark, marker_path)
            self._commit(self.read(), epoch + 1, 0, change_id)
        return True

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined with `among` on the first key column.

        The semi-join filters rows before deduplication by version, which requires a shuffle and a sort.
        """
        _, commits = self._newest_epoch()
        if not commits:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet.")
        df = self.spark.read.parquet(
            *(f"{self.folder}/data/{commit.data_folder}" for commit in commits)
        )
        if among is not None:
            df = semi_join_members(df, among, self.keys[0])
        if len(commits) > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(desc(_VERSION))
            df = df.withColumn("_age", row_number().over(newest_first)).filter(
                "_age = 1"
            )
        return df.drop(_VERSION, "_age")

    def _commit(self, df: DataFrame, epoch: int, version: int, change_id: str) -> None:
        data_folder = f"{epoch:010d}-{version:06d}-{uuid.uuid4().hex}"
        df.withColumn(_VERSION, lit(version)).write.parquet(
            f"{self.folder}/data/{data_folder}"
        )
        create_file(
            self.spark,
            f"{self.folder}/commits/{epoch}/{data_folder}.{quote(change_id, safe='')}",
        )

    def _receipt(self, change_id: str) -> str:
        return f"{self.folder}/changes/id-{quote(change_id, safe='')}"

    def _newest_epoch(self) -> tuple[int, list[_Commit]]:
        """Find the latest epoch by exponential search and list its commits, skipping epochs left empty by a crash."""

        def is_missing(epoch: int) -> bool:
            return not exists(self.spark, f"{self.folder}/commits/{epoch}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        for epoch in reversed(
            range(
                bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)
            )
        ):
            markers = [
                name.split(".", 1)
                for name in list_names(self.spark, f"{self.folder}/commits/{epoch}")
            ]
            if markers:
                return epoch, [
                    _Commit(data_folder, unquote(change_id))
                    for data_folder, change_id in markers
                ]
        return 0, []
