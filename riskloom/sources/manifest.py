"""A manifest of completed steps, used to resume an interrupted run."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from riskloom.sources.filesystem import (
    list_json_records,
    read_json_record,
    write_json_record,
)


class CompletedStep(NamedTuple):
    """The output path and metadata of a completed step."""

    path: str
    notes: Any


@dataclass(frozen=True)
class Manifest:
    """Tracks the completed steps of one run. Assumes a single writer at a time.

    Each attempt at a step writes to a new path under `results/` before committing to `finished/`. Partial output from
    an interrupted attempt is therefore never read, and no cleanup is needed before a retry.
    """

    spark: SparkSession
    folder: str

    def finished_steps(self) -> list[str]:
        """List the names of the completed steps."""
        return list_json_records(self.spark, f"{self.folder}/finished")

    def once(self, step: str, write: Callable[[str], Any]) -> CompletedStep:
        """Call `write` with a new output path unless `step` is complete. Its return value is saved as JSON in `notes`."""
        entry_path = f"{self.folder}/finished/{step}"
        if step not in self.finished_steps():
            result_path = f"results/{step}-{uuid.uuid4().hex}"
            write_json_record(
                self.spark,
                entry_path,
                {"result": result_path, "notes": write(f"{self.folder}/{result_path}")},
            )
        record = read_json_record(self.spark, entry_path)
        return CompletedStep(f"{self.folder}/{record['result']}", record["notes"])
