"""Pseudo-labelling: add a model's high-confidence predictions to the training set, then refit."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnan, lit, when, xxhash64

from riskloom.models.training import fit_model
from riskloom.runtime import new_scratch_path, load_or_compute
from riskloom.schema import ACCEPTED_PASS, KEY, LABEL, PROB, VECTOR

SOFT_LABEL = "soft_label"


@dataclass(frozen=True)
class ConfidenceThresholds:
    """Thresholds for accepting a score as a pseudo-label: it must be at most `low` or at least `high`."""

    low: float = 0.1
    high: float = 0.7

    def soft_label(self, score: Column) -> Column:
        """Return the score if it meets either threshold, and null otherwise."""
        return when(~isnan(score) & ((score <= self.low) | (score >= self.high)), score)

    def judge(self, scored_df: DataFrame) -> DataFrame:
        """Add the `accepted` and `soft_label` columns based on `prob`."""
        label = self.soft_label(col(PROB))
        return scored_df.withColumns({"accepted": label.isNotNull(), SOFT_LABEL: label})


class PseudoLabels(NamedTuple):
    """The accepted persons, with `accepted_pass` and `soft_label`, and the number of models fitted."""

    accepted: DataFrame
    passes_run: int


def pseudo_label(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    learner: Estimator,
    thresholds: ConfidenceThresholds,
    max_passes: int,
    run_dir: str | None = None,
) -> PseudoLabels:
    """Iteratively move high-confidence rows from `unlabelled_df` into the training set.

    Both inputs need the key and `features`, and `labelled_df` also needs `train_label`. Each pass fits `learner` on
    all rows labelled so far and scores only the remaining rows. An accepted row keeps its score as its label in all
    later passes. Iteration stops at `max_passes`, or when no rows are accepted or none remain.

    Every pass is checkpointed. A call with the same rows and `run_dir` as an earlier one reuses its completed passes,
    so a directory must not be shared between different learners or thresholds.
    """
    spark = labelled_df.sparkSession
    train_df = labelled_df.select(
        KEY, VECTOR, LABEL, lit(None).cast("int").alias(ACCEPTED_PASS)
    )
    pending_df = unlabelled_df.select(KEY, VECTOR)
    checkpoint_dir = (
        f"{run_dir}/{_fingerprint(train_df, pending_df)}"
        if run_dir
        else new_scratch_path(spark, "passes")
    )
    n_pending, passes_run = pending_df.count(), 0

    def label_candidates(examples: DataFrame, candidates_df: DataFrame) -> DataFrame:
        scored_df = fit_model(examples, learner).transform(candidates_df)
        return scored_df.select(
            KEY, VECTOR, thresholds.soft_label(col(PROB)).alias(LABEL)
        )

    while n_pending > 0 and passes_run < max_passes:
        passes_run += 1
        pass_df = load_or_compute(
            spark,
            f"{checkpoint_dir}/pass-{passes_run}",
            partial(label_candidates, train_df, pending_df),
        )
        newly_accepted_df = pass_df.filter(col(LABEL).isNotNull())
        n_accepted = newly_accepted_df.count()
        if n_accepted == 0:
            break
        train_df = train_df.unionByName(
            newly_accepted_df.withColumn(ACCEPTED_PASS, lit(passes_run))
        )
        pending_df = pass_df.filter(col(LABEL).isNull()).drop(LABEL)
        n_pending -= n_accepted

    accepted_df = train_df.filter(col(ACCEPTED_PASS).isNotNull())
    return PseudoLabels(
        accepted_df.select(KEY, ACCEPTED_PASS, col(LABEL).alias(SOFT_LABEL)), passes_run
    )


def _fingerprint(labelled_df: DataFrame, unlabelled_df: DataFrame) -> str:
    combined_df = labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
    (digest,) = combined_df.agg(
        F.hex(bit_xor(xxhash64(KEY, vector_to_array(col(VECTOR)), LABEL)))
    ).first()
    return f"rows-{digest}"
