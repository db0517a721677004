"""Exact Shapley values for boosted trees (Lundberg et al., 2020): each feature's contribution to a row's margin.

When a feature is excluded, a row follows both branches, weighted by the fraction of training rows that took each.
A leaf's contribution to the features on its path then depends only on which of the path's split conditions the row
satisfies. All combinations are precomputed, so explaining a row reduces to summing lookup table entries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskloom.models.boosting import BoostedTrees
from riskloom.models.passes import as_matrix
from riskloom.models.trees import Forest
from riskloom.runtime import ship_package
from riskloom.schema import VECTOR


@dataclass(frozen=True)
class TreeExplainer:
    """Attributes the difference between a row's margin and `baseline` to feature groups.

    Attributes:
        base: The margin before the first tree.
        forest: The tree ensemble.
        leaf_rows: The number of training rows in each leaf of each tree.
        groups: The group each feature is attributed to. For example, a value and its missing indicator can share one.
    """

    base: float
    forest: Forest
    leaf_rows: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(
        cls, model: BoostedTrees, train_df: DataFrame, groups: Sequence[int]
    ) -> "TreeExplainer":
        """Build an explainer, counting the rows per leaf in a single scan of the `features` in `train_df`."""
        ship_package(train_df.sparkSession)
        forest = model.forest
        leaf_counts = np.zeros(model.forest.values.shape)
        tree_ids = np.arange(len(leaf_counts))
        n_leaves = leaf_counts.shape[1]

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = (
                    forest.descend(as_matrix(batch[0]), tree_ids, forest.depth)
                    + tree_ids[:, None] * n_leaves
                )
                yield pa.record_batch(
                    list(np.unique(leaves, return_counts=True)), ["leaf", "n_rows"]
                )

        counts_df = train_df.select(
            vector_to_array(col(VECTOR)).alias(VECTOR)
        ).mapInArrow(count_rows, "leaf long, n_rows long")
        for leaf, n_rows in counts_df.groupBy("leaf").sum("n_rows").collect():
            leaf_counts.flat[leaf] = n_rows
        return cls(model.base, forest, leaf_counts, np.array(groups))

    @property
    def baseline(self) -> float:
        """The mean margin of the training rows."""
        return self.base + float(
            (self.forest.values * self.leaf_rows).sum() / self.leaf_rows[0].sum()
        )

    def reasons(self) -> Column:
        """Return an array column with the `contribution` and `reason_rank` of each group in a row's `features`.

        Ranks start at 1 in descending order of contribution. Ties go to the lower group index.
        """

        @arrow_udf("array<struct<contribution: double, reason_rank: int>>")
        def explain(vectors: pa.Array) -> pa.Array:
            contributions = self.contributions(as_matrix(vectors))
            ranks = (
                np.argsort(-contributions, kind="stable").argsort().astype(np.int32) + 1
            )
            fields = {
                "contribution": contributions.ravel(),
                "reason_rank": ranks.ravel(),
            }
            reasons = pa.record_batch(fields).to_struct_array()
            return pa.ListArray.from_arrays(
                np.arange(len(ranks) + 1, dtype=np.int32) * ranks.shape[1], reasons
            )

        return explain(vector_to_array(col(VECTOR)))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return a (rows, groups) matrix of Shapley values."""
        forest, (nodes, directions) = self.forest, _leaf_paths(self.forest.depth)
        shap_values = np.zeros((self.groups.max() + 1, len(rows)))
        for tree, (features, thresholds) in enumerate(
            zip(forest.features, forest.limits, strict=True)
        ):
            goes_right = rows.T[features] > thresholds[:, None]
            shap_table = self._credits(tree)
            for leaf in np.flatnonzero(forest.values[tree]):
                path_bitmask = 2 ** np.arange(forest.depth) @ (
                    goes_right[nodes[leaf]] == directions[leaf, :, None]
                )
                for group, group_table in zip(
                    self.groups[features[nodes[leaf]]], shap_table[leaf], strict=True
                ):
                    shap_values[group] += group_table.take(path_bitmask)
        return shap_values.T

    def _credits(self, tree: int) -> np.ndarray:
        """Return each leaf's contribution to the group split on at each level, for every set of satisfied conditions.

        A Shapley value is a group's marginal contribution integrated over the probability that each other group is
        included (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points.
        """
        depth, (nodes, _) = self.forest.depth, _leaf_paths(self.forest.depth)
        levels = np.arange(depth)
        leaves = np.arange(2**depth)
        node_counts = [
            self.leaf_rows[tree].reshape(2**level, -1).sum(axis=1)
            for level in range(depth + 1)
        ]
        path_counts = np.stack(
            [
                counts[leaves >> depth - level]
                for level, counts in enumerate(node_counts)
            ],
            axis=1,
        )
        branch_fractions = path_counts[:, 1:] / np.maximum(path_counts[:, :-1], 1)

        # Combine all conditions on the same group at the level of its first split. Unused levels are always satisfied.
        split_groups = self.groups[self.forest.features[tree, nodes]]
        level_mask = (split_groups[:, :, None] == split_groups[:, None, :]).argmax(
            axis=1
        )[:, None, :] == levels[:, None]
        is_satisfied = leaves >> levels[:, None] & 1
        p_excluded = np.where(level_mask, branch_fractions[:, None, :], 1).prod(axis=2)[
            ..., None
        ]
        p_included = np.where(level_mask[..., None], is_satisfied, 1).prod(axis=2)

        points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
        p_branch = (
            p_excluded[..., None]
            + (p_included - p_excluded)[..., None] * (points + 1) / 2
        )
        integrals = np.stack(
            [
                np.delete(p_branch, level, axis=1).prod(axis=1) @ weights / 2
                for level in levels
            ],
            axis=1,
        )
        return (
            self.forest.values[tree, :, None, None]
            * (p_included - p_excluded)
            * integrals
        )


def _leaf_paths(depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the node at each level of every root-to-leaf path, and whether the path takes its right branch."""
    levels = np.arange(depth)
    leaves = np.arange(2**depth)[:, None]
    return 2**levels - 1 + (leaves >> depth - levels), (
        leaves >> depth - 1 - levels & 1
    ).astype(bool)
