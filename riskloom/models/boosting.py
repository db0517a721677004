"""Gradient-boosted trees, with any number of models trained together in few passes over the data.

`pyspark.ml` makes one pass, and so one Spark job, for each level of each tree of each model: 3,750 for five folds of
150 trees of depth five. This module pipelines tree construction. One pass builds histograms for the roots of a new
group of trees, for the second level of the previous group, and so on, plus the leaf sums of the oldest group. Each
model has its own pipeline, and all pipelines share the passes, so the same five fits take 24. The tasks that aggregate
a tree's histograms also choose its splits, so only splits and leaf values are collected to the driver.

Every tree is still grown on its own sample of the full dataset, and its leaf values correct all preceding trees. The
difference is that splits are chosen with stale gradients, computed from the finished trees, which lag by a few groups.
This has little effect at a small learning rate. Trees in a group differ only by their samples, so the group size
should be one when sampling is disabled.
"""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import islice
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit, xxhash64

from riskloom.encoders.base import Stage
from riskloom.models.binning import Binning
from riskloom.models.histograms import NodeAssignment, build_histograms
from riskloom.models.passes import (
    QUANTIZATION_STEP,
    WEIGHTS,
    Blocks,
    JointLearner,
    LabelTotals,
    Sums,
    add_at,
    as_matrix,
)
from riskloom.models.trees import Forest, compute_leaf_values, compute_split_gains
from riskloom.runtime import ship_package
from riskloom.schema import KEY, LABEL, VECTOR

# Update the cached margins once this many more trees are finished. This caps the finished trees evaluated per pass.
CARRY_EVERY = 32

Loss = Literal["logistic", "squared"]


@dataclass(eq=False)
class PipelinedBooster(JointLearner):
    """Fits `BoostedTrees` to rows with a key, `features`, `weight` and a `train_label` from 0 to 1.

    Takes the hyperparameters of `Boosting`, plus the number of trees started per pass. The result depends only on
    the data and the seed, not on partitioning. Jointly fitted models share only their bins, which are computed from
    the features of all rows.
    """

    n_trees: int
    depth: int
    rate: float
    sample: float = 1.0
    loss: Loss = "logistic"
    min_leaf_rows: int = 20
    seed: int = 0
    trees_per_pass: int = 8

    def fit_jointly(self, train_df: DataFrame, n_models: int) -> list["BoostedTrees"]:
        """Fit one model per element of `weights`. The number of Spark jobs is independent of the number of models."""
        row_hash = xxhash64(lit(self.seed), KEY).alias("draw")
        df = train_df.select(
            vector_to_array(col(VECTOR)).alias(VECTOR), LABEL, WEIGHTS, row_hash
        )
        n_rows, weights, labels = LabelTotals.of(df, n_models)
        base_margins = (
            np.log((labels + 0.5) / (weights - labels + 0.5))
            if self.loss == "logistic"
            else labels / weights
        )
        binning = Binning.of(df, n_rows)

        states = [_BoostingState(self, binning) for _ in base_margins]
        n_cached_trees = 0
        with closing(
            Blocks.of(df, partial(_Block.of, binning, base_margins), _Block.joined)
        ) as blocks:
            while (n_finished := states[0].n_finished) < self.n_trees:
                if n_finished - n_cached_trees >= CARRY_EVERY:
                    blocks, n_cached_trees = (
                        blocks.changed(partial(_update_margins, states)),
                        n_finished,
                    )
                updates = blocks.concluding(
                    partial(_choose_splits_for_model, states)
                ).total(partial(_compute_interleaved_sums, states))
                for model, state in enumerate(states):
                    state.advance(updates[model::n_models])
        return [
            state.model(base)
            for state, base in zip(states, base_margins.tolist(), strict=True)
        ]


@dataclass(eq=False)
class BoostedTrees(Stage):
    """Adds a `prediction` column. A row's margin is `base` plus the tree outputs of the `Forest` stored in `arrays`.

    With logistic loss, the margin is the log-odds of the prediction. With squared loss, it is the prediction itself.
    """

    base: float
    arrays: Mapping[str, list]
    loss: Loss = "logistic"

    @cached_property
    def forest(self) -> Forest:
        """The tree ensemble, deserialized from `arrays`."""
        return Forest(**{name: np.array(array) for name, array in self.arrays.items()})

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's importance as its fraction of the total split gain."""
        gains = np.bincount(
            self.forest.features.ravel(), self.forest.gains.ravel(), n_features
        )
        return gains / (gains.sum() or 1)

    def with_margins(self, dataset: DataFrame, name: str) -> DataFrame:
        """Add an array column of staged margins: each row's cumulative margin after each tree."""
        return dataset.withColumn(name, self._margins(dataset, slice(None)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = self._margins(dataset, slice(-1, None))[0]
        return dataset.withColumn(
            "prediction", 1 / (1 + exp(-margin)) if self.loss == "logistic" else margin
        )

    def _margins(self, dataset: DataFrame, stages: slice) -> Column:
        ship_package(dataset.sparkSession)
        base, forest = self.base, self.forest

        @arrow_udf("array<double>")
        def predict_margins(vectors: pa.Array) -> pa.Array:
            staged_margins = (base + forest.steps(as_matrix(vectors)).cumsum(axis=0))[
                stages
            ].T
            offsets = (
                np.arange(len(staged_margins) + 1, dtype=np.int32)
                * staged_margins.shape[1]
            )
            return pa.ListArray.from_arrays(offsets, staged_margins.ravel())

        return predict_margins(vector_to_array(col(VECTOR)))


class _Block(NamedTuple):
    """A block of binned rows, with each model's weights and its cached margins after `n_trees` trees."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    weights: np.ndarray
    margins: np.ndarray
    n_trees: int = 0

    @classmethod
    def of(
        cls, binning: Binning, base_margins: np.ndarray, batch: pa.RecordBatch
    ) -> "_Block":
        bins = binning.bins(as_matrix(batch[VECTOR]))
        hashes = batch["draw"].to_numpy().view(np.uint64)
        return cls(
            bins,
            batch[LABEL].to_numpy(),
            hashes,
            as_matrix(batch[WEIGHTS]).T,
            np.outer(base_margins, np.ones(len(batch))),
        )

    @classmethod
    def joined(cls, blocks: Sequence["_Block"]) -> "_Block":
        """Concatenate blocks to amortize the fixed per-block overhead of each pass."""
        fields = zip(
            *(
                (block.bins.T, block.labels, block.draws, block.weights, block.margins)
                for block in blocks
            )
        )
        bins, *other_fields = (np.concatenate(arrays, axis=-1) for arrays in fields)
        return cls(bins.T, *other_fields)


class _LossDerivatives(NamedTuple):
    """One model's training rows in a block, with their gradients and Hessians in units of `QUANTIZATION_STEP`."""

    bins: np.ndarray
    draws: np.ndarray
    gradients: np.ndarray
    curvatures: np.ndarray


class _TreeGroup(NamedTuple):
    """Trees grown together, their current level, and a mask of the nodes at that level that can still be split."""

    trees: np.ndarray
    level: int
    is_open: np.ndarray


class _Splits(NamedTuple):
    """The `nodes` with positive gain at one tree level, with each node's best split and its child row counts."""

    nodes: np.ndarray
    features: np.ndarray
    limits: np.ndarray
    gains: np.ndarray
    sizes: np.ndarray


class _BoostingState:
    """One model's training state. Tasks use a copy to aggregate rows and choose splits, which the driver then applies."""

    def __init__(self, settings: PipelinedBooster, binning: Binning):
        self._settings, self._binning = settings, binning
        self._forest = Forest.unsplit(settings.n_trees, settings.depth)
        self._salts = (
            np.random.default_rng(settings.seed).integers(
                0, 2**64, settings.n_trees, np.uint64
            )
            | 1
        )
        self.n_finished, self._n_started = 0, 0
        self._growing = self._new_groups()
        self._grown = np.zeros(0, np.int64)

    def margins(self, block: _Block, model: int) -> np.ndarray:
        """Return the margins of a block's rows after all finished trees."""
        tree_outputs = self._forest.steps(
            block.bins, np.arange(block.n_trees, self.n_finished)
        )
        return reduce(np.add, tree_outputs, block.margins[model])

    def sums(self, block: _Block, model: int) -> Sums:
        """Return a block's histograms for each growing tree, followed by its leaf sums. Zero-weight rows are skipped."""
        margins = self.margins(block, model)
        weights = block.weights[model]
        if self._settings.loss == "logistic":
            probabilities = 1 / (1 + np.exp(-margins))
            raw_derivatives = probabilities - block.labels, probabilities * (
                1 - probabilities
            )
        else:
            raw_derivatives = margins - block.labels, 1.0
        columns = block.draws, *(
            np.round(weights * derivative / QUANTIZATION_STEP)
            for derivative in raw_derivatives
        )
        has_weight = weights > 0
        bins = (
            block.bins
            if has_weight.all()
            else block.bins.T.compress(has_weight, axis=1).T
        )
        derivatives = _LossDerivatives(
            bins, *(column[has_weight] for column in columns)
        )
        return *self._histograms(derivatives), self._leaf_sums(derivatives)

    def choose(self, place: int, total: np.ndarray) -> _Splits | np.ndarray:
        """Compute a growing tree's next splits, or the grown trees' leaf values, from one aggregated array of `sums`."""
        growing = [
            pair
            for group in self._growing
            for pair in zip(group.trees, group.is_open, strict=True)
        ]
        if place < len(growing):
            return self._best_splits(
                *growing[place],
                total
                * np.array([QUANTIZATION_STEP, QUANTIZATION_STEP, 1])[:, None, None],
            )
        gradients = total[:, :, 0]
        hessians = total[:, :, 1:].reshape(total.shape[:2] * 2)
        return compute_leaf_values(
            gradients * QUANTIZATION_STEP,
            hessians * QUANTIZATION_STEP,
            self._settings.rate,
        )

    def advance(self, choices: Sequence[_Splits | np.ndarray]) -> None:
        """Set the leaf values of fully grown trees, add a level to the growing trees, and start new ones."""
        self._forest.values[self._grown] = choices[-1]
        self.n_finished += len(self._grown)

        splits = iter(choices)
        groups = [
            self._split(group, list(islice(splits, len(group.trees))))
            for group in self._growing
        ]
        at_max_depth = groups and groups[0].level == self._settings.depth
        self._grown = groups.pop(0).trees if at_max_depth else np.zeros(0, np.int64)
        self._growing = groups + self._new_groups()

    def model(self, base: float) -> BoostedTrees:
        """Return the fitted model, converting split thresholds from bin indices to feature values."""
        forest = self._forest
        is_split = np.isfinite(self._forest.limits)
        thresholds = self._binning.upper_borders(
            forest.features, np.where(is_split, forest.limits, 0).astype(int)
        )
        arrays = vars(replace(forest, limits=np.where(is_split, thresholds, np.inf)))
        return BoostedTrees(
            base,
            {name: array.tolist() for name, array in arrays.items()},
            self._settings.loss,
        )

    def _new_groups(self) -> list[_TreeGroup]:
        trees = np.arange(self._settings.n_trees)[self._n_started :][
            : self._settings.trees_per_pass
        ]
        self._n_started += len(trees)
        return (
            [_TreeGroup(trees, 0, np.ones((len(trees), 1), bool))] if len(trees) else []
        )

    def _is_drawn(self, derivatives: _LossDerivatives, tree: int) -> np.ndarray:
        return (
            derivatives.draws * self._salts[tree] >> 32 < self._settings.sample * 2**32
        )

    def _histograms(self, derivatives: _LossDerivatives) -> list[np.ndarray]:
        """Sum gradients, Hessians and row counts by open node and bin, for each growing tree's sampled features."""
        assignments, bin_masks = [], []
        for trees, level, is_open in self._growing:
            for tree, nodes, open_nodes in zip(
                trees, self._forest.descend(derivatives.bins, trees, level), is_open
            ):
                node_ids = (open_nodes.cumsum() * open_nodes).take(
                    nodes
                ) * self._is_drawn(derivatives, tree)
                assignments.append(NodeAssignment(node_ids, open_nodes.sum()))
                bin_masks.append(
                    np.repeat(
                        self._drawn_features(tree), np.diff(self._binning.offsets)
                    )
                )
        sums = build_histograms(
            self._binning,
            derivatives.bins.T,
            derivatives.gradients,
            derivatives.curvatures,
            assignments,
        )
        return [
            tree_sums.compress(bin_mask, axis=2)
            for tree_sums, bin_mask in zip(sums, bin_masks, strict=True)
        ]

    def _leaf_sums(self, derivatives: _LossDerivatives) -> np.ndarray:
        """Aggregate the inputs to `compute_leaf_values` by fully grown tree and leaf: gradients, then Hessians."""
        leaves = self._forest.descend(
            derivatives.bins, self._grown, self._settings.depth
        )
        n_trees = len(self._grown)
        n_leaves = 2**self._settings.depth
        sums = np.zeros((n_trees, n_leaves, 1 + n_trees * n_leaves))
        hessian_columns = 1 + leaves + np.arange(n_trees)[:, None] * n_leaves
        for tree, leaf_offsets, tree_sums in zip(
            self._grown, leaves * sums.shape[2], sums, strict=True
        ):
            is_sampled = self._is_drawn(derivatives, tree)
            add_at(tree_sums.ravel(), leaf_offsets, derivatives.gradients * is_sampled)
            hessians = derivatives.curvatures * is_sampled
            for columns in hessian_columns:
                add_at(tree_sums.ravel(), leaf_offsets + columns, hessians)
        return sums

    def _best_splits(
        self, tree: int, is_open: np.ndarray, histograms: np.ndarray
    ) -> _Splits:
        """Find each open node's best split among the tree's sampled features, skipping nodes with no positive gain."""
        features = np.flatnonzero(self._drawn_features(tree))
        offsets = np.append(0, np.diff(self._binning.offsets)[features].cumsum())
        gains, sizes = compute_split_gains(
            histograms, offsets, self._settings.min_leaf_rows
        )
        nodes_with_gain = np.flatnonzero(gains.max(axis=1) > 0)
        best = nodes_with_gain, (bins := gains[nodes_with_gain].argmax(axis=1))
        feature_indices = np.searchsorted(offsets, bins, "right") - 1
        nodes = np.flatnonzero(is_open)[nodes_with_gain]
        return _Splits(
            nodes,
            features[feature_indices],
            bins - offsets[feature_indices],
            gains[best],
            sizes[best],
        )

    def _split(self, group: _TreeGroup, splits: Sequence[_Splits]) -> _TreeGroup:
        is_open = np.zeros((*group.is_open.shape, 2), bool)
        for tree, tree_splits, open_children in zip(
            group.trees, splits, is_open, strict=True
        ):
            node_index = tree, 2**group.level - 1 + tree_splits.nodes
            self._forest.features[node_index] = tree_splits.features
            self._forest.limits[node_index] = tree_splits.limits
            self._forest.gains[node_index] = tree_splits.gains
            open_children[tree_splits.nodes] = (
                tree_splits.sizes >= 2 * self._settings.min_leaf_rows
            )
        return _TreeGroup(
            group.trees, group.level + 1, is_open.reshape(len(group.trees), -1)
        )

    def _drawn_features(self, tree: int) -> np.ndarray:
        order = np.random.default_rng([self._settings.seed, tree]).permutation(
            len(self._binning.borders)
        )
        return order < self._settings.sample * len(order)


def _compute_interleaved_sums(lines: Sequence[_BoostingState], block: _Block) -> Sums:
    """Interleave the models' sums: the first array of every model, then the second, and so on."""
    sums_by_model = [state.sums(block, model) for model, state in enumerate(lines)]
    return tuple(
        sums
        for sums_at_index in zip(*sums_by_model, strict=True)
        for sums in sums_at_index
    )


def _choose_splits_for_model(
    lines: Sequence[_BoostingState], place: int, total: np.ndarray
) -> _Splits | np.ndarray:
    sum_index, model = divmod(place, len(lines))
    return lines[model].choose(sum_index, total)


def _update_margins(lines: Sequence[_BoostingState], block: _Block) -> _Block:
    margins = np.stack(
        [state.margins(block, model) for model, state in enumerate(lines)]
    )
    return block._replace(margins=margins, n_trees=lines[0].n_finished)
