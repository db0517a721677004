"""Gradient histograms of a block by tree node and feature bin, built for many trees in few scans.

Trees that are grown concurrently partition the rows similarly, so several trees are grouped into a bundle. Rows that
share a node in every tree of a bundle form an equivalence class. One scan aggregates by class and bin, and each node
then sums its classes. All values are integers, so the result is exactly that of a separate scan per tree.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.models.binning import Binning

# A class costs about as much as ROWS_PER_CLASS rows. Above MAX_CLASSES, the histograms no longer fit in the CPU cache.
ROWS_PER_CLASS, MAX_CLASSES = 128, 256
# Features are scanned in chunks that contain about this many of the block's values.
SCAN_CHUNK_VALUES = 16_384
# Above this fraction of rows outside the most frequent bin, summing the whole feature is cheaper than gathering them.
# Gathering pays off less when fewer bundles share its cost, so the threshold is halved for a single bundle.
DENSITY_THRESHOLD = 0.6


class NodeAssignment(NamedTuple):
    """The node of each row in one tree, numbered from 1 to `n_nodes`. Excluded rows have node 0."""

    nodes: np.ndarray
    n_nodes: int


class _Bundle(NamedTuple):
    """The equivalence class of each row, and the binary node-by-class membership matrix of the bundled trees."""

    classes: np.ndarray
    holdings: np.ndarray

    @classmethod
    def of(
        cls, assignments: Sequence[NodeAssignment], classes: np.ndarray
    ) -> "_Bundle":
        representative_rows = np.zeros(classes.max(initial=-1) + 1, np.intp)
        representative_rows[classes] = np.arange(len(classes))
        membership = [
            nodes[representative_rows] == np.arange(1, n_nodes + 1)[:, None]
            for nodes, n_nodes in assignments
        ]
        return cls(classes, np.concatenate(membership).astype(float))


def build_histograms(
    binning: Binning,
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    assignments: Sequence[NodeAssignment],
) -> list[np.ndarray]:
    """Return the gradient sums, Hessian sums and row counts by node and bin for each node assignment.

    `bins` has one row per feature.
    """
    if not assignments:
        return []
    bundles = list(
        _bundle_assignments(
            assignments, min(len(gradients) // ROWS_PER_CLASS, MAX_CLASSES)
        )
    )
    # Complex values accumulate two sums in one scan. If it fits, pack the row count into the Hessian's high bits.
    count_unit = 2.0 ** (int(np.abs(hessians).sum()).bit_length() + 1)
    if count_unit * (len(hessians) + 1) <= 2**53:
        sums = _accumulate_histograms(
            binning, bins, gradients + 1j * (hessians + count_unit), bundles
        )
        n_rows = np.rint(sums.imag / count_unit)
        sums.imag -= n_rows * count_unit
    else:
        sums = _accumulate_histograms(binning, bins, gradients + 1j * hessians, bundles)
        n_rows = _accumulate_histograms(
            binning, bins, np.ones(len(gradients), complex), bundles
        ).real
    node_offsets = np.cumsum([0, *(n_nodes for _, n_nodes in assignments)])
    return [
        np.stack([stat[start:end] for stat in (sums.real, sums.imag, n_rows)])
        for start, end in pairwise(node_offsets)
    ]


def _bundle_assignments(
    assignments: Sequence[NodeAssignment], max_classes: int
) -> Iterator[_Bundle]:
    bundled = [assignments[0]]
    classes = assignments[0].nodes
    for assignment in assignments[1:]:
        pair_ids = classes * (assignment.n_nodes + 1) + assignment.nodes
        is_present = np.bincount(pair_ids) > 0
        if is_present.sum() <= max_classes:
            bundled = [*bundled, assignment]
            classes = (is_present.cumsum() - 1).take(pair_ids)
        else:
            yield _Bundle.of(bundled, classes)
            bundled, classes = [assignment], assignment.nodes
    yield _Bundle.of(bundled, classes)


def _gather_entries(
    binning: Binning,
    bins: np.ndarray,
    features: slice,
    class_offsets: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries to accumulate for `features`: their flat histogram indices per bundle, and their values."""
    columns = bins[features]
    n_bundles = len(class_offsets)
    is_non_modal = columns != binning.usual[features, None]
    if len(columns) == 1 and np.count_nonzero(is_non_modal) > len(
        values
    ) * DENSITY_THRESHOLD * n_bundles / (n_bundles + 1):
        return class_offsets + columns.astype(class_offsets.dtype), values
    rows_by_feature = list(map(np.flatnonzero, is_non_modal))
    offsets = (binning.offsets[features] - binning.offsets[features.start]).astype(
        class_offsets.dtype
    )
    row_indices = np.concatenate(rows_by_feature)
    indices = class_offsets.take(row_indices, axis=1)
    indices += np.concatenate(
        [
            column.take(rows) + offset
            for column, rows, offset in zip(columns, rows_by_feature, offsets)
        ]
    )
    return indices, values.take(row_indices)


def _accumulate_histograms(
    binning: Binning, bins: np.ndarray, values: np.ndarray, bundles: Sequence[_Bundle]
) -> np.ndarray:
    """Sum `values` by node and bin. Each feature's most frequent bin is computed by subtraction from the node total."""
    offsets, n_rows = binning.offsets, len(values)
    chunk_bounds = [
        *range(0, len(bins), max(1, SCAN_CHUNK_VALUES // max(n_rows, 1))),
        len(bins),
    ]
    width = np.diff(offsets[chunk_bounds]).max()
    n_classes = max(membership.shape[1] for _, membership in bundles)
    # Use the smallest dtype and a per-bundle layout so that everything a scan reads stays in the CPU cache.
    class_offsets = np.array(
        [classes * width for classes, _ in bundles],
        np.min_scalar_type((n_classes + 1) * width),
    )
    sums = np.empty(
        (sum(len(membership) for _, membership in bundles), offsets[-1]), complex
    )
    sums_by_bundle = np.split(
        sums, np.cumsum([len(membership) for _, membership in bundles[:-1]], dtype=int)
    )
    for chunk_start, chunk_end in pairwise(chunk_bounds):
        start = offsets[chunk_start]
        end = offsets[chunk_end]
        indices, entry_values = _gather_entries(
            binning, bins, slice(chunk_start, chunk_end), class_offsets, values
        )
        for (_, membership), bundle_indices, bundle_sums in zip(
            bundles, indices, sums_by_bundle, strict=True
        ):
            class_sums = np.zeros((membership.shape[1], width), complex)
            np.add.at(class_sums.ravel(), bundle_indices.astype(np.intp), entry_values)
            np.matmul(
                membership,
                class_sums[:, : end - start].view(float),
                out=bundle_sums[:, start:end].view(float),
            )

    sums[:, offsets[:-1] + binning.usual] = 0
    for (classes, membership), bundle_sums in zip(bundles, sums_by_bundle, strict=True):
        class_sums = np.zeros(membership.shape[1], complex)
        np.add.at(class_sums, classes, values)
        non_modal_sums = np.add.reduceat(bundle_sums, offsets[:-1], axis=1)
        bundle_sums[:, offsets[:-1] + binning.usual] = (membership @ class_sums)[
            :, None
        ] - non_modal_sums
    return sums
