"""Suffix trees over a batch of sequences, for constant-time longest common extension (LCE) queries.

Each tree is built online with Ukkonen's algorithm (1995). The LCE of two suffixes is the string depth of their lowest
common ancestor, the shallowest node on an Euler tour between their leaves (Bender and Farach-Colton, 2000).
"""

from collections.abc import Sequence

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets, ranges, mark_run_starts

END = -1


class SuffixTrees:
    """A batch of suffix trees, one per sequence of non-negative symbols.

    Positions are numbered across all sequences, with one extra position after each sequence for its `END` sentinel.

    Attributes:
        offsets: The start position of each sequence, followed by the total number of positions.
        visits: The Euler tour entry time of each position's leaf. Edges are traversed in symbol order, so within
            a sequence these times rank the suffixes lexicographically.
    """

    def __init__(self, sequences: Sequence[list[int]]):
        self.offsets = lengths_to_offsets([len(sequence) + 1 for sequence in sequences])
        trees = [_build_suffix_tree([*sequence, END]) for sequence in sequences]
        node_offsets = lengths_to_offsets([tree.shape[1] for tree in trees])
        parents, depths, symbols = np.concatenate(trees, axis=1)
        parents = parents + np.repeat(node_offsets[:-1], np.diff(node_offsets))
        entry_times, exit_times = _euler_tour(parents, symbols)
        self.visits = entry_times[ranges(node_offsets[:-1], np.diff(self.offsets))]
        self._tour_depths = np.empty(2 * len(parents), np.int32)
        self._tour_depths[entry_times], self._tour_depths[exit_times] = (
            depths,
            depths[parents],
        )

    def common_extensions(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions within the same sequence.

        Each pair takes two lookups in a range-minimum sparse table over the tour. The table is built one level at a
        time, and each level answers its queries before the next replaces it, so memory stays linear.
        """
        leaf_times = self.visits[positions], self.visits[other_positions]
        starts = np.minimum(*leaf_times)
        ends = np.maximum(*leaf_times)
        levels = (np.frexp(ends - starts)[1] - 1).astype(np.int8)
        minima = self._tour_depths
        extensions = np.zeros(len(positions), np.int64)
        for level in range(int(levels.max(initial=-1)) + 1):
            width = 1 << level
            pair_indices = np.flatnonzero(levels == level)
            extensions[pair_indices] = np.minimum(
                minima[starts[pair_indices]], minima[ends[pair_indices] - width]
            )
            minima = np.minimum(minima[:-width], minima[width:])
        return extensions


def _build_suffix_tree(text: list[int]) -> np.ndarray:
    """Return each node's parent, string depth and first edge symbol. `text` must end with a unique sentinel.

    Leaves come first, indexed by the start position of their suffix, followed by the root, which is its own parent.
    `label_starts` holds the position of one suffix in each node's subtree, where the node's label can be read.
    """
    root = size = len(text)
    parents, suffix_links = [root] * (2 * size), [root] * (2 * size)
    depths, label_starts = [size] * size + [0] * size, [*range(size)] + [0] * size
    edges_by_node: list[dict[int, int] | None] = [None] * size + [{}]
    node, suffix = root, 0
    for end, symbol in enumerate(text):
        # The latest internal node that still needs a suffix link. Leaf 0 is the placeholder, as its link is never followed.
        pending_node = 0
        while suffix <= end:
            edges = edges_by_node[node]
            edge_symbol = text[suffix + depths[node]]
            if edge_symbol in edges:
                child = edges[edge_symbol]
                n_matched = end - suffix
                if n_matched >= depths[child]:
                    node = child
                    continue
                expected = text[label_starts[child] + n_matched]
                if expected == symbol:
                    suffix_links[pending_node] = node
                    break
                split_node = edges[edge_symbol] = parents[child] = parents[suffix] = (
                    suffix_links[pending_node]
                ) = len(edges_by_node)
                edges_by_node.append({expected: child, symbol: suffix})
                parents[split_node], depths[split_node], label_starts[split_node] = (
                    node,
                    n_matched,
                    suffix,
                )
                pending_node = split_node
            else:
                edges[edge_symbol] = suffix
                parents[suffix] = suffix_links[pending_node] = node
                pending_node = 0
            node = suffix_links[node]
            suffix += 1
    parents, depths, label_starts = (
        np.fromiter(values, np.int32, len(edges_by_node))
        for values in (parents, depths, label_starts)
    )
    return np.array(
        [
            parents,
            depths,
            np.fromiter(text, np.int32, size)[label_starts + depths[parents]],
        ]
    )


def _euler_tour(
    parents: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's entry and exit time in an Euler tour that visits the trees in sequence.

    Subtree sizes are summed bottom-up and time offsets top-down, both by pointer doubling, so even a degenerate
    tree takes few iterations.
    """
    n_nodes = virtual_root = len(parents)
    extended_parents = np.append(
        np.where(parents == np.arange(n_nodes), virtual_root, parents), virtual_root
    )
    subtree_sizes = np.ones(n_nodes + 1)
    ancestors = extended_parents
    while ancestors.min() < virtual_root:
        subtree_sizes += np.bincount(ancestors, subtree_sizes)
        ancestors = ancestors[ancestors]
    n_steps = 2 * subtree_sizes[:virtual_root].astype(np.int64)

    sibling_order = np.argsort(extended_parents[:virtual_root] << 32 | (symbols - END))
    step_offsets = lengths_to_offsets(n_steps[sibling_order])[:-1]
    entry_times = np.zeros(n_nodes + 1, np.int64)
    ancestors = extended_parents
    entry_times[sibling_order] = (
        1
        + step_offsets
        - np.maximum.accumulate(
            step_offsets * mark_run_starts(extended_parents[sibling_order])
        )
    )
    while ancestors.min() < virtual_root:
        entry_times += entry_times[ancestors]
        ancestors = ancestors[ancestors]
    return entry_times[:virtual_root] - 1, entry_times[:virtual_root] + n_steps - 2
