"""Array-based gradient-boosted trees with vectorised batch inference.

A tree is an array of ``NODE_DTYPE`` records in heap order: node 1 is the root, and the children of node
``i`` are ``2i`` and ``2i + 1``. Rows are encoded as ``bins``, a matrix of bin indices with shape (features, rows).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Row

NODE_DTYPE = np.dtype(
    [
        ("input", "<i2"),
        ("last_left_bin", "u1"),
        ("gain", "<f4"),
        ("cover", "<f4"),
        ("value", "<f8"),
    ]
)
# No bin index exceeds this, so a node with this threshold sends all rows to its left child.
NO_SPLIT = 255
FOREST_FIELDS = "edges array<array<double>>, start double, trees array<binary>"
# These batch sizes keep the working arrays within the CPU cache.
_TREES_AT_ONCE, _ROWS_AT_ONCE = 16, 1024


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def to_bins(input_matrix: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert feature values to bin indices with shape (features, rows). A bin includes its upper edge."""
    return np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, input_matrix.T)
        ],
        dtype=np.uint8,
    )


def tree_depth(tree: np.ndarray) -> int:
    """Return the number of splits between the root and a leaf."""
    return len(tree).bit_length() - 2


def _select_node_bits(
    node_bits: np.ndarray, path_bits: Sequence[np.ndarray]
) -> np.ndarray:
    """Select each row's decision bit from one level's ``node_bits``, at the node reached by its ``path_bits``."""
    for branch_mask in path_bits:
        left = node_bits[: len(node_bits) // 2]
        right = node_bits[len(node_bits) // 2 :]
        right ^= left
        right &= branch_mask
        right ^= left
        node_bits = right
    return node_bits[0]


def _expected_values(trees: np.ndarray) -> np.ndarray:
    """Return the mean leaf value under each node of each tree, weighted by the leaves' training cover."""
    cover = trees["cover"].T.astype(float)
    value_sum = cover * trees["value"].T
    first_leaf = len(cover) // 2
    for node in range(first_leaf - 1, 0, -1):
        cover[node], value_sum[node] = (
            cover[2 * node] + cover[2 * node + 1],
            value_sum[2 * node] + value_sum[2 * node + 1],
        )
    return np.divide(value_sum.T, cover.T, out=trees["value"].copy(), where=cover.T > 0)


@dataclass(frozen=True)
class Forest:
    """A trained gradient-boosted classifier: per-feature bin edges, initial log odds and trees."""

    edges: list[list[float]]
    start: float
    trees: np.ndarray

    @classmethod
    def from_fields(cls, row: Row) -> "Forest":
        """Deserialize a forest from a row containing ``FOREST_FIELDS``."""
        return cls(
            row.edges,
            row.start,
            np.array([np.frombuffer(tree, NODE_DTYPE) for tree in row.trees]),
        )

    def as_fields(self) -> dict:
        """Serialize the forest to a dict matching ``FOREST_FIELDS``."""
        return {
            "edges": self.edges,
            "start": self.start,
            "trees": [tree.tobytes() for tree in self.trees],
        }

    @cached_property
    def _distinct_splits(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The distinct bin thresholds per feature, and the split index per internal node and tree."""
        internal_nodes = self.trees[:, : self.trees.shape[1] // 2].T
        splits, split_ids = np.unique_inverse(
            internal_nodes["input"].astype(np.intp) * (NO_SPLIT + 1)
            + internal_nodes["last_left_bin"]
        )
        feature_ids, thresholds = np.divmod(splits, NO_SPLIT + 1)
        return [
            thresholds[feature_ids == index].astype(np.uint8)
            for index in range(len(self.edges))
        ], split_ids

    def leaves(self, input_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every row's leaf index for each tree, with leaves numbered from left to right.

        Trees share most of their splits, so each distinct split is evaluated once into a bitmask with one bit
        per row. Traversal then processes 64 rows per machine word.
        """
        (thresholds, split_ids), depth = self._distinct_splits, tree_depth(
            self.trees[0]
        )
        bins = np.pad(
            to_bins(input_matrix, self.edges), ((0, 0), (0, -len(input_matrix) % 64))
        )
        masks = [
            np.packbits(col_bins > col_thresholds[:, None], axis=1)
            for col_bins, col_thresholds in zip(bins, thresholds)
        ]
        goes_right = np.concatenate(masks).view(np.uint64)
        for batch_start in range(0, len(self.trees), _TREES_AT_ONCE):
            splits = split_ids[:, batch_start : batch_start + _TREES_AT_ONCE]
            path_bits = []
            leaves = np.zeros(
                (splits.shape[1], bins.shape[1]), np.min_scalar_type(2**depth - 1)
            )
            for level in range(depth):
                path_bits.append(
                    _select_node_bits(
                        goes_right.take(splits[1 << level : 2 << level], axis=0),
                        path_bits,
                    )
                )
                leaves += leaves
                leaves += np.unpackbits(path_bits[-1].view(np.uint8), axis=1)
            yield from leaves[:, : len(input_matrix)]

    def probability(self, input_matrix: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated probability of the positive class for each row."""
        total = np.zeros(len(input_matrix))
        for leaf_values, leaves in zip(
            self.trees["value"][:, self.trees.shape[1] // 2 :],
            self.leaves(input_matrix),
        ):
            total += leaf_values.take(leaves, mode="clip")
        return sigmoid(self.start + total)

    @cached_property
    def _paths(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The baseline log odds, plus the split feature and change in expected value per tree, leaf and level."""
        expected = _expected_values(self.trees)
        depth = tree_depth(self.trees[0])
        nodes = np.arange(1 << depth, 2 << depth)[:, None] >> np.arange(depth)[::-1]
        deltas = expected.take(nodes, axis=1) - expected.take(nodes // 2, axis=1)
        return (
            sum(expected[:, 1], self.start),
            self.trees["input"].take(nodes // 2, axis=1).astype(np.intp),
            deltas,
        )

    def attribute(self, input_matrix: np.ndarray) -> tuple[float, np.ndarray]:
        """Decompose each row's log odds into a shared baseline and one contribution per feature.

        At each split on a row's decision path, the change in expected leaf value is attributed to the split feature.
        """
        baseline, feature_ids, deltas = self._paths
        # An unpickled array has its own dtype instance, which makes ``add.at`` many times slower.
        deltas = deltas.view(np.float64)
        leaves_by_tree = list(self.leaves(input_matrix))
        contributions = np.empty(input_matrix.shape, order="F")
        for batch_start in range(0, len(input_matrix), _ROWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _ROWS_AT_ONCE)
            sums = np.zeros(input_matrix[batch].size)
            row_offsets = np.arange(0, len(sums), len(self.edges)).repeat(
                feature_ids.shape[2]
            )
            for tree_feature_ids, tree_deltas, leaves in zip(
                feature_ids, deltas, leaves_by_tree
            ):
                batch_leaves = leaves[batch].astype(np.intp)
                flat_indices = tree_feature_ids.take(batch_leaves, axis=0).ravel()
                flat_indices += row_offsets
                np.add.at(
                    sums, flat_indices, tree_deltas.take(batch_leaves, axis=0).ravel()
                )
            contributions[batch] = sums.reshape(-1, len(self.edges))
        return baseline, contributions

    def gains(self) -> np.ndarray:
        """Return the total split gain (loss reduction) for each feature."""
        return np.bincount(
            self.trees["input"].ravel(), self.trees["gain"].ravel(), len(self.edges)
        )
