"""A lexicographic trie of subvectors that reuses partial distances across common prefixes."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NODE_BATCH_SIZE = 4096


def deduplicate_subvectors(subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``subvectors`` in lexicographic order, and each input row's index into them."""
    # NumPy uses radix sort for keys of up to two bytes, and most component ranges fit in that.
    keys = np.subtract(subvectors.T, subvectors.min(), dtype=np.int64)
    keys = keys.astype(np.min_scalar_type(keys.max()), order="C")
    order = np.lexsort(keys[::-1])
    is_new = np.ones(len(subvectors), bool)
    sorted_keys = keys.take(order, axis=1)
    is_new[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
    leaf_indices = np.empty(len(subvectors), np.int64)
    leaf_indices[order] = np.cumsum(is_new) - 1
    return subvectors[order[is_new]], leaf_indices


class TrieLevel(NamedTuple):
    """The component value and parent index of each node at one depth. Parent indices are non-decreasing."""

    values: np.ndarray
    parents: np.ndarray


@dataclass(frozen=True)
class PartTrie:
    """A trie with one node per distinct subvector prefix. The leaves represent the complete subvectors."""

    levels: list[TrieLevel]

    @classmethod
    def of(cls, subvectors: np.ndarray) -> "PartTrie":
        """Build a trie from :func:`deduplicate_subvectors` output. Concatenated outputs also give one leaf per row."""
        levels = []
        parent_indices = np.zeros(len(subvectors), np.int64)
        is_new_node = np.arange(len(subvectors)) == 0
        for values in subvectors.T[:-1]:
            is_new_node[1:] |= values[1:] != values[:-1]
            levels.append(TrieLevel(values[is_new_node], parent_indices[is_new_node]))
            parent_indices = np.cumsum(is_new_node) - 1
        return cls([*levels, TrieLevel(subvectors[:, -1], parent_indices)])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each leaf's nearest centroid and the squared distance to it.

        Supports up to 256 centroids. Ties go to the lower index.
        """
        max_index = len(centroids) - 1
        reversed_indices = np.arange(max_index, -1, -1).astype(np.uint8)[:, None]
        indices = []
        errors = []
        for distances in self.walk(centroids):
            errors.append(distances.min(axis=0))
            # Vectorized argmin over the centroids; np.argmin would process one leaf at a time.
            indices.append(
                max_index - (reversed_indices * (distances == errors[-1])).max(axis=0)
            )
        return np.concatenate(indices), np.concatenate(errors)

    def walk(
        self, centroids: np.ndarray, batch_size: int = _NODE_BATCH_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield squared distances for consecutive batches of leaves, with one row per centroid.

        The traversal is depth-first and processes one batch of adjacent nodes per step. Each node adds one
        dimension to its parent's distances, and only the batches on the current path are kept in memory.
        """
        centroids = centroids.astype(self._distance_type(centroids))
        stack = [
            (
                0,
                0,
                len(self.levels[0].values),
                0,
                np.zeros((len(centroids), 1), centroids.dtype),
            )
        ]
        while stack:
            depth, start, end, parent_offset, parent_distances = stack.pop()
            batch_end = min(end, start + batch_size)
            if batch_end < end:
                stack.append((depth, batch_end, end, parent_offset, parent_distances))
            values, parents = (column[start:batch_end] for column in self.levels[depth])
            distances = values.astype(centroids.dtype) - centroids[:, depth, None]
            distances *= distances
            distances += _gather_parent_distances(
                parent_distances, parents - parent_offset
            )
            if depth + 1 == len(self.levels):
                yield distances
            else:
                child_range = np.searchsorted(
                    self.levels[depth + 1].parents, [start, batch_end]
                )
                stack.append((depth + 1, *child_range, start, distances))

    def _distance_type(self, centroids: np.ndarray) -> type:
        """Return int32 if it can hold every distance without overflow, otherwise int64."""
        arrays = [centroids, *(level.values for level in self.levels)]
        value_range = int(max(array.max() for array in arrays)) - int(
            min(array.min() for array in arrays)
        )
        upper_bound = max(
            len(self.levels) * value_range**2,
            int(np.abs(centroids).max()) + value_range,
        )
        return np.int32 if upper_bound <= np.iinfo(np.int32).max else np.int64


def _gather_parent_distances(
    parent_distances: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Select the parent's distance column for each node. Avoids a copy when no node has a sibling."""
    if parents[-1] - parents[0] == len(parents) - 1:
        return parent_distances[:, parents[0] : parents[-1] + 1]
    return parent_distances.take(parents, axis=1)
