"""A Burkhard-Keller tree of 64-bit fingerprints, stored in flat NumPy arrays for vectorized search."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from citeloom.llm.blocks import concat_ranges
from citeloom.llm.simhash.fingerprints import FINGERPRINT_BITS

_NUM_DISTANCES = FINGERPRINT_BITS + 1
_NODE_DTYPE = np.dtype([("key", "<u8"), ("edge", "u1"), ("children", "u1")])


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between unsigned fingerprints."""
    return np.bitwise_count(left ^ right).astype(np.int64)


@dataclass(frozen=True)
class BkTree:
    """A BK-tree in which a node's ``edge`` is the Hamming distance from its parent to every key in its subtree.

    ``nodes`` are stored in level order, with each node's ``children`` contiguous and sorted by edge distance.
    """

    nodes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "BkTree":
        """Build the tree level by level, with the same result as inserting the distinct ``keys`` in order."""
        nodes = np.zeros(len(keys), _NODE_DTYPE)
        nodes["key"][:1] = keys[:1]
        pending_keys = keys[1:]
        parents = np.zeros(len(keys[1:]), np.int64)
        num_inserted = 1
        while len(pending_keys):
            slots = parents * _NUM_DISTANCES + hamming_distance(
                pending_keys, nodes["key"][parents]
            )
            unique_slots, first_idx, inverse_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            level = nodes[num_inserted : num_inserted + len(unique_slots)]
            level["key"], level["edge"] = (
                pending_keys[first_idx],
                unique_slots % _NUM_DISTANCES,
            )
            np.add.at(nodes["children"], unique_slots // _NUM_DISTANCES, 1)
            pending_keys = np.delete(pending_keys, first_idx)
            parents = np.delete(num_inserted + inverse_idx, first_idx)
            num_inserted += len(unique_slots)
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "BkTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(np.frombuffer(data, _NODE_DTYPE))

    def to_bytes(self) -> bytes:
        """Serialize the tree using ten bytes per node."""
        return self.nodes.tobytes()

    def within(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, key) pairs with a Hamming distance of at most ``radius``, as parallel arrays."""
        probes = probes if len(self.nodes) else probes[:0]
        nodes = np.zeros(len(probes), np.int64)
        matches = [(probes[:0], probes[:0])]
        while len(nodes):
            keys = self.nodes["key"][nodes]
            distances = hamming_distance(probes, keys)
            matches.append((probes[distances <= radius], keys[distances <= radius]))
            child_starts, child_counts = self.children_in_reach(
                nodes, distances, radius
            )
            probes = np.repeat(probes, child_counts)
            nodes = concat_ranges(child_starts, child_counts)
        matched_probes, matched_keys = map(np.concatenate, zip(*matches))
        return matched_probes, matched_keys

    def children_in_reach(
        self, nodes: np.ndarray, distances: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of the children to search for each node.

        A child is searched if its edge is within ``radius`` of the probe's distance to the node. By the triangle
        inequality, no other subtree can contain a match.
        """
        starts = np.searchsorted(
            self._slots, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        ends = np.searchsorted(
            self._slots,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius, FINGERPRINT_BITS),
            "right",
        )
        return starts + 1, ends - starts

    @cached_property
    def _slots(self) -> np.ndarray:
        """The (parent, edge) pair of each non-root node, encoded as a single integer, in ascending order."""
        return (
            np.repeat(np.arange(len(self.nodes)), self.nodes["children"])
            * _NUM_DISTANCES
            + self.nodes["edge"][1:]
        )
