"""Group near-duplicate documents using MinHash, with verification against full shingle sets."""

from citeloom.llm.dedup.components import connected_components
from citeloom.llm.dedup.grouping import drop_near_duplicates, group_near_duplicates
from citeloom.llm.dedup.sketches import MinHash

__all__ = [
    "MinHash",
    "connected_components",
    "drop_near_duplicates",
    "group_near_duplicates",
]
