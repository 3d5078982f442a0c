"""Near-duplicate document grouping using SimHash fingerprints and BK-tree search."""

from citeloom.llm.simhash.fingerprints import fingerprint
from citeloom.llm.simhash.forest import ForestParams, link_fingerprints
from citeloom.llm.simhash.grouping import group_by_simhash

__all__ = ["ForestParams", "fingerprint", "group_by_simhash", "link_fingerprints"]
