"""Detect benchmark contamination in a training corpus using per-shard suffix arrays."""

from citeloom.llm.decontamination.overlap import find_contamination, remove_contaminated

__all__ = ["find_contamination", "remove_contaminated"]
