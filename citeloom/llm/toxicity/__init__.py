"""Toxicity scoring using a bidirectional GRU with attention, trained on the corpus labels."""

from citeloom.llm.toxicity.model import ToxicityModel, ToxicityParams, score_toxicity
from citeloom.llm.toxicity.training import train_toxicity

__all__ = ["ToxicityModel", "ToxicityParams", "score_toxicity", "train_toxicity"]
