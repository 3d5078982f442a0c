"""Exact token counts for byte-level BPE and SentencePiece, skipping merges for known single-token strings."""

from citeloom.llm.tokens.counting import Vocabulary, count_tokens

__all__ = ["Vocabulary", "count_tokens"]
