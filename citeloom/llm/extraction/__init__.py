"""Main text extraction for web pages, using per-host consensus on DOM paths."""

from citeloom.llm.extraction.consensus import extract_main_text, vote_on_paths

__all__ = ["extract_main_text", "vote_on_paths"]
