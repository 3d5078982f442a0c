"""Incremental jobs on Structured Streaming.

Each job takes a stream and a directory, processes all available input, and returns its table. When rerun,
on a schedule or after an interruption, it resumes from the checkpoint in that directory. No job uses a
watermark: merges are order-independent, so late-arriving rows are never dropped.
"""
