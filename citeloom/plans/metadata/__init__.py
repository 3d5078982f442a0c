"""Queries on fetched paper records, author records and reference lists."""
