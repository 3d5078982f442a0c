"""Queries that search the corpus."""
