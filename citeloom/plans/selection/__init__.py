"""Queries that enrich, validate and rank the hits of selection runs."""
