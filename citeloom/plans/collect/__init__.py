"""Queries on raw search result pages."""
