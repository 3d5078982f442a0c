"""Queries on TEI files and the texts extracted from them."""
