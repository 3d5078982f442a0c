"""Queries on the download manifest, fetch attempts and the PDF store."""
