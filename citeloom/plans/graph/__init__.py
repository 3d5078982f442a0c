"""Queries on the citation graph and paper versions."""
