"""Queries that replay an archived table through an incremental job."""
