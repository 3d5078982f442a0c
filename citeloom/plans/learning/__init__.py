"""Queries based on machine learning models."""
