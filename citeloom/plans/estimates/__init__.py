"""Approximate queries based on sketches."""
