"""Exceptions raised before a job starts processing."""


class InputError(ValueError):
    """Raised when an input is missing or too malformed to produce a reliable result."""
