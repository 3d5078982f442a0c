"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Cache the columns returned by ``build``, since constructing each operator requires a JVM call.

    Columns reference JVM objects, so they are rebuilt for each new SparkContext.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
