"""Discovery of named queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from citeloom import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{package}.queries") for package in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
