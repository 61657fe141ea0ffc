"""Reusable distributed building blocks."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Serialise the named module's functions by value when Spark ships Python code to
    executors, so tasks run without this package being installed there."""
    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
