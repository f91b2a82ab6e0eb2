"""Expose all telemetry jobs in a single namespace.

A job is a public function in one of the packages below whose first parameters are `spark` and
`data_dir`, the input table directory. Jobs are discovered and registered automatically.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("wattloom.plans", "wattloom.streaming.jobs", "wattloom.models")


def _find_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        import_module(module.name)
        for package in _PACKAGES
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


_JOBS = _find_jobs()
__all__ = sorted(_JOBS)
globals().update(_JOBS)
