"""Discovery of the reports and jobs that can be run as commands."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from material_ledger import jobs, models, plans, streaming

_COMMON_PARAMETERS = ["spark", "source", "settings"]


def commands() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark, source, settings``, by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, jobs, streaming, models)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3] == _COMMON_PARAMETERS
    }


def requires_target(command: Callable[..., DataFrame]) -> bool:
    """Return whether a command takes a ``target`` folder for its stored tables."""
    return "target" in inspect.signature(command).parameters
