"""Discover jobs: public functions that require ``spark`` and ``source`` and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from transitloom import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )
