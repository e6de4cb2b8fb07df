"""Entry point discovery and lookup of the reference SQL that defines expected results."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from daybook import jobs, plans, streaming

EntryPoint = Callable[..., DataFrame]


def _iter_modules() -> Iterator[ModuleType]:
    for package in (jobs, plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)


def discover_entry_points() -> dict[str, EntryPoint]:
    """Return all jobs, reports and streams, keyed by name.

    Entry points are public functions whose first parameter is ``spark``, excluding the ``read_``
    helpers that load their inputs.
    """
    return {
        name: function
        for module in _iter_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def read_expected_sql(entry_point: EntryPoint) -> str | None:
    """Read the DuckDB SQL that independently computes the expected rows from the landing tables.

    The query is stored in ``sql/<name>.sql`` next to the entry point's module. Returns None if
    there is no such file, as is the case for approximate and model-based results.
    """
    path = (
        Path(inspect.getfile(entry_point)).with_name("sql")
        / f"{entry_point.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
