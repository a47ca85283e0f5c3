"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay import jobs

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Discover every public function taking `(spark, data_dir)` in this package, so jobs need no registration."""
    module_infos = pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
