"""Predefined jobs and reports over a directory of recorded tables.

Each public function in the ``queries`` modules takes a Spark session and that directory, and returns
a DataFrame. Jobs that write tables also take an ``output_dir``, which must not already contain
those tables; it defaults to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in plain SQL, a ``.sql`` file of the same name is next to the code;
see :mod:`floorstream.plans.specifications`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and reports, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{__name__}.{subpackage}.queries") for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
