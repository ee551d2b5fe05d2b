"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lowtide import plans, streaming

_JOB_PARAMETER_NAMES = ["spark", "data_dir", "settings"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``plans`` and ``streaming`` that take ``(spark, data_dir, settings)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    list(inspect.signature(function).parameters)[:3]
                    == _JOB_PARAMETER_NAMES
                ):
                    jobs[name] = function
    return jobs
