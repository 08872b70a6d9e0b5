"""Job discovery.

A job is a public function ``(spark, data_dir, *, options) -> DataFrame`` in one of the job packages.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "loading",
    "maintenance",
    "reports",
    "routines",
    "streaming",
    "learning",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the job packages, keyed by name."""
    jobs = {}
    for package in (import_module(f"rentframe.{name}") for name in JOB_PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in a module, keyed by name."""
    return dict(inspect.getmembers(module, _is_job))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    spec = inspect.getfullargspec(member)
    return (
        spec.args == ["spark", "data_dir"]
        and spec.annotations.get("return") == "DataFrame"
    )
