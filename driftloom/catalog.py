"""Registry of built-in jobs, used by the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JobT = TypeVar("JobT", bound=Job)

JOB_PACKAGES = ("driftloom.plans", "driftloom.streaming")

_job_registry: dict[str, Job] = {}


def job(function: JobT) -> JobT:
    """Register a function taking ``(spark, data_dir)`` under its name and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in alphabetical order."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def read_expected_sql(function: Job) -> str | None:
    """Read the DuckDB reference query stored next to the job's module, if it exists."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
