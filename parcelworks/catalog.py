"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from parcelworks import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    has_job_signature = list(inspect.signature(func).parameters)[:2] == [
        "spark",
        "input_dir",
    ]
    return has_job_signature and not func.__name__.startswith(("_", "read_"))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that take ``(spark, input_dir, ...)``, excluding readers."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in get_module_jobs(
                importlib.import_module(module_info.name)
            ).items():
                if jobs.setdefault(name, job) is not job:
                    raise ValueError(f"two jobs are named {name}")
    return jobs
