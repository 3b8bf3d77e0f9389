"""Discover the built-in jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
GROUPS = (
    "ingest",
    "preparation",
    "sequences",
    "scoring",
    "training",
    "evaluation",
    "streams",
)


def jobs(*groups: str) -> dict[str, Job]:
    """Return the jobs in ``groups`` (default: all). A job is a public function taking ``(spark, data_dir, ...)``."""
    jobs_by_name = {}
    for group in groups or GROUPS:
        package = import_module(f"{__package__}.{group}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs_by_name[name] = function
    return jobs_by_name


def get_job_sql(job: Job) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
