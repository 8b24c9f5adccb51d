"""Job discovery and lookup by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakekit.jobs import (
    contacts,
    directories,
    journeys,
    models,
    profiling,
    publishing,
    sales,
    snapshots,
    storage,
    streams,
    tables,
    uploads,
    workflows,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = [
    uploads,
    directories,
    tables,
    snapshots,
    workflows,
    publishing,
    storage,
    profiling,
    sales,
    journeys,
    contacts,
    models,
    streams,
]


def _is_job(member: object) -> bool:
    hints = getattr(member, "__annotations__", {})
    return list(hints)[:2] == ["spark", "data_dir"] and hints.get("return") is DataFrame


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in `JOB_MODULES` that take `spark` and `data_dir` and return a DataFrame."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if _is_job(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
