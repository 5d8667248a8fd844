"""Registry of all runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from frostline.plans import (
    audits,
    evaluation,
    explanations,
    features,
    incremental,
    ingest,
    refresh,
    reports,
    scoring,
    training,
    trips,
    upkeep,
    warehouse,
    what_if,
)
from frostline.streaming import shipments, uploads

Job = Callable[..., DataFrame]

JOB_MODULES = (
    trips,
    ingest,
    audits,
    warehouse,
    reports,
    incremental,
    features,
    training,
    evaluation,
    upkeep,
    scoring,
    what_if,
    explanations,
    shipments,
    uploads,
    refresh,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
