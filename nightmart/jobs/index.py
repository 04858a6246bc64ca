"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from nightmart.jobs import (
    audits,
    ingestion,
    maintenance,
    mart,
    models,
    promotion,
    reports,
    steps,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            promotion,
            mart,
            maintenance,
            streams,
            audits,
            reports,
            models,
            steps,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
