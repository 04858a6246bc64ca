"""Creating a SparkSession and sharing it between concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The master, memory, shuffle partitions and spark.checkpoint.dir are left to spark-submit.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark reports average block sizes by default, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A nightly run generates a few hundred classes, so the default cache size of 100 would cause recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every stream has its own class loader and recompiles the same classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENCY = 16


def build_session(
    app_name: str = "nightmart", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the settings that the jobs are designed for."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to ``items`` in a thread pool, so small Spark jobs use capacity left idle by large ones.

    Every call runs to completion. Results are returned in the order of ``items``; the first error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
