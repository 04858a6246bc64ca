"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from nightmart.operators.sizing import is_small
from nightmart.sources.locations import Location

_FOLDER_LOCK = Lock()
_temporary_scratch: ContextVar[Location | None] = ContextVar(
    "temporary_scratch", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """A path nobody has used yet, in the shared folder named by ``spark.checkpoint.dir``."""
    parent = _temporary_scratch.get() or Location(spark, _shared_folder(spark))
    return parent / f"{prefix}_{uuid.uuid4().hex[:16]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Intended for recurring nightly jobs."""
    with Location(spark, _shared_folder(spark)).draft() as folder:
        token = _temporary_scratch.set(folder)
        try:
            yield
        finally:
            _temporary_scratch.reset(token)


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder.uri, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


def materialize_if_large(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` unless it is small, since large-table plans sample or prefilter their input first."""
    return df if is_small(df) else materialize(df, prefix)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _FOLDER_LOCK:
        return _process_temp_folder().name


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback folder for local sessions with no checkpoint directory. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="nightmart-", ignore_cleanup_errors=True)
