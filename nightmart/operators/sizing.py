"""Size checks for choosing between a simple plan and one optimized for large data. They must never affect results.

They use the planner's estimates, which are based on file sizes and ignore filters, so they trigger no Spark job.
"""

from pyspark.sql import DataFrame

SMALL_TABLE_BYTES = "spark.nightmart.smallTableBytes"

_DEFAULT_SMALL_TABLE_BYTES = 16 * 2**20


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for a single task."""
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_TABLE_BYTES, str(_DEFAULT_SMALL_TABLE_BYTES))
    )
    # Spark estimates a join's size as the product of its sides, so also check the total input size.
    return (
        _input_bytes(df) < threshold_bytes or estimate_size_bytes(df) < threshold_bytes
    )


def is_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast ``df`` in a join."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
