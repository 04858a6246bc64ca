"""SparkSession factories for the test suite."""

from pathlib import Path

from pyspark.sql import SparkSession

from nightmart import build_session
from nightmart.operators.salting import SKEWED_KEY_ROWS
from nightmart.operators.sizing import SMALL_TABLE_BYTES


def start_session(base_dir: Path) -> SparkSession:
    session = build_session(
        "nightmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            # On a local filesystem, the default manager spawns a process for every file it inspects.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


def make_large_scale_session(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans on small test data."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES, 0)
    session.conf.set(SKEWED_KEY_ROWS, 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
