"""Write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from nightmart.sources.locations import Location
from nightmart.sources.scratch import temporary_scratch


def process_available_batches(
    df: DataFrame, checkpoint: Location, write_fn: Callable[[DataFrame, str], None]
) -> None:
    """Call ``write_fn`` with each available micro-batch of the stream ``df`` and its batch name.

    A batch is consumed once ``write_fn`` returns. After an interruption or failure it is replayed under the
    same name, which makes table writes idempotent. Exceptions from ``write_fn`` keep their original type.
    """
    errors: list[Exception] = []

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with temporary_scratch(df.sparkSession):
                write_fn(batch_df, str(batch_id))
        except Exception as error:
            errors.append(error)
            raise

    writer = df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint.uri
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
