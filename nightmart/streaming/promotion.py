"""Incrementally promote RAW rows to CORE exactly once. Only invalid rows are shuffled."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from nightmart.feeds import Feed
from nightmart.operators.cleaning import clean, unfit_rows
from nightmart.operators.faults import Violation
from nightmart.session import run_concurrently
from nightmart.sources.tables import StagedBatch, Table, rebalance_for_write
from nightmart.streaming.batches import process_available_batches


class FeedBlockedError(Exception):
    """Raised when an invalid RAW row blocks all pending rows from being promoted to CORE."""

    def __init__(self, feed: Feed, load_date: date, fault: Violation):
        super().__init__(
            f"{feed.name} is blocked by a row loaded on {load_date}: {fault}"
        )
        self.feed = feed
        self.load_date = load_date
        self.fault = fault


def promote(raw_df: DataFrame, feed: Feed, core: Table, quarantine: Table) -> None:
    """Clean new rows from the stream ``raw_df`` and append them to ``core``. Invalid rows go to ``quarantine``."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Commit to the quarantine first, so that any batch present in CORE is fully processed.
        outputs = {
            quarantine: rebalance_for_write(unfit_rows(batch_df, feed)),
            core: clean(batch_df, feed),
        }
        pending_tables = [
            table for table in outputs if batch_name not in table.batches()
        ]
        with ExitStack() as stack:

            def stage_batch(table: Table) -> StagedBatch:
                return stack.enter_context(table.trial_append(outputs[table]))

            for staged_batch in run_concurrently(
                batch_df.sparkSession, stage_batch, pending_tables
            ):
                staged_batch.commit(batch_name)

    process_available_batches(raw_df, core.checkpoint, write_batch)


def promote_strictly(
    raw_df: DataFrame, feed: Feed, core: Table, quarantine: Table
) -> None:
    """Clean new rows from the stream ``raw_df`` and append them to ``core`` only if all are valid.

    Any invalid value raises :class:`FeedBlockedError`, leaving CORE unchanged and the batch pending.
    A new batch is optimistically validated during the write. A previously blocked batch is validated
    first, failing fast on the first invalid row without writing. If an interrupted :func:`promote` has
    already committed a batch's invalid rows to ``quarantine``, its valid rows are promoted as usual.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in core.batches() or batch_name in quarantine.batches():
            core.append(clean(batch_df, feed), batch_name)
            return
        blocked_marker = core.folder / "_blocked" / batch_name
        if blocked_marker.exists():
            _raise_if_invalid(batch_df, feed)
        observation = Observation()
        with core.trial_append(
            clean(batch_df.observe(observation, count("*").alias("rows")), feed)
        ) as staged_batch:
            if staged_batch.rows < observation.get["rows"]:
                blocked_marker.make_folder()
                _raise_if_invalid(batch_df, feed)
            staged_batch.commit(batch_name)

    process_available_batches(raw_df, core.checkpoint, write_batch)


def _raise_if_invalid(df: DataFrame, feed: Feed) -> None:
    if invalid_row := unfit_rows(df, feed).select("load_date", "faults").first():
        raise FeedBlockedError(
            feed, invalid_row.load_date, Violation(*invalid_row.faults[0])
        )
