"""Drain the replenishment log as a stream, creating refill orders in committed batches.

The log rows appended by a low-stock run are read as a file stream.  Each
micro-batch re-reads the current published state and keeps only its rows
that are still pending (active, not replenished): a row superseded by a later
refresh, or already ordered by an earlier attempt of the same batch, is
skipped.  Orders, items, units, charges, notes and the closed log rows of a
batch are published together in one run, so a replay after a failure
creates no second order for a log row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetstock import config
from fleetstock.plans.jobs import create_orders_step
from fleetstock.sources.state import TableState
from fleetstock.sources.tables import SCHEMAS


def read_log_stream(spark: SparkSession, log_rows_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Log rows stored as Parquet files under ``log_rows_dir``, as a stream."""
    return (
        spark.readStream.schema(SCHEMAS["replenishment_log"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(log_rows_dir)
    )


def drain_replenishment_queue(
    spark: SparkSession,
    log_stream: DataFrame,
    data_dir: str,
    state_root: str,
    checkpoint: str,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Create refill orders for each batch of pending log rows and publish them batch by batch."""

    # The stream is the only writer of its state, so one state object follows
    # every commit; a restarted process starts from the latest committed run.
    state = TableState(spark, state_root, data_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("log_id")
        if ids.isEmpty():
            return
        run = state.begin(f"queue-batch-{batch_id}")
        create_orders_step(run, state.tables(), as_of, only=ids)
        run.commit()

    writer = log_stream.select("log_id").writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
