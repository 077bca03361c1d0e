"""Stream jobs over a data directory, run to completion (available-now trigger).

Each call works in a fresh folder under the session's checkpoint directory:
the stream checkpoint and the tables it maintains live there, so the result
read back is the stream's final state for the given data.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetstock import config
from fleetstock.plans.jobs import run_replenishment_log_refresh
from fleetstock.sources import Tables, work_root
from fleetstock.sources.state import TableState
from fleetstock.streaming import history, queue


def _folder(spark: SparkSession, label: str) -> str:
    return work_root(spark, label, uuid.uuid4().hex)


def item_history_ingest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    base = _folder(spark, "item_history_ingest")
    feed = history.read_feed(spark, data_dir, files_per_batch=files_per_batch)
    history.ingest_item_history(feed, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return history.read_history_table(spark, f"{base}/table")


def item_status_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    base = _folder(spark, "item_status_stream")
    feed = history.read_feed(spark, data_dir, files_per_batch=files_per_batch)
    history.stream_item_status(feed, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return history.item_status(spark, f"{base}/table")


def order_stage_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    base = _folder(spark, "order_stage_stream")
    orders = Tables(spark, data_dir).mobility_orders
    feed = history.read_feed(spark, data_dir, files_per_batch=files_per_batch)
    history.stream_order_stage(feed, orders, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return history.order_stage(spark, orders, f"{base}/table")


QUEUE_COLUMNS = (
    "log_id", "order_id", "item_id", "cca_id", "carrier_id", "replenishment_cca_id", "device_id", "offer_id",
    "quantity", "item_status",
)


def replenishment_queue_stream(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the log, publish its new rows as a file feed, and drain it as a stream."""
    base = _folder(spark, "replenishment_queue_stream")
    state_root = f"{base}/state"
    appended = run_replenishment_log_refresh(spark, data_dir, state_root, as_of)
    feed_dir = f"{base}/log_feed"
    appended.write.parquet(feed_dir)
    stream = queue.read_log_stream(spark, feed_dir)
    queue.drain_replenishment_queue(spark, stream, data_dir, state_root, f"{base}/checkpoint", as_of).awaitTermination()
    made = TableState(spark, state_root, data_dir).read("refill_orders")
    return made.select(*QUEUE_COLUMNS)


# The stream results equal these batch queries over the whole feed.
ITEM_HISTORY_INGEST_SQL = """
SELECT DISTINCT history_id, order_id, item_id, change_type, change_to, changed_by_id, event_at, recorded_at
  FROM item_history"""
