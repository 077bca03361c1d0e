"""Streams over the item change-event feed (``item_history``).

The feed delivers some events twice (identical rows) and some late (recorded
up to weeks after they happened).  Three jobs consume it:

* ``ingest_item_history`` merges the feed into a clean history table with one
  row per ``history_id``: a streaming de-duplication keyed by event id feeds
  the exactly-once Parquet file sink, so replays and restarts add nothing.
* ``stream_item_status`` keeps each item's current line status as streaming
  state: ``max(struct(event_at, history_id, change_to))`` picks the latest
  event whatever order events arrive in, and a streaming de-duplication on
  ``history_id`` makes repeated deliveries count once.
* ``stream_order_stage`` keeps, per order, the latest time it entered its
  current stage, joining the feed to the (static) order table.

Stateful results are written as an upsert log (one row per key per batch,
tagged with the batch id) with a periodic snapshot; readers take the newest
row per key from the latest snapshot and the batches after it.  A replayed
batch rewrites identical rows, so the result does not change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetstock.functions import top1
from fleetstock.sources.tables import SCHEMAS

HISTORY_COLUMNS = [f.name for f in SCHEMAS["item_history"].fields]


def read_feed(spark: SparkSession, source_dir: str, pattern: str = "item_history*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The change-event feed as a stream: Parquet files under ``source_dir`` matching ``pattern``."""
    reader = spark.readStream.schema(SCHEMAS["item_history"]).option("basePath", source_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def _run(query_df: DataFrame, sink, checkpoint: str, output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = query_df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_history_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested history table (empty before the first batch)."""
    try:
        return spark.read.schema(SCHEMAS["item_history"]).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS["item_history"])


def ingest_item_history(feed: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge the feed into the history table at ``table_dir`` without duplicates.

    A streaming de-duplication on ``history_id`` keeps one copy of each event
    (the ids seen so far live in the state store, so a batch never re-reads
    the table), and the Parquet file sink commits each batch exactly once
    through its metadata log, so a restart after a failure rewrites nothing
    twice.  Late events are kept: no watermark drops them.
    """
    return (
        feed.select(*HISTORY_COLUMNS)
        .dropDuplicates(["history_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"}))
        .start()
    )


COMPACT_EVERY = 10  # batches between snapshots of an upsert table


def _upsert_sink(table_dir: str, key: str, schema: str, compact_every: int = COMPACT_EVERY):
    """Sink of a stateful stream: each batch appends its changed rows, tagged with the batch id.

    Every ``compact_every`` batches the newest row per key is written as a
    snapshot, and only after it is complete a marker naming the snapshot's
    last batch; readers start from the latest marked snapshot and add the
    batches after it, so a read costs the size of the state rather than the
    age of the stream.  Nothing is overwritten or removed: a replayed batch
    or snapshot only adds identical rows, which the newest-row rule absorbs.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            f"{table_dir}/batches"
        )
        if (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            current = read_upserts(spark, table_dir, key, schema, keep_batch_id=True)
            current.write.mode("append").parquet(f"{table_dir}/snapshots/upto={batch_id}")
            spark.createDataFrame([(batch_id,)], "upto bigint").coalesce(1).write.mode("append").json(
                f"{table_dir}/snapshot_commits/upto={batch_id}"
            )

    return sink


def _latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    try:
        marks = spark.read.schema("upto bigint").json(f"{table_dir}/snapshot_commits/*")
    except AnalysisException:
        return None
    return marks.agg(F.max("upto")).first()[0]


def read_upserts(spark: SparkSession, table_dir: str, key: str, schema: str, keep_batch_id: bool = False) -> DataFrame:
    """Newest row per ``key``: the latest committed snapshot plus the batches written after it."""
    upto = _latest_snapshot(spark, table_dir)
    try:
        log = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{table_dir}/batches")
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id bigint" if keep_batch_id else schema)
    if upto is not None:
        snapshot = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{table_dir}/snapshots/upto={upto}")
        log = snapshot.unionByName(log.filter(F.col("batch_id") > upto))
    newest = top1(log, [key], [F.col("batch_id").desc()])
    return newest if keep_batch_id else newest.drop("batch_id")


ITEM_STATUS_SCHEMA = "item_id bigint, current_status string, status_at timestamp_ntz, events bigint"


def item_status_updates(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: current status per item, robust to late and repeated events.

    Repeated deliveries are dropped by a streaming de-duplication on
    ``history_id`` (state in the RocksDB store, one key per event), so the
    per-item state is just a count and the latest event.
    """
    latest = F.max(F.struct("event_at", "history_id", "change_to"))
    return (
        feed.filter((F.col("change_type") == "status") & F.col("item_id").isNotNull())
        .dropDuplicates(["history_id"])
        .groupBy("item_id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("_events"))
        .select(
            "item_id",
            F.col("_latest.change_to").alias("current_status"),
            F.col("_latest.event_at").alias("status_at"),
            F.col("_events").cast("bigint").alias("events"),
        )
    )


def stream_item_status(
    feed: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    sink = _upsert_sink(table_dir, "item_id", ITEM_STATUS_SCHEMA, compact_every)
    return _run(item_status_updates(feed), sink, checkpoint, "update", available_now)


def item_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upserts(spark, table_dir, "item_id", ITEM_STATUS_SCHEMA)


def item_status_batch(item_history: DataFrame) -> DataFrame:
    """The same result computed in one batch over the whole history (for comparison and backfill)."""
    rows = item_history.filter((F.col("change_type") == "status") & F.col("item_id").isNotNull())
    return rows.groupBy("item_id").agg(
        F.max(F.struct("event_at", "history_id", "change_to")).alias("_latest"),
        F.count_distinct("history_id").alias("events"),
    ).select(
        "item_id",
        F.col("_latest.change_to").alias("current_status"),
        F.col("_latest.event_at").alias("status_at"),
        "events",
    )


ITEM_STATUS_SQL = """
SELECT item_id, arg_max(change_to, (event_at, history_id)) AS current_status, max(event_at) AS status_at,
       COUNT(DISTINCT history_id) AS events
  FROM item_history WHERE change_type = 'status' AND item_id IS NOT NULL GROUP BY item_id"""


ORDER_STAGE_SCHEMA = "order_id bigint, stage_entered_at timestamp_ntz"


def order_stage_updates(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Streaming aggregate: latest entry into each order's current stage (stream-static join)."""
    stages = orders.select("order_id", F.col("stage_id").cast("string").alias("_stage"))
    return (
        feed.filter(F.col("change_type") == "stage")
        .select("order_id", F.trim("change_to").alias("_stage"), "event_at")
        .join(stages, ["order_id", "_stage"])
        .groupBy("order_id")
        .agg(F.max("event_at").alias("stage_entered_at"))
    )


def stream_order_stage(
    feed: DataFrame,
    orders: DataFrame,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    sink = _upsert_sink(table_dir, "order_id", ORDER_STAGE_SCHEMA, compact_every)
    return _run(order_stage_updates(feed, orders), sink, checkpoint, "update", available_now)


def order_stage(spark: SparkSession, orders: DataFrame, table_dir: str) -> DataFrame:
    """Every order with the time it entered its current stage (NULL when no event matched)."""
    return orders.select("order_id", "stage_id").join(
        read_upserts(spark, table_dir, "order_id", ORDER_STAGE_SCHEMA), "order_id", "left"
    )
