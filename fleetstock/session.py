"""SparkSession settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter at cluster scale:
# - adaptive execution re-plans joins (broadcasting a side only when its
#   measured size is under the threshold, else sort-merge), coalesces small
#   shuffle partitions towards the advisory size and splits skewed ones;
# - shuffle partitions start high enough for the largest stage (size it as
#   total shuffle bytes / advisory size on a cluster) and AQE merges them down;
# - the RocksDB state store keeps streaming state (event ids seen, per-item
#   status) off the JVM heap, with changelog checkpoints so each micro-batch
#   uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetstock", **conf: str) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
