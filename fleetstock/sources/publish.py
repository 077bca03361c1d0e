"""Atomic publishing of a job's table states.

Parquet tables cannot be updated in place, so a job returns the next state of
each table it changes and a ``RunWriter`` writes them under a fresh run
directory ``<root>/<run_id>/<table>``.  Only after every table is written does
the writer add the ``_commit`` marker; readers (``latest_run``) only see
committed runs, so a failed or half-written run is never read.  Nothing is
ever deleted or overwritten: a retried run gets a new directory.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock.sources.tables import SCHEMAS, read_table


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only for a local session without it."""
    return work_root(spark)


def work_root(spark: SparkSession, *parts: str) -> str:
    """Shared folder for job outputs, under the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system.  Only a local
    session without the setting gets a fresh folder of its own, which is then
    registered as the session's checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
        base = tempfile.mkdtemp(prefix="fleetstock-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return "/".join([base, "fleetstock", *parts])


def new_run_id(label: str = "run") -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{label}-{uuid.uuid4().hex[:8]}"


class RunWriter:
    """Write the tables of one run, then commit them together."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.path = f"{self.root}/{self.run_id}"
        self.written: list[str] = []

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def write(self, name: str, df: DataFrame, partitions: int | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the written table."""
        if name in SCHEMAS:
            df = df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        if partitions:
            df = df.repartition(partitions)
        df.write.mode("errorifexists").parquet(self.table_path(name))
        self.written.append(name)
        return self.read(name, df)

    def write_by(self, name: str, df: DataFrame, partition: str) -> None:
        """Write ``df`` as table ``name`` of this run, in one folder per value of ``partition``.

        Rows are dealt by that value first, so that a folder gets few files; adaptive execution splits large ones.
        """
        rebalanced = df.hint("rebalance", partition)
        rebalanced.write.mode("errorifexists").partitionBy(partition).parquet(self.table_path(name))
        self.written.append(name)

    def write_as(self, folder: str, schema_name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` in the declared schema of ``schema_name`` to folder ``folder`` of this run."""
        df = df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[schema_name].fields])
        df.write.mode("errorifexists").parquet(self.table_path(folder))
        self.written.append(folder)
        return self.spark.read.schema(SCHEMAS[schema_name]).parquet(self.table_path(folder))

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.path, name)
        reader = self.spark.read
        if like is not None:
            reader = reader.schema(like.schema)
        return reader.parquet(self.table_path(name))

    def commit(self, **info: str) -> None:
        """Mark the run complete; readers see its tables from now on."""
        row = {"run_id": self.run_id, "tables": ",".join(self.written), **{k: str(v) for k, v in info.items()}}
        # The marker is the last write of a run: a run without it is never read.
        self.spark.createDataFrame([row]).coalesce(1).write.mode("errorifexists").json(f"{self.path}/_commit")


def committed_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """Commit markers of all runs under ``root``, or None when there are none."""
    try:
        return spark.read.json(f"{root.rstrip('/')}/*/_commit")
    except AnalysisException:
        return None


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed run under ``root`` (run ids sort by time)."""
    runs = committed_runs(spark, root)
    if runs is None:
        return None
    last = runs.agg(F.max("run_id").alias("run_id")).first()
    if last is None or last["run_id"] is None:
        return None
    return f"{root.rstrip('/')}/{last['run_id']}"
