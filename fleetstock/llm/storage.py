"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstock.sources.publish import new_run_id, work_root


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a fresh folder under the session's ``spark.checkpoint.dir``."""
    return work_root(spark, "llm", new_run_id(label))


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet and read back: a lost executor then costs a reread, not a rerun."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
