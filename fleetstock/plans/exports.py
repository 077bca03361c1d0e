"""Exports of whole orders for archive and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock.operators import details
from fleetstock.operators.documents import order_documents
from fleetstock.sources import Tables, work_root
from fleetstock.sources.publish import RunWriter, latest_run, new_run_id

DOCUMENTS = "order_documents"


def export_order_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every order as one nested document, by month of opening, and return the documents written.

    Each run writes a folder of its own under ``root``, with a folder per month (``opened_month=2024-05``), and becomes
    the current one when all of it is there: a rerun replaces the documents, and a failed one changes nothing.
    """
    t = Tables(spark, data_dir)
    documents = order_documents(
        t.mobility_orders, t.carrier_accounts, t.order_items, t.order_devices, t.order_charges, details.item_charge_totals(t.order_charges)
    )
    run = RunWriter(spark, root or work_root(spark, DOCUMENTS, new_run_id()), new_run_id("documents"))
    run.write_by(DOCUMENTS, documents.withColumn("opened_month", F.date_format("opened_at", "yyyy-MM")), "opened_month")
    run.commit()
    return read_order_documents(spark, run.root)


def read_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the latest complete export under ``root``."""
    path = latest_run(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete export of orders under {root}")
    return spark.read.parquet(f"{path}/{DOCUMENTS}.parquet").drop("opened_month")
