"""Aged-stock reports and the aging billing job over a data directory."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.operators import aging as ops
from fleetstock.operators.details import special_prices
from fleetstock.sources import Tables


def aging_tables(
    t: Tables, as_of: _dt.datetime, hold: bool = False, units: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Every intermediate of one aging run over the tables ``t`` (nothing is written).

    ``units`` may pass in already materialized aged units, so that a job
    derives them once and builds every later step on the stored rows.
    """
    if units is None:
        units = ops.aged_units(t.stock_policies, t.carrier_accounts, t.store_units, as_of)
    groups = ops.aged_groups(units)
    months = ops.unit_installment_months(units, t.stock_policies, t.carrier_accounts)
    terms = ops.installment_terms(months)
    group_orders = ops.aged_group_orders(groups, t.carrier_accounts, t.mobility_orders, t.order_items, as_of)
    rows = ops.aged_orders(group_orders, units)
    charges = ops.aged_device_charges(units, terms)
    completed = ops.auto_complete_items(group_orders, as_of, hold)
    return {
        "units": units,
        "groups": groups,
        "months": months,
        "terms": terms,
        "group_orders": group_orders,
        "rows": rows,
        "charges": charges,
        "completed": completed,
    }


def aged_stock(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.aged_stock(t.stock_policies, t.carrier_accounts, t.store_units, as_of)


def default_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.default_vendor(t.offers, t.devices)


def installment_terms(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return aging_tables(Tables(spark, data_dir), as_of)["terms"]


def aged_orders(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return aging_tables(Tables(spark, data_dir), as_of)["rows"].select(*ops.AGED_ORDER_COLUMNS)


def aged_device_charges(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return aging_tables(Tables(spark, data_dir), as_of)["charges"]


def auto_complete_items(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, hold: bool = False
) -> DataFrame:
    return aging_tables(Tables(spark, data_dir), as_of, hold)["completed"].select(
        *ops.GROUP_KEYS, "status", "substatus", "invoiced_at", "closed_at"
    )


def consume_store_units(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = aging_tables(t, as_of)["rows"]
    return ops.consume_store_units(t.store_units, rows).select(
        "unit_id", "status_id", "order_id", "item_id", "device_id", "customer_id"
    )


def transfer_to_spares(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.transfer_to_spares(t.mobility_orders, t.order_items, t.order_devices, t.offers, as_of)


def aged_unit_pricing(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    units = aging_tables(t, as_of)["units"]
    return ops.aged_unit_pricing(
        units, t.carrier_accounts, t.offers, ops.default_vendor(t.offers, t.devices), special_prices(t.catalog), as_of
    )


def aging_notices(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    group_orders = aging_tables(t, as_of)["group_orders"]
    return ops.aging_notices(group_orders, t.carrier_accounts, t.devices, t.mobility_orders)


def became_spare(units: DataFrame, carrier_accounts: DataFrame, offers: DataFrame, hold: bool) -> DataFrame:
    """Per aged unit: whether it moves to the customer's spares (an offer exists, no billing hold)."""
    acct = carrier_accounts.select("cca_id", F.col("carrier_id").alias("_carrier"))
    offered = offers.select(F.col("device_id"), F.col("carrier_id").alias("_carrier")).distinct()
    flagged = (
        units.select("unit_id", "cca_id", "device_id")
        .join(acct, "cca_id", "left")
        .join(offered.withColumn("_offered", F.lit(True)), ["device_id", "_carrier"], "left")
    )
    return flagged.select(
        "unit_id", (F.lit(not hold) & F.coalesce("_offered", F.lit(False))).alias("became_spare")
    )
