"""Order and item detail reports over a data directory."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fleetstock import config
from fleetstock.operators import details as ops
from fleetstock.operators import replenishment as repl_ops
from fleetstock.plans.replenishment import refill_orders
from fleetstock.sources import Tables
from fleetstock.sources.publish import ensure_checkpoint_dir


def cancellable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.cancellable_orders(t.mobility_orders, t.order_items)


def item_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_charge_totals(Tables(spark, data_dir).order_charges)


def spare_service_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.spare_service_details(
        t.mobility_orders, t.order_items, t.order_devices, t.offers, ops.item_charge_totals(t.order_charges)
    )


def item_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_charges(Tables(spark, data_dir).order_charges)


def price_category(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.price_category(t.order_devices, t.mobility_orders, t.offers, ops.special_prices(t.catalog), as_of)


def item_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.item_devices(t.order_devices, t.mobility_orders, t.offers, t.store_units, t.catalog)


def spare_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    details = ops.spare_service_details(
        t.mobility_orders, t.order_items, t.order_devices, t.offers, ops.item_charge_totals(t.order_charges)
    )
    return ops.spare_item_summary(details, t.order_items, t.mobility_orders, t.order_charges, t.catalog, t.carrier_accounts)


def replenishment_catalog_entries(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Catalog entries this run's refill orders need the provider to have."""
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    return repl_ops.ensure_catalog_entries(t.catalog, refill_orders(t, as_of))
