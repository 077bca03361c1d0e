"""Replenishment reports over a data directory: each takes ``(spark, data_dir)``.

These wire the pure operators in ``fleetstock.operators.replenishment`` to the
tables stored under ``data_dir`` and return a DataFrame; nothing is written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fleetstock import config
from fleetstock.operators import aging as aging_ops
from fleetstock.operators import replenishment as ops
from fleetstock.sources import Tables


def stock_tables(t: Tables) -> dict[str, DataFrame]:
    """Stock on hand, pooled availability, in-flight refills and needs of one data set."""
    stock = ops.stock_on_hand(t.spare_units, t.store_units, t.mobility_orders)
    available = ops.pooled_availability(stock)
    inflight = ops.inflight_refills(t.mobility_orders, t.order_items, t.order_devices)
    needs = ops.replenishment_needs(t.stock_policies, t.carrier_accounts, available, inflight)
    return {"stock": stock, "available": available, "inflight": inflight, "needs": needs}


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.stock_on_hand(t.spare_units, t.store_units, t.mobility_orders)


def pooled_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_tables(Tables(spark, data_dir))["available"]


def inflight_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.inflight_refills(t.mobility_orders, t.order_items, t.order_devices)


def replenishment_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_tables(Tables(spark, data_dir))["needs"]


def preferred_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.preferred_offer(t.offers, t.devices)


def refill_orders(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """This run's needs as refill orders, keyed by policy."""
    needs = stock_tables(t)["needs"]
    return ops.replenishment_orders(
        needs,
        ops.preferred_offer(t.offers, t.devices),
        t.carrier_accounts,
        t.mobility_orders,
        t.order_items,
        as_of,
    )


def replenishment_orders(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return refill_orders(Tables(spark, data_dir), as_of).select(*ops.REPLENISHMENT_ORDER_COLUMNS)


def replenishment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    needs = stock_tables(t)["needs"]
    with_offer = needs.join(ops.preferred_offer(t.offers, t.devices), ["device_id", "carrier_id"], "left")
    return ops.replenishment_units(with_offer)


def replenishment_shipping_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.replenishment_shipping_charges(stock_tables(Tables(spark, data_dir))["needs"])


def replenishment_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.replenishment_notes(stock_tables(t)["needs"], t.carrier_accounts, t.devices)


def stock_position_report(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    s = stock_tables(t)
    aged = aging_ops.aged_stock(t.stock_policies, t.carrier_accounts, t.store_units, as_of)
    return ops.stock_position(t.stock_policies, t.carrier_accounts, s["available"], s["inflight"], s["needs"], aged)


STOCK_POSITION_REPORT_SQL = f"""WITH {ops.REPLENISHMENT_NEEDS_CTE},{aging_ops.AGED_UNITS_CTE},
q_aged_keys AS (
  SELECT customer_id, cca_id, device_id, COUNT(*) AS aged_units FROM q_aged_units GROUP BY ALL)
SELECT p.policy_id, p.cca_id, p.device_id, p.minimum_qty, p.available_qty AS available, p.in_flight,
       CAST(COALESCE(k.aged_units, 0) AS BIGINT) AS aged_units,
       p.policy_id IN (SELECT policy_id FROM q_needs) AS refill_due
  FROM q_positions p
  JOIN stock_policies sp ON sp.policy_id = p.policy_id
  LEFT JOIN q_aged_keys k ON k.customer_id = sp.customer_id AND k.cca_id = p.cca_id AND k.device_id = p.device_id"""
