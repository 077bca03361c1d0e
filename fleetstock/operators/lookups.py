"""Offer lookups and audits: best-margin offers, per-unit audit rows and billing coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import join_sparse, top1


def best_margin_offer(offers: DataFrame) -> DataFrame:
    """The highest-margin offer (NULL last, then newest, then lowest id) per carrier, device and condition."""
    return top1(
        offers,
        ["carrier_id", "device_id", "condition_id"],
        [F.col("margin").desc_nulls_last(), F.col("added_at").desc(), F.col("offer_id").asc()],
    ).select("carrier_id", "device_id", "condition_id", "offer_id", "vendor_id", "margin", "price")


BEST_MARGIN_OFFER_SQL = """
SELECT carrier_id, device_id, condition_id, offer_id, vendor_id, margin, price FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier_id, device_id, condition_id
            ORDER BY margin DESC NULLS LAST, added_at DESC, offer_id) rn FROM offers) t WHERE rn = 1"""


def order_device_audit(
    order_devices: DataFrame, offers: DataFrame, order_charges: DataFrame, item_history: DataFrame
) -> DataFrame:
    """Per ordered unit: its offer's status, an active equipment charge on its item, the latest vendor change.

    Charges and vendor events are reduced to one row per item before they
    meet the unit table, so the joins never multiply units.
    """
    status = offers.select("offer_id", F.col("status_id").alias("offer_status_id"))
    equipment = (
        order_charges.filter(F.col("is_active") & (F.col("category_id") == config.CATEGORY_DEVICE))
        .select("item_id")
        .distinct()
        .withColumn("has_equipment_charge", F.lit(True))
    )
    vendor = (
        item_history.filter((F.col("change_type") == "vendor") & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.max(F.struct("event_at", "history_id", "change_to")).alias("_last"))
        .select("item_id", F.col("_last.change_to").alias("last_vendor_to"), F.col("_last.event_at").alias("last_vendor_at"))
    )
    return (
        join_sparse(order_devices.select("order_device_id", "item_id", "offer_id"), status, ["offer_id"], "order_device_id")
        .join(equipment, "item_id", "left")
        .join(vendor, "item_id", "left")
        .select(
            "order_device_id",
            "item_id",
            "offer_status_id",
            F.coalesce("has_equipment_charge", F.lit(False)).alias("has_equipment_charge"),
            "last_vendor_to",
            "last_vendor_at",
        )
    )


ORDER_DEVICE_AUDIT_SQL = """
WITH v AS (
  SELECT item_id, change_to, event_at FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY event_at DESC, history_id DESC) rn
      FROM item_history WHERE change_type = 'vendor' AND item_id IS NOT NULL) t WHERE rn = 1)
SELECT d.order_device_id, d.item_id, f.status_id AS offer_status_id,
       EXISTS (SELECT 1 FROM order_charges c WHERE c.item_id = d.item_id AND c.is_active AND c.category_id = 5)
         AS has_equipment_charge,
       v.change_to AS last_vendor_to, v.event_at AS last_vendor_at
  FROM order_devices d LEFT JOIN offers f ON f.offer_id = d.offer_id LEFT JOIN v ON v.item_id = d.item_id"""


def billing_coverage(order_charges: DataFrame) -> DataFrame:
    """Per order with active charges: how many there are, how many reached billing, and whether all did."""
    return (
        order_charges.filter(F.col("is_active"))
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("active_charges"),
            F.count_if(F.coalesce(F.col("has_charged") == config.HAS_CHARGED_BILLED, F.lit(False))).alias(
                "billed_charges"
            ),
        )
        .withColumn("all_billed", F.col("billed_charges") == F.col("active_charges"))
    )


BILLING_COVERAGE_SQL = """
SELECT order_id, COUNT(*) AS active_charges, COUNT(*) FILTER (WHERE has_charged = 2) AS billed_charges,
       COUNT(*) FILTER (WHERE has_charged = 2) = COUNT(*) AS all_billed
  FROM order_charges WHERE is_active GROUP BY order_id"""


def export_device_payloads(offers: DataFrame, devices: DataFrame) -> DataFrame:
    """One device XML payload per offer: quantity 1, price 0 and margin -100, for order tooling.

    The payload uses the attribute names of an order edit's device list
    (``order_device_id`` 0 marks a new unit), so tooling can send it back as
    an edit; money, model name and quantity ride along as extra attributes.
    """
    row = F.struct(
        F.lit(0).cast("bigint").alias("_order_device_id"),
        F.col("device_id").alias("_device_id"),
        F.col("offer_id").alias("_offer_id"),
        F.col("vendor_id").alias("_vendor_id"),
        F.col("condition_id").alias("_condition_id"),
        F.col("cost").alias("_cost"),
        F.lit(-100).cast("decimal(18,2)").alias("_margin"),
        F.lit(0).cast("decimal(18,2)").alias("_price"),
        F.col("model_name").alias("_model_name"),
        F.lit(1).alias("_quantity"),
    )
    return offers.join(devices.select("device_id", "model_name"), "device_id", "left").select(
        "offer_id",
        F.concat(F.lit("<ROOT>"), F.to_xml(row, {"rowTag": "row"}), F.lit("</ROOT>")).alias("device_xml"),
    )


def _xml_attr_sql(expr: str) -> str:
    return (f"replace(replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;')")


EXPORT_DEVICE_PAYLOADS_SQL = f"""
SELECT o.offer_id,
       '<ROOT><row order_device_id="0" device_id="' || o.device_id || '" offer_id="' || o.offer_id
       || '" vendor_id="' || o.vendor_id || '" condition_id="' || o.condition_id || '"'
       || COALESCE(' cost="' || CAST(o.cost AS VARCHAR) || '"', '') || ' margin="-100.00" price="0.00"'
       || COALESCE(' model_name="' || {_xml_attr_sql('d.model_name')} || '"', '') || ' quantity="1"/></ROOT>'
         AS device_xml
  FROM offers o LEFT JOIN devices d ON d.device_id = o.device_id"""
