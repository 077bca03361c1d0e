"""Order completion: receive refills into the store, backfill billing fields and charge codes, milestones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import allocate_ids, allocate_ids_sql, is_blank, max_or_zero, top1


def received_refills(
    orders: DataFrame,
    order_items: DataFrame,
    order_devices: DataFrame,
    carrier_accounts: DataFrame,
    provider_id: int = config.PROVIDER_CUSTOMER_ID,
) -> DataFrame:
    """Units of completed provider refill items whose target account exists, with that account's customer."""
    refill_orders = orders.filter(
        (F.col("type_id") == config.TYPE_SPARE) & (F.col("customer_id") == provider_id)
    ).select(F.col("order_id").alias("_order"), F.col("carrier_id").alias("_carrier"))
    items = order_items.filter(F.col("status_id") == config.STATUS_COMPLETE).select(
        "item_id", F.col("order_id").alias("_order"), F.col("replenishment_cca_id").alias("_target")
    )
    targets = carrier_accounts.select(F.col("cca_id").alias("_target"), F.col("customer_id").alias("_customer"))
    closed = items.join(refill_orders, "_order").join(targets, "_target")
    return order_devices.join(closed, "item_id")


def receive_replenishment(
    received: DataFrame, store_units: DataFrame, as_of: _dt.datetime, already_received: DataFrame | None = None
) -> DataFrame:
    """New available store units, reserved for the refilled account's customer, one per received unit.

    ``already_received`` (order_device_id) lists units taken in by earlier
    runs; they are skipped so a rerun adds no second store unit.
    """
    rows = received
    if already_received is not None:
        rows = rows.join(already_received.select("order_device_id"), "order_device_id", "left_anti")
    rows = allocate_ids(rows, "unit_id", max_or_zero(store_units, "unit_id"), "order_device_id")
    return rows.select(
        "order_device_id",
        "unit_id",
        F.col("_customer").alias("customer_id"),
        F.col("_target").alias("cca_id"),
        F.col("_carrier").alias("carrier_id"),
        "device_id",
        "offer_id",
        "vendor_id",
        "condition_id",
        "cost",
        "margin",
        "price",
        "esn",
        F.col("imei").alias("meid"),
        "imei2",
        "iccid",
        F.lit(config.STORE_AVAILABLE).alias("status_id"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("purchased_at"),
        F.lit(True).alias("is_active"),
    )


RECEIVE_REPLENISHMENT_SQL = f"""
WITH got AS (
  SELECT d.*, a.customer_id AS target_customer_id, i.replenishment_cca_id AS target_cca_id, o.carrier_id AS order_carrier_id
    FROM order_devices d
    JOIN order_items i ON i.item_id = d.item_id AND i.status_id = 7001
    JOIN mobility_orders o ON o.order_id = i.order_id AND o.type_id = 3 AND o.customer_id = 900000
    JOIN carrier_accounts a ON a.cca_id = i.replenishment_cca_id)
SELECT order_device_id, new_id AS unit_id, target_customer_id AS customer_id, target_cca_id AS cca_id,
       order_carrier_id AS carrier_id, device_id, offer_id, cost, price, imei AS meid, CAST(1 AS INTEGER) AS status_id,
       CAST(NULL AS BIGINT) AS order_id, TIMESTAMP '2025-01-01 00:00:00' AS purchased_at, true AS is_active
  FROM {allocate_ids_sql("order_device_id", "SELECT COALESCE(MAX(unit_id), 0) FROM store_units", "got")}"""


RECEIVE_REPLENISHMENT_COLUMNS = (
    "order_device_id", "unit_id", "customer_id", "cca_id", "carrier_id", "device_id", "offer_id", "cost",
    "price", "meid", "status_id", "order_id", "purchased_at", "is_active",
)


def backfill_order_billing(orders: DataFrame, carrier_accounts: DataFrame) -> DataFrame:
    """Orders with a missing (NULL or 0) account filled from the customer's lowest active account on the carrier."""
    lookup = carrier_accounts.filter(F.col("is_active")).groupBy("customer_id", "carrier_id").agg(
        F.min("cca_id").alias("_fill")
    )
    missing = F.coalesce(F.col("cca_id"), F.lit(0)) == 0
    return (
        orders.join(lookup, ["customer_id", "carrier_id"], "left")
        .select(
            "order_id",
            F.when(missing & F.col("_fill").isNotNull(), F.col("_fill")).otherwise(F.col("cca_id")).alias("cca_id"),
            (missing & F.col("_fill").isNotNull()).alias("was_filled"),
        )
    )


BACKFILL_ORDER_BILLING_SQL = """
WITH l AS (SELECT customer_id, carrier_id, MIN(cca_id) AS f FROM carrier_accounts WHERE is_active GROUP BY ALL)
SELECT o.order_id,
       CASE WHEN COALESCE(o.cca_id, 0) = 0 AND l.f IS NOT NULL THEN l.f ELSE o.cca_id END AS cca_id,
       (COALESCE(o.cca_id, 0) = 0 AND l.f IS NOT NULL) AS was_filled
  FROM mobility_orders o LEFT JOIN l ON l.customer_id = o.customer_id AND l.carrier_id = o.carrier_id"""


def backfill_charge_codes(order_charges: DataFrame, order_devices: DataFrame, devices: DataFrame) -> DataFrame:
    """Blank codes on active device charges: ``WWANHW`` for data modems, else ``MNEQUIP``.

    The item's units decide; an item without units (or an order-level charge)
    uses all units of its order; with none there either, ``MNEQUIP``.
    """
    modem = devices.select("device_id", (F.col("type_id") == config.DEVICE_TYPE_MODEM).alias("_modem"))
    units = order_devices.select("order_id", "item_id", "device_id").join(modem, "device_id", "left")
    per_item = units.groupBy("item_id").agg(F.bool_or(F.coalesce("_modem", F.lit(False))).alias("_item_modem"))
    per_order = units.groupBy("order_id").agg(F.bool_or(F.coalesce("_modem", F.lit(False))).alias("_order_modem"))
    fill = F.coalesce(F.col("is_active") & (F.col("category_id") == config.CATEGORY_DEVICE) & is_blank("usoc"), F.lit(False))
    modem_flag = F.coalesce("_item_modem", "_order_modem", F.lit(False))
    return (
        order_charges.join(per_item, "item_id", "left")
        .join(per_order, "order_id", "left")
        .select(
            "charge_id",
            F.when(
                fill,
                F.when(modem_flag, F.lit(config.USOC_MODEM_EQUIPMENT)).otherwise(F.lit(config.USOC_EQUIPMENT)),
            )
            .otherwise(F.col("usoc"))
            .alias("usoc"),
            fill.alias("was_filled"),
        )
    )


BACKFILL_CHARGE_CODES_SQL = """
WITH u AS (SELECT d.order_id, d.item_id, COALESCE(v.type_id = 15, false) AS modem
             FROM order_devices d LEFT JOIN devices v ON v.device_id = d.device_id),
pi AS (SELECT item_id, bool_or(modem) AS m FROM u GROUP BY item_id),
po AS (SELECT order_id, bool_or(modem) AS m FROM u GROUP BY order_id)
SELECT c.charge_id,
       CASE WHEN c.is_active AND c.category_id = 5 AND COALESCE(trim(c.usoc), '') = ''
            THEN CASE WHEN COALESCE(pi.m, po.m, false) THEN 'WWANHW' ELSE 'MNEQUIP' END ELSE c.usoc END AS usoc,
       COALESCE(c.is_active AND c.category_id = 5 AND COALESCE(trim(c.usoc), '') = '', false) AS was_filled
  FROM order_charges c LEFT JOIN pi ON pi.item_id = c.item_id LEFT JOIN po ON po.order_id = c.order_id"""


def equipment_milestones(orders: DataFrame, order_items: DataFrame, item_history: DataFrame, order_charges: DataFrame) -> DataFrame:
    """Per item: ready (a shipped event exists), shipped, delivered and whether charges should be captured.

    Shipped means line status 5051 with a shipped event; delivered means
    status 5051 or later with a shipped event and a later status event.
    Charges are captured when the item is shipped and ready with no billed
    device charge yet, or a spare order item is complete.
    """
    events = item_history.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.bool_or(F.col("change_type") == "shipped").alias("_ready"),
        F.max(F.when(F.col("change_type") == "shipped", F.col("event_at"))).alias("_shipped_at"),
        F.max(F.when(F.col("change_type") == "status", F.col("event_at"))).alias("_status_at"),
    )
    billed = (
        order_charges.filter(
            F.col("is_active") & (F.col("category_id") == config.CATEGORY_DEVICE) & (F.col("has_charged") == config.HAS_CHARGED_BILLED)
        )
        .select("item_id")
        .distinct()
        .withColumn("_billed", F.lit(True))
    )
    types = orders.select("order_id", "type_id")
    i = order_items.join(events, "item_id", "left").join(billed, "item_id", "left").join(types, "order_id", "left")
    ready = F.coalesce("_ready", F.lit(False))
    shipped = ready & (F.col("status_id") == config.STATUS_SHIPPED)
    delivered = ready & (F.col("status_id") >= config.STATUS_SHIPPED) & (F.col("_status_at") > F.col("_shipped_at"))
    capture = (shipped & ~F.coalesce("_billed", F.lit(False))) | (
        (F.col("type_id") == config.TYPE_SPARE) & (F.col("status_id") == config.STATUS_COMPLETE)
    )
    return i.select(
        "item_id",
        "order_id",
        ready.alias("is_ready"),
        shipped.alias("is_shipped"),
        F.coalesce(delivered, F.lit(False)).alias("is_delivered"),
        F.coalesce(capture, F.lit(False)).alias("capture_charges"),
    )


def completion_context(orders: DataFrame, order_items: DataFrame, carrier_accounts: DataFrame, item_history: DataFrame) -> DataFrame:
    """Per completing item (status 7001): closing user, activation date, service type and sub-product.

    The closing user is the author of the item's latest status event; the
    sub-product is ``Complete`` on wholesale accounts and ``Select`` otherwise.
    """
    last_status = top1(
        item_history.filter((F.col("change_type") == "status") & F.col("item_id").isNotNull()).select(
            "item_id", "changed_by_id", "event_at", "history_id"
        ),
        ["item_id"],
        [F.col("event_at").desc(), F.col("history_id").desc()],
    ).select("item_id", F.col("changed_by_id").alias("closed_by_id"))
    acct = carrier_accounts.select("cca_id", "channel")
    o = orders.select("order_id", "cca_id", "type_id", "customer_id")
    return (
        order_items.filter(F.col("status_id") == config.STATUS_COMPLETE)
        .join(o, "order_id", "left")
        .join(acct, "cca_id", "left")
        .join(last_status, "item_id", "left")
        .select(
            "item_id",
            "order_id",
            "customer_id",
            "closed_by_id",
            F.coalesce("activated_at", "closed_at").alias("activated_at"),
            F.when(F.col("subtype_id") == config.SUBTYPE_PORT, F.lit("Port"))
            .when(F.col("subtype_id") == config.SUBTYPE_TRANSFER, F.lit("Transfer"))
            .otherwise(F.lit("New"))
            .alias("service_type"),
            F.when(F.trim(F.lower("channel")) == config.CHANNEL_WHOLESALE.lower(), F.lit("Complete"))
            .otherwise(F.lit("Select"))
            .alias("sub_product"),
        )
    )


EQUIPMENT_MILESTONES_SQL = """
WITH e AS (
  SELECT item_id, bool_or(change_type = 'shipped') AS ready,
         max(CASE WHEN change_type = 'shipped' THEN event_at END) AS shipped_at,
         max(CASE WHEN change_type = 'status' THEN event_at END) AS status_at
    FROM item_history WHERE item_id IS NOT NULL GROUP BY item_id),
b AS (SELECT DISTINCT item_id FROM order_charges WHERE is_active AND category_id = 5 AND has_charged = 2)
SELECT i.item_id, i.order_id, COALESCE(e.ready, false) AS is_ready,
       COALESCE(e.ready, false) AND i.status_id = 5051 AS is_shipped,
       COALESCE(COALESCE(e.ready, false) AND i.status_id >= 5051 AND e.status_at > e.shipped_at, false) AS is_delivered,
       COALESCE((COALESCE(e.ready, false) AND i.status_id = 5051 AND b.item_id IS NULL)
                OR (o.type_id = 3 AND i.status_id = 7001), false) AS capture_charges
  FROM order_items i
  LEFT JOIN e ON e.item_id = i.item_id
  LEFT JOIN b ON b.item_id = i.item_id
  LEFT JOIN mobility_orders o ON o.order_id = i.order_id"""

COMPLETION_CONTEXT_SQL = """
WITH ls AS (
  SELECT item_id, changed_by_id FROM (
    SELECT item_id, changed_by_id,
           row_number() OVER (PARTITION BY item_id ORDER BY event_at DESC, history_id DESC) AS rn
      FROM item_history WHERE change_type = 'status' AND item_id IS NOT NULL) t WHERE rn = 1)
SELECT i.item_id, i.order_id, o.customer_id, ls.changed_by_id AS closed_by_id,
       COALESCE(i.activated_at, i.closed_at) AS activated_at,
       CASE WHEN i.subtype_id = 2 THEN 'Port' WHEN i.subtype_id = 3 THEN 'Transfer' ELSE 'New' END AS service_type,
       CASE WHEN trim(lower(a.channel)) = 'wholesale aggregator' THEN 'Complete' ELSE 'Select' END AS sub_product
  FROM order_items i
  LEFT JOIN mobility_orders o ON o.order_id = i.order_id
  LEFT JOIN carrier_accounts a ON a.cca_id = o.cca_id
  LEFT JOIN ls ON ls.item_id = i.item_id
 WHERE i.status_id = 7001"""
