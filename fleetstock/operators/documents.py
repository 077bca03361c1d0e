"""Orders as nested documents, each with its items and order-level charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock import config


def order_documents(
    orders: DataFrame, carrier_accounts: DataFrame, order_items: DataFrame, order_devices: DataFrame, order_charges: DataFrame, item_totals: DataFrame
) -> DataFrame:
    """One document per order: header fields, ``items`` and ``charges``.

    ``items`` lists the active items by id, with their number of units and charge totals; ``charges`` the active charges
    on the order itself, by id.  Each list is gathered on its own before it meets the order, so that neither repeats
    the other's entries; both are empty where nothing qualifies.  An order is open until its stage is cancelled or
    closed, and ``stage`` is that stage's code as text.
    """
    units = order_devices.groupBy("item_id").agg(F.count(F.lit(1)).alias("unit_count"))
    active = order_items.filter("is_active").select("item_id", "order_id", "device_id", "status_id")
    detailed = active.join(units, "item_id", "left").join(item_totals.select("item_id", "mrc", "nrc"), "item_id", "left")
    item = F.struct("item_id", "device_id", "status_id", F.coalesce("unit_count", F.lit(0)).cast("bigint").alias("unit_count"), "mrc", "nrc")
    items = detailed.groupBy("order_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    on_order = order_charges.filter(F.col("is_active") & F.col("item_id").isNull())
    charges = on_order.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("charge_id", "usoc", "quantity", "price"))).alias("charges"))
    customers = carrier_accounts.select("cca_id", F.trim("customer_name").alias("customer_name"))
    stage = F.col("stage_id")
    status = F.when(stage == config.STAGE_CANCELLED, "Cancelled").when(stage == config.STAGE_CLOSED, "Closed").otherwise("Open")
    headers = orders.select("order_id", "cca_id", status.alias("order_status"), stage.cast("string").alias("stage"), "opened_at")
    documents = headers.join(customers, "cca_id", "left").join(items, "order_id", "left").join(charges, "order_id", "left")
    return documents.select(
        "order_id", "customer_name", "order_status", "stage", "opened_at",
        F.coalesce("items", F.array().cast(items.schema["items"].dataType)).alias("items"),
        F.coalesce("charges", F.array().cast(charges.schema["charges"].dataType)).alias("charges"),
    )


ORDER_DOCUMENTS_SQL = """
WITH totals AS (
  SELECT item_id,
         CAST(SUM(CASE WHEN lower(trim(charge_type)) = 'monthly' THEN price * quantity END) AS DECIMAL(38,2)) AS mrc,
         CAST(SUM(CASE WHEN lower(trim(charge_type)) = 'one time' THEN price * quantity END) AS DECIMAL(38,2)) AS nrc
    FROM order_charges WHERE item_id IS NOT NULL AND is_active GROUP BY item_id)
SELECT o.order_id, trim(a.customer_name) AS customer_name,
       CASE stage_id WHEN 6001 THEN 'Cancelled' WHEN 7001 THEN 'Closed' ELSE 'Open' END AS order_status,
       CAST(stage_id AS VARCHAR) AS stage, opened_at,
       COALESCE((SELECT list({'item_id': i.item_id, 'device_id': i.device_id, 'status_id': i.status_id,
                              'unit_count': (SELECT COUNT(*) FROM order_devices d WHERE d.item_id = i.item_id),
                              'mrc': t.mrc, 'nrc': t.nrc} ORDER BY i.item_id)
                   FROM order_items i LEFT JOIN totals t ON t.item_id = i.item_id
                  WHERE i.order_id = o.order_id AND i.is_active), []) AS items,
       COALESCE((SELECT list({'charge_id': charge_id, 'usoc': usoc, 'quantity': quantity, 'price': price} ORDER BY charge_id)
                   FROM order_charges c WHERE c.order_id = o.order_id AND c.item_id IS NULL AND c.is_active), []) AS charges
  FROM mobility_orders o LEFT JOIN carrier_accounts a ON a.cca_id = o.cca_id"""
