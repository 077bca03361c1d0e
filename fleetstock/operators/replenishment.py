"""Stock replenishment: find low stock per managed account and device, and create refill orders.

The chain is ``stock_on_hand`` -> ``pooled_availability`` -> ``inflight_refills``
-> ``replenishment_needs`` (the low-stock list), then per need one provider
refill order (``replenishment_orders``), its units, shipping charge and note.
Every step is a set-based DataFrame operator over whole tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import allocate_ids, allocate_ids_sql, max_or_zero, number_rows, norm, not_null_or_zero, top1

AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"


def stock_on_hand(spare_units: DataFrame, store_units: DataFrame, orders: DataFrame) -> DataFrame:
    """Unassigned stock per (customer, device, carrier, cca), NULL being a key value.

    A spare counts when active and either unassigned or on a spare order of
    the same customer (it then counts without an account).  A store unit
    counts when it has neither order nor item; its active flag is not tested.
    """
    spare_orders = orders.filter(F.col("type_id") == config.TYPE_SPARE).select(
        "order_id", F.col("customer_id").alias("_order_customer")
    )
    spares = (
        spare_units.filter(F.col("is_active"))
        .join(spare_orders, "order_id", "left")
        .filter(
            (F.col("order_id").isNull() & F.col("item_id").isNull())
            | (F.col("_order_customer") == F.col("customer_id"))
        )
        .select("customer_id", "device_id", "carrier_id", F.lit(None).cast("bigint").alias("cca_id"))
    )
    store = store_units.filter(F.col("order_id").isNull() & F.col("item_id").isNull()).select(
        "customer_id", "device_id", "carrier_id", "cca_id"
    )
    return (
        spares.unionByName(store)
        .groupBy("customer_id", "device_id", "carrier_id", "cca_id")
        .agg(F.count(F.lit(1)).alias("on_hand"))
    )


STOCK_ON_HAND_CTE = """
q_stock_on_hand AS (
  SELECT customer_id, device_id, carrier_id, cca_id, COUNT(*) AS on_hand FROM (
    SELECT s.customer_id, s.device_id, s.carrier_id, CAST(NULL AS BIGINT) AS cca_id
      FROM spare_units s LEFT JOIN mobility_orders o ON o.order_id = s.order_id AND o.type_id = 3
     WHERE s.is_active AND ((s.order_id IS NULL AND s.item_id IS NULL) OR o.customer_id = s.customer_id)
    UNION ALL
    SELECT customer_id, device_id, carrier_id, cca_id FROM store_units
     WHERE order_id IS NULL AND item_id IS NULL) u
  GROUP BY ALL)"""

STOCK_ON_HAND_SQL = f"WITH {STOCK_ON_HAND_CTE} SELECT * FROM q_stock_on_hand"


def pooled_availability(stock: DataFrame) -> DataFrame:
    """Stock available to each account: its own plus the customer's and carrier's shared pools.

    Only rows with both carrier and account get a result.  The pool with
    neither carrier nor account and the carrier pool without account count in
    full for every account of the customer; NULL customers never pool.  Both
    pools are window sums over the aggregated stock, partitioned by customer
    and device (the carrier window refines it), so stock is counted once and
    shuffled once.
    """
    carrier, cca = F.col("carrier_id"), F.col("cca_id")
    by_device = Window.partitionBy("customer_id", "device_id")
    by_carrier = Window.partitionBy("customer_id", "device_id", "carrier_id")
    cust_pool = F.sum(F.when(carrier.isNull() & cca.isNull(), F.col("on_hand"))).over(by_device)
    carrier_pool = F.sum(F.when(carrier.isNotNull() & cca.isNull(), F.col("on_hand"))).over(by_carrier)
    pooled = F.col("customer_id").isNotNull()
    return (
        stock.withColumns({
            "_cust_pool": F.when(pooled, cust_pool),
            "_carrier_pool": F.when(pooled, carrier_pool),
        })
        .filter(carrier.isNotNull() & cca.isNotNull())
        .select(
            "customer_id",
            "device_id",
            "carrier_id",
            "cca_id",
            (F.col("on_hand") + F.coalesce("_cust_pool", F.lit(0)) + F.coalesce("_carrier_pool", F.lit(0)))
            .cast("bigint")
            .alias("available"),
        )
    )


POOLED_AVAILABILITY_CTE = f"""{STOCK_ON_HAND_CTE},
q_pooled AS (
  SELECT s.customer_id, s.device_id, s.carrier_id, s.cca_id,
         CAST(s.on_hand + COALESCE(cp.on_hand, 0) + COALESCE(kp.on_hand, 0) AS BIGINT) AS available
    FROM q_stock_on_hand s
    LEFT JOIN q_stock_on_hand cp ON cp.customer_id = s.customer_id AND cp.device_id = s.device_id
         AND cp.carrier_id IS NULL AND cp.cca_id IS NULL
    LEFT JOIN q_stock_on_hand kp ON kp.customer_id = s.customer_id AND kp.device_id = s.device_id
         AND kp.carrier_id = s.carrier_id AND kp.cca_id IS NULL
   WHERE s.carrier_id IS NOT NULL AND s.cca_id IS NOT NULL)"""

POOLED_AVAILABILITY_SQL = f"WITH {POOLED_AVAILABILITY_CTE} SELECT * FROM q_pooled"


def inflight_refills(
    orders: DataFrame,
    order_items: DataFrame,
    order_devices: DataFrame,
    provider_id: int = config.PROVIDER_CUSTOMER_ID,
) -> DataFrame:
    """Units on the provider's open refill orders, per target account and device.

    Unit rows are first counted per (item, device), so the join to items
    carries one row per item and device instead of one per unit.
    """
    refill_orders = orders.filter(
        (F.col("type_id") == config.TYPE_SPARE) & (F.col("customer_id") == provider_id)
    ).select("order_id")
    open_items = (
        order_items.filter(
            F.col("is_active")
            & ~F.col("status_id").isin(config.STATUS_CANCELLED, config.STATUS_COMPLETE)
            & not_null_or_zero("replenishment_cca_id")
        )
        .join(refill_orders, "order_id", "left_semi")
        .select("item_id", F.col("replenishment_cca_id").alias("cca_id"))
    )
    units = order_devices.groupBy("item_id", "device_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        units.join(open_items, "item_id")
        .groupBy("cca_id", "device_id")
        .agg(F.sum("_n").cast("bigint").alias("in_flight"))
    )


INFLIGHT_REFILLS_CTE = """
q_inflight AS (
  SELECT i.replenishment_cca_id AS cca_id, d.device_id, COUNT(*) AS in_flight
    FROM order_devices d
    JOIN order_items i ON i.item_id = d.item_id
    JOIN mobility_orders o ON o.order_id = i.order_id
   WHERE i.is_active AND i.status_id NOT IN (5001, 7001)
     AND COALESCE(i.replenishment_cca_id, 0) <> 0
     AND o.type_id = 3 AND o.customer_id = 900000
   GROUP BY ALL)"""

INFLIGHT_REFILLS_SQL = f"WITH {INFLIGHT_REFILLS_CTE} SELECT * FROM q_inflight"


def managed_policies(stock_policies: DataFrame, carrier_accounts: DataFrame) -> DataFrame:
    """Active policies on active, managed accounts, with the account's customer and carrier."""
    accounts = carrier_accounts.filter(F.col("is_active") & F.col("is_managed")).select(
        "cca_id",
        F.col("customer_id").alias("account_customer_id"),
        F.col("carrier_id").alias("account_carrier_id"),
        "customer_name",
        "inventory_period",
        "dep_value",
    )
    return stock_policies.filter(F.col("is_active")).join(accounts, "cca_id")


def policy_positions(
    stock_policies: DataFrame, carrier_accounts: DataFrame, available: DataFrame, inflight: DataFrame
) -> DataFrame:
    """Each managed policy with its available and in-flight quantities (0 when absent)."""
    avail = available.select(
        F.col("customer_id").alias("account_customer_id"),
        F.col("carrier_id").alias("_policy_carrier"),
        "cca_id",
        "device_id",
        F.col("available").alias("available_qty"),
    )
    return (
        managed_policies(stock_policies, carrier_accounts)
        .withColumn("_policy_carrier", F.col("carrier_id"))
        .join(avail, ["account_customer_id", "_policy_carrier", "cca_id", "device_id"], "left")
        .join(inflight, ["cca_id", "device_id"], "left")
        .withColumn("available_qty", F.coalesce("available_qty", F.lit(0)).cast("bigint"))
        .withColumn("in_flight", F.coalesce("in_flight", F.lit(0)).cast("bigint"))
        .drop("_policy_carrier")
    )


def replenishment_needs(
    stock_policies: DataFrame,
    carrier_accounts: DataFrame,
    available: DataFrame,
    inflight: DataFrame,
    top_up: bool = False,
) -> DataFrame:
    """Managed accounts and devices whose available plus in-flight stock is at or below the minimum.

    ``refill_qty = replenish_qty - in_flight``; it ignores available stock and
    may be zero or negative, as the ordering system computes it.  With
    ``top_up`` the available stock is subtracted too, so the order tops the
    account up to its replenish quantity instead of adding a full batch.
    """
    return (
        policy_positions(stock_policies, carrier_accounts, available, inflight)
        .filter(F.col("replenish_qty").isNotNull() & (F.col("replenish_qty") != 0))
        .filter(F.col("available_qty") + F.col("in_flight") <= F.coalesce("minimum_qty", F.lit(0)))
        .select(
            "policy_id",
            "cca_id",
            F.col("account_customer_id").alias("customer_id"),
            F.col("account_carrier_id").alias("carrier_id"),
            "device_id",
            "minimum_qty",
            "replenish_qty",
            "available_qty",
            "in_flight",
            (F.col("replenish_qty") - F.col("in_flight") - (F.col("available_qty") if top_up else F.lit(0)))
            .cast("bigint")
            .alias("refill_qty"),
        )
    )


REPLENISHMENT_NEEDS_CTE = f"""{POOLED_AVAILABILITY_CTE},{INFLIGHT_REFILLS_CTE},
q_positions AS (
  SELECT p.policy_id, p.cca_id, a.customer_id, a.carrier_id, p.carrier_id AS policy_carrier_id,
         p.device_id, p.minimum_qty, p.replenish_qty,
         CAST(COALESCE(v.available, 0) AS BIGINT) AS available_qty,
         CAST(COALESCE(f.in_flight, 0) AS BIGINT) AS in_flight
    FROM stock_policies p
    JOIN carrier_accounts a ON a.cca_id = p.cca_id AND a.is_active AND a.is_managed
    LEFT JOIN q_pooled v ON v.customer_id = a.customer_id AND v.carrier_id = p.carrier_id
         AND v.cca_id = p.cca_id AND v.device_id = p.device_id
    LEFT JOIN q_inflight f ON f.cca_id = p.cca_id AND f.device_id = p.device_id
   WHERE p.is_active),
q_needs AS (
  SELECT policy_id, cca_id, customer_id, carrier_id, device_id, minimum_qty, replenish_qty,
         available_qty, in_flight, CAST(replenish_qty - in_flight AS BIGINT) AS refill_qty
    FROM q_positions
   WHERE replenish_qty IS NOT NULL AND replenish_qty <> 0
     AND available_qty + in_flight <= COALESCE(minimum_qty, 0))"""

REPLENISHMENT_NEEDS_SQL = f"WITH {REPLENISHMENT_NEEDS_CTE} SELECT * FROM q_needs"


def preferred_offer(offers: DataFrame, devices: DataFrame) -> DataFrame:
    """The offer a refill order uses for each (device, carrier) in ``offers``.

    Vendor rules: vendor 100 on carriers 122 and 229; on 178 vendor 600 for
    Apple and 100 otherwise; any vendor when the pair has no 100/600 offer.
    The best eligible offer ranks vendor 100/600 first, then margin
    descending, oldest, lowest id.  With none eligible the pair falls back to
    its latest-changed condition-100 offer, reported without prices.
    """
    make = devices.select("device_id", (norm("make") == "apple").alias("_apple"))
    o = offers.join(make, "device_id", "left").withColumn("_apple", F.coalesce("_apple", F.lit(False)))
    has_pref = o.groupBy("device_id", "carrier_id").agg(
        F.bool_or(F.col("vendor_id").isin(config.VENDOR_CARRIER_SUPPLIED, config.VENDOR_APPLE_PREFERRED)).alias(
            "_has_pref"
        )
    )
    o = o.join(has_pref, ["device_id", "carrier_id"])
    v, c = F.col("vendor_id"), F.col("carrier_id")
    eligible = (
        (c.isin(*config.VENDOR_RULE_CARRIERS) & (v == config.VENDOR_CARRIER_SUPPLIED))
        | ((c == config.APPLE_RULE_CARRIER) & ~F.col("_apple") & (v == config.VENDOR_CARRIER_SUPPLIED))
        | ((c == config.APPLE_RULE_CARRIER) & F.col("_apple") & (v == config.VENDOR_APPLE_PREFERRED))
        | ~F.col("_has_pref")
    )
    best = top1(
        o.filter(eligible),
        ["device_id", "carrier_id"],
        [
            F.when(v.isin(config.VENDOR_CARRIER_SUPPLIED, config.VENDOR_APPLE_PREFERRED), 0).otherwise(1),
            F.col("margin").desc_nulls_last(),
            F.col("added_at").asc(),
            F.col("offer_id").asc(),
        ],
    ).select(
        "device_id", "carrier_id", "offer_id", "vendor_id", "condition_id", "cost", "margin", "price", "status_id"
    )
    fallback = top1(
        offers.filter(F.col("condition_id") == config.CONDITION_NEW),
        ["device_id", "carrier_id"],
        [F.col("changed_at").desc_nulls_last(), F.col("offer_id").asc()],
    ).select(
        "device_id",
        "carrier_id",
        F.col("offer_id").alias("_fb_offer"),
        F.col("vendor_id").alias("_fb_vendor"),
        F.col("condition_id").alias("_fb_condition"),
        F.col("status_id").alias("_fb_status"),
    )
    pairs = offers.select("device_id", "carrier_id").distinct()
    picked = pairs.join(best, ["device_id", "carrier_id"], "left").join(fallback, ["device_id", "carrier_id"], "left")
    fb = F.col("offer_id").isNull()
    return picked.select(
        "device_id",
        "carrier_id",
        F.when(fb, F.col("_fb_offer")).otherwise(F.col("offer_id")).alias("offer_id"),
        F.when(fb, F.col("_fb_vendor")).otherwise(F.col("vendor_id")).alias("vendor_id"),
        F.when(fb, F.col("_fb_condition")).otherwise(F.col("condition_id")).alias("condition_id"),
        "cost",
        "margin",
        "price",
        F.coalesce(
            F.when(fb, F.col("_fb_status")).otherwise(F.col("status_id")) == config.OFFER_PREORDER, F.lit(False)
        ).alias("is_preorder"),
        fb.alias("is_fallback"),
    )


PREFERRED_OFFER_CTE = """
q_offer_flags AS (
  SELECT o.*, COALESCE(lower(trim(d.make)) = 'apple', false) AS apple,
         bool_or(o.vendor_id IN (100, 600)) OVER (PARTITION BY o.device_id, o.carrier_id) AS has_pref
    FROM offers o LEFT JOIN devices d ON d.device_id = o.device_id),
q_offer_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, carrier_id
              ORDER BY CASE WHEN vendor_id IN (100, 600) THEN 0 ELSE 1 END,
                       margin DESC NULLS LAST, added_at ASC, offer_id ASC) AS rn
      FROM q_offer_flags
     WHERE (carrier_id IN (122, 229) AND vendor_id = 100)
        OR (carrier_id = 178 AND NOT apple AND vendor_id = 100)
        OR (carrier_id = 178 AND apple AND vendor_id = 600)
        OR NOT has_pref) t WHERE rn = 1),
q_offer_fallback AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, carrier_id
              ORDER BY changed_at DESC NULLS LAST, offer_id ASC) AS rn
      FROM offers WHERE condition_id = 100) t WHERE rn = 1),
q_preferred AS (
  SELECT p.device_id, p.carrier_id,
         COALESCE(b.offer_id, f.offer_id) AS offer_id,
         CASE WHEN b.offer_id IS NULL THEN f.vendor_id ELSE b.vendor_id END AS vendor_id,
         CASE WHEN b.offer_id IS NULL THEN f.condition_id ELSE b.condition_id END AS condition_id,
         b.cost, b.margin, b.price,
         COALESCE(CASE WHEN b.offer_id IS NULL THEN f.status_id ELSE b.status_id END = 300, false) AS is_preorder,
         b.offer_id IS NULL AS is_fallback
    FROM (SELECT DISTINCT device_id, carrier_id FROM offers) p
    LEFT JOIN q_offer_best b ON b.device_id = p.device_id AND b.carrier_id = p.carrier_id
    LEFT JOIN q_offer_fallback f ON f.device_id = p.device_id AND f.carrier_id = p.carrier_id)"""

PREFERRED_OFFER_SQL = f"WITH {PREFERRED_OFFER_CTE} SELECT * FROM q_preferred"


def provider_accounts(carrier_accounts: DataFrame, provider_id: int = config.PROVIDER_CUSTOMER_ID) -> DataFrame:
    """The provider's own account on each carrier (lowest active account id)."""
    return top1(
        carrier_accounts.filter((F.col("customer_id") == provider_id) & F.col("is_active")),
        ["carrier_id"],
        [F.col("cca_id").asc()],
    ).select("carrier_id", F.col("cca_id").alias("provider_cca_id"))


def refresh_replenishment_log(log: DataFrame, needs: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Next state of the replenishment log: supersede pending rows, append this run's needs.

    Pending rows (active, not replenished) are deactivated and stamped by the
    system user; replenished rows stay as they are.  New rows get log ids
    above every existing one.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    pending = F.col("is_active") & ~F.col("is_replenished")
    prior = log.withColumns(
        {
            "updated_by_id": F.when(pending, F.lit(config.SYSTEM_USER_ID).cast("bigint")).otherwise(
                F.col("updated_by_id")
            ),
            "updated_at": F.when(pending, ts).otherwise(F.col("updated_at")),
            "is_active": F.when(pending, F.lit(False)).otherwise(F.col("is_active")),
        }
    )
    appended = allocate_ids(needs, "log_id", max_or_zero(log, "log_id"), "policy_id").select(
        "log_id",
        "policy_id",
        "device_id",
        "carrier_id",
        "customer_id",
        "cca_id",
        "minimum_qty",
        "replenish_qty",
        "available_qty",
        "refill_qty",
        F.lit(True).alias("is_active"),
        F.lit(False).alias("is_replenished"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("added_by_id"),
        ts.alias("added_at"),
        F.lit(None).cast("bigint").alias("updated_by_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    return prior.unionByName(appended)


def pending_log_rows(log: DataFrame) -> DataFrame:
    """Log rows still waiting for a refill order."""
    return log.filter(F.col("is_active") & ~F.col("is_replenished"))


def replenishment_orders(
    pending: DataFrame,
    preferred: DataFrame,
    carrier_accounts: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: _dt.datetime,
    key: str = "policy_id",
    provider_id: int = config.PROVIDER_CUSTOMER_ID,
    id_key: str | None = None,
) -> DataFrame:
    """One provider refill order with one item per pending need.

    The order is placed on the provider's account for the need's carrier,
    by the inventory-management requestor, and tagged with the customer's
    account as refill target.  The item takes the preferred offer; it starts
    as ``MPR``, or pre-order (4001) when that offer is a pre-order.  No
    approval rules apply, so the stage is always new (2001).  New order and
    item ids lie above every existing id and are numbered by ``id_key``
    (default ``key``), which must be unique among the pending rows.
    """
    with_offer = pending.join(
        preferred.select(
            "device_id",
            "carrier_id",
            "offer_id",
            "vendor_id",
            "condition_id",
            "cost",
            "margin",
            "price",
            "is_preorder",
        ),
        ["device_id", "carrier_id"],
        "left",
    ).join(F.broadcast(provider_accounts(carrier_accounts, provider_id)), "carrier_id", "left")
    with_ids = allocate_ids(with_offer, "order_id", max_or_zero(orders, "order_id"), id_key or key)
    with_ids = allocate_ids(with_ids, "item_id", max_or_zero(order_items, "item_id"), id_key or key)
    return with_ids.select(
        "order_id",
        "item_id",
        key,
        *([id_key] if id_key and id_key != key else []),
        F.lit(provider_id).cast("bigint").alias("customer_id"),
        F.col("provider_cca_id").alias("cca_id"),
        "carrier_id",
        F.lit(config.TYPE_SPARE).alias("type_id"),
        F.lit(config.SUBTYPE_NEW).alias("subtype_id"),
        F.lit(config.REQUESTOR_INVENTORY).cast("bigint").alias("requestor_id"),
        F.lit(config.STAGE_NEW).alias("stage_id"),
        F.col("cca_id").alias("replenishment_cca_id"),
        "device_id",
        "offer_id",
        F.greatest(F.col("refill_qty"), F.lit(0)).cast("bigint").alias("quantity"),
        F.when(F.coalesce("is_preorder", F.lit(False)), F.lit(str(config.STATUS_PREORDER)))
        .otherwise(F.lit(config.STATUS_CODE_REFILL))
        .alias("item_status"),
        F.lit(as_of).cast("timestamp_ntz").alias("opened_at"),
        "vendor_id",
        "condition_id",
        "cost",
        "margin",
        "price",
        "refill_qty",
        F.col("customer_id").alias("target_customer_id"),
        "minimum_qty",
        "replenish_qty",
    )


REPLENISHMENT_ORDER_COLUMNS = (
    "order_id",
    "item_id",
    "policy_id",
    "customer_id",
    "cca_id",
    "carrier_id",
    "type_id",
    "subtype_id",
    "requestor_id",
    "stage_id",
    "replenishment_cca_id",
    "device_id",
    "offer_id",
    "quantity",
    "item_status",
    "opened_at",
)


def replenishment_units(needs_with_offer: DataFrame, key: str = "policy_id") -> DataFrame:
    """``refill_qty`` identical unit rows per need at the preferred offer's cost, margin and price.

    ``array_repeat`` yields no elements for a count of 0 or less, so needs
    with nothing to order produce no unit rows.
    """
    return needs_with_offer.select(
        key,
        "device_id",
        "carrier_id",
        "offer_id",
        "vendor_id",
        "condition_id",
        "cost",
        "margin",
        "price",
        F.posexplode(F.array_repeat(F.lit(1), F.greatest(F.col("refill_qty"), F.lit(0)).cast("int"))).alias(
            "_pos", "_one"
        ),
    ).select(
        key,
        (F.col("_pos") + 1).cast("int").alias("unit_no"),
        "device_id",
        "carrier_id",
        "offer_id",
        "vendor_id",
        "condition_id",
        "cost",
        "margin",
        "price",
    )


def replenishment_shipping_charges(new_orders: DataFrame, key: str = "policy_id") -> DataFrame:
    """One zero-priced, order-level ``SHIP4`` one-time charge per new refill order."""
    zero = F.lit(0).cast("decimal(18,2)")
    return new_orders.select(
        key,
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(config.USOC_SHIPPING).alias("usoc"),
        F.lit(config.CHARGE_ONE_TIME).alias("charge_type"),
        F.lit(1).alias("quantity"),
        zero.alias("cost"),
        zero.alias("margin"),
        zero.alias("price"),
        F.lit(1).alias("times_to_bill"),
        F.lit(0).alias("has_charged"),
        F.lit(True).alias("is_active"),
    )


def replenishment_notes(
    needs: DataFrame, carrier_accounts: DataFrame, devices: DataFrame, key: str = "policy_id"
) -> DataFrame:
    """Customer-visible note per refill order: customer, model, minimum and replenish quantity.

    Built with ``concat``, so a NULL part makes the whole note NULL.
    """
    names = carrier_accounts.select("cca_id", F.trim("customer_name").alias("_customer"))
    models = devices.select("device_id", F.col("model_name").alias("_model"))
    return (
        needs.join(names, "cca_id", "left")
        .join(models, "device_id", "left")
        .select(
            key,
            F.concat(
                F.lit("Replenishment order for "),
                F.col("_customer"),
                F.lit(": "),
                F.col("_model"),
                F.lit(", minimum "),
                F.col("minimum_qty").cast("string"),
                F.lit(", replenish "),
                F.col("replenish_qty").cast("string"),
                F.lit("."),
            ).alias("note_text"),
            F.lit(True).alias("is_customer_visible"),
            F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("added_by_id"),
        )
    )


def close_replenishment_log(log: DataFrame, new_orders: DataFrame, key: str = "log_id") -> DataFrame:
    """Mark log rows that got a refill order as replenished, with the order and item ids."""
    made = new_orders.select(key, F.col("order_id").alias("_order"), F.col("item_id").alias("_item"))
    done = F.col("_order").isNotNull()
    return (
        log.join(made, key, "left")
        .withColumns(
            {
                "is_replenished": F.when(done, F.lit(True)).otherwise(F.col("is_replenished")),
                "order_id": F.when(done, F.col("_order")).otherwise(F.col("order_id")),
                "item_id": F.when(done, F.col("_item")).otherwise(F.col("item_id")),
            }
        )
        .drop("_order", "_item")
    )


def stock_position(
    stock_policies: DataFrame,
    carrier_accounts: DataFrame,
    available: DataFrame,
    inflight: DataFrame,
    needs: DataFrame,
    aged: DataFrame,
) -> DataFrame:
    """Per managed policy: minimum, available, in-flight and aged units, and whether a refill is due."""
    aged_units = aged.groupBy("customer_id", "cca_id", "device_id").agg(
        F.sum("unit_count").cast("bigint").alias("aged_units")
    )
    due = needs.select("policy_id", F.lit(True).alias("refill_due"))
    return (
        policy_positions(stock_policies, carrier_accounts, available, inflight)
        .join(
            aged_units, ["customer_id", "cca_id", "device_id"],
            "left",
        )
        .join(due, "policy_id", "left")
        .select(
            "policy_id",
            "cca_id",
            "device_id",
            "minimum_qty",
            F.col("available_qty").alias("available"),
            "in_flight",
            F.coalesce("aged_units", F.lit(0)).cast("bigint").alias("aged_units"),
            F.coalesce("refill_due", F.lit(False)).alias("refill_due"),
        )
    )


def _allocated_needs_cte() -> str:
    # The id rule of ``allocate_ids`` over this run's needs, keyed by policy.
    return f"""q_needs_numbered AS (
  SELECT * EXCLUDE (_b, _rn) FROM {allocate_ids_sql("policy_id", "0", "q_needs")})"""


REPLENISHMENT_ORDERS_SQL = f"""WITH {REPLENISHMENT_NEEDS_CTE},{PREFERRED_OFFER_CTE},{_allocated_needs_cte()}
SELECT CAST((SELECT COALESCE(max(order_id), 0) FROM mobility_orders) + n.new_id AS BIGINT) AS order_id,
       CAST((SELECT COALESCE(max(item_id), 0) FROM order_items) + n.new_id AS BIGINT) AS item_id,
       n.policy_id, CAST(900000 AS BIGINT) AS customer_id, pa.cca_id, n.carrier_id, 3 AS type_id, 1 AS subtype_id,
       CAST(-5 AS BIGINT) AS requestor_id, 2001 AS stage_id, n.cca_id AS replenishment_cca_id, n.device_id,
       p.offer_id, CAST(greatest(n.refill_qty, 0) AS BIGINT) AS quantity,
       CASE WHEN COALESCE(p.is_preorder, false) THEN '4001' ELSE 'MPR' END AS item_status,
       {AS_OF_SQL} AS opened_at
  FROM q_needs_numbered n
  LEFT JOIN q_preferred p ON p.device_id = n.device_id AND p.carrier_id = n.carrier_id
  LEFT JOIN (SELECT carrier_id, min(cca_id) AS cca_id FROM carrier_accounts
              WHERE customer_id = 900000 AND is_active GROUP BY carrier_id) pa ON pa.carrier_id = n.carrier_id"""

REPLENISHMENT_UNITS_SQL = f"""WITH {REPLENISHMENT_NEEDS_CTE},{PREFERRED_OFFER_CTE}
SELECT n.policy_id, CAST(u.unit_no AS INTEGER) AS unit_no, n.device_id, n.carrier_id, p.offer_id, p.vendor_id,
       p.condition_id, p.cost, p.margin, p.price
  FROM q_needs n
  CROSS JOIN LATERAL (SELECT unnest(range(1, n.refill_qty + 1)) AS unit_no) u
  LEFT JOIN q_preferred p ON p.device_id = n.device_id AND p.carrier_id = n.carrier_id
 WHERE n.refill_qty > 0"""

REPLENISHMENT_SHIPPING_CHARGES_SQL = f"""WITH {REPLENISHMENT_NEEDS_CTE}
SELECT policy_id, CAST(NULL AS BIGINT) AS item_id, 'SHIP4' AS usoc, 'One Time' AS charge_type, 1 AS quantity,
       CAST(0 AS DECIMAL(18,2)) AS cost, CAST(0 AS DECIMAL(18,2)) AS margin, CAST(0 AS DECIMAL(18,2)) AS price,
       1 AS times_to_bill, 0 AS has_charged, true AS is_active
  FROM q_needs"""

REPLENISHMENT_NOTES_SQL = f"""WITH {REPLENISHMENT_NEEDS_CTE}
SELECT n.policy_id,
       'Replenishment order for ' || trim(a.customer_name) || ': ' || d.model_name || ', minimum '
         || CAST(n.minimum_qty AS VARCHAR) || ', replenish ' || CAST(n.replenish_qty AS VARCHAR) || '.' AS note_text,
       true AS is_customer_visible, CAST(99999 AS BIGINT) AS added_by_id
  FROM q_needs n
  LEFT JOIN carrier_accounts a ON a.cca_id = n.cca_id
  LEFT JOIN devices d ON d.device_id = n.device_id"""

REPLENISHMENT_LOG_REFRESH_SQL = f"""WITH {REPLENISHMENT_NEEDS_CTE},{_allocated_needs_cte()}
SELECT CAST(new_id AS BIGINT) AS log_id, device_id, carrier_id, customer_id, cca_id, minimum_qty, replenish_qty,
       available_qty, refill_qty, true AS is_active, false AS is_replenished, CAST(99999 AS BIGINT) AS added_by_id,
       {AS_OF_SQL} AS added_at
  FROM q_needs_numbered"""


def ensure_catalog_entries(
    catalog: DataFrame, new_orders: DataFrame, provider_id: int = config.PROVIDER_CUSTOMER_ID
) -> DataFrame:
    """Catalog entries to add so the provider may order every refill device on its carrier.

    One one-time ``MNEQUIP`` entry per (carrier, device) of the new refill
    orders where the provider has no active (status 1), non-deleted entry yet;
    one without a carrier covers them all.  New ids lie above every existing one.
    """
    present = catalog.filter(
        (F.col("customer_id") == provider_id) & (F.col("status_id") == 1) & ~F.coalesce("is_deleted", F.lit(False))
    ).select("carrier_id", "device_id")
    everywhere = present.filter(F.col("carrier_id").isNull()).select("device_id")
    wanted = new_orders.select("carrier_id", "device_id").distinct()
    missing = wanted.join(present, ["carrier_id", "device_id"], "left_anti").join(everywhere, "device_id", "left_anti")
    values = {
        "customer_id": F.lit(provider_id), "usoc": F.lit(config.USOC_EQUIPMENT), "charge_type": F.lit(config.CHARGE_ONE_TIME),
        "status_id": F.lit(1), "is_deleted": F.lit(False),
    }
    added = number_rows(missing, "catalog_id", max_or_zero(catalog, "catalog_id"), ["carrier_id", "device_id"]).withColumns(values)
    return added.select(
        *[(F.col(f.name) if f.name in added.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in catalog.schema.fields]
    )
