"""Order and item detail reports: cancellability, charge totals, spare item rollups and charge lists."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import blank_to_null, join_sparse, norm, price_band


def cancellable_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Whether each order still has an active item that is not cancelled, shipped or complete."""
    open_items = order_items.filter(
        F.col("is_active")
        & ~F.col("status_id").isin(config.STATUS_CANCELLED, config.STATUS_SHIPPED, config.STATUS_COMPLETE)
    ).select("order_id").distinct().withColumn("is_cancellable", F.lit(True))
    return orders.select("order_id").join(open_items, "order_id", "left").select(
        "order_id", F.coalesce("is_cancellable", F.lit(False)).alias("is_cancellable")
    )


CANCELLABLE_ORDERS_SQL = """
SELECT o.order_id, EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id AND i.is_active
                            AND i.status_id NOT IN (5001, 5051, 7001)) AS is_cancellable
  FROM mobility_orders o"""


def item_charge_totals(order_charges: DataFrame) -> DataFrame:
    """Monthly, one-time and summary one-time totals per item.

    Only active charges with a price count.  The summary total counts SIM
    charges at their unit price, skips charges without a code and is NULL
    unless the item has a non-SIM one-time charge with a code.
    """
    kind = norm("charge_type")
    amount = F.col("price") * F.col("quantity")
    code = F.upper(blank_to_null("usoc"))
    one_time = kind == "one time"
    is_sim = code.isin(*config.SIM_USOCS)
    counted = order_charges.filter(F.col("item_id").isNotNull())
    live = F.col("is_active") & F.col("price").isNotNull()
    return counted.groupBy("item_id").agg(
        F.sum(F.when(live & (kind == "monthly"), amount)).cast("decimal(38,2)").alias("mrc"),
        F.sum(F.when(live & one_time, amount)).cast("decimal(38,2)").alias("nrc"),
        F.when(
            F.bool_or(live & one_time & code.isNotNull() & ~is_sim),
            F.sum(F.when(live & one_time & code.isNotNull(), F.when(is_sim, F.col("price")).otherwise(amount))),
        )
        .cast("decimal(38,2)")
        .alias("summary_nrc"),
    )


ITEM_CHARGE_TOTALS_CTE = """
q_item_totals AS (
  SELECT item_id,
         CAST(SUM(CASE WHEN live AND kind = 'monthly' THEN price * quantity END) AS DECIMAL(38,2)) AS mrc,
         CAST(SUM(CASE WHEN live AND kind = 'one time' THEN price * quantity END) AS DECIMAL(38,2)) AS nrc,
         CAST(CASE WHEN bool_or(live AND kind = 'one time' AND code IS NOT NULL AND code NOT IN ('MNSIM', 'WWSIM'))
              THEN SUM(CASE WHEN live AND kind = 'one time' AND code IS NOT NULL
                            THEN CASE WHEN code IN ('MNSIM', 'WWSIM') THEN price ELSE price * quantity END END)
              END AS DECIMAL(38,2)) AS summary_nrc
    FROM (SELECT *, is_active AND price IS NOT NULL AS live, lower(trim(charge_type)) AS kind,
                 upper(NULLIF(trim(usoc), '')) AS code
            FROM order_charges WHERE item_id IS NOT NULL) c
   GROUP BY item_id)"""

ITEM_CHARGE_TOTALS_SQL = f"WITH {ITEM_CHARGE_TOTALS_CTE} SELECT * FROM q_item_totals"


def spare_service_details(
    orders: DataFrame, order_items: DataFrame, order_devices: DataFrame, offers: DataFrame, totals: DataFrame
) -> DataFrame:
    """Per item of a spare order with units: unit count, summed cost and price, pre-order flag, charges.

    Units are rolled up per item first (one narrow aggregate over the unit
    table), then joined to items, orders and the per-item charge totals.
    """
    offer_status = offers.select("offer_id", F.col("status_id").alias("_offer_status"))
    units = (
        join_sparse(order_devices, offer_status, ["offer_id"], "order_device_id")
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("unit_count"),
            F.sum("cost").cast("decimal(38,2)").alias("total_cost"),
            F.sum("price").cast("decimal(38,2)").alias("total_price"),
            F.coalesce(F.bool_or(F.col("_offer_status").isin(*config.OFFER_PREORDER_STATUSES)), F.lit(False)).alias(
                "is_preorder"
            ),
        )
    )
    spare_orders = orders.filter(F.col("type_id") == config.TYPE_SPARE).select("order_id")
    items = order_items.join(spare_orders, "order_id", "left_semi")
    return (
        items.join(units, "item_id")
        .join(totals, "item_id", "left")
        .select(
            "item_id",
            "order_id",
            "device_id",
            "status_id",
            F.coalesce("closed_at", "activated_at").alias("status_at"),
            "unit_count",
            "total_cost",
            "total_price",
            "is_preorder",
            "mrc",
            "nrc",
            "summary_nrc",
        )
    )


SPARE_SERVICE_DETAILS_SQL = f"""WITH {ITEM_CHARGE_TOTALS_CTE},
q_units AS (
  SELECT d.item_id, COUNT(*) AS unit_count, CAST(SUM(d.cost) AS DECIMAL(38,2)) AS total_cost,
         CAST(SUM(d.price) AS DECIMAL(38,2)) AS total_price,
         COALESCE(bool_or(f.status_id IN (300, 400)), false) AS is_preorder
    FROM order_devices d LEFT JOIN offers f ON f.offer_id = d.offer_id GROUP BY d.item_id)
SELECT i.item_id, i.order_id, i.device_id, i.status_id, COALESCE(i.closed_at, i.activated_at) AS status_at,
       u.unit_count, u.total_cost, u.total_price, u.is_preorder, t.mrc, t.nrc, t.summary_nrc
  FROM order_items i
  JOIN mobility_orders o ON o.order_id = i.order_id AND o.type_id = 3
  JOIN q_units u ON u.item_id = i.item_id
  LEFT JOIN q_item_totals t ON t.item_id = i.item_id"""


def item_charges(order_charges: DataFrame) -> DataFrame:
    """Active item-level charges with a billed flag (billed when ``has_charged`` is 2)."""
    return order_charges.filter(F.col("is_active") & F.col("item_id").isNotNull()).select(
        "charge_id",
        "item_id",
        "usoc",
        "charge_type",
        "description",
        "quantity",
        "price",
        "times_to_bill",
        F.coalesce(F.col("has_charged") == config.HAS_CHARGED_BILLED, F.lit(False)).alias("is_billed"),
    )


ITEM_CHARGES_SQL = """
SELECT charge_id, item_id, usoc, charge_type, description, quantity, price, times_to_bill,
       COALESCE(has_charged = 2, false) AS is_billed
  FROM order_charges WHERE is_active AND item_id IS NOT NULL"""


def special_prices(catalog: DataFrame) -> DataFrame:
    """Prices agreed with a customer for one offer: ``customer_id``, ``offer_id``, ``price``, ``expires_at``, ``is_active``.

    Only live catalog entries have one.  Entries may repeat; readers take the lowest price that applies.
    """
    return catalog.filter((F.col("status_id") == 1) & ~F.col("is_deleted") & F.col("special_offer_id").isNotNull()).select(
        "customer_id", F.col("special_offer_id").alias("offer_id"), F.col("special_price").alias("price"),
        F.col("special_expires_at").alias("expires_at"), F.coalesce("is_special_active", F.lit(False)).alias("is_active"),
    )


def price_category(
    order_devices: DataFrame,
    orders: DataFrame,
    offers: DataFrame,
    special_prices: DataFrame | None,
    as_of: _dt.datetime,
    billing_entity_id: int = -1,
) -> DataFrame:
    """Price band of each ordered unit from its special price or its offer's list price.

    Vendor and condition default to 100 when NULL or 0.  A positive special
    price applies to the customer that it was agreed with, while its expiry is
    after ``as_of`` (billing entity -1) or always for a billing entity above 1;
    otherwise the unit's offer sets the price.
    """
    vendor = F.when(F.coalesce("vendor_id", F.lit(0)) == 0, F.lit(config.VENDOR_CARRIER_SUPPLIED)).otherwise(
        F.col("vendor_id")
    )
    condition = F.when(F.coalesce("condition_id", F.lit(0)) == 0, F.lit(config.CONDITION_NEW)).otherwise(
        F.col("condition_id")
    )
    units = order_devices.select(
        "order_device_id", "item_id", "order_id", "device_id", "offer_id",
        vendor.cast("bigint").alias("_vendor"), condition.cast("bigint").alias("_condition"),
    )
    list_prices = offers.select(
        F.col("offer_id"), F.col("price").alias("list_price"), F.col("device_id").alias("_od"),
    )
    u = join_sparse(units, list_prices, ["offer_id"], "order_device_id")
    if special_prices is not None:
        applies = F.col("is_active") & (F.col("price") > 0)
        if billing_entity_id == -1:
            applies = applies & (F.col("expires_at") > F.lit(as_of).cast("timestamp_ntz"))
        elif billing_entity_id <= 1:
            applies = F.lit(False)
        sp = special_prices.filter(applies).groupBy("customer_id", "offer_id").agg(F.min("price").alias("special_price"))
        u = join_sparse(u.join(orders.select("order_id", "customer_id"), "order_id", "left"), sp, ["customer_id", "offer_id"], "order_device_id")
    else:
        u = u.withColumn("special_price", F.lit(None).cast("decimal(18,2)"))
    price = F.coalesce("special_price", "list_price")
    return u.select(
        "order_device_id", "item_id", "order_id", "device_id", "offer_id",
        F.col("_vendor").alias("vendor_id"), F.col("_condition").alias("condition_id"),
        price.alias("unit_price"), price_band(price).alias("price_band"),
    )


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One live (not deleted) entry per customer, carrier and device: the lowest catalog id.

    An entry without a carrier counts for each of them.
    """
    carriers = F.array(*[F.lit(c).cast("bigint") for c in config.PROVIDER_CCA_BY_CARRIER])
    every = F.when(F.col("carrier_id").isNull(), carriers).otherwise(F.array("carrier_id"))
    live = catalog.filter(~F.coalesce("is_deleted", F.lit(False))).withColumn("carrier_id", F.explode(every))
    return live.groupBy("customer_id", "carrier_id", "device_id").agg(
        F.min("catalog_id").alias("catalog_id"),
        F.min_by(F.upper(blank_to_null("usoc")), "catalog_id").alias("catalog_usoc"),
        F.min_by("status_id", "catalog_id").alias("catalog_status_id"),
    )


def item_ship_address(
    order_items: DataFrame,
    item_sites: DataFrame,
    addresses: DataFrame,
    accounts: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Shipping address of each item from the site it names.

    ``item_sites`` gives each item's site as ``rel_type`` ``'l'`` (location)
    or ``'a'`` (account) and ``rel_id``; any other item uses its active
    free-form address (an address row with no site).  A site's own active
    shipping address wins over the site's fields, field by field.  Three
    filtered joins, one per branch, then a union: each item resolves to one row.
    """
    addr = addresses.filter(F.col("is_active") & (F.upper(F.trim("address_type")) == "S"))
    site_addr = addr.filter(F.col("rel_id").isNotNull()).groupBy("rel_type", "rel_id").agg(
        F.min_by(F.struct("address1", "city", "state", "zip", "country"), "address_id").alias("_a")
    )
    free = addr.filter(F.col("rel_id").isNull()).groupBy("customer_id").agg(
        F.min_by(F.struct("address1", "city", "state", "zip", "country"), "address_id").alias("_a")
    )
    sites = item_sites.select("item_id", F.lower(F.trim("rel_type")).alias("rel_type"), "rel_id")
    loc = locations.filter("is_active").select(
        F.lit("l").alias("rel_type"), F.col("location_id").alias("rel_id"), F.col("location_name").alias("site_name"),
        F.struct("address1", "city", "state", "zip", "country").alias("_s"),
    )
    acc = accounts.filter("is_active").select(
        F.lit("a").alias("rel_type"), F.col("account_id").alias("rel_id"), F.col("account_name").alias("site_name"),
        F.struct("address1", "city", "state", "zip", "country").alias("_s"),
    )
    by_site = (
        sites.filter(F.col("rel_type").isin("l", "a"))
        .join(loc.unionByName(acc), ["rel_type", "rel_id"])
        .join(site_addr, ["rel_type", "rel_id"], "left")
    )
    fields = ("address1", "city", "state", "zip", "country")
    site_rows = by_site.select(
        "item_id", "rel_type", "site_name", *[F.coalesce(F.col(f"_a.{f}"), F.col(f"_s.{f}")).alias(f) for f in fields]
    )
    other = order_items.select("item_id", "order_id").join(
        sites.filter(F.col("rel_type").isin("l", "a")).select("item_id"), "item_id", "left_anti"
    )
    return site_rows.unionByName(
        other.join(item_sites.select("item_id", "customer_id"), "item_id")
        .join(free, "customer_id")
        .select("item_id", F.lit("f").alias("rel_type"), F.lit(None).cast("string").alias("site_name"),
                *[F.col(f"_a.{f}").alias(f) for f in fields])
    )


def item_devices(
    order_devices: DataFrame, orders: DataFrame, offers: DataFrame, store_units: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Unit rows of each item with serials, warranty, seller and band at the current offer's prices.

    Prices come from the unit's offer as it stands now, not from the unit
    row.  The seller is the carrier for vendor 100, else the vendor id.  Only
    units whose device is in the order customer's catalog on that carrier
    are listed.
    """
    o = orders.select("order_id", "customer_id", "carrier_id")
    current = offers.select(
        "offer_id", F.col("cost").alias("offer_cost"), F.col("margin").alias("offer_margin"),
        F.col("price").alias("offer_price"), "vendor_id",
    )
    warranty = store_units.select("unit_id", "warranty_at")
    listed = catalog_entries(catalog).select("customer_id", "carrier_id", "device_id")
    u = (
        order_devices.drop("vendor_id")
        .join(o, "order_id")
        .join(listed, ["customer_id", "carrier_id", "device_id"], "left_semi")
    )
    u = join_sparse(join_sparse(u, current, ["offer_id"], "order_device_id"), warranty, ["unit_id"], "order_device_id")
    return u.select(
        "order_device_id", "item_id", "order_id", "device_id", "imei", "imei2", "esn", "iccid", "warranty_at",
        F.when(F.col("vendor_id") == config.VENDOR_CARRIER_SUPPLIED, F.lit("Carrier"))
        .otherwise(F.col("vendor_id").cast("string")).alias("seller"),
        "offer_cost", "offer_margin", "offer_price", price_band(F.col("offer_price")).alias("price_band"),
    )


def spare_item_summary(
    details: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    order_charges: DataFrame,
    catalog: DataFrame,
    carrier_accounts: DataFrame,
    ship_addresses: DataFrame | None = None,
) -> DataFrame:
    """Per spare item: ``spare_service_details`` plus per-unit averages, catalog entry, address and flags.

    Averages are sums over the unit count (NULL amounts count as units).  An
    item appears only with a live catalog entry for its customer, carrier and
    device.  Shipped: status 5051 or later.  Billed: an active charge with
    ``has_charged = 2``.  Non-retail items with shipping type 3 read
    ``Expedited``; others ``Ground``.
    """
    o = orders.select("order_id", "customer_id", "carrier_id", "cca_id")
    retail = carrier_accounts.select("cca_id", F.coalesce(norm("channel") == "retail", F.lit(False)).alias("_retail"))
    billed = order_charges.filter(F.col("is_active") & (F.col("has_charged") == config.HAS_CHARGED_BILLED)).select(
        "item_id"
    ).distinct().withColumn("_billed", F.lit(True))
    entries = catalog_entries(catalog).select(
        "customer_id", "carrier_id", "device_id", "catalog_id", "catalog_usoc"
    )
    d = (
        details.join(order_items.select("item_id", "shipping_type_id"), "item_id")
        .join(o, "order_id")
        .join(entries, ["customer_id", "carrier_id", "device_id"])
        .join(retail, "cca_id", "left")
        .join(billed, "item_id", "left")
    )
    if ship_addresses is not None:
        d = d.join(ship_addresses.select("item_id", "address1", "city", "state", "zip"), "item_id", "left")
    else:
        d = d.withColumns({c: F.lit(None).cast("string") for c in ("address1", "city", "state", "zip")})
    return d.select(
        "item_id", "order_id", "device_id", "status_id", "status_at", "unit_count", "total_cost", "total_price",
        (F.col("total_cost") / F.col("unit_count")).cast("decimal(18,2)").alias("avg_cost"),
        (F.col("total_price") / F.col("unit_count")).cast("decimal(18,2)").alias("avg_price"),
        "is_preorder", "mrc", "nrc", "summary_nrc", "catalog_id", "catalog_usoc",
        F.when(~F.coalesce("_retail", F.lit(False)) & (F.col("shipping_type_id") == 3), F.lit("Expedited"))
        .otherwise(F.lit("Ground")).alias("shipping_method"),
        "address1", "city", "state", "zip",
        (F.col("status_id") >= config.STATUS_SHIPPED).alias("is_shipped"),
        F.coalesce("_billed", F.lit(False)).alias("is_billed"),
    )


SPECIAL_PRICES_CTE = """
q_special AS (
  SELECT customer_id, special_offer_id AS offer_id, MIN(special_price) AS special_price
    FROM catalog
   WHERE status_id = 1 AND NOT is_deleted AND is_special_active AND special_price > 0
     AND special_expires_at > TIMESTAMP '2025-01-01 00:00:00'
   GROUP BY ALL)"""

PRICE_CATEGORY_SQL = f"""WITH {SPECIAL_PRICES_CTE}
SELECT d.order_device_id, d.item_id, d.order_id, d.device_id, d.offer_id,
       CAST(CASE WHEN COALESCE(d.vendor_id, 0) = 0 THEN 100 ELSE d.vendor_id END AS BIGINT) AS vendor_id,
       CAST(CASE WHEN COALESCE(d.condition_id, 0) = 0 THEN 100 ELSE d.condition_id END AS BIGINT) AS condition_id,
       COALESCE(s.special_price, f.price) AS unit_price,
       CASE WHEN COALESCE(s.special_price, f.price) IS NULL THEN NULL WHEN COALESCE(s.special_price, f.price) <= 500 THEN 3
            WHEN COALESCE(s.special_price, f.price) < 1000 THEN 2 ELSE 1 END AS price_band
  FROM order_devices d LEFT JOIN offers f ON f.offer_id = d.offer_id
  LEFT JOIN mobility_orders o ON o.order_id = d.order_id
  LEFT JOIN q_special s ON s.customer_id = o.customer_id AND s.offer_id = d.offer_id"""
