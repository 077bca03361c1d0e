"""Aged stock: bill customers for store units reserved for them that sat unused too long.

``aged_stock`` finds the units and groups them for billing; each group becomes
one customer spare order (``aged_orders``) with an equipment charge
(``aged_device_charges``) priced by ``installment_terms``.  The items are then
completed (``auto_complete_items``), the units move to the customer's spares
(``transfer_to_spares``) and leave the store (``consume_store_units``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import (
    allocate_ids,
    allocate_ids_sql,
    annuity_payment,
    blank_to_null,
    leading_int,
    max_or_zero,
    norm,
    not_null_or_zero,
    price_band,
    top1,
)
from fleetstock.operators.replenishment import managed_policies
from fleetstock.operators.details import SPECIAL_PRICES_CTE

GROUP_KEYS = ["customer_id", "cca_id", "device_id", "dep_value", "condition_id"]


def aged_units(
    stock_policies: DataFrame, carrier_accounts: DataFrame, store_units: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Unassigned store units past their account's inventory period (one row per unit).

    A unit ages when it has no order and no item (NULL or 0), a purchase
    date, and an active managed policy for its customer, account and device;
    it is aged once ``as_of`` is later than midnight of the purchase date plus
    the leading number of days of the account's period text.  The unit's own
    active flag is not tested.
    """
    policies = (
        managed_policies(stock_policies, carrier_accounts)
        .select("customer_id", "cca_id", "device_id", "inventory_period")
        .distinct()
    )
    period_days = F.coalesce(leading_int("inventory_period"), F.lit(0))
    due_at = F.timestamp_add("DAY", period_days, F.date_trunc("DAY", F.col("purchased_at")).cast("timestamp_ntz"))
    return (
        store_units.filter(
            ~not_null_or_zero("order_id") & ~not_null_or_zero("item_id") & F.col("purchased_at").isNotNull()
        )
        .join(policies, ["customer_id", "cca_id", "device_id"])
        .filter(F.lit(as_of).cast("timestamp_ntz") > due_at)
        .drop("inventory_period")
    )


def aged_stock(
    stock_policies: DataFrame, carrier_accounts: DataFrame, store_units: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Aged units grouped by customer, account, device, DEP value and condition, with sorted unit ids.

    This is the report form.  Jobs use ``aged_groups``, which carries no id
    list, and find a group's units by joining on the group keys.
    """
    return (
        aged_units(stock_policies, carrier_accounts, store_units, as_of)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.count(F.lit(1)).alias("unit_count"),
            F.sort_array(F.collect_list("unit_id")).alias("unit_ids"),
        )
    )


def aged_groups(units: DataFrame) -> DataFrame:
    """One row per aged group with its unit count and lowest unit id (the group's stable key).

    Both are plain aggregates with a map-side partial step, so a group holding
    a large share of all units never has to be gathered in one task.
    """
    return units.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.min("unit_id").alias("first_unit_id"),
    )


def join_on_group(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two frames on the aged-group keys, NULL matching NULL (keys taken from ``left``)."""
    r = right.select(*[F.col(c).alias(f"_g_{c}") if c in GROUP_KEYS else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_g_{k}"]) for k in GROUP_KEYS]
    return left.join(r, cond, how).drop(*[f"_g_{k}" for k in GROUP_KEYS])


AGED_UNITS_CTE = """
q_policy_keys AS (
  SELECT DISTINCT p.customer_id, p.cca_id, p.device_id, a.inventory_period
    FROM stock_policies p JOIN carrier_accounts a ON a.cca_id = p.cca_id AND a.is_active AND a.is_managed
   WHERE p.is_active),
q_aged_units AS (
  SELECT u.* FROM store_units u
    JOIN q_policy_keys k ON k.customer_id = u.customer_id AND k.cca_id = u.cca_id AND k.device_id = u.device_id
   WHERE COALESCE(u.order_id, 0) = 0 AND COALESCE(u.item_id, 0) = 0 AND u.purchased_at IS NOT NULL
     AND TIMESTAMP '2025-01-01 00:00:00' > CAST(CAST(u.purchased_at AS DATE) AS TIMESTAMP)
         + to_days(COALESCE(TRY_CAST(NULLIF(regexp_extract(trim(k.inventory_period), '^([0-9]+)', 1), '') AS INTEGER), 0)))"""

AGED_STOCK_SQL = f"""WITH {AGED_UNITS_CTE}
SELECT customer_id, cca_id, device_id, dep_value, condition_id, COUNT(*) AS unit_count,
       list_sort(list(unit_id)) AS unit_ids
  FROM q_aged_units GROUP BY customer_id, cca_id, device_id, dep_value, condition_id"""


def default_vendor(offers: DataFrame, devices: DataFrame) -> DataFrame:
    """Vendor billed for a device on a carrier, per (device, carrier) in ``offers``.

    The base vendor is a device-level rule: 100 when the device has an offer
    on 122 or 229, or is not Apple and has one on 178; 600 when Apple with an
    offer on 178; else the vendor of its best-margin offer.  If the pair has
    no condition-100 offer from the base vendor, its best-margin
    condition-100 offer's vendor is used instead, when there is one.
    """
    apple = devices.select("device_id", (norm("make") == "apple").alias("_apple"))
    o = offers.join(apple, "device_id", "left")
    flags = o.groupBy("device_id").agg(
        F.bool_or(F.col("carrier_id").isin(*config.VENDOR_RULE_CARRIERS)).alias("_on_rule"),
        F.bool_or((F.col("carrier_id") == config.APPLE_RULE_CARRIER) & ~F.coalesce("_apple", F.lit(False))).alias(
            "_other_on_178"
        ),
        F.bool_or((F.col("carrier_id") == config.APPLE_RULE_CARRIER) & F.coalesce("_apple", F.lit(False))).alias(
            "_apple_on_178"
        ),
    )
    best_order = [F.col("margin").desc_nulls_last(), F.col("added_at").desc(), F.col("offer_id").asc()]
    device_best = top1(offers, ["device_id"], best_order).select("device_id", F.col("vendor_id").alias("_best"))
    base = flags.join(device_best, "device_id", "left").select(
        "device_id",
        F.when(F.col("_on_rule") | F.col("_other_on_178"), F.lit(config.VENDOR_CARRIER_SUPPLIED).cast("bigint"))
        .when(F.col("_apple_on_178"), F.lit(config.VENDOR_APPLE_PREFERRED).cast("bigint"))
        .otherwise(F.col("_best"))
        .alias("base_vendor_id"),
    )
    new_offers = offers.filter(F.col("condition_id") == config.CONDITION_NEW)
    pair_best = top1(new_offers, ["device_id", "carrier_id"], best_order).select(
        "device_id", "carrier_id", F.col("vendor_id").alias("_pair_best")
    )
    pairs = offers.select("device_id", "carrier_id").distinct().join(base, "device_id")
    has_base = (
        new_offers.select("device_id", "carrier_id", F.col("vendor_id").alias("base_vendor_id"))
        .distinct()
        .withColumn("_has_base", F.lit(True))
    )
    return (
        pairs.join(has_base, ["device_id", "carrier_id", "base_vendor_id"], "left")
        .join(pair_best, ["device_id", "carrier_id"], "left")
        .select(
            "device_id",
            "carrier_id",
            "base_vendor_id",
            F.when(F.col("_has_base"), F.col("base_vendor_id"))
            .otherwise(F.coalesce("_pair_best", "base_vendor_id"))
            .alias("vendor_id"),
        )
    )


DEFAULT_VENDOR_SQL = """
WITH flags AS (
  SELECT o.device_id,
         bool_or(o.carrier_id IN (122, 229)) AS on_rule,
         bool_or(o.carrier_id = 178 AND NOT COALESCE(lower(trim(d.make)) = 'apple', false)) AS other_178,
         bool_or(o.carrier_id = 178 AND COALESCE(lower(trim(d.make)) = 'apple', false)) AS apple_178
    FROM offers o LEFT JOIN devices d ON d.device_id = o.device_id GROUP BY o.device_id),
dbest AS (
  SELECT device_id, vendor_id FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY margin DESC NULLS LAST, added_at DESC, offer_id) rn
      FROM offers) t WHERE rn = 1),
base AS (
  SELECT f.device_id, CAST(CASE WHEN on_rule OR other_178 THEN 100 WHEN apple_178 THEN 600 ELSE b.vendor_id END AS BIGINT)
         AS base_vendor_id
    FROM flags f LEFT JOIN dbest b ON b.device_id = f.device_id),
pbest AS (
  SELECT device_id, carrier_id, vendor_id FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, carrier_id
              ORDER BY margin DESC NULLS LAST, added_at DESC, offer_id) rn
      FROM offers WHERE condition_id = 100) t WHERE rn = 1)
SELECT p.device_id, p.carrier_id, b.base_vendor_id,
       CASE WHEN EXISTS (SELECT 1 FROM offers x WHERE x.device_id = p.device_id AND x.carrier_id = p.carrier_id
                          AND x.condition_id = 100 AND x.vendor_id = b.base_vendor_id)
            THEN b.base_vendor_id ELSE COALESCE(pb.vendor_id, b.base_vendor_id) END AS vendor_id
  FROM (SELECT DISTINCT device_id, carrier_id FROM offers) p
  JOIN base b ON b.device_id = p.device_id
  LEFT JOIN pbest pb ON pb.device_id = p.device_id AND pb.carrier_id = p.carrier_id"""


def unit_installment_months(units: DataFrame, stock_policies: DataFrame, carrier_accounts: DataFrame) -> DataFrame:
    """Installment months per unit from the lowest-id matching managed policy (NULL: lump sum)."""
    policy = top1(
        managed_policies(stock_policies, carrier_accounts).select(
            "customer_id", "cca_id", "device_id", "policy_id", "installment"
        ),
        ["customer_id", "cca_id", "device_id"],
        [F.col("policy_id").asc()],
    )
    lump = F.col("installment").isNull() | (norm("installment") == "none")
    return units.join(policy, ["customer_id", "cca_id", "device_id"], "left").withColumn(
        "months", F.when(lump, F.lit(None).cast("int")).otherwise(leading_int("installment"))
    )


def _non_negative(col: str) -> F.Column:
    """``max(x, 0)`` that keeps NULL (``greatest`` alone would turn NULL into 0)."""
    return F.when(F.col(col) < 0, F.lit(0)).otherwise(F.col(col))


def installment_terms(units_with_months: DataFrame) -> DataFrame:
    """Monthly cost and price of each unit over its installment months at 10% a year, no down payment."""
    months = F.col("months")
    return units_with_months.select(
        "unit_id",
        months.isNotNull().alias("is_installment"),
        months.cast("int").alias("months"),
        annuity_payment(_non_negative("cost"), months).alias("monthly_cost"),
        annuity_payment(_non_negative("price"), months).alias("monthly_price"),
    )


INSTALLMENT_TERMS_CTE = f"""{AGED_UNITS_CTE},
q_policy AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.customer_id, p.cca_id, p.device_id ORDER BY p.policy_id) rn
      FROM stock_policies p JOIN carrier_accounts a ON a.cca_id = p.cca_id AND a.is_active AND a.is_managed
     WHERE p.is_active) t WHERE rn = 1),
q_months AS (
  SELECT u.unit_id, u.cost, u.price,
         CASE WHEN p.installment IS NULL OR lower(trim(p.installment)) = 'none' THEN NULL
              ELSE TRY_CAST(NULLIF(regexp_extract(trim(p.installment), '^([0-9]+)', 1), '') AS INTEGER) END AS months
    FROM q_aged_units u LEFT JOIN q_policy p
      ON p.customer_id = u.customer_id AND p.cca_id = u.cca_id AND p.device_id = u.device_id),
q_terms AS (
  SELECT unit_id, months IS NOT NULL AS is_installment, months,
         CAST(CASE WHEN months > 0 AND cost IS NOT NULL THEN round(greatest(cost, 0)::DOUBLE * (10.0/1200)
              / (1 - pow(1 + 10.0/1200, -months)), 2) END AS DECIMAL(18,2)) AS monthly_cost,
         CAST(CASE WHEN months > 0 AND price IS NOT NULL THEN round(greatest(price, 0)::DOUBLE * (10.0/1200)
              / (1 - pow(1 + 10.0/1200, -months)), 2) END AS DECIMAL(18,2)) AS monthly_price
    FROM q_months)"""

INSTALLMENT_TERMS_SQL = f"WITH {INSTALLMENT_TERMS_CTE} SELECT * FROM q_terms"

# Aged groups and their new orders, with the id rule of ``allocate_ids`` keyed by first unit.
AGED_GROUP_ORDERS_CTE = f"""q_aged_groups AS (
  SELECT customer_id, cca_id, device_id, dep_value, condition_id, COUNT(*) AS unit_count,
         min(unit_id) AS first_unit_id
    FROM q_aged_units GROUP BY customer_id, cca_id, device_id, dep_value, condition_id),
q_groups_numbered AS (
  SELECT * EXCLUDE (_b, _rn) FROM {allocate_ids_sql("first_unit_id", "0", "q_aged_groups")}),
q_group_orders AS (
  SELECT g.*, CAST((SELECT COALESCE(max(order_id), 0) FROM mobility_orders) + g.new_id AS BIGINT) AS order_id,
         CAST((SELECT COALESCE(max(item_id), 0) FROM order_items) + g.new_id AS BIGINT) AS item_id,
         a.carrier_id, COALESCE(NULLIF(trim(g.dep_value), ''), a.dep_value) AS order_dep_value
    FROM q_groups_numbered g LEFT JOIN carrier_accounts a ON a.cca_id = g.cca_id),
q_unit_groups AS (
  SELECT u.* EXCLUDE (order_id, item_id), o.order_id, o.item_id, o.carrier_id AS order_carrier_id,
         o.order_dep_value, o.unit_count
    FROM q_aged_units u JOIN q_group_orders o
      ON o.customer_id IS NOT DISTINCT FROM u.customer_id AND o.cca_id IS NOT DISTINCT FROM u.cca_id
     AND o.device_id IS NOT DISTINCT FROM u.device_id AND o.dep_value IS NOT DISTINCT FROM u.dep_value
     AND o.condition_id IS NOT DISTINCT FROM u.condition_id)"""

AGED_ORDERS_SQL = f"""WITH {AGED_UNITS_CTE},{AGED_GROUP_ORDERS_CTE}
SELECT unit_id, order_id, item_id, customer_id, cca_id, order_carrier_id AS carrier_id, 3 AS type_id,
       1001 AS status_id, CAST(unit_count AS BIGINT) AS quantity, order_dep_value AS dep_value, device_id,
       condition_id, meid AS imei, cost, price
  FROM q_unit_groups"""

AGED_DEVICE_CHARGES_SQL = f"""WITH {INSTALLMENT_TERMS_CTE},
q_charge_base AS (
  SELECT u.customer_id, u.cca_id, u.device_id, u.dep_value, u.condition_id, u.cost, u.price, t.is_installment,
         t.months, t.monthly_cost, t.monthly_price
    FROM q_aged_units u JOIN q_terms t ON t.unit_id = u.unit_id),
q_charge_groups AS (
  SELECT customer_id, cca_id, device_id, dep_value, condition_id, bool_or(is_installment) AS inst,
         max(months) AS months,
         CASE WHEN count(*) = count(monthly_cost) THEN sum(monthly_cost) END AS mcost,
         CASE WHEN count(*) = count(monthly_price) THEN sum(monthly_price) END AS mprice,
         CASE WHEN count(*) = count(cost) THEN sum(cost) END AS tcost,
         CASE WHEN count(*) = count(price) THEN sum(price) END AS tprice
    FROM q_charge_base GROUP BY customer_id, cca_id, device_id, dep_value, condition_id)
SELECT customer_id, cca_id, device_id, dep_value, condition_id,
       CASE WHEN inst THEN 'MINSTPLAN' ELSE 'MNEQUIP' END AS usoc,
       CASE WHEN inst THEN 'Monthly' ELSE 'One Time' END AS charge_type, 1 AS quantity,
       CAST(CASE WHEN inst THEN months ELSE 1 END AS INTEGER) AS times_to_bill,
       CAST(CASE WHEN inst THEN mcost ELSE tcost END AS DECIMAL(18,2)) AS cost,
       CAST(CASE WHEN inst THEN mprice ELSE tprice END AS DECIMAL(18,2)) AS price,
       1 AS has_charged, true AS is_active
  FROM q_charge_groups"""

AUTO_COMPLETE_ITEMS_SQL = f"""WITH {AGED_UNITS_CTE}
SELECT DISTINCT customer_id, cca_id, device_id, dep_value, condition_id, 'Complete' AS status,
       'Automated' AS substatus, TIMESTAMP '2025-01-01 00:00:00' AS invoiced_at,
       TIMESTAMP '2025-01-01 00:00:00' AS closed_at
  FROM q_aged_units"""

CONSUME_STORE_UNITS_SQL = f"""WITH {AGED_UNITS_CTE},{AGED_GROUP_ORDERS_CTE}
SELECT s.unit_id, CASE WHEN g.unit_id IS NULL THEN s.status_id ELSE 3 END AS status_id,
       CASE WHEN g.unit_id IS NULL THEN s.order_id ELSE g.order_id END AS order_id,
       CASE WHEN g.unit_id IS NULL THEN s.item_id ELSE g.item_id END AS item_id, s.device_id, s.customer_id
  FROM store_units s LEFT JOIN q_unit_groups g ON g.unit_id = s.unit_id"""


def aged_group_orders(
    groups: DataFrame, carrier_accounts: DataFrame, orders: DataFrame, order_items: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """One new spare order and item per aged group (ids above existing ones, in first-unit order).

    The group's DEP value is trimmed; when blank it falls back to the
    account's DEP value.  The order is on the account's carrier.
    """
    accounts = carrier_accounts.select(
        "cca_id", F.col("carrier_id").alias("carrier_id"), F.col("dep_value").alias("_account_dep")
    )
    g = groups.join(accounts, "cca_id", "left")
    g = allocate_ids(g, "order_id", max_or_zero(orders, "order_id"), "first_unit_id")
    g = allocate_ids(g, "item_id", max_or_zero(order_items, "item_id"), "first_unit_id")
    return g.select(
        *GROUP_KEYS,
        "unit_count",
        "first_unit_id",
        "order_id",
        "item_id",
        "carrier_id",
        F.lit(config.TYPE_SPARE).alias("type_id"),
        F.lit(config.STATUS_ASSIGNED).alias("status_id"),
        F.col("unit_count").cast("bigint").alias("quantity"),
        F.coalesce(blank_to_null("dep_value"), F.col("_account_dep")).alias("order_dep_value"),
        F.lit(as_of).cast("timestamp_ntz").alias("opened_at"),
    )


def aged_orders(group_orders: DataFrame, units: DataFrame) -> DataFrame:
    """One order unit row per aged unit, on its group's new order and item.

    Units find their group by an equi-join on the group keys (one group row
    per key, so a large group is split across tasks by adaptive skew
    handling rather than exploded from a list).
    """
    heads = group_orders.select(
        *GROUP_KEYS, "order_id", "item_id", "carrier_id", "type_id", "status_id", "quantity", "order_dep_value"
    )
    members = units.select(
        *GROUP_KEYS, "unit_id", "esn", "meid", "imei2", "iccid", "cost", "margin", "price"
    )
    return join_on_group(members, heads).select(
        "unit_id",
        "order_id",
        "item_id",
        "customer_id",
        "cca_id",
        "carrier_id",
        "type_id",
        "status_id",
        "quantity",
        F.col("order_dep_value").alias("dep_value"),
        "device_id",
        "condition_id",
        F.col("meid").alias("imei"),
        "cost",
        "price",
        "esn",
        "imei2",
        "iccid",
        "margin",
    )


AGED_ORDER_COLUMNS = (
    "unit_id", "order_id", "item_id", "customer_id", "cca_id", "carrier_id", "type_id", "status_id",
    "quantity", "dep_value", "device_id", "condition_id", "imei", "cost", "price",
)


def _null_if_any_null_sum(col: str) -> F.Column:
    return F.when(F.count(F.lit(1)) == F.count(col), F.sum(col))


def aged_device_charges(units: DataFrame, terms: DataFrame) -> DataFrame:
    """Equipment charge of each aged group: one monthly installment charge or one one-time charge.

    Per-unit amounts are summed once per group (quantity 1); a NULL unit
    amount makes the group's amount NULL.
    """
    u = units.join(terms, "unit_id")
    agg = u.groupBy(*GROUP_KEYS).agg(
        F.bool_or("is_installment").alias("_inst"),
        F.max("months").alias("_months"),
        _null_if_any_null_sum("monthly_cost").alias("_mcost"),
        _null_if_any_null_sum("monthly_price").alias("_mprice"),
        _null_if_any_null_sum("cost").alias("_cost"),
        _null_if_any_null_sum("price").alias("_price"),
    )
    inst = F.col("_inst")
    return agg.select(
        *GROUP_KEYS,
        F.when(inst, F.lit(config.USOC_INSTALLMENT)).otherwise(F.lit(config.USOC_EQUIPMENT)).alias("usoc"),
        F.when(inst, F.lit(config.CHARGE_MONTHLY)).otherwise(F.lit(config.CHARGE_ONE_TIME)).alias("charge_type"),
        F.lit(1).alias("quantity"),
        F.when(inst, F.col("_months")).otherwise(F.lit(1)).cast("int").alias("times_to_bill"),
        F.when(inst, F.col("_mcost")).otherwise(F.col("_cost")).cast("decimal(18,2)").alias("cost"),
        F.when(inst, F.col("_mprice")).otherwise(F.col("_price")).cast("decimal(18,2)").alias("price"),
        F.lit(1).alias("has_charged"),
        F.lit(True).alias("is_active"),
    )


def auto_complete_items(group_orders: DataFrame, as_of: _dt.datetime, hold: bool = False) -> DataFrame:
    """Close each new aged item as complete, or as pending billing while a billing freeze is open."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    return group_orders.select(
        *GROUP_KEYS,
        "order_id",
        "item_id",
        F.lit(config.STATUS_CODE_PENDING_BILLING if hold else "Complete").alias("status"),
        (F.lit(None).cast("string") if hold else F.lit("Automated")).alias("substatus"),
        ts.alias("invoiced_at"),
        ts.alias("closed_at"),
        F.lit(config.STATUS_CODE_PENDING_BILLING if hold else str(config.STATUS_COMPLETE)).alias("status_code"),
    )


def billing_transitions(completed: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One billing-transition log row per completed or held item."""
    return completed.select(
        "order_id",
        "item_id",
        F.lit(str(config.STATUS_ASSIGNED)).alias("from_status"),
        F.col("status_code").alias("to_status"),
        F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("added_by_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("added_at"),
    )


def transfer_to_spares(
    orders: DataFrame,
    order_items: DataFrame,
    order_devices: DataFrame,
    offers: DataFrame,
    as_of: _dt.datetime,
    provider_id: int = config.PROVIDER_CUSTOMER_ID,
) -> DataFrame:
    """Units of completed customer spare orders that have an offer on the order's carrier become spares.

    A NULL vendor or condition on the unit matches any offer; the offer test
    is a semi join, so several matching offers still give one spare.
    """
    spare_orders = orders.filter(
        (F.col("type_id") == config.TYPE_SPARE) & (F.col("customer_id") != provider_id)
    ).select("order_id", F.col("customer_id").alias("_customer"), F.col("carrier_id").alias("_carrier"))
    done_items = (
        order_items.filter(F.col("is_active") & (F.col("status_id") == config.STATUS_COMPLETE))
        .select("item_id", F.col("order_id").alias("_item_order"), "activated_at")
        .join(spare_orders, F.col("_item_order") == spare_orders["order_id"])
        .drop("order_id", "_item_order")
    )
    units = order_devices.join(done_items, "item_id")
    o = offers.select(
        F.col("device_id").alias("_o_device"),
        F.col("carrier_id").alias("_o_carrier"),
        F.col("vendor_id").alias("_o_vendor"),
        F.col("condition_id").alias("_o_condition"),
    )
    cond = (
        (units["device_id"] == o["_o_device"])
        & (units["_carrier"] == o["_o_carrier"])
        & (units["vendor_id"].isNull() | (units["vendor_id"] == o["_o_vendor"]))
        & (units["condition_id"].isNull() | (units["condition_id"] == o["_o_condition"]))
    )
    return units.join(o, cond, "left_semi").select(
        "order_device_id",
        F.col("_customer").alias("customer_id"),
        F.col("_carrier").alias("carrier_id"),
        "device_id",
        "esn",
        F.col("imei").alias("meid"),
        "cost",
        "margin",
        "price",
        F.coalesce("activated_at", F.lit(as_of).cast("timestamp_ntz")).alias("purchased_at"),
        F.lit(True).alias("is_active"),
    )


TRANSFER_TO_SPARES_SQL = """
SELECT d.order_device_id, o.customer_id, o.carrier_id, d.device_id, d.esn, d.imei AS meid,
       d.cost, d.margin, d.price, COALESCE(i.activated_at, TIMESTAMP '2025-01-01 00:00:00') AS purchased_at,
       true AS is_active
  FROM order_devices d
  JOIN order_items i ON i.item_id = d.item_id
  JOIN mobility_orders o ON o.order_id = i.order_id
 WHERE i.is_active AND i.status_id = 7001 AND o.type_id = 3 AND o.customer_id <> 900000
   AND EXISTS (SELECT 1 FROM offers f WHERE f.device_id = d.device_id AND f.carrier_id = o.carrier_id
                 AND (d.vendor_id IS NULL OR f.vendor_id = d.vendor_id)
                 AND (d.condition_id IS NULL OR f.condition_id = d.condition_id))"""


def consume_store_units(store_units: DataFrame, aged_rows: DataFrame) -> DataFrame:
    """Next store state: aged units are sent (status 3) and linked to their new order and item."""
    links = aged_rows.select("unit_id", F.col("order_id").alias("_order"), F.col("item_id").alias("_item"))
    hit = F.col("_order").isNotNull()
    return (
        store_units.join(links, "unit_id", "left")
        .withColumns(
            {
                "status_id": F.when(hit, F.lit(config.STORE_SENT)).otherwise(F.col("status_id")),
                "order_id": F.when(hit, F.col("_order")).otherwise(F.col("order_id")),
                "item_id": F.when(hit, F.col("_item")).otherwise(F.col("item_id")),
            }
        )
        .drop("_order", "_item")
    )


def aged_unit_pricing(
    units: DataFrame,
    carrier_accounts: DataFrame,
    offers: DataFrame,
    vendors: DataFrame,
    special_prices: DataFrame | None,
    as_of: _dt.datetime,
) -> DataFrame:
    """Price of each aged unit and its fulfillment vendor.

    An active, nonzero customer special price applies while ``as_of`` is on
    or before its expiry; otherwise the condition-100 offer of the unit's
    device on the account's carrier from the billed vendor (best margin,
    newest) sets cost, margin and price.  Units are always priced as new.
    """
    acct = carrier_accounts.select("cca_id", F.col("carrier_id").alias("account_carrier_id"))
    u = units.join(acct, "cca_id", "left").join(
        vendors.select(
            "device_id", F.col("carrier_id").alias("account_carrier_id"), F.col("vendor_id").alias("billed_vendor_id")
        ),
        ["device_id", "account_carrier_id"],
        "left",
    )
    new_offers = top1(
        offers.filter(F.col("condition_id") == config.CONDITION_NEW),
        ["device_id", "carrier_id", "vendor_id"],
        [F.col("margin").desc_nulls_last(), F.col("added_at").desc(), F.col("offer_id").asc()],
    ).select(
        "device_id",
        F.col("carrier_id").alias("account_carrier_id"),
        F.col("vendor_id").alias("billed_vendor_id"),
        F.col("offer_id").alias("list_offer_id"),
        F.col("cost").alias("list_cost"),
        F.col("margin").alias("list_margin"),
        F.col("price").alias("list_price"),
    )
    u = u.join(new_offers, ["device_id", "account_carrier_id", "billed_vendor_id"], "left")
    if special_prices is not None:
        sp = top1(
            special_prices.filter(
                F.col("is_active")
                & (F.coalesce("price", F.lit(0)) != 0)
                & (F.lit(as_of).cast("timestamp_ntz") <= F.col("expires_at"))
            ),
            ["customer_id", "offer_id"],
            [F.col("price").asc()],
        ).select("customer_id", F.col("offer_id").alias("list_offer_id"), F.col("price").alias("special_price"))
        u = u.join(sp, ["customer_id", "list_offer_id"], "left")
    else:
        u = u.withColumn("special_price", F.lit(None).cast("decimal(18,2)"))
    price = F.coalesce("special_price", "list_price")
    return u.select(
        "unit_id",
        "customer_id",
        "cca_id",
        "device_id",
        F.col("account_carrier_id").alias("carrier_id"),
        F.col("billed_vendor_id").alias("vendor_id"),
        F.lit(config.CONDITION_NEW).cast("bigint").alias("condition_id"),
        "list_offer_id",
        F.col("list_cost").alias("cost"),
        F.col("list_margin").alias("margin"),
        price.cast("decimal(18,2)").alias("price"),
        F.col("special_price").isNotNull().alias("is_special_price"),
        price_band(price).alias("price_band"),
    )


def aging_notices(group_orders: DataFrame, carrier_accounts: DataFrame, devices: DataFrame, orders: DataFrame) -> DataFrame:
    """Order note and outbox message per aged order for its active owner.

    The owner is the owner of the customer's most recent order with one (the
    order table carries no user directory); the message names the unit count,
    model and the account's inventory period.
    """
    owners = top1(
        orders.filter(F.col("owner_id").isNotNull()),
        ["customer_id"],
        [F.col("opened_at").desc(), F.col("order_id").desc()],
    ).select("customer_id", F.col("owner_id").alias("recipient_id"))
    acct = carrier_accounts.select("cca_id", F.trim("customer_name").alias("_name"), F.trim("inventory_period").alias("_period"))
    models = devices.select("device_id", "model_name")
    g = group_orders.join(acct, "cca_id", "left").join(models, "device_id", "left").join(
        owners, "customer_id", "left"
    )
    text = F.concat(
        F.col("unit_count").cast("string"),
        F.lit(" unit(s) of "),
        F.col("model_name"),
        F.lit(" held for "),
        F.col("_name"),
        F.lit(" were not used within "),
        F.coalesce("_period", F.lit("0 days")),
        F.lit(" and were billed on spare order "),
        F.col("order_id").cast("string"),
        F.lit(" on "),
        F.date_format("opened_at", "MM/dd/yyyy"),
        F.lit("."),
    )
    return g.select(
        "order_id",
        "customer_id",
        "recipient_id",
        text.alias("note_text"),
        F.concat(F.lit("Unused inventory billed: order "), F.col("order_id").cast("string")).alias("subject"),
        F.col("recipient_id").isNotNull().alias("is_deliverable"),
        F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("added_by_id"),
        F.col("opened_at").alias("added_at"),
    )


AGED_UNIT_PRICING_SQL = f"""WITH {AGED_UNITS_CTE},{SPECIAL_PRICES_CTE},
q_vendor AS ({DEFAULT_VENDOR_SQL}),
q_list AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, carrier_id, vendor_id
              ORDER BY margin DESC NULLS LAST, added_at DESC, offer_id) AS rn
      FROM offers WHERE condition_id = 100) t WHERE rn = 1)
SELECT u.unit_id, u.customer_id, u.cca_id, u.device_id, a.carrier_id, v.vendor_id, CAST(100 AS BIGINT) AS condition_id,
       l.offer_id AS list_offer_id, l.cost, l.margin, CAST(COALESCE(s.special_price, l.price) AS DECIMAL(18,2)) AS price,
       s.special_price IS NOT NULL AS is_special_price,
       CASE WHEN COALESCE(s.special_price, l.price) IS NULL THEN NULL WHEN COALESCE(s.special_price, l.price) <= 500 THEN 3
            WHEN COALESCE(s.special_price, l.price) < 1000 THEN 2 ELSE 1 END AS price_band
  FROM q_aged_units u
  LEFT JOIN carrier_accounts a ON a.cca_id = u.cca_id
  LEFT JOIN q_vendor v ON v.device_id = u.device_id AND v.carrier_id = a.carrier_id
  LEFT JOIN q_list l ON l.device_id = u.device_id AND l.carrier_id = a.carrier_id AND l.vendor_id = v.vendor_id
  LEFT JOIN q_special s ON s.customer_id = u.customer_id AND s.offer_id = l.offer_id"""


AGING_NOTICES_SQL = f"""WITH {AGED_UNITS_CTE},{AGED_GROUP_ORDERS_CTE},
q_owner AS (
  SELECT customer_id, owner_id AS recipient_id FROM (
    SELECT customer_id, owner_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY opened_at DESC, order_id DESC) AS rn
      FROM mobility_orders WHERE owner_id IS NOT NULL) t WHERE rn = 1)
SELECT g.order_id, g.customer_id, w.recipient_id,
       CAST(g.unit_count AS VARCHAR) || ' unit(s) of ' || d.model_name || ' held for ' || trim(a.customer_name)
         || ' were not used within ' || COALESCE(trim(a.inventory_period), '0 days')
         || ' and were billed on spare order ' || CAST(g.order_id AS VARCHAR) || ' on '
         || strftime(TIMESTAMP '2025-01-01 00:00:00', '%m/%d/%Y') || '.' AS note_text,
       'Unused inventory billed: order ' || CAST(g.order_id AS VARCHAR) AS subject,
       w.recipient_id IS NOT NULL AS is_deliverable, CAST(99999 AS BIGINT) AS added_by_id,
       TIMESTAMP '2025-01-01 00:00:00' AS added_at
  FROM q_group_orders g
  LEFT JOIN carrier_accounts a ON a.cca_id = g.cca_id
  LEFT JOIN devices d ON d.device_id = g.device_id
  LEFT JOIN q_owner w ON w.customer_id = g.customer_id"""
