"""Store intake, picking and reconciliation of store units with ordered units.

Intake requests arrive as typed text; ``intake_derived_fields`` parses them,
``intake_serial_duplicates`` finds serials already in the store and
``validate_intake`` lists every failed rule.  ``unlinked_store_units`` and
``relink_store_units`` repair store units whose order link was lost.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import (
    allocate_ids,
    blank_to_null,
    is_blank,
    max_or_zero,
    norm,
    not_null_or_zero,
    price_band,
    top1,
)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
WARRANTY_TERMS = {"30 days": ("DAY", 30), "180 days": ("DAY", 180), "1 year": ("YEAR", 1)}


def parse_date(text: Column) -> Column:
    """Trimmed ``yyyy-MM-dd`` or ``MM/dd/yyyy`` text as a timestamp at midnight; NULL otherwise."""
    t = F.trim(text)
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    us = F.try_to_timestamp(t, F.lit("MM/dd/yyyy"))
    return (
        F.when(t.rlike(ISO_DATE), iso).when(t.rlike(US_DATE), us).cast("timestamp_ntz")
    )


def parse_money(text: Column) -> Column:
    """Trimmed plain decimal text (no symbols or separators) as decimal(18,2); NULL otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(18,2)"))


def derived_warranty(purchased_at: Column, warranty_date: Column, warranty_term: Column) -> Column:
    """Warranty end: the typed date when valid; derived from the term when the date is blank.

    A NULL warranty date stays NULL; a blank one derives purchase plus 30
    days, 180 days or one year from the term.
    """
    term = norm(warranty_term)
    derived = F.lit(None).cast("timestamp_ntz")
    for name, (unit, n) in WARRANTY_TERMS.items():
        derived = F.when(term == name, F.timestamp_add(unit, F.lit(n), purchased_at)).otherwise(derived)
    return F.when(warranty_date.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        F.trim(warranty_date) == "", derived
    ).otherwise(parse_date(warranty_date))


def intake_derived_fields(requests: DataFrame) -> DataFrame:
    """Purchase date, warranty end, price, price band and MEID of each intake request."""
    purchased = parse_date(F.col("purchased_date"))
    price = parse_money(F.col("price"))
    return requests.select(
        "request_id",
        purchased.alias("purchased_at"),
        derived_warranty(purchased, F.col("warranty_date"), F.col("warranty_term")).alias("warranty_at"),
        price.alias("price"),
        price_band(price).alias("price_band"),
        F.when(is_blank("meid"), F.trim("imei")).otherwise(F.trim("meid")).alias("meid"),
    )


_DATE_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime(trim({c}), '%Y-%m-%d') "
    "WHEN regexp_full_match(trim({c}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN try_strptime(trim({c}), '%m/%d/%Y') END"
)

INTAKE_DERIVED_FIELDS_SQL = f"""
WITH r AS (
  SELECT *, {_DATE_SQL.format(c="purchased_date")} AS p_at,
         CASE WHEN regexp_full_match(trim(price), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DECIMAL(18,2)) END AS p
    FROM intake_requests)
SELECT request_id, CAST(p_at AS TIMESTAMP) AS purchased_at,
       CAST(CASE WHEN warranty_date IS NULL THEN NULL
            WHEN trim(warranty_date) = '' THEN
                 CASE lower(trim(warranty_term)) WHEN '30 days' THEN p_at + INTERVAL 30 DAY
                      WHEN '180 days' THEN p_at + INTERVAL 180 DAY WHEN '1 year' THEN p_at + INTERVAL 1 YEAR END
            ELSE {_DATE_SQL.format(c="warranty_date")} END AS TIMESTAMP) AS warranty_at,
       p AS price,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p <= 500 THEN 3 WHEN p < 1000 THEN 2 ELSE 1 END AS INTEGER) AS price_band,
       CASE WHEN COALESCE(trim(meid), '') = '' THEN trim(imei) ELSE trim(meid) END AS meid
  FROM r"""


def _serial_key(col: str) -> Column:
    return F.lower(blank_to_null(col))


def intake_serial_duplicates(requests: DataFrame, store_units: DataFrame, order_items: DataFrame) -> DataFrame:
    """Intake requests whose serial is already held in the store.

    The request's ESN is tested when given; otherwise its MEID, only against
    store units on an active, open item; otherwise its IMEI against store
    MEIDs.  Serials compare trimmed and case-insensitively; blank is absent.
    Every request is tested against the store as it is, not against other
    requests of the batch.
    """
    esn, meid, imei = _serial_key("esn"), _serial_key("meid"), _serial_key("imei")
    req = requests.select(
        "request_id",
        F.when(esn.isNotNull(), F.lit("ESN")).when(meid.isNotNull(), F.lit("MEID")).when(
            imei.isNotNull(), F.lit("IMEI")
        ).alias("conflict_on"),
        F.coalesce(esn, meid, imei).alias("_serial"),
    ).filter(F.col("_serial").isNotNull())
    open_items = order_items.filter(
        F.col("is_active") & ~F.col("status_id").isin(config.STATUS_CANCELLED, config.STATUS_COMPLETE)
    ).select("item_id")
    by_esn = store_units.select(F.lit("ESN").alias("conflict_on"), _serial_key("esn").alias("_serial"))
    by_meid = store_units.join(open_items, "item_id", "left_semi").select(
        F.lit("MEID").alias("conflict_on"), _serial_key("meid").alias("_serial")
    )
    by_imei = store_units.select(F.lit("IMEI").alias("conflict_on"), _serial_key("meid").alias("_serial"))
    held = (
        by_esn.unionByName(by_meid)
        .unionByName(by_imei)
        .filter(F.col("_serial").isNotNull())
        .groupBy("conflict_on", "_serial")
        .agg(F.count(F.lit(1)).alias("matched_units"))
    )
    return req.join(held, ["conflict_on", "_serial"]).select("request_id", "conflict_on", "matched_units")


INTAKE_SERIAL_DUPLICATES_SQL = """
WITH r AS (
  SELECT request_id, lower(NULLIF(trim(esn), '')) AS e, lower(NULLIF(trim(meid), '')) AS m,
         lower(NULLIF(trim(imei), '')) AS i FROM intake_requests),
k AS (
  SELECT request_id, CASE WHEN e IS NOT NULL THEN 'ESN' WHEN m IS NOT NULL THEN 'MEID' WHEN i IS NOT NULL THEN 'IMEI' END AS conflict_on,
         COALESCE(e, m, i) AS s FROM r WHERE COALESCE(e, m, i) IS NOT NULL),
held AS (
  SELECT 'ESN' AS conflict_on, lower(NULLIF(trim(esn), '')) AS s FROM store_units
  UNION ALL
  SELECT 'MEID', lower(NULLIF(trim(u.meid), '')) FROM store_units u
   WHERE EXISTS (SELECT 1 FROM order_items i WHERE i.item_id = u.item_id AND i.is_active AND i.status_id NOT IN (5001, 7001))
  UNION ALL
  SELECT 'IMEI', lower(NULLIF(trim(meid), '')) FROM store_units)
SELECT k.request_id, k.conflict_on, COUNT(*) AS matched_units
  FROM k JOIN held h ON h.conflict_on = k.conflict_on AND h.s = k.s
 GROUP BY k.request_id, k.conflict_on"""


def _all_blank(*cols: str) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & is_blank(c)
    return out


def unlinked_store_units(
    store_units: DataFrame, order_devices: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Pairs of a reserved, available store unit without order and an unlinked unit on a new-line order.

    Store MEID must equal the order unit's IMEI, and IMEI2 and ESN must be
    equal with NULL read as blank.  Rows whose three serials are all blank
    are left out before the join, so blank serials never form pairs.
    """
    store = store_units.filter(
        F.col("is_active")
        & (F.col("status_id") == config.STORE_AVAILABLE)
        & F.col("customer_id").isNotNull()
        & F.col("order_id").isNull()
        & ~_all_blank("meid", "imei2", "esn")
    ).select(
        "unit_id",
        F.col("meid").alias("_k1"),
        F.coalesce("imei2", F.lit("")).alias("_k2"),
        F.coalesce("esn", F.lit("")).alias("_k3"),
    )
    add_orders = orders.filter(F.col("type_id") == config.TYPE_ADD).select("order_id")
    items = order_items.filter(F.col("is_active")).join(add_orders, "order_id", "left_semi").select(
        "item_id", F.col("order_id").alias("_item_order")
    )
    ordered = (
        order_devices.filter(F.col("unit_id").isNull() & ~_all_blank("imei", "imei2", "esn"))
        .join(items, "item_id")
        .select(
            "order_device_id",
            "item_id",
            F.col("_item_order").alias("order_id"),
            F.col("imei").alias("_k1"),
            F.coalesce("imei2", F.lit("")).alias("_k2"),
            F.coalesce("esn", F.lit("")).alias("_k3"),
        )
    )
    return store.join(ordered, ["_k1", "_k2", "_k3"]).select("unit_id", "order_device_id", "item_id", "order_id")


UNLINKED_STORE_UNITS_SQL = """
SELECT s.unit_id, d.order_device_id, d.item_id, i.order_id
  FROM store_units s
  JOIN order_devices d ON s.meid = d.imei AND COALESCE(s.imei2, '') = COALESCE(d.imei2, '')
       AND COALESCE(s.esn, '') = COALESCE(d.esn, '')
  JOIN order_items i ON i.item_id = d.item_id AND i.is_active
  JOIN mobility_orders o ON o.order_id = i.order_id AND o.type_id = 1
 WHERE s.is_active AND s.status_id = 1 AND s.customer_id IS NOT NULL AND s.order_id IS NULL
   AND d.unit_id IS NULL
   AND NOT (COALESCE(trim(s.meid), '') = '' AND COALESCE(trim(s.imei2), '') = '' AND COALESCE(trim(s.esn), '') = '')"""


def relink_store_units(pairs: DataFrame, order_items: DataFrame) -> DataFrame:
    """One link per store unit and per order unit: lowest order unit first, then lowest store unit.

    The store unit takes the item's order and item and becomes sent (3) when
    the item's line status is shipped or later, else available (1).
    """
    per_unit = top1(pairs, ["unit_id"], [F.col("order_device_id").asc()])
    kept = top1(per_unit, ["order_device_id"], [F.col("unit_id").asc()])
    status = order_items.select("item_id", F.col("status_id").alias("_line_status"))
    return kept.join(status, "item_id", "left").select(
        "unit_id",
        "order_device_id",
        "order_id",
        "item_id",
        F.when(F.col("_line_status") >= config.STATUS_SHIPPED, F.lit(config.STORE_SENT))
        .otherwise(F.lit(config.STORE_AVAILABLE))
        .alias("status_id"),
    )


RELINK_STORE_UNITS_SQL = f"""
WITH p AS ({UNLINKED_STORE_UNITS_SQL}),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY order_device_id) rn FROM p) t WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_device_id ORDER BY unit_id) rn FROM a) t WHERE rn = 1)
SELECT b.unit_id, b.order_device_id, b.order_id, b.item_id,
       CAST(CASE WHEN i.status_id >= 5051 THEN 3 ELSE 1 END AS INTEGER) AS status_id
  FROM b LEFT JOIN order_items i ON i.item_id = b.item_id"""


def apply_relinks(store_units: DataFrame, order_devices: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next store and order-unit states with the kept links applied on both sides."""
    s = links.select("unit_id", F.col("order_id").alias("_o"), F.col("item_id").alias("_i"), F.col("status_id").alias("_s"))
    hit = F.col("_o").isNotNull()
    store_next = store_units.join(s, "unit_id", "left").withColumns(
        {
            "order_id": F.when(hit, F.col("_o")).otherwise(F.col("order_id")),
            "item_id": F.when(hit, F.col("_i")).otherwise(F.col("item_id")),
            "status_id": F.when(hit, F.col("_s")).otherwise(F.col("status_id")),
        }
    ).drop("_o", "_i", "_s")
    d = links.select("order_device_id", F.col("unit_id").alias("_u"))
    devices_next = order_devices.join(d, "order_device_id", "left").withColumn(
        "unit_id", F.coalesce("_u", "unit_id")
    ).drop("_u")
    return store_next, devices_next


POOL_KEYS = ["device_id", "carrier_id", "customer_id", "vendor_id", "condition_id"]


def pick_pools(store_units: DataFrame) -> DataFrame:
    """Free, active store units pooled by device, carrier, customer, vendor and condition.

    Each pool carries its unit count, how many units have a SIM or an eSIM,
    and its lowest unit id.  Units of one pool are interchangeable for a
    picker, so requests are matched to pools, never to every unit.
    """
    free = store_units.filter(F.col("is_active") & F.col("item_id").isNull() & ~not_null_or_zero("order_id"))
    return free.groupBy(*POOL_KEYS).agg(
        F.count(F.lit(1)).alias("available_units"),
        F.count_if(~is_blank("iccid")).alias("sim_units"),
        F.count_if(~is_blank("eid")).alias("esim_units"),
        F.min("unit_id").alias("first_unit_id"),
    )


def pickable_units(picks: DataFrame, store_units: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Store stock a picker may assign to each pick request, as pools of interchangeable units.

    A request names an item and a device, optionally a carrier, customer,
    vendor and condition; without a carrier, carrier and customer come from
    the item's order.  Candidates are active units of the device whose
    carrier matches or is absent and that are reserved for the request's
    customer or for no one, and that are free or already on this item.  A
    vendor or condition filter, when given, never matches a unit with NULL
    in that column.  A request without a known customer sees only
    unreserved stock.

    Each request is joined on (device, customer) to at most two customer
    slices of the pool table (its own and the unreserved one), so its rows
    are bounded by carriers x vendors x conditions however many units or
    requests share a device.  ``pick_rank`` orders a request's rows: units
    already on the item, then carrier descending, reserved before
    unreserved, lowest unit id.
    """
    item_ctx = order_items.select("item_id", F.col("order_id").alias("_order")).join(
        orders.select(F.col("order_id").alias("_order"), F.col("customer_id").alias("_o_cust"), F.col("carrier_id").alias("_o_carrier")),
        "_order",
        "left",
    )
    req = picks.join(item_ctx, "item_id", "left").select(
        "request_id",
        "item_id",
        "device_id",
        F.when(F.col("carrier_id").isNull(), F.col("_o_carrier")).otherwise(F.col("carrier_id")).alias("_carrier"),
        F.when(F.col("carrier_id").isNull(), F.col("_o_cust")).otherwise(F.col("customer_id")).alias("_customer"),
        F.col("vendor_id").alias("_vendor"),
        F.col("condition_id").alias("_condition"),
    )
    lookups = req.withColumn(
        "_pool_customer", F.explode(F.array_distinct(F.array(F.col("_customer"), F.lit(None).cast("bigint"))))
    )
    pools = pick_pools(store_units).withColumn("is_on_item", F.lit(False))
    free = lookups.join(
        pools,
        (lookups["device_id"] == pools["device_id"]) & lookups["_pool_customer"].eqNullSafe(pools["customer_id"]),
    ).drop(lookups["device_id"])
    on_item = store_units.filter(F.col("is_active") & F.col("item_id").isNotNull()).groupBy("item_id", *POOL_KEYS).agg(
        F.count(F.lit(1)).alias("available_units"),
        F.count_if(~is_blank("iccid")).alias("sim_units"),
        F.count_if(~is_blank("eid")).alias("esim_units"),
        F.min("unit_id").alias("first_unit_id"),
    ).withColumn("is_on_item", F.lit(True))
    own = req.join(on_item.withColumnRenamed("device_id", "_unit_device"), "item_id").filter(
        F.col("_unit_device") == F.col("device_id")
    ).drop("_unit_device")
    cols = ["request_id", "item_id", *POOL_KEYS, "available_units", "sim_units", "esim_units", "first_unit_id",
            "is_on_item", "_carrier", "_vendor", "_condition"]
    both = free.select(*cols).unionByName(own.select(*cols))
    fits = (
        (F.col("carrier_id").isNull() | F.col("_carrier").isNull() | (F.col("carrier_id") == F.col("_carrier")))
        & (F.col("_vendor").isNull() | (F.col("vendor_id") == F.col("_vendor")))
        & (F.col("_condition").isNull() | (F.col("condition_id") == F.col("_condition")))
    )
    rank = Window.partitionBy("request_id").orderBy(
        F.col("is_on_item").desc(), F.col("carrier_id").desc_nulls_last(), F.col("customer_id").desc_nulls_last(),
        "first_unit_id",
    )
    return (
        both.filter(F.coalesce(fits, F.lit(False)))
        .drop("_carrier", "_vendor", "_condition")
        .withColumn("pick_rank", F.row_number().over(rank))
    )


def validate_intake(
    requests: DataFrame,
    customers: DataFrame,
    devices: DataFrame,
    carriers: DataFrame,
    store_units: DataFrame,
    order_items: DataFrame,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Every failed intake rule per request, in rule order (no row: the request is valid).

    Rules: three dates parse; at least one serial; known customer; a BAN when
    a BAN or carrier is given; an eSIM needs an EID of 19-32 characters;
    condition and vendor are known; known carrier; a known warranty term;
    serial not already in the store; known device; device in the customer's
    catalog (when a catalog is given); DEP value one of ABM, KNOX, Google,
    None.  Names are looked up by equi-joins on their normalized text.
    """
    cust = customers.select(norm("customer_name").alias("_cust_key"), F.col("customer_id").alias("_customer_id")).groupBy(
        "_cust_key"
    ).agg(F.min("_customer_id").alias("_customer_id"))
    dev = devices.select(norm("model_name").alias("_dev_key"), F.col("device_id").alias("_device_id")).groupBy(
        "_dev_key"
    ).agg(F.min("_device_id").alias("_device_id"))
    car = carriers.select(norm("carrier_name").alias("_car_key"), F.col("carrier_id").alias("_carrier_id")).groupBy(
        "_car_key"
    ).agg(F.min("_carrier_id").alias("_carrier_id"))
    dups = intake_serial_duplicates(requests, store_units, order_items).select(
        "request_id", F.col("conflict_on").alias("_dup_on")
    )
    r = (
        requests.withColumn("_cust_key", norm("customer_name"))
        .withColumn("_dev_key", norm("device"))
        .withColumn("_car_key", norm("carrier_name"))
        .join(cust, "_cust_key", "left")
        .join(dev, "_dev_key", "left")
        .join(car, "_car_key", "left")
        .join(dups, "request_id", "left")
    )
    if catalog is not None:
        listed = catalog.select(
            F.col("customer_id").alias("_customer_id"), F.col("product_id").alias("_device_id")
        ).distinct().withColumn("_listed", F.lit(True))
        r = r.join(listed, ["_customer_id", "_device_id"], "left")
    else:
        r = r.withColumn("_listed", F.lit(True))

    def bad_date(c: str) -> Column:
        return ~is_blank(c) & parse_date(F.col(c)).isNull()

    serials = ["esn", "meid", "imei", "imei2", "iccid", "eid"]
    all_blank = F.lit(True)
    for s in serials:
        all_blank = all_blank & is_blank(s)
    eid_len = F.length(F.rtrim(F.coalesce("eid", F.lit(""))))
    known_conditions = [c.lower() for c in config.DEVICE_CONDITIONS]
    known_vendors = [v.lower() for v in (*config.DEVICE_VENDORS, *config.CARRIER_VENDOR_ALIASES)]
    dep_values = [d.lower() for d in config.DEP_VALUES]
    rules = [
        ("ordered_date", bad_date("ordered_date"), "Invalid ordered date"),
        ("purchased_date", bad_date("purchased_date"), "Invalid purchased date"),
        ("warranty_date", bad_date("warranty_date"), "Invalid warranty date"),
        ("serials", all_blank, "At least one device identifier is required"),
        ("customer", F.col("_customer_id").isNull(), "Unknown customer"),
        ("ban", (~is_blank("carrier_name") | ~is_blank("ban")) & is_blank("ban"), "BAN is required"),
        (
            "eid",
            F.coalesce(F.col("is_esim_selected"), F.lit(False)) & ((eid_len < 19) | (eid_len > 32)),
            "eSIM needs an EID of 19 to 32 characters",
        ),
        ("condition", ~is_blank("condition") & ~norm("condition").isin(*known_conditions), "Invalid device condition"),
        ("vendor", ~is_blank("vendor") & ~norm("vendor").isin(*known_vendors), "Invalid device vendor"),
        ("carrier", ~is_blank("carrier_name") & F.col("_carrier_id").isNull(), "Unknown carrier"),
        (
            "warranty_term",
            is_blank("warranty_term") | ~norm("warranty_term").isin(*config.WARRANTY_TERMS),
            F.when(is_blank("warranty_term"), "Warranty term is required").otherwise("Invalid warranty term"),
        ),
        ("duplicate", F.col("_dup_on").isNotNull(), F.concat(F.lit("Serial already in store ("), F.col("_dup_on"), F.lit(")"))),
        ("device", F.col("_device_id").isNull(), "Unknown device"),
        ("catalog", F.col("_device_id").isNotNull() & F.col("_customer_id").isNotNull() & ~F.coalesce("_listed", F.lit(False)), "Device not in customer catalog"),
        ("dep_value", ~is_blank("dep_value") & ~norm("dep_value").isin(*dep_values), "Invalid DEP value"),
    ]
    failures = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(i + 1).alias("rule_no"), F.lit(name).alias("rule"), (msg if isinstance(msg, Column) else F.lit(msg)).alias("message")))
                for i, (name, cond, msg) in enumerate(rules)
            ]
        )
    )
    return r.select("request_id", F.explode(failures).alias("f")).select("request_id", "f.rule_no", "f.rule", "f.message")


def accepted_intake(requests: DataFrame, errors: DataFrame, customers: DataFrame, devices: DataFrame, carriers: DataFrame) -> DataFrame:
    """Error-free requests resolved to ids, with derived dates, price and MEID."""
    ok = requests.join(errors.select("request_id").distinct(), "request_id", "left_anti")
    derived = intake_derived_fields(ok)
    cust = customers.select(norm("customer_name").alias("_k"), "customer_id").groupBy("_k").agg(F.min("customer_id").alias("customer_id"))
    dev = devices.select(norm("model_name").alias("_d"), "device_id").groupBy("_d").agg(F.min("device_id").alias("device_id"))
    car = carriers.select(norm("carrier_name").alias("_c"), "carrier_id").groupBy("_c").agg(F.min("carrier_id").alias("carrier_id"))
    return (
        ok.withColumn("_k", norm("customer_name"))
        .withColumn("_d", norm("device"))
        .withColumn("_c", norm("carrier_name"))
        .join(cust, "_k", "left")
        .join(dev, "_d", "left")
        .join(car, "_c", "left")
        .drop("price", "meid")
        .join(derived, "request_id")
        .select(
            "request_id", "customer_id", "device_id", "carrier_id",
            F.upper(blank_to_null("esn")).alias("esn"), F.upper(blank_to_null("meid")).alias("meid"),
            F.upper(blank_to_null("imei2")).alias("imei2"), F.upper(blank_to_null("iccid")).alias("iccid"),
            F.upper(blank_to_null("eid")).alias("eid"), blank_to_null("dep_value").alias("dep_value"),
            parse_money(F.col("cost")).alias("cost"), parse_money(F.col("margin")).alias("margin"), "price",
            "purchased_at", "warranty_at", "is_unlocked", blank_to_null("vendor").alias("vendor_name"),
            blank_to_null("condition").alias("condition_name"),
        )
    )


def ensure_offers(offers: DataFrame, accepted: DataFrame, active_carriers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """New offers for accepted units whose device has none on the unit's carrier (or any active carrier).

    Each missing (device, carrier) pair gets one status-100, condition-100
    offer from the carrier-supplied vendor, priced at the lowest-request-id
    unit's price (list price equal to price).  Ids continue above existing ones.
    """
    with_carrier = accepted.filter(F.col("carrier_id").isNotNull()).select("request_id", "device_id", "carrier_id", "cost", "margin", "price")
    # Units without a carrier want an offer on every active carrier (a small, fixed carrier list).
    without = (
        accepted.filter(F.col("carrier_id").isNull())
        .select("request_id", "device_id", "cost", "margin", "price", F.lit(1).alias("_k"))
        .join(F.broadcast(active_carriers.select("carrier_id", F.lit(1).alias("_k"))), "_k")
        .drop("_k")
    )
    wanted = with_carrier.unionByName(without.select(*with_carrier.columns))
    missing = top1(
        wanted.join(offers.select("device_id", "carrier_id"), ["device_id", "carrier_id"], "left_anti"),
        ["device_id", "carrier_id"],
        [F.col("request_id").asc()],
    )
    ts = F.lit(as_of).cast("timestamp_ntz")
    return allocate_ids(missing, "offer_id", max_or_zero(offers, "offer_id"), "request_id").select(
        "offer_id", "device_id", "carrier_id",
        F.lit(config.VENDOR_CARRIER_SUPPLIED).cast("bigint").alias("vendor_id"),
        F.lit(config.CONDITION_NEW).cast("bigint").alias("condition_id"),
        F.lit(config.OFFER_ACTIVE).alias("status_id"), "cost", "margin", "price",
        ts.alias("added_at"), ts.alias("changed_at"),
    )


def load_store_units(store_units: DataFrame, accepted: DataFrame) -> DataFrame:
    """New available store units for accepted requests (ids above existing ones).

    The unlocked flag is kept only for units without a carrier.  Condition and
    vendor are those the request names: new stock and stock from the carrier
    have known ids, any other is left NULL rather than stored as one of these.
    """
    carrier_names = [v.lower() for v in ("Carrier", *config.CARRIER_VENDOR_ALIASES)]
    return allocate_ids(accepted, "unit_id", max_or_zero(store_units, "unit_id"), "request_id").select(
        "unit_id", "device_id", "customer_id", "carrier_id",
        F.lit(None).cast("bigint").alias("cca_id"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("item_id"), F.lit(None).cast("bigint").alias("offer_id"),
        F.when(norm("vendor_name").isin(*carrier_names), config.VENDOR_CARRIER_SUPPLIED).cast("bigint").alias("vendor_id"),
        F.when(norm("condition_name") == "new", config.CONDITION_NEW).cast("bigint").alias("condition_id"),
        F.lit(config.STORE_AVAILABLE).alias("status_id"), "esn", "meid", "imei2", "iccid", "eid", "dep_value",
        "cost", "margin", "price", "purchased_at", "warranty_at",
        F.when(F.col("carrier_id").isNull(), F.col("is_unlocked")).alias("is_unlocked"),
        F.lit(True).alias("is_active"), "request_id",
    )


def _sql_list(values) -> str:
    return ", ".join("'" + v.lower().replace("'", "''") + "'" for v in values)


def _blank_sql(c: str) -> str:
    return f"COALESCE(trim({c}) = '', true)"


_INTAKE_RULES_SQL = [
    ("ordered_date", f"NOT {_blank_sql('ordered_date')} AND ({_DATE_SQL.format(c='ordered_date')}) IS NULL",
     "'Invalid ordered date'"),
    ("purchased_date", f"NOT {_blank_sql('purchased_date')} AND ({_DATE_SQL.format(c='purchased_date')}) IS NULL",
     "'Invalid purchased date'"),
    ("warranty_date", f"NOT {_blank_sql('warranty_date')} AND ({_DATE_SQL.format(c='warranty_date')}) IS NULL",
     "'Invalid warranty date'"),
    ("serials", " AND ".join(_blank_sql(c) for c in ("esn", "meid", "imei", "imei2", "iccid", "eid")),
     "'At least one device identifier is required'"),
    ("customer", "cu.customer_id IS NULL", "'Unknown customer'"),
    ("ban", f"NOT {_blank_sql('carrier_name')} AND {_blank_sql('ban')}", "'BAN is required'"),
    ("eid", "COALESCE(is_esim_selected, false) AND (length(rtrim(COALESCE(eid, ''))) < 19 "
            "OR length(rtrim(COALESCE(eid, ''))) > 32)", "'eSIM needs an EID of 19 to 32 characters'"),
    ("condition", f"NOT {_blank_sql('condition')} AND lower(trim(condition)) NOT IN "
                  f"({_sql_list(config.DEVICE_CONDITIONS)})", "'Invalid device condition'"),
    ("vendor", f"NOT {_blank_sql('vendor')} AND lower(trim(vendor)) NOT IN "
               f"({_sql_list((*config.DEVICE_VENDORS, *config.CARRIER_VENDOR_ALIASES))})", "'Invalid device vendor'"),
    ("carrier", f"NOT {_blank_sql('carrier_name')} AND ca.carrier_id IS NULL", "'Unknown carrier'"),
    ("warranty_term", f"{_blank_sql('warranty_term')} OR lower(trim(warranty_term)) NOT IN ({_sql_list(config.WARRANTY_TERMS)})",
     f"CASE WHEN {_blank_sql('warranty_term')} THEN 'Warranty term is required' ELSE 'Invalid warranty term' END"),
    ("duplicate", "du.conflict_on IS NOT NULL", "'Serial already in store (' || du.conflict_on || ')'"),
    ("device", "de.device_id IS NULL", "'Unknown device'"),
    ("catalog", "false", "'Device not in customer catalog'"),
    ("dep_value", f"NOT {_blank_sql('dep_value')} AND lower(trim(dep_value)) NOT IN ({_sql_list(config.DEP_VALUES)})",
     "'Invalid DEP value'"),
]

INTAKE_VALIDATION_SQL = f"""
WITH dup AS ({INTAKE_SERIAL_DUPLICATES_SQL}),
cust AS (SELECT lower(trim(customer_name)) AS k, min(customer_id) AS customer_id FROM carrier_accounts GROUP BY 1),
car AS (SELECT lower(trim(carrier_name)) AS k, min(carrier_id) AS carrier_id FROM carrier_accounts GROUP BY 1),
dev AS (SELECT lower(trim(model_name)) AS k, min(device_id) AS device_id FROM devices GROUP BY 1),
r AS (
  SELECT q.*, cu.customer_id AS _cust, ca.carrier_id AS _car, de.device_id AS _dev, du.conflict_on AS _dup,
         [{", ".join(f"CASE WHEN COALESCE({cond}, false) THEN {{'rule_no': {i + 1}, 'rule': '{name}', 'message': {msg}}} END"
                      for i, (name, cond, msg) in enumerate(_INTAKE_RULES_SQL))}] AS failures
    FROM intake_requests q
    LEFT JOIN cust cu ON cu.k = lower(trim(q.customer_name))
    LEFT JOIN car ca ON ca.k = lower(trim(q.carrier_name))
    LEFT JOIN dev de ON de.k = lower(trim(q.device))
    LEFT JOIN dup du ON du.request_id = q.request_id)
SELECT request_id, f.rule_no, f.rule, f.message
  FROM (SELECT request_id, unnest(failures) AS f FROM r) t
 WHERE f IS NOT NULL"""


BATCH_DUPLICATE_RULE = (99, "batch_duplicate", "Serial already taken by an earlier request in this batch")


def batch_serial_repeats(accepted: DataFrame) -> DataFrame:
    """Accepted requests whose ESN or MEID an earlier request (lower id) of the same batch also carries.

    Loading a batch at once should not load a serial twice: the first request
    of a serial wins and later ones are turned away as duplicates.  The rule
    is set-based and conservative: a request repeating any earlier request's
    serial is turned away even when that earlier request was itself turned
    away for another of its serials.  Blank serials never collide.  Returns
    one failure row per later request, in the shape of ``validate_intake``.
    """
    keys = accepted.select("request_id", F.explode(F.array_compact(F.array(
        F.when(F.col("esn").isNotNull(), F.concat(F.lit("E:"), F.upper("esn"))),
        F.when(F.col("meid").isNotNull(), F.concat(F.lit("M:"), F.upper("meid"))),
    ))).alias("_serial"))
    first = keys.groupBy("_serial").agg(F.min("request_id").alias("_first"))
    rule_no, rule, message = BATCH_DUPLICATE_RULE
    return (
        keys.join(first, "_serial")
        .filter(F.col("request_id") > F.col("_first"))
        .select("request_id")
        .distinct()
        .select("request_id", F.lit(rule_no).alias("rule_no"), F.lit(rule).alias("rule"), F.lit(message).alias("message"))
    )
