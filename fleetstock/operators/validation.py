"""Identifier validation: phone numbers and serials already in use elsewhere.

Each check returns one row per failing request with a message; no row means
the request passed.  Requests come from the request table or, for checks
between orders, from the order tables themselves (every active line or unit).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import blank_to_null, is_blank, split_values

OPEN_ORDER_MESSAGE = "Line is on an open order"


def line_requests(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Active items with a phone number on orders that carry one (not spare or SIM orders)."""
    orders_ctx = orders.filter(~F.col("type_id").isin(config.TYPE_SPARE, config.TYPE_SIM)).select(
        "order_id", "customer_id", "type_id"
    )
    return (
        order_items.filter(F.col("is_active"))
        .select("item_id", "order_id", "subtype_id", blank_to_null("line_number").alias("line_number"))
        .filter(F.col("line_number").isNotNull())
        .join(orders_ctx, "order_id")
    )


def line_in_open_order(orders: DataFrame, order_items: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Requests whose phone number is on another open item of the same customer.

    Candidates are active items not in status 1, 5001 or 7001.  For each
    (customer, number) only the two lowest candidate item ids are kept, which
    is enough to name the lowest *other* item of any request: the join never
    pairs every item with every other item of a repeated number.  By default
    every active line is a request; ``requests`` gives others, whose
    ``item_id`` is NULL where they have no order.
    """
    req = requests if requests is not None else line_requests(orders, order_items)
    cand = (
        order_items.filter(F.col("is_active") & ~F.col("status_id").isin(1, config.STATUS_CANCELLED, config.STATUS_COMPLETE))
        .select("item_id", "order_id", blank_to_null("line_number").alias("line_number"))
        .filter(F.col("line_number").isNotNull())
        .join(orders.select("order_id", "customer_id"), "order_id")
    )
    first = cand.groupBy("customer_id", "line_number").agg(F.min("item_id").alias("_first"))
    second = (
        cand.join(first, ["customer_id", "line_number"])
        .filter(F.col("item_id") > F.col("_first"))
        .groupBy("customer_id", "line_number")
        .agg(F.min("item_id").alias("_second"))
    )
    lowest = first.join(second, ["customer_id", "line_number"], "left")
    return (
        req.join(lowest, ["customer_id", "line_number"])
        .withColumn(
            "other_item_id", F.when(F.col("_first").eqNullSafe(F.col("item_id")), F.col("_second")).otherwise(F.col("_first"))
        )
        .filter(F.col("other_item_id").isNotNull())
        .select(*(c for c in ("request_id", "item_id") if c in req.columns), "line_number", "other_item_id", F.lit(OPEN_ORDER_MESSAGE).alias("message"))
    )


LINE_IN_OPEN_ORDER_SQL = """
WITH req AS (
  SELECT i.item_id, trim(i.line_number) AS line_number, o.customer_id
    FROM order_items i JOIN mobility_orders o ON o.order_id = i.order_id
   WHERE i.is_active AND COALESCE(trim(i.line_number), '') <> '' AND o.type_id NOT IN (3, 8)),
cand AS (
  SELECT i.item_id, trim(i.line_number) AS line_number, o.customer_id
    FROM order_items i JOIN mobility_orders o ON o.order_id = i.order_id
   WHERE i.is_active AND i.status_id NOT IN (1, 5001, 7001) AND COALESCE(trim(i.line_number), '') <> '')
SELECT r.item_id, r.line_number, MIN(c.item_id) AS other_item_id, 'Line is on an open order' AS message
  FROM req r JOIN cand c ON c.customer_id = r.customer_id AND c.line_number = r.line_number AND c.item_id <> r.item_id
 GROUP BY r.item_id, r.line_number"""


def _nonblank(col: str) -> Column:
    return F.when(~is_blank(col), F.trim(col))


def _order_serial() -> Column:
    """Order unit serial: ESN when given, else IMEI (trimmed)."""
    return F.coalesce(_nonblank("esn"), _nonblank("imei"))


def _store_serial() -> Column:
    """Store unit serial: ESN when given, else MEID (trimmed)."""
    return F.coalesce(_nonblank("esn"), _nonblank("meid"))


def store_serial_conflicts(order_devices: DataFrame, store_units: DataFrame) -> DataFrame:
    """Unpicked order units whose serial or IMEI2 is already held by a store unit (serial wins)."""
    req = order_devices.filter(F.col("unit_id").isNull()).select(
        "order_device_id", _order_serial().alias("_serial"), _nonblank("imei2").alias("_imei2")
    )
    serials = store_units.select(_store_serial().alias("_serial")).filter(F.col("_serial").isNotNull()).distinct()
    imei2s = store_units.select(_nonblank("imei2").alias("_imei2")).filter(F.col("_imei2").isNotNull()).distinct()
    by_serial = req.join(serials, "_serial", "left_semi").select("order_device_id", F.lit("serial").alias("matched_on"))
    by_imei2 = (
        req.join(imei2s, "_imei2", "left_semi")
        .join(by_serial, "order_device_id", "left_anti")
        .select("order_device_id", F.lit("imei2").alias("matched_on"))
    )
    return by_serial.unionByName(by_imei2)


STORE_SERIAL_CONFLICTS_SQL = """
WITH req AS (
  SELECT order_device_id,
         COALESCE(CASE WHEN COALESCE(trim(esn), '') <> '' THEN trim(esn) END,
                  CASE WHEN COALESCE(trim(imei), '') <> '' THEN trim(imei) END) AS s,
         CASE WHEN COALESCE(trim(imei2), '') <> '' THEN trim(imei2) END AS i2
    FROM order_devices WHERE unit_id IS NULL),
st AS (
  SELECT COALESCE(CASE WHEN COALESCE(trim(esn), '') <> '' THEN trim(esn) END,
                  CASE WHEN COALESCE(trim(meid), '') <> '' THEN trim(meid) END) AS s,
         CASE WHEN COALESCE(trim(imei2), '') <> '' THEN trim(imei2) END AS i2 FROM store_units)
SELECT order_device_id,
       CASE WHEN EXISTS (SELECT 1 FROM st WHERE st.s = req.s) THEN 'serial' ELSE 'imei2' END AS matched_on
  FROM req
 WHERE EXISTS (SELECT 1 FROM st WHERE st.s = req.s) OR EXISTS (SELECT 1 FROM st WHERE st.i2 = req.i2)"""


def store_serial_mismatches(order_devices: DataFrame, store_units: DataFrame) -> DataFrame:
    """Picked order units whose serial, or both-present IMEI2, differs from the picked store unit's."""
    od = order_devices.filter(F.col("unit_id").isNotNull()).select(
        "order_device_id",
        "unit_id",
        F.coalesce(_order_serial(), F.lit("")).alias("_o_serial"),
        F.coalesce(_nonblank("imei2"), F.lit("")).alias("_o_imei2"),
    )
    su = store_units.select(
        "unit_id",
        F.coalesce(_store_serial(), F.lit("")).alias("_s_serial"),
        F.coalesce(_nonblank("imei2"), F.lit("")).alias("_s_imei2"),
    )
    j = od.join(su, "unit_id")
    serial_bad = F.col("_o_serial") != F.col("_s_serial")
    imei2_bad = (F.col("_o_imei2") != "") & (F.col("_s_imei2") != "") & (F.col("_o_imei2") != F.col("_s_imei2"))
    return j.filter(serial_bad | imei2_bad).select(
        "order_device_id",
        "unit_id",
        F.when(serial_bad, F.lit("serial")).otherwise(F.lit("imei2")).alias("mismatch"),
    )


STORE_SERIAL_MISMATCHES_SQL = """
WITH j AS (
  SELECT d.order_device_id, d.unit_id,
         COALESCE(CASE WHEN COALESCE(trim(d.esn), '') <> '' THEN trim(d.esn) END,
                  CASE WHEN COALESCE(trim(d.imei), '') <> '' THEN trim(d.imei) END, '') AS os,
         COALESCE(CASE WHEN COALESCE(trim(s.esn), '') <> '' THEN trim(s.esn) END,
                  CASE WHEN COALESCE(trim(s.meid), '') <> '' THEN trim(s.meid) END, '') AS ss,
         COALESCE(trim(d.imei2), '') AS oi, COALESCE(trim(s.imei2), '') AS si
    FROM order_devices d JOIN store_units s ON s.unit_id = d.unit_id)
SELECT order_device_id, unit_id, CASE WHEN os <> ss THEN 'serial' ELSE 'imei2' END AS mismatch
  FROM j WHERE os <> ss OR (oi <> '' AND si <> '' AND oi <> si)"""


def validation_context(orders: DataFrame, order_items: DataFrame, order_devices: DataFrame) -> DataFrame:
    """Per order unit: the request's customer, order type, forced subtype and identifier lists.

    Record-only and number-change orders force subtype 1.  Identifier lists
    hold the unit's non-blank serials; the phone-number list holds the
    item's line numbers, a comma-separated entry giving one number per
    non-blank token.
    """
    items = order_items.select("item_id", "subtype_id", split_values("line_number").alias("_mdns"))
    o = orders.select("order_id", "customer_id", "type_id", "carrier_id", "cca_id")
    ctx = order_devices.join(items, "item_id", "left").join(o, "order_id", "left")
    forced = F.when(F.col("type_id").isin(config.TYPE_RECORD_ONLY, config.TYPE_NUMBER_CHANGE), F.lit(config.SUBTYPE_NEW)).otherwise(
        F.col("subtype_id")
    )
    return ctx.select(
        "order_device_id",
        "item_id",
        "order_id",
        "customer_id",
        "carrier_id",
        "cca_id",
        "type_id",
        forced.alias("subtype_id"),
        F.array_compact(F.array(_nonblank("esn"))).alias("esns"),
        F.array_compact(F.array(_nonblank("imei"))).alias("meids"),
        F.array_compact(F.array(_nonblank("iccid"))).alias("iccids"),
        F.coalesce("_mdns", F.array().cast("array<string>")).alias("mdns"),
        "unit_id",
        "device_id",
    )


def _nonblank_sql(col: str) -> str:
    return f"CASE WHEN COALESCE(trim({col}), '') <> '' THEN trim({col}) END"


VALIDATION_CONTEXT_SQL = f"""
SELECT d.order_device_id, d.item_id, d.order_id, o.customer_id, o.carrier_id, o.cca_id, o.type_id,
       CASE WHEN o.type_id IN (5, 12) THEN 1 ELSE i.subtype_id END AS subtype_id,
       list_filter([{_nonblank_sql('d.esn')}], lambda x: x IS NOT NULL) AS esns,
       list_filter([{_nonblank_sql('d.imei')}], lambda x: x IS NOT NULL) AS meids,
       list_filter([{_nonblank_sql('d.iccid')}], lambda x: x IS NOT NULL) AS iccids,
       COALESCE(list_filter(list_transform(string_split(i.line_number, ','), lambda x: trim(x)), lambda x: x <> ''),
                []) AS mdns,
       d.unit_id, d.device_id
  FROM order_devices d
  LEFT JOIN order_items i ON i.item_id = d.item_id
  LEFT JOIN mobility_orders o ON o.order_id = d.order_id"""


def identifier_requests(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows of the request table as the checks below read them.

    Serials are trimmed, NULL when blank; ``mdns`` and ``iccids`` list the phone numbers and SIMs of a request.
    Record-only and number-change requests count as new lines.  ``line_id`` is the request's own live line, if any.
    """
    multi = devices.select("device_id", "is_multi_sim")
    forced = F.when(F.col("type_id").isin(config.TYPE_RECORD_ONLY, config.TYPE_NUMBER_CHANGE), F.lit(config.SUBTYPE_NEW))
    none = F.array().cast("array<string>")
    return requests.join(multi, "device_id", "left").select(
        "request_id", "item_id", "customer_id", "carrier_id", "cca_id", F.trim("channel").alias("channel"), "type_id",
        F.coalesce(forced, "subtype_id").alias("subtype_id"), "line_id", "unit_id", F.coalesce("is_multi_sim", F.lit(False)).alias("is_multi_sim"),
        F.coalesce(split_values("line_number"), none).alias("mdns"), F.coalesce(split_values("iccid"), none).alias("iccids"),
        *[_nonblank(c).alias(c) for c in ("esn", "meid", "imei2")],
    )


def _error(value: Column, kind: str, message: str | Column) -> list[Column]:
    return [
        value.cast("string").alias("value"),
        F.lit(kind).alias("type"),
        (message if isinstance(message, Column) else F.lit(message)).alias("message"),
    ]


def line_in_inventory(requests: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Phone numbers that are already provider-managed live lines of the customer.

    Checked for add, record-only and number-change requests.  New-line
    subtypes always fail; a port fails on the same carrier, a transfer on the
    same carrier and account.  Record-only ignores its own service.  One row
    per (request, number), naming the lowest matching line.
    """
    req = requests.filter(
        F.col("type_id").isin(config.TYPE_ADD, config.TYPE_RECORD_ONLY, config.TYPE_NUMBER_CHANGE)
    ).select("request_id", "customer_id", "carrier_id", "cca_id", "type_id", "subtype_id", F.col("line_id").alias("_own"),
             F.explode("mdns").alias("mdn"))
    live = live_lines.filter(
        F.col("is_active") & F.col("is_managed") & ~F.col("status_id").isin(config.LINE_DISCONNECTED, config.LINE_SUSPENDED)
    ).select("line_id", "customer_id", F.trim("line_number").alias("mdn"), F.col("carrier_id").alias("_l_carrier"),
             F.col("cca_id").alias("_l_cca"))
    sub = F.col("subtype_id")
    fails = (
        sub.isin(config.SUBTYPE_NEW, config.SUBTYPE_NEW_ALT)
        | ((sub == config.SUBTYPE_PORT) & (F.col("_l_carrier") == F.col("carrier_id")))
        | ((sub == config.SUBTYPE_TRANSFER) & (F.col("_l_carrier") == F.col("carrier_id")) & (F.col("_l_cca") == F.col("cca_id")))
    )
    own = (F.col("type_id") == config.TYPE_RECORD_ONLY) & (F.col("line_id") == F.col("_own"))
    hits = req.join(live, ["customer_id", "mdn"]).filter(F.coalesce(fails & ~F.coalesce(own, F.lit(False)), F.lit(False)))
    return hits.groupBy("request_id", "mdn").agg(F.min("line_id").alias("line_id")).select(
        "request_id", *_error(F.col("mdn"), "MDN", "Line already exists in inventory"), "line_id"
    )


def sim_in_use(requests: DataFrame, live_lines: DataFrame) -> DataFrame:
    """SIM cards (ICCID) already active on a live line of the same customer.

    Add, spare, record-only, SIM and number-change requests ignore
    disconnected and pending lines; change and reconnect requests ignore
    disconnected lines and their own service.
    """
    req = requests.select("request_id", "customer_id", "type_id", F.col("line_id").alias("_own"), F.explode("iccids").alias("iccid"))
    held = live_lines.filter("is_active").select("line_id", "customer_id", "status_id", F.trim("iccid").alias("iccid"))
    status = F.col("status_id")
    own_change = F.col("type_id").isin(config.TYPE_CHANGE, config.TYPE_RECONNECT)
    counts = F.when(
        own_change,
        (status != config.LINE_DISCONNECTED) & ~F.coalesce(F.col("line_id") == F.col("_own"), F.lit(False)),
    ).otherwise(~status.isin(config.LINE_DISCONNECTED, config.LINE_SUSPENDED))
    hits = req.join(held, ["customer_id", "iccid"]).filter(F.coalesce(counts, F.lit(True)))
    return hits.groupBy("request_id", "iccid").agg(F.min("line_id").alias("line_id")).select(
        "request_id", *_error(F.col("iccid"), "ICCID", "SIM is already in use"), "line_id"
    )


def _limit(channel: Column) -> Column:
    wholesale = F.coalesce(F.lower(channel) == config.CHANNEL_WHOLESALE.lower(), F.lit(False))
    return F.when(wholesale, F.lit(config.MULTI_SIM_LIMIT_WHOLESALE)).otherwise(F.lit(config.MULTI_SIM_LIMIT_OTHER))


def _serving_lines(live_lines: DataFrame) -> DataFrame:
    """Lines in use, with the serials of their device trimmed and blank as ''."""
    return live_lines.filter(F.col("is_active") & (F.col("status_id") != config.LINE_DISCONNECTED)).select(
        "line_id", "customer_id", F.lower(F.trim("channel")).alias("_line_channel"),
        *[F.coalesce(F.trim(c), F.lit("")).alias(c) for c in ("esn", "meid", "imei2")],
    )


def _over_limit(requests: DataFrame, serving: DataFrame, requested: int) -> DataFrame:
    """Requests whose device (``_key``) serves lines on another channel, or more than the limit with those ``requested``.

    Lines are counted per customer, device and channel before they meet the requests, so that a device shared by many
    lines isn't paired with each of them.  A request's own line is taken off again.
    """
    keys = ["customer_id", "_key"]
    counts = serving.groupBy(*keys, "_line_channel").agg(F.count(F.lit(1)).alias("_n"))
    asked = requests.select("request_id", *keys, "channel", F.col("line_id"), F.coalesce("esn", "meid", "imei2").alias("_serial"))
    own = asked.select("request_id", *keys, "line_id").join(serving, [*keys, "line_id"]).select(
        "request_id", "_line_channel", F.lit(1).alias("_own")
    )
    found = asked.join(counts, keys).join(own, ["request_id", "_line_channel"], "left")
    found = found.withColumn("_n", F.col("_n") - F.coalesce("_own", F.lit(0))).filter("_n > 0")
    elsewhere = F.coalesce(F.col("_line_channel") != F.lower("channel"), F.lit(True))
    device = found.groupBy("request_id", "channel", "_serial").agg(F.sum("_n").alias("_lines"), F.bool_or(elsewhere).alias("_elsewhere"))
    over = F.col("_lines") + requested > _limit(F.col("channel"))
    message = F.when(F.col("_elsewhere"), F.lit("Device is used on another channel")).otherwise(F.lit("Device is over its line limit"))
    return device.filter(F.col("_elsewhere") | over).select(
        "request_id", *_error(F.col("_serial"), "Device", message), F.col("_lines").cast("bigint").alias("lines_found")
    )


def multi_sim_order_check(requests: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Multi-SIM devices on an order that already serve the customer's lines on another channel or at the limit.

    Lines are found by ESN when the request has one, else by MEID against either serial of the line's device; a line
    that both find counts once.  The limit is 4 lines for wholesale accounts and 8 for others, with the one ordered.
    """
    by = F.when(F.col("esn").isNotNull(), F.lit("esn")).otherwise(F.lit("meid"))
    req = requests.filter(F.col("is_multi_sim") & F.col("item_id").isNotNull()).withColumn("_key", F.struct(by.alias("by"), F.coalesce("esn", "meid").alias("serial")))
    keys = F.array(*[F.struct(F.lit(kind).alias("by"), F.col(c).alias("serial")) for kind, c in (("esn", "esn"), ("meid", "meid"), ("meid", "imei2"))])
    keys = F.array_distinct(F.filter(keys, lambda key: key["serial"] != ""))
    return _over_limit(req, _serving_lines(live_lines).withColumn("_key", F.explode(keys)), requested=1)


def multi_sim_record_check(requests: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Record-only requests (no item) whose multi-SIM device already serves too many lines or another channel.

    Lines match when ESN, MEID and IMEI2 are all equal, NULL counting as blank; a request with all three blank
    matches nothing.  It fails when existing lines and the one recorded exceed the limit; a device that serves no line
    passes.
    """
    key = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in ("esn", "meid", "imei2")])
    req = requests.filter(F.col("is_multi_sim") & F.col("item_id").isNull() & F.coalesce("esn", "meid", "imei2").isNotNull())
    return _over_limit(req.withColumn("_key", key), _serving_lines(live_lines).withColumn("_key", key), requested=1)


CHECK_COLUMNS = ("request_id", "check", "value", "type", "message")


def validate_identifiers(
    requests: DataFrame, orders: DataFrame, order_items: DataFrame, store_units: DataFrame, live_lines: DataFrame
) -> DataFrame:
    """Every identifier error of every request, one row per error (no row: the request is valid).

    A phone number on another open order suppresses the inventory and SIM
    checks of that request, as those would only repeat the same conflict.
    Requests for spare units and SIMs carry no number of their own.
    """
    numbers = requests.filter(~F.col("type_id").isin(config.TYPE_SPARE, config.TYPE_SIM)).select(
        "request_id", "item_id", "customer_id", F.explode("mdns").alias("line_number")
    )
    open_order = line_in_open_order(orders, order_items, numbers)
    other = requests.join(open_order.select("request_id"), "request_id", "left_anti")
    # The store checks read requests as units to order.
    units = requests.select(F.col("request_id").alias("order_device_id"), "unit_id", "esn", F.col("meid").alias("imei"), "imei2")
    conflicts = store_serial_conflicts(units, store_units).withColumnRenamed("order_device_id", "request_id")
    mismatches = store_serial_mismatches(units, store_units).withColumnRenamed("order_device_id", "request_id")
    checks = {
        "line_in_open_order": open_order.select("request_id", *_error(F.col("line_number"), "MDN", F.col("message"))),
        "line_in_inventory": line_in_inventory(other, live_lines),
        "sim_in_use": sim_in_use(other, live_lines),
        "multi_sim_order_check": multi_sim_order_check(requests, live_lines),
        "multi_sim_record_check": multi_sim_record_check(requests, live_lines),
        "store_serial_conflicts": conflicts.select("request_id", *_error(F.col("matched_on"), "Serial", "Serial is already held in the store")),
        "store_serial_mismatches": mismatches.select("request_id", *_error(F.col("mismatch"), "Serial", "Serial differs from the picked store unit")),
    }
    errors = [found.withColumn("check", F.lit(check)).select(*CHECK_COLUMNS) for check, found in checks.items()]
    return reduce(DataFrame.unionByName, errors)
