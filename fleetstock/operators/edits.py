"""Order edits: apply saved forms of spare items to units, charges and item status.

An edit is the form of one order item as a user saved it: price, installment terms, status and shipping fields, and
two XML lists, the units that the item should have and its extra charges
(``<ROOT><row order_device_id="..." imei="..."/></ROOT>``).

* ``read_device_payloads`` reads the unit lists.  A blank list leaves the item's units as they are, an empty
  ``<ROOT></ROOT>`` removes them all, and a list that can't be read rejects the edit with a reason.
* ``sync_order_devices`` updates, deletes and inserts units so that they match the list, and ``reprice_order_devices``
  copies the price and terms to every unit of the item.
* ``rebuild_item_charges`` ends the item's unbilled charges and adds those of the edit.
* ``status_steps`` and ``apply_item_status`` set status and shipping fields, with the billing-hold and closing rules.

A batch may edit an item several times.  The edits then take effect in order of submission, each on what the one before
it left: a unit that any of them drops is gone, a field that the last leaves out keeps the value of the one before, and
only the last one's charges stay active.  All of this is stated over the set of an item's edits, so that no task needs
to walk through them one by one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import max_or_zero, norm, number_rows

# Attributes of one ``<row>`` of a unit list, all but the id and provider named as the unit's columns.  The id is read as
# text, so that one that isn't a number can be told from none.
DEVICE_ATTRIBUTES = {
    "order_device_id": "STRING",
    "unit_id": "BIGINT",
    "device_id": "BIGINT",
    "offer_id": "BIGINT",
    "vendor_id": "BIGINT",
    "condition_id": "BIGINT",
    "imei": "STRING",
    "imei2": "STRING",
    "esn": "STRING",
    "iccid": "STRING",
    "provider": "STRING",
}
UNIT_FIELDS = tuple(name for name in DEVICE_ATTRIBUTES if name not in ("order_device_id", "provider"))
# Attributes of one ``<row>`` of a charge list.
CHARGE_ATTRIBUTES = {
    "usoc": "STRING",
    "charge_type": "STRING",
    "quantity": "INT",
    "cost": "DECIMAL(18,2)",
    "price": "DECIMAL(18,2)",
    "has_charged": "INT",
}

# A bare ampersand: one not starting a character or entity reference.
BARE_AMPERSAND = r"&(?!(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"

UNREADABLE = "unreadable device payload"
NO_NUMBER = "device row whose id is no number"
FOREIGN = "device row names a unit not on the item"
NO_ITEM = "edit names no item"


def _xml_schema(attributes: dict[str, str]) -> str:
    fields = ", ".join(f"_{name}: {kind}" for name, kind in attributes.items())
    return f"row ARRAY<STRUCT<{fields}>>, _corrupt_record STRING"


def repair_payload(payload: Column) -> Column:
    """Escape what attribute values hold as typed: bare ampersands, and ``<`` between quotes.

    Parted at its quotes, a payload has its markup in the first, third and every other part, and values in between.
    """
    values = F.transform(
        F.split(F.regexp_replace(payload, BARE_AMPERSAND, "&amp;"), '"'),
        lambda part, place: F.when(place % 2 == 1, F.replace(part, F.lit("<"), F.lit("&lt;"))).otherwise(part),
    )
    return F.array_join(values, '"')


def _parse(payload: Column, attributes: dict[str, str]) -> Column:
    return F.from_xml(
        repair_payload(payload),
        _xml_schema(attributes),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )


def read_device_payloads(edits: DataFrame) -> DataFrame:
    """Each edit with ``payload_state``, its unit rows (``device_rows``) and ``reject_reason``.

    States: ``unchanged`` (blank payload), ``empty`` (no rows: remove all), ``rows`` and ``rejected``.
    """
    parsed = edits.withColumn("_x", _parse(F.col("devices_xml"), DEVICE_ATTRIBUTES))
    blank = F.coalesce(F.trim("devices_xml") == "", F.lit(True))
    rows = F.coalesce(F.col("_x.row"), F.array())
    no_number = F.exists(rows, lambda r: r["_order_device_id"].try_cast("bigint").isNull())
    reason = (
        F.when(F.col("item_id").isNull(), F.lit(NO_ITEM))
        .when(blank, F.lit(None))
        .when(F.col("_x._corrupt_record").isNotNull(), F.lit(UNREADABLE))
        .when(no_number, F.lit(NO_NUMBER))
    )
    state = (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when(blank, F.lit("unchanged"))
        .when(F.size(rows) == 0, F.lit("empty"))
        .otherwise(F.lit("rows"))
    )
    return parsed.withColumns({"payload_state": state, "reject_reason": reason, "device_rows": rows}).drop("_x")


def shred_device_payloads(parsed: DataFrame) -> DataFrame:
    """One row per unit row of a readable payload, numbered by position (``row_no`` from 1)."""
    rows = parsed.filter(F.col("payload_state") == "rows").select(
        "edit_id", "submitted_at", "item_id", F.posexplode("device_rows").alias("_pos", "_r")
    )
    return rows.select(
        "edit_id",
        "submitted_at",
        "item_id",
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        F.col("_r._order_device_id").try_cast("bigint").alias("order_device_id"),
        *[F.col(f"_r._{name}").alias(name) for name in DEVICE_ATTRIBUTES if name != "order_device_id"],
    )


def edit_rejects(parsed: DataFrame, payload_rows: DataFrame, order_devices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Rejected edits with their ``reason``: unreadable ones, and those that name an item or unit that isn't there."""
    on_item = order_devices.select("order_device_id", F.col("item_id").alias("_owner"))
    foreign = (
        payload_rows.filter(F.col("order_device_id") != 0)
        .join(on_item, "order_device_id", "left")
        .filter(F.col("_owner").isNull() | (F.col("_owner") != F.col("item_id")))
        .select("edit_id")
        .distinct()
        .withColumn("_foreign", F.lit(FOREIGN))
    )
    items = order_items.select("item_id", F.lit(True).alias("_known"))
    missing = F.when(F.col("_known").isNull(), F.lit(NO_ITEM))
    return (
        parsed.select("edit_id", "item_id", "reject_reason")
        .join(items, "item_id", "left")
        .join(foreign, "edit_id", "left")
        .select("edit_id", "item_id", F.coalesce("reject_reason", missing, "_foreign").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def accepted_edits(parsed: DataFrame, rejects: DataFrame) -> DataFrame:
    """Edits that take effect; ``is_last`` marks each item's last one, ``sets_units`` its last that lists units."""
    newest_first = Window.partitionBy("item_id").orderBy(F.desc("submitted_at"), F.desc("edit_id"))
    lists_units = F.col("payload_state").isin("rows", "empty")
    lists_since = F.sum(lists_units.cast("int")).over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return parsed.join(rejects.select("edit_id"), "edit_id", "left_anti").withColumns(
        {"is_last": F.row_number().over(newest_first) == 1, "sets_units": lists_units & (lists_since == 1)}
    )


def sync_order_devices(order_devices: DataFrame, accepted: DataFrame, payload_rows: DataFrame, order_items: DataFrame) -> DataFrame:
    """Next state of ``order_devices``, with ``change`` (kept, updated, inserted): edited items have the units listed.

    A unit stays if every list of its item names it, and takes each attribute from the last row that has it; the
    item's other units are removed.  Rows with id 0 of the last list become new units of the item's device.  A list
    that names a unit twice counts once, by its later row.  Items without a list keep their units.
    """
    lists = accepted.filter(F.col("payload_state").isin("rows", "empty"))
    listed = lists.groupBy("item_id").agg(F.count(F.lit(1)).alias("_lists"))
    rows = payload_rows.join(lists.select("edit_id", "sets_units"), "edit_id")
    order = F.struct("submitted_at", "edit_id", "row_no")
    named = (
        rows.filter(F.col("order_device_id") != 0)
        .groupBy("item_id", "order_device_id")
        .agg(
            F.count_distinct("edit_id").alias("_named"),
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_new_{c}") for c in UNIT_FIELDS],
        )
    )
    units = order_devices.join(listed, "item_id", "left").join(named, ["item_id", "order_device_id"], "left")
    stays = F.col("_lists").isNull() | (F.col("_lists") == F.col("_named"))
    current = units.filter(F.coalesce(stays, F.lit(False))).select(
        *[F.coalesce(f"_new_{c}", c).alias(c) if c in UNIT_FIELDS else F.col(c) for c in order_devices.columns],
        F.when(F.col("_lists").isNull(), F.lit("kept")).otherwise(F.lit("updated")).alias("change"),
    )
    new = rows.filter((F.col("order_device_id") == 0) & F.col("sets_units")).drop("order_device_id")
    new = new.join(order_items.select("item_id", "order_id", F.col("device_id").alias("_device")), "item_id")
    new = number_rows(new, "order_device_id", max_or_zero(order_devices, "order_device_id"), ["edit_id", "row_no"])
    fields = {"order_device_id", "order_id", "item_id", *UNIT_FIELDS}
    inserted = new.withColumn("device_id", F.coalesce("device_id", "_device")).select(
        *[F.col(f.name) if f.name in fields else F.lit(None).cast(f.dataType).alias(f.name) for f in order_devices.schema.fields],
        F.lit("inserted").alias("change"),
    )
    return current.unionByName(inserted)


def reprice_order_devices(order_devices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Copy cost, margin, price and terms of each item's last edit to all its units; NULLs overwrite too.

    A unit that isn't on installments has no plan months, whatever the form says.
    """
    terms = accepted.filter("is_last").select(
        "item_id", F.lit(True).alias("_edited"), *[F.col(c).alias(f"_{c}") for c in ("cost", "margin", "price", "plan_months")],
        F.coalesce("is_installment", F.lit(False)).alias("_is_installment"),
    )
    new = {c: F.col(f"_{c}") for c in ("cost", "margin", "price", "is_installment")}
    new["plan_months"] = F.when(F.col("_is_installment"), F.col("_plan_months"))
    columns = [F.when(F.col("_edited"), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in order_devices.columns]
    return order_devices.join(terms, "item_id", "left").select(*columns)


def shred_charge_payloads(accepted: DataFrame) -> DataFrame:
    """Unbilled charges listed in each edit's charge payload, billed once.

    Rows already billed (``has_charged`` 2 or more) are skipped; unreadable charge XML adds nothing.
    """
    parsed = accepted.select("edit_id", "item_id", _parse(F.col("charges_xml"), CHARGE_ATTRIBUTES).alias("_x"))
    rows = parsed.filter(F.col("_x._corrupt_record").isNull()).select(
        "edit_id", "item_id", F.posexplode("_x.row").alias("_pos", "_r")
    )
    return rows.filter(F.coalesce(F.col("_r._has_charged"), F.lit(0)) < config.HAS_CHARGED_BILLED).select(
        "edit_id",
        "item_id",
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        F.col("_r._usoc").alias("usoc"),
        F.col("_r._charge_type").alias("charge_type"),
        F.coalesce(F.col("_r._quantity"), F.lit(1)).alias("quantity"),
        F.col("_r._cost").alias("cost"),
        F.col("_r._price").alias("price"),
        F.lit(1).alias("times_to_bill"),
    )


def equipment_charges(accepted: DataFrame, order_charges: DataFrame, order_items: DataFrame, devices: DataFrame) -> DataFrame:
    """Equipment charges that each edit adds: a down payment, if any, and a monthly plan, or one equipment charge.

    Nothing is added once an active device charge of the item is billed.
    """
    billed = order_charges.filter(
        F.col("is_active") & (F.col("category_id") == config.CATEGORY_DEVICE) & (F.col("has_charged") == config.HAS_CHARGED_BILLED)
    ).select("item_id")
    models = order_items.select("item_id", "device_id").join(devices.select("device_id", "model_name"), "device_id", "left").drop("device_id")
    none = F.lit(None).cast("decimal(18,2)")

    def charge(row_no: int, usoc: Column, charge_type: str, name: Column, quantity: Column, money: tuple, times: Column) -> Column:
        values = {
            "row_no": F.lit(row_no), "usoc": usoc, "charge_type": F.lit(charge_type), "description": name, "quantity": quantity.cast("int"),
            "cost": money[0], "margin": money[1], "price": money[2], "times_to_bill": times.cast("int"),
        }
        return F.struct(*[value.alias(key) for key, value in values.items()])

    model, months, down, quantity, once = F.col("model_name"), F.col("plan_months"), F.col("down_payment"), F.col("quantity"), F.lit(1)
    plan_name = F.concat(model, F.lit(" Installment Plan ("), months.cast("string"), F.lit(" Months)"))
    options = F.when(
        F.coalesce("is_installment", F.lit(False)),
        F.array(
            F.when(down > 0, charge(-2, F.lit(config.USOC_DOWN_PAYMENT), config.CHARGE_ONE_TIME, F.concat(model, F.lit(" Down Payment")), once, (down, none, down), once)),
            charge(-1, F.lit(config.USOC_INSTALLMENT), config.CHARGE_MONTHLY, plan_name, quantity, (F.col("monthly_cost"), none, F.col("monthly_price")), months),
        ),
    ).otherwise(F.array(charge(0, F.col("usoc"), config.CHARGE_ONE_TIME, model, quantity, (F.col("cost"), F.col("margin"), F.col("price")), once)))
    edits = accepted.join(billed, "item_id", "left_anti").join(models, "item_id")
    return edits.select("edit_id", "item_id", F.explode(F.filter(options, lambda c: c.isNotNull())).alias("_c")).select("edit_id", "item_id", "_c.*")


def rebuild_item_charges(order_charges: DataFrame, steps: DataFrame, equipment: DataFrame, listed: DataFrame) -> DataFrame:
    """Next state of ``order_charges``, with ``change`` (kept, deactivated, added).

    An edit ends its item's unbilled charges, also those of the edit before it, and adds its equipment charges and
    those listed in its payload.  They are flagged for billing (``has_charged`` 1) if the edit ships the item.
    """
    edited = steps.select("item_id").distinct().withColumn("_edited", F.lit(True))
    unbilled = F.coalesce(F.col("has_charged"), F.lit(0)) < config.HAS_CHARGED_BILLED
    ends = F.coalesce("_edited", F.lit(False)) & F.col("is_active") & unbilled
    current = order_charges.join(edited, "item_id", "left").select(
        *[F.when(ends, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active" else F.col(c) for c in order_charges.columns],
        F.when(ends, F.lit("deactivated")).otherwise(F.lit("kept")).alias("change"),
    )
    added = equipment.unionByName(listed, allowMissingColumns=True).join(steps.select("edit_id", "order_id", "is_last", "ships"), "edit_id")
    added = number_rows(added, "charge_id", max_or_zero(order_charges, "charge_id"), ["edit_id", "row_no"])
    added = added.withColumns(
        {
            "category_id": F.lit(config.CATEGORY_DEVICE),
            "has_charged": F.when(F.col("ships"), F.lit(1)).otherwise(F.lit(0)),
            "is_active": F.col("is_last"),
            "change": F.lit("added"),
        }
    )
    return current.unionByName(added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in current.schema.fields]))


def status_steps(accepted: DataFrame, order_items: DataFrame, orders: DataFrame, carrier_accounts: DataFrame, hold: bool = False) -> DataFrame:
    """What each edit does to its item's status: ``status_id`` after it, ``previous_status_id``, ``ships`` and ``closes``.

    On a wholesale account a completion becomes pending billing while a billing freeze is open (``hold``).  ``ships``
    marks a wholesale item's move to shipped.  A status from 7000 on closes the item; without a substatus of its own
    it then was closed by hand.  Substatus 0 means none.
    """
    wholesale = carrier_accounts.select("cca_id", (norm("channel") == config.CHANNEL_WHOLESALE.lower()).alias("_wholesale"))
    channel = orders.select("order_id", "cca_id").join(wholesale, "cca_id", "left").select("order_id", "_wholesale")
    items = order_items.select("item_id", "order_id", F.col("status_id").alias("_before"))
    wholesale = F.coalesce("_wholesale", F.lit(False))
    held = F.lit(hold) & wholesale & (F.col("status_id") == config.STATUS_COMPLETE)
    status = F.when(held, F.lit(config.STATUS_PENDING_BILLING)).otherwise(F.coalesce("status_id", "_before")).cast("int")
    in_order = Window.partitionBy("item_id").orderBy("submitted_at", "edit_id")
    closes = F.col("status_id") >= config.STATUS_CLOSING
    substatus = F.coalesce(F.nullif("substatus_id", F.lit(0)), F.when(closes, F.lit(config.SUBSTATUS_MANUAL)))
    steps = accepted.join(items, "item_id").join(channel, "order_id", "left").withColumn("status_id", status)
    steps = steps.withColumn("previous_status_id", F.coalesce(F.lag("status_id").over(in_order), F.col("_before")))
    shipped = (F.col("status_id") == config.STATUS_SHIPPED) & (F.col("previous_status_id") != config.STATUS_SHIPPED)
    return steps.select(
        "edit_id", "submitted_at", "item_id", "order_id", "status_id", "previous_status_id", substatus.cast("int").alias("substatus_id"),
        "tracking_number", "is_last", closes.alias("closes"), (closes & wholesale).alias("invoices"), (wholesale & shipped).alias("ships"),
    )


def apply_item_status(order_items: DataFrame, steps: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Next state of each edited item, with ``invoiced_at`` (wholesale items that close) and ``status_changed``.

    Status and substatus are those of the last edit; a tracking number stays until another is given.
    """
    order = F.struct("submitted_at", "edit_id")
    last = steps.groupBy("item_id").agg(
        *[F.max_by(F.struct(c), order)[c].alias(f"_{c}") for c in ("status_id", "substatus_id")],
        F.max_by("tracking_number", F.when(F.col("tracking_number").isNotNull(), order)).alias("_tracking"),
        F.bool_or("closes").alias("_closes"), F.bool_or("invoices").alias("_invoices"),
    )
    ts = F.lit(as_of).cast("timestamp_ntz")
    new = {
        "status_id": F.col("_status_id"), "substatus_id": F.col("_substatus_id"), "tracking_number": F.coalesce("_tracking", "tracking_number"),
        "closed_at": F.when(F.col("_closes"), ts).otherwise(F.col("closed_at")),
    }
    return order_items.join(last, "item_id").select(
        *[new.get(c, F.col(c)).alias(c) for c in order_items.columns],
        F.when(F.col("_invoices"), ts).alias("invoiced_at"), (F.col("_status_id") != F.col("status_id")).alias("status_changed"),
    )
