"""Order edits against a plain version that applies them one by one, and payloads read back as they were written."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from html import unescape

import pytest
from pyspark.sql import functions as F
from table_helpers import frame

from fleetstock.functions import number_rows
from fleetstock.operators import edits as ops
from fleetstock.operators import lookups
from fleetstock.plans import edits as plans
from fleetstock.sources import Tables

AS_OF = dt.datetime(2025, 1, 1)
BILLED = 2


def rows_of(payload: str | None, whole: bool = True) -> list[dict] | None:
    """A payload's rows as dictionaries, None where it is blank; raises ValueError where it is cut off."""
    if not (payload or "").strip():
        return None
    if not payload.endswith("</ROOT>"):
        raise ValueError(ops.UNREADABLE)
    return [{k: unescape(v) for k, v in re.findall(r'(\w+)="([^"]*)"', row)} for row in payload.split("<row")[1:]]


def plain_edits(t: Tables, hold: bool) -> dict:
    """All edits applied in order of submission to dictionaries of the tables."""
    items = {r["item_id"]: r.asDict() for r in t.order_items.collect()}
    channel = {r["cca_id"]: r["channel"] for r in t.carrier_accounts.collect()}
    wholesale = {r["order_id"]: (channel.get(r["cca_id"]) or "").strip().lower() == "wholesale aggregator" for r in t.mobility_orders.collect()}
    owner, units = {}, defaultdict(dict)
    for r in t.order_devices.collect():
        owner[r["order_device_id"]] = r["item_id"]
        units[r["item_id"]][r["order_device_id"]] = r.asDict()
    charges = defaultdict(list)
    for r in t.order_charges.collect():
        charges[r["item_id"]].append(r.asDict())
    rejected, moves, touched = {}, [], set()
    for e in t.order_edits.orderBy("submitted_at", "edit_id").collect():
        try:
            listed = rows_of(e["devices_xml"])
            if listed and not all(r["order_device_id"].isdigit() for r in listed):
                raise ValueError(ops.NO_NUMBER)
            if e["item_id"] not in items:
                raise ValueError(ops.NO_ITEM)
            if any(int(r["order_device_id"]) and owner.get(int(r["order_device_id"])) != e["item_id"] for r in listed or []):
                raise ValueError(ops.FOREIGN)
        except ValueError as error:
            rejected[e["edit_id"]] = str(error)
            continue
        item, own = items[e["item_id"]], units[e["item_id"]]
        touched.add(e["item_id"])
        if listed is not None:
            named = {int(r["order_device_id"]): r for r in listed}
            own = {i: u | {"imei": named[i].get("imei", u["imei"])} for i, u in own.items() if i in named and not isinstance(i, str)}
            own |= {f"new {n}": {"imei": r.get("imei"), "device_id": item["device_id"]} for n, r in enumerate(listed) if r["order_device_id"] == "0"}
        on_plan = bool(e["is_installment"])
        terms = {"cost": e["cost"], "margin": e["margin"], "price": e["price"], "is_installment": on_plan, "plan_months": e["plan_months"] if on_plan else None}
        units[e["item_id"]] = {i: u | terms for i, u in own.items()}
        # Status before charges here; the order doesn't matter, as shipping flags the edit's own charges alone.
        before, after = item["status_id"], e["status_id"]
        is_wholesale = wholesale.get(item["order_id"], False)
        if hold and is_wholesale and after == 7001:
            after = 7051
        substatus = e["substatus_id"] or (2 if after >= 7000 else None)
        item |= {"status_id": after, "substatus_id": substatus, "tracking_number": e["tracking_number"] or item["tracking_number"]}
        if after >= 7000:
            item["closed_at"] = AS_OF
        if after != before:
            moves.append((e["edit_id"], before, after))
        flag = int(is_wholesale and after == 5051 != before)
        mine = charges[e["item_id"]]
        paid = any(c["is_active"] and c["category_id"] == 5 and c["has_charged"] == BILLED for c in mine)
        for c in mine:
            c["is_active"] = c["is_active"] and (c["has_charged"] or 0) >= BILLED
        new = []
        if not paid and on_plan:
            if (e["down_payment"] or 0) > 0:
                new.append(("DWNPAY", "One Time", 1, e["down_payment"], e["down_payment"], 1))
            new.append(("MINSTPLAN", "Monthly", e["quantity"], e["monthly_cost"], e["monthly_price"], e["plan_months"]))
        elif not paid:
            new.append((e["usoc"], "One Time", e["quantity"], e["cost"], e["price"], 1))
        for r in (rows_of(e["charges_xml"]) or []) if (e["charges_xml"] or "").endswith(">") else []:
            if int(r.get("has_charged", 0)) < BILLED:
                new.append((r["usoc"], r["charge_type"], int(r["quantity"]), Decimal(r["cost"]), Decimal(r["price"]), 1))
        names = "usoc charge_type quantity cost price times_to_bill".split()
        mine += [dict(zip(names, c), charge_id=None, has_charged=flag, is_active=True, category_id=5) for c in new]
    return {"items": items, "units": units, "charges": charges, "rejected": rejected, "moves": moves, "touched": touched}


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(request, spark):
    return Tables(spark, request.getfixturevalue(request.param))


def test_edits_equal_one_by_one_application(tables):
    want = plain_edits(tables, hold=True)
    touched = want["touched"]
    batch = plans.read_edits(tables)
    assert {r["edit_id"]: r["reason"] for r in batch["rejects"].collect()} == want["rejected"]
    assert len(touched) > 100 and len(want["moves"]) > 50

    units = ops.reprice_order_devices(plans.synced_units(tables, batch), batch["accepted"]).collect()
    fields = "imei device_id cost margin price is_installment plan_months".split()
    known = {r["order_device_id"] for r in tables.order_devices.select("order_device_id").collect()}

    def shown(i, item, values):
        return repr((i if i in known else "new", item, *[values[f] for f in fields]))

    assert len({r["order_device_id"] for r in units}) == len(units)
    assert sorted(shown(r["order_device_id"], r["item_id"], r) for r in units) == sorted(
        shown(i, item, u) for item, own in want["units"].items() for i, u in own.items()
    )

    steps = plans.status_steps(tables, batch, hold=True)
    moves = steps.filter("status_id != previous_status_id").orderBy("submitted_at", "edit_id")
    assert [tuple(r) for r in moves.select("edit_id", "previous_status_id", "status_id").collect()] == want["moves"]
    items = ops.apply_item_status(tables.order_items, steps, AS_OF).collect()
    assert len(items) == len(touched)
    for r in items:
        assert {k: r[k] for k in want["items"][r["item_id"]]} == want["items"][r["item_id"]]

    charges = plans.rebuilt_charges(tables, batch, steps).filter(F.col("item_id").isin(*touched)).collect()
    fields = "usoc charge_type quantity cost price times_to_bill has_charged is_active category_id".split()
    old = {r["charge_id"] for r in tables.order_charges.select("charge_id").collect()}
    assert len({r["charge_id"] for r in charges}) == len(charges)
    got = sorted(repr((r["charge_id"] if r["charge_id"] in old else None, r["item_id"], *[r[f] for f in fields])) for r in charges)
    assert got == sorted(repr((c["charge_id"], item, *[c[f] for f in fields])) for item in touched for c in want["charges"][item])


def test_a_later_edit_builds_on_the_one_before(spark):
    # Made-up forms: the second drops a unit and adds one, the third leaves units alone and ships the item.
    items = frame(spark, "order_items", [dict(item_id=1, order_id=9, device_id=5, status_id=1001, is_active=True)])
    units = frame(spark, "order_devices", [dict(order_device_id=i, order_id=9, item_id=1, device_id=5, imei=f"I{i}", iccid="C") for i in (1, 2, 3)])
    form = dict(item_id=1, status_id=1001, quantity=2, cost=Decimal("5.00"), price=Decimal("6.00"), usoc="MNEQUIP")
    forms = [
        dict(edit_id=7, devices_xml='<ROOT><row order_device_id="1" imei="A<1&2"/><row order_device_id="2"/></ROOT>', **form),
        dict(edit_id=8, devices_xml='<ROOT><row order_device_id="1"/><row order_device_id="3"/><row order_device_id="0" imei="N"/></ROOT>', **form),
        dict(edit_id=6, devices_xml=" ", **form | {"status_id": 5051, "tracking_number": "T", "price": None}),
    ]
    forms = [row | {"submitted_at": dt.datetime(2024, 1, day)} for day, row in enumerate(forms, 1)]
    t = Tables(spark, None, {"order_items": items, "order_devices": units, "order_edits": frame(spark, "order_edits", forms)})
    batch = plans.read_edits(t)
    assert batch["rejects"].count() == 0
    found = ops.reprice_order_devices(plans.synced_units(t, batch), batch["accepted"]).orderBy("order_device_id").collect()
    assert [(r["order_device_id"], r["imei"], r["iccid"], r["device_id"], r["price"], r["change"]) for r in found] == [
        (1, "A<1&2", "C", 5, None, "updated"), (4, "N", None, 5, None, "inserted")
    ]


def test_job_applies_each_edit_once(spark, sf0001, tmp_path):
    first = plans.run_order_edit_job(spark, sf0001, str(tmp_path / "state"))
    edits = Tables(spark, sf0001).order_edits
    assert first.count() == edits.count() > 0
    assert first.filter("outcome = 'rejected' and reason is null or outcome = 'committed' and status_after is null").count() == 0
    assert plans.run_order_edit_job(spark, sf0001, str(tmp_path / "state")).count() == 0


def test_row_numbers_follow_the_order_at_any_size(spark):
    rows = spark.range(200_000).select((F.col("id") % 7).alias("a"), F.xxhash64("id").alias("b"))
    numbered = number_rows(rows, "n", 100, ["a", "b"])
    plain = rows.toPandas().sort_values(["a", "b"])
    found = numbered.toPandas().sort_values("n")
    assert found["n"].tolist() == list(range(101, 200_101)) and found[["a", "b"]].to_numpy().tolist() == plain.to_numpy().tolist()
    assert number_rows(rows.limit(0), "n", 0, ["a"]).count() == 0


def test_exported_payloads_read_back_as_edit_rows(spark, odd_dir):
    t = Tables(spark, odd_dir)
    exported = lookups.export_device_payloads(t.offers, t.devices)
    as_edits = exported.select(
        F.col("offer_id").alias("edit_id"), F.lit(AS_OF).cast("timestamp_ntz").alias("submitted_at"), F.col("offer_id").alias("item_id"),
        F.col("device_xml").alias("devices_xml"),
    )
    columns = ["offer_id", "device_id", "vendor_id", "condition_id", "order_device_id", "row_no"]
    back = ops.shred_device_payloads(ops.read_device_payloads(as_edits)).select(columns)
    want = t.offers.withColumns({"order_device_id": F.lit(0).cast("bigint"), "row_no": F.lit(1)}).select(columns)
    assert back.count() == t.offers.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_unit_payloads_round_trip(spark, odd_dir):
    # Each item's units written as a device payload read back as the same units.
    units = Tables(spark, odd_dir).order_devices
    names = ["order_device_id", *ops.UNIT_FIELDS]
    xml = F.to_xml(F.struct(*[F.col(c).alias(f"_{c}") for c in names]), {"rowTag": "row"})
    rows = F.transform(F.sort_array(F.collect_list(F.struct("order_device_id", xml.alias("x")))), lambda r: r["x"])
    payloads = units.groupBy("item_id").agg(F.concat(F.lit("<ROOT>"), F.array_join(rows, ""), F.lit("</ROOT>")).alias("devices_xml"))
    parsed = ops.read_device_payloads(payloads.withColumns({"edit_id": F.col("item_id"), "submitted_at": F.lit(AS_OF)}))
    assert parsed.filter("payload_state <> 'rows'").count() == 0
    back = ops.shred_device_payloads(parsed).select(names)
    assert back.exceptAll(units.select(names)).count() == 0 and units.select(names).exceptAll(back).count() == 0
