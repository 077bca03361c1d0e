"""Store intake, reconciliation, identifier checks, completion backfills and lookups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from table_helpers import assert_matches_sql, frame

from fleetstock.operators import completion, details, lookups, store, validation
from fleetstock.sources import Tables

T0 = dt.datetime(2024, 1, 1)


def test_intake_dates_money_and_warranty(spark):
    # Typed text as a store clerk would enter it; values are made up for the test.
    reqs = frame(spark, "intake_requests", [
        dict(request_id=1, submitted_at=T0, purchased_date=" 2024-02-10 ", warranty_date="", warranty_term=" 1 YEAR ",
             price="499.99", meid="  ", imei=" 35000 "),
        dict(request_id=2, submitted_at=T0, purchased_date="02/29/2024", warranty_date=None, warranty_term="30 days",
             price="$1,234.00", meid="A1"),
        dict(request_id=3, submitted_at=T0, purchased_date="2024-02-30", warranty_date="13/45/2024", price="999.99"),
        dict(request_id=4, submitted_at=T0, purchased_date="2024-03-01", warranty_date="", warranty_term="180 days",
             price="1000"),
    ])
    got = {r.request_id: r for r in store.intake_derived_fields(reqs).collect()}
    assert got[1].purchased_at == dt.datetime(2024, 2, 10) and got[1].warranty_at == dt.datetime(2025, 2, 10)
    assert got[1].price_band == 3 and got[1].meid == "35000"
    assert got[2].purchased_at == dt.datetime(2024, 2, 29) and got[2].warranty_at is None and got[2].price is None
    assert got[2].meid == "A1"
    assert got[3].purchased_at is None and got[3].warranty_at is None and got[3].price_band == 2
    assert got[4].warranty_at == dt.datetime(2024, 8, 28) and got[4].price_band == 1


def test_serial_duplicates_esn_then_meid_on_open_items_then_imei(spark):
    units = frame(spark, "store_units", [
        dict(unit_id=1, device_id=1, status_id=1, esn="E1", meid="M1", item_id=10, is_active=True, purchased_at=T0),
        dict(unit_id=2, device_id=1, status_id=1, meid="m2", item_id=11, is_active=True, purchased_at=T0),
        dict(unit_id=3, device_id=1, status_id=1, meid="M3", is_active=True, purchased_at=T0),
    ])
    items = frame(spark, "order_items", [dict(item_id=10, order_id=1, device_id=1, status_id=1001, is_active=True),
                                         dict(item_id=11, order_id=1, device_id=1, status_id=7001, is_active=True)])
    reqs = frame(spark, "intake_requests", [
        dict(request_id=1, submitted_at=T0, esn=" e1 "),          # ESN hit
        dict(request_id=2, submitted_at=T0, esn="", meid="M2"),   # MEID on a closed item: passes
        dict(request_id=3, submitted_at=T0, meid="M1"),           # MEID on an open item
        dict(request_id=4, submitted_at=T0, imei="m3"),           # IMEI against store MEID
        dict(request_id=5, submitted_at=T0, esn="E9", meid="M1"), # ESN given: MEID not tested
    ])
    got = {(r.request_id, r.conflict_on, r.matched_units) for r in store.intake_serial_duplicates(reqs, units, items).collect()}
    assert got == {(1, "ESN", 1), (3, "MEID", 1), (4, "IMEI", 1)}


def test_unlinked_pairs_treat_null_as_blank_and_skip_all_blank(spark):
    units = frame(spark, "store_units", [
        dict(unit_id=1, device_id=1, customer_id=5, status_id=1, meid="X1", imei2=None, esn="", is_active=True, purchased_at=T0),
        dict(unit_id=2, device_id=1, customer_id=5, status_id=1, meid=None, imei2=None, esn=None, is_active=True, purchased_at=T0),
    ])
    devices = frame(spark, "order_devices", [
        dict(order_device_id=1, order_id=1, item_id=1, device_id=1, imei="X1", imei2="", esn=None, is_installment=False),
        dict(order_device_id=2, order_id=1, item_id=1, device_id=1, imei="", imei2="", esn="", is_installment=False),
    ])
    items = frame(spark, "order_items", [dict(item_id=1, order_id=1, device_id=1, status_id=5051, is_active=True)])
    orders = frame(spark, "mobility_orders", [dict(order_id=1, customer_id=5, carrier_id=1, cca_id=1, type_id=1,
                                                   stage_id=2001, requestor_id=-1, opened_at=T0)])
    pairs = store.unlinked_store_units(units, devices, items, orders)
    assert {(r.unit_id, r.order_device_id) for r in pairs.collect()} == {(1, 1)}
    (link,) = store.relink_store_units(pairs, items).collect()
    assert (link.unit_id, link.order_id, link.item_id, link.status_id) == (1, 1, 1, 3)


def test_line_in_open_order_ignores_own_item_and_closed_items(spark):
    orders = frame(spark, "mobility_orders", [
        dict(order_id=1, customer_id=5, carrier_id=1, cca_id=1, type_id=1, stage_id=2001, requestor_id=-1, opened_at=T0),
        dict(order_id=2, customer_id=5, carrier_id=1, cca_id=1, type_id=3, stage_id=2001, requestor_id=-1, opened_at=T0),
        dict(order_id=3, customer_id=6, carrier_id=1, cca_id=1, type_id=1, stage_id=2001, requestor_id=-1, opened_at=T0),
    ])
    items = frame(spark, "order_items", [
        dict(item_id=1, order_id=1, device_id=1, status_id=1001, line_number="5550001111", is_active=True),
        dict(item_id=2, order_id=2, device_id=1, status_id=1001, line_number=" 5550001111 ", is_active=True),
        dict(item_id=3, order_id=3, device_id=1, status_id=1001, line_number="5550001111", is_active=True),
        dict(item_id=4, order_id=1, device_id=1, status_id=7001, line_number="5550002222", is_active=True),
        dict(item_id=5, order_id=1, device_id=1, status_id=1001, line_number="5550002222", is_active=True),
    ])
    got = {(r.item_id, r.other_item_id) for r in validation.line_in_open_order(orders, items).collect()}
    # item 2 is on a spare order (not a request) but is an open item of the same customer;
    # a closed item is still checked as a request (4 hits 5) but never blocks one (5 passes).
    assert got == {(1, 2), (4, 5)}


def test_charge_code_backfill_uses_item_then_order_units(spark):
    charges = frame(spark, "order_charges", [
        dict(charge_id=1, order_id=1, item_id=1, category_id=5, charge_type="One Time", usoc=" ", quantity=1, is_active=True),
        dict(charge_id=2, order_id=1, item_id=None, category_id=5, charge_type="One Time", usoc=None, quantity=1, is_active=True),
        dict(charge_id=3, order_id=2, item_id=9, category_id=5, charge_type="One Time", usoc=None, quantity=1, is_active=True),
        dict(charge_id=4, order_id=1, item_id=1, category_id=8, charge_type="One Time", usoc=None, quantity=1, is_active=True),
    ])
    units = frame(spark, "order_devices", [
        dict(order_device_id=1, order_id=1, item_id=1, device_id=15, imei="1", is_installment=False),
        dict(order_device_id=2, order_id=1, item_id=2, device_id=2, imei="2", is_installment=False),
    ])
    devices = frame(spark, "devices", [dict(device_id=15, model_name="Modem", make="M", type_id=15, is_multi_sim=False),
                                       dict(device_id=2, model_name="Phone", make="P", type_id=1, is_multi_sim=False)])
    got = {r.charge_id: (r.usoc, r.was_filled) for r in completion.backfill_charge_codes(charges, units, devices).collect()}
    assert got == {1: ("WWANHW", True), 2: ("WWANHW", True), 3: ("MNEQUIP", True), 4: (None, False)}


def test_billing_coverage_counts_order_and_item_charges(spark):
    charges = frame(spark, "order_charges", [
        dict(charge_id=1, order_id=1, item_id=None, charge_type="x", quantity=1, has_charged=2, is_active=True),
        dict(charge_id=2, order_id=1, item_id=3, charge_type="x", quantity=1, has_charged=None, is_active=True),
        dict(charge_id=3, order_id=2, item_id=3, charge_type="x", quantity=1, has_charged=2, is_active=False),
    ])
    got = [tuple(r) for r in lookups.billing_coverage(charges).collect()]
    assert got == [(1, 2, 1, False)]


ODD_ORACLES = [
    ("cancellable_orders", lambda t: details.cancellable_orders(t.mobility_orders, t.order_items),
     details.CANCELLABLE_ORDERS_SQL),
    ("item_charges", lambda t: details.item_charges(t.order_charges), details.ITEM_CHARGES_SQL),
    ("intake_derived_fields", lambda t: store.intake_derived_fields(t.intake_requests), store.INTAKE_DERIVED_FIELDS_SQL),
    ("intake_serial_duplicates", lambda t: store.intake_serial_duplicates(t.intake_requests, t.store_units, t.order_items),
     store.INTAKE_SERIAL_DUPLICATES_SQL),
    ("store_serial_conflicts", lambda t: validation.store_serial_conflicts(t.order_devices, t.store_units),
     validation.STORE_SERIAL_CONFLICTS_SQL),
    ("store_serial_mismatches", lambda t: validation.store_serial_mismatches(t.order_devices, t.store_units),
     validation.STORE_SERIAL_MISMATCHES_SQL),
    ("best_margin_offer", lambda t: lookups.best_margin_offer(t.offers), lookups.BEST_MARGIN_OFFER_SQL),
    ("order_device_audit", lambda t: lookups.order_device_audit(t.order_devices, t.offers, t.order_charges, t.item_history),
     lookups.ORDER_DEVICE_AUDIT_SQL),
    ("backfill_order_billing", lambda t: completion.backfill_order_billing(t.mobility_orders, t.carrier_accounts),
     completion.BACKFILL_ORDER_BILLING_SQL),
    ("intake_validation", lambda t: store.validate_intake(
        t.intake_requests, t.carrier_accounts.select("customer_id", "customer_name").distinct(), t.devices,
        t.carrier_accounts.select("carrier_id", "carrier_name").distinct(), t.store_units, t.order_items),
     store.INTAKE_VALIDATION_SQL),
    ("validation_context", lambda t: validation.validation_context(t.mobility_orders, t.order_items, t.order_devices),
     validation.VALIDATION_CONTEXT_SQL),
    ("equipment_milestones", lambda t: completion.equipment_milestones(t.mobility_orders, t.order_items,
                                                                      t.item_history, t.order_charges),
     completion.EQUIPMENT_MILESTONES_SQL),
]


@pytest.mark.parametrize("name,build,sql", ODD_ORACLES, ids=[o[0] for o in ODD_ORACLES])
def test_oracles_on_odd_tables(spark, odd_dir, name, build, sql):
    assert_matches_sql(build(Tables(spark, odd_dir)), sql, odd_dir)


def test_repartitioning_changes_nothing(spark, odd_dir):
    t = Tables(spark, odd_dir)
    shuffled = t.overlay(order_devices=t.order_devices.repartition(7, "imei"), store_units=t.store_units.repartition(3))
    a = validation.store_serial_conflicts(t.order_devices, t.store_units)
    b = validation.store_serial_conflicts(shuffled.order_devices, shuffled.store_units)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pick_pools_bound_rows_per_request(spark):
    units = frame(spark, "store_units", [
        # many interchangeable free units of one device: one pool, not one row per unit
        *[dict(unit_id=u, device_id=1, carrier_id=122, customer_id=5, vendor_id=100, condition_id=100, status_id=1,
               iccid="S" if u % 2 else None, is_active=True, purchased_at=T0) for u in range(1, 41)],
        dict(unit_id=50, device_id=1, carrier_id=None, customer_id=None, vendor_id=100, condition_id=100, status_id=1,
             is_active=True, purchased_at=T0),                            # unreserved, any carrier
        dict(unit_id=51, device_id=1, carrier_id=178, customer_id=5, vendor_id=100, condition_id=100, status_id=1,
             is_active=True, purchased_at=T0),                            # other carrier
        dict(unit_id=52, device_id=1, carrier_id=122, customer_id=6, vendor_id=100, condition_id=100, status_id=1,
             is_active=True, purchased_at=T0),                            # other customer
        dict(unit_id=53, device_id=1, carrier_id=122, customer_id=5, vendor_id=None, condition_id=100, status_id=1,
             is_active=True, purchased_at=T0),                            # NULL vendor
        dict(unit_id=54, device_id=1, carrier_id=122, customer_id=5, vendor_id=100, condition_id=100, status_id=3,
             item_id=10, order_id=1, is_active=True, purchased_at=T0),   # already on the item
        dict(unit_id=55, device_id=1, carrier_id=122, customer_id=5, vendor_id=100, condition_id=100, status_id=3,
             item_id=11, order_id=1, is_active=True, purchased_at=T0),   # on another item
    ])
    items = frame(spark, "order_items", [dict(item_id=i, order_id=1, device_id=1, status_id=1001, is_active=True)
                                         for i in (10, 11)])
    orders = frame(spark, "mobility_orders", [dict(order_id=1, customer_id=5, carrier_id=122, cca_id=7, type_id=3,
                                                   stage_id=2001, requestor_id=-1, opened_at=T0)])
    picks = spark.createDataFrame(
        [(1, 10, 1, None, None, None, None), (2, 10, 1, None, None, 100, None)],
        "request_id bigint, item_id bigint, device_id bigint, carrier_id bigint, customer_id bigint, "
        "vendor_id bigint, condition_id bigint",
    )
    rows = store.pickable_units(picks, units, items, orders).collect()
    got = {(r.request_id, r.first_unit_id, r.available_units, r.is_on_item) for r in rows}
    assert got == {(1, 1, 40, False), (1, 50, 1, False), (1, 53, 1, False), (1, 54, 1, True),
                   (2, 1, 40, False), (2, 50, 1, False), (2, 54, 1, True)}
    first = {r.request_id: r.first_unit_id for r in rows if r.pick_rank == 1}
    assert first == {1: 54, 2: 54}
    assert {r.sim_units for r in rows if r.first_unit_id == 1} == {20}


def test_pickable_units_match_brute_force(spark, sf0001):
    import collections

    import pandas as pd

    from fleetstock.plans import store as store_plans

    got = {
        (r.request_id, r.device_id, r.carrier_id, r.customer_id, r.vendor_id, r.condition_id, r.is_on_item): r.available_units
        for r in store_plans.pickable_units(spark, sf0001).collect()
    }
    t = Tables(spark, sf0001)

    def pdf(df):
        return pd.DataFrame([r.asDict() for r in df.collect()])

    def val(v):
        return None if pd.isna(v) else int(v)

    units, devs = pdf(t.store_units), pdf(t.order_devices)
    items, orders = pdf(t.order_items), pdf(t.mobility_orders)
    open_items = set(items[(items.is_active) & (items.status_id == 1001)].item_id)
    order_of = dict(zip(items.item_id, items.order_id))
    ctx = {o: (c, k) for o, c, k in zip(orders.order_id, orders.customer_id, orders.carrier_id)}
    want = collections.Counter()
    for d in devs.itertuples():
        if not pd.isna(d.unit_id) or d.item_id not in open_items:
            continue
        customer, carrier = ctx.get(order_of.get(d.item_id), (None, None))
        for u in units.itertuples():
            if not u.is_active or u.device_id != d.device_id:
                continue
            on_item = val(u.item_id) == d.item_id
            free = pd.isna(u.item_id) and val(u.order_id) in (None, 0)
            if not (on_item or free):
                continue
            if not on_item and val(u.customer_id) not in (None, customer):
                continue
            if on_item is False and customer is None and val(u.customer_id) is not None:
                continue
            if val(u.carrier_id) is not None and carrier is not None and val(u.carrier_id) != carrier:
                continue
            if not pd.isna(d.vendor_id) and val(u.vendor_id) != int(d.vendor_id):
                continue
            if not pd.isna(d.condition_id) and val(u.condition_id) != int(d.condition_id):
                continue
            key = (d.order_device_id, u.device_id, val(u.carrier_id), val(u.customer_id), val(u.vendor_id),
                   val(u.condition_id), on_item)
            want[key] += 1
    assert got and got == dict(want)


def test_batch_repeats_keep_the_first_request(spark):
    accepted = spark.createDataFrame(
        [(1, "E1", None), (2, "e1", "M9"), (3, None, "M9"), (4, None, None), (5, None, None), (6, "E2", "M3")],
        "request_id bigint, esn string, meid string",
    )
    got = {(r.request_id, r.rule) for r in store.batch_serial_repeats(accepted).collect()}
    # 2 repeats 1's ESN (case folded); 3 repeats 2's MEID, and the rule stays conservative for it.
    assert got == {(2, "batch_duplicate"), (3, "batch_duplicate")}


def test_offers_and_units_for_accepted_intake(spark):
    accepted = spark.createDataFrame(
        [(1, 5, 9, 122, "E1", None, Decimal("100.00"), True), (2, 5, 9, None, None, "M2", Decimal("90.00"), True),
         (3, 5, 9, 122, "E3", None, Decimal("80.00"), None)],
        "request_id bigint, customer_id bigint, device_id bigint, carrier_id bigint, esn string, meid string, "
        "price decimal(18,2), is_unlocked boolean",
    ).selectExpr("*", "CAST(NULL AS STRING) AS imei2", "CAST(NULL AS STRING) AS iccid", "CAST(NULL AS STRING) AS eid",
                 "CAST(NULL AS STRING) AS dep_value", "price AS cost", "CAST(0 AS DECIMAL(18,2)) AS margin",
                 "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS purchased_at", "CAST(NULL AS TIMESTAMP_NTZ) AS warranty_at",
                 "CASE request_id WHEN 1 THEN 'carrier supplied' WHEN 2 THEN 'Apex Supply' END AS vendor_name",
                 "CASE request_id WHEN 1 THEN 'new' WHEN 2 THEN 'Used' END AS condition_name")
    offers = frame(spark, "offers", [dict(offer_id=40, device_id=9, carrier_id=178, vendor_id=100, condition_id=100,
                                          status_id=100, added_at=T0)])
    carriers = spark.createDataFrame([(122,), (178,), (229,)], "carrier_id bigint")
    new = {(r.carrier_id, r.price, r.offer_id) for r in
           store.ensure_offers(offers, accepted, carriers, dt.datetime(2025, 1, 1)).collect()}
    # 122 takes the lowest request's price; 229 comes from the carrier-less unit; 178 already has an offer.
    assert {(c, p) for c, p, _ in new} == {(122, Decimal("100.00")), (229, Decimal("90.00"))}
    assert sorted(i for _, _, i in new) == [41, 42]
    units = {r.request_id: r for r in store.load_store_units(frame(spark, "store_units", []), accepted).collect()}
    assert sorted(r.unit_id for r in units.values()) == [1, 2, 3]
    assert units[2].is_unlocked is True and units[1].is_unlocked is None     # kept only without a carrier
    assert {r.status_id for r in units.values()} == {1}
    # Only new stock and the carrier's have known ids; used stock isn't stored as new.
    assert [(units[i].condition_id, units[i].vendor_id) for i in (1, 2, 3)] == [(100, 100), (None, None), (None, None)]
