"""Replenishment: stock counting, pooling, in-flight refills, needs and refill orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from table_helpers import assert_matches_sql, frame

from fleetstock.operators import replenishment as ops
from fleetstock.sources import Tables

AS_OF = dt.datetime(2025, 1, 1)
T0 = dt.datetime(2024, 1, 1)


def test_stock_on_hand_counts_unassigned_units_and_null_keys(spark):
    spares = frame(spark, "spare_units", [
        dict(spare_id=1, customer_id=10, device_id=5, carrier_id=122, is_active=True, purchased_at=T0),
        # on the customer's own spare order: counts without an account
        dict(spare_id=2, customer_id=10, device_id=5, carrier_id=122, order_id=100, item_id=1, is_active=True, purchased_at=T0),
        # on another customer's order: does not count
        dict(spare_id=3, customer_id=10, device_id=5, carrier_id=122, order_id=101, item_id=2, is_active=True, purchased_at=T0),
        dict(spare_id=4, customer_id=10, device_id=5, carrier_id=122, is_active=False, purchased_at=T0),
    ])
    store = frame(spark, "store_units", [
        dict(unit_id=1, device_id=5, customer_id=10, carrier_id=122, cca_id=7, status_id=1, is_active=True, purchased_at=T0),
        # inactive store units still count; order_id 0 is not NULL and does not
        dict(unit_id=2, device_id=5, customer_id=10, carrier_id=122, cca_id=7, status_id=1, is_active=False, purchased_at=T0),
        dict(unit_id=3, device_id=5, customer_id=10, carrier_id=122, cca_id=7, order_id=0, status_id=1, is_active=True, purchased_at=T0),
        dict(unit_id=4, device_id=5, customer_id=None, carrier_id=None, cca_id=None, status_id=1, is_active=True, purchased_at=T0),
    ])
    orders = frame(spark, "mobility_orders", [
        dict(order_id=100, customer_id=10, type_id=3, carrier_id=122, cca_id=7, stage_id=2001, requestor_id=-1, opened_at=T0),
        dict(order_id=101, customer_id=11, type_id=3, carrier_id=122, cca_id=8, stage_id=2001, requestor_id=-1, opened_at=T0),
    ])
    got = {tuple(r) for r in ops.stock_on_hand(spares, store, orders).collect()}
    assert got == {(10, 5, 122, None, 2), (10, 5, 122, 7, 2), (None, 5, None, None, 1)}


def test_pooled_availability_adds_both_pools_to_every_account(spark):
    stock = spark.createDataFrame(
        [(10, 5, 122, 7, 1), (10, 5, 122, 8, 2), (10, 5, None, None, 4), (10, 5, 122, None, 8), (None, 5, 122, 9, 3)],
        "customer_id bigint, device_id bigint, carrier_id bigint, cca_id bigint, on_hand bigint",
    )
    got = {tuple(r) for r in ops.pooled_availability(stock).collect()}
    assert got == {(10, 5, 122, 7, 13), (10, 5, 122, 8, 14), (None, 5, 122, 9, 3)}


def _need_inputs(spark, on_hand: int, in_flight: int, minimum: int | None, replenish: int):
    policies = frame(spark, "stock_policies", [dict(
        policy_id=1, cca_id=7, customer_id=10, carrier_id=122, device_id=5,
        minimum_qty=minimum, replenish_qty=replenish, is_active=True)])
    accounts = frame(spark, "carrier_accounts", [dict(
        cca_id=7, customer_id=10, customer_name="Acme", carrier_id=122, carrier_name="C", channel="Retail",
        is_managed=True, is_active=True)])
    available = spark.createDataFrame([(10, 5, 122, 7, on_hand)],
                                      "customer_id bigint, device_id bigint, carrier_id bigint, cca_id bigint, available bigint")
    inflight = spark.createDataFrame([(7, 5, in_flight)], "cca_id bigint, device_id bigint, in_flight bigint")
    return policies, accounts, available, inflight


def test_worked_example_refill_ignores_stock_on_hand(spark):
    # Minimum 10, refill 20, 5 on hand and none in flight: the order is for 20, not 15.
    got = ops.replenishment_needs(*_need_inputs(spark, 5, 0, 10, 20)).collect()
    assert [(r.available_qty, r.in_flight, r.refill_qty) for r in got] == [(5, 0, 20)]


def test_top_up_subtracts_available_stock(spark):
    got = ops.replenishment_needs(*_need_inputs(spark, 5, 0, 10, 20), top_up=True).collect()
    assert [r.refill_qty for r in got] == [15]


def test_need_boundary_and_negative_refill(spark):
    # available + in flight equal to the minimum still needs a refill; refill may go negative.
    got = ops.replenishment_needs(*_need_inputs(spark, 4, 6, 10, 3)).collect()
    assert [r.refill_qty for r in got] == [-3]
    assert ops.replenishment_needs(*_need_inputs(spark, 5, 6, 10, 3)).count() == 0


def test_null_minimum_counts_as_zero(spark):
    got = ops.replenishment_needs(*_need_inputs(spark, 0, 0, None, 4)).collect()
    assert [(r.minimum_qty, r.refill_qty) for r in got] == [(None, 4)]


def test_units_expand_only_positive_refills(spark):
    needs = spark.createDataFrame(
        [(1, 5, 122, 3), (2, 5, 122, 0), (3, 5, 122, -2)],
        "policy_id bigint, device_id bigint, carrier_id bigint, refill_qty bigint",
    )
    offer = spark.createDataFrame([(5, 122, 9, 100, 100, Decimal("1.00"), Decimal("2.00"), Decimal("3.00"))],
                                  "device_id bigint, carrier_id bigint, offer_id bigint, vendor_id bigint, "
                                  "condition_id bigint, cost decimal(18,2), margin decimal(18,2), price decimal(18,2)")
    got = ops.replenishment_units(needs.join(offer, ["device_id", "carrier_id"])).collect()
    assert sorted((r.policy_id, r.unit_no) for r in got) == [(1, 1), (1, 2), (1, 3)]


def test_preferred_offer_rules_and_fallback(spark):
    devices = frame(spark, "devices", [
        dict(device_id=1, model_name="Phone A", make=" apple ", type_id=1, is_multi_sim=False),
        dict(device_id=2, model_name="Phone B", make="Other", type_id=1, is_multi_sim=False),
    ])
    o = dict(condition_id=100, status_id=100, added_at=T0)
    offers = frame(spark, "offers", [
        # Apple on 178 takes vendor 600 even at a lower margin
        dict(o, offer_id=1, device_id=1, carrier_id=178, vendor_id=100, margin=Decimal("50")),
        dict(o, offer_id=2, device_id=1, carrier_id=178, vendor_id=600, margin=Decimal("10")),
        # on 410 no 100/600 offer: any vendor, best margin
        dict(o, offer_id=3, device_id=2, carrier_id=410, vendor_id=700, margin=Decimal("5")),
        dict(o, offer_id=4, device_id=2, carrier_id=410, vendor_id=701, margin=None),
        # on 410 a vendor-100 offer exists but is not eligible there: fall back without prices
        dict(o, offer_id=5, device_id=1, carrier_id=410, vendor_id=100, margin=Decimal("7"), price=Decimal("9"),
             changed_at=T0, status_id=300),
    ])
    got = {r.device_id * 1000 + r.carrier_id: r for r in ops.preferred_offer(offers, devices).collect()}
    assert got[1178].offer_id == 2 and not got[1178].is_fallback
    assert got[2410].offer_id == 3
    fb = got[1410]
    assert fb.is_fallback and fb.offer_id == 5 and fb.price is None and fb.is_preorder


def test_refill_orders_ids_are_new_unique_and_above_existing(spark):
    needs = spark.createDataFrame(
        [(p, 7, 10, 122, 5, 1, 4, 0, 0, 1 - p % 3) for p in range(1, 40)],
        "policy_id bigint, cca_id bigint, customer_id bigint, carrier_id bigint, device_id bigint, minimum_qty int, "
        "replenish_qty int, available_qty bigint, in_flight bigint, refill_qty bigint",
    )
    devices = frame(spark, "devices", [dict(device_id=5, model_name="M", make="X", type_id=1, is_multi_sim=False)])
    offers = frame(spark, "offers", [dict(offer_id=1, device_id=5, carrier_id=122, vendor_id=100, condition_id=100,
                                          status_id=100, added_at=T0)])
    accounts = frame(spark, "carrier_accounts", [dict(cca_id=7001, customer_id=900000, customer_name="P",
                                                      carrier_id=122, carrier_name="C", channel="x",
                                                      is_managed=False, is_active=True)])
    orders = frame(spark, "mobility_orders", [dict(order_id=500, customer_id=1, carrier_id=1, cca_id=1, type_id=1,
                                                   stage_id=2001, requestor_id=-1, opened_at=T0)])
    items = frame(spark, "order_items", [dict(item_id=900, order_id=500, device_id=5, status_id=1, is_active=True)])
    made = ops.replenishment_orders(needs, ops.preferred_offer(offers, devices), accounts, orders, items, AS_OF).collect()
    assert len(made) == 39
    assert sorted(r.order_id for r in made) == list(range(501, 540))
    assert sorted(r.item_id for r in made) == list(range(901, 940))
    assert {r.cca_id for r in made} == {7001} and {r.item_status for r in made} == {"MPR"}
    assert sorted({r.quantity for r in made}) == [0, 1]


def test_needs_match_oracle_on_odd_tables(spark, odd_dir):
    # The odd tables carry NULLs, repeated rows and repeated keys.
    t = Tables(spark, odd_dir)
    stock = ops.stock_on_hand(t.spare_units, t.store_units, t.mobility_orders)
    needs = ops.replenishment_needs(
        t.stock_policies, t.carrier_accounts, ops.pooled_availability(stock),
        ops.inflight_refills(t.mobility_orders, t.order_items, t.order_devices),
    )
    assert_matches_sql(needs, ops.REPLENISHMENT_NEEDS_SQL, odd_dir)
