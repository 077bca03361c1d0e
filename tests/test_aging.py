"""Aged stock: unit selection, grouping, installment terms, charges and the billing job."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from table_helpers import assert_matches_sql, frame

from fleetstock.operators import aging as ops
from fleetstock.sources import Tables

AS_OF = dt.datetime(2025, 1, 1)


def _accounts(spark, period):
    return frame(spark, "carrier_accounts", [dict(
        cca_id=7, customer_id=10, customer_name="Acme", carrier_id=122, carrier_name="C", channel="Retail",
        inventory_period=period, dep_value="ABM", is_managed=True, is_active=True)])


def _policies(spark, installment="none", repeat=False):
    rows = [dict(policy_id=1, cca_id=7, customer_id=10, carrier_id=122, device_id=5, minimum_qty=1,
                 replenish_qty=1, installment=installment, is_active=True)]
    if repeat:
        rows.append(dict(rows[0], policy_id=2, installment="12 months"))
    return frame(spark, "stock_policies", rows)


def _unit(unit_id, purchased, **kw):
    base = dict(unit_id=unit_id, device_id=5, customer_id=10, carrier_id=122, cca_id=7, status_id=1,
                condition_id=100, dep_value="ABM", cost=Decimal("1200.00"), price=Decimal("1200.00"),
                purchased_at=purchased, is_active=True)
    base.update(kw)
    return base


def test_period_boundary_is_strict_and_uses_midnight(spark):
    store = frame(spark, "store_units", [
        _unit(1, dt.datetime(2024, 12, 2, 23, 0)),   # due 2025-01-01 00:00: not yet aged
        _unit(2, dt.datetime(2024, 12, 1, 9, 0)),    # due 2024-12-31: aged
        _unit(3, dt.datetime(2024, 1, 1), order_id=0, item_id=0),   # 0 means absent: aged
        _unit(4, dt.datetime(2024, 1, 1), order_id=55),             # on an order: not aged
        _unit(5, dt.datetime(2024, 1, 1), is_active=False),         # unit's active flag is not tested
    ])
    got = ops.aged_units(_policies(spark), _accounts(spark, " 30 Days "), store, AS_OF)
    assert sorted(r.unit_id for r in got.collect()) == [2, 3, 5]


def test_period_without_digits_is_zero_days(spark):
    store = frame(spark, "store_units", [_unit(1, dt.datetime(2024, 12, 31, 12, 0))])
    for period in (None, "", "none"):
        assert ops.aged_units(_policies(spark), _accounts(spark, period), store, AS_OF).count() == 1


def test_repeated_policies_count_each_unit_once(spark):
    store = frame(spark, "store_units", [_unit(1, dt.datetime(2024, 1, 1)), _unit(2, dt.datetime(2024, 1, 1))])
    groups = ops.aged_stock(_policies(spark, repeat=True), _accounts(spark, "30 days"), store, AS_OF).collect()
    assert [(g.unit_count, list(g.unit_ids)) for g in groups] == [(2, [1, 2])]


def test_installment_example_and_null_amounts(spark):
    units = spark.createDataFrame(
        [(1, 12, Decimal("1200.00"), Decimal("1200.00")), (2, 12, None, Decimal("-5.00")), (3, None, Decimal("1"), Decimal("1"))],
        "unit_id bigint, months int, cost decimal(18,2), price decimal(18,2)",
    )
    got = {r.unit_id: r for r in ops.installment_terms(units).collect()}
    assert got[1].monthly_price == Decimal("105.50") and got[1].is_installment
    assert got[2].monthly_cost is None and got[2].monthly_price == Decimal("0.00")
    assert got[3].monthly_price is None and not got[3].is_installment


def test_group_charge_is_summed_once(spark):
    store = frame(spark, "store_units", [_unit(i, dt.datetime(2024, 1, 1)) for i in (1, 2, 3)])
    policies, accounts = _policies(spark, "12 months"), _accounts(spark, "30 days")
    units = ops.aged_units(policies, accounts, store, AS_OF)
    terms = ops.installment_terms(ops.unit_installment_months(units, policies, accounts))
    (charge,) = ops.aged_device_charges(units, terms).collect()
    assert (charge.usoc, charge.charge_type, charge.quantity, charge.times_to_bill) == ("MINSTPLAN", "Monthly", 1, 12)
    assert charge.price == Decimal("316.50")


def test_group_orders_take_account_dep_when_blank(spark):
    store = frame(spark, "store_units", [_unit(1, dt.datetime(2024, 1, 1), dep_value="  "),
                                         _unit(2, dt.datetime(2024, 1, 1), dep_value=None, condition_id=None)])
    policies, accounts = _policies(spark), _accounts(spark, "30 days")
    units = ops.aged_units(policies, accounts, store, AS_OF)
    orders = frame(spark, "mobility_orders", [])
    items = frame(spark, "order_items", [])
    go = ops.aged_group_orders(ops.aged_groups(units), accounts, orders, items, AS_OF)
    rows = ops.aged_orders(go, units).collect()
    assert sorted(r.unit_id for r in rows) == [1, 2]
    assert {r.dep_value for r in rows} == {"ABM"}
    assert len({r.order_id for r in rows}) == 2 and min(r.order_id for r in rows) == 1


def test_aging_oracles_on_odd_tables(spark, odd_dir):
    t = Tables(spark, odd_dir)
    assert_matches_sql(ops.aged_stock(t.stock_policies, t.carrier_accounts, t.store_units, AS_OF),
                       ops.AGED_STOCK_SQL, odd_dir)
    assert_matches_sql(ops.default_vendor(t.offers, t.devices), ops.DEFAULT_VENDOR_SQL, odd_dir)
    assert_matches_sql(ops.transfer_to_spares(t.mobility_orders, t.order_items, t.order_devices, t.offers, AS_OF),
                       ops.TRANSFER_TO_SPARES_SQL, odd_dir)
