"""Order search: business-time ages, grid modes, totals and the final grid."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from table_helpers import assert_matches_sql, frame

from fleetstock.operators import details
from fleetstock.operators import search as ops
from fleetstock.sources import Tables


def _order(order_id, opened, stage=2001, **kw):
    base = dict(order_id=order_id, customer_id=1, account_id=1, carrier_id=122, cca_id=7, type_id=1,
                stage_id=stage, owner_id=3, opened_by_id=3, requestor_id=-1, opened_at=opened)
    base.update(kw)
    return base


def test_age_labels_follow_business_hours(spark):
    orders = frame(spark, "mobility_orders", [
        _order(1, dt.datetime(2025, 1, 3, 16, 0)),                       # Friday 16:00
        _order(2, dt.datetime(2024, 12, 2, 8, 0), stage=7001),           # closed: days stop at stage entry
        _order(3, dt.datetime(2024, 12, 28, 12, 0)),                     # Saturday: nothing counts until Monday
    ])
    stages = spark.createDataFrame(
        [(1, 2001, None), (2, 7001, dt.datetime(2024, 12, 4, 8, 0)), (3, 2001, None)],
        "order_id bigint, stage_id int, stage_entered_at timestamp_ntz",
    )
    got = {r.order_id: (r.order_age, r.stage_age)
           for r in ops.order_ages(orders, stages, dt.datetime(2025, 1, 6, 10, 0)).collect()}
    assert got[1] == ("4 hours", None)
    assert got[2][0] == "2 days"
    assert got[3] == ("5 days", None)


def test_item_charge_totals_example(spark):
    charges = frame(spark, "order_charges", [
        dict(charge_id=1, order_id=1, item_id=1, charge_type="One Time", usoc="MNEQUIP", quantity=2,
             price=Decimal("100"), is_active=True),
        dict(charge_id=2, order_id=1, item_id=1, charge_type=" one time ", usoc="MNSIM", quantity=2,
             price=Decimal("5"), is_active=True),
        dict(charge_id=3, order_id=1, item_id=1, charge_type="Monthly", usoc="X", quantity=1,
             price=None, is_active=True),
        dict(charge_id=4, order_id=1, item_id=1, charge_type="Monthly", usoc="X", quantity=1,
             price=Decimal("7"), is_active=False),
    ])
    (row,) = details.item_charge_totals(charges).collect()
    assert (row.mrc, row.nrc, row.summary_nrc) == (None, Decimal("210.00"), Decimal("205.00"))


def test_order_totals_include_order_level_and_default_zero(spark):
    orders = frame(spark, "mobility_orders", [_order(1, dt.datetime(2024, 1, 1)), _order(2, dt.datetime(2024, 1, 1))])
    charges = frame(spark, "order_charges", [
        dict(charge_id=1, order_id=1, item_id=None, charge_type="Monthly", quantity=3, price=Decimal("2.50"), is_active=True),
    ])
    got = {r.order_id: (r.mrc, r.nrc) for r in ops.order_charge_totals(orders, charges).collect()}
    assert got == {1: (Decimal("7.50"), Decimal("0.00")), 2: (Decimal("0.00"), Decimal("0.00"))}


def test_grid_filters_and_line_search_return_each_order_once(spark, odd_dir):
    t = Tables(spark, odd_dir)
    base = ops.order_grid_base(t.mobility_orders, t.order_items, t.carrier_accounts)
    line = (t.order_items.filter("is_active AND status_id = 5001 AND trim(line_number) <> ''")
            .groupBy("line_number").count().orderBy("count", "line_number").first())
    if line is not None:
        f = ops.SearchFilters(line_number=line.line_number)
        got = ops.grid_cancelled(base, t.order_items, f)
        assert got.count() == got.select("order_id").distinct().count() >= 1
    # A ticket filter is a case-insensitive substring; LIKE wildcards in it are literal.
    row = base.join(t.mobility_orders.filter("length(ticket_reference) > 6 AND stage_id <> 6001")
                    .select("order_id", "ticket_reference"), "order_id").orderBy("order_id").first()
    if row is not None:
        part = row.ticket_reference[2:6].swapcase()
        hits = ops.grid_with_closed(base, t.order_items, ops.SearchFilters(ticket=part))
        assert row.order_id in {r.order_id for r in hits.collect()}
    assert ops.grid_with_closed(base, t.order_items, ops.SearchFilters(ticket="%_%")).count() == 0


def test_grid_oracles_on_odd_tables(spark, odd_dir):
    t = Tables(spark, odd_dir)
    base = ops.order_grid_base(t.mobility_orders, t.order_items, t.carrier_accounts)
    assert_matches_sql(base.select("order_id", "customer_id", "carrier_id", "cca_id", "type_id", "stage_id", "owner_id",
                                   "opened_at", "closed_at", "active_items", "is_retail", "requestor_label",
                                   "is_lost_stolen"), ops.ORDER_GRID_BASE_SQL, odd_dir)
    totals = ops.order_charge_totals(t.mobility_orders, t.order_charges)
    ages = ops.order_ages(t.mobility_orders, ops.stage_entered_at(t.mobility_orders, t.item_history),
                          dt.datetime(2025, 1, 1))
    got = ops.order_search(base, t.order_items, totals, ages)
    assert_matches_sql(got, ops.ORDER_SEARCH_SQL, odd_dir, ordered=True)


def test_closed_mode_filters_keep_nulls_and_bound_only_when_given(spark):
    orders = frame(spark, "mobility_orders", [
        _order(1, dt.datetime(2024, 1, 1), stage=7001, closed_at=dt.datetime(2024, 2, 1), owner_id=None),
        _order(2, dt.datetime(2024, 1, 1), stage=2001, closed_at=None, owner_id=3),
        _order(3, dt.datetime(2024, 1, 1), stage=7001, closed_at=dt.datetime(2024, 6, 1), owner_id=4),
        _order(4, dt.datetime(2024, 1, 1), stage=6001, closed_at=dt.datetime(2024, 2, 1), owner_id=3),
    ])
    items = frame(spark, "order_items", [dict(item_id=o, order_id=o, device_id=1, status_id=5001, is_active=True)
                                         for o in (1, 2, 3, 4)])
    accounts = frame(spark, "carrier_accounts", [dict(cca_id=7, customer_id=1, customer_name="A", carrier_id=122,
                                                      carrier_name="C", channel="Retail", fan=None, ban="B1",
                                                      is_managed=True, is_active=True)])
    base = ops.order_grid_base(orders, items, accounts)

    def ids(df):
        return sorted(r.order_id for r in df.collect())

    assert ids(ops.grid_with_closed(base, items)) == [1, 2, 3]
    bounded = ops.SearchFilters(closed_to=dt.datetime(2024, 3, 1))
    assert ids(ops.grid_with_closed(base, items, bounded)) == [1]
    owner = ops.SearchFilters(owner_id=3)
    assert ids(ops.grid_with_closed(base, items, owner)) == [1, 2]
    fan = ops.SearchFilters(fan="F9")
    assert ids(ops.grid_with_closed(base, items, fan)) == [1, 2, 3]      # NULL FAN passes in closed mode
    assert ids(ops.grid_cancelled(base, items, fan)) == []               # and not in cancelled mode
    assert ids(ops.grid_cancelled(base, items)) == [2, 3, 4]             # ownerless orders never show there


def test_read_flag_per_user(spark):
    orders = frame(spark, "mobility_orders", [_order(1, dt.datetime(2024, 1, 1)), _order(2, dt.datetime(2024, 1, 1))])
    items = frame(spark, "order_items", [dict(item_id=o, order_id=o, device_id=1, status_id=1001, is_active=True)
                                         for o in (1, 2)])
    accounts = frame(spark, "carrier_accounts", [dict(cca_id=7, customer_id=1, customer_name="A", carrier_id=122,
                                                      carrier_name="C", channel="Retail", is_managed=True, is_active=True)])
    unread = spark.createDataFrame([(1, 3), (1, 3), (2, 4)], "order_id bigint, user_id bigint")
    got = {r.order_id: r.is_read for r in ops.order_grid_base(orders, items, accounts, unread, user_id=3).collect()}
    assert got == {1: False, 2: True}
    assert {r.is_read for r in ops.order_grid_base(orders, items, accounts).collect()} == {None}


def test_legacy_orders_widen_bounds_only_in_closed_mode(spark):
    orders = frame(spark, "mobility_orders", [_order(1, dt.datetime(2024, 1, 1), closed_at=dt.datetime(2024, 2, 1))])
    legacy = spark.createDataFrame([(dt.datetime(2019, 5, 1), dt.datetime(2019, 6, 1))],
                                   "opened_at timestamp_ntz, closed_at timestamp_ntz")
    (open_mode,) = ops.order_date_bounds(orders, legacy, "open").collect()
    (closed_mode,) = ops.order_date_bounds(orders, legacy, "closed").collect()
    assert open_mode.first_opened_at == dt.datetime(2024, 1, 1)
    assert closed_mode.first_opened_at == dt.datetime(2019, 5, 1) and closed_mode.first_closed_at == dt.datetime(2019, 6, 1)


def test_price_band_special_price_rules(spark):
    units = frame(spark, "order_devices", [
        dict(order_device_id=1, order_id=1, item_id=1, device_id=1, offer_id=10, imei="A", is_installment=False),
        dict(order_device_id=2, order_id=1, item_id=1, device_id=1, offer_id=11, vendor_id=0, imei="B",
             is_installment=False),
    ])
    offers = frame(spark, "offers", [
        dict(offer_id=10, device_id=1, carrier_id=122, vendor_id=100, condition_id=100, status_id=100,
             price=Decimal("1200"), added_at=dt.datetime(2024, 1, 1)),
        dict(offer_id=11, device_id=1, carrier_id=122, vendor_id=100, condition_id=100, status_id=100,
             price=Decimal("700"), added_at=dt.datetime(2024, 1, 1)),
    ])
    special = spark.createDataFrame(
        [(5, 10, Decimal("400"), dt.datetime(2025, 6, 1), True), (5, 11, Decimal("300"), dt.datetime(2024, 6, 1), True)],
        "customer_id bigint, offer_id bigint, price decimal(18,2), expires_at timestamp_ntz, is_active boolean",
    )
    as_of = dt.datetime(2025, 1, 1)
    orders = frame(spark, "mobility_orders", [dict(order_id=1, customer_id=5)])
    other = frame(spark, "mobility_orders", [dict(order_id=1, customer_id=6)])
    current = {r.order_device_id: (r.unit_price, r.price_band, r.vendor_id)
               for r in details.price_category(units, orders, offers, special, as_of).collect()}
    assert current == {1: (Decimal("400"), 3, 100), 2: (Decimal("700"), 2, 100)}       # 11's special expired
    entity = {r.order_device_id: r.unit_price for r in details.price_category(units, orders, offers, special, as_of, 2).collect()}
    assert entity == {1: Decimal("400"), 2: Decimal("300")}                          # entity above 1: always
    others = {r.order_device_id: r.unit_price for r in details.price_category(units, other, offers, special, as_of).collect()}
    assert others == {1: Decimal("1200"), 2: Decimal("700")}                         # agreed with customer 5 alone
    none = {r.order_device_id: r.price_band for r in details.price_category(units, orders, offers, special, as_of, 0).collect()}
    assert none == {1: 1, 2: 2}                                                      # list prices only


def test_search_modes_find_one_order_as_in_the_full_grid(spark, sf0001):
    from fleetstock.plans import search

    rows = search.order_search_cancelled(spark, sf0001).collect()
    assert rows and rows == sorted(rows, key=lambda r: -r.order_id)
    assert search.order_search_cancelled(spark, sf0001, rows[0].order_id).collect() == rows[:1]
