"""Sites, addresses, rates, add-ons, headers, tasks and catalog entries on hand-built rows.

Names and addresses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from table_helpers import frame
from pyspark.sql import functions as F

from fleetstock.operators import accounts as ops
from fleetstock.operators import details, replenishment

T0 = dt.datetime(2024, 1, 1)
D = Decimal


def _sites(spark):
    accounts = frame(spark, "accounts", [
        dict(account_id=1, customer_id=5, account_name="HQ", is_corporate=True, is_active=True,
             address1="1 Main St", city="Springfield", state="IL", zip="62701", country="US"),
        dict(account_id=2, customer_id=5, account_name="Branch", is_corporate=False, is_active=True,
             address1="2 Side St", city="Shelbyville", state="IL", zip="62565", country="US"),
        dict(account_id=3, customer_id=5, account_name="Closed", is_corporate=False, is_active=False),
    ])
    locations = frame(spark, "locations", [
        dict(location_id=1, customer_id=5, location_name="Depot", is_active=True, address1="9 Dock Rd",
             city="Ogdenville", state="IL", zip="60000", country="US"),
    ])
    addresses = frame(spark, "addresses", [
        dict(address_id=10, customer_id=5, rel_type="a", rel_id=1, address_type="S", alias="HQ ship",
             address1="1 Main St", city="Springfield", state="IL", zip="62701", country="US", is_active=True),
        dict(address_id=11, customer_id=5, rel_type="a", rel_id=2, address_type="B", alias="Branch bill",
             address1="2 Side St", city="Shelbyville", state="IL", zip="62565", country="US", is_active=True),
    ])
    return accounts, locations, addresses


def test_backfill_addresses_covers_accounts_and_locations(spark):
    accounts, locations, addresses = _sites(spark)
    got = {(r.rel_type, r.rel_id, r.address_id) for r in ops.backfill_addresses(addresses, accounts, locations).collect()}
    assert {(t, i) for t, i, _ in got} == {("a", 2), ("l", 1)}
    assert sorted(a for _, _, a in got) == [12, 13]


def test_address_book_new_row_first_and_distinct(spark):
    accounts, locations, addresses = _sites(spark)
    rows = sorted(ops.address_book(addresses, accounts, locations).collect(), key=lambda r: r.display_order)
    assert rows[0].alias == "New" and rows[1].alias == "HQ"
    assert len(rows) == 5  # New, HQ, Branch, Depot, HQ ship


def test_default_ship_to_uses_corporate_account(spark):
    accounts, _, addresses = _sites(spark)
    (row,) = ops.default_ship_to(accounts, addresses).collect()
    assert (row.customer_id, row.account_id, row.address_id) == (5, 1, 10)


def test_rates_overrides_and_shipping(spark):
    rates = spark.createDataFrame(
        [(1, "MNACT", 8, "Monthly", "Activation", D("1.00"), D("0"), D("5.00"), 0, True),
         (2, "MNSETUP", 8, "One Time", None, D("2.00"), D("0"), D("9.00"), 1, True),
         (3, "MNDEP", 5, "One Time", "Enrollment", D("0"), D("0"), D("3.00"), 1, True)],
        "rate_id bigint, usoc string, category_id int, charge_type string, description string, cost decimal(18,2), "
        "margin decimal(18,2), price decimal(18,2), times_to_bill int, is_active boolean")
    cust = spark.createDataFrame(
        [(5, 7, 1, None, None, D("4.00"), None, None, True), (5, 7, 3, None, None, D("2.50"), None, None, True)],
        "customer_id bigint, cca_id bigint, rate_id bigint, cost decimal(18,2), margin decimal(18,2), "
        "price decimal(18,2), description string, times_to_bill int, is_active boolean")
    codes = spark.createDataFrame([("MNSETUP", "Setup fee", True), ("WWACT", "Activation", True)],
                                  "usoc string, description string, is_active boolean")
    got = {(r.customer_id, r.rate_id): r for r in ops.effective_rates(rates, cust, codes).collect()}
    assert got[(5, 1)].price == D("4.00") and got[(5, 1)].cost == D("1.00") and got[(5, 1)].is_active
    assert not got[(None, 2)].is_active and got[(None, 2)].description == "Setup fee"
    assert got[(None, 2)].charge_type == "One Time" and got[(None, 1)].charge_type == "Monthly"
    types = spark.createDataFrame([(1, "Ground", D("1"), D("0"), D("8")), (3, "Expedited", D("2"), D("0"), D("20")),
                                   (2, "Other", D("0"), D("0"), D("0"))],
                                  "shipping_type_id int, name string, cost decimal(18,2), margin decimal(18,2), price decimal(18,2)"
                                  ).withColumn("is_active", F.lit(True))
    overrides = spark.createDataFrame([(7, 1, D("0"), D("0"), D("6")), (8, 3, None, None, D("15"))],
                                      "cca_id bigint, shipping_type_id int, cost decimal(18,2), margin decimal(18,2), "
                                      "price decimal(18,2)").withColumn("is_active", F.lit(True))
    ship = {(r.cca_id, r.shipping_type_id): (r.cost, r.price) for r in ops.shipping_rates(types, overrides).collect()}
    assert ship == {(None, 1): (D("1"), D("8")), (None, 3): (D("2"), D("20")), (7, 1): (D("1"), D("6")),
                    (8, 3): (D("2"), D("15"))}
    orders = spark.createDataFrame([(100, 5, 7, "ABM"), (101, 6, 8, " none "), (102, 6, 7, None)],
                                   "order_id bigint, customer_id bigint, cca_id bigint, dep_value string")
    charges = {(r.order_id, r.usoc): r.price for r in
               ops.shipping_enrollment_charges(orders, types, overrides, rates, cust).collect()}
    assert charges == {(100, "SHIP4"): D("6.00"), (102, "SHIP4"): D("6.00"), (100, "MNDEP"): D("2.50")}


def test_other_order_charges(spark):
    requests = spark.createDataFrame([(1, 5, 7, 122, 600), (2, 5, 7, 410, 100), (3, 5, 7, 122, None)],
                                     "request_id bigint, customer_id bigint, cca_id bigint, carrier_id bigint, vendor_id bigint")
    rates = spark.createDataFrame([(1, "SHIP4F", "One Time", "Ship", True), (2, "DWNPAY", "One Time", "Down", True)],
                                  "rate_id bigint, usoc string, charge_type string, description string, is_active boolean")
    cust = spark.createDataFrame([(5, 7, 1, D("1"), D("0"), D("9"), None, True), (5, 7, 2, D("1"), D("0"), D("7"), None, True)],
                                 "customer_id bigint, cca_id bigint, rate_id bigint, cost decimal(18,2), margin decimal(18,2), "
                                 "price decimal(18,2), description string, is_active boolean")
    codes = spark.createDataFrame([(c, c.lower(), True) for c in ops.STANDARD_ORDER_CODES],
                                  "usoc string, description string, is_active boolean")
    fees = spark.createDataFrame([(7, "FUL1", "One Time", "Vendor A", D("1"), D("0"), D("3")),
                                  (7, "FUL2", "One Time", "Carrier", D("1"), D("0"), D("4"))],
                                 "cca_id bigint, usoc string, charge_type string, vendor_description string, "
                                 "cost decimal(18,2), margin decimal(18,2), price decimal(18,2)")
    vmap = spark.createDataFrame([(122, 600, "Vendor A"), (None, None, "Carrier")],
                                 "carrier_id bigint, vendor_id bigint, vendor_description string")
    got = ops.other_order_charges(requests, rates, cust, codes, fees, vmap).collect()
    by = {}
    for r in got:
        by.setdefault(r.request_id, set()).add(r.usoc)
    assert "SHIP4F" not in by[1] and "SHIP4F" in by[2]
    assert "FUL1" in by[1] and "FUL2" not in by[1] and by[2] >= {"FUL2"} and "FUL1" not in by[2]
    assert {"FUL1", "FUL2"} <= by[3]
    assert len([r for r in got if r.request_id == 1 and r.usoc == "DWNPAY"]) == 1   # custom rate wins
    assert len(by[1] & set(ops.STANDARD_ORDER_CODES)) == 9


def test_addon_properties_keep_nulls(spark):
    staging = spark.createDataFrame([(1, 10, "apn.example", None), (1, 11, "x", "10.0.0.1")],
                                    "order_id bigint, item_id bigint, apn string, ip_address string")
    addons = spark.createDataFrame([(10, " ip address "), (11, "Other")], "item_id bigint, addon_name string")
    got = sorted((r.item_id, r.property, r.value) for r in ops.addon_properties(staging, addons).collect())
    assert got == [(10, "APN", "apn.example"), (10, "IP", None)]


def test_header_tasks_and_sites(spark):
    orders = frame(spark, "mobility_orders", [
        dict(order_id=1, customer_id=5, carrier_id=122, cca_id=7, type_id=3, stage_id=7001, owner_id=1, opened_by_id=2,
             requestor_id=-5, opened_at=T0),
        dict(order_id=2, customer_id=5, carrier_id=122, cca_id=7, type_id=3, stage_id=2001, owner_id=None, opened_by_id=2,
             requestor_id=2, opened_at=T0),
    ])
    accounts = frame(spark, "carrier_accounts", [dict(cca_id=7, customer_id=5, customer_name=" Acme ", carrier_id=122,
                                                      carrier_name="C", fan="F1", ban="B1", account_name=" ",
                                                      channel="Retail", is_managed=True, is_active=True)])
    users = spark.createDataFrame([(1, " Ann ", True), (2, "Bo", True)], "user_id bigint, user_name string, is_active boolean")
    history = frame(spark, "item_history", [dict(history_id=1, order_id=1, change_type="stage", change_to="7001",
                                                 event_at=T0, recorded_at=T0),
                                            dict(history_id=2, order_id=2, item_id=20, change_type="shipped",
                                                 change_to="1", event_at=T0, recorded_at=T0)])
    approvals = spark.createDataFrame([(2, 1, True, 2), (2, 1, True, 1), (2, 1, True, 2)],
                                      "order_id bigint, status_id int, is_active boolean, approver_id bigint")
    billing = spark.createDataFrame([(5, "1 Main St", "Springfield")], "customer_id bigint, address1 string, city string")
    header_items = frame(spark, "order_items", [dict(item_id=10, order_id=1, device_id=1, status_id=7001, is_active=True),
                                                dict(item_id=20, order_id=2, device_id=1, status_id=1001, is_active=True)])
    got = {r.order_id: r for r in
           ops.order_header(orders, header_items, accounts, users, history, approvals, billing).collect()}
    assert not got[1].is_cancellable and got[2].is_cancellable
    assert not got[1].has_shipped and got[2].has_shipped
    assert got[2].approvers == "Ann, Bo" and got[1].approvers is None and got[1].subtypes == ""
    assert got[1].account_name == "F1 - B1" and got[1].requestor_name == "Inventory Management"
    assert got[1].status == "Closed" and got[1].stage_entered_at == T0 and got[1].owner_name == "Ann"
    assert got[2].stage_label == "Needs Approval" and got[2].requestor_name == "Bo"
    items = frame(spark, "order_items", [dict(item_id=10, order_id=1, device_id=1, status_id=1001, is_active=True)])
    tasks = spark.createDataFrame([(1, 10, "Ship", "High", "Open", dt.datetime(2024, 12, 31, 9, 0), 1)],
                                  "task_id bigint, item_id bigint, task_type string, priority string, stage string, "
                                  "opened_at timestamp_ntz, owner_id bigint")
    (t,) = ops.item_tasks(tasks, users, orders, items, accounts, dt.datetime(2025, 1, 1)).collect()
    assert (t.summary_type, t.owner_name, t.age) == ("vTask", "Ann", "9 hours")


def test_catalog_entries_for_refills(spark):
    catalog = frame(spark, "catalog", [
        dict(catalog_id=4, customer_id=900000, carrier_id=122, device_id=1, status_id=1, is_deleted=False),
        dict(catalog_id=5, customer_id=900000, carrier_id=122, device_id=2, status_id=2, is_deleted=False),
        dict(catalog_id=6, customer_id=900000, carrier_id=178, device_id=1, status_id=1, is_deleted=True),
    ])
    new_orders = spark.createDataFrame([(122, 1), (122, 2), (178, 1), (178, 1)], "carrier_id bigint, device_id bigint")
    rows = replenishment.ensure_catalog_entries(catalog, new_orders).collect()
    assert sorted((r.carrier_id, r.device_id, r.usoc) for r in rows) == [(122, 2, "MNEQUIP"), (178, 1, "MNEQUIP")]
    assert sorted(r.catalog_id for r in rows) == [7, 8]
    entries = details.catalog_entries(catalog).collect()
    assert {(r.carrier_id, r.device_id) for r in entries} == {(122, 1), (122, 2)}


def test_item_addresses_sites_and_shipments(spark):
    accounts, locations, addresses = _sites(spark)
    free = frame(spark, "addresses", [dict(address_id=20, customer_id=5, rel_type=None, rel_id=None, address_type="S",
                                           address1="5 Free Way", city="Capital City", state="IL", is_active=True)])
    addresses = addresses.unionByName(free)
    item_sites = spark.createDataFrame(
        [(100, 1, 5, "a", 1), (101, 1, 5, "L", 1), (102, 1, 5, None, None), (103, 2, 5, "a", 2)],
        "item_id bigint, order_id bigint, customer_id bigint, rel_type string, rel_id bigint",
    )
    items = frame(spark, "order_items", [dict(item_id=i, order_id=1 if i < 103 else 2, device_id=1, status_id=1001,
                                              tracking_number="T" if i < 102 else None, is_active=True)
                                         for i in (100, 101, 102, 103)])
    ship = details.item_ship_address(items, item_sites, addresses, accounts, locations)
    got = {r.item_id: (r.rel_type, r.address1) for r in ship.collect()}
    assert got == {100: ("a", "1 Main St"), 101: ("l", "9 Dock Rd"), 102: ("f", "5 Free Way"), 103: ("a", "2 Side St")}
    orders = frame(spark, "mobility_orders", [dict(order_id=o, customer_id=5, carrier_id=122, cca_id=7, type_id=3,
                                                   stage_id=2001, requestor_id=-1, opened_at=T0) for o in (1, 2)])
    cas = frame(spark, "carrier_accounts", [dict(cca_id=7, customer_id=5, customer_name="A", carrier_id=122,
                                                 carrier_name="C", channel="Retail", is_managed=True, is_active=True)])
    sites = {(r.order_id, r.display_name) for r in ops.order_sites(orders, item_sites, accounts, locations, cas).collect()}
    assert sites == {(1, "HQ"), (1, "Depot"), (2, "Branch")}
    contacts = spark.createDataFrame([(100, "Pat Doe")], "item_id bigint, attention string")
    shipments = ops.order_shipping(orders, items, ship, contacts).collect()
    assert len(shipments) == 4 and {r.recipient for r in shipments} == {"Pat Doe", None}


def test_address_book_offers_open_item_addresses(spark):
    accounts, locations, addresses = _sites(spark)
    on_items = frame(spark, "addresses", [
        dict(address_id=30, customer_id=5, rel_type="i", rel_id=100, address_type="S", alias="Item ship",
             address1="7 Open Rd", is_active=True),
        dict(address_id=31, customer_id=5, rel_type="i", rel_id=100, address_type="B", alias="Item bill",
             address1="8 Bill Rd", is_active=True),
        dict(address_id=32, customer_id=5, rel_type="i", rel_id=101, address_type="S", alias="Closed item",
             address1="9 Done Rd", is_active=True),
    ])
    items = frame(spark, "order_items", [dict(item_id=100, order_id=1, device_id=1, status_id=1001, is_active=True),
                                         dict(item_id=101, order_id=1, device_id=1, status_id=7001, is_active=True)])
    book = ops.address_book(addresses.unionByName(on_items), accounts, locations, "S", items)
    aliases = {r.alias for r in book.collect()}
    assert {"Item ship", "Item bill"} <= aliases and "Closed item" not in aliases
    without = {r.alias for r in ops.address_book(addresses.unionByName(on_items), accounts, locations).collect()}
    assert not ({"Item ship", "Item bill", "Closed item"} & without)
