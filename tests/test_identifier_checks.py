"""Identifier checks against live lines: numbers, SIMs and multi-SIM device limits.

Phone numbers, SIM ids and serials below are made up for the test.
"""

from __future__ import annotations

from table_helpers import frame

from fleetstock.operators import validation as ops
from fleetstock.plans import store
from fleetstock.sources import Tables

REQ_SCHEMA = (
    "request_id bigint, item_id bigint, customer_id bigint, carrier_id bigint, cca_id bigint, "
    "channel string, type_id int, subtype_id int, line_id bigint, is_multi_sim boolean, "
    "mdns array<string>, iccids array<string>, esn string, meid string, imei2 string"
)


def _req(spark, rows):
    names = [p.split()[0] for p in REQ_SCHEMA.split(", ")]
    base = dict(customer_id=5, carrier_id=122, cca_id=7, channel="Wholesale Aggregator", type_id=1, subtype_id=1,
                is_multi_sim=False, mdns=[], iccids=[], item_id=1)
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], REQ_SCHEMA)


def _lines(spark, rows):
    base = dict(customer_id=5, carrier_id=122, cca_id=7, status_id=1000, is_managed=True, is_active=True, channel="Wholesale Aggregator")
    return frame(spark, "live_lines", [{**base, **r} for r in rows])


def test_line_in_inventory_by_subtype(spark):
    lines = _lines(spark, [dict(line_id=1, line_number="555"), dict(line_id=2, line_number="556", status_id=2000),
                           dict(line_id=3, line_number="557", carrier_id=178), dict(line_id=4, line_number="558", is_managed=False)])
    reqs = _req(spark, [
        dict(request_id=1, subtype_id=1, mdns=["555"]),                # new line: always fails
        dict(request_id=2, subtype_id=2, mdns=["557"]),                # port from another carrier: passes
        dict(request_id=3, subtype_id=2, mdns=["555"]),                # port on the same carrier: fails
        dict(request_id=4, subtype_id=3, mdns=["555"], cca_id=8),      # transfer needs same account too: passes
        dict(request_id=5, subtype_id=1, mdns=["556", "558"]),         # disconnected and unmanaged: pass
        dict(request_id=6, type_id=5, subtype_id=1, mdns=["555"], line_id=1, item_id=None),  # its own line
        dict(request_id=7, type_id=2, subtype_id=1, mdns=["555"]),     # change orders are not checked
    ])
    got = {(r.request_id, r.line_id) for r in ops.line_in_inventory(reqs, lines).collect()}
    assert got == {(1, 1), (3, 1)}


def test_sim_in_use_status_rules(spark):
    lines = _lines(spark, [dict(line_id=1, iccid="S1"), dict(line_id=2, iccid=" S2 ", status_id=3000),
                           dict(line_id=3, iccid="S3", customer_id=6), dict(line_id=4, iccid="S4", is_active=False)])
    reqs = _req(spark, [
        dict(request_id=1, iccids=["S1"]),                               # in use
        dict(request_id=2, iccids=["S2"]),                               # pending line ignored for adds
        dict(request_id=3, type_id=2, iccids=["S2"]),                    # change orders count pending lines
        dict(request_id=4, type_id=2, iccids=["S1"], line_id=1),         # own line ignored
        dict(request_id=5, iccids=["S3", "S4"]),                         # other customer, inactive line
    ])
    got = {(r.request_id, r.value) for r in ops.sim_in_use(reqs, lines).collect()}
    assert got == {(1, "S1"), (3, "S2")}


def test_multi_sim_limits_and_channel(spark):
    lines = _lines(spark, [dict(line_id=i, esn="E1") for i in range(1, 5)]                 # 4 lines by ESN
                   + [dict(line_id=i, meid="M2", imei2="M2") for i in (5, 6, 7)]           # found by both serials
                   + [dict(line_id=i, esn="E9", meid="M9", imei2="X", channel="Retail") for i in range(10, 18)])
    reqs = _req(spark, [
        dict(request_id=1, is_multi_sim=True, esn="E1"),                       # 4 wholesale lines: at the limit
        dict(request_id=2, is_multi_sim=True, esn="E1", channel="Retail"),     # other channel
        dict(request_id=3, is_multi_sim=True, meid="M2"),                      # three lines: fine
        dict(request_id=4, is_multi_sim=False, esn="E1"),                      # not multi-SIM: not checked
        dict(request_id=8, is_multi_sim=True, esn="E1", line_id=2),            # one of the 4 is its own
    ])
    got = {(r.request_id, r.message, r.lines_found) for r in ops.multi_sim_order_check(reqs, lines).collect()}
    assert got == {(1, "Device is over its line limit", 4), (2, "Device is used on another channel", 4)}
    record = _req(spark, [
        dict(request_id=5, item_id=None, type_id=5, is_multi_sim=True, esn="E9", meid="M9", imei2="X", channel="Retail"),   # 8 + 1 > 8
        dict(request_id=6, item_id=None, type_id=5, is_multi_sim=True, esn="E9", meid="M9", imei2=None, channel="Retail"),  # imei2 differs
        dict(request_id=7, item_id=None, type_id=5, is_multi_sim=True, esn=None, meid=None, imei2=None),                    # all blank
    ])
    got = {(r.request_id, r.lines_found) for r in ops.multi_sim_record_check(record, lines).collect()}
    assert got == {(5, 8)}


def test_requests_without_an_item_meet_open_orders(spark):
    orders = frame(spark, "mobility_orders", [dict(order_id=1, customer_id=5)])
    items = frame(spark, "order_items", [dict(item_id=i, order_id=1, status_id=1001, is_active=True, line_number=n) for i, n in ((1, "555"), (2, "556"))])
    requests = spark.createDataFrame(
        [(1, None, 5, "555"), (2, 1, 5, "555"), (3, 2, 5, "555"), (4, None, 6, "555")],
        "request_id bigint, item_id bigint, customer_id bigint, line_number string",
    )
    found = {(r.request_id, r.other_item_id) for r in ops.line_in_open_order(orders, items, requests).collect()}
    assert found == {(1, 1), (3, 1)}        # request 2 names its own item, request 4 another customer


def plain_multi_sim(t: Tables) -> set[tuple[int, int, bool]]:
    """Both multi-SIM checks with every request held against every line: request, lines found, other channel."""
    multi = {r["device_id"] for r in t.devices.filter("is_multi_sim").collect()}
    lines = [r for r in t.live_lines.collect() if r["is_active"] and r["status_id"] != 2000]
    clean = lambda value: (value or "").strip()
    found = set()
    for r in t.identifier_requests.collect():
        esn, meid, imei2 = map(clean, (r["esn"], r["meid"], r["imei2"]))
        if r["device_id"] not in multi or not (esn or meid or imei2):
            continue
        hits = []
        for line in lines:
            serials = [clean(line[c]) for c in ("esn", "meid", "imei2")]
            same = (esn == serials[0] if esn else meid in serials[1:] and meid) if r["item_id"] else serials == [esn, meid, imei2]
            if same and line["customer_id"] == r["customer_id"] and line["line_id"] != r["line_id"]:
                hits.append(line["channel"] != r["channel"])
        if hits and (any(hits) or len(hits) + 1 > (4 if r["channel"] == "Wholesale Aggregator" else 8)):
            found.add((r["request_id"], len(hits), any(hits)))
    return found


def test_checks_over_the_request_table(spark, sf001):
    t = Tables(spark, sf001)
    checks = [check(spark, sf001) for check in (store.multi_sim_order_check, store.multi_sim_record_check)]
    got = [(r.request_id, r.lines_found, r.message.endswith("another channel")) for check in checks for r in check.collect()]
    assert set(got) == plain_multi_sim(t) and len(set(got)) == len(got) > 0
    errors = store.validate_identifiers(spark, sf001).join(t.identifier_requests.select("request_id", "item_id"), "request_id").collect()
    assert {r["check"] for r in errors} >= {"line_in_open_order", "line_in_inventory", "sim_in_use", "store_serial_mismatches"}
    by_number = {r["request_id"] for r in errors if r["check"] == "line_in_open_order"}
    assert not any(r["request_id"] in by_number for r in errors if r["check"] in ("line_in_inventory", "sim_in_use"))


def test_split_values_gives_one_token_per_nonblank_entry(spark):
    from pyspark.sql import functions as F

    from fleetstock.functions import split_values

    df = spark.createDataFrame([(" 555 , ,556,", ), (None,), ("a.b|c",)], "t string")
    got = [r.v for r in df.select(split_values("t").alias("v")).collect()]
    assert got[0] == ["555", "556"] and got[1] is None and got[2] == ["a.b|c"]
    piped = df.select(split_values(F.col("t"), "|").alias("v")).collect()[2].v
    assert piped == ["a.b", "c"]
