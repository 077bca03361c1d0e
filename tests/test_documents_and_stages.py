"""Nested order documents and stage turnaround, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import median
from urllib.parse import urlparse

import pytest
from table_helpers import assert_matches_sql, frame

from fleetstock.operators import search as search_ops
from fleetstock.operators.documents import ORDER_DOCUMENTS_SQL
from fleetstock.plans import exports, search
from fleetstock.sources import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_turnaround_and_documents_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(search.stage_turnaround(spark, folder), search_ops.STAGE_TURNAROUND_SQL, folder)
    documents = exports.export_order_documents(spark, folder)
    assert_matches_sql(documents, ORDER_DOCUMENTS_SQL, folder)
    assert documents.selectExpr("explode(items.item_id)").distinct().count() == Tables(spark, folder).order_items.filter("is_active").select("item_id").distinct().count()


def business_hours(start: dt.datetime, end: dt.datetime) -> int:
    total, day = dt.timedelta(), start.date()
    while day <= end.date():
        if day.weekday() < 5:
            opens, closes = (dt.datetime.combine(day, dt.time(hour)) for hour in (8, 18))
            total += max(min(end, closes) - max(start, opens), dt.timedelta())
        day += dt.timedelta(days=1)
    return total // dt.timedelta(hours=1)


def test_turnaround_equals_a_plain_version(spark, sf001):
    t = Tables(spark, sf001)
    orders = {r["order_id"]: (r["carrier_id"], r["type_id"]) for r in t.mobility_orders.collect()}
    events = {(r["order_id"], r["event_at"], r["history_id"], r["change_to"]) for r in t.item_history.filter("change_type = 'stage'").collect()}
    by_order = defaultdict(list)
    for order, at, _, stage in sorted(events):
        if not by_order[order] or by_order[order][-1][1] != stage:
            by_order[order].append((at, stage))
    groups = defaultdict(list)
    for order, starts in by_order.items():
        for (at, stage), (left, _) in zip(starts, starts[1:]):
            groups[(*orders[order], stage)].append((order, business_hours(at, left)))
    want = {key: (len(v), len({o for o, _ in v}), sum(h for _, h in v), float(median(h for _, h in v))) for key, v in groups.items()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in search.stage_turnaround(spark, sf001).collect()}
    assert found == want and len(want) > 20


def test_repeated_events_continue_a_visit(spark):
    monday = dt.datetime(2024, 5, 6)
    events = [(1, "2001", 9), (2, "2001", 11), (2, "2001", 11), (3, "3001", 33)]
    history = frame(spark, "item_history", [
        dict(history_id=i, order_id=1, change_type="stage", change_to=stage, event_at=monday + dt.timedelta(hours=h)) for i, stage, h in events
    ])
    orders = frame(spark, "mobility_orders", [dict(order_id=1, carrier_id=122, type_id=3)])
    assert [tuple(r) for r in search_ops.stage_turnaround(orders, history).collect()] == [(122, 3, "2001", 1, 1, 10, 10.0)]


def test_a_rerun_replaces_the_documents(spark, sf0001, tmp_path):
    root = str(tmp_path / "export")
    first = exports.export_order_documents(spark, sf0001, root)
    again = exports.export_order_documents(spark, sf0001, root)
    orders = Tables(spark, sf0001).mobility_orders.count()
    assert first.count() == again.count() == orders
    assert exports.read_order_documents(spark, root).inputFiles() == again.inputFiles() != first.inputFiles()
    months = {os.path.basename(os.path.dirname(urlparse(f).path)) for f in again.inputFiles()}
    assert len(months) > 12 and all(m.startswith("opened_month=20") for m in months)
    with pytest.raises(FileNotFoundError):
        exports.read_order_documents(spark, str(tmp_path / "none"))
