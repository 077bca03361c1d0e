"""Plan shape: every report plans without Python UDFs, Cartesian products or nested-loop joins.

Reads filter and prune at the Parquet scan.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from table_helpers import data_dir, frame

from fleetstock.operators import details as details_ops
from fleetstock.plans import aging, details, replenishment, search, store

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = {
    "stock_on_hand": replenishment.stock_on_hand,
    "pooled_availability": replenishment.pooled_availability,
    "replenishment_needs": replenishment.replenishment_needs,
    "preferred_offer": replenishment.preferred_offer,
    "replenishment_orders": replenishment.replenishment_orders,
    "replenishment_units": replenishment.replenishment_units,
    "stock_position_report": replenishment.stock_position_report,
    "aged_stock": aging.aged_stock,
    "default_vendor": aging.default_vendor,
    "installment_terms": aging.installment_terms,
    "aged_orders": aging.aged_orders,
    "aged_device_charges": aging.aged_device_charges,
    "aged_unit_pricing": aging.aged_unit_pricing,
    "transfer_to_spares": aging.transfer_to_spares,
    "order_grid_base": search.order_grid_base,
    "order_ages": search.order_ages,
    "order_search": search.order_search,
    "grid_cancelled": search.grid_cancelled,
    "spare_service_details": details.spare_service_details,
    "item_charge_totals": details.item_charge_totals,
    "price_category": details.price_category,
    "intake_validation": store.intake_validation,
    "intake_serial_duplicates": store.intake_serial_duplicates,
    "unlinked_store_units": store.unlinked_store_units,
    "line_in_open_order": store.line_in_open_order,
    "store_serial_conflicts": store.store_serial_conflicts,
    "store_serial_mismatches": store.store_serial_mismatches,
    "order_device_audit": store.order_device_audit,
    "pickable_units": store.pickable_units,
    "backfill_charge_codes": store.backfill_charge_codes,
    "equipment_milestones": store.equipment_milestones,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_slow_operators(spark, name):
    plan = _plan(REPORTS[name](spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_lookup_pushes_order_id_into_every_scan(spark):
    plan = _plan(search.order_lookup(spark, data_dir("sf0.001"), 123))
    for table_columns in ("charge_type", "change_type", "subtype_id"):
        scans = [block for block in plan.split("Scan parquet") if table_columns in block.split("ReadSchema")[-1][:400]]
        assert scans and all("EqualTo(order_id,123)" in block for block in scans), table_columns


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(replenishment.inflight_refills(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<item_id:bigint,device_id:bigint>" in plan


def test_top1_limits_each_group_before_the_shuffle(spark):
    tree = _plan(store.best_margin_offer(spark, data_dir("sf0.001"))).split("\n\n")[0]
    nodes = [line.split("- ")[-1].split(" (")[0] for line in tree.splitlines() if "- " in line]
    final, exchange = nodes.index("WindowGroupLimit"), nodes.index("Exchange")
    assert final < exchange < len(nodes) - 1 - nodes[::-1].index("WindowGroupLimit")


def test_units_without_offer_or_store_unit_are_spread_over_tasks(spark):
    units = [{"order_device_id": i, "item_id": i, "order_id": 1, "device_id": 1, "imei": "1", "is_installment": False} for i in range(400)]
    units += [units[0] | {"order_device_id": 400, "offer_id": 7, "unit_id": 0}]
    orders = frame(spark, "mobility_orders", [{"order_id": 1, "customer_id": 1, "carrier_id": 1}])
    # Store units and offers may have the numbers of order units that lack them.
    offers = frame(spark, "offers", [{"offer_id": i, "device_id": 1, "price": Decimal(5), "vendor_id": 100} for i in (3, 7)])
    store_units = frame(spark, "store_units", [{"unit_id": i, "warranty_at": dt.datetime(2025, 1, 1)} for i in (0, 3)])
    catalog = frame(spark, "catalog", [{"catalog_id": 1, "customer_id": 1, "carrier_id": 1, "device_id": 1, "is_deleted": False, "status_id": 1}])
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        rows = details_ops.item_devices(frame(spark, "order_devices", units), orders, offers, store_units, catalog).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 401 and max(Counter(r["task"] for r in rows).values()) < 200
    assert [(r["order_device_id"], r["seller"]) for r in rows if r["offer_price"] is not None or r["warranty_at"] is not None] == [(400, "Carrier")]
