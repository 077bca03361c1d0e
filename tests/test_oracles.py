"""Every report with reference SQL matches DuckDB over the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest
from table_helpers import assert_matches_sql

from fleetstock.operators import aging as aging_ops
from fleetstock.operators import completion as completion_ops
from fleetstock.operators import details as details_ops
from fleetstock.operators import lookups as lookups_ops
from fleetstock.operators import replenishment as repl_ops
from fleetstock.operators import search as search_ops
from fleetstock.operators import store as store_ops
from fleetstock.operators import validation as validation_ops
from fleetstock.plans import aging, details, replenishment, search, store, streams
from fleetstock.streaming import history as history_ops

CASES = {
    "stock_on_hand": (replenishment.stock_on_hand, repl_ops.STOCK_ON_HAND_SQL),
    "pooled_availability": (replenishment.pooled_availability, repl_ops.POOLED_AVAILABILITY_SQL),
    "inflight_refills": (replenishment.inflight_refills, repl_ops.INFLIGHT_REFILLS_SQL),
    "preferred_offer": (replenishment.preferred_offer, repl_ops.PREFERRED_OFFER_SQL),
    "replenishment_orders": (replenishment.replenishment_orders, repl_ops.REPLENISHMENT_ORDERS_SQL),
    "replenishment_units": (replenishment.replenishment_units, repl_ops.REPLENISHMENT_UNITS_SQL),
    "replenishment_shipping_charges": (replenishment.replenishment_shipping_charges,
                                       repl_ops.REPLENISHMENT_SHIPPING_CHARGES_SQL),
    "replenishment_notes": (replenishment.replenishment_notes, repl_ops.REPLENISHMENT_NOTES_SQL),
    "stock_position_report": (replenishment.stock_position_report, replenishment.STOCK_POSITION_REPORT_SQL),
    "installment_terms": (aging.installment_terms, aging_ops.INSTALLMENT_TERMS_SQL),
    "aged_orders": (aging.aged_orders, aging_ops.AGED_ORDERS_SQL),
    "aged_device_charges": (aging.aged_device_charges, aging_ops.AGED_DEVICE_CHARGES_SQL),
    "auto_complete_items": (aging.auto_complete_items, aging_ops.AUTO_COMPLETE_ITEMS_SQL),
    "consume_store_units": (aging.consume_store_units, aging_ops.CONSUME_STORE_UNITS_SQL),
    "aged_unit_pricing": (aging.aged_unit_pricing, aging_ops.AGED_UNIT_PRICING_SQL),
    "aging_notices": (aging.aging_notices, aging_ops.AGING_NOTICES_SQL),
    "order_date_bounds": (search.order_date_bounds, search_ops.ORDER_DATE_BOUNDS_SQL),
    "stage_entered_at": (search.stage_entered_at, search_ops.STAGE_ENTERED_AT_SQL),
    "order_ages": (search.order_ages, search_ops.ORDER_AGES_SQL),
    "grid_open": (search.grid_open, search_ops.GRID_OPEN_SQL),
    "grid_with_closed": (search.grid_with_closed, search_ops.GRID_WITH_CLOSED_SQL),
    "grid_cancelled": (search.grid_cancelled, search_ops.GRID_CANCELLED_SQL),
    "grid_pending_cancel": (search.grid_pending_cancel, search_ops.GRID_PENDING_CANCEL_SQL),
    "order_charge_totals": (search.order_charge_totals, search_ops.ORDER_CHARGE_TOTALS_SQL),
    "item_charge_totals": (details.item_charge_totals, details_ops.ITEM_CHARGE_TOTALS_SQL),
    "spare_service_details": (details.spare_service_details, details_ops.SPARE_SERVICE_DETAILS_SQL),
    "price_category": (details.price_category, details_ops.PRICE_CATEGORY_SQL),
    "receive_replenishment": (store.receive_replenishment, completion_ops.RECEIVE_REPLENISHMENT_SQL),
    "backfill_charge_codes": (store.backfill_charge_codes, completion_ops.BACKFILL_CHARGE_CODES_SQL),
    "completion_context": (store.completion_context, completion_ops.COMPLETION_CONTEXT_SQL),
    "export_device_payloads": (store.export_device_payloads, lookups_ops.EXPORT_DEVICE_PAYLOADS_SQL),
    "billing_coverage": (store.billing_coverage, lookups_ops.BILLING_COVERAGE_SQL),
    "unlinked_store_units": (store.unlinked_store_units, store_ops.UNLINKED_STORE_UNITS_SQL),
    "relink_store_units": (store.relink_store_units, store_ops.RELINK_STORE_UNITS_SQL),
    "line_in_open_order": (store.line_in_open_order, validation_ops.LINE_IN_OPEN_ORDER_SQL),
    "item_status_stream": (streams.item_status_stream, history_ops.ITEM_STATUS_SQL),
    "order_stage_stream": (streams.order_stage_stream, search_ops.STAGE_ENTERED_AT_SQL),
    "item_history_ingest": (streams.item_history_ingest, streams.ITEM_HISTORY_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name):
    build, sql = CASES[name]
    assert_matches_sql(build(spark, odd_dir), sql, odd_dir)


def test_order_search_order_on_odd_tables(spark, odd_dir):
    assert_matches_sql(search.order_search(spark, odd_dir), search_ops.ORDER_SEARCH_SQL, odd_dir, ordered=True)
