"""Order-search reports over a data directory."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.operators import search as ops
from fleetstock.sources import Tables


def _base(t: Tables) -> DataFrame:
    return ops.order_grid_base(t.mobility_orders, t.order_items, t.carrier_accounts)


def order_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_date_bounds(Tables(spark, data_dir).mobility_orders)


def stage_entered_at(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.stage_entered_at(t.mobility_orders, t.item_history)


def order_ages(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.order_ages(t.mobility_orders, ops.stage_entered_at(t.mobility_orders, t.item_history), as_of)


def stage_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.stage_turnaround(t.mobility_orders, t.item_history)


def order_grid_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(Tables(spark, data_dir)).select(
        "order_id", "customer_id", "carrier_id", "cca_id", "type_id", "stage_id", "owner_id", "opened_at",
        "closed_at", "active_items", "is_retail", "requestor_label", "is_lost_stolen",
    )


def grid_open(spark: SparkSession, data_dir: str, filters: ops.SearchFilters = ops.SearchFilters()) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.grid_open(_base(t), t.order_items, filters).select("order_id", "stage_id", "owner_id", "active_items")


def grid_with_closed(spark: SparkSession, data_dir: str, filters: ops.SearchFilters = ops.SearchFilters()) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.grid_with_closed(_base(t), t.order_items, filters).select("order_id", "stage_id", "owner_id", "closed_at")


def grid_cancelled(spark: SparkSession, data_dir: str, filters: ops.SearchFilters = ops.SearchFilters()) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.grid_cancelled(_base(t), t.order_items, filters).select(
        "order_id", "stage_id", "owner_id", "active_items"
    )


def grid_pending_cancel(
    spark: SparkSession, data_dir: str, filters: ops.SearchFilters = ops.SearchFilters()
) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.grid_pending_cancel(_base(t), t.order_items, filters).select(
        "order_id", "stage_id", "owner_id", "active_items"
    )


def order_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.order_charge_totals(t.mobility_orders, t.order_charges)


def order_search(
    spark: SparkSession,
    data_dir: str,
    mode: str = "open",
    channel: int = 0,
    filters: ops.SearchFilters = ops.SearchFilters(),
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    t = Tables(spark, data_dir)
    if filters.order_ids:
        # Restrict every order-keyed table before totals and ages are built, so a
        # lookup of a few orders reads only their rows (the filter reaches each scan).
        ids = list(filters.order_ids)
        t = t.overlay(**{
            name: t.get(name).filter(F.col("order_id").isin(ids))
            for name in ("mobility_orders", "order_items", "order_charges", "item_history")
        })
    totals = ops.order_charge_totals(t.mobility_orders, t.order_charges)
    ages = ops.order_ages(t.mobility_orders, ops.stage_entered_at(t.mobility_orders, t.item_history), as_of)
    return ops.order_search(_base(t), t.order_items, totals, ages, mode, channel, filters)


def _search_mode(spark: SparkSession, data_dir: str, mode: str, order_id: int | None) -> DataFrame:
    chosen = ops.SearchFilters() if order_id is None else ops.SearchFilters(order_ids=(order_id,))
    return order_search(spark, data_dir, mode=mode, channel=1, filters=chosen)


def order_search_closed(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """Every order that isn't cancelled, on accounts of any channel, or one of them."""
    return _search_mode(spark, data_dir, "closed", order_id)


def order_search_cancelled(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """Orders with a cancelled item, on accounts of any channel, or one of them."""
    return _search_mode(spark, data_dir, "cancelled", order_id)


def order_search_pending_cancel(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """Orders with an item pending cancellation, on accounts of any channel, or one of them."""
    return _search_mode(spark, data_dir, "pending_cancel", order_id)


def order_lookup(spark: SparkSession, data_dir: str, order_id: int, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The grid row of one order in closed mode (every order not cancelled), with totals and ages.

    The order-id filter is applied to every table before the joins, so the
    lookup reads only the row groups whose statistics can hold the order.
    """
    return order_search(
        spark, data_dir, mode="closed", channel=1, filters=ops.SearchFilters(order_ids=(order_id,)), as_of=as_of
    )
