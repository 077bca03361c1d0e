"""Jobs that change tables: low-stock log refresh, refill order creation, aged-stock billing, nightly run.

Each step reads the current table state, computes next states with the pure
operators and writes them into one ``StateRun``; the run becomes visible to
readers only when it commits, after every step has succeeded.  New rows are
written once and read back, which fixes their generated ids and cuts the
lineage before the next step builds on them.  Reruns are idempotent: the
log refresh supersedes pending rows, order creation only takes rows still
pending, and aged units leave the store once billed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import allocate_ids, max_or_zero, top1
from fleetstock.operators import aging as aging_ops
from fleetstock.operators import completion as completion_ops
from fleetstock.operators import replenishment as repl_ops
from fleetstock.operators import store as store_ops
from fleetstock.plans.aging import aging_tables, became_spare
from fleetstock.plans.replenishment import stock_tables
from fleetstock.sources import Tables, work_root
from fleetstock.sources.state import StateRun, TableState

LOG_COLUMNS = (
    "log_id", "device_id", "carrier_id", "customer_id", "cca_id", "minimum_qty", "replenish_qty",
    "available_qty", "refill_qty", "is_active", "is_replenished", "added_by_id", "added_at",
)


def _ts(as_of: _dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


def refresh_log_step(run: StateRun, t: Tables, as_of: _dt.datetime) -> tuple[Tables, DataFrame]:
    """Supersede pending log rows and append this run's needs; returns the appended rows."""
    log = t.replenishment_log
    needs = stock_tables(t)["needs"]
    written = run.replace("replenishment_log", repl_ops.refresh_replenishment_log(log, needs, as_of))
    prior_max = max_or_zero(log, "log_id")
    appended = written.filter(F.col("log_id") > prior_max)
    return t.overlay(replenishment_log=written), appended


def create_orders_step(
    run: StateRun, t: Tables, as_of: _dt.datetime, only: DataFrame | None = None
) -> tuple[Tables, DataFrame]:
    """One refill order per still-pending log row; writes orders, items, units, charges and notes.

    Pending state is read from the log at this point, so rows superseded or
    already replenished by an earlier run are skipped.  ``only`` (log_id)
    limits the step to some log rows, as a stream batch does.
    """
    pending = repl_ops.pending_log_rows(t.replenishment_log)
    if only is not None:
        pending = pending.join(only.select("log_id").distinct(), "log_id", "left_semi")
    preferred = repl_ops.preferred_offer(t.offers, t.devices)
    # Pending rows are one run's rows, one per policy, so ids follow the policy as in a report.
    made = repl_ops.replenishment_orders(
        pending, preferred, t.carrier_accounts, t.mobility_orders, t.order_items, as_of, key="log_id",
        id_key="policy_id",
    )
    made = run.extra("refill_order_rows", made)
    # Every table below depends only on the stored order rows and the input tables: publish them together.
    pending: list[tuple[str, str, DataFrame]] = [("append", "refill_orders", made)]
    ts = _ts(as_of)
    pending.append((
        "append",
        "mobility_orders",
        made.select(
            "order_id", "customer_id", F.lit(None).cast("bigint").alias("account_id"), "carrier_id", "cca_id",
            "type_id", "stage_id", F.lit("Submitted").alias("order_status"), F.lit(None).cast("bigint").alias("owner_id"),
            F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("opened_by_id"), "requestor_id", "opened_at",
            F.lit(None).cast("timestamp_ntz").alias("closed_at"), F.lit(None).cast("string").alias("ticket_reference"),
            F.lit(None).cast("string").alias("platform_tool"),
        ),
    ))
    pending.append((
        "append",
        "order_items",
        made.select(
            "item_id", "order_id", "device_id",
            F.when(F.col("item_status") == str(config.STATUS_PREORDER), F.lit(config.STATUS_PREORDER))
            .otherwise(F.lit(config.STATUS_ASSIGNED))
            .alias("status_id"),
            F.lit(0).alias("substatus_id"), "subtype_id", F.lit(None).cast("string").alias("line_number"),
            "replenishment_cca_id", F.lit(1).alias("shipping_type_id"), F.lit(None).cast("string").alias("tracking_number"),
            F.lit(None).cast("string").alias("dep_value"), F.lit(None).cast("timestamp_ntz").alias("activated_at"),
            F.lit(None).cast("timestamp_ntz").alias("closed_at"), F.lit(True).alias("is_active"),
        ),
    ))
    # The item's starting status code (MPR or pre-order) is recorded as its first status event.
    history = allocate_ids(made, "history_id", max_or_zero(t.item_history, "history_id"), "log_id")
    pending.append((
        "append",
        "item_history",
        history.select(
            "history_id", "order_id", "item_id", F.lit("status").alias("change_type"),
            F.col("item_status").alias("change_to"), F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("changed_by_id"),
            ts.alias("event_at"), ts.alias("recorded_at"),
        ),
    ))
    units = repl_ops.replenishment_units(made, key="log_id").join(
        made.select("log_id", "order_id", "item_id"), "log_id"
    )
    units = units.withColumn("_unit_key", F.col("log_id") * F.lit(1_000_000) + F.col("unit_no"))
    units = allocate_ids(units, "order_device_id", max_or_zero(t.order_devices, "order_device_id"), "_unit_key")
    pending.append((
        "append",
        "order_devices",
        units.select(
            "order_device_id", "order_id", "item_id", "device_id", F.lit(None).cast("bigint").alias("unit_id"),
            "offer_id", "vendor_id", "condition_id", F.lit(None).cast("string").alias("imei"),
            F.lit(None).cast("string").alias("imei2"), F.lit(None).cast("string").alias("esn"),
            F.lit(None).cast("string").alias("iccid"), "cost", "margin", "price",
            F.lit(False).alias("is_installment"), F.lit(None).cast("int").alias("plan_months"),
        ),
    ))
    ship = repl_ops.replenishment_shipping_charges(made, key="log_id").join(made.select("log_id", "order_id"), "log_id")
    ship = allocate_ids(ship, "charge_id", max_or_zero(t.order_charges, "charge_id"), "log_id")
    pending.append((
        "append",
        "order_charges",
        ship.select(
            "charge_id", "order_id", "item_id", F.lit(config.CATEGORY_ACCOUNT).alias("category_id"), "charge_type",
            "usoc", F.lit("Shipping").alias("description"), "quantity", "cost", "margin", "price", "times_to_bill",
            "has_charged", "is_active",
        ),
    ))
    notes = repl_ops.replenishment_notes(
        made.select("log_id", F.col("replenishment_cca_id").alias("cca_id"), "device_id", "minimum_qty", "replenish_qty"),
        t.carrier_accounts,
        t.devices,
        key="log_id",
    ).join(made.select("log_id", "order_id"), "log_id")
    pending.append(("append", "order_notes", notes.select(
        "order_id", "note_text", "is_customer_visible", "added_by_id", ts.alias("added_at")
    )))
    pending.append(("replace", "replenishment_log", repl_ops.close_replenishment_log(t.replenishment_log, made)))
    written = run.publish_many(pending)
    orders, items, closed = written["mobility_orders"], written["order_items"], written["replenishment_log"]
    return (
        t.overlay(
            mobility_orders=run.read("mobility_orders"),
            order_items=run.read("order_items"),
            order_devices=run.read("order_devices"),
            order_charges=run.read("order_charges"),
            item_history=run.read("item_history"),
            replenishment_log=closed,
        ),
        made.join(orders.select("order_id"), "order_id", "left_semi").join(items.select("item_id"), "item_id", "left_semi"),
    )


def aged_billing_step(run: StateRun, t: Tables, as_of: _dt.datetime, hold: bool = False) -> tuple[Tables, DataFrame]:
    """Bill aged store units: spare orders, device rows, charges, completion, spares and store consumption."""
    # Aged units are derived once and stored with the run; every later step reads them back.
    units = run.extra("aged_units", aging_ops.aged_units(t.stock_policies, t.carrier_accounts, t.store_units, as_of))
    a = aging_tables(t, as_of, hold, units)
    ts = _ts(as_of)
    groups = run.extra("aged_group_orders", a["group_orders"])
    completed = run.extra("aged_completed_items", aging_ops.auto_complete_items(groups, as_of, hold))
    rows = run.extra("aged_order_rows", aging_ops.aged_orders(groups, units))
    terms = run.extra("aged_terms", a["terms"])
    # Every table below depends only on the stored rows above and the input tables: publish them together.
    pending: list[tuple[str, str, DataFrame]] = []
    pending.append((
        "append",
        "mobility_orders",
        groups.select(
            "order_id", "customer_id", F.lit(None).cast("bigint").alias("account_id"), "carrier_id", "cca_id", "type_id",
            F.lit(config.STAGE_NEW).alias("stage_id"), F.lit("Submitted").alias("order_status"),
            F.lit(None).cast("bigint").alias("owner_id"), F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("opened_by_id"),
            F.lit(config.REQUESTOR_INVENTORY).cast("bigint").alias("requestor_id"), "opened_at",
            F.lit(None).cast("timestamp_ntz").alias("closed_at"), F.lit(None).cast("string").alias("ticket_reference"),
            F.lit(None).cast("string").alias("platform_tool"),
        ),
    ))
    pending.append((
        "append",
        "order_items",
        completed.join(groups.select("item_id", "order_dep_value"), "item_id").select(
            "item_id", "order_id", "device_id",
            F.lit(config.STATUS_PENDING_BILLING if hold else config.STATUS_COMPLETE).alias("status_id"),
            F.lit(0).alias("substatus_id"), F.lit(config.SUBTYPE_NEW).alias("subtype_id"),
            F.lit(None).cast("string").alias("line_number"), F.lit(None).cast("bigint").alias("replenishment_cca_id"),
            F.lit(1).alias("shipping_type_id"), F.lit(None).cast("string").alias("tracking_number"),
            F.col("order_dep_value").alias("dep_value"), ts.alias("activated_at"), F.col("closed_at"),
            F.lit(True).alias("is_active"),
        ),
    ))
    pending.append(("append", "billing_log", aging_ops.billing_transitions(completed, as_of)))
    months = terms.select("unit_id", "months")
    pricing = aging_ops.aged_unit_pricing(
        units, t.carrier_accounts, t.offers, aging_ops.default_vendor(t.offers, t.devices), None, as_of
    ).select("unit_id", F.col("list_offer_id").alias("offer_id"), F.col("vendor_id"))
    devices_rows = rows.join(months, "unit_id", "left").join(pricing, "unit_id", "left")
    devices_rows = allocate_ids(devices_rows, "order_device_id", max_or_zero(t.order_devices, "order_device_id"), "unit_id")
    pending.append((
        "append",
        "order_devices",
        devices_rows.select(
            "order_device_id", "order_id", "item_id", "device_id", "unit_id", "offer_id", "vendor_id", "condition_id",
            "imei", "imei2", "esn", "iccid", "cost", "margin", "price",
            F.col("months").isNotNull().alias("is_installment"), F.col("months").alias("plan_months"),
        ),
    ))
    charges = _group_charges(aging_ops.aged_device_charges(units, terms), groups)
    charges = allocate_ids(charges, "charge_id", max_or_zero(t.order_charges, "charge_id"), "item_id")
    pending.append((
        "append",
        "order_charges",
        charges.select(
            "charge_id", "order_id", "item_id", F.lit(config.CATEGORY_DEVICE).alias("category_id"), "charge_type",
            "usoc", F.lit("Unused inventory").alias("description"), "quantity", "cost",
            F.lit(None).cast("decimal(18,2)").alias("margin"), "price", "times_to_bill", "has_charged", "is_active",
        ),
    ))
    spare_flags = became_spare(units, t.carrier_accounts, t.offers, hold)
    spares = units.join(spare_flags.filter(F.col("became_spare")), "unit_id").join(
        t.carrier_accounts.select("cca_id", F.col("carrier_id").alias("_carrier")), "cca_id", "left"
    )
    spares = allocate_ids(spares, "spare_id", max_or_zero(t.spare_units, "spare_id"), "unit_id")
    pending.append((
        "append",
        "spare_units",
        spares.select(
            "spare_id", "customer_id", "device_id", F.col("_carrier").alias("carrier_id"),
            F.lit(None).cast("bigint").alias("cca_id"), F.lit(None).cast("bigint").alias("unit_id"),
            F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("bigint").alias("item_id"), "esn", "meid",
            ts.alias("purchased_at"), "cost", "margin", "price", F.lit(True).alias("is_active"),
        ),
    ))
    pending.append(("replace", "store_units", aging_ops.consume_store_units(t.store_units, rows)))
    notices = aging_ops.aging_notices(groups, t.carrier_accounts, t.devices, t.mobility_orders)
    pending.append(("append", "order_notes", notices.select(
        "order_id", "note_text", F.lit(True).alias("is_customer_visible"), "added_by_id", "added_at"
    )))
    pending.append((
        "append",
        "outbox",
        notices.filter(F.col("is_deliverable")).select(
            "order_id", "recipient_id", "subject", F.col("note_text").alias("body"), "added_at"
        ),
    ))
    written = run.publish_many(pending)
    new_charges, store_next = written["order_charges"], written["store_units"]
    report = (
        rows.select("unit_id", "customer_id", "cca_id", "device_id", "item_id")
        .join(terms.select("unit_id", "months", "monthly_price"), "unit_id", "left")
        .join(new_charges.select("item_id", "usoc"), "item_id", "left")
        .join(completed.select("item_id", "status"), "item_id", "left")
        .join(spare_flags, "unit_id", "left")
        .select("unit_id", "customer_id", "cca_id", "device_id", "months", "monthly_price", "usoc", "status", "became_spare")
    )
    report = run.extra("aged_stock_billing", report)
    return (
        t.overlay(
            mobility_orders=run.read("mobility_orders"),
            order_items=run.read("order_items"),
            order_devices=run.read("order_devices"),
            order_charges=run.read("order_charges"),
            spare_units=run.read("spare_units"),
            store_units=store_next,
        ),
        report,
    )


def _group_charges(charges: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach each group's new order and item to its equipment charge (NULL-safe on the group keys)."""
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in aging_ops.GROUP_KEYS], "order_id", "item_id")
    cond = None
    for k in aging_ops.GROUP_KEYS:
        c = charges[k].eqNullSafe(g[f"_g_{k}"])
        cond = c if cond is None else cond & c
    return charges.join(g, cond).drop(*[f"_g_{k}" for k in aging_ops.GROUP_KEYS])


def _state(spark: SparkSession, data_dir: str, state_root: str | None, label: str) -> TableState:
    root = state_root or work_root(spark, label, uuid.uuid4().hex)
    return TableState(spark, root, data_dir)


def run_replenishment_log_refresh(
    spark: SparkSession, data_dir: str, state_root: str | None = None, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Low-stock job: supersede pending log rows, append this run's needs, publish the next log."""
    state = _state(spark, data_dir, state_root, "replenishment_log_refresh")
    run = state.begin("log-refresh")
    _, appended = refresh_log_step(run, state.tables(), as_of)
    appended = run.extra("appended_log_rows", appended)
    run.commit()
    return appended.select(*LOG_COLUMNS)


def run_refill_order_creation(
    spark: SparkSession, data_dir: str, state_root: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Create refill orders for every pending log row of the current state and publish them."""
    state = TableState(spark, state_root, data_dir)
    run = state.begin("refill-orders")
    _, made = create_orders_step(run, state.tables(), as_of)
    run.commit()
    return made


def run_aged_stock_billing(
    spark: SparkSession,
    data_dir: str,
    state_root: str | None = None,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    hold: bool = False,
) -> DataFrame:
    """Aging job: bill aged units, complete their items, move them to spares and out of the store."""
    state = _state(spark, data_dir, state_root, "aged_stock_billing_job")
    run = state.begin("aged-billing")
    _, report = aged_billing_step(run, state.tables(), as_of, hold)
    run.commit()
    return report


def run_nightly_inventory(
    spark: SparkSession,
    data_dir: str,
    state_root: str | None = None,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    hold: bool = False,
) -> DataFrame:
    """Nightly sequence in one published run: log refresh, refill orders, then aged-stock billing.

    Aging reads the store as it was before this run's refill orders (they are
    not received yet).  Returns one row counting what each step made.
    """
    state = _state(spark, data_dir, state_root, "nightly_inventory_run")
    run = state.begin("nightly")
    t0 = state.tables()
    t1, appended = refresh_log_step(run, t0, as_of)
    t2, made = create_orders_step(run, t1, as_of)
    _, aged = aged_billing_step(run, t2.overlay(store_units=t0.store_units), as_of, hold)
    needs = appended.agg(
        F.count(F.lit(1)).alias("needs_logged"),
        F.coalesce(F.sum(F.greatest("refill_qty", F.lit(0))), F.lit(0)).cast("bigint").alias("units_ordered"),
        F.lit(1).alias("_k"),
    )
    orders = made.agg(F.count(F.lit(1)).alias("orders_created"), F.lit(1).alias("_k"))
    aged_counts = aged.agg(F.count(F.lit(1)).alias("aged_units"), F.lit(1).alias("_k"))
    group_count = run.writer.read("aged_group_orders").agg(F.count(F.lit(1)).alias("aged_groups"), F.lit(1).alias("_k"))
    summary = needs.join(orders, "_k").join(group_count, "_k").join(aged_counts, "_k")
    summary = run.extra(
        "nightly_summary", summary.select("needs_logged", "orders_created", "units_ordered", "aged_groups", "aged_units")
    )
    run.commit()
    return summary


AGED_STOCK_BILLING_JOB_SQL = f"""WITH {aging_ops.INSTALLMENT_TERMS_CTE}
SELECT u.unit_id, u.customer_id, u.cca_id, u.device_id, t.months, t.monthly_price,
       CASE WHEN bool_or(t.is_installment) OVER (PARTITION BY u.customer_id, u.cca_id, u.device_id, u.dep_value,
                 u.condition_id) THEN 'MINSTPLAN' ELSE 'MNEQUIP' END AS usoc,
       'Complete' AS status,
       EXISTS (SELECT 1 FROM offers f JOIN carrier_accounts a ON a.carrier_id = f.carrier_id
                WHERE a.cca_id = u.cca_id AND f.device_id = u.device_id) AS became_spare
  FROM q_aged_units u JOIN q_terms t ON t.unit_id = u.unit_id"""

NIGHTLY_INVENTORY_RUN_SQL = f"""WITH {repl_ops.REPLENISHMENT_NEEDS_CTE},{aging_ops.AGED_UNITS_CTE}
SELECT (SELECT COUNT(*) FROM q_needs) AS needs_logged, (SELECT COUNT(*) FROM q_needs) AS orders_created,
       (SELECT CAST(COALESCE(SUM(greatest(refill_qty, 0)), 0) AS BIGINT) FROM q_needs) AS units_ordered,
       (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, cca_id, device_id, dep_value, condition_id
                                FROM q_aged_units)) AS aged_groups,
       (SELECT COUNT(*) FROM q_aged_units) AS aged_units"""


def run_spare_completion(
    spark: SparkSession,
    data_dir: str,
    state_root: str | None = None,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Completion job for spare items: milestones, billing and code backfills, spares and store consumption.

    * Orders without a carrier account get the customer's account on the carrier.
    * Blank codes on active device charges are filled; items whose charges
      should be captured (shipped and ready, or a completed spare item) get
      their unbilled device charges flagged for billing.
    * Units of completed customer spare items become spares once: units
      moved by an earlier run are listed in ``transferred_units`` and skipped.
    * Store units picked for those order units are marked sent and linked.

    Returns one row per unit moved by this run.
    """
    state = _state(spark, data_dir, state_root, "spare_completion_job")
    t = state.tables()
    run = state.begin("spare-completion")
    milestones = run.extra(
        "milestones", completion_ops.equipment_milestones(t.mobility_orders, t.order_items, t.item_history, t.order_charges)
    )
    filled = completion_ops.backfill_order_billing(t.mobility_orders, t.carrier_accounts)
    run.replace(
        "mobility_orders",
        t.mobility_orders.drop("cca_id").join(filled.select("order_id", "cca_id"), "order_id"),
    )
    codes = completion_ops.backfill_charge_codes(t.order_charges, t.order_devices, t.devices).select(
        "charge_id", F.col("usoc").alias("_usoc")
    )
    capture = milestones.filter("capture_charges").select("item_id", F.lit(True).alias("_capture"))
    flag = (
        F.coalesce("_capture", F.lit(False))
        & F.col("is_active")
        & (F.col("category_id") == config.CATEGORY_DEVICE)
        & (F.coalesce("has_charged", F.lit(0)) == 0)
    )
    charges = (
        t.order_charges.join(codes, "charge_id")
        .join(capture, "item_id", "left")
        .withColumns({"usoc": F.col("_usoc"), "has_charged": F.when(flag, F.lit(1)).otherwise(F.col("has_charged"))})
        .drop("_usoc", "_capture")
    )
    run.replace("order_charges", charges)
    moved = aging_ops.transfer_to_spares(t.mobility_orders, t.order_items, t.order_devices, t.offers, as_of).join(
        t.transferred_units.select("order_device_id"), "order_device_id", "left_anti"
    )
    moved = run.extra("moved_units", moved)
    spares = allocate_ids(moved, "spare_id", max_or_zero(t.spare_units, "spare_id"), "order_device_id")
    run.append(
        "spare_units",
        spares.select(
            "spare_id", "customer_id", "device_id", "carrier_id", F.lit(None).cast("bigint").alias("cca_id"),
            F.lit(None).cast("bigint").alias("unit_id"), F.lit(None).cast("bigint").alias("order_id"),
            F.lit(None).cast("bigint").alias("item_id"), "esn", "meid", "purchased_at", "cost", "margin", "price",
            "is_active",
        ),
    )
    run.append("transferred_units", moved.select("order_device_id", _ts(as_of).alias("transferred_at")))
    picked = moved.join(t.order_devices.select("order_device_id", "unit_id", "order_id", "item_id"), "order_device_id").filter(
        F.col("unit_id").isNotNull()
    )
    # Several order units may name one store unit; the first of them takes it.
    links = top1(picked, ["unit_id"], [F.col("order_device_id")]).select("unit_id", "order_id", "item_id")
    run.replace("store_units", aging_ops.consume_store_units(t.store_units, links))
    report = picked.select("order_device_id", F.col("unit_id").alias("store_unit_id")).join(
        moved.select("order_device_id", "customer_id", "device_id"), "order_device_id", "right"
    ).join(t.order_devices.select("order_device_id", "item_id"), "order_device_id").join(
        milestones.select("item_id", "capture_charges"), "item_id", "left"
    )
    report = run.extra(
        "spare_completion",
        report.select("order_device_id", "item_id", "customer_id", "device_id", "store_unit_id", "capture_charges"),
    )
    run.commit()
    return report


def _fresh_run(spark: SparkSession, data_dir: str, state_root: str | None, label: str) -> tuple[TableState, StateRun]:
    state = _state(spark, data_dir, state_root, label)
    return state, state.begin(label.replace("_", "-"))


def run_replenishment_orders(
    spark: SparkSession, data_dir: str, state_root: str | None = None, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Low-stock refresh and refill-order creation in one published run; one row per need.

    Orders and items are appended, log rows are marked replenished with the
    new ids, and a rerun on the same state skips rows already replenished.
    """
    state, run = _fresh_run(spark, data_dir, state_root, "replenishment_orders")
    t1, _ = refresh_log_step(run, state.tables(), as_of)
    _, made = create_orders_step(run, t1, as_of)
    run.commit()
    return made.select(*repl_ops.REPLENISHMENT_ORDER_COLUMNS)


def _aging_run(spark: SparkSession, data_dir: str, state_root: str | None, as_of: _dt.datetime, hold: bool, label: str):
    state, run = _fresh_run(spark, data_dir, state_root, label)
    t, _ = aged_billing_step(run, state.tables(), as_of, hold)
    run.commit()
    return run, t


def run_aged_orders(
    spark: SparkSession, data_dir: str, state_root: str | None = None, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """The aging job's new spare orders, one row per aged unit with its order and item."""
    run, _ = _aging_run(spark, data_dir, state_root, as_of, False, "aged_orders")
    return run.writer.read("aged_order_rows").select(*aging_ops.AGED_ORDER_COLUMNS)


def run_auto_complete_items(
    spark: SparkSession,
    data_dir: str,
    state_root: str | None = None,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    hold: bool = False,
) -> DataFrame:
    """The aging job's item completions (status, substatus, invoice and close dates) per aged group."""
    run, _ = _aging_run(spark, data_dir, state_root, as_of, hold, "auto_complete_items")
    return run.writer.read("aged_completed_items").select(
        *aging_ops.GROUP_KEYS, "status", "substatus", "invoiced_at", "closed_at"
    )


def run_consume_store_units(
    spark: SparkSession, data_dir: str, state_root: str | None = None, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """The store's next state after the aging job: aged units sent and linked to their new orders."""
    _, t = _aging_run(spark, data_dir, state_root, as_of, False, "consume_store_units")
    return t.store_units.select("unit_id", "status_id", "order_id", "item_id", "device_id", "customer_id")


def run_transfer_to_spares(
    spark: SparkSession, data_dir: str, state_root: str | None = None, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Append the units of completed customer spare items to spare inventory, once per unit."""
    state, run = _fresh_run(spark, data_dir, state_root, "transfer_to_spares")
    t = state.tables()
    moved = aging_ops.transfer_to_spares(t.mobility_orders, t.order_items, t.order_devices, t.offers, as_of).join(
        t.transferred_units.select("order_device_id"), "order_device_id", "left_anti"
    )
    moved = run.extra("moved_units", moved)
    spares = allocate_ids(moved, "spare_id", max_or_zero(t.spare_units, "spare_id"), "order_device_id")
    run.append(
        "spare_units",
        spares.select(
            "spare_id", "customer_id", "device_id", "carrier_id", F.lit(None).cast("bigint").alias("cca_id"),
            F.lit(None).cast("bigint").alias("unit_id"), F.lit(None).cast("bigint").alias("order_id"),
            F.lit(None).cast("bigint").alias("item_id"), "esn", "meid", "purchased_at", "cost", "margin", "price",
            "is_active",
        ),
    )
    run.append("transferred_units", moved.select("order_device_id", _ts(as_of).alias("transferred_at")))
    run.commit()
    return moved


def run_receive_replenishment(
    spark: SparkSession, data_dir: str, state_root: str | None = None, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Append store units for completed provider refill units, once per order unit."""
    state, run = _fresh_run(spark, data_dir, state_root, "receive_replenishment")
    t = state.tables()
    got = completion_ops.received_refills(t.mobility_orders, t.order_items, t.order_devices, t.carrier_accounts)
    received = run.extra(
        "received", completion_ops.receive_replenishment(got, t.store_units, as_of, t.received_units)
    )
    run.append("store_units", received.select(
        *[F.col(f.name) if f.name in received.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in t.store_units.schema.fields]
    ))
    run.append("received_units", received.select("order_device_id", "unit_id", _ts(as_of).alias("received_at")))
    run.commit()
    return received.select(*completion_ops.RECEIVE_REPLENISHMENT_COLUMNS)


def run_relink_store_units(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Link matched store units and order units to each other and publish both next states."""
    state, run = _fresh_run(spark, data_dir, state_root, "relink_store_units")
    t = state.tables()
    pairs = store_ops.unlinked_store_units(t.store_units, t.order_devices, t.order_items, t.mobility_orders)
    links = run.extra("links", store_ops.relink_store_units(pairs, t.order_items))
    store_next, devices_next = store_ops.apply_relinks(t.store_units, t.order_devices, links)
    run.replace("store_units", store_next)
    run.replace("order_devices", devices_next)
    run.commit()
    return links
