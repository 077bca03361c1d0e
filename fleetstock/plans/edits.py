"""Order-edit reports and the order-edit job over the ``order_edits`` table of a data directory.

``edit_tables`` runs every step of a batch lazily; the report functions pick
one step's result, and ``run_order_edit_job`` publishes the next state of
every changed table in one run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import max_or_zero, number_rows
from fleetstock.operators import completion
from fleetstock.operators import edits as ops
from fleetstock.sources import Tables, work_root
from fleetstock.sources.publish import ensure_checkpoint_dir
from fleetstock.sources.state import TableState


def read_edits(t: Tables) -> dict[str, DataFrame]:
    """The batch read and judged: ``parsed`` edits, their unit rows, ``rejects`` and ``accepted`` edits.

    Parsed and accepted edits feed every later step, so they are checkpointed to the session's shared folder: each
    step reads them back instead of parsing the payloads again, and a lost executor costs no more than that.
    """
    ensure_checkpoint_dir(t.spark)
    parsed = ops.read_device_payloads(t.order_edits).checkpoint()
    payload_rows = ops.shred_device_payloads(parsed)
    rejects = ops.edit_rejects(parsed, payload_rows, t.order_devices, t.order_items).checkpoint()
    return {"parsed": parsed, "payload_rows": payload_rows, "rejects": rejects, "accepted": ops.accepted_edits(parsed, rejects).checkpoint()}


def synced_units(t: Tables, batch: dict[str, DataFrame]) -> DataFrame:
    return ops.sync_order_devices(t.order_devices, batch["accepted"], batch["payload_rows"], t.order_items)


def status_steps(t: Tables, batch: dict[str, DataFrame], hold: bool) -> DataFrame:
    return ops.status_steps(batch["accepted"], t.order_items, t.mobility_orders, t.carrier_accounts, hold)


def rebuilt_charges(t: Tables, batch: dict[str, DataFrame], steps: DataFrame) -> DataFrame:
    equipment = ops.equipment_charges(batch["accepted"], t.order_charges, t.order_items, t.devices)
    return ops.rebuild_item_charges(t.order_charges, steps, equipment, ops.shred_charge_payloads(batch["accepted"]))


def shred_device_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows of every readable payload, and one row with ``reject_reason`` per unreadable edit."""
    parsed = ops.read_device_payloads(Tables(spark, data_dir).order_edits)
    rejected = parsed.filter(F.col("payload_state") == "rejected").select("edit_id", "submitted_at", "item_id", "reject_reason")
    return ops.shred_device_payloads(parsed).unionByName(rejected, allowMissingColumns=True)


def shred_charge_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbilled charges listed by the edits that take effect."""
    return ops.shred_charge_payloads(read_edits(Tables(spark, data_dir))["accepted"])


def sync_order_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edited items' units after the sync, plus those it removed (``change = 'deleted'``)."""
    t = Tables(spark, data_dir)
    batch = read_edits(t)
    synced = synced_units(t, batch).filter(F.col("change") != "kept")
    items = batch["accepted"].filter("sets_units").select("item_id")
    before = t.order_devices.join(items, "item_id", "left_semi")
    deleted = before.join(synced.select("order_device_id"), "order_device_id", "left_anti")
    return synced.unionByName(deleted.withColumn("change", F.lit("deleted")))


def reprice_order_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit of an edited item after sync and reprice."""
    t = Tables(spark, data_dir)
    batch = read_edits(t)
    units = synced_units(t, batch).join(batch["accepted"].select("item_id"), "item_id", "left_semi")
    return ops.reprice_order_devices(units, batch["accepted"])


def rebuild_item_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges the batch deactivated or added."""
    t = Tables(spark, data_dir)
    batch = read_edits(t)
    return rebuilt_charges(t, batch, status_steps(t, batch, hold=False)).filter(F.col("change") != "kept")


def apply_item_status(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, hold: bool = False
) -> DataFrame:
    """Next state of every edited item."""
    t = Tables(spark, data_dir)
    return ops.apply_item_status(t.order_items, status_steps(t, read_edits(t), hold), as_of)


def run_order_edit_job(
    spark: SparkSession,
    data_dir: str,
    state_root: str | None = None,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    hold: bool = False,
) -> DataFrame:
    """Apply all order edits and publish units, charges, items, history, billing log and received stock.

    An edit is handled once: those of earlier runs over the same state are left out.
    Everything the batch changes becomes visible in one commit; rejected
    edits change nothing and are listed with their reason.  Completed
    provider refill items are received into the store as available units.
    Returns one row per edit: outcome, reason, units and charges after the
    edit, and the item's new status.
    """
    root = state_root or work_root(spark, "order_edit_job", uuid.uuid4().hex)
    state = TableState(spark, root, data_dir)
    t = state.tables()
    t = t.overlay(order_edits=t.order_edits.join(t.applied_edits.select("edit_id"), "edit_id", "left_anti"))
    batch = read_edits(t)
    steps = status_steps(t, batch, hold).checkpoint()
    run = state.begin("order-edits")
    ts = F.lit(as_of).cast("timestamp_ntz")
    devices_next = run.replace("order_devices", ops.reprice_order_devices(synced_units(t, batch), batch["accepted"]))
    charges_next = run.replace("order_charges", rebuilt_charges(t, batch, steps))
    items = run.extra("edited_items", ops.apply_item_status(t.order_items, steps, as_of))
    item_next = t.order_items.join(items.select("item_id"), "item_id", "left_anti").unionByName(
        items.select(*t.order_items.columns)
    )
    items_next = run.replace("order_items", item_next)
    moves = steps.filter(F.col("status_id") != F.col("previous_status_id"))
    run.append(
        "item_history",
        number_rows(moves, "history_id", max_or_zero(t.item_history, "history_id"), ["submitted_at", "edit_id"]).select(
            "history_id", "order_id", "item_id", F.lit("status").alias("change_type"),
            F.col("status_id").cast("string").alias("change_to"),
            F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("changed_by_id"), F.col("submitted_at").alias("event_at"),
            ts.alias("recorded_at"),
        ),
    )
    run.append(
        "billing_log",
        moves.filter(F.col("status_id").isin(config.STATUS_COMPLETE, config.STATUS_PENDING_BILLING)).select(
            "order_id", "item_id", F.col("previous_status_id").cast("string").alias("from_status"),
            F.col("status_id").cast("string").alias("to_status"),
            F.lit(config.SYSTEM_USER_ID).cast("bigint").alias("added_by_id"), ts.alias("added_at"),
        ),
    )
    changed = items.filter("status_changed")
    closed_refills = completion.received_refills(
        t.mobility_orders, changed.filter(F.col("status_id") == config.STATUS_COMPLETE).select(*t.order_items.columns),
        devices_next, t.carrier_accounts,
    )
    received = completion.receive_replenishment(closed_refills, t.store_units, as_of, t.received_units)
    run.append("store_units", _store_rows(received, t.store_units))
    run.append("received_units", received.select("order_device_id", "unit_id", ts.alias("received_at")))
    rejects = run.extra("edit_rejects", batch["rejects"])
    unit_counts = devices_next.groupBy("item_id").agg(F.count(F.lit(1)).alias("units_after"))
    added = charges_next.join(batch["accepted"].select("item_id"), "item_id", "left_semi").filter("is_active").groupBy(
        "item_id"
    ).agg(F.count(F.lit(1)).alias("active_charges_after"))
    outcome = (
        t.order_edits.select("edit_id", "item_id")
        .join(rejects.select("edit_id", "reason"), "edit_id", "left")
        .join(unit_counts, "item_id", "left")
        .join(added, "item_id", "left")
        .join(items_next.select("item_id", F.col("status_id").alias("status_after")), "item_id", "left")
        .select(
            "edit_id",
            "item_id",
            F.when(F.col("reason").isNull(), F.lit("committed")).otherwise(F.lit("rejected")).alias("outcome"),
            "reason",
            F.coalesce("units_after", F.lit(0)).cast("bigint").alias("units_after"),
            F.coalesce("active_charges_after", F.lit(0)).cast("bigint").alias("active_charges_after"),
            "status_after",
        )
    )
    outcome = run.extra("edit_outcomes", outcome)
    run.append("applied_edits", outcome.select("edit_id", ts.alias("applied_at")))
    run.commit()
    return outcome


def _store_rows(received: DataFrame, store_units: DataFrame) -> DataFrame:
    """Received units in the store table's columns (fields the refill does not know stay NULL)."""
    return received.select(
        *[F.col(f.name) if f.name in received.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in store_units.schema.fields]
    )
