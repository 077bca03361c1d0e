"""Store, validation, lookup and completion reports over a data directory."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.operators import completion, lookups, store, validation
from fleetstock.sources import Tables, work_root
from fleetstock.sources.state import TableState


def customers_of(carrier_accounts: DataFrame) -> DataFrame:
    """Customer names known to the account table."""
    return carrier_accounts.select("customer_id", "customer_name").distinct()


def carriers_of(carrier_accounts: DataFrame) -> DataFrame:
    """Carrier names known to the account table."""
    return carrier_accounts.select("carrier_id", "carrier_name").distinct()


def intake_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.intake_derived_fields(Tables(spark, data_dir).intake_requests)


def intake_serial_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return store.intake_serial_duplicates(t.intake_requests, t.store_units, t.order_items)


def intake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return store.validate_intake(
        t.intake_requests, customers_of(t.carrier_accounts), t.devices, carriers_of(t.carrier_accounts),
        t.store_units, t.order_items,
    )


def unlinked_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return store.unlinked_store_units(t.store_units, t.order_devices, t.order_items, t.mobility_orders)


def relink_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    pairs = store.unlinked_store_units(t.store_units, t.order_devices, t.order_items, t.mobility_orders)
    return store.relink_store_units(pairs, t.order_items)


def line_in_open_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.line_in_open_order(t.mobility_orders, t.order_items)


def store_serial_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.store_serial_conflicts(t.order_devices, t.store_units)


def store_serial_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.store_serial_mismatches(t.order_devices, t.store_units)


def validation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.validation_context(t.mobility_orders, t.order_items, t.order_devices)


def _requests(t: Tables) -> DataFrame:
    return validation.identifier_requests(t.identifier_requests, t.devices)


def line_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.line_in_inventory(_requests(t), t.live_lines)


def sim_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.sim_in_use(_requests(t), t.live_lines)


def multi_sim_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.multi_sim_order_check(_requests(t), t.live_lines)


def multi_sim_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.multi_sim_record_check(_requests(t), t.live_lines)


def validate_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All identifier errors of every request, with open-order suppression applied."""
    t = Tables(spark, data_dir)
    return validation.validate_identifiers(_requests(t), t.mobility_orders, t.order_items, t.store_units, t.live_lines)


def best_margin_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.best_margin_offer(Tables(spark, data_dir).offers)


def order_device_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lookups.order_device_audit(t.order_devices, t.offers, t.order_charges, t.item_history)


def billing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.billing_coverage(Tables(spark, data_dir).order_charges)


def export_device_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lookups.export_device_payloads(t.offers, t.devices)


def receive_replenishment(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    got = completion.received_refills(t.mobility_orders, t.order_items, t.order_devices, t.carrier_accounts)
    return completion.receive_replenishment(got, t.store_units, as_of).select(*completion.RECEIVE_REPLENISHMENT_COLUMNS)


def backfill_order_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return completion.backfill_order_billing(t.mobility_orders, t.carrier_accounts)


def backfill_charge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return completion.backfill_charge_codes(t.order_charges, t.order_devices, t.devices)


def equipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return completion.equipment_milestones(t.mobility_orders, t.order_items, t.item_history, t.order_charges)


def completion_context(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return completion.completion_context(t.mobility_orders, t.order_items, t.carrier_accounts, t.item_history)


def pickable_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick candidates for every open, unpicked spare or new-line unit (requests built from the order tables)."""
    t = Tables(spark, data_dir)
    picks = (
        t.order_devices.filter(F.col("unit_id").isNull())
        .join(
            t.order_items.filter(F.col("is_active") & (F.col("status_id") == config.STATUS_ASSIGNED)).select("item_id"),
            "item_id",
            "left_semi",
        )
        .select(
            F.col("order_device_id").alias("request_id"), "item_id", "device_id",
            F.lit(None).cast("bigint").alias("carrier_id"), F.lit(None).cast("bigint").alias("customer_id"),
            "vendor_id", "condition_id",
        )
    )
    return store.pickable_units(picks, t.store_units, t.order_items, t.mobility_orders)


def _accepted_intake(t: Tables) -> tuple[DataFrame, DataFrame]:
    customers, carriers = customers_of(t.carrier_accounts), carriers_of(t.carrier_accounts)
    errors = store.validate_intake(t.intake_requests, customers, t.devices, carriers, t.store_units, t.order_items)
    return errors, store.accepted_intake(t.intake_requests, errors, customers, t.devices, carriers)


def _active_carriers(carrier_accounts: DataFrame) -> DataFrame:
    return carrier_accounts.filter(F.col("is_active")).select("carrier_id").distinct()


def ensure_offers(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Offers the intake batch adds for device/carrier pairs that have none."""
    t = Tables(spark, data_dir)
    _, accepted = _accepted_intake(t)
    return store.ensure_offers(t.offers, accepted, _active_carriers(t.carrier_accounts), as_of)


def load_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store units the intake batch appends (one per error-free request)."""
    t = Tables(spark, data_dir)
    _, accepted = _accepted_intake(t)
    return store.load_store_units(t.store_units, accepted)


def run_store_intake(
    spark: SparkSession, data_dir: str, state_root: str | None = None, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Intake job: validate raw requests, quarantine failures, add offers and store units, publish together.

    Requests already loaded by an earlier run (their request id is in the
    loaded-requests table) are skipped, so a rerun adds nothing; within the
    batch, a serial repeated by a later request is quarantined.  Returns one
    row per request: loaded or quarantined, the first failed rule, and the
    new unit id.
    """
    root = state_root or work_root(spark, "store_intake_job", uuid.uuid4().hex)
    state = TableState(spark, root, data_dir)
    t = state.tables()
    loaded_before = state.read("intake_loaded")
    t = t.overlay(intake_requests=t.intake_requests.join(loaded_before.select("request_id"), "request_id", "left_anti"))
    errors, accepted = _accepted_intake(t)
    # Within one batch the first request of a serial wins, as if requests were loaded one by one.
    repeats = store.batch_serial_repeats(accepted)
    errors = errors.unionByName(repeats)
    accepted = accepted.join(repeats.select("request_id"), "request_id", "left_anti")
    run = state.begin("store-intake")
    errors = run.extra("intake_quarantine", errors)
    run.append("offers", store.ensure_offers(t.offers, accepted, _active_carriers(t.carrier_accounts), as_of))
    units = run.extra("intake_units", store.load_store_units(t.store_units, accepted))
    run.append("store_units", units.drop("request_id"))
    run.append("intake_loaded", units.select("request_id", "unit_id", F.lit(as_of).cast("timestamp_ntz").alias("loaded_at")))
    first_error = errors.groupBy("request_id").agg(F.min_by("message", "rule_no").alias("first_error"))
    outcome = (
        t.intake_requests.select("request_id")
        .join(first_error, "request_id", "left")
        .join(units.select("request_id", "unit_id"), "request_id", "left")
        .select(
            "request_id",
            F.when(F.col("unit_id").isNotNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("outcome"),
            "first_error",
            "unit_id",
        )
    )
    outcome = run.extra("intake_outcomes", outcome)
    run.commit()
    return outcome
