"""Explicit schemas of the ordering and inventory tables, and a lazy reader.

Reading with a declared schema (no inference) keeps plans stable, lets the
Parquet reader prune columns and push filters, and fails fast on drift.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = "decimal(18,2)"

_DDL = {
    "devices": "device_id bigint, model_name string, make string, type_id int, is_multi_sim boolean",
    "offers": (
        "offer_id bigint, device_id bigint, carrier_id bigint, vendor_id bigint, condition_id bigint, "
        f"status_id int, cost {MONEY}, margin {MONEY}, price {MONEY}, added_at timestamp_ntz, "
        "changed_at timestamp_ntz"
    ),
    "carrier_accounts": (
        "cca_id bigint, customer_id bigint, customer_name string, carrier_id bigint, carrier_name string, "
        "carrier_account_id bigint, fan string, ban string, account_name string, channel string, "
        "inventory_period string, dep_value string, is_managed boolean, is_active boolean"
    ),
    "stock_policies": (
        "policy_id bigint, cca_id bigint, customer_id bigint, carrier_id bigint, device_id bigint, "
        "minimum_qty int, replenish_qty int, installment string, is_active boolean"
    ),
    "store_units": (
        "unit_id bigint, device_id bigint, customer_id bigint, carrier_id bigint, cca_id bigint, "
        "order_id bigint, item_id bigint, offer_id bigint, vendor_id bigint, condition_id bigint, "
        "status_id int, esn string, meid string, imei2 string, iccid string, eid string, dep_value string, "
        f"cost {MONEY}, margin {MONEY}, price {MONEY}, purchased_at timestamp_ntz, warranty_at timestamp_ntz, "
        "is_unlocked boolean, is_active boolean"
    ),
    "spare_units": (
        "spare_id bigint, customer_id bigint, device_id bigint, carrier_id bigint, cca_id bigint, "
        "unit_id bigint, order_id bigint, item_id bigint, esn string, meid string, purchased_at timestamp_ntz, "
        f"cost {MONEY}, margin {MONEY}, price {MONEY}, is_active boolean"
    ),
    "mobility_orders": (
        "order_id bigint, customer_id bigint, account_id bigint, carrier_id bigint, cca_id bigint, "
        "type_id int, stage_id int, order_status string, owner_id bigint, opened_by_id bigint, "
        "requestor_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, ticket_reference string, "
        "platform_tool string"
    ),
    "order_items": (
        "item_id bigint, order_id bigint, device_id bigint, status_id int, substatus_id int, subtype_id int, "
        "line_number string, replenishment_cca_id bigint, shipping_type_id int, tracking_number string, "
        "dep_value string, activated_at timestamp_ntz, closed_at timestamp_ntz, is_active boolean"
    ),
    "order_devices": (
        "order_device_id bigint, order_id bigint, item_id bigint, device_id bigint, unit_id bigint, "
        "offer_id bigint, vendor_id bigint, condition_id bigint, imei string, imei2 string, esn string, "
        f"iccid string, cost {MONEY}, margin {MONEY}, price {MONEY}, is_installment boolean, plan_months int"
    ),
    "order_charges": (
        "charge_id bigint, order_id bigint, item_id bigint, category_id int, charge_type string, usoc string, "
        f"description string, quantity int, cost {MONEY}, margin {MONEY}, price {MONEY}, times_to_bill int, "
        "has_charged int, is_active boolean"
    ),
    "item_history": (
        "history_id bigint, order_id bigint, item_id bigint, change_type string, change_to string, "
        "changed_by_id bigint, event_at timestamp_ntz, recorded_at timestamp_ntz"
    ),
    "intake_requests": (
        "request_id bigint, submitted_at timestamp_ntz, customer_name string, device string, esn string, "
        "meid string, imei string, imei2 string, iccid string, eid string, cost string, margin string, "
        "price string, warranty_term string, carrier_name string, condition string, vendor string, ban string, "
        "dep_value string, ordered_date string, purchased_date string, warranty_date string, "
        "is_unlocked boolean, is_enrolled boolean, is_esim_selected boolean, notes string"
    ),
    # Saved form of a spare item, with its units and extra charges as XML lists
    # (``<ROOT><row .../></ROOT>``, one attribute per field).
    "order_edits": (
        "edit_id bigint, submitted_at timestamp_ntz, item_id bigint, status_id int, substatus_id int, "
        f"is_installment boolean, plan_months int, down_payment {MONEY}, quantity int, cost {MONEY}, "
        f"margin {MONEY}, price {MONEY}, monthly_cost {MONEY}, monthly_price {MONEY}, usoc string, "
        "tracking_number string, devices_xml string, charges_xml string"
    ),
    # Services in use, each with the device that it runs on.
    "live_lines": (
        "line_id bigint, customer_id bigint, carrier_id bigint, cca_id bigint, channel string, status_id int, "
        "is_managed boolean, is_active boolean, line_number string, device_id bigint, esn string, meid string, "
        "imei2 string, iccid string"
    ),
    # Phone numbers and serials to check before an order or record changes.
    "identifier_requests": (
        "request_id bigint, customer_id bigint, item_id bigint, line_id bigint, type_id int, subtype_id int, "
        "carrier_id bigint, cca_id bigint, channel string, device_id bigint, unit_id bigint, line_number string, "
        "esn string, meid string, imei2 string, iccid string"
    ),
    # Devices a customer may order (carrier NULL: on every carrier), some with a price agreed for one offer.
    "catalog": (
        "catalog_id bigint, customer_id bigint, carrier_id bigint, device_id bigint, usoc string, "
        "charge_type string, status_id int, is_deleted boolean, special_offer_id bigint, "
        f"special_price {MONEY}, special_expires_at timestamp_ntz, is_special_active boolean"
    ),
    # Customer sites and their addresses (address_type 'S' shipping, 'B' billing).
    "accounts": (
        "account_id bigint, customer_id bigint, account_name string, is_corporate boolean, is_active boolean, "
        "address1 string, city string, state string, zip string, country string"
    ),
    "locations": (
        "location_id bigint, customer_id bigint, location_name string, is_active boolean, "
        "address1 string, city string, state string, zip string, country string"
    ),
    "addresses": (
        "address_id bigint, customer_id bigint, rel_type string, rel_id bigint, address_type string, alias string, "
        "attention string, address1 string, address2 string, address3 string, city string, state string, "
        "zip string, country string, is_active boolean"
    ),
    # Log of shortages found by each low-stock run.
    "replenishment_log": (
        "log_id bigint, policy_id bigint, device_id bigint, carrier_id bigint, customer_id bigint, "
        "cca_id bigint, minimum_qty int, replenish_qty int, available_qty bigint, refill_qty bigint, "
        "is_active boolean, is_replenished boolean, order_id bigint, item_id bigint, added_by_id bigint, "
        "added_at timestamp_ntz, updated_by_id bigint, updated_at timestamp_ntz"
    ),
    # Messages and logs written by jobs.
    "order_notes": (
        "order_id bigint, note_text string, is_customer_visible boolean, added_by_id bigint, added_at timestamp_ntz"
    ),
    "outbox": "order_id bigint, recipient_id bigint, subject string, body string, added_at timestamp_ntz",
    "billing_log": (
        "order_id bigint, item_id bigint, from_status string, to_status string, added_by_id bigint, "
        "added_at timestamp_ntz"
    ),
    # Refill orders created from the replenishment log, one row per log row.
    "refill_orders": (
        "log_id bigint, order_id bigint, item_id bigint, cca_id bigint, carrier_id bigint, "
        "replenishment_cca_id bigint, device_id bigint, offer_id bigint, quantity bigint, item_status string, "
        "opened_at timestamp_ntz"
    ),
    # Intake requests already loaded into the store, so a rerun loads them once.
    "intake_loaded": "request_id bigint, unit_id bigint, loaded_at timestamp_ntz",
    # Order edits already applied or rejected, so a rerun handles them once.
    "applied_edits": "edit_id bigint, applied_at timestamp_ntz",
    # Order units already moved to spare inventory, so a rerun moves them once.
    "transferred_units": "order_device_id bigint, transferred_at timestamp_ntz",
    # Refill units already taken into the store, so a rerun receives them once.
    "received_units": "order_device_id bigint, unit_id bigint, received_at timestamp_ntz",
}

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    MONEY: DecimalType(18, 2),
}


def _schema(ddl: str) -> StructType:
    """StructType of a ``name type, ...`` column list (importable without a session)."""
    fields = []
    for part in ddl.replace(f"{MONEY}", "money").split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[MONEY if type_name == "money" else type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}

# Tables every data directory holds; the others start empty and are written by jobs.
BASE_TABLES = (
    "devices", "offers", "carrier_accounts", "stock_policies", "store_units", "spare_units", "mobility_orders",
    "order_items", "order_devices", "order_charges", "item_history", "intake_requests", "order_edits",
    "live_lines", "identifier_requests", "catalog",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy, cached access to the tables under one data directory.

    ``Tables(spark, root).store_units`` reads ``<root>/store_units.parquet`` once;
    ``overlay`` swaps in a next-state DataFrame for a table without touching disk.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in BASE_TABLES:
                self._frames[name] = empty_table(self.spark, name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def overlay(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SCHEMAS)
