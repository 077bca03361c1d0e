"""Customer sites, addresses, rates and order-header reports.

These operators work on the customer-site, address, user, rate and task
tables of the ordering system.  Each takes whole tables and returns one
DataFrame; lists of choices (an address book, a rate list) are rows, never
collected arrays.

Input columns (beyond the schemas in ``sources.tables``):

* ``rates``: rate_id, usoc, category_id, charge_type, description, cost, margin, price, times_to_bill, is_active
* ``customer_rates``: customer_id, cca_id, rate_id, cost, margin, price, description, times_to_bill, is_active
* ``charge_codes``: usoc, description, is_active
* ``shipping_types``: shipping_type_id, name, cost, margin, price, is_active
* ``shipping_overrides``: cca_id, shipping_type_id, cost, margin, price, is_active
* ``fulfillment_fees``: cca_id, usoc, charge_type, vendor_description, cost, margin, price
* ``fulfillment_vendor_map``: carrier_id (NULL: any other carrier), vendor_id, vendor_description
* ``addon_staging``: order_id, item_id, apn, ip_address; ``addon_items``: item_id, addon_name
* ``users``: user_id, user_name, is_active; ``tasks``: task_id, item_id, task_type, priority, stage,
  opened_at, owner_id
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import age_label, allocate_ids, max_or_zero, norm, top1
from fleetstock.operators.details import cancellable_orders
from fleetstock.operators.search import stage_entered_at

ADDRESS_FIELDS = ("address1", "city", "state", "zip", "country")

# Standard one-time charge codes every order may add at price 0 unless the customer has its own rate.
STANDARD_ORDER_CODES = (
    "WWACT", "WWANFUL", "WWANRTC", "DWNPAY", "MNKITTING", "MNIOSUPD", "MNEQUP_ACC", "SHIP4FF", "MNACTAPN",
)
# Shipping code a customer rate list drops on carriers that bill shipping themselves.
CARRIER_SHIPPING_USOC = "SHIP4F"
CARRIER_BILLED_SHIPPING = (122, 178, 229)
GROUND, EXPEDITED = 1, 3
IP_ADDON_NAME = "IP Address"


def _sites(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Active accounts and locations as one site table keyed by (rel_type, rel_id)."""
    acc = accounts.filter("is_active").select(
        F.lit("a").alias("rel_type"), F.col("account_id").alias("rel_id"), "customer_id",
        F.col("account_name").alias("site_name"), F.coalesce("is_corporate", F.lit(False)).alias("is_corporate"),
        *ADDRESS_FIELDS,
    )
    loc = locations.filter("is_active").select(
        F.lit("l").alias("rel_type"), F.col("location_id").alias("rel_id"), "customer_id",
        F.col("location_name").alias("site_name"), F.lit(False).alias("is_corporate"), *ADDRESS_FIELDS,
    )
    return acc.unionByName(loc)


def _is_type(col: str, address_type: str) -> Column:
    return F.upper(F.trim(F.col(col))) == address_type


def backfill_addresses(addresses: DataFrame, accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """New shipping (``S``) addresses for each active account or location that has no active one.

    Accounts and locations follow the same rule.  The new row copies the
    site's fields; ids lie above every existing address id.
    """
    sites = _sites(accounts, locations)
    has = addresses.filter(F.col("is_active") & _is_type("address_type", "S")).select("rel_type", "rel_id")
    missing = sites.join(has, ["rel_type", "rel_id"], "left_anti").withColumn(
        "_key", F.col("rel_id") * 2 + F.when(F.col("rel_type") == "l", 1).otherwise(0)
    )
    return allocate_ids(missing, "address_id", max_or_zero(addresses, "address_id"), "_key").select(
        "address_id", "customer_id", "rel_type", "rel_id", F.lit("S").alias("address_type"),
        F.col("site_name").alias("alias"), F.lit(None).cast("string").alias("attention"), "address1",
        F.lit(None).cast("string").alias("address2"), F.lit(None).cast("string").alias("address3"),
        "city", "state", "zip", "country", F.lit(True).alias("is_active"),
    )


def format_address(*parts: str) -> Column:
    """``address1, city, state zip, country`` with absent parts left out."""
    return F.concat_ws(", ", F.col(parts[0]), F.col(parts[1]), F.concat_ws(" ", F.col(parts[2]), F.col(parts[3])),
                       F.col(parts[4]))


def address_book(
    addresses: DataFrame,
    accounts: DataFrame,
    locations: DataFrame,
    address_type: str = "S",
    order_items: DataFrame | None = None,
) -> DataFrame:
    """Distinct addresses each customer can ship to, with a ``New`` row first, in display order.

    Sources: active account and location sites, and active site or free-form
    address rows of the requested type.  Given ``order_items``, addresses
    recorded on the customer's open items (``rel_type`` ``'i'``, item active
    and not cancelled or complete) are offered too: their address of the
    requested type and their old billing (``B``) address.  ``display_order``
    ranks corporate first (``New`` counts as corporate and comes first), then
    alias, state, city and street.
    """
    if address_type is None:
        raise ValueError("an address type is required")
    sites = _sites(accounts, locations).select(
        "customer_id", F.col("site_name").alias("alias"), "is_corporate", *ADDRESS_FIELDS
    )
    not_item = F.coalesce(F.lower(F.col("rel_type")) != "i", F.lit(True))
    typed = addresses.filter(F.col("is_active") & not_item & _is_type("address_type", address_type.upper())).select(
        "customer_id", "alias", F.lit(False).alias("is_corporate"), *ADDRESS_FIELDS
    )
    if order_items is not None:
        open_items = order_items.filter(
            F.col("is_active") & ~F.col("status_id").isin(config.STATUS_CANCELLED, config.STATUS_COMPLETE)
        ).select(F.col("item_id").alias("rel_id"))
        on_items = addresses.filter(
            F.col("is_active") & (F.lower(F.col("rel_type")) == "i")
            & (_is_type("address_type", address_type.upper()) | _is_type("address_type", "B"))
        ).join(open_items, "rel_id", "left_semi")
        typed = typed.unionByName(
            on_items.select("customer_id", "alias", F.lit(False).alias("is_corporate"), *ADDRESS_FIELDS)
        )
    book = sites.unionByName(typed).withColumn("formatted", format_address(*ADDRESS_FIELDS)).select(
        "customer_id", "alias", "is_corporate", "formatted", "state", "city", "address1", F.lit(False).alias("is_new")
    ).distinct()
    new_rows = book.select("customer_id").distinct().select(
        "customer_id", F.lit("New").alias("alias"), F.lit(True).alias("is_corporate"),
        F.lit(None).cast("string").alias("formatted"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("address1"),
        F.lit(True).alias("is_new"),
    )
    order = Window.partitionBy("customer_id").orderBy(
        F.col("is_new").desc(), F.col("is_corporate").desc(), "alias", "state", "city", "address1", "formatted"
    )
    return book.unionByName(new_rows).withColumn("display_order", F.row_number().over(order)).drop("is_new")


def default_ship_to(accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """One default ship-to per customer: its active corporate account's active ``S`` address.

    With several corporate accounts or addresses, the lowest ids win.
    """
    corp = accounts.filter(F.col("is_active") & F.coalesce("is_corporate", F.lit(False))).select(
        "customer_id", "account_id", "account_name"
    )
    addr = addresses.filter(F.col("is_active") & _is_type("address_type", "S") & (F.col("rel_type") == "a")).select(
        F.col("rel_id").alias("account_id"), "address_id", "attention", *ADDRESS_FIELDS
    )
    return top1(corp.join(addr, "account_id"), ["customer_id"], [F.col("account_id"), F.col("address_id")])


def effective_rates(rates: DataFrame, customer_rates: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Account-level (category 8) rates, with each customer override applied field by field.

    One default row per rate (``customer_id`` NULL, inactive: a rate applies
    to a customer only through an override) and one row per active override.
    ``charge_type`` is one-time when billed once, else monthly.
    """
    base = rates.filter(F.col("category_id") == config.CATEGORY_ACCOUNT).join(
        charge_codes.select("usoc", F.col("description").alias("_code_desc")), "usoc", "left"
    )
    over = customer_rates.filter("is_active").select(
        "customer_id", "cca_id", "rate_id", *[F.col(c).alias(f"_o_{c}") for c in ("cost", "margin", "price", "description", "times_to_bill")]
    )
    fields = ("cost", "margin", "price", "description", "times_to_bill")

    def shape(df: DataFrame, overridden: bool) -> DataFrame:
        val = {c: (F.coalesce(F.col(f"_o_{c}"), F.col(c)) if overridden else F.col(c)) for c in fields}
        val["description"] = F.coalesce(val["description"], F.col("_code_desc"))
        times = val["times_to_bill"]
        return df.select(
            F.col("customer_id") if overridden else F.lit(None).cast("bigint").alias("customer_id"),
            F.col("cca_id") if overridden else F.lit(None).cast("bigint").alias("cca_id"),
            "rate_id", "usoc", *[val[c].alias(c) for c in fields],
            F.when(F.coalesce(times, F.lit(0)) == 1, F.lit(config.CHARGE_ONE_TIME)).otherwise(F.lit(config.CHARGE_MONTHLY)).alias("charge_type"),
            (F.lit(overridden) & F.col("is_active")).alias("is_active"),
        )

    return shape(base, False).unionByName(shape(base.join(over, "rate_id"), True))


def shipping_rates(shipping_types: DataFrame, shipping_overrides: DataFrame) -> DataFrame:
    """Ground and expedited rates: a default row per type and one per account override.

    An override's zero or missing amount falls back to the base amount.
    """
    types = shipping_types.filter(F.col("shipping_type_id").isin(GROUND, EXPEDITED) & F.col("is_active"))
    base = types.select(F.lit(None).cast("bigint").alias("cca_id"), "shipping_type_id", "name", "cost", "margin", "price")
    o = shipping_overrides.filter("is_active").select(
        "cca_id", "shipping_type_id", *[F.col(c).alias(f"_o_{c}") for c in ("cost", "margin", "price")]
    )
    over = types.join(o, "shipping_type_id").select(
        "cca_id", "shipping_type_id", "name",
        *[F.coalesce(F.nullif(F.col(f"_o_{c}"), F.lit(0)), F.col(c)).alias(c) for c in ("cost", "margin", "price")],
    )
    return base.unionByName(over)


def other_order_charges(
    requests: DataFrame,
    rates: DataFrame,
    customer_rates: DataFrame,
    charge_codes: DataFrame,
    fulfillment_fees: DataFrame,
    fulfillment_vendor_map: DataFrame,
) -> DataFrame:
    """Extra charges a user may add to each order request, one row per (request, code).

    ``requests``: request_id, customer_id, cca_id, carrier_id, vendor_id.
    Custom rows are the customer's active rates on the account; the standard
    codes follow at price 0 unless the customer already has that code; then
    fulfillment fees of the account, narrowed to the vendor's description
    for the request's carrier when a vendor is given.  Carriers that bill
    shipping themselves drop the customer's carrier shipping code.
    """
    custom = (
        customer_rates.filter("is_active")
        .join(rates.filter("is_active").select("rate_id", "usoc", "charge_type", F.col("description").alias("_d")), "rate_id")
        .join(requests.select("request_id", "customer_id", "cca_id", "carrier_id"), ["customer_id", "cca_id"])
        .select("request_id", "usoc", "charge_type", F.coalesce("description", "_d").alias("description"),
                "cost", "margin", "price", F.lit(True).alias("is_custom"), F.lit(1).alias("sort_order"), "carrier_id")
    )
    custom = custom.filter(
        ~(F.col("carrier_id").isin(*CARRIER_BILLED_SHIPPING) & (F.col("usoc") == CARRIER_SHIPPING_USOC))
    ).drop("carrier_id")
    zero = F.lit(0).cast("decimal(18,2)")
    codes = F.array(*[F.lit(c) for c in STANDARD_ORDER_CODES])
    standard = (
        requests.select("request_id", F.explode(codes).alias("usoc"))
        .join(charge_codes.filter("is_active").select("usoc", "description"), "usoc")
        .join(custom.select("request_id", "usoc"), ["request_id", "usoc"], "left_anti")
        .select("request_id", "usoc", F.lit(config.CHARGE_ONE_TIME).alias("charge_type"), "description",
                zero.alias("cost"), zero.alias("margin"), zero.alias("price"), F.lit(False).alias("is_custom"),
                F.lit(2).alias("sort_order"))
    )
    fees = fulfillment_fees.join(requests.select("request_id", "cca_id", "carrier_id", "vendor_id"), "cca_id")
    specific = fulfillment_vendor_map.filter(F.col("carrier_id").isNotNull()).select(
        "carrier_id", "vendor_id", "vendor_description"
    )
    mapped = specific.select("carrier_id").distinct()
    fallback = fulfillment_vendor_map.filter(F.col("carrier_id").isNull()).select("vendor_description").distinct()
    with_vendor = fees.filter(F.coalesce("vendor_id", F.lit(0)) != 0)
    narrowed = (
        fees.filter(F.coalesce("vendor_id", F.lit(0)) == 0)
        .unionByName(with_vendor.join(specific, ["carrier_id", "vendor_id", "vendor_description"], "left_semi"))
        .unionByName(
            with_vendor.join(mapped, "carrier_id", "left_anti").join(fallback, "vendor_description", "left_semi")
        )
    )
    fee_rows = narrowed.select(
        "request_id", "usoc", "charge_type", F.lit("Fulfillment Fee").alias("description"), "cost", "margin", "price",
        F.lit(True).alias("is_custom"), F.lit(1).alias("sort_order"),
    )
    return custom.unionByName(standard).unionByName(fee_rows).distinct()


def addon_properties(staging: DataFrame, addon_items: DataFrame) -> DataFrame:
    """Two property rows (APN and IP address) per staged item of the IP Address add-on; NULL values are kept."""
    ip_items = addon_items.filter(norm("addon_name") == IP_ADDON_NAME.lower()).select("item_id").distinct()
    return (
        staging.join(ip_items, "item_id", "left_semi")
        .select("order_id", "item_id", F.col("apn").alias("APN"), F.col("ip_address").alias("IP"))
        .unpivot(["order_id", "item_id"], ["APN", "IP"], "property", "value")
    )


def shipping_enrollment_charges(
    new_orders: DataFrame,
    shipping_types: DataFrame,
    shipping_overrides: DataFrame,
    rates: DataFrame,
    customer_rates: DataFrame,
) -> DataFrame:
    """Shipping and device-enrollment charges of new aged orders.

    ``new_orders``: order_id, customer_id, cca_id, dep_value.  Ground
    shipping is charged only when the account has an active ground override
    (a zero override cost falls back to the base).  Enrollment (``MNDEP``)
    is charged at the customer's rate, else the base rate, unless the DEP
    value is NULL or ``none``.
    """
    base = shipping_types.select("shipping_type_id", F.col("cost").alias("_bc"), F.col("price").alias("_bp"))
    over = top1(
        shipping_overrides.filter(F.col("is_active") & (F.col("shipping_type_id") == GROUND)),
        ["cca_id"], [F.col("price").desc_nulls_last()],
    ).select("cca_id", "shipping_type_id", F.col("cost").alias("_oc"), F.col("price").alias("_op"))
    ship = new_orders.join(over, "cca_id").join(base, "shipping_type_id").select(
        "order_id", F.lit(config.USOC_SHIPPING).alias("usoc"), F.lit(config.CHARGE_ONE_TIME).alias("charge_type"),
        F.coalesce(F.nullif("_oc", F.lit(0)), "_bc").cast("decimal(18,2)").alias("cost"),
        F.coalesce(F.nullif("_op", F.lit(0)), "_bp").cast("decimal(18,2)").alias("price"),
    )
    dep_rate = top1(rates.filter(F.col("is_active") & (F.col("usoc") == config.USOC_ENROLLMENT)), ["usoc"],
                    [F.col("rate_id")]).select("usoc", "rate_id", F.col("cost").alias("_rc"), F.col("price").alias("_rp"))
    cust = customer_rates.filter("is_active").join(dep_rate.select("rate_id"), "rate_id").groupBy("customer_id").agg(
        F.min_by("cost", "rate_id").alias("_cc"), F.min_by("price", "rate_id").alias("_cp")
    )
    enrolled = new_orders.filter(F.col("dep_value").isNotNull() & (norm("dep_value") != "none")).withColumn(
        "usoc", F.lit(config.USOC_ENROLLMENT)
    )
    dep = enrolled.join(cust, "customer_id", "left").join(dep_rate, "usoc").select(
        "order_id", "usoc", F.lit(config.CHARGE_ONE_TIME).alias("charge_type"),
        F.coalesce("_cc", "_rc").cast("decimal(18,2)").alias("cost"),
        F.coalesce("_cp", "_rp").cast("decimal(18,2)").alias("price"),
    )
    return ship.unionByName(dep).distinct()


def order_sites(orders: DataFrame, item_sites: DataFrame, accounts: DataFrame, locations: DataFrame,
                carrier_accounts: DataFrame) -> DataFrame:
    """Distinct sites named by each order's items: site name on retail accounts, account name otherwise."""
    retail = orders.select("order_id", "cca_id").join(
        carrier_accounts.select("cca_id", F.coalesce(norm("channel") == "retail", F.lit(False)).alias("_retail")),
        "cca_id", "left",
    )
    sites = _sites(accounts, locations).select("rel_type", "rel_id", "site_name", "customer_id")
    acct_names = accounts.select("customer_id", F.col("account_name").alias("_acct"), "account_id")
    named = (
        item_sites.select("order_id", F.lower(F.trim("rel_type")).alias("rel_type"), "rel_id").distinct()
        .join(sites, ["rel_type", "rel_id"])
        .join(retail, "order_id", "left")
        .join(acct_names.withColumnRenamed("account_id", "rel_id").withColumn("rel_type", F.lit("a")),
              ["rel_type", "rel_id", "customer_id"], "left")
    )
    return named.select(
        "order_id", "rel_type", "rel_id",
        F.when(F.coalesce("_retail", F.lit(False)), F.col("site_name")).otherwise(F.coalesce("_acct", "site_name")).alias("display_name"),
    ).distinct()


def order_shipping(orders: DataFrame, order_items: DataFrame, ship_addresses: DataFrame, item_contacts: DataFrame) -> DataFrame:
    """Distinct shipments of spare orders: tracking number, recipient and resolved address per item.

    ``item_contacts``: item_id, attention.  The item's attention name wins
    over the address's.
    """
    spare = orders.filter(F.col("type_id") == config.TYPE_SPARE).select("order_id")
    return (
        order_items.join(spare, "order_id", "left_semi")
        .select("order_id", "item_id", "tracking_number")
        .join(ship_addresses, "item_id", "left")
        .join(item_contacts.select("item_id", F.col("attention").alias("_att")), "item_id", "left")
        .select("order_id", "tracking_number", F.col("_att").alias("recipient"), *ADDRESS_FIELDS)
        .distinct()
    )


def order_header(
    orders: DataFrame,
    order_items: DataFrame,
    carrier_accounts: DataFrame,
    users: DataFrame,
    item_history: DataFrame,
    approvals: DataFrame,
    billing_addresses: DataFrame,
) -> DataFrame:
    """One header row per order: parties, user roles, billing address, status label and stage date.

    Roles resolve owner, opener and requestor to user names (system
    requestors get their role label).  The status reads Cancelled (stage
    6001), Closed (7001) or Open; an active approval with status 1 overrides
    the stage label with ``Needs Approval``.  A blank account name reads
    ``FAN - BAN``.  The header also tells whether the order can still be
    cancelled and whether any of its items has shipped, and lists the
    items' subtypes and the approvers (``approvals.approver_id``, when
    given) as sorted, distinct, comma-separated names.  ``approvals``: order_id, status_id, is_active;
    ``billing_addresses``: customer_id plus address fields.
    """
    names = users.select("user_id", F.trim("user_name").alias("user_name"))
    acct = carrier_accounts.select(
        "cca_id", F.trim("customer_name").alias("customer_name"), "carrier_name",
        F.when(F.coalesce(F.trim("account_name"), F.lit("")) == "",
               F.concat_ws(" - ", F.trim("fan"), F.trim("ban"))).otherwise(F.trim("account_name")).alias("account_name"),
    )
    pending = approvals.filter(F.col("is_active") & (F.col("status_id") == 1)).select("order_id").distinct().withColumn(
        "_approval", F.lit(True)
    )
    stage_at = stage_entered_at(orders, item_history).select("order_id", "stage_entered_at")
    cancellable = cancellable_orders(orders, order_items)
    subtype = F.col("subtype_id")
    subtype_name = (
        F.when(subtype.isin(config.SUBTYPE_NEW, config.SUBTYPE_NEW_ALT), F.lit("New"))
        .when(subtype == config.SUBTYPE_PORT, F.lit("Port"))
        .when(subtype == config.SUBTYPE_TRANSFER, F.lit("Transfer"))
        .when(subtype == config.SUBTYPE_LOST_STOLEN, F.lit("Lost/Stolen"))
    )
    subtypes = order_items.filter("is_active").groupBy("order_id").agg(
        F.array_join(F.sort_array(F.collect_set(subtype_name)), ", ").alias("subtypes")
    )
    approver_names = (
        approvals.filter("is_active").join(names.withColumnRenamed("user_id", "approver_id"), "approver_id")
        .groupBy("order_id").agg(F.array_join(F.sort_array(F.collect_set("user_name")), ", ").alias("approvers"))
        if "approver_id" in approvals.columns
        else approvals.select("order_id").distinct().withColumn("approvers", F.lit(None).cast("string"))
    )
    shipped = item_history.filter((F.col("change_type") == "shipped") & F.col("item_id").isNotNull()).select(
        "order_id"
    ).distinct().withColumn("_shipped", F.lit(True))
    role = F.create_map(*[x for k, v in config.REQUESTOR_LABELS.items() for x in (F.lit(k), F.lit(v))])
    h = (
        orders.join(acct, "cca_id", "left")
        .join(names.select(F.col("user_id").alias("owner_id"), F.col("user_name").alias("owner_name")), "owner_id", "left")
        .join(names.select(F.col("user_id").alias("opened_by_id"), F.col("user_name").alias("opened_by_name")), "opened_by_id", "left")
        .join(names.select(F.col("user_id").alias("requestor_id"), F.col("user_name").alias("_req_user")), "requestor_id", "left")
        .join(pending, "order_id", "left")
        .join(stage_at, "order_id", "left")
        .join(cancellable, "order_id", "left")
        .join(subtypes, "order_id", "left")
        .join(approver_names, "order_id", "left")
        .join(shipped, "order_id", "left")
        .join(billing_addresses, "customer_id", "left")
    )
    status = (
        F.when(F.col("stage_id") == config.STAGE_CANCELLED, F.lit("Cancelled"))
        .when(F.col("stage_id") == config.STAGE_CLOSED, F.lit("Closed"))
        .otherwise(F.lit("Open"))
    )
    return h.select(
        "order_id", "customer_id", "customer_name", "carrier_name", "account_name", "owner_name", "opened_by_name",
        F.coalesce(role[F.col("requestor_id")], F.col("_req_user")).alias("requestor_name"),
        status.alias("status"),
        F.when(F.coalesce("_approval", F.lit(False)), F.lit("Needs Approval")).otherwise(F.col("stage_id").cast("string")).alias("stage_label"),
        "stage_entered_at", "is_cancellable", F.coalesce("_shipped", F.lit(False)).alias("has_shipped"),
        "subtypes", "approvers",
        *[c for c in ADDRESS_FIELDS if c in billing_addresses.columns],
    )


def item_tasks(tasks: DataFrame, users: DataFrame, orders: DataFrame, order_items: DataFrame,
               carrier_accounts: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Tasks linked to each item with type, priority, stage, business-time age and owner.

    The summary type is ``vTask`` for retail accounts and ``qTask`` otherwise.
    """
    retail = orders.select("order_id", "cca_id").join(
        carrier_accounts.select("cca_id", F.coalesce(norm("channel") == "retail", F.lit(False)).alias("_retail")),
        "cca_id", "left",
    )
    ts = F.lit(as_of).cast("timestamp_ntz")
    return (
        tasks.join(order_items.select("item_id", "order_id"), "item_id")
        .join(retail, "order_id", "left")
        .join(users.select(F.col("user_id").alias("owner_id"), F.trim("user_name").alias("owner_name")), "owner_id", "left")
        .select(
            "task_id", "item_id", "task_type", "priority", "stage", "owner_name",
            age_label(F.col("opened_at"), ts).alias("age"),
            F.when(F.coalesce("_retail", F.lit(False)), F.lit("vTask")).otherwise(F.lit("qTask")).alias("summary_type"),
        )
    )
