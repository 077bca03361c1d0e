"""Order search: the order grid in its four modes, with charge totals and age labels.

``order_grid_base`` builds one row per searchable order (items are counted
per order before joining, so the order table is joined once).  The mode
filters (``grid_open``, ``grid_with_closed``, ``grid_cancelled``,
``grid_pending_cancel``) apply the user's optional filters, and
``order_search`` adds the channel rule, draft exclusion, totals and ages.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstock import config
from fleetstock.functions import age_label, business_hours_between, norm


@dataclass(frozen=True)
class SearchFilters:
    """Optional order-search filters; ``None`` (or customer 0) means not given."""

    customer_id: int = 0
    opened_from: _dt.datetime | None = None
    opened_to: _dt.datetime | None = None
    closed_from: _dt.datetime | None = None
    closed_to: _dt.datetime | None = None
    order_ids: tuple[int, ...] = field(default_factory=tuple)
    line_number: str | None = None
    fan: str | None = None
    ban: str | None = None
    account_id: int | None = None
    carrier_id: int | None = None
    owner_id: int | None = None
    ticket: str | None = None


MODES = ("open", "closed", "cancelled", "pending_cancel")


def order_date_bounds(orders: DataFrame, legacy_orders: DataFrame | None = None, mode: str = "open") -> DataFrame:
    """Earliest and latest opened and closed times over all orders (NULLs ignored).

    Orders migrated from the older system (``legacy_orders``, with
    ``opened_at`` and ``closed_at``) widen the bounds only in closed mode,
    the one mode that lists them.
    """
    times = orders.select("opened_at", "closed_at")
    if legacy_orders is not None and mode == "closed":
        times = times.unionByName(legacy_orders.select("opened_at", "closed_at"))
    return times.agg(
        F.min("opened_at").alias("first_opened_at"),
        F.max("opened_at").alias("last_opened_at"),
        F.min("closed_at").alias("first_closed_at"),
        F.max("closed_at").alias("last_closed_at"),
    )


ORDER_DATE_BOUNDS_SQL = """
SELECT min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at,
       min(closed_at) AS first_closed_at, max(closed_at) AS last_closed_at FROM mobility_orders"""


def stage_entered_at(orders: DataFrame, item_history: DataFrame) -> DataFrame:
    """When each order entered its current stage: the latest matching stage-change event."""
    events = (
        item_history.filter(F.col("change_type") == "stage")
        .select("order_id", F.trim("change_to").alias("_to"), "event_at")
        .groupBy("order_id", "_to")
        .agg(F.max("event_at").alias("stage_entered_at"))
    )
    o = orders.select("order_id", "stage_id", F.col("stage_id").cast("string").alias("_to"))
    return o.join(events, ["order_id", "_to"], "left").select("order_id", "stage_id", "stage_entered_at")


STAGE_ENTERED_AT_CTE = """
q_stage_at AS (
  SELECT o.order_id, o.stage_id,
         (SELECT max(h.event_at) FROM item_history h WHERE h.order_id = o.order_id AND h.change_type = 'stage'
             AND trim(h.change_to) = CAST(o.stage_id AS VARCHAR)) AS stage_entered_at
    FROM mobility_orders o)"""

STAGE_ENTERED_AT_SQL = f"WITH {STAGE_ENTERED_AT_CTE} SELECT * FROM q_stage_at"


def stage_visits(item_history: DataFrame) -> DataFrame:
    """Every visit of an order to a stage that has ended: ``order_id``, ``stage``, ``entered_at`` and ``left_at``.

    Stage events count in order of event time, then id, whenever they were recorded.  Events that repeat the stage
    before them continue the visit; that covers events delivered twice, so they need no pass of their own.
    """
    in_order = Window.partitionBy("order_id").orderBy("event_at", "history_id")
    events = item_history.filter(F.col("change_type") == "stage").select("order_id", "history_id", "event_at", F.col("change_to").alias("stage"))
    starts = events.withColumn("_before", F.lag("stage").over(in_order)).filter(~F.col("stage").eqNullSafe(F.col("_before")))
    visits = starts.withColumn("left_at", F.lead("event_at").over(in_order)).filter(F.col("left_at").isNotNull())
    return visits.select("order_id", "stage", F.col("event_at").alias("entered_at"), "left_at")


def stage_turnaround(orders: DataFrame, item_history: DataFrame) -> DataFrame:
    """Business hours that orders spend in each stage, by carrier and order type, with the exact median.

    The median keeps a count for each number of hours that occurs, a few thousand at most, so a stage that holds most
    visits needs no more memory than others.
    """
    hours = business_hours_between(F.col("entered_at"), F.col("left_at"))
    visits = stage_visits(item_history).withColumn("hours", hours)
    again = F.row_number().over(Window.partitionBy("order_id", "stage").orderBy("entered_at"))
    visits = visits.withColumn("_first", (again == 1).cast("bigint"))
    return visits.join(orders.select("order_id", "carrier_id", "type_id"), "order_id").groupBy("carrier_id", "type_id", "stage").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("_first").alias("orders"), F.sum("hours").alias("total_hours"),
        F.median("hours").alias("median_hours"),
    )


def order_ages(orders: DataFrame, stage_times: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Grid age labels of each order and of its current stage in business hours or days.

    An order in a final stage (cancelled, closed) stops ageing in days when
    it entered that stage; the stage age runs to ``as_of``.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    st = stage_times.select("order_id", "stage_entered_at")
    o = orders.select("order_id", "stage_id", "opened_at").join(st, "order_id", "left")
    final = F.col("stage_id").isin(config.STAGE_CANCELLED, config.STAGE_CLOSED) & F.col("stage_entered_at").isNotNull()
    end = F.when(final, F.col("stage_entered_at")).otherwise(now)
    return o.select(
        "order_id",
        age_label(F.col("opened_at"), now, end).alias("order_age"),
        age_label(F.col("stage_entered_at"), now).alias("stage_age"),
    )


def _bh_sql(a: str, b: str) -> str:
    """Business micro-seconds before ``b`` minus before ``a``, as whole hours (DuckDB)."""

    def before(t: str) -> str:
        us = f"(epoch_us({t}) - epoch_us(TIMESTAMP '1970-01-05 00:00:00'))"
        day = f"floor({us} / 86400000000)"
        sod = f"({us} - {day} * 86400000000)"
        dow = f"({day} - floor({day} / 7) * 7)"
        return (
            f"(floor({day} / 7) * 5 * 36000000000 + least({dow}, 5) * 36000000000 + "
            f"CASE WHEN {dow} < 5 THEN least(greatest({sod} - 28800000000, 0), 36000000000) ELSE 0 END)"
        )

    return f"CAST(floor(({before(b)} - {before(a)}) / 3600000000) AS BIGINT)"


def _bd_sql(a: str, b: str) -> str:
    def through(t: str) -> str:
        day = f"floor((epoch_us({t}) - epoch_us(TIMESTAMP '1970-01-05 00:00:00')) / 86400000000)"
        return f"(floor({day} / 7) * 5 + least({day} - floor({day} / 7) * 7 + 1, 5))"

    return f"({through(b)} - {through(a)})"


def _age_sql(start: str, end: str) -> str:
    now = "TIMESTAMP '2025-01-01 00:00:00'"
    return (
        f"CASE WHEN {start} IS NULL THEN NULL WHEN {_bd_sql(start, now)} <= 1 "
        f"THEN CAST({_bh_sql(start, now)} AS VARCHAR) || ' hours' "
        f"ELSE CAST(CAST(floor({_bh_sql(start, end)} / 10) AS BIGINT) AS VARCHAR) || ' days' END"
    )


STAGE_TURNAROUND_SQL = f"""
WITH events AS (
  SELECT DISTINCT order_id, history_id, event_at, change_to AS stage FROM item_history WHERE change_type = 'stage'),
starts AS (
  SELECT *, lag(stage) OVER (PARTITION BY order_id ORDER BY event_at, history_id) AS before FROM events),
visits AS (
  SELECT order_id, stage, event_at, lead(event_at) OVER (PARTITION BY order_id ORDER BY event_at, history_id) AS left_at
    FROM starts WHERE before IS NULL OR before <> stage)
SELECT carrier_id, type_id, stage, COUNT(*) AS visits, COUNT(DISTINCT v.order_id) AS orders,
       CAST(SUM({_bh_sql("event_at", "left_at")}) AS BIGINT) AS total_hours,
       median({_bh_sql("event_at", "left_at")}) AS median_hours
  FROM visits v JOIN mobility_orders o ON o.order_id = v.order_id
 WHERE left_at IS NOT NULL GROUP BY ALL"""

ORDER_AGES_CTE = f"""{STAGE_ENTERED_AT_CTE},
q_ages AS (
  SELECT o.order_id,
         {_age_sql("o.opened_at", "CASE WHEN s.stage_id IN (6001, 7001) AND s.stage_entered_at IS NOT NULL THEN s.stage_entered_at ELSE TIMESTAMP '2025-01-01 00:00:00' END")} AS order_age,
         {_age_sql("s.stage_entered_at", "TIMESTAMP '2025-01-01 00:00:00'")} AS stage_age
    FROM mobility_orders o JOIN q_stage_at s ON s.order_id = o.order_id)"""

ORDER_AGES_SQL = f"WITH {ORDER_AGES_CTE} SELECT * FROM q_ages"


def order_grid_base(
    orders: DataFrame,
    order_items: DataFrame,
    carrier_accounts: DataFrame,
    unread: DataFrame | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Searchable orders: those with an active item and a known account and opener.

    Adds the active-item count, the retail flag of the order's account, the
    requestor's role label and the lost-or-stolen flag (a lost/stolen order
    with any active lost/stolen item).  Given ``unread`` markers (order_id,
    user_id) and a user, ``is_read`` tells whether that user has no unread
    marker on the order; it is NULL otherwise.
    """
    items = order_items.filter(F.col("is_active")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("active_items"),
        F.bool_or(F.col("subtype_id") == config.SUBTYPE_LOST_STOLEN).alias("_any_lost"),
    )
    accounts = carrier_accounts.select(
        "cca_id", (norm("channel") == norm(F.lit(config.CHANNEL_RETAIL))).alias("_retail"), "fan", "ban", "channel"
    )
    label = F.lit(None).cast("string")
    for code, text in config.REQUESTOR_LABELS.items():
        label = F.when(F.col("requestor_id") == code, F.lit(text)).otherwise(label)
    base = (
        orders.filter(F.col("account_id").isNotNull() & F.col("opened_by_id").isNotNull())
        .join(items, "order_id")
        .join(accounts, "cca_id", "left")
    )
    if unread is not None and user_id is not None:
        marked = unread.filter(F.col("user_id") == user_id).select("order_id").distinct().withColumn("_unread", F.lit(True))
        base = base.join(marked, "order_id", "left").withColumn("is_read", F.col("_unread").isNull())
    else:
        base = base.withColumn("is_read", F.lit(None).cast("boolean"))
    return (
        base.select(
            "order_id",
            "customer_id",
            "carrier_id",
            "cca_id",
            "type_id",
            "stage_id",
            "owner_id",
            "opened_at",
            "closed_at",
            "active_items",
            F.coalesce("_retail", F.lit(False)).alias("is_retail"),
            label.alias("requestor_label"),
            ((F.col("type_id") == config.TYPE_LOST_STOLEN) & F.coalesce("_any_lost", F.lit(False))).alias(
                "is_lost_stolen"
            ),
            "account_id",
            "requestor_id",
            "order_status",
            "platform_tool",
            "ticket_reference",
            "fan",
            "ban",
            "channel",
            "is_read",
        )
    )


ORDER_GRID_BASE_CTE = """
q_grid_items AS (
  SELECT order_id, COUNT(*) AS active_items, bool_or(subtype_id = 9) AS any_lost
    FROM order_items WHERE is_active GROUP BY order_id),
q_grid_base AS (
  SELECT o.order_id, o.customer_id, o.carrier_id, o.cca_id, o.type_id, o.stage_id, o.owner_id,
         o.opened_at, o.closed_at, i.active_items,
         COALESCE(lower(trim(a.channel)) = 'retail', false) AS is_retail,
         CASE o.requestor_id WHEN -1 THEN 'Internal User' WHEN -2 THEN 'Variance'
              WHEN -3 THEN 'Pooling Management' WHEN -4 THEN 'Optimization'
              WHEN -5 THEN 'Inventory Management' END AS requestor_label,
         (o.type_id = 6 AND COALESCE(i.any_lost, false)) AS is_lost_stolen,
         o.order_status, o.platform_tool, a.channel
    FROM mobility_orders o
    JOIN q_grid_items i ON i.order_id = o.order_id
    LEFT JOIN carrier_accounts a ON a.cca_id = o.cca_id
   WHERE o.account_id IS NOT NULL AND o.opened_by_id IS NOT NULL)"""

ORDER_GRID_BASE_SQL = f"""WITH {ORDER_GRID_BASE_CTE}
SELECT order_id, customer_id, carrier_id, cca_id, type_id, stage_id, owner_id, opened_at, closed_at,
       active_items, is_retail, requestor_label, is_lost_stolen FROM q_grid_base"""


def _common_filters(base: DataFrame, f: SearchFilters, null_passes_fan_ban: bool) -> DataFrame:
    """Filters every mode shares; FAN/BAN either let an account's NULL pass or not."""
    out = base
    if f.customer_id:
        out = out.filter(F.col("customer_id") == f.customer_id)
    if f.opened_from is not None:
        out = out.filter(F.col("opened_at") >= F.lit(f.opened_from).cast("timestamp_ntz"))
    if f.opened_to is not None:
        out = out.filter(F.col("opened_at") <= F.lit(f.opened_to).cast("timestamp_ntz"))
    out = out.filter(F.col("opened_at").isNotNull())
    if f.order_ids:
        out = out.filter(F.col("order_id").isin(list(f.order_ids)))
    for col, value in (("fan", f.fan), ("ban", f.ban)):
        if value is not None:
            cond = F.col(col) == value
            out = out.filter(cond | F.col(col).isNull() if null_passes_fan_ban else cond)
    if f.account_id is not None:
        out = out.filter(F.col("account_id") == f.account_id)
    if f.carrier_id is not None:
        out = out.filter(F.col("carrier_id") == f.carrier_id)
    if f.ticket is not None:
        out = out.filter(F.col("ticket_reference").ilike(f"%{_like_escape(f.ticket)}%"))
    return out


def _like_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def _line_match(order_items: DataFrame, line_number: str | None, status: int | None) -> DataFrame | None:
    items = order_items.filter(F.col("is_active"))
    if status is not None:
        items = items.filter(F.col("status_id") == status)
    if line_number is not None:
        items = items.filter(F.col("line_number") == line_number)
    elif status is None:
        return None
    return items.select("order_id")


def grid_open(base: DataFrame, order_items: DataFrame, f: SearchFilters = SearchFilters()) -> DataFrame:
    """Open mode: orders not cancelled or closed, with an owner; an account's NULL FAN/BAN passes."""
    out = _common_filters(base, f, null_passes_fan_ban=True).filter(
        ~F.col("stage_id").isin(config.STAGE_CANCELLED, config.STAGE_CLOSED) & F.col("owner_id").isNotNull()
    )
    if f.owner_id is not None:
        out = out.filter(F.col("owner_id") == f.owner_id)
    lines = _line_match(order_items, f.line_number, None)
    return out if lines is None else out.join(lines, "order_id", "left_semi")


def grid_with_closed(base: DataFrame, order_items: DataFrame, f: SearchFilters = SearchFilters()) -> DataFrame:
    """Closed mode: every order not cancelled, ownerless ones included.

    Each closed-date bound applies only when given (and then drops orders
    without a close time); owner, FAN and BAN filters keep NULL values.
    """
    out = _common_filters(base, f, null_passes_fan_ban=True).filter(F.col("stage_id") != config.STAGE_CANCELLED)
    if f.closed_from is not None:
        out = out.filter(F.col("closed_at") >= F.lit(f.closed_from).cast("timestamp_ntz"))
    if f.closed_to is not None:
        out = out.filter(F.col("closed_at") <= F.lit(f.closed_to).cast("timestamp_ntz"))
    if f.owner_id is not None:
        out = out.filter((F.col("owner_id") == f.owner_id) | F.col("owner_id").isNull())
    lines = _line_match(order_items, f.line_number, None)
    return out if lines is None else out.join(lines, "order_id", "left_semi")


def _grid_by_item_status(base: DataFrame, order_items: DataFrame, status: int, f: SearchFilters) -> DataFrame:
    out = _common_filters(base, f, null_passes_fan_ban=False).filter(F.col("owner_id").isNotNull())
    if f.owner_id is not None:
        out = out.filter(F.col("owner_id") == f.owner_id)
    return out.join(_line_match(order_items, f.line_number, status), "order_id", "left_semi")


def grid_cancelled(base: DataFrame, order_items: DataFrame, f: SearchFilters = SearchFilters()) -> DataFrame:
    """Cancelled mode: orders with an active cancelled item (a line filter must match that item)."""
    return _grid_by_item_status(base, order_items, config.STATUS_CANCELLED, f)


def grid_pending_cancel(base: DataFrame, order_items: DataFrame, f: SearchFilters = SearchFilters()) -> DataFrame:
    """Pending-cancel mode: orders with an active item pending cancellation."""
    return _grid_by_item_status(base, order_items, config.STATUS_PENDING_CANCEL, f)


GRID_MODES = {
    "open": grid_open,
    "closed": grid_with_closed,
    "cancelled": grid_cancelled,
    "pending_cancel": grid_pending_cancel,
}

GRID_OPEN_SQL = f"""WITH {ORDER_GRID_BASE_CTE}
SELECT order_id, stage_id, owner_id, active_items FROM q_grid_base
 WHERE stage_id NOT IN (6001, 7001) AND owner_id IS NOT NULL AND opened_at IS NOT NULL"""

GRID_WITH_CLOSED_SQL = f"""WITH {ORDER_GRID_BASE_CTE}
SELECT order_id, stage_id, owner_id, closed_at FROM q_grid_base WHERE stage_id <> 6001 AND opened_at IS NOT NULL"""


def _grid_status_sql(status: int) -> str:
    return f"""WITH {ORDER_GRID_BASE_CTE}
SELECT order_id, stage_id, owner_id, active_items FROM q_grid_base b
 WHERE owner_id IS NOT NULL AND opened_at IS NOT NULL
   AND EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = b.order_id AND i.is_active AND i.status_id = {status})"""


GRID_CANCELLED_SQL = _grid_status_sql(5001)
GRID_PENDING_CANCEL_SQL = _grid_status_sql(4551)


def order_charge_totals(orders: DataFrame, order_charges: DataFrame) -> DataFrame:
    """Monthly (MRC) and one-time (NRC) totals per order, order-level charges included; 0.00 if none."""
    kind = norm("charge_type")
    amount = F.col("price") * F.col("quantity")
    totals = (
        order_charges.filter(F.col("is_active") & F.col("price").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.when(kind == "monthly", amount)).alias("_mrc"),
            F.sum(F.when(kind == "one time", amount)).alias("_nrc"),
        )
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return orders.select("order_id").join(totals, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("_mrc").cast("decimal(38,2)"), zero).alias("mrc"),
        F.coalesce(F.col("_nrc").cast("decimal(38,2)"), zero).alias("nrc"),
    )


ORDER_CHARGE_TOTALS_CTE = """
q_order_totals AS (
  SELECT o.order_id,
         CAST(COALESCE(SUM(CASE WHEN lower(trim(c.charge_type)) = 'monthly' THEN c.price * c.quantity END), 0)
              AS DECIMAL(38,2)) AS mrc,
         CAST(COALESCE(SUM(CASE WHEN lower(trim(c.charge_type)) = 'one time' THEN c.price * c.quantity END), 0)
              AS DECIMAL(38,2)) AS nrc
    FROM mobility_orders o
    LEFT JOIN order_charges c ON c.order_id = o.order_id AND c.is_active AND c.price IS NOT NULL
   GROUP BY o.order_id)"""

ORDER_CHARGE_TOTALS_SQL = f"WITH {ORDER_CHARGE_TOTALS_CTE} SELECT * FROM q_order_totals"


def order_search(
    base: DataFrame,
    order_items: DataFrame,
    totals: DataFrame,
    ages: DataFrame,
    mode: str = "open",
    channel: int = 0,
    f: SearchFilters = SearchFilters(),
    tool_name: str = config.PROVIDER_TOOL_NAME,
) -> DataFrame:
    """The order grid a user sees, newest order first.

    Drafts started in the provider's own tool are hidden (NULL platform
    stays); channel 0 shows only wholesale-aggregator accounts, channel 1
    shows all.  The result is sorted by order id descending.
    """
    if mode not in GRID_MODES:
        raise ValueError(f"unknown search mode {mode!r}; expected one of {MODES}")
    rows = GRID_MODES[mode](base, order_items, f)
    own_draft = (norm("order_status") == "draft") & F.lower(F.col("platform_tool")).startswith(tool_name.lower())
    rows = rows.filter(~F.coalesce(own_draft, F.lit(False)))
    if channel == 0:
        rows = rows.filter(F.coalesce(norm("channel") == norm(F.lit(config.CHANNEL_WHOLESALE)), F.lit(False)))
    return (
        rows.join(totals, "order_id", "left")
        .join(ages, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "carrier_id",
            "stage_id",
            "requestor_label",
            "is_lost_stolen",
            "active_items",
            "mrc",
            "nrc",
            "order_age",
            "stage_age",
        )
        .orderBy(F.col("order_id").desc())
    )


ORDER_SEARCH_SQL = f"""WITH {ORDER_GRID_BASE_CTE},{ORDER_CHARGE_TOTALS_CTE},{ORDER_AGES_CTE}
SELECT b.order_id, b.customer_id, b.carrier_id, b.stage_id, b.requestor_label, b.is_lost_stolen, b.active_items,
       t.mrc, t.nrc, g.order_age, g.stage_age
  FROM q_grid_base b
  JOIN q_order_totals t ON t.order_id = b.order_id
  JOIN q_ages g ON g.order_id = b.order_id
 WHERE b.stage_id NOT IN (6001, 7001) AND b.owner_id IS NOT NULL AND b.opened_at IS NOT NULL
   AND NOT COALESCE(lower(trim(b.order_status)) = 'draft' AND lower(b.platform_tool) LIKE 'fleetdesk%', false)
   AND COALESCE(lower(trim(b.channel)) = 'wholesale aggregator', false)
 ORDER BY b.order_id DESC"""
