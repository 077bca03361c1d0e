"""Business-time arithmetic for order ages, as column expressions.

Business time is Monday-Friday 08:00-18:00 with no holidays.  Each quantity
is the difference of a cumulative count from a fixed Monday (1970-01-05), so
it is a handful of integer expressions per row and needs no calendar table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetstock import config

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_DAY_START_US = config.BUSINESS_DAY_START_HOUR * _US_PER_HOUR
_DAY_LEN_US = (config.BUSINESS_DAY_END_HOUR - config.BUSINESS_DAY_START_HOUR) * _US_PER_HOUR


def _micros(ts: Column) -> Column:
    epoch_monday = F.lit("1970-01-05 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch_monday, ts)


def _business_micros_before(ts: Column) -> Column:
    """Business microseconds from the epoch Monday up to ``ts``."""
    us = _micros(ts)
    day = F.floor(us / F.lit(_US_PER_DAY))
    sod = us - day * F.lit(_US_PER_DAY)
    week = F.floor(day / 7)
    dow = day - week * 7  # 0 = Monday
    in_day = F.when(
        dow < 5, F.least(F.greatest(sod - F.lit(_DAY_START_US), F.lit(0)), F.lit(_DAY_LEN_US))
    ).otherwise(F.lit(0))
    return week * F.lit(5 * _DAY_LEN_US) + F.least(dow, F.lit(5)) * F.lit(_DAY_LEN_US) + in_day


def _weekdays_through(ts: Column) -> Column:
    """Weekdays among the dates from the epoch Monday through the date of ``ts``."""
    day = F.floor(_micros(ts) / F.lit(_US_PER_DAY))
    week = F.floor(day / 7)
    dow = day - week * 7
    return week * 5 + F.least(dow + 1, F.lit(5))


def _in_order(start: Column, end: Column) -> Column:
    """1, or 0 if ``end`` is earlier: as a factor it spares a second copy of the long expressions above."""
    return (end >= start).cast("bigint")


def business_hours_between(start: Column, end: Column) -> Column:
    """Whole business hours in ``[start, end)``, none if ``end`` is earlier."""
    micros = _business_micros_before(end) - _business_micros_before(start)
    return F.floor(micros / F.lit(_US_PER_HOUR)).cast("bigint") * _in_order(start, end)


def business_days_between(start: Column, end: Column) -> Column:
    """Weekdays among the dates in ``(date(start), date(end)]``, none if ``end`` is earlier."""
    return (_weekdays_through(end) - _weekdays_through(start)).cast("bigint") * _in_order(start, end)


def age_label(start: Column, as_of: Column, days_end: Column | None = None) -> Column:
    """Grid age label: ``'<h> hours'`` within one business day, else ``'<h div 10> days'``.

    ``days_end`` replaces ``as_of`` as the end of the days branch (an order
    stops ageing when it reaches a final stage).
    """
    end = as_of if days_end is None else days_end
    hours = business_hours_between(start, as_of)
    days = F.floor(business_hours_between(start, end) / F.lit(10)).cast("bigint")
    return F.when(start.isNull(), F.lit(None).cast("string")).when(
        business_days_between(start, as_of) <= 1, F.concat(hours.cast("string"), F.lit(" hours"))
    ).otherwise(F.concat(days.cast("string"), F.lit(" days")))
