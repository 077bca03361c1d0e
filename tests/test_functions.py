"""Shared column functions against brute force: business time, id allocation, installments."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fleetstock.functions import allocate_ids, annuity_payment, business_days_between, business_hours_between


def _hours_brute(a: dt.datetime, b: dt.datetime) -> int:
    """Whole business hours in [a, b), counting minute by minute inside Mon-Fri 08:00-18:00."""
    if b <= a:
        return 0
    minutes, t = 0, a.replace(second=0, microsecond=0)
    if t < a:
        t += dt.timedelta(minutes=1)
    while t < b:
        if t.weekday() < 5 and 8 <= t.hour < 18:
            minutes += 1
        t += dt.timedelta(minutes=1)
    return minutes // 60


def _days_brute(a: dt.datetime, b: dt.datetime) -> int:
    d, n = a.date() + dt.timedelta(days=1), 0
    while d <= b.date():
        n += d.weekday() < 5
        d += dt.timedelta(days=1)
    return n


def test_business_time_matches_enumeration(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 12, 20)
    pairs = []
    for _ in range(60):
        a = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        b = a + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 9))
        pairs.append((a, b))
    # Edges: exact day boundaries, weekend starts, equal times.
    pairs += [(dt.datetime(2025, 1, 3, 16), dt.datetime(2025, 1, 6, 10)), (dt.datetime(2025, 1, 4, 12), dt.datetime(2025, 1, 6, 8)),
              (dt.datetime(2025, 1, 9, 12), dt.datetime(2025, 1, 6, 12)),
              (dt.datetime(2025, 1, 6, 8), dt.datetime(2025, 1, 6, 18)), (dt.datetime(2025, 1, 6, 9, 30), dt.datetime(2025, 1, 6, 9, 30))]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz").select(
        "a", "b", business_hours_between(F.col("a"), F.col("b")).alias("h"), business_days_between(F.col("a"), F.col("b")).alias("d")
    )
    for r in df.collect():
        assert r.h == _hours_brute(r.a, r.b), (r.a, r.b)
        assert r.d == _days_brute(r.a, r.b), (r.a, r.b)


def test_allocated_ids_are_dense_unique_and_independent_of_partitioning(spark):
    keys = random.Random(3).sample(range(10**9), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    a = {r.k: r.new_id for r in allocate_ids(df, "new_id", 500, "k").collect()}
    b = {r.k: r.new_id for r in allocate_ids(df.repartition(13), "new_id", 500, "k").collect()}
    assert sorted(a.values()) == list(range(501, 3501))
    assert a == b


def test_annuity_matches_decimal_formula(spark):
    cases = [(Decimal("1200.00"), 12), (Decimal("999.99"), 24), (Decimal("0.00"), 36), (Decimal("17.35"), 7)]
    df = spark.createDataFrame(cases, "p decimal(18,2), n int").select(
        "p", "n", annuity_payment(F.col("p"), F.col("n")).alias("m")
    )
    r = Decimal(10) / Decimal(1200)
    for row in df.collect():
        want = (row.p * r / (1 - (1 + r) ** -row.n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.m == want, (row.p, row.n)
