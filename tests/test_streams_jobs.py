"""Streams and table-changing jobs: stream equals batch, restarts and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from table_helpers import data_dir
from pyspark.sql import functions as F

from fleetstock.operators import search
from fleetstock.plans import jobs, replenishment, streams
from fleetstock.sources import Tables
from fleetstock.sources.state import TableState
from fleetstock.streaming import history

AS_OF = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def feed_dir(spark):
    """The sf0.001 change feed split into several files in recorded_at order, with one file repeated."""
    src = Tables(spark, data_dir("sf0.001")).item_history
    folder = tempfile.mkdtemp(prefix="feed-")
    src.repartitionByRange(5, "recorded_at").write.parquet(f"{folder}/item_history_a.parquet")
    src.sample(fraction=0.2, seed=7).write.parquet(f"{folder}/item_history_b.parquet")
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_drops_repeats_and_survives_restart(spark, feed_dir):
    base = tempfile.mkdtemp(prefix="ingest-")
    table, ckpt = f"{base}/table", f"{base}/ckpt"
    feed = history.read_feed(spark, feed_dir, files_per_batch=2)
    history.ingest_item_history(feed, table, ckpt).awaitTermination()
    first = history.read_history_table(spark, table)
    # Restart from the same checkpoint: nothing new to read, nothing added.
    history.ingest_item_history(history.read_feed(spark, feed_dir), table, ckpt).awaitTermination()
    again = history.read_history_table(spark, table)
    expected = Tables(spark, data_dir("sf0.001")).item_history.distinct()
    assert again.count() == first.count() == again.select("history_id").distinct().count()
    assert _same(again, expected)


def test_item_status_stream_equals_batch(spark, feed_dir):
    base = tempfile.mkdtemp(prefix="status-")
    feed = history.read_feed(spark, feed_dir, files_per_batch=1)
    history.stream_item_status(feed, f"{base}/t", f"{base}/c", compact_every=3).awaitTermination()
    got = history.item_status(spark, f"{base}/t")
    want = history.item_status_batch(Tables(spark, data_dir("sf0.001")).item_history)
    assert _same(got, want.select(*got.columns))
    # Snapshots were taken (every third batch) and reads combine them with the later batches.
    assert spark.read.json(f"{base}/t/snapshot_commits/*").count() >= 2


def test_order_stage_stream_equals_batch(spark, feed_dir):
    base = tempfile.mkdtemp(prefix="stage-")
    t = Tables(spark, data_dir("sf0.001"))
    feed = history.read_feed(spark, feed_dir, files_per_batch=1)
    history.stream_order_stage(feed, t.mobility_orders, f"{base}/t", f"{base}/c", compact_every=2).awaitTermination()
    got = history.order_stage(spark, t.mobility_orders, f"{base}/t")
    want = search.stage_entered_at(t.mobility_orders, t.item_history)
    assert _same(got.select("order_id", "stage_id", "stage_entered_at"), want)


def test_log_refresh_rerun_supersedes_and_appends_same_set(spark):
    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.001")
    first = jobs.run_replenishment_log_refresh(spark, sf, root, AS_OF)
    second = jobs.run_replenishment_log_refresh(spark, sf, root, AS_OF)
    log = TableState(spark, root, sf).read("replenishment_log")
    n = first.count()
    assert n > 0 and second.count() == n and log.count() == 2 * n
    assert log.filter("is_active").count() == n
    cols = [c for c in first.columns if c != "log_id"]
    assert _same(first.select(*cols), second.select(*cols))
    assert second.agg({"log_id": "min"}).first()[0] > first.agg({"log_id": "max"}).first()[0]


def test_refill_orders_rerun_skips_replenished_rows(spark):
    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.001")
    jobs.run_replenishment_log_refresh(spark, sf, root, AS_OF)
    made = jobs.run_refill_order_creation(spark, sf, root, AS_OF)
    again = jobs.run_refill_order_creation(spark, sf, root, AS_OF)
    assert made.count() > 0 and again.count() == 0
    state = TableState(spark, root, sf)
    base_orders = Tables(spark, sf).mobility_orders.count()
    assert state.read("mobility_orders").count() == base_orders + made.count()
    assert state.read("replenishment_log").filter("is_active AND NOT is_replenished").count() == 0


def test_aged_billing_rerun_adds_nothing_and_conserves_units(spark):
    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.01")
    report = jobs.run_aged_stock_billing(spark, sf, root, AS_OF)
    n = report.count()
    state = TableState(spark, root, sf)
    spares_after_first = state.read("spare_units").count()
    again = jobs.run_aged_stock_billing(spark, sf, root, AS_OF)
    state = TableState(spark, root, sf)
    assert n > 0 and again.count() == 0
    assert state.read("spare_units").count() == spares_after_first
    became = report.filter("became_spare").count()
    assert spares_after_first == Tables(spark, sf).spare_units.count() + became
    assert state.read("store_units").count() == Tables(spark, sf).store_units.count()


def test_queue_stream_equals_batch_orders(spark):
    sf = data_dir("sf0.001")
    got = streams.replenishment_queue_stream(spark, sf, AS_OF)
    want = replenishment.replenishment_orders(spark, sf, AS_OF)
    fixed = ["cca_id", "carrier_id", "replenishment_cca_id", "device_id", "offer_id", "quantity", "item_status"]
    assert _same(got.select(*fixed), want.select(*fixed))
    assert got.select("order_id").distinct().count() == got.count() == got.select("log_id").distinct().count()


def test_nightly_run_counts(spark):
    sf = data_dir("sf0.001")
    (row,) = jobs.run_nightly_inventory(spark, sf, tempfile.mkdtemp(prefix="state-"), AS_OF).collect()
    needs = replenishment.replenishment_needs(spark, sf)
    assert row.needs_logged == row.orders_created == needs.count()


def test_store_intake_rerun_loads_nothing_twice(spark):
    from fleetstock.plans import store

    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.001")
    first = store.run_store_intake(spark, sf, root, AS_OF)
    loaded = first.filter("outcome = 'loaded'").count()
    second = store.run_store_intake(spark, sf, root, AS_OF)
    state = TableState(spark, root, sf)
    assert loaded > 0 and second.filter("outcome = 'loaded'").count() == 0
    assert state.read("store_units").count() == Tables(spark, sf).store_units.count() + loaded
    assert first.filter("outcome = 'quarantined' AND first_error IS NULL").count() == 0


def test_spare_completion_rerun_moves_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.001")
    first = jobs.run_spare_completion(spark, sf, root, AS_OF)
    n = first.count()
    second = jobs.run_spare_completion(spark, sf, root, AS_OF)
    state = TableState(spark, root, sf)
    assert n > 0 and second.count() == 0
    assert state.read("spare_units").count() == Tables(spark, sf).spare_units.count() + n
    assert state.read("order_charges").filter("is_active AND category_id = 5 AND trim(coalesce(usoc, '')) = ''").count() == 0
    sent = first.filter("store_unit_id IS NOT NULL").select(F.col("store_unit_id").alias("unit_id"))
    assert state.read("store_units").join(sent, "unit_id", "left_semi").filter("status_id <> 3").count() == 0
    # Several order units may name one store unit, which stays one row.
    units = state.read("store_units")
    assert units.count() == units.select("unit_id").distinct().count() == Tables(spark, sf).store_units.count()


def test_queue_stream_resumes_and_replays_without_duplicates(spark):
    from fleetstock.plans.jobs import create_orders_step
    from fleetstock.streaming import queue

    sf = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="queue-")
    state_root, feed, ckpt = f"{base}/state", f"{base}/feed", f"{base}/ckpt"
    appended = jobs.run_replenishment_log_refresh(spark, sf, state_root, AS_OF)
    ids = sorted(r.log_id for r in appended.select("log_id").collect())
    cut = ids[len(ids) // 2]
    appended.filter(F.col("log_id") <= cut).write.parquet(f"{feed}/part=1")
    queue.drain_replenishment_queue(spark, queue.read_log_stream(spark, feed), sf, state_root, ckpt, AS_OF).awaitTermination()
    first = TableState(spark, state_root, sf).read("refill_orders").count()
    # The rest of the queue arrives after the stop; the stream resumes from its checkpoint.
    appended.filter(F.col("log_id") > cut).write.parquet(f"{feed}/part=2")
    queue.drain_replenishment_queue(spark, queue.read_log_stream(spark, feed), sf, state_root, ckpt, AS_OF).awaitTermination()
    # A batch replayed after a failure finds its rows already replenished and creates nothing.
    state = TableState(spark, state_root, sf)
    run = state.begin("replay")
    _, made = create_orders_step(run, state.tables(), AS_OF, only=appended.select("log_id"))
    assert made.count() == 0
    run.commit()
    orders = TableState(spark, state_root, sf).read("refill_orders")
    assert 0 < first < len(ids)
    assert orders.count() == len(ids) == orders.select("log_id").distinct().count()
    assert orders.select("order_id").distinct().count() == len(ids)


def test_status_stream_resumes_without_double_counting(spark):
    src = Tables(spark, data_dir("sf0.001")).item_history
    base = tempfile.mkdtemp(prefix="status-restart-")
    cut = src.agg(F.expr("percentile_approx(recorded_at, 0.5)")).first()[0]
    src.filter(F.col("recorded_at") <= cut).write.parquet(f"{base}/feed/item_history_1.parquet")
    history.stream_item_status(history.read_feed(spark, f"{base}/feed"), f"{base}/t", f"{base}/c").awaitTermination()
    # Later deliveries, including late events and copies of rows already seen, arrive after a stop.
    src.filter(F.col("recorded_at") > cut).unionByName(src.sample(fraction=0.1, seed=3)).write.parquet(
        f"{base}/feed/item_history_2.parquet"
    )
    history.stream_item_status(history.read_feed(spark, f"{base}/feed"), f"{base}/t", f"{base}/c").awaitTermination()
    got = history.item_status(spark, f"{base}/t")
    want = history.item_status_batch(src)
    assert _same(got, want.select(*got.columns))


@pytest.mark.parametrize("job,table", [("run_receive_replenishment", "store_units"),
                                       ("run_transfer_to_spares", "spare_units")])
def test_append_jobs_add_nothing_on_rerun(spark, job, table):
    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.001")
    first = getattr(jobs, job)(spark, sf, root, AS_OF).count()
    second = getattr(jobs, job)(spark, sf, root, AS_OF).count()
    state = TableState(spark, root, sf)
    assert first > 0 and second == 0
    assert state.read(table).count() == Tables(spark, sf).get(table).count() + first


def test_relink_publishes_both_sides(spark):
    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.01")
    links = jobs.run_relink_store_units(spark, sf, root)
    state = TableState(spark, root, sf)
    linked = links.select("unit_id", "order_device_id", "order_id", "item_id", "status_id")
    store_side = state.read("store_units").join(linked.select("unit_id", "order_id", "item_id", "status_id"),
                                                ["unit_id", "order_id", "item_id", "status_id"], "left_semi")
    order_side = state.read("order_devices").join(linked.select("order_device_id", "unit_id"),
                                                  ["order_device_id", "unit_id"], "left_semi")
    n = linked.count()
    assert n > 0 and store_side.count() == n and order_side.count() == n


def test_aged_billing_during_a_hold(spark):
    root = tempfile.mkdtemp(prefix="state-")
    sf = data_dir("sf0.01")
    report = jobs.run_aged_stock_billing(spark, sf, root, AS_OF, hold=True)
    state = TableState(spark, root, sf)
    n = report.count()
    assert n > 0 and report.filter("became_spare OR status <> 'PB'").count() == 0
    assert state.read("spare_units").count() == Tables(spark, sf).spare_units.count()
    sent = report.select("unit_id")
    assert state.read("store_units").join(sent, "unit_id", "left_semi").filter("status_id = 3").count() == n
    new_items = state.read("order_items").join(Tables(spark, sf).order_items.select("item_id"), "item_id", "left_anti")
    assert {r.status_id for r in new_items.collect()} == {7051}
