"""Command line: a report lands as Parquet and a job publishes its state."""

from __future__ import annotations

import tempfile

from table_helpers import data_dir

from fleetstock.__main__ import main
from fleetstock.plans import replenishment
from fleetstock.sources.state import TableState


def test_report_and_job_from_the_command_line(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/needs"
    main(["report", "replenishment_needs", "--data", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == replenishment.replenishment_needs(spark, data_dir("sf0.001")).count() > 0
    state = tempfile.mkdtemp(prefix="cli-state-")
    main(["log-refresh", "--data", data_dir("sf0.001"), "--state", state])
    assert TableState(spark, state, data_dir("sf0.001")).read("replenishment_log").count() == written.count()
