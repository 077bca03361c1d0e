"""Versioned table state for jobs that change tables.

A job reads the current state of every table, computes the next state of the
tables it changes and publishes them together.  The state of a table is a
list of Parquet folders read as one table: appends add a folder, updates
replace the list with one rewritten folder.  Each published run records the
full list for every table in its commit marker (the manifest), so readers
switch from one consistent set of tables to the next in one step, and a run
that fails before its commit leaves the previous state in force.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstock.sources.publish import RunWriter, committed_runs, new_run_id
from fleetstock.sources.tables import BASE_TABLES, SCHEMAS, Tables, empty_table


class TableState:
    """The published state of a set of tables under ``root``, starting from ``base_dir``."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        self.manifest = self._latest_manifest()

    def _latest_manifest(self) -> dict[str, list[str]]:
        runs = committed_runs(self.spark, self.root)
        if runs is not None:
            if "manifest" in runs.columns:
                last = runs.orderBy(F.col("run_id").desc()).select("manifest").first()
                if last is not None and last["manifest"]:
                    return json.loads(last["manifest"])
        return {}

    def paths(self, name: str) -> list[str]:
        if name in self.manifest:
            return list(self.manifest[name])
        if self.base_dir is not None and name in BASE_TABLES:
            return [f"{self.base_dir}/{name}.parquet"]
        return []

    def read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        if not paths:
            return empty_table(self.spark, name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def tables(self) -> Tables:
        return Tables(self.spark, None, {name: self.read(name) for name in SCHEMAS if self.paths(name)})

    def begin(self, label: str) -> "StateRun":
        return StateRun(self, label)


class StateRun:
    """One run's writes; nothing is visible to readers until ``commit``."""

    def __init__(self, state: TableState, label: str):
        self.state = state
        self.writer = RunWriter(state.spark, state.root, new_run_id(label))
        self.manifest = {name: state.paths(name) for name in SCHEMAS if state.paths(name)}
        self.manifest.update({k: list(v) for k, v in state.manifest.items()})
        self._versions: dict[str, int] = {}

    def _folder(self, name: str, kind: str) -> str:
        n = self._versions.get(name, 0) + 1
        self._versions[name] = n
        return f"{name}__{kind}{n}"

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to table ``name`` (a new folder beside the existing ones)."""
        folder = self._folder(name, "append")
        written = self.writer.write_as(folder, name, rows)
        self.manifest[name] = [*self.manifest.get(name, []), self.writer.table_path(folder)]
        return written

    def replace(self, name: str, next_state: DataFrame) -> DataFrame:
        """Replace table ``name`` by its rewritten next state."""
        folder = self._folder(name, "state")
        written = self.writer.write_as(folder, name, next_state)
        self.manifest[name] = [self.writer.table_path(folder)]
        return written

    def publish_many(self, steps: list[tuple[str, str, DataFrame]], workers: int = 4) -> dict[str, DataFrame]:
        """Write several independent tables at once; each step is ``("append" | "replace", name, rows)``.

        The writes are submitted as concurrent Spark jobs (the scheduler is
        thread-safe), so small writes overlap instead of queuing.  Folder
        names and the manifest are settled in the calling thread, in step
        order, so the published state does not depend on which write ends
        first.  Each table may appear once per call.
        """
        names = [name for _, name, _ in steps]
        if len(set(names)) != len(names):
            raise ValueError("a table may appear only once in publish_many")
        planned = [(kind, name, self._folder(name, "append" if kind == "append" else "state"), rows)
                   for kind, name, rows in steps]
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = [pool.submit(self.writer.write_as, folder, name, rows) for _, name, folder, rows in planned]
            written = [f.result() for f in futures]
        out = {}
        for (kind, name, folder, _), df in zip(planned, written):
            path = self.writer.table_path(folder)
            self.manifest[name] = [*self.manifest.get(name, []), path] if kind == "append" else [path]
            out[name] = df
        return out

    def extra(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report table of this run (not part of the table state)."""
        return self.writer.write(name, rows)

    def read(self, name: str) -> DataFrame:
        paths = self.manifest.get(name, [])
        if not paths:
            return empty_table(self.state.spark, name)
        return self.state.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def commit(self) -> str:
        self.writer.commit(manifest=json.dumps(self.manifest, sort_keys=True))
        self.state.manifest = dict(self.manifest)
        return self.writer.run_id
