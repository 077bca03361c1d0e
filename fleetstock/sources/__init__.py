"""Table sources and sinks: explicit-schema Parquet reads and atomic run publishing."""

from fleetstock.sources.tables import SCHEMAS, Tables, read_table
from fleetstock.sources.publish import RunWriter, latest_run, work_root

__all__ = ["SCHEMAS", "Tables", "read_table", "RunWriter", "latest_run", "work_root"]
