"""Test data folders, hand-made frames and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

PROJECT_TABLES = (
    "devices offers carrier_accounts stock_policies store_units spare_units mobility_orders "
    "order_items order_devices order_charges item_history intake_requests "
    "catalog live_lines identifier_requests order_edits"
).split()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple(repr(x) for x in r))


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert the Spark result equals DuckDB's result of ``sql`` over the same folder."""
    con = duck_for(folder)
    rel = con.sql(sql)
    expected_cols = rel.columns
    exp = rel.fetchall()
    got_df = df.select(*expected_cols)
    got = [tuple(r) for r in got_df.collect()]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in exp]
    else:
        g, e = _rows(got), _rows(exp)
        if g != e:
            gs, es = set(g), set(e)
            missing = [r for r in e if r not in gs][:5]
            extra = [r for r in g if r not in es][:5]
            raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    return len(got)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame in the declared schema of ``table``; columns a row leaves out are NULL."""
    from fleetstock.sources.tables import SCHEMAS

    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
