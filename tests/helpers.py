"""Shared test utilities: find a job by name, compare row sets, run DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import importlib
from decimal import Decimal

import duckdb

from commerce_spark.sources.extracts import SCHEMAS

PLAN_MODULES = ["reports", "catalog", "changes", "migration", "quality", "rules", "search",
                "layout", "streams", "customers", "sql_functions"]


def job(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"commerce_spark.plans.{m}")
        fn = getattr(mod, name, None)
        if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def row_set(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
