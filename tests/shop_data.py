"""Reading test data, and comparing frames with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

SHOP_TABLES = [
    "shop_customers", "shop_products", "shop_orders", "shop_order_items", "product_listings",
    "incoming_orders", "incoming_order_items", "stock_adjustments", "customer_signups",
]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _duck_cache:
        con = duckdb.connect()
        for t in SHOP_TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _duck_cache[folder] = con
    return _duck_cache[folder]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False):
    got = rows_of(df)
    want = duck_rows(folder, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    for g, w in zip(got, want):
        assert same_value(g, w), f"{g} != {w}"


def schema_of(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
