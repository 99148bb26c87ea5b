"""Helpers of the tests: table folders, DuckDB as reference and comparison of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

TABLES = ["shop_customers", "shop_products", "shop_orders", "customer_records", "patient_feed",
          "crm_snapshots", "shop_messages", "click_events"]


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR; tests of a folder that is not there are skipped."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {name} under TEST_DATA_DIR")
    return path


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", int(v.astimezone(timezone.utc).timestamp() * 1_000_000 // 1))
    if isinstance(v, date):
        return ("d", v.toordinal())
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 9) if not math.isnan(v) else "nan")
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", str(Decimal(v).normalize()))
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def assert_same_rows(df, expected: list[tuple]):
    got = rows_of(df)
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
