"""Reports on customers, master data and hospital beds against SQL and brute force."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_dir, duck
from tessera.operators.sessions import session_depth
from tessera.plans import admissions, sales_reports
from tessera.plans.sales import sales_gold_validated


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_repeated_keys(spark, root):
    assert_same_rows(sales_reports.sales_repeated_keys(spark, root), duck(root, sales_reports.REPEATED_KEYS_SQL))


def test_daily_census(spark, root):
    assert_same_rows(admissions.hospital_daily_census(spark, root), duck(root, admissions.CENSUS_SQL))


def test_customer_value(spark, root):
    gold = sales_gold_validated(spark, root)
    by_customer = {}
    for row in gold.collect():
        by_customer.setdefault(row.customer_id, []).append(row)
    revenue = {c: sum(r.total_value for r in rows) for c, rows in by_customer.items()}
    ordered = sorted(revenue.values(), reverse=True)
    first_place = {v: i for i, v in reversed(list(enumerate(ordered, 1)))}
    expected = [(c, len(rows), revenue[c], min(r.order_date for r in rows), max(r.order_date for r in rows),
                 first_place[revenue[c]]) for c, rows in by_customer.items()]
    got = sales_reports.customer_value(gold)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_equal_revenues_share_a_rank(spark):
    gold = spark.createDataFrame(
        [(1, 5), (2, 9), (3, 5), (4, 1)], "customer_id long, euros int").selectExpr(
        "customer_id", "CAST(euros AS DECIMAL(18,2)) AS total_value", "timestamp'2025-01-01' AS order_date")
    ranks = {r.customer_id: r.revenue_rank for r in sales_reports.customer_value(gold).collect()}
    assert ranks == {2: 1, 1: 2, 3: 2, 4: 4}


@pytest.mark.parametrize("chunk_seconds", [1, 3600, 10**7])
def test_funnel_depth_does_not_depend_on_chunks(spark, root, chunk_seconds):
    events = spark.read.parquet(f"{root}/click_events.parquet")
    assert_same_rows(session_depth(events, chunk_seconds=chunk_seconds),
                     [tuple(r) for r in session_depth(events).collect()])
