"""Sales layers and data-quality rules against reference SQL and hand-worked cases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from table_checks import assert_same_rows, data_dir, duck
from tessera.plans import sales as S


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name,sql", [
    ("sales_silver_join", S.SILVER_JOIN_SQL),
    ("sales_daily_revenue", S.DAILY_REVENUE_SQL),
    ("sales_orphan_orders", S.ORPHAN_ORDERS_SQL),
    ("orders_dedup_by_id", S.ORDERS_DEDUP_SQL),
    ("raw_orders_rule_drop", S.RAW_ORDERS_DROP_SQL),
    ("raw_orders_rule_warn", S.RAW_ORDERS_WARN_SQL),
    ("sales_silver_validated", S.SILVER_VALIDATED_SQL),
    ("sales_gold_validated", S.GOLD_VALIDATED_SQL),
    ("sales_fraud_quarantine", S.FRAUD_ORDERS_SQL),
    ("sales_rule_metrics", S.RULE_METRICS_SQL),
    ("sales_validated_refresh", S.RULE_METRICS_SQL),
])
def test_matches_reference_sql(spark, root, name, sql):
    assert_same_rows(getattr(S, name)(spark, root), duck(root, sql))


def test_orphans_and_join_account_for_every_order(spark, root):
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    orphans = S.sales_orphan_orders(spark, root)
    matched = orders.join(spark.read.parquet(f"{root}/shop_customers.parquet").select("customer_id"),
                          "customer_id", "left_semi") \
        .join(spark.read.parquet(f"{root}/shop_products.parquet").select("product_id"), "product_id", "left_semi")
    assert matched.count() + orphans.count() == orders.count()


def _sales_rows(spark, rows):
    schema = ("order_id bigint, customer_id bigint, customer_name string, city string, product_id bigint, "
              "product_name string, category string, price decimal(18,2), quantity int, order_date timestamp")
    return spark.createDataFrame(rows, schema)


def _row(i, q, p):
    # Made-up sales rows for the test, one per rule boundary.
    return (i, 1, "n", "c", 1, "p", "k", None if p is None else Decimal(p), q, datetime(2024, 1, 1))


def test_orphan_rate_daily(spark, root):
    assert_same_rows(S.sales_orphan_rate_daily(spark, root), duck(root, S.ORPHAN_RATE_DAILY_SQL))


def test_approx_quantiles_within_rank_error(spark, root):
    import bisect
    import math
    from collections import defaultdict
    groups = defaultdict(list)
    for r in duck(root, "SELECT category, CAST(quantity * price AS DOUBLE) FROM (" + S.SILVER_JOIN_SQL +
                  ") WHERE quantity * price IS NOT NULL"):
        groups[r[0]].append(r[1])
    got = S.approx_order_value_quantiles(spark, root).collect()
    assert {r.category for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.category])
        n = len(values)
        assert r.lines == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{v} is not a value of {r.category}"
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_pipelines_as_named_frames(spark, root):
    orders, customers, products = S._bronze(spark, root)
    layers = S.sales_pipeline(customers, products, orders)
    assert_same_rows(layers["daily_sales"], duck(root, S.DAILY_REVENUE_SQL))
    validated = S.validated_sales_pipeline(customers, products, orders)
    assert_same_rows(validated["fraud_orders"], duck(root, S.FRAUD_ORDERS_SQL))
    assert_same_rows(validated["gold_sales"], duck(root, S.GOLD_VALIDATED_SQL))
