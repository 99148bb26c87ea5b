"""Plan shape: no Python evaluation, no cartesian products, no single-partition shuffles of data rows,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations


import pytest

from table_checks import data_dir

from tessera.plans import admissions, clicks, crm, customers, sales, shop
from tessera.sources.tables import read_table

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "Exchange SinglePartition")

LAZY_QUERIES = [
    sales.orders_dedup_by_id, sales.raw_orders_rule_drop, sales.sales_daily_revenue_plan,
    sales.approx_order_value_quantiles, customers.latest_customer_record, customers.customer_hash_casefold,
    admissions.patient_feed_net_changes, admissions.patient_latest_admission, crm.crm_apply_changes,
    crm.crm_history_from_changes, crm.crm_merge_upsert, clicks.click_dedup_events, clicks.click_session_rollup,
    clicks.click_user_gap_sessions, clicks.approx_daily_active_users, clicks.click_event_encode,
    shop.shop_message_decode, shop.shop_message_encode,
]


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=lambda f: f.__name__)
def test_no_banned_operators(spark, root, fn):
    plan = _plan(fn(spark, root))
    assert not [b for b in BANNED if b in plan], plan


def test_version_range_is_pushed_to_the_scan(spark, root):
    plan = _plan(admissions.net_changes(read_table(spark, root, "patient_feed"), 60, 119))
    assert "GreaterThanOrEqual(_commit_version,60), LessThanOrEqual(_commit_version,119)" in plan


def test_snapshot_version_filter_is_pushed(spark, root):
    plan = _plan(crm.snapshot(read_table(spark, root, "crm_snapshots"), 2))
    assert "EqualTo(version,2)" in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(clicks.click_funnel(spark, root))
    assert "ReadSchema: struct<event_id:string,event_time:timestamp,session_id:string,event_type:string>" in plan
    plan = _plan(sales.sales_daily_revenue_plan(spark, root))
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_top1_per_key_combines_before_the_shuffle(spark, root):
    plan = _plan(sales.orders_dedup_by_id(spark, root))
    assert "partial_max" in plan
