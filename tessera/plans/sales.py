"""Bronze, silver and gold sales layers with data-quality enforcement.

Inputs are the bronze exports of customers, products and order lines. The
silver table is the inner join of order lines to customers and products
(ten columns); gold is revenue per UTC order date. The validated variant
keeps one candidate per order id, applies five drop rules and one warn rule,
adds ``total_value`` under a fail rule and two warn rules, and copies
suspicious orders to a fraud side table.

Scale notes: the joins are left to adaptive execution, which broadcasts a
dimension only when its runtime size is under the threshold and otherwise
shuffles, splitting the hot reseller customer and popular product
partitions. De-duplication per order id and the daily totals are
aggregations, combined map-side before their shuffle, so a hot order id or
date never sits in one task. Rule counts are taken in the pass that writes each table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import date_parts, line_total
from tessera.operators.quality import (DROP, FAIL, WARN, Rule, enforce_fail_rules, expect_or_drop,
                                       expect_or_fail, quarantine, rule_counts)
from tessera.operators.relational import latest_per_key, star_join
from tessera.plans.common import run_store
from tessera.sources.catalog import expire_versions, publish, table_scan
from tessera.sources.sinks import materialize
from tessera.sources.store import TableStore
from tessera.sources.tables import csv_scan, read_table

SALES_COLUMNS = ["order_id", "customer_id", "customer_name", "city", "product_id",
                 "product_name", "category", "price", "quantity", "order_date"]

# Typed layouts of the three bronze exports.
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType())])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("price", T.DecimalType(18, 2))])
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.TimestampType())])

# Silver rules on the de-duplicated join, as shipped: five drop rules and one warn rule.
SILVER_RULES = [
    Rule("valid_customer", "customer_id IS NOT NULL", DROP),
    Rule("valid_product", "product_id IS NOT NULL", DROP),
    Rule("valid_price", "price > 0", DROP),
    Rule("valid_quantity", "quantity > 0", DROP),
    Rule("valid_date", "order_date IS NOT NULL", DROP),
    Rule("unique_order", "order_id IS NOT NULL", WARN),
]

# Gold rules on silver rows plus total_value: one fail rule and two warn rules.
GOLD_RULES = [
    Rule("valid_revenue", "total_value >= 0", FAIL),
    Rule("suspicious_high_value", "total_value < 10000", WARN),
    Rule("suspicious_quantity", "quantity < 100", WARN),
]

# Orders copied to the fraud side table: unit price, not the line total.
FRAUD_PREDICATE = "quantity > 100 OR price > 10000"

# Order-line rules that need no join, for checks on the raw export.
RAW_ORDER_DROP_RULES = [
    Rule("valid_customer", "customer_id IS NOT NULL", DROP),
    Rule("valid_product", "product_id IS NOT NULL", DROP),
    Rule("valid_quantity", "quantity > 0", DROP),
    Rule("valid_date", "order_date IS NOT NULL", DROP),
]
RAW_ORDER_WARN_RULES = RAW_ORDER_DROP_RULES + [
    Rule("unique_order", "order_id IS NOT NULL", WARN),
    Rule("suspicious_quantity", "quantity < 100", WARN),
]


# -- operators -----------------------------------------------------------------

def silver_sales(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of order lines to customers, then products; the ten silver columns."""
    c = customers.select("customer_id", F.col("name").alias("customer_name"), "city")
    p = products.select("product_id", F.col("name").alias("product_name"), "category", "price")
    return star_join(orders, [(c, ["customer_id"]), (p, ["product_id"])]).select(*SALES_COLUMNS)


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Exact decimal revenue (quantity * unit price) per UTC order date."""
    day, year, month = date_parts("order_date")
    revenue = F.sum(line_total("quantity", "price")).cast(T.DecimalType(38, 2))
    return (sales.groupBy(day, year.cast("int").alias("year"), month.cast("int").alias("month"))
            .agg(revenue.alias("revenue")))


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines the inner join drops, with the first reason that applies."""
    known_c = customers.select("customer_id").distinct().withColumn("_known_c", F.lit(True))
    known_p = products.select("product_id").distinct().withColumn("_known_p", F.lit(True))
    flagged = orders.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("_known_c").isNull(), "unknown_customer")
              .when(F.col("product_id").isNull(), "null_product")
              .when(F.col("_known_p").isNull(), "unknown_product"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*orders.columns, "reason"))


def latest_order_lines(orders: DataFrame) -> DataFrame:
    """One line per order id (nulls one group): the most recent, ties to greater values."""
    return latest_per_key(orders, ["order_id"], ["order_date", "customer_id", "product_id", "quantity"])


def order_candidates(sales: DataFrame) -> DataFrame:
    """One silver candidate per order id, chosen deterministically (most recent line)."""
    return latest_per_key(sales, ["order_id"], ["order_date", "customer_id", "product_id", "quantity"])


def with_total_value(sales: DataFrame) -> DataFrame:
    return sales.withColumn("total_value", line_total("quantity", "price"))


def approx_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per category.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a large category costs memory bounded by ``accuracy``.
    """
    value = line_total("quantity", "price")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (sales.where(value.isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", F.col("lines").cast("bigint").alias("lines"),
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def sales_pipeline(customers: DataFrame, products: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The sales layers as lazy named frames: silver ``sales`` and gold ``daily_sales``."""
    silver = silver_sales(orders, customers, products)
    return {"sales": silver, "daily_sales": daily_revenue(silver)}


def validated_sales_pipeline(customers: DataFrame, products: DataFrame,
                             orders: DataFrame) -> dict[str, DataFrame]:
    """The validated layers as lazy named frames, plus ``rule_metrics``.

    ``gold_sales`` carries the fail rule as an assertion, so evaluating it
    stops on a negative or null total. To store the layers with the rules
    counted in the writing pass, use :func:`refresh_validated_sales`.
    """
    candidates = order_candidates(silver_sales(orders, customers, products))
    silver = expect_or_drop(candidates, [r for r in SILVER_RULES if r.action == DROP])
    gold = with_total_value(silver)
    metrics = rule_counts(candidates, SILVER_RULES, "silver_sales").unionByName(
        rule_counts(gold, GOLD_RULES, "gold_sales"))
    return {"silver_sales": silver,
            "gold_sales": expect_or_fail(gold, [r for r in GOLD_RULES if r.action == FAIL]),
            "fraud_orders": quarantine(silver, FRAUD_PREDICATE), "rule_metrics": metrics}


# -- jobs ----------------------------------------------------------------------

def _bronze(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "shop_orders"), read_table(spark, root, "shop_customers"),
            read_table(spark, root, "shop_products"))


def ingest_bronze(spark: SparkSession, csv_folders: dict[str, str], store: TableStore) -> dict[str, str]:
    """Load the headed CSV exports into bronze tables ``customers``, ``products``, ``orders``.

    Each table is typed by its layout and otherwise unchanged, and fully
    replaced by a new version on every run.
    """
    layouts = {"customers": CUSTOMER_SCHEMA, "products": PRODUCT_SCHEMA, "orders": ORDER_SCHEMA}
    return {name: store.replace(csv_scan(spark, csv_folders[name], layouts[name], multiline=True), name)
            for name in ("customers", "products", "orders")}


def refresh_sales_layers(spark: SparkSession, csv_folders: dict[str, str], store: TableStore) -> DataFrame:
    """Bronze from CSV, silver ``sales`` from stored bronze, gold ``daily_sales`` from stored silver.

    Each layer is written only after the layer it reads has been written; a
    failure stops the run before later layers, which keep their previous version.
    """
    ingest_bronze(spark, csv_folders, store)
    store.replace(silver_sales(store.read("orders"), store.read("customers"), store.read("products")),
                  "sales")
    store.replace(daily_revenue(store.read("sales")), "daily_sales")
    return store.read("daily_sales")


#: Where readers find each stored table of the sales layers.
SALES_NAMES = {"customers": "bronze.customers", "products": "bronze.products", "orders": "bronze.orders",
               "sales": "silver.sales", "daily_sales": "gold.daily_sales"}


def publish_sales_layers(spark: SparkSession, csv_folders: dict[str, str], store: TableStore) -> DataFrame:
    """Refresh the sales layers, then let each table's name show its new version.

    Names change only after all layers are written, so readers never see layers of different
    refreshes for longer than the five renamings take.
    """
    daily = refresh_sales_layers(spark, csv_folders, store)
    for table, name in SALES_NAMES.items():
        publish(store, table, name)
    return daily


def expire_sales_layers(store: TableStore) -> list[str]:
    """Remove stored versions of the sales layers that no reader finds any more."""
    return expire_versions(store, SALES_NAMES, SALES_NAMES.values())


def published_row_counts(spark: SparkSession, names: Iterable[str] = tuple(SALES_NAMES.values())) -> DataFrame:
    """``layer``, ``table_name`` and ``row_count`` of every named table, read by its name alone."""
    counts = [table_scan(spark, name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.split(".")[0]).alias("layer"), F.lit(name.split(".")[1]).alias("table_name"), "row_count")
        for name in names]
    return reduce(DataFrame.union, counts)


METRICS_SCHEMA = ("dataset string, rule string, action string, evaluated bigint, passed bigint, "
                  "failed bigint")


def build_silver_validated(orders: DataFrame, customers: DataFrame, products: DataFrame,
                           store: TableStore) -> list[dict]:
    """Store ``silver_sales``; returns the silver rule counts taken before any drop.

    The de-duplicated candidates are counted and filtered in the pass that
    writes silver_sales.
    """
    candidates = order_candidates(silver_sales(orders, customers, products))
    return materialize(candidates, store, "silver_sales", SILVER_RULES)


def build_gold_validated(store: TableStore) -> list[dict]:
    """Store ``gold_sales`` from stored silver; returns the gold rule counts.

    The fail rule aborts the write before the new version commits, so the
    previous gold stays current.
    """
    return materialize(with_total_value(store.read("silver_sales")), store, "gold_sales", GOLD_RULES)


def build_fraud_orders(store: TableStore) -> None:
    """Store ``fraud_orders``: a copy of the suspicious stored silver rows."""
    store.replace(quarantine(store.read("silver_sales"), FRAUD_PREDICATE), "fraud_orders")


def refresh_validated_sales(orders: DataFrame, customers: DataFrame, products: DataFrame,
                            store: TableStore) -> DataFrame:
    """Build ``silver_sales``, ``gold_sales``, ``fraud_orders`` and ``rule_metrics``.

    One de-duplication feeds everything: gold and fraud read the stored
    silver_sales, and the metrics count the rows those writes saw.
    """
    metrics = build_silver_validated(orders, customers, products, store)
    metrics += build_gold_validated(store)
    build_fraud_orders(store)
    spark = orders.sparkSession
    store.replace(spark.createDataFrame(metrics, METRICS_SCHEMA).coalesce(1), "rule_metrics")
    return store.read("rule_metrics")


def gate_on_fail_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Count the rules over ``df`` and raise if a fail rule has failures; else return ``df``."""
    enforce_fail_rules(rule_counts(df, [r for r in rules if r.action == FAIL]), rules)
    return df


# -- queries over a folder of tables ---------------------------------------------

def sales_silver_join(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales, stored as table ``sales`` (fully replaced) and read back."""
    store = run_store(spark, "sales")
    store.replace(silver_sales(*_bronze(spark, root)), "sales")
    return store.read("sales")


def sales_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily revenue, stored as table ``daily_sales`` and read back."""
    store = run_store(spark, "sales")
    store.replace(daily_revenue(silver_sales(*_bronze(spark, root))), "daily_sales")
    return store.read("daily_sales")


def sales_daily_revenue_plan(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue as a lazy plan, without storing it."""
    return daily_revenue(silver_sales(*_bronze(spark, root)))


def sales_orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines without a silver row and why, stored as side table ``orphan_orders``."""
    store = run_store(spark, "sales")
    store.replace(orphan_orders(*_bronze(spark, root)), "orphan_orders")
    return store.read("orphan_orders")


def orders_dedup_by_id(spark: SparkSession, root: str) -> DataFrame:
    return latest_order_lines(read_table(spark, root, "shop_orders"))


def raw_orders_rule_drop(spark: SparkSession, root: str) -> DataFrame:
    return expect_or_drop(read_table(spark, root, "shop_orders"), RAW_ORDER_DROP_RULES)


def raw_orders_rule_warn(spark: SparkSession, root: str) -> DataFrame:
    return rule_counts(read_table(spark, root, "shop_orders"), RAW_ORDER_WARN_RULES).select(
        "rule", "passed", "failed")


def sales_silver_validated(spark: SparkSession, root: str) -> DataFrame:
    store = run_store(spark, "sales")
    build_silver_validated(*_bronze(spark, root), store)
    return store.read("silver_sales")


def sales_gold_validated(spark: SparkSession, root: str) -> DataFrame:
    store = run_store(spark, "sales")
    build_silver_validated(*_bronze(spark, root), store)
    build_gold_validated(store)
    return store.read("gold_sales")


def sales_fraud_quarantine(spark: SparkSession, root: str) -> DataFrame:
    store = run_store(spark, "sales")
    build_silver_validated(*_bronze(spark, root), store)
    build_fraud_orders(store)
    return store.read("fraud_orders")


def sales_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    orders, customers, products = _bronze(spark, root)
    return validated_sales_pipeline(customers, products, orders)["rule_metrics"]


def sales_validated_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_validated_sales(*_bronze(spark, root), run_store(spark, "sales"))


def gold_rule_abort_unvalidated(spark: SparkSession, root: str) -> DataFrame:
    """The unvalidated join under the gold fail rule: raises when any total is negative or null."""
    return gate_on_fail_rules(with_total_value(silver_sales(*_bronze(spark, root))), GOLD_RULES)


def orphan_rate_daily(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines the silver join drops, per UTC order date and reason, with the share of that day's lines.

    Both sides are aggregates per date, so the join is between two small
    frames; order lines without a date form their own group.
    """
    day = date_parts("order_date")[0]
    per_day = orders.groupBy(day).agg(F.count(F.lit(1)).alias("lines"))
    dropped = (orphan_orders(orders, customers, products)
               .groupBy(day, "reason").agg(F.count(F.lit(1)).alias("dropped")))
    joined = dropped.join(per_day, dropped["date"].eqNullSafe(per_day["date"]), "inner")
    return joined.select(dropped["date"], "reason", F.col("dropped").cast("bigint").alias("dropped"),
                         F.col("lines").cast("bigint").alias("lines"),
                         (F.col("dropped") / F.col("lines")).cast("double").alias("share"))


def sales_orphan_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return orphan_rate_daily(*_bronze(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_value_quantiles(silver_sales(*_bronze(spark, root)))


# -- reference SQL (DuckDB) --------------------------------------------------------

SILVER_JOIN_SQL = """
SELECT o.order_id, o.customer_id, c.name AS customer_name, c.city, o.product_id,
       p.name AS product_name, p.category, p.price, o.quantity, o.order_date
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN shop_products p ON o.product_id = p.product_id
"""

DAILY_REVENUE_SQL = f"""
WITH s AS ({SILVER_JOIN_SQL}), d AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS date, quantity * price AS v FROM s)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(v) AS DECIMAL(38,2)) AS revenue
FROM d GROUP BY date
"""

ORPHAN_ORDERS_SQL = """
SELECT * FROM (
  SELECT o.*,
    CASE WHEN o.customer_id IS NULL THEN 'null_customer'
         WHEN NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
           THEN 'unknown_customer'
         WHEN o.product_id IS NULL THEN 'null_product'
         WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id)
           THEN 'unknown_product' END AS reason
  FROM shop_orders o) WHERE reason IS NOT NULL
"""

ORDERS_DEDUP_SQL = """
SELECT order_id, customer_id, product_id, quantity, order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    order_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
    quantity DESC NULLS LAST) AS rn
  FROM shop_orders) WHERE rn = 1
"""

RAW_ORDERS_DROP_SQL = """
SELECT * FROM shop_orders
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND order_date IS NOT NULL
"""

RAW_ORDERS_WARN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS rule, CAST(count_if({r.predicate}) AS BIGINT) AS passed, "
    f"CAST(count(*) - count_if({r.predicate}) AS BIGINT) AS failed FROM shop_orders"
    for r in RAW_ORDER_WARN_RULES)

_CANDIDATES_SQL = f"""
SELECT {', '.join(SALES_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    order_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
    quantity DESC NULLS LAST, {', '.join(c + ' DESC NULLS LAST' for c in SALES_COLUMNS[1:])}) AS rn
  FROM ({SILVER_JOIN_SQL})) WHERE rn = 1
"""

SILVER_VALIDATED_SQL = f"""
SELECT * FROM ({_CANDIDATES_SQL})
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND quantity > 0
  AND order_date IS NOT NULL
"""

GOLD_VALIDATED_SQL = f"""
SELECT *, CAST(quantity * price AS DECIMAL(29,2)) AS total_value FROM ({SILVER_VALIDATED_SQL})
"""

FRAUD_ORDERS_SQL = f"""
SELECT * FROM ({SILVER_VALIDATED_SQL}) WHERE quantity > 100 OR price > 10000
"""

RULE_METRICS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'silver_sales' AS dataset, '{r.name}' AS rule, '{r.action}' AS action, "
     f"CAST(count(*) AS BIGINT) AS evaluated, CAST(count_if({r.predicate}) AS BIGINT) AS passed, "
     f"CAST(count(*) - count_if({r.predicate}) AS BIGINT) AS failed FROM ({_CANDIDATES_SQL})"
     for r in SILVER_RULES]
    + [f"SELECT 'gold_sales' AS dataset, '{r.name}' AS rule, '{r.action}' AS action, "
       f"CAST(count(*) AS BIGINT) AS evaluated, CAST(count_if({r.predicate}) AS BIGINT) AS passed, "
       f"CAST(count(*) - count_if({r.predicate}) AS BIGINT) AS failed FROM ({GOLD_VALIDATED_SQL})"
       for r in GOLD_RULES])

ORPHAN_RATE_DAILY_SQL = f"""
WITH o AS (SELECT *, CAST(timezone('UTC', order_date) AS DATE) AS date FROM shop_orders),
d AS (SELECT CAST(timezone('UTC', order_date) AS DATE) AS date, reason, count(*) AS dropped
      FROM ({ORPHAN_ORDERS_SQL}) GROUP BY ALL),
n AS (SELECT date, count(*) AS lines FROM o GROUP BY date)
SELECT d.date, d.reason, CAST(d.dropped AS BIGINT) AS dropped, CAST(n.lines AS BIGINT) AS lines,
       CAST(d.dropped AS DOUBLE) / n.lines AS share
FROM d JOIN n ON d.date IS NOT DISTINCT FROM n.date
"""
