"""Reports over the sales layers: customers by value, and master data that multiplies sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import number_rows
from tessera.plans.sales import SILVER_JOIN_SQL, sales_gold_validated
from tessera.sources.tables import read_table

MONEY = "decimal(38,2)"


def customer_value(gold: DataFrame) -> DataFrame:
    """Orders, revenue, first and last order date and revenue rank of each customer.

    Equal revenues share a rank, one more than the number of customers above
    them. Customers are numbered by revenue in range partitions, so no task sorts them all.
    """
    totals = gold.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").cast(MONEY).alias("revenue"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    placed = number_rows(totals, [F.col("revenue").desc(), F.col("customer_id")], "_place")
    ranks = placed.groupBy("revenue").agg(F.min("_place").alias("revenue_rank"))
    return placed.join(ranks, "revenue").select(*totals.columns, "revenue_rank")


def repeated_keys(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids held by several export rows, with the sales they multiply.

    Order lines meet one row per id that says how often the id is there, so
    the multiplied rows are counted and never made.
    """
    def copies(export: DataFrame, key: str) -> DataFrame:
        return export.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*export.columns)).alias("distinct_copies"))

    by_customer = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_customers"))
    by_product = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_products"), F.sum("price").alias("_prices"))
    lines = orders.join(by_customer, "customer_id").join(by_product, "product_id")
    held_by = lambda source, key, n: F.struct(
        F.lit(source).alias("source"), F.col(key).alias("id"), F.col(n).alias("held"))
    sales = (lines.select(
        (F.col("_customers") * F.col("_products")).alias("rows"),
        (F.col("quantity") * F.col("_prices") * F.col("_customers")).cast(MONEY).alias("value"),
        F.inline(F.array(held_by("customers", "customer_id", "_customers"),
                         held_by("products", "product_id", "_products"))))
        .where("held > 1").groupBy("source", "id")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("rows").alias("silver_rows"),
             F.sum("value").alias("revenue")))
    repeated = (copies(customers, "customer_id").withColumn("source", F.lit("customers"))
                .unionByName(copies(products, "product_id").withColumn("source", F.lit("products")))
                .where("copies > 1"))
    return repeated.join(sales, ["source", "id"], "left").select(
        "source", "id", "copies", "distinct_copies",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("order_lines", "silver_rows")],
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def sales_customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by revenue over the validated gold sales."""
    return customer_value(sales_gold_validated(spark, root))


def sales_repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated customer and product ids of the exports, to mend the master data."""
    return repeated_keys(*[read_table(spark, root, t) for t in ("shop_orders", "shop_customers", "shop_products")])


# -- reference SQL (DuckDB) --------------------------------------------------------

_REPEATED_SQL = """
SELECT '{source}' AS source, k.id, copies, distinct_copies, coalesce(order_lines, 0) AS order_lines,
       coalesce(silver_rows, 0) AS silver_rows, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT {key} AS id, count(*) AS copies, count(DISTINCT t) AS distinct_copies
      FROM shop_{source} t GROUP BY {key} HAVING count(*) > 1 AND {key} IS NOT NULL) k
LEFT JOIN (SELECT {key} AS id, count(*) AS silver_rows, sum(quantity * price) AS revenue
           FROM ({silver}) GROUP BY {key}) s ON s.id = k.id
LEFT JOIN (SELECT {key} AS id, count(*) AS order_lines FROM shop_orders
           WHERE customer_id IN (SELECT customer_id FROM shop_customers)
             AND product_id IN (SELECT product_id FROM shop_products) GROUP BY {key}) o ON o.id = k.id
"""

REPEATED_KEYS_SQL = "UNION ALL".join(
    _REPEATED_SQL.format(source=source, key=key, silver=SILVER_JOIN_SQL)
    for source, key in (("customers", "customer_id"), ("products", "product_id")))
