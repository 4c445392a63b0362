"""The shop's business functions for use in any SQL statement of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.extracts import Extracts

# Name and parameters -> result type and body. Replace one with CREATE OR REPLACE TEMPORARY
# FUNCTION, drop it with DROP TEMPORARY FUNCTION.
FUNCTIONS = {
    "customer_order_count(customer BIGINT)": (
        "BIGINT", "SELECT count(*) FROM function_orders o WHERE o.customer_id = customer"),
    "customer_total_spend(customer BIGINT)": (
        "DECIMAL(20,2)", "SELECT coalesce(sum(o.total), 0) FROM function_orders o WHERE o.customer_id = customer"),
    "customer_segment(customer BIGINT)": (
        "STRING", """SELECT CASE WHEN sum(o.total) >= 1000 THEN 'VIP' WHEN sum(o.total) >= 200 THEN 'Regular' ELSE 'New' END
                     FROM function_orders o WHERE o.customer_id = customer"""),
    "category_name(category BIGINT)": (
        "STRING", "SELECT max(c.name) FROM function_categories c WHERE c.category_id = category"),
    "discounted_price(price DECIMAL(12,2), percent DECIMAL(9,4))": (
        "DECIMAL(12,2)", """CASE WHEN price IS NULL OR percent IS NULL THEN NULL
                                 WHEN percent < 0 OR percent > 100
                                 THEN raise_error('discount percentage must lie in [0, 100]')
                                 ELSE round(price * (100 - percent) * 0.01, 2) END"""),
}

LABELLED_LINES = """
SELECT item_id, customer_id, customer_order_count(customer_id) AS order_count,
       customer_total_spend(customer_id) AS total_spend, customer_segment(customer_id) AS segment,
       category_name(category_id) AS category, discounted_price(unit_price, 15) AS discounted_price
FROM {lines} l
LEFT JOIN (SELECT order_id, min(customer_id) AS customer_id FROM {orders} GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT product_id, min(category_id) AS category_id FROM {products} GROUP BY product_id) USING (product_id)
"""


def register_functions(spark: SparkSession, data_dir: str) -> None:
    """Create (or replace) the functions over the extracts of a folder."""
    x = Extracts(spark, data_dir)
    x.shop_orders.createOrReplaceTempView("function_orders")
    x.categories.createOrReplaceTempView("function_categories")
    for signature, (result, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {result} RETURN {body}")


def register_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the functions and label every order line by calling them: buyer's orders, spend
    and segment, category, and price less 15 percent."""
    register_functions(spark, data_dir)
    x = Extracts(spark, data_dir)
    return spark.sql(LABELLED_LINES, lines=x.order_items.dropDuplicates(["item_id"]), orders=x.shop_orders, products=x.products)
