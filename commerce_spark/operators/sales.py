"""Sales reports over order lines: top products, category sales, best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import distinct_lines, top_k


def top_products(order_items: DataFrame, products: DataFrame, categories: DataFrame,
                 k: int = 10) -> DataFrame:
    """The k products with most units sold (ties by product_id), with category and revenue.

    Lines are aggregated per product before the join, so a best seller's lines are
    combined map-side instead of being shipped to one task."""
    per_product = (distinct_lines(order_items).groupBy("product_id")
                   .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")))
    cats = categories.select("category_id", F.col("name").alias("category"))
    ranked = (per_product.join(products.select("product_id", "name", "category_id"), "product_id")
              .join(cats, "category_id"))
    return top_k(ranked, k, [F.col("units").desc(), F.col("product_id").asc()]).select(
        "rank", "product_id", "name", "category",
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"))


def category_sales(categories: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, units and revenue per category, keeping categories that sold nothing.

    Lines are first reduced per (product, order) and per product, then mapped to
    categories: distinct order counts need the order ids, so the pre-aggregation
    keeps (category, order) pairs and counts them in a second aggregate."""
    # Partitioned once on (product, order): the copy removal and the first aggregate
    # both run inside that partitioning (an item belongs to one product and order).
    lines = (order_items.select("item_id", "order_id", "product_id", "quantity", "subtotal")
             .repartition("product_id", "order_id")
             .dropDuplicates(["product_id", "order_id", "item_id"]))
    prod_cat = products.select("product_id", "category_id").where(F.col("category_id").isNotNull())
    by_cat_order = (lines.groupBy("product_id", "order_id")
                    .agg(F.sum("quantity").alias("q"), F.sum("subtotal").alias("s"))
                    .join(prod_cat, "product_id")
                    .groupBy("category_id", "order_id")
                    .agg(F.sum("q").alias("q"), F.sum("s").alias("s")))
    per_cat = by_cat_order.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("q").alias("units"), F.sum("s").alias("revenue"))
    return (categories.join(per_cat, "category_id", "left")
            .select("category_id", F.col("name").alias("category"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.col("units").cast("bigint").alias("units"),
                    F.col("revenue").cast("decimal(20,2)").alias("revenue")))


def recent_best_sellers(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame,
                        as_of: str = "2027-01-01 00:00:00", days: int = 30,
                        min_lines: int = 10) -> DataFrame:
    """Products on more than min_lines distinct lines of orders placed after as_of - days.

    The date filter is applied to orders before the join (pushed to the scan);
    lines are aggregated per product before meeting the product table."""
    cutoff = F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    recent = shop_orders.where(F.col("ordered_at") > cutoff).select("order_id")
    per_product = (distinct_lines(order_items.join(recent, "order_id", "left_semi"))
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("num_sales"),
                        F.sum("quantity").alias("total_units")))
    return (per_product.where(F.col("num_sales") > min_lines)
            .join(products.select("product_id", "name"), "product_id")
            .select("product_id", "name", F.col("num_sales").cast("bigint").alias("num_sales"),
                    F.col("total_units").cast("bigint").alias("total_units")))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given tables stacked with their names (one scan each)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bought_together(products: DataFrame, order_items: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that share most orders with it.

    Pairs are counted once, as (lower id, higher id), and partly summed before the shuffle."""
    baskets = order_items.join(products.select("product_id"), "product_id", "left_semi") \
        .select("order_id", "product_id").where("order_id IS NOT NULL").distinct()
    pairs = baskets.alias("x").join(baskets.alias("y"), F.expr("x.order_id = y.order_id AND x.product_id < y.product_id")) \
        .groupBy(F.col("x.product_id").alias("a"), F.col("y.product_id").alias("b")).agg(F.count("*").alias("shared_orders")).checkpoint()
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("partner_id"), "shared_orders") \
        .unionByName(pairs.select(F.col("b").alias("product_id"), F.col("a").alias("partner_id"), "shared_orders"))
    most = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "partner_id")
    names = products.select(F.col("product_id").alias("partner_id"), F.col("name").alias("partner_name"))
    return both.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k).join(names, "partner_id") \
        .select("product_id", "rank", "partner_id", "partner_name", "shared_orders")


def monthly_category_sales(categories: DataFrame, products: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units and revenue per category and month, months without sales included, with the running total, the
    change from the month before and the category's rank in the month."""
    dated = shop_orders.where("ordered_at IS NOT NULL").select("order_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
    known = products.join(F.broadcast(categories.select("category_id")), "category_id", "left_semi").select("product_id", "category_id")
    sold = distinct_lines(order_items).join(dated, "order_id") \
        .groupBy("product_id", "month").agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")) \
        .join(known, "product_id").groupBy("category_id", "month").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")).checkpoint()
    first, last = (sold.select(f("month")).scalar() for f in (F.min, F.max))
    grid = categories.select("category_id", F.col("name").alias("category"), F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    by_month = Window.partitionBy("category_id").orderBy("month")
    money = lambda c: c.cast("decimal(20,2)")
    return grid.join(sold, ["category_id", "month"], "left") \
        .withColumn("revenue", money(F.coalesce("revenue", F.lit(0)))) \
        .select("category_id", "category", "month", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "revenue",
                money(F.sum("revenue").over(by_month)).alias("running_revenue"),
                money(F.col("revenue") - F.lag("revenue").over(by_month)).alias("change"),
                F.rank().over(Window.partitionBy("month").orderBy(F.desc("revenue"))).alias("sales_rank"))
