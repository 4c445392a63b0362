"""Product listings: filters, price statistics, stock views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import dec, mean_half_up
from .common import top_k
from .tables import update_where


def price_range(products: DataFrame, lo=100, hi=500) -> DataFrame:
    """Products with lo <= price <= hi, active or not."""
    return (products.where(F.col("price").between(dec(lo), dec(hi)))
            .select("product_id", "name", "price"))


def category_in_stock(products: DataFrame, category_id: int = 1) -> DataFrame:
    """Products of one category with stock > 0 (null stock excluded)."""
    return (products.where((F.col("category_id") == category_id) & (F.col("stock") > 0))
            .select("product_id", "name", "price", "stock"))


def sellable_under(products: DataFrame, price=200) -> DataFrame:
    """Active, in-stock products strictly below a price."""
    return (products.where((F.col("active") == F.lit(True)) & (F.col("stock") > 0)
                           & (F.col("price") < dec(price)))
            .select("product_id", "name", "price"))


def above_average_price(products: DataFrame) -> DataFrame:
    """Products priced strictly above the exact mean price of all products.

    ``price > sum/count`` is compared as ``price * count > sum`` so the mean is
    never rounded; sum and count come from one scalar subquery evaluated once."""
    stats = products.select(F.struct(F.sum("price").alias("s"), F.count("price").alias("n"))).scalar()
    return (products.where(F.col("price") * stats["n"] > stats["s"])
            .select("product_id", "name", "price"))


def cheapest_products(products: DataFrame, k: int = 20, category_id: int | None = None) -> DataFrame:
    """The k cheapest active products (ties by product_id), optionally in one category."""
    cand = products.where(F.col("active") == F.lit(True))
    if category_id is not None:
        cand = cand.where(F.col("category_id") == category_id)
    return top_k(cand, k, [F.col("price").asc(), F.col("product_id").asc()]).select(
        "rank", "product_id", "name", "price", "category_id")


def discounted_prices(products: DataFrame, pct=15) -> DataFrame:
    """Active products with price x (1 - pct/100), rounded half away from zero, exactly."""
    from decimal import Decimal
    p = Decimal(str(pct))
    if p < 0 or p > 100:
        raise ValueError(f"discount percentage must lie in [0, 100], got {pct}")
    factor = Decimal(1) - p / Decimal(100)
    return (products.where(F.col("active") == F.lit(True))
            .select("product_id", "name", "price",
                    F.round(F.col("price") * dec(factor), 2).cast("decimal(12,2)")
                    .alias("discounted_price")))


def active_price_summary(products: DataFrame) -> DataFrame:
    """Count and mean price (2 decimals, half away from zero) of active products."""
    active = products.where(F.col("active") == F.lit(True))
    agg = active.agg(F.count(F.lit(1)).alias("products"), F.sum("price").alias("_sum"),
                     F.count("price").alias("_n"))
    return agg.select("products", mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_price"))


def what_if_reprice(products: DataFrame, factor="0.01") -> DataFrame:
    """Active-product price statistics before and after a repricing that is never saved."""
    active = products.where(F.col("active") == F.lit(True)).select("price")
    after = F.round(F.col("price") * dec(factor), 2)
    agg = active.agg(
        F.count(F.lit(1)).alias("n"), F.count("price").alias("n_price"),
        F.sum("price").alias("s_before"), F.sum(after).alias("s_after"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("before").alias("phase"), F.col("n").alias("products"),
                 mean_half_up(F.col("s_before"), F.col("n_price"), 4, 14).alias("avg_price")),
        F.struct(F.lit("after").alias("phase"), F.col("n").alias("products"),
                 mean_half_up(F.col("s_after"), F.col("n_price"), 4, 14).alias("avg_price")),
    )).alias("r")).select("r.*")


def available_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active, in-stock products with a known category, with its name."""
    cats = categories.select("category_id", F.col("name").alias("category"))
    return (products.where((F.col("active") == F.lit(True)) & (F.col("stock") > 0))
            .join(cats, "category_id")
            .select("product_id", "name", "category", "price", "stock", "description"))


def sold_out_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with stock exactly 0, with their category name (null if unknown)."""
    cats = categories.select("category_id", F.col("name").alias("category"))
    return (products.where(F.col("stock") == 0)
            .join(cats, "category_id", "left")
            .select("product_id", "name", "category", "price"))


def never_sold_products(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Products that appear on no order line (an anti join, not left join + IS NULL)."""
    sold = order_items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (products.join(sold, "product_id", "left_anti")
            .select("product_id", "name", "stock", "active"))


def category_stockouts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Per category with products: count, whether any and whether all known stocks are 0."""
    per_cat = (products.where(F.col("category_id").isNotNull())
               .groupBy("category_id")
               .agg(F.count(F.lit(1)).alias("products"),
                    F.bool_or(F.col("stock") == 0).alias("any_out"),
                    F.bool_and(F.col("stock") == 0).alias("all_out")))
    return (categories.join(per_cat, "category_id")
            .select("category_id", "name", "products", "any_out", "all_out"))


def deactivate_sold_out(products: DataFrame) -> DataFrame:
    """All products, with active false where stock is 0, and whether that changed it."""
    out = F.col("stock") == 0
    changed = F.coalesce(out & F.coalesce(F.col("active"), F.lit(True)), F.lit(False))
    return update_where(products.withColumn("changed", changed), out, {"active": F.lit(False)})


def filtered_counts(products: DataFrame, wide_orders: DataFrame, term: str = "laptop",
                    lo=100, hi=500, as_of: str = "2027-01-01 00:00:00", days: int = 30,
                    category_id: int = 1) -> DataFrame:
    """The four benchmark counts in one scan per table."""
    text = F.coalesce(F.col("name").contains(term), F.lit(False)) | \
        F.coalesce(F.col("description").contains(term), F.lit(False))
    prod = products.agg(
        F.count_if(text).alias("text_matches"),
        F.count_if(F.col("price").between(dec(lo), dec(hi))).alias("price_band"),
        F.count_if((F.col("category_id") == category_id) & (F.col("stock") > 0))
        .alias("category_in_stock"))
    cutoff = F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    recent = wide_orders.select(F.count_if(F.col("ordered_at") > cutoff)).scalar()
    return prod.select("text_matches", "price_band", recent.alias("recent_orders"),
                       "category_in_stock")


def product_ratings(products: DataFrame, reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews and mean rating per product. Ratings from 1 to 5 by known customers count, of each
    customer only the earliest for a product."""
    first = F.min_by("rating", F.struct(F.col("reviewed_at").isNull(), "reviewed_at", "review_id"))
    rated = (reviews.where(F.col("rating").between(1, 5)).join(customers.select("customer_id"), "customer_id", "left_semi")
             .groupBy("product_id", "customer_id").agg(first.alias("rating"))
             .groupBy("product_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total")))
    return products.join(rated, "product_id", "left").select(
        "product_id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("reviews"),
        mean_half_up(F.col("total"), F.col("n"), precision=3).alias("mean_rating"))
