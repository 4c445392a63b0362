"""Order and customer reports: spend, segments, summaries, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import dec, mean_half_up
from ..functions.text import lower
from .common import distinct_lines, lines_per_order, status_is, top_k


def _per_customer(shop_orders: DataFrame) -> DataFrame:
    return (shop_orders.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("total_spent"),
                 F.count("total").alias("_n_total"), F.max("ordered_at").alias("last_order")))


def customer_stats(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per customer: orders, spend, average ticket and last order; customers without
    orders keep a row with 0 orders and null spend."""
    agg = _per_customer(shop_orders)
    return (customers.join(agg, "customer_id", "left")
            .select("customer_id", "name", "email",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
                    mean_half_up(F.col("total_spent"), F.col("_n_total")).alias("avg_ticket"),
                    "last_order"))


def customer_spend_totals(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per customer: order count and total spend, both zero when there are none."""
    agg = shop_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total").alias("total_spend"))
    return (customers.select("customer_id").join(agg, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("total_spend", dec("0.00")).cast("decimal(20,2)")
                    .alias("total_spend")))


def customer_segments(customers: DataFrame, shop_orders: DataFrame, vip=1000,
                      regular=200) -> DataFrame:
    """VIP / Regular / New by total spend, both bounds inclusive."""
    totals = customer_spend_totals(customers, shop_orders)
    spend = F.col("total_spend")
    return (customers.select("customer_id", "name").join(totals, "customer_id")
            .select("customer_id", "name", "total_spend",
                    F.when(spend >= dec(vip), "VIP").when(spend >= dec(regular), "Regular")
                    .otherwise("New").alias("segment")))


def highest_average_ticket(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """The customer with the highest rounded average ticket; ties to the lowest id."""
    stats = customer_stats(customers, shop_orders).where(F.col("avg_ticket").isNotNull())
    return (stats.orderBy(F.col("avg_ticket").desc(), F.col("customer_id").asc()).limit(1)
            .select("customer_id", "name", "avg_ticket"))


def top_customers_by_orders(customers: DataFrame, shop_orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with most orders (ties by customer_id)."""
    counts = shop_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    known = counts.join(customers.select("customer_id", "name"), "customer_id")
    return top_k(known, k, [F.col("order_count").desc(), F.col("customer_id").asc()]).select(
        "rank", "customer_id", "name", "order_count")


def customers_without_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Customers named by no order (anti join)."""
    return (customers.join(shop_orders.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", "name", "email", "registered_at"))


def latest_order_per_customer(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each known customer's latest order (null dates last, ties to the highest id).

    A max over a struct is an ordinary aggregate with map-side partial results, so
    a customer with a huge share of the orders does not land in one task."""
    key = F.struct(F.col("ordered_at").isNotNull().alias("dated"), F.col("ordered_at"),
                   F.col("order_id"), F.col("total"), F.col("status"))
    best = shop_orders.groupBy("customer_id").agg(F.max(key).alias("o"))
    return (best.join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "o.order_id", "o.ordered_at", "o.total", "o.status"))


def recent_orders(shop_orders: DataFrame, as_of: str = "2027-01-01 00:00:00", days: int = 30,
                  k: int = 100) -> DataFrame:
    """The k newest orders after as_of - days (no upper bound), newest first."""
    cutoff = F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(days))
    cand = shop_orders.where(F.col("ordered_at") > cutoff)
    return top_k(cand, k, [F.col("ordered_at").desc(), F.col("order_id").desc()]).select(
        "rank", "order_id", "customer_id", "ordered_at", "total", "status")


def orders_with_customer(shop_orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k latest orders of known customers, with name and email."""
    joined = shop_orders.join(customers.select("customer_id", F.col("name").alias("customer"),
                                               "email"), "customer_id")
    return top_k(joined, k, [F.col("ordered_at").desc_nulls_last(),
                             F.col("order_id").desc()]).select(
        "rank", "order_id", "customer", "email", "ordered_at", "total", "status")


def order_summary(shop_orders: DataFrame, customers: DataFrame, order_items: DataFrame,
                  status: str | None = None) -> DataFrame:
    """Order headers of known customers with name, email and distinct line count."""
    orders = shop_orders if status is None else shop_orders.where(F.col("status") == status)
    counts = lines_per_order(order_items).select("order_id", "item_count")
    return (orders.join(customers.select("customer_id", F.col("name").alias("customer"), "email"),
                        "customer_id")
            .join(counts, "order_id", "left")
            .select("order_id", "customer", "email", "ordered_at", "total", "status",
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count")))


def order_summary_text(shop_orders: DataFrame, customers: DataFrame,
                       order_items: DataFrame) -> DataFrame:
    """One printable line per order of a known customer."""
    s = order_summary(shop_orders, customers, order_items)
    return s.select("order_id", F.concat(
        F.lit("Cliente: "), F.col("customer"), F.lit(" | Items: "),
        F.col("item_count").cast("string"), F.lit(" | Total: $"),
        F.col("total").cast("decimal(20,2)").cast("string")).alias("summary"))


def orders_by_item_count(shop_orders: DataFrame, customers: DataFrame, order_items: DataFrame,
                         lo: int = 2, hi: int = 4) -> DataFrame:
    """Shipped or delivered orders of known customers with lo..hi distinct lines."""
    counts = lines_per_order(order_items).select("order_id", "item_count")
    orders = shop_orders.where(status_is(F.col("status"), "shipped", "delivered"))
    joined = (orders.join(customers.select("customer_id", F.col("name").alias("customer")),
                          "customer_id")
              .join(counts, "order_id", "left")
              .withColumn("item_count", F.coalesce("item_count", F.lit(0)).cast("bigint")))
    return (joined.where(F.col("item_count").between(lo, hi))
            .select("order_id", "customer", "status", "total",
                    F.to_date("ordered_at").alias("order_date"), "item_count"))


def random_order_sample(eligible: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable uniform pick of n rows: order by a seeded hash of the key and take
    the first n. Every row has the same chance and the pick depends only on the seed
    and the key, not on partitioning."""
    return (eligible.withColumn("_h", F.xxhash64(F.lit(seed), F.col("order_id")))
            .orderBy("_h", "order_id").limit(n).drop("_h"))


def is_open(shop_orders: DataFrame) -> DataFrame:
    """Orders neither cancelled nor delivered; one without a status is not open."""
    return shop_orders.where(F.col("status").isNotNull() & ~F.col("status").isin("cancelled", "delivered"))


def open_orders(shop_orders: DataFrame, order_items: DataFrame,
                customer_id: int | None = None) -> DataFrame:
    """Orders not cancelled nor delivered (status not null), with distinct line counts."""
    orders = is_open(shop_orders)
    if customer_id is not None:
        orders = orders.where(F.col("customer_id") == customer_id)
    counts = lines_per_order(order_items).select("order_id", "item_count")
    return (orders.join(counts, "order_id", "left")
            .select("customer_id", "order_id", "ordered_at", "total", "status",
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count")))


def _product_lists(lines: DataFrame) -> DataFrame:
    """Per order, 'Name xQ' joined by ', ' in binary name order, ties by item_id."""
    entry = F.struct(F.col("product_name"), F.col("item_id"),
                     F.concat(F.col("product_name"), F.lit(" x"),
                              F.col("quantity").cast("string")).alias("text"))
    return (lines.groupBy("order_id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(entry)),
                                          lambda e: e["text"]), ", ").alias("products")))


def order_product_list(shop_orders: DataFrame, customers: DataFrame, order_items: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Per order with complete lines: one text of its products and quantities.

    Lines with a known product are listed per order first; the inner join with the
    order headers of known customers then drops lists of unknown orders, so orders
    and customers are read once."""
    lines = (distinct_lines(order_items)
             .join(products.select("product_id", F.col("name").alias("product_name")),
                   "product_id"))
    orders = shop_orders.join(customers.select("customer_id", F.col("name").alias("customer")),
                              "customer_id")
    return (orders.join(_product_lists(lines), "order_id")
            .select("order_id", "customer", "status", "total", "products"))


def customer_report(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                    products: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Every order of known customers with its product list (null when none)."""
    orders = shop_orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    if customer_id is not None:
        orders = orders.where(F.col("customer_id") == customer_id)
    lines = (distinct_lines(order_items)
             .join(products.select("product_id", F.col("name").alias("product_name")),
                   "product_id"))
    return (orders.join(_product_lists(lines), "order_id", "left")
            .select("customer_id", "order_id", "ordered_at", "status", "total", "products"))


def order_lines(order_items: DataFrame, shop_orders: DataFrame, customers: DataFrame,
                products: DataFrame) -> DataFrame:
    """Distinct lines whose order, customer and product all exist, with names."""
    orders = shop_orders.select("order_id", "customer_id").join(
        customers.select("customer_id", F.col("name").alias("customer")), "customer_id")
    return (distinct_lines(order_items)
            .join(orders, "order_id")
            .join(products.select("product_id", F.col("name").alias("product"), "category_id"),
                  "product_id")
            .select("item_id", "order_id", "customer", "product", "quantity", "unit_price",
                    "subtotal", "category_id"))


def order_lines_with_category(order_items: DataFrame, shop_orders: DataFrame,
                              customers: DataFrame, products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """order_lines restricted to products of a known category, with its name."""
    cats = categories.select("category_id", F.col("name").alias("category"))
    return (order_lines(order_items, shop_orders, customers, products)
            .join(cats, "category_id")
            .select("item_id", "order_id", "customer", "category", "product", "quantity",
                    "subtotal"))


def shipped_delivery_addresses(shop_orders: DataFrame, customers: DataFrame,
                               addresses: DataFrame) -> DataFrame:
    """Distinct (customer name, street, city) of shipped orders' delivery addresses."""
    shipped = shop_orders.where(F.col("status") == "shipped").select("customer_id", "address_id")
    return (shipped.join(customers.select("customer_id", F.col("name").alias("customer")),
                         "customer_id")
            .join(addresses.select("address_id", "street", "city"), "address_id")
            .select("customer", "street", "city").distinct()
            .withColumn("status", F.lit("shipped")))


def items_of_customers(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                       emails=("ventas@orvalle.example",)) -> DataFrame:
    """Distinct lines of the orders of customers with the given exact emails."""
    who = customers.where(F.col("email").isin(list(emails))).select("customer_id")
    orders = shop_orders.join(who, "customer_id", "left_semi").select("order_id")
    return (distinct_lines(order_items.join(orders, "order_id", "left_semi"))
            .select("item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal"))


def addresses_of_shipped_customers(addresses: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """All addresses of customers with at least one shipped order (semi join)."""
    shipped = shop_orders.where(F.col("status") == "shipped").select("customer_id").distinct()
    return (addresses.join(shipped, "customer_id", "left_semi")
            .select("address_id", "customer_id", "street", "city", "postal_code"))


def email_lookup(customers: DataFrame, email: str = "VENTAS@orvalle.example") -> DataFrame:
    """Customers whose lower-cased email equals the lower-cased parameter."""
    return (customers.where(lower(F.col("email")) == lower(F.lit(email)))
            .select("customer_id", "name", "email"))


def days_since_registration(customers: DataFrame, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Complete 24-hour periods from registered_at to as_of, truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", F.col("registered_at"),
                              F.to_timestamp_ntz(F.lit(as_of)))
    days = F.when(micros >= 0, F.floor(micros / F.lit(86_400_000_000))) \
        .otherwise(-F.floor(-micros / F.lit(86_400_000_000)))
    return customers.select("customer_id", days.cast("int").alias("days"))
