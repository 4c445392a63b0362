"""Reporting and listing jobs over the store's extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import orders as O
from ..operators import products as P
from ..operators import requests as R
from ..operators import sales as S
from ..sources.extracts import Extracts
from ..sources.store import TableStore

EXTRACT_NAMES = ["categories", "customers", "addresses", "products", "shop_orders",
                 "order_items", "reviews", "shop_requests", "product_attributes",
                 "catalog_docs", "flat_products", "wide_orders"]


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced between 100 and 500 inclusive."""
    return P.price_range(Extracts(spark, data_dir).products)


def category_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of category 1 with stock above zero."""
    return P.category_in_stock(Extracts(spark, data_dir).products)


def sellable_under(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active in-stock products priced below 200."""
    return P.sellable_under(Extracts(spark, data_dir).products)


def above_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced strictly above the exact mean price of all products."""
    return P.above_average_price(Extracts(spark, data_dir).products)


def cheapest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 cheapest active products, ranked (ties by product id)."""
    return P.cheapest_products(Extracts(spark, data_dir).products)


def discounted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products with their price after a 15 % discount, rounded exactly."""
    return P.discounted_prices(Extracts(spark, data_dir).products)


def active_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean price (2 decimals, half away from zero) of active products."""
    return P.active_price_summary(Extracts(spark, data_dir).products)


def what_if_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-product price statistics before and after a 0.01 repricing that is never
    saved."""
    return P.what_if_reprice(Extracts(spark, data_dir).products)


def available_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active in-stock products of a known category, with the category name."""
    x = Extracts(spark, data_dir)
    return P.available_products(x.products, x.categories)


def sold_out_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with zero stock, with category name and price."""
    x = Extracts(spark, data_dir)
    return P.sold_out_products(x.products, x.categories)


def never_sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that appear on no order line."""
    x = Extracts(spark, data_dir)
    return P.never_sold_products(x.products, x.order_items)


def category_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category with products: count, whether any and whether all known stocks are
    zero."""
    x = Extracts(spark, data_dir)
    return P.category_stockouts(x.categories, x.products)


def filtered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four benchmark counts: 'laptop' text matches, price band 100-500, recent wide
    orders, category 1 in stock."""
    x = Extracts(spark, data_dir)
    return P.filtered_counts(x.products, x.wide_orders)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order count, total spend, average ticket and last order date."""
    x = Extracts(spark, data_dir)
    return O.customer_stats(x.customers, x.shop_orders)


def customer_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order count and total spend, zero when there are none."""
    x = Extracts(spark, data_dir)
    return O.customer_spend_totals(x.customers, x.shop_orders)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer labelled VIP (spend >= 1000), Regular (>= 200) or New."""
    x = Extracts(spark, data_dir)
    return O.customer_segments(x.customers, x.shop_orders)


def highest_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer with the largest rounded average order total."""
    x = Extracts(spark, data_dir)
    return O.highest_average_ticket(x.customers, x.shop_orders)


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten known customers with the most orders."""
    x = Extracts(spark, data_dir)
    return O.top_customers_by_orders(x.customers, x.shop_orders)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers named by no order."""
    x = Extracts(spark, data_dir)
    return O.customers_without_orders(x.customers, x.shop_orders)


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known customer's most recent order."""
    x = Extracts(spark, data_dir)
    return O.latest_order_per_customer(x.customers, x.shop_orders)


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest orders of the 30 days before 2027-01-01, newest first."""
    return O.recent_orders(Extracts(spark, data_dir).shop_orders)


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest orders of known customers, with name and email."""
    x = Extracts(spark, data_dir)
    return O.orders_with_customer(x.shop_orders, x.customers)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers of known customers with name, email and distinct line count."""
    x = Extracts(spark, data_dir)
    return O.order_summary(x.shop_orders, x.customers, x.order_items)


def order_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable 'Cliente: ... | Items: ... | Total: $...' line per order."""
    x = Extracts(spark, data_dir)
    return O.order_summary_text(x.shop_orders, x.customers, x.order_items)


def orders_by_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped or delivered orders of known customers with two to four distinct lines."""
    x = Extracts(spark, data_dir)
    return O.orders_by_item_count(x.shop_orders, x.customers, x.order_items)


def random_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable uniform pick of five receipt-eligible orders (seed 42)."""
    return O.random_order_sample(orders_by_item_count(spark, data_dir))


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders neither cancelled nor delivered, with their distinct line counts."""
    x = Extracts(spark, data_dir)
    return O.open_orders(x.shop_orders, x.order_items)


def order_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with complete lines: 'Name xQ, ...' in product-name order."""
    x = Extracts(spark, data_dir)
    return O.order_product_list(x.shop_orders, x.customers, x.order_items, x.products)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of known customers with date, status, total and its product list."""
    x = Extracts(spark, data_dir)
    return O.customer_report(x.customers, x.shop_orders, x.order_items, x.products)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines whose order, customer and product all exist, with names."""
    x = Extracts(spark, data_dir)
    return O.order_lines(x.order_items, x.shop_orders, x.customers, x.products).drop("category_id")


def order_lines_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of products in a known category, with the category name."""
    x = Extracts(spark, data_dir)
    return O.order_lines_with_category(x.order_items, x.shop_orders, x.customers, x.products,
                                       x.categories)


def shipped_delivery_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer names and delivery addresses of shipped orders."""
    x = Extracts(spark, data_dir)
    return O.shipped_delivery_addresses(x.shop_orders, x.customers, x.addresses)


def items_of_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct order lines of the customer with email ventas@orvalle.example."""
    x = Extracts(spark, data_dir)
    return O.items_of_customers(x.customers, x.shop_orders, x.order_items)


def addresses_of_shipped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All addresses of customers with at least one shipped order."""
    x = Extracts(spark, data_dir)
    return O.addresses_of_shipped_customers(x.addresses, x.shop_orders)


def email_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose email matches 'VENTAS@orvalle.example' regardless of case."""
    return O.email_lookup(Extracts(spark, data_dir).customers)


def days_since_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each customer's registration to 2027-01-01."""
    return O.days_since_registration(Extracts(spark, data_dir).customers)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with most units sold, with category and revenue."""
    x = Extracts(spark, data_dir)
    return S.top_products(x.order_items, x.products, x.categories)


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, units and revenue per category; categories without sales keep a
    row."""
    x = Extracts(spark, data_dir)
    return S.category_sales(x.categories, x.products, x.order_items)


def recent_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold on more than 10 distinct lines of orders in the 30 days before
    2027-01-01."""
    x = Extracts(spark, data_dir)
    return S.recent_best_sellers(x.order_items, x.shop_orders, x.products)


def refresh_best_sellers(spark: SparkSession, data_dir: str,
                         as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Recompute the recent best sellers and publish them as a new version of the
    ``best_sellers`` table; readers keep seeing the previous version until the new
    one has committed."""
    from pyspark.sql import functions as F
    x = Extracts(spark, data_dir)
    fresh = (S.recent_best_sellers(x.order_items, x.shop_orders, x.products, as_of=as_of)
             .withColumn("refreshed_as_of", F.to_timestamp_ntz(F.lit(as_of))))
    return TableStore(spark, data_dir).publish(fresh, "best_sellers")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every extract."""
    x = Extracts(spark, data_dir)
    return S.table_row_counts({n: x.table(n) for n in EXTRACT_NAMES})


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each line-addition request's quantity is covered by the stored stock."""
    x = Extracts(spark, data_dir)
    return R.stock_availability(x.shop_requests, x.products)


def validate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-addition requests for known products asking more than the stored stock."""
    x = Extracts(spark, data_dir)
    return R.validate_stock(x.shop_requests, x.products)


def decrement_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock after subtracting all valid line-addition quantities, flagging products driven
    below zero."""
    x = Extracts(spark, data_dir)
    return R.decrement_stock(x.shop_requests, x.products)


def protect_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status requests judged alone against the stored status: leaving 'cancelled' is
    refused."""
    x = Extracts(spark, data_dir)
    return R.protect_cancelled(x.shop_orders, x.shop_requests)


def deactivate_sold_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products table with sold-out products marked inactive."""
    updated = P.deactivate_sold_out(Extracts(spark, data_dir).products)
    TableStore(spark, data_dir).publish(updated.drop("changed"), "products")
    return updated.select("product_id", "stock", "active", "changed")


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of accepted reviews and their mean rating for every product."""
    x = Extracts(spark, data_dir)
    return P.product_ratings(x.products, x.reviews, x.customers)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that most often share an order with each product."""
    x = Extracts(spark, data_dir)
    return S.bought_together(x.products, x.order_items)


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each category by month, with running total, change and rank."""
    x = Extracts(spark, data_dir)
    return S.monthly_category_sales(x.categories, x.products, x.shop_orders, x.order_items)
