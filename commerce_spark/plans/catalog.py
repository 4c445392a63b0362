"""Catalog jobs: documents, attribute tables and their joins back to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attributes as A
from ..operators import catalog as C
from ..operators import documents as D
from ..operators import orders as O
from ..operators import rules as RU
from ..sources.extracts import Extracts
from ..sources.store import TableStore


def parse_catalog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelope of every JSON-object document; the rest go to quarantine."""
    parsed, bad = D.parse_catalog_docs(Extracts(spark, data_dir).catalog_docs)
    TableStore(spark, data_dir).publish(bad, "catalog_quarantine")
    return parsed


def seed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog collection and publish it as JSON lines and as a table."""
    x = Extracts(spark, data_dir)
    docs = C.seed_catalog(x.products, x.categories, x.product_attributes)
    store = TableStore(spark, data_dir)
    written = store.publish(docs, "catalog")
    store.publish_text(written.select("doc"), "catalog_jsonl")
    return written.drop("doc")


def classify_product_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's spec shape from its category and the first keyword in its name."""
    x = Extracts(spark, data_dir)
    kinds = C.classify_product_kind(x.products, x.categories)
    return kinds.select("product_id", "category", "kind")


def catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents per category against store products per category, with the
    difference."""
    x = Extracts(spark, data_dir)
    return C.catalog_reconcile(x.catalog_docs, x.products, x.categories)


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order line with catalog name, category and spec summary (placeholders
    without a document)."""
    x = Extracts(spark, data_dir)
    return C.enrich_order_lines(x.order_items, x.catalog_docs)


def spec_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One short spec line per catalog document."""
    return D.spec_summary(Extracts(spark, data_dir).catalog_docs)


def order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of shipped/delivered orders with two to four lines: header, enriched lines,
    '$1,234.50' total."""
    x = Extracts(spark, data_dir)
    eligible = O.orders_by_item_count(x.shop_orders, x.customers, x.order_items, 2, 4)
    lines = C.enrich_order_lines(x.order_items.join(eligible.select("order_id"), "order_id",
                                                    "left_semi"), x.catalog_docs)
    return C.order_receipts(eligible, lines)


def sparse_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen catalog spec fields as typed columns (null when the JSON type differs)."""
    return D.sparse_spec_columns(Extracts(spark, data_dir).catalog_docs)


def catalog_to_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog specs as (product, attribute, text value) rows, values as written in the
    JSON."""
    return D.catalog_to_eav(Extracts(spark, data_dir).catalog_docs)


def merge_spec_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the attribute table merged with catalog spec values."""
    x = Extracts(spark, data_dir)
    merged = A.merge_spec_attributes(x.product_attributes, D.catalog_to_eav(x.catalog_docs),
                                      x.products)
    return TableStore(spark, data_dir).publish(merged, "product_attributes")


def eav_pivot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dearest components with at least 8 GB VRAM, from the attribute table."""
    x = Extracts(spark, data_dir)
    return A.eav_pivot_filter(x.products, x.product_attributes)


def spec_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cheapest products under 300 with RAM, pages per minute and colour printing
    beside them."""
    x = Extracts(spark, data_dir)
    return A.spec_table_join(x.products, x.product_attributes)


def doc_count_active_under(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of active catalog documents priced below 500, and of all documents."""
    return D.doc_count_active_under(Extracts(spark, data_dir).catalog_docs)


def doc_first_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample document (lowest product id) per catalog category."""
    return D.doc_first_per_category(Extracts(spark, data_dir).catalog_docs)


def doc_spec_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents whose specs.ram_gb is a JSON number of at least 16."""
    return D.doc_spec_filter(Extracts(spark, data_dir).catalog_docs)


def doc_array_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents whose specs.ports equals 'HDMI 2.1' or is an array holding it."""
    return D.doc_array_contains(Extracts(spark, data_dir).catalog_docs)


def doc_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean/min/max price of active catalog documents per category."""
    return D.doc_price_stats(Extracts(spark, data_dir).catalog_docs)


def doc_discounted_laptops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cheapest active laptops with a 10 % discounted price and their RAM."""
    return D.doc_discounted_laptops(Extracts(spark, data_dir).catalog_docs)


def doc_unwind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor documents per port value, unwinding the ports array."""
    return D.doc_unwind_counts(Extracts(spark, data_dir).catalog_docs)


def doc_categories_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog categories holding at least the mean number of documents per category."""
    return D.doc_categories_over(Extracts(spark, data_dir).catalog_docs)


def doc_add_backlit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole collection with keyboards flagged backlit; return the keyboards."""
    keyboards, collection = D.doc_add_backlit(Extracts(spark, data_dir).catalog_docs)
    TableStore(spark, data_dir).publish(collection, "catalog_docs")
    return keyboards


def spec_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents able to fill the laptop, monitor and mouse pages, and their total."""
    return D.spec_coverage(Extracts(spark, data_dir).catalog_docs)


def product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cheapest active laptops, monitors and mice with each page's spec fields."""
    return D.product_pages(Extracts(spark, data_dir).catalog_docs)


def sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing documents, update stale fields and delete documents of products that are
    gone; publish the whole collection; return what happened to each document."""
    x = Extracts(spark, data_dir)
    judged = C.sync_catalog(x.products, x.categories, x.product_attributes, x.catalog_docs).checkpoint()
    TableStore(spark, data_dir).publish(judged.where("action != 'deleted'").select("product_id", "doc"), "catalog_docs")
    return judged.drop("doc")


def spec_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specs on which the attribute table and the catalog documents disagree."""
    x = Extracts(spark, data_dir)
    return A.spec_differences(x.product_attributes, D.catalog_to_eav(x.catalog_docs))


def open_order_sheets(spark: SparkSession, data_dir: str, fields=("name", "category", "price", "specs.ram_gb")) -> DataFrame:
    """Chosen fields of the documents of all products on open orders."""
    x = Extracts(spark, data_dir)
    wanted = x.order_items.join(O.is_open(x.shop_orders).select("order_id"), "order_id", "left_semi")
    return D.doc_fields(D.doc_in(x.catalog_docs, wanted), list(fields))


def update_catalog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry accepted line additions and price changes of the request feed into the documents: the stock is
    lowered and the price set in place. Publishes the whole collection, always worked out from the delivered
    one, so a rerun applies nothing twice; returns the changed documents' stock and price."""
    x = Extracts(spark, data_dir)
    sold = RU.add_order_items(x.shop_orders, x.products, x.order_items, x.shop_requests)["lines"] \
        .groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    priced = RU.price_drop_guard(x.products, x.shop_requests)[0].where("accepted") \
        .groupBy("product_id").agg(F.max_by("price_after", "request_id").alias("new_price"))
    changes = sold.join(priced, "product_id", "full").select("product_id", F.coalesce("sold", F.lit(0)).cast("bigint").alias("units"), "new_price")
    docs, report = D.apply_sales_and_prices(x.catalog_docs, changes)
    TableStore(spark, data_dir).publish(docs, "sold_catalog_docs")
    return report
