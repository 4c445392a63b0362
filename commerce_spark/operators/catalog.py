"""Catalog documents meet the relational store: seeding, classification,
reconciliation, enriched order lines and receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.documents import json_type, typed
from ..functions.money import money_text
from .common import distinct_lines
from .documents import envelope, is_object, replace_fields, spec_summary_expr, with_variant

# Spec shape per category: (kind, name keywords) tried top to bottom on the
# lower-cased product name; an empty keyword list is the category's fallback.
KIND_RULES = {
    "Laptops": [("laptop", [])],
    "Monitors": [("monitor", [])],
    "Peripherals": [("mouse", ["mouse", "ratón"]), ("keyboard", ["teclado", "keyboard"]),
                    ("webcam", ["webcam"]), ("accessory", [])],
    "Storage": [("ssd", ["ssd"]), ("hdd", ["hdd"]), ("flash", [])],
    "Network": [("router", ["router", "access", "repetidor"]), ("switch", ["switch"]),
                ("cable", [])],
    "Audio": [("headphones", ["auricular", "headphone"]),
              ("speaker", ["bocina", "soundbar", "speaker"]), ("microphone", [])],
    "Printing": [("consumable", ["tóner", "toner", "cartucho"]), ("printer", [])],
    "Components": [("gpu", ["gpu"]), ("cpu", ["cpu"]), ("ram", ["ram"]), ("board", ["placa"]),
                   ("component", [])],
}


def kind_expr(category: Column, name: Column) -> Column:
    """Spec shape from the category and the first keyword found in the lower-cased name.

    The lower-cased name is bound once through a lambda, so the keyword tests do not
    recompute it."""
    return F.transform(F.array(F.lower(name)), lambda lname: _kind_rules(category, lname))[0]


def _kind_rules(category: Column, lname: Column) -> Column:
    out = F.lit("other")
    for cat, rules in reversed(list(KIND_RULES.items())):
        branch = None
        for kind, words in rules:
            if not words:
                fallback = F.lit(kind)
                continue
            cond = None
            for w in words:
                c = F.coalesce(lname.contains(w), F.lit(False))
                cond = c if cond is None else (cond | c)
            branch = (F.when(cond, kind) if branch is None else branch.when(cond, kind))
        branch = branch.otherwise(fallback) if branch is not None else fallback
        out = F.when(category == cat, branch).otherwise(out)
    return out


def _category_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select("category_id", F.col("name").alias("category"))
    return products.join(cats, "category_id", "left")


def classify_product_kind(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product's spec shape ('other' for a null or unknown category)."""
    p = _category_names(products, categories)
    return p.select("product_id", "category",
                    F.when(F.col("category").isNull(), F.lit("other"))
                    .otherwise(kind_expr(F.col("category"), F.col("name"))).alias("kind"))


def _typed_attribute_json(value: Column) -> Column:
    """JSON text of an attribute value: booleans, integers and decimal numbers keep
    their type; anything else becomes a JSON string."""
    as_string = F.to_json(F.array(value)).substr(F.lit(2), F.length(F.to_json(F.array(value))) - 2)
    # JSON allows neither leading zeros nor a point without digits on both sides.
    number = F.regexp_replace(value, r"^(-?)0+(?=[0-9])", "$1")
    number = F.regexp_replace(F.regexp_replace(number, r"^(-?)\.", "$10."), r"\.(?![0-9])", ".0")
    return (F.when(value.isin("true", "false"), value)
            .when(value.rlike(r"^-?[0-9]+$"), number)
            .when(value.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"), number)
            .otherwise(as_string))


def seed_catalog(products: DataFrame, categories: DataFrame,
                 product_attributes: DataFrame) -> DataFrame:
    """One catalog document per product, built from its row, category and attributes.

    Returns product_id, the envelope columns, spec_keys and ``doc`` (the JSON text).
    Attributes are grouped per product (a product has a bounded set of attribute
    names), so no group grows with the table."""
    p = _category_names(products, categories).withColumn(
        "category", F.coalesce("category", F.lit("Other")))
    specs = (product_attributes
             .groupBy("product_id")
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "attribute", F.parse_json(_typed_attribute_json(F.col("value")))))).alias("specs")))
    doc = p.join(specs, "product_id", "left")
    s = F.when(F.col("category") == "Other", F.create_map().cast("map<string,variant>")) \
        .otherwise(F.coalesce("specs", F.create_map().cast("map<string,variant>")))
    cores_type = F.schema_of_variant(F.element_at(s, F.lit("cores")))
    threads = F.create_map(F.lit("threads"), F.parse_json(
        (F.variant_get(F.element_at(s, F.lit("cores")), "$", "bigint") * 2).cast("string")))
    with_threads = F.when((F.col("category") == "Components") & F.coalesce(
        F.map_contains_key(s, "cores") & (cores_type == "BIGINT"), F.lit(False)),
        F.map_concat(F.map_filter(s, lambda k, _: k != "threads"), threads)).otherwise(s)
    doc = doc.withColumn("specs", with_threads)
    text = F.to_json(F.struct(
        F.col("product_id").alias("_id"), "name", "description", "price", "stock", "active",
        "category", "specs"))
    return doc.select("product_id", "name", "price", "stock", "active", "category",
                      F.array_sort(F.map_keys("specs")).alias("spec_keys"),
                      text.alias("doc"))


def catalog_reconcile(catalog_docs: DataFrame, products: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Documents per category against products per category, both sides kept."""
    prod = (_category_names(products, categories)
            .groupBy(F.coalesce("category", F.lit("Other")).alias("category"))
            .agg(F.count(F.lit(1)).alias("products")))
    d = envelope(with_variant(catalog_docs))
    docs = (d.groupBy(F.coalesce("category", F.lit("(missing)")).alias("category"))
            .agg(F.count(F.lit(1)).alias("documents")))
    return (prod.join(docs, "category", "full")
            .select("category", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))
            .withColumn("difference", F.col("documents") - F.col("products")))


def enrich_order_lines(order_items: DataFrame, catalog_docs: DataFrame) -> DataFrame:
    """Distinct order lines with catalog name, category and specs summary; a line
    without a document gets 'producto_id=<id>', '—' and null."""
    d = envelope(with_variant(catalog_docs)).select(
        "product_id", F.col("name").alias("doc_name"), F.col("category").alias("doc_category"),
        spec_summary_expr(F.col("specs_map"), F.col("category")).alias("doc_summary"),
        F.lit(True).alias("has_doc"))
    lines = distinct_lines(order_items).join(d, "product_id", "left")
    found = F.col("has_doc").isNotNull()
    return lines.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal",
        F.when(found, F.col("doc_name"))
        .otherwise(F.concat(F.lit("producto_id="), F.col("product_id").cast("string"))).alias("name"),
        F.when(found, F.col("doc_category")).otherwise(F.lit("—")).alias("category"),
        F.when(found, F.col("doc_summary")).alias("specs_summary"))


def order_receipts(receipt_orders: DataFrame, enriched_lines: DataFrame) -> DataFrame:
    """Receipts for the given orders: header, enriched lines in item order, total text.

    ``enriched_lines`` must already be restricted to the receipt orders (which hold a
    bounded number of lines each), so collecting them per order stays small."""
    line = F.struct("item_id", "name", "category", "specs_summary", "quantity", "unit_price",
                    "subtotal")
    lines = enriched_lines.groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    return (receipt_orders.join(lines, "order_id", "left")
            .select("order_id", "customer", "status", "order_date",
                    F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType))
                    .alias("lines"),
                    money_text(F.col("total")).alias("total_text")))


def sync_catalog(products: DataFrame, categories: DataFrame, product_attributes: DataFrame,
                 catalog_docs: DataFrame) -> DataFrame:
    """What brings each catalog document in line with the store: product_id, action ('inserted',
    'updated', 'deleted', 'unchanged'), changed_fields and the resulting ``doc`` (null if deleted).

    A missing field, JSON null and a stored null are the same; numbers compare by value."""
    store = seed_catalog(products.where("product_id IS NOT NULL").dropDuplicates(["product_id"]), categories, product_attributes) \
        .select("product_id", F.struct("name", "price", "stock", "active", "category").alias("stored"), F.col("doc").alias("new_doc"))
    docs = with_variant(catalog_docs.where("product_id IS NOT NULL").groupBy("product_id").agg(F.min("doc").alias("doc")))
    kinds = {"name": "string", "price": "number", "stock": "number", "active": "boolean", "category": "string"}
    types = {"string": "string", "number": "decimal(38,18)", "boolean": "boolean"}

    def differs(name: str, kind: str) -> Column:
        found = typed(F.col("v"), f"$.{name}", kind, types[kind])
        is_null = F.coalesce(json_type(F.col("v"), f"$.{name}"), F.lit("null")) == "null"
        stored = F.col(f"stored.{name}")
        return F.when(is_null, stored.isNotNull()).otherwise(~F.coalesce(found == stored, F.lit(False)))

    changed = F.filter(F.array(*[F.when(differs(name, kind), F.lit(name)) for name, kind in kinds.items()]),
                       lambda name: name.isNotNull())
    action = (F.when(F.col("stored").isNull(), "deleted").when(~is_object(F.col("v")), "inserted")
              .when(F.size("changed") > 0, "updated").otherwise("unchanged"))
    judged = docs.join(store, "product_id", "full").withColumn("changed", changed).withColumn("action", action)
    updated = replace_fields(F.col("doc"), F.col("changed"), {name: F.col(f"stored.{name}") for name in kinds})
    return judged.select(
        "product_id", "action",
        F.when(F.col("action") == "updated", F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        F.when(F.col("action") == "inserted", F.col("new_doc")).when(F.col("action") == "updated", updated)
        .when(F.col("action") == "unchanged", F.col("doc")).alias("doc"))
