"""Queries over the semi-structured product catalog (one JSON document per product).

Documents stay semi-structured: each is parsed once into a Variant for type-aware
reads, and the raw text is kept for values rendered as written. Nested fields are
read by path, so documents of any shape flow through the same plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.documents import (as_written, elements_as_written, is_number, json_type, mark_numbers, spec_map,
                                   typed, unmark_numbers)
from .common import top_k


def with_variant(catalog_docs: DataFrame) -> DataFrame:
    """Add ``v``, the parsed document (null when the text is not valid JSON)."""
    return catalog_docs.withColumn("v", F.try_parse_json("doc"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def envelope(docs: DataFrame) -> DataFrame:
    """Typed top-level fields of parsed documents; other JSON types give null."""
    v = F.col("v")
    return docs.select(
        "product_id", "doc", "v",
        typed(v, "$.name", "string", "string").alias("name"),
        typed(v, "$.description", "string", "string").alias("description"),
        typed(v, "$.category", "string", "string").alias("category"),
        typed(v, "$.price", "number", "decimal(10,2)").alias("price"),
        typed(v, "$.price", "number", "double").alias("price_num"),
        typed(v, "$.stock", "integer", "int").alias("stock"),
        typed(v, "$.active", "boolean", "boolean").alias("active"),
        spec_map(F.col("doc")).alias("specs_map"))


def parse_catalog_docs(catalog_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed envelope columns plus the state and sorted keys of ``specs``.

    Returns (parsed, quarantine): documents that are not a JSON object go to the
    quarantine with their text."""
    docs = with_variant(catalog_docs)
    good = docs.where(is_object(F.col("v")))
    bad = docs.where(~is_object(F.col("v"))).select("product_id", "doc")
    specs = F.col("specs_map")
    kind = F.col("specs_kind")
    state = (F.when(kind.isNull(), "missing").when(kind == "null", "null")
             .when((kind == "object") & (F.size(specs) > 0), "object")
             .when(kind == "object", "empty").otherwise("other"))
    keys = F.when(state == "object", F.array_sort(F.map_keys(specs))) \
        .otherwise(F.array().cast("array<string>"))
    parsed = envelope(good).withColumn("specs_kind", json_type(F.col("v"), "$.specs")).select(
        "product_id", "name", "description", "price", "stock", "active", "category",
        state.alias("specs_state"), keys.alias("spec_keys"))
    return parsed, bad


def _render(value: Column) -> Column:
    """A field value as written, or 'None' when missing or JSON null."""
    return F.coalesce(value, F.lit("None"))


def spec_summary_expr(specs_map: Column, category: Column) -> Column:
    """One short specs line, templated for laptops, monitors, GPUs and storage.

    ``specs_map`` is the specs object as a map of values as written. It is bound once
    through a one-element array, so that no template field works it out again."""
    return F.transform(F.array(specs_map), lambda specs: _summary(specs, category))[0]


def _summary(specs: Column, category: Column) -> Column:
    def f(name: str) -> Column:
        return _render(F.try_element_at(specs, F.lit(name)))

    first3 = F.slice(F.array_sort(F.map_entries(specs)), 1, 3)
    generic = F.array_join(F.transform(first3, lambda e: F.concat(
        e["key"], F.lit(": "), _render(e["value"]))), ", ")
    return (F.when(category == "Laptops",
                   F.concat(f("ram_gb"), F.lit("GB RAM · "), f("cpu"), F.lit(" · "),
                            f("screen_inch"), F.lit('"')))
            .when(category == "Monitors",
                  F.concat(f("resolution"), F.lit(" · "), f("panel_type"), F.lit(" · "),
                           f("refresh_hz"), F.lit("Hz")))
            .when((category == "Components")
                  & F.coalesce(F.map_contains_key(specs, "vram_gb"), F.lit(False)),
                  F.concat(f("vram_gb"), F.lit("GB VRAM · "), f("tdp_watts"), F.lit("W · "),
                           f("connector")))
            .when(category == "Storage",
                  F.concat(f("capacity_gb"), F.lit("GB "), f("tipo"), F.lit(" · "),
                           f("interface")))
            .when(F.size(specs) > 0, generic))


def spec_summary(catalog_docs: DataFrame) -> DataFrame:
    docs = envelope(with_variant(catalog_docs))
    return docs.select("product_id",
                       spec_summary_expr(F.col("specs_map"), F.col("category")).alias("summary"))


def sparse_spec_columns(catalog_docs: DataFrame) -> DataFrame:
    """Chosen spec fields as typed columns; a value of another JSON type is null."""
    v = F.col("v")
    return with_variant(catalog_docs).select(
        "product_id",
        typed(v, "$.specs.ram_gb", "integer", "int").alias("ram_gb"),
        typed(v, "$.specs.cpu", "string", "string").alias("cpu"),
        typed(v, "$.specs.storage_gb", "integer", "int").alias("storage_gb"),
        typed(v, "$.specs.resolution", "string", "string").alias("resolution"),
        typed(v, "$.specs.panel_type", "string", "string").alias("panel_type"),
        typed(v, "$.specs.dpi", "integer", "int").alias("dpi"),
        typed(v, "$.specs.wireless", "boolean", "boolean").alias("wireless"))


def catalog_to_eav(catalog_docs: DataFrame) -> DataFrame:
    """One (product, attribute, text value) row per non-null specs field."""
    return (catalog_docs.select("product_id", F.explode(spec_map(F.col("doc"))).alias(
        "attribute", "value"))
            .where(F.col("value").isNotNull()))


def doc_count_active_under(catalog_docs: DataFrame, max_price=500) -> DataFrame:
    """Documents with active JSON true and a JSON number price below max_price."""
    d = envelope(with_variant(catalog_docs))
    return d.agg(
        F.count_if((F.col("active") == F.lit(True)) & (F.col("price_num") < F.lit(float(max_price))))
        .alias("documents"),
        F.count(F.lit(1)).alias("all_documents"))


def doc_first_per_category(catalog_docs: DataFrame) -> DataFrame:
    """Per category string: the document with the lowest product_id, with its name."""
    d = envelope(with_variant(catalog_docs)).where(F.col("category").isNotNull())
    return (d.groupBy("category")
            .agg(F.min(F.struct("product_id", "name")).alias("m"))
            .select("category", "m.product_id", "m.name"))


def doc_spec_filter(catalog_docs: DataFrame, path: str = "specs.ram_gb",
                    min_value=16) -> DataFrame:
    """Documents whose field at path is a JSON number >= min_value, in any category."""
    d = envelope(with_variant(catalog_docs))
    p = f"$.{path}"
    value = F.when(is_number(json_type(F.col("v"), p)), F.try_variant_get("v", p, "double"))
    return (d.select("product_id", "name", "category", value.alias("value"))
            .where(F.col("value") >= F.lit(float(min_value))))


def doc_array_contains(catalog_docs: DataFrame, path: str = "specs.ports",
                       value: str = "HDMI 2.1") -> DataFrame:
    """Documents whose field equals the string value or is an array holding it."""
    d = envelope(with_variant(catalog_docs))
    p = f"$.{path}"
    kind = json_type(F.col("v"), p)
    elems = F.try_variant_get("v", p, "array<variant>")
    in_array = F.exists(elems, lambda e: F.coalesce(
        (F.schema_of_variant(e) == "STRING") & (F.variant_get(e, "$", "string") == value),
        F.lit(False)))
    scalar = (kind == "string") & (F.try_variant_get("v", p, "string") == value)
    match = F.when(kind == "array", in_array).otherwise(F.coalesce(scalar, F.lit(False)))
    return d.where(match).select("product_id", "name", "category")


def doc_price_stats(catalog_docs: DataFrame) -> DataFrame:
    """Per category of active documents: count and mean/min/max JSON number price."""
    d = envelope(with_variant(catalog_docs)).where(F.col("active") == F.lit(True))
    return (d.groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_products"),
                 F.bround(F.avg("price_num"), 2).alias("avg_price"),
                 F.bround(F.min("price_num"), 2).alias("min_price"),
                 F.bround(F.max("price_num"), 2).alias("max_price")))


def doc_discounted_laptops(catalog_docs: DataFrame, factor: float = 0.9, k: int = 3) -> DataFrame:
    """The k cheapest active laptops with a discounted price (ties to even) and RAM."""
    d = (envelope(with_variant(catalog_docs))
         .where((F.col("category") == "Laptops") & (F.col("active") == F.lit(True))
                & F.col("price_num").isNotNull()))
    ranked = top_k(d, k, [F.col("price_num").asc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "name", F.col("price_num").alias("price"),
                         F.bround(F.col("price_num") * F.lit(factor), 2).alias("discounted"),
                         as_written(F.col("doc"), "$.specs.ram_gb").alias("ram_gb"))


def doc_unwind_counts(catalog_docs: DataFrame) -> DataFrame:
    """Monitors per port value: array elements count per occurrence, a scalar once."""
    d = envelope(with_variant(catalog_docs)).where(F.col("category") == "Monitors")
    kind = json_type(F.col("v"), "$.specs.ports")
    ports = F.col("doc"), "$.specs.ports"
    values = (F.when(kind == "array", elements_as_written(*ports))
              .when(kind.isNotNull() & (kind != "null"), F.array(as_written(*ports))))
    return (d.select(F.explode(values).alias("port"))
            .groupBy("port").agg(F.count(F.lit(1)).alias("monitors")))


def doc_categories_over(catalog_docs: DataFrame, min_count: float | None = None) -> DataFrame:
    """Categories with at least min_count documents (default: the mean per category)."""
    counts = (catalog_docs.select(as_written(F.col("doc"), "$.category").alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("total")))
    if min_count is not None:
        return counts.where(F.col("total") >= F.lit(min_count))
    overall = counts.select(F.struct(F.sum("total").alias("all"),
                                     F.count(F.lit(1)).alias("groups"))).scalar()
    return (counts.where(F.col("total") * overall["groups"] >= overall["all"])
            .select("category", "total"))


def is_keyboard(v: Column) -> Column:
    return ((typed(v, "$.category", "string", "string") == "Peripherals")
            & json_type(v, "$.specs.switch_type").isNotNull())


def doc_add_backlit(catalog_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set specs.backlit = true on every keyboard document.

    Returns (keyboards, collection): the keyboard rows and the whole updated
    collection with every other document's text unchanged."""
    d = with_variant(catalog_docs)
    kb = F.coalesce(is_keyboard(F.col("v")), F.lit(False))
    collection = doc_update_many(catalog_docs, is_keyboard(F.col("v")),
                                 specs={"backlit": F.lit(True)})
    keyboards = (envelope(d).where(kb)
                 .select("product_id", "name",
                         as_written(F.col("doc"), "$.specs.switch_type").alias("switch_type"),
                         F.lit(True).alias("backlit")))
    return keyboards, collection


def spec_coverage(catalog_docs: DataFrame) -> DataFrame:
    """Documents able to fill the laptop, monitor and mouse pages, and their total."""
    d = envelope(with_variant(catalog_docs))
    has_dpi = json_type(F.col("v"), "$.specs.dpi").isNotNull()
    c = d.agg(F.count_if(F.col("category") == "Laptops").alias("laptops"),
              F.count_if(F.col("category") == "Monitors").alias("monitors"),
              F.count_if((F.col("category") == "Peripherals") & has_dpi).alias("mice"))
    return c.select(F.explode(F.array(
        *[F.struct(F.lit(n).alias("label"), F.col(n).alias("documents"))
          for n in ("laptops", "monitors", "mice")],
        F.struct(F.lit("total").alias("label"),
                 (F.col("laptops") + F.col("monitors") + F.col("mice")).alias("documents")),
    )).alias("r")).select("r.label", F.col("r.documents").cast("bigint").alias("documents"))


# Product pages: which documents feed each page and which spec fields it shows.
PRODUCT_PAGES = {
    "laptop": ("Laptops", None, ["ram_gb", "cpu", "screen_inch"]),
    "monitor": ("Monitors", None, ["resolution", "panel_type", "refresh_hz"]),
    "mouse": ("Peripherals", "dpi", ["dpi", "wireless"]),
}


def product_pages(catalog_docs: DataFrame, k: int = 5) -> DataFrame:
    """Per page, the k cheapest active documents with the page's fields as written."""
    d = envelope(with_variant(catalog_docs)).where(
        (F.col("active") == F.lit(True)) & F.col("price_num").isNotNull())
    specs = F.col("specs_map")
    pages = []
    for page, (category, needs, fields) in PRODUCT_PAGES.items():
        cand = d.where(F.col("category") == category)
        if needs:
            cand = cand.where(json_type(F.col("v"), f"$.specs.{needs}").isNotNull())
        field_map = F.map_filter(specs, lambda key, _: key.isin(fields))
        ranked = top_k(cand.withColumn("fields", field_map), k,
                       [F.col("price_num").asc(), F.col("product_id").asc()])
        pages.append(ranked.select(F.lit(page).alias("page"), "rank", "product_id", "name",
                                   F.col("price_num").alias("price"),
                                   F.coalesce("fields", F.create_map().cast("map<string,string>"))
                                   .alias("fields")))
    out = pages[0]
    for p in pages[1:]:
        out = out.unionByName(p)
    return out


# Generic collection operations ---------------------------------------------------------
def doc_find(docs: DataFrame, predicate: Column | None = None, fields: list[str] | None = None,
             sort: list[Column] | None = None, k: int | None = None) -> DataFrame:
    """Documents matching a predicate over envelope columns (``name``, ``price_num``,
    ``category``, ``active``, ``v`` ...), projected, sorted and limited. With ``k`` the
    sort must end with a unique key."""
    d = envelope(with_variant(docs))
    if predicate is not None:
        d = d.where(F.coalesce(predicate, F.lit(False)))
    if sort:
        d = d.orderBy(*sort)
    if k is not None:
        d = d.limit(k)
    return d.select(*(fields or ["product_id", "doc"]))


def doc_find_one(docs: DataFrame, predicate: Column | None = None,
                 per: str | None = None) -> DataFrame:
    """One matching document (the lowest product_id), or one per value of ``per``."""
    d = envelope(with_variant(docs))
    if predicate is not None:
        d = d.where(F.coalesce(predicate, F.lit(False)))
    if per is None:
        return d.orderBy("product_id").limit(1).select("product_id", "doc")
    return (d.where(F.col(per).isNotNull()).groupBy(per)
            .agg(F.min(F.struct("product_id", "doc")).alias("m"))
            .select(per, "m.product_id", "m.doc"))


def doc_exists(v: Column, path: str) -> Column:
    """True when the field exists, also when it holds JSON null."""
    return F.variant_get(v, path, "variant").isNotNull()


def doc_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose product_id is in ``ids`` (a semi join, for id sets of any size)."""
    return docs.join(ids.select("product_id"), "product_id", "left_semi")


def doc_project(docs: DataFrame, paths: list[str], keep_id: bool = True) -> DataFrame:
    """Chosen top-level or nested fields as written; absent fields stay absent (null)."""
    cols = [as_written(F.col("doc"), f"$.{p}").alias(p.replace(".", "_")) for p in paths]
    return docs.select(*(["product_id"] if keep_id else []), *cols)


def doc_fields(docs: DataFrame, fields: list[str]) -> DataFrame:
    """Per JSON object, a map of the chosen fields that it has to their values as written (JSON null: null).
    ``specs.x`` is the field x inside specs."""
    d = with_variant(docs).where(is_object(F.col("v"))).select(
        "product_id", F.from_json(mark_numbers(F.col("doc")), "map<string,string>").alias("top"), spec_map(F.col("doc")).alias("specs"))

    def entry(field: str) -> Column:
        source, name = ("specs", field[6:]) if field.startswith("specs.") else ("top", field)
        return F.when(F.map_contains_key(source, name), F.struct(F.lit(field), unmark_numbers(F.element_at(source, name))))

    return d.select("product_id", F.map_from_entries(F.filter(F.array(*map(entry, fields)), F.isnotnull)).alias("fields"))


def apply_sales_and_prices(docs: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with the stock lowered by ``units`` and the price set to ``new_price`` where ``changes``
    (product_id, units, new_price) has them; all other fields stay as written.

    Returns the whole collection and a report of the changed documents. A missing stock counts as 0; one
    that is no number stays as it is and is reported as refused. What is no JSON object is left alone."""
    kind = json_type(F.col("v"), "$.stock")
    d = with_variant(docs).join(changes, "product_id", "left") \
        .withColumn("concerned", is_object(F.col("v")) & F.col("units").isNotNull()) \
        .withColumn("sold", F.col("concerned") & (F.col("units") > 0)) \
        .withColumn("countable", kind.isNull() | is_number(kind)) \
        .withColumn("old_stock", F.when(is_number(kind), F.try_variant_get("v", "$.stock", "bigint"))) \
        .withColumn("stock", F.when(F.col("sold") & F.col("countable"), F.coalesce("old_stock", F.lit(0)) - F.col("units")).otherwise(F.col("old_stock"))) \
        .withColumn("price", F.coalesce("new_price", typed(F.col("v"), "$.price", "number", "decimal(10,2)"))).checkpoint()
    names = F.filter(F.array(F.when(F.col("sold") & F.col("countable"), "stock"), F.when(F.col("new_price").isNotNull(), "price")), F.isnotnull)
    after = F.when(F.col("concerned"), replace_fields(F.col("doc"), names, {"stock": F.col("stock"), "price": F.col("price")})).otherwise(F.col("doc"))
    report = d.where("concerned").select("product_id", "units", "stock", "price", (F.col("sold") & ~F.col("countable")).alias("stock_refused"))
    return d.select("product_id", after.alias("doc")), report


def doc_count(docs: DataFrame, predicate: Column | None = None) -> DataFrame:
    d = envelope(with_variant(docs))
    cond = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    return d.agg(F.count_if(cond).alias("documents"))


def doc_insert(docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """The collection with new documents appended; ids must stay unique, so the job
    fails when a new document reuses an existing or repeated id."""
    clash = (new_docs.select("product_id").unionAll(docs.select("product_id"))
             .groupBy("product_id").count().where(F.col("count") > 1))
    if not clash.isEmpty():
        raise ValueError("duplicate document ids: " +
                         ", ".join(str(r.product_id) for r in clash.limit(5).collect()))
    return docs.unionByName(new_docs.select("product_id", "doc"))


def _json_value(value: Column) -> Column:
    """A column value as a Variant holding the same JSON value (text stays text)."""
    wrapped = F.to_json(F.array(value))
    return F.parse_json(wrapped.substr(F.lit(2), F.length(wrapped) - 2))


def set_fields(doc: Column, top: Mapping[str, Column] | None = None,
               specs: Mapping[str, Column] | None = None,
               inc: Mapping[str, Column] | None = None) -> Column:
    """A document's JSON text with top-level fields set, ``specs`` fields set and
    numeric top-level fields incremented; everything else is kept as written."""
    marked = mark_numbers(doc)
    fields = F.from_json(marked, "map<string,variant>")
    changes = {name: _json_value(value) for name, value in (top or {}).items()}
    for name, step in (inc or {}).items():
        current = F.coalesce(F.try_variant_get(F.parse_json(doc), f"$.{name}", "double"),
                             F.lit(0.0))
        changes[name] = F.parse_json((current + step).cast("string"))
    if specs:
        spec_map_v = F.coalesce(F.from_json(F.get_json_object(marked, "$.specs"), "map<string,variant>"),
                                F.create_map().cast("map<string,variant>"))
        spec_changes = F.create_map(*[x for name, value in specs.items()
                                      for x in (F.lit(name), _json_value(value))])
        merged = F.map_concat(F.map_filter(spec_map_v, lambda k, _: ~k.isin(list(specs))),
                              spec_changes)
        changes["specs"] = F.parse_json(F.to_json(merged))
    names = list(changes)
    kept = F.map_filter(fields, lambda k, _: ~k.isin(names))
    added = F.create_map(*[x for name in names for x in (F.lit(name), changes[name])])
    return unmark_numbers(F.to_json(F.map_concat(kept, added)))


def replace_fields(doc: Column, names: Column, values: Mapping[str, Column]) -> Column:
    """A document's JSON text with those top-level fields set that the array ``names`` lists."""
    fields = F.from_json(mark_numbers(doc), "map<string,variant>")
    new = F.create_map(*[x for name, value in values.items() for x in (F.lit(name), _json_value(value))])
    kept = F.map_filter(fields, lambda name, _: ~F.array_contains(names, name))
    return unmark_numbers(F.to_json(F.map_concat(kept, F.map_filter(new, lambda name, _: F.array_contains(names, name)))))


def doc_update_many(docs: DataFrame, predicate: Column, **changes) -> DataFrame:
    """The collection with ``set_fields`` applied to every matching document (the
    predicate may use the envelope columns)."""
    d = envelope(with_variant(docs))
    hit = F.coalesce(predicate, F.lit(False))
    return d.select("product_id", F.when(hit, set_fields(F.col("doc"), **changes))
                    .otherwise(F.col("doc")).alias("doc"))


def doc_update_one(docs: DataFrame, predicate: Column, **changes) -> DataFrame:
    """``set_fields`` on the first matching document (lowest product_id) only."""
    d = envelope(with_variant(docs))
    first = (d.where(F.coalesce(predicate, F.lit(False))).select(F.min("product_id").alias("_id")))
    return (d.join(F.broadcast(first), F.col("product_id") == F.col("_id"), "left")
            .select("product_id", F.when(F.col("_id").isNotNull(), set_fields(F.col("doc"), **changes))
                    .otherwise(F.col("doc")).alias("doc")))


def doc_delete_one(docs: DataFrame, predicate: Column) -> DataFrame:
    """The collection without its first matching document (lowest product_id)."""
    d = envelope(with_variant(docs))
    first = d.where(F.coalesce(predicate, F.lit(False))).select(F.min("product_id").alias("product_id"))
    return docs.join(first.where(F.col("product_id").isNotNull()), "product_id", "left_anti")
