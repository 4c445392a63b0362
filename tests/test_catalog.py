"""Catalog jobs that join documents and the store, against plain Python."""

import json

import pandas as pd

from commerce_spark.operators import catalog as C
from commerce_spark.sources.extracts import Extracts

# Kind rules as stated for the catalog: (category, [(kind, keywords)]), first match wins.
RULES = [
    ("Laptops", [("laptop", [])]), ("Monitors", [("monitor", [])]),
    ("Peripherals", [("mouse", ["mouse", "ratón"]), ("keyboard", ["teclado", "keyboard"]),
                     ("webcam", ["webcam"]), ("accessory", [])]),
    ("Storage", [("ssd", ["ssd"]), ("hdd", ["hdd"]), ("flash", [])]),
    ("Network", [("router", ["router", "access", "repetidor"]), ("switch", ["switch"]), ("cable", [])]),
    ("Audio", [("headphones", ["auricular", "headphone"]),
               ("speaker", ["bocina", "soundbar", "speaker"]), ("microphone", [])]),
    ("Printing", [("consumable", ["tóner", "toner", "cartucho"]), ("printer", [])]),
    ("Components", [("gpu", ["gpu"]), ("cpu", ["cpu"]), ("ram", ["ram"]), ("board", ["placa"]),
                    ("component", [])]),
]


def _kind(category, name):
    for cat, rules in RULES:
        if category == cat:
            lname = (name or "").lower()
            for kind, words in rules:
                if not words or any(w in lname for w in words):
                    return kind
    return "other"


def _frames(d):
    return {n: pd.read_parquet(f"{d}/{n}.parquet")
            for n in ("products", "categories", "catalog_docs", "order_items")}


def test_kinds_and_reconcile(spark, odd_dir):
    f = _frames(odd_dir)
    x = Extracts(spark, odd_dir)
    names = dict(zip(f["categories"].category_id, f["categories"].name))
    exp = {}
    for pid, cid, name in zip(f["products"].product_id, f["products"].category_id, f["products"].name):
        cat = names.get(cid) if pd.notna(cid) else None
        exp[int(pid)] = (cat, _kind(cat, name) if cat else "other")
    got = {r.product_id: (r.category, r.kind)
           for r in C.classify_product_kind(x.products, x.categories).collect()}
    assert got == exp

    prod_counts = {}
    for cat, _ in exp.values():
        key = cat or "Other"
        prod_counts[key] = prod_counts.get(key, 0) + 1
    doc_counts = {}
    for text in f["catalog_docs"].doc:
        try:
            doc = json.loads(text)
        except ValueError:
            doc = None
        cat = doc.get("category") if isinstance(doc, dict) else None
        key = cat if isinstance(cat, str) else "(missing)"
        doc_counts[key] = doc_counts.get(key, 0) + 1
    got = {r.category: (r.products, r.documents, r.difference)
           for r in C.catalog_reconcile(x.catalog_docs, x.products, x.categories).collect()}
    keys = set(prod_counts) | set(doc_counts)
    assert got == {k: (prod_counts.get(k, 0), doc_counts.get(k, 0),
                       doc_counts.get(k, 0) - prod_counts.get(k, 0)) for k in keys}


def test_enriched_lines_placeholders(spark, odd_dir):
    f = _frames(odd_dir)
    x = Extracts(spark, odd_dir)
    docs = {}
    for pid, text in zip(f["catalog_docs"].product_id, f["catalog_docs"].doc):
        try:
            docs[int(pid)] = json.loads(text)
        except ValueError:
            docs[int(pid)] = None
    got = {r.item_id: (r.name, r.category) for r in C.enrich_order_lines(x.order_items, x.catalog_docs).collect()}
    lines = f["order_items"].drop_duplicates("item_id")
    assert len(got) == len(lines)
    for item, pid in zip(lines.item_id, lines.product_id):
        if int(pid) not in docs:
            assert got[int(item)] == (f"producto_id={int(pid)}", "—")
        else:
            doc = docs[int(pid)] if isinstance(docs[int(pid)], dict) else {}
            name = doc.get("name") if isinstance(doc.get("name"), str) else None
            cat = doc.get("category") if isinstance(doc.get("category"), str) else None
            assert got[int(item)] == (name, cat)


def test_seeded_documents(spark, small_dir):
    x = Extracts(spark, small_dir)
    seeded = C.seed_catalog(x.products, x.categories, x.product_attributes)
    rows = {r.product_id: r for r in seeded.collect()}
    attrs = pd.read_parquet(f"{small_dir}/product_attributes.parquet")
    by_product = attrs.groupby("product_id")
    for pid, r in rows.items():
        doc = json.loads(r.doc)
        assert doc["_id"] == pid
        if r.category == "Other":
            assert doc["specs"] == {} and r.spec_keys == []
            continue
        expected = {}
        if pid in by_product.groups:
            for a, v in zip(by_product.get_group(pid).attribute, by_product.get_group(pid).value):
                expected[a] = v
        if r.category == "Components" and isinstance(doc["specs"].get("cores"), int):
            assert doc["specs"]["threads"] == 2 * doc["specs"]["cores"]
            expected["threads"] = None
        assert r.spec_keys == sorted(expected)
        for a, v in expected.items():
            if a == "threads" and v is None:
                continue
            s = doc["specs"][a]
            if v in ("true", "false"):
                assert s is (v == "true")
            elif v.lstrip("-").isdigit():
                assert s == int(v)
            else:
                assert isinstance(s, (str, int, float))


def test_attribute_numbers_become_valid_json(spark):
    import json

    from pyspark.sql import functions as F

    from commerce_spark.operators.catalog import _typed_attribute_json
    values = {"007": 7, "-00": 0, ".5": 0.5, "5.": 5.0, "-.5e2": -50.0, "12": 12, "16GB": "16GB", "true": True, "0.10": 0.1}
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", _typed_attribute_json(F.col("v")).alias("j")).collect()
    assert {r.v: json.loads(r.j) for r in got} == values
