"""Catalog document queries against a brute-force reading of the same JSON with
Python's json module."""

import json
from decimal import Decimal

import pandas as pd
import pytest

from commerce_spark.operators import documents as D
from commerce_spark.sources.extracts import Extracts


def _docs(data_dir):
    raw = pd.read_parquet(f"{data_dir}/catalog_docs.parquet")
    out = {}
    for pid, text in zip(raw.product_id, raw.doc):
        try:
            out[int(pid)] = json.loads(text, parse_float=Decimal)
        except ValueError:
            out[int(pid)] = None
    return out


def _render(v):
    """Compact JSON text of a parsed value, numbers as written."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, (int, Decimal)):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_render(e) for e in v) + "]"
    return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_render(e)}" for k, e in v.items()) + "}"


def _is_num(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_typed_reads(spark, request, which):
    d = request.getfixturevalue(which)
    docs = _docs(d)
    x = Extracts(spark, d)
    sparse = {r.product_id: r for r in D.sparse_spec_columns(x.catalog_docs).collect()}
    for pid, doc in docs.items():
        specs = doc.get("specs") if isinstance(doc, dict) else None
        specs = specs if isinstance(specs, dict) else {}
        ram = specs.get("ram_gb")
        assert sparse[pid].ram_gb == (ram if _is_int(ram) else None)
        cpu = specs.get("cpu")
        assert sparse[pid].cpu == (cpu if isinstance(cpu, str) else None)
        wl = specs.get("wireless")
        assert sparse[pid].wireless == (wl if isinstance(wl, bool) else None)

    got = {r.product_id: r.value for r in D.doc_spec_filter(x.catalog_docs).collect()}
    exp = {}
    for pid, doc in docs.items():
        specs = doc.get("specs") if isinstance(doc, dict) else None
        v = specs.get("ram_gb") if isinstance(specs, dict) else None
        if _is_num(v) and v >= 16:
            exp[pid] = float(v)
    assert got == exp

    got = {r.product_id for r in D.doc_array_contains(x.catalog_docs).collect()}
    exp = set()
    for pid, doc in docs.items():
        specs = doc.get("specs") if isinstance(doc, dict) else None
        v = specs.get("ports") if isinstance(specs, dict) else None
        if v == "HDMI 2.1" or (isinstance(v, list) and "HDMI 2.1" in v):
            exp.add(pid)
    assert got == exp

    parsed, _ = D.parse_catalog_docs(x.catalog_docs)
    rows = {r.product_id: r for r in parsed.collect()}
    assert set(rows) == {p for p, doc in docs.items() if isinstance(doc, dict)}
    for pid, r in rows.items():
        doc = docs[pid]
        specs = doc.get("specs", "<missing>")
        state = ("missing" if specs == "<missing>" else "null" if specs is None else
                 "empty" if specs == {} else "object" if isinstance(specs, dict) else "other")
        assert r.specs_state == state
        assert r.spec_keys == (sorted(specs) if state == "object" else [])
        assert r.name == (doc.get("name") if isinstance(doc.get("name"), str) else None)
        act = doc.get("active")
        assert r.active == (act if isinstance(act, bool) else None)
        price = doc.get("price")
        assert r.price == (price if _is_num(price) else None)


def test_unwind_and_eav(spark, small_dir):
    docs = _docs(small_dir)
    x = Extracts(spark, small_dir)
    counts = {}
    for doc in docs.values():
        if not isinstance(doc, dict) or doc.get("category") != "Monitors":
            continue
        specs = doc.get("specs")
        if not isinstance(specs, dict) or specs.get("ports") is None:
            continue
        ports = specs["ports"]
        for p in (ports if isinstance(ports, list) else [ports]):
            key = p if isinstance(p, str) else json.dumps(p)
            counts[key] = counts.get(key, 0) + 1
    got = {r.port: r.monitors for r in D.doc_unwind_counts(x.catalog_docs).collect()}
    assert got == counts

    eav = {(r.product_id, r.attribute): r.value for r in D.catalog_to_eav(x.catalog_docs).collect()}
    exp = {}
    for pid, doc in docs.items():
        specs = doc.get("specs") if isinstance(doc, dict) else None
        if isinstance(specs, dict):
            for k, v in specs.items():
                if v is not None:
                    exp[(pid, k)] = v if isinstance(v, str) else _render(v)
    assert set(eav) == set(exp)
    same = sum(eav[k] == exp[k] for k in exp)
    assert same == len(exp), [(k, eav[k], exp[k]) for k in exp if eav[k] != exp[k]][:5]


def _summary(doc):
    if not isinstance(doc, dict):
        return None
    specs = doc.get("specs")
    specs_d = specs if isinstance(specs, dict) else {}
    cat = doc.get("category") if isinstance(doc.get("category"), str) else None

    def f(k):
        v = specs_d.get(k)
        return "None" if v is None else (v if isinstance(v, str) else _render(v))
    if cat == "Laptops":
        return f'{f("ram_gb")}GB RAM · {f("cpu")} · {f("screen_inch")}"'
    if cat == "Monitors":
        return f'{f("resolution")} · {f("panel_type")} · {f("refresh_hz")}Hz'
    if cat == "Components" and "vram_gb" in specs_d:
        return f'{f("vram_gb")}GB VRAM · {f("tdp_watts")}W · {f("connector")}'
    if cat == "Storage":
        return f'{f("capacity_gb")}GB {f("tipo")} · {f("interface")}'
    if specs_d:
        keys = sorted(specs_d, key=lambda k: k.encode("utf-8"))[:3]
        return ", ".join(f"{k}: {f(k)}" for k in keys)
    return None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_spec_summary(spark, request, which):
    d = request.getfixturevalue(which)
    docs = _docs(d)
    got = {r.product_id: r.summary for r in D.spec_summary(Extracts(spark, d).catalog_docs).collect()}
    exp = {pid: _summary(doc) for pid, doc in docs.items()}
    bad = [(k, got.get(k), exp[k]) for k in exp if got.get(k) != exp[k]]
    assert not bad, bad[:5]


def _str(doc, key):
    v = doc.get(key) if isinstance(doc, dict) else None
    return v if isinstance(v, str) else None


def _half_even(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding="ROUND_HALF_EVEN"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_document_aggregates(spark, request, which):
    d = request.getfixturevalue(which)
    docs = _docs(d)
    x = Extracts(spark, d)
    objs = {p: doc for p, doc in docs.items() if isinstance(doc, dict)}

    row = D.doc_count_active_under(x.catalog_docs).first()
    exp = sum(1 for doc in objs.values() if doc.get("active") is True and _is_num(doc.get("price"))
              and doc["price"] < 500)
    assert (row.documents, row.all_documents) == (exp, len(docs))

    firsts = {}
    for pid in sorted(objs):
        cat = _str(objs[pid], "category")
        if cat is not None and cat not in firsts:
            firsts[cat] = (pid, _str(objs[pid], "name"))
    got = {r.category: (r.product_id, r.name) for r in D.doc_first_per_category(x.catalog_docs).collect()}
    assert got == firsts

    groups = {}
    for doc in objs.values():
        if doc.get("active") is True:
            groups.setdefault(_str(doc, "category"), []).append(doc.get("price"))
    exp = {}
    for cat, prices in groups.items():
        nums = [float(p) for p in prices if _is_num(p)]
        exp[cat] = (len(prices), _half_even(sum(nums) / len(nums)) if nums else None,
                    _half_even(min(nums)) if nums else None, _half_even(max(nums)) if nums else None)
    got = {r.category: (r.total_products, r.avg_price, r.min_price, r.max_price)
           for r in D.doc_price_stats(x.catalog_docs).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0]
        for a, b in zip(got[k][1:], exp[k][1:]):
            assert (a is None and b is None) or abs(a - b) < 0.011

    laptops = sorted((float(doc["price"]), pid) for pid, doc in objs.items()
                     if doc.get("category") == "Laptops" and doc.get("active") is True
                     and _is_num(doc.get("price")))[:3]
    got = [(r.rank, r.product_id, r.price) for r in
           D.doc_discounted_laptops(x.catalog_docs).orderBy("rank").collect()]
    assert got == [(i + 1, pid, price) for i, (price, pid) in enumerate(laptops)]

    coverage = {r.label: r.documents for r in D.spec_coverage(x.catalog_docs).collect()}
    lap = sum(1 for doc in objs.values() if doc.get("category") == "Laptops")
    mon = sum(1 for doc in objs.values() if doc.get("category") == "Monitors")
    mice = sum(1 for doc in objs.values() if doc.get("category") == "Peripherals"
               and isinstance(doc.get("specs"), dict) and "dpi" in doc["specs"])
    assert coverage == {"laptops": lap, "monitors": mon, "mice": mice, "total": lap + mon + mice}


def test_product_pages(spark, small_dir):
    docs = {p: doc for p, doc in _docs(small_dir).items() if isinstance(doc, dict)}
    pages = {"laptop": ("Laptops", None, ["ram_gb", "cpu", "screen_inch"]),
             "monitor": ("Monitors", None, ["resolution", "panel_type", "refresh_hz"]),
             "mouse": ("Peripherals", "dpi", ["dpi", "wireless"])}
    exp = {}
    for page, (cat, needs, fields) in pages.items():
        cand = []
        for pid, doc in docs.items():
            specs = doc.get("specs") if isinstance(doc.get("specs"), dict) else {}
            if doc.get("category") != cat or doc.get("active") is not True or not _is_num(doc.get("price")):
                continue
            if needs and needs not in specs:
                continue
            shown = {f: (None if specs[f] is None else specs[f] if isinstance(specs[f], str)
                         else _render(specs[f])) for f in fields if f in specs}
            cand.append((float(doc["price"]), pid, shown))
        for i, (price, pid, shown) in enumerate(sorted(cand, key=lambda c: (c[0], c[1]))[:5]):
            exp[(page, i + 1)] = (pid, price, shown)
    got = {(r.page, r.rank): (r.product_id, r.price, dict(r.fields))
           for r in D.product_pages(Extracts(spark, small_dir).catalog_docs).collect()}
    assert got == exp


def test_numbers_come_out_as_written(spark):
    doc = ('{"category":"Monitors","specs":{"a":1.50,"b":1e2,"c":12345678901234567890.123,"d":"x 1.50 \\" 7",'
           '"e":[1.0,2.50,"z3"],"o":{"k":-0.10,"t":"5"},"ports":[1.50,"HDMI 2.1"],"n":null}}')
    docs = spark.createDataFrame([(1, doc), (2, None), (3, '{"specs":{}}')], "product_id long, doc string")
    assert {r.attribute: r.value for r in D.catalog_to_eav(docs).collect()} == {
        "a": "1.50", "b": "1e2", "c": "12345678901234567890.123", "d": 'x 1.50 " 7', "e": '[1.0,2.50,"z3"]',
        "o": '{"k":-0.10,"t":"5"}', "ports": '[1.50,"HDMI 2.1"]'}
    assert {r.port for r in D.doc_unwind_counts(docs).collect()} == {"1.50", "HDMI 2.1"}
