"""Plain sequential replays of the request rules, one request at a time, used as
brute-force oracles for the parallel Spark versions."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

STATUSES = {"pending", "processing", "shipped", "delivered", "cancelled"}


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA or v is pd.NaT else v


def rows(df: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


def distinct_kind(requests: pd.DataFrame, kind: str) -> list[dict]:
    r = requests[requests["kind"] == kind].drop_duplicates("request_id").sort_values("request_id")
    return rows(r)


def status_changes(orders: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    status = {o["order_id"]: o["status"] for o in rows(orders)}
    out = {}
    for r in distinct_kind(requests, "status"):
        oid = r["order_id"]
        if oid not in status:
            out[r["request_id"]] = (False, "unknown_order", None)
            continue
        if status[oid] == "cancelled":
            out[r["request_id"]] = (False, "already_cancelled", status[oid])
        elif r["new_status"] not in STATUSES:
            out[r["request_id"]] = (False, "invalid_status", status[oid])
        else:
            status[oid] = r["new_status"]
            out[r["request_id"]] = (True, None, status[oid])
    return out


def add_items(orders: pd.DataFrame, products: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    ostatus = {o["order_id"]: o["status"] for o in rows(orders)}
    prods = {p["product_id"]: p for p in rows(products)}
    stock = {pid: p["stock"] for pid, p in prods.items()}
    out = {}
    for r in distinct_kind(requests, "add_item"):
        q, pid = r["quantity"], r["product_id"]
        if r["order_id"] not in ostatus:
            reason = "unknown_order"
        elif ostatus[r["order_id"]] not in ("pending", "processing"):
            reason = "order_not_open"
        elif pid not in prods or prods[pid]["active"] is not True:
            reason = "unknown_or_inactive_product"
        elif stock[pid] is not None and q is not None and stock[pid] < q:
            reason = "short_stock"
        elif q is None or q < 1:
            reason = "bad_quantity"
        else:
            reason = None
            if stock[pid] is not None:
                stock[pid] -= q
        out[r["request_id"]] = (reason is None, reason,
                                stock.get(pid) if pid in prods else None)
    return out


def transfers(products: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    stock = {p["product_id"]: p["stock"] for p in rows(products)}
    available = dict(stock)
    out = {}
    for r in distinct_kind(requests, "transfer"):
        s, t, q = r["product_id"], r["to_product_id"], r["quantity"]
        if s not in stock:
            reason = "unknown_source"
        elif t not in stock:
            reason = "unknown_target"
        elif q is None or q < 1:
            reason = "bad_quantity"
        elif available[s] is not None and available[s] < q:
            reason = "insufficient_stock"
        else:
            reason = None
            if available[s] is not None:
                available[s] -= q
        out[r["request_id"]] = (reason is None, reason)
    return out


def prices(products: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    price = {p["product_id"]: Decimal(str(p["price"])) for p in rows(products)}
    out = {}
    for r in distinct_kind(requests, "price"):
        pid, new = r["product_id"], r["new_price"]
        if pid not in price:
            out[r["request_id"]] = (False, "unknown_product", None)
            continue
        new = None if new is None else Decimal(str(new))
        if new is None or new <= 0:
            reason = "bad_price"
        elif new < price[pid] / 2:
            reason = "price_drop_too_large"
        else:
            reason = None
            price[pid] = new
        out[r["request_id"]] = (reason is None, reason, price[pid])
    return out


def audit(orders: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    state = {o["order_id"]: [o["status"], o["total"]] for o in rows(orders)}
    out = {}
    for r in distinct_kind(requests, "order_update"):
        oid = r["order_id"]
        if oid not in state:
            continue
        if r["new_status"] is not None and r["new_status"] not in STATUSES:
            continue
        old_s, old_t = state[oid]
        new_s = r["new_status"] if r["new_status"] is not None else old_s
        new_t = r["new_total"] if r["new_total"] is not None else old_t
        state[oid] = [new_s, new_t]
        s_diff = old_s is not None and new_s is not None and old_s != new_s
        t_diff = old_t is not None and new_t is not None and Decimal(str(old_t)) != Decimal(str(new_t))
        if s_diff or t_diff:
            out[r["request_id"]] = (old_s, new_s, old_t, new_t)
    return out


def cancels(orders: pd.DataFrame, items: pd.DataFrame, products: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    status = {o["order_id"]: o["status"] for o in rows(orders)}
    lines = items.drop_duplicates("item_id")
    lines = lines[lines["product_id"].isin(products["product_id"])]
    units = lines.groupby("order_id")["quantity"].sum().to_dict()
    out = {}
    for r in distinct_kind(requests, "cancel"):
        oid = r["order_id"]
        if oid not in status:
            out[r["request_id"]] = (False, "unknown_order", None)
        elif status[oid] == "delivered":
            out[r["request_id"]] = (False, "delivered", None)
        elif status[oid] == "cancelled":
            out[r["request_id"]] = (False, "already_cancelled", None)
        else:
            status[oid] = "cancelled"
            out[r["request_id"]] = (True, None, int(units.get(oid, 0)))
    return out


def removals(orders: pd.DataFrame, items: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    known_orders = set(orders["order_id"])
    lines = {r["item_id"]: r for r in rows(items.drop_duplicates("item_id"))}
    remaining = dict(lines)
    out = {}
    for r in distinct_kind(requests, "remove_item"):
        item = r["item_id"]
        if item not in remaining:
            out[r["request_id"]] = (False, "unknown_item", None, None)
            continue
        line = remaining.pop(item)
        oid = line["order_id"]
        total = None
        if oid in known_orders:
            total = sum((Decimal(str(x["subtotal"])) for x in remaining.values() if x["order_id"] == oid),
                        Decimal("0.00"))
        out[r["request_id"]] = (True, None, oid, total)
    return out


def order_changes(orders: pd.DataFrame, requests: pd.DataFrame) -> tuple[dict, dict]:
    """Status, order_update and cancel requests together: reason and the values before and after
    each request, and the final (status, total) of every order."""
    state = {o["order_id"]: (o["status"], o["total"]) for o in rows(orders)}
    out = {}
    kinds = requests[requests["kind"].isin(["status", "order_update", "cancel"])]
    for r in rows(kinds.drop_duplicates("request_id").sort_values("request_id")):
        oid, kind, new = r["order_id"], r["kind"], r["new_status"]
        if oid not in state:
            out[r["request_id"]] = ("unknown_order", None, None, None, None)
            continue
        status, total = state[oid]
        reason = None
        if kind == "cancel":
            reason = {"delivered": "delivered", "cancelled": "already_cancelled"}.get(status)
            new = "cancelled"
        elif kind == "status" and status == "cancelled":
            reason = "already_cancelled"
        elif new not in STATUSES and not (kind == "order_update" and new is None):
            reason = "invalid_status"
        if reason is None:
            new_total = r["new_total"] if kind == "order_update" and r["new_total"] is not None else total
            state[oid] = (status if new is None else new, new_total)
        out[r["request_id"]] = (reason, status, state[oid][0], total, state[oid][1])
    return out, state


def stock_movements(products: pd.DataFrame, orders: pd.DataFrame, items: pd.DataFrame, requests: pd.DataFrame) -> dict[tuple, tuple]:
    """All kinds of request one after another: (change, balance) by (request_id, product_id)."""
    changes, _ = order_changes(orders, requests)
    status = {o["order_id"]: o["status"] for o in rows(orders)}
    prods = {p["product_id"]: p for p in rows(products)}
    stock = {i: p["stock"] for i, p in prods.items()}
    lines = {r["item_id"]: r for r in rows(items.drop_duplicates("item_id"))}
    on_order: dict = {}
    for r in lines.values():
        on_order.setdefault(r["order_id"], {})[r["item_id"]] = (r["product_id"], r["quantity"])
    out: dict = {}
    for r in rows(requests.drop_duplicates("request_id").sort_values("request_id")):
        number, kind, q, product, moves = r["request_id"], r["kind"], r["quantity"], r["product_id"], []
        if number in changes:
            reason, _, after, _, _ = changes[number]
            if r["order_id"] in status:
                status[r["order_id"]] = after
            if kind == "cancel" and reason is None:
                moves = list(on_order.get(r["order_id"], {}).values())
        elif kind == "remove_item" and r["item_id"] in lines:
            line = lines.pop(r["item_id"])
            del on_order[line["order_id"]][r["item_id"]]
            moves = [(line["product_id"], line["quantity"])]
        elif q is not None and q >= 1 and product in stock and (stock[product] is None or stock[product] >= q):
            if kind == "add_item" and status.get(r["order_id"]) in ("pending", "processing") and prods[product]["active"] is True:
                on_order.setdefault(r["order_id"], {})["added", number] = (product, q)
                moves = [(product, -q)]
            elif kind == "transfer" and r["to_product_id"] in stock:
                moves = [(product, -q), (r["to_product_id"], q)]
        total: dict = {}
        for product, change in moves:
            if product in stock:
                total[product] = total.get(product, 0) + change
        for product, change in total.items():
            if stock[product] is not None:
                stock[product] += change
            if change:
                out[number, product] = (change, stock[product])
    return out
