"""Plain-Python replays of the change rules, one event at a time.

They read the same Parquet files with pyarrow and apply the log in ``seq``
order exactly as the rules are stated, as an independent model of the Spark
jobs.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq

ORDER_STATUSES = {"Pending Approval", "In Transit", "Arrived", "Completed", "Rejected"}


def rows(location: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()


def log(location: str, target: str | None = None) -> list[dict]:
    seen, out = set(), []
    for r in sorted(rows(location, "change_events"), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if target is None or r["target"] == target:
            out.append(r)
    return out


def user_employee(location: str) -> dict[int, str]:
    link: dict[int, str] = {}
    for e in rows(location, "employees"):
        if e["user_id"] is not None:
            cur = link.get(e["user_id"])
            if cur is None or e["employee_id"] < cur:
                link[e["user_id"]] = e["employee_id"]
    return link


def sale_events(location: str) -> dict[int, tuple]:
    sales = {s["sale_id"]: dict(s) for s in rows(location, "sale_headers")}
    acc: dict[int, int] = {}
    rej: dict[int, int] = {}
    for e in log(location, "sale"):
        s = sales.get(e["sale_id"])
        if s is None:
            continue
        sid = e["sale_id"]
        ok = False
        if e["action"] == "validate" and s["status"] == "Draft":
            s.update(status="Validated", validated_at=e["ts"], validated_by=e["actor_id"])
            ok = True
        elif e["action"] == "complete" and s["status"] == "Validated":
            s.update(status="Completed", completed_at=e["ts"])
            ok = True
        if ok:
            s["updated_at"] = e["ts"]
        acc[sid] = acc.get(sid, 0) + ok
        rej[sid] = rej.get(sid, 0) + (not ok)
    return {sid: (sid, sales[sid]["status"], sales[sid]["validated_at"], sales[sid]["validated_by"],
                  sales[sid]["completed_at"], sales[sid]["updated_at"], acc[sid], rej[sid])
            for sid in acc}


def invoice_payments(location: str) -> dict[int, tuple]:
    inv = {i["invoice_id"]: dict(i) for i in rows(location, "invoices")}
    count: dict[int, int] = {}
    for e in log(location, "invoice"):
        i = inv.get(e["invoice_id"])
        if e["action"] != "pay" or i is None:
            continue
        pay = i["amount"] if e["amount"] in (None, Decimal(0)) else e["amount"]
        i["paid_amount"] = (i["paid_amount"] or Decimal(0)) + pay
        i["status"] = "Paid" if i["paid_amount"] >= i["amount"] else "Pending"
        if i["status"] == "Paid":
            i["paid_date"] = e["ts"].date()
        i["updated_at"] = e["ts"]
        count[e["invoice_id"]] = count.get(e["invoice_id"], 0) + 1
    return {k: (k, inv[k]["paid_amount"], inv[k]["status"], inv[k]["paid_date"],
                inv[k]["updated_at"], n) for k, n in count.items()}


def stock_movements(location: str) -> dict[str, tuple]:
    arts = {a["article_id"]: dict(a) for a in rows(location, "articles")}
    acc: dict[str, int] = {}
    rej: dict[str, int] = {}
    for e in log(location, "article"):
        a = arts.get(e["article_id"])
        if a is None:
            continue
        ok = bool(a["is_active"] and e["quantity"] not in (None, 0)
              and e["action"] in ("set", "add", "subtract"))
        if ok:
            q = e["quantity"]
            if e["action"] == "set":
                a["stock"] = q
            elif e["action"] == "add":
                a["stock"] = (a["stock"] or 0) + q
            else:
                a["stock"] = max((a["stock"] or 0) - q, 0)
            a["updated_at"] = e["ts"]
        key = e["article_id"]
        acc[key] = acc.get(key, 0) + ok
        rej[key] = rej.get(key, 0) + (not ok)
    return {k: (k, arts[k]["stock"], arts[k]["updated_at"], acc[k], rej[k])
            for k in acc if acc[k] > 0}


def order_events(location: str) -> dict[str, tuple]:
    orders = {o["order_id"]: dict(o) for o in rows(location, "warehouse_orders")}
    link = user_employee(location)
    touched = set()
    for e in log(location, "order"):
        o = orders.get(e["order_id"])
        if o is None:
            continue
        ok = False
        if e["action"] == "status" and e["status"] in ORDER_STATUSES:
            o["status"] = e["status"]
            if e["status"] in ("Arrived", "Completed"):
                o["arrived_date"] = e["arrived_date"] or e["ts"].date()
            ok = True
        elif e["action"] == "sign" and o["status"] == "Arrived" and e["actor_id"] in link:
            o.update(status="Completed", signed_by=link[e["actor_id"]], signed_at=e["ts"])
            ok = True
        if ok:
            o["updated_at"] = e["ts"]
            touched.add(e["order_id"])
    return {k: (k, orders[k]["status"], orders[k]["arrived_date"], orders[k]["signed_by"],
                orders[k]["signed_at"], orders[k]["updated_at"]) for k in touched}


def report_read_marks(location: str) -> dict[int, tuple]:
    reps = {r["report_id"]: dict(r) for r in rows(location, "reports")}
    roles = {u["user_id"]: u["role"] for u in rows(location, "staff_users")}
    link = user_employee(location)
    changed: dict[int, dt.datetime] = {}
    for e in log(location, "report"):
        if e["action"] != "read":
            continue
        director = roles.get(e["actor_id"]) == "Director"
        emp = link.get(e["actor_id"])
        if e["report_id"] is not None:
            r = reps.get(e["report_id"])
            if r is None or not (director or (emp is not None and r["author_id"] == emp)):
                continue
            if r["is_read"] != e["is_read"]:
                r["is_read"] = e["is_read"]
                changed[r["report_id"]] = e["ts"]
        else:
            all_of_them = director and not e["mine"]
            if not all_of_them and emp is None:
                continue
            for r in reps.values():
                if (all_of_them or r["author_id"] == emp) and r["is_read"] is False:
                    r["is_read"] = True
                    changed[r["report_id"]] = e["ts"]
    return {k: (k, reps[k]["is_read"], ts) for k, ts in changed.items()}


def flag_reviews(location: str) -> dict[str, tuple]:
    flags = {f["flag_id"]: dict(f) for f in rows(location, "sale_flags")}
    count: dict[str, int] = {}
    for e in log(location, "flag"):
        f = flags.get(e["flag_id"])
        if e["action"] != "review" or f is None:
            continue
        f.update(status="REVIEWED", reviewed_at=e["ts"], reviewed_by=e["actor_id"])
        count[e["flag_id"]] = count.get(e["flag_id"], 0) + 1
    return {k: (k, "REVIEWED", flags[k]["reviewed_at"], flags[k]["reviewed_by"], n)
            for k, n in count.items()}


def logins(location: str) -> dict[int, tuple]:
    active = {u["user_id"] for u in rows(location, "staff_users") if u["status"] == "Active"}
    last: dict[int, dt.datetime] = {}
    count: dict[int, int] = {}
    for e in log(location, "user"):
        if e["action"] != "login" or e["user_id"] not in active:
            continue
        k = e["user_id"]
        last[k] = max(last.get(k, e["ts"]), e["ts"])
        count[k] = count.get(k, 0) + 1
    return {k: (k, last[k], count[k]) for k in last}


# ---- sale-creation requests -------------------------------------------------
import json
import re
from decimal import ROUND_HALF_UP


def _requests(location: str, pick) -> list[dict]:
    seen, out = set(), []
    for r in sorted(rows(location, "sale_requests"), key=lambda r: r["seq"]):
        if r["seq"] in seen or not pick(r["endpoint"]):
            continue
        seen.add(r["seq"])
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        out.append({**r, "b": body if isinstance(body, dict) else None})
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _blank(v) -> bool:
    return v is None or _text(v) == ""


def _whole(v) -> bool:
    t = _text(v)
    return t is not None and re.fullmatch(r"[0-9]+", t.strip()) is not None and int(t.strip()) > 0


def _number(v):
    try:
        return Decimal(_text(v))
    except Exception:
        return None


def _next_numbers(location: str) -> dict[int, int]:
    best: dict[int, int] = {}
    for s in rows(location, "sale_headers"):
        m = re.fullmatch(r"SALE-([0-9]{4})-([0-9]+)", s["reference"] or "")
        if m:
            y, n = int(m.group(1)), int(m.group(2))
            best[y] = max(best.get(y, 0), n)
    return best


def ingest(location: str) -> dict[int, tuple]:
    best = _next_numbers(location)
    out = {}
    for r in _requests(location, lambda e: e == "/api/sales-transactions"):
        b = r["b"]
        if b is None or any(_blank(b.get(k)) for k in ("client_name", "client_phone", "client_type")):
            continue
        if b["client_type"] not in ("Residential", "Professional"):
            continue
        if b.get("status") is not None and b["status"] not in ("Draft", "Validated", "Completed", "Cancelled"):
            continue
        items = b.get("items") or []
        ok = all(_whole(it.get("quantity")) and _number(it.get("unit_price")) is not None
                 and _number(it.get("unit_price")) >= 0 for it in items)
        if not ok:
            continue
        total = sum((int(_text(it["quantity"]).strip())
                     * _number(it["unit_price"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
                     for it in items), Decimal(0))
        y = r["ts"].year
        best[y] = best.get(y, 0) + 1
        cid = b.get("client_id")
        out[r["seq"]] = (r["seq"], f"SALE-{y}-{best[y]:03d}", None if cid is None else int(cid),
                         b["client_name"], b["client_type"], b.get("status") or "Draft", total, len(items))
    return out


def walk_in_clients(location: str) -> dict[int, tuple]:
    phones = {c["phone"] for c in rows(location, "client_accounts")}
    out = {}
    for r in _requests(location, lambda e: e == "/api/sales-transactions"):
        b = r["b"]
        if b is None or b.get("client_id") is not None:
            continue
        if any(_blank(b.get(k)) for k in ("client_name", "client_phone", "client_type")):
            continue
        if b["client_type"] not in ("Residential", "Professional") or _text(b["client_phone"]) in phones:
            continue
        phones.add(_text(b["client_phone"]))
        out[r["seq"]] = (r["seq"], b["client_name"], _text(b["client_phone"]), b["client_type"],
                         b.get("client_email"), b.get("client_address"))
    return out


def carts(location: str) -> dict[int, tuple]:
    arts = {a["article_id"]: dict(a) for a in rows(location, "articles")}
    best = _next_numbers(location)
    out = {}
    for r in _requests(location, lambda e: e.endswith("/from-recommendations")):
        b = r["b"]
        if b is None or any(_blank(b.get(k)) for k in ("clientId", "client_name", "client_phone",
                                                         "client_type")):
            continue
        if _text(b["clientId"]).strip() == "0":
            continue
        items = b.get("items") or []
        if not items:
            continue
        if any(it.get("article_id") not in arts or not _whole(it.get("quantity")) for it in items):
            continue
        need: dict[str, int] = {}
        for it in items:
            need[it["article_id"]] = need.get(it["article_id"], 0) + int(_text(it["quantity"]).strip())
        if any(arts[a]["stock"] is not None and arts[a]["stock"] < q for a, q in need.items()):
            continue
        for a, q in need.items():
            if arts[a]["stock"] is not None:
                arts[a]["stock"] -= q
        y = r["ts"].year
        best[y] = best.get(y, 0) + 1
        total = sum((arts[a]["price"] * q for a, q in need.items()), Decimal(0))
        out[r["seq"]] = (r["seq"], f"SALE-{y}-{best[y]:03d}", int(_text(b["clientId"])), total, len(need))
    return out
