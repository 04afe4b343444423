"""Plain-Python replay of the log of create and update calls, one call at a time on all tables.

An independent model of the Spark jobs: it keeps every table as a dict and applies the log in ``seq`` order as the rules
are stated.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from replay import rows

CENT = Decimal("0.01")


class Refused(Exception):
    pass


def need(condition):
    if not condition:
        raise Refused


def number(value):
    try:
        need(value is not None and not isinstance(value, (bool, dict, list)))
        found = Decimal(str(value).strip())
        need(found.is_finite())
        return found
    except InvalidOperation:
        raise Refused from None


def money(value):
    return number(value).quantize(CENT, ROUND_HALF_UP)


def whole(value):
    found = number(value)
    need(found == found.to_integral_value())
    return int(found)


def day(value):
    try:
        return dt.date.fromisoformat(value) if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value) else None
    except ValueError:
        return None


class World:
    def __init__(self, location):
        table = lambda name, key: {r[key]: dict(r) for r in rows(location, name)}
        self.articles, self.clients = table("articles", "article_id"), table("client_accounts", "client_id")
        self.invoices, self.orders = table("invoices", "invoice_id"), table("warehouse_orders", "order_id")
        self.users, self.employees = table("staff_users", "user_id"), table("employees", "employee_id")
        self.totals = {r["sale_id"]: Decimal(0) for r in rows(location, "sale_headers")}
        for item in rows(location, "sale_items"):
            if item["sale_id"] in self.totals:
                self.totals[item["sale_id"]] += item["total_price"]
        self.accepted, self.lines, self.reports, self.staff = {}, [], [], []
        self.touched = {name: {} for name in ("client", "invoice", "article", "order")}
        self.created = set()
        log = {r["seq"]: r for r in rows(location, "record_requests")}
        for seq in sorted(log):
            call, told = log[seq], None
            try:
                body = json.loads(call["body"])
                need(isinstance(body, dict))
                told = getattr(self, f"{call['target']}_{call['action']}")(call, body)
                self.accepted[seq] = True
            except (Refused, ValueError, AttributeError):
                self.accepted[seq] = False
            if call["target"] in ("employee", "user"):
                e = self.employees.get(told)
                self.staff.append((seq, self.accepted[seq], *((told, e["full_name"], e["role"], e["status"]) if e else (None,) * 4)))

    def mark(self, kind, key, call):
        ts, n = self.touched[kind].get(key, (None, 0))
        self.touched[kind][key] = call["ts"], n + 1

    def client_update(self, call, body):
        client = self.clients.get(call["client_id"])
        need(client and body.get("client_type") in (None, "Residential", "Professional"))
        for name in ("client_name", "phone", "email", "address", "location", "client_type"):
            if body.get(name) is not None:
                client[name] = body[name]
        self.mark("client", call["client_id"], call)

    def invoice_update(self, call, body):
        invoice, status = self.invoices.get(call["invoice_id"]), body.get("status")
        need(invoice and status in (None, "Pending", "Paid", "Overdue"))
        paid = None if status == "Paid" or body.get("paid_amount") is None else money(body["paid_amount"])
        due = body.get("due_date")
        need(due is None or day(due))
        invoice["due_date"] = day(due) or invoice["due_date"]
        invoice["status"] = status or invoice["status"]
        invoice["paid_amount"] = invoice["amount"] if status == "Paid" else invoice["paid_amount"] if paid is None else paid
        invoice["paid_date"] = call["ts"].date() if status == "Paid" else None
        self.mark("invoice", call["invoice_id"], call)

    ARTICLE = {"name": "name", "fullName": "full_name", "type": "type", "service": "service", "clientType": "client_type"}

    def article_values(self, body):
        new = {to: body[name] for name, to in self.ARTICLE.items() if body.get(name) not in (None, "")}
        need(new.get("type", "Hardware") in ("Subscription", "Hardware") and new.get("service", "Internet") in ("Internet", "Telephone"))
        need(new.get("client_type", "Residential") in ("Residential", "Professional"))
        if "price" in body:
            new["price"] = money(body["price"])
        return new

    def article_create(self, call, body):
        new = self.article_values(body)
        need({"name", "type", "service", "client_type", "price"} <= new.keys())
        new["stock"] = None if new["type"] == "Hardware" else 0 if body.get("stock") is None else whole(body["stock"])
        key = "ART%03d" % (1 + max(int(m[1]) for a in self.articles if (m := re.fullmatch(r"ART(\d+)", a))))
        self.articles[key] = {"full_name": new["name"], "is_active": True} | new
        self.created.add(key)
        self.mark("article", key, call)

    def article_update(self, call, body):
        article, new = self.articles.get(call["article_id"]), self.article_values(body)
        need(article and article["is_active"])
        if "stock" in body:
            new["stock"] = None if body["stock"] in (None, "N/A") else whole(body["stock"])
        need(new)
        article.update(new)
        self.mark("article", call["article_id"], call)

    ORDER = {"supplier": "supplier", "warehouseLocation": "warehouse_location", "warehouseType": "warehouse_type"}

    def order_values(self, body):
        new = {to: body[name] for name, to in self.ORDER.items() if body.get(name) not in (None, "")}
        need(new.get("warehouse_type", "Distribution Center") in ("Central Warehouse", "Distribution Center", "Regional Warehouse"))
        if "totalAmount" in body:
            new["total_amount"] = money(body["totalAmount"])
        if day(body.get("expectedDeliveryDate")):
            new["expected_delivery_date"] = day(body["expectedDeliveryDate"])
        return new

    def order_create(self, call, body):
        new = self.order_values(body)
        need(len(new) == 5 and number(body["totalAmount"]) and body.get("requesterName"))
        need(body.get("requesterId") is None or body["requesterId"] in self.employees)
        new["item_count"] = (0 if body.get("itemCount") in (None, "") else whole(body["itemCount"])) or 1
        key = "PO-2025-%03d" % (1 + max((int(m[1]) for o in self.orders if (m := re.fullmatch(r"PO-2025-(\d+)", o))), default=0))
        self.orders[key] = new | {"notes": body.get("notes")}
        self.created.add(key)
        self.mark("order", key, call)

    def order_update(self, call, body):
        new = self.order_values(body)
        if "itemCount" in body:
            new["item_count"] = whole(body["itemCount"])
        if "notes" in body:
            new["notes"] = body["notes"]
        need(new and call["order_id"] in self.orders)
        self.orders[call["order_id"]].update(new)
        self.mark("order", call["order_id"], call)

    def sale_item_create(self, call, body):
        article = self.articles.get(body.get("article_id"))
        need(call["sale_id"] in self.totals and article and article["is_active"])
        quantity = whole(body.get("quantity", 1))
        need(quantity > 0)
        total = quantity * article["price"]
        self.totals[call["sale_id"]] += total
        self.lines.append((call["seq"], call["sale_id"], body["article_id"], article["name"], quantity, article["price"], total, self.totals[call["sale_id"]]))

    @staticmethod
    def staff_values(body, names):
        new = {to: body[name] for name, to in names.items() if body.get(name) not in (None, "")}
        need(new.get("role", "Agent") in ("Director", "Controller", "Advisor", "Agent") and new.get("status", "Active") in ("Active", "On leave", "Inactive"))
        return new

    @staticmethod
    def set_staff(person, new):
        person.update(new)
        if "first_name" in new or "last_name" in new:
            person["full_name"] = f"{(person['first_name'] or '').strip(' ')} {(person['last_name'] or '').strip(' ')}"

    @staticmethod
    def free(email, table, but=None):
        return email is None or all(key == but or person.get("email") != email for key, person in table.items())

    def employee_create(self, call, body):
        new = self.staff_values(body, {"firstName": "first_name", "familyName": "last_name", "role": "role", "username": "username", "email": "email"})
        need({"first_name", "last_name", "role", "username"} <= new.keys() and body.get("status") in (None, "", "Active", "On leave", "Inactive"))
        need(all(u["username"] != new["username"] for u in self.users.values()))
        need(self.free(new.get("email"), self.users) and self.free(new.get("email"), self.employees))
        user = 1 + max(self.users)
        key = "EMP%04d" % (1 + max(int(m[1]) for e in self.employees if (m := re.fullmatch(r"EMP(\d+)", e))))
        self.users[user], self.employees[key] = {}, {"user_id": user}
        for person in (self.users[user], self.employees[key]):
            self.set_staff(person, new | {"status": "Active"})
        return key

    def employee_update(self, call, body):
        new = self.staff_values(body, {"firstName": "first_name", "lastName": "last_name", "role": "role", "status": "status", "email": "email"})
        employee = self.employees.get(call["employee_id"])
        need(employee and self.free(new.get("email"), self.employees, call["employee_id"]))
        user = self.users.get(employee["user_id"])
        need(not user or self.free(new.get("email"), self.users, employee["user_id"]))
        for person in (employee, user):
            if person:
                self.set_staff(person, new)
        return call["employee_id"]

    def user_update(self, call, body):
        new = self.staff_values(body, {name: name for name in ("firstName", "lastName", "email", "phone", "department")})
        need(new and call["actor_id"] in self.users and self.free(new.get("email"), self.users, call["actor_id"]))
        if "email" in new:
            self.users[call["actor_id"]]["email"] = new["email"]

    def report_create(self, call, body):
        need(all(body.get(name) not in (None, "") for name in ("department", "title", "summary", "category")))
        priority = body.get("priority") or "Normal"
        need(priority in ("Normal", "Urgent", "High", "Low"))
        author = min((key for key, e in self.employees.items() if e["user_id"] == call["actor_id"] is not None), default=None)
        need(author)
        self.reports.append((call["seq"], author, self.employees[author]["full_name"], self.employees[author]["role"], body["department"], body["title"],
                             body["category"], priority, day(body.get("reportDate")) or call["ts"].date(), body.get("reportTime") or f"{call['ts']:%H:%M:%S}"))

    def final(self, kind, table, columns):
        return [(key, *([key in self.created] if kind in ("article", "order") else []), *(table[key].get(c) for c in columns), ts,
                 *([n] if kind in ("client", "invoice") else [])) for key, (ts, n) in self.touched[kind].items()]
