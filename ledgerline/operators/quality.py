"""Constraint checks: the rules of the source schema, tested on the snapshots.

Parquet enforces no NOT NULL, CHECK, UNIQUE or foreign-key rule, so these
jobs report every violation, one row per (table, key, rule). Each rule is a
column expression evaluated in the same pass over its table. The check of all
tables brings their keys and references into one space of named values and finds
repeated and missing ones in one grouped pass.
A rule whose inputs are NULL passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.session import materialize
from ledgerline.sources.tables import Tables

_TEXT = StringType()


def _rule(name: str, broken: Column, detail: Column) -> Column:
    return F.when(F.coalesce(broken, F.lit(False)),
                  F.struct(F.lit(name).alias("rule"), detail.cast(_TEXT).alias("detail")))


def _explode_rules(df: DataFrame, key: Column, rules: list[Column]) -> DataFrame:
    hits = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return (df.select(key.cast(_TEXT).alias("key"), F.explode(hits).alias("_r"))
              .select("key", "_r.rule", "_r.detail"))


def duplicate_keys(df: DataFrame, key: str, rule: str = "key_unique") -> DataFrame:
    """Keys that occur more than once (a partial count per key)."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
              .select(F.col(key).cast(_TEXT).alias("key"), F.lit(rule).alias("rule"),
                      F.col("count").cast(_TEXT).alias("detail")))


def orphans(df: DataFrame, key: str, column: str, parent: DataFrame, parent_key: str,
            rule: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent_key`` of ``parent``."""
    refs = parent.select(F.col(parent_key).alias(column))
    return (df.filter(F.col(column).isNotNull()).join(refs, column, "left_anti")
              .select(F.col(key).cast(_TEXT).alias("key"), F.lit(rule).alias("rule"),
                      F.col(column).cast(_TEXT).alias("detail")))


def check_sale_line_constraints(items: DataFrame, sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Every (item_id, rule) broken by a sale line; repeated rows report once."""
    q, p, t = F.col("quantity"), F.col("unit_price"), F.col("total_price")
    per_row = _explode_rules(items, F.col("item_id"), [
        _rule("quantity_positive", q <= 0, q),
        _rule("unit_price_nonnegative", p < 0, p),
        _rule("total_matches", t != q * p, t),
    ])
    found = (per_row
             .unionByName(orphans(items, "item_id", "sale_id", sales, "sale_id", "sale_exists"))
             .unionByName(orphans(items, "item_id", "article_id", articles, "article_id",
                                  "article_exists"))
             .unionByName(duplicate_keys(items, "item_id", "item_unique")))
    return (found.groupBy("key", "rule").agg(F.min("detail").alias("detail"))
                 .select(F.col("key").cast("long").alias("item_id"), "rule", "detail"))


# Allowed values of the enumerated columns of the source schema.
DOMAINS = {
    ("staff_users", "role"): ("Director", "Controller", "Advisor", "Agent"),
    ("staff_users", "status"): ("Active", "On leave", "Inactive"),
    ("employees", "role"): ("Director", "Controller", "Advisor", "Agent"),
    ("employees", "status"): ("Active", "On leave", "Inactive"),
    ("articles", "type"): ("Subscription", "Hardware"),
    ("articles", "service"): ("Internet", "Telephone"),
    ("articles", "client_type"): ("Residential", "Professional"),
    ("client_accounts", "client_type"): ("Residential", "Professional"),
    ("sale_headers", "client_type"): ("Residential", "Professional"),
    ("sale_headers", "status"): ("Draft", "Validated", "Completed", "Cancelled"),
    ("invoices", "status"): ("Pending", "Paid", "Overdue"),
    ("sale_flags", "severity"): ("LOW", "MEDIUM", "HIGH"),
    ("sale_flags", "status"): ("OPEN", "REVIEWED", "RESOLVED"),
    ("warehouse_orders", "warehouse_type"): ("Central Warehouse", "Distribution Center",
                                             "Regional Warehouse"),
    ("warehouse_orders", "status"): ("Pending Approval", "In Transit", "Arrived", "Completed",
                                     "Rejected"),
    ("reports", "priority"): ("Normal", "Urgent", "High", "Low"),
    ("change_events", "target"): ("sale", "invoice", "article", "order", "report", "flag", "user"),
    ("change_events", "action"): ("validate", "complete", "pay", "set", "add", "subtract", "status", "sign", "read",
                                  "review", "login"),
    ("change_events", "status"): ("Pending Approval", "In Transit", "Arrived", "Completed", "Rejected"),
}

# Columns declared NOT NULL in the source schema.
NOT_NULL = {
    "staff_users": ("user_id", "username", "first_name", "last_name", "email", "role", "hiring_date"),
    "employees": ("employee_id", "first_name", "last_name", "full_name", "email", "phone", "role",
                  "hiring_date"),
    "articles": ("article_id", "name", "full_name", "type", "service", "client_type", "price"),
    "client_accounts": ("client_id", "client_name", "phone", "client_type"),
    "sale_headers": ("sale_id", "reference", "client_name"),
    "sale_items": ("item_id", "product_name", "quantity", "unit_price", "total_price"),
    "invoices": ("invoice_id", "invoice_number", "client_name", "amount"),
    "sale_flags": ("flag_id", "advisor_id", "severity", "title", "status", "created_at"),
    "warehouse_orders": ("order_id", "requester_name", "supplier", "warehouse_location",
                         "warehouse_type", "total_amount", "item_count", "expected_delivery_date",
                         "status"),
    "reports": ("report_id", "author_name", "author_role", "department", "title", "summary",
                "category", "report_date", "report_time"),
    "sale_requests": ("seq", "ts", "endpoint", "body"),
    "change_events": ("seq", "ts", "target", "action"),
}

# Maximum lengths of the bounded text columns of the source schema.
MAX_LENGTH = {
    "staff_users": {"username": 100, "first_name": 100, "last_name": 100, "email": 255,
                    "phone": 20, "department": 100},
    "employees": {"employee_id": 20, "first_name": 100, "last_name": 100, "full_name": 255,
                  "email": 255, "phone": 20},
    "articles": {"article_id": 20, "name": 255, "full_name": 255, "currency": 10},
    "client_accounts": {"client_name": 255, "phone": 20, "email": 255, "location": 255},
    "sale_headers": {"reference": 50, "client_name": 255, "client_phone": 20, "client_email": 255},
    "sale_items": {"article_id": 20, "product_name": 255, "product_code": 50},
    "invoices": {"invoice_number": 50, "sale_reference": 50, "client_name": 255,
                 "client_phone": 20, "client_type": 50},
    "warehouse_orders": {"order_id": 20, "requester_id": 20, "requester_name": 255,
                         "supplier": 255, "warehouse_location": 100, "currency": 10,
                         "signed_by": 20},
    "reports": {"author_id": 20, "author_name": 255, "author_role": 50, "department": 100,
                "title": 500, "category": 100},
}

KEYS = {"staff_users": "user_id", "employees": "employee_id", "articles": "article_id",
        "client_accounts": "client_id", "sale_headers": "sale_id", "sale_items": "item_id",
        "invoices": "invoice_id", "sale_flags": "flag_id", "warehouse_orders": "order_id",
        "reports": "report_id", "sale_requests": "seq", "change_events": "seq"}

# Unique business columns besides the key.
UNIQUE = {"staff_users": ("username", "email"), "employees": ("email",),
          "sale_headers": ("reference",), "invoices": ("invoice_number",)}

# Foreign keys: (table, column) -> (referenced table, referenced column).
FOREIGN = {
    ("employees", "user_id"): ("staff_users", "user_id"),
    ("client_accounts", "created_by"): ("staff_users", "user_id"),
    ("sale_headers", "client_id"): ("client_accounts", "client_id"),
    ("sale_headers", "created_by"): ("staff_users", "user_id"),
    ("sale_headers", "validated_by"): ("staff_users", "user_id"),
    ("sale_items", "sale_id"): ("sale_headers", "sale_id"),
    ("sale_items", "article_id"): ("articles", "article_id"),
    ("invoices", "sale_id"): ("sale_headers", "sale_id"),
    ("invoices", "client_id"): ("client_accounts", "client_id"),
    ("invoices", "created_by"): ("staff_users", "user_id"),
    ("sale_flags", "sale_id"): ("sale_headers", "sale_id"),
    ("sale_flags", "advisor_id"): ("staff_users", "user_id"),
    ("sale_flags", "reviewed_by"): ("staff_users", "user_id"),
    ("warehouse_orders", "requester_id"): ("employees", "employee_id"),
    ("warehouse_orders", "signed_by"): ("employees", "employee_id"),
    ("reports", "author_id"): ("employees", "employee_id"),
    ("sale_requests", "actor_id"): ("staff_users", "user_id"),
    ("change_events", "actor_id"): ("staff_users", "user_id"),
    ("change_events", "sale_id"): ("sale_headers", "sale_id"),
    ("change_events", "invoice_id"): ("invoices", "invoice_id"),
    ("change_events", "article_id"): ("articles", "article_id"),
    ("change_events", "order_id"): ("warehouse_orders", "order_id"),
    ("change_events", "report_id"): ("reports", "report_id"),
    ("change_events", "flag_id"): ("sale_flags", "flag_id"),
    ("change_events", "user_id"): ("staff_users", "user_id"),
}


def _row_rules(table: str) -> list[Column]:
    rules = [_rule(f"not_null:{c}", F.col(c).isNull(), F.lit(None)) for c in NOT_NULL.get(table, ())]
    rules += [_rule(f"length:{c}", F.length(c) > n, F.length(c))
              for c, n in MAX_LENGTH.get(table, {}).items()]
    rules += [_rule(f"domain:{c}", ~F.col(c).isin(*values), F.col(c))
              for (t, c), values in DOMAINS.items() if t == table]
    if table == "sale_items":
        q, p, t = F.col("quantity"), F.col("unit_price"), F.col("total_price")
        rules += [_rule("check:quantity_positive", q <= 0, q),
                  _rule("check:unit_price_nonnegative", p < 0, p),
                  _rule("check:total_matches", t != q * p, t)]
    return rules


def _named_values(df: DataFrame, table: str, key: Column, own: tuple[str, ...],
                  references: dict[str, tuple[str, str]]) -> DataFrame:
    """Every unique value and reference of a table, named by the column that has to hold it once."""
    def value(rule: str, home: str, column: str, holds: bool) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(home).alias("home"), F.col(column).cast(_TEXT).alias("detail"),
                        F.lit(holds).alias("holds"))

    values = [value(f"unique:{c}", f"{table}.{c}", c, True) for c in own]
    values += [value(f"foreign:{c}", ".".join(home), c, False) for c, home in references.items()]
    return (df.select(F.lit(table).alias("table_name"), key.cast(_TEXT).alias("key"),
                      F.explode(F.filter(F.array(*values), lambda v: v["detail"].isNotNull())).alias("_v"))
              .select("table_name", "key", "_v.*"))


def check_constraints(tables: Tables) -> DataFrame:
    """Every violation in every table: ``table_name``, ``key``, ``rule``, ``detail``, one row for each row and rule.

    Rows that share a key, or have none, are reported one by one.
    Lots of orders are checked too (non-negative quantities, known article).
    Repeated and missing values are written to the checkpoint folder when this is called: equal values
    are counted before the shuffle, and what is left is mostly so small that no table moves to find its rows.
    """
    lots = tables["warehouse_orders"].select("order_id", F.explode("lots").alias("lot")).select(
        F.concat_ws("/", "order_id", F.col("lot.id").cast(_TEXT)).alias("lot_key"), "lot",
        F.col("lot.article_id").alias("lot_article_id"))
    values = [_named_values(lots, "warehouse_orders", F.col("lot_key"), (), {"lot_article_id": ("articles", "article_id")})]
    values += [_named_values(tables[table], table, F.col(key), (key, *UNIQUE.get(table, ())),
                             {c: home for (t, c), home in FOREIGN.items() if t == table}) for table, key in KEYS.items()]
    named = reduce(DataFrame.unionByName, values)
    held = named.groupBy("home", "detail").agg(F.sum(F.col("holds").cast("long")).alias("times"))
    # Held more than once, the rows that hold it are at fault; held nowhere, those that refer to it.
    faults = materialize(held.filter(F.col("times") != 1).select("home", "detail", (F.col("times") > 1).alias("holds")), "key-faults")
    parts = [named.join(faults, ["home", "detail", "holds"]).select("table_name", "key", "rule", "detail")]
    parts += [_explode_rules(tables[table], F.col(key), _row_rules(table)).withColumn("table_name", F.lit(table))
              for table, key in KEYS.items()]
    lot_rules = [_rule("check:lot_quantity_received", F.col("lot.quantity_received") < 0,
                       F.col("lot.quantity_received")),
                 _rule("check:lot_quantity_remaining", F.col("lot.quantity_remaining") < 0,
                       F.col("lot.quantity_remaining")),
                 _rule("not_null:lot_article_id", F.col("lot_article_id").isNull(), F.lit(None))]
    parts.append(_explode_rules(lots, F.col("lot_key"), lot_rules).withColumn("table_name", F.lit("warehouse_orders")))
    return reduce(DataFrame.unionByName, parts).select("table_name", "key", "rule", "detail")
