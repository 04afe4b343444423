"""Invoices and receivables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expr import count_where, person_name, search_any, sum0
from ledgerline.functions.ordering import global_position, paged

RECEIVABLE_FIELDS = ["invoice_id", "invoice_number", "sale_reference", "amount", "paid_amount",
                     "status", "issue_date", "due_date"]


def _creator_names(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("_creator"), person_name().alias("created_by_name"))


def invoice_search(invoices: DataFrame, users: DataFrame, q: str | None = None,
                   status: str | None = None, client_type: str | None = None,
                   client_id: int | None = None, start: dt.date | None = None,
                   end: dt.date | None = None, page_size: int = 20,
                   page: int | None = None) -> DataFrame:
    """Invoices matching ``q`` in number, client name or phone, newest first, paged."""
    cond = search_any(["invoice_number", "client_name", "client_phone"], q)
    for column, value in (("status", status), ("client_type", client_type),
                          ("client_id", client_id)):
        if value is not None:
            cond = cond & (F.col(column) == value)
    if start is not None:
        cond = cond & (F.col("issue_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("issue_date") <= F.lit(end))
    rows = (invoices.filter(cond)
                    .join(_creator_names(users), F.col("created_by") == F.col("_creator"), "left"))
    numbered = paged(rows.select("invoice_id", "invoice_number", "client_name", "amount", "status",
                                 "created_by_name", "created_at"),
                     [F.col("created_at").desc_nulls_last(), F.col("invoice_id").asc_nulls_last()],
                     page_size, page)
    return numbered.select("invoice_id", "invoice_number", "client_name", "amount", "status",
                           "created_by_name", "position", "page", "total", "total_pages")


def invoice_stats(invoices: DataFrame) -> DataFrame:
    """Whole-table totals: invoiced, paid and due amounts, counts by stored status."""
    return invoices.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        sum0("amount").alias("total_amount"), sum0("paid_amount").alias("amount_paid"),
        sum0(F.col("amount") - F.col("paid_amount")).alias("amount_due"),
        count_where(F.col("status") == "Paid").alias("paid_count"),
        count_where(F.col("status") == "Pending").alias("pending_count"),
        count_where(F.col("status") == "Overdue").alias("overdue_count"))


def receivables_by_client(clients: DataFrame, invoices: DataFrame, q: str | None = None,
                          client_type: str | None = None, status: str | None = None) -> DataFrame:
    """Every client's invoice totals and amount due with their invoices, largest debt first.

    ``status`` keeps clients with at least one invoice in that status, while
    totals and lists still cover all their invoices. The list is NULL for a
    client without invoices. Each list is built by the task owning that
    client, so it holds one client's invoices at a time.
    """
    rows = clients
    if q is not None and q.strip():
        rows = rows.filter(search_any(["client_name", "phone"], q.strip()))
    if client_type is not None:
        rows = rows.filter(F.col("client_type") == client_type)
    per_client = (invoices.filter(F.col("client_id").isNotNull())
                          .groupBy("client_id")
                          .agg(F.count(F.lit(1)).alias("total_invoices"),
                               sum0("amount").alias("total_amount"),
                               sum0("paid_amount").alias("total_paid"),
                               sum0(F.col("amount") - F.col("paid_amount")).alias("total_due"),
                               (count_where(F.col("status") == status) if status is not None
                                else F.lit(1)).alias("_in_status"),
                               F.sort_array(F.collect_list(F.struct(
                                   F.col("issue_date"), F.col("invoice_id"),
                                   *[F.col(c).alias(f"_{c}") for c in RECEIVABLE_FIELDS])),
                                   asc=False).alias("_l")))
    joined = rows.select("client_id", "client_name").join(per_client, "client_id", "left")
    if status is not None:
        joined = joined.filter(F.col("_in_status") > 0)
    zero = F.lit(0).cast("long")
    out = joined.select(
        "client_id", "client_name",
        F.coalesce("total_invoices", zero).alias("total_invoices"),
        *[F.coalesce(c, F.lit(0).cast("decimal(22,2)")).alias(c)
          for c in ("total_amount", "total_paid", "total_due")],
        F.transform("_l", lambda x: F.struct(*[x[f"_{c}"].alias(c) for c in RECEIVABLE_FIELDS]))
         .alias("invoices"))
    numbered = global_position(out, [F.col("total_due").desc_nulls_last(),
                                     F.col("client_name").asc_nulls_last(),
                                     F.col("client_id").asc_nulls_last()])
    return numbered.select("client_id", "client_name", "total_invoices", "total_amount",
                           "total_paid", "total_due", "position", "invoices")


def invoice_detail(invoices: DataFrame, sales: DataFrame, items: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Every invoice with creator name, its sale's reference and its sale's lines.

    ``sale_reference`` comes from the sale itself (NULL when the sale is
    unknown); ``items`` is NULL when the sale has no lines.
    """
    refs = sales.select(F.col("sale_id").alias("_sale"), F.col("reference").alias("sale_reference"))
    invoiced = invoices.select("sale_id").filter(F.col("sale_id").isNotNull()).distinct()
    lines = (items.join(invoiced, "sale_id", "left_semi")
                  .groupBy(F.col("sale_id").alias("_sale_l"))
                  .agg(F.array_sort(F.collect_list(F.struct(
                      "item_id", "product_name", "product_code", "quantity", "unit_price",
                      "total_price"))).alias("items")))
    out = (invoices.drop("sale_reference")
                   .join(_creator_names(users), F.col("created_by") == F.col("_creator"), "left")
                   .join(refs, F.col("sale_id") == F.col("_sale"), "left")
                   .join(lines, F.col("sale_id") == F.col("_sale_l"), "left"))
    return out.select("invoice_id", "invoice_number", "amount", "status", "created_by_name",
                      "sale_reference", "items")
