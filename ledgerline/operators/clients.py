"""Client directory, matching and profiles.

Per-client sales totals are one partial aggregate over the sales, joined to
the clients afterwards; lists of latest sales and invoices are cut to the
first rows per client before they are collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ledgerline.functions.expr import contains_ci, search_any, sum0
from ledgerline.functions.ordering import paged, top_n_per_key
from ledgerline.sources.schemas import SUM_MONEY


def client_sales_totals(sales: DataFrame) -> DataFrame:
    """Per client id: lifetime number of sales and their summed amount."""
    return (sales.filter(F.col("client_id").isNotNull())
                 .groupBy("client_id")
                 .agg(F.count(F.lit(1)).alias("total_sales"), sum0("total_amount").alias("total_spent")))


def _with_totals(clients: DataFrame, totals: DataFrame) -> DataFrame:
    return (clients.join(totals, "client_id", "left")
                   .withColumn("total_sales", F.coalesce("total_sales", F.lit(0)).cast(LongType()))
                   .withColumn("total_spent", F.coalesce("total_spent", F.lit(0)).cast(SUM_MONEY)))


def client_directory(clients: DataFrame, sales: DataFrame, q: str | None = None,
                     client_type: str | None = None, page_size: int = 20,
                     page: int | None = None) -> DataFrame:
    """Clients matching ``q`` in name, phone or email with lifetime totals, newest first, paged."""
    cond = search_any(["client_name", "phone", "email"], q)
    if client_type is not None:
        cond = cond & (F.col("client_type") == client_type)
    matches = clients.filter(cond).select("client_id", "client_name", "phone", "client_type",
                                          "created_at")
    totals = client_sales_totals(sales.join(matches.select("client_id"), "client_id", "left_semi"))
    numbered = paged(_with_totals(matches, totals),
                     [F.col("created_at").desc_nulls_last(), F.col("client_id").asc_nulls_last()],
                     page_size, page)
    return numbered.select("client_id", "client_name", "phone", "client_type", "total_sales",
                           "total_spent", "position", "page", "total", "total_pages")


def client_match(clients: DataFrame, terms: list[str], per_term: int = 10) -> DataFrame:
    """For each term of two or more characters, the first ``per_term`` clients by
    name whose name or phone contains it (ignoring case).

    The terms are a parameter list, so broadcasting them is bounded by the
    request; each client row is tested against every term once.
    """
    kept = [t for t in dict.fromkeys(terms) if len(t) >= 2]
    spark = clients.sparkSession
    term_df = spark.createDataFrame([(t, t.lower()) for t in kept], "term string, _lower string")
    name_l, phone_l = F.lower("client_name"), F.lower("phone")
    pairs = clients.join(F.broadcast(term_df),
                         F.coalesce(name_l.contains(F.col("_lower")), F.lit(False))
                         | F.coalesce(phone_l.contains(F.col("_lower")), F.lit(False)))
    ranked = top_n_per_key(pairs, ["term"], [F.col("client_name").asc_nulls_last(),
                                             F.col("client_id").asc_nulls_last()], per_term)
    return ranked.select("term", F.col("rank").cast(IntegerType()).alias("rank"), "client_id",
                         "client_name", "phone", "email", "client_type", "location")


def _latest_list(rows: DataFrame, key: str, order, n: int, fields: list[str]) -> DataFrame:
    """Per ``key``, the first ``n`` rows in ``order`` as an ordered array of structs."""
    ranked = top_n_per_key(rows, [key], order, n, name="_rank")
    return (ranked.groupBy(key)
                  .agg(F.array_sort(F.collect_list(F.struct("_rank", *fields))).alias("_l"))
                  .select(key, F.transform("_l", lambda x: x.dropFields("_rank")).alias("_list")))


SALE_FIELDS = ["sale_id", "reference", "total_amount", "status", "sale_date"]
INVOICE_FIELDS = ["invoice_id", "invoice_number", "amount", "paid_amount", "status",
                  "issue_date", "due_date"]


def client_profile(clients: DataFrame, sales: DataFrame, invoices: DataFrame,
                   latest: int = 10, client_id: int | None = None) -> DataFrame:
    """Every client with lifetime totals, their latest sales and latest invoices.

    Latest sales are by sale date (NULL last) then id, newest first; latest
    invoices by issue date then id. Empty lists are ``[]``.
    """
    if client_id is not None:
        clients = clients.filter(F.col("client_id") == client_id)
    owned_sales = sales.filter(F.col("client_id").isNotNull())
    sale_lists = _latest_list(owned_sales, "client_id",
                              [F.col("sale_date").desc_nulls_last(), F.col("sale_id").desc()],
                              latest, SALE_FIELDS).withColumnRenamed("_list", "sales")
    inv_lists = _latest_list(invoices.filter(F.col("client_id").isNotNull()), "client_id",
                             [F.col("issue_date").desc_nulls_last(), F.col("invoice_id").desc()],
                             latest, INVOICE_FIELDS).withColumnRenamed("_list", "invoices")
    base = _with_totals(clients.select("client_id", "client_name", "phone", "client_type"),
                        client_sales_totals(owned_sales))
    out = base.join(sale_lists, "client_id", "left").join(inv_lists, "client_id", "left")
    empty_sales = F.array().cast(sale_lists.schema["sales"].dataType)
    empty_invoices = F.array().cast(inv_lists.schema["invoices"].dataType)
    return out.select("client_id", "client_name", "phone", "client_type", "total_sales",
                      "total_spent", F.coalesce("sales", empty_sales).alias("sales"),
                      F.coalesce("invoices", empty_invoices).alias("invoices"))
