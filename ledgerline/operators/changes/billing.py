"""Invoices for sold sales that have none yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ordering import global_position

SOLD = ("Validated", "Completed")


def issue_invoices(sales: DataFrame, invoices: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Bill every sold sale without an invoice, numbered in ``sale_id`` order after the year's last invoice.

    An invoice belongs to a sale by ``sale_id``, or by reference where it has no
    ``sale_id``. Returns ``issued`` (the new rows), ``unpriced`` (sold sales
    left out because they have no total) and ``invoices`` (the table with the
    new rows).
    """
    by_id = invoices.filter(F.col("sale_id").isNotNull()).select("sale_id")
    by_reference = invoices.filter(F.col("sale_id").isNull()).select(F.col("sale_reference").alias("reference"))
    open_sales = (sales.filter(F.col("status").isin(*SOLD))
                       .join(by_id, "sale_id", "left_anti").join(by_reference, "reference", "left_anti"))
    priced = open_sales.filter(F.col("total_amount").isNotNull()).select(
        "sale_id", "reference", "client_id", "client_name", "client_phone", "client_type", "total_amount")
    start = f"INV-{as_of.year}-"
    used = F.regexp_extract("invoice_number", rf"^{start}([0-9]+)\z", 1)
    last = invoices.agg(F.coalesce(F.max(used.try_cast("decimal(37,0)")), F.lit(0)).alias("_number"),
                        F.coalesce(F.max("invoice_id"), F.lit(0)).alias("_id"))
    number = (F.col("_number") + F.col("_place")).cast("string")
    values = {
        "invoice_id": F.col("_id") + F.col("_place"),
        "invoice_number": F.concat(F.lit(start), F.lpad(number, F.greatest(F.length(number), F.lit(4)), F.lit("0"))),
        "sale_reference": F.col("reference"), "amount": F.col("total_amount"), "paid_amount": F.lit(0),
        "status": F.lit("Pending"), "issue_date": F.lit(as_of.date()),
        "created_at": F.lit(as_of), "updated_at": F.lit(as_of),
    }
    copied = ("sale_id", "client_id", "client_name", "client_phone", "client_type")
    # One row, so joining it adds the last numbers to every new invoice.
    numbered = global_position(priced, ["sale_id"], name="_place").crossJoin(F.broadcast(last))
    issued = numbered.select(*[
        (F.col(f.name) if f.name in copied else values.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in invoices.schema])
    return {"issued": issued, "invoices": invoices.unionByName(issued),
            "unpriced": open_sales.filter(F.col("total_amount").isNull()).select("sale_id", "reference", "status")}
