"""Clients registered more than once under one phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def merge_duplicate_clients(clients: DataFrame, sales: DataFrame, invoices: DataFrame) -> dict[str, DataFrame]:
    """Keep the client with the lowest id of all that share the digits of their phone.

    Sales and invoices of the others move to the client that is kept; the names
    and phones copied on them stay. A phone without digits matches nothing.
    Returns ``merged`` (what moved, per client merged away) and the three tables.
    """
    keyed = clients.select("client_id", F.regexp_replace("phone", "[^0-9]", "").alias("_digits")).filter(
        (F.col("_digits") != "") & F.col("client_id").isNotNull())
    first = keyed.groupBy("_digits").agg(F.min("client_id").alias("kept_client_id"))
    moves = materialize(keyed.join(first, "_digits").filter(F.col("client_id") != F.col("kept_client_id"))
                             .groupBy("client_id").agg(F.min("kept_client_id").alias("kept_client_id")), "client-moves")

    def moved(rows: DataFrame) -> DataFrame:
        return (rows.join(moves, "client_id", "left")
                    .withColumn("client_id", F.coalesce("kept_client_id", "client_id")).select(*rows.columns))

    merged = moves
    for name, rows in (("sales_moved", sales), ("invoices_moved", invoices)):
        merged = merged.join(rows.groupBy("client_id").agg(F.count(F.lit(1)).alias(name)), "client_id", "left")
    return {"merged": merged.fillna(0, ["sales_moved", "invoices_moved"]),
            "client_accounts": clients.join(moves, "client_id", "left_anti").select(*clients.columns),
            "sale_headers": moved(sales), "invoices": moved(invoices)}
