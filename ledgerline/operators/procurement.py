"""Purchase orders: search, status figures, backlog and reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expr import avg_double, count_where, search_any, sum_money
from ledgerline.functions.ordering import global_position

ORDER_STATUSES = ("Pending Approval", "In Transit", "Arrived", "Completed", "Rejected")
WAREHOUSE_TYPES = ("Central Warehouse", "Distribution Center", "Regional Warehouse")


def order_search(orders: DataFrame, q: str | None = None, status: str | None = None,
                 supplier: str | None = None, location: str | None = None) -> DataFrame:
    """Orders matching ``q`` in id, requester, supplier or location, latest delivery first."""
    cond = search_any(["order_id", "requester_name", "supplier", "warehouse_location"], q)
    for column, value in (("status", status), ("supplier", supplier),
                          ("warehouse_location", location)):
        if value is not None:
            cond = cond & (F.col(column) == value)
    rows = orders.filter(cond).select("order_id", "requester_name", "supplier",
                                      "warehouse_location", "status", "total_amount",
                                      "expected_delivery_date", "created_at")
    numbered = global_position(rows, [F.col("expected_delivery_date").desc_nulls_last(),
                                      F.col("created_at").desc_nulls_last(),
                                      F.col("order_id").asc_nulls_last()])
    return numbered.drop("created_at")


def order_stats(orders: DataFrame) -> DataFrame:
    """Order counts per status with total and mean value (NULL without orders)."""
    counts = [count_where(F.col("status") == s).alias(s.lower().replace(" ", "_"))
              for s in ORDER_STATUSES]
    return orders.agg(F.count(F.lit(1)).alias("total_orders"), *counts,
                      sum_money("total_amount").alias("total_value"),
                      avg_double("total_amount").alias("avg_order_value"))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Per status: order count, total and mean value."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"),
                                        sum_money("total_amount").alias("total_amount"),
                                        avg_double("total_amount").alias("avg_order_value"))


def pending_orders(orders: DataFrame) -> DataFrame:
    """Orders awaiting approval, oldest first."""
    rows = orders.filter(F.col("status") == "Pending Approval").select(
        "order_id", "requester_name", "supplier", "total_amount", "created_at")
    return global_position(rows, [F.col("created_at").asc_nulls_last(),
                                  F.col("order_id").asc_nulls_last()])


def distinct_suppliers(orders: DataFrame) -> DataFrame:
    """Supplier names exactly as written, in code-point order."""
    return global_position(orders.select("supplier").distinct(), [F.col("supplier").asc_nulls_last()])


def distinct_locations(orders: DataFrame) -> DataFrame:
    """Distinct (location, warehouse type) pairs, by location then type."""
    pairs = orders.select("warehouse_location", "warehouse_type").distinct()
    return global_position(pairs, [F.col("warehouse_location").asc_nulls_last(),
                                   F.col("warehouse_type").asc_nulls_last()])
