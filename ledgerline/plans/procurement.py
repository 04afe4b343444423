"""Purchase-order jobs, with SQL stating the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import procurement as ops
from ledgerline.sources.tables import Tables


def order_search(spark: SparkSession, location: str) -> DataFrame:
    """Orders matching 'nord', latest expected delivery first."""
    return ops.order_search(Tables(spark, location).warehouse_orders, q="nord")


ORDER_SEARCH_SQL = """
SELECT order_id, requester_name, supplier, warehouse_location, status, total_amount,
       expected_delivery_date,
       row_number() OVER (ORDER BY expected_delivery_date DESC NULLS LAST, created_at DESC NULLS LAST,
                          order_id) AS position
FROM warehouse_orders
WHERE contains(lower(order_id), 'nord') OR contains(lower(requester_name), 'nord')
   OR contains(lower(supplier), 'nord') OR contains(lower(warehouse_location), 'nord')
"""


def order_stats(spark: SparkSession, location: str) -> DataFrame:
    """Order counts by status with total and mean value."""
    return ops.order_stats(Tables(spark, location).warehouse_orders)


ORDER_FIGURES_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'Pending Approval') AS pending_approval,
       count(*) FILTER (WHERE status = 'In Transit') AS in_transit,
       count(*) FILTER (WHERE status = 'Arrived') AS arrived,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Rejected') AS rejected,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_value, avg(total_amount)::DOUBLE AS avg_order_value
FROM warehouse_orders
"""


def orders_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Order count, total and mean value per status."""
    return ops.orders_by_status(Tables(spark, location).warehouse_orders)


ORDERS_PER_STATUS_SQL = """
SELECT status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount,
       avg(total_amount)::DOUBLE AS avg_order_value
FROM warehouse_orders GROUP BY status
"""


def pending_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders awaiting approval, oldest first."""
    return ops.pending_orders(Tables(spark, location).warehouse_orders)


PENDING_ORDERS_SQL = """
SELECT order_id, requester_name, supplier, total_amount, created_at,
       row_number() OVER (ORDER BY created_at ASC NULLS LAST, order_id) AS position
FROM warehouse_orders WHERE status = 'Pending Approval'
"""


def distinct_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Supplier names as written, sorted."""
    return ops.distinct_suppliers(Tables(spark, location).warehouse_orders)


SUPPLIERS_SQL = """
SELECT supplier, row_number() OVER (ORDER BY supplier COLLATE "C" NULLS LAST) AS position
FROM (SELECT DISTINCT supplier FROM warehouse_orders)
"""


def distinct_locations(spark: SparkSession, location: str) -> DataFrame:
    """Distinct warehouse locations with their types."""
    return ops.distinct_locations(Tables(spark, location).warehouse_orders)


LOCATIONS_SQL = """
SELECT warehouse_location, warehouse_type,
       row_number() OVER (ORDER BY warehouse_location COLLATE "C" NULLS LAST,
                          warehouse_type COLLATE "C" NULLS LAST) AS position
FROM (SELECT DISTINCT warehouse_location, warehouse_type FROM warehouse_orders)
"""
