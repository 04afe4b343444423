"""Sales reports as runnable jobs.

Each job takes a session and the folder holding the tables, and runs one
report with its standard parameters. The SQL constants state the same results
over the same tables (as views named after them) for an independent check in
DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import sales as ops
from ledgerline.plans.sqltext import pct_change_sql
from ledgerline.sources.tables import Tables

# Reporting clock used by the standard runs.
AS_OF = dt.datetime(2025, 12, 31, 23, 0, 0)
YEAR, MONTH = 2025, 12


def sales_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Every sale of December 2025, newest sale date first."""
    return ops.sales_by_period(Tables(spark, location).sale_headers, YEAR, MONTH)


SALES_OF_MONTH_SQL = """
SELECT sale_id, reference, client_name, total_amount, status, sale_date,
       CAST(row_number() OVER (ORDER BY sale_date DESC NULLS LAST, sale_id) AS INTEGER) AS position
FROM sale_headers
WHERE sale_date >= DATE '2025-12-01' AND sale_date < DATE '2026-01-01'
"""


def sales_monthly_totals(spark: SparkSession, location: str) -> DataFrame:
    """Sales count and amount per month of 2025."""
    return ops.sales_monthly_totals(Tables(spark, location).sale_headers, YEAR)


MONTHLY_TOTALS_SQL = """
SELECT CAST(month(sale_date) AS INTEGER) AS month, count(*) AS count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total
FROM sale_headers WHERE year(sale_date) = 2025
GROUP BY 1
"""


def sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count, revenue, average sale and distinct clients of 2025."""
    return ops.sales_summary(Tables(spark, location).sale_headers, YEAR)


YEAR_SUMMARY_SQL = """
SELECT count(*) AS total_sales,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
       coalesce(avg(total_amount), 0)::DOUBLE AS average_sale,
       count(DISTINCT client_id) AS unique_clients
FROM sale_headers WHERE year(sale_date) = 2025
"""


def sales_month_comparison(spark: SparkSession, location: str) -> DataFrame:
    """December 2025 revenue against November 2025."""
    return ops.sales_month_comparison(Tables(spark, location).sale_headers, YEAR, MONTH)


MONTH_COMPARISON_SQL = """
WITH t AS (
  SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date >= DATE '2025-12-01' AND sale_date < DATE '2026-01-01'), 0) AS DECIMAL(22,2)) AS current,
         CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date >= DATE '2025-11-01' AND sale_date < DATE '2025-12-01'), 0) AS DECIMAL(22,2)) AS previous
  FROM sale_headers)
SELECT current, previous, """ + pct_change_sql("current", "previous") + """ AS change
FROM t
"""


def sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Trailing twelve months of revenue split by client type."""
    return ops.sales_trend(Tables(spark, location).sale_headers, AS_OF, 12)


TRAILING_TREND_SQL = """
SELECT CAST(y AS INTEGER) AS year, strftime(make_date(y, m, 1), '%b') AS month,
       subscription_revenue, hardware_revenue
FROM (
  SELECT year(sale_date) AS y, month(sale_date) AS m,
         CAST(coalesce(sum(total_amount) FILTER (WHERE client_type = 'Professional'), 0) AS DECIMAL(22,2)) AS subscription_revenue,
         CAST(coalesce(sum(total_amount) FILTER (WHERE client_type = 'Residential'), 0) AS DECIMAL(22,2)) AS hardware_revenue
  FROM sale_headers WHERE sale_date >= DATE '2024-12-31'
  GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 12)
"""


def sales_by_advisor(spark: SparkSession, location: str) -> DataFrame:
    """The twenty latest sales of every sale creator."""
    return ops.sales_by_advisor(Tables(spark, location).sale_headers, 20)


LATEST_SALES_PER_CREATOR_SQL = """
SELECT created_by, rank, sale_id, reference, created_at, total_amount, status FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY created_by ORDER BY created_at DESC NULLS LAST, sale_id) AS INTEGER) AS rank
  FROM sale_headers WHERE created_by IS NOT NULL)
WHERE rank <= 20
"""


def sales_by_client(spark: SparkSession, location: str) -> DataFrame:
    """Every client's sales history, newest first."""
    return ops.sales_by_client(Tables(spark, location).sale_headers)


CLIENT_HISTORY_SQL = """
SELECT client_id,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY sale_date DESC NULLS LAST, sale_id) AS INTEGER) AS position,
       sale_id, reference, sale_date, total_amount, status
FROM sale_headers WHERE client_id IS NOT NULL
"""


def completed_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Completed revenue and count per month of 2025."""
    return ops.completed_monthly_revenue(Tables(spark, location).sale_headers, YEAR)


COMPLETED_REVENUE_BY_MONTH_SQL = """
SELECT CAST(month(sale_date) AS INTEGER) AS month, strftime(min(sale_date), '%b') AS month_name,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue, count(*) AS sales_count
FROM sale_headers WHERE year(sale_date) = 2025 AND status = 'Completed'
GROUP BY 1
"""


def top_clients(spark: SparkSession, location: str) -> DataFrame:
    """The ten clients with the highest Completed revenue."""
    return ops.top_clients(Tables(spark, location).sale_headers, 10)


TOP_CLIENTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, client_id NULLS LAST,
                                 client_name NULLS LAST, client_type NULLS LAST) AS INTEGER) AS rank,
         client_id, client_name, client_type, total_sales, total_revenue
  FROM (SELECT client_id, client_name, client_type, count(*) AS total_sales,
               CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
        FROM sale_headers WHERE status = 'Completed' GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


def advisor_performance(spark: SparkSession, location: str) -> DataFrame:
    """Per sale creator: 2025 counts, revenue and average sale."""
    t = Tables(spark, location)
    return ops.advisor_performance(t.sale_headers, t.staff_users, year=YEAR)


CREATOR_PERFORMANCE_SQL = """
SELECT s.advisor_id, u.first_name || ' ' || u.last_name AS advisor_name, s.total_sales,
       s.completed_sales, s.total_revenue, s.average_sale
FROM (SELECT created_by AS advisor_id, count(*) AS total_sales,
             count(*) FILTER (WHERE status = 'Completed') AS completed_sales,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
             avg(total_amount)::DOUBLE AS average_sale
      FROM sale_headers WHERE year(sale_date) = 2025 GROUP BY 1) s
LEFT JOIN staff_users u ON u.user_id = s.advisor_id
"""


def sales_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """This month's figures against last month."""
    return ops.sales_dashboard(Tables(spark, location).sale_headers, AS_OF)


DASHBOARD_SQL = """
WITH t AS (
  SELECT count(*) FILTER (WHERE sale_date >= DATE '2025-12-01' AND sale_date < DATE '2026-01-01') AS sales,
         CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date >= DATE '2025-12-01' AND sale_date < DATE '2026-01-01'), 0) AS DECIMAL(22,2)) AS revenue,
         count(DISTINCT client_id) FILTER (WHERE sale_date >= DATE '2025-12-01' AND sale_date < DATE '2026-01-01') AS clients,
         CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date >= DATE '2025-11-01' AND sale_date < DATE '2025-12-01'), 0) AS DECIMAL(22,2)) AS last_month_revenue
  FROM sale_headers)
SELECT sales, revenue, clients, last_month_revenue,
       """ + pct_change_sql("revenue", "last_month_revenue") + """ AS change
FROM t
"""


def monthly_revenue_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Stored revenue of every month of 2024 to 2026 (2026 months have no row)."""
    revenue_table = ops.monthly_revenue_table(Tables(spark, location).sale_headers)
    first = F.make_date(F.lit(2024) + F.floor(F.col("id") / 12), F.col("id") % 12 + 1, F.lit(1))
    periods = spark.range(0, 36).select(F.year(first).cast("int").alias("year"),
                                         F.date_format(first, "MMM").alias("month"))
    return ops.monthly_revenue_lookup(revenue_table, periods)


STORED_MONTH_REVENUE_SQL = """
WITH stored AS (
  SELECT year(sale_date) AS year, strftime(sale_date, '%b') AS month,
         coalesce(sum(total_amount) FILTER (WHERE client_type = 'Professional'), 0)
         + coalesce(sum(total_amount) FILTER (WHERE client_type = 'Residential'), 0) AS total_revenue
  FROM sale_headers WHERE sale_date IS NOT NULL GROUP BY 1, 2),
periods AS (
  SELECT y AS year, strftime(make_date(y, m, 1), '%b') AS month
  FROM range(2024, 2027) a(y), range(1, 13) b(m))
SELECT CAST(p.year AS INTEGER) AS year, p.month,
       CAST(coalesce(s.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue
FROM periods p LEFT JOIN stored s ON s.year = p.year AND s.month = p.month
"""


def approx_sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales with an approximate distinct-client count."""
    return ops.approx_sales_summary(Tables(spark, location).sale_headers)


def protocol_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Share of sales that used recommendations."""
    return ops.protocol_compliance(Tables(spark, location).sale_headers)


PROTOCOL_COMPLIANCE_SQL = """
SELECT count(*) AS total_sales,
       count(*) FILTER (WHERE used_recommendations) AS compliant_sales,
       CAST(CASE WHEN count(*) > 0
                 THEN round((count(*) FILTER (WHERE used_recommendations))::DECIMAL(38,6) * 100 / count(*), 0)
                 ELSE 0 END AS INTEGER) AS compliance_percent
FROM sale_headers
"""


def sales_status_totals(spark: SparkSession, location: str) -> DataFrame:
    """Whole-table sales amount and counts by status."""
    return ops.sales_status_totals(Tables(spark, location).sale_headers)


STATUS_TOTALS_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_sales,
       count(*) FILTER (WHERE status = 'Completed') AS completed_count,
       count(*) FILTER (WHERE status = 'Validated') AS validated_count,
       count(*) FILTER (WHERE status = 'Draft') AS draft_count
FROM sale_headers
"""
