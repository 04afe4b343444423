"""Sales-transaction reports as runnable jobs, with SQL stating the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import transactions as ops
from ledgerline.plans.sqltext import page_columns_sql, pct_change_sql
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Tables, export_json

AS_OF = dt.datetime(2025, 12, 31, 23, 0, 0)


def daily_stats(spark: SparkSession, location: str) -> DataFrame:
    """Today's figures against yesterday."""
    return ops.daily_stats(Tables(spark, location).sale_headers, AS_OF)


DAILY_FIGURES_SQL = """
WITH t AS (
  SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date = DATE '2025-12-31'), 0) AS DECIMAL(22,2)) AS today_revenue,
         count(DISTINCT client_id) FILTER (WHERE sale_date = DATE '2025-12-31') AS clients_served,
         count(*) FILTER (WHERE sale_date = DATE '2025-12-31') AS total_sales,
         count(*) FILTER (WHERE sale_date = DATE '2025-12-31' AND status = 'Completed') AS completed,
         count(*) FILTER (WHERE sale_date = DATE '2025-12-31' AND status = 'Validated') AS validated,
         count(*) FILTER (WHERE sale_date = DATE '2025-12-31' AND status = 'Draft') AS drafts,
         CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date = DATE '2025-12-30'), 0) AS DECIMAL(22,2)) AS y
  FROM sale_headers)
SELECT today_revenue, clients_served, total_sales, completed, validated, drafts,
       """ + pct_change_sql("today_revenue", "y") + """ AS percent_change
FROM t
"""


def recent_sales(spark: SparkSession, location: str) -> DataFrame:
    """Today's five latest sales with their product names."""
    t = Tables(spark, location)
    return ops.recent_sales(t.sale_headers, t.sale_items, AS_OF, 5)


RECENT_SALES_SQL = """
WITH top AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, sale_id) AS INTEGER) AS rank,
         sale_id, reference, client_name, total_amount, status, created_at
  FROM sale_headers WHERE sale_date = DATE '2025-12-31'
  QUALIFY rank <= 5)
SELECT t.rank, t.sale_id, t.reference, t.client_name, t.total_amount, t.status, t.created_at,
       (SELECT string_agg(i.product_name, ', ' ORDER BY i.item_id, i.product_name)
        FROM sale_items i WHERE i.sale_id = t.sale_id) AS products
FROM top t
"""


def weekly_performance(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per day over the last seven days."""
    return ops.weekly_performance(Tables(spark, location).sale_headers, AS_OF)


WEEK_REVENUE_SQL = """
SELECT sale_date, strftime(sale_date, '%a') AS day,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS value
FROM sale_headers WHERE sale_date >= DATE '2025-12-25' GROUP BY sale_date
"""


def sold_products(spark: SparkSession, location: str) -> DataFrame:
    """Validated sales of the last thirty days with tagged lines."""
    t = Tables(spark, location)
    return ops.sold_products(t.sale_headers, t.sale_items, t.articles, t.staff_users, AS_OF)


SOLD_LINES_SQL = """
WITH chosen AS (
  SELECT * FROM sale_headers WHERE sale_date >= DATE '2025-12-01' AND status = 'Validated'),
lines AS (
  SELECT i.sale_id,
         list({'name': i.product_name, 'code': i.product_code, 'qty': i.quantity,
               'price': i.unit_price, 'total': i.total_price, 'tag': coalesce(a.type, 'Service')}
              ORDER BY i.item_id, i.product_name, i.product_code, i.quantity, i.unit_price, i.total_price) AS items
  FROM sale_items i JOIN chosen c ON c.sale_id = i.sale_id
  LEFT JOIN articles a ON a.article_id = i.article_id
  GROUP BY i.sale_id)
SELECT c.sale_id, c.reference, c.sale_date, c.created_at, c.client_id, c.client_name, c.client_phone,
       c.client_type, c.total_amount, c.status, u.first_name || ' ' || u.last_name AS advisor_name,
       coalesce(l.items, [{'name': NULL::VARCHAR, 'code': NULL::VARCHAR, 'qty': NULL::INTEGER,
                           'price': NULL::DECIMAL(12,2), 'total': NULL::DECIMAL(12,2), 'tag': 'Service'}]) AS items
FROM chosen c LEFT JOIN staff_users u ON u.user_id = c.created_by
LEFT JOIN lines l ON l.sale_id = c.sale_id
"""


def sold_products_by_day(spark: SparkSession, location: str) -> DataFrame:
    """The sold-products selection grouped per day for display."""
    t = Tables(spark, location)
    return ops.sold_products_by_day(
        ops.sold_products(t.sale_headers, t.sale_items, t.articles, t.staff_users, AS_OF))


def sold_products_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Totals over the sold-products selection and the change against the 30 days before."""
    return ops.sold_products_kpis(Tables(spark, location).sale_headers, AS_OF)


SOLD_TOTALS_SQL = """
WITH t AS (
  SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date >= DATE '2025-12-01' AND status = 'Validated'), 0) AS DECIMAL(22,2)) AS total_revenue,
         count(*) FILTER (WHERE sale_date >= DATE '2025-12-01' AND status = 'Validated') AS total_sales,
         coalesce(avg(total_amount) FILTER (WHERE sale_date >= DATE '2025-12-01' AND status = 'Validated'), 0)::DOUBLE AS avg_sale_value,
         count(DISTINCT client_id) FILTER (WHERE sale_date >= DATE '2025-12-01' AND status = 'Validated') AS unique_clients,
         CAST(coalesce(sum(total_amount) FILTER (WHERE sale_date >= DATE '2025-11-01' AND sale_date < DATE '2025-12-01'), 0) AS DECIMAL(22,2)) AS previous_revenue
  FROM sale_headers)
SELECT *, CASE WHEN change >= 0 THEN 'up' ELSE 'down' END AS direction FROM (
  SELECT total_revenue, total_sales, avg_sale_value, unique_clients, previous_revenue,
         """ + pct_change_sql("total_revenue", "previous_revenue") + """ AS change
  FROM t)
"""


def sold_products_stats(spark: SparkSession, location: str) -> DataFrame:
    """Validated sales of the last thirty days: counts, revenue and client-type split."""
    return ops.sold_products_stats(Tables(spark, location).sale_headers, AS_OF, 30)


VALIDATED_30_DAYS_SQL = """
SELECT count(*) AS total_sales,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
       coalesce(avg(total_amount), 0)::DOUBLE AS avg_sale,
       count(DISTINCT client_id) AS unique_clients,
       count(*) FILTER (WHERE client_type = 'Professional') AS professional_sales,
       count(*) FILTER (WHERE client_type = 'Residential') AS residential_sales
FROM sale_headers WHERE status = 'Validated' AND sale_date >= DATE '2025-12-01'
"""


def sales_search(spark: SparkSession, location: str) -> DataFrame:
    """Sales matching 'ra' from 2025-12-01 on, newest first, in pages of 20."""
    t = Tables(spark, location)
    return ops.sales_search(t.sale_headers, t.sale_items, q="ra", start=dt.date(2025, 12, 1),
                            page_size=20)


SALES_SEARCH_SQL = """
WITH m AS (
  SELECT s.sale_id, s.reference, s.client_name, s.created_at,
         (SELECT count(*) FROM sale_items i WHERE i.sale_id = s.sale_id) AS item_count
  FROM sale_headers s
  WHERE (contains(lower(reference), 'ra') OR contains(lower(client_name), 'ra'))
    AND sale_date >= DATE '2025-12-01')
SELECT sale_id, reference, client_name, created_at, item_count,
       """ + page_columns_sql("created_at DESC NULLS LAST, sale_id", 20) + """
FROM m
"""


def export_sale_details_json(spark: SparkSession, location: str) -> DataFrame:
    """Export every sale with its lines as JSON lines, then read the export back."""
    t = Tables(spark, location)
    detail = ops.sale_detail(t.sale_headers, t.sale_items, t.articles)
    out = export_json(detail, scratch_path(spark, "sale-details-json"))
    return ops.read_sale_details_json(spark, out)


SALE_DETAILS_SQL = """
SELECT s.sale_id, s.reference, s.total_amount,
       coalesce(list({'item_id': i.item_id, 'product_name': i.product_name, 'quantity': i.quantity,
                      'total_price': i.total_price}
                     ORDER BY i.item_id, i.product_name, i.quantity, i.total_price)
                FILTER (WHERE i.item_id IS NOT NULL), []) AS items
FROM sale_headers s LEFT JOIN sale_items i ON i.sale_id = s.sale_id
GROUP BY s.sale_id, s.reference, s.total_amount
"""


def sale_detail(spark: SparkSession, location: str) -> DataFrame:
    """Every sale with all its line columns plus the article's type and service ([] without lines)."""
    t = Tables(spark, location)
    return ops.sale_detail(t.sale_headers, t.sale_items, t.articles).select(
        "sale_id", "reference", "status", "total_amount", "items")


SALE_DETAIL_SQL = """
SELECT s.sale_id, s.reference, s.status, s.total_amount,
       coalesce(list({'item_id': i.item_id, 'sale_id': i.sale_id, 'article_id': i.article_id,
                      'product_name': i.product_name, 'product_code': i.product_code,
                      'quantity': i.quantity, 'unit_price': i.unit_price, 'total_price': i.total_price,
                      'created_at': i.created_at, 'article_type': a.type, 'service': a.service}
                     ORDER BY i.item_id, i.article_id, i.product_name, i.product_code, i.quantity,
                              i.unit_price, i.total_price, i.created_at)
                FILTER (WHERE i.item_id IS NOT NULL), []) AS items
FROM sale_headers s LEFT JOIN sale_items i ON i.sale_id = s.sale_id
LEFT JOIN articles a ON a.article_id = i.article_id
GROUP BY s.sale_id, s.reference, s.status, s.total_amount
"""
