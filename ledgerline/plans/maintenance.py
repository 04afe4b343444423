"""Table maintenance jobs: typed snapshots, totals, constraint checks, guarded deletes.

Jobs that change tables write their new snapshots and decisions under one
output folder (a fresh one under the shared checkpoint folder by default)
and return their report read back from what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.operators.changes import guards
from ledgerline.operators.changes import totals as total_changes
from ledgerline.session import scratch_path
from ledgerline.sources.schemas import TABLES
from ledgerline.sources.tables import (
    Tables, load_table, publish_outputs, read_output, table_path, write_table,
)


def load_snapshots(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Read every table with its declared schema and write typed snapshots.

    A table whose stored columns differ from the declared ones fails the job,
    as does a snapshot that lacks rows. Facts are partitioned by month. Returns
    the rows of each table.
    """
    out = out or scratch_path(spark, "snapshots")
    counts = []
    for name in TABLES:
        df = load_table(spark, location, name)
        write_table(df, out, name)
        written = spark.read.parquet(table_path(out, name)).count()
        if written != (found := df.count()):
            raise RuntimeError(f"{name}: {found} rows read, {written} written")
        counts.append((name, written))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in TABLES)


def recompute_sale_totals(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Totals of every sale with lines recomputed from its lines."""
    t = Tables(spark, location)
    result = total_changes.recompute_sale_totals(t.sale_headers, t.sale_items)
    out = out or scratch_path(spark, "recompute-sale-totals")
    attempt = publish_outputs(spark, out, {"summary": result.summary},
                              {"sale_headers": result.snapshot})
    return read_output(spark, attempt, "summary")


SALE_TOTALS_SQL = """
SELECT s.sale_id, CAST(sum(i.total_price) AS DECIMAL(22,2)) AS total_amount, s.total_amount AS previous,
       coalesce(sum(i.total_price) <> s.total_amount, true) AS changed
FROM sale_headers s JOIN sale_items i ON i.sale_id = s.sale_id
GROUP BY s.sale_id, s.total_amount
"""


def check_sale_line_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Every broken line rule, one row per line and rule."""
    t = Tables(spark, location)
    return quality.check_sale_line_constraints(t.sale_items, t.sale_headers, t.articles)


LINE_RULES_SQL = """
WITH r AS (
  SELECT item_id, 'quantity_positive' AS rule, CAST(quantity AS VARCHAR) AS detail FROM sale_items WHERE quantity <= 0
  UNION ALL SELECT item_id, 'unit_price_nonnegative', CAST(unit_price AS VARCHAR) FROM sale_items WHERE unit_price < 0
  UNION ALL SELECT item_id, 'total_matches', CAST(total_price AS VARCHAR) FROM sale_items WHERE total_price <> quantity * unit_price
  UNION ALL SELECT item_id, 'sale_exists', CAST(sale_id AS VARCHAR) FROM sale_items i
            WHERE sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sale_headers s WHERE s.sale_id = i.sale_id)
  UNION ALL SELECT item_id, 'article_exists', article_id FROM sale_items i
            WHERE article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.article_id = i.article_id)
  UNION ALL SELECT item_id, 'item_unique', CAST(count(*) AS VARCHAR) FROM sale_items
            WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1)
SELECT item_id, rule, min(detail) AS detail FROM r GROUP BY item_id, rule
"""


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Every violation of the source schema's rules in every table."""
    return quality.check_constraints(Tables(spark, location))


def check_constraints_by_rule(spark: SparkSession, location: str) -> DataFrame:
    """Number of violations per table and rule, for a data-quality dashboard."""
    return check_constraints(spark, location).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def delete_guarded(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Decide every client, order and article delete under the guards; write the snapshots."""
    t = Tables(spark, location)
    res = guards.delete_guarded(t.client_accounts, t.warehouse_orders, t.articles,
                                t.sale_headers, t.invoices, t.sale_items)
    out = out or scratch_path(spark, "delete-guarded")
    attempt = publish_outputs(spark, out, {"decisions": res["decisions"], "refused": res["refused"]},
                              {k: res[k] for k in ("client_accounts", "warehouse_orders", "articles")})
    return read_output(spark, attempt, "decisions")


GUARDED_DELETES_SQL = """
SELECT 'client_accounts' AS table_name, CAST(client_id AS VARCHAR) AS key,
       NOT (client_id IN (SELECT client_id FROM sale_headers WHERE client_id IS NOT NULL)
            OR client_id IN (SELECT client_id FROM invoices WHERE client_id IS NOT NULL)) AS deleted
FROM client_accounts
UNION ALL
SELECT 'warehouse_orders', order_id, coalesce(status IN ('Pending Approval', 'Rejected'), false)
FROM warehouse_orders
UNION ALL
SELECT 'articles', article_id,
       NOT (article_id IN (SELECT article_id FROM sale_items WHERE article_id IS NOT NULL)
            OR article_id IN (SELECT l.article_id FROM (SELECT unnest(lots) AS l FROM warehouse_orders)
                              WHERE l.article_id IS NOT NULL))
FROM articles
"""


def offboard_employees(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Decide every employee removal and count what it would remove or clear."""
    t = Tables(spark, location)
    res = guards.offboard_employees(t.employees, t.staff_users, t.client_accounts, t.sale_headers,
                                    t.invoices, t.sale_flags, t.warehouse_orders, t.reports)
    out = out or scratch_path(spark, "offboard-employees")
    attempt = publish_outputs(
        spark, out, {"decisions": res["decisions"], "refused": res["refused"]},
        {k: res[k] for k in ("employees", "staff_users", "sale_flags", "warehouse_orders", "reports")})
    return read_output(spark, attempt, "decisions")


OFFBOARDING_SQL = """
WITH refs AS (SELECT created_by AS u FROM client_accounts UNION SELECT created_by FROM sale_headers
              UNION SELECT validated_by FROM sale_headers UNION SELECT created_by FROM invoices),
e AS (SELECT employee_id, user_id, user_id IS NULL OR user_id NOT IN (SELECT u FROM refs WHERE u IS NOT NULL) AS allowed
      FROM employees)
SELECT employee_id, allowed,
       CASE WHEN allowed THEN (SELECT count(*) FROM sale_flags f WHERE f.advisor_id = e.user_id) END AS flags_removed,
       CASE WHEN allowed THEN (SELECT count(*) FROM sale_flags f WHERE f.reviewed_by = e.user_id AND f.advisor_id <> e.user_id) END AS reviews_cleared,
       CASE WHEN allowed THEN (SELECT count(*) FROM warehouse_orders o
                               WHERE o.requester_id = e.employee_id OR o.signed_by = e.employee_id) END AS orders_unlinked,
       CASE WHEN allowed THEN (SELECT count(*) FROM reports r WHERE r.author_id = e.employee_id) END AS reports_unlinked
FROM e
"""
