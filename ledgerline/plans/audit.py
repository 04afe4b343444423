"""Audit and advisor-oversight jobs, with SQL stating the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import audit as ops
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Tables, publish_outputs, read_output

AS_OF = dt.datetime(2025, 12, 31, 23, 0, 0)
AUDIT_DAYS = 30


def flag_count(spark: SparkSession, location: str) -> DataFrame:
    """Number of OPEN flags."""
    return ops.flag_count(Tables(spark, location).sale_flags, "OPEN")


OPEN_FLAGS_SQL = "SELECT count(*) FILTER (WHERE status = 'OPEN') AS open_flags FROM sale_flags"


def advisor_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Every Advisor with lifetime sales, revenue, average sale and open alerts."""
    t = Tables(spark, location)
    return ops.advisor_scorecard(t.staff_users, t.sale_headers, t.sale_flags)


SCORECARD_SQL = """
WITH s AS (SELECT created_by, count(*) AS n, sum(total_amount) AS rev, avg(total_amount) AS av
           FROM sale_headers GROUP BY 1),
     f AS (SELECT advisor_id, count(*) FILTER (WHERE status = 'OPEN') AS alerts FROM sale_flags GROUP BY 1),
     r AS (SELECT u.user_id AS id, u.first_name || ' ' || u.last_name AS name, u.email, u.phone,
                  coalesce(s.n, 0) AS sales, CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue,
                  coalesce(s.av, 0)::DOUBLE AS avg_sale, coalesce(f.alerts, 0) AS alerts
           FROM staff_users u LEFT JOIN s ON s.created_by = u.user_id
           LEFT JOIN f ON f.advisor_id = u.user_id WHERE u.role = 'Advisor')
SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, id) AS position FROM r
"""


def advisor_flags(spark: SparkSession, location: str) -> DataFrame:
    """Each advisor's OPEN flags, most severe and newest first."""
    return ops.advisor_flags(Tables(spark, location).sale_flags, "OPEN")


ADVISOR_OPEN_FLAGS_SQL = """
SELECT advisor_id,
       CAST(row_number() OVER (PARTITION BY advisor_id ORDER BY
            CASE severity WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END,
            created_at DESC NULLS LAST, flag_id) AS INTEGER) AS position,
       flag_id, sale_id, severity, title, description, created_at
FROM sale_flags WHERE status = 'OPEN'
"""


def audit_outputs(t: Tables) -> tuple[dict, dict]:
    """What the audit writes: the new flags, a summary per advisor, and ``sale_flags`` with the new flags appended."""
    return ({"new_flags": ops.detect_suspicious_sales(t.sale_headers, t.sale_flags, AS_OF, AUDIT_DAYS),
             "advisor_summary": lambda read: ops.audit_run_summary(
                 t.staff_users, t.sale_headers, read("new_flags"), AS_OF, AUDIT_DAYS)},
            {"sale_flags": lambda read: t.sale_flags.unionByName(ops.as_flag_rows(read("new_flags")))})


def suspicious_sale_audit(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """New flags of the three suspicious-sale rules over the last 30 days.

    Flag ids come from what a flag is about, so a run over the new snapshot appends nothing.
    """
    attempt = publish_outputs(spark, out or scratch_path(spark, "suspicious-sale-audit"), *audit_outputs(Tables(spark, location)))
    return read_output(spark, attempt, "new_flags")


SUSPICIOUS_SALES_SQL = """
WITH w AS (
  SELECT sale_id, created_by, created_at, updated_at, coalesce(total_amount, 0) AS total
  FROM sale_headers WHERE created_by IS NOT NULL AND created_at >= TIMESTAMP '2025-12-01 23:00:00'),
s AS (SELECT created_by, CAST(sum(total) * 100 AS HUGEINT) AS cents, count(*) AS n FROM w GROUP BY 1),
j AS (SELECT w.*, s.cents, s.n, epoch_us(w.updated_at) - epoch_us(w.created_at) AS el
      FROM w JOIN s USING (created_by)),
hits AS (
  SELECT created_by AS advisor_id, sale_id, 'Sale created outside business hours' AS title,
         'MEDIUM' AS severity, 'Created at ' || strftime(created_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS description
  FROM j WHERE hour(created_at) < 8 OR hour(created_at) >= 18
  UNION ALL
  SELECT created_by, sale_id, 'Unusual high sale amount', 'HIGH',
         'Total ' || regexp_replace(CAST(total AS VARCHAR), '\\.?0+$', '') || ' vs avg '
         || CAST((2 * cents + 100 * n) // (200 * n) AS VARCHAR)
  FROM j WHERE cents > 0 AND CAST(total * 100 AS HUGEINT) * n > 3 * cents AND total > 50000
  UNION ALL
  SELECT created_by, sale_id, 'Sale edited shortly after creation', 'LOW',
         'Updated ' || CAST((2 * el + 6000000) // 12000000 // 10 AS VARCHAR) || '.'
         || CAST((2 * el + 6000000) // 12000000 % 10 AS VARCHAR) || ' min after creation'
  FROM j WHERE el BETWEEN 0 AND 120000000 AND total > 50000)
SELECT h.advisor_id, h.sale_id, h.title, h.severity, h.description, 'OPEN' AS status,
       TIMESTAMP '2025-12-31 23:00:00' AS created_at
FROM hits h
WHERE NOT EXISTS (SELECT 1 FROM sale_flags f WHERE f.advisor_id = h.advisor_id
                  AND f.sale_id = h.sale_id AND f.title = h.title)
"""


def reference_audit(spark: SparkSession, location: str) -> DataFrame:
    """Stock-audit listing per sale reference, newest first."""
    t = Tables(spark, location)
    return ops.reference_audit(t.sale_headers, t.staff_users)


REFERENCE_AUDIT_SQL = """
WITH r AS (
  SELECT s.reference, count(*) AS expected_qty, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS total_revenue,
         max(s.created_at) AS time, coalesce(max(u.first_name || ' ' || u.last_name), '—') AS advisor
  FROM sale_headers s LEFT JOIN staff_users u ON u.user_id = s.created_by GROUP BY s.reference)
SELECT *, row_number() OVER (ORDER BY time DESC NULLS LAST, reference) AS position FROM r
"""


def reference_trace(spark: SparkSession, location: str) -> DataFrame:
    """Per sale reference, the timeline of stock-out movements of its sales."""
    t = Tables(spark, location)
    return ops.reference_trace(t.sale_headers, t.staff_users)


REFERENCE_TRACE_SQL = """
SELECT s.reference, count(*) AS expected,
       list({'time': s.created_at, 'actor': coalesce(u.first_name || ' ' || u.last_name, '—'),
             'action': 'Sale ' || s.reference || ' (' || s.status || ') - ' || s.client_name,
             'qty_change': -1, 'ref': s.sale_id, 'direction': 'OUT'}
            ORDER BY s.created_at DESC NULLS LAST, coalesce(u.first_name || ' ' || u.last_name, '—') DESC,
                     'Sale ' || s.reference || ' (' || s.status || ') - ' || s.client_name DESC NULLS LAST,
                     s.sale_id DESC) AS timeline
FROM sale_headers s LEFT JOIN staff_users u ON u.user_id = s.created_by GROUP BY s.reference
"""


def audit_run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per advisor: sales checked by the audit, whole-number average sale and new flags."""
    t = Tables(spark, location)
    new_flags = ops.detect_suspicious_sales(t.sale_headers, t.sale_flags, AS_OF, AUDIT_DAYS)
    return ops.audit_run_summary(t.staff_users, t.sale_headers, new_flags, AS_OF, AUDIT_DAYS)


def advisor_scorecard_fanout(spark: SparkSession, location: str) -> DataFrame:
    """The scorecard with every sale counted once per flag and every flag once per sale."""
    t = Tables(spark, location)
    return ops.advisor_scorecard(t.staff_users, t.sale_headers, t.sale_flags, fanout=True)


INFLATED_SCORECARD_SQL = """
WITH s AS (SELECT created_by, count(*) AS n, sum(total_amount) AS rev, avg(total_amount) AS av FROM sale_headers GROUP BY 1),
     f AS (SELECT advisor_id, count(*) AS n, count(*) FILTER (WHERE status = 'OPEN') AS alerts FROM sale_flags GROUP BY 1),
     r AS (SELECT u.user_id AS id, u.first_name || ' ' || u.last_name AS name, u.email, u.phone,
                  coalesce(s.n, 0) * greatest(coalesce(f.n, 0), 1) AS sales,
                  CAST(coalesce(s.rev, 0) * greatest(coalesce(f.n, 0), 1) AS DECIMAL(22,2)) AS revenue,
                  coalesce(s.av, 0)::DOUBLE AS avg_sale, coalesce(f.alerts, 0) * greatest(coalesce(s.n, 0), 1) AS alerts
           FROM staff_users u LEFT JOIN s ON s.created_by = u.user_id LEFT JOIN f ON f.advisor_id = u.user_id
           WHERE u.role = 'Advisor')
SELECT *, row_number() OVER (ORDER BY revenue DESC, id) AS position FROM r
"""


def reference_audit_variance(spark: SparkSession, location: str) -> DataFrame:
    """Stock-audit listing of the sales that mention "ra", in pages of 50, with what each audit mode shows."""
    t = Tables(spark, location)
    listing = ops.reference_audit(t.sale_headers, t.staff_users, q=" Ra ")
    return (listing.withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)"))
                   .withColumn("page", F.ceil(F.col("position") / 50).cast("long"))
                   .withColumn("in_variance", F.col("expected_qty") >= 2)
                   .withColumn("in_deadstock", F.lit(False)))


SEARCHED_REFERENCE_AUDIT_SQL = """
WITH r AS (
  SELECT s.reference, count(*) AS expected_qty, CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
         max(s.created_at) AS time, coalesce(max(u.first_name || ' ' || u.last_name), '—') AS advisor
  FROM sale_headers s LEFT JOIN staff_users u ON u.user_id = s.created_by
  WHERE contains(lower(s.reference), 'ra') OR contains(lower(s.client_name), 'ra') GROUP BY s.reference),
p AS (SELECT *, row_number() OVER (ORDER BY time DESC NULLS LAST, reference) AS position FROM r)
SELECT *, CAST(ceil(position / 50.0) AS BIGINT) AS page, expected_qty >= 2 AS in_variance, false AS in_deadstock FROM p
"""
