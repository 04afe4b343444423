"""Workforce jobs, with SQL stating the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import workforce as ops
from ledgerline.sources.tables import Tables

AS_OF = dt.datetime(2025, 12, 31, 23, 0, 0)

# A user's employee record: the lowest employee id linked to the user.
USER_EMPLOYEE_SQL = """(SELECT user_id, min(employee_id) AS employee_id FROM employees
   WHERE user_id IS NOT NULL GROUP BY user_id)"""


def employee_stats(spark: SparkSession, location: str) -> DataFrame:
    """Head counts by status and role."""
    return ops.employee_stats(Tables(spark, location).employees)


HEAD_COUNTS_SQL = """
SELECT count(*) AS total_employees, count(*) FILTER (WHERE status = 'Active') AS active_employees,
       count(*) FILTER (WHERE status = 'On leave') AS on_leave,
       count(*) FILTER (WHERE role = 'Agent') AS agents, count(*) FILTER (WHERE role = 'Advisor') AS advisors,
       count(*) FILTER (WHERE role = 'Controller') AS controllers,
       count(*) FILTER (WHERE role = 'Director') AS directors
FROM employees
"""


def employee_search(spark: SparkSession, location: str) -> DataFrame:
    """Employees matching 'ra', by full name."""
    return ops.employee_search(Tables(spark, location).employees, q="ra")


EMPLOYEE_SEARCH_SQL = """
SELECT employee_id, full_name, email, role, status,
       row_number() OVER (ORDER BY full_name COLLATE "C" NULLS LAST, employee_id) AS position
FROM employees
WHERE contains(lower(full_name), 'ra') OR contains(lower(email), 'ra') OR contains(lower(phone), 'ra')
   OR contains(lower(employee_id), 'ra')
"""


def employee_tenure(spark: SparkSession, location: str) -> DataFrame:
    """Completed years of service of Active employees."""
    return ops.employee_tenure(Tables(spark, location).employees, AS_OF)


TENURE_SQL = """
SELECT employee_id, full_name, hiring_date,
       CAST(date_sub('year', hiring_date, DATE '2025-12-31') AS INTEGER) AS years_of_service
FROM employees WHERE status = 'Active'
"""


def user_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per user, latest orders and reports merged into one feed."""
    t = Tables(spark, location)
    return ops.user_activity(t.staff_users, t.employees, t.warehouse_orders, t.reports)


ACTIVITY_FEED_SQL = """
WITH link AS """ + USER_EMPLOYEE_SQL + """,
o AS (SELECT requester_id AS employee_id, 'order_created' AS activity_type, order_id AS reference_id,
             created_at AS activity_date
      FROM warehouse_orders WHERE requester_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY requester_id ORDER BY created_at DESC NULLS LAST, order_id) <= 10),
r AS (SELECT author_id, 'report_created', CAST(report_id AS VARCHAR), created_at
      FROM reports WHERE author_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC NULLS LAST, report_id) <= 10),
f AS (SELECT * FROM o UNION ALL SELECT * FROM r)
SELECT l.user_id,
       CAST(row_number() OVER (PARTITION BY l.user_id ORDER BY f.activity_date DESC NULLS LAST,
            f.activity_type, f.reference_id) AS INTEGER) AS position,
       f.activity_type, f.reference_id, f.activity_date
FROM f JOIN link l ON l.employee_id = f.employee_id
WHERE l.user_id IN (SELECT user_id FROM staff_users)
"""


def user_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """Per user, own order and report counts plus the global backlog for managers."""
    t = Tables(spark, location)
    return ops.user_dashboard(t.staff_users, t.employees, t.warehouse_orders, t.reports)


USER_DASHBOARD_SQL = """
WITH link AS """ + USER_EMPLOYEE_SQL + """,
o AS (SELECT requester_id, count(*) AS n, count(*) FILTER (WHERE status = 'Pending Approval') AS p,
             count(*) FILTER (WHERE status = 'Completed') AS c, CAST(sum(total_amount) AS DECIMAL(22,2)) AS v
      FROM warehouse_orders GROUP BY 1),
r AS (SELECT author_id, count(*) AS n, count(*) FILTER (WHERE priority = 'Urgent') AS u FROM reports GROUP BY 1)
SELECT u.user_id,
       CASE WHEN l.employee_id IS NOT NULL THEN coalesce(o.n, 0) END AS total_orders,
       CASE WHEN l.employee_id IS NOT NULL THEN coalesce(o.p, 0) END AS pending_orders,
       CASE WHEN l.employee_id IS NOT NULL THEN coalesce(o.c, 0) END AS completed_orders,
       CASE WHEN l.employee_id IS NOT NULL THEN o.v END AS total_order_value,
       CASE WHEN l.employee_id IS NOT NULL THEN coalesce(r.n, 0) END AS total_reports,
       CASE WHEN l.employee_id IS NOT NULL THEN coalesce(r.u, 0) END AS urgent_reports,
       CASE WHEN u.role IN ('Director', 'Controller') THEN
            (SELECT count(*) FROM reports WHERE priority = 'Urgent' AND is_read = false) END AS unread_urgent,
       CASE WHEN u.role IN ('Director', 'Controller') THEN
            (SELECT count(*) FROM warehouse_orders WHERE status = 'Pending Approval') END AS pending_approvals
FROM staff_users u LEFT JOIN link l ON l.user_id = u.user_id
LEFT JOIN o ON o.requester_id = l.employee_id LEFT JOIN r ON r.author_id = l.employee_id
"""
