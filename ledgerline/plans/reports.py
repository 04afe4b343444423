"""Report visibility and listing jobs, with SQL stating the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports as ops
from ledgerline.plans.workforce import USER_EMPLOYEE_SQL
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Tables, publish_outputs


def _summary(spark: SparkSession, location: str):
    t = Tables(spark, location)
    return t.reports, ops.summary_scope(ops.viewers(t.staff_users, t.employees))


def _listing(spark: SparkSession, location: str):
    t = Tables(spark, location)
    return t.reports, ops.list_scope(ops.viewers(t.staff_users, t.employees))


# Viewers in summary scope with the reports each may see.
SUMMARY_PAIRS_SQL = """
WITH v AS (SELECT u.user_id, u.role, l.employee_id FROM staff_users u
           LEFT JOIN """ + USER_EMPLOYEE_SQL + """ l ON l.user_id = u.user_id),
vs AS (SELECT * FROM v WHERE role = 'Director' OR employee_id IS NOT NULL),
pairs AS (SELECT vs.user_id, r.* FROM vs JOIN reports r
          ON vs.role = 'Director' OR (vs.role IS DISTINCT FROM 'Director' AND r.author_id = vs.employee_id))
"""

LIST_PAIRS_SQL = """
WITH v AS (SELECT u.user_id, u.role, l.employee_id FROM staff_users u
           LEFT JOIN """ + USER_EMPLOYEE_SQL + """ l ON l.user_id = u.user_id),
vs AS (SELECT * FROM v WHERE role IS DISTINCT FROM 'Controller' OR employee_id IS NOT NULL),
pairs AS (SELECT vs.user_id, r.* FROM vs JOIN reports r
          ON vs.role IS DISTINCT FROM 'Controller' OR r.author_id = vs.employee_id)
"""


def visible_reports(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Every (user, report) pair visible under the listing policy.

    Viewers who are refused because they have no employee record are written
    as ``refused_viewers``.
    """
    t = Tables(spark, location)
    viewers = ops.viewers(t.staff_users, t.employees)
    scoped = ops.list_scope(viewers)
    publish_outputs(spark, out or scratch_path(spark, "visible-reports"),
                    {"refused_viewers": ops.refused_viewers(viewers, scoped)})
    return ops.visible_reports(t.reports, scoped)


VISIBLE_REPORTS_SQL = LIST_PAIRS_SQL + "SELECT user_id, report_id FROM pairs"


def report_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per viewer, report counts in summary scope."""
    reports, scoped = _summary(spark, location)
    return ops.report_stats(reports, scoped)


REPORT_COUNTS_SQL = """
WITH v AS (SELECT u.user_id, u.role, l.employee_id FROM staff_users u
           LEFT JOIN """ + USER_EMPLOYEE_SQL + """ l ON l.user_id = u.user_id),
vs AS (SELECT * FROM v WHERE role = 'Director' OR employee_id IS NOT NULL)
SELECT vs.user_id, count(r.report_id) AS total_reports,
       count(r.report_id) FILTER (WHERE r.is_read = false) AS unread_reports,
       count(r.report_id) FILTER (WHERE r.priority = 'Urgent') AS urgent_reports,
       count(r.report_id) FILTER (WHERE r.priority = 'Urgent' AND r.is_read = false) AS urgent_unread
FROM vs LEFT JOIN reports r
  ON vs.role = 'Director' OR (vs.role IS DISTINCT FROM 'Director' AND r.author_id = vs.employee_id)
GROUP BY vs.user_id
"""


def urgent_reports(spark: SparkSession, location: str) -> DataFrame:
    """Per viewer, urgent unread reports in summary scope, latest first."""
    reports, scoped = _summary(spark, location)
    return ops.urgent_reports(reports, scoped)


URGENT_UNREAD_SQL = SUMMARY_PAIRS_SQL + """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY report_date DESC NULLS LAST,
                                   report_time DESC NULLS LAST, report_id) AS position,
       report_id, title, report_date, report_time
FROM pairs WHERE priority = 'Urgent' AND is_read = false
"""


def report_departments(spark: SparkSession, location: str) -> DataFrame:
    """Per viewer, distinct departments in summary scope."""
    reports, scoped = _summary(spark, location)
    return ops.report_departments(reports, scoped)


DEPARTMENTS_SQL = SUMMARY_PAIRS_SQL + """
SELECT user_id, department,
       row_number() OVER (PARTITION BY user_id ORDER BY department COLLATE "C" NULLS LAST) AS position
FROM (SELECT DISTINCT user_id, department FROM pairs)
"""


def report_categories(spark: SparkSession, location: str) -> DataFrame:
    """Per viewer, distinct categories in summary scope."""
    reports, scoped = _summary(spark, location)
    return ops.report_categories(reports, scoped)


CATEGORIES_SQL = SUMMARY_PAIRS_SQL + """
SELECT user_id, category,
       row_number() OVER (PARTITION BY user_id ORDER BY category COLLATE "C" NULLS LAST) AS position
FROM (SELECT DISTINCT user_id, category FROM pairs)
"""


def report_search(spark: SparkSession, location: str) -> DataFrame:
    """Per viewer, listed reports matching 'stock', latest first."""
    reports, scoped = _listing(spark, location)
    return ops.report_search(reports, scoped, q="stock")


REPORT_SEARCH_SQL = LIST_PAIRS_SQL + """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY report_date DESC NULLS LAST,
                                   report_time DESC NULLS LAST, report_id) AS position,
       report_id, title, report_date, priority
FROM pairs
WHERE contains(lower(title), 'stock') OR contains(lower(summary), 'stock')
   OR contains(lower(full_content), 'stock') OR contains(lower(author_name), 'stock')
   OR contains(lower(department), 'stock') OR contains(lower(category), 'stock')
"""
