"""Workforce: head counts, staff search, tenure, activity feeds and dashboards.

A user's employee record is the one with the lowest ``employee_id`` among
those linked to the user (a few users have two).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from ledgerline.functions.expr import count_where, search_any, sum_money
from ledgerline.functions.ordering import global_position, top_n_per_key


def employee_stats(employees: DataFrame) -> DataFrame:
    """Head counts by status and role."""
    return employees.agg(
        F.count(F.lit(1)).alias("total_employees"),
        count_where(F.col("status") == "Active").alias("active_employees"),
        count_where(F.col("status") == "On leave").alias("on_leave"),
        count_where(F.col("role") == "Agent").alias("agents"),
        count_where(F.col("role") == "Advisor").alias("advisors"),
        count_where(F.col("role") == "Controller").alias("controllers"),
        count_where(F.col("role") == "Director").alias("directors"))


def employee_search(employees: DataFrame, q: str | None = None, role: str | None = None,
                    status: str | None = None) -> DataFrame:
    """Employees matching ``q`` in name, email, phone or id, by full name."""
    cond = search_any(["full_name", "email", "phone", "employee_id"], q)
    if role is not None:
        cond = cond & (F.col("role") == role)
    if status is not None:
        cond = cond & (F.col("status") == status)
    rows = employees.filter(cond).select("employee_id", "full_name", "email", "role", "status")
    return global_position(rows, [F.col("full_name").asc_nulls_last(),
                                  F.col("employee_id").asc_nulls_last()])


def employee_tenure(employees: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Completed years of service of every Active employee on the day of ``as_of``."""
    years = F.timestamp_diff("YEAR", F.col("hiring_date").cast("timestamp_ntz"),
                             F.lit(as_of.date()).cast("timestamp_ntz"))
    return (employees.filter(F.col("status") == "Active")
                     .select("employee_id", "full_name", "hiring_date",
                             years.cast(IntegerType()).alias("years_of_service")))


def user_employee(employees: DataFrame) -> DataFrame:
    """``user_id`` -> ``employee_id``: the lowest employee id linked to each user."""
    return (employees.filter(F.col("user_id").isNotNull())
                     .groupBy("user_id").agg(F.min("employee_id").alias("employee_id")))


def user_activity(users: DataFrame, employees: DataFrame, orders: DataFrame,
                  reports: DataFrame, per_kind: int = 10) -> DataFrame:
    """Per user, the latest ``per_kind`` orders and latest ``per_kind`` reports of
    their employee, merged newest first."""
    link = user_employee(employees).join(users.select("user_id"), "user_id", "left_semi")
    latest_orders = top_n_per_key(
        orders.filter(F.col("requester_id").isNotNull())
              .select(F.col("requester_id").alias("employee_id"), "order_id", "created_at"),
        ["employee_id"], [F.col("created_at").desc_nulls_last(), F.col("order_id")], per_kind)
    latest_reports = top_n_per_key(
        reports.filter(F.col("author_id").isNotNull())
               .select(F.col("author_id").alias("employee_id"), "report_id", "created_at"),
        ["employee_id"], [F.col("created_at").desc_nulls_last(), F.col("report_id")], per_kind)
    feed = (latest_orders.select("employee_id", F.lit("order_created").alias("activity_type"),
                                 F.col("order_id").alias("reference_id"),
                                 F.col("created_at").alias("activity_date"))
            .unionByName(latest_reports.select(
                "employee_id", F.lit("report_created").alias("activity_type"),
                F.col("report_id").cast(StringType()).alias("reference_id"),
                F.col("created_at").alias("activity_date"))))
    per_user = feed.join(link, "employee_id")
    ranked = top_n_per_key(per_user, ["user_id"], [
        F.col("activity_date").desc_nulls_last(), F.col("activity_type"), F.col("reference_id")],
        2 * per_kind, name="position")
    return ranked.select("user_id", F.col("position").cast(IntegerType()).alias("position"),
                         "activity_type", "reference_id", "activity_date")


def user_dashboard(users: DataFrame, employees: DataFrame, orders: DataFrame,
                   reports: DataFrame) -> DataFrame:
    """Per user: own order and report counts (NULL without an employee record),
    plus the global approval backlog for Directors and Controllers."""
    link = user_employee(employees)
    own_orders = (orders.filter(F.col("requester_id").isNotNull())
                        .groupBy(F.col("requester_id").alias("employee_id"))
                        .agg(F.count(F.lit(1)).alias("total_orders"),
                             count_where(F.col("status") == "Pending Approval").alias("pending_orders"),
                             count_where(F.col("status") == "Completed").alias("completed_orders"),
                             sum_money("total_amount").alias("total_order_value")))
    own_reports = (reports.filter(F.col("author_id").isNotNull())
                          .groupBy(F.col("author_id").alias("employee_id"))
                          .agg(F.count(F.lit(1)).alias("total_reports"),
                               count_where(F.col("priority") == "Urgent").alias("urgent_reports")))
    # Two one-row global totals, attached to every user through a constant key.
    unread = (reports.agg(count_where((F.col("priority") == "Urgent") & ~F.col("is_read"))
                          .alias("_unread_urgent")).withColumn("_one", F.lit(1)))
    pending = (orders.agg(count_where(F.col("status") == "Pending Approval")
                          .alias("_pending_approvals")).withColumn("_one", F.lit(1)))
    backlog = unread.join(pending, "_one")
    base = (users.select("user_id", "role").join(link, "user_id", "left")
                 .join(own_orders, "employee_id", "left").join(own_reports, "employee_id", "left")
                 .withColumn("_one", F.lit(1))
                 .join(F.broadcast(backlog), "_one"))
    has_emp = F.col("employee_id").isNotNull()
    zero = F.lit(0).cast(LongType())

    def own(column):
        return F.when(has_emp, F.coalesce(column, zero))

    manager = F.col("role").isin("Director", "Controller")
    return base.select(
        "user_id", own(F.col("total_orders")).alias("total_orders"),
        own(F.col("pending_orders")).alias("pending_orders"),
        own(F.col("completed_orders")).alias("completed_orders"),
        F.when(has_emp, F.col("total_order_value")).alias("total_order_value"),
        own(F.col("total_reports")).alias("total_reports"),
        own(F.col("urgent_reports")).alias("urgent_reports"),
        F.when(manager, F.col("_unread_urgent")).alias("unread_urgent"),
        F.when(manager, F.col("_pending_approvals")).alias("pending_approvals"))
