"""Sales analytics over sale headers.

Every function takes the ``sale_headers`` DataFrame (and dimensions where
needed) plus parameters and returns a lazy DataFrame. Year and month filters
are written as date ranges so that they reach the Parquet scan and prune
month partitions; aggregates are conditional sums in a single pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from ledgerline.functions.expr import (
    avg0, avg_double, count_where, in_month, in_year, month_abbr, month_bounds,
    pct_change, person_name, previous_month, sum0, sum_money,
)
from ledgerline.functions.ordering import global_position, keyed_position, top_n, top_n_per_key
from ledgerline.sources.schemas import SUM_MONEY


def sales_by_period(sales: DataFrame, year: int | None = None, month: int | None = None,
                    limit: int | None = None) -> DataFrame:
    """Sales of a year, a month, or a month of every year, newest sale date first.

    ``position`` numbers the rows by sale date descending, then sale id.
    ``limit`` keeps only the first rows (the year-only listing uses 100).
    """
    if year is None:
        cond = F.lit(True) if month is None else F.month("sale_date") == month
    else:
        cond = in_year("sale_date", year) if month is None else in_month("sale_date", year, month)
    rows = sales.filter(cond).select(
        "sale_id", "reference", "client_name", "total_amount", "status", "sale_date")
    order = [F.col("sale_date").desc_nulls_last(), F.col("sale_id").asc_nulls_last()]
    if limit is not None:
        return top_n(rows, order, limit, name="position")
    return global_position(rows, order).withColumn("position", F.col("position").cast(IntegerType()))


def sales_monthly_totals(sales: DataFrame, year: int) -> DataFrame:
    """Per month of ``year`` with sales: number of sales and their summed amount."""
    return (sales.filter(in_year("sale_date", year))
                 .groupBy(F.month("sale_date").cast(IntegerType()).alias("month"))
                 .agg(F.count(F.lit(1)).alias("count"), sum_money("total_amount").alias("total")))


def sales_summary(sales: DataFrame, year: int) -> DataFrame:
    """One row for ``year``: count, revenue, average sale, distinct clients."""
    return (sales.filter(in_year("sale_date", year))
                 .agg(F.count(F.lit(1)).alias("total_sales"),
                      sum0("total_amount").alias("total_revenue"),
                      avg0("total_amount").alias("average_sale"),
                      F.count_distinct("client_id").alias("unique_clients")))


def sales_month_comparison(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Revenue of a calendar month against the month before, with the change in percent.

    Both months are read in one scan of a two-month date range.
    """
    py, pm = previous_month(year, month)
    start, _ = month_bounds(py, pm)
    _, end = month_bounds(year, month)
    cur = in_month("sale_date", year, month)
    prev = in_month("sale_date", py, pm)
    return (sales.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
                 .agg(sum0(F.when(cur, F.col("total_amount"))).alias("current"),
                      sum0(F.when(prev, F.col("total_amount"))).alias("previous"))
                 .withColumn("change", pct_change("current", "previous")))


def sales_trend(sales: DataFrame, as_of: dt.datetime, months: int = 12) -> DataFrame:
    """Trailing monthly revenue split by the client type copied on the sale.

    Professional clients count as subscription revenue and Residential ones as
    hardware revenue. The window starts ``months`` months before today and has
    no upper bound; the oldest ``months`` calendar months are kept.
    """
    today = as_of.date()
    start = F.add_months(F.lit(today), -months)
    amount = F.col("total_amount")
    monthly = (sales.filter(F.col("sale_date") >= start)
                    .groupBy(F.year("sale_date").cast(IntegerType()).alias("year"),
                             F.month("sale_date").alias("month_no"))
                    .agg(sum0(F.when(F.col("client_type") == "Professional", amount))
                         .alias("subscription_revenue"),
                         sum0(F.when(F.col("client_type") == "Residential", amount))
                         .alias("hardware_revenue")))
    kept = monthly.orderBy("year", "month_no").limit(months)
    return kept.select(
        "year", month_abbr(F.make_date("year", "month_no", F.lit(1))).alias("month"),
        "subscription_revenue", "hardware_revenue")


def sales_by_advisor(sales: DataFrame, limit: int = 20, advisor_id: int | None = None,
                     status: str | None = None) -> DataFrame:
    """For every sale creator, the ``limit`` most recently created sales."""
    rows = sales.filter(F.col("created_by").isNotNull())
    if advisor_id is not None:
        rows = rows.filter(F.col("created_by") == advisor_id)
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    ranked = top_n_per_key(
        rows.select("created_by", "sale_id", "reference", "created_at", "total_amount", "status"),
        ["created_by"], [F.col("created_at").desc_nulls_last(), F.col("sale_id").asc_nulls_last()],
        limit)
    return ranked.select("created_by", F.col("rank").cast(IntegerType()).alias("rank"),
                         "sale_id", "reference", "created_at", "total_amount", "status")


def sales_by_client(sales: DataFrame, client_id: int | None = None) -> DataFrame:
    """Every client's full sales history, newest sale date first (NULL dates last)."""
    rows = sales.filter(F.col("client_id").isNotNull())
    if client_id is not None:
        rows = rows.filter(F.col("client_id") == client_id)
    rows = rows.select("client_id", "sale_id", "reference", "sale_date", "total_amount", "status")
    numbered = keyed_position(
        rows, ["client_id"], [F.col("sale_date").desc_nulls_last(), F.col("sale_id").asc_nulls_last()])
    return numbered.select("client_id", "position", "sale_id", "reference", "sale_date",
                           "total_amount", "status")


def completed_monthly_revenue(sales: DataFrame, year: int) -> DataFrame:
    """Revenue and count of Completed sales per month of ``year``."""
    return (sales.filter(in_year("sale_date", year) & (F.col("status") == "Completed"))
                 .groupBy(F.month("sale_date").cast(IntegerType()).alias("month"))
                 .agg(sum0("total_amount").alias("revenue"),
                      F.count(F.lit(1)).alias("sales_count"),
                      F.min("sale_date").alias("_any_date"))
                 .select("month", month_abbr("_any_date").alias("month_name"),
                         "revenue", "sales_count"))


def top_clients(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Clients with the highest Completed revenue, grouped by the details copied on the sale."""
    groups = (sales.filter(F.col("status") == "Completed")
                   .groupBy("client_id", "client_name", "client_type")
                   .agg(F.count(F.lit(1)).alias("total_sales"),
                        sum_money("total_amount").alias("total_revenue")))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("client_id").asc_nulls_last(),
             F.col("client_name").asc_nulls_last(), F.col("client_type").asc_nulls_last()]
    ranked = top_n(groups, order, limit)
    return ranked.select(F.col("rank").cast(IntegerType()).alias("rank"), "client_id",
                         "client_name", "client_type", "total_sales", "total_revenue")


def advisor_performance(sales: DataFrame, users: DataFrame, year: int | None = None,
                        month: int | None = None) -> DataFrame:
    """Per sale creator (any role, NULL included): counts, revenue and average sale.

    Sales are aggregated first and only then joined to the users, so the join
    sees one row per creator. ``month`` applies only together with ``year``.
    """
    rows = sales
    if year is not None:
        rows = rows.filter(in_year("sale_date", year) if month is None
                           else in_month("sale_date", year, month))
    per_creator = (rows.groupBy(F.col("created_by").alias("advisor_id"))
                       .agg(F.count(F.lit(1)).alias("total_sales"),
                            count_where(F.col("status") == "Completed").alias("completed_sales"),
                            sum_money("total_amount").alias("total_revenue"),
                            avg_double("total_amount").alias("average_sale")))
    names = users.select(F.col("user_id"), person_name().alias("advisor_name"))
    joined = per_creator.join(names, per_creator["advisor_id"] == names["user_id"], "left")
    return joined.select("advisor_id", "advisor_name", "total_sales", "completed_sales",
                         "total_revenue", "average_sale")


def sales_dashboard(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """This month's sales, revenue and clients with last month's revenue and the change."""
    today = as_of.date()
    py, pm = previous_month(today.year, today.month)
    start, _ = month_bounds(py, pm)
    _, end = month_bounds(today.year, today.month)
    this = in_month("sale_date", today.year, today.month)
    last = in_month("sale_date", py, pm)
    return (sales.filter((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
                 .agg(count_where(this).alias("sales"),
                      sum0(F.when(this, F.col("total_amount"))).alias("revenue"),
                      F.count_distinct(F.when(this, F.col("client_id"))).alias("clients"),
                      sum0(F.when(last, F.col("total_amount"))).alias("last_month_revenue"))
                 .withColumn("change", pct_change("revenue", "last_month_revenue")))


def monthly_revenue_table(sales: DataFrame) -> DataFrame:
    """The stored monthly revenue table, built from the sales.

    One row per (``Mon``, year): subscription revenue from Professional
    clients, hardware revenue from Residential clients, and their total.
    """
    amount = F.col("total_amount")
    return (sales.filter(F.col("sale_date").isNotNull())
                 .groupBy(F.year("sale_date").cast(IntegerType()).alias("year"),
                          month_abbr("sale_date").alias("month"))
                 .agg(sum0(F.when(F.col("client_type") == "Professional", amount))
                      .alias("subscription_revenue"),
                      sum0(F.when(F.col("client_type") == "Residential", amount))
                      .alias("hardware_revenue"))
                 .withColumn("total_revenue",
                             (F.col("subscription_revenue") + F.col("hardware_revenue")).cast(SUM_MONEY)))


def monthly_revenue_lookup(revenue_table: DataFrame, periods: DataFrame) -> DataFrame:
    """Stored total revenue for each requested (``month``, ``year``); 0 when absent.

    ``periods`` has columns ``month`` (``Jan``…) and ``year``.
    """
    stored = revenue_table.select("month", "year", "total_revenue")
    joined = periods.join(stored, ["month", "year"], "left")
    return joined.select("year", "month",
                         F.coalesce("total_revenue", F.lit(0)).cast(SUM_MONEY).alias("total_revenue"))


def approx_sales_summary(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Monthly count, revenue and a HyperLogLog++ estimate of distinct clients.

    The estimate needs a fixed few kilobytes per group whatever the number of
    clients, so it scales to histories where exact distinct counts would have
    to shuffle every (month, client) pair.
    """
    return (sales.filter(F.col("sale_date").isNotNull())
                 .groupBy(F.year("sale_date").cast(IntegerType()).alias("year"),
                          F.month("sale_date").cast(IntegerType()).alias("month"))
                 .agg(F.count(F.lit(1)).alias("sales"),
                      sum0("total_amount").alias("revenue"),
                      F.approx_count_distinct("client_id", relative_error)
                       .cast(DoubleType()).alias("approx_clients")))


def protocol_compliance(sales: DataFrame) -> DataFrame:
    """Share of sales that used the recommendation protocol, in whole percent."""
    agg = sales.agg(F.count(F.lit(1)).alias("total_sales"),
                    count_where(F.col("used_recommendations")).alias("compliant_sales"))
    pct = F.round(F.col("compliant_sales").cast("decimal(38,6)") * 100 / F.col("total_sales"), 0)
    return agg.withColumn(
        "compliance_percent",
        F.when(F.col("total_sales") > 0, pct).otherwise(F.lit(0)).cast(IntegerType()))


def sales_status_totals(sales: DataFrame) -> DataFrame:
    """Whole-table sales amount and counts of Completed, Validated and Draft sales."""
    return sales.agg(sum0("total_amount").alias("total_sales"),
                     count_where(F.col("status") == "Completed").alias("completed_count"),
                     count_where(F.col("status") == "Validated").alias("validated_count"),
                     count_where(F.col("status") == "Draft").alias("draft_count"))

