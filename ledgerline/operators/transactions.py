"""Sales-transaction reports: daily figures, sold products, search and detail.

Nested results (lines of a sale) are built per sale after the sales have been
selected: the lines are first reduced to the selected sales with a semi join,
then grouped by sale, so no group is larger than one sale's lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType,
)

from ledgerline.functions.expr import (
    avg0, count_where, money_label, pct_change, person_name, search_any, sum0, weekday_abbr,
)
from ledgerline.functions.ordering import paged, top_n
from ledgerline.sources.schemas import MONEY

HEADER = ["sale_id", "reference", "sale_date", "created_at", "client_id", "client_name",
          "client_phone", "client_type", "total_amount", "status"]


def daily_stats(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Today's revenue, clients served, counts by status and change against yesterday."""
    today = as_of.date()
    yesterday = today - dt.timedelta(days=1)
    is_today = F.col("sale_date") == F.lit(today)
    is_yesterday = F.col("sale_date") == F.lit(yesterday)
    amount = F.col("total_amount")
    agg = (sales.filter(F.col("sale_date").isin(today, yesterday))
                .agg(sum0(F.when(is_today, amount)).alias("today_revenue"),
                     F.count_distinct(F.when(is_today, F.col("client_id"))).alias("clients_served"),
                     count_where(is_today).alias("total_sales"),
                     count_where(is_today & (F.col("status") == "Completed")).alias("completed"),
                     count_where(is_today & (F.col("status") == "Validated")).alias("validated"),
                     count_where(is_today & (F.col("status") == "Draft")).alias("drafts"),
                     sum0(F.when(is_yesterday, amount)).alias("_yesterday")))
    return (agg.withColumn("percent_change", pct_change("today_revenue", "_yesterday"))
               .drop("_yesterday"))


def _line_names(items: DataFrame, sale_ids: DataFrame) -> DataFrame:
    """``products``: line names of each listed sale joined by ', ' in item order."""
    lines = items.join(sale_ids, "sale_id", "left_semi")
    return (lines.groupBy("sale_id")
                 .agg(F.array_sort(F.collect_list(F.struct("item_id", "product_name"))).alias("_l"))
                 .select("sale_id", F.array_join(F.transform("_l", lambda x: x["product_name"]), ", ")
                         .alias("products")))


def recent_sales(sales: DataFrame, items: DataFrame, as_of: dt.datetime, limit: int = 5) -> DataFrame:
    """Today's latest sales by creation time, with the names of their products.

    The top ``limit`` sales are chosen before any line is touched; their ids
    (at most ``limit`` rows) are broadcast to select the lines.
    """
    today = sales.filter(F.col("sale_date") == F.lit(as_of.date()))
    top = top_n(today.select("sale_id", "reference", "client_name", "total_amount", "status",
                             "created_at"),
                [F.col("created_at").desc_nulls_last(), F.col("sale_id").asc_nulls_last()], limit)
    names = _line_names(items, F.broadcast(top.select("sale_id")))
    return (top.join(names, "sale_id", "left")
               .select(F.col("rank").cast(IntegerType()).alias("rank"), "sale_id", "reference",
                       "client_name", "total_amount", "status", "created_at", "products"))


def weekly_performance(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Revenue per sale date from six days before today on, with weekday names."""
    start = as_of.date() - dt.timedelta(days=6)
    return (sales.filter(F.col("sale_date") >= F.lit(start))
                 .groupBy("sale_date")
                 .agg(sum0("total_amount").alias("value"))
                 .select("sale_date", weekday_abbr("sale_date").alias("day"), "value"))


def sold_selection(as_of: dt.datetime, start: dt.date | None = None, end: dt.date | None = None,
                   advisor_id: int | None = None, status: str | None = "Validated",
                   days: int = 30) -> Column:
    """Predicate of the sold-products selection.

    The inclusive date range applies only when both ends are given; otherwise
    the last ``days`` days from today on (no upper bound).
    """
    if start is not None and end is not None:
        cond = F.col("sale_date").between(F.lit(start), F.lit(end))
    else:
        cond = F.col("sale_date") >= F.lit(as_of.date() - dt.timedelta(days=days))
    if advisor_id is not None:
        cond = cond & (F.col("created_by") == advisor_id)
    if status is not None:
        cond = cond & (F.col("status") == status)
    return cond


def _empty_line() -> Column:
    """The single line listed for a sale without lines."""
    return F.array(F.struct(
        F.lit(None).cast(StringType()).alias("name"), F.lit(None).cast(StringType()).alias("code"),
        F.lit(None).cast(IntegerType()).alias("qty"), F.lit(None).cast(MONEY).alias("price"),
        F.lit(None).cast(MONEY).alias("total"), F.lit("Service").alias("tag")))


def sold_products(sales: DataFrame, items: DataFrame, articles: DataFrame, users: DataFrame,
                  as_of: dt.datetime, start: dt.date | None = None, end: dt.date | None = None,
                  advisor_id: int | None = None, status: str | None = "Validated") -> DataFrame:
    """Selected sales with advisor name and their lines tagged by article type.

    ``tag`` is the article's type, or ``Service`` for a line without a known
    article. A sale without lines carries one empty line tagged ``Service``.
    """
    chosen = sales.filter(sold_selection(as_of, start, end, advisor_id, status))
    lines = (items.join(chosen.select("sale_id"), "sale_id", "left_semi")
                  .join(articles.select("article_id", F.col("type").alias("_type")), "article_id", "left"))
    nested = (lines.groupBy("sale_id")
                   .agg(F.array_sort(F.collect_list(F.struct(
                        "item_id", F.col("product_name").alias("name"),
                        F.col("product_code").alias("code"), F.col("quantity").alias("qty"),
                        F.col("unit_price").alias("price"), F.col("total_price").alias("total"),
                        F.coalesce("_type", F.lit("Service")).alias("tag")))).alias("_lines"))
                   .select("sale_id", F.transform("_lines", lambda x: F.struct(
                        x["name"].alias("name"), x["code"].alias("code"), x["qty"].alias("qty"),
                        x["price"].alias("price"), x["total"].alias("total"),
                        x["tag"].alias("tag"))).alias("items")))
    names = users.select(F.col("user_id"), person_name().alias("advisor_name"))
    out = (chosen.select(*HEADER, "created_by")
                 .join(names, F.col("created_by") == F.col("user_id"), "left")
                 .join(nested, "sale_id", "left"))
    return out.select(*HEADER, "advisor_name", F.coalesce("items", _empty_line()).alias("items"))


def sold_products_by_day(sold: DataFrame) -> DataFrame:
    """The sold-products rows regrouped per sale date, formatted for display.

    One row per day: ISO key, a long label, the number of sales, the amount as
    ``1,590 DA`` and the day's sales with their named lines. Each day's list is
    built by one task, so this form suits bounded date ranges;
    ``sold_products`` is the flat form for large ranges.
    """
    sale = F.struct(
        F.col("created_at").alias("_created"), F.col("reference").alias("id"),
        F.date_format("created_at", "hh:mm a").alias("time"),
        F.coalesce("advisor_name", F.lit("Unknown")).alias("advisor"),
        F.col("client_name").alias("client"), F.col("client_phone").alias("phone"),
        money_label("total_amount").alias("amount"), F.col("client_type").alias("type"),
        F.col("status").alias("status"),
        F.transform(F.filter("items", lambda x: x["name"].isNotNull()), lambda x: F.struct(
            x["name"].alias("name"), F.coalesce(x["code"], F.lit("N/A")).alias("code"),
            x["qty"].alias("qty"), money_label(x["price"]).alias("price"), money_label(x["total"]).alias("total"),
            x["tag"].alias("tag"))).alias("items"))
    days = (sold.groupBy("sale_date")
                .agg(F.count(F.lit(1)).alias("count"), sum0("total_amount").alias("_amount"),
                     F.sort_array(F.collect_list(sale), asc=False).alias("_sales")))
    return days.select(
        F.date_format("sale_date", "yyyy-MM-dd").alias("date"),
        F.date_format("sale_date", "EEEE, MMMM d, yyyy").alias("label"),
        "count", money_label("_amount").alias("amount"),
        F.transform("_sales", lambda s: s.dropFields("_created")).alias("sales"))


def sold_products_kpis(sales: DataFrame, as_of: dt.datetime, start: dt.date | None = None,
                       end: dt.date | None = None, advisor_id: int | None = None,
                       status: str | None = "Validated") -> DataFrame:
    """Totals over the sold-products selection and the change against the 30 days before.

    The comparison period ``[today - 60, today - 30)`` ignores the other
    filters. Both are computed in one scan.
    """
    today = as_of.date()
    chosen = sold_selection(as_of, start, end, advisor_id, status)
    prev = ((F.col("sale_date") >= F.lit(today - dt.timedelta(days=60)))
            & (F.col("sale_date") < F.lit(today - dt.timedelta(days=30))))
    amount = F.col("total_amount")
    agg = (sales.filter(chosen | prev)
                .agg(sum0(F.when(chosen, amount)).alias("total_revenue"),
                     count_where(chosen).alias("total_sales"),
                     avg0(F.when(chosen, amount)).alias("avg_sale_value"),
                     F.count_distinct(F.when(chosen, F.col("client_id"))).alias("unique_clients"),
                     sum0(F.when(prev, amount)).alias("previous_revenue")))
    return (agg.withColumn("change", pct_change("total_revenue", "previous_revenue"))
               .withColumn("direction", F.when(F.col("change") >= 0, "up").otherwise("down")))


def sold_products_stats(sales: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Validated sales of the last ``days`` days: counts, revenue, clients, client-type split."""
    rows = sales.filter((F.col("status") == "Validated")
                        & (F.col("sale_date") >= F.lit(as_of.date() - dt.timedelta(days=days))))
    return rows.agg(F.count(F.lit(1)).alias("total_sales"),
                    sum0("total_amount").alias("total_revenue"),
                    avg0("total_amount").alias("avg_sale"),
                    F.count_distinct("client_id").alias("unique_clients"),
                    count_where(F.col("client_type") == "Professional").alias("professional_sales"),
                    count_where(F.col("client_type") == "Residential").alias("residential_sales"))


def sales_search(sales: DataFrame, items: DataFrame, q: str | None = None,
                 status: str | None = None, client_type: str | None = None,
                 start: dt.date | None = None, end: dt.date | None = None,
                 page_size: int = 20, page: int | None = None) -> DataFrame:
    """Sales whose reference or client name contains ``q``, newest first, paged.

    ``item_count`` is the number of lines. Lines are counted with a partial
    aggregate and joined to the matches only.
    """
    cond = search_any(["reference", "client_name"], q)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if client_type is not None:
        cond = cond & (F.col("client_type") == client_type)
    if start is not None:
        cond = cond & (F.col("sale_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("sale_date") <= F.lit(end))
    matches = sales.filter(cond).select("sale_id", "reference", "client_name", "created_at")
    counts = (items.join(matches.select("sale_id"), "sale_id", "left_semi")
                   .groupBy("sale_id").agg(F.count(F.lit(1)).alias("item_count")))
    with_counts = (matches.join(counts, "sale_id", "left")
                          .withColumn("item_count", F.coalesce("item_count", F.lit(0)).cast("long")))
    numbered = paged(with_counts, [F.col("created_at").desc_nulls_last(),
                                   F.col("sale_id").asc_nulls_last()], page_size, page)
    return numbered.select("sale_id", "reference", "client_name", "created_at", "item_count",
                           "position", "page", "total", "total_pages")


def sale_detail(sales: DataFrame, items: DataFrame, articles: DataFrame,
                sale_ids: DataFrame | None = None) -> DataFrame:
    """Each sale header with all its lines (plus article type and service), ``[]`` if none.

    ``sale_ids`` (a frame with ``sale_id``) restricts the result to those sales.
    """
    headers = sales if sale_ids is None else sales.join(sale_ids, "sale_id", "left_semi")
    lines = items.filter(F.col("sale_id").isNotNull())
    if sale_ids is not None:
        lines = lines.join(sale_ids, "sale_id", "left_semi")
    lines = lines.join(articles.select("article_id", F.col("type").alias("article_type"),
                                       "service"), "article_id", "left")
    line = F.struct("item_id", "sale_id", "article_id", "product_name", "product_code",
                    "quantity", "unit_price", "total_price", "created_at", "article_type", "service")
    nested = lines.groupBy("sale_id").agg(F.array_sort(F.collect_list(line)).alias("items"))
    joined = headers.join(nested, "sale_id", "left")
    empty = F.array().cast(nested.schema["items"].dataType)
    return joined.select(*[c for c in sales.columns], F.coalesce("items", empty).alias("items"))


EXPORTED_SALE = StructType([
    StructField("sale_id", LongType()), StructField("reference", StringType()),
    StructField("total_amount", MONEY),
    StructField("items", ArrayType(StructType([
        StructField("item_id", LongType()), StructField("product_name", StringType()),
        StructField("quantity", IntegerType()), StructField("total_price", MONEY),
    ]))),
])


def read_sale_details_json(spark, location: str) -> DataFrame:
    """Read exported sale details back with a declared schema."""
    return spark.read.schema(EXPORTED_SALE).json(location)
