"""Sale totals kept equal to the sum of their lines, and new lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerline.functions.ordering import global_position
from ledgerline.operators.changes.common import ChangeResult, decision, first_reason, update_rows
from ledgerline.sources.schemas import MONEY, SUM_MONEY


def line_totals(items: DataFrame) -> DataFrame:
    """Per sale id: the sum of its lines' ``total_price`` (every line counts, repeats too)."""
    return (items.filter(F.col("sale_id").isNotNull())
                 .groupBy("sale_id").agg(F.sum("total_price").cast(SUM_MONEY).alias("_lines_total")))


def recompute_sale_totals(sales: DataFrame, items: DataFrame,
                          touched: DataFrame | None = None) -> ChangeResult:
    """Set ``total_amount`` of every sale with lines (or of the ``touched`` sale ids)
    to the sum of its lines; other sales keep their stored total. A touched sale
    that has lost its last line comes to 0.

    ``summary`` lists the touched sales with the new and previous totals and
    whether the stored total changes (a NULL stored total counts as changed).
    """
    totals = line_totals(items)
    if touched is not None:
        totals = touched.select("sale_id").distinct().join(totals, "sale_id", "left").fillna(0, "_lines_total")
    joined = sales.join(totals, "sale_id")
    summary = joined.select(
        "sale_id", F.col("_lines_total").alias("total_amount"),
        F.col("total_amount").alias("previous"),
        F.coalesce(F.col("_lines_total") != F.col("total_amount"), F.lit(True)).alias("changed"))
    snapshot = update_rows(sales, totals, "sale_id", {"total_amount": F.col("_lines_total")})
    decisions = summary.select(F.col("sale_id").alias("seq"), F.lit("sale").alias("target"),
                               F.lit("recompute_total").alias("action"),
                               *decision(F.lit(True), F.lit("")))
    return ChangeResult(summary=summary, snapshot=snapshot, decisions=decisions)


def add_sale_items(sales: DataFrame, items: DataFrame, articles: DataFrame,
                   new_lines: DataFrame, first_item_id: int | None = None) -> ChangeResult:
    """Append lines (``seq``, ``sale_id``, ``article_id``, ``quantity``) priced from
    their articles, then refresh the totals of the sales they touch.

    A line needs a known sale and an active article; a missing quantity means
    1. Name and unit price are the article's current ones. New item ids follow
    the largest existing one in ``seq`` order.
    """
    lines = new_lines.dropDuplicates(["seq"])
    arts = articles.select("article_id", F.col("name").alias("_name"),
                           F.col("price").alias("_price"), F.col("is_active").alias("_active"))
    known_sales = sales.select("sale_id", F.lit(True).alias("_sale"))
    ev = lines.join(known_sales, "sale_id", "left").join(arts, "article_id", "left")
    has_sale = F.coalesce(F.col("_sale"), F.lit(False))
    active = F.coalesce(F.col("_active"), F.lit(False))
    qty = F.coalesce(F.col("quantity"), F.lit(1))
    qty_ok = qty > 0
    ok = has_sale & active & qty_ok
    decided = ev.select("*", *decision(ok, first_reason(
        (~has_sale, "unknown sale"), (~active, "unknown or inactive article"),
        (~qty_ok, "quantity must be positive"))))
    decisions = decided.select("seq", F.lit("sale_item").alias("target"),
                               F.lit("add").alias("action"), "accepted", "reason")
    accepted = decided.filter(F.col("accepted"))
    base = items.agg(F.coalesce(F.max("item_id"), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1))
    numbered = (global_position(accepted, ["seq"], name="_n").withColumn("_one", F.lit(1))
                .join(F.broadcast(base), "_one"))
    new_items = numbered.select(
        (F.col("_base") + F.col("_n")).alias("item_id"), "sale_id", "article_id",
        F.col("_name").alias("product_name"), F.col("article_id").alias("product_code"),
        qty.cast(IntegerType()).alias("quantity"), F.col("_price").alias("unit_price"),
        (qty * F.col("_price")).cast(MONEY).alias("total_price"),
        F.col("ts").alias("created_at") if "ts" in new_lines.columns
        else F.lit(None).cast("timestamp_ntz").alias("created_at"))
    all_items = items.unionByName(new_items)
    refreshed = recompute_sale_totals(sales, all_items, touched=new_items)
    return ChangeResult(summary=refreshed.summary, snapshot=refreshed.snapshot, decisions=decisions,
                        extra={"sale_items": all_items, "new_items": new_items})
