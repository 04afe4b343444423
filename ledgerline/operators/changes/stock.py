"""Stock movements: set, add and subtract (floored at zero at every step).

Every movement is a function ``x -> max(x + a, b)``: add q is (q, none),
subtract q is (-q, 0) and set q is (-BIG, q), where BIG exceeds any stock
level. Such functions compose associatively, so the stock after each movement
follows from two running aggregates per article: S, the running sum of ``a``,
and M, the running maximum of ``b - S``; the stock is ``S + max(x0, M)`` with
``x0`` the opening stock (NULL as 0). Both running aggregates are keyed scans,
so a heavily moved article is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerline.functions.ordering import keyed_scan, seq_slice
from ledgerline.operators.changes.common import (
    ChangeResult, changes_for, decision, first_reason, replace_rows,
)

MOVES = ("set", "add", "subtract")
_BIG = 10 ** 18
_WIDE = "decimal(38,0)"


def apply_stock_movements(articles: DataFrame, log: DataFrame, stage=None) -> ChangeResult:
    """Apply stock movements to active articles in ``seq`` order per article.

    ``stage`` (a function of a DataFrame) keeps the decided movements and the
    stock after each, which several outputs read.
    """
    stage = stage or (lambda df: df)
    moves = changes_for(log, "article").select("seq", "ts", "actor_id", "action", "article_id",
                                               "quantity")
    state = articles.select("article_id", F.col("stock").alias("_stock0"),
                            F.col("is_active").alias("_active"), F.lit(True).alias("_known"))
    ev = moves.join(state, "article_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    active = known & F.coalesce(F.col("_active"), F.lit(False))
    qty_ok = F.coalesce(F.col("quantity") != 0, F.lit(False))
    op_ok = F.coalesce(F.col("action").isin(*MOVES), F.lit(False))
    ok = active & qty_ok & op_ok
    reason = first_reason((~known, "unknown article"), (~active, "inactive article"),
                          (~qty_ok, "missing or zero quantity"), (~op_ok, "unknown operation"))
    decided = stage(ev.select("*", *decision(ok, reason)))
    decisions = decided.select("seq", F.lit("article").alias("target"), "action", "accepted", "reason")

    q = F.col("quantity").cast(_WIDE)
    applied = decided.filter(F.col("accepted")).withColumns({
        "_a": F.when(F.col("action") == "add", q).when(F.col("action") == "subtract", -q)
               .otherwise(F.lit(-_BIG).cast(_WIDE)),
        "_b": F.when(F.col("action") == "subtract", F.lit(0).cast(_WIDE))
               .when(F.col("action") == "set", q)})
    applied = keyed_scan(applied, ["article_id"], ["seq"], "_a", "sum", "_S", slices=seq_slice())
    applied = keyed_scan(applied, ["article_id"], ["seq"], F.col("_b") - F.col("_S"), "max", "_M",
                         slices=seq_slice())
    x0 = F.coalesce(F.col("_stock0"), F.lit(0)).cast(_WIDE)
    applied = stage(applied.withColumn(
        "_stock", (F.col("_S") + F.greatest(x0, F.coalesce("_M", x0))).cast(IntegerType())))
    rejected_per = (decided.filter(known & ~F.col("accepted")).groupBy("article_id")
                           .agg(F.count(F.lit(1)).cast(IntegerType()).alias("rejected_moves")))
    per_article = (applied.groupBy("article_id")
                          .agg(F.max_by("_stock", "seq").alias("_final"),
                               F.max_by("ts", "seq").alias("_ts"),
                               F.count(F.lit(1)).cast(IntegerType()).alias("accepted_moves"))
                          .join(rejected_per, "article_id", "left")
                          .withColumn("rejected_moves", F.coalesce("rejected_moves", F.lit(0))))
    touched = articles.join(per_article, "article_id")
    updated = touched.withColumn("stock", F.col("_final")).withColumn("updated_at", F.col("_ts"))
    summary = updated.select("article_id", "stock", "updated_at", "accepted_moves", "rejected_moves")
    snapshot = replace_rows(articles, updated.select(*articles.columns), "article_id")
    return ChangeResult(summary=summary, snapshot=snapshot, decisions=decisions)
