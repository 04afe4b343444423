"""Sale status transitions: validate (Draft -> Validated), complete (Validated -> Completed).

Transitions only move forward, so each sale's accepted events can be found
with two partial aggregates instead of replaying events one by one: the first
``validate`` of a Draft sale, then the first ``complete`` after it (or the
first ``complete`` of a sale already Validated). Everything else is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerline.operators.changes.common import (
    ChangeResult, changes_for, decision, first_reason, update_rows,
)


def apply_sale_events(sales: DataFrame, log: DataFrame, stage=None) -> ChangeResult:
    """Apply validate and complete events to sale headers in ``seq`` order per sale.

    ``stage`` (a function of a DataFrame) keeps the decided events, which every
    output reads.
    """
    stage = stage or (lambda df: df)
    events = changes_for(log, "sale").select("seq", "ts", "actor_id", "action", "sale_id")
    state = sales.select("sale_id", F.col("status").alias("_s0"), F.lit(True).alias("_known"))
    ev = events.join(state, "sale_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    draft = F.col("_s0") == "Draft"
    validated = F.col("_s0") == "Validated"
    first_validate = (ev.filter(known & draft & (F.col("action") == "validate"))
                        .groupBy("sale_id").agg(F.min("seq").alias("_v")))
    ev = ev.join(first_validate, "sale_id", "left")
    completes = known & (F.col("action") == "complete") & (
        (draft & F.col("_v").isNotNull() & (F.col("seq") > F.col("_v"))) | validated)
    first_complete = ev.filter(completes).groupBy("sale_id").agg(F.min("seq").alias("_c"))
    ev = ev.join(first_complete, "sale_id", "left")
    accepted = (F.col("seq") == F.col("_v")) | (F.col("seq") == F.col("_c"))
    reason = first_reason(
        (~known, "unknown sale"),
        (~F.coalesce(F.col("action").isin("validate", "complete"), F.lit(False)), "unknown action"),
        (F.lit(True), "transition not allowed from the current status"))
    decided = stage(ev.select("seq", "ts", "actor_id", "action", "sale_id", known.alias("_known"),
                              "_v", "_c", *decision(accepted, reason)))
    decisions = decided.select("seq", F.lit("sale").alias("target"), "action", "accepted", "reason")

    per_sale = (decided.filter(F.col("_known"))
                       .groupBy("sale_id")
                       .agg(F.count_if(F.col("accepted")).cast(IntegerType()).alias("accepted_events"),
                            F.count_if(~F.col("accepted")).cast(IntegerType()).alias("rejected_events"),
                            F.max(F.when(F.col("seq") == F.col("_v"), F.col("ts"))).alias("_v_ts"),
                            F.max(F.when(F.col("seq") == F.col("_v"), F.col("actor_id"))).alias("_v_by"),
                            F.max(F.when(F.col("seq") == F.col("_c"), F.col("ts"))).alias("_c_ts"),
                            F.max_by("ts", F.when(F.col("accepted"), F.col("seq"))).alias("_last_ts")))
    touched = sales.join(per_sale, "sale_id")
    new_status = (F.when(F.col("_c_ts").isNotNull(), F.lit("Completed"))
                   .when(F.col("_v_ts").isNotNull(), F.lit("Validated"))
                   .otherwise(F.col("status")))
    values = {"status": new_status,
              "validated_at": F.coalesce("_v_ts", "validated_at"),
              "validated_by": F.when(F.col("_v_ts").isNotNull(), F.col("_v_by")).otherwise(F.col("validated_by")),
              "completed_at": F.coalesce("_c_ts", "completed_at"),
              "updated_at": F.coalesce("_last_ts", "updated_at")}
    updated = touched.withColumns(values)
    summary = updated.select("sale_id", "status", "validated_at", "validated_by", "completed_at",
                             "updated_at", "accepted_events", "rejected_events")
    snapshot = update_rows(sales, per_sale, "sale_id", values)
    return ChangeResult(summary=summary, snapshot=snapshot, decisions=decisions)
