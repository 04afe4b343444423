"""Purchase-order events: status changes and signatures.

Any valid status may follow any other, so every valid status event is
accepted. A signature needs the order to be Arrived at that moment: the
events are cut into segments that each start at a status event (segment 0
starts with the stored status), and within a segment whose status is Arrived
only the first signature by an actor with an employee record is accepted (it
makes the order Completed, so later signatures of the segment find it
Completed). Segment numbers are a keyed running count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ordering import keyed_scan, seq_slice
from ledgerline.operators.changes.common import (
    ChangeResult, changes_for, decision, first_reason, replace_rows,
)
from ledgerline.operators.procurement import ORDER_STATUSES
from ledgerline.operators.workforce import user_employee


def apply_order_events(orders: DataFrame, employees: DataFrame, log: DataFrame,
                       stage=None) -> ChangeResult:
    """Apply status and sign events to warehouse orders in ``seq`` order per order.

    ``stage`` (a function of a DataFrame) keeps the decided candidate events,
    which several outputs read.
    """
    stage = stage or (lambda df: df)
    events = changes_for(log, "order").select("seq", "ts", "actor_id", "action", "order_id",
                                              "status", "arrived_date")
    state = orders.select("order_id", F.col("status").alias("_s0"), F.lit(True).alias("_known"))
    signers = user_employee(employees).select(F.col("user_id").alias("actor_id"),
                                              F.col("employee_id").alias("_emp"))
    ev = events.join(state, "order_id", "left").join(signers, "actor_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    is_status = known & (F.col("action") == "status")
    valid_status = is_status & F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
    is_sign = known & (F.col("action") == "sign")
    ev = ev.withColumns({"_vs": valid_status, "_sign": is_sign})
    cand = keyed_scan(ev.filter(F.col("_vs") | F.col("_sign")), ["order_id"], ["seq"],
                      F.col("_vs").cast("long"), "sum", "_seg", slices=seq_slice())
    openers = cand.filter(F.col("_vs")).select("order_id", "_seg", F.col("status").alias("_seg_status"))
    cand = (cand.join(openers, ["order_id", "_seg"], "left")
                .withColumn("_seg_status", F.when(F.col("_seg") == 0, F.col("_s0"))
                            .otherwise(F.col("_seg_status"))))
    sign_ok = F.col("_sign") & F.col("_emp").isNotNull() & (F.col("_seg_status") == "Arrived")
    first_sign = (cand.filter(sign_ok).groupBy("order_id", "_seg")
                      .agg(F.min("seq").alias("_first_sign")))
    cand = cand.join(first_sign, ["order_id", "_seg"], "left")
    accepted_sign = F.col("_sign") & (F.col("seq") == F.col("_first_sign"))
    cand = stage(cand.withColumn("_ok", F.col("_vs") | F.coalesce(accepted_sign, F.lit(False))))
    outcome = cand.select("seq", "_ok")
    ev = ev.join(outcome, "seq", "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    reason = first_reason(
        (~known, "unknown order"),
        (F.col("action") == "status", "status outside the domain"),
        ((F.col("action") == "sign") & F.col("_emp").isNull(), "signer has no employee record"),
        (F.col("action") == "sign", "order not Arrived"),
        (F.lit(True), "unknown action"))
    decisions = ev.select("seq", F.lit("order").alias("target"), "action", *decision(ok, reason))

    acc = cand.filter(F.col("_ok"))
    arrival = F.col("_vs") & F.col("status").isin("Arrived", "Completed")
    per_order = acc.groupBy("order_id").agg(
        F.max_by(F.when(F.col("_vs"), F.col("status")).otherwise(F.lit("Completed")), "seq")
         .alias("_status"),
        F.max_by(F.coalesce(F.col("arrived_date"), F.to_date("ts")), F.when(arrival, F.col("seq")))
         .alias("_arrived"),
        F.max_by("_emp", F.when(F.col("_sign"), F.col("seq"))).alias("_signed_by"),
        F.max_by("ts", F.when(F.col("_sign"), F.col("seq"))).alias("_signed_at"),
        F.max_by("ts", "seq").alias("_ts"))
    touched = orders.join(per_order, "order_id")
    updated = (touched.withColumn("status", F.col("_status"))
                      .withColumn("arrived_date", F.coalesce("_arrived", "arrived_date"))
                      .withColumn("signed_by", F.coalesce("_signed_by", "signed_by"))
                      .withColumn("signed_at", F.coalesce("_signed_at", "signed_at"))
                      .withColumn("updated_at", F.col("_ts")))
    summary = updated.select("order_id", "status", "arrived_date", "signed_by", "signed_at", "updated_at")
    snapshot = replace_rows(orders, updated.select(*orders.columns), "order_id")
    return ChangeResult(summary=summary, snapshot=snapshot, decisions=decisions)
