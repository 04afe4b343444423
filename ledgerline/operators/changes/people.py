"""Flag reviews and logins from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerline.operators.changes.common import (
    ChangeResult, changes_for, decision, first_reason, replace_rows,
)


def apply_flag_reviews(flags: DataFrame, log: DataFrame) -> ChangeResult:
    """Mark flags REVIEWED; the review with the highest ``seq`` gives time and reviewer."""
    reviews = changes_for(log, "flag").select("seq", "ts", "actor_id", "action", "flag_id")
    ev = reviews.join(flags.select("flag_id", F.lit(True).alias("_known")), "flag_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    is_review = F.coalesce(F.col("action") == "review", F.lit(False))
    ok = known & is_review
    decisions = ev.select("seq", F.lit("flag").alias("target"), "action",
                          *decision(ok, first_reason((~known, "unknown flag"),
                                                     (~is_review, "unknown action"))))
    per_flag = (ev.filter(ok).groupBy("flag_id")
                  .agg(F.max_by("ts", "seq").alias("_at"), F.max_by("actor_id", "seq").alias("_by"),
                       F.count(F.lit(1)).cast(IntegerType()).alias("reviews")))
    updated = (flags.join(per_flag, "flag_id")
                    .withColumn("status", F.lit("REVIEWED"))
                    .withColumn("reviewed_at", F.col("_at"))
                    .withColumn("reviewed_by", F.col("_by")))
    summary = updated.select("flag_id", "status", "reviewed_at", "reviewed_by", "reviews")
    snapshot = replace_rows(flags, updated.select(*flags.columns), "flag_id")
    return ChangeResult(summary=summary, snapshot=snapshot, decisions=decisions)


def record_logins(users: DataFrame, log: DataFrame) -> ChangeResult:
    """Set ``last_login`` of each Active user to the latest ``ts`` of their logins."""
    logins = changes_for(log, "user").select("seq", "ts", "actor_id", "action", "user_id")
    state = users.select("user_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    ev = logins.join(state, "user_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    active = known & F.coalesce(F.col("_status") == "Active", F.lit(False))
    is_login = F.coalesce(F.col("action") == "login", F.lit(False))
    ok = active & is_login
    decisions = ev.select("seq", F.lit("user").alias("target"), "action",
                          *decision(ok, first_reason((~is_login, "unknown action"),
                                                     (~known, "unknown user"),
                                                     (~active, "user not active"))))
    per_user = (ev.filter(ok).groupBy("user_id")
                  .agg(F.max("ts").alias("last_login"),
                       F.count(F.lit(1)).cast(IntegerType()).alias("logins")))
    updated = users.drop("last_login").join(per_user, "user_id")
    summary = updated.select("user_id", "last_login", "logins")
    snapshot = replace_rows(users, updated.select(*users.columns), "user_id")
    return ChangeResult(summary=summary, snapshot=snapshot, decisions=decisions)
