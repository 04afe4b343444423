"""Advisor oversight: audit flags, scorecards, the suspicious-sale rules, stock audit.

The suspicious-sale audit runs for every sale creator at once: one filter
selects the audit window, a per-creator partial aggregate gives each
creator's mean, and all three rules are evaluated in a single pass that emits
an array of hits per sale, exploded and anti-joined against earlier flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from ledgerline.functions.expr import (
    avg0, count_where, person_name, search_any, sum0, sum_money, ts_lit,
)
from ledgerline.functions.ordering import global_position, keyed_position

# Titles of the three suspicious-sale rules, as recorded on flags.
OFF_HOURS_TITLE = "Sale created outside business hours"
AMOUNT_SPIKE_TITLE = "Unusual high sale amount"
QUICK_EDIT_TITLE = "Sale edited shortly after creation"

# Thresholds of the rules: business hours, the spike factor and floor, the edit delay.
OPENING_HOUR, CLOSING_HOUR = 8, 18
SPIKE_FACTOR, LARGE_SALE = 3, 50000
QUICK_EDIT_MICROS = 120 * 1_000_000


def flag_count(flags: DataFrame, status: str = "OPEN") -> DataFrame:
    """Number of flags in ``status`` (the column is always named ``open_flags``)."""
    return flags.agg(count_where(F.col("status") == status).alias("open_flags"))


def advisor_scorecard(users: DataFrame, sales: DataFrame, flags: DataFrame,
                      q: str | None = None, advisor_id: int | None = None,
                      fanout: bool = False) -> DataFrame:
    """Every Advisor account with lifetime sales, revenue, average sale and open alerts.

    Sales and flags are aggregated separately and joined to the users, so
    neither count is multiplied by the other. ``fanout=True`` reproduces the
    inflated figures of joining both to the users side by side: sales and
    revenue multiplied by max(flags, 1), alerts by max(sales, 1).
    """
    advisors = users.filter(F.col("role") == "Advisor")
    if advisor_id is not None:
        advisors = advisors.filter(F.col("user_id") == advisor_id)
    if q is not None and q.strip():
        advisors = advisors.filter(search_any([person_name(), "email", "phone"], q.strip()))
    per_sales = (sales.groupBy(F.col("created_by").alias("user_id"))
                      .agg(F.count(F.lit(1)).alias("sales"),
                           sum0("total_amount").alias("revenue"),
                           avg0("total_amount").alias("avg_sale")))
    all_flags = (flags.groupBy(F.col("advisor_id").alias("user_id"))
                      .agg(count_where(F.col("status") == "OPEN").alias("alerts"),
                           F.count(F.lit(1)).alias("_flags")))
    joined = (advisors.select("user_id", person_name().alias("name"), "email", "phone")
                      .join(per_sales, "user_id", "left")
                      .join(all_flags, "user_id", "left"))
    sales_n = F.coalesce("sales", F.lit(0)).cast(LongType())
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")
    alerts = F.coalesce("alerts", F.lit(0)).cast(LongType())
    if fanout:
        f = F.greatest(F.coalesce("_flags", F.lit(0)), F.lit(1))
        s = F.greatest(sales_n, F.lit(1))
        sales_n, revenue, alerts = sales_n * f, (revenue * f).cast("decimal(22,2)"), alerts * s
    out = joined.select(F.col("user_id").alias("id"), "name", "email", "phone",
                        sales_n.alias("sales"), revenue.alias("revenue"),
                        F.coalesce("avg_sale", F.lit(0.0)).alias("avg_sale"), alerts.alias("alerts"))
    return global_position(out, [F.col("revenue").desc_nulls_last(), F.col("id").asc_nulls_last()])


def severity_rank(col: str = "severity") -> Column:
    """HIGH first, then MEDIUM, then any other severity."""
    return F.when(F.col(col) == "HIGH", 0).when(F.col(col) == "MEDIUM", 1).otherwise(2)


def advisor_flags(flags: DataFrame, status: str | None = "OPEN",
                  advisor_id: int | None = None) -> DataFrame:
    """Each advisor's flags, most severe first and newest first within a severity."""
    rows = flags
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    if advisor_id is not None:
        rows = rows.filter(F.col("advisor_id") == advisor_id)
    rows = rows.select("advisor_id", "flag_id", "sale_id", "severity", "title", "description",
                       "created_at", severity_rank().alias("_sev"))
    numbered = keyed_position(rows, ["advisor_id"], [
        F.col("_sev").asc(), F.col("created_at").desc_nulls_last(), F.col("flag_id").asc_nulls_last()])
    return numbered.select("advisor_id", "position", "flag_id", "sale_id", "severity", "title",
                           "description", "created_at")


def audit_window(sales: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Sales of every creator created within ``days`` days before ``as_of`` (no upper bound)."""
    since = ts_lit(as_of - dt.timedelta(days=days))
    return (sales.filter(F.col("created_by").isNotNull() & (F.col("created_at") >= since))
                 .select("sale_id", "created_by", "created_at", "updated_at",
                         F.coalesce("total_amount", F.lit(0)).cast("decimal(12,2)").alias("total")))


def _no_trailing_zeros(amount: Column) -> Column:
    """Decimal text without trailing zeros after the point (``60000.50`` -> ``60000.5``)."""
    return F.regexp_replace(amount.cast(StringType()), r"\.?0+$", "")


def _hits(rows: DataFrame, rules: list) -> DataFrame:
    hits = rows.select("sale_id", "created_by",
                       F.explode(F.filter(F.array(*rules), lambda h: h.isNotNull())).alias("hit"))
    return hits.select(F.col("created_by").alias("advisor_id"), "sale_id", "hit.title",
                       "hit.severity", "hit.description")


def per_sale_hits(window: DataFrame) -> DataFrame:
    """Hits of the rules that look at one sale only: off-hours creation and quick edits."""
    total = F.col("total")
    hour = F.hour("created_at")
    elapsed = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at"))
    minutes = F.round(elapsed.cast("decimal(20,0)") / F.lit(60_000_000), 1)
    off_hours = F.when((hour < OPENING_HOUR) | (hour >= CLOSING_HOUR), F.struct(
        F.lit(OFF_HOURS_TITLE).alias("title"), F.lit("MEDIUM").alias("severity"),
        F.concat(F.lit("Created at "),
                 F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")).alias("description")))
    quick = F.when(elapsed.between(0, QUICK_EDIT_MICROS) & (total > LARGE_SALE), F.struct(
        F.lit(QUICK_EDIT_TITLE).alias("title"), F.lit("LOW").alias("severity"),
        F.concat(F.lit("Updated "), minutes.cast(StringType()),
                 F.lit(" min after creation")).alias("description")))
    return _hits(window, [off_hours, quick])


def spike_hits(window: DataFrame) -> DataFrame:
    """Hits of the amount-spike rule, which compares each sale with its creator's
    mean over the whole window (this sale included); ``total * n > 3 * sum`` is exact."""
    stats = window.groupBy("created_by").agg(
        F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    w = window.join(stats, "created_by")
    total = F.col("total")
    avg = F.col("_sum") / F.col("_n")
    spike = F.when((F.col("_sum") > 0) & (total * F.col("_n") > F.lit(SPIKE_FACTOR) * F.col("_sum"))
                   & (total > LARGE_SALE), F.struct(
        F.lit(AMOUNT_SPIKE_TITLE).alias("title"), F.lit("HIGH").alias("severity"),
        F.concat(F.lit("Total "), _no_trailing_zeros(total), F.lit(" vs avg "),
                 F.round(avg, 0).cast(LongType()).cast(StringType())).alias("description")))
    return _hits(w, [spike])


def rule_hits(window: DataFrame) -> DataFrame:
    """All rule hits of the audit window: one row per (sale, rule) that fires."""
    return per_sale_hits(window).unionByName(spike_hits(window))


def detect_suspicious_sales(sales: DataFrame, flags: DataFrame, as_of: dt.datetime,
                            days: int = 30) -> DataFrame:
    """New flags of the three rules, minus any already recorded for the same
    (advisor, sale, title) in any status. New flags are OPEN at ``as_of``."""
    hits = rule_hits(audit_window(sales, as_of, days))
    known = flags.select("advisor_id", "sale_id", "title")
    fresh = hits.join(known, ["advisor_id", "sale_id", "title"], "left_anti")
    return fresh.select("advisor_id", "sale_id", "title", "severity", "description",
                        F.lit("OPEN").alias("status"), ts_lit(as_of).alias("created_at"))


def flag_id(advisor: Column, sale: Column, title: Column) -> Column:
    """A UUID-shaped id derived from the natural key, so a rerun makes the same id."""
    h = F.md5(F.concat_ws("|", advisor.cast(StringType()), sale.cast(StringType()), title))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def as_flag_rows(new_flags: DataFrame) -> DataFrame:
    """New flags in the ``sale_flags`` layout, with ids derived from their key."""
    return new_flags.select(
        flag_id(F.col("advisor_id"), F.col("sale_id"), F.col("title")).alias("flag_id"),
        "sale_id", "advisor_id", "severity", "title", "description", "status", "created_at",
        F.lit(None).cast("timestamp_ntz").alias("reviewed_at"),
        F.lit(None).cast(LongType()).alias("reviewed_by"))


def audit_run_summary(users: DataFrame, sales: DataFrame, new_flags: DataFrame,
                      as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per advisor (and any other creator with window sales): checked sales,
    whole-number average sale and new flags; zeros without sales."""
    window = audit_window(sales, as_of, days)
    checked = window.groupBy(F.col("created_by").alias("user_id")).agg(
        F.count(F.lit(1)).alias("checked_sales"), F.avg("total").alias("_avg"))
    raised = new_flags.groupBy(F.col("advisor_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("new_flags"))
    people = (users.filter(F.col("role") == "Advisor").select("user_id")
                   .unionByName(checked.select("user_id")).distinct())
    return (people.join(checked, "user_id", "left").join(raised, "user_id", "left")
                  .select(F.col("user_id").alias("advisor_id"),
                          F.coalesce("checked_sales", F.lit(0)).cast(LongType()).alias("checked_sales"),
                          F.coalesce(F.round("_avg", 0), F.lit(0)).cast(LongType()).alias("avg_sale"),
                          F.coalesce("new_flags", F.lit(0)).cast(LongType()).alias("new_flags")))


def reference_audit(sales: DataFrame, users: DataFrame, q: str | None = None,
                    mode: str = "all", limit: int | None = None, offset: int = 0) -> DataFrame:
    """Stock-audit listing per sale reference, newest first.

    ``expected_qty`` counts the sales carrying the reference, ``advisor`` is the
    greatest creator name among them (``—`` when none has a user). ``limit``
    and ``offset`` keep one page. Mode ``variance`` keeps references with two or
    more sales after paging; ``deadstock`` is always empty.
    """
    rows = sales
    if q is not None and q.strip():
        rows = rows.filter(search_any(["reference", "client_name"], q.strip()))
    names = users.select("user_id", person_name().alias("_name"))
    per_ref = (rows.join(names, F.col("created_by") == F.col("user_id"), "left")
                   .groupBy("reference")
                   .agg(F.count(F.lit(1)).alias("expected_qty"),
                        sum_money("total_amount").alias("total_revenue"),
                        F.max("created_at").alias("time"),
                        F.coalesce(F.max("_name"), F.lit("—")).alias("advisor")))
    order = [F.col("time").desc_nulls_last(), F.col("reference").asc_nulls_last()]
    numbered = global_position(per_ref, order)
    if limit is not None:
        start = max(offset, 0)
        numbered = numbered.filter((F.col("position") > start)
                                   & (F.col("position") <= start + limit))
    if mode == "variance":
        numbered = numbered.filter(F.col("expected_qty") >= 2)
    elif mode == "deadstock":
        numbered = numbered.filter(F.lit(False))
    return numbered.select("reference", "expected_qty", "total_revenue", "time", "advisor", "position")


def reference_trace(sales: DataFrame, users: DataFrame, reference: str | None = None) -> DataFrame:
    """For every sale reference: the count of its sales and a newest-first timeline
    of the stock-out movements they imply (one unit out per sale)."""
    rows = sales if reference is None else sales.filter(F.col("reference") == reference)
    names = users.select("user_id", person_name().alias("_name"))
    events = rows.join(names, F.col("created_by") == F.col("user_id"), "left").select(
        "reference",
        F.struct(F.col("created_at").alias("time"),
                 F.coalesce("_name", F.lit("—")).alias("actor"),
                 F.concat(F.lit("Sale "), F.col("reference"), F.lit(" ("), F.col("status"),
                          F.lit(") - "), F.col("client_name")).alias("action"),
                 F.lit(-1).cast(IntegerType()).alias("qty_change"),
                 F.col("sale_id").alias("ref"),
                 F.lit("OUT").alias("direction")).alias("event"))
    return (events.groupBy("reference")
                  .agg(F.count(F.lit(1)).alias("expected"),
                       F.sort_array(F.collect_list("event"), asc=False).alias("timeline")))

