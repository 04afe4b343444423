"""Change-log jobs: apply the logged changes to table snapshots.

Each job reads the snapshot and the change log, applies the changes, writes
the new snapshot, the per-change decisions (rejected ones with a reason) and
its summary under one output folder, and returns the summary read back from
what was written. Without an explicit folder a fresh one under the shared
checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import invoices as invoice_changes
from ledgerline.operators.changes import orders as order_changes
from ledgerline.operators.changes import people as people_changes
from ledgerline.operators.changes import reports as report_changes
from ledgerline.operators.changes import sales as sale_changes
from ledgerline.operators.changes import stock as stock_changes
from ledgerline.operators.changes.common import ChangeResult
from ledgerline.session import materialize, scratch_path
from ledgerline.sources.tables import Tables, publish_outputs, read_output


def publish_change(spark: SparkSession, result: ChangeResult, table: str, out: str | None,
                   job: str, report: str = "summary") -> DataFrame:
    """Write the new snapshot of ``table``, the decisions and the summary; return the part ``report`` as written."""
    out = out or scratch_path(spark, job)
    parts = {"decisions": result.decisions,
             "rejected": lambda read: read("decisions").filter(~F.col("accepted")),
             "summary": result.summary, **result.extra}
    attempt = publish_outputs(spark, out, parts, {table: result.snapshot})
    return read_output(spark, attempt, report)


def apply_sale_events(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Validate and complete events applied to sale headers."""
    t = Tables(spark, location)
    result = sale_changes.apply_sale_events(t.sale_headers, t.change_events, stage=materialize)
    return publish_change(spark, result, "sale_headers", out, "apply-sale-events")


def apply_invoice_payments(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Payments applied to invoices."""
    t = Tables(spark, location)
    result = invoice_changes.apply_invoice_payments(t.invoices, t.change_events,
                                                    stage=materialize)
    return publish_change(spark, result, "invoices", out, "apply-invoice-payments")


def apply_stock_movements(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Stock movements applied to active articles."""
    t = Tables(spark, location)
    result = stock_changes.apply_stock_movements(t.articles, t.change_events, stage=materialize)
    return publish_change(spark, result, "articles", out, "apply-stock-movements")


def apply_order_events(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Status changes and signatures applied to purchase orders."""
    t = Tables(spark, location)
    result = order_changes.apply_order_events(t.warehouse_orders, t.employees, t.change_events,
                                               stage=materialize)
    return publish_change(spark, result, "warehouse_orders", out, "apply-order-events")


def apply_report_read_marks(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Read marks (single and mark-all) applied to reports."""
    t = Tables(spark, location)
    result = report_changes.apply_report_read_marks(t.reports, t.staff_users, t.employees,
                                                    t.change_events, stage=materialize)
    return publish_change(spark, result, "reports", out, "apply-report-read-marks")


def apply_flag_reviews(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Flag reviews applied to audit flags."""
    t = Tables(spark, location)
    result = people_changes.apply_flag_reviews(t.sale_flags, t.change_events)
    return publish_change(spark, result, "sale_flags", out, "apply-flag-reviews")


def record_logins(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Last login times of Active users from the login events."""
    t = Tables(spark, location)
    result = people_changes.record_logins(t.staff_users, t.change_events)
    return publish_change(spark, result, "staff_users", out, "record-logins")


def change_log_results(t: Tables, log: DataFrame | None = None,
                       stage=None) -> dict[str, tuple[str, ChangeResult]]:
    """Every target's job over the same snapshots (and ``log``, by default the
    stored change log), keyed by target. ``stage`` keeps each job's decided
    events, which its outputs share."""
    log = t.change_events if log is None else log
    return {
        "sale": ("sale_headers", sale_changes.apply_sale_events(t.sale_headers, log, stage=stage)),
        "invoice": ("invoices", invoice_changes.apply_invoice_payments(t.invoices, log, stage=stage)),
        "article": ("articles", stock_changes.apply_stock_movements(t.articles, log, stage=stage)),
        "order": ("warehouse_orders", order_changes.apply_order_events(
            t.warehouse_orders, t.employees, log, stage=stage)),
        "report": ("reports", report_changes.apply_report_read_marks(
            t.reports, t.staff_users, t.employees, log, stage=stage)),
        "flag": ("sale_flags", people_changes.apply_flag_reviews(t.sale_flags, log)),
        "user": ("staff_users", people_changes.record_logins(t.staff_users, log)),
    }


def all_decisions(results: dict[str, tuple[str, ChangeResult]], log: DataFrame) -> DataFrame:
    """One decision per distinct ``seq`` of the log; an unknown target is rejected."""
    decided = None
    for _, result in results.values():
        part = result.decisions.select("seq", "target", "action", "accepted", "reason")
        decided = part if decided is None else decided.unionByName(part)
    known = list(results)
    others = (log.filter(~F.coalesce(F.col("target").isin(*known), F.lit(False)))
                 .dropDuplicates(["seq"])
                 .select("seq", "target", "action", F.lit(False).alias("accepted"),
                         F.lit("unknown target").alias("reason")))
    return decided.unionByName(others)


def apply_change_log(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """The whole change log applied, every target in arrival order; one decision per change."""
    t = Tables(spark, location)
    results = change_log_results(t, stage=materialize)
    decisions = all_decisions(results, t.change_events)
    out = out or scratch_path(spark, "apply-change-log")
    tables = {table: result.snapshot for table, result in results.values()}
    attempt = publish_outputs(spark, out, {
        "decisions": decisions,
        "rejected": lambda read: read("decisions").filter(~F.col("accepted"))}, tables)
    return read_output(spark, attempt, "decisions")
