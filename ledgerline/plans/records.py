"""Jobs over the log of calls that create or update one record.

Each writes the new snapshots, a decision for every call (refused ones with body
and reason) and its report, and returns the report as written. With an output
folder that already holds them, nothing is applied again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changes import records, staff
from ledgerline.operators.changes.common import ChangeResult
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Tables, committed_outputs, publish_outputs, read_output

# The report, the decisions and the new snapshots by table.
Applied = tuple[DataFrame, DataFrame, dict[str, DataFrame]]


def _once(spark: SparkSession, location: str, out: str | None, job: str, apply: Callable[[Tables], Applied]) -> DataFrame:
    """The report of ``apply``, written with its decisions and snapshots unless ``out`` has them."""
    out = out or scratch_path(spark, job)
    attempt = committed_outputs(spark, out)
    if not attempt:
        report, decisions, tables = apply(Tables(spark, location))
        attempt = publish_outputs(spark, out, {
            "summary": report, "decisions": decisions, "rejected": lambda read: read("decisions").filter(~F.col("accepted"))}, tables)
    return read_output(spark, attempt, "summary")


def _alone(result: ChangeResult, table: str, **others: DataFrame) -> Applied:
    return result.summary, result.decisions, {table: result.snapshot, **others}


def apply_client_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Client records updated as called for."""
    return _once(spark, location, out, "client-calls", lambda t: _alone(
        records.update_clients(t.client_accounts, t.record_requests), "client_accounts"))


def apply_invoice_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Invoices amended as called for."""
    return _once(spark, location, out, "invoice-calls", lambda t: _alone(
        records.update_invoices(t.invoices, t.record_requests), "invoices"))


def apply_article_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Catalogue articles added and updated as called for."""
    return _once(spark, location, out, "article-calls", lambda t: _alone(
        records.change_articles(t.articles, t.record_requests), "articles"))


def apply_order_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Purchase orders created and updated as called for."""
    return _once(spark, location, out, "order-calls", lambda t: _alone(
        records.change_orders(t.warehouse_orders, t.employees, t.record_requests), "warehouse_orders"))


def apply_staff_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Staff hired and updated as called for."""
    def apply(t: Tables) -> Applied:
        result = staff.change_staff(t.employees, t.staff_users, t.record_requests)
        return _alone(result, "employees", staff_users=result.extra["staff_users"])

    return _once(spark, location, out, "staff-calls", apply)


def _sale_lines(t: Tables, versions: DataFrame) -> tuple[ChangeResult, dict[str, DataFrame]]:
    result = records.add_sale_lines(t.sale_headers, t.sale_items, t.articles, versions, t.record_requests)
    return result, {"sale_headers": result.snapshot, "sale_items": t.sale_items.unionByName(result.extra["new_items"])}


def apply_sale_line_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Lines added to sales at the price of the moment."""
    def apply(t: Tables) -> Applied:
        articles = records.change_articles(t.articles, t.record_requests)
        result, tables = _sale_lines(t, articles.extra["article_versions"])
        return result.summary, result.decisions, tables

    return _once(spark, location, out, "sale-line-calls", apply)


def apply_report_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Reports filed under the author's name and role of the moment."""
    def apply(t: Tables) -> Applied:
        people = staff.change_staff(t.employees, t.staff_users, t.record_requests)
        return _alone(records.file_reports(t.reports, t.employees, people.extra["staff_versions"], t.record_requests), "reports")

    return _once(spark, location, out, "report-calls", apply)


def apply_record_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """The whole log applied to all tables, in one commit; whether each call was accepted."""
    def apply(t: Tables) -> Applied:
        log = t.record_requests
        articles = records.change_articles(t.articles, log)
        people = staff.change_staff(t.employees, t.staff_users, log)
        lines, tables = _sale_lines(t, articles.extra["article_versions"])
        results = {
            "articles": articles, "employees": people, "client_accounts": records.update_clients(t.client_accounts, log),
            "invoices": records.update_invoices(t.invoices, log), "warehouse_orders": records.change_orders(t.warehouse_orders, t.employees, log),
            "reports": records.file_reports(t.reports, t.employees, people.extra["staff_versions"], log)}
        tables |= {name: result.snapshot for name, result in results.items()} | {"staff_users": people.extra["staff_users"]}
        decisions = records.decide_others(log)
        for result in (lines, *results.values()):
            decisions = decisions.unionByName(result.decisions)
        return decisions.select("seq", "target", "action", "accepted"), decisions, tables

    return _once(spark, location, out, "record-calls", apply)
