"""Streaming jobs over the stored tables read as streams.

Each job consumes every file of its source table that is there now
(``availableNow``) and stops; run again, it resumes from its checkpoint and
consumes only new files. The result is read back from the committed outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.audit import AS_OF, AUDIT_DAYS
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Tables, table_path
from ledgerline.streaming import audit as audit_stream
from ledgerline.streaming import change_log, daily_sales


def stream_daily_sales(spark: SparkSession, location: str, out: str | None = None,
                       source: str | None = None) -> DataFrame:
    """Per-day sales figures kept current from the sale-header stream."""
    out = out or scratch_path(spark, "stream-daily-sales")
    daily_sales.run_daily_sales_stream(spark, source or table_path(location, "sale_headers"), out)
    return daily_sales.current_daily_figures(spark, out)


def stream_suspicious_sale_audit(spark: SparkSession, location: str, out: str | None = None,
                                 source: str | None = None) -> DataFrame:
    """Suspicious-sale flags from the sale-header stream, closed once the stream is drained."""
    out = out or scratch_path(spark, "stream-suspicious-sale-audit")
    flags = Tables(spark, location).sale_flags
    audit_stream.run_audit_stream(spark, source or table_path(location, "sale_headers"), flags,
                                  out, AS_OF, AUDIT_DAYS)
    return audit_stream.close_audit(spark, flags, out, AS_OF).drop("created_at")


def stream_change_log(spark: SparkSession, location: str, out: str | None = None,
                      source: str | None = None) -> DataFrame:
    """Decisions of the change log applied as a stream."""
    out = out or scratch_path(spark, "stream-change-log")
    change_log.run_change_stream(spark, location, source or table_path(location, "change_events"), out)
    return change_log.stream_decisions(spark, out)
