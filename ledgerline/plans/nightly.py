"""The whole night's work as one restartable job.

Its steps run one after the other, each on the tables that the one before left.
A step writes the tables that it changes and what it refused, and is then
recorded as finished; a run that was stopped goes on after the last finished
step. The night itself is committed last, with its report and a list of where
each changed table lies, so that readers see all new tables or none.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expr import count_where, sum0
from ledgerline.operators.changes.totals import recompute_sale_totals
from ledgerline.plans.audit import audit_outputs
from ledgerline.plans.changes import all_decisions, change_log_results
from ledgerline.plans.intake import Outputs, caller_priced_sales, recommended_sales
from ledgerline.session import materialize, scratch_path
from ledgerline.sources.tables import Tables, committed_outputs, load_snapshot, publish_outputs, read_output


def _apply_changes(t: Tables) -> Outputs:
    results = change_log_results(t, stage=materialize)
    return ({"decisions": all_decisions(results, t.change_events), "rejected": lambda read: read("decisions").filter("NOT accepted")},
            {table: result.snapshot for table, result in results.values()})


def _referred_sales(t: Tables) -> DataFrame:
    """Each ``sale_id`` that a row or a logged change names, whether or not there is such a sale."""
    named = [getattr(t, name).select("sale_id") for name in ("sale_items", "invoices", "sale_flags", "change_events")]
    return functools.reduce(DataFrame.unionByName, named).filter(F.col("sale_id").isNotNull())


def _mend_totals(t: Tables) -> Outputs:
    result = recompute_sale_totals(t.sale_headers, t.sale_items)
    return {"totals": result.summary}, {"sale_headers": result.snapshot}


# Name, what it writes, and the tables that it changes.
STEPS: list[tuple[str, Callable[[Tables], Outputs], list[str]]] = [
    ("changes", _apply_changes, ["sale_headers", "invoices", "articles", "warehouse_orders", "reports", "sale_flags", "staff_users"]),
    ("carts", lambda t: recommended_sales(t, _referred_sales(t)), ["articles", "sale_headers", "sale_items"]),
    ("requests", lambda t: caller_priced_sales(t, _referred_sales(t)), ["sale_headers", "sale_items"]),
    ("totals", _mend_totals, ["sale_headers"]),
    ("audit", audit_outputs, ["sale_flags"]),
]


def daily_sales_report(sales: DataFrame, new_sales: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Per sale date: sales, revenue, completed sales, those in ``new_sales`` and the number of ``new_flags``."""
    created = new_sales.select("sale_id", F.lit(True).alias("_new"))
    flags = new_flags.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_flags"))
    marked = sales.filter(F.col("sale_date").isNotNull()).join(created, "sale_id", "left").join(flags, "sale_id", "left")
    return marked.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sales"), sum0("total_amount").alias("revenue"), count_where(F.col("status") == "Completed").alias("completed"),
        count_where(F.col("_new")).alias("new_sales"), F.coalesce(F.sum("_flags"), F.lit(0)).alias("new_flags"))


def nightly_close(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Changes applied, sale requests taken in, totals mended, sales audited; then every day's sales as they stand."""
    out = out or scratch_path(spark, "nightly-close")
    night = committed_outputs(spark, out)
    if not night:
        tables, where, attempts = {}, {}, {}
        for name, step, changed in STEPS:
            folder = os.path.join(out, "steps", name)
            done = committed_outputs(spark, folder)
            attempts[name] = done or publish_outputs(spark, folder, *step(Tables(spark, location, frames=tables)))
            for table in changed:
                where[table] = os.path.join(attempts[name], "snapshot")
                tables[table] = load_snapshot(spark, where[table], table)
        created = read_output(spark, attempts["carts"], "new_sales").unionByName(read_output(spark, attempts["requests"], "new_sales"))
        report = daily_sales_report(tables["sale_headers"], created, read_output(spark, attempts["audit"], "new_flags"))
        night = publish_outputs(spark, out, {"report": report, "tables": spark.createDataFrame(list(where.items()), "name string, location string")})
    return read_output(spark, night, "report")


def tables_after(spark: SparkSession, location: str, out: str) -> Tables:
    """The tables as the committed night in ``out`` left them; those that it did not change are read from ``location``."""
    where = read_output(spark, committed_outputs(spark, out), "tables").collect()
    return Tables(spark, location, frames={row["name"]: load_snapshot(spark, row["location"], row["name"]) for row in where})
