"""The change log applied as an unbounded stream.

Each micro-batch takes the changes whose ``seq`` is above the highest ``seq``
already applied. Below it, copies of applied changes are dropped, and a change
seen for the first time, which can no longer be applied in its order, is kept
in the batch's ``quarantined`` part (``stream_quarantined``). It applies the rest per target in ``seq`` order on
top of the snapshots left by the previous batch, and commits its decisions
and the seven new snapshots exactly once. Spark's checkpoint records which
input was consumed; a batch replayed after a stop finds its commit and does
nothing, so no change is applied twice or lost. Because a change never
arrives after a later change of the same key was applied, batch-by-batch
application gives the same decisions as one batch run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.changes import all_decisions, change_log_results
from ledgerline.session import materialize
from ledgerline.sources.schemas import CHANGE_EVENTS
from ledgerline.sources.tables import Tables, load_snapshot
from ledgerline.streaming.batches import (
    commit_batch, committed_batches, is_committed, read_batches, stream_reader,
)

CHANGED_TABLES = ("sale_headers", "invoices", "articles", "warehouse_orders", "reports",
                  "sale_flags", "staff_users")


def _current_tables(spark: SparkSession, location: str, root: str) -> Tables:
    done = committed_batches(spark, root)
    if not done:
        return Tables(spark, location)
    latest = os.path.join(done[-1][1], "snapshot")
    frames = {name: load_snapshot(spark, latest, name) for name in CHANGED_TABLES}
    return Tables(spark, location, frames=frames)


def run_change_stream(spark: SparkSession, location: str, source: str, out: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Consume every change-log file now in ``source`` and apply it batch by batch."""
    reader, folder = stream_reader(spark, source, CHANGE_EVENTS, max_files_per_trigger)
    stream = reader.parquet(folder)
    root = os.path.join(out, "batches")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if is_committed(session, root, batch_id):
            return
        tables = _current_tables(session, location, root)
        done = committed_batches(session, root)
        fresh = batch.dropDuplicates(["seq"])
        late = fresh.limit(0)
        if done:
            applied_up_to = session.read.parquet(os.path.join(done[-1][1], "progress")).first()["seq"]
            if applied_up_to is not None:
                seen = read_batches(session, root, "decisions").select("seq")
                late = fresh.filter(F.col("seq") <= F.lit(applied_up_to)).join(seen, "seq", "left_anti")
                fresh = fresh.filter(F.col("seq") > F.lit(applied_up_to))
        # Every target reads the batch, and most of its outputs share the decided changes.
        fresh = materialize(fresh, "fresh-changes")
        results = change_log_results(tables, log=fresh, stage=materialize)
        decisions = all_decisions(results, fresh)
        snapshots = {table: result.snapshot for table, result in results.values()}
        # Latest login per user over all batches so far (one row per user who logged in).
        logins = results["user"][1].summary.select("user_id", "last_login")
        if done:
            earlier = session.read.parquet(os.path.join(done[-1][1], "logins"))
            logins = (earlier.unionByName(logins).groupBy("user_id")
                             .agg(F.max("last_login").alias("last_login")))
            users = snapshots["staff_users"]
            snapshots["staff_users"] = (users.join(logins.withColumnRenamed("last_login", "_best"),
                                                   "user_id", "left")
                                        .withColumn("last_login", F.coalesce("_best", "last_login"))
                                        .select(*users.columns))
        previous = None
        if done:
            previous = session.read.parquet(os.path.join(done[-1][1], "progress"))
        progress = fresh.agg(F.max("seq").alias("seq"))
        if previous is not None:
            progress = progress.unionByName(previous).agg(F.max("seq").alias("seq"))
        commit_batch(session, root, batch_id,
                     {"decisions": decisions, "logins": logins, "progress": progress,
                      "quarantined": late.select(*batch.columns)}, snapshots)

    query = (stream.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoint"))
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_decisions(spark: SparkSession, out: str) -> DataFrame:
    """Every decision committed by the stream so far."""
    got = read_batches(spark, os.path.join(out, "batches"), "decisions")
    if got is None:
        return spark.createDataFrame([], "seq long, target string, action string, accepted boolean")
    return got.select("seq", "target", "action", "accepted")


def stream_quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Changes that arrived after a later change had been applied and were not applied themselves."""
    got = read_batches(spark, os.path.join(out, "batches"), "quarantined")
    return spark.createDataFrame([], CHANGE_EVENTS) if got is None else got.drop("batch_id")
