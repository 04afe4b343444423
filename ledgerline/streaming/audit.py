"""The suspicious-sale rules run continuously over a stream of sale headers.

The off-hours and quick-edit rules look at one sale at a time, so each
micro-batch emits their new flags at once (minus flags already on file or
emitted by an earlier batch). The amount-spike rule compares a sale with its
creator's mean over the whole audit window, which keeps moving while sales
arrive; a flag emitted early could later turn out wrong, and flags are never
retracted. Its flags are therefore released by ``close_audit`` once the
window's sales have all been consumed, computed over the window rows the
batches have kept. Every flag is emitted exactly once, and the final set
equals one batch audit over the same sales.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expr import ts_lit
from ledgerline.operators import audit
from ledgerline.sources.schemas import SALE_HEADERS
from ledgerline.sources.tables import committed_outputs, publish_outputs, read_output
from ledgerline.streaming.batches import stream_reader, commit_batch, is_committed, read_batches

FLAG_KEY = ["advisor_id", "sale_id", "title"]


def _as_flags(hits: DataFrame, as_of: dt.datetime) -> DataFrame:
    return hits.select(*FLAG_KEY, "severity", "description", F.lit("OPEN").alias("status"),
                       ts_lit(as_of).alias("created_at"))


def run_audit_stream(spark: SparkSession, source: str, flags: DataFrame, out: str,
                     as_of: dt.datetime, days: int = 30,
                     max_files_per_trigger: int | None = None) -> None:
    """Consume every sale-header file now in ``source`` and emit per-sale flags per batch."""
    reader, folder = stream_reader(spark, source, SALE_HEADERS, max_files_per_trigger)
    stream = reader.parquet(folder)
    root = os.path.join(out, "batches")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if is_committed(session, root, batch_id):
            return
        window = audit.audit_window(batch, as_of, days).dropDuplicates(["sale_id"])
        earlier = read_batches(session, root, "flags")
        known = flags.select(*FLAG_KEY)
        if earlier is not None:
            known = known.unionByName(earlier.select(*FLAG_KEY))
        fresh = audit.per_sale_hits(window).join(known, FLAG_KEY, "left_anti")
        commit_batch(session, root, batch_id, {"window": window, "flags": _as_flags(fresh, as_of)})

    query = (stream.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoint"))
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def close_audit(spark: SparkSession, flags: DataFrame, out: str, as_of: dt.datetime) -> DataFrame:
    """Release the amount-spike flags of the whole window once; return every emitted flag."""
    root = os.path.join(out, "batches")
    window = read_batches(spark, root, "window")
    emitted = read_batches(spark, root, "flags")
    final_dir = os.path.join(out, "final")
    if committed_outputs(spark, final_dir) is None and window is not None:
        kept = window.drop("batch_id").dropDuplicates(["sale_id"])
        fresh = audit.spike_hits(kept).join(flags.select(*FLAG_KEY), FLAG_KEY, "left_anti")
        publish_outputs(spark, final_dir, {"flags": _as_flags(fresh, as_of)})
    final = committed_outputs(spark, final_dir)
    parts = [] if emitted is None else [emitted.drop("batch_id")]
    if final is not None:
        parts.append(read_output(spark, final, "flags"))
    if not parts:
        return _as_flags(audit.per_sale_hits(audit.audit_window(
            spark.createDataFrame([], SALE_HEADERS), as_of)), as_of)
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
