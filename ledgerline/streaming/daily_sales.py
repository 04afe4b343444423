"""Per-day sales figures kept current from a stream of sale headers.

The stream is aggregated by ``sale_date`` without a watermark, so a
back-dated sale arriving weeks late still updates its day: the state holds
one row per day, which grows with the calendar, not with the sales. Each
micro-batch emits the days it changed (update mode) through an exactly-once
sink; the current figures are, per day, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.expr import count_where, sum0
from ledgerline.sources.schemas import SALE_HEADERS
from ledgerline.streaming.batches import stream_reader, commit_batch, read_batches


def daily_figures(sales: DataFrame) -> DataFrame:
    """Per non-NULL sale date: sales, revenue (NULL amounts as 0), completed sales.

    Works on a batch or a streaming DataFrame alike.
    """
    return (sales.filter(F.col("sale_date").isNotNull())
                 .groupBy("sale_date")
                 .agg(F.count(F.lit(1)).alias("sales"),
                      sum0(F.coalesce("total_amount", F.lit(0))).alias("revenue"),
                      count_where(F.col("status") == "Completed").alias("completed")))


def run_daily_sales_stream(spark: SparkSession, source: str, out: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Consume every sale-header file now in ``source`` (a folder or file) and stop.

    Progress and aggregation state live in ``out/_checkpoint``; rerunning
    resumes from there and processes only new files.
    """
    reader, folder = stream_reader(spark, source, SALE_HEADERS, max_files_per_trigger)
    stream = reader.parquet(folder)
    updates = os.path.join(out, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.sparkSession, updates, batch_id, {"days": batch})

    query = (daily_figures(stream).writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(out, "_checkpoint"))
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def current_daily_figures(spark: SparkSession, out: str) -> DataFrame:
    """The latest figures of every day emitted so far."""
    days = read_batches(spark, os.path.join(out, "updates"), "days")
    if days is None:
        return daily_figures(spark.createDataFrame([], SALE_HEADERS))
    latest = Window.partitionBy("sale_date").orderBy(F.col("batch_id").desc())
    return (days.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
                .select("sale_date", "sales", "revenue", "completed"))
