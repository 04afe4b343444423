"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes its parts into ``root/batch=<id>/attempt-<uuid>`` and
then records that attempt as committed. When Spark replays a batch after a
failure, the committed attempt is found and nothing is written again; a
half-written attempt is never read. Readers find the committed attempts by
globbing the commit records, which works on any Hadoop file system.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import committed_outputs, publish_outputs


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch-{batch_id:012d}")


def commit_batch(spark: SparkSession, root: str, batch_id: int, parts: dict[str, DataFrame],
                 tables: dict[str, DataFrame] | None = None) -> str:
    """Write one batch's parts once; a replay of the same batch reuses the first commit."""
    return publish_outputs(spark, batch_folder(root, batch_id), parts, tables)


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return committed_outputs(spark, batch_folder(root, batch_id)) is not None


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch id, attempt folder) of every committed batch, in batch order."""
    try:
        found = (spark.read.schema("attempt string")
                      .json(os.path.join(root, "batch-*", "_committed"))
                      .withColumn("_file", F.input_file_name()).collect())
    except AnalysisException:
        return []
    out = []
    for row in found:
        folder = row["_file"].split("/_committed")[0]
        out.append((int(folder.rsplit("batch-", 1)[1]), row["attempt"]))
    return sorted(set(out))


def read_batches(spark: SparkSession, root: str, part: str, schema: str | None = None) -> DataFrame | None:
    """One scan of a part over all committed batches, with ``batch_id``."""
    paths = [os.path.join(attempt, part) for _, attempt in committed_batches(spark, root)]
    if not paths:
        return None
    batch = F.regexp_extract("_metadata.file_path", r"/batch-(\d+)/", 1).cast("long")
    return spark.read.parquet(*paths).withColumn("batch_id", batch)


def stream_reader(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A parquet stream reader for a table stored as a folder of files or as one file.

    A file stream watches a folder; a table kept as a single file is watched
    through its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(os.path.basename(path.rstrip("/")))
    if single:
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name), folder
    return reader, path
