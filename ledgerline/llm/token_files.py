"""Documents and their lengths in flat token files without an index.

A token file is one number after another, each document ended by a separator.
Files are read in blocks by many tasks, which look for separators. A document
may begin in one block and end in another: running totals over the blocks of a
file give each block the number of documents before it and the last separator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import tasks_for
from ledgerline.session import materialize


def count_tokens(files: DataFrame, separator: int, width: int = 4, block: int = 8 << 20) -> DataFrame:
    """(``path``, ``document``, ``start``, ``n_tokens``) of every document in ``files`` (``path``, ``size`` in bytes).

    ``document`` counts from 0, ``start`` in tokens; separators aren't counted.
    Tokens after the last separator are a document too. Numbers have ``width``
    bytes, little end first. An empty file has no documents.
    """
    step = block // width * width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, number in zip(*[c.to_pylist() for c in batch.columns]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    file.seek(number * step)
                    ids = np.frombuffer(file.read(min(step, size - number * step)), f"<u{width}")
                first = number * (step // width)
                ends = np.flatnonzero(ids == separator) + first
                if (number + 1) * step >= size and len(ids) and ids[-1] != separator:
                    ends = np.append(ends, first + len(ids))
                yield pa.RecordBatch.from_pydict({"path": [path], "number": pa.array([number], pa.int64()),
                                                  "ends": pa.array([ends], pa.list_(pa.int64()))})

    blocks = (files.filter(F.col("size") > 0)
                   .select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / step))).alias("number"))
                   .repartition(tasks_for(files.sparkSession, files.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])))
    found = materialize(blocks.mapInArrow(run, "path string, number long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    # Only a number and a place for each block, joined back, so that no file's documents meet in one task.
    carried = found.select("path", "number", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"))
    each = found.join(carried, ["path", "number"]).select("path", "earlier", "last", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("last")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return each.select("path", (F.col("earlier") + F.col("i")).alias("document"), start.alias("start"),
                       (F.col("end") - start).alias("n_tokens"))
