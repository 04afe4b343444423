"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
# A word's number is the sum of its bytes' codes, each times the power of its place in the word.
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_CODES[list(SPACE_CHARS.encode())] = 0
_POWERS = np.cumprod(np.full(1024, 0xD6E8FEB86659FD93, np.uint64))


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of the folder ``location``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def keep_rows(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``key`` is in ``ids``, one row for each key, and all rows without a key."""
    named = docs.join(ids.select(key), key, "left_semi").dropDuplicates([key])
    return named.select(*docs.columns).unionByName(docs.filter(F.col(key).isNull()))


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to Python in jobs that run inside, for rows that may be large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tasks_for(spark: SparkSession, size: int, each: int = 1 << 26) -> int:
    """Number of tasks that read ``size`` bytes, about ``each`` or less in each, but no fewer than can run at once."""
    return max(spark.sparkContext.defaultParallelism, -(-size // each))


def word_numbers(body: bytes, starts: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word of ``body``; words start at ``starts`` and go on to white space or the next start."""
    if not len(starts):
        return np.empty(0, np.uint64)
    text = np.frombuffer(body, np.uint8)[starts[0]:]
    place = np.arange(len(text)) - np.repeat(starts - starts[0], np.diff(starts, append=len(body)))
    codes = _CODES[text] * _POWERS[place & 1023]
    if place.max(initial=0) > 1023:  # the powers start again there
        codes *= (2 * (place >> 10) + 1).astype(np.uint64)
    numbers = np.add.reduceat(codes, starts - starts[0])
    return (numbers ^ numbers >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
