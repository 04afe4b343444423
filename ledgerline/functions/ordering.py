"""Positions and top-N without funnelling a whole table through one task.

``row_number()`` over a window without ``partitionBy`` moves every row to a
single task, and a window partitioned by a hot key does the same for that key.
The helpers here number rows after a range-partitioned sort instead: each task
numbers its own sorted slice and adds the row count of all earlier slices,
which comes from a table with one row per slice (bounded by the partition
count, hence safe to broadcast). A hot key spread over many slices is
therefore numbered by many tasks.

The sorted rows are written once, together with the slice each row fell into.
Range boundaries come from samples and partitions are merged by their size, so
sorting the same frame a second time can cut it elsewhere; the slice sizes and
the rows they belong to must come from the same sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id: slice index above bit 33, row below


def _order_list(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _sorted_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted and written, with ``_slice`` and the place ``_local`` of each row in it."""
    row_id = F.col("_row_id")
    return materialize(
        df.orderBy(*_order_list(order))
          .withColumn("_row_id", F.monotonically_increasing_id())
          .withColumn("_slice", F.shiftright(row_id, _LOCAL_BITS))
          .withColumn("_local", row_id.bitwiseAND((1 << _LOCAL_BITS) - 1))
          .drop("_row_id"), "sorted")


def global_position(df: DataFrame, order: Sequence[Column | str],
                    name: str = "position", total_name: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` over the whole frame.

    ``order`` must end with a unique key so that the order is total; the
    numbering is then deterministic and survives task retries. With
    ``total_name`` the number of rows of the whole frame is added as well.
    """
    ordered = _sorted_slices(df, order)
    sizes = ordered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy()).alias(total_name)] if total_name else []
    offsets = sizes.select(
        "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), *extra)
    return (ordered.join(F.broadcast(offsets), "_slice")
                   .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
                   .drop("_slice", "_local", "_offset"))


def paged(df: DataFrame, order: Sequence[Column | str], page_size: int,
          page: int | None = None) -> DataFrame:
    """Number rows in ``order`` and add ``page``, ``total`` and ``total_pages``.

    Every row keeps its page number, so one run serves every page; ``page``
    keeps a single page.
    """
    numbered = global_position(df, order, total_name="total")
    out = (numbered.withColumn("page", F.ceil(F.col("position") / F.lit(page_size)).cast("long"))
                   .withColumn("total_pages", F.ceil(F.col("total") / F.lit(page_size)).cast("long")))
    if page is not None:
        out = out.filter(F.col("page") == page)
    return out


def keyed_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based place of each row within its ``keys`` group.

    Rows are numbered globally in (keys, order) and each group's first global
    number is subtracted. The group minimum is a partial aggregate, so a key
    holding a large share of the rows is split across tasks both when numbered
    and when its minimum is found.
    """
    numbered = global_position(df, [*keys, *order], name="_gpos")
    renamed = [f"_key{i}" for i in range(len(keys))]
    first = (numbered.groupBy(*keys).agg(F.min("_gpos").alias("_gmin"))
                     .toDF(*renamed, "_gmin"))
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    return (numbered.join(first, on=cond)
                    .withColumn(name, (F.col("_gpos") - F.col("_gmin") + F.lit(1)).cast("int"))
                    .drop("_gpos", "_gmin", *renamed))


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  n: int, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each ``keys`` group in ``order``, numbered 1..n.

    The ``row_number() <= n`` filter lets Spark insert a per-task group limit
    before the shuffle, so at most ``n`` rows per key and task are exchanged,
    however skewed the keys are.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_list(order))
    return (df.withColumn(name, F.row_number().over(w))
              .filter(F.col(name) <= n))


def top_n(df: DataFrame, order: Sequence[Column | str], n: int,
          name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n (a global top-k)."""
    w = Window.orderBy(*_order_list(order))
    limited = df.orderBy(*_order_list(order)).limit(n)
    return limited.withColumn(name, F.row_number().over(w))


_SCANS = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(op: str, before: Column, local: Column) -> Column:
    if op == "sum":
        return F.coalesce(before, F.lit(0)) + local
    pick = F.least if op == "min" else F.greatest
    return F.when(before.isNull(), local).otherwise(pick(before, local))


# Width of the ``seq`` buckets used as scan slices: a slice of one key holds at most
# this many changes, however many changes the key has.
SEQ_BUCKET = 1 << 20


def seq_slice(seq: Column | str = "seq", descending: bool = False) -> Column:
    """Scan slice of a unique sequence number (ascending slices follow ``seq``)."""
    c = F.col(seq) if isinstance(seq, str) else seq
    b = F.floor(c / F.lit(SEQ_BUCKET))
    return -b if descending else b


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               value: Column | str, op: str, name: str, slices: Column | None = None) -> DataFrame:
    """Add ``name`` = running ``op`` (sum, min or max) of ``value`` within each
    ``keys`` group, over rows up to and including the current one in ``order``.

    A window partitioned by the key would scan a hot key in one task. Here the
    rows are range-partitioned on (keys, order) so a hot key spans many slices;
    every slice scans its own rows, the per-(key, slice) totals (one row per
    pair) are combined across slices, and each row adds the combined value of
    the slices before it. ``order`` must make the order total. NULL values are
    skipped as by the aggregate functions; ``keys`` may be empty.

    When the order follows a unique sequence number, ``slices`` (for example
    ``seq_slice()``) gives each row its slice directly, ascending with the
    order; every slice then holds a bounded number of rows per key and no
    range-partitioning sort (with its sampling pass) is needed.
    """
    agg = _SCANS[op]
    val = F.col(value) if isinstance(value, str) else value
    if slices is not None:
        ordered = df.withColumn("_scan_v", val).withColumn("_slice", slices.cast("long"))
    else:
        ordered = _sorted_slices(df.withColumn("_scan_v", val), [*keys, *order]).drop("_local")
    upto = (Window.partitionBy("_slice", *keys).orderBy(*_order_list(order))
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ordered.withColumn("_scan_local", agg("_scan_v").over(upto))
    totals = local.groupBy(*keys, "_slice").agg(agg("_scan_v").alias("_scan_total"))
    earlier = (Window.partitionBy(*keys).orderBy("_slice")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_slice", agg("_scan_total").over(earlier).alias("_scan_before"))
    renamed = [f"_scan_k{i}" for i in range(len(keys))]
    offsets = offsets.toDF(*renamed, "_slice_o", "_scan_before")
    cond = [F.col("_slice") == F.col("_slice_o")] + [
        F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    joined = local.join(offsets, cond)
    result = F.when(F.col("_scan_local").isNull(), F.col("_scan_before")).otherwise(
        _combine(op, F.col("_scan_before"), F.col("_scan_local")))
    if op == "sum":
        result = F.when(F.col("_scan_local").isNull() & F.col("_scan_before").isNull(),
                        F.lit(None)).otherwise(result)
    return joined.withColumn(name, result).drop(
        "_scan_v", "_slice", "_scan_local", "_slice_o", "_scan_before", *renamed)
