"""Reading and writing the back-office tables.

Tables are read with their declared schema (``schemas.TABLES``). Before the
scan is built, the stored schema is compared with the declared one and a
missing column or a column of another type fails the job: a silently
cast or NULL-filled column would corrupt every report built on it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.sources.schemas import LOADABLE, MONTH_PARTITIONED, TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(location, f"{name}.{fmt}")


def _strip_nullability(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` when a declared column is absent or typed differently."""
    have = _strip_nullability(stored)
    problems = []
    for field in declared.fields:
        got = have.get(field.name)
        want = field.dataType.simpleString()
        if got is None:
            problems.append(f"missing column {field.name} ({want})")
        elif got != want:
            problems.append(f"column {field.name} is {got}, declared {want}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               verify: bool = True, **options: str) -> DataFrame:
    """Typed scan of one table stored at ``location/name.fmt``.

    Parquet is the default; any Spark data source (``orc``, ``json``, ``jdbc`` with
    its usual options) goes through the same reader. The result carries exactly
    the declared columns in declared order, so column pruning and filter pushdown
    reach the scan.
    """
    declared = LOADABLE[name]
    path = options.pop("path", None) or table_path(location, name, fmt)
    reader = spark.read.format(fmt).options(**options)
    if verify and fmt in ("parquet", "orc"):
        check_schema(name, reader.load(path).schema, declared)
    if fmt in ("parquet", "orc"):
        df = reader.schema(declared).load(path)
    elif fmt == "jdbc":
        df = reader.load()
        check_schema(name, df.schema, declared)
    else:
        df = reader.schema(declared).load(path)
    return df.select(*[F.col(f.name) for f in declared.fields])


class Tables:
    """Lazy accessor for the tables of one location.

    ``Tables(spark, path).sale_headers`` builds (once) the typed scan of that
    table; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.location, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LOADABLE:
            raise AttributeError(name)
        return self[name]


def month_column(name: str) -> F.Column | None:
    """The ``yyyy-MM`` partition value of a fact table, or None for dimensions."""
    col = MONTH_PARTITIONED.get(name)
    if col is None:
        return None
    return F.date_format(F.col(col), "yyyy-MM")


def write_table(df: DataFrame, location: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as the snapshot ``location/name.parquet``.

    Facts are partitioned by month of their date column so that date-range
    queries prune whole folders. The default mode refuses to overwrite: a new
    snapshot always goes to a fresh location, never over an input.
    """
    path = table_path(location, name)
    month = month_column(name)
    writer = df
    if month is not None:
        # A month's rows go to few tasks, so that not every task writes a file for every month; large months are split.
        writer = df.withColumn("month", month).hint("rebalance", "month")
        writer.write.mode(mode).partitionBy("month").parquet(path)
    else:
        writer.write.mode(mode).parquet(path)
    return path


def load_snapshot(spark: SparkSession, location: str, name: str,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Read a snapshot written by ``write_table`` back with the declared columns.

    With ``start`` or ``end`` (both included) only a fact's rows of these dates
    are given, and only the folders of their months are read.
    """
    stored = TABLES[name].fields + ([StructField("month", StringType())] if name in MONTH_PARTITIONED else [])
    df = spark.read.schema(StructType(stored)).parquet(table_path(location, name))
    if start or end:
        day = F.col(MONTH_PARTITIONED[name]).cast("date")
        if start:
            df = df.filter((F.col("month") >= f"{start:%Y-%m}") & (day >= F.lit(start)))
        if end:
            df = df.filter((F.col("month") <= f"{end:%Y-%m}") & (day <= F.lit(end)))
    return df.select(*[F.col(f.name) for f in TABLES[name].fields])


def export_json(df: DataFrame, location: str) -> str:
    """Write ``df`` as JSON lines to a fresh folder, keeping NULL fields as null."""
    (df.write.mode("errorifexists")
       .option("ignoreNullFields", "false")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
       .json(location))
    return location


def committed_outputs(spark: SparkSession, out: str) -> str | None:
    """The attempt folder recorded as complete under ``out``, if any."""
    from pyspark.errors import AnalysisException
    try:
        rows = spark.read.schema("attempt string").json(os.path.join(out, "_committed")).collect()
    except AnalysisException:
        return None
    return rows[0]["attempt"] if rows else None


def publish_outputs(spark: SparkSession, out: str, parts: dict[str, DataFrame],
                    tables: dict[str, DataFrame] | None = None) -> str:
    """Write the outputs of one job run under ``out`` and record them as complete.

    Each run writes into a fresh attempt folder; only when every part is
    written is the attempt recorded in ``out/_committed``. A rerun after a
    stop finds the recorded attempt and writes nothing again, so a change is
    never applied twice; an unfinished attempt is simply ignored. ``tables``
    are written as snapshots (facts partitioned by month). A part or table may also be
    a function that builds it from parts written before it (given a reader),
    so that a derived part does not recompute its source.
    """
    import uuid
    done = committed_outputs(spark, out)
    if done is not None:
        return done
    attempt = os.path.join(out, f"attempt-{uuid.uuid4().hex}")
    for name, df in parts.items():
        if callable(df):
            df = df(lambda part: read_output(spark, attempt, part))
        df.write.mode("errorifexists").parquet(os.path.join(attempt, name))
    for name, df in (tables or {}).items():
        if callable(df):
            df = df(lambda part: read_output(spark, attempt, part))
        write_table(df, os.path.join(attempt, "snapshot"), name)
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode(
        "errorifexists").json(os.path.join(out, "_committed"))
    return attempt


def read_output(spark: SparkSession, attempt: str, part: str) -> DataFrame:
    """Read back one part written by ``publish_outputs``."""
    return spark.read.parquet(os.path.join(attempt, part))
