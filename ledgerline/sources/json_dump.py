"""Typed tables from dumps of JSON lines, one object per row."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.session import materialize
from ledgerline.sources.schemas import TABLES
from ledgerline.sources.tables import load_snapshot, write_table

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]"
# What the source schema fills in for a missing field.
DEFAULTS = {"currency": "DA", "is_active": True, "is_existing_client": False, "is_read": False,
            "total_amount": 0, "paid_amount": 0, "priority": "Normal"}
FIRST_STATUS = {"staff_users": "Active", "employees": "Active", "sale_headers": "Draft", "invoices": "Pending"}
ON_ARRIVAL = ("created_at", "updated_at", "sale_date", "issue_date")


def column_defaults(name: str, now: dt.datetime) -> dict[str, object]:
    """Default of each column of a table that has one."""
    known = DEFAULTS | dict.fromkeys(ON_ARRIVAL, now)
    if name in FIRST_STATUS:
        known["status"] = FIRST_STATUS[name]
    return {c: known[c] for c in TABLES[name].names if c in known}


def load_json_dump(spark: SparkSession, path: str, name: str, out: str, now: dt.datetime) -> DataFrame:
    """Load the lines in ``path`` as table ``name`` into ``out`` and count values per column.

    A missing or null field takes its column's default, else it is NULL. Lines
    that hold no JSON object, or values of another type, are kept under
    ``out/quarantine``. Returns ``table_name``, ``column_name``, ``rows``,
    ``defaulted`` and ``nulls`` (those left in the loaded table).
    """
    declared = TABLES[name]
    parsed = F.from_json("value", StructType([*declared.fields, StructField("_bad", StringType())]),
                         {"columnNameOfCorruptRecord": "_bad", "timestampNTZFormat": TIMESTAMPS})
    fits = F.col("value").rlike(r"^\s*\{") & F.col("row").isNotNull() & F.col("row._bad").isNull()
    # A line that fits is kept as its typed row only, any other as its text only.
    lines = materialize(spark.read.text(path).select("value", parsed.alias("row")).select(
        F.when(~fits, F.col("value")).alias("refused"), F.when(fits, F.col("row").dropFields("_bad")).alias("row")), f"json-{name}")
    lines.filter(F.col("refused").isNotNull()).select("refused").write.text(os.path.join(out, "quarantine", name))
    rows = lines.filter(F.col("refused").isNull()).select("row.*")
    defaults = column_defaults(name, now)
    write_table(rows.select(*[F.coalesce(F.col(f.name), F.lit(defaults.get(f.name)).cast(f.dataType)).alias(f.name)
                              for f in declared]), out, name)

    def missing(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in declared.names])

    before, after = missing(rows).first(), missing(load_snapshot(spark, out, name)).first()
    return spark.createDataFrame(
        [(name, c, after["_rows"], before[c] if c in defaults else 0, after[c]) for c in declared.names],
        "table_name string, column_name string, rows long, defaulted long, nulls long")
