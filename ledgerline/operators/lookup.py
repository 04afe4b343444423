"""Rows for a set of keys, with a ``found`` flag, for any of the lookup tables.

The keys are a DataFrame (one ``key`` column) of any size; the lookup is a
left join on the table's key, so it runs the same for ten keys or a billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Table -> (key column, columns returned, whether only active rows count).
LOOKUPS = {
    "articles": ("article_id", None, True),
    "warehouse_orders": ("order_id", None, False),
    "employees": ("employee_id", None, False),
    "staff_users": ("user_id", ["username", "first_name", "last_name", "email", "phone", "role",
                                "department", "status", "hiring_date", "last_login"], False),
    "reports": ("report_id", None, False),
}


def lookup_by_keys(name: str, table: DataFrame, keys: DataFrame) -> DataFrame:
    """For each ``key``, the row of ``table`` with that key and ``found``.

    Articles count only when active; users return their profile columns;
    other tables the whole row. For reports, pass the reports a viewer may
    see (``operators.reports.visible_reports``) as ``table``.
    """
    key, columns, active_only = LOOKUPS[name]
    rows = table.filter(F.col("is_active")) if active_only else table
    cols = columns or [c for c in table.columns if c != key]
    hits = rows.select(F.col(key).cast(keys.schema["key"].dataType).alias("key"), *cols,
                       F.lit(True).alias("_hit"))
    return (keys.select("key").join(hits, "key", "left")
                .select("key", F.coalesce("_hit", F.lit(False)).alias("found"), *cols))
