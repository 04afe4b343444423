"""SQL fragments shared by the check queries."""

from __future__ import annotations


def pct_change_sql(current: str, previous: str) -> str:
    """SQL for the percentage change rounded half away from zero to one decimal.

    Computed on integer cents so that ties round exactly as decimals do.
    """
    n = f"(CAST(({current} - {previous}) * 100 AS HUGEINT) * 1000)"
    d = f"CAST({previous} * 100 AS HUGEINT)"
    return (f"(CASE WHEN {previous} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) / 10.0 "
            f"ELSE 0 END)::DOUBLE")


def page_columns_sql(order: str, page_size: int) -> str:
    """SQL for position, page, total and total_pages over the whole result."""
    pos = f"row_number() OVER (ORDER BY {order})"
    return (f"{pos} AS position, CAST(ceil({pos} / {page_size}) AS BIGINT) AS page, "
            f"count(*) OVER () AS total, CAST(ceil(count(*) OVER () / {page_size}) AS BIGINT) AS total_pages")
