"""Shared pieces of the change jobs.

A change job turns a table snapshot and a log of changes into a new snapshot
plus one decision per change. The logs can deliver a change twice (same
``seq``) and out of ``ts`` order; every job applies changes per key in
``seq`` order and counts a repeated ``seq`` once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType


@dataclass
class ChangeResult:
    """Outcome of applying a batch of changes to one table."""

    summary: DataFrame              # per changed key, as reported
    snapshot: DataFrame             # the whole table after the changes
    decisions: DataFrame            # seq, target, action, accepted, reason
    extra: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def rejected(self) -> DataFrame:
        """Changes that were not applied, with the reason."""
        return self.decisions.filter(~F.col("accepted")).select("seq", "target", "action", "reason")


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries of a change are copies."""
    return log.dropDuplicates(["seq"])


def changes_for(log: DataFrame, target: str, action: str | None = None) -> DataFrame:
    """The distinct changes of one target (and optionally one action)."""
    cond = F.col("target") == target
    if action is not None:
        cond = cond & (F.col("action") == action)
    return distinct_changes(log.filter(cond))


def decision(accepted: Column, reason: Column) -> list[Column]:
    """``accepted`` and ``reason`` columns of a decision ('' when accepted)."""
    acc = F.coalesce(accepted, F.lit(False)).cast(BooleanType())
    return [acc.alias("accepted"),
            F.when(acc, F.lit("")).otherwise(F.coalesce(reason, F.lit("rejected")))
             .cast(StringType()).alias("reason")]


def first_reason(*pairs: tuple[Column, str]) -> Column:
    """The reason of the first condition that holds, else NULL."""
    out = None
    for cond, text in pairs:
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


def update_rows(snapshot: DataFrame, changes: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """``snapshot`` with ``values`` set in the rows whose key is in ``changes`` (one row per key), in a single join."""
    joined = snapshot.join(changes.withColumn("_changed", F.lit(True)), key, "left")
    return joined.select(*[F.when(F.col("_changed"), values[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
                           if f.name in values else F.col(f.name) for f in snapshot.schema])


def replace_rows(snapshot: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``snapshot`` with the rows of ``changed`` (same columns) replacing those with the same key."""
    cols = snapshot.columns
    kept = snapshot.join(changed.select(key), key, "left_anti")
    return kept.unionByName(changed.select(*cols))
