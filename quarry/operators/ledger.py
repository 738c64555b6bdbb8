"""Counts and sums that follow changes of their tables instead of being computed anew.

A ledger keeps, for each source table, key and item, how many rows there are and what an
amount adds up to.  Added rows count up, removed rows count down, and an updated row is one
of each.  Counts of distinct items stay right when rows go, because an item is only gone
with its last row.  The ledger lies in PARTS partitions by key, and a change rewrites only
those it touches, without a look at the rows that stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.catalog import Workspace

PARTS = 64
ENTRY = ["source", "key", "item"]


def tally(source: str, rows: DataFrame, key: str, amount: str, item: str | None = None, removed: bool = False) -> DataFrame:
    """What added or removed rows change in a ledger; rows with a NULL key don't count."""
    sign = -1 if removed else 1
    return (rows.where(F.col(key).isNotNull())
            .groupBy(F.lit(source).alias("source"), F.col(key).cast("bigint").alias("key"),
                     (F.col(item) if item else F.lit(None)).cast("bigint").alias("item"))
            .agg((sign * F.count("*")).alias("n"), (sign * F.coalesce(F.sum(amount), F.lit(0))).cast("decimal(38,2)").alias("total")))


def open_ledger(ws: Workspace, name: str) -> None:
    ws.create(name, "source string, key bigint, item bigint, n bigint, total decimal(38,2), part int", partitioned_by=["part"])


def post(ws: Workspace, name: str, changes: list[DataFrame]) -> DataFrame:
    """Enter changes into a ledger and return the ``key`` of everything that they touch.

    A change that removes rows that were never added is refused.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int").alias("part")
    new = ws.stage(f"{name}_changes", reduce(DataFrame.unionByName, changes).select("*", part))
    stored = ws.table(ws.stored(name))
    touched = stored.join(new.select("part").distinct(), "part", "left_semi").unionByName(new)
    sums = touched.groupBy(*ENTRY, "part").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,2)").alias("total"))
    # Entries without rows stay, so that a partition is also written when its last row is gone.
    merged = ws.stage(f"{name}_merged", sums.select(*stored.columns))
    if not merged.where("n < 0").isEmpty():
        raise ValueError(f"ledger {name}: more rows removed than there were")
    ws.overwrite_partitions(name, merged.hint("rebalance", "part"))
    return new.select("key").distinct()


def entries(ws: Workspace, name: str, keys: DataFrame) -> DataFrame:
    """The entries of some keys that have rows."""
    return ws.table(name).where("n > 0").join(keys, "key", "left_semi")
