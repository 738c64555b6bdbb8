"""Cascading deletes over keys that may run in circles.

Staff belong to departments, departments have managers, and managers have managers.  The
deleted rows are found from the first ones outwards: each round adds the rows that point to
those found in the round before, until none is new.  Only keys are followed, not whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.declared import Key, enforce
from quarry.sources.catalog import Workspace, checkpoint_dir


def reach_dependents(ws: Workspace, table: str, doomed: DataFrame, keys: list[Key]) -> DataFrame:
    """All rows that have to go with the rows of ``table`` whose first column is in ``doomed``.

    ``keys`` point to the first column of their parent table.  Returns ``table_name``,
    ``row_key`` (the first column) and ``distance``, the fewest keys that lead to the first
    rows.  Rows with the same first column go together.  Tables nothing points to are left
    out; ``delete_reached`` finds their rows by their keys.
    """
    checkpoint_dir(ws.spark)
    parents = {k.parent for k in keys} | {table}
    links = [ws.table(k.child).where(F.col(k.column).isNotNull())
             .select(F.lit(k.child).alias("table_name"), F.col(ws.table(k.child).columns[0]).cast("long").alias("row_key"),
                     F.lit(k.parent).alias("to_table"), F.col(k.column).cast("long").alias("to_key"))
             for k in keys if k.child in parents]
    first = ws.table(table).columns[0]
    newest = (ws.table(table).join(doomed.select(F.col(doomed.columns[0]).alias(first)).distinct(), first, "left_semi")
              .select(F.lit(table).alias("table_name"), F.col(first).cast("long").alias("row_key")).distinct()
              .withColumn("distance", F.lit(0)).checkpoint(eager=True))
    if not links:
        return newest
    edges = reduce(DataFrame.unionByName, links).distinct().checkpoint(eager=True)
    found, distance = newest, 0
    while not newest.isEmpty():
        distance += 1
        reached = newest.select(F.col("table_name").alias("to_table"), F.col("row_key").alias("to_key"))
        next_rows = edges.join(reached, ["to_table", "to_key"], "left_semi").select("table_name", "row_key").distinct()
        known = found.select(F.col("table_name").alias("t"), F.col("row_key").alias("k"))
        newest = (next_rows.join(known, F.col("table_name").eqNullSafe(F.col("t")) & F.col("row_key").eqNullSafe(F.col("k")), "left_anti")
                  .withColumn("distance", F.lit(distance)).checkpoint(eager=True))
        found = found.unionByName(newest).checkpoint(eager=True)
    return found


def delete_reached(ws: Workspace, found: DataFrame, keys: list[Key]) -> None:
    """Write all tables without the rows found and those that point to them; replace none unless all could be written."""
    tables = {k.parent for k in keys} | {k.child for k in keys}
    kept = {}
    for name in sorted(tables):
        rows = ws.table(name)
        gone = lambda parent: found.where((F.col("table_name") == parent) & F.col("row_key").isNotNull()).select("row_key")
        for column, parent in {(rows.columns[0], name)} | {(k.column, k.parent) for k in keys if k.child == name}:
            rows = rows.join(gone(parent), F.col(column) == F.col("row_key"), "left_anti")
        kept[name] = rows
    enforce(ws, kept)
    staged = {name: ws.prepare(name, rows) for name, rows in kept.items()}
    for name, version in staged.items():
        ws.commit(name, version)
