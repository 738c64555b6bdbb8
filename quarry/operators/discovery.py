"""Find undeclared keys, references between tables, and the names that misspelt ones stand for.

All three avoid comparing everything with everything.  Column sets are tried on a few rows
first, because a set that repeats there is no key of the table.  References are found by
bringing equal values of all columns together once.  Near names meet in a part that the
edits between them leave as it is.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


FIRST_ROWS = 2000
MOST_EDITS = 2


def _all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------------- keys
Columns = tuple[str, ...]


def _repeating(tables: dict[str, DataFrame], sets: list[tuple[str, Columns]]) -> set[tuple[str, Columns]]:
    """The column sets in whose values two different rows agree; copies of a row don't count.

    Every row gives two hashes of its values in each set and one of the whole row, so all
    sets of all tables are judged in one aggregation, whatever the width of the rows.
    """
    parts = []
    for name, df in tables.items():
        own = [(i, columns) for i, (table, columns) in enumerate(sets) if table == name]
        if own:
            row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
            entries = [F.struct(F.lit(i).alias("set"), F.xxhash64(*c).alias("a"), F.xxhash64(F.lit(i), *c).alias("b")) for i, c in own]
            parts.append(df.select(row.alias("row"), F.explode(F.array(*entries)).alias("e")).select("row", "e.*"))
    if not parts:
        return set()
    groups = _all(parts).groupBy("set", "a", "b").agg(F.min("row").alias("low"), F.max("row").alias("high"))
    return {sets[r.set] for r in groups.where("low <> high").select("set").distinct().collect()}  # at most all sets


def minimal_keys(tables: dict[str, DataFrame], most_columns: int = 3) -> list[tuple[str, Columns]]:
    """All smallest sets of columns without NULLs that tell the different rows of each table apart."""
    nulls = _all([df.agg(F.array(*[F.coalesce(F.sum(F.col(c).isNull().cast("long")), F.lit(0)) for c in df.columns]).alias("nulls"))
                  .withColumn("name", F.lit(name)) for name, df in tables.items()]).collect()
    full = {r.name: [c for c, n in zip(tables[r.name].columns, r.nulls) if not n] for r in nulls}
    sets = [(name, c) for name in tables for k in range(1, most_columns + 1) for c in combinations(full[name], k)]
    repeating = _repeating({name: df.limit(FIRST_ROWS) for name, df in tables.items()}, sets)
    sets = [s for s in sets if s not in repeating]
    found: list[tuple[str, Columns]] = []
    for k in range(1, most_columns + 1):
        tried = [(name, c) for name, c in sets if len(c) == k and not any(name == t and set(key) <= set(c) for t, key in found)]
        repeating = _repeating(tables, tried)
        found += [s for s in tried if s not in repeating]
    return found


# ---------------------------------------------------------------- references
def possible_references(spark: SparkSession, tables: dict[str, DataFrame], parents: list[str], max_orphans: float) -> DataFrame:
    """Which bigint columns point to the first column of which table of ``parents``, with few orphans.

    Equal values are counted per column first, so a value held by much of a table is one
    row in the shuffle that brings the columns of a value together.
    """
    columns = [(name, f.name) for name, df in tables.items() for f in df.schema if isinstance(f.dataType, T.LongType)]
    parts = []
    for name, df in tables.items():
        own = [F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, (table, c) in enumerate(columns) if table == name]
        if own:
            parts.append(df.select(F.explode(F.array(*own)).alias("e")).select("e.*"))
    held = (_all(parts).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n")).checkpoint(eager=True))
    totals = held.groupBy("column").agg(F.sum("n").alias("child_rows"), F.count("*").alias("parent_values"))
    keys = [i for i, (name, c) in enumerate(columns) if name in parents and tables[name].columns[0] == c]
    # At most one entry for each column comes together here.
    together = held.groupBy("value").agg(F.collect_list(F.struct("column", "n")).alias("held"))
    pairs = (together.select(F.explode("held").alias("child"), "held").select("child", F.explode("held").alias("parent"))
             .where(F.col("parent.column").isin(keys) & (F.col("parent.column") != F.col("child.column")))
             .groupBy(F.col("child.column").alias("child"), F.col("parent.column").alias("parent"))
             .agg(F.sum("child.n").alias("matched"), F.count("*").alias("common")))
    named = spark.createDataFrame(
        [(i, p, *columns[i], *columns[p]) for i in range(len(columns)) for p in keys if i != p],
        "child int, parent int, child_table string, child_column string, parent_table string, parent_column string")
    orphans = F.col("child_rows") - F.coalesce("matched", F.lit(0))
    share = F.coalesce("common", F.lit(0)) / F.col("parent_values")
    return (named.join(totals.select(F.col("column").alias("child"), "child_rows"), "child")
            .join(totals.select(F.col("column").alias("parent"), "parent_values"), "parent", "left").join(pairs, ["child", "parent"], "left")
            .where(orphans <= F.col("child_rows") * F.lit(max_orphans))
            .select("child_table", "child_column", "parent_table", "parent_column", orphans.alias("orphan_rows"),
                    F.coalesce(share, F.lit(0.0)).alias("parent_coverage")))


# --------------------------------------------------------------- near names
def _compared(text: str) -> Column:
    return F.lower(F.trim(text))


def nearest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """For each ``text`` the nearest ``name`` within MOST_EDITS edits and half the text's length.

    Case and outer spaces don't count; of equally near names the first one wins.  A name is cut
    into MOST_EDITS + 1 pieces, one of which any text within reach holds unchanged, at most
    MOST_EDITS places away.  Only texts and names that share such a piece are compared.
    """
    pieces = MOST_EDITS + 1
    begin = lambda size, k: f"({size} * {k}) div {pieces}"
    owned = (names.where("name is not null").distinct().withColumn("plain", _compared("name")).withColumn("size", F.length("plain"))
             .withColumn("k", F.explode(F.expr(f"sequence(0, {MOST_EDITS})")))
             .select("name", "plain", "size", "k",
                     F.expr(f"substring(plain, {begin('size', 'k')} + 1, {begin('size', '(k + 1)')} - {begin('size', 'k')})").alias("piece")))
    near = f"sequence(-{MOST_EDITS}, {MOST_EDITS})"
    sought = (texts.select("text").distinct().withColumn("own", _compared("text"))
              .withColumn("size", F.explode(F.expr(f"transform({near}, d -> length(own) + d)"))).where("size >= 0")
              .withColumn("k", F.explode(F.expr(f"sequence(0, {MOST_EDITS})")))
              .withColumn("at", F.explode(F.expr(f"transform({near}, d -> {begin('size', 'k')} + d)")))
              .withColumn("long", F.expr(f"{begin('size', '(k + 1)')} - {begin('size', 'k')}"))
              .where("at >= 0 and at + long <= length(own)")
              .select("text", "own", "size", "k", F.expr("substring(own, at + 1, long)").alias("piece")).distinct())
    edits = F.levenshtein("own", "plain", MOST_EDITS)
    return (sought.join(owned, ["size", "k", "piece"]).select("text", "name", "own", edits.alias("distance"))
            .where((F.col("distance") >= 0) & (2 * F.col("distance") < F.length("own")))
            .groupBy("text").agg(F.min(F.struct("distance", "name")).alias("best"))
            .select("text", F.col("best.name").alias("name"), F.col("best.distance").alias("distance")))
