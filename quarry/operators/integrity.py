"""Integrity rules evaluated as distributed validation.

Parquet tables do not enforce constraints, so each rule here is a query that
returns the rows breaking it.  The semantics are SQL's:

* a CHECK fails only when its predicate is *false*; unknown (NULL) passes;
* NOT NULL fails on NULL;
* UNIQUE fails for every row whose value occurs in two or more rows, exact
  copies included; a key holding a NULL is exempt;
* PRIMARY KEY is NOT NULL plus UNIQUE;
* a FOREIGN KEY fails when a key without NULLs has no parent row.

All row-level rules of a table are evaluated in a single scan: each row
yields the array of rule names it breaks, and only breaking rows survive the
``explode``.  Key rules cost one aggregation each; duplicates are found by
counting per key with map-side partial aggregation and semi-joining back,
never by collecting a key's rows into one task, so a key held by a third of
the table is still counted in parallel.  The joins keep only the other side's keys
in memory; the rows pass by unsorted, however many of them hold one key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One declared rule of a table."""

    name: str
    kind: str  # "check", "not_null", "unique", "primary_key", "foreign_key"
    columns: tuple[str, ...] = ()
    predicate: Column | None = field(default=None, compare=False)
    parent: DataFrame | None = field(default=None, compare=False)
    parent_columns: tuple[str, ...] = ()


def check(name: str, predicate: Column) -> Rule:
    """CHECK (predicate): broken only where the predicate is false."""
    return Rule(name, "check", predicate=predicate)


def allowed_values(name: str, column: str, values) -> Rule:
    """CHECK (column IN (...)): exact comparison; NULL passes."""
    return Rule(name, "check", (column,), predicate=F.col(column).isin(list(values)))


def not_null(name: str, column: str) -> Rule:
    return Rule(name, "not_null", (column,))


def unique(name: str, *columns: str) -> Rule:
    return Rule(name, "unique", tuple(columns))


def primary_key(name: str, *columns: str) -> Rule:
    return Rule(name, "primary_key", tuple(columns))


def foreign_key(name: str, columns, parent: DataFrame, parent_columns) -> Rule:
    cols = (columns,) if isinstance(columns, str) else tuple(columns)
    pcols = (parent_columns,) if isinstance(parent_columns, str) else tuple(parent_columns)
    return Rule(name, "foreign_key", cols, parent=parent, parent_columns=pcols)


def _row_failure(rule: Rule) -> Column | None:
    if rule.kind == "check":
        return F.coalesce(~rule.predicate, F.lit(False))
    if rule.kind == "not_null":
        return F.col(rule.columns[0]).isNull()
    if rule.kind == "primary_key":
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rule.columns])
    return None


def duplicate_keys(df: DataFrame, columns) -> DataFrame:
    """Keys (without NULLs) held by two or more rows, with their row counts."""
    cols = list(columns)
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)


def duplicate_rows(df: DataFrame, columns) -> DataFrame:
    """Rows whose key (without NULLs) is held by two or more rows."""
    cols = list(columns)
    return df.join(duplicate_keys(df, cols).select(*cols).hint("shuffle_hash"), cols, "left_semi")


def orphans(child: DataFrame, columns, parent: DataFrame, parent_columns) -> DataFrame:
    """Child rows with a complete key that matches no parent row."""
    cols, pcols = list(columns), list(parent_columns)
    present = child
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)])
    return present.join(keys.hint("shuffle_hash"), cols, "left_anti")


def violations(df: DataFrame, rules, key: str | list[str]) -> DataFrame:
    """All breaking rows of ``df`` as ``(key..., rule)``, one row per breach.

    Row rules share one scan; each key rule adds one aggregation or join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = []
    row_rules = [(r, _row_failure(r)) for r in rules]
    row_rules = [(r, f) for r, f in row_rules if f is not None]
    if row_rules:
        broken = F.array_compact(F.array(*[F.when(f, F.lit(r.name)) for r, f in row_rules]))
        parts.append(df.select(*keys, F.explode(broken).alias("rule")))
    for r in rules:
        if r.kind in ("unique", "primary_key"):
            parts.append(duplicate_rows(df, r.columns).select(*keys, F.lit(r.name).alias("rule")))
        elif r.kind == "foreign_key":
            parts.append(
                orphans(df, r.columns, r.parent, r.parent_columns).select(*keys, F.lit(r.name).alias("rule"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blockers(doomed_parents: DataFrame, parent_columns, child: DataFrame, child_columns) -> DataFrame:
    """Child rows that reference parents about to be deleted (ON DELETE RESTRICT)."""
    pcols, ccols = list(parent_columns), list(child_columns)
    keys = doomed_parents.select(*[F.col(p).alias(c) for p, c in zip(pcols, ccols)])
    return child.join(keys, ccols, "left_semi")
