"""Rules and keys declared for stored tables.

A ``StoredRule`` is adopted only if no stored row breaks it.  It is then kept as a table
property, survives rewrites of the table, and every later change is checked against it
before anything is written.  ``cascade_delete`` deletes rows with all that point to them,
as a list of declared keys requires.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import integrity
from quarry.sources.catalog import PROPERTY_PREFIX, Workspace

RULE_PROPERTY = PROPERTY_PREFIX + "rule."
CHILD_PROPERTY = PROPERTY_PREFIX + "child."  # on a table that a foreign key of the named table points to


@dataclass(frozen=True)
class StoredRule:
    """A rule as it is kept with its table: names and SQL text only."""

    name: str
    kind: str  # "check", "not_null", "unique", "primary_key", "foreign_key"
    columns: tuple[str, ...] = ()
    condition: str | None = None  # of a check
    parent: str | None = None  # table that a foreign key points to
    parent_columns: tuple[str, ...] = ()

    def over(self, tables) -> integrity.Rule:
        """The rule ready to run; ``tables`` gives the rows of a table by its name."""
        return integrity.Rule(
            self.name, self.kind, tuple(self.columns),
            predicate=F.expr(self.condition) if self.condition else None,
            parent=tables(self.parent) if self.parent else None,
            parent_columns=tuple(self.parent_columns),
        )


def count_breaches(ws: Workspace, table: str, rules: list[StoredRule],
                   tables: Callable[[str], DataFrame] | None = None) -> dict[str, int]:
    """How many rows break each broken rule; ``tables`` gives other rows than the stored ones."""
    tables = tables or ws.table
    rows = tables(table)
    found = integrity.violations(rows, [r.over(tables) for r in rules], rows.columns[0])
    counts = found.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    return {r.rule: r.violations for r in counts.collect()}  # one row per declared rule at most


def adopt(ws: Workspace, table: str, rules: list[StoredRule]) -> dict[str, int]:
    """Keep those rules with the table that no stored row breaks; breaches of every rule."""
    broken = count_breaches(ws, table, rules)
    kept = {RULE_PROPERTY + r.name: json.dumps(asdict(r)) for r in rules if r.name not in broken}
    if kept:
        ws.set_properties(table, kept)
    for parent in {r.parent for r in rules if r.parent and r.name not in broken}:
        ws.set_properties(parent, {CHILD_PROPERTY + table: "true"})
    return {r.name: broken.get(r.name, 0) for r in rules}


def adopted_rules(ws: Workspace, table: str) -> list[StoredRule]:
    return [StoredRule(**json.loads(v)) for k, v in ws.properties(table).items() if k.startswith(RULE_PROPERTY)]


def _refuse(table: str, broken: dict[str, int]) -> None:
    if broken:
        raise ValueError(f"change of {table} refused, rows breaking its rules: {broken}")


def enforce(ws: Workspace, changed: dict[str, DataFrame]) -> None:
    """Refuse the next content of tables if it breaks an adopted rule.

    That holds for their own rules and for foreign keys of other tables that point to them.
    """
    rows = lambda name: changed[name] if name in changed else ws.table(name)
    for table in changed:
        rules = adopted_rules(ws, table)
        _refuse(table, count_breaches(ws, table, rules, rows) if rules else {})
        children = {p.removeprefix(CHILD_PROPERTY) for p in ws.properties(table) if p.startswith(CHILD_PROPERTY)}
        for child in children - set(changed):
            keys = [r for r in adopted_rules(ws, child) if r.parent == table] if ws.exists(child) else []
            _refuse(table, {f"{child}.{r}": n for r, n in count_breaches(ws, child, keys, rows).items()} if keys else {})


def enforce_new(ws: Workspace, added: dict[str, DataFrame]) -> None:
    """Refuse rows to be appended if they break an adopted rule.

    Stored rows keep the rules already, so they are only asked for the keys of new ones.
    Foreign keys may point to stored or new rows.
    """
    rows = lambda name: ws.table(name).unionByName(added[name]) if name in added else ws.table(name)
    for table, new in added.items():
        rules = adopted_rules(ws, table)
        if not rules:
            continue
        found = integrity.violations(new, [r.over(rows) for r in rules], new.columns[0]).select("rule")
        for r in rules:
            if r.kind in ("unique", "primary_key"):
                keys = ws.table(table).select(*r.columns)
                found = found.unionByName(new.join(keys, list(r.columns), "left_semi").select(F.lit(r.name).alias("rule")))
        _refuse(table, {r.rule: r.n for r in found.groupBy("rule").agg(F.count("*").alias("n")).collect()})


@dataclass(frozen=True)
class Key:
    """A declared foreign key and what a delete of its parent row does: "cascade" or "restrict"."""

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str = "cascade"


def cascade_delete(ws: Workspace, table: str, doomed: DataFrame, keys: list[Key]) -> dict[str, DataFrame]:
    """Delete the rows of ``table`` whose key is in the one column of ``doomed``, and all that point to them.

    Returns the deleted rows of each table.  Nothing is written if rows remain under a
    restricting key.  Children are replaced before their parents, so no stored state has
    orphans.  Cascading keys may not form a cycle.
    """
    cascading = [k for k in keys if k.on_delete == "cascade"]
    above = {table: set()}
    for k in cascading:
        above.setdefault(k.child, set()).add(k.parent)
    order = list(TopologicalSorter(above).static_order())
    gone: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    lost = lambda k: gone[k.parent].select(k.parent_column)
    for name in order:
        cuts = [(k.column, lost(k)) for k in cascading if k.child == name and k.parent in gone]
        if name == table:
            cuts.append((doomed.columns[0], doomed))
        if not cuts:
            continue
        rows = stored = ws.table(name)
        for i, (column, values) in enumerate(cuts):
            marks = values.select(F.col(values.columns[0]).alias(f"__hit{i}")).distinct()
            rows = rows.join(marks, F.col(column) == F.col(f"__hit{i}"), "left")
        hit = reduce(lambda a, b: a | b, [F.col(f"__hit{i}").isNotNull() for i in range(len(cuts))])
        gone[name] = ws.stage(f"{name}_deleted", rows.where(hit).select(*stored.columns))
        kept[name] = rows.where(~hit).select(*stored.columns)
    for k in keys:
        if k.on_delete == "restrict" and k.parent in gone:
            children = kept[k.child] if k.child in kept else ws.table(k.child)
            if not integrity.blockers(gone[k.parent], [k.parent_column], children, [k.column]).isEmpty():
                raise ValueError(f"{k.child}.{k.column} still points to rows of {k.parent} that are to be deleted")
    enforce(ws, kept)
    staged = {name: ws.prepare(name, rows) for name, rows in kept.items()}
    for name in reversed(order):
        if name in staged:
            ws.commit(name, staged[name])
    return gone
