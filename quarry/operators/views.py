"""Published views, writes through views, and materialized results.

**Views** are catalog views over table names, so they follow a table that is
replaced by a new version.  Replacing a view may only append columns: the old
column names must be a prefix of the new ones, which Spark itself does not
check.

**Writable views** are described by a :class:`ViewSpec` -- base table,
exposed columns and the view's predicate.  An update through the view
changes base rows the view shows *and* the update selects; an insert fills
hidden columns with their defaults.  With a check option, a written row that
the view's own predicate would hide is rejected; unknown counts as hidden.

**Materialized results** are Parquet tables that remember their defining
query (``quarry.definition``) and whether they hold data
(``quarry.populated``).  Reading an unpopulated result, by whatever way,
fails instead of returning no rows.  A full refresh recomputes and replaces the table; a keyed
refresh recomputes, compares old and new rows per key, and applies only the
difference -- readers see the old or the new result, never a mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.expressions import hit
from quarry.operators import changes
from quarry.operators.integrity import duplicate_keys
from quarry.sources.catalog import Workspace, schema_ddl

POPULATED = "quarry.populated"
DEFINITION = "quarry.definition"


# --------------------------------------------------------------- views
def publish_view(ws: Workspace, name: str, select_sql: str) -> DataFrame:
    """``CREATE VIEW name AS select_sql``; returns the view's rows."""
    ws.create_view(name, select_sql)
    return ws.table(name)


def replace_view(ws: Workspace, name: str, select_sql: str) -> DataFrame:
    """``CREATE OR REPLACE VIEW``, allowing only appended columns."""
    old = ws.table(name).columns
    new = ws.spark.sql(select_sql).columns
    if new[: len(old)] != old:
        raise ValueError(f"view {name}: new columns {new} must start with the old ones {old}")
    ws.create_view(name, select_sql, replace=True)
    return ws.table(name)


def rename_view(ws: Workspace, name: str, new_name: str) -> None:
    ws.spark.sql(f"ALTER VIEW {ws.qualified(name)} RENAME TO {ws.qualified(new_name)}")


def drop_view(ws: Workspace, name: str) -> None:
    ws.spark.sql(f"DROP VIEW IF EXISTS {ws.qualified(name)}")


@dataclass(frozen=True)
class ViewSpec:
    """A one-table view that accepts writes."""

    base: str
    columns: tuple[str, ...]
    predicate_sql: str | None = None
    check_option: bool = False

    def predicate(self) -> Column:
        return F.expr(self.predicate_sql) if self.predicate_sql else F.lit(True)

    def select_sql(self, ws: Workspace) -> str:
        cols = ", ".join(f"`{c}`" for c in self.columns)
        where = f" WHERE {self.predicate_sql}" if self.predicate_sql else ""
        return f"SELECT {cols} FROM {ws.qualified(self.base)}{where}"


class CheckOptionViolation(ValueError):
    """Raised when a write through a checked view would hide rows."""

    def __init__(self, message: str, rejected: DataFrame):
        super().__init__(message)
        self.rejected = rejected


def update_through_view(ws: Workspace, spec: ViewSpec, assignments: dict[str, Column],
                        where: Column | None, returning) -> changes.Change:
    """An UPDATE on the view, as a change of its base table."""
    hidden = set(assignments) - set(spec.columns)
    if hidden:
        raise ValueError(f"columns not in the view: {sorted(hidden)}")
    base = ws.table(spec.base)
    selected = spec.predicate() if where is None else spec.predicate() & where
    if spec.check_option:
        rejected = check_option_rejects(ws, spec, assignments, where, [F.lit(1).alias("one")])
        if not rejected.isEmpty():
            raise CheckOptionViolation("update would move rows out of the view", rejected)
    return changes.update(base, assignments, selected, returning)


def check_option_rejects(ws: Workspace, spec: ViewSpec, assignments: dict[str, Column],
                         where: Column | None, returning) -> DataFrame:
    """Target rows whose updated version the view would hide, with ``returning``
    columns evaluated on the old row (new values via the assignments)."""
    base = ws.table(spec.base)
    selected = spec.predicate() if where is None else spec.predicate() & where
    predicate_on_new = F.expr(spec.predicate_sql) if spec.predicate_sql else F.lit(True)
    new_cols = {c: (assignments[c] if c in assignments else F.col(c)) for c in base.columns}
    staged = base.where(hit(selected)).select(
        *[F.col(c).alias(f"__old_{c}") for c in base.columns],
        *[new_cols[c].alias(c) for c in base.columns],
    )
    rejected = staged.where(~hit(predicate_on_new))
    return rejected.select(*returning)


def insert_through_view(ws: Workspace, spec: ViewSpec, batch: DataFrame, returning) -> changes.Change:
    """An INSERT on the view: hidden base columns take their defaults."""
    extra = set(batch.columns) - set(spec.columns)
    if extra:
        raise ValueError(f"columns not in the view: {sorted(extra)}")
    change = changes.insert(ws, spec.base, batch, returning=returning)
    if spec.check_option:
        bad = change.appended.where(~hit(spec.predicate()))
        if not bad.isEmpty():
            raise CheckOptionViolation("insert would create rows the view hides", bad)
    return change


# ------------------------------------------------------- materialized results
def materialize(ws: Workspace, name: str, definition_sql: str, with_data: bool = True) -> None:
    """Store a query's result with its definition.

    ``with_data=False`` declares the result without computing it; reads fail
    until the first refresh.
    """
    result = ws.spark.sql(definition_sql)
    props = {DEFINITION: definition_sql, POPULATED: "true" if with_data else "false"}
    ws.create(name, schema_ddl(result), props)
    if with_data:
        ws.append(name, result)
    else:
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in result.schema)
        ws.publish(name, ws.stored(name), f"SELECT {columns} FROM VALUES (1) AS one_row(n) "
                                          f"WHERE raise_error('{name} has not been populated; refresh it first') IS NULL")


class NotPopulated(RuntimeError):
    """Raised when reading a materialized result that was never refreshed."""


def read_materialized(ws: Workspace, name: str) -> DataFrame:
    if ws.properties(name).get(POPULATED) != "true":
        raise NotPopulated(f"materialized result {name} has not been populated; refresh it first")
    return ws.table(name)


def refresh_full(ws: Workspace, name: str) -> DataFrame:
    """Recompute a materialized result and publish it, keeping its definition."""
    definition = ws.properties(name)[DEFINITION]
    ws.replace(name, ws.spark.sql(definition))
    ws.set_properties(name, {POPULATED: "true"})
    return ws.table(name)


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def refresh_keyed(ws: Workspace, name: str, key: list[str]) -> DataFrame:
    """Refresh by key: apply only rows that changed, return old and new values.

    Refuses a result that was never populated or whose key is not unique.
    Returns one row per changed key: the key, then ``old_<c>`` and ``new_<c>``
    for every other column.  The new table is the old one without the changed
    keys plus their new rows, which equals a full recomputation.
    """
    props = ws.properties(name)
    if props.get(POPULATED) != "true":
        raise NotPopulated(f"materialized result {name} must be populated before a keyed refresh")
    old = ws.table(name)
    if not duplicate_keys(old, key).isEmpty():
        raise ValueError(f"materialized result {name}: key {key} is not unique")
    new = ws.stage(f"{name}_new", ws.spark.sql(props[DEFINITION]))
    if not duplicate_keys(new, key).isEmpty():
        raise ValueError(f"materialized result {name}: key {key} is not unique in the new rows")
    others = [c for c in old.columns if c not in key]
    o = old.select(*key, *[F.col(c).alias(f"old_{c}") for c in others], F.lit(True).alias("__in_old"))
    n = new.select(*[F.col(k).alias(f"__new_{k}") for k in key], *[F.col(c).alias(f"new_{c}") for c in others], F.lit(True).alias("__in_new"))
    # A NULL key is a key like any other here.
    same = reduce(lambda acc, k: acc & F.col(k).eqNullSafe(F.col(f"__new_{k}")), key, F.lit(True))
    both = o.join(n, same, "full").withColumns({k: F.coalesce(k, f"__new_{k}") for k in key}).drop(
        *[f"__new_{k}" for k in key])
    changed = reduce(
        lambda acc, c: acc | _differs(F.col(f"old_{c}"), F.col(f"new_{c}")),
        others,
        F.col("__in_old").isNull() | F.col("__in_new").isNull(),
    )
    diff = ws.stage(f"{name}_diff", both.where(changed))
    changed_keys = diff.select(*[F.col(k).alias(f"__new_{k}") for k in key])
    kept = old.join(changed_keys, same, "left_anti")
    fresh = diff.where(F.col("__in_new")).select(*key, *[F.col(f"new_{c}").alias(c) for c in others])
    ws.replace(name, kept.unionByName(fresh).select(*old.columns))
    cols = list(key)
    for c in others:
        cols += [f"old_{c}", f"new_{c}"]
    return diff.select(*cols)
