"""Bulk changes that return the rows they affect.

Each change is a pure transform from a table's current rows to a
``Change``: the table's **next state** and the **affected rows** (what SQL's
``RETURNING`` would give).  ``apply`` then stores both in a
:class:`~quarry.sources.catalog.Workspace`: the affected rows are
materialized first, from the old state, and only then is the table replaced,
so returned rows never depend on data that the change replaces.

Semantics follow SQL:

* a row is changed or deleted only where the predicate is *true*; unknown
  keeps the row (``hit``);
* all assignments of one UPDATE read the old row, so they are made in one
  projection rather than chained ``withColumn`` calls;
* omitted columns take their declared default, while an explicit NULL stays
  NULL;
* generated keys are dense, follow a stated order, and never reuse a number
  handed out before -- the highest one is kept as a table property.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import hit
from quarry.operators import declared
from quarry.sources.catalog import Workspace, checkpoint_dir


@dataclass
class Change:
    """The outcome of a change: the next state and the rows it affected.

    ``mode`` is ``"replace"`` when the next state rewrites the table and
    ``"append"`` when ``appended`` rows are simply added to it.
    """

    next_state: DataFrame | None
    affected: DataFrame
    mode: str = "replace"
    appended: DataFrame | None = None
    key: str | None = None
    ambiguous: DataFrame | None = None
    ambiguous_policy: str | None = None


# ------------------------------------------------------------------ updates
def update(df: DataFrame, assignments: dict[str, Column], where: Column | None = None,
           returning=None) -> Change:
    """``UPDATE t SET c = e, ... WHERE p RETURNING ...``.

    ``returning`` lists Columns evaluated on the old row; the new value of an
    assigned column is its assignment expression, so old and new values come
    from the same projection without a self join.
    """
    matched = hit(where) if where is not None else F.lit(True)
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"no such columns: {sorted(unknown)}")
    next_state = df.select(
        *[
            (F.when(matched, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )
    affected = df.where(matched)
    if returning is not None:
        affected = affected.select(*returning)
    return Change(next_state, affected)


def update_from(df: DataFrame, source: DataFrame, on: list[tuple[str, str]],
                assignments: dict[str, Column], returning, where: Column | None = None,
                ambiguous: str = "raise") -> Change:
    """``UPDATE t SET ... FROM s WHERE t.a = s.b ...``.

    The source is reduced to one row per join key together with the number of
    source rows holding that key, so the join never multiplies target rows.
    A target row matching two or more source rows is ambiguous: with
    ``ambiguous="raise"`` applying the change is refused, with ``"skip"`` the
    row is left unchanged.  Either way it is not among the affected rows.
    Assignment and ``where`` expressions may use the source's other columns
    (as ``src_<name>``).
    """
    src_keys = [s for _, s in on]
    others = [c for c in source.columns if c not in src_keys]
    reduced = source.groupBy(*[F.col(s).alias(f"__key{i}") for i, s in enumerate(src_keys)]).agg(
        F.count(F.lit(1)).alias("__matches"), *[F.first(c).alias(f"src_{c}") for c in others]
    )
    cond = None
    for i, (t, _) in enumerate(on):
        term = df[t] == reduced[f"__key{i}"]
        cond = term if cond is None else cond & term
    joined = df.join(reduced, cond, "left")
    single = F.col("__matches") == 1
    matched = single & (hit(where) if where is not None else F.lit(True))
    next_state = joined.select(
        *[
            (F.when(matched, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )
    affected = joined.where(matched).select(*returning)
    return Change(
        next_state, affected,
        ambiguous=joined.where(F.col("__matches") > 1).select(*df.columns),
        ambiguous_policy=ambiguous,
    )


# ------------------------------------------------------------------ deletes
def delete(df: DataFrame, where: Column, returning=None) -> Change:
    """``DELETE FROM t WHERE p RETURNING ...``; unknown keeps the row."""
    gone = hit(where)
    affected = df.where(gone)
    if returning is not None:
        affected = affected.select(*returning)
    return Change(df.where(~gone), affected)


def delete_matching(df: DataFrame, doomed_keys: DataFrame, on: list[str], returning=None) -> Change:
    """Delete rows whose key is among ``doomed_keys`` (a semi and an anti join)."""
    affected = df.join(doomed_keys, on, "left_semi")
    if returning is not None:
        affected = affected.select(*returning)
    return Change(df.join(doomed_keys, on, "left_anti"), affected)


# ------------------------------------------------------------------ inserts
def with_defaults(batch: DataFrame, columns: list[str], types: dict[str, str],
                  defaults: dict[str, str]) -> DataFrame:
    """Complete a batch to the table's columns.

    Columns present in the batch keep their values, explicit NULLs included;
    absent columns take the declared default expression, or NULL.
    """
    out = []
    for c in columns:
        if c in batch.columns:
            out.append(F.col(c).cast(types[c]).alias(c))
        elif c in defaults:
            out.append(F.expr(defaults[c]).cast(types[c]).alias(c))
        else:
            out.append(F.lit(None).cast(types[c]).alias(c))
    return batch.select(*out)


def number_rows(batch: DataFrame, key: str, order: list[Column], start: Column | int,
                partitions: int | None = None) -> DataFrame:
    """Give each row a dense number ``start + 1, start + 2, ...`` in ``order``.

    No single task sees the whole batch: rows are range-partitioned on the
    order, each partition's size is counted, a running total of those counts
    (one row per partition) gives each partition its offset, and rows are
    numbered within their partition.  The partitioned batch is checkpointed
    first so that the counts and the numbering see the same partitions.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows tied on the order are spread by a content hash and then a row id,
    # so one order value held by many rows does not fill one partition;
    # which of the tied rows gets which number is left open.
    tiebreak = [F.xxhash64(*batch.columns).alias("__h"), F.monotonically_increasing_id().alias("__r")]
    placed = (
        batch.select("*", *tiebreak)
        .repartitionByRange(n, *order, F.col("__h"), F.col("__r"))
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    order = list(order) + [F.col("__h"), F.col("__r")]
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "__offset"
        ),
    )
    within = Window.partitionBy("__part").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = placed.join(F.broadcast(offsets), "__part").withColumn(
        key, start_col + F.coalesce(F.col("__offset"), F.lit(0)) + F.row_number().over(within)
    )
    return numbered.drop("__part", "__offset", "__h", "__r")


def high_water_property(column: str) -> str:
    return f"quarry.high_water.{column}"


def next_key_base(ws: Workspace, table: str, column: str) -> int:
    """The highest key ever handed out for ``table.column`` (0 if none)."""
    stored = int(ws.properties(table).get(high_water_property(column), "0"))
    current = ws.table(table).agg(F.max(column)).first()[0]
    return max(stored, int(current) if current is not None else 0)


def insert(ws: Workspace, table: str, batch: DataFrame, key: str | None = None,
           key_order: list[Column] | None = None, returning=None) -> Change:
    """``INSERT INTO t (cols) ... RETURNING ...`` with defaults and generated keys.

    When ``key`` is given and absent from the batch, new keys continue from
    the table's high-water mark in ``key_order``.
    """
    target = ws.table(table)
    types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    defaults = ws.defaults(table)
    rows = batch
    if key is not None and key not in batch.columns:
        base = next_key_base(ws, table, key)
        rows = number_rows(batch, key, key_order or [F.col(c) for c in batch.columns], base)
        rows = rows.checkpoint(eager=True)
    complete = with_defaults(rows, target.columns, types, defaults)
    affected = complete if returning is None else complete.select(*returning)
    return Change(None, affected, mode="append", appended=complete, key=key)


# -------------------------------------------------------------------- apply
def apply(ws: Workspace, table: str, change: Change, hint: str | None = None) -> DataFrame:
    """Store a change and return its affected rows, materialized.

    The affected rows are written first, from the old state.  A replacement
    then publishes the next state; an append adds the new rows and records the
    new high-water mark of a generated key.  A change that breaks a rule adopted for the
    table is refused before anything is written.
    """
    if change.ambiguous_policy == "raise" and not change.ambiguous.isEmpty():
        raise ValueError(f"update of {table}: some rows match more than one source row")
    if change.mode == "append":
        declared.enforce_new(ws, {table: change.appended})
    else:
        declared.enforce(ws, {table: change.next_state})
    stored = ws.stage(hint or f"{table}_affected", change.affected)
    if change.mode == "append":
        ws.append(table, change.appended)
        key = change.key
        if key is not None:
            top = ws.table(table).agg(F.max(key)).first()[0]
            if top is not None:
                mark = max(int(top), int(ws.properties(table).get(high_water_property(key), "0")))
                ws.set_properties(table, {high_water_property(key): str(mark)})
    else:
        ws.replace(table, change.next_state)
    return stored


# ------------------------------------------------------------------- upsert
def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` and then by the remaining
    columns in table order (NULL lowest, text by code point).

    ``max`` over a struct is a partial aggregate, so a key with very many
    versions is reduced map-side before the shuffle.
    """
    return upsert(rows.limit(0), rows, key, order).next_state


def upsert(existing: DataFrame, batch: DataFrame, key: str, order: list[str]) -> Change:
    """Merge a batch into a table holding one row per key.

    For each key the current row is the greatest of the stored row and the
    batch rows, compared on ``order`` and then the remaining columns.  The
    affected rows carry ``change``: ``inserted`` for a new key, ``updated``
    when the current row differs from the stored one, else ``unchanged``.
    One aggregation computes both the current and the stored row, so the
    merge costs a single shuffle; applying the same batch again changes
    nothing.
    """
    cols = existing.columns
    rest = [c for c in cols if c != key]
    ranked = list(order) + [c for c in rest if c not in order]
    row = F.struct(*[F.col(c) for c in ranked])
    tagged = existing.select(*cols, F.lit(True).alias("__stored")).unionByName(
        batch.select(*cols, F.lit(False).alias("__stored"))
    )
    merged = tagged.groupBy(key).agg(
        F.max(row).alias("__cur"), F.max(F.when(F.col("__stored"), row)).alias("__prev")
    )
    current = [F.col("__cur").getField(c).alias(c) for c in rest]
    label = (
        F.when(F.col("__prev").isNull(), "inserted")
        .when(F.col("__cur").eqNullSafe(F.col("__prev")), "unchanged")
        .otherwise("updated")
    )
    shaped = merged.select(key, *current, label.alias("change"))
    next_state = shaped.select(*cols)
    return Change(next_state, shaped.select(*cols, "change"))
