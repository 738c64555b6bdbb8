"""What the corpus operators share: reading tables, checkpoints, running numbers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.catalog import checkpoint_dir


_watching: ContextVar[SavedTables | None] = ContextVar("watching", default=None)


class SavedTables:
    """The tables that ``saved`` wrote while ``watch_saved`` was looking, the latest last."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def drop_earlier(self) -> None:
        """Delete all but the latest; no DataFrame that is still needed may read them."""
        for name in self.paths[:-1]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.paths = self.paths[-1:]


@contextmanager
def watch_saved(spark: SparkSession) -> Iterator[SavedTables]:
    """Keep track of the tables that ``saved`` writes within the block."""
    tables = SavedTables(spark)
    token = _watching.set(tables)
    try:
        yield tables
    finally:
        _watching.reset(token)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def saved(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` computed once and kept as a table in the shared checkpoint folder, in folders ``by`` a column.

    Unlike ``checkpoint()``, reading it back gives the optimizer its true size and no
    constraints from earlier rounds, which pile up when a loop saves its state.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by)
    if tables := _watching.get():
        tables.paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def number_rows(df: DataFrame, groups: list[str], piece: str, order: list[str], number: str,
                size: str | None = None) -> DataFrame:
    """Add ``number``: how many rows (or how much of ``size``) precede a row in its group.

    A group may hold most of the table, so it is never sorted in one task.  ``piece``
    cuts each group into parts that follow one another; only the parts' totals are
    summed per group, and rows are ordered within their part.  ``df`` is evaluated
    twice and must give the same rows both times.  The group columns hold no NULL.
    """
    amount = F.col(size) if size else F.lit(1).cast("long")
    earlier = Window.partitionBy(*groups).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    parts = (df.groupBy(*groups, piece).agg(F.sum(amount).alias("_total"))
             .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
             .drop("_total"))
    inside = (Window.partitionBy(*groups, piece).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(parts, [*groups, piece])
            .withColumn(number, F.col("_before") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_before"))
