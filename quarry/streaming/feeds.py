"""Structured Streaming jobs over the booking and order feeds.

Both jobs read a feed with its declared schema, keep a keyed aggregate in
Spark's state store, and upsert the changed keys into a result table in
``foreachBatch``.  Progress and state live under the session's shared
checkpoint folder, so a stopped job resumes where it left off.  Applying a
batch replaces the rows of the keys it carries with their current values,
so replaying a batch after a failure writes the same rows again instead of
counting twice.

Result tables are partitioned by a function of their key (the month of the
week, or a block of order ids), so a micro-batch rewrites only the
partitions its keys fall in rather than the whole result.

Lateness never drops data: neither aggregate uses a watermark, because the
results must count every booking and keep every order version however late
it arrives.  State therefore holds one row per (project, week) or per order,
which is the size of the result itself.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import week_start
from quarry.sources.catalog import Workspace, checkpoint_dir, schema_ddl
from quarry.sources.tables import TABLE_SCHEMAS, column_names, table_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def read_feed(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 2**30) -> DataFrame:
    """A declared table's files read as a stream, as many per batch as make up ``batch_bytes``."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxBytesPerTrigger", str(batch_bytes))
    if is_folder(spark, path):
        return reader.parquet(path)
    # A table stored as one file: read its folder, keeping only that file.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


PART = "__part"
# Orders per partition of the order result: ids are grouped in blocks of 2**20.
ORDER_ID_BLOCK = 1 << 20


def upsert_batch(ws: Workspace, table: str, key: list[str], partition_of):
    """A ``foreachBatch`` function replacing the rows of the keys in a batch.

    The result table is partitioned by ``partition_of``, a function of the
    key, so a key never moves between partitions.  A batch rewrites only the
    partitions its keys fall in (dynamic partition overwrite), keeping the
    other rows of those partitions.  Replaying a batch gives the same table.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[c for c in ws.table(table).columns if c != PART]).withColumn(PART, partition_of)
        with ws.staged(f"{table}_batch", rows) as staged:
            if not staged.isEmpty():
                merge(staged)

    def merge(staged: DataFrame) -> None:
        spark = ws.spark
        current = ws.table(table)
        touched = staged.select(PART).distinct()
        kept = (
            current.join(touched, current[PART].eqNullSafe(touched[PART]), "left_semi")
            .join(staged.select(*key), key, "left_anti")
        )
        # Dynamic partition overwrite writes into a staging folder and moves
        # whole partitions at commit, so the rows kept can be read from the
        # partitions being replaced in the same job.
        merged = kept.unionByName(staged.select(*current.columns))
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            # Rebalance by partition: adaptive execution packs small
            # partitions into few files and splits a partition holding a
            # large share of the rows.
            merged.hint("rebalance", PART).write.insertInto(ws.qualified(table), overwrite=True)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    return apply


def result_workspace(spark: SparkSession, prefix: str, checkpoint: str | None) -> Workspace:
    """The namespace of a stream's result: the same for the same checkpoint, else a new one.

    Saved progress only makes sense together with the rows written so far.
    """
    if checkpoint is None:
        return Workspace.fresh(spark, prefix)
    return Workspace(spark, f"{prefix}_{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}")


def run_keyed_stream(ws: Workspace, aggregated: DataFrame, table: str, key: list[str], partition_of,
                     checkpoint: str | None = None) -> DataFrame:
    """Run an updating aggregate until the available input is consumed and
    return the result table (without its partition column)."""
    spark = ws.spark
    if not ws.exists(table):
        part_type = aggregated.select(partition_of.alias(PART)).schema[PART].dataType.simpleString()
        spark.sql(
            f"CREATE TABLE {ws.qualified(table)} ({schema_ddl(aggregated)}, {PART} {part_type}) "
            f"USING parquet PARTITIONED BY ({PART})"
        )
    location = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/streams/{ws.namespace}_{table}_{uuid.uuid4().hex[:8]}"
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert_batch(ws, table, key, partition_of))
        .option("checkpointLocation", location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ws.table(table).drop(PART)


WEEKLY_HOURS_STREAM_SQL = """
SELECT project_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start,
       CAST(sum(hours_worked) AS DECIMAL(16,1)) AS total_hours, count(*) AS bookings
FROM assignments GROUP BY project_id, date_trunc('week', work_date)
"""


def weekly_hours(bookings: DataFrame) -> DataFrame:
    """Hours and bookings per project and Monday-starting week."""
    return bookings.groupBy("project_id", week_start("work_date").alias("week_start")).agg(
        F.sum("hours_worked").cast("decimal(16,1)").alias("total_hours"),
        F.count(F.lit(1)).alias("bookings"),
    )


def weekly_hours_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Hours booked per project and week, read from the bookings feed as a
    stream; late bookings update their week's row."""
    ws = result_workspace(spark, "weekly_hours", checkpoint)
    return run_keyed_stream(
        ws, weekly_hours(read_feed(spark, data_dir, "assignments")), "weekly_hours",
        ["project_id", "week_start"], F.trunc("week_start", "month"), checkpoint,
    )


ORDER_STATUS_STREAM_SQL = """
SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_id IS NOT NULL
ORDER BY order_id, ingested_at DESC
"""


def latest_orders(orders: DataFrame) -> DataFrame:
    """The latest version of each order, by ``ingested_at``."""
    rest = [c for c in column_names("shop_orders") if c not in ("order_id", "ingested_at")]
    latest = F.max(F.struct("ingested_at", *rest)).alias("v")
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", *[F.col("v").getField(c).alias(c) for c in rest], F.col("v.ingested_at").alias("ingested_at"))
    )


def order_status_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Keep each order's latest version from the order feed read as a stream."""
    ws = result_workspace(spark, "order_status", checkpoint)
    return run_keyed_stream(
        ws, latest_orders(read_feed(spark, data_dir, "shop_orders")), "order_status", ["order_id"],
        F.floor(F.col("order_id") / ORDER_ID_BLOCK).cast("bigint"), checkpoint,
    )
