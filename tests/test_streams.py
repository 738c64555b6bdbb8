"""The stream jobs return everything: from folders named by URI, after a restart, and when files are added."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.streaming import feeds


def test_orders_resume_with_their_checkpoint(spark, small_dir, tmp_path):
    orders = read_table(spark, small_dir, "shop_orders")
    path = f"{tmp_path}/data/shop_orders.parquet"
    early = F.col("order_id") % 3 != 0
    orders.where(early).repartition(5).write.parquet(path)
    source, checkpoint = Path(tmp_path, "data").as_uri(), Path(tmp_path, "progress").as_uri()
    distinct = lambda df: df.where("order_id IS NOT NULL").select("order_id").distinct().count()
    assert feeds.order_status_stream(spark, source, checkpoint).count() == distinct(orders.where(early))
    assert feeds.order_status_stream(spark, source, checkpoint).count() == distinct(orders.where(early))
    orders.where(~early).write.mode("append").parquet(path)
    assert feeds.order_status_stream(spark, source, checkpoint).count() == distinct(orders)
    ws = feeds.result_workspace(spark, "order_status", checkpoint)
    stored = [t for t in spark.catalog.listTables(ws.namespace) if not t.isTemporary]  # a session's own views are listed in every namespace
    assert len(stored) == 1  # batches leave no tables behind


def test_weekly_hours_from_a_folder_by_uri(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "assignments").repartition(3).write.parquet(os.path.join(tmp_path, "assignments.parquet"))
    got = feeds.weekly_hours_stream(spark, Path(tmp_path).as_uri())
    assert got.agg(F.sum("bookings")).first()[0] == read_table(spark, small_dir, "assignments").count()
