"""Results that depend on exact rounding, exact comparison or NULL keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import expressions as X
from quarry.operators import views
from quarry.plans import joins
from quarry.sources.catalog import Workspace


def test_integer_division_of_close_numbers(spark):
    rows = spark.createDataFrame([(9999999, 10000000), (-7, 2)], "a long, b long")
    assert [r[0] for r in rows.select(X.int_div("a", "b")).collect()] == [0, -3]


def test_means_are_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("100.00"), 20001), (Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("1.00"), 0)],
                                 "total decimal(38,2), n long")
    got = [r[0] for r in rows.select(X.mean_in_cents(F.col("total"), F.col("n"))).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]


def test_keyed_refresh_replaces_rows_with_null_keys(spark):
    ws = Workspace.fresh(spark, "null_keys")
    ws.write("source", spark.createDataFrame([(None, 1), (2, 2)], "k int, v int"))
    views.materialize(ws, "kept", f"SELECT * FROM {ws.qualified('source')}")
    ws.replace("source", spark.createDataFrame([(None, 5), (3, 3)], "k int, v int"))
    changes = views.refresh_keyed(ws, "kept", ["k"]).collect()
    assert sorted(map(tuple, changes), key=str) == sorted([(None, 1, 5), (2, 2, None), (3, None, 3)], key=str)
    assert sorted(map(tuple, ws.table("kept").collect()), key=str) == sorted([(None, 5), (3, 3)], key=str)


def test_hot_departments_can_be_split(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (joins.full_join, joins.right_unmatched, joins.reconcile_orphans, joins.not_in_subquery):
            plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
            assert "FullOuter" not in plan and "Aggregate [" in plan, query.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
