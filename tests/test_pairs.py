"""Listings of all pairs of a key: large keys are spread, and pairs are not shuffled or sorted."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import integrity
from quarry.plans import buyers, joins
from quarry.sources.tables import TABLE_SCHEMAS, table_path


@pytest.fixture(scope="module")
def large_department(spark, tmp_path_factory):
    """Made-up rows: department 1 has 900 staff and 700 projects, the others few or none; some keys are null or point nowhere."""
    folder = str(tmp_path_factory.mktemp("pairs"))
    ids = lambda n, key, name, large: spark.range(n).select(
        (F.col("id") + 1).alias(key), F.concat(F.lit("p"), F.col("id") % 7).alias(name),
        F.expr(f"CASE WHEN id < {large} THEN 1 WHEN id < {large} + 3 THEN 2 WHEN id < {large} + 5 THEN 9 END").alias("dept_id"))
    made = {"employees": ids(910, "emp_id", "first_name", 900), "projects": ids(710, "project_id", "project_name", 700),
            "departments": spark.createDataFrame([(1, "IT"), (2, "Art"), (3, None), (4, "Law")], "dept_id bigint, dept_name string")}
    for name, rows in made.items():
        empty = spark.createDataFrame([], TABLE_SCHEMAS[name])
        empty.unionByName(rows.withColumn("dept_id", F.col("dept_id").cast("bigint")), allowMissingColumns=True).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("query", [joins.multiway_join, joins.chained_left_join], ids=lambda q: q.__name__)
def test_pairs_of_a_large_department_are_spread(spark, large_department, query):
    pairs = query(spark, large_department)
    counts = Counter({r.dept_id: r["count"] for r in pairs.groupBy("dept_id").count().collect()})
    assert counts == {1: 630_000, 2: 9} | ({3: 1, 4: 1} if query is joins.chained_left_join else {})
    assert pairs.where("dept_id = 1").select("emp_id", "project_id").distinct().count() == 630_000
    tasks = pairs.where("dept_id = 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 400_000


def test_chained_pairs_come_in_order(spark, large_department):
    names = [r.dept_name for r in joins.chained_left_join(spark, large_department).select("dept_name").toLocalIterator()]
    assert names == ["Art"] * 9 + ["IT"] * 630_000 + ["Law", None]


def test_rows_of_a_frequent_key_are_not_sorted(spark, small_dir):
    lines = spark.range(100).selectExpr("id % 60 AS line_id", "CASE WHEN id < 90 THEN 7 ELSE id END AS product_id")
    products = spark.range(95).withColumnRenamed("id", "product_id")
    orphans = integrity.orphans(lines, ["product_id"], products, ["product_id"])
    copies = integrity.duplicate_rows(lines, ["line_id"])
    assert (orphans.count(), copies.count()) == (5, 80)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (orphans, copies, buyers.products_bought_together(spark, small_dir)):
            plan = rows.select("*")._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
