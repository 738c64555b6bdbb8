"""Staff and payroll below every manager.

Everyone has at most one manager, so the hierarchy is trees whose roots may hang on a
cycle.  Figures are summed up the trees by pointer doubling: each round adds what lies
twice as far below and looks twice as far up.  Rounds grow with the logarithm of the
depth, and every table holds one row per employee; no (report, manager) pairs are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import dec
from quarry.operators.changes import latest_per_key
from quarry.sources.catalog import checkpoint_dir
from quarry.sources.tables import read_table

MANAGER_SPAN_SQL = """
WITH RECURSIVE s AS (
  SELECT DISTINCT ON (emp_id) * FROM employees
  ORDER BY emp_id, updated_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
           phone DESC NULLS LAST, department DESC NULLS LAST, dept_id DESC NULLS LAST, manager_id DESC NULLS LAST,
           salary DESC NULLS LAST, hire_date DESC NULLS LAST, status DESC NULLS LAST),
e AS (SELECT a.emp_id, a.manager_id AS boss FROM s a JOIN s b ON a.manager_id = b.emp_id WHERE a.emp_id <> b.emp_id),
w AS (SELECT emp_id, boss FROM e UNION SELECT w.emp_id, e.boss FROM w JOIN e ON w.boss = e.emp_id)
SELECT w.boss AS emp_id, (SELECT count(*) FROM e WHERE e.boss = w.boss) AS direct_reports, count(*) AS all_reports,
       CAST(COALESCE(sum(s.salary), 0) AS DECIMAL(38,2)) AS payroll
FROM w JOIN s ON s.emp_id = w.emp_id WHERE w.emp_id <> w.boss GROUP BY w.boss
"""


def cycle_members(links: DataFrame) -> DataFrame:
    """``emp_id`` and ``cycle`` (its smallest member) of all who are their own manager's manager at some remove.

    Those still reached from below after ever longer jumps, when no jump reaches fewer, are on a cycle.
    """
    jump, reached = links, links.select("boss").distinct().count()
    while True:
        further = jump.select(F.col("emp_id").alias("boss"), F.col("boss").alias("next"))
        jump = jump.join(further, "boss").select("emp_id", F.col("next").alias("boss")).checkpoint()
        now = jump.select("boss").distinct().count()
        if now == reached:
            break
        reached = now
    members = jump.select(F.col("boss").alias("emp_id")).distinct()
    ring = links.join(members, "emp_id", "left_semi").withColumn("cycle", F.col("emp_id")).checkpoint()
    while True:
        ahead = ring.select(F.col("emp_id").alias("boss"), F.col("boss").alias("next"), F.col("cycle").alias("other"))
        ring = ring.join(ahead, "boss").select(
            "emp_id", F.col("next").alias("boss"), F.least("cycle", "other").alias("cycle"),
            (F.col("other") < F.col("cycle")).alias("changed")).checkpoint()
        if ring.where("changed").isEmpty():
            return ring.select("emp_id", "cycle")
        ring = ring.drop("changed")


def sum_below(people: DataFrame) -> DataFrame:
    """``staff`` and ``pay`` of each person and all below, along ``boss``, which is NULL at the roots."""
    while not people.where("boss IS NOT NULL").isEmpty():
        below = (people.where("boss IS NOT NULL").groupBy(F.col("boss").alias("emp_id"))
                 .agg(F.sum("staff").alias("more_staff"), F.sum("pay").alias("more_pay")))
        above = people.select(F.col("emp_id").alias("boss"), F.col("boss").alias("next"))
        people = people.join(below, "emp_id", "left").join(above, "boss", "left").select(
            "emp_id", F.col("next").alias("boss"),
            (F.col("staff") + F.coalesce("more_staff", F.lit(0))).alias("staff"),
            (F.col("pay") + F.coalesce("more_pay", dec("0.00"))).cast("decimal(38,2)").alias("pay")).checkpoint()
    return people.select("emp_id", "staff", "pay")


def manager_span_frame(employees: DataFrame) -> DataFrame:
    checkpoint_dir(employees.sparkSession)
    staff = latest_per_key(employees, "emp_id", ["updated_at"]).select(
        "emp_id", "manager_id", F.coalesce("salary", dec("0.00")).cast("decimal(38,2)").alias("own_pay")).checkpoint()
    known = staff.select(F.col("emp_id").alias("boss"))
    links = (staff.join(known, (F.col("manager_id") == F.col("boss")) & (F.col("emp_id") != F.col("boss")))
             .select("emp_id", "boss").checkpoint())
    cycles = cycle_members(links)
    trees = staff.join(links.join(cycles, "emp_id", "left_anti"), "emp_id", "left").select(
        "emp_id", "boss", F.lit(1).cast("bigint").alias("staff"), F.col("own_pay").alias("pay"))
    below = sum_below(trees).join(cycles, "emp_id", "left").checkpoint()
    whole = (below.where("cycle IS NOT NULL").groupBy("cycle")
             .agg(F.sum("staff").alias("ring_staff"), F.sum("pay").alias("ring_pay")))
    direct = links.groupBy(F.col("boss").alias("emp_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    return (direct.join(below, "emp_id").join(whole, "cycle", "left").join(staff, "emp_id")
            .select("emp_id", "direct_reports", (F.coalesce("ring_staff", "staff") - 1).alias("all_reports"),
                    (F.coalesce("ring_pay", "pay") - F.col("own_pay")).cast("decimal(38,2)").alias("payroll")))


def manager_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports, all reports and their payroll for every manager."""
    return manager_span_frame(read_table(spark, data_dir, "employees"))
