"""Staff history, project overruns, monthly sales and stock allocation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.expressions import dec, hit
from quarry.operators.changes import latest_per_key
from quarry.sources.tables import read_table

TRACKED = ("department", "dept_id", "manager_id", "salary", "status")

STAFF_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (emp_id, updated_at) * FROM employees
           ORDER BY emp_id, updated_at, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                    phone DESC NULLS LAST, department DESC NULLS LAST, dept_id DESC NULLS LAST,
                    manager_id DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST, status DESC NULLS LAST),
c AS (SELECT *, row(department, dept_id, manager_id, salary, status) AS s,
             lag(row(department, dept_id, manager_id, salary, status)) OVER w AS before, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY emp_id ORDER BY updated_at))
SELECT emp_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, department, dept_id, manager_id, salary,
       status, salary - lag(salary) OVER w AS salary_change
FROM c WHERE n = 1 OR s IS DISTINCT FROM before WINDOW w AS (PARTITION BY emp_id ORDER BY updated_at)
"""


def staff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which an employee's department, manager, pay and status stayed the same."""
    staff = read_table(spark, data_dir, "employees")
    rest = [c for c in staff.columns if c not in ("emp_id", "updated_at")]
    versions = staff.groupBy("emp_id", "updated_at").agg(F.max(F.struct(*rest)).alias("v"))
    by_time = Window.partitionBy("emp_id").orderBy("updated_at")
    state = F.struct(*[F.col("v")[c].alias(c) for c in TRACKED])
    periods = (versions.select("emp_id", "updated_at", state.alias("s"))
               .withColumn("before", F.lag("s").over(by_time))
               .where(~F.col("s").eqNullSafe(F.col("before"))))
    return periods.select(
        "emp_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to"), "s.*",
        (F.col("s.salary") - F.lag("s.salary").over(by_time)).cast("decimal(11,2)").alias("salary_change"))


PROJECT_OVERRUNS_SQL = """
WITH p AS (SELECT DISTINCT project_id, project_name, budget, start_date, end_date FROM projects),
h AS (SELECT project_id, sum(hours_worked) AS hours FROM (SELECT DISTINCT * FROM assignments) GROUP BY project_id),
f AS (SELECT p.project_id, project_name, COALESCE(end_date < start_date, false) AS dates_reversed,
             COALESCE(COALESCE(hours, 0) * 50 > budget, false) AS hours_exceeded, COALESCE(hours, 0) AS booked_hours,
             CAST(sign(budget) * ((abs(CAST(budget * 100 AS BIGINT)) + 25) // 50) AS DECIMAL(18,0)) / 100 AS hour_limit
      FROM p LEFT JOIN h ON h.project_id = p.project_id)
SELECT * FROM f WHERE dates_reversed OR hours_exceeded
"""


def project_overruns(spark: SparkSession, data_dir: str, hourly_rate: Decimal = Decimal("50.00")) -> DataFrame:
    """Projects that end before they start, or with more hours booked than their budget pays for."""
    projects = (read_table(spark, data_dir, "projects")
                .select("project_id", "project_name", "budget", "start_date", "end_date").distinct())
    hours = (read_table(spark, data_dir, "assignments").distinct().groupBy("project_id")
             .agg(F.sum("hours_worked").alias("hours")))
    booked = F.coalesce("hours", dec("0.0")).cast("decimal(16,1)")
    # Whole numbers round once; a decimal quotient would be rounded before its last rounding.
    budget, rate = (F.abs("budget") * 100).cast("bigint"), int(hourly_rate * 100)
    hundredths = F.call_function("div", 200 * budget + rate, F.lit(2 * rate)) * F.signum("budget").cast("bigint")
    return (projects.join(hours, "project_id", "left")
            .select("project_id", "project_name", hit(F.col("end_date") < F.col("start_date")).alias("dates_reversed"),
                    hit(booked * dec(hourly_rate) > F.col("budget")).alias("hours_exceeded"),
                    booked.alias("booked_hours"),
                    (hundredths.cast("decimal(16,0)") * dec("0.01")).cast("decimal(14,2)").alias("hour_limit"))
            .where(F.col("dates_reversed") | F.col("hours_exceeded")))


MONTHLY_CATEGORY_SALES_SQL = """
WITH o AS (SELECT order_id, max_by(struct_pack(d := order_date, s := status), ingested_at) AS r
           FROM shop_orders GROUP BY order_id),
g AS (SELECT CAST(date_trunc('month', r.d) AS DATE) AS month, category, count(DISTINCT o.order_id) AS orders,
             sum(quantity) AS units, COALESCE(sum(quantity * unit_price), 0) AS revenue
      FROM (SELECT DISTINCT * FROM order_details) l JOIN o ON o.order_id = l.order_id
      JOIN products p ON p.product_id = l.product_id
      WHERE r.d IS NOT NULL AND lower(trim(COALESCE(r.s, ''))) <> 'cancelled' GROUP BY 1, 2)
SELECT g.*, g.revenue - b.revenue AS revenue_change
FROM g LEFT JOIN g b ON b.category = g.category AND b.month + INTERVAL 1 MONTH = g.month
"""


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue of each product category by month, with the change from the month before."""
    orders = (latest_per_key(read_table(spark, data_dir, "shop_orders"), "order_id", ["ingested_at"])
              .where(F.col("order_date").isNotNull() & ~hit(F.lower(F.trim("status")) == "cancelled"))
              .select("order_id", F.trunc("order_date", "month").alias("month")))
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    # Summed per order first: distinct orders are then a plain count, also for a hot category.
    by_order = (read_table(spark, data_dir, "order_details").distinct().join(products, "product_id")
                .groupBy("order_id", "category")
                .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")))
    sales = by_order.join(orders, "order_id").groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), dec("0.00")).cast("decimal(38,2)").alias("revenue"))
    by_month = Window.partitionBy("category").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return sales.withColumn("revenue_change", F.when(follows, F.col("revenue") - F.lag("revenue").over(by_month))
                            .cast("decimal(38,2)"))


STOCK_ALLOCATION_SQL = """
WITH o AS (SELECT order_id, max_by(struct_pack(d := order_date, s := status), ingested_at) AS r FROM shop_orders GROUP BY order_id),
l AS (SELECT d.*, greatest(p.stock_quantity, 0) AS stock, o.r.d AS order_date
      FROM (SELECT DISTINCT * FROM order_details) d JOIN o ON o.order_id = d.order_id
      JOIN products p ON p.product_id = d.product_id WHERE d.quantity > 0 AND o.r.s IN ('pending', 'processing')),
q AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id, order_detail_id
                                    ROWS UNBOUNDED PRECEDING) - quantity AS before FROM l)
SELECT order_detail_id, order_id, product_id, quantity,
       CAST(greatest(0, least(quantity, stock - before)) AS INTEGER) AS allocated FROM q
"""


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share each product's stock among the lines of open orders, oldest order first.

    A product may be on a large part of all lines, so its queue is cut by day: days are
    summed first, and lines are put in order only within their day.
    """
    orders = (latest_per_key(read_table(spark, data_dir, "shop_orders"), "order_id", ["ingested_at"])
              .where(F.col("status").isin("pending", "processing"))
              .select("order_id", F.coalesce("order_date", F.lit("9999-12-31").cast("date")).alias("day")))
    stock = read_table(spark, data_dir, "products").select("product_id", F.greatest("stock_quantity", F.lit(0)).alias("stock"))
    lines = (read_table(spark, data_dir, "order_details").where(F.col("quantity") > 0).distinct()
             .join(orders, "order_id").join(stock, "product_id")
             .select("order_detail_id", "order_id", "product_id", "quantity", "stock", "day"))
    earlier = lambda w: F.coalesce(F.sum("quantity").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = (lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("quantity"))
            .select("product_id", "day", earlier(Window.partitionBy("product_id").orderBy("day")).alias("days_before")))
    in_day = Window.partitionBy("product_id", "day").orderBy("order_id", "order_detail_id")
    left = F.col("stock") - F.col("days_before") - earlier(in_day)
    return lines.join(days, ["product_id", "day"]).select(
        "order_detail_id", "order_id", "product_id", "quantity",
        F.greatest(F.lit(0), F.least("quantity", left)).cast("int").alias("allocated"))


# ------------------------------------------------------------ budget forecast
def budget_forecast_frame(projects: DataFrame, assignments: DataFrame, hourly_rate: str = "50.00") -> DataFrame:
    """Hours booked per project and month beside an even spread of its budget, and the month in which the budget runs out.

    Months are counted as whole numbers.  If the booked hours don't use up the budget, booking
    is taken to go on at its average from the first to the last booked month.
    """
    index = lambda d: F.year(d) * 12 + F.month(d) - 1
    first_day = lambda m: F.make_date(F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))
    rate = F.lit(Decimal(hourly_rate)).cast("decimal(10,2)")
    plans = projects.distinct().select("project_id", "budget", *[
        F.when(F.col("end_date") >= F.col("start_date"), index(d)).alias(m) for d, m in (("start_date", "begins"), ("end_date", "ends"))])
    booked = (assignments.distinct().where("work_date is not null").groupBy("project_id", index("work_date").alias("month"))
              .agg(F.coalesce(F.sum("hours_worked"), F.lit(0)).cast("decimal(16,1)").alias("hours")))
    booked = booked.join(plans.select("project_id").distinct(), "project_id", "left_semi")
    planned = plans.where("begins is not null").select("project_id", F.explode(F.sequence("begins", "ends")).alias("month"))
    months = (planned.unionByName(booked.select("project_id", "month")).distinct().join(booked, ["project_id", "month"], "left"))
    own = Window.partitionBy("project_id")
    so_far = own.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.coalesce(F.sum("hours").over(so_far), F.lit(0)).cast("decimal(18,1)") * rate
    when_booked = F.when(F.col("hours").isNotNull(), F.col("month"))
    rows = (months.join(plans, "project_id").withColumn("used_up", F.when(spent >= F.col("budget"), F.col("month")))
            .select("*", F.min("used_up").over(own).alias("within"), (F.sum("hours").over(own).cast("decimal(18,1)") * rate).alias("spent"),
                    F.min(when_booked).over(own).alias("first"), F.max(when_booked).over(own).alias("last")))
    missing = ((F.col("budget") - F.col("spent")) * (F.col("last") - F.col("first") + 1)).cast("decimal(38,3)")
    # So many more months as the missing amount holds averages, rounded up.
    more = F.when(F.col("spent") > 0, F.call_function("div", missing, F.col("spent")) + F.when(missing % F.col("spent") > 0, 1).otherwise(0))
    runs_out = F.coalesce("within", F.col("last") + more)
    inside = F.col("month").between(F.col("begins"), F.col("ends"))
    even = F.col("budget").cast("double") / float(hourly_rate) / (F.col("ends") - F.col("begins") + 1)
    return rows.select("project_id", first_day(F.col("month")).alias("month"), F.coalesce("hours", F.lit(0)).cast("decimal(16,1)").alias("booked_hours"),
                       F.when(F.col("budget").isNotNull() & F.col("begins").isNotNull(), F.when(inside, even).otherwise(0.0)).alias("planned_hours"),
                       F.when(F.col("budget").isNotNull() & (runs_out < 12 * 10_000), first_day(runs_out)).alias("runs_out"))


def budget_forecast(spark: SparkSession, data_dir: str, hourly_rate: str = "50.00") -> DataFrame:
    """Booked and planned hours of each project by month, with the month in which its budget runs out."""
    return budget_forecast_frame(read_table(spark, data_dir, "projects"), read_table(spark, data_dir, "assignments"), hourly_rate)
