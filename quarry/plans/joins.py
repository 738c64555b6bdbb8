"""Join queries between staff, departments, projects, bookings and shop tables.

NULL keys never match in an equi-join, so rows with a NULL key survive only
on the preserved side of an outer join.  Unmatched rows are found with anti
joins directly: Spark does not rewrite ``LEFT JOIN ... WHERE right.key IS
NULL`` into one, and the anti join never materializes the padded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import dec, full_name
from quarry.operators.pairs import in_blocks, pair_tasks
from quarry.sources.tables import read_table


def _staff(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "departments")


INNER_JOIN_SQL = """
SELECT d.order_detail_id, d.order_id, d.product_id, p.product_name, p.price, d.quantity, d.unit_price
FROM order_details d JOIN products p ON d.product_id = p.product_id
"""


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the name and list price of their product."""
    d = read_table(spark, data_dir, "order_details")
    p = read_table(spark, data_dir, "products").select("product_id", "product_name", "price")
    return d.join(p, "product_id").select(
        "order_detail_id", "order_id", "product_id", "product_name", "price", "quantity", "unit_price"
    )


USING_JOIN_SQL = """
SELECT project_id, a.employee_id, a.hours_worked, a.work_date, p.project_name, p.status
FROM assignments a JOIN projects p USING (project_id)
"""


def using_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings joined to projects on the shared column, emitted once."""
    a = read_table(spark, data_dir, "assignments")
    p = read_table(spark, data_dir, "projects").select("project_id", "project_name", "status")
    return a.join(p, ["project_id"]).select(
        "project_id", "employee_id", "hours_worked", "work_date", "project_name", "status"
    )


NATURAL_JOIN_SQL = "SELECT * FROM employees NATURAL JOIN departments"


def natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural join: match on every column name the two tables share.

    The shared names come from the schemas, so the join keys follow them;
    for staff and departments they are dept_id and manager_id.  Shared columns
    come first, then the rest of each side.
    """
    e, d = _staff(spark, data_dir)
    shared = [c for c in e.columns if c in set(d.columns)]
    return e.join(d, shared)


MULTIWAY_JOIN_SQL = """
SELECT e.emp_id, d.dept_id, d.dept_name, p.project_id, p.project_name
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
JOIN projects p ON p.dept_id = d.dept_id
"""


def multiway_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff member paired with every project of their department.

    A large department has far more pairs than rows, so blocks of its staff meet blocks of its
    projects, each such meeting can go to another task, and the pairs are listed last.
    """
    e, d = _staff(spark, data_dir)
    p = read_table(spark, data_dir, "projects")
    return (
        d.select("dept_id", "dept_name")
        .join(in_blocks(e, "dept_id", ["emp_id"], "staff", 512), "dept_id")
        .join(in_blocks(p, "dept_id", ["project_id", "project_name"], "work", 256), "dept_id")
        .repartition(pair_tasks(spark), "dept_id", "staff_block", "work_block")
        .select("dept_id", "dept_name", F.inline("staff"), "work")
        .select("emp_id", "dept_id", "dept_name", F.inline("work"))
    )


LEFT_JOIN_SQL = """
SELECT e.emp_id, e.dept_id AS emp_dept_id, d.dept_id, d.dept_name
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staff rows with their department when one matches; both keys kept."""
    e, d = _staff(spark, data_dir)
    e = e.select("emp_id", F.col("dept_id").alias("emp_dept_id"))
    d = d.select("dept_id", "dept_name")
    return e.join(d, e.emp_dept_id == d.dept_id, "left").select("emp_id", "emp_dept_id", "dept_id", "dept_name")


RIGHT_JOIN_SQL = """
SELECT d.dept_id, d.dept_name, e.emp_id
FROM employees e RIGHT JOIN departments d ON e.dept_id = d.dept_id
"""


def right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departments with each of their staff, keeping empty departments."""
    e, d = _staff(spark, data_dir)
    e = e.select("emp_id", F.col("dept_id").alias("emp_dept_id"))
    return e.join(d, e.emp_dept_id == d.dept_id, "right").select("dept_id", "dept_name", "emp_id")


FULL_JOIN_SQL = """
SELECT e.emp_id, e.dept_id AS emp_dept_id, d.dept_id, d.dept_name
FROM employees e FULL JOIN departments d ON e.dept_id = d.dept_id
"""


def full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and departments on department id, unmatched rows of both kept.

    Written as a left join plus the departments without staff: unlike a full
    join, both parts let Spark split a department that holds much of the staff.
    """
    e, d = _staff(spark, data_dir)
    e = e.select("emp_id", F.col("dept_id").alias("emp_dept_id"))
    d = d.select("dept_id", "dept_name")
    staff = e.join(d, e.emp_dept_id == d.dept_id, "left").select("emp_id", "emp_dept_id", "dept_id", "dept_name")
    used = e.select(F.col("emp_dept_id").alias("dept_id")).distinct()
    empty = d.join(used, "dept_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("emp_id"), F.lit(None).cast("bigint").alias("emp_dept_id"), "dept_id", "dept_name")
    return staff.unionByName(empty)


LEFT_UNMATCHED_SQL = """
SELECT e.emp_id, e.first_name, e.last_name, e.dept_id
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id WHERE d.dept_id IS NULL
"""


def left_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows pointing to no department, NULL department ids included."""
    e, d = _staff(spark, data_dir)
    return e.join(d.select("dept_id"), "dept_id", "left_anti").select(
        "emp_id", "first_name", "last_name", "dept_id"
    )


RIGHT_UNMATCHED_SQL = """
SELECT d.dept_id, d.dept_name, d.location
FROM employees e RIGHT JOIN departments d ON e.dept_id = d.dept_id WHERE e.emp_id IS NULL
"""


def right_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments that no staff row points to."""
    e, d = _staff(spark, data_dir)
    return d.join(e.select("dept_id").distinct(), "dept_id", "left_anti").select("dept_id", "dept_name", "location")


RECONCILE_ORPHANS_SQL = """
SELECT CASE WHEN e.emp_id IS NULL THEN 'department' ELSE 'employee' END AS side,
       e.emp_id, COALESCE(e.dept_id, d.dept_id) AS dept_id
FROM employees e FULL JOIN departments d ON e.dept_id = d.dept_id
WHERE d.dept_id IS NULL OR e.emp_id IS NULL
"""


def reconcile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched rows of both staff and departments, labelled by side.

    Two anti joins and a union: the matched pairs, which dominate, are never
    produced.
    """
    e, d = _staff(spark, data_dir)
    staff_orphans = e.join(d.select("dept_id"), "dept_id", "left_anti").select(
        F.lit("employee").alias("side"), "emp_id", "dept_id"
    )
    dept_orphans = d.join(e.select("dept_id").distinct(), "dept_id", "left_anti").select(
        F.lit("department").alias("side"), F.lit(None).cast("bigint").alias("emp_id"), "dept_id"
    )
    return staff_orphans.unionByName(dept_orphans)


OUTER_JOIN_ON_FILTER_SQL = """
SELECT d.dept_id, d.dept_name, e.emp_id, e.salary
FROM departments d LEFT JOIN employees e ON d.dept_id = e.dept_id AND e.salary > 60000
"""


def outer_join_on_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department with only its staff paid above 60,000 attached."""
    e, d = _staff(spark, data_dir)
    e = e.select(F.col("dept_id").alias("emp_dept_id"), "emp_id", "salary")
    cond = (d.dept_id == e.emp_dept_id) & (e.salary > dec(60000))
    return d.join(e, cond, "left").select("dept_id", "dept_name", "emp_id", "salary")


OUTER_JOIN_WHERE_FILTER_SQL = """
SELECT d.dept_id, d.dept_name, e.emp_id, e.salary
FROM departments d LEFT JOIN employees e ON d.dept_id = e.dept_id WHERE e.salary > 60000
"""


def outer_join_where_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs filtered after the outer join, which drops padded rows."""
    e, d = _staff(spark, data_dir)
    e = e.select(F.col("dept_id").alias("emp_dept_id"), "emp_id", "salary")
    return (
        d.join(e, d.dept_id == e.emp_dept_id, "left")
        .where(F.col("salary") > dec(60000))
        .select("dept_id", "dept_name", "emp_id", "salary")
    )


CHAINED_LEFT_JOIN_SQL = """
SELECT d.dept_id, d.dept_name, e.emp_id, p.project_id
FROM departments d LEFT JOIN employees e ON d.dept_id = e.dept_id
LEFT JOIN projects p ON d.dept_id = p.dept_id
ORDER BY d.dept_name NULLS LAST
"""


def chained_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department with its staff and its projects via two left joins.

    The result multiplies staff by projects within a department; that
    product is the definition of this listing.  Blocks of staff and projects are put in order
    and only then multiplied, so the pairs themselves are never sorted, and those of one
    department can be spread over many tasks.
    """
    e, d = _staff(spark, data_dir)
    p = read_table(spark, data_dir, "projects")
    order = [F.col("dept_name").asc_nulls_last(), "dept_id", "staff_block", "work_block"]
    return (
        d.select("dept_id", "dept_name")
        .join(in_blocks(e, "dept_id", ["emp_id"], "staff", 256), "dept_id", "left")
        .join(in_blocks(p, "dept_id", ["project_id"], "work", 256), "dept_id", "left")
        .repartitionByRange(pair_tasks(spark), *order)
        .sortWithinPartitions(*order)
        .select("dept_id", "dept_name", F.inline_outer("staff"), "work")
        .select("dept_id", "dept_name", "emp_id", F.inline_outer("work"))
    )


SELF_JOIN_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS employee_name, e.manager_id,
       m.first_name || ' ' || m.last_name AS manager_name
FROM employees e LEFT JOIN employees m ON e.manager_id = m.emp_id
"""


def self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff row with its manager's name from the same table."""
    e = read_table(spark, data_dir, "employees")
    staff = e.select("emp_id", full_name().alias("employee_name"), "manager_id")
    managers = e.select(F.col("emp_id").alias("m_id"), full_name().alias("manager_name"))
    return staff.join(managers, staff.manager_id == managers.m_id, "left").select(
        "emp_id", "employee_name", "manager_id", "manager_name"
    )


CROSS_JOIN_SQL = """
SELECT d.dept_id, d.dept_name, c.category
FROM departments d CROSS JOIN (SELECT DISTINCT category FROM products) c
"""


def cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department paired with every distinct product category.

    The pairing is the requested planning grid; the category side is reduced
    to its distinct values before the product.
    """
    d = read_table(spark, data_dir, "departments").select("dept_id", "dept_name")
    categories = read_table(spark, data_dir, "products").select("category").distinct()
    return d.crossJoin(categories)


HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT d.dept_id, d.dept_name, count(e.emp_id) AS employee_count
FROM departments d LEFT JOIN employees e ON d.dept_id = e.dept_id
GROUP BY d.dept_id, d.dept_name ORDER BY employee_count DESC
"""


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount of every department, zero for empty ones, largest first.

    Staff are counted per department id before the join, so the join sees
    one row per department instead of one per employee.
    """
    e, d = _staff(spark, data_dir)
    counts = e.where(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        d.join(counts, "dept_id", "left")
        .select("dept_id", "dept_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("employee_count"))
        .orderBy(F.col("employee_count").desc())
    )


NOT_IN_SUBQUERY_SQL = """
SELECT * FROM departments WHERE dept_id NOT IN (SELECT dept_id FROM employees)
"""


def not_in_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose id is NOT IN the staff's department ids.

    SQL's NOT IN is NULL-aware: one NULL in the list makes every comparison
    unknown, so nothing qualifies.  That is an anti join on the non-NULL ids
    plus a one-row flag saying whether the list holds a NULL.  The flag is a
    global aggregate, always exactly one row, so broadcasting it is safe; the
    id list itself is joined by shuffle and can be any size.
    """
    e, d = _staff(spark, data_dir)
    ids = e.select("dept_id")
    has_null = ids.agg(F.max(F.col("dept_id").isNull().cast("int")).alias("list_has_null"))
    return (
        d.join(ids.where(F.col("dept_id").isNotNull()).distinct(), "dept_id", "left_anti")
        .crossJoin(F.broadcast(has_null))
        .where(F.coalesce(F.col("list_has_null"), F.lit(0)) == 0)
        .select(*d.columns)
    )


LEFT_JOIN_USING_SQL = """
SELECT e.emp_id, dept_id, d.dept_name FROM employees e LEFT JOIN departments d USING (dept_id)
"""


def left_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staff rows with their department name, joined on the shared
    column dept_id, which appears once."""
    e, d = _staff(spark, data_dir)
    return e.select("emp_id", "dept_id").join(d.select("dept_id", "dept_name"), ["dept_id"], "left").select(
        "emp_id", "dept_id", "dept_name"
    )
