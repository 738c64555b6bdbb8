"""Jobs that keep declared rules: adopt them, append under them, cascade and merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import hit
from quarry.operators import changes, integrity
from quarry.operators.cascade import delete_reached, reach_dependents
from quarry.operators.declared import Key, StoredRule, adopt, cascade_delete, enforce, enforce_new
from quarry.plans.maintenance import open_workspace
from quarry.sources.catalog import Workspace
from quarry.sources.tables import STAFF_TABLES, read_table


def _unique(column: str) -> StoredRule:
    return StoredRule(f"unique:{column}", "unique", (column,))


def _points_to(column: str, parent: str, parent_column: str) -> StoredRule:
    return StoredRule(f"fk:{column}", "foreign_key", (column,), parent=parent, parent_columns=(parent_column,))


def _check(column: str, condition: str) -> StoredRule:
    return StoredRule(f"check:{column}", "check", condition=f"{column} {condition}")


PROPOSED_RULES = {
    "departments": [_unique("dept_id"), _unique("dept_name"), _points_to("manager_id", "employees", "emp_id")],
    "employees": [_check("salary", "> 0"), _points_to("dept_id", "departments", "dept_id")],
    "projects": [_points_to("dept_id", "departments", "dept_id")],
    "shop_customers": [_unique("email")],
    "products": [_unique("product_id"), _check("price", ">= 0"), _check("stock_quantity", ">= 0")],
}


def validate_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check proposed rules against stored rows and adopt those that none breaks."""
    ws = open_workspace(spark, data_dir, "adopted", list(PROPOSED_RULES))
    found = [(table, rule, n, n == 0) for table, rules in PROPOSED_RULES.items()
             for rule, n in adopt(ws, table, rules).items()]
    return spark.createDataFrame(found, "table_name string, rule string, violations bigint, adopted boolean")


# ------------------------------------------------------------------ appends
BATCH_RULES = {
    "shop_orders": [
        StoredRule("pk:order_id", "primary_key", ("order_id",)),
        _points_to("customer_id", "shop_customers", "customer_id"),
        StoredRule("not_null:order_date", "not_null", ("order_date",)),
        _check("status", "IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')"),
    ],
    "order_details": [
        StoredRule("pk:order_detail_id", "primary_key", ("order_detail_id",)),
        _points_to("order_id", "shop_orders", "order_id"),
        _points_to("product_id", "products", "product_id"),
        _check("quantity", "> 0"),
    ],
}


def _key_clashes(stored: DataFrame, new: DataFrame, rule: StoredRule) -> DataFrame:
    """Keys of new rows that another row holds, and whether a stored one does."""
    (key,) = rule.columns
    counts = new.groupBy(key).agg(F.count(F.lit(1)).alias("holders"))
    held = stored.join(counts, key, "left_semi").select(key).distinct().withColumn("held", F.lit(True))
    clash = F.when(F.col("held"), "stored").when(F.col("holders") > 1, "batch")
    return (counts.join(held, key, "left").where(clash.isNotNull() | F.col(key).isNull())
            .select(F.col(key).alias("row_key"), F.lit(rule.name).alias("rule"), clash.alias("clash")))


def append_batch(ws: Workspace, batch: dict[str, DataFrame], rules: dict[str, list[StoredRule]]) -> DataFrame:
    """Append new rows to stored tables, parents first, or refuse them all.

    Only new rows are judged.  Foreign keys may point to stored or new rows.  Returns the
    broken rules by row key.
    """
    tables = lambda name: ws.table(name).unionByName(batch[name]) if name in batch else ws.table(name)
    parts = []
    for name, new in batch.items():
        others = [r.over(tables) for r in rules[name] if r.kind != "primary_key"]
        found = integrity.violations(new, others, new.columns[0])
        parts.append(found.select(F.lit(name).alias("table_name"), F.col(new.columns[0]).alias("row_key"), "rule",
                                  F.lit(None).cast("string").alias("clash")))
        parts += [_key_clashes(ws.table(name), new, r).select(F.lit(name).alias("table_name"), "*")
                  for r in rules[name] if r.kind == "primary_key"]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    refused = ws.stage("batch_violations", found.distinct())
    if refused.isEmpty():
        enforce_new(ws, batch)
        staged = {name: ws.stage(f"{name}_batch", new) for name, new in batch.items()}  # so all can be computed
        for name, new in staged.items():
            ws.append(name, new)
    return refused


ORDER_BATCH_APPEND_SQL = """
WITH o AS (SELECT *, ingested_at < TIMESTAMP '2026-01-01' AS stored FROM shop_orders),
d AS (SELECT *, ingested_at < TIMESTAMP '2026-01-01' AS stored FROM order_details),
ok AS (SELECT order_id, count(*) AS n, bool_or(stored) AS old FROM o GROUP BY order_id),
dk AS (SELECT order_detail_id, count(*) AS n, bool_or(stored) AS old FROM d GROUP BY order_detail_id)
SELECT DISTINCT 'shop_orders' AS table_name, order_id AS row_key, 'pk:order_id' AS rule,
       CASE WHEN old THEN 'stored' ELSE 'batch' END AS clash FROM o JOIN ok USING (order_id) WHERE NOT stored AND n > 1
UNION SELECT 'shop_orders', order_id, 'fk:customer_id', NULL FROM o
 WHERE NOT stored AND customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION SELECT 'shop_orders', order_id, 'not_null:order_date', NULL FROM o WHERE NOT stored AND order_date IS NULL
UNION SELECT 'shop_orders', order_id, 'check:status', NULL FROM o
 WHERE NOT stored AND status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
UNION SELECT 'order_details', order_detail_id, 'pk:order_detail_id', CASE WHEN old THEN 'stored' ELSE 'batch' END
  FROM d JOIN dk USING (order_detail_id) WHERE NOT stored AND n > 1
UNION SELECT 'order_details', order_detail_id, 'fk:order_id', NULL FROM d
 WHERE NOT stored AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION SELECT 'order_details', order_detail_id, 'fk:product_id', NULL FROM d
 WHERE NOT stored AND product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION SELECT 'order_details', order_detail_id, 'check:quantity', NULL FROM d WHERE NOT stored AND quantity <= 0
"""


def order_batch_append(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Append the orders and lines that arrived from ``cutoff`` on to the earlier ones, or list what is wrong."""
    ws = open_workspace(spark, data_dir, "order_batch", ["shop_customers", "products"])
    batch = {}
    for name in BATCH_RULES:
        rows = read_table(spark, data_dir, name)
        earlier = hit(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))
        ws.write(name, rows.where(earlier))
        batch[name] = rows.where(~earlier)
    return append_batch(ws, batch, BATCH_RULES)


# ------------------------------------------------------- cascades and merges
DEPARTMENT_KEYS = [Key("projects", "dept_id", "departments", "dept_id"),
                   Key("assignments", "project_id", "projects", "project_id")]

DEPARTMENT_CASCADE_DELETE_SQL = """
WITH d AS (SELECT dept_id FROM departments WHERE dept_name NOT IN (SELECT department FROM employees WHERE department IS NOT NULL)),
p AS (SELECT project_id FROM projects WHERE dept_id IN (SELECT dept_id FROM d))
SELECT 'departments' AS table_name, dept_id AS row_key, count(*) AS deleted_rows FROM d GROUP BY dept_id
UNION ALL SELECT 'projects', project_id, count(*) FROM p GROUP BY project_id
UNION ALL SELECT 'assignments', project_id, count(*) FROM assignments
 WHERE project_id IN (SELECT project_id FROM p) GROUP BY project_id
"""


def delete_unstaffed_departments(ws: Workspace, keys: list[Key]) -> dict[str, DataFrame]:
    """Delete departments whose name no staff row carries, with all that the keys tie to them."""
    departments = ws.table("departments")
    named = ws.table("employees").select(F.col("department").alias("dept_name")).distinct()
    return cascade_delete(ws, "departments", departments.join(named, "dept_name", "left_anti").select("dept_id"), keys)


def department_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete departments without staff, their projects and those projects' bookings."""
    ws = open_workspace(spark, data_dir, "dept_cascade", ["departments", "employees", "projects", "assignments"])
    gone = delete_unstaffed_departments(ws, DEPARTMENT_KEYS)
    count = lambda name, key: (gone[name].groupBy(F.lit(name).alias("table_name"), F.col(key).alias("row_key"))
                               .agg(F.count(F.lit(1)).alias("deleted_rows")))
    return (count("departments", "dept_id").unionByName(count("projects", "project_id"))
            .unionByName(count("assignments", "project_id")))


CUSTOMER_MERGE_SQL = """
WITH c AS (SELECT DISTINCT customer_id, lower(trim(email)) AS email FROM shop_customers WHERE trim(email) <> ''),
m AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS merged_into FROM c)
SELECT m.customer_id, m.merged_into, count(DISTINCT o.order_id) AS orders_moved
FROM m LEFT JOIN shop_orders o ON o.customer_id = m.customer_id
WHERE m.customer_id <> m.merged_into GROUP BY m.customer_id, m.merged_into
"""


def merge_customers(ws: Workspace) -> DataFrame:
    """Merge customers who share an e-mail address into the one with the smallest id, orders included."""
    customers, orders = ws.table("shop_customers"), ws.table("shop_orders")
    emails = (customers.select("customer_id", F.lower(F.trim("email")).alias("email"))
              .where(F.col("email") != "").distinct())
    first = emails.groupBy("email").agg(F.min("customer_id").alias("merged_into"))
    moves = ws.stage("customer_moves", emails.join(first, "email").where(F.col("customer_id") != F.col("merged_into"))
                     .select("customer_id", "merged_into"))
    moved = (orders.join(moves, "customer_id", "left_semi").select("customer_id", "order_id").distinct()
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved")))
    merged = ws.stage("customers_merged", moves.join(moved, "customer_id", "left").select(
        "customer_id", "merged_into", F.coalesce("orders_moved", F.lit(0)).cast("bigint").alias("orders_moved")))
    renamed = orders.join(moves, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("merged_into", "customer_id")).select(*orders.columns)
    remaining = customers.join(moves, "customer_id", "left_anti")
    enforce(ws, {"shop_orders": renamed, "shop_customers": remaining})
    next_orders = ws.prepare("shop_orders", renamed)
    next_customers = ws.prepare("shop_customers", remaining)
    ws.commit("shop_orders", next_orders)
    ws.commit("shop_customers", next_customers)
    return merged


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers merged away, into whom, and how many orders moved."""
    return merge_customers(open_workspace(spark, data_dir, "customer_merge", ["shop_customers", "shop_orders"]))


# ------------------------------------------------------------ keys in circles
STAFF_KEYS = [Key("employees", "dept_id", "departments", "dept_id"), Key("projects", "dept_id", "departments", "dept_id"),
              Key("employees", "manager_id", "employees", "emp_id"), Key("departments", "manager_id", "employees", "emp_id"),
              Key("assignments", "employee_id", "employees", "emp_id"), Key("assignments", "project_id", "projects", "project_id")]


def close_department(ws: Workspace, closed_dept: int) -> DataFrame:
    """Delete a department and all rows that lead to it by the keys of the staff tables."""
    closed = ws.spark.createDataFrame([(closed_dept,)], "dept_id bigint")
    found = reach_dependents(ws, "departments", closed, STAFF_KEYS)
    delete_reached(ws, found, STAFF_KEYS)
    return found


def department_closure(spark: SparkSession, data_dir: str, closed_dept: int = 102) -> DataFrame:
    """What is deleted with a department, and how many keys away from it each row is."""
    return close_department(open_workspace(spark, data_dir, "dept_closure", STAFF_TABLES), closed_dept)
