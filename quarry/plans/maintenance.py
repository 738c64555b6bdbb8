"""Table maintenance jobs: changes that return rows, migrations, validated
loads, cascades, views and materialized results.

Each job takes ``(spark, data_dir)``, opens a fresh workspace namespace,
attaches the source tables from ``data_dir`` as external tables (their files
are never modified), performs its change there and returns the affected rows
as stored after the write.  The same building blocks work on any workspace:
the ``*_in`` functions take a :class:`Workspace` whose tables already exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import dec, full_name, hit, scaled
from quarry.operators import changes, declared, integrity, ledger, views
from quarry.plans import audit
from quarry.sources.catalog import Workspace, checkpoint_dir, schema_ddl
from quarry.sources.tables import ALL_TABLES, TABLE_SCHEMAS, column_names, read_table


def open_workspace(spark: SparkSession, data_dir: str, prefix: str, tables) -> Workspace:
    """A fresh namespace with the named tables attached from ``data_dir``."""
    ws = Workspace.fresh(spark, prefix)
    ws.attach_tables(data_dir, tables)
    return ws


def _salary_returning(new_salary):
    return [
        "emp_id",
        F.col("salary").alias("old_salary"),
        new_salary.cast("decimal(10,2)").alias("new_salary"),
    ]


# ------------------------------------------------------------- staff updates
UPDATE_ALL_SQL = """
SELECT emp_id, salary AS old_salary,
       CAST(CAST(sign(salary) * ((abs(CAST(salary * 100 AS BIGINT)) * 11 + 500) // 1000) AS DECIMAL(18,0)) AS DECIMAL(10,2)) AS new_salary
FROM employees
"""


def update_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise every salary by ten percent, rounded to a whole amount."""
    ws = open_workspace(spark, data_dir, "update_all", ["employees"])
    new = scaled("salary", "1.10", 0, "decimal(10,2)")
    change = changes.update(ws.table("employees"), {"salary": new}, None, _salary_returning(new))
    return changes.apply(ws, "employees", change)


UPDATE_WHERE_SQL = """
SELECT emp_id, status AS old_status, 'Senior' AS new_status FROM employees
WHERE salary > 60000 AND hire_date < DATE '2020-01-01'
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark long-serving well-paid staff as Senior."""
    ws = open_workspace(spark, data_dir, "update_where", ["employees"])
    cond = (F.col("salary") > dec(60000)) & (F.col("hire_date") < F.lit(dt.date(2020, 1, 1)))
    change = changes.update(
        ws.table("employees"), {"status": F.lit("Senior")}, cond,
        ["emp_id", F.col("status").alias("old_status"), F.lit("Senior").alias("new_status")],
    )
    return changes.apply(ws, "employees", change)


UPDATE_CASE_SQL = """
SELECT emp_id, department AS old_department,
       CASE WHEN salary > 80000 THEN 'Management' WHEN salary BETWEEN 50000 AND 80000 THEN 'Senior'
            ELSE 'Junior' END AS new_department
FROM employees
"""


def update_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign every staff row's department text by salary band."""
    ws = open_workspace(spark, data_dir, "update_case", ["employees"])
    s = F.col("salary")
    band = (
        F.when(s > dec(80000), "Management").when(s.between(dec(50000), dec(80000)), "Senior").otherwise("Junior")
    )
    change = changes.update(
        ws.table("employees"), {"department": band}, None,
        ["emp_id", F.col("department").alias("old_department"), band.alias("new_department")],
    )
    return changes.apply(ws, "employees", change)


UPDATE_TO_DEFAULT_SQL = """
SELECT emp_id, department AS old_department, 'Unassigned' AS new_department FROM employees
WHERE status = 'Inactive'
"""


def update_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record 'Unassigned' as the department default and reset inactive
    staff's department to it."""
    ws = open_workspace(spark, data_dir, "update_to_default", ["employees"])
    ws.set_default("employees", "department", "'Unassigned'")
    default = F.expr(ws.defaults("employees")["department"]).cast("string")
    change = changes.update(
        ws.table("employees"), {"department": default}, F.col("status") == "Inactive",
        ["emp_id", F.col("department").alias("old_department"), default.alias("new_department")],
    )
    return changes.apply(ws, "employees", change)


UPDATE_MULTI_COLUMN_SQL = """
SELECT emp_id, salary AS old_salary,
       CAST(CAST(sign(salary) * ((abs(CAST(salary * 100 AS BIGINT)) * 115 + 5000) // 10000) AS DECIMAL(18,0)) AS DECIMAL(10,2)) AS new_salary,
       status AS old_status, 'Promoted' AS new_status
FROM employees WHERE department = 'Sales'
"""


def update_multi_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote Sales staff: fifteen percent more pay and status Promoted,
    both computed from the old row in one projection."""
    ws = open_workspace(spark, data_dir, "update_multi_column", ["employees"])
    new_salary = scaled("salary", "1.15", 0, "decimal(10,2)")
    change = changes.update(
        ws.table("employees"),
        {"salary": new_salary, "status": F.lit("Promoted")},
        F.col("department") == "Sales",
        [
            "emp_id",
            F.col("salary").alias("old_salary"),
            new_salary.alias("new_salary"),
            F.col("status").alias("old_status"),
            F.lit("Promoted").alias("new_status"),
        ],
    )
    return changes.apply(ws, "employees", change)


SALARY_RAISE_RETURNING_SQL = """
SELECT emp_id, salary AS old_salary, CAST(salary + 5000 AS DECIMAL(10,2)) AS new_salary
FROM employees WHERE department = 'IT'
"""


def salary_raise_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every IT employee 5,000 more; return id, old and new salary after
    the write has succeeded."""
    ws = open_workspace(spark, data_dir, "salary_raise", ["employees"])
    new = (F.col("salary") + dec("5000.00")).cast("decimal(10,2)")
    change = changes.update(
        ws.table("employees"), {"salary": new}, F.col("department") == "IT", _salary_returning(new)
    )
    return changes.apply(ws, "employees", change)


UPDATE_FROM_JOIN_SQL = """
WITH m AS (SELECT dept_name, count(*) AS n, any_value(budget) AS budget FROM departments GROUP BY dept_name)
SELECT e.emp_id, e.salary AS old_salary,
       CAST(round(e.salary * CASE WHEN m.budget > 100000 THEN 1.10 ELSE 1.05 END, 0) AS DECIMAL(10,2)) AS new_salary
FROM employees e JOIN m ON e.department = m.dept_name WHERE m.n = 1
"""


def update_from_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise pay by 10 or 5 percent by the budget of the department named on
    the staff row.  A row whose text matches several departments makes the
    change ambiguous: the rows matching exactly one are returned, and the
    table is written only when there is no ambiguity."""
    ws = open_workspace(spark, data_dir, "update_from_join", ["employees", "departments"])
    d = ws.table("departments").select("dept_name", "budget")
    factor = F.when(F.col("src_budget") > dec(100000), dec("1.10")).otherwise(dec("1.05"))
    new = F.round(F.col("salary") * factor, 0).cast("decimal(10,2)")
    change = changes.update_from(
        ws.table("employees"), d, [("department", "dept_name")], {"salary": new},
        _salary_returning(new), ambiguous="raise",
    )
    if change.ambiguous.isEmpty():
        return changes.apply(ws, "employees", change)
    return ws.stage("employees_not_updated", change.affected)


UPDATE_FROM_AGGREGATE_SQL = """
WITH s AS (SELECT department, sum(salary) AS total, count(salary) AS n FROM employees
           WHERE department IS NOT NULL GROUP BY department)
SELECT d.dept_id, d.budget AS old_budget,
       CAST(round(COALESCE(CAST(s.total AS DECIMAL(38,10)) / NULLIF(s.n, 0), 0) * 1.20, 0) AS DECIMAL(12,2)) AS new_budget
FROM departments d JOIN s ON d.dept_name = s.department
"""


def update_from_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each department's budget to 120 percent of the average salary of
    the staff rows carrying its name; departments without such staff keep
    their budget."""
    ws = open_workspace(spark, data_dir, "update_from_aggregate", ["employees", "departments"])
    per_text = (
        ws.table("employees")
        .where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.sum("salary").alias("total"), F.count("salary").alias("n"))
    )
    mean = F.col("src_total") / F.nullif(F.col("src_n").cast("decimal(20,0)"), dec(0))
    new = F.round(F.coalesce(mean, dec(0)) * dec("1.20"), 0).cast("decimal(12,2)")
    change = changes.update_from(
        ws.table("departments"), per_text, [("dept_name", "department")], {"budget": new},
        ["dept_id", F.col("budget").alias("old_budget"), new.alias("new_budget")],
    )
    return changes.apply(ws, "departments", change)


UPDATE_FROM_SCALAR_SQL = """
SELECT dept_id, manager_id AS old_manager_id,
       (SELECT min(emp_id) FROM employees WHERE last_name = 'Stone') AS new_manager_id
FROM departments WHERE dept_name = 'IT'
"""


def update_from_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the first staff member surnamed Stone the manager of every
    department named IT (NULL when there is no such person)."""
    ws = open_workspace(spark, data_dir, "update_from_scalar", ["employees", "departments"])
    chosen = ws.table("employees").where(F.col("last_name") == "Stone").agg(F.min("emp_id")).scalar()
    change = changes.update(
        ws.table("departments"), {"manager_id": chosen}, F.col("dept_name") == "IT",
        ["dept_id", F.col("manager_id").alias("old_manager_id"), chosen.alias("new_manager_id")],
    )
    return changes.apply(ws, "departments", change)


EXTEND_BUSY_DEPT_PROJECTS_SQL = """
WITH busy AS (SELECT department FROM employees GROUP BY department HAVING count(*) > 3),
ids AS (SELECT DISTINCT dept_id FROM departments WHERE dept_name IN (SELECT department FROM busy))
SELECT project_id, end_date AS old_end_date, CAST(end_date + INTERVAL 30 DAY AS DATE) AS new_end_date
FROM projects WHERE budget > 50000 AND dept_id IN (SELECT dept_id FROM ids)
"""


def extend_busy_dept_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push back by 30 days the end of larger projects in departments whose
    name is carried by more than three staff rows."""
    ws = open_workspace(spark, data_dir, "extend_projects", ["employees", "departments", "projects"])
    busy = (
        ws.table("employees").where(F.col("department").isNotNull())
        .groupBy("department").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 3)
    )
    dept_ids = (
        ws.table("departments")
        .join(busy, F.col("dept_name") == F.col("department"), "left_semi")
        .select(F.col("dept_id").alias("busy_dept_id"))
        .distinct()
        .withColumn("__busy", F.lit(True))
    )
    p = ws.table("projects")
    flagged = p.join(dept_ids, p.dept_id == dept_ids.busy_dept_id, "left")
    new_end = F.date_add("end_date", 30)
    cond = (F.col("budget") > dec(50000)) & F.col("__busy")
    change = changes.update(
        flagged.select(*p.columns, "__busy"), {"end_date": new_end}, cond,
        ["project_id", F.col("end_date").alias("old_end_date"), new_end.alias("new_end_date")],
    )
    change.next_state = change.next_state.drop("__busy")
    return changes.apply(ws, "projects", change)


# ------------------------------------------------------------------ deletes
DELETE_WHERE_SQL = """
SELECT emp_id, salary, hire_date FROM employees
WHERE salary < 40000 AND hire_date > DATE '2023-01-01' AND department IS NULL
"""


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recently hired low-paid staff rows without a department; rows
    where the condition is unknown stay."""
    ws = open_workspace(spark, data_dir, "delete_where", ["employees"])
    cond = (
        (F.col("salary") < dec(40000))
        & (F.col("hire_date") > F.lit(dt.date(2023, 1, 1)))
        & F.col("department").isNull()
    )
    change = changes.delete(ws.table("employees"), cond, ["emp_id", "salary", "hire_date"])
    return changes.apply(ws, "employees", change)


DELETE_BY_SUBQUERY_SQL = """
SELECT dept_id, dept_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.department = d.dept_name)
"""


def delete_by_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete departments whose name appears on no staff row."""
    ws = open_workspace(spark, data_dir, "delete_by_subquery", ["employees", "departments"])
    d = ws.table("departments")
    names = ws.table("employees").where(F.col("department").isNotNull()).select(
        F.col("department").alias("dept_name")
    ).distinct()  # a common name is one row on the right, where a join cannot split it
    change = changes.Change(
        d.join(names, "dept_name", "left_semi").select(*d.columns),
        d.join(names, "dept_name", "left_anti").select("dept_id", "dept_name"),
    )
    return changes.apply(ws, "departments", change)


DELETE_RETURNING_SQL = "SELECT * FROM projects WHERE end_date < DATE '2023-01-01'"


def delete_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete projects that ended before 2023 and return them as they were."""
    ws = open_workspace(spark, data_dir, "delete_returning", ["projects"])
    change = changes.delete(ws.table("projects"), F.col("end_date") < F.lit(dt.date(2023, 1, 1)))
    return changes.apply(ws, "projects", change)


ARCHIVE_INACTIVE_EMPLOYEES_SQL = "SELECT * FROM employees WHERE status = 'Inactive'"


def archive_rows(ws: Workspace, table: str, archive: str, where) -> DataFrame:
    """Move rows matching ``where`` into ``archive``: create the archive like
    the table (names and types only) if needed, append the moved rows to it,
    then write the table without them."""
    if not ws.exists(archive):
        empty_copy_in(ws, table, archive)
    change = changes.delete(ws.table(table), where)
    declared.enforce(ws, {table: change.next_state})
    moved = ws.stage(f"{table}_moved", change.affected)
    ws.append(archive, moved)
    ws.replace(table, change.next_state)
    return moved


def archive_inactive_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move staff rows with status exactly 'Inactive' into an archive table."""
    ws = open_workspace(spark, data_dir, "archive_employees", ["employees"])
    return archive_rows(ws, "employees", "employees_archive", F.col("status") == "Inactive")


# ------------------------------------------------------------------ inserts
INSERT_IF_ABSENT_SQL = """
WITH names AS (SELECT DISTINCT department AS dept_name FROM employees WHERE department IS NOT NULL
               AND department NOT IN (SELECT dept_name FROM departments))
SELECT (SELECT max(dept_id) FROM departments) + row_number() OVER (ORDER BY dept_name) AS dept_id, dept_name
FROM names
"""


def insert_if_absent_in(ws: Workspace) -> DataFrame:
    ws.declare_key("departments", "dept_id")
    names = (
        ws.table("employees").where(F.col("department").isNotNull())
        .select(F.col("department").alias("dept_name")).distinct()
        .join(ws.table("departments").select("dept_name"), "dept_name", "left_anti")
    )
    batch = names.withColumn("created_at", F.localtimestamp())
    change = changes.insert(
        ws, "departments", batch, key="dept_id", key_order=[F.col("dept_name")],
        returning=["dept_id", "dept_name"],
    )
    return changes.apply(ws, "departments", change)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register department names seen on staff rows that no department
    carries yet, with new ids above the highest one ever used."""
    ws = open_workspace(spark, data_dir, "insert_if_absent", ["employees", "departments"])
    return insert_if_absent_in(ws)


def new_hire_insert_in(ws: Workspace, batch: DataFrame, order_column: str) -> DataFrame:
    """Insert staff rows: omitted columns take defaults, ``emp_id`` continues
    from the high-water mark in ``order_column`` order.  Returns the new keys
    and names."""
    change = changes.insert(
        ws, "employees", batch, key="emp_id", key_order=[F.col(order_column)],
        returning=["emp_id", full_name().alias("full_name"), "salary", "hire_date", "status"],
    )
    return changes.apply(ws, "employees", change)


STAFF_VIEW_COLUMNS = ("emp_id", "first_name", "last_name", "dept_id", "salary")


def insert_through_view_in(ws: Workspace, batch: DataFrame) -> DataFrame:
    """Insert through a view exposing some staff columns; hidden columns take
    the base table's defaults."""
    spec = views.ViewSpec("employees", STAFF_VIEW_COLUMNS)
    views.publish_view(ws, "staff_entry", spec.select_sql(ws))
    change = views.insert_through_view(
        ws, spec, batch, ["emp_id", "first_name", "dept_id", "salary", "status", "hire_date"]
    )
    return changes.apply(ws, "employees", change)


# ------------------------------------------------------------ writable views
UPDATE_THROUGH_VIEW_SQL = """
SELECT emp_id, salary AS old_salary, CAST(52000.00 AS DECIMAL(10,2)) AS new_salary FROM employees
WHERE first_name = 'Rosa' AND last_name = 'Smith'
"""


def update_through_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a salary through the writable staff salaries view."""
    ws = open_workspace(spark, data_dir, "update_through_view", ["employees"])
    spec = views.ViewSpec("employees", STAFF_VIEW_COLUMNS)
    views.publish_view(ws, "staff_salaries", spec.select_sql(ws))
    new = dec("52000.00").cast("decimal(10,2)")
    change = views.update_through_view(
        ws, spec, {"salary": new},
        (F.col("first_name") == "Rosa") & (F.col("last_name") == "Smith"),
        _salary_returning(new),
    )
    return changes.apply(ws, "employees", change)


VIEW_CHECK_OPTION_SQL = """
SELECT emp_id, dept_id AS old_dept_id, 102 AS new_dept_id FROM employees
WHERE dept_id = 101 AND status = 'Promoted'
"""


def view_check_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to move promoted IT staff to department 102 through the checked IT
    view; every moved row would leave the view, so the write is rejected and
    the rejected rows are returned."""
    ws = open_workspace(spark, data_dir, "view_check_option", ["employees"])
    spec = views.ViewSpec(
        "employees", tuple(column_names("employees")), "dept_id = 101", check_option=True
    )
    views.publish_view(ws, "it_staff", spec.select_sql(ws))
    assignments = {"dept_id": F.lit(102).cast("bigint")}
    where = F.col("status") == "Promoted"
    rejected = views.check_option_rejects(
        ws, spec, assignments, where,
        [F.col("__old_emp_id").alias("emp_id"), F.col("__old_dept_id").alias("old_dept_id"),
         F.col("dept_id").alias("new_dept_id")],
    )
    stored = ws.stage("it_staff_rejected", rejected)
    if stored.isEmpty():
        change = views.update_through_view(ws, spec, assignments, where, ["emp_id"])
        changes.apply(ws, "employees", change)
    return stored


# ------------------------------------------------------------ table schemas
def empty_copy_in(ws: Workspace, source: str, target: str) -> DataFrame:
    """A new empty table with the source's column names and types only."""
    ws.create(target, schema_ddl(ws.table(source)))
    return ws.table(target)


def empty_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an archive table shaped like employees, without rows, defaults
    or rules."""
    ws = open_workspace(spark, data_dir, "empty_copy", ["employees"])
    ws.set_default("employees", "status", "'Active'")
    return empty_copy_in(ws, "employees", "employees_archive")


CHANGE_COLUMN_TYPE_SQL = """
SELECT DISTINCT emp_id, last_name, CAST(length(last_name) AS INTEGER) AS length FROM employees
WHERE length(last_name) > 50
"""


def change_column_type_in(ws: Workspace, table: str, column: str, new_type: str, max_chars: int) -> DataFrame:
    """Narrow a text column to ``new_type`` (at most ``max_chars`` code
    points), refusing when any stored value does not fit.  Returns the
    offending (key, value, length) rows; the type changes only when there
    are none."""
    t = ws.table(table)
    key = t.columns[0]
    bad = (
        t.where(F.char_length(column) > max_chars)
        .select(key, column, F.char_length(column).cast("int").alias("length"))
        .distinct()
    )
    stored = ws.stage(f"{table}_{column}_too_long", bad)
    if stored.isEmpty():
        ws.redefine(table, t, ws.column_types(table) | {column: new_type}, {})
    return stored


def change_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow employees.last_name to varchar(50), or list what blocks it."""
    ws = open_workspace(spark, data_dir, "change_column_type", ["employees"])
    return change_column_type_in(ws, "employees", "last_name", "varchar(50)", 50)


EMPLOYEES_SCHEMA_MIGRATION_SQL = """
SELECT emp_id, first_name, last_name, email, department, dept_id, manager_id,
       CAST(salary AS DECIMAL(12,2)) AS salary, hire_date, status, updated_at,
       CAST(NULL AS VARCHAR) AS middle_name, 'permanent' AS contract_type
FROM employees
"""


def migrate(ws: Workspace, table: str, add: dict[str, str] | None = None,
            add_with_default: dict[str, tuple[str, str]] | None = None,
            retype: dict[str, str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Rewrite a table under a new schema in one pass.

    ``add`` appends NULL columns; ``add_with_default`` appends columns
    backfilled with, and later defaulting to, a SQL literal; ``retype``
    casts columns (ANSI casts fail on values that do not fit); ``drop``
    removes columns.  Types and defaults of all other columns stay as declared.
    """
    add, add_with_default = add or {}, add_with_default or {}
    retype, drop = retype or {}, drop or []
    types = {c: retype.get(c, t) for c, t in ws.column_types(table).items() if c not in drop}
    cols = [F.col(c).cast(t).alias(c) if c in retype else F.col(c) for c, t in types.items()]
    cols += [F.lit(None).cast(t).alias(c) for c, t in add.items()]
    cols += [F.expr(literal).cast(t).alias(c) for c, (t, literal) in add_with_default.items()]
    types |= add | {c: t for c, (t, _) in add_with_default.items()}
    return ws.redefine(table, ws.table(table).select(*cols), types,
                       {c: literal for c, (_, literal) in add_with_default.items()})


def employees_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add middle_name, add contract_type defaulting to 'permanent', widen
    salary to decimal(12,2) and drop phone."""
    ws = open_workspace(spark, data_dir, "employees_migration", ["employees"])
    return migrate(
        ws, "employees",
        add={"middle_name": "string"},
        add_with_default={"contract_type": ("string", "'permanent'")},
        retype={"salary": "decimal(12,2)"},
        drop=["phone"],
    )


TABLE_REBUILD_SQL = "SELECT * FROM projects"


def rebuild_table(ws: Workspace, table: str, columns_ddl: str, dependent_views: list[str]) -> DataFrame:
    """Drop a table and its declared dependent views, define it afresh and
    reload its rows (kept aside in a staged copy first)."""
    kept = ws.stage(f"{table}_rows", ws.table(table))
    for v in dependent_views:
        views.drop_view(ws, v)
    ws.drop(table)
    ws.create(table, columns_ddl)
    ws.append(table, kept)
    return ws.table(table)


WHOLE_AMOUNTS = (("employees", "salary"), ("departments", "budget"), ("projects", "budget"))


def convert_to_whole(ws: Workspace, table: str, column: str) -> DataFrame:
    """Make an amount a 32-bit integer, rounded half away from zero, if every value fits; one row of what that changes."""
    whole, amount = F.round(F.col(column)), F.col(column)
    count = lambda c: F.count(F.when(c, 1))
    total = lambda c: F.coalesce(F.sum(c).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    figures = ws.stage(f"{table}_{column}_figures", ws.table(table).agg(
        count(whole != amount).alias("changed_rows"), count(~whole.between(-2**31, 2**31 - 1)).alias("unfit_rows"),
        total(amount).alias("total_before"), total(whole).alias("total_after")))
    if figures.first().unfit_rows == 0:
        types = ws.column_types(table) | {column: "int"}
        ws.redefine(table, ws.table(table).withColumn(column, whole.cast("int")), types, {})
    return figures.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*", (F.col("unfit_rows") == 0).alias("converted"))


def whole_amount_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries and budgets as whole amounts, and what the rounding does to each total."""
    ws = open_workspace(spark, data_dir, "whole_amounts", [t for t, _ in WHOLE_AMOUNTS])
    first, *others = [convert_to_whole(ws, *c) for c in WHOLE_AMOUNTS]
    for other in others:
        first = first.unionByName(other)
    return first


def table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild projects with its declared schema; its views are dropped."""
    ws = open_workspace(spark, data_dir, "table_rebuild", ["projects", "departments"])
    views.publish_view(
        ws, "high_budget_projects",
        f"SELECT project_id, project_name, budget FROM {ws.qualified('projects')} WHERE budget > 75000",
    )
    return rebuild_table(ws, "projects", TABLE_SCHEMAS["projects"], ["high_budget_projects"])


# ------------------------------------------------------------------ loads
# Declared limits of the staff tables: text columns by length in characters,
# money columns by the decimal type they must fit.
HR_TEXT_LIMITS = {
    "departments": {"dept_name": 50, "location": 50},
    "employees": {"first_name": 50, "last_name": 50, "email": 100},
    "projects": {"project_name": 50},
}
HR_NUMBER_LIMITS = {
    "employees": {"salary": (10, 2)},
    "projects": {"budget": (10, 2)},
}
HR_DECLARED_DDL = {
    "departments": (
        "dept_id bigint, dept_name varchar(50), location varchar(50), budget decimal(12,2), "
        "manager_id bigint, created_at timestamp_ntz"
    ),
    "employees": (
        "emp_id bigint, first_name varchar(50), last_name varchar(50), email varchar(100), phone string, "
        "department string, dept_id bigint, manager_id bigint, salary decimal(10,2), hire_date date, "
        "status string, updated_at timestamp_ntz"
    ),
    "projects": (
        "project_id bigint, project_name varchar(50), dept_id bigint, budget decimal(10,2), status string, "
        "start_date date, end_date date, created_at timestamp_ntz"
    ),
}

HR_TYPED_LOAD_SQL = """
SELECT DISTINCT 'employees' AS table_name, emp_id AS row_key, 'first_name' AS column_name, 'too_long' AS reason FROM employees WHERE length(first_name) > 50
UNION SELECT DISTINCT 'employees', emp_id, 'last_name', 'too_long' FROM employees WHERE length(last_name) > 50
UNION SELECT DISTINCT 'employees', emp_id, 'email', 'too_long' FROM employees WHERE length(email) > 100
UNION SELECT DISTINCT 'employees', emp_id, 'salary', 'out_of_range' FROM employees WHERE abs(salary) >= 100000000
UNION SELECT DISTINCT 'departments', dept_id, 'dept_name', 'too_long' FROM departments WHERE length(dept_name) > 50
UNION SELECT DISTINCT 'departments', dept_id, 'location', 'too_long' FROM departments WHERE length(location) > 50
UNION SELECT DISTINCT 'projects', project_id, 'project_name', 'too_long' FROM projects WHERE length(project_name) > 50
UNION SELECT DISTINCT 'projects', project_id, 'budget', 'out_of_range' FROM projects WHERE abs(budget) >= 100000000
"""


def conform(df: DataFrame, table: str, text_limits: dict[str, int],
            number_limits: dict[str, tuple[int, int]]) -> DataFrame:
    """Tag each row with the list of declared limits it breaks, in one scan."""
    problems = []
    for c, n in text_limits.items():
        problems.append(F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                                F.lit("too_long").alias("reason"))))
    for c, (p, s) in number_limits.items():
        bound = dec(10 ** (p - s))
        problems.append(F.when(F.abs(F.col(c)) >= bound, F.struct(F.lit(c).alias("column_name"),
                                                                    F.lit("out_of_range").alias("reason"))))
    return df.withColumn("__problems", F.array_compact(F.array(*problems)))


def typed_load_in(ws: Workspace, tables: list[str]) -> DataFrame:
    """Load raw tables into declared tables; rows breaking a limit go whole,
    with the list of their problems, to a quarantine table.  Loaded plus
    quarantined rows are the input rows.  Returns the distinct problems."""
    quarantine_parts = []
    for t in tables:
        raw = ws.table(t)
        key = raw.columns[0]
        tagged = conform(raw, t, HR_TEXT_LIMITS.get(t, {}), HR_NUMBER_LIMITS.get(t, {}))
        tagged = ws.stage(f"{t}_conformed", tagged)
        target = f"{t}_typed"
        if ws.exists(target):
            ws.drop(target)
        ws.create(target, HR_DECLARED_DDL[t])
        ws.append(target, tagged.where(F.size("__problems") == 0).drop("__problems"))
        rejected = tagged.where(F.size("__problems") > 0).withColumnRenamed("__problems", "problems")
        quarantine = f"{t}_quarantine"
        if ws.exists(quarantine):
            ws.drop(quarantine)
        ws.write(quarantine, rejected)
        quarantine_parts.append(
            tagged.where(F.size("__problems") > 0).select(
                F.lit(t).alias("table_name"), F.col(key).alias("row_key"),
                F.explode("__problems").alias("p"),
            ).select("table_name", "row_key", "p.column_name", "p.reason")
        )
    found = quarantine_parts[0]
    for part in quarantine_parts[1:]:
        found = found.unionByName(part)
    return ws.stage("typed_load_quarantine", found.distinct())


def hr_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform departments, employees and projects to their declared types;
    set aside rows whose values do not fit."""
    ws = open_workspace(spark, data_dir, "hr_typed_load", ["departments", "employees", "projects"])
    return typed_load_in(ws, ["departments", "employees", "projects"])


def shop_rules(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame):
    """Declared rules of the shop tables (rule name, kind and meaning)."""
    return {
        "shop_customers": [
            integrity.primary_key("pk:customer_id", "customer_id"),
            integrity.not_null("not_null:full_name", "full_name"),
            integrity.not_null("not_null:email", "email"),
            integrity.unique("unique:email", "email"),
            integrity.not_null("not_null:registration_date", "registration_date"),
        ],
        "products": [
            integrity.primary_key("pk:product_id", "product_id"),
            integrity.check("check:price", F.col("price") >= 0),
            integrity.check("check:stock_quantity", F.col("stock_quantity") >= 0),
            integrity.check(
                "check:discount_price",
                (F.col("discount_price") > 0) & (F.col("discount_price") < F.col("price")),
            ),
        ],
        "shop_orders": [
            integrity.primary_key("pk:order_id", "order_id"),
            integrity.foreign_key("fk:customer_id", "customer_id", customers, "customer_id"),
            integrity.not_null("not_null:order_date", "order_date"),
            integrity.allowed_values(
                "check:status", "status", ("pending", "processing", "shipped", "delivered", "cancelled")
            ),
        ],
        "order_details": [
            integrity.primary_key("pk:order_detail_id", "order_detail_id"),
            integrity.foreign_key("fk:order_id", "order_id", orders, "order_id"),
            integrity.foreign_key("fk:product_id", "product_id", products, "product_id"),
            integrity.check("check:quantity", F.col("quantity") > 0),
        ],
    }


SHOP_TABLE_ORDER = ("shop_customers", "products", "shop_orders", "order_details")

SHOP_VALIDATED_LOAD_SQL = """
WITH v AS (
  SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'pk:customer_id' AS rule FROM shop_customers
   WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shop_customers GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null:full_name' FROM shop_customers WHERE full_name IS NULL
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null:email' FROM shop_customers WHERE email IS NULL
  UNION ALL SELECT 'shop_customers', customer_id, 'unique:email' FROM shop_customers
   WHERE email IN (SELECT email FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null:registration_date' FROM shop_customers WHERE registration_date IS NULL
  UNION ALL SELECT 'products', product_id, 'pk:product_id' FROM products
   WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'products', product_id, 'check:price' FROM products WHERE NOT (price >= 0)
  UNION ALL SELECT 'products', product_id, 'check:stock_quantity' FROM products WHERE NOT (stock_quantity >= 0)
  UNION ALL SELECT 'products', product_id, 'check:discount_price' FROM products
   WHERE NOT (discount_price > 0 AND discount_price < price)
  UNION ALL SELECT 'shop_orders', order_id, 'pk:order_id' FROM shop_orders
   WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)
  UNION ALL SELECT 'shop_orders', order_id, 'fk:customer_id' FROM shop_orders o
   WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'shop_orders', order_id, 'not_null:order_date' FROM shop_orders WHERE order_date IS NULL
  UNION ALL SELECT 'shop_orders', order_id, 'check:status' FROM shop_orders
   WHERE status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
  UNION ALL SELECT 'order_details', order_detail_id, 'pk:order_detail_id' FROM order_details
   WHERE order_detail_id IS NULL OR order_detail_id IN
     (SELECT order_detail_id FROM order_details GROUP BY order_detail_id HAVING count(*) > 1)
  UNION ALL SELECT 'order_details', order_detail_id, 'fk:order_id' FROM order_details d
   WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d.order_id)
  UNION ALL SELECT 'order_details', order_detail_id, 'fk:product_id' FROM order_details d
   WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
  UNION ALL SELECT 'order_details', order_detail_id, 'check:quantity' FROM order_details WHERE NOT (quantity > 0))
SELECT DISTINCT table_name, row_key, rule FROM v
"""


def validated_load_in(ws: Workspace, incoming: dict[str, DataFrame]) -> DataFrame:
    """Check incoming shop tables against their rules and load each table
    only if none of its rows breaks one; it then takes the place of an earlier
    load.  Foreign keys are checked against the incoming parent rows.  Returns
    the violations, also stored."""
    rules = shop_rules(*(incoming[t] for t in SHOP_TABLE_ORDER))
    found = None
    for t in SHOP_TABLE_ORDER:
        df = incoming[t]
        key = df.columns[0]
        v = integrity.violations(df, rules[t], key).select(
            F.lit(t).alias("table_name"), F.col(key).alias("row_key"), "rule"
        )
        found = v if found is None else found.unionByName(v)
    stored = ws.stage("shop_violations", found.distinct())
    broken = {r.table_name for r in stored.select("table_name").distinct().collect()}
    for t in SHOP_TABLE_ORDER:
        if t not in broken:
            (ws.replace if ws.exists(f"{t}_loaded") else ws.write)(f"{t}_loaded", incoming[t])
    return stored


def shop_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four shop tables and load those without violations."""
    ws = Workspace.fresh(spark, "shop_load")
    incoming = {t: read_table(spark, data_dir, t) for t in SHOP_TABLE_ORDER}
    return validated_load_in(ws, incoming)


def dataset_clone(spark: SparkSession, source: Workspace, target_namespace: str, tables) -> DataFrame:
    """Copy tables whole into a new namespace; fails if it already exists.

    Returns one row per table with the number of rows in the copy.
    """
    if spark.catalog.databaseExists(target_namespace):
        raise ValueError(f"namespace {target_namespace} already exists; refusing to mix data")
    target = Workspace(spark, target_namespace)
    counts = None
    for t in tables:
        copy = target.write(t, source.table(t))
        c = copy.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def dataset_backup_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every table of the data set into a new backup namespace."""
    ws = open_workspace(spark, data_dir, "dataset", ALL_TABLES)
    return dataset_clone(spark, ws, ws.namespace + "_backup", ALL_TABLES)


# -------------------------------------------------------------- cascades
CUSTOMER_CASCADE_DELETE_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM shop_customers WHERE registration_date < DATE '2020-01-01'),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM c)),
l AS (SELECT DISTINCT order_detail_id FROM order_details WHERE order_id IN (SELECT order_id FROM o))
SELECT 'shop_customers' AS table_name, customer_id AS row_key FROM c
UNION ALL SELECT 'shop_orders', order_id FROM o
UNION ALL SELECT 'order_details', order_detail_id FROM l
"""


CUSTOMER_KEYS = [declared.Key("shop_orders", "customer_id", "shop_customers", "customer_id"),
                 declared.Key("order_details", "order_id", "shop_orders", "order_id")]


def cascade_delete_customers(ws: Workspace, where) -> DataFrame:
    """Delete customers matching ``where`` with their orders and order lines."""
    doomed = ws.table("shop_customers").where(hit(where)).select("customer_id")
    gone = declared.cascade_delete(ws, "shop_customers", doomed, CUSTOMER_KEYS)
    keys = lambda t, key: gone[t].select(F.lit(t).alias("table_name"), F.col(key).alias("row_key")).distinct()
    return (keys("shop_customers", "customer_id").unionByName(keys("shop_orders", "order_id"))
            .unionByName(keys("order_details", "order_detail_id")))


def customer_cascade_delete(spark: SparkSession, data_dir: str,
                            before: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Delete customers registered before ``before``, their orders and lines."""
    ws = open_workspace(spark, data_dir, "cascade", ["shop_customers", "shop_orders", "order_details"])
    return cascade_delete_customers(ws, F.col("registration_date") < F.lit(before))


DELETE_RESTRICT_SQL = """
SELECT p.product_id, count(*) AS blocking_lines FROM products p JOIN order_details d
ON d.product_id = p.product_id WHERE p.stock_quantity <= 0 GROUP BY p.product_id
"""


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse to delete discontinued products that order lines reference;
    list the blockers, or delete the products when there are none."""
    ws = open_workspace(spark, data_dir, "delete_restrict", ["products", "order_details"])
    products = ws.table("products")
    doomed = products.where(F.col("stock_quantity") <= 0)
    blocking = (
        integrity.blockers(doomed, ["product_id"], ws.table("order_details"), ["product_id"])
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("blocking_lines"))
    )
    stored = ws.stage("products_blocked", blocking)
    if stored.isEmpty():
        changes.apply(ws, "products", changes.delete(products, F.col("stock_quantity") <= 0))
    return stored


# ------------------------------------------------------------ published views
def _staff_join_sql(ws: Workspace) -> str:
    return (
        f"SELECT e.emp_id, concat(e.first_name, ' ', e.last_name) AS emp_name, e.salary, d.dept_name, "
        f"d.location, CASE WHEN e.salary > 60000 THEN 'High' WHEN e.salary > 50000 THEN 'Medium' "
        f"ELSE 'Standard' END AS salary_grade "
        f"FROM {ws.qualified('employees')} e JOIN {ws.qualified('departments')} d ON e.dept_id = d.dept_id"
    )


def member_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with department, location and pay grade, published as the
    employee details view and read back through it."""
    ws = open_workspace(spark, data_dir, "member_details", ["employees", "departments"])
    return views.publish_view(ws, "employee_details", _staff_join_sql(ws))


def high_value_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff paid above 55,000 with their department, published as a view
    that is then renamed top_performers."""
    ws = open_workspace(spark, data_dir, "high_value_members", ["employees", "departments"])
    views.publish_view(
        ws, "high_earners",
        f"SELECT e.emp_id, concat(e.first_name, ' ', e.last_name) AS emp_name, e.salary, d.dept_name "
        f"FROM {ws.qualified('employees')} e JOIN {ws.qualified('departments')} d "
        f"ON e.dept_id = d.dept_id WHERE e.salary > 55000",
    )
    views.rename_view(ws, "high_earners", "top_performers")
    return ws.table("top_performers")


RESTRICTED_EXTRACT_SQL = """
SELECT emp_id, first_name, last_name, email, hire_date FROM employees WHERE dept_id = 102
"""


def restricted_extract(spark: SparkSession, data_dir: str, reader_role: str = "hr_team") -> DataFrame:
    """The HR role's extract: staff of department 102 without salary or
    department ids, published as a view labelled with its reader role."""
    ws = open_workspace(spark, data_dir, "restricted_extract", ["employees"])
    views.publish_view(
        ws, "hr_staff",
        f"SELECT emp_id, first_name, last_name, email, hire_date FROM {ws.qualified('employees')} "
        f"WHERE dept_id = 102",
    )
    ws.spark.sql(
        f"ALTER VIEW {ws.qualified('hr_staff')} SET TBLPROPERTIES ('quarry.readers' = '{reader_role}')"
    )
    return ws.table("hr_staff")


def view_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the employee details view, replace it with an appended column,
    rename it, read it, and drop it.  Returns the rows read through the
    renamed view before it was dropped."""
    ws = open_workspace(spark, data_dir, "view_lifecycle", ["employees", "departments"])
    views.publish_view(ws, "employee_details", _staff_join_sql(ws))
    views.replace_view(
        ws, "employee_details",
        _staff_join_sql(ws).replace(" FROM ", ", e.hire_date FROM ", 1),
    )
    views.rename_view(ws, "employee_details", "staff_directory")
    rows = ws.stage("staff_directory_rows", ws.table("staff_directory"))
    views.drop_view(ws, "staff_directory")
    return rows


TEMP_SNAPSHOT_SQL = """
SELECT emp_id, first_name, last_name, department, salary, status FROM employees WHERE department = 'IT'
"""


def temp_snapshot(spark: SparkSession, data_dir: str, view_name: str = "it_staff_snapshot") -> DataFrame:
    """Freeze the IT staff rows for the session as a temporary view.

    The rows are written by a reliable checkpoint, so the snapshot no longer
    reads employees and later changes to it do not show.
    """
    checkpoint_dir(spark)
    e = read_table(spark, data_dir, "employees")
    snap = (
        e.where(F.col("department") == "IT")
        .select("emp_id", "first_name", "last_name", "department", "salary", "status")
        .checkpoint(eager=True)
    )
    snap.createOrReplaceTempView(view_name)
    return snap


# ------------------------------------------------------- materialized results
def dept_summary_sql(ws: Workspace) -> str:
    """The stored department summary, as Spark SQL over the workspace.

    Each child is aggregated per department before the join; the products
    ``max(p,1)`` and ``max(e,1)`` restore the figures of the double join.
    """
    return f"""
WITH e AS (SELECT dept_id, count(*) AS n, sum(salary) AS s FROM {ws.qualified('employees')}
           WHERE dept_id IS NOT NULL GROUP BY dept_id),
     p AS (SELECT dept_id, count(*) AS n, count(DISTINCT project_id) AS k, sum(budget) AS b
           FROM {ws.qualified('projects')} WHERE dept_id IS NOT NULL GROUP BY dept_id)
SELECT d.dept_id, d.dept_name,
       CAST(coalesce(e.n, 0) * greatest(coalesce(p.n, 0), 1) AS BIGINT) AS total_employees,
       CAST(coalesce(e.s * greatest(coalesce(p.n, 0), 1), 0) AS DECIMAL(38,2)) AS total_salaries,
       CAST(coalesce(p.k, 0) AS BIGINT) AS total_projects,
       CAST(coalesce(p.b * greatest(coalesce(e.n, 0), 1), 0) AS DECIMAL(38,2)) AS total_project_budget
FROM {ws.qualified('departments')} d LEFT JOIN e ON d.dept_id = e.dept_id LEFT JOIN p ON d.dept_id = p.dept_id
"""


SUMMARY_FIGURES = ("total_employees", "total_salaries", "total_projects", "total_project_budget")


def store_dept_summary(ws: Workspace) -> None:
    """Store the department summary with the ledger from which later changes refresh it."""
    ledger.open_ledger(ws, "dept_ledger")
    ledger.post(ws, "dept_ledger", dept_changes(ws.table("employees"), ws.table("projects")))
    views.materialize(ws, "dept_summary_mv", dept_summary_sql(ws))


def dept_changes(employees: DataFrame | None = None, projects: DataFrame | None = None, removed: bool = False) -> list[DataFrame]:
    """Added or removed staff and project rows as changes of the ledger."""
    found = [ledger.tally("employees", employees, "dept_id", "salary", removed=removed)] if employees is not None else []
    return found + ([ledger.tally("projects", projects, "dept_id", "budget", "project_id", removed)] if projects is not None else [])


def refresh_dept_summary(ws: Workspace, changes: list[DataFrame]) -> DataFrame:
    """Bring the stored summary up to date with changed staff and project rows, and return what differs.

    Only the changed rows, the ledger entries of their departments and the summary are read.
    """
    views.read_materialized(ws, "dept_summary_mv")
    summary = ws.table("dept_summary_mv")
    if not integrity.duplicate_keys(summary, ["dept_id"]).isEmpty():
        raise ValueError("stored department summary: dept_id is not unique")
    touched = ledger.post(ws, "dept_ledger", changes)
    of = lambda source, c: F.coalesce(F.sum(F.when(F.col("source") == source, F.col(c))), F.lit(0))
    sums = ledger.entries(ws, "dept_ledger", touched).groupBy(F.col("key").alias("dept_id")).agg(
        of("employees", "n").alias("e"), of("employees", "total").alias("s"), of("projects", "n").alias("p"),
        of("projects", "total").alias("b"), F.count("item").alias("k"))  # only projects have items
    e, p = F.coalesce("e", F.lit(0)), F.coalesce("p", F.lit(0))
    figures = dict(zip(SUMMARY_FIGURES, (e * F.greatest(p, F.lit(1)), F.coalesce("s", F.lit(0)) * F.greatest(p, F.lit(1)),
                                         F.coalesce("k", F.lit(0)), F.coalesce("b", F.lit(0)) * F.greatest(e, F.lit(1)))))
    types = {f.name: f.dataType for f in summary.schema}
    fresh = ws.stage("dept_summary_fresh", summary.join(touched.withColumnRenamed("key", "dept_id"), "dept_id", "left_semi")
                     .join(sums, "dept_id", "left").select(
                         "dept_id", "dept_name", *[F.col(c).alias(f"old_{c}") for c in figures],
                         *[v.cast(types[c]).alias(f"new_{c}") for c, v in figures.items()]))
    renewed = fresh.select("dept_id", "dept_name", *[F.col(f"new_{c}").alias(c) for c in figures])
    ws.replace("dept_summary_mv", summary.join(fresh.select("dept_id"), "dept_id", "left_anti").unionByName(renewed))
    differs = [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in figures]
    return fresh.where(differs[0] | differs[1] | differs[2] | differs[3]).select(
        "dept_id", *[f"{age}_{c}" for c in figures for age in ("old", "new")])


def dept_summary_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the department summary with its definition."""
    ws = open_workspace(spark, data_dir, "dept_summary", ["departments", "employees", "projects"])
    views.materialize(ws, "dept_summary_mv", dept_summary_sql(ws))
    return views.read_materialized(ws, "dept_summary_mv")


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary, then recompute it in full and replace it."""
    ws = open_workspace(spark, data_dir, "dept_summary_refresh", ["departments", "employees", "projects"])
    views.materialize(ws, "dept_summary_mv", dept_summary_sql(ws))
    return views.refresh_full(ws, "dept_summary_mv")


def project_staffing_sql(ws: Workspace) -> str:
    return f"""
WITH h AS (SELECT dept_id, count(*) AS n FROM {ws.qualified('employees')} WHERE dept_id IS NOT NULL GROUP BY dept_id)
SELECT p.project_name, p.budget, d.dept_name, CAST(sum(coalesce(h.n, 0)) AS BIGINT) AS employee_count
FROM {ws.qualified('projects')} p LEFT JOIN {ws.qualified('departments')} d ON p.dept_id = d.dept_id
LEFT JOIN h ON d.dept_id = h.dept_id
GROUP BY p.project_name, p.budget, d.dept_name
"""


def materialize_deferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the project staffing summary without data (reads fail), then
    populate it with its first refresh."""
    ws = open_workspace(spark, data_dir, "project_staffing", ["departments", "employees", "projects"])
    views.materialize(ws, "project_stats_mv", project_staffing_sql(ws), with_data=False)
    try:
        views.read_materialized(ws, "project_stats_mv")
    except views.NotPopulated:
        pass
    else:
        raise RuntimeError("an unpopulated result must not be readable")
    views.refresh_full(ws, "project_stats_mv")
    return views.read_materialized(ws, "project_stats_mv")


# --------------------------------------------------------------- ownership
def ownership_transfer_in(ws: Workspace, old_role: str, new_role: str) -> DataFrame:
    """Reassign a departing role's live objects and revoke its grants and
    memberships.  Returns what was reassigned or revoked."""
    holdings = ws.stage(
        "ownership_holdings",
        audit.departing_role_holdings(
            old_role, ws.table("grant_events"), ws.table("membership_events"), ws.table("db_objects")
        ),
    )
    objs = ws.table("db_objects")
    owned = F.col("dropped_seq").isNull() & (F.col("owner") == old_role)
    changes.apply(ws, "db_objects", changes.update(objs, {"owner": F.lit(new_role)}, owned))
    top = max(
        ws.table(t).agg(F.max("seq")).first()[0] or 0
        for t in ("grant_events", "membership_events", "role_events")
    )
    grants = holdings.where(F.col("kind") == "grant").select(
        F.lit(old_role).alias("role_name"), "schema_name", "object_name", "privilege"
    )
    revokes = changes.number_rows(
        grants, "seq", [F.col("schema_name"), F.col("object_name"), F.col("privilege")], top
    ).withColumn("granted", F.lit(False))
    revokes = ws.stage("grant_revokes", revokes)
    ws.append("grant_events", revokes)
    top2 = max(top, ws.table("grant_events").agg(F.max("seq")).first()[0] or 0)
    leaving = holdings.where(F.col("kind") == "membership").select(
        F.lit(old_role).alias("member"), F.col("object_name").alias("role_name")
    )
    ws.append(
        "membership_events",
        changes.number_rows(leaving, "seq", [F.col("role_name")], top2).withColumn("granted", F.lit(False)),
    )
    return holdings


def ownership_transfer(spark: SparkSession, data_dir: str, old_role: str = "etl_writer",
                       new_role: str = "app_owner") -> DataFrame:
    """Hand a departing role's objects to another role and list the grants
    and memberships that must go before it can be dropped."""
    ws = open_workspace(
        spark, data_dir, "ownership", ["db_objects", "grant_events", "membership_events", "role_events"]
    )
    return ownership_transfer_in(ws, old_role, new_role)
