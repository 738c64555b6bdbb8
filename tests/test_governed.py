"""Adopted rules, batch appends, cascades, merges and schema changes: results and the tables they leave."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import changes
from quarry.operators.declared import Key, cascade_delete
from quarry.plans import governed, hierarchy, maintenance
from quarry.sources.catalog import Workspace
from quarry.sources.tables import read_table


@pytest.fixture
def ws(spark):
    """Two small tables made for the test: departments and the staff in them."""
    ws = Workspace.fresh(spark, "t_governed")
    ws.write("teams", spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"))
    ws.write("staff", spark.createDataFrame([(10, 1, 5), (11, 1, 6), (12, None, 7)], "id long, team long, pay int"))
    return ws


def staff_rows(ws):
    return sorted(tuple(r) for r in ws.table("staff").select("id", "team", "pay").collect())


def test_closing_a_department_matches_plain_search(spark):
    """Made-up staff who manage each other in rings, with repeated rows and NULL keys."""
    draw = random.Random(8)
    pick = lambda most: draw.choice([None, *range(1, most)])
    staff = [(draw.randint(1, 30), pick(9), draw.choice([None, None, pick(40)])) for _ in range(40)] + [(None, 1, None)]
    depts = [(d, draw.choice([None, pick(30)])) for d in range(1, 9)]
    projects = [(p, pick(9)) for p in range(1, 12)] * 2
    booked = [(pick(30), pick(12)) for _ in range(60)]
    ws = Workspace.fresh(spark, "t_closure")
    for name, rows, schema in (("departments", depts, "dept_id long, manager_id long"), ("employees", staff, "emp_id long, dept_id long, manager_id long"),
                               ("projects", projects, "project_id long, dept_id long"), ("assignments", booked, "employee_id long, project_id long")):
        ws.write(name, spark.createDataFrame(rows, schema))
    links = [(("employees", e), ("departments", d)) for e, d, _ in staff] + [(("employees", e), ("employees", m)) for e, _, m in staff]
    links += [(("departments", d), ("employees", m)) for d, m in depts] + [(("projects", p), ("departments", d)) for p, d in projects]
    want, newest = {("departments", 1): 0}, {("departments", 1)}
    while newest:
        newest = {a for a, b in links if b in newest and b[1] is not None} - set(want)
        want |= dict.fromkeys(newest, max(want.values()) + 1)
    found = governed.close_department(ws, 1)
    assert {(r.table_name, r.row_key): r.distance for r in found.collect()} == want and found.count() == len(want)
    gone = lambda t, k: k is not None and (t, k) in want
    left = [b for b in booked if not gone("employees", b[0]) and not gone("projects", b[1])]
    assert sorted(map(tuple, ws.table("assignments").collect()), key=str) == sorted(left, key=str)
    assert {r.emp_id for r in ws.table("employees").collect()} == {e for e, _, _ in staff if ("employees", e) not in want}
    assert governed.close_department(ws, 1).isEmpty()


def test_validated_rules_are_reported_and_kept(spark, small_dir):
    found = {(r.table_name, r.rule): r for r in governed.validate_existing(spark, small_dir).collect()}
    assert len(found) == 10
    assert found["departments", "unique:dept_id"].adopted
    staff = spark.read.parquet(f"{small_dir}/employees.parquet")
    assert found["employees", "check:salary"].violations == staff.where("salary <= 0").count()
    assert all(r.adopted == (r.violations == 0) for r in found.values())


def test_cascade_follows_keys_and_restrict_refuses(spark, ws):
    doomed = ws.table("teams").where("name = 'a'").select("id")
    with pytest.raises(ValueError):
        cascade_delete(ws, "teams", doomed, [Key("staff", "team", "teams", "id", "restrict")])
    assert ws.table("teams").count() == 2
    gone = cascade_delete(ws, "teams", doomed, [Key("staff", "team", "teams", "id")])
    assert gone["staff"].count() == 2
    assert staff_rows(ws) == [(12, None, 7)]
    assert [r.id for r in ws.table("teams").collect()] == [2]


def test_second_department_cascade_deletes_nothing(spark, small_dir):
    ws = maintenance.open_workspace(spark, small_dir, "t_depts", ["departments", "employees", "projects", "assignments"])
    governed.delete_unstaffed_departments(ws, governed.DEPARTMENT_KEYS)
    again = governed.delete_unstaffed_departments(ws, governed.DEPARTMENT_KEYS)
    assert all(rows.isEmpty() for rows in again.values())


def test_merge_keeps_orders_and_leaves_no_shared_email(spark, small_dir):
    ws = maintenance.open_workspace(spark, small_dir, "t_merge", ["shop_customers", "shop_orders"])
    orders = ws.table("shop_orders").count()
    governed.merge_customers(ws)
    emails = ws.table("shop_customers").select("customer_id", F.lower(F.trim("email")).alias("e")).where("e <> ''").distinct()
    assert emails.groupBy("e").count().where("count > 1").isEmpty()
    assert ws.table("shop_orders").count() == orders


def test_schema_changes_keep_other_declarations(spark):
    ws = Workspace.fresh(spark, "t_declared")
    ws.create("t", "id long, code varchar(5) DEFAULT 'x', n int DEFAULT 3, old string")
    ws.append("t", spark.createDataFrame([(1, "ab", 2, "z")], "id long, code string, n int, old string"))
    maintenance.migrate(ws, "t", add={"extra": "string"}, retype={"n": "bigint"}, drop=["old"])
    assert ws.defaults("t") == {"code": "'x'", "n": "3"}
    assert ws.column_types("t") == {"id": "bigint", "code": "varchar(5)", "n": "bigint", "extra": "string"}
    assert maintenance.change_column_type_in(ws, "t", "extra", "varchar(4)", 4).isEmpty()
    assert ws.defaults("t") == {"code": "'x'", "n": "3"}
    assert ws.column_types("t")["code"] == "varchar(5)" and ws.column_types("t")["extra"] == "varchar(4)"


def test_schema_changes_keep_partitioning(spark):
    ws = Workspace.fresh(spark, "t_parts")
    ws.create("t", "id long, year int, old string", partitioned_by=["year"])
    ws.append("t", spark.createDataFrame([(1, "z", 2020), (2, "y", 2021)], "id long, old string, year int"))
    found = maintenance.migrate(ws, "t", add={"extra": "string"}, drop=["old"])
    assert ws.partition_columns("t") == ["year"]
    assert {(r.id, r.year, r.extra) for r in found.collect()} == {(1, 2020, None), (2, 2021, None)}
    ws.replace("t", ws.table("t").where("id = 1"))
    assert ws.partition_columns("t") == ["year"] and ws.table("t").count() == 1


def test_replaced_versions_are_dropped_and_views_follow(spark):
    first = Workspace.fresh(spark, "t_versions")
    first.write("t", spark.range(5))
    first.create_view("small", f"SELECT id FROM {first.qualified('t')} WHERE id < 3")
    later = Workspace(spark, first.namespace)
    for n in (2, 1):
        later.replace("t", spark.range(n))
        assert first.table("small").count() == n
    assert {t.name for t in spark.catalog.listTables(first.namespace) if not t.isTemporary} == {"t", "small", first.stored("t")}
    assert first.views() == ["small"]
    later.drop("t")
    assert not first.exists("t")


def test_changing_attached_data_leaves_its_files(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "source"))
    ws = Workspace.fresh(spark, "t_attached")
    ws.attach("t", str(tmp_path / "source"))
    ws.replace("t", ws.table("t").where("id > 1"))
    ws.drop("t")
    assert spark.read.parquet(str(tmp_path / "source")).count() == 4


def test_second_valid_load_takes_the_place_of_the_first(spark, small_dir):
    """Made-up shop rows that keep all rules, loaded twice."""
    ws = Workspace.fresh(spark, "t_reload")
    empty = {t: read_table(spark, small_dir, t).limit(0) for t in maintenance.SHOP_TABLE_ORDER}
    for n in (3, 2):
        products = spark.range(1, n + 1).selectExpr(
            "id AS product_id", "'Lamp' AS product_name", "'' AS description", "'Home' AS category",
            "CAST(5 AS DECIMAL(12,2)) AS price", "CAST(NULL AS DECIMAL(12,2)) AS discount_price", "1 AS stock_quantity")
        assert maintenance.validated_load_in(ws, empty | {"products": products}).isEmpty()
        assert ws.table("products_loaded").count() == n


def test_manager_span_counts_cycles_and_trees(spark):
    """Made-up staff: 1, 2 and 3 manage each other in a ring, 4 and 5 hang below 1, 6 manages only itself."""
    rows = [(1, 2, 10), (2, 3, 20), (3, 1, 30), (4, 1, 40), (5, 4, None), (6, 6, 60), (7, 99, 70)]
    staff = spark.createDataFrame([(*r, 0) for r in rows], "emp_id long, manager_id long, salary int, updated_at int")
    staff = staff.withColumn("salary", F.col("salary").cast("decimal(10,2)"))
    found = {tuple(int(v) for v in r) for r in hierarchy.manager_span_frame(staff).collect()}
    assert found == {(1, 2, 4, 90), (2, 1, 4, 80), (3, 1, 4, 70), (4, 1, 1, 0)}
    assert hierarchy.manager_span_frame(staff.limit(0)).isEmpty()
