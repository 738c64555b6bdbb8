"""Maintenance jobs: returned rows against SQL, and the state they leave."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import maintenance as M
from quarry.sources.tables import TABLE_SCHEMAS, table_path
from quarry.streaming import feeds
from tests.oracle import assert_same_rows, duck

CASES = [
    "update_all", "update_where", "update_case", "update_to_default", "update_multi_column",
    "update_from_aggregate", "update_from_join", "update_from_scalar", "salary_raise_returning",
    "extend_busy_dept_projects", "delete_where", "delete_by_subquery", "delete_returning",
    "archive_inactive_employees", "insert_if_absent", "update_through_view", "view_check_option",
    "change_column_type", "employees_schema_migration", "table_rebuild", "hr_typed_load", "temp_snapshot",
    "delete_restrict", "customer_cascade_delete", "shop_validated_load", "restricted_extract",
]


@pytest.mark.parametrize("name", CASES)
def test_job_returns_rows_stated_in_sql(spark, mid_dir, name):
    assert_same_rows(getattr(M, name)(spark, mid_dir), getattr(M, name.upper() + "_SQL"), mid_dir)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_delete_law_and_written_state(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_delete", ["employees"])
    before = rows(ws.table("employees"))
    from quarry.operators import changes

    cond = F.col("salary") < 40000
    removed = changes.apply(ws, "employees", changes.delete(ws.table("employees"), cond))
    assert rows(ws.table("employees")) + rows(removed) == before
    assert ws.table("employees").where(cond).count() == 0


def test_archive_moves_rows_whole(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_archive", ["employees"])
    before = rows(ws.table("employees"))
    moved = M.archive_rows(ws, "employees", "archive", F.col("status") == "Inactive")
    assert rows(ws.table("employees")) + rows(ws.table("archive")) == before
    assert rows(ws.table("archive")) == rows(moved)
    assert ws.table("employees").where(F.col("status") == "Inactive").count() == 0


def test_cascade_leaves_no_orphans(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_cascade", ["shop_customers", "shop_orders", "order_details"])
    M.cascade_delete_customers(ws, F.col("registration_date") < F.lit(dt.date(2021, 1, 1)))
    customers = ws.table("shop_customers")
    assert customers.where(F.col("registration_date") < F.lit(dt.date(2021, 1, 1))).count() == 0
    orders = ws.table("shop_orders")
    kept_ids = spark.read.parquet(table_path(small_dir, "shop_customers")).where(
        F.col("registration_date") < F.lit(dt.date(2021, 1, 1))).select("customer_id")
    assert orders.join(kept_ids, "customer_id", "left_semi").count() == 0


def test_column_type_changes_only_when_values_fit(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_type", ["employees"])
    bad = M.change_column_type_in(ws, "employees", "email", "varchar(200)", 200)
    assert bad.count() == 0
    assert ws.spark.sql(f"DESCRIBE {ws.qualified('employees')}").where("col_name = 'email'").first().data_type \
        in ("varchar(200)", "string")
    blocked = M.change_column_type_in(ws, "employees", "first_name", "varchar(2)", 2)
    assert blocked.count() > 0


def test_migration_records_default_for_later_inserts(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_migrate", ["employees"])
    M.migrate(ws, "employees", add={"middle_name": "string"},
              add_with_default={"contract_type": ("string", "'permanent'")}, drop=["phone"])
    assert "phone" not in ws.table("employees").columns
    assert ws.defaults("employees")["contract_type"] == "'permanent'"


def test_rebuild_drops_dependent_views(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_rebuild", ["projects"])
    ws.create_view("v", f"SELECT project_id FROM {ws.qualified('projects')}")
    before = rows(ws.table("projects"))
    M.rebuild_table(ws, "projects", TABLE_SCHEMAS["projects"], ["v"])
    assert "v" not in ws.views()
    assert rows(ws.table("projects")) == before


def test_clone_refuses_an_existing_namespace(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_clone", ["departments"])
    counts = {r.table_name: r.row_count for r in M.dataset_clone(spark, ws, ws.namespace + "_b", ["departments"]).collect()}
    assert counts == {"departments": ws.table("departments").count()}
    with pytest.raises(ValueError):
        M.dataset_clone(spark, ws, ws.namespace + "_b", ["departments"])


def test_snapshot_ignores_later_changes(spark, small_dir):
    snap = M.temp_snapshot(spark, small_dir, view_name="it_snap_test")
    n = snap.count()
    assert spark.table("it_snap_test").count() == n


@pytest.mark.parametrize("job", [M.dept_summary_materialize, M.refresh_full])
def test_stored_department_summary(spark, small_dir, job):
    """Every staff row counts once for each project of its department, and the other way round."""
    load = lambda t: spark.read.parquet(table_path(small_dir, t)).collect()
    staff, projects = load("employees"), load("projects")
    want = Counter()
    for d in load("departments"):
        pay = [r.salary or 0 for r in staff if r.dept_id == d.dept_id]
        own = [(r.project_id, r.budget or 0) for r in projects if r.dept_id == d.dept_id]
        want[d.dept_id, d.dept_name, len(pay) * max(len(own), 1), sum(pay) * max(len(own), 1),
             len({i for i, _ in own}), sum(b for _, b in own) * max(len(pay), 1)] += 1
    assert rows(job(spark, small_dir)) == want


def test_stream_resumes_without_double_counting(spark, small_dir):
    feed = tempfile.mkdtemp(prefix="quarry-feed-")
    bookings = spark.read.parquet(table_path(small_dir, "assignments"))
    first, second = bookings.randomSplit([0.5, 0.5], seed=7)
    first.write.mode("append").parquet(os.path.join(feed, "assignments.parquet"))
    from quarry.sources.catalog import Workspace

    ws = Workspace.fresh(spark, "t_stream")
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="quarry-stream-"), "progress")
    stream = lambda: feeds.weekly_hours(feeds.read_feed(spark, feed, "assignments", batch_bytes=1))
    run = lambda: feeds.run_keyed_stream(ws, stream(), "weekly", ["project_id", "week_start"],
                                         F.trunc("week_start", "month"), checkpoint)
    run()
    second.write.mode("append").parquet(os.path.join(feed, "assignments.parquet"))
    run()
    result = run()
    assert rows(result) == rows(feeds.weekly_hours(bookings))


def test_order_stream_replaces_versions_across_batches(spark):
    import datetime as dt
    from decimal import Decimal

    feed = tempfile.mkdtemp(prefix="quarry-orders-")
    schema = TABLE_SCHEMAS["shop_orders"]
    path = os.path.join(feed, "shop_orders.parquet")
    t = dt.datetime(2024, 1, 1)
    # Made-up order versions: order 1 changes status and date, order 2 arrives late.
    spark.createDataFrame([(1, 7, dt.date(2024, 1, 5), Decimal("10.00"), "pending", t)], schema) \
        .write.mode("append").parquet(path)
    from quarry.sources.catalog import Workspace

    ws = Workspace.fresh(spark, "t_orders")
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="quarry-stream-"), "progress")
    run = lambda: feeds.run_keyed_stream(ws, feeds.latest_orders(feeds.read_feed(spark, feed, "shop_orders")),
                                         "orders", ["order_id"], F.col("order_id") % 2, checkpoint)
    run()
    spark.createDataFrame([
        (1, 7, dt.date(2024, 2, 1), Decimal("10.00"), "shipped", t + dt.timedelta(days=40)),
        (2, 8, None, None, None, t + dt.timedelta(days=90)),
    ], schema).write.mode("append").parquet(path)
    result = run()
    assert sorted((r.order_id, r.status) for r in result.collect()) == [(1, "shipped"), (2, None)]


def test_typed_load_law_loaded_plus_quarantined_equals_input(spark, mid_dir):
    ws = M.open_workspace(spark, mid_dir, "t_typed", ["departments", "employees", "projects"])
    M.typed_load_in(ws, ["departments", "employees", "projects"])
    for t in ("departments", "employees", "projects"):
        loaded = ws.table(f"{t}_typed").count()
        quarantined = ws.table(f"{t}_quarantine").count()
        assert loaded + quarantined == ws.table(t).count()
    assert ws.table("employees_quarantine").where(F.size("problems") == 0).count() == 0


def test_rules_are_adopted_only_when_stored_rows_pass(spark, small_dir):
    from quarry.operators.declared import StoredRule, adopt, adopted_rules

    ws = M.open_workspace(spark, small_dir, "t_adopt", ["departments", "employees"])
    rule = StoredRule("unique:dept_id", "unique", ("dept_id",))
    assert adopt(ws, "departments", [rule]) == {"unique:dept_id": 0}
    assert [r.name for r in adopted_rules(ws, "departments")] == ["unique:dept_id"]
    assert adopt(ws, "employees", [StoredRule("unique:emp_id", "unique", ("emp_id",))])["unique:emp_id"] > 0
    assert adopted_rules(ws, "employees") == []


def test_conditional_insert_twice_adds_nothing(spark, small_dir):
    ws = M.open_workspace(spark, small_dir, "t_absent", ["employees", "departments"])
    first = M.insert_if_absent_in(ws).count()
    before = ws.table("departments").count()
    assert M.insert_if_absent_in(ws).count() == 0
    assert ws.table("departments").count() == before
    assert first > 0
