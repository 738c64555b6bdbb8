"""Change, integrity and view operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import changes, integrity, views
from quarry.sources.catalog import Workspace

STAFF = "emp_id bigint, name string, dept string, salary decimal(10,2), status string"
# Made-up staff rows for the tests: a copy, a NULL salary, a negative salary.
STAFF_ROWS = [
    (1, "Ana", "IT", Decimal("50000.00"), "Active"),
    (2, "Bo", None, Decimal("30000.00"), "Inactive"),
    (2, "Bo", None, Decimal("30000.00"), "Inactive"),  # exact copy
    (3, "Cy", "IT ", None, None),
    (4, None, "Sales", Decimal("-5.00"), "Active"),
]


def staff(spark):
    return spark.createDataFrame(STAFF_ROWS, STAFF)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_update_keeps_rows_where_the_predicate_is_unknown(spark):
    change = changes.update(staff(spark), {"status": F.lit("Senior")}, F.col("salary") > 40000,
                            ["emp_id", F.col("status").alias("old"), F.lit("Senior").alias("new")])
    assert rows(change.affected) == Counter({(1, "Active", "Senior"): 1})
    after = {r.emp_id: r.status for r in change.next_state.collect()}
    assert after[3] is None and after[1] == "Senior" and after[2] == "Inactive"


def test_assignments_all_read_the_old_row(spark):
    df = spark.createDataFrame([(1, 10, 20)], "k int, a int, b int")
    change = changes.update(df, {"a": F.col("b"), "b": F.col("a")})
    assert change.next_state.collect()[0][1:] == (20, 10)


def test_delete_law_kept_plus_removed_equals_input(spark):
    df = staff(spark)
    change = changes.delete(df, F.col("salary") < 40000)
    assert rows(change.next_state) + rows(change.affected) == rows(df)
    assert 3 in {r.emp_id for r in change.next_state.collect()}  # NULL salary stays


def test_update_from_counts_ambiguous_matches(spark):
    df = staff(spark)
    src = spark.createDataFrame([("IT", 1), ("Sales", 2), ("Sales", 3)], "dept string, factor int")
    change = changes.update_from(df, src, [("dept", "dept")], {"salary": F.col("salary") * F.col("src_factor")},
                                 ["emp_id"], ambiguous="raise")
    assert [r.emp_id for r in change.affected.collect()] == [1]
    assert [r.emp_id for r in change.ambiguous.collect()] == [4]


def test_with_defaults_fills_only_absent_columns(spark):
    batch = spark.createDataFrame([(7, None)], "emp_id bigint, dept string")
    types = {"emp_id": "bigint", "dept": "string", "status": "string", "salary": "decimal(10,2)"}
    out = changes.with_defaults(batch, list(types), types, {"dept": "'Unassigned'", "status": "'Active'"})
    assert out.collect()[0] == (7, None, "Active", None)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_number_rows_is_dense_and_ignores_partitioning(spark, parts):
    batch = spark.createDataFrame([(n,) for n in (50, 10, 40, 20, 30, 60, 70)], "v int").repartition(parts)
    got = changes.number_rows(batch, "k", [F.col("v")], 100, partitions=parts)
    assert sorted((r.v, r.k) for r in got.collect()) == [
        (10, 101), (20, 102), (30, 103), (40, 104), (50, 105), (60, 106), (70, 107)
    ]


def test_upsert_labels_changes_and_is_idempotent(spark):
    schema = "k int, v string, ts int"
    stored = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], schema)
    batch = spark.createDataFrame([(2, "b2", 2), (2, "b2", 2), (3, "c", 2), (1, "a", 1)], schema)
    change = changes.upsert(stored, batch, "k", ["ts"])
    got = {r.k: (r.v, r.change) for r in change.affected.collect()}
    assert got == {1: ("a", "unchanged"), 2: ("b2", "updated"), 3: ("c", "inserted")}
    again = changes.upsert(change.next_state, batch, "k", ["ts"])
    assert {r.change for r in again.affected.collect()} == {"unchanged"}
    assert rows(again.next_state) == rows(change.next_state)


def test_rules_follow_sql_null_semantics(spark):
    df = staff(spark)
    found = integrity.violations(
        df,
        [
            integrity.check("positive", F.col("salary") > 0),
            integrity.not_null("name_required", "name"),
            integrity.unique("unique_dept", "dept"),
            integrity.primary_key("pk", "emp_id"),
        ],
        "emp_id",
    )
    assert rows(found) == Counter({
        (4, "positive"): 1, (4, "name_required"): 1, (2, "pk"): 2,
    })


def test_foreign_key_passes_null_and_finds_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, parent int")
    parent = spark.createDataFrame([(10,)], "pid int")
    found = integrity.violations(child, [integrity.foreign_key("fk", "parent", parent, "pid")], "id")
    assert rows(found) == Counter({(3, "fk"): 1})


@pytest.fixture()
def ws(spark):
    return Workspace.fresh(spark, "optest")


def test_replace_keeps_properties_and_defaults(spark, ws):
    ws.write("t", staff(spark))
    ws.set_default("t", "status", "'Active'")
    ws.set_properties("t", {"quarry.high_water.emp_id": "9"})
    ws.replace("t", ws.table("t").where("emp_id > 1"))
    assert ws.table("t").count() == 4
    assert ws.defaults("t")["status"] == "'Active'"
    assert ws.properties("t")["quarry.high_water.emp_id"] == "9"


def test_generated_keys_are_never_reused_after_deletes(spark, ws):
    ws.write("t", staff(spark))
    assert ws.declare_key("t", "emp_id") == 4
    changes.apply(ws, "t", changes.delete(ws.table("t"), F.col("emp_id") == 4))
    batch = spark.createDataFrame([("Dee", "HR")], "name string, dept string")
    first = changes.apply(ws, "t", changes.insert(ws, "t", batch, key="emp_id", key_order=[F.col("name")]))
    assert [r.emp_id for r in first.collect()] == [5]
    changes.apply(ws, "t", changes.delete(ws.table("t"), F.col("emp_id") == 5))
    second = changes.apply(ws, "t", changes.insert(ws, "t", batch, key="emp_id", key_order=[F.col("name")]))
    assert [r.emp_id for r in second.collect()] == [6]


def test_attached_source_files_are_never_written(spark, ws, small_dir):
    ws.attach_tables(small_dir, ["departments"])
    before = ws.table("departments").count()
    extra = ws.table("departments").limit(1)
    ws.append("departments", extra)
    assert ws.table("departments").count() == before + 1
    assert spark.read.parquet(f"{small_dir}/departments.parquet").count() == before


def test_check_option_rejects_rows_the_view_would_hide(spark, ws):
    ws.write("t", staff(spark))
    spec = views.ViewSpec("t", ("emp_id", "dept", "salary"), "dept = 'IT'", check_option=True)
    with pytest.raises(views.CheckOptionViolation):
        views.update_through_view(ws, spec, {"dept": F.lit("HR")}, None, ["emp_id"])
    ok = views.update_through_view(ws, spec, {"salary": F.col("salary") + 1}, None, ["emp_id"])
    assert [r.emp_id for r in ok.affected.collect()] == [1]


def test_unpopulated_result_refuses_reads_until_refreshed(spark, ws):
    ws.write("t", staff(spark))
    views.materialize(ws, "m", f"SELECT dept, count(*) AS n FROM {ws.qualified('t')} GROUP BY dept",
                      with_data=False)
    with pytest.raises(views.NotPopulated):
        views.read_materialized(ws, "m")
    for read in (lambda: ws.table("m").collect(), lambda: ws.table("m").count(),
                 lambda: ws.table("m").where("n > 1").select("dept").collect()):
        with pytest.raises(Exception, match="has not been populated"):
            read()
    views.refresh_full(ws, "m")
    assert views.read_materialized(ws, "m").count() == 4


def test_keyed_refresh_applies_only_changes_and_equals_full(spark, ws):
    ws.write("t", staff(spark))
    definition = f"SELECT emp_id, count(*) AS n, max(salary) AS top FROM {ws.qualified('t')} GROUP BY emp_id"
    views.materialize(ws, "m", definition)
    ws.append("t", spark.createDataFrame([(1, "Ana", "IT", Decimal("60000.00"), "Active"),
                                          (9, "New", None, None, None)], STAFF))
    diff = views.refresh_keyed(ws, "m", ["emp_id"])
    assert {r.emp_id for r in diff.collect()} == {1, 9}
    assert rows(ws.table("m")) == rows(spark.sql(definition))


def test_materialized_result_stays_stale_until_refreshed(spark, ws):
    ws.write("t", staff(spark))
    views.materialize(ws, "m", f"SELECT count(*) AS n FROM {ws.qualified('t')}")
    ws.append("t", staff(spark).limit(1))
    assert views.read_materialized(ws, "m").collect()[0].n == 5
    assert views.refresh_full(ws, "m").collect()[0].n == 6


def test_replacing_a_view_may_only_append_columns(spark, ws):
    ws.write("t", staff(spark))
    views.publish_view(ws, "v", f"SELECT emp_id, name FROM {ws.qualified('t')}")
    views.replace_view(ws, "v", f"SELECT emp_id, name, dept FROM {ws.qualified('t')}")
    with pytest.raises(ValueError):
        views.replace_view(ws, "v", f"SELECT name, emp_id FROM {ws.qualified('t')}")
