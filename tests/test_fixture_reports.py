"""Reports and joins on a small hand-worked fixture.

Four departments (one without staff or projects), staff and projects each
with one row lacking a department.  The expected figures were worked out by
hand; the dashboard and stored summary count over the double join, so a
department's staff figures are multiplied by its project count and its
budget by its headcount.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from quarry.plans import joins
from quarry.sources.tables import TABLE_SCHEMAS, table_path

T0 = dt.datetime(2024, 1, 1)

DEPARTMENTS = [
    (101, "IT", "Building A", None, None, T0),
    (102, "HR", "Building B", None, None, T0),
    (103, "Finance", "Building C", None, None, T0),
    (104, "Marketing", "Building D", None, None, T0),
]


def _emp(i, first, dept, salary, manager=None):
    return (i, first, "Lee", None, None, None, dept, manager, Decimal(salary), dt.date(2020, 5, 1), "Active", T0)


def _proj(i, dept, budget):
    return (i, f"Project {i}", dept, Decimal(budget), "Active", dt.date(2024, 1, 1), None, T0)


# Made-up staff and projects for the tests.
START_STAFF = [
    _emp(1, "Ann", 101, "50000", 3), _emp(2, "Ben", 102, "60000", 3), _emp(3, "Cat", 101, "55000"),
    _emp(4, "Dan", 103, "65000", 3), _emp(5, "Eve", None, "45000", 3),
]
# After the view script's changes: employee 1 earns 52,000, 6 and 8 join.
FINAL_STAFF = [_emp(1, "Ann", 101, "52000", 3)] + START_STAFF[1:] + [
    _emp(6, "Fay", 102, "58000", 3), _emp(8, "Hal", 101, "54000", 3),
]
PROJECTS = [_proj(1, 101, "100000"), _proj(2, 102, "50000"), _proj(3, 103, "75000"),
            _proj(4, 101, "150000"), _proj(5, None, "200000")]


def _write(spark, staff_rows) -> str:
    folder = tempfile.mkdtemp(prefix="quarry-fixture-")
    for name, data in (("departments", DEPARTMENTS), ("employees", staff_rows), ("projects", PROJECTS),
                       ("assignments", [])):
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(scope="module")
def start_dir(spark):
    return _write(spark, START_STAFF)


@pytest.fixture(scope="module")
def final_dir(spark):
    return _write(spark, FINAL_STAFF)


def test_join_row_counts(spark, start_dir):
    assert joins.multiway_join(spark, start_dir).count() == 6
    assert joins.left_join(spark, start_dir).count() == 5
    assert joins.right_join(spark, start_dir).count() == 5
    assert joins.full_join(spark, start_dir).count() == 6
    assert joins.reconcile_orphans(spark, start_dir).count() == 2
    assert joins.chained_left_join(spark, start_dir).count() == 7
    assert joins.self_join(spark, start_dir).count() == 5
    assert [r.emp_id for r in joins.left_unmatched(spark, start_dir).collect()] == [5]
    assert [r.dept_id for r in joins.right_unmatched(spark, start_dir).collect()] == [104]
    heads = {r.dept_id: r.employee_count for r in joins.headcount_by_department(spark, start_dir).collect()}
    assert heads == {101: 2, 102: 1, 103: 1, 104: 0}


def test_filter_in_on_keeps_every_department(spark, start_dir):
    on = joins.outer_join_on_filter(spark, start_dir).collect()
    where = joins.outer_join_where_filter(spark, start_dir).collect()
    assert {r.dept_id for r in on} == {101, 102, 103, 104}
    assert sorted(tuple(r) for r in where) == sorted(tuple(r) for r in on if r.emp_id is not None)
