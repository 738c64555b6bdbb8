"""A summary that follows inserts, updates and deletes equals one computed anew."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from quarry.plans import maintenance
from quarry.sources.catalog import Workspace


def test_summary_follows_random_changes(spark):
    draw = random.Random(11)
    staff = lambda n: [(i, draw.choice([None, 1, 2, 3, 4, 99]), draw.choice([None, Decimal(draw.randint(1, 90))])) for i in range(n)]
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, dept_id long, {'salary' if key == 'emp_id' else 'budget'} decimal(12,2)")
    ws = Workspace.fresh(spark, "t_ledger")
    ws.write("departments", spark.createDataFrame([(d, f"d{d}") for d in range(1, 7)], "dept_id long, dept_name string"))
    rows = {"emp_id": staff(30), "project_id": staff(12) * 2}
    names = {"emp_id": "employees", "project_id": "projects"}
    for key, name in names.items():
        ws.write(name, frame(rows[key], key))
    maintenance.store_dept_summary(ws)
    for _ in range(3):
        before = {r.dept_id: tuple(r)[2:] for r in ws.table("dept_summary_mv").collect()}
        changes = []
        for key, name in names.items():
            draw.shuffle(rows[key])
            gone, new = rows[key][:5], staff(3)  # an update is a row gone and a row new
            rows[key] = rows[key][5:] + new
            ws.replace(name, frame(rows[key], key))
            side = "employees" if key == "emp_id" else "projects"
            changes += maintenance.dept_changes(**{side: frame(new, key)}) + maintenance.dept_changes(**{side: frame(gone, key)}, removed=True)
        diff = {r.dept_id: tuple(r)[1:] for r in maintenance.refresh_dept_summary(ws, changes).collect()}
        want = {r.dept_id: tuple(r)[2:] for r in spark.sql(maintenance.dept_summary_sql(ws)).collect()}
        assert {r.dept_id: tuple(r)[2:] for r in ws.table("dept_summary_mv").collect()} == want
        assert diff == {d: tuple(v for pair in zip(before[d], want[d]) for v in pair) for d in want if before[d] != want[d]}
    with pytest.raises(ValueError, match="more rows removed"):
        maintenance.refresh_dept_summary(ws, maintenance.dept_changes(frame([(1, 5, None)] * 40, "emp_id"), removed=True))
